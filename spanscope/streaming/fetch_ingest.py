"""Documents kept at their newest successful fetch as fetch rows land.

Every batch parses its successful fetch rows once and appends, under its epoch,
the versions seen (``doc_id, fetch_id, fetched_at, parse_ok``), the texts and the
section and entity rows of the usable ones, and the rejected payloads with their
reason.  The current corpus is a view: per document the version with the latest
``fetched_at`` (ties to the larger fetch id) over all epochs.  A late-landing older
fetch therefore never replaces a newer one, a redelivered copy is the same
version, and a document whose current version was rejected drops out even if
an older version parsed.  This is a per-document upsert on an append-only log:
writers never rewrite earlier epochs, and a retried batch replaces only its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spanscope.schema import STORED
from spanscope.sources import bioc
from spanscope.sources.fetches import successful
from spanscope.streaming.common import epoch_writer, read_log, write_epoch

VERSION_SCHEMA = "doc_id string, fetch_id bigint, fetched_at timestamp, parse_ok boolean"
TEXT_SCHEMA = "doc_id string, fetch_id bigint, text string"
LAYER_SCHEMA = "doc_id string, fetch_id bigint, annot_set string, annot_type string, start_offset bigint, end_offset bigint, annot_id bigint, other string"


def start_fetch_ingest(fetches: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Start ingesting fetch rows into the versioned text and layer log under ``out_dir``."""

    def write(batch, epoch_id, epoch):
        rows = successful(batch).dropDuplicates(["fetch_id"])
        parsed = bioc.parse_bioc(rows).persist()
        keyed = parsed.select("doc_id", "fetch_id", "_doc", "parse_ok", "reason", "xml", "fetched_at")
        fid = ("fetch_id",)
        write_epoch(bioc.document_text(keyed, keep=fid), out_dir, "texts", epoch)
        write_epoch(bioc.section_annotations(keyed, keep=fid), out_dir, "sections", epoch)
        write_epoch(bioc.entity_annotations(keyed, keep=fid), out_dir, "entities", epoch)
        write_epoch(parsed.where(~F.col("parse_ok")).select("fetch_id", "doc_id", "fetched_at", "xml", "reason"), out_dir, "quarantine", epoch)
        # Last, so that nobody sees a version before its rows.
        write_epoch(parsed.select("doc_id", "fetch_id", "fetched_at", "parse_ok"), out_dir, "versions", epoch)
        parsed.unpersist()

    return (
        fetches.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(epoch_writer(out_dir, write))
        .start()
    )


def current_versions(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per document, its newest successful fetch seen so far."""
    v = read_log(spark, out_dir, "versions", VERSION_SCHEMA)
    order = F.struct("fetched_at", "fetch_id")
    best = v.groupBy("doc_id").agg(F.max(F.struct(order.alias("o"), "parse_ok")).alias("b"))
    return best.select("doc_id", F.col("b.o.fetch_id").alias("fetch_id"), F.col("b.o.fetched_at").alias("fetched_at"), F.col("b.parse_ok").alias("parse_ok"))


def current_texts(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(doc_id, fetch_id, text)`` of documents whose newest fetch parsed."""
    cur = current_versions(spark, out_dir).where(F.col("parse_ok")).select("doc_id", "fetch_id")
    t = read_log(spark, out_dir, "texts", TEXT_SCHEMA).select("doc_id", "fetch_id", "text").dropDuplicates(["doc_id", "fetch_id"])
    return cur.join(t, ["doc_id", "fetch_id"])


def current_layer(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """Stored rows of ``sections`` or ``entities`` belonging to each document's newest fetch."""
    cur = current_versions(spark, out_dir).where(F.col("parse_ok")).select("doc_id", "fetch_id")
    rows = read_log(spark, out_dir, table, LAYER_SCHEMA)
    latest_epoch_per_fetch = rows.groupBy("doc_id", "fetch_id").agg(F.max("epoch").alias("epoch"))
    rows = rows.join(latest_epoch_per_fetch, ["doc_id", "fetch_id", "epoch"])
    return rows.join(cur, ["doc_id", "fetch_id"]).select(*STORED)
