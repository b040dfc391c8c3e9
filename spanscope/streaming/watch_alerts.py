"""Alerts when a document first mentions a watched identifier.

Each batch writes its new alerts to a folder of its own and leaves out those that earlier
batches gave, so later fetches and redelivered copies never repeat or change one.  After a
stop, the batch that was not finished runs again, looks at the batches before it only and
replaces its folder: no alert is lost and none comes twice.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spanscope.sources import bioc
from spanscope.sources.fetches import successful
from spanscope.streaming.common import epoch_writer, read_log, write_epoch

RESULT_SCHEMA = "identifier string, doc_id string, fetch_id bigint, landed_at timestamp"


def watched_mentions(fetches: DataFrame, ids: Iterable[str]) -> DataFrame:
    """``identifier, doc_id, fetch_id, landed_us`` of each usable fetch and watched identifier that it mentions."""
    parsed = bioc.usable(bioc.parse_bioc(successful(fetches)))
    mentioned = F.flatten(F.transform("_doc.passage", lambda passage: F.coalesce(
        F.transform(passage["annotation"], lambda mention: bioc._infon(mention["infon"], "identifier")), F.array().cast("array<string>")
    )))
    rows = parsed.select(F.explode(F.array_distinct(mentioned)).alias("identifier"), "doc_id", "fetch_id", F.unix_micros("landed_at").alias("landed_us"))
    return rows.where(F.col("identifier").isin([str(i) for i in ids]))


def start_watch_alerts(fetches: DataFrame, out_dir: str, checkpoint: str, ids: Iterable[str]) -> StreamingQuery:
    """Start to alert under ``out_dir`` when a document first mentions one of ``ids``.

    An alert names the first fetch to land that does so; ties go to the smaller fetch id.
    """

    def write(batch, epoch_id, epoch):
        first = batch.groupBy("identifier", "doc_id").agg(F.min(F.struct("landed_us", "fetch_id")).alias("first"))
        given = read_log(batch.sparkSession, out_dir, "alerts", RESULT_SCHEMA).where(F.col("epoch") < epoch_id)
        # A mention without an identifier is no alert, so both keys can be compared; null ids of documents are equal.
        new = first.alias("new").join(
            given.alias("old"), (F.col("new.identifier") == F.col("old.identifier")) & F.col("new.doc_id").eqNullSafe(F.col("old.doc_id")), "left_anti"
        )
        rows = new.select("identifier", "doc_id", "first.fetch_id", F.timestamp_micros("first.landed_us").alias("landed_at"))
        write_epoch(rows, out_dir, "alerts", epoch)

    return (
        watched_mentions(fetches, ids).writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(epoch_writer(out_dir, write))
        .start()
    )


def watch_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """All alerts given so far."""
    return read_log(spark, out_dir, "alerts", RESULT_SCHEMA).drop("epoch")
