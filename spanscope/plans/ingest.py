"""Ingestion: key lists and fetched BioC XML to texts, layers and an audit of every stage."""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spanscope.functions.properties import property_value
from spanscope.operators.sentences import sentence_spans
from spanscope.schema import STAGES, STORED
from spanscope.sources import bioc, keys as keysrc
from spanscope.sources.fetches import current_fetches as pick_current
from spanscope.sources.fetches import latest_attempt, successful
from spanscope.sources.store import SPAN_FOLDERS
from spanscope.sources.versions import open_version, publish, read_table
from spanscope.sources.versions import write_documents as store_documents
from spanscope.tables import load, read_if_written, work_dir


def _fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "bioc_fetches")


def _keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return keysrc.read_keys(load(spark, data_dir, "key_lines"))


def read_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trimmed keys of all key-list lines."""
    return _keys(spark, data_dir)


def key_list_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key file: lines, blank lines, malformed keys, distinct keys and repeated keys."""
    out = keysrc.key_list_report(load(spark, data_dir, "key_lines"))
    return out.select("list_name", *[F.col(c).cast("bigint") for c in ("lines", "blank", "malformed", "distinct_keys", "repeated")])


def current_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's latest successful fetch and its number of distinct fetches."""
    return pick_current(_fetches(spark, data_dir)).select("doc_id", "fetch_id", "fetched_at", F.col("n_fetches").cast("bigint"))


def document_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version that a document has had, from when to when it was the current one, and its text.

    A fetch becomes the version when it lands, if none with a later fetch time landed before
    or with it.  ``valid_to`` is null for the version that still holds, and ``text`` if the
    payload is rejected.
    """
    rows = successful(_fetches(spark, data_dir)).withColumn("version", F.struct("fetched_at", "fetch_id"))
    landed = rows.groupBy("doc_id", "landed_at").agg(F.max("version").alias("version"))
    by_landing = Window.partitionBy("doc_id").orderBy("landed_at")
    before = F.max("version").over(by_landing.rowsBetween(Window.unboundedPreceding, -1))
    taken = landed.withColumn("before", before).where("before is null or version > before")
    periods = taken.select(
        "doc_id", F.col("version.fetch_id").alias("fetch_id"), F.col("landed_at").alias("valid_from"),
        F.lead("landed_at").over(by_landing).alias("valid_to"),
    )
    payloads = rows.select("fetch_id", "doc_id", "http_status", "xml").dropDuplicates(["fetch_id"])
    parsed = bioc.parse_bioc(payloads.join(periods, ["doc_id", "fetch_id"]))
    return parsed.select("doc_id", "fetch_id", "valid_from", "valid_to", F.when(F.col("parse_ok"), bioc.plain_text()).alias("text"))


def parsed_current(fetches: DataFrame) -> DataFrame:
    """The current fetch of each document, parsed once; rejected ones carry their reason."""
    cur = pick_current(fetches, keep_xml=True).withColumn("http_status", F.lit(200))
    return bioc.parse_bioc(cur)


def parse_fetches(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """One verdict per distinct fetch: ``ok``, ``rejected`` or ``failed``, with mention counts.

    Rejected payloads are written with their reason to ``quarantine`` (default a new
    folder under the checkpoint root) before the report is returned.
    """
    rows = _fetches(spark, data_dir).dropDuplicates(["fetch_id"])
    parsed = bioc.parse_bioc(rows)
    target = quarantine or os.path.join(work_dir(spark, "quarantine"), "rejected")
    rejected = parsed.where(~F.col("failed") & ~F.col("parse_ok")).select("fetch_id", "doc_id", "fetched_at", "xml", "reason")
    rejected.write.mode("overwrite").parquet(target)
    report = bioc.fetch_report(parsed)
    return report.select(
        "fetch_id", "doc_id", "status", "doc_id_in_xml", F.col("n_mentions").cast("bigint"), "has_abstract", "reason"
    )


def extract_document_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain text of each document whose current fetch parses: title, one space, abstract."""
    return bioc.document_text(parsed_current(_fetches(spark, data_dir)))


def extract_entity_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored entity rows from the mentions of each parsed current fetch."""
    return bioc.entity_annotations(parsed_current(_fetches(spark, data_dir))).select(*STORED)


def extract_section_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document, title and abstract spans of each parsed current fetch."""
    return bioc.section_annotations(parsed_current(_fetches(spark, data_dir))).select(*STORED)


def passage_offset_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed documents whose passage offsets disagree with the title-space-abstract text."""
    offs = bioc.passage_offsets(parsed_current(_fetches(spark, data_dir)))
    bad = (F.col("title_offset") != 0) | (
        F.col("abstract_offset").isNotNull() & (F.col("abstract_offset") != F.col("expected_abstract_offset"))
    )
    return offs.where(bad)


def corpus_outcomes(keys: DataFrame, parsed: DataFrame) -> DataFrame:
    """One outcome row per key and stage from the keys and their parsed current fetches."""
    p = parsed.select("doc_id", F.lit(True).alias("_fetched"), "parse_ok", "reason")
    k = keys.select("doc_id").join(p, "doc_id", "left")
    fetched = F.coalesce(F.col("_fetched"), F.lit(False))
    parsed_ok = fetched & F.coalesce(F.col("parse_ok"), F.lit(False))
    parse_error = F.when(~fetched, F.lit("no successful fetch")).otherwise(F.col("reason"))
    rows = F.array(
        F.struct(F.lit("fetch").alias("stage"), F.when(fetched, "S").otherwise("F").alias("status"),
                 F.when(~fetched, F.lit("no successful fetch")).alias("error")),
        F.struct(F.lit("parse").alias("stage"), F.when(parsed_ok, "S").otherwise("F").alias("status"),
                 F.when(~parsed_ok, parse_error).alias("error")),
        F.struct(F.lit("sentences").alias("stage"), F.when(parsed_ok, "S").otherwise("F").alias("status"),
                 F.when(~parsed_ok, F.concat(F.lit("not parsed: "), parse_error)).alias("error")),
    )
    return k.select("doc_id", F.inline(rows))


def build_corpus(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keys and fetched XML to a text table, the three layers and the outcome rows.

    Under ``out_dir`` (default a new folder under the checkpoint root) lie ``raw``, each
    key's chosen payload, to which a rerun adds those of new keys, and a versioned store of
    ``texts``, ``sections``, ``entities``, ``sentences`` (layers in folders by set and type)
    and ``outcomes``.  All appear at once, so a document has all of its layers or none, and
    whoever reads during a rerun sees the corpus before it.  Returns the outcome rows.
    """
    out = out_dir or work_dir(spark, "corpus")
    keys = _keys(spark, data_dir)
    raw_path = os.path.join(out, "raw")
    landed = read_if_written(spark, raw_path)
    # Only keys whose payload has not landed yet are fetched; landed payloads are never replaced.
    missing = keys if landed is None else keys.join(landed, "doc_id", "left_anti")
    chosen = pick_current(_fetches(spark, data_dir), keep_xml=True).join(missing, "doc_id", "left_semi")
    chosen.select("doc_id", "fetch_id", "fetched_at", "xml").write.mode("append").parquet(raw_path)
    raw = spark.read.parquet(raw_path).join(keys, "doc_id", "left_semi")
    # parse each payload once for all outputs; a lost cached partition is recomputed from the landed raw table
    parsed = bioc.parse_bioc(raw.withColumn("http_status", F.lit(200))).drop("xml").persist(StorageLevel.MEMORY_AND_DISK)
    tables = corpus_tables(parsed)
    publish(spark, out, tables | {"outcomes": corpus_outcomes(keys, parsed)}, folders=SPAN_FOLDERS)
    parsed.unpersist()
    return read_table(spark, out, "outcomes")


def corpus_tables(parsed: DataFrame) -> dict[str, DataFrame]:
    """The texts of parsed documents and their three layers."""
    texts = bioc.document_text(parsed)
    return {
        "texts": texts,
        "sections": bioc.section_annotations(parsed).select(*STORED),
        "entities": bioc.entity_annotations(parsed).select(*STORED),
        "sentences": sentence_spans(texts).select(*STORED),
    }


def write_documents(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each document's current payload and its text, null if the payload is rejected, as a stored table.

    Documents that ``out_dir`` (default a new folder under the checkpoint root) holds already
    are replaced if they are written again, and stay otherwise.  Returns the rows stored there.
    """
    out = out_dir or work_dir(spark, "documents")
    parsed = parsed_current(_fetches(spark, data_dir))
    # The XML of a rejected payload is kept; only its text is missing.
    text = bioc.plain_text()
    store_documents(parsed.select("doc_id", "xml", F.when(F.col("parse_ok"), text).alias("text")), out)
    return read_table(spark, out, "documents")


def stage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed, succeeded and failed totals per ingestion stage, over the build's outcome rows."""
    keys = _keys(spark, data_dir)
    parsed = parsed_current(_fetches(spark, data_dir).join(keys, "doc_id", "left_semi"))
    outcomes = corpus_outcomes(keys, parsed)
    order = F.array_position(F.array(*[F.lit(s) for s in STAGES]), F.col("stage"))
    return outcomes.groupBy("stage").agg(
        F.count(F.lit(1)).cast("bigint").alias("processed"),
        F.count_if(F.col("status") == "S").cast("bigint").alias("succeeded"),
        F.count_if(F.col("status") == "F").cast("bigint").alias("failed"),
    ).orderBy(order)


def unfetched_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested keys without a usable fetch: never fetched or failed, attempts and last error."""
    keys = _keys(spark, data_dir)
    tried = latest_attempt(_fetches(spark, data_dir))
    k = keys.join(tried, "doc_id", "left").where(F.coalesce(F.col("_ok"), F.lit(0)) == 0)
    return k.select(
        "doc_id",
        F.when(F.col("attempts").isNull(), "never_fetched").otherwise("failed").alias("reason"),
        F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
        "last_error",
    )


def landing_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC fetch day: fetches, fetches landing over a day late, and the largest lag in seconds."""
    rows = _fetches(spark, data_dir).dropDuplicates(["fetch_id"])
    micros_per_day = 86_400_000_000
    day = F.date_from_unix_date(F.floor(F.unix_micros("fetched_at") / F.lit(micros_per_day)).cast("int"))
    lag = F.floor((F.unix_micros("landed_at") - F.unix_micros("fetched_at")) / F.lit(1_000_000)).cast("bigint")
    return rows.select(day.alias("day"), lag.alias("lag")).groupBy("day").agg(
        F.count(F.lit(1)).cast("bigint").alias("fetches"),
        F.count_if(F.col("lag") > 86400).cast("bigint").alias("late"),
        F.max("lag").cast("bigint").alias("max_lag_seconds"),
    )


def refetch_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For documents both stored and newly fetched: mentions added and removed, and text change."""
    parsed = parsed_current(_fetches(spark, data_dir))
    new_text = bioc.document_text(parsed).withColumnRenamed("text", "new_text")
    new_ents = bioc.entity_annotations(parsed)
    stored_ents = load(spark, data_dir, "entity_spans")
    stored_text = load(spark, data_dir, "doc_texts").select("doc_id", F.col("text").alias("old_text"))
    stored_docs = stored_ents.select("doc_id").unionByName(stored_text.select("doc_id")).distinct()
    docs = new_text.join(stored_docs, "doc_id", "left_semi")

    def mention_set(df, flag):
        return df.join(docs.select("doc_id"), "doc_id", "left_semi").select(
            "doc_id", "annot_type", "start_offset", "end_offset", property_value("other", "identifier").alias("identifier")
        ).distinct().withColumn(flag, F.lit(1))

    key = ["doc_id", "annot_type", "start_offset", "end_offset", "identifier"]
    both = mention_set(new_ents, "_n").join(mention_set(stored_ents, "_o"), key, "full_outer")
    counts = both.groupBy("doc_id").agg(
        F.count_if(F.col("_n").isNotNull() & F.col("_o").isNull()).alias("added"),
        F.count_if(F.col("_o").isNotNull() & F.col("_n").isNull()).alias("removed"),
    )
    out = docs.join(counts, "doc_id", "left").join(stored_text, "doc_id", "left")
    return out.select(
        "doc_id",
        F.coalesce(F.col("added"), F.lit(0)).cast("bigint").alias("added"),
        F.coalesce(F.col("removed"), F.lit(0)).cast("bigint").alias("removed"),
        F.when(F.col("old_text").isNull() | F.col("new_text").isNull(), F.lit(None).cast("boolean"))
        .otherwise(F.col("old_text") != F.col("new_text")).alias("text_changed"),
    )


def upsert_corpus(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge newly fetched documents into the stored corpus, replacing each refetched document whole.

    ``out_dir`` (default a new folder under the checkpoint root) holds the corpus as a
    versioned store of texts and layers; the given tables are its first version.
    Texts and all layers of the new documents are replaced at once, so no reader sees a
    document half replaced, and merging the same fetches again gives the same rows.  Returns
    the merged entity layer.
    """
    out = out_dir or work_dir(spark, "upsert")
    if not open_version(spark, out):
        layers = {"sections": "section_spans", "entities": "entity_spans", "sentences": "sentence_spans"}
        stored = {name: load(spark, data_dir, table).select(*STORED) for name, table in layers.items()}
        publish(spark, out, stored | {"texts": load(spark, data_dir, "doc_texts").select("doc_id", "text")}, folders=SPAN_FOLDERS)
    parsed = parsed_current(_fetches(spark, data_dir)).drop("xml").persist(StorageLevel.MEMORY_AND_DISK)
    publish(spark, out, corpus_tables(parsed), bioc.usable(parsed))
    parsed.unpersist()
    return read_table(spark, out, "entities")


__all__ = [
    "build_corpus", "current_fetches", "document_history", "extract_document_text", "extract_entity_spans", "extract_section_spans",
    "key_list_report", "landing_lag_report", "parse_fetches", "passage_offset_check", "read_keys", "refetch_changes",
    "stage_audit", "unfetched_keys", "upsert_corpus", "write_documents",
]


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over views named after the tables.

READ_KEYS_SQL = r"""
SELECT DISTINCT k AS doc_id FROM (
  SELECT regexp_replace(raw_key, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS k FROM key_lines) WHERE k <> ''
"""

KEY_LIST_REPORT_SQL = r"""
WITH r AS (SELECT DISTINCT list_name, line_no, regexp_replace(raw_key, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS k FROM key_lines)
SELECT list_name, count(DISTINCT line_no) AS lines,
  count(DISTINCT line_no) FILTER (WHERE k = '') AS blank,
  count(DISTINCT line_no) FILTER (WHERE k <> '' AND NOT regexp_full_match(k, '[0-9]+')) AS malformed,
  count(DISTINCT k) FILTER (WHERE k <> '') AS distinct_keys,
  count(DISTINCT line_no) FILTER (WHERE k <> '') - count(DISTINCT k) FILTER (WHERE k <> '') AS repeated
FROM r GROUP BY list_name
"""

CURRENT_FETCHES_SQL = """
WITH ok AS (SELECT DISTINCT fetch_id, doc_id, fetched_at FROM bioc_fetches WHERE http_status = 200 AND xml IS NOT NULL AND xml <> ''),
best AS (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY fetched_at DESC, fetch_id DESC) AS rn FROM ok),
n AS (SELECT doc_id, count(DISTINCT fetch_id) AS n_fetches FROM bioc_fetches GROUP BY doc_id)
SELECT b.doc_id, b.fetch_id, b.fetched_at, n.n_fetches FROM best b JOIN n USING (doc_id) WHERE rn = 1
"""

UNFETCHED_KEYS_SQL = r"""
WITH keys AS (SELECT DISTINCT k AS doc_id FROM (
  SELECT regexp_replace(raw_key, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS k FROM key_lines) WHERE k <> ''),
f AS (SELECT DISTINCT * FROM bioc_fetches),
last AS (SELECT doc_id, error, row_number() OVER (PARTITION BY doc_id ORDER BY fetched_at DESC, fetch_id DESC) AS rn FROM f),
agg AS (SELECT doc_id, count(DISTINCT fetch_id) AS attempts,
  bool_or(http_status = 200 AND xml IS NOT NULL AND xml <> '') AS ok FROM f GROUP BY doc_id)
SELECT k.doc_id, CASE WHEN agg.doc_id IS NULL THEN 'never_fetched' ELSE 'failed' END AS reason,
  coalesce(agg.attempts, 0) AS attempts, last.error AS last_error
FROM keys k LEFT JOIN agg USING (doc_id) LEFT JOIN last ON last.doc_id = k.doc_id AND last.rn = 1
WHERE coalesce(agg.ok, false) = false
"""

LANDING_LAG_REPORT_SQL = """
WITH f AS (SELECT DISTINCT fetch_id, fetched_at, landed_at FROM bioc_fetches),
l AS (SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS day,
  CAST(floor((epoch_us(landed_at) - epoch_us(fetched_at)) / 1000000.0) AS BIGINT) AS lag FROM f)
SELECT day, count(*) AS fetches, count(*) FILTER (WHERE lag > 86400) AS late, max(lag) AS max_lag_seconds FROM l GROUP BY day
"""
