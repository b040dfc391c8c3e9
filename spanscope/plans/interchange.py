"""Caret-file import and export, file status per key, and the partitioned span store."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanscope.plans.common import entities, sections, sentences
from spanscope.schema import STORED
from spanscope.sources import caret
from spanscope.sources.keys import read_keys
from spanscope.sources.store import read_annotations, write_annotations
from spanscope.tables import load, work_dir

LAYERS = ["scnlp", "pubtator"]


def import_caret_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the newest caret file of each path into stored rows; bad lines go to a rejects table.

    Writes ``rejects`` (file, line number, line, reason) and the accepted rows as a
    span store partitioned by set and type under ``out_dir`` (default a new folder
    under the checkpoint root), and returns the accepted rows read back.
    """
    out = out_dir or work_dir(spark, "caret-import")
    files = caret.latest_files(load(spark, data_dir, "caret_files"))
    accepted, rejects = caret.import_caret(files)
    rejects.write.mode("overwrite").parquet(os.path.join(out, "rejects"))
    write_annotations(accepted, os.path.join(out, "store"), mode="overwrite")
    return read_annotations(spark, os.path.join(out, "store"))


def export_caret(spark: SparkSession, data_dir: str) -> DataFrame:
    """The entity layer as one caret payload per document."""
    return caret.export_caret(entities(spark, data_dir))


def requested_file_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per requested key and layer: whether its newest annotation file is missing, empty, aborted or present."""
    keys = read_keys(load(spark, data_dir, "key_lines"))
    raw = load(spark, data_dir, "caret_files").select("doc_id", "layer", "modified_at", "payload")
    order = F.struct("modified_at", "payload")
    newest = raw.groupBy("doc_id", "layer").agg(F.max_by("payload", order).alias("payload"))
    wanted = keys.select("doc_id", F.explode(F.array(*[F.lit(x) for x in LAYERS])).alias("layer"))
    j = wanted.join(newest, ["doc_id", "layer"], "left")
    p = F.col("payload")
    status = F.when(p.isNull(), "missing").when(F.length(p) == 0, "empty").when(p.startswith("***"), "aborted").otherwise("present")
    return j.select("doc_id", "layer", status.alias("status"), F.when(status == "present", caret.count_lines(p)).alias("n_lines"))


def write_annotation_store(spark: SparkSession, data_dir: str, path: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Store the three layers as one span store partitioned by set and type; return the rows written.

    The default mode fails when ``path`` exists; ``mode='overwrite'`` replaces it.
    """
    target = path or os.path.join(work_dir(spark, "store"), "spans")
    layers = sections(spark, data_dir).unionByName(entities(spark, data_dir)).unionByName(sentences(spark, data_dir))
    write_annotations(layers, target, mode=mode)
    return read_annotations(spark, target).select(*STORED)


# ---------------------------------------------------------------- reference SQL
# DuckDB statement over views named after the tables.

REQUESTED_FILE_STATUS_SQL = r"""
WITH keys AS (SELECT DISTINCT k AS doc_id FROM (
  SELECT regexp_replace(raw_key, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS k FROM key_lines) WHERE k <> ''),
wanted AS (SELECT doc_id, layer FROM keys, (VALUES ('scnlp'), ('pubtator')) v(layer)),
newest AS (SELECT doc_id, layer, payload, row_number() OVER (PARTITION BY doc_id, layer ORDER BY modified_at DESC, payload DESC) AS rn FROM caret_files)
SELECT w.doc_id, w.layer,
  CASE WHEN n.payload IS NULL THEN 'missing' WHEN n.payload = '' THEN 'empty' WHEN starts_with(n.payload, '***') THEN 'aborted' ELSE 'present' END AS status,
  CASE WHEN n.payload <> '' AND NOT starts_with(n.payload, '***')
    THEN len(list_filter(string_split(n.payload, chr(10)), lambda l: regexp_replace(l, '\r$', '') <> '')) END AS n_lines
FROM wanted w LEFT JOIN newest n ON n.doc_id = w.doc_id AND n.layer = w.layer AND n.rn = 1
"""
