"""Annotation files imported as they arrive; a newer file replaces the older one of its path.

Every batch appends under its epoch the file versions it saw (path and
modification time, and whether the payload was skipped), the accepted rows of
each version and the rejected lines.  The current rows are a view: per path only
the newest version counts, so rows of a replaced file disappear, and a skipped
newest file leaves its path with no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spanscope.schema import STORED
from spanscope.sources import caret
from spanscope.streaming.common import epoch_writer, read_log, write_epoch

VERSION_SCHEMA = "file_path string, modified_at timestamp"
ROW_SCHEMA = "file_path string, modified_at timestamp, doc_id string, annot_set string, annot_type string, start_offset bigint, end_offset bigint, annot_id bigint, other string"


def start_caret_import(files: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Start importing caret files into the versioned row log under ``out_dir``."""

    def write(batch, epoch_id, epoch):
        versions = batch.dropDuplicates(["file_path", "modified_at"]).persist()
        lines = caret.parse_lines(caret.split_lines(caret.drop_aborted(versions.select("file_path", "modified_at", "doc_id", "payload"))))
        write_epoch(lines.where(F.col("reason").isNull()).select("file_path", "modified_at", *STORED), out_dir, "rows", epoch)
        write_epoch(lines.where(F.col("reason").isNotNull()).select("file_path", "modified_at", "doc_id", "line_no", "line", "reason"), out_dir, "rejects", epoch)
        # Last, so that nobody sees a version before its rows.
        write_epoch(versions.select("file_path", "modified_at"), out_dir, "versions", epoch)
        versions.unpersist()

    return (
        files.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(epoch_writer(out_dir, write))
        .start()
    )


def current_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Stored rows of the newest version of every file path."""
    v = read_log(spark, out_dir, "versions", VERSION_SCHEMA)
    newest = v.groupBy("file_path").agg(F.max("modified_at").alias("modified_at"))
    rows = read_log(spark, out_dir, "rows", ROW_SCHEMA)
    first_epoch = rows.groupBy("file_path", "modified_at").agg(F.min("epoch").alias("epoch"))
    rows = rows.join(first_epoch, ["file_path", "modified_at", "epoch"])
    return rows.join(newest, ["file_path", "modified_at"]).select(*STORED)
