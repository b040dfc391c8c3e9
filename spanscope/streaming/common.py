"""Stream sources and the per-epoch sink shared by the incremental jobs."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from spanscope.tables import read_if_written

FETCH_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("doc_id", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("error", T.StringType()),
        T.StructField("xml", T.StringType()),
    ]
)

CARET_FILE_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("layer", T.StringType()),
        T.StructField("doc_id", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)


def parquet_stream(spark: SparkSession, folder: str, schema: T.StructType, files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files landing in ``folder`` as a stream, oldest files first."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.parquet(folder)


def epoch_writer(out_dir: str, write: Callable[[DataFrame, int, str], None]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that hands each batch its own ``epoch=N`` folder name."""

    def run(batch: DataFrame, epoch_id: int) -> None:
        write(batch, epoch_id, f"epoch={epoch_id}")

    return run


def write_epoch(df: DataFrame, out_dir: str, table: str, epoch: str) -> None:
    """Write one batch's rows of ``table``, replacing that epoch's earlier attempt."""
    df.write.mode("overwrite").parquet(os.path.join(out_dir, table, epoch))


def read_log(spark: SparkSession, out_dir: str, table: str, schema: str) -> DataFrame:
    """All epochs of a log table, or an empty frame before the first batch."""
    path = os.path.join(out_dir, table)
    log = read_if_written(spark, path)
    return spark.createDataFrame([], schema + ", epoch int") if log is None else log


def latest_epoch(spark: SparkSession, out_dir: str, table: str, schema: str) -> DataFrame:
    """The rows of the newest epoch of a table rewritten whole every batch."""
    from pyspark.sql import functions as F

    log = read_log(spark, out_dir, table, schema)
    last = log.agg(F.max("epoch")).first()[0]
    return log.where(F.col("epoch") == last).drop("epoch") if last is not None else log.drop("epoch")
