"""Fetch outcomes per hour of fetch time, updated as fetch rows land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spanscope.streaming.common import epoch_writer, latest_epoch, write_epoch

RESULT_SCHEMA = "hour timestamp, fetches bigint, succeeded bigint, failed bigint"
MICROS_PER_HOUR = 3_600_000_000


def hour_of(ts) -> F.Column:
    """``ts`` truncated to the hour in UTC, whatever the session time zone."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))


def start_hourly_outcomes(fetches: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Start counting fetches, successes and failures per fetch hour.

    Each fetch id counts once, however late a row or its redelivered copy lands: the
    state keeps every fetch id and one count per hour.  Each batch writes the full
    table under its epoch; the newest epoch is the current result.
    """
    rows = fetches.dropDuplicates(["fetch_id"])
    ok = (F.col("http_status") == 200) & F.col("xml").isNotNull() & (F.length("xml") > 0)
    counts = rows.groupBy(hour_of(F.col("fetched_at")).alias("hour")).agg(
        F.count(F.lit(1)).alias("fetches"), F.count_if(ok).alias("succeeded")
    )

    def write(batch, epoch_id, epoch):
        out = batch.select("hour", F.col("fetches").cast("bigint"), F.col("succeeded").cast("bigint"),
                           (F.col("fetches") - F.col("succeeded")).cast("bigint").alias("failed"))
        write_epoch(out, out_dir, "hourly", epoch)

    return (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(epoch_writer(out_dir, write))
        .start()
    )


def hourly_outcomes(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current hourly table written by ``start_hourly_outcomes``."""
    return latest_epoch(spark, out_dir, "hourly", RESULT_SCHEMA)
