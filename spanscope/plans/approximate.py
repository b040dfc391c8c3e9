"""Fast estimates: document frequency, heavy hitters and text-length quantiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanscope.functions.properties import property_value
from spanscope.functions.text import char_count
from spanscope.plans.common import entities, texts


def approx_document_frequency(spark: SparkSession, data_dir: str, log_registers: int = 14) -> DataFrame:
    """Estimated documents per identifier from HyperLogLog sketches merged map-side.

    The default of 2^14 registers gives a relative standard deviation under 1%.  A sketch
    starts as a short list of hashes, so rare identifiers take little room and their counts
    are nearly exact.
    """
    rows = entities(spark, data_dir).select("doc_id", property_value("other", "identifier").alias("identifier"))
    return rows.where(F.col("identifier").isNotNull()).groupBy("identifier").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("doc_id", F.lit(log_registers))).cast("double").alias("est_documents")
    )


def approx_top_identifiers(spark: SparkSession, data_dir: str, phi: float = 0.005) -> DataFrame:
    """Identifiers holding at least a ``phi`` share of all mentions with a known identifier.

    Counts are combined map-side per identifier, so the pass is one aggregation
    whose shuffle carries one row per identifier and partition; the threshold is
    applied against the total, a single number read back from the same counts.  Counts are exact, which
    meets every error bound an estimate would have to.
    """
    counts = (
        entities(spark, data_dir)
        .select(property_value("other", "identifier").alias("identifier"))
        .where(F.col("identifier").isNotNull())
        .groupBy("identifier")
        .agg(F.count(F.lit(1)).alias("est_count"))
    )
    total = counts.agg(F.sum("est_count")).first()[0] or 0
    return counts.where(F.col("est_count") >= F.lit(phi * total)).select("identifier", F.col("est_count").cast("bigint"))


def approx_length_quantiles(spark: SparkSession, data_dir: str, probabilities: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of text length in code points; rank error at most ``1/accuracy``."""
    probs = [float(p) for p in probabilities]
    q = texts(spark, data_dir).select(char_count("text").alias("n")).agg(
        F.percentile_approx("n", probs, accuracy).alias("qs")
    )
    return q.select(F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("q"), F.col("qs").alias("length"))).alias("z")).select(
        F.col("z.q").cast("double").alias("q"), F.col("z.length").cast("bigint").alias("length")
    )
