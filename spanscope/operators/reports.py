"""Aggregations and ordered previews over span rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spanscope.functions.properties import property_value
from spanscope.schema import IDENTITY


def count_annotations(annots: DataFrame, by: Iterable[str] = ()) -> DataFrame:
    """Rows per group, or the size of the whole input when ``by`` is empty."""
    by = list(by)
    return annots.groupBy(*by).count() if by else annots.agg(F.count(F.lit(1)).alias("count"))


def entity_frequencies(annots: DataFrame, key: str = "identifier", label: str = "orig") -> DataFrame:
    """Per decoded ``key``: its sorted distinct ``label`` values and its number of rows.

    Every input row counts, exact copies included.  Rows without the key form one
    null group whose count is 0, as ``count`` skips nulls.
    """
    return (
        annots.select(property_value("other", key).alias(key), property_value("other", label).alias(label))
        .groupBy(key)
        .agg(F.array_sort(F.collect_set(label)).alias("labels"), F.count(key).alias("count"))
    )


def property_histogram(annots: DataFrame, name: str) -> DataFrame:
    """Rows per value of a decoded property, null and ``''`` included."""
    return annots.select(property_value("other", name).alias(name)).groupBy(name).count()


def top_k(report: DataFrame, k: int = 5, count: str = "count", key: str = "identifier") -> DataFrame:
    """The ``k`` largest groups, ties to the smaller key."""
    return report.orderBy(F.desc(count), F.asc_nulls_last(key)).limit(k)


def first_n(df: DataFrame, n: int = 5, by: Iterable[str] | None = None) -> DataFrame:
    """The first ``n`` rows in ascending order of ``by`` (default the span identity)."""
    cols = list(by) if by is not None else [c for c in IDENTITY if c in df.columns]
    return df.orderBy(*[F.asc_nulls_first(c) for c in cols]).limit(n)


def top_k_per_group(df: DataFrame, group: str, count: str, key: str, k: int, salt_buckets: int = 64) -> DataFrame:
    """The ``k`` rows with the largest ``count`` within each ``group``, ranked from 1.

    Ties go to the smaller ``key``.  Ranking runs in two rounds: first within
    ``salt_buckets`` hash slices of each group, keeping each slice's top ``k``, then
    over those survivors.  The global top ``k`` of a group is always among its
    slices' top ``k``, so the result is exact, and no task sorts a whole large group.
    """
    order = [F.desc(count), F.asc(key)]
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(key), F.lit(salt_buckets)))
    w1 = Window.partitionBy(group, "_salt").orderBy(*order)
    first = salted.withColumn("_r1", F.row_number().over(w1)).where(F.col("_r1") <= k).drop("_r1", "_salt")
    w2 = Window.partitionBy(group).orderBy(*order)
    return first.withColumn("rank", F.row_number().over(w2)).where(F.col("rank") <= k)
