"""Table access and parameter resolution shared by the jobs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanscope.functions.properties import property_value
from spanscope.schema import STORED
from spanscope.tables import load


def sections(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "section_spans").select(*STORED)


def entities(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "entity_spans").select(*STORED)


def sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "sentence_spans").select(*STORED)


def texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "doc_texts").select("doc_id", "text")


def with_identifier(df: DataFrame, name: str = "identifier") -> DataFrame:
    return df.withColumn(name, property_value("other", "identifier"))


def most_mentioned(ents: DataFrame, annot_type: str = "gene", n: int = 2) -> list[str]:
    """The ``n`` most mentioned non-empty identifiers of a type, ties to the smaller id.

    Used as the default anchors of the co-occurrence reports.  The lookup returns
    ``n`` values to the driver; the ranking itself is a distributed aggregation.
    """
    ident = property_value("other", "identifier")
    top = (
        ents.where(F.col("annot_type") == annot_type)
        .select(ident.alias("identifier"))
        .where(F.col("identifier").isNotNull() & (F.col("identifier") != ""))
        .groupBy("identifier").count()
        .orderBy(F.desc("count"), F.asc("identifier"))
        .limit(n)
    )
    return [r["identifier"] for r in top.collect()]


def anchor_ids(ents: DataFrame, ids: Iterable[str] | None) -> list[str]:
    """The given anchor ids, or by default the two most mentioned genes."""
    return [str(i) for i in ids] if ids is not None else most_mentioned(ents)


def document_years(secs: DataFrame) -> DataFrame:
    """``(doc_id, year)`` from each document's ``document`` section span.

    ``year`` is the decoded property: ``''`` when empty, null when absent.  Copies of
    a document span are one row.
    """
    return (
        secs.where(F.col("annot_type") == "document")
        .select("doc_id", property_value("other", "year").alias("year"))
        .dropDuplicates(["doc_id"])
    )
