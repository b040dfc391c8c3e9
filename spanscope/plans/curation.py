"""Jobs for those who curate the layers: missing identifiers, repairs, and the work of several annotation tools."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spanscope.functions.properties import decode_properties, percent_encode, property_value
from spanscope.operators.context import hydrate
from spanscope.operators.sentences import sentence_spans
from spanscope.operators.spans import misfit
from spanscope.plans.common import entities, texts
from spanscope.plans.ingest import parsed_current
from spanscope.schema import STORED
from spanscope.sources import bioc, caret
from spanscope.tables import load, work_dir

#: What makes a mention the same in two annotation sources.
MENTION = ["doc_id", "annot_type", "start_offset", "end_offset", "identifier"]


def propose_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """An identifier for each mention without one: what most mentions of the same form and type have.

    Forms are compared without regard to case.  ``support`` counts the mentions with the
    proposed identifier and ``evidence`` all that have one; ties go to the smaller identifier.
    A mention whose form occurs nowhere else with an identifier stays without proposal.
    """
    decoded = {name: property_value("other", name) for name in ("orig", "identifier")}
    rows = entities(spark, data_dir).distinct().withColumns(decoded).withColumn("form", F.lower("orig"))
    known = F.coalesce(F.col("identifier") != "", F.lit(False))
    # Counted before forms meet, so that a frequent form is a few rows.
    votes = rows.where(known).groupBy("annot_type", "form", "identifier").agg(F.count("*").alias("n"))
    won = votes.groupBy("annot_type", "form").agg(
        F.min(F.struct((-F.col("n")).alias("order"), "identifier")).alias("best"), F.sum("n").alias("evidence")
    )
    return rows.where(~known).join(won, ["annot_type", "form"], "left").select(
        "doc_id", "annot_id", "annot_type", "start_offset", "end_offset", "orig",
        F.col("best.identifier").alias("proposed"),
        F.coalesce(-F.col("best.order"), F.lit(0)).alias("support"),
        F.coalesce("evidence", F.lit(0)).alias("evidence"),
    )


def agreement(found: DataFrame, expected: DataFrame) -> DataFrame:
    """How well the mentions ``found`` match those ``expected``, for each type on either side.

    Both hold stored rows; repeats count once, and a missing identifier equals an empty one.
    Precision and recall are null where there is nothing to divide by.
    """

    def mentions(rows: DataFrame, side: str) -> DataFrame:
        identifier = F.coalesce(property_value("other", "identifier"), F.lit(""))
        return rows.withColumn("identifier", identifier).select(*MENTION, F.lit(side).alias("side"))

    both = mentions(found, "found").unionByName(mentions(expected, "expected"))
    sides = both.groupBy(*MENTION).agg(F.min("side").alias("first"), F.max("side").alias("last"))
    counts = sides.groupBy("annot_type").agg(
        F.count_if(F.col("first") != F.col("last")).alias("matched"),
        F.count_if((F.col("first") == "found") & (F.col("last") == "found")).alias("only_found"),
        F.count_if((F.col("first") == "expected") & (F.col("last") == "expected")).alias("only_expected"),
    )
    share = lambda other: F.try_divide(F.col("matched"), F.col("matched") + F.col(other))
    return counts.withColumns({"precision": share("only_found"), "recall": share("only_expected")})


def evaluate_annotation_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agreement of other tools' entity files with the mentions in the fetched XML, for each entity type.

    Only documents with both count: a parsed current fetch, and a file that is neither empty
    nor aborted in its newest version.
    """
    files = caret.drop_aborted(newest_files(spark, data_dir, "pubtator"))
    parsed, documents = parsed_texts(spark, data_dir, "evaluation")
    accepted, _ = caret.import_caret(files.join(documents, "doc_id", "left_semi"))
    expected = bioc.entity_annotations(parsed).join(files, "doc_id", "left_semi")
    rows = agreement(accepted, expected)
    return rows.withColumnsRenamed({"only_found": "only_file", "only_expected": "only_xml"})


def parsed_texts(spark: SparkSession, data_dir: str, job: str) -> tuple[DataFrame, DataFrame]:
    """The parsed current fetches, written once for all uses, and the text of each usable one."""
    path = f"{work_dir(spark, job)}/parsed"
    parsed_current(load(spark, data_dir, "bioc_fetches")).drop("xml").write.parquet(path)
    parsed = spark.read.parquet(path)
    return parsed, bioc.document_text(parsed)


def newest_files(spark: SparkSession, data_dir: str, layer: str) -> DataFrame:
    return caret.latest_files(load(spark, data_dir, "caret_files").where(F.col("layer") == layer))


def merge_entity_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mentions of the fetched XML and of other tools' files as one layer that names their sources.

    Mentions of a span with equal identifiers are one row, with all its types and sources.  A
    mention without identifier goes if its span has one with an identifier.
    """
    parsed, documents = parsed_texts(spark, data_dir, "merged-entities")
    accepted, _ = caret.import_caret(newest_files(spark, data_dir, "pubtator").join(documents, "doc_id", "left_semi"))
    sides = {"xml": bioc.entity_annotations(parsed).select(*STORED), "file": accepted}
    both = reduce(DataFrame.unionByName, (rows.withColumn("source", F.lit(name)) for name, rows in sides.items()))
    span = ["doc_id", "start_offset", "end_offset"]
    merged = both.withColumn("identifier", F.coalesce(property_value("other", "identifier"), F.lit("")))
    merged = merged.groupBy(*span, "identifier").agg(
        F.array_sort(F.collect_set("annot_type")).alias("types"), F.array_sort(F.collect_set("source")).alias("sources")
    )
    named = F.max("identifier").over(Window.partitionBy(*span)) != ""
    merged = merged.withColumn("named", named).where("identifier != '' or not named").drop("named")
    return hydrate(merged, documents)


def complete_sentence_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sentences of every fetched document: another tool's where its file is sound, rule-based ones elsewhere.

    A file is sound if it was not aborted and all its lines can be read.  ``source`` is
    ``tool`` or ``rule``, the same for all sentences of a document.
    """
    _, documents = parsed_texts(spark, data_dir, "sentence-layer")
    accepted, rejects = caret.import_caret(newest_files(spark, data_dir, "scnlp").join(documents, "doc_id", "left_semi"))
    sound = accepted.join(rejects, "doc_id", "left_anti").distinct()
    ruled = sentence_spans(documents.join(sound, "doc_id", "left_anti")).select(*STORED)
    return sound.withColumn("source", F.lit("tool")).unionByName(ruled.withColumn("source", F.lit("rule")))


def repair_entity_layer(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """The entity layer without repeats and misfits, its attributes complete and encoded anew.

    Attributes come in the order ``orig``, ``identifier``, others by name.  A missing surface form is
    taken from the text.  Spans that don't fit their text are written with their problem to
    ``quarantine`` (default a new folder under the checkpoint root); spans of documents without
    text stay.
    """
    text = texts(spark, data_dir).dropDuplicates(["doc_id"])
    rows = hydrate(entities(spark, data_dir).distinct(), text.select("doc_id", "text"), "covered")
    rows = rows.join(text.select("doc_id", F.length("text").alias("length")), "doc_id", "left")
    rows = rows.withColumn("problem", misfit(F.col("length")))
    bad = F.col("problem").isNotNull() & (F.col("problem") != "no_text")
    rows.where(bad).select(*STORED, "problem").write.parquet(quarantine or f"{work_dir(spark, 'misfits')}/entities")

    found = decode_properties("other")
    pair = lambda name, value: F.concat(name, F.lit("="), percent_encode(value))
    others = F.array_sort(F.map_entries(F.map_filter(found, lambda name, _: ~name.isin("orig", "identifier"))))
    rebuilt = F.concat_ws(
        "&",
        pair(F.lit("orig"), F.coalesce(found["orig"], "covered")),
        pair(F.lit("identifier"), F.coalesce(found["identifier"], F.lit(""))),
        F.transform(others, lambda entry: pair(entry["key"], entry["value"])),
    )
    return rows.where(~bad).withColumn("other", rebuilt).select(*STORED)


# ---------------------------------------------------------------- reference SQL
# DuckDB statement over views named after the tables.

PROPOSE_IDENTIFIERS_SQL = """
WITH m AS (
  SELECT *, url_decode(substr(list_filter(string_split(other, '&'), lambda x: starts_with(x, 'orig='))[-1], 6)) AS orig,
    url_decode(substr(list_filter(string_split(other, '&'), lambda x: starts_with(x, 'identifier='))[-1], 12)) AS identifier
  FROM (SELECT DISTINCT * FROM entity_spans)
),
v AS (SELECT annot_type, lower(orig) AS form, identifier, count(*) AS n FROM m WHERE identifier <> '' AND orig IS NOT NULL GROUP BY ALL),
w AS (SELECT *, row_number() OVER (PARTITION BY annot_type, form ORDER BY n DESC, identifier) AS place, sum(n) OVER (PARTITION BY annot_type, form) AS total FROM v)
SELECT m.doc_id, m.annot_id, m.annot_type, m.start_offset, m.end_offset, m.orig, w.identifier AS proposed,
  coalesce(w.n, 0) AS support, coalesce(w.total, 0) AS evidence
FROM m LEFT JOIN w ON w.annot_type = m.annot_type AND w.form = lower(m.orig) AND w.place = 1
WHERE m.identifier IS NULL OR m.identifier = ''
"""
