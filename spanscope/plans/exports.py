"""The corpus in formats that other tools load: search records and annotated text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanscope.functions.properties import property_value
from spanscope.functions.text import covered_text
from spanscope.plans.common import entities, sections, texts
from spanscope.tables import work_dir


def section_span(kind: str) -> Column:
    """The offsets of a document's section of type ``kind``, null without one; an aggregate over its sections."""
    return F.min(F.when(F.col("annot_type") == kind, F.struct("start_offset", "end_offset")))


def search_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title, abstract, year and entity facets of every document that any table knows.

    A facet is an entity type and an identifier, joined by a colon.  Title and abstract are
    null without text or span.
    """
    spans = sections(spark, data_dir).groupBy("doc_id").agg(
        section_span("title").alias("title_span"),
        section_span("abstract").alias("abstract_span"),
        F.max(F.when(F.col("annot_type") == "document", property_value("other", "year"))).alias("year"),
    )
    identifier = property_value("other", "identifier")
    facet = F.when(identifier != "", F.concat("annot_type", F.lit(":"), identifier))
    facets = entities(spark, data_dir).groupBy("doc_id").agg(F.array_sort(F.collect_set(facet)).alias("facets"))

    def part(name: str) -> Column:
        span = F.col(f"{name}_span")
        return F.when(span.isNotNull(), covered_text("text", span["start_offset"], span["end_offset"])).alias(name)

    whole = texts(spark, data_dir).dropDuplicates(["doc_id"]).join(spans, "doc_id", "full").join(facets, "doc_id", "full")
    return whole.select("doc_id", part("title"), part("abstract"), "year", F.coalesce("facets", F.array().cast("array<string>")).alias("facets"))


def export_search_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the search records as JSON, one object on each line, and return them as written.

    Files lie in ``out_dir``, which must not exist yet; by default it is a new folder under
    the checkpoint root.  Null fields are written as ``null``.
    """
    records, out = search_records(spark, data_dir), out_dir or f"{work_dir(spark, 'search-records')}/records"
    records.write.json(out, ignoreNullFields=False)
    return spark.read.schema(records.schema).option("maxStringLen", 2**31 - 1).json(out)


def export_pubtator_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each text with its mentions in the PubTator format, one ``payload`` for each document.

    The title and the abstract have a line each, then every mention has one with its offsets,
    text, type and identifier.  Tabs and line breaks inside of a field become spaces, which
    leaves all offsets valid.
    """
    titles = sections(spark, data_dir).groupBy("doc_id").agg(section_span("title").alias("title"))
    # Whole rows are collected, so that only exact copies are one mention.
    mention = F.struct("start_offset", "end_offset", "annot_id", "annot_type", "annot_set", "other")
    mentions = entities(spark, data_dir).groupBy("doc_id").agg(F.array_sort(F.collect_set(mention)).alias("mentions"))
    docs = texts(spark, data_dir).join(titles, "doc_id", "left").join(mentions, "doc_id", "left")

    text, length = F.col("text"), F.length("text").cast("long")
    plain = lambda field: F.translate(F.coalesce(field.cast("string"), F.lit("")), "\t\r\n", "   ")
    title_end = F.coalesce(F.col("title.end_offset"), length)

    def line(one: Column) -> Column:
        covered = covered_text(text, one["start_offset"], one["end_offset"])
        fields = F.col("doc_id"), one["start_offset"], one["end_offset"], covered, one["annot_type"], property_value(one["other"], "identifier")
        return F.concat_ws("\t", *map(plain, fields))

    payload = F.concat_ws(
        "\n",
        F.concat(plain(F.col("doc_id")), F.lit("|t|"), plain(covered_text(text, F.lit(0), title_end))),
        F.concat(plain(F.col("doc_id")), F.lit("|a|"), plain(covered_text(text, title_end + 1, length))),
        F.transform("mentions", line),
    )
    return docs.select("doc_id", payload.alias("payload"))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over views named after the tables.

EXPORT_SEARCH_RECORDS_SQL = """
WITH t AS (SELECT DISTINCT doc_id, text FROM doc_texts),
s AS (SELECT DISTINCT * FROM section_spans),
e AS (
  SELECT DISTINCT doc_id, annot_type,
    url_decode(substr(list_filter(string_split(other, '&'), lambda x: starts_with(x, 'identifier='))[-1], 12)) AS identifier
  FROM entity_spans
),
part AS (
  SELECT s.doc_id, s.annot_type,
    substr(text, greatest(s.start_offset, 0) + 1, greatest(least(s.end_offset, length(text)) - greatest(s.start_offset, 0), 0)) AS covered
  FROM s JOIN t USING (doc_id)
),
year AS (
  SELECT doc_id, url_decode(substr(list_filter(string_split(other, '&'), lambda x: starts_with(x, 'year='))[-1], 6)) AS year
  FROM s WHERE annot_type = 'document'
),
f AS (SELECT doc_id, list_sort(list(DISTINCT annot_type || ':' || identifier)) AS facets FROM e WHERE identifier <> '' GROUP BY doc_id),
d AS (SELECT doc_id FROM t UNION SELECT doc_id FROM s UNION SELECT doc_id FROM e)
SELECT d.doc_id, title.covered AS title, abstract.covered AS abstract, year.year, coalesce(f.facets, []) AS facets
FROM d LEFT JOIN part title ON title.doc_id = d.doc_id AND title.annot_type = 'title'
  LEFT JOIN part abstract ON abstract.doc_id = d.doc_id AND abstract.annot_type = 'abstract'
  LEFT JOIN year ON year.doc_id = d.doc_id LEFT JOIN f ON f.doc_id = d.doc_id
"""

EXPORT_PUBTATOR_TEXT_SQL = r"""
WITH title AS (SELECT doc_id, min(end_offset) AS stop FROM section_spans WHERE annot_type = 'title' GROUP BY doc_id),
t AS (SELECT d.doc_id, text, coalesce(stop, length(text)) AS stop FROM doc_texts d LEFT JOIN title USING (doc_id)),
m AS (
  SELECT e.doc_id, e.start_offset, e.end_offset, e.annot_id, concat_ws(chr(9), e.doc_id, e.start_offset, e.end_offset,
    translate(substr(text, greatest(e.start_offset, 0) + 1, greatest(least(e.end_offset, length(text)) - greatest(e.start_offset, 0), 0)), chr(9) || chr(10) || chr(13), '   '),
    e.annot_type, coalesce(url_decode(substr(list_filter(string_split(other, '&'), lambda x: starts_with(x, 'identifier='))[-1], 12)), '')) AS line
  FROM (SELECT DISTINCT * FROM entity_spans) e JOIN t USING (doc_id)
),
l AS (SELECT doc_id, chr(10) || string_agg(line, chr(10) ORDER BY start_offset, end_offset, annot_id) AS lines FROM m GROUP BY doc_id)
SELECT t.doc_id, t.doc_id || '|t|' || translate(substr(text, 1, stop), chr(9) || chr(10) || chr(13), '   ') || chr(10)
  || t.doc_id || '|a|' || translate(substr(text, stop + 2), chr(9) || chr(10) || chr(13), '   ') || coalesce(l.lines, '') AS payload
FROM t LEFT JOIN l USING (doc_id)
"""
