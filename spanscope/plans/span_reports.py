"""Positional reports over the stored layers: who is mentioned where, and how often."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanscope.functions.properties import property_value, with_properties
from spanscope.operators import reports, spans
from spanscope.operators.spans import BIN_WIDTH
from spanscope.plans.common import (
    anchor_ids,
    document_years,
    entities,
    sections,
    sentences,
)
from spanscope.schema import IDENTITY, STORED

FREQUENCY_COLUMNS = ["identifier", "labels", "count"]


def corpus_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of documents and the stored size of each layer, exact copies counted."""
    secs = sections(spark, data_dir).agg(
        F.count_if(F.col("annot_type") == "document").alias("documents"), F.count(F.lit(1)).alias("sections")
    )
    ents = entities(spark, data_dir).agg(F.count(F.lit(1)).alias("entities"))
    sents = sentences(spark, data_dir).agg(F.count(F.lit(1)).alias("sentences"))
    rows = secs.select(F.explode(F.array(
        F.struct(F.lit("documents").alias("measure"), F.col("documents").alias("value")),
        F.struct(F.lit("sections").alias("measure"), F.col("sections").alias("value")),
    )).alias("r")).select("r.*")
    return (
        rows.unionByName(ents.select(F.lit("entities").alias("measure"), F.col("entities").alias("value")))
        .unionByName(sents.select(F.lit("sentences").alias("measure"), F.col("sentences").alias("value")))
        .select("measure", F.col("value").cast("bigint").alias("value"))
    )


def documents_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document spans per decoded ``year``; ``''`` and null are years of their own."""
    docs = spans.filter_type(sections(spark, data_dir), "document")
    return reports.property_histogram(docs, "year").select("year", F.col("count").cast("bigint"))


def entity_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every identifier with its sorted distinct surface forms and its number of mentions."""
    return reports.entity_frequencies(entities(spark, data_dir)).select(*FREQUENCY_COLUMNS)


def title_cooccurrence(
    spark: SparkSession, data_dir: str, type: str = "disease", ids: Iterable[str] | None = None
) -> DataFrame:
    """Mentions of ``type`` inside titles that also mention an anchor, per identifier.

    Anchors are mentions of any type whose identifier is one of ``ids`` exactly
    (default: the two most mentioned genes).
    """
    ents = entities(spark, data_dir)
    anchors = spans.filter_property_in(ents, "identifier", anchor_ids(ents, ids))
    titles = spans.filter_type(sections(spark, data_dir), "title")
    hits = spans.contained_in(spans.filter_type(ents, type), spans.contains(titles, anchors, copies=False))
    return reports.entity_frequencies(hits).select(*FREQUENCY_COLUMNS)


def nearby_hits(
    ents: DataFrame, type: str, ids: list[str], distance: int | None, distinct: bool
) -> DataFrame:
    anchors = spans.filter_property_in(ents, "identifier", ids)
    mentions = spans.filter_type(ents, type)
    return spans.either(
        spans.before(mentions, anchors, distance), spans.after(mentions, anchors, distance), distinct=distinct
    )


def nearby_entities(
    spark: SparkSession,
    data_dir: str,
    type: str = "cellline",
    ids: Iterable[str] | None = None,
    distance: int | None = 30,
    distinct: bool = True,
) -> DataFrame:
    """Mentions of ``type`` within ``distance`` characters before or after an anchor.

    Sentence and section boundaries are ignored.  With ``distinct`` a mention with
    anchors on both sides counts once, otherwise once per side.
    """
    ents = entities(spark, data_dir)
    hits = nearby_hits(ents, type, anchor_ids(ents, ids), distance, distinct)
    return reports.entity_frequencies(hits).select(*FREQUENCY_COLUMNS)


def nearby_in_sentence(
    spark: SparkSession,
    data_dir: str,
    type: str = "cellline",
    ids: Iterable[str] | None = None,
    distance: int = 30,
) -> DataFrame:
    """Mentions of ``type`` within ``distance`` characters of an anchor in the same sentence.

    Each distinct mention counts once, however many anchors and sentences it has.
    """
    ents, sents = entities(spark, data_dir).select(*STORED), sentences(spark, data_dir)
    anchors = spans.filter_property_in(ents, "identifier", anchor_ids(ents, ids))
    anchors = spans.spans_in_scope(anchors.distinct(), sents, "a_")
    mentions = spans.spans_in_scope(spans.filter_type(ents, type).distinct(), sents, "m_")
    gap = F.greatest(F.expr("a_start_offset - m_end_offset"), F.expr("m_start_offset - a_end_offset"))
    itself = F.struct(*[f"a_{c}" for c in STORED[1:]]).eqNullSafe(F.struct(*[f"m_{c}" for c in STORED[1:]]))
    pairs = mentions.join(anchors, ["doc_id", "scope_start", "scope_end"]).where((gap >= 0) & (gap < distance) & ~itself)
    hits = pairs.select("doc_id", *[F.col(f"m_{c}").alias(c) for c in STORED[1:]]).distinct()
    return reports.entity_frequencies(hits).select(*FREQUENCY_COLUMNS)


def sentence_genes(
    spark: SparkSession, data_dir: str, ids: Iterable[str] | None = None, type: str = "gene"
) -> DataFrame:
    """For each anchor, the genes in sentences that mention it, the anchor included.

    Each stored gene row counts once per anchor however many anchor sentences hold
    it.  All anchors are handled in one pass: sentences are paired with the
    anchors they contain, and gene rows (collapsed to distinct rows with a copy
    count) are matched to those pairs through offset bins.
    """
    ents = entities(spark, data_dir)
    ids = anchor_ids(ents, ids)
    anchors = spans.filter_property_in(ents, "identifier", ids).withColumn("anchor", property_value("other", "identifier"))
    pairs = spans.spans_in_scope(anchors.select(*STORED, "anchor"), sentences(spark, data_dir), "a_")
    anchor_sents = pairs.select("doc_id", "scope_start", "scope_end", F.col("a_anchor").alias("anchor")).dropDuplicates()
    anchor_sents = anchor_sents.withColumn(
        "_bin", F.explode(F.sequence(F.floor(F.col("scope_start") / BIN_WIDTH), F.floor(F.col("scope_end") / BIN_WIDTH)))
    )
    genes = spans.filter_type(ents, type).where(F.col("start_offset") <= F.col("end_offset"))
    genes = genes.groupBy(*STORED).agg(F.count(F.lit(1)).alias("_copies"))
    genes = genes.withColumn("_gbin", F.floor(F.col("start_offset") / BIN_WIDTH)).withColumnRenamed("doc_id", "g_doc")
    hit = genes.join(
        anchor_sents,
        (genes["g_doc"] == anchor_sents["doc_id"]) & (genes["_gbin"] == anchor_sents["_bin"])
        & (anchor_sents["scope_start"] <= genes["start_offset"]) & (genes["end_offset"] <= anchor_sents["scope_end"]),
        "inner",
    ).select(F.col("g_doc").alias("doc_id"), *STORED[1:], "_copies", "anchor").dropDuplicates([*STORED, "anchor"])
    return (
        hit.select(
            "anchor", "_copies", property_value("other", "identifier").alias("identifier"),
            property_value("other", "orig").alias("orig"),
        )
        .groupBy("anchor", "identifier")
        .agg(
            F.array_sort(F.collect_set("orig")).alias("labels"),
            F.sum(F.when(F.col("identifier").isNotNull(), F.col("_copies")).otherwise(0)).cast("bigint").alias("count"),
        )
    )


def title_entities(spark: SparkSession, data_dir: str, type: str = "gene") -> DataFrame:
    """Mentions of ``type`` inside titles, per identifier; the total is the sum of ``count``."""
    titles = spans.filter_type(sections(spark, data_dir), "title")
    hits = spans.contained_in(spans.filter_type(entities(spark, data_dir), type), titles)
    return reports.entity_frequencies(hits).select(*FREQUENCY_COLUMNS)


def abstract_entities(spark: SparkSession, data_dir: str, type: str = "gene") -> DataFrame:
    """Mentions of ``type`` inside abstracts, per identifier.

    A zero-length abstract contains only zero-length mentions at its offset.
    """
    abstracts = spans.filter_type(sections(spark, data_dir), "abstract")
    hits = spans.contained_in(spans.filter_type(entities(spark, data_dir), type), abstracts)
    return reports.entity_frequencies(hits).select(*FREQUENCY_COLUMNS)


def sentence_cooccurrence(
    spark: SparkSession, data_dir: str, type: str = "cellline", ids: Iterable[str] | None = None
) -> DataFrame:
    """Mentions of ``type`` in sentences that also mention an anchor, per identifier."""
    ents = entities(spark, data_dir)
    anchors = spans.filter_property_in(ents, "identifier", anchor_ids(ents, ids))
    anchor_sents = spans.contains(sentences(spark, data_dir), anchors, copies=False)
    hits = spans.contained_in(spans.filter_type(ents, type), anchor_sents)
    return reports.entity_frequencies(hits).select(*FREQUENCY_COLUMNS)


def top_identifiers_per_type(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most mentioned identifiers of each entity type, ranked from 1."""
    counts = (
        entities(spark, data_dir)
        .select("annot_type", property_value("other", "identifier").alias("identifier"))
        .where(F.col("identifier").isNotNull())
        .groupBy("annot_type", "identifier")
        .count()
    )
    top = reports.top_k_per_group(counts, "annot_type", "count", "identifier", k)
    return top.select("annot_type", F.col("rank").cast("int"), "identifier", F.col("count").cast("bigint"))


def document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per identifier: documents mentioning it and its distinct mention rows.

    Copies are removed first (a shuffle on the row identity, which no identifier
    can skew), then counts are combined map-side per ``(identifier, doc_id)`` and
    per identifier, so a very common identifier is summed, not gathered.
    """
    rows = entities(spark, data_dir).dropDuplicates(IDENTITY)
    rows = rows.select("doc_id", property_value("other", "identifier").alias("identifier")).where(F.col("identifier").isNotNull())
    per_doc = rows.groupBy("identifier", "doc_id").agg(F.count(F.lit(1)).alias("n"))
    return per_doc.groupBy("identifier").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_documents"), F.sum("n").cast("bigint").alias("n_mentions")
    )


def distinct_mentions_with_year(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = entities(spark, data_dir).dropDuplicates(IDENTITY)
    years = document_years(sections(spark, data_dir))
    return rows.join(years, "doc_id", "left")


def entity_year_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions and documents per identifier and publication year (null and ``''`` years kept)."""
    rows = distinct_mentions_with_year(spark, data_dir).select(
        "doc_id", "year", property_value("other", "identifier").alias("identifier")
    ).where(F.col("identifier").isNotNull())
    per_doc = rows.groupBy("identifier", "year", "doc_id").agg(F.count(F.lit(1)).alias("n"))
    return per_doc.groupBy("identifier", "year").agg(
        F.sum("n").cast("bigint").alias("n_mentions"), F.count(F.lit(1)).cast("bigint").alias("n_documents")
    )


def first_year_per_identifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest four-digit publication year per identifier, with its documents that year."""
    rows = distinct_mentions_with_year(spark, data_dir).select(
        "doc_id", "year", property_value("other", "identifier").alias("identifier")
    ).where(F.col("identifier").isNotNull() & F.col("year").rlike("^[0-9]{4}$"))
    per_year = rows.groupBy("identifier", "year").agg(F.count_distinct("doc_id").alias("n"))
    return per_year.groupBy("identifier").agg(
        F.min("year").alias("first_year"), F.min_by("n", "year").cast("bigint").alias("n_documents")
    )


def type_mix_per_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, distinct mentions of each entity type, of other types and in total."""
    from spanscope.schema import ENTITY_TYPES

    ents = entities(spark, data_dir).dropDuplicates(IDENTITY)
    docs = sections(spark, data_dir).select("doc_id").unionByName(ents.select("doc_id")).distinct()
    counts = ents.groupBy("doc_id").agg(
        *[F.count_if(F.col("annot_type") == t).alias(t) for t in ENTITY_TYPES],
        F.count_if(~F.col("annot_type").isin(ENTITY_TYPES) | F.col("annot_type").isNull()).alias("other_types"),
        F.count(F.lit(1)).alias("total"),
    )
    cols = [*ENTITY_TYPES, "other_types", "total"]
    return docs.join(counts, "doc_id", "left").select(
        "doc_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols]
    )


def year_type_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct mentions by year and type, with per-year subtotals and a grand total."""
    rows = distinct_mentions_with_year(spark, data_dir).select("year", "annot_type")
    rolled = rows.rollup("year", "annot_type").agg(F.count(F.lit(1)).alias("n_mentions"), F.grouping_id().alias("_g"))
    level = F.when(F.col("_g") == 0, "detail").when(F.col("_g") == 1, "year").otherwise("total")
    return rolled.select(level.alias("level"), "year", "annot_type", F.col("n_mentions").cast("bigint"))


def ambiguous_surface_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased surface forms linked to more than one identifier."""
    rows = entities(spark, data_dir).dropDuplicates(IDENTITY).select(
        F.lower(property_value("other", "orig")).alias("form"), property_value("other", "identifier").alias("identifier")
    ).where(F.col("form").isNotNull() & F.col("identifier").isNotNull() & (F.col("identifier") != ""))
    per = rows.groupBy("form").agg(
        F.array_sort(F.collect_set("identifier")).alias("identifiers"), F.count(F.lit(1)).cast("bigint").alias("n_mentions")
    )
    return per.where(F.size("identifiers") >= 2)


def boolean_document_search(
    spark: SparkSession, data_dir: str, all_ids: Iterable[str] | None = None, none_ids: Iterable[str] = ()
) -> DataFrame:
    """Documents mentioning every id of ``all_ids`` and none of ``none_ids``.

    ``matched_mentions`` counts mention rows with identifiers in ``all_ids``.
    By default ``all_ids`` is the two most mentioned genes.
    """
    ents = entities(spark, data_dir)
    want = anchor_ids(ents, all_ids)
    avoid = [str(i) for i in none_ids]
    if not want:
        raise ValueError("all_ids must not be empty")
    ident = property_value("other", "identifier")
    rows = ents.select("doc_id", ident.alias("identifier")).where(F.col("identifier").isin(want + avoid))
    per_doc = rows.groupBy("doc_id").agg(
        *[F.count_if(F.col("identifier") == w).alias(f"_w{i}") for i, w in enumerate(want)],
        (F.count_if(F.col("identifier").isin(avoid)) if avoid else F.lit(0)).alias("_avoid"),
        F.count_if(F.col("identifier").isin(want)).alias("matched_mentions"),
    )
    cond = F.col("_avoid") == 0
    for i in range(len(want)):
        cond = cond & (F.col(f"_w{i}") > 0)
    return per_doc.where(cond).select("doc_id", F.col("matched_mentions").cast("bigint"))


def decode_properties(
    spark: SparkSession, data_dir: str, props: Iterable[str] | None = None, decode: Iterable[str] | None = None
) -> DataFrame:
    """Every entity row with its attribute string decoded into a ``properties`` map."""
    return with_properties(entities(spark, data_dir), props, decode)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over views named after the tables; each states what the job
# above returns, written independently of it.

DECODED_ENTITIES_SQL = """
decoded AS (
  SELECT *,
    url_decode(substr(list_filter(string_split(other, '&'), lambda x: starts_with(x, 'identifier='))[-1], 12)) AS identifier,
    url_decode(substr(list_filter(string_split(other, '&'), lambda x: starts_with(x, 'orig='))[-1], 6)) AS orig
  FROM entity_spans
),
anchors AS (
  SELECT identifier FROM decoded
  WHERE annot_type = 'gene' AND identifier IS NOT NULL AND identifier <> ''
  GROUP BY identifier ORDER BY count(*) DESC, identifier LIMIT 2
)"""

FREQUENCY_SELECT_SQL = """
SELECT identifier, coalesce(list_sort(list_distinct(list(orig) FILTER (WHERE orig IS NOT NULL))), []) AS labels,
       count(identifier) AS count
FROM hits GROUP BY identifier"""

CORPUS_STATS_SQL = """
SELECT 'documents' AS measure, count(*) FILTER (WHERE annot_type = 'document') AS value FROM section_spans
UNION ALL SELECT 'sections', count(*) FROM section_spans
UNION ALL SELECT 'entities', count(*) FROM entity_spans
UNION ALL SELECT 'sentences', count(*) FROM sentence_spans
"""

DOCUMENTS_PER_YEAR_SQL = """
SELECT url_decode(substr(list_filter(string_split(other, '&'), lambda x: starts_with(x, 'year='))[-1], 6)) AS year,
       count(*) AS count
FROM section_spans WHERE annot_type = 'document' GROUP BY 1
"""

ENTITY_FREQUENCIES_SQL = f"WITH {DECODED_ENTITIES_SQL}, hits AS (SELECT * FROM decoded) {FREQUENCY_SELECT_SQL}"

TITLE_COOCCURRENCE_SQL = f"""
WITH {DECODED_ENTITIES_SQL},
anchor_titles AS (
  SELECT * FROM section_spans t WHERE t.annot_type = 'title' AND EXISTS (
    SELECT 1 FROM decoded a WHERE a.doc_id = t.doc_id AND a.identifier IN (SELECT identifier FROM anchors)
      AND t.start_offset <= a.start_offset AND a.end_offset <= t.end_offset)
),
hits AS (
  SELECT * FROM decoded m WHERE m.annot_type = 'disease' AND EXISTS (
    SELECT 1 FROM anchor_titles t WHERE t.doc_id = m.doc_id
      AND t.start_offset <= m.start_offset AND m.end_offset <= t.end_offset)
)
{FREQUENCY_SELECT_SQL}
"""

NEARBY_ENTITIES_SQL = f"""
WITH {DECODED_ENTITIES_SQL},
a AS (SELECT * FROM decoded WHERE identifier IN (SELECT identifier FROM anchors)),
hits AS (
  SELECT DISTINCT ON (doc_id, annot_set, annot_type, start_offset, end_offset, annot_id) *
  FROM decoded m WHERE m.annot_type = 'cellline' AND (
    EXISTS (SELECT 1 FROM a WHERE a.doc_id = m.doc_id AND a.start_offset - m.end_offset >= 0 AND a.start_offset - m.end_offset < 30)
    OR EXISTS (SELECT 1 FROM a WHERE a.doc_id = m.doc_id AND m.start_offset - a.end_offset >= 0 AND m.start_offset - a.end_offset < 30))
)
{FREQUENCY_SELECT_SQL}
"""

NEARBY_IN_SENTENCE_SQL = f"""
WITH {DECODED_ENTITIES_SQL},
hits AS (
  SELECT DISTINCT m.* FROM decoded m
  JOIN decoded a ON a.doc_id = m.doc_id AND a.identifier IN (SELECT identifier FROM anchors)
    AND (a.start_offset - m.end_offset BETWEEN 0 AND 29 OR m.start_offset - a.end_offset BETWEEN 0 AND 29)
    AND (a.annot_set, a.annot_type, a.start_offset, a.end_offset, a.annot_id, coalesce(a.other, ''))
     <> (m.annot_set, m.annot_type, m.start_offset, m.end_offset, m.annot_id, coalesce(m.other, ''))
  JOIN sentence_spans s ON s.doc_id = m.doc_id
    AND s.start_offset <= least(m.start_offset, a.start_offset) AND greatest(m.end_offset, a.end_offset) <= s.end_offset
  WHERE m.annot_type = 'cellline'
)
{FREQUENCY_SELECT_SQL}
"""

SENTENCE_GENES_SQL = f"""
WITH {DECODED_ENTITIES_SQL},
anchor_sentences AS (
  SELECT DISTINCT a.identifier AS anchor, s.doc_id, s.start_offset, s.end_offset
  FROM sentence_spans s JOIN decoded a ON a.doc_id = s.doc_id
    AND s.start_offset <= a.start_offset AND a.end_offset <= s.end_offset
  WHERE a.identifier IN (SELECT identifier FROM anchors)
),
genes AS (SELECT *, row_number() OVER () AS rid FROM decoded WHERE annot_type = 'gene'),
hits AS (
  SELECT DISTINCT g.rid, s.anchor, g.identifier, g.orig FROM genes g JOIN anchor_sentences s
    ON s.doc_id = g.doc_id AND s.start_offset <= g.start_offset AND g.end_offset <= s.end_offset
)
SELECT anchor, identifier, coalesce(list_sort(list_distinct(list(orig) FILTER (WHERE orig IS NOT NULL))), []) AS labels,
       count(identifier) AS count
FROM hits GROUP BY anchor, identifier
"""

TITLE_ENTITIES_SQL = f"""
WITH {DECODED_ENTITIES_SQL},
hits AS (
  SELECT * FROM decoded m WHERE m.annot_type = 'gene' AND EXISTS (
    SELECT 1 FROM section_spans t WHERE t.annot_type = 'title' AND t.doc_id = m.doc_id
      AND t.start_offset <= m.start_offset AND m.end_offset <= t.end_offset)
)
{FREQUENCY_SELECT_SQL}
"""

ABSTRACT_ENTITIES_SQL = TITLE_ENTITIES_SQL.replace("t.annot_type = 'title'", "t.annot_type = 'abstract'")

SENTENCE_COOCCURRENCE_SQL = f"""
WITH {DECODED_ENTITIES_SQL},
anchor_sentences AS (
  SELECT * FROM sentence_spans s WHERE EXISTS (
    SELECT 1 FROM decoded a WHERE a.doc_id = s.doc_id AND a.identifier IN (SELECT identifier FROM anchors)
      AND s.start_offset <= a.start_offset AND a.end_offset <= s.end_offset)
),
hits AS (
  SELECT * FROM decoded m WHERE m.annot_type = 'cellline' AND EXISTS (
    SELECT 1 FROM anchor_sentences s WHERE s.doc_id = m.doc_id
      AND s.start_offset <= m.start_offset AND m.end_offset <= s.end_offset)
)
{FREQUENCY_SELECT_SQL}
"""

TOP_IDENTIFIERS_PER_TYPE_SQL = f"""
WITH {DECODED_ENTITIES_SQL},
c AS (SELECT annot_type, identifier, count(*) AS count FROM decoded WHERE identifier IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY annot_type ORDER BY count DESC, identifier) AS rank FROM c)
SELECT annot_type, CAST(rank AS INTEGER) AS rank, identifier, count FROM r WHERE rank <= 5
"""

DOCUMENT_FREQUENCY_SQL = f"""
WITH {DECODED_ENTITIES_SQL},
d AS (SELECT DISTINCT doc_id, annot_set, annot_type, start_offset, end_offset, annot_id, identifier FROM decoded WHERE identifier IS NOT NULL)
SELECT identifier, count(DISTINCT doc_id) AS n_documents, count(*) AS n_mentions FROM d GROUP BY identifier
"""

YEAR_OF_DOCUMENT_SQL = """
years AS (
  SELECT DISTINCT doc_id,
    url_decode(substr(list_filter(string_split(other, '&'), lambda x: starts_with(x, 'year='))[-1], 6)) AS year
  FROM section_spans WHERE annot_type = 'document'
)"""

ENTITY_YEAR_TREND_SQL = f"""
WITH {DECODED_ENTITIES_SQL}, {YEAR_OF_DOCUMENT_SQL},
d AS (SELECT DISTINCT doc_id, annot_set, annot_type, start_offset, end_offset, annot_id, identifier FROM decoded WHERE identifier IS NOT NULL)
SELECT d.identifier, y.year, count(*) AS n_mentions, count(DISTINCT d.doc_id) AS n_documents
FROM d LEFT JOIN years y USING (doc_id) GROUP BY ALL
"""

FIRST_YEAR_PER_IDENTIFIER_SQL = f"""
WITH {DECODED_ENTITIES_SQL}, {YEAR_OF_DOCUMENT_SQL},
d AS (SELECT DISTINCT doc_id, identifier FROM decoded WHERE identifier IS NOT NULL),
j AS (SELECT d.identifier, y.year, d.doc_id FROM d JOIN years y USING (doc_id) WHERE regexp_full_match(y.year, '[0-9]{{4}}')),
f AS (SELECT identifier, min(year) AS first_year FROM j GROUP BY identifier)
SELECT f.identifier, f.first_year, count(DISTINCT j.doc_id) AS n_documents
FROM f JOIN j ON j.identifier = f.identifier AND j.year = f.first_year GROUP BY ALL
"""

TYPE_MIX_PER_DOCUMENT_SQL = """
WITH d AS (SELECT DISTINCT doc_id, annot_set, annot_type, start_offset, end_offset, annot_id FROM entity_spans),
docs AS (SELECT doc_id FROM section_spans UNION SELECT doc_id FROM entity_spans)
SELECT docs.doc_id,
  count(d.doc_id) FILTER (WHERE annot_type = 'gene') AS gene,
  count(d.doc_id) FILTER (WHERE annot_type = 'disease') AS disease,
  count(d.doc_id) FILTER (WHERE annot_type = 'chemical') AS chemical,
  count(d.doc_id) FILTER (WHERE annot_type = 'species') AS species,
  count(d.doc_id) FILTER (WHERE annot_type = 'cellline') AS cellline,
  count(d.doc_id) FILTER (WHERE annot_type = 'mutation') AS mutation,
  count(d.doc_id) FILTER (WHERE annot_type NOT IN ('gene','disease','chemical','species','cellline','mutation')) AS other_types,
  count(d.doc_id) AS total
FROM docs LEFT JOIN d USING (doc_id) GROUP BY docs.doc_id
"""

YEAR_TYPE_ROLLUP_SQL = f"""
WITH {YEAR_OF_DOCUMENT_SQL},
d AS (SELECT DISTINCT doc_id, annot_set, annot_type, start_offset, end_offset, annot_id FROM entity_spans),
j AS (SELECT y.year, d.annot_type FROM d LEFT JOIN years y USING (doc_id))
SELECT 'detail' AS level, year, annot_type, count(*) AS n_mentions FROM j GROUP BY year, annot_type
UNION ALL SELECT 'year', year, NULL, count(*) FROM j GROUP BY year
UNION ALL SELECT 'total', NULL, NULL, count(*) FROM j
"""

AMBIGUOUS_SURFACE_FORMS_SQL = f"""
WITH {DECODED_ENTITIES_SQL},
d AS (SELECT DISTINCT doc_id, annot_set, annot_type, start_offset, end_offset, annot_id, lower(orig) AS form, identifier
      FROM decoded WHERE orig IS NOT NULL AND identifier IS NOT NULL AND identifier <> '')
SELECT form, list_sort(list_distinct(list(identifier))) AS identifiers, count(*) AS n_mentions
FROM d GROUP BY form HAVING count(DISTINCT identifier) >= 2
"""

BOOLEAN_DOCUMENT_SEARCH_SQL = f"""
WITH {DECODED_ENTITIES_SQL}
SELECT doc_id, count(*) FILTER (WHERE identifier IN (SELECT identifier FROM anchors)) AS matched_mentions
FROM decoded GROUP BY doc_id
HAVING count(DISTINCT identifier) FILTER (WHERE identifier IN (SELECT identifier FROM anchors)) = (SELECT count(*) FROM anchors)
"""
