"""Reports that read the document text: context, markup, bounds, search and tagging."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanscope.functions.properties import property_value
from spanscope.functions.text import char_count, covered_text
from spanscope.operators import context, spans
from spanscope.operators.nearest import nearest_span
from spanscope.operators.sentences import sentence_spans
from spanscope.operators.spans import BIN_WIDTH
from spanscope.plans.common import anchor_ids, document_years, entities, sections, sentences, texts
from spanscope.plans.span_reports import nearby_hits
from spanscope.schema import IDENTITY, STORED

LETTER_OR_DIGIT = r"[\p{L}\p{Nd}]"


def nearby_in_context(
    spark: SparkSession, data_dir: str, width: int = 60, type: str = "cellline",
    ids: Iterable[str] | None = None, distance: int | None = 30,
) -> DataFrame:
    """Each distinct nearby-entity hit with ``width`` characters of text on either side."""
    ents = entities(spark, data_dir)
    hits = nearby_hits(ents, type, anchor_ids(ents, ids), distance, True)
    kwic = context.concordance(hits, texts(spark, data_dir), width)
    return kwic.select(
        "doc_id", "annot_id", "start_offset", "end_offset", property_value("other", "identifier").alias("identifier"),
        "left_context", "match", "right_context",
    )


def cooccurrence_hits(spark: SparkSession, data_dir: str, type: str, ids: Iterable[str] | None) -> DataFrame:
    """Distinct mentions of ``type`` in sentences that mention an anchor."""
    ents = entities(spark, data_dir)
    anchors = spans.filter_property_in(ents, "identifier", anchor_ids(ents, ids))
    anchor_sents = spans.contains(sentences(spark, data_dir), anchors, copies=False)
    return spans.contained_in(spans.filter_type(ents, type), anchor_sents).dropDuplicates(IDENTITY)


def markup_concordance_sections(
    spark: SparkSession, data_dir: str, type: str = "cellline", ids: Iterable[str] | None = None, markup_type: str = "gene"
) -> DataFrame:
    """Each distinct sentence co-occurrence hit with its whole title or abstract, in which genes are tagged."""
    hits, genes = cooccurrence_hits(spark, data_dir, type, ids), spans.filter_type(entities(spark, data_dir), markup_type)
    parts = spans.filter_type(sections(spark, data_dir), "title", "abstract")
    marked = context.section_concordance(hits, parts, texts(spark, data_dir), genes)
    return marked.select(
        "doc_id", "annot_id", "start_offset", "end_offset", property_value("other", "identifier").alias("identifier"), "section", "markup"
    )


def cooccurrence_evidence(
    spark: SparkSession, data_dir: str, width: int = 60, type: str = "cellline",
    ids: Iterable[str] | None = None, markup_type: str = "gene",
) -> DataFrame:
    """Each distinct sentence co-occurrence hit with its text and a window with genes tagged."""
    hits, genes = cooccurrence_hits(spark, data_dir, type, ids), spans.filter_type(entities(spark, data_dir), markup_type)
    marked = context.markup_concordance(hits, texts(spark, data_dir), genes, width)
    return marked.select(
        "doc_id", "annot_id", "start_offset", "end_offset", property_value("other", "identifier").alias("identifier"),
        "text", "markup",
    )


def hydrate_entity_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every entity row, copies kept, with the text it covers (null without document text)."""
    out = context.hydrate(entities(spark, data_dir), texts(spark, data_dir))
    return out.select(*IDENTITY, "text")


def hydrate_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct mentions whose covered text differs from their recorded surface form."""
    ents = entities(spark, data_dir).dropDuplicates(IDENTITY).withColumn("orig", property_value("other", "orig"))
    ents = ents.where(F.col("orig").isNotNull())
    t = texts(spark, data_dir)
    j = ents.join(t, "doc_id", "inner").withColumn("covered", covered_text("text", "start_offset", "end_offset"))
    return j.where(F.col("covered") != F.col("orig")).select("doc_id", "annot_id", "start_offset", "end_offset", "orig", "covered")


def span_bounds_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct spans of all three layers that do not fit their document text, with the first problem."""
    layers = sections(spark, data_dir).unionByName(entities(spark, data_dir)).unionByName(sentences(spark, data_dir))
    rows = layers.select(*IDENTITY).dropDuplicates()
    t = texts(spark, data_dir).select("doc_id", char_count("text").alias("_len"))
    j = rows.join(t, "doc_id", "left")
    return j.withColumn("problem", spans.misfit(F.col("_len"))).where(F.col("problem").isNotNull()).select(*IDENTITY, "problem")


def sentence_search(spark: SparkSession, data_dir: str, ids: Iterable[str] | None = None) -> DataFrame:
    """Distinct sentence spans holding a mention of every id, with their text.

    By default the ids are the two most mentioned genes.
    """
    ents = entities(spark, data_dir)
    want = anchor_ids(ents, ids)
    if not want:
        raise ValueError("ids must not be empty")
    mentions = spans.filter_property_in(ents, "identifier", want).withColumn("identifier", property_value("other", "identifier"))
    pairs = spans.spans_in_scope(mentions.select(*STORED, "identifier"), sentences(spark, data_dir), "m_")
    found = pairs.groupBy("doc_id", "scope_start", "scope_end").agg(F.count_distinct("m_identifier").alias("_n"))
    found = found.where(F.col("_n") == len(set(want))).select(
        "doc_id", F.col("scope_start").alias("start_offset"), F.col("scope_end").alias("end_offset")
    )
    return context.hydrate(found, texts(spark, data_dir)).select("doc_id", "start_offset", "end_offset", "text")


def relation_candidates(spark: SparkSession, data_dir: str, left_type: str = "gene", right_type: str = "disease") -> DataFrame:
    """Gene-disease mention pairs sharing a sentence, with the sentence and mention texts."""
    ents = entities(spark, data_dir)
    pairs = spans.cooccurrence_pairs(
        spans.filter_type(ents, left_type), spans.filter_type(ents, right_type), sentences(spark, data_dir)
    )
    t = texts(spark, data_dir).withColumnRenamed("doc_id", "_t_doc")
    j = pairs.join(t, pairs["doc_id"] == t["_t_doc"], "left")
    out = j.select(
        "doc_id",
        F.col("scope_start").alias("sentence_start"), F.col("scope_end").alias("sentence_end"),
        F.col("l_start_offset").alias("gene_start"), F.col("l_end_offset").alias("gene_end"),
        property_value("l_other", "identifier").alias("gene_identifier"),
        covered_text("text", "l_start_offset", "l_end_offset").alias("gene_text"),
        F.col("r_start_offset").alias("disease_start"), F.col("r_end_offset").alias("disease_end"),
        property_value("r_other", "identifier").alias("disease_identifier"),
        covered_text("text", "r_start_offset", "r_end_offset").alias("disease_text"),
        covered_text("text", "scope_start", "scope_end").alias("sentence_text"),
    )
    key = ["doc_id", "sentence_start", "sentence_end", "gene_start", "gene_end", "gene_identifier",
           "disease_start", "disease_end", "disease_identifier"]
    return out.dropDuplicates(key)


def anchor_collocates(spark: SparkSession, data_dir: str, ids: Iterable[str] | None = None) -> DataFrame:
    """Lower-cased words of sentences that mention an anchor: sentences holding each, and occurrences."""
    ents = entities(spark, data_dir)
    anchors = spans.filter_property_in(ents, "identifier", anchor_ids(ents, ids))
    sents = spans.contains(sentences(spark, data_dir), anchors, copies=False)
    sents = sents.select("doc_id", "start_offset", "end_offset").dropDuplicates()
    t = texts(spark, data_dir)
    j = sents.join(t, "doc_id", "inner").select(
        "doc_id", "start_offset", "end_offset",
        F.explode(F.regexp_extract_all(F.lower(covered_text("text", "start_offset", "end_offset")), F.lit(r"\p{L}+"), 0)).alias("word"),
    )
    per_sentence = j.groupBy("doc_id", "start_offset", "end_offset", "word").agg(F.count(F.lit(1)).alias("n"))
    return per_sentence.groupBy("word").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_sentences"), F.sum("n").cast("bigint").alias("occurrences")
    )


def document_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per publication year: documents, text length range and mean, and mean sentence count."""
    t = texts(spark, data_dir).select("doc_id", char_count("text").alias("length"))
    years = document_years(sections(spark, data_dir))
    n_sent = sentences(spark, data_dir).dropDuplicates(IDENTITY).groupBy("doc_id").agg(F.count(F.lit(1)).alias("_ns"))
    docs = t.join(years, "doc_id", "left").join(n_sent, "doc_id", "left").withColumn("_ns", F.coalesce("_ns", F.lit(0)))
    return docs.groupBy("year").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_documents"),
        F.min("length").cast("bigint").alias("min_length"),
        F.max("length").cast("bigint").alias("max_length"),
        F.avg("length").cast("double").alias("mean_length"),
        F.avg("_ns").cast("double").alias("mean_sentences"),
    )


def duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose full text equals another's, with the group's smallest id and size.

    Texts are first grouped by a 64-bit hash and length, which moves only small
    columns; only rows in hash groups of two or more are then grouped by the exact
    text, so the big text column is shuffled for candidate duplicates alone.
    """
    t = texts(spark, data_dir).withColumn("_h", F.xxhash64("text")).withColumn("_n", F.length("text"))
    multi = t.groupBy("_h", "_n").agg(F.count(F.lit(1)).alias("_c")).where(F.col("_c") >= 2).select("_h", "_n")
    cand = t.join(multi, ["_h", "_n"], "left_semi")
    groups = cand.groupBy("_h", "_n", "text").agg(
        F.min("doc_id").alias("group_id"), F.count(F.lit(1)).cast("bigint").alias("group_size")
    ).where(F.col("group_size") >= 2)
    return cand.join(groups, ["_h", "_n", "text"], "inner").select("doc_id", "group_id", "group_size")


def cross_sentence_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct mentions that no sentence span contains, in documents with a sentence layer."""
    sents = sentences(spark, data_dir)
    ents = entities(spark, data_dir).dropDuplicates(IDENTITY)
    ents = ents.join(sents.select("doc_id").distinct(), "doc_id", "left_semi")
    inside = spans.contained_in(ents, sents)
    outside = ents.join(inside, IDENTITY, "left_anti")
    return outside.select(
        "doc_id", "annot_type", "start_offset", "end_offset", "annot_id", property_value("other", "identifier").alias("identifier")
    )


def overlapping_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unordered pairs of distinct mentions of one document whose spans overlap."""
    pairs = spans.overlapping_pairs(entities(spark, data_dir).dropDuplicates(IDENTITY))
    return pairs.select(
        "doc_id",
        F.col("a_annot_id"), F.col("a_start_offset").alias("a_start"), F.col("a_end_offset").alias("a_end"), F.col("a_annot_type").alias("a_type"),
        F.col("b_annot_id"), F.col("b_start_offset").alias("b_start"), F.col("b_end_offset").alias("b_end"), F.col("b_annot_type").alias("b_type"),
    )


def nearest_gene(spark: SparkSession, data_dir: str, type: str = "cellline", target_type: str = "gene") -> DataFrame:
    """Each distinct cell line mention with the nearest gene mention of its document."""
    ents = entities(spark, data_dir).dropDuplicates(IDENTITY).withColumn("identifier", property_value("other", "identifier"))
    near = nearest_span(spans.filter_type(ents, type), spans.filter_type(ents, target_type))
    return near.select(
        "doc_id", "annot_id", "start_offset", "end_offset",
        F.col("t_annot_id").alias("gene_annot_id"), F.col("t_identifier").alias("gene_identifier"), "gap",
    )


def split_sentences(spark: SparkSession, data_dir: str, abbreviations: Iterable[str] | None = None) -> DataFrame:
    """Rule-based sentence spans of every document text."""
    return sentence_spans(texts(spark, data_dir), abbreviations)


def sentence_layer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document text: rule sentences, stored sentences and the spans both sides share."""
    t = texts(spark, data_dir)
    rule = sentence_spans(t).select("doc_id", "start_offset", "end_offset").distinct().withColumn("_r", F.lit(1))
    stored = sentences(spark, data_dir).select("doc_id", "start_offset", "end_offset").distinct().withColumn("_s", F.lit(1))
    both = rule.join(stored, ["doc_id", "start_offset", "end_offset"], "full_outer")
    per = both.groupBy("doc_id").agg(
        F.count("_r").alias("n_rule"), F.count("_s").alias("n_stored"),
        F.count_if(F.col("_r").isNotNull() & F.col("_s").isNotNull()).alias("n_same"),
    )
    return t.select("doc_id").join(per, "doc_id", "left").select(
        "doc_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_rule", "n_stored", "n_same")]
    )


def dictionary_tagging(spark: SparkSession, data_dir: str, min_length: int = 3) -> DataFrame:
    """Occurrences of known surface forms in the texts where the entity layer has no mention.

    The dictionary holds decoded surface forms of at least ``min_length`` characters
    whose mentions carry an identifier; each form takes its most frequent
    ``(identifier, type)``.  An occurrence is an exact match whose neighbours are
    not letters or digits, and it must overlap no stored mention of its document.

    Matching is a join, not a scan per form: each form is keyed by its first run
    of letters and digits, the texts are cut into such runs with their offsets, and
    the two meet on equal runs.  The rare forms without any letter or digit are keyed by their first character.
    Candidates meet their text and its mentions once; those that overlap a mention
    are left out before the others are checked against the text.
    """
    from spanscope.operators.tokens import letter_digit_runs

    ents = entities(spark, data_dir)
    forms = ents.select(
        property_value("other", "orig").alias("form"), property_value("other", "identifier").alias("identifier"), "annot_type"
    ).where(F.col("form").isNotNull() & (F.length("form") >= min_length) & F.col("identifier").isNotNull() & (F.col("identifier") != ""))
    best = forms.groupBy("form", "identifier", "annot_type").agg(F.count(F.lit(1)).alias("n")).groupBy("form").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), "identifier", "annot_type")).alias("b")
    )
    first_run = F.regexp_extract("form", LETTER_OR_DIGIT + "+", 0)
    before_run = F.length(F.regexp_extract("form", "^[^\\p{L}\\p{Nd}]*", 0)).cast("bigint")
    dictionary = best.select(
        "form", F.col("b.identifier").alias("identifier"), F.col("b.annot_type").alias("annot_type"),
        F.when(first_run == "", F.substring("form", 1, 1)).otherwise(first_run).alias("token"),
        F.when(first_run == "", 0).otherwise(before_run).alias("_k"),
    )

    t = texts(spark, data_dir)
    cand = letter_digit_runs(t, min_symbols=max(min_length, 1)).join(dictionary, "token").select(
        "doc_id", "form", "identifier", "annot_type", (F.col("start") - F.col("_k")).alias("start_offset")
    ).withColumn("end_offset", F.col("start_offset") + F.length("form")).where("start_offset >= 0")
    mentions = ents.where(F.col("start_offset") < F.col("end_offset")).groupBy("doc_id").agg(
        F.collect_set(F.struct(F.col("start_offset").alias("s"), F.col("end_offset").alias("e"))).alias("mentions")
    )
    s, e, text = F.col("start_offset"), F.col("end_offset"), F.col("text")
    known = F.coalesce(F.exists("mentions", lambda m: (m["s"] < e) & (s < m["e"])), F.lit(False))
    prev_ok = (s == 0) | ~text.substr(s.cast("int"), F.lit(1)).rlike("^" + LETTER_OR_DIGIT + "$")
    next_ok = (e >= F.length(text)) | ~text.substr((e + 1).cast("int"), F.lit(1)).rlike("^" + LETTER_OR_DIGIT + "$")
    missed = cand.join(t.join(mentions, "doc_id", "left"), "doc_id").where(
        F.when(known, False).otherwise((covered_text(text, s, e) == F.col("form")) & (e <= F.length(text)) & prev_ok & next_ok)
    )
    return missed.select("doc_id", "start_offset", "end_offset", "form", "identifier", "annot_type").dropDuplicates(
        ["doc_id", "start_offset", "end_offset", "form"]
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over views named after the tables.

HYDRATE_ENTITY_LAYER_SQL = """
SELECT e.doc_id, e.annot_set, e.annot_type, e.start_offset, e.end_offset, e.annot_id,
  CASE WHEN t.doc_id IS NULL THEN NULL
       WHEN least(e.end_offset, length(t.text)) <= greatest(e.start_offset, 0) THEN ''
       ELSE substring(t.text, greatest(e.start_offset, 0) + 1, least(e.end_offset, length(t.text)) - greatest(e.start_offset, 0)) END AS text
FROM entity_spans e LEFT JOIN doc_texts t USING (doc_id)
"""

SPAN_BOUNDS_CHECK_SQL = """
WITH rows AS (
  SELECT DISTINCT doc_id, annot_set, annot_type, start_offset, end_offset, annot_id FROM (
    SELECT * FROM section_spans UNION ALL SELECT * FROM entity_spans UNION ALL SELECT * FROM sentence_spans)
), j AS (
  SELECT r.*, CASE WHEN t.doc_id IS NULL THEN 'no_text' WHEN r.start_offset < 0 THEN 'negative_start'
    WHEN r.end_offset < r.start_offset THEN 'inverted' WHEN r.end_offset > length(t.text) THEN 'past_end' END AS problem
  FROM rows r LEFT JOIN doc_texts t USING (doc_id)
)
SELECT * FROM j WHERE problem IS NOT NULL
"""

HYDRATE_MISMATCH_SQL = """
WITH d AS (
  SELECT DISTINCT doc_id, annot_set, annot_type, start_offset, end_offset, annot_id,
    url_decode(substr(list_filter(string_split(other, '&'), lambda x: starts_with(x, 'orig='))[-1], 6)) AS orig
  FROM entity_spans
), j AS (
  SELECT d.*, CASE WHEN least(d.end_offset, length(t.text)) <= greatest(d.start_offset, 0) THEN ''
    ELSE substring(t.text, greatest(d.start_offset, 0) + 1, least(d.end_offset, length(t.text)) - greatest(d.start_offset, 0)) END AS covered
  FROM d JOIN doc_texts t USING (doc_id) WHERE d.orig IS NOT NULL
)
SELECT doc_id, annot_id, start_offset, end_offset, orig, covered FROM j WHERE covered <> orig
"""

DOCUMENT_LENGTH_STATS_SQL = """
WITH years AS (
  SELECT DISTINCT doc_id,
    url_decode(substr(list_filter(string_split(other, '&'), lambda x: starts_with(x, 'year='))[-1], 6)) AS year
  FROM section_spans WHERE annot_type = 'document'
), ns AS (
  SELECT doc_id, count(*) AS n FROM (SELECT DISTINCT doc_id, annot_set, annot_type, start_offset, end_offset, annot_id FROM sentence_spans) GROUP BY doc_id
)
SELECT y.year, count(*) AS n_documents, min(length(t.text)) AS min_length, max(length(t.text)) AS max_length,
  avg(length(t.text)) AS mean_length, avg(coalesce(ns.n, 0)) AS mean_sentences
FROM doc_texts t LEFT JOIN years y USING (doc_id) LEFT JOIN ns USING (doc_id) GROUP BY y.year
"""

DUPLICATE_TEXTS_SQL = """
WITH g AS (SELECT text, min(doc_id) AS group_id, count(*) AS group_size FROM doc_texts GROUP BY text HAVING count(*) >= 2)
SELECT t.doc_id, g.group_id, g.group_size FROM doc_texts t JOIN g USING (text)
"""

CROSS_SENTENCE_MENTIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM entity_spans)
SELECT doc_id, annot_type, start_offset, end_offset, annot_id,
  url_decode(substr(list_filter(string_split(other, '&'), lambda x: starts_with(x, 'identifier='))[-1], 12)) AS identifier
FROM d m WHERE EXISTS (SELECT 1 FROM sentence_spans s WHERE s.doc_id = m.doc_id)
  AND NOT EXISTS (SELECT 1 FROM sentence_spans s WHERE s.doc_id = m.doc_id
    AND s.start_offset <= m.start_offset AND m.end_offset <= s.end_offset)
"""

OVERLAPPING_MENTIONS_SQL = """
WITH d AS (SELECT DISTINCT doc_id, annot_type, start_offset, end_offset, annot_id FROM entity_spans)
SELECT a.doc_id, a.annot_id AS a_annot_id, a.start_offset AS a_start, a.end_offset AS a_end, a.annot_type AS a_type,
       b.annot_id AS b_annot_id, b.start_offset AS b_start, b.end_offset AS b_end, b.annot_type AS b_type
FROM d a JOIN d b ON a.doc_id = b.doc_id AND a.start_offset < b.end_offset AND b.start_offset < a.end_offset
  AND (a.start_offset, a.end_offset, a.annot_id, a.annot_type) < (b.start_offset, b.end_offset, b.annot_id, b.annot_type)
"""

NEAREST_GENE_SQL = """
WITH d AS (
  SELECT DISTINCT doc_id, annot_set, annot_type, start_offset, end_offset, annot_id,
    url_decode(substr(list_filter(string_split(other, '&'), lambda x: starts_with(x, 'identifier='))[-1], 12)) AS identifier
  FROM entity_spans
), c AS (SELECT * FROM d WHERE annot_type = 'cellline'), g AS (SELECT * FROM d WHERE annot_type = 'gene'),
p AS (
  SELECT c.doc_id, c.annot_id, c.start_offset, c.end_offset, g.annot_id AS gene_annot_id, g.identifier AS gene_identifier,
    CASE WHEN g.doc_id IS NOT NULL THEN greatest(0, g.start_offset - c.end_offset, c.start_offset - g.end_offset) END AS gap,
    row_number() OVER (PARTITION BY c.doc_id, c.annot_set, c.annot_type, c.start_offset, c.end_offset, c.annot_id
      ORDER BY greatest(0, g.start_offset - c.end_offset, c.start_offset - g.end_offset), g.start_offset, g.annot_id) AS rn
  FROM c LEFT JOIN g ON g.doc_id = c.doc_id
)
SELECT doc_id, annot_id, start_offset, end_offset, gene_annot_id, gene_identifier, gap FROM p WHERE rn = 1
"""


SENTENCE_SEARCH_SQL = """
WITH decoded AS (
  SELECT *, url_decode(substr(list_filter(string_split(other, '&'), lambda x: starts_with(x, 'identifier='))[-1], 12)) AS identifier
  FROM entity_spans
),
anchors AS (
  SELECT identifier FROM decoded WHERE annot_type = 'gene' AND identifier IS NOT NULL AND identifier <> ''
  GROUP BY identifier ORDER BY count(*) DESC, identifier LIMIT 2
),
s AS (
  SELECT DISTINCT s.doc_id, s.start_offset, s.end_offset FROM sentence_spans s
  WHERE (SELECT count(DISTINCT m.identifier) FROM decoded m WHERE m.doc_id = s.doc_id
         AND s.start_offset <= m.start_offset AND m.end_offset <= s.end_offset
         AND m.identifier IN (SELECT identifier FROM anchors)) = (SELECT count(*) FROM anchors)
)
SELECT s.doc_id, s.start_offset, s.end_offset,
  CASE WHEN t.doc_id IS NULL THEN NULL
       WHEN least(s.end_offset, length(t.text)) <= greatest(s.start_offset, 0) THEN ''
       ELSE substring(t.text, greatest(s.start_offset, 0) + 1, least(s.end_offset, length(t.text)) - greatest(s.start_offset, 0)) END AS text
FROM s LEFT JOIN doc_texts t USING (doc_id)
"""
