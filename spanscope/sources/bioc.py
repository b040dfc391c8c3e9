"""BioC XML to document text and stored span rows.

A fetched payload is parsed once with ``from_xml`` against an explicit schema,
keeping surrounding whitespace so that offsets stay exact.  The DOCTYPE line is
removed first, wherever it stands.  A payload yields a usable document when it
is well formed and holds exactly one document with exactly one title passage and
at most one abstract passage.  Every layer below comes from usable documents only,
so a document gets all of its layers or none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanscope.functions.properties import percent_encode
from spanscope.schema import BIOC_SCHEMA, ENTITY_SET, SECTION_SET

XML_OPTIONS = {"ignoreSurroundingSpaces": "false", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}

# A DOCTYPE may quote a ">" and may hold declarations in brackets.
DOCTYPE_PATTERN = (
    r"""<!DOCTYPE(?:[^\[>"']++|"[^"]*+"|'[^']*+')*+"""
    r"""(?:\[(?:[^\]"'<]++|<!--(?s:.*?)-->|<|"[^"]*+"|'[^']*+')*+\]\s*+)?+>"""
)
# Comments, processing instructions and literal text, which may hold anything.
OPAQUE_PATTERN = r"(?s)<!--.*?-->|<\?.*?\?>|<!\[CDATA\[.*?\]\]>"


def _infon(infons: Column, key: str) -> Column:
    return F.try_element_at(F.filter(infons, lambda i: i["_key"] == key), F.lit(1))["_VALUE"]


def _passages_of(kind: str) -> Column:
    return F.filter(F.col("_doc.passage"), lambda p: _infon(p["infon"], "type") == kind)


def parse_bioc(raw: DataFrame, xml: str = "xml") -> DataFrame:
    """Add the parse of ``xml`` and its verdict to each row.

    New columns: ``_doc`` (the single document, when there is one), ``parse_ok``,
    ``reason`` (null when usable) and ``failed`` (true for a payload that was not a
    successful response).  Rows are never dropped here.
    """
    cleaned = F.regexp_replace(F.col(xml), DOCTYPE_PATTERN, "")
    # As rows of a generator the results are computed once, however many filters and columns read them.
    once = F.transform(F.array(cleaned), lambda x: F.struct(
        F.from_xml(x, BIOC_SCHEMA, XML_OPTIONS).alias("_p"), F.regexp_replace(x, OPAQUE_PATTERN, "").alias("_markup")
    ))
    parsed = raw.select("*", F.inline_outer(once))
    docs = F.col("_p.document")
    n_docs = F.coalesce(F.size(docs), F.lit(0))
    parsed = parsed.withColumn("_doc", F.when(n_docs == 1, F.element_at(docs, 1)))
    n_title = F.coalesce(F.size(_passages_of("title")), F.lit(0))
    n_abstract = F.coalesce(F.size(_passages_of("abstract")), F.lit(0))
    # ``from_xml`` stops at the end of the root, so what stands around the root is tested here.
    markup = F.col("_markup")
    one_root = markup.rlike(r"\A\uFEFF?\s*<collection[\s>]") & markup.rlike(r"</collection\s*>\s*\z")
    one_root = one_root & ~markup.rlike(r"</collection\s*>[^<]*<")
    reason = (
        F.when(F.col("_p._corrupt_record").isNotNull() | ~one_root, F.lit("malformed XML"))
        .when(n_docs != 1, F.concat(F.lit("expected one document, found "), n_docs.cast("string")))
        .when(n_title == 0, F.lit("no title passage"))
        .when(n_title > 1, F.concat(n_title.cast("string"), F.lit(" title passages")))
        .when(n_abstract > 1, F.concat(n_abstract.cast("string"), F.lit(" abstract passages")))
    )
    # A fetch without a status never succeeded, whatever came with it.
    failed = ~F.coalesce((F.col("http_status") == 200) & (F.length(xml) > 0), F.lit(False)) if "http_status" in raw.columns else (
        F.col(xml).isNull() | (F.length(xml) == 0)
    )
    parsed = parsed.withColumn("failed", failed)
    parsed = parsed.withColumn(
        "reason",
        F.when(F.col("failed"), F.concat(F.lit("fetch failed"), F.when(F.col("http_status").isNotNull(), F.concat(F.lit(": http "), F.col("http_status").cast("string"))).otherwise(F.lit(""))) if "http_status" in raw.columns else F.lit("empty payload"))
        .otherwise(reason),
    )
    parsed = parsed.withColumn("parse_ok", F.col("reason").isNull())
    return parsed.drop("_p", "_markup").withColumn("_doc", F.when(F.col("parse_ok"), F.col("_doc")))


def usable(parsed: DataFrame) -> DataFrame:
    """Rows of ``parse_bioc`` that yield a document."""
    return parsed.where(F.col("parse_ok"))


def _title() -> Column:
    return F.element_at(_passages_of("title"), 1)


def _abstract() -> Column:
    return F.try_element_at(_passages_of("abstract"), F.lit(1))


def plain_text() -> Column:
    """The text of a parsed document: title text, one space, abstract text (``''`` when absent)."""
    return F.concat(F.coalesce(_title()["text"], F.lit("")), F.lit(" "), F.coalesce(_abstract()["text"], F.lit("")))


def document_text(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The plain text of each usable document; escapes decoded, spaces kept.

    ``keep`` names input columns carried through next to ``doc_id``, as in the other extractors.
    """
    return usable(parsed).select("doc_id", *keep, plain_text().alias("text"))


def entity_annotations(parsed: DataFrame, annot_set: str = ENTITY_SET, keep: tuple[str, ...] = ()) -> DataFrame:
    """One stored row per mention location in any passage.

    ``annot_type`` is the type infon lower-cased; ``end_offset`` is offset plus
    length; ``other`` is ``orig=E(text)&identifier=E(identifier)`` with a missing
    identifier as ``''``.  Offsets come from the XML unchecked.
    """
    p = usable(parsed).select("doc_id", *keep, F.explode("_doc.passage").alias("p"))
    a = p.select("doc_id", *keep, F.explode("p.annotation").alias("a"))
    loc = a.select("doc_id", *keep, "a", F.explode("a.location").alias("l"))
    start = F.col("l._offset").try_cast("bigint")
    return loc.select(
        "doc_id", *keep,
        F.lit(annot_set).alias("annot_set"),
        F.lower(_infon(F.col("a.infon"), "type")).alias("annot_type"),
        start.alias("start_offset"),
        (start + F.col("l._length").try_cast("bigint")).alias("end_offset"),
        F.col("a._id").try_cast("bigint").alias("annot_id"),
        F.concat(
            F.lit("orig="), percent_encode(F.coalesce(F.col("a.text"), F.lit(""))),
            F.lit("&identifier="), percent_encode(F.coalesce(_infon(F.col("a.infon"), "identifier"), F.lit(""))),
        ).alias("other"),
    )


def section_annotations(parsed: DataFrame, annot_set: str = SECTION_SET, keep: tuple[str, ...] = ()) -> DataFrame:
    """Document, title and abstract spans from the passage offsets and text lengths.

    ``title`` (id 2) runs from its passage offset for the title's length; ``abstract``
    (id 3) likewise, zero-length when empty and absent without an abstract passage;
    ``document`` (id 1) runs from the title start to the abstract end (title end
    without abstract) and carries the title passage's year.
    """
    d = usable(parsed).select("doc_id", *keep, _title().alias("t"), _abstract().alias("a"))
    t_start = F.col("t.offset").try_cast("bigint")
    t_end = t_start + F.length(F.coalesce(F.col("t.text"), F.lit("")))
    a_start = F.col("a.offset").try_cast("bigint")
    a_end = a_start + F.length(F.coalesce(F.col("a.text"), F.lit("")))
    has_abstract = F.col("a").isNotNull()
    year = F.coalesce(_infon(F.col("t.infon"), "year"), F.lit(""))

    def span(kind, s, e, aid, other):
        return F.struct(
            F.lit(kind).alias("annot_type"), s.cast("bigint").alias("start_offset"), e.cast("bigint").alias("end_offset"),
            F.lit(aid).cast("bigint").alias("annot_id"), other.alias("other"),
        )

    rows = F.array(
        span("document", t_start, F.when(has_abstract, a_end).otherwise(t_end), 1, F.concat(F.lit("year="), year, F.lit("&origAnnotID=1"))),
        span("title", t_start, t_end, 2, F.lit("parentId=1&origAnnotID=2")),
        span("abstract", a_start, a_end, 3, F.lit("parentId=1&origAnnotID=3")),
    )
    out = d.select("doc_id", *keep, has_abstract.alias("_has_a"), F.inline(rows)).where(
        (F.col("annot_type") != "abstract") | F.col("_has_a")
    )
    return out.select(
        "doc_id", *keep, F.lit(annot_set).alias("annot_set"), "annot_type", "start_offset", "end_offset", "annot_id", "other"
    )


def fetch_report(parsed: DataFrame) -> DataFrame:
    """Per fetch: status ``ok``/``rejected``/``failed``, the XML's document id, mentions, abstract."""
    ok = F.col("parse_ok")
    per_mention = F.flatten(
        F.transform(
            F.col("_doc.passage"),
            lambda p: F.coalesce(
                F.transform(p["annotation"], lambda a: F.coalesce(F.size(a["location"]), F.lit(0)).cast("bigint")),
                F.array().cast("array<bigint>"),
            ),
        )
    )
    n_mentions = F.aggregate(per_mention, F.lit(0).cast("bigint"), lambda acc, x: acc + x)
    return parsed.select(
        "fetch_id",
        "doc_id",
        F.when(F.col("failed"), F.lit("failed")).when(ok, F.lit("ok")).otherwise(F.lit("rejected")).alias("status"),
        F.when(ok, F.col("_doc.id")).alias("doc_id_in_xml"),
        F.when(ok, n_mentions).alias("n_mentions"),
        F.when(ok, F.size(_passages_of("abstract")) > 0).alias("has_abstract"),
        "reason",
    )


def passage_offsets(parsed: DataFrame) -> DataFrame:
    """Title and abstract passage offsets next to the offset the one-space join implies."""
    d = usable(parsed).select("doc_id", _title().alias("t"), _abstract().alias("a"))
    return d.select(
        "doc_id",
        F.col("t.offset").try_cast("bigint").alias("title_offset"),
        F.col("a.offset").try_cast("bigint").alias("abstract_offset"),
        (F.length(F.coalesce(F.col("t.text"), F.lit(""))) + 1).cast("bigint").alias("expected_abstract_offset"),
    )
