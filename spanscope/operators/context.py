"""Looking up the text that spans cover: hydration, keyword in context, inline markup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanscope.functions.text import covered_text, xml_escape
from spanscope.schema import IDENTITY


def hydrate(annots: DataFrame, texts: DataFrame, column: str = "text") -> DataFrame:
    """Attach the covered text of each span; null when the document has no text row."""
    t = texts.select(F.col("doc_id").alias("_t_doc"), F.col("text").alias("_t_text"))
    joined = annots.join(t, annots["doc_id"] == t["_t_doc"], "left")
    return joined.withColumn(column, covered_text("_t_text", "start_offset", "end_offset")).drop("_t_doc", "_t_text")


def concordance(annots: DataFrame, texts: DataFrame, width: int = 60) -> DataFrame:
    """Keyword in context: ``width`` code points each side of the span, clipped to the text.

    ``left_context`` runs from ``max(0, start - width)`` to ``start``; ``match`` from
    ``start`` to ``min(end, length)``; ``right_context`` from ``end`` to ``end + width``.
    Without document text the three columns are null and the row is kept.
    """
    t = texts.select(F.col("doc_id").alias("_t_doc"), F.col("text").alias("_t_text"))
    j = annots.join(t, annots["doc_id"] == t["_t_doc"], "left")
    s, e = F.col("start_offset"), F.col("end_offset")
    return (
        j.withColumn("left_context", covered_text("_t_text", s - F.lit(width), s))
        .withColumn("match", covered_text("_t_text", s, e))
        .withColumn("right_context", covered_text("_t_text", e, e + F.lit(width)))
        .drop("_t_doc", "_t_text")
    )


def markup_concordance(hits: DataFrame, texts: DataFrame, markup: DataFrame, width: int = 60) -> DataFrame:
    """Each hit's text window with the ``markup`` spans written inline as tags.

    ``hits`` must be distinct by span identity.  The window runs from
    ``max(0, start - width)`` to ``min(length, end + width)``.  Every distinct markup
    span lying wholly inside the window becomes ``<type>covered text</type>``; spans
    nest with the outer one (earlier start, then longer) opening first, and a span
    that starts inside an earlier kept span and ends after it is dropped.  All text
    is XML-escaped.  Hits without markup keep the plain escaped window; without
    document text, ``text`` and ``markup`` are null.

    Only the window of a hit's text is carried on, never the whole text.
    """
    key = [c for c in IDENTITY if c in hits.columns]
    t = texts.select(F.col("doc_id").alias("_t_doc"), F.col("text").alias("_t_text"))
    h = hits.join(t, hits["doc_id"] == t["_t_doc"], "left").drop("_t_doc")
    n = F.length("_t_text").cast("bigint")
    h = h.withColumn("_w_lo", F.greatest(F.col("start_offset") - F.lit(width), F.lit(0)).cast("bigint"))
    h = h.withColumn("_w_hi", F.least(n, F.col("end_offset") + F.lit(width)).cast("bigint"))
    h = h.withColumn("text", covered_text("_t_text", "start_offset", "end_offset"))
    h = h.withColumn("_w_text", covered_text("_t_text", "_w_lo", "_w_hi")).drop("_t_text")
    return mark_windows(h, markup, key).drop("_w_text", "_w_lo", "_w_hi")


def section_concordance(hits: DataFrame, sections: DataFrame, texts: DataFrame, markup: DataFrame) -> DataFrame:
    """Each hit's whole section with the ``markup`` spans written inline as tags.

    One row for each hit and each distinct section that contains it, with the section's type as
    ``section``; ``markup`` has that type as its outermost tag.  Tags, escapes and missing
    texts are treated as in ``markup_concordance``.  ``hits`` must be distinct by span identity.
    """
    key = [*(c for c in IDENTITY if c in hits.columns), "section", "_w_lo", "_w_hi"]
    s = sections.select(
        F.col("doc_id").alias("_s_doc"), F.col("annot_type").alias("section"), F.col("start_offset").alias("_s_lo"), F.col("end_offset").alias("_s_hi")
    ).distinct()
    inside = (F.col("_s_lo") <= hits["start_offset"]) & (hits["end_offset"] <= F.col("_s_hi"))
    t = texts.select(F.col("doc_id").alias("_t_doc"), F.col("text").alias("_t_text"))
    h = hits.join(s, (hits["doc_id"] == s["_s_doc"]) & inside).join(t, F.col("_s_doc") == t["_t_doc"], "left")
    h = h.withColumn("_w_lo", F.greatest("_s_lo", F.lit(0)).cast("bigint"))
    h = h.withColumn("_w_hi", F.coalesce(F.least("_s_hi", F.length("_t_text").cast("bigint")), "_s_hi"))
    h = h.withColumn("_w_text", covered_text("_t_text", "_w_lo", "_w_hi")).drop("_t_text", "_t_doc", "_s_doc", "_s_lo", "_s_hi")
    tagged = F.concat(F.lit("<"), F.col("section"), F.lit(">"), F.col("markup"), F.lit("</"), F.col("section"), F.lit(">"))
    return mark_windows(h, markup, key).withColumn("markup", tagged).drop("_w_text", "_w_lo", "_w_hi")


def mark_windows(h: DataFrame, markup: DataFrame, key: list[str]) -> DataFrame:
    """Add ``markup``: the text ``_w_text`` of the window from ``_w_lo`` to ``_w_hi`` with markup spans as tags.

    ``key`` tells windows apart.  Markup spans meet windows through the document and the
    bins of the window, are collected per window (bounded by it) and spliced with
    higher-order functions, so no Python runs on the executors.
    """
    from spanscope.operators.spans import BIN_WIDTH

    m = (
        markup.where(F.col("start_offset") <= F.col("end_offset"))
        .select(
            F.col("doc_id").alias("_m_doc"), F.col("annot_type").alias("_m_type"),
            F.col("start_offset").alias("_m_s"), F.col("end_offset").alias("_m_e"),
        )
        .dropDuplicates()
        .withColumn("_m_bin", F.floor(F.col("_m_s") / F.lit(BIN_WIDTH)))
    )
    win = h.where(F.col("_w_text").isNotNull() & (F.col("_w_lo") <= F.col("_w_hi")))
    win = win.select(*dict.fromkeys([*key, "_w_lo", "_w_hi"]))
    win = win.withColumn(
        "_w_bin", F.explode(F.sequence(F.floor(F.col("_w_lo") / F.lit(BIN_WIDTH)), F.floor(F.col("_w_hi") / F.lit(BIN_WIDTH))))
    )
    inside = win.join(
        m,
        (win["doc_id"] == m["_m_doc"]) & (win["_w_bin"] == m["_m_bin"])
        & (m["_m_s"] >= win["_w_lo"]) & (m["_m_e"] <= win["_w_hi"]),
        "inner",
    )
    # sorted by start, then longer first: outer spans precede the spans they enclose
    tags = inside.groupBy(*key).agg(
        F.array_sort(
            F.collect_list(F.struct(F.col("_m_s").alias("s"), (-F.col("_m_e")).alias("neg_e"), F.col("_m_type").alias("t")))
        ).alias("_tags")
    )
    h = h.join(tags, key, "left")

    tag_type = "array<struct<s:bigint,e:bigint,t:string>>"
    kept = F.aggregate(
        F.coalesce(F.col("_tags"), F.array().cast("array<struct<s:bigint,neg_e:bigint,t:string>>")),
        F.array().cast(tag_type),
        lambda acc, x: F.when(
            F.exists(acc, lambda k: (x["s"] >= k["s"]) & (x["s"] < k["e"]) & (-x["neg_e"] > k["e"])), acc
        ).otherwise(F.concat(acc, F.array(F.struct(x["s"].alias("s"), (-x["neg_e"]).alias("e"), x["t"].alias("t"))))),
    )
    h = h.withColumn("_kept", kept)

    def event(pos, kind, order, tag):
        return F.struct(pos.cast("bigint").alias("pos"), F.lit(kind).alias("kind"), order.cast("bigint").alias("ord"), tag.alias("tag"))

    # at one position: closes first (inner before outer), then opens (outer before inner);
    # a zero-length span is one event that opens and closes at once
    opens = F.transform(
        F.col("_kept"),
        lambda k, i: event(
            k["s"], 1, i,
            F.when(k["s"] == k["e"], F.concat(F.lit("<"), k["t"], F.lit("></"), k["t"], F.lit(">")))
            .otherwise(F.concat(F.lit("<"), k["t"], F.lit(">"))),
        ),
    )
    closes = F.transform(
        F.filter(F.col("_kept"), lambda k: k["s"] < k["e"]),
        lambda k: event(k["e"], 0, -k["s"], F.concat(F.lit("</"), k["t"], F.lit(">"))),
    )
    h = h.withColumn("_events", F.array_sort(F.concat(closes, opens)))
    lo, hi = F.col("_w_lo"), F.col("_w_hi")
    part = lambda start, stop: xml_escape(covered_text("_w_text", start - lo, stop - lo))
    spliced = F.aggregate(
        F.col("_events"),
        F.struct(lo.alias("cur"), F.lit("").alias("out")),
        lambda acc, ev: F.struct(
            ev["pos"].alias("cur"),
            F.concat(acc["out"], part(acc["cur"], ev["pos"]), ev["tag"]).alias("out"),
        ),
        lambda acc: F.concat(acc["out"], part(acc["cur"], hi)),
    )
    h = h.withColumn("markup", F.when(F.col("_w_text").isNotNull(), spliced))
    return h.drop("_tags", "_kept", "_events")
