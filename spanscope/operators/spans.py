"""The span algebra: filters, positional semi joins, unions and scoped pairs.

Every positional join requires equal ``doc_id``.  Containment includes equal
boundaries.  The joins return rows of the left input only, each input row at most
once, so exact copies in the left input survive as copies.

Interval joins are equi-joins on ``(doc_id, bin)`` plus a range test.  A span of
the probing side falls in exactly one bin (that of its start, or of its end for
distance joins); the other side is replicated into every bin it can reach.  A
long document therefore splits into many join keys instead of one, and the
per-key work stays bounded however the rows are spread over documents.

A span whose end lies before its start is malformed and reported by the bounds
check.  It contains nothing and nothing contains it; distance joins compare one
end of each span, so there it matches like any other.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanscope.functions.properties import property_value
from spanscope.schema import IDENTITY

# Width in code points of the offset bins that split a document into join keys.
BIN_WIDTH = 2048


def _bin(offset: Column) -> Column:
    return F.floor(offset / F.lit(BIN_WIDTH)).cast("bigint")


def _bins(lo: Column, hi: Column) -> Column:
    """Every bin that holds a position in ``[lo, hi]`` (``hi >= lo``)."""
    return F.sequence(_bin(lo), _bin(hi))


def _wellformed(df: DataFrame) -> DataFrame:
    """Spans with ``start <= end``; an inverted span is malformed and matches nothing."""
    return df.where(F.col("start_offset") <= F.col("end_offset"))


def _prefixed(df: DataFrame, prefix: str, cols: Iterable[str]) -> DataFrame:
    return df.select(*[F.col(c).alias(prefix + c) for c in cols])


def misfit(length: Column) -> Column:
    """Why a span does not fit its document's text of ``length`` code points; null if it fits."""
    return (
        F.when(length.isNull(), "no_text")
        .when(F.col("start_offset") < 0, "negative_start")
        .when(F.col("end_offset") < F.col("start_offset"), "inverted")
        .when(F.col("end_offset") > length, "past_end")
    )


# ---------------------------------------------------------------- filters


def filter_type(annots: DataFrame, *types: str) -> DataFrame:
    """Spans whose ``annot_type`` is one of ``types``."""
    return annots.where(F.col("annot_type").isin(list(types)))


def filter_property(annots: DataFrame, name: str, value: str) -> DataFrame:
    """Spans whose decoded property ``name`` equals ``value`` exactly."""
    return annots.where(property_value("other", name) == F.lit(value))


def filter_property_in(annots: DataFrame, name: str, values: Iterable[str]) -> DataFrame:
    """Spans whose decoded property ``name`` is one of ``values``; an empty list matches nothing."""
    vals = [str(v) for v in values]
    if not vals:
        return annots.where(F.lit(False))
    return annots.where(property_value("other", name).isin(vals))


def project_properties(annots: DataFrame, *names: str, keep: Iterable[str] = ()) -> DataFrame:
    """Lift decoded properties to columns, next to the ``keep`` columns; a missing key is null."""
    return annots.select(*keep, *[property_value("other", n).alias(n) for n in names])


# ---------------------------------------------------------------- semi joins


def _semi(left: DataFrame, right: DataFrame, left_key: Column, right_keys: Column, cond) -> DataFrame:
    """Left rows with a right row in the same ``(doc_id, bin)`` satisfying ``cond(l, r)``."""
    lcols = left.columns
    l = left.withColumn("_bin", left_key)
    r = _prefixed(right, "r_", ["doc_id", "start_offset", "end_offset", *[c for c in ("annot_set", "annot_type", "annot_id") if c in right.columns]])
    r = r.withColumn("_bin", F.explode(right_keys(r)))
    on = (l["doc_id"] == r["r_doc_id"]) & (l["_bin"] == r["_bin"]) & cond(l, r)
    return l.join(r, on, "left_semi").select(*lcols)


def contained_in(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left spans that lie inside some right span: ``r.start <= l.start`` and ``l.end <= r.end``."""

    def cond(l, r):
        return (r["r_start_offset"] <= l["start_offset"]) & (l["end_offset"] <= r["r_end_offset"])

    return _semi(
        _wellformed(left), _wellformed(right), _bin(F.col("start_offset")),
        lambda r: _bins(r["r_start_offset"], r["r_end_offset"]), cond,
    )


def contains(left: DataFrame, right: DataFrame, copies: bool = True) -> DataFrame:
    """Left spans that enclose some right span: ``l.start <= r.start`` and ``r.end <= l.end``.

    The container side is the replicated one, so a container can meet contained
    spans in several bins; matches are de-duplicated by row.  With ``copies`` the
    containers are first collapsed to distinct rows with a copy count and expanded
    back afterwards, so exact copies survive; without it each distinct container
    comes out once, which is all a following join needs.
    """
    cols = left.columns
    base = _wellformed(left)
    if copies:
        base = base.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    l = base.withColumn("_bin", F.explode(_bins(F.col("start_offset"), F.col("end_offset"))))
    r = _prefixed(_wellformed(right), "r_", ["doc_id", "start_offset", "end_offset"])
    r = r.withColumn("_bin", _bin(F.col("r_start_offset")))
    on = (
        (l["doc_id"] == r["r_doc_id"]) & (l["_bin"] == r["_bin"])
        & (l["start_offset"] <= r["r_start_offset"]) & (r["r_end_offset"] <= l["end_offset"])
    )
    matched = l.join(r, on, "left_semi").drop("_bin").dropDuplicates(cols)
    if not copies:
        return matched
    return matched.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("_copies").cast("int")))).select(*cols)


def before(left: DataFrame, right: DataFrame, distance: int | None = None) -> DataFrame:
    """Left spans ending shortly before some right span: ``0 <= r.start - l.end < distance``.

    Touching spans match, overlapping ones do not; ``distance=None`` is unbounded.
    """
    if distance is None:
        return _unbounded(left, right, lambda l, r: r["r_start_offset"] >= l["end_offset"])
    d = int(distance)
    if d <= 0:
        return left.where(F.lit(False))

    def cond(l, r):
        gap = r["r_start_offset"] - l["end_offset"]
        return (gap >= 0) & (gap < d)

    return _semi(
        left, right, _bin(F.col("end_offset")),
        lambda r: _bins(r["r_start_offset"] - F.lit(d - 1), r["r_start_offset"]), cond,
    )


def after(left: DataFrame, right: DataFrame, distance: int | None = None) -> DataFrame:
    """Left spans starting shortly after some right span: ``0 <= l.start - r.end < distance``."""
    if distance is None:
        return _unbounded(left, right, lambda l, r: l["start_offset"] >= r["r_end_offset"])
    d = int(distance)
    if d <= 0:
        return left.where(F.lit(False))

    def cond(l, r):
        gap = l["start_offset"] - r["r_end_offset"]
        return (gap >= 0) & (gap < d)

    return _semi(
        left, right, _bin(F.col("start_offset")),
        lambda r: _bins(r["r_end_offset"], r["r_end_offset"] + F.lit(d - 1)), cond,
    )


def _unbounded(left: DataFrame, right: DataFrame, cond) -> DataFrame:
    """Per-document semi join for a one-sided test; only the extreme right span matters."""
    r = right.groupBy("doc_id").agg(
        F.max("start_offset").alias("r_start_offset"), F.min("end_offset").alias("r_end_offset")
    ).withColumnRenamed("doc_id", "r_doc_id")
    return left.join(r, (left["doc_id"] == r["r_doc_id"]) & cond(left, r), "left_semi")


def either(*annots: DataFrame, distinct: bool = True) -> DataFrame:
    """Union of span sets; ``distinct`` keeps one row per identity."""
    out = annots[0]
    for a in annots[1:]:
        out = out.unionByName(a)
    return out.dropDuplicates(IDENTITY) if distinct else out


# ---------------------------------------------------------------- scoped pairs


def spans_in_scope(mentions: DataFrame, scope: DataFrame, prefix: str) -> DataFrame:
    """Every (scope span, mention) pair with the mention inside the scope span.

    Scope spans are identified by ``(doc_id, start_offset, end_offset)``.  The mention
    columns come out with ``prefix``; the scope as ``scope_start`` and ``scope_end``.
    """
    s = (
        scope.where(F.col("start_offset") <= F.col("end_offset"))
        .select("doc_id", F.col("start_offset").alias("scope_start"), F.col("end_offset").alias("scope_end"))
        .dropDuplicates()
        .withColumn("_bin", F.explode(_bins(F.col("scope_start"), F.col("scope_end"))))
    )
    m = mentions.where(F.col("start_offset") <= F.col("end_offset"))
    m = m.select(
        F.col("doc_id").alias("m_doc_id"), *[F.col(c).alias(prefix + c) for c in mentions.columns if c != "doc_id"]
    ).withColumn("_mbin", _bin(F.col(prefix + "start_offset")))
    on = (
        (s["doc_id"] == m["m_doc_id"]) & (s["_bin"] == m["_mbin"])
        & (s["scope_start"] <= m[prefix + "start_offset"]) & (m[prefix + "end_offset"] <= s["scope_end"])
    )
    return s.join(m, on, "inner").drop("_bin", "_mbin", "m_doc_id")


def cooccurrence_pairs(left: DataFrame, right: DataFrame, scope: DataFrame) -> DataFrame:
    """Both members of each (left, right) pair inside a common scope span.

    One row per distinct scope span, left mention and right mention; a mention never
    pairs with itself.  A pair inside two scope spans appears once per scope span.
    """
    keep = ["annot_set", "annot_type", "start_offset", "end_offset", "annot_id", "other"]
    l = spans_in_scope(left.select("doc_id", *keep).dropDuplicates(IDENTITY), scope, "l_")
    r = spans_in_scope(right.select("doc_id", *keep).dropDuplicates(IDENTITY), scope, "r_")
    r = r.withColumnRenamed("doc_id", "rd").withColumnRenamed("scope_start", "rs").withColumnRenamed("scope_end", "re")
    on = (l["doc_id"] == r["rd"]) & (l["scope_start"] == r["rs"]) & (l["scope_end"] == r["re"])
    same = (
        (l["l_annot_set"] == r["r_annot_set"]) & (l["l_annot_type"] == r["r_annot_type"])
        & (l["l_start_offset"] == r["r_start_offset"]) & (l["l_end_offset"] == r["r_end_offset"])
        & (l["l_annot_id"] == r["r_annot_id"])
    )
    return l.join(r, on & ~same, "inner").drop("rd", "rs", "re")


def overlapping_pairs(spans: DataFrame) -> DataFrame:
    """Unordered pairs of spans of one document whose ranges overlap.

    ``a.start < b.end`` and ``b.start < a.end``; touching and zero-length spans never
    overlap.  A pair is reported only in the bin of the later start, which both spans
    reach, so it comes out once without a de-duplicating shuffle.
    """
    cols = ["annot_type", "start_offset", "end_offset", "annot_id", "other"]
    base = spans.where(F.col("start_offset") < F.col("end_offset")).select("doc_id", *cols)
    a = base.select(F.col("doc_id"), *[F.col(c).alias("a_" + c) for c in cols]).withColumn(
        "_bin", F.explode(_bins(F.col("a_start_offset"), F.col("a_end_offset") - 1))
    )
    b = base.select(F.col("doc_id").alias("b_doc_id"), *[F.col(c).alias("b_" + c) for c in cols]).withColumn(
        "_bbin", F.explode(_bins(F.col("b_start_offset"), F.col("b_end_offset") - 1))
    )
    a_key = F.struct("a_start_offset", "a_end_offset", "a_annot_id", "a_annot_type")
    b_key = F.struct("b_start_offset", "b_end_offset", "b_annot_id", "b_annot_type")
    on = (
        (a["doc_id"] == b["b_doc_id"]) & (a["_bin"] == b["_bbin"])
        & (a["a_start_offset"] < b["b_end_offset"]) & (b["b_start_offset"] < a["a_end_offset"])
        & (a_key < b_key)
        & (a["_bin"] == _bin(F.greatest(a["a_start_offset"], b["b_start_offset"])))
    )
    return a.join(b, on, "inner").drop("_bin", "_bbin", "b_doc_id")
