"""Nearest span of one kind for each span of another, without pairing every two spans."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spanscope.operators.spans import _bin, _bins


def nearest_span(queries: DataFrame, targets: DataFrame) -> DataFrame:
    """For each query span, the nearest target span of the same document.

    ``gap`` is 0 when the spans overlap or touch, else the characters between the
    facing edges.  Ties go to the smaller target start, then the smaller target id.
    Inputs have ``doc_id, annot_id, start_offset, end_offset`` and targets also
    ``identifier``; the output has one row per query with ``t_annot_id``,
    ``t_identifier`` and ``gap`` (null when the document has no target).

    Touching or overlapping targets come from a binned interval join, which only
    emits pairs that actually meet.  Targets wholly to the left or right come from
    running maxima and minima over each document's spans sorted by position, so the
    work is a sort per document rather than a product of its spans.
    """
    q = queries.select("doc_id", "annot_id", "start_offset", "end_offset")
    t = targets.select("doc_id", "annot_id", "start_offset", "end_offset", "identifier")

    # gap 0: t.start <= q.end and q.start <= t.end; reported in the bin of the later start
    qb = q.select(F.col("doc_id").alias("q_doc"), F.col("annot_id").alias("q_id"), F.col("start_offset").alias("q_s"), F.col("end_offset").alias("q_e"))
    qb = qb.withColumn("_bin", F.explode(_bins(F.col("q_s"), F.col("q_e"))))
    tb = t.select(F.col("doc_id").alias("t_doc"), F.col("annot_id").alias("t_id"), F.col("start_offset").alias("t_s"), F.col("end_offset").alias("t_e"), F.col("identifier").alias("t_ident"))
    tb = tb.withColumn("_tbin", F.explode(_bins(F.col("t_s"), F.col("t_e"))))
    touching = qb.join(
        tb,
        (qb["q_doc"] == tb["t_doc"]) & (qb["_bin"] == tb["_tbin"])
        & (tb["t_s"] <= qb["q_e"]) & (qb["q_s"] <= tb["t_e"])
        & (qb["_bin"] == _bin(F.greatest(qb["q_s"], tb["t_s"]))),
        "inner",
    )
    best0 = touching.groupBy("q_doc", "q_id", "q_s", "q_e").agg(
        F.min(F.struct(F.col("t_s").alias("s"), F.col("t_id").alias("id"), F.col("t_ident").alias("ident"))).alias("zero")
    )

    def events(q_pos, q_kind, t_pos, t_kind, payload):
        qe = q.select("doc_id", F.col(q_pos).alias("pos"), F.lit(q_kind).alias("kind"),
                      F.struct(F.col("annot_id").alias("id"), F.col("start_offset").alias("s"), F.col("end_offset").alias("e")).alias("q"),
                      F.lit(None).cast(payload).alias("p"))
        te = t.select("doc_id", F.col(t_pos).alias("pos"), F.lit(t_kind).alias("kind"),
                      F.lit(None).cast("struct<id:bigint,s:bigint,e:bigint>").alias("q"),
                      _payload(t_pos).alias("p"))
        return qe.unionByName(te)

    def _payload(kind):
        if kind == "end_offset":  # left side: largest end, then smaller start, then smaller id
            return F.struct(F.col("end_offset").alias("e"), (-F.col("start_offset")).alias("neg_s"), (-F.col("annot_id")).alias("neg_id"), F.col("identifier").alias("ident"))
        return F.struct(F.col("start_offset").alias("s"), F.col("annot_id").alias("id"), F.col("identifier").alias("ident"))

    left_type = "struct<e:bigint,neg_s:bigint,neg_id:bigint,ident:string>"
    right_type = "struct<s:bigint,id:bigint,ident:string>"
    # targets ending strictly before the query start: queries sort before targets at one position
    le = events("start_offset", 0, "end_offset", 1, left_type)
    wl = Window.partitionBy("doc_id").orderBy("pos", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    left = le.withColumn("best", F.max("p").over(wl)).where(F.col("kind") == 0).select("doc_id", "q", F.col("best").alias("left"))
    # targets starting strictly after the query end: targets sort before queries at one position
    re_ = events("end_offset", 1, "start_offset", 0, right_type)
    wr = Window.partitionBy("doc_id").orderBy("pos", "kind").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    right = re_.withColumn("best", F.min("p").over(wr)).where(F.col("kind") == 1).select("doc_id", "q", F.col("best").alias("right"))

    key = ["doc_id", "q"]
    sides = left.join(right, key, "full_outer")
    sides = sides.select(
        "doc_id", F.col("q.id").alias("q_id"), F.col("q.s").alias("q_s"), F.col("q.e").alias("q_e"), "left", "right"
    )
    best0 = best0.withColumnRenamed("q_doc", "doc_id")
    out = sides.join(best0, ["doc_id", "q_id", "q_s", "q_e"], "left")
    gap_l = F.col("q_s") - F.col("left.e")
    gap_r = F.col("right.s") - F.col("q_e")
    use_left = F.col("left").isNotNull() & (F.col("right").isNull() | (gap_l <= gap_r))
    return out.select(
        "doc_id",
        F.col("q_id").alias("annot_id"),
        F.col("q_s").alias("start_offset"),
        F.col("q_e").alias("end_offset"),
        F.when(F.col("zero").isNotNull(), F.col("zero.id")).when(use_left, -F.col("left.neg_id")).otherwise(F.col("right.id")).alias("t_annot_id"),
        F.when(F.col("zero").isNotNull(), F.col("zero.ident")).when(use_left, F.col("left.ident")).otherwise(F.col("right.ident")).alias("t_identifier"),
        F.when(F.col("zero").isNotNull(), F.lit(0).cast("bigint")).when(use_left, gap_l).otherwise(gap_r).alias("gap"),
    )
