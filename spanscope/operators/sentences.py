"""Rule-based sentence spans over document texts.

A text is cut into consecutive pieces: each piece is the shortest run ending
with one or more of ``. ! ?``, then any closing ``" ' ) ]``, then one or more of
space, tab, CR or LF; the last piece runs to the end.  A piece is merged into the
next while its last word is a listed abbreviation or a single letter and a dot.
Sentences are the merged pieces trimmed of space, tab, CR and LF; blank ones are
dropped, and the rest are numbered from 0 in text order.

Offsets come from running sums over each document's pieces.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spanscope.schema import SENTENCE_SET

# Words after which a full stop does not end a sentence (case-sensitive).
DEFAULT_ABBREVIATIONS = ["e.g.", "i.e.", "al.", "vs.", "approx.", "ca.", "Fig.", "Dr."]

PIECE_PATTERN = r"(?s).*?[.!?]+[\"')\]]*[ \t\r\n]+|(?s).+"


def sentence_spans(texts: DataFrame, abbreviations: Iterable[str] | None = None, annot_set: str = SENTENCE_SET) -> DataFrame:
    """One stored sentence row per sentence of every ``(doc_id, text)`` row.

    Pieces are cut with one regex per document and measured where the text is:
    length, leading and trailing whitespace, and whether the piece's last word
    joins it to the next.  Only those numbers move through the single shuffle by
    ``doc_id``; running sums over each document's pieces give the offsets and the
    sentence each piece belongs to, and later steps reuse that partitioning.
    """
    abbrevs = list(DEFAULT_ABBREVIATIONS if abbreviations is None else abbreviations)
    pieces = texts.select("doc_id", F.posexplode(F.regexp_extract_all(F.col("text"), F.lit(PIECE_PATTERN), 0)).alias("pos", "p"))
    word = F.regexp_extract("p", r"([^ \t\r\n]*)[ \t\r\n]*\z", 1)
    joins = word.isin(abbrevs) | word.rlike(r"^\p{L}\.$") if abbrevs else word.rlike(r"^\p{L}\.$")
    core = F.regexp_replace("p", r"^[ \t\r\n]+", "")
    measured = pieces.select(
        "doc_id", "pos",
        F.length("p").cast("bigint").alias("n"),
        (F.length("p") - F.length(core)).cast("bigint").alias("lead"),
        F.length(F.regexp_extract("p", r"[ \t\r\n]*\z", 0)).cast("bigint").alias("trail"),
        F.when(F.length(core) == 0, F.lit(0)).otherwise(F.lit(1)).alias("has_text"),
        joins.alias("joins"),
    )
    w = Window.partitionBy("doc_id").orderBy("pos")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    # a piece starts a new sentence unless the piece before it joins the next
    starts = F.coalesce(F.sum(F.when(F.col("joins"), 0).otherwise(1)).over(before), F.lit(0))
    placed = measured.select(
        "doc_id", "pos", "n", "lead", "trail", "has_text",
        (F.sum("n").over(upto) - F.col("n")).alias("start"),
        starts.alias("sentence"),
    )
    # trimmed bounds: first piece with text gives the start, last piece with text the end
    grouped = placed.groupBy("doc_id", "sentence").agg(
        F.min(F.when(F.col("has_text") == 1, F.col("start") + F.col("lead"))).alias("s"),
        F.max(F.when(F.col("has_text") == 1, F.col("start") + F.col("n") - F.col("trail"))).alias("e"),
    ).where(F.col("s").isNotNull())
    numbered = grouped.withColumn("annot_id", (F.row_number().over(Window.partitionBy("doc_id").orderBy("s")) - 1).cast("bigint"))
    return numbered.select(
        "doc_id",
        F.lit(annot_set).alias("annot_set"),
        F.lit("sentence").alias("annot_type"),
        F.col("s").cast("bigint").alias("start_offset"),
        F.col("e").cast("bigint").alias("end_offset"),
        "annot_id",
        F.concat(F.lit("origAnnotID="), F.col("annot_id").cast("string")).alias("other"),
    )
