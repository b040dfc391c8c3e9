"""Caret-delimited annotation files: ``id^set^type^start^end[^k=v&k=v]`` per line.

The file name is the document id.  Import keeps the newest file of each path,
skips empty and aborted payloads whole, and rejects bad lines one by one with a
reason, so one broken line never stops a load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanscope.schema import STORED


def is_integer(value: F.Column) -> F.Column:
    """Whether a string is a decimal number that fits a BIGINT."""
    return value.rlike("^-?[0-9]+$") & value.try_cast("bigint").isNotNull()


def latest_files(files: DataFrame, key: str = "file_path") -> DataFrame:
    """The row with the latest ``modified_at`` per ``key``; copies of that row count once."""
    order = F.struct("modified_at", "payload")
    return files.groupBy(key).agg(F.max_by(F.struct(*[c for c in files.columns if c != key]), order).alias("_f")).select(
        key, "_f.*"
    )


def is_skipped(payload) -> F.Column:
    """An empty payload, or one an aborted tool left starting with ``***``."""
    p = F.col(payload) if isinstance(payload, str) else payload
    return (F.length(p) == 0) | p.startswith("***")


def drop_aborted(payloads: DataFrame, payload: str = "payload") -> DataFrame:
    """Payloads worth importing: non-empty and not starting with ``***``; the test is per file."""
    return payloads.where(~is_skipped(payload))


def split_lines(payloads: DataFrame, payload: str = "payload") -> DataFrame:
    """Lines of each payload, numbered from 1, one trailing CR dropped, empty lines ignored."""
    lines = payloads.select(
        *[c for c in payloads.columns if c != payload],
        F.posexplode(F.split(F.col(payload), "\n")).alias("_pos", "_raw"),
    )
    lines = lines.withColumn("line", F.regexp_replace("_raw", r"\r\z", "")).where(F.length("line") > 0)
    return lines.withColumn("line_no", (F.col("_pos") + 1).cast("int")).drop("_pos", "_raw")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse caret lines into stored columns with a ``reason`` that is null for accepted lines.

    Trailing ``^`` characters are stripped before splitting.  Five fields give a null
    ``other``, six keep the sixth verbatim; any other count, or an id, start or end
    that is not an integer, rejects the line.
    """
    fields = F.split(F.regexp_replace("line", r"\^+\z", ""), r"\^")
    out = lines.withColumn("_f", fields).withColumn("_n", F.size("_f"))

    def field(i):
        return F.try_element_at("_f", F.lit(i))

    num_ok = F.coalesce(is_integer(field(1)) & is_integer(field(4)) & is_integer(field(5)), F.lit(False))
    reason = (
        F.when(~F.col("_n").isin(5, 6), F.concat(F.lit("expected 5 or 6 fields, found "), F.col("_n").cast("string")))
        .when(~num_ok, F.lit("id, start or end is not an integer"))
    )
    return out.select(
        *lines.columns,
        F.when(num_ok, field(1).try_cast("bigint")).alias("annot_id"),
        field(2).alias("annot_set"),
        field(3).alias("annot_type"),
        F.when(num_ok, field(4).try_cast("bigint")).alias("start_offset"),
        F.when(num_ok, field(5).try_cast("bigint")).alias("end_offset"),
        F.when(F.col("_n") == 6, field(6)).alias("other"),
        reason.alias("reason"),
    )


def import_caret(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stored rows and rejected lines of ``(doc_id, payload[, file_path])`` rows.

    Returns ``(accepted, rejects)``; ``rejects`` holds the file, line number, line
    and reason.  Repeated lines give repeated rows.
    """
    if "file_path" not in payloads.columns:
        payloads = payloads.withColumn("file_path", F.col("doc_id"))
    parsed = parse_lines(split_lines(drop_aborted(payloads.select("file_path", "doc_id", "payload"))))
    accepted = parsed.where(F.col("reason").isNull()).select(*STORED)
    rejects = parsed.where(F.col("reason").isNotNull()).select("file_path", "doc_id", "line_no", "line", "reason")
    return accepted, rejects


def export_caret(annots: DataFrame) -> DataFrame:
    """One caret payload per document: lines ordered by start, end, id, then text, joined by LF.

    ``other`` is appended verbatim after a sixth ``^`` when it is not null.  Exact
    copies give repeated lines.  A document's lines are gathered in one row, which
    is bounded by the size of one document's layer.
    """
    line = F.concat_ws(
        "^", F.col("annot_id").cast("string"), "annot_set", "annot_type",
        F.col("start_offset").cast("string"), F.col("end_offset").cast("string"), "other",
    )
    keyed = annots.select("doc_id", F.struct("start_offset", "end_offset", "annot_id", line.alias("line")).alias("k"))
    return keyed.groupBy("doc_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("k")), lambda k: k["line"]), "\n").alias("payload")
    )


def count_lines(payload) -> F.Column:
    """Non-empty lines of a payload after dropping each line's trailing CR."""
    p = F.col(payload) if isinstance(payload, str) else payload
    return F.size(F.filter(F.split(p, "\n"), lambda l: F.length(F.regexp_replace(l, r"\r\z", "")) > 0)).cast("bigint")
