"""Secrets in texts: known forms, and strings whose characters look random.

Known forms are assignments to names such as ``password``, access keys and long
hexadecimal strings.  Other candidates are long runs of the characters that encoded keys
consist of.  A window slides over each candidate; the Shannon entropy of its characters
follows from counts that change by one character in and one out.  What counts as random
depends on the classes of characters that the candidate mixes.  Candidates of well-known
harmless forms are let through.  Known forms are cut out first, and what remains around
them is judged by itself.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanscope.tables import load

ASSIGNMENT = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kinds in the order in which equal starts are listed, and the pattern of each.
KNOWN_FORMS = {"assign": ASSIGNMENT, "access": "AKIA[A-Z0-9]{16,}", "hex": "[0-9a-f]{24,}"}
CANDIDATE = "[A-Za-z0-9+/_=-]{20,}"
#: Classes of candidates, the first that matches, and the entropy in bits from which a window is random.
CLASSES = {
    "digits": ("^[0-9+/_=-]+$", 9.0),
    "hexadecimal": ("^[0-9A-Fa-f]+$", 3.0),
    "letters and digits": ("^(?=[^0-9]*+[0-9])(?=[^A-Z]*+[A-Z])[^a-z]*+[a-z]", 3.6),
    "one case and digits": ("^(?=(?:[^0-9]*+[0-9]){3})[^A-Za-z]*+[A-Za-z]", 3.6),
    "letters of both cases": ("^(?=[^A-Z]*+[A-Z])(?=[^a-z]*+[a-z]).*[A-Za-z0-9+]{20}", 3.8),
    "capitals": ("[A-Z0-9+]{20}", 3.6),
    "small letters and a digit": ("^(?=[^0-9]*+[0-9]).*[a-z0-9+]{20}", 3.8),
    # Long compound words are as mixed as random small letters.
    "others": ("", 9.0),
}
#: A number, or letters that are few, all small or capitalized like words.
WORD = "^(?:[A-Za-z]{1,19}|[a-z]+|[a-z]*(?:[A-Z]{1,4}[a-z]{2,})++[A-Z]{0,4}|[0-9]+)$"
#: Harmless forms besides paths of plain words: UUIDs and dates with times.
ALLOWED = [
    "^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    "^[0-9]{4}-[0-9]{2}-[0-9]{2}[T_]?[0-9+_-]*Z?$",
]
SPAN = "struct<start: int, rank: int, end: int, kind: string>"


def no_spans() -> Column:
    return F.expr(f"cast(array() as array<{SPAN}>)")


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def in_blocks(items: Column) -> Column:
    """An array cut into about as many blocks as each of them holds items.

    What is gathered in a fold is copied at every step, so long arrays are folded by blocks.
    """

    def cut(size: Column) -> Column:
        count = F.greatest(F.ceil(F.size(items) / size), F.lit(1)).cast("int")
        return F.transform(F.sequence(F.lit(0), count - 1), lambda i: F.slice(items, i * size + 1, size))

    return bind(F.greatest(F.ceil(F.sqrt(F.size(items))), F.lit(1)).cast("int"), cut)


def fold_blocks(items: Column, reached: Callable[[Column, Column], Column], fold: Callable[[Column, Column], Column]) -> Column:
    """The arrays that ``fold(block, at)`` makes of the blocks of ``items``, one after another.

    ``at`` is the place in the text that earlier blocks reached: ``reached(at, item)`` after each item.
    """

    def places(blocks: Column) -> Column:
        def add(state: Column, block: Column) -> Column:
            return F.struct(F.aggregate(block, state["at"], reached).alias("at"), F.array_append(state["all"], state["at"]).alias("all"))

        return F.aggregate(blocks, F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<int>)").alias("all")), add, lambda state: state["all"])

    return bind(in_blocks(items), lambda blocks: F.flatten(F.zip_with(blocks, places(blocks), fold)))


def matches(text: Column, pattern: str, kind: str, rank: int, passes: Column | None = None) -> Column:
    """Spans of the matches of ``pattern``, in code points.

    The stretches between the matches and the matches themselves add up to the places.
    ``passes`` is an array that says which matches count.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # The stretch after the last match has no match of its own.
    lengths = F.filter(
        F.zip_with(F.split(text, pattern, -1), found, lambda gap, match: F.struct(F.length(gap).alias("gap"), F.length(match).alias("own"))),
        lambda one: one["own"].isNotNull(),
    )

    def add(state: Column, one: Column) -> Column:
        start = state["at"] + one["gap"]
        end = start + one["own"]
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"))
        return F.struct(end.alias("at"), F.array_append(state["spans"], span).alias("spans"))

    def spans_of(block: Column, at: Column) -> Column:
        return F.aggregate(block, F.struct(at.alias("at"), no_spans().alias("spans")), add, lambda state: state["spans"])

    spans = fold_blocks(lengths, lambda at, one: at + one["gap"] + one["own"], spans_of)
    if passes is not None:
        spans = bind(passes, lambda counts: F.filter(spans, lambda span, i: F.get(counts, i)))
    return F.when(text.rlike(pattern), spans).otherwise(no_spans())


def window_entropy(candidate: Column, window: int) -> Column:
    """The highest Shannon entropy, in bits, of any ``window`` characters in a row.

    With counts c of the window's characters, it is log2(window) minus the sum of
    c * log2(c) over the window's length.  A step lets one character in and one out, and
    changes the sum by what their counts among the others say.
    """

    def highest(chars: Column) -> Column:
        weight = lambda count: F.when(count > 0, count * F.log2(F.greatest(count, F.lit(1)))).otherwise(0.0)

        def change(char: Column, others: Column) -> Column:
            count = F.size(others) - F.size(F.array_remove(others, char))
            return weight(count + 1) - weight(count)

        def step(char: Column, i: Column) -> Column:
            first = F.greatest(i - (window - 1), F.lit(0))
            leaving = F.get(chars, i - window)
            return bind(
                F.slice(chars, first + 1, i - first),
                lambda others: change(char, others) - F.when(leaving.isNotNull(), change(leaving, others)).otherwise(0.0),
            )

        def add(state: Column, one: Column) -> Column:
            total, seen = state["total"] + one, state["seen"] + 1
            least = F.when(seen >= window, F.least(state["least"], total)).otherwise(state["least"])
            return F.struct(total.alias("total"), least.alias("least"), seen.alias("seen"))

        start = F.struct(F.lit(0.0).alias("total"), F.lit(float("inf")).alias("least"), F.lit(0).alias("seen"))
        return F.aggregate(F.transform(chars, step), start, add, lambda state: state["least"])

    return F.log2(F.lit(float(window))) - bind(F.split(candidate, ""), highest) / window


def replace_spans(text: Column, spans: Column, by: Callable[[Column], Column]) -> Column:
    """``text`` with ``by(length)`` in place of what each of the sorted ``spans`` covers."""

    def replaced(block: Column, before: Column) -> Column:
        # Only a block's own part of the text is searched for its spans.
        end = F.aggregate(block, before, lambda at, span: F.greatest(at, span["end"]))

        def within(part: Column) -> Column:
            def cut(state: Column, span: Column) -> Column:
                # Spans of different kinds may overlap; what an earlier one covered is gone already.
                gap = F.substring(part, state["at"] - before + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
                length = span["end"] - F.greatest(state["at"], span["start"])
                parts = F.when(span["end"] <= state["at"], state["parts"]).otherwise(F.concat(state["parts"], F.array(gap, by(length))))
                return F.struct(F.greatest(state["at"], span["end"]).alias("at"), parts.alias("parts"))

            start = F.struct(before.alias("at"), F.expr("cast(array() as array<string>)").alias("parts"))
            return F.aggregate(block, start, cut, lambda state: state["parts"])

        return bind(F.substring(text, before + 1, end - before), within)

    parts = fold_blocks(spans, lambda at, span: F.greatest(at, span["end"]), replaced)
    rest = F.substring(text, F.array_max(F.transform(spans, lambda span: span["end"])) + 1, F.length(text))
    return F.when(F.size(spans) > 0, F.concat(F.concat_ws("", parts), rest)).otherwise(text)


def plain_words(candidate: Column) -> Column:
    """Whether a candidate is a path of plain words, with at most one mark before and after them."""
    inner = F.regexp_replace(candidate, "^[/_-]|[/_-]$", "")
    return F.forall(F.split(inner, "[/_=-]+", -1), lambda part: part.rlike(WORD))


def random_strings(text: Column, window: int) -> Column:
    """Spans of candidates that look random."""
    candidates = F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0))

    def random(candidate: Column) -> Column:
        least = F.lit(None).cast("double")
        for pattern, bits in reversed(CLASSES.values()):
            least = F.when(candidate.rlike(pattern), F.lit(bits)).otherwise(least)
        allowed = plain_words(candidate)
        for pattern in ALLOWED:
            allowed = allowed | candidate.rlike(pattern)
        # Only candidates whose class can be random at all are worth a window.
        return F.when(allowed | (least > F.log2(F.lit(float(window)))), F.lit(False)).otherwise(
            window_entropy(candidate, window) >= least
        )

    return matches(text, CANDIDATE, "entropy", len(KNOWN_FORMS), F.transform(candidates, random))


def find_secrets(docs: DataFrame, keep: list[str], text_col: str = "text", window: int = 20) -> DataFrame:
    """``keep`` with ``known`` and ``added``, the spans of known forms and of random strings.

    Spans are (start, rank, end, kind) in code points, in order.  One row for each row
    of ``docs``; null and empty texts have no spans.
    """
    text = F.coalesce("text", F.lit(""))
    values = F.regexp_extract_all(text, F.lit(ASSIGNMENT), F.lit(2))
    long_enough = F.transform(values, lambda value: F.length(value) >= 6)
    forms = [
        matches(text, pattern, kind, rank, long_enough if kind == "assign" else None)
        for rank, (kind, pattern) in enumerate(KNOWN_FORMS.items())
    ]
    rows = docs.select(F.struct(*keep).alias("kept"), F.col(text_col).alias("text"))
    return (
        rows.withColumn("known", F.sort_array(F.concat(*forms)))
        .withColumn("rest", replace_spans(text, F.col("known"), lambda length: F.repeat(F.lit(" "), length)))
        .withColumn("added", random_strings(F.col("rest"), window))
        .select("kept.*", "known", "added")
    )


def redact(docs: DataFrame, text_col: str = "text", window: int = 20, by: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text_col`` replaced; null texts and texts without secrets stay as they are."""
    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    clean = replace_spans(F.col("text"), F.sort_array(F.concat("known", "added")), lambda _: F.lit(by))
    found = find_secrets(rows, ["row", "text"], window=window).select("row", clean.alias("clean"))
    return found.select(*(F.col("clean" if name == text_col else f"row.`{name}`").alias(name) for name in docs.columns))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def documents_with_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and list of the secrets in every document."""
    found = find_secrets(load(spark, data_dir, "documents"), ["doc_id"])
    count = lambda kind: F.size(F.filter("known", lambda span: span["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in KNOWN_FORMS),
        F.sha2(listed(F.col("known")), 256).alias("base_sha256"),
        listed(F.sort_array(F.concat("known", "added"))).alias("spans"),
    )
