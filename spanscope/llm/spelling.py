"""Grouping the spelling variants of the words of a corpus.

Two words are near if one inserted, deleted or replaced character turns one into the other.
Near words are found by PartEnum signatures.  The letters of a word, with repetition, are a
binary vector, and those of near words differ in at most two places.  The alphabet is cut
into ``PARTS`` parts; each signature leaves out two of them and keeps the letters in the
others, so near words share at least one.  Words that share a signature are joined and
compared.  Where many words share one, they are joined by the half of the word that the
change spares as well, which finds the same pairs.  Tables of words grow with the corpus and
are never broadcast: their compressed files hide how much memory that takes.

A word that is far rarer than a near one is taken for a variant of it.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What separates words: everything but letters.
OTHERS = r"[^A-Za-zÀ-ÿ]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LETTERS = [*SMALL, *map(chr, range(0xC0, 0x100))]
PARTS = 9
#: Words with one signature from which on halves count as well.
CROWD = 500


def word_counts(docs: DataFrame, text_col: str = "text", least_length: int = 6, least_count: int = 5) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, of words that are long and frequent enough.

    Words are runs of letters up to U+00FF; only A-Z lose their case.  Null texts have none.
    """
    words = F.explode(F.split(F.translate(text_col, CAPITALS, SMALL), OTHERS))
    found = docs.select(words.alias("word")).where(F.length("word") >= least_length)
    return found.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def signatures(word: Column) -> Column:
    """A key for each choice of two parts of the alphabet: the word's letters outside of them, in order."""
    letters = F.array_join(F.array_sort(F.split(word, "")), "")
    parts = ["".join(LETTERS[i::PARTS]) for i in range(PARTS)]
    return F.array(*(F.xxhash64(F.lit(i), F.translate(letters, a + b, "")) for i, (a, b) in enumerate(combinations(parts, 2))))


def halves(word: Column) -> Column:
    """Keys of which near words share one: the start and the end of the word, as long as half of it or of one shorter."""
    length = F.length(word)
    sizes = F.array_distinct(F.array(F.floor(length / 2), F.floor((length - 1) / 2)).cast("array<int>"))
    return F.flatten(F.transform(sizes, lambda size: F.array(
        F.xxhash64(F.lit("start"), word.substr(F.lit(1), size)), F.xxhash64(F.lit("end"), word.substr(length - size + 1, size))
    )))


def near_pairs(words: DataFrame, work: str) -> DataFrame:
    """``a`` and ``b``, all pairs of near words, each once with ``a`` before ``b``."""
    spark = words.sparkSession
    placed = words.select("word", F.explode(signatures(F.col("word"))).alias("key"))
    shared = placed.groupBy("key").count().where("count > 1")
    placed.join(shared.hint("merge"), "key").write.parquet(f"{work}/signatures")
    met = spark.read.parquet(f"{work}/signatures")
    crowded = met.where(F.col("count") > CROWD).select("word", F.explode(halves(F.col("word"))).alias("half"), "key")
    met = met.where(F.col("count") <= CROWD).select("word", "key").unionByName(crowded.select("word", F.xxhash64("key", "half").alias("key")))
    left, right = met.withColumnRenamed("word", "a"), met.withColumnRenamed("word", "b")
    near = (F.abs(F.length("a") - F.length("b")) <= 1) & (F.levenshtein("a", "b", 1) == 1)
    return left.join(right.hint("merge"), "key").where((F.col("a") < F.col("b")) & near).select("a", "b").distinct()


def follow(forms: DataFrame, work: str) -> DataFrame:
    """``word`` and ``root``, the last word that following ``form`` leads to, for every row of ``forms``.

    Each round doubles the steps taken, so rounds are few even for long chains.
    """
    spark, step = forms.sparkSession, 0
    roots = forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved"))
    while True:
        roots.write.parquet(f"{work}/roots-{step}")
        roots = spark.read.parquet(f"{work}/roots-{step}")
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further.hint("merge"), "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
        )
        step += 1


def spelling_variants(
    docs: DataFrame, work: str, text_col: str = "text", least_length: int = 6, least_count: int = 5, times: int = 5
) -> DataFrame:
    """Every word that is long and frequent enough, with the word it is a variant of.

    ``n`` counts its occurrences and ``n_near`` its near words.  ``form`` is the most frequent
    near word (ties: the first in code-point order) if it occurs at least ``times`` as often,
    with its count ``form_n``; else both are null.  ``root`` is where following forms ends, the
    word itself if it has none.  Results of the steps are written to ``work``, a new folder
    that all executors share.
    """
    spark = docs.sparkSession
    word_counts(docs, text_col, least_length, least_count).write.parquet(f"{work}/words")
    words = spark.read.parquet(f"{work}/words")
    pairs = near_pairs(words.select("word"), work)
    ways = [F.struct(F.col(a).alias("word"), F.col(b).alias("near")) for a, b in ("ab", "ba")]
    both = pairs.select(F.inline(F.array(*ways)))
    best = both.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")).hint("merge"), "near").groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")
    )
    form_n = -F.col("best.order")
    is_variant = form_n >= F.col("n") * times
    words.join(best.hint("merge"), "word", "left").select(
        "word",
        F.when(is_variant, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_variant, form_n).alias("form_n"),
    ).write.parquet(f"{work}/forms")
    found = spark.read.parquet(f"{work}/forms")
    roots = follow(found.where("form is not null"), work)
    return found.join(roots.hint("merge"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
