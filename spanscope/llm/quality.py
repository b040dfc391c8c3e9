"""Quality rules whose cutoffs limit how many good documents they may reject.

Each rule is a ratio that grows as a text gets worse.  A document's badness is its worst
ratio, each measured against what good documents show.  Labelled documents that played
no part in setting that measure then certify a cutoff for each stratum: the lowest one at
which an exact binomial test still shows that at most a given share of the stratum's good
documents lies above.  The cutoffs are tested from the highest down and testing ends at the
first failure, which keeps the error level without a correction for their number; the
number of strata is corrected for.  A stratum with too few labelled documents for any
cutoff to pass has none.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import compress

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanscope.llm.texts import map_values
from spanscope.tables import load, work_dir

#: Ratios of a text's statistics, and the least value that counts as a whole unit of badness.
RULES = {
    "symbols per character": ("n_symbols / greatest(word_chars, 1)", 0.02),
    "exclamation marks per word": ("n_exclaims / greatest(n_words, 1)", 0.1),
    "words in capitals": ("n_capitals / greatest(n_words, 1)", 0.1),
    "repeated lines": ("n_dup_lines / greatest(n_lines, 1)", 0.1),
    "repeated windows of words": ("n_repeat_words / greatest(n_words, 1)", 0.1),
}
#: Cutoffs from the highest down.
CUTOFFS = [round(1.25**step, 4) for step in range(16, -3, -1)]

STATISTICS = "n_words word_chars n_symbols n_dup_lines n_repeat_words n_lines n_exclaims n_capitals".split()
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def statistics(text: str) -> tuple[int, ...]:
    """The values of ``STATISTICS`` for one text."""
    words = WORD.findall(text)
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    repeated = 0
    if len(counts) < len(windows):
        covered = bytearray(len(words))
        for at in compress(range(len(windows)), (counts[window] > 1 for window in windows)):
            covered[at : at + 3] = b"\1\1\1"
        repeated = sum(covered)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        repeated,
        len(lines),
        text.count("!"),
        sum(map(str.isupper, words)),
    )


def text_statistics(docs: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
    """``keep`` and the ``STATISTICS`` of each whole text, one row for each row; a null text counts as empty."""
    return map_values(
        docs,
        keep,
        text_col,
        ", ".join(f"{name} long" for name in STATISTICS),
        lambda: lambda texts: list(zip(*(statistics(text or "") for text in texts))) or [[] for _ in STATISTICS],
    )


def binomial_tail(errors: int, trials: int, share: float) -> float:
    """The chance of at most ``errors`` in ``trials`` if each errs with probability ``share``."""
    if trials == 0:
        return 1.0
    log = lambda k: (
        math.lgamma(trials + 1) - math.lgamma(k + 1) - math.lgamma(trials - k + 1)
        + k * math.log(share) + (trials - k) * math.log1p(-share)
    )
    if errors >= trials * share:
        return 1.0
    return min(1.0, math.fsum(math.exp(log(k)) for k in range(errors + 1)))


def certified_cutoff(errors: list[int], trials: int, share: float, level: float) -> float:
    """The lowest of ``CUTOFFS`` that passes with all higher ones; infinite if none does."""
    found = math.inf
    for cutoff, above in zip(CUTOFFS, errors):
        if binomial_tail(above, trials, share) > level:
            break
        found = cutoff
    return found


def certify(rated: DataFrame, work: str, rejects: float = 0.02, level: float = 0.05) -> tuple[Column, DataFrame]:
    """Badness, and ``stratum`` and ``cutoff`` of each stratum with good documents that certify.

    ``rated`` has ``stratum``, ``good``, ``fold`` and the statistics.  Fold 0 of four sets
    what good documents show, the others certify.  A null stratum is one of its own.  The
    counts of the strata are written to ``work``.
    """
    good = rated.where("good")
    ratios = [F.expr(ratio).cast("double") for ratio, _ in RULES.values()]
    usual = good.where("fold = 0").agg(*(F.percentile_approx(ratio, 0.99, 1000) for ratio in ratios)).first()
    badness = F.greatest(
        *(ratio / max(value or 0.0, floor) for ratio, value, (_, floor) in zip(ratios, usual, RULES.values()))
    )
    held_out = good.where("fold > 0").withColumn("badness", badness)
    errors = F.array(*(F.count_if(F.col("badness") > cutoff) for cutoff in CUTOFFS))
    held_out.groupBy("stratum").agg(F.count("*").alias("trials"), errors.alias("errors")).write.parquet(work)
    strata = rated.sparkSession.read.parquet(work)
    own_level = level / max(strata.count(), 1)
    cutoff = F.udf(lambda errors, trials: certified_cutoff(errors, trials, rejects, own_level), "double")
    return badness, strata.select("stratum", cutoff("errors", "trials").alias("cutoff"))


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    work: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    stratum_col: str = "lang",
    **limits: float,
) -> DataFrame:
    """``id_col``, the ``STATISTICS``, ``base_failed``, ``badness``, ``cutoff`` and ``kept`` of every document.

    ``labels`` has ``id_col`` and ``quality`` (1: good); a document with several labels is
    good if all say so.  Texts of under 50 words, or with over half of their words in
    repeated windows, fail whatever the cutoffs say.  Null texts count as empty.  Where a
    stratum has too few labels to certify a cutoff, its cutoff is infinite and only the base
    rules reject.  Results of the steps are written to ``work``, a new folder that all
    executors share.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col), F.col(stratum_col).cast("string").alias("stratum"), F.col(text_col).alias("text"))
    text_statistics(rows, [id_col, "stratum"]).write.parquet(f"{work}/statistics")
    measured = spark.read.parquet(f"{work}/statistics")
    marks = labels.where("quality is not null").groupBy(id_col).agg((F.min("quality") == 1).alias("good"))
    rated = measured.join(marks, id_col).withColumn("fold", F.pmod(F.xxhash64(id_col), F.lit(4)))
    badness, cutoffs = certify(rated, f"{work}/strata", **limits)
    cutoffs = cutoffs.withColumnRenamed("stratum", "certified")
    cutoff = F.coalesce("cutoff", F.lit(math.inf))
    failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    return measured.join(cutoffs, F.col("stratum").eqNullSafe(F.col("certified")), "left").select(
        id_col,
        *STATISTICS,
        failed.alias("base_failed"),
        badness.alias("badness"),
        cutoff.alias("cutoff"),
        (~failed & (badness <= cutoff)).alias("kept"),
    )


def rated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every document and whether the quality rules keep it."""
    docs, labels = load(spark, data_dir, "documents"), load(spark, data_dir, "labels")
    return apply_quality_rules(docs, labels, work_dir(spark, "quality"))
