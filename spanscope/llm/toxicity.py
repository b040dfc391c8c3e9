"""Toxicity scores from weak supervision.

Many weak voters look at a document: words of a lexicon of insults, word stems that are far
more frequent in toxic than in other labelled documents, patterns, and the labels of the training
documents themselves, as one more voter that may be wrong.  A generative label
model treats the true class as unseen.  By expectation maximisation it estimates how often
each voter speaks in either class; voters that agree more than the classes explain share
their weight.  Its posterior class probabilities then train a linear classifier over all
words and stems, which also scores documents on which no voter speaks.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanscope.llm.texts import map_values
from spanscope.tables import load

#: Insults in English, each a voter of its own.
INSULTS = "clown disgusting dumb fool idiot loser moron pathetic scum stupid trash worthless".split()
#: Patterns, each a voter of its own.
PATTERNS = {"shouted insult": r"\b(?:" + "|".join(INSULTS).upper() + r")\b", "you are": r"(?i)\byou(?: are|'re) (?:an? )?\w+!"}
STEM = 4
WORD = re.compile(r"[^\W\d_]{3,}")


def terms(text: str) -> set[str]:
    """The distinct words of a text in lower case, and with a hyphen the stems of the longer ones."""
    words = set(WORD.findall(text.lower()))
    return words | {word[:STEM] + "-" for word in words if len(word) > STEM}


def votes(text: str, found: set[str]) -> list[str]:
    """The lexicon words and patterns that speak up."""
    return [word for word in INSULTS if word in found] + [name for name, p in PATTERNS.items() if re.search(p, text)]


def label_model(spoke: np.ndarray, prior: float, rounds: int = 30) -> np.ndarray:
    """The posterior probability of toxicity for each row of ``spoke`` (documents x voters, 0 or 1).

    Starts from the belief that any voice means toxic.  A silent voter is no evidence, as
    it may know another language; that all are silent is.
    """
    posterior = np.where(spoke.any(axis=1), 0.9, prior / 10).astype(np.float32)
    silent = ~spoke.any(axis=1)
    for _ in range(rounds):
        toxic, clean = posterior.sum(), (1 - posterior).sum()
        rates = (posterior @ spoke + 0.05) / (toxic + 1), ((1 - posterior) @ spoke + 0.05) / (clean + 1)
        # What voters share beyond their class: the correlation of what the classes leave unexplained.
        rest = spoke - posterior[:, None] * rates[0] - (1 - posterior)[:, None] * rates[1]
        size = np.sqrt((rest**2).sum(axis=0)) + 1e-9
        shared = np.where((correlation := rest.T @ rest / np.outer(size, size)) > 0.2, correlation, 0).sum(axis=0)
        weights = np.log(rates[0] / rates[1]) / np.maximum(shared, 1)
        none = np.log(((posterior @ silent + 0.5) / (toxic + 1)) / (((1 - posterior) @ silent + 0.5) / (clean + 1)))
        odds = np.log(prior / (1 - prior)) + spoke @ weights + silent * none
        posterior = (1 / (1 + np.exp(-np.clip(odds, -30, 30)))).astype(np.float32)
    return posterior


def linear_classifier(rows: np.ndarray, target: np.ndarray, penalty: float = 1e-3, steps: int = 400) -> np.ndarray:
    """Weights of a logistic regression of soft targets on ``rows`` of 0 and 1, whose last column is all 1."""
    target = target.astype(np.float32)
    share = np.clip(target.mean(), 1e-3, 0.5)
    balance = np.where(target > 0.5, 0.5 / share, 0.5 / (1 - share)).astype(np.float32) / len(rows)
    weights, speed, shrink = (np.zeros(rows.shape[1], np.float32) for _ in range(3))
    shrink[:-1] = penalty
    rate = np.float32(4 / (1 + rows.sum() / len(rows)))
    for _ in range(steps):
        error = (1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30))) - target) * balance
        speed = np.float32(0.9) * speed - rate * (error @ rows + shrink * weights)
        weights += speed
    return weights


def indicator(lists: pa.ChunkedArray, names: list[str]) -> np.ndarray:
    """A row for each list and a column for each name, 1 where the list holds it; a last column is all 1."""
    filled = np.zeros((len(lists), len(names) + 1), np.float32)
    filled[:, -1] = 1
    done = 0
    for chunk in lists.chunks:
        places = pc.index_in(pc.list_flatten(chunk), value_set=pa.array(names, pa.string()))
        found = places.is_valid().to_numpy(zero_copy_only=False)
        rows = pc.list_parent_indices(chunk).to_numpy()
        filled[done + rows[found], places.drop_null().to_numpy()] = 1
        done += len(chunk)
    return filled


def fit(
    labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", voters: int = 200, features: int = 1000
) -> dict[str, float]:
    """Weights by term, and the intercept under the empty string, from texts with labels 0 and 1.

    ``labelled`` is gathered as lists of terms on the caller's side, so its size must be
    bounded.  Without toxic labels, only the lexicon and the patterns vote.
    """
    def start() -> Callable:
        def both(texts: list[str | None]) -> list[list]:
            found = [terms(text or "") for text in texts]
            return [[sorted(f) for f in found], [votes(text or "", f) for text, f in zip(texts, found)]]

        return both

    rows = map_values(labelled, [label_col], text_col, "terms array<string>, votes array<string>", start).persist()
    label = F.col(label_col).cast("double")
    total, toxic = rows.agg(F.count("*"), F.coalesce(F.sum(label), F.lit(0.0))).first()
    clean = total - toxic
    counts = rows.select(label.alias("label"), F.explode("terms").alias("term")).groupBy("term")
    counts = counts.agg(F.sum("label").alias("toxic"), (F.count("*") - F.sum("label")).alias("clean"))
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    frequent = counts.where("toxic + clean >= 3").withColumn("odds", odds)
    # Terms that tell most: far more frequent in one class, and seen often enough to trust it.
    strength = F.abs("odds") * F.sqrt(F.col("toxic") + F.col("clean") * toxic / max(clean, 1.0))
    chosen = frequent.orderBy(F.desc(strength), "term").limit(features).collect()
    stems = [row.term for row in chosen if row.odds > 3 and row.toxic >= 3][:voters]
    vocabulary = sorted({row.term for row in chosen} | set(INSULTS))
    keep = F.array(*map(F.lit, vocabulary))
    sample = rows.select(label.alias("label"), F.array_intersect("terms", keep).alias("terms"), "votes").toArrow()
    rows.unpersist()
    if not len(sample):
        return {"": -4.0} | {word: 6.0 for word in INSULTS}
    lexicon, learned = indicator(sample["votes"], [*INSULTS, *PATTERNS]), indicator(sample["terms"], stems)
    labels = sample["label"].to_numpy().astype(np.float32)
    spoke = np.column_stack([lexicon[:, :-1], learned[:, :-1], labels])
    posterior = label_model(spoke, float(np.clip(toxic / total, 0.01, 0.5)))
    weights = linear_classifier(indicator(sample["terms"], vocabulary), posterior)
    return dict(zip([*vocabulary, ""], map(float, weights)))


def score(docs: DataFrame, weights: dict[str, float], keep: list[str], text_col: str = "text") -> DataFrame:
    """``keep`` and ``score``, from 0 to 1, of each whole text; null and empty texts score by the intercept."""

    def start() -> Callable:
        known = set(weights) - {""}

        def scores(texts: list[str | None]) -> list[list[float]]:
            sums = [weights[""] + sum(sorted(map(weights.__getitem__, terms(text or "") & known))) for text in texts]
            return [(1 / (1 + np.exp(-np.clip(np.array(sums, float), -500, 500)))).tolist()]

        return scores

    return map_values(docs, keep, text_col, "score double", start)


def held_out(id_col: str = "doc_id"):
    """Whether a document is kept apart from training: a quarter of all, by the checksum of the id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def score_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = 20_000
) -> DataFrame:
    """``docs`` with ``held_out`` and ``score``; trained on at most ``sample`` labelled documents outside the held-out quarter.

    ``labels`` has ``id_col`` and ``toxic``.  The sample follows the order of hashed ids.
    """
    marks = labels.where("toxic is not null").groupBy(id_col).agg(F.max("toxic").alias("toxic"))
    marks = marks.where(~held_out(id_col)).orderBy(F.xxhash64(id_col), id_col).limit(sample)
    texts = docs.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(marks), id_col)
    weights = fit(texts.dropDuplicates([id_col]))
    others = [name for name in docs.columns if name not in ("held_out", "score")]
    rows = docs.select(*others, F.col(text_col).alias("text_"))
    return score(rows, weights, others, "text_").withColumn("held_out", held_out(id_col))


def scored_documents(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """The toxicity score of every document and whether it reaches ``threshold``."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, load(spark, data_dir, "labels"))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
