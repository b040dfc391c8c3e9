"""Near-duplicate texts: a Jaccard join of word n-grams by chosen paths.

Every text is a set of n-grams, and a signature of MinHash tokens stands for the set.  A
run splits all sets recursively: in each step a set goes on with the few tokens that the
step's hash chooses, so sets that share most tokens keep meeting and others part.  The
steps depend on hashes alone, so each worker follows its own sets down.  Sets that end in
the same bucket are compared there, and runs repeat until a pair at the threshold has met
with the wanted probability.

Within a bucket, signatures only tell which sets may be alike at all.  Groups of such sets
are then compared exactly, once, however many buckets they shared.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanscope.llm.texts import map_values, sorted_groups
from spanscope.operators.graph import connected_components
from spanscope.tables import load, work_dir

WORD = re.compile(r"\w+")
#: MinHash tokens in a signature.
TOKENS = 64
#: Steps in which a run splits the sets.
DEPTH = 3
#: Sets that one task compares with one another or with as many others.
BLOCK = 4000


def mix(values: np.ndarray) -> np.ndarray:
    """Scrambled 64-bit integers."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def ngrams(text: str, size: int) -> np.ndarray:
    """32-bit hashes of the distinct runs of ``size`` words; a shorter text is one run, without words there is none."""
    words = np.fromiter(map(xxhash.xxh3_64_intdigest, WORD.findall(text.lower())), np.uint64)
    if not len(words):
        return np.array([], np.uint32)
    size = min(size, len(words))
    runs = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        runs = mix(runs + words[i : i + len(runs)] + np.uint64(i))
    return np.unique((runs >> np.uint64(32)).astype(np.uint32))


def signature(items: np.ndarray) -> np.ndarray:
    """The MinHash token of each of ``TOKENS`` hash functions."""
    factors = mix(np.arange(1, TOKENS + 1, dtype=np.uint64)) | np.uint64(1)
    items = mix(items.astype(np.uint64) + np.uint64(1))
    least = np.full(TOKENS, 2**64 - 1, np.uint64)
    for start in range(0, len(items), 1024):
        least = np.minimum(least, np.multiply.outer(factors, items[start : start + 1024]).min(axis=1))
    return least


def meeting_chance(depth: int) -> float:
    """The least probability that two sets at the threshold end in a common bucket of one run.

    In each step they share one chosen token on average, in a Poisson distribution.
    """
    apart = 0.0
    for _ in range(depth):
        apart = math.exp(apart - 1)
    return 1 - apart


def runs_for(recall: float) -> int:
    return math.ceil(math.log(1 - recall) / math.log(1 - meeting_chance(DEPTH)))


def chosen_paths(signatures: np.ndarray, threshold: float, runs: int) -> list[np.ndarray]:
    """For each signature the buckets in which its set ends; each step chooses ``1 / threshold`` tokens on average."""
    sets, tokens = signatures.shape
    limit = np.uint64(min(2**64 - 1, int(2**64 / (threshold * tokens))))
    own = mix(signatures + mix(np.arange(tokens, dtype=np.uint64)))
    paths, owner = np.tile(mix(np.arange(1, runs + 1, dtype=np.uint64)), sets), np.repeat(np.arange(sets), runs)
    for _ in range(DEPTH):
        steps = mix(paths[:, None] ^ own[owner])
        chosen = mix(steps) < limit
        paths, owner = steps[chosen], np.repeat(owner, chosen.sum(axis=1))
    return np.split(paths, np.searchsorted(owner, np.arange(1, sets)))


def alike(signatures: np.ndarray, least: float) -> np.ndarray:
    """For each row the first row of its group: rows that agree on ``least`` of the tokens are in one group."""
    group, left = np.full(len(signatures), -1), np.arange(len(signatures))
    while len(left):
        first, edge = left[0], [left[0]]
        group[first], left = first, left[1:]
        while edge and len(left):
            near = (signatures[left] == signatures[edge.pop()]).mean(axis=1) >= least
            group[left[near]] = first
            edge += left[near].tolist()
            left = left[~near]
    return group


def jaccard_links(left: list[np.ndarray], right: list[np.ndarray], threshold: float) -> Iterator[np.ndarray]:
    """For each set on the left, the places of the sets on the right that are as similar as ``threshold``.

    Similar sets differ from what most sets hold in common by few items, so only these
    differences are compared: two sets differ where exactly one departs from the common core.
    """
    everything = np.concatenate([*left, *right])
    items, counts = np.unique(everything, return_counts=True)
    core = items[counts * 2 > len(left) + len(right)]
    apart = [np.setxor1d(own, core, assume_unique=True) for own in right]
    sizes, departures = np.array([len(own) for own in right]), np.array([len(own) for own in apart])
    departed = np.concatenate(apart) if apart else np.array([], np.uint32)
    order = np.argsort(departed, kind="stable")
    departed, owner = departed[order], np.repeat(np.arange(len(right)), departures)[order]
    for own in left:
        differs = np.setxor1d(own, core, assume_unique=True)
        first, last = np.searchsorted(departed, differs), np.searchsorted(departed, differs, side="right")
        both = [owner[a:b] for a, b in zip(first, last) if b > a]
        common = np.bincount(np.concatenate(both), minlength=len(right)) if both else 0
        difference = len(differs) + departures - 2 * common
        total = len(own) + sizes
        # Shared items are half of total - difference, and all items half of total + difference.
        yield np.flatnonzero(total - difference >= threshold * (total + difference) - 1e-9)


def compare(groups: Iterator[list[np.ndarray]], threshold: float) -> Iterator[pa.RecordBatch]:
    """The links within each group, whose rows are on the left (side 0), on the right (1) or both (2).

    For each row: how many documents it is linked to, and one row that represents all it is connected with.
    """
    for *_, side, nodes, copies, items in groups:
        sets = [np.frombuffer(own, np.uint32) for own in items]
        left, right = np.flatnonzero(side != 1), np.flatnonzero(side != 0)
        links, group = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
        found = jaccard_links([sets[i] for i in left], [sets[i] for i in right], threshold) if len(left) and len(right) else ()
        for own, linked in zip(left, found):
            others = right[linked]
            others = others[others != own]
            links[own] += copies[others].sum()
            if side[own] == 0:
                links[others] += copies[own]
            joined = np.unique(group[np.append(others, own)])
            if len(joined) > 1:
                group[np.isin(group, joined)] = joined[0]
        yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[group]), pa.array(links)], ["src", "dst", "links"])


def similar_texts(
    docs: DataFrame,
    work: str,
    threshold: float = 0.8,
    size: int = 5,
    recall: float = 0.99,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``id_col``, ``class_id`` and ``n_links`` of every row of ``docs``.

    Documents are linked if the Jaccard similarity of their runs of ``size`` words is at
    least ``threshold``; ``n_links`` counts the others that a document is linked to, copies
    included.  Linked documents share a class, named by its smallest id.  Case and
    punctuation don't count.  A text without words, or null, has no links and its own id as
    class.  Results of the steps are written to ``work``, a new folder that all executors
    share.
    """
    spark = docs.sparkSession
    runs = runs_for(recall)

    def start_sets() -> Callable:
        def sets(texts: list[str | None]) -> list[list]:
            rows = []
            for some in batched(texts, 50):
                found = [ngrams(text or "", size) for text in some]
                signatures = np.array([signature(items) for items in found])
                for items, tokens, buckets in zip(found, signatures, chosen_paths(signatures, threshold, runs)):
                    if not len(items):
                        rows.append((None, None, None, None))
                        continue
                    node = int(np.int64(xxhash.xxh3_64_intdigest(items.tobytes()) - 2**63))
                    rows.append((node, buckets.view(np.int64), (tokens >> np.uint64(48)).astype(np.uint16).tobytes(), items.tobytes()))
            return list(zip(*rows)) or [[], [], [], []]

        return sets

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    outputs = "node long, buckets array<long>, tokens binary, items binary"
    map_values(rows, ["id"], "text", outputs, start_sets).write.parquet(f"{work}/sets")
    sets = spark.read.parquet(f"{work}/sets")
    # Equal sets are one node.
    nodes = sets.where("node is not null").groupBy("node")
    nodes.agg(F.count("*").alias("copies"), F.first("buckets").alias("buckets"), F.first("tokens").alias("tokens")).write.parquet(
        f"{work}/nodes"
    )
    nodes = spark.read.parquet(f"{work}/nodes")

    places = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared = places.groupBy("bucket").count().where("count > 1").select("bucket")
    met = places.join(shared, "bucket").join(nodes.select("node", "tokens"), "node").select("bucket", "node", "tokens")

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, own, tokens in sorted_groups(batches, 1):
            group = alike(np.stack([np.frombuffer(t, np.uint16) for t in tokens]), threshold - 0.2)
            apart = group != np.arange(len(group))
            if apart.any():
                yield pa.RecordBatch.from_arrays([pa.array(own[group[apart]]), pa.array(own[apart])], ["src", "dst"])

    met.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(candidates, "src long, dst long").distinct().write.parquet(
        f"{work}/candidates"
    )
    groups = connected_components(spark.read.parquet(f"{work}/candidates"))
    blocks = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    members = groups.join(blocks, "component").withColumn("block", block).withColumn("other", other)
    members = members.join(nodes.select("node", "copies"), "node").select(
        "component",
        F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"),
        F.expr("case when block < other then 0 when block > other then 1 else 2 end").alias("side"),
        "node",
        "copies",
    )
    one_each = sets.select("node", "items").join(groups.select("node"), "node").groupBy("node").agg(F.first("items").alias("items"))
    keys = ["component", "low", "high"]
    links = members.join(one_each, "node").select(*keys, "side", "node", "copies", "items")
    links = links.repartition(*keys).sortWithinPartitions(*keys)
    links.mapInArrow(
        lambda batches: compare(sorted_groups(batches, len(keys)), threshold), "src long, dst long, links long"
    ).write.parquet(f"{work}/links")
    links = spark.read.parquet(f"{work}/links")

    classes = connected_components(links.where("src != dst").select("src", "dst")).withColumnRenamed("component", "class")
    counted = links.groupBy(F.col("src").alias("node")).agg(F.sum("links").alias("links"))
    known = nodes.select("node", "copies").join(counted, "node", "left").join(classes, "node", "left")
    known = known.select("node", F.coalesce("class", "node").alias("class"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    placed = sets.select("id", "node").join(known, "node", "left")
    names = placed.where("class is not null").groupBy("class").agg(F.min("id").alias("class_id"))
    return placed.join(names, "class", "left").select(
        F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class and the number of near duplicates of every document."""
    return similar_texts(load(spark, data_dir, "documents"), work_dir(spark, "similar-texts"))
