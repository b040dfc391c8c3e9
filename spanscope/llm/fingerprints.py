"""Near-duplicate texts by SimHash fingerprints.

The hash of every run of words votes on each of 64 bits, and the majority decides.  Texts
that share most runs therefore have fingerprints that differ in few bits.

Close fingerprints are found by the pigeonhole principle: if they are cut into blocks, then
``differing`` bits spoil at most as many blocks, and all others are equal.  So fingerprints
meet at one key for each choice of the blocks left out, and only those that meet are
compared.  Where too many meet at a key, they are dealt out again by narrower blocks, which
leave room for 2**16 different fingerprints at a key, however large the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from spanscope.llm.texts import map_values, sorted_groups
from spanscope.operators.graph import connected_components
from spanscope.tables import load, work_dir

BITS = 64
SEED = 42
#: Blocks of a fingerprint, and of one that shares a key with more than ``CROWD`` others.
BLOCKS, NARROW_BLOCKS = 6, 12
CROWD = 2000
#: Runs of words whose votes are counted at once.
VOTES = 1 << 15


def fingerprint(text: str | None, size: int = 3) -> int:
    """The bits that are set in more than half of the hashes of all runs of ``size`` words.

    Words are separated by white space, and only A-Z lose their case.  A shorter text is one
    run; a text without words, or null, has the fingerprint 0.
    """
    words = b" ".join((text or "").encode().lower().split())
    if not words:
        return 0
    gaps = np.flatnonzero(np.frombuffer(words, np.uint8) == ord(" "))
    runs = max(len(gaps) + 2 - size, 1)
    starts, ends = np.append(0, gaps + 1)[:runs], np.append(gaps, len(words))[-runs:]
    votes = np.zeros(BITS, np.int64)
    for first in range(0, runs, VOTES):
        places = zip(starts[first : first + VOTES].tolist(), ends[first : first + VOTES].tolist())
        hashes = np.array([xxh64_intdigest(words[start:end], SEED) for start, end in places], ">u8")
        votes += np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > runs).tobytes())


def signed(value: int) -> int:
    """The 64-bit integer with the bits of the unsigned ``value``."""
    return value - (value >> (BITS - 1) << BITS)


def meeting_keys(column: Column, blocks: int, differing: int) -> Column:
    """Keys of a fingerprint, of which any two with at most ``differing`` different bits share one."""
    bounds = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [(1 << high) - (1 << low) for low, high in zip(bounds, bounds[1:])]
    kept = [signed((1 << BITS) - 1 - sum(left_out)) for left_out in combinations(masks, differing)]
    return F.transform(F.array(*map(F.lit, kept)), lambda mask: F.xxhash64(mask, column.bitwiseAND(mask)))


def chained(values: np.ndarray, differing: int) -> np.ndarray:
    """For each fingerprint the first one that it reaches by steps of at most ``differing`` bits."""
    values = values.view(np.uint64)  # bits of negative integers are counted without their sign
    first, left = np.arange(len(values)), np.arange(len(values))
    while len(left):
        start, edge, left = left[0], [left[0]], left[1:]
        while edge and len(left):
            near = np.bitwise_count(values[left] ^ values[edge.pop()]) <= differing
            first[left[near]] = start
            edge += left[near].tolist()
            left = left[~near]
    return first


def close_fingerprints(fingerprints: DataFrame, work: str, differing: int) -> DataFrame:
    """Links ``src``, ``dst`` that connect all fingerprints which differ in few bits; each one is given once."""
    spark = fingerprints.sparkSession

    def meetings(some: DataFrame, blocks: int, name: str) -> DataFrame:
        """Each fingerprint with the keys that it shares, and how many share them."""
        placed = some.select("fingerprint", F.explode(meeting_keys(F.col("fingerprint"), blocks, differing)).alias("key"))
        shared = placed.groupBy("key").count().where("count > 1")
        placed.join(shared, "key").write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    met = meetings(fingerprints, BLOCKS, "meetings")
    crowded = met.where(F.col("count") > CROWD).select("fingerprint").distinct()
    met = met.where(F.col("count") <= CROWD).unionByName(meetings(crowded, NARROW_BLOCKS, "crowded"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, values in sorted_groups(batches, 1):
            first = chained(values, differing)
            apart = first != np.arange(len(values))
            if apart.any():
                yield pa.RecordBatch.from_arrays([pa.array(values[first[apart]]), pa.array(values[apart])], ["src", "dst"])

    met = met.select("key", "fingerprint").repartition("key").sortWithinPartitions("key")
    return met.mapInArrow(link, "src long, dst long").distinct()


def fingerprint_classes(
    docs: DataFrame, work: str, size: int = 3, differing: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col``, ``fingerprint`` (a long) and ``component_id`` of every row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``differing`` bits;
    ``component_id`` is the smallest id that links lead to.  Equal texts are linked, also
    empty ones; a null text counts as empty.  Results of the steps are written to ``work``, a
    new folder that all executors share.
    """
    spark = docs.sparkSession

    def start() -> Callable:
        return lambda texts: [[signed(fingerprint(text, size)) for text in texts]]

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    map_values(rows, ["id"], "text", "fingerprint long", start).write.parquet(f"{work}/fingerprints")
    found = spark.read.parquet(f"{work}/fingerprints")
    distinct = found.groupBy("fingerprint").agg(F.min("id").alias("first"))
    classes = connected_components(close_fingerprints(distinct.select("fingerprint"), work, differing))
    classes = distinct.join(classes.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    names = classes.groupBy("component").agg(F.min("first").alias("component_id"))
    classes = classes.join(names, "component").select("fingerprint", "component_id")
    return found.join(classes, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def fingerprinted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document, as 16 hexadecimal digits, and its class of near duplicates."""
    classes = fingerprint_classes(load(spark, data_dir, "documents"), work_dir(spark, "fingerprints"))
    return classes.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
