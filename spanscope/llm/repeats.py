"""Removal of long passages that occur earlier in a corpus, by suffix arrays.

Two equal passages share everything that can be computed from their bytes.  Every window
of ``length`` bytes has an anchor: the least hash among the short grams in it.  Windows are
sent to their anchor's hash, so equal windows meet.  Where whole stretches around an anchor
are equal, hashes settle it.  Where stretches with one anchor differ somewhere, their texts
are put side by side and their suffixes are sorted, by a few bytes first and by twice as many
each time.  Adjacent suffixes that share ``length`` bytes are then repeated windows.  Where the stretches of one anchor are too
many for one sort, as around a common short line, they are cut into their windows, which
are dealt by their hash: equal windows still meet.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spanscope.llm.similar_texts import mix
from spanscope.llm.texts import map_values
from spanscope.tables import load, work_dir

#: Bytes in the grams that anchors are chosen among.
GRAM = 24
#: Bits of a key that hold a place in a text; the others hold the gram's hash.
PLACE_BITS = 31
BASE = 0x2545F4914F6CDD1D
#: Bytes that one number holds, with room for the end of the text.
WIDE = 7
#: Bytes whose suffixes are sorted at once, unless one anchor has more.
BLOCK = 1 << 16
#: Bytes of stretches with one anchor from which they are cut into windows.
LARGE = 1 << 20
#: Stretches whose windows are cut together.
TOGETHER = 2000


class Anchors:
    """Finds the anchors of all windows of a text."""

    def __init__(self, length: int):
        self.length, self.codes = length, mix(np.arange(1, 257, dtype=np.uint64))
        self.powers = self.inverses = np.array([], np.uint64)

    def _grow(self, size: int) -> None:
        if len(self.powers) < size:
            size = max(2 * len(self.powers), size, 1 << 16)
            power = lambda base: np.cumprod(np.append(np.uint64(1), np.full(size - 1, base, np.uint64)))
            self.powers, self.inverses = power(BASE), power(pow(BASE, -1, 1 << 64))

    def stretches(self, text: bytes) -> tuple[np.ndarray, ...]:
        """For each anchor its hash, the hash of all bytes of its windows, and where these start and stop."""
        size = len(text)
        if size < self.length:
            return tuple(np.array([], kind) for kind in (np.uint64, np.uint64, np.int64, np.int64))
        self._grow(size + 1)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(self.codes[np.frombuffer(text, np.uint8)] * self.powers[:size], out=sums[1:])
        grams = mix((sums[GRAM:] - sums[:-GRAM]) * self.inverses[: size - GRAM + 1])
        bits = np.uint64(PLACE_BITS)
        least, width, wanted = (grams >> bits << bits) | np.arange(len(grams), dtype=np.uint64), 1, self.length - GRAM + 1
        while width < wanted:
            step = min(width, wanted - width)
            least, width = np.minimum(least[:-step], least[step:]), width + step
        anchors = (least & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
        first = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
        stop = np.append(first[1:], len(anchors)) - 1 + self.length
        anchors = anchors[first]
        shape = ((anchors - first) << 32 | (stop - first)).astype(np.uint64)
        return grams[anchors], mix((sums[stop] - sums[first]) * self.inverses[first] + mix(shape)), first, stop


def ranked_suffixes(text: bytes, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The starts of all suffixes, sorted by their first ``depth`` bytes, then by place, and the ranks of these bytes.

    Ranks of as many bytes as a number holds are joined in pairs, so the bytes told apart double each time.
    """
    codes = np.append(np.frombuffer(text, np.uint8).astype(np.int64) + 1, np.zeros(WIDE, np.int64))
    width = min(WIDE, depth)
    keys = np.zeros(len(text), np.int64)
    for at in range(width):
        keys = keys << 9 | codes[at : at + len(text)]
    while True:
        order = np.argsort(keys, kind="stable" if width == depth else None)
        sizes = np.append(0, np.cumsum(np.diff(keys[order]) != 0))[: len(text)]
        if width == depth:
            return order, sizes
        ranks = np.empty(len(text), np.int64)
        ranks[order] = sizes + 1
        step = min(width, depth - width)
        keys, width = ranks << 32, width + step
        keys[:-step] |= ranks[step:]


def suffix_array(text: bytes, depth: int) -> list[int]:
    """The starts of all suffixes, sorted by their first ``depth`` bytes at least."""
    return ranked_suffixes(text, depth)[0].tolist()


def repeated_windows(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Text and start of each window of ``length`` bytes that occurs in an earlier text or earlier in the same, in order."""
    sizes = np.array([len(text) for text in texts], np.int64)
    begins = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(texts)), sizes)
    inside = np.arange(len(owner)) - begins[owner] + length <= sizes[owner]
    order, ranks = ranked_suffixes(b"".join(texts), length)
    order, ranks = order[inside[order]], ranks[inside[order]]
    # Suffixes with a common prefix of the length are neighbours; the first place in the input stays.
    places = np.sort(order[1:][ranks[1:] == ranks[:-1]])
    return owner[places], places - begins[owner[places]]


def cut_windows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The rows with ``part`` 0 as they are; of the others every window, dealt to so many parts by its hash.

    A window that an earlier place among the same rows holds is a copy for sure.  It comes
    without its bytes and in any part, so that a common window does not gather in one task.
    """
    held: list[dict] = []
    for batch in chain(batches, (None,)):
        if batch is not None:
            schema, whole = batch.schema, pc.equal(batch.column("part"), 0)
            yield batch.filter(whole)
            held.extend(batch.filter(pc.invert(whole)).to_pylist())
        while len(held) >= TOGETHER or (batch is None and held):
            seen: dict[bytes, tuple] = {}
            rows = []
            for row in sorted(held[:TOGETHER], key=lambda row: (row["id"], row["mark"], row["start"])):
                for at in range(len(row["bytes"]) - length + 1):
                    window, place = row["bytes"][at : at + length], (row["id"], row["mark"], row["start"] + at)
                    if seen.setdefault(window, place) == place:
                        rows.append((row["anchor"], 1 + crc32(window) % row["part"], *place, window))
                    else:
                        rows.append((row["anchor"], -1 - sum(place) % row["part"], *place, b""))
            del held[:TOGETHER]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), schema.types)), schema=schema)


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by anchor and part in tables of about ``BLOCK`` bytes of text, with all rows of each part."""
    held: list[pa.RecordBatch] = []
    for batch in chain(batches, (None,)):
        held.extend([batch] if batch is not None and batch.num_rows else [])
        if not held:
            continue
        table, start = pa.Table.from_batches(held), 0
        anchors, parts = (table.column(i).to_numpy() for i in range(2))
        bounds = np.flatnonzero((anchors[1:] != anchors[:-1]) | (parts[1:] != parts[:-1])) + 1
        bounds = np.append(bounds, table.num_rows) if batch is None else bounds
        sizes = np.append(0, np.cumsum(pc.binary_length(table.column(5)).to_numpy() + np.int64(1)))
        while len(bounds):
            at = np.searchsorted(sizes[bounds], sizes[start] + BLOCK)
            if at == len(bounds) and batch is not None:
                break
            stop = int(bounds[min(at, len(bounds) - 1)])
            yield table.slice(start, stop - start)
            start, bounds = stop, bounds[at + 1 :]
        held = table.slice(start).to_batches() if batch is not None else []


def compare_stretches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The repeated ranges among texts sorted by anchor, part and place; an empty text is a window known as a copy."""
    for table in whole_groups(batches):
        # Rows that repeat a document bring the same places again.
        places = np.array([table.column(i).to_numpy() for i in (2, 3, 4)])
        own = np.flatnonzero(np.append(True, np.any(places[:, 1:] != places[:, :-1], axis=0)))
        (ids, marks, firsts), texts = places[:, own], table.column(5).take(pa.array(own)).to_pylist()
        known = np.array([i for i, text in enumerate(texts) if not text], np.int64)
        owners, starts = repeated_windows(texts, length)
        owners, starts = np.append(owners, known), np.append(starts, np.zeros(len(known), np.int64))
        order = np.lexsort((starts, owners))
        owners, starts = owners[order], starts[order]
        new = np.flatnonzero((np.diff(owners) != 0) | (np.diff(starts) > length)) + 1
        a, b = (np.append(0, new), np.append(new, len(owners)) - 1) if len(owners) else (new, new)
        text = owners[a]
        columns = (ids[text], marks[text], firsts[text] + starts[a], firsts[text] + starts[b] + length)
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["id", "mark", "start", "stop"])


def remove_repeats(
    docs: DataFrame,
    work: str,
    length: int = 100,
    id_col: str = "doc_id",
    text_col: str = "text",
    whole_characters: bool = False,
) -> DataFrame:
    """``docs`` with ``removed``, ranges of bytes, and ``kept``, the other bytes of each text.

    A byte goes if a string of ``length`` bytes that covers it also starts earlier: in a row
    with a smaller id, or earlier in the same text.  Strings are judged on the texts as they
    come.  With ``whole_characters``, characters that are only partly covered stay.  Ids are
    integers, null before all others.  Rows that repeat id and text are one document and get
    the same result; texts that share an id follow one another.  Null texts count as empty.
    Columns called ``removed`` or ``kept`` are replaced.  Results of the steps are written to
    ``work``, a new folder that all executors share.
    """
    if length < GRAM:
        raise ValueError(f"the length must be at least {GRAM}")
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    own_id = F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63)))
    mark = F.crc32(text.cast("binary"))
    keyed = docs.select(own_id.alias("id"), mark.alias("mark"), text.cast("binary").alias("bytes"))

    def start_stretches() -> Callable:
        anchors = Anchors(length)

        def stretches(docs: list[dict]) -> list[list]:
            empty = anchors.stretches(b"")
            found, before = [(*empty, empty[0])] * len(docs), None
            order = sorted(range(len(docs)), key=lambda i: (docs[i]["id"], docs[i]["mark"]))
            for i in order:
                if (key := (docs[i]["id"], docs[i]["mark"])) != before:
                    found[i], before = anchors.stretches(docs[i]["bytes"]), key
            # Stretches that an earlier document of this batch holds are copies for sure.
            contents = np.concatenate([found[i][1] for i in order]) if order else empty[1]
            known = np.ones(len(contents), bool)
            known[np.unique(contents, return_index=True)[1]] = False
            at = 0
            for i in order:
                found[i] = (*found[i][:4], known[at : at + len(found[i][1])])
                at += len(found[i][1])
            signed = lambda column: column.view(np.int64) if column.dtype == np.uint64 else column
            return [[signed(row[i]) for row in found] for i in range(5)]

        return stretches

    outputs = "anchor array<long>, content array<long>, start array<long>, stop array<long>, known array<boolean>"
    values = keyed.select("id", "mark", F.struct("id", "mark", "bytes").alias("value"))
    stretches = map_values(values, ["id", "mark"], "value", outputs, start_stretches)
    stretches = stretches.select("id", "mark", F.inline(F.arrays_zip("anchor", "content", "start", "stop", "known")))
    # Known copies need no company, so they are spread; the others meet at their anchor.  The place and the
    # size share one number, for shorter rows; a stretch is less than twice as long as a string.
    room = max(256, length)
    place = F.col("start") * room + F.col("stop") - F.col("start") - length
    spread = F.when(F.col("known"), F.pmod(F.xxhash64("id", "start"), F.lit(1 << 20)) + 1).otherwise(0).cast("int")
    stretches = stretches.select("anchor", spread.alias("spread"), "content", "id", place.alias("place"), "mark")
    stretches = stretches.repartition("anchor", "spread")
    same = Window.partitionBy("anchor", "spread", "content").orderBy("id", "mark", "place")
    near = Window.partitionBy("anchor", "spread")
    place = F.struct("id", "mark", "place")
    marked = (
        stretches.withColumn("copied", (F.col("spread") > 0) | (F.first(place).over(same) != place))
        .withColumn("differs", F.min("content").over(near) != F.max("content").over(near))
        .where("copied or differs")
        .select("id", "mark", F.expr(f"place div {room}").alias("start"), F.expr(f"place div {room} + place % {room} + {length}").alias("stop"), "anchor", "copied")
    )
    marked.write.parquet(f"{work}/marked")
    marked = spark.read.parquet(f"{work}/marked")

    wanted = marked.where("not copied").distinct().groupBy("id", "mark")
    wanted = wanted.agg(F.collect_list(F.struct("anchor", "start", "stop")).alias("wanted"))
    cut = lambda w: F.struct(w["anchor"], w["start"], F.substring("bytes", (w["start"] + 1).cast("int"), (w["stop"] - w["start"]).cast("int")).alias("bytes"))
    pieces = keyed.join(wanted, ["id", "mark"]).select("id", "mark", F.inline(F.transform("wanted", cut)))
    # Anchors with many stretches, and the number of parts that their windows are dealt to.
    size = F.col("stop") - F.col("start")
    large = marked.where("not copied").groupBy("anchor").agg(F.sum(size).alias("size"), F.sum((size - length + 1) * length).alias("cut"))
    large = large.where(F.col("size") > LARGE).select("anchor", F.ceil(F.col("cut") / BLOCK).alias("part"))
    large.write.parquet(f"{work}/large")
    large = spark.read.parquet(f"{work}/large")
    columns = ["anchor", "part", "id", "mark", "start", "bytes"]
    if large.isEmpty():
        pieces = pieces.withColumn("part", F.lit(0).cast("long")).select(columns)
    else:
        pieces = pieces.join(large, "anchor", "left").withColumn("part", F.coalesce("part", F.lit(0))).select(columns)
        pieces = pieces.mapInArrow(lambda batches: cut_windows(batches, length), pieces.schema)
    pieces = pieces.repartition("anchor", "part").sortWithinPartitions(columns[:-1])
    pieces.mapInArrow(
        lambda batches: compare_stretches(batches, length), "id long, mark long, start long, stop long"
    ).write.parquet(f"{work}/ranges")

    ranges = spark.read.parquet(f"{work}/ranges").unionByName(marked.where("copied").select("id", "mark", "start", "stop"))
    ranges = ranges.groupBy("id", "mark").agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("ranges"))
    others = [name for name in docs.columns if name not in ("removed", "kept")]
    rows = docs.select(F.struct(*others).alias("row"), own_id.alias("id"), mark.alias("mark"))
    rows = rows.join(ranges, ["id", "mark"], "left").select("row", F.struct(F.col(f"row.{text_col}").alias("text"), "ranges").alias("both"))

    def start_removal() -> Callable:
        def remove(values: list[dict]) -> list[list]:
            removed, kept = [], []
            for value in values:
                raw, at, own, rest = (value["text"] or "").encode(), 0, [], []
                for r in value["ranges"] or ():
                    if own and r["start"] <= own[-1]["stop"]:
                        own[-1]["stop"] = max(own[-1]["stop"], r["stop"])
                    else:
                        own.append({"start": r["start"], "stop": r["stop"]})
                for r in own:
                    if whole_characters:
                        while r["start"] < len(raw) and raw[r["start"]] & 0xC0 == 0x80:
                            r["start"] += 1
                        while r["stop"] < len(raw) and raw[r["stop"]] & 0xC0 == 0x80:
                            r["stop"] -= 1
                    rest.append(raw[at : r["start"]])
                    at = r["stop"]
                removed.append(own)
                kept.append(b"".join([*rest, raw[at:]]))
            return [removed, kept]

        return remove

    result = map_values(rows, ["row"], "both", "removed array<struct<start: long, stop: long>>, kept binary", start_removal)
    return result.select("row.*", "removed", "kept")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes that occurred before."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    return remove_repeats(docs, work_dir(spark, "repeats")).select(
        "doc_id",
        size.alias("n_bytes"),
        (size - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
