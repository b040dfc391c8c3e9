"""Packing tokenized documents into fixed-length training sequences.

Harmonic packing: a sequence holds one piece of the full length, two of half of it, four
of a quarter, and so on.  A document is cut into full sequences and then into the largest
such fractions; what is left below ``shortest`` tokens stays whole and takes the next larger
fraction.  Each class of pieces fills its own sequences with a fixed number of pieces, so
workers number their pieces without knowing of other pieces.  At most one sequence of each
class stays incomplete, and since each fraction divides all larger ones, these few pieces
share sequences without gaps when the larger ones go first.
"""

from __future__ import annotations

import json
import re
import zlib
from array import array
from collections.abc import Iterator
from itertools import batched

import numpy as np
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spanscope.llm.bpe import byte_values, tokenizer_path
from spanscope.llm.texts import map_values
from spanscope.tables import load, work_dir


class WordTokenizer:
    """Ids of whole texts by a vocabulary whose tokens never cross white space.

    Each word is encoded once; then its ids are remembered.  Short words of European letters,
    digits and signs are split here by the pattern of the vocabulary and merged by tiktoken,
    many at a time, in which a space stands for the end of a word: as every token of a trained
    vocabulary encodes to itself, merging by rank gives the ids of the tokenizers library in a
    fifth of its time.  That library encodes all other words.
    """

    #: Words kept at once.
    LIMIT = 1_200_000
    #: Printable characters whose classes and lower case every version of Unicode agrees on. Longer
    #: words are left to the library, whose time doesn't grow with the square of their length.
    PLAIN = re.compile("[!-~\u00a1-\u00ac\u00ae-\u024f]{1,200}")

    def __init__(self, json_path: str, word_end: str = "</w>"):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(json_path)
        with open(json_path, encoding="utf-8") as file:
            settings = json.load(file)
        pattern = settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pieces = regex.compile(pattern + r"|\n").findall
        self.special = [token["content"] for token in settings["added_tokens"]]
        byte_of, ranks = byte_values(), {}
        for token, number in settings["model"]["vocab"].items():
            inner = token.removesuffix(word_end)
            ranks[bytes(map(byte_of.__getitem__, inner)) + b" " * (inner != token)] = number
        self.merge = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})
        self.line_end = ranks[b"\n "]
        self.known: dict[str, bytes] = {}

    def _learn(self, words: set[str]) -> None:
        plain = list(filter(self.PLAIN.fullmatch, words))
        lines = "\n".join(plain)
        if any(token in lines for token in self.special):
            plain = [word for word in plain if not any(token in word for token in self.special)]
            lines = "\n".join(plain)
        # Each word is a line, and no word holds a line end.
        pieces = self.pieces(lines.lower() + "\n")
        ids = np.array(self.merge.encode_ordinary(" ".join(pieces) + " "), "<u4")
        stops = (4 * np.flatnonzero(ids == self.line_end)).tolist()
        raw = ids.tobytes()
        starts = [0, *(stop + 4 for stop in stops)]
        self.known.update(zip(plain, [raw[start:stop] for start, stop in zip(starts, stops)]))
        others = list(words.difference(self.known))
        found = self.tokenizer.encode_batch_fast(others, add_special_tokens=False)
        self.known.update(zip(others, [array("I", encoding.ids).tobytes() for encoding in found]))

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        known = self.known
        # Few texts at a time, as their words take far more memory than the texts.
        for some in batched(texts, 100):
            split = [text.replace("\n", " ").split(" ") for text in some]
            words = set().union(*split)
            missing = words.difference(known)
            if missing:
                if len(known) + len(missing) > self.LIMIT:
                    known.clear()
                    missing = words
                self._learn(missing)
            for own in split:
                yield b"".join(map(known.__getitem__, own))


def cut(tokens: int, capacity: int, shortest: int) -> list[tuple[int, int]]:
    """(length, slot) of the pieces of a document; the slot is the fraction of a sequence that a piece takes."""
    pieces = [(capacity, capacity)] * (tokens // capacity)
    rest, slot = tokens % capacity, capacity
    while rest:
        while slot // 2 >= rest:
            slot //= 2
        if slot == rest or rest <= shortest:
            pieces.append((rest, slot))
            break
        slot //= 2
        pieces.append((slot, slot))
        rest -= slot
    return pieces


def tokenized_pieces(
    docs: DataFrame, json_path: str, end_id: int, capacity: int, shortest: int, id_col: str, text_col: str
) -> DataFrame:
    """The pieces of every document, with the checksum of their ids."""

    def start():
        tokenizer, end = WordTokenizer(json_path), array("I", [end_id]).tobytes()

        def pieces(texts: list[str | None]) -> list[list]:
            found = []
            for encoded in tokenizer.encode([text or "" for text in texts]):
                ids, at, own = memoryview(encoded + end), 0, []
                for length, slot in cut(len(ids) // 4, capacity, shortest):
                    own.append((at, length, slot, zlib.crc32(ids[4 * at : 4 * (at + length)])))
                    at += length
                found.append([dict(zip(("start", "length", "slot", "ids_crc32"), piece)) for piece in own])
            return [found]

        return pieces

    outputs = "pieces array<struct<start: long, length: long, slot: long, ids_crc32: long>>"
    rows = map_values(docs, [id_col], text_col, outputs, start)
    tokens = F.aggregate("pieces", F.lit(0).cast("long"), lambda total, piece: total + piece.length)
    return rows.select(id_col, tokens.alias("doc_tokens"), F.inline("pieces"))


def pack(
    docs: DataFrame,
    json_path: str,
    work: str,
    end_id: int = 2,
    capacity: int = 4096,
    shortest: int = 64,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Where each piece of each document lies: one row for each piece.

    ``id_col``, ``start`` and ``length`` in the document's ids, ``ids_crc32`` of the piece's
    ids, ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.  Every document ends
    with ``end_id``; a null or empty text has that id alone.  Repeated rows are packed as
    often as they occur.  ``capacity`` is a power of two.  ``json_path`` names a vocabulary
    that drops white space.  The pieces are written once to ``work``, a new folder that all
    executors share.
    """
    if capacity & (capacity - 1):
        raise ValueError("the capacity must be a power of two")
    spark = docs.sparkSession
    tokenized_pieces(docs, json_path, end_id, capacity, shortest, id_col, text_col).write.parquet(work)
    pieces = spark.read.parquet(work)

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    part = F.pmod(F.xxhash64(id_col, "start", "ids_crc32"), F.lit(parts)).cast("int")
    own = Window.partitionBy("slot", "part").orderBy(id_col, "start", "ids_crc32")
    # One row for each slot and part: the pieces of earlier parts come first.
    before = Window.partitionBy("slot").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = pieces.groupBy("slot", part.alias("part")).count()
    starts = sizes.select("slot", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    # One row for each slot, of which there are as many as powers of two up to the capacity.
    totals = sorted(sizes.groupBy("slot").agg(F.sum("count")).collect(), reverse=True)

    full, first = {}, {}
    used = 0
    for slot, count in totals:
        full[slot], first[slot] = count // (capacity // slot), used
        used += full[slot]
    of_slot = lambda values: F.element_at(F.create_map(*(F.lit(x) for p in values.items() for x in p)), F.col("slot"))
    ranked = (
        pieces.withColumn("part", part)
        .join(starts, ["slot", "part"])
        .withColumn("rank", F.col("before") + F.row_number().over(own) - 1)
        .withColumn("bin", F.floor(F.col("rank") * F.col("slot") / capacity))
    ) if totals else pieces.selectExpr("*", "0L as rank", "0L as bin")
    if not totals:
        full = first = {capacity: 0}
    whole = ranked.where(F.col("bin") < of_slot(full)).withColumn("sequence_id", of_slot(first) + F.col("bin"))
    # Fewer pieces than one sequence of each class holds.
    largest_first = Window.orderBy(F.desc("slot"), "rank")
    taken = F.sum("slot").over(largest_first) - F.col("slot")
    rest = ranked.where(F.col("bin") >= of_slot(full)).withColumn("sequence_id", F.floor(taken / capacity) + used)
    earlier = Window.partitionBy("sequence_id").orderBy(F.desc("slot"), "rank")
    return whole.unionByName(rest).select(
        id_col,
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        (F.sum("length").over(earlier) - F.col("length")).alias("offset"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack(load(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"), work_dir(spark, "packing"))
