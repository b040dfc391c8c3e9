"""Byte-level BPE encoding and decoding by the last token of every prefix.

Each prefix of a piece has one valid last token: the one that ends there and may
follow the last token of what precedes it.  Storing that token for each prefix makes
the encoding of a piece a walk back from its end; bytes can be appended without
touching what is stored, and an edit recomputes only what lies near it.
"""

from __future__ import annotations

import re
from array import array

import ahocorasick
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanscope.llm.bpe import SPLIT_PATTERN, Neighbours, read_ranks, tokenizer_path
from spanscope.llm.texts import map_values
from spanscope.tables import load


class PrefixTokens:
    """The last token of each prefix of one piece.

    ``ending`` finds all tokens inside a string of bytes as characters, by the place where they end, with
    their sizes.
    """

    def __init__(self, neighbours: Neighbours, ending: ahocorasick.Automaton, longest: int, piece: bytes = b""):
        self.neighbours, self.ending, self.longest = neighbours, ending, longest
        self.piece, self.last = b"", [b""]
        self.append(piece)

    def _extend(self, stop: int) -> None:
        """Store the last tokens of the prefixes up to ``stop`` bytes that have none yet."""
        known, fit, last = self.neighbours.known, self.neighbours.fit, self.last
        done = len(last)
        for at, (token, size) in self.ending.iter(self.piece.decode("latin-1"), max(0, done - self.longest), stop):
            # Only one of the tokens that end here may follow what precedes it.
            if at + 1 == done:
                before = last[done - size]
                fits = known.get((before, token))
                if fits or fits is None and fit(before, token):
                    last.append(token)
                    done += 1
        if done <= stop:
            raise ValueError(f"the vocabulary lacks the byte {self.piece[done - 1]}")

    def append(self, more: bytes) -> None:
        """Extend the piece; what is stored for its prefixes stays."""
        self.piece += more
        self._extend(len(self.piece))

    def replace(self, start: int, stop: int, by: bytes) -> int:
        """Put ``by`` in place of the bytes from ``start`` to ``stop``; returns how many prefixes were recomputed.

        Recomputing ends once as many last tokens in a row as the longest token has
        bytes are what they were, since later ones depend on nothing before them.
        """
        old, shift, end = self.last, len(by) - (stop - start), start + len(by)
        self.piece = self.piece[:start] + by + self.piece[stop:]
        self.last = old[: start + 1]
        self._extend(end)
        same = False
        while end < len(self.piece) and not same:
            first, end = end + 1, min(end + self.longest, len(self.piece))
            self._extend(end)
            same = self.last[first:] == old[first - shift : end + 1 - shift]
        self.last += old[end + 1 - shift :]
        return end - start

    def tokens(self) -> list[bytes]:
        found, end = [], len(self.piece)
        while end:
            found.append(self.last[end])
            end -= len(found[-1])
        return found[::-1]


class Encoder:
    """Encodes whole texts, keeping the ids of stretches that recur."""

    #: Stretches kept at once.
    LIMIT = 1_000_000

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks, self.neighbours = ranks, Neighbours(ranks)
        self.longest = max(map(len, ranks))
        self.ending = ahocorasick.Automaton()
        for token in ranks:
            self.ending.add_word(token.decode("latin-1"), (token, len(token)))
        self.ending.make_automaton()
        self.pieces = regex.compile(pattern).findall
        self.known: dict[str, bytes] = {}
        # The pattern always starts a piece at a space before a non-space, so a text may be cut there.
        self.stretches = re.compile(r" (?=\S)").split

    def prefixes(self, piece: bytes) -> PrefixTokens:
        return PrefixTokens(self.neighbours, self.ending, self.longest, piece)

    def _encode(self, stretch: str) -> bytes:
        """The ids of a space and ``stretch``, piece by piece."""
        found = b""
        for piece in self.pieces(" " + stretch):
            # What is kept stands for its text after a space, and so do pieces that start with one.
            rest = piece[1:] if piece[0] == " " else None
            ids = self.known.get(rest) if rest else None
            if ids is None:
                ids = array("I", map(self.ranks.__getitem__, self.prefixes(piece.encode()).tokens())).tobytes()
                if rest and len(rest) < 64:
                    self.known[rest] = ids
            found += ids
        return found

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        first, *rest = self.stretches(text)
        ids = array("I")
        for piece in self.pieces(first):
            ids.extend(map(self.ranks.__getitem__, self.prefixes(piece.encode()).tokens()))
        known, out = self.known, [ids.tobytes()]
        for stretch in rest:
            ids = known.get(stretch)
            if ids is None:
                if len(known) >= self.LIMIT:
                    known.clear()
                ids = self._encode(stretch)
                if len(stretch) < 64:
                    known[stretch] = ids
            out.append(ids)
        return b"".join(out)


def encode(
    docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col`` and ``ids``, the token ids of each whole text as little-endian unsigned 32-bit integers.

    One row for each row of ``docs``, repeated rows included.  A null or empty text has
    no ids; a null id is kept.  Workers read the vocabulary from ``ranks_path``.
    """

    def start():
        encoder = Encoder(read_ranks(ranks_path), pattern)
        return lambda texts: [[encoder.encode(text or "") for text in texts]]

    return map_values(docs, [id_col], text_col, "ids binary", start)


def decode(encoded: DataFrame, ranks_path: str, ids_col: str = "ids") -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that the ids stand for; null ids give no bytes."""

    def start():
        tokens = {rank: token for token, rank in read_ranks(ranks_path).items()}
        return lambda rows: [[b"".join(map(tokens.__getitem__, memoryview(ids or b"").cast("I"))) for ids in rows]]

    return map_values(encoded, [c for c in encoded.columns if c != "decoded"], ids_col, "decoded binary", start)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document."""
    path = tokenizer_path("byte_bpe_50k.tiktoken")
    return decode(encode(load(spark, data_dir, "documents"), path), path).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
