"""Token counts by a compiled finite-state transducer.

The split pattern and the merges of a byte-level vocabulary become one deterministic
transducer over characters.  Each transition is annotated with how many tokens it
adds to the encoding so far, so the count of a text is a sum along its path.
Transitions are compiled when a text first needs them.

Long texts are cut into chunks.  A chunk doesn't know the state it starts in, but at
a space before a non-space the transducer always starts afresh.  So the state map of
a chunk is what precedes the first such place, the count between the first and the
last, and what follows the last.  These maps compose associatively.
"""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanscope.llm.bpe import Neighbours, growing, read_json_ranks, tokenizer_path
from spanscope.llm.texts import map_values
from spanscope.tables import load

#: Characters in a chunk.
CHUNK = 1 << 16
#: Where the transducer always starts afresh.
FRESH_START = re.compile(r" (?=\S)")


def kind_of(char: str) -> str:
    """L for letters, N for numbers, S for white space, O for all else, as the split pattern tells them apart."""
    major = unicodedata.category(char)[0]
    return major if major in "LN" else "S" if char.isspace() and not "\x1c" <= char <= "\x1f" else "O"


class State(dict):
    """A state: its transitions by character, as (next state, tokens added)."""

    __slots__ = ("compile", "key")

    def __missing__(self, char: str) -> tuple[State, int]:
        return self.compile(self, char)


class Transducer:
    """Compiles states and transitions on demand.

    A state is (mode, open token starts, undo).  An open start is a place in the current
    piece from which a longer token may still grow: the bytes since, the token before it,
    and the count there relative to now.  ``undo`` is what the last white-space character
    added, which is taken back when that character turns out to belong to the next piece.
    """

    #: Transitions kept at once; beyond it, compiling starts afresh.
    LIMIT = 1_000_000
    FRESH = ((b"", b"", 0),)

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.neighbours = ranks, Neighbours(ranks)
        self.growing = growing(ranks)
        self.stretches = Stretches(self)
        self.clear()

    def clear(self) -> None:
        self.states: dict[tuple, State] = {}
        self.compiled = 0
        self.begin = self.state(("", self.FRESH, 0))

    def state(self, key: tuple) -> State:
        found = self.states.get(key)
        if found is None:
            found = self.states[key] = State()
            found.compile, found.key = self.transition, key
        return found

    def feed(self, starts: tuple, text: str) -> tuple[tuple, int]:
        """The open starts after ``text`` in the same piece, and the tokens added."""
        ranks, growing, fit, total = self.ranks, self.growing, self.neighbours.fit, 0
        raw = text.encode()
        for at in range(len(raw)):
            byte, token, added, grown = raw[at : at + 1], None, 0, []
            for since, before, count in starts:
                since += byte
                if token is None and since in ranks and fit(before, since):
                    token, added = since, count + 1
                if since in growing:
                    grown.append((since, before, count))
            starts = (*((since, before, count - added) for since, before, count in grown), (b"", token, 0))
            total += added
        return starts, total

    def transition(self, state: State, char: str) -> tuple[State, int]:
        mode, starts, undo = state.key
        kind, before = kind_of(char), 0
        if kind == "S":
            if mode[:1] != "S":
                starts = self.FRESH
            starts, added = self.feed(starts, char)
            key = ("S" + char, starts, added)
        elif kind == mode:
            starts, added = self.feed(starts, char)
            key = (kind, starts, 0)
        else:
            contraction = mode + char
            if contraction in ("'s", "'t", "'m", "'d"):
                added = self.feed(starts, char)[1]
                key = ("", self.FRESH, 0)
            elif contraction in ("'re", "'ve", "'ll"):
                whole, parts = self.feed(self.FRESH, contraction)[1], [self.feed(self.FRESH, c)[1] for c in mode]
                added, key = whole - sum(parts), ("", self.FRESH, 0)
            else:
                if mode[:1] == "S":
                    # The last white-space character leaves the run: a space joins this piece, another stands alone.
                    starts, alone = self.feed(self.FRESH, mode[1])
                    before = alone - undo
                    if mode[1] != " ":
                        starts = self.FRESH
                elif {"'": "O", "'r": "L", "'v": "L", "'l": "L"}.get(mode, mode) != kind:
                    starts = self.FRESH
                starts, added = self.feed(starts, char)
                if contraction in ("'r", "'v", "'l"):
                    kind = contraction
                elif char == "'" and (mode in ("", "L", "N", "'r", "'v", "'l") or mode[:1] == "S" and mode[1] != " "):
                    kind = "'"
                key = (kind, starts, 0)
        if self.compiled >= self.LIMIT:
            self.clear()
        self.compiled += 1
        state[char] = found = (self.state(key), before + added)
        return found

    def walk(self, text: str) -> int:
        """The tokens added along the path of ``text``, character by character."""
        state, total = self.begin, 0
        for char in text:
            state, added = state[char]
            total += added
        return total

    def count(self, text: str) -> int:
        """The tokens of ``text``; what a stretch from one fresh start to the next adds is remembered."""
        first, *rest = FRESH_START.split(text)
        if len(self.stretches) > self.LIMIT:
            self.stretches.clear()
        return self.walk(first) + sum(map(self.stretches.__getitem__, rest))


class Stretches(dict):
    """The tokens that a space and a stretch add, by stretch."""

    def __init__(self, transducer: Transducer):
        self.transducer = transducer

    def __missing__(self, stretch: str) -> int:
        count = self.transducer.walk(" " + stretch)
        if len(stretch) < 64:
            self[stretch] = count
        return count


def state_map(transducer: Transducer, chunk: str) -> tuple[str, int | None, str]:
    """(head, count, tail) of a chunk; without a fresh start inside, all of it is head and the count is null."""
    first = FRESH_START.search(chunk)
    if first is None:
        return chunk, None, ""
    last = chunk.rfind(" ", first.start())
    while not FRESH_START.match(chunk, last):
        last = chunk.rfind(" ", first.start(), last)
    return chunk[: first.start()], transducer.count(chunk[first.start() : last]), chunk[last:]


def compose(transducer: Transducer, left: tuple, right: tuple) -> tuple[str, int | None, str]:
    """The state map of two adjacent chunks."""
    if left[1] is None:
        return left[0] + right[0], right[1], right[2]
    if right[1] is None:
        return left[0], left[1], left[2] + right[0]
    return left[0], left[1] + transducer.count(left[2] + right[0]) + right[1], right[2]


def total(transducer: Transducer, whole: tuple) -> int:
    """The count that the state map of a whole text gives from the initial state."""
    head, count, tail = whole
    return transducer.count(head) + (count or 0) + transducer.count(tail)


def count_tokens(
    docs: DataFrame, json_path: str, id_col: str = "doc_id", text_col: str = "text", chunk: int = CHUNK
) -> DataFrame:
    """``id_col``, ``n_bytes`` (UTF-8) and ``n_tokens`` of each whole text.

    A special string of the vocabulary inside a text counts as one token.  One row for
    each row of ``docs``, repeated rows included; a null or empty text has no tokens.
    """
    special = read_json_ranks(json_path)[1]
    pattern = "|".join(re.sub(r"([^\w<>])", r"\\\1", s) for s in sorted(special, key=len, reverse=True))
    text = F.coalesce(text_col, F.lit(""))
    parts = F.when(text.rlike(pattern), F.split(text, pattern, -1)).otherwise(F.array(text)) if special else F.array(text)
    pieces = F.flatten(
        F.transform(
            parts,
            lambda part, p: F.transform(
                F.sequence(F.lit(0), F.floor(F.greatest(F.length(part) - 1, F.lit(0)) / chunk).cast("int")),
                lambda i: F.struct(p.alias("part"), i.alias("at"), F.substring(part, i * chunk + 1, F.lit(chunk)).alias("text")),
            ),
        )
    )
    # Rows are numbered before they are cut, so that the chunks of a row share its number.
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col), F.col(text_col))
    chunks = numbered.select("row", id_col, F.octet_length(text).cast("long").alias("n_bytes"), F.inline(pieces))

    def start_maps():
        transducer = Transducer(read_json_ranks(json_path)[0])
        return lambda texts: list(zip(*(state_map(transducer, text) for text in texts))) or [[], [], []]

    def start_totals():
        transducer = Transducer(read_json_ranks(json_path)[0])

        def count(rows: list[list[dict]]) -> list[list[int]]:
            counts = []
            for maps in rows:
                by_part: dict[int, tuple] = {}
                for m in maps:
                    one = (m["head"], m["count"], m["tail"])
                    by_part[m["part"]] = compose(transducer, by_part[m["part"]], one) if m["part"] in by_part else one
                counts.append(len(by_part) - 1 + sum(total(transducer, whole) for whole in by_part.values()))
            return [counts]

        return count

    maps = map_values(chunks, ["row", id_col, "n_bytes", "part", "at"], "text", "head string, count long, tail string", start_maps)
    texts = maps.groupBy("row").agg(
        F.first(id_col).alias(id_col),
        F.first("n_bytes").alias("n_bytes"),
        F.sort_array(F.collect_list(F.struct("part", "at", "head", "count", "tail"))).alias("maps"),
    )
    return map_values(texts, [id_col, "n_bytes"], "maps", "n_tokens long", start_totals)


def counted_documents(spark: SparkSession, data_dir: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens."""
    counts = count_tokens(load(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
