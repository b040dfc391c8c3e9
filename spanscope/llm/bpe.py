"""Byte-pair vocabularies and which of their tokens may stand side by side."""

from __future__ import annotations

import base64
import json
import os

#: How the 50k vocabularies cut a text into pieces that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """``name`` in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def byte_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable bytes stand for
    themselves, characters from U+0100 on for the others."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in set(printable)]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}


def read_json_ranks(path: str) -> tuple[dict[bytes, int], list[str]]:
    """Token bytes with the rank of their merge, and the special strings, of a byte-level ``.json`` file."""
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    byte_of = byte_values()
    ranks = {bytes([byte]): byte for byte in range(256)}
    for rank, merge in enumerate(stored["model"]["merges"], start=256):
        merged = "".join(merge.split(" ") if isinstance(merge, str) else merge)
        ranks.setdefault(bytes(byte_of[char] for char in merged), rank)
    return ranks, [token["content"] for token in stored["added_tokens"]]


class Neighbours:
    """Tells whether merging the bytes of two tokens gives back just these two tokens.

    A sequence of tokens is the encoding of its bytes exactly if this holds for each
    two neighbours, so prefixes of an encoding never have to be merged again.

    While two neighbours are merged side by side, the parts that touch the border change
    with each merge that reaches it.  The border falls if some two of these parts merge
    earlier than either is used up on its own side.
    """

    NEVER = 1 << 62
    #: Answers kept at once.
    LIMIT = 500_000

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.known: dict[tuple[bytes, bytes], bool] = {}
        self.edges: dict[bytes, tuple[list, list] | None] = {}

    def merge(self, piece: bytes, down_to: int = 1) -> list[bytes]:
        """The tokens of ``piece`` by merging: the pair of lowest rank first, the leftmost of equals."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while len(parts) > down_to:
            rank, at = min((self.ranks.get(parts[i] + parts[i + 1], self.NEVER), i) for i in range(len(parts) - 1))
            if rank == self.NEVER:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def edge(self, token: bytes) -> tuple[list, list] | None:
        """The parts at the left and at the right end of a token while it is merged, each with the rank that uses
        it up; null if merging never makes this token."""
        if token not in self.edges:
            found = None
            if len(token) == 1:
                found = [(token, self.NEVER)], [(token, self.NEVER)]
            elif self.merge(token) == [token]:
                left, right = self.merge(token, 2)
                rank = self.ranks[token]
                until = lambda parts: [(part, min(used, rank)) for part, used in parts]
                found = (
                    [(token, self.NEVER), *until(self.edge(left)[0])],
                    [(token, self.NEVER), *until(self.edge(right)[1])],
                )
            self.edges[token] = found
        return self.edges[token]

    def fit(self, left: bytes, right: bytes) -> bool:
        """Whether ``right`` may follow ``left``; an empty ``left`` is the start of a piece."""
        answer = self.known.get((left, right))
        if answer is None:
            if len(self.known) >= self.LIMIT:
                self.known.clear()
            answer = self.known[left, right] = self._fit(left, right)
        return answer

    def _fit(self, left: bytes, right: bytes) -> bool:
        after = self.edge(right)
        if after is None or not left:
            return after is not None
        for a, a_used in self.edge(left)[1]:
            for b, b_used in after[0]:
                rank = self.ranks.get(a + b)
                if rank is not None and rank < a_used and rank <= b_used:
                    return False
        return True


def growing(ranks: dict[bytes, int]) -> set[bytes]:
    """The bytes that some token starts with and goes on from."""
    return {token[:end] for token in ranks for end in range(1, len(token))}
