"""Fingerprints and their classes against a comparison of all pairs, on texts made up for the test."""

import itertools
import random
import re

import numpy as np
import pytest
import xxhash

from spanscope.llm import fingerprints
from spanscope.llm.fingerprints import chained, fingerprint, fingerprint_classes

SCHEMA = "doc_id long, text string, fingerprint string, id int"


def plain_fingerprint(text: str | None) -> int:
    lower = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    runs = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_classes(texts: dict[int, str | None]) -> dict[int, int]:
    values, group = {i: plain_fingerprint(text) for i, text in texts.items()}, {i: i for i in texts}
    for a, b in itertools.combinations(sorted(texts), 2):
        if (values[a] ^ values[b]).bit_count() <= 3 and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if of == high else of for i, of in group.items()}
    return group


def made_up_texts() -> dict[int, str | None]:
    rnd = random.Random(7)
    words = [f"w{i}É" for i in range(300)]
    texts: list[str | None] = [None, "", " \t\n", "One", "one two", "ONE\ttwo", "a b c", "a b c d", "x" * 100_000]
    for length in (20, 60, 600):
        for _ in range(8):
            text = rnd.choices(words, k=length)
            for _ in range(5):
                texts.append(" ".join(text))
                text[rnd.randrange(length)] = rnd.choice(words)
    return dict(enumerate([*texts, *texts[20:40]]))


def test_fingerprint_of_odd_texts():
    for text in made_up_texts().values():
        assert fingerprint(text) == plain_fingerprint(text)


@pytest.mark.parametrize("crowd", [2000, 2])
def test_classes_equal_all_pairs(spark, tmp_path, monkeypatch, crowd):
    monkeypatch.setattr(fingerprints, "CROWD", crowd)
    texts = made_up_texts()
    rows = [(i, text, "x", 1) for i, text in texts.items()]
    found = fingerprint_classes(spark.createDataFrame(rows, SCHEMA), f"{tmp_path}/work").collect()
    assert len(found) == len(texts)
    assert {row.doc_id: row.component_id for row in found} == plain_classes(texts)
    assert {row.doc_id: row.fingerprint % 2**64 for row in found} == {i: plain_fingerprint(t) for i, t in texts.items()}


def test_keys_meet_whatever_bits_differ(spark):
    pairs = [(0x0123456789ABCDEF, 0x0123456789ABCDEF ^ sum(1 << b for b in bits)) for bits in itertools.combinations(range(0, 64, 3), 3)]
    for blocks in (fingerprints.BLOCKS, fingerprints.NARROW_BLOCKS):
        table = spark.createDataFrame([(a, fingerprints.signed(b)) for a, b in pairs], "a long, b long")
        keys = [fingerprints.meeting_keys(table[name], blocks, 3) for name in "ab"]
        assert table.selectExpr("*").select(*(k.alias(n) for k, n in zip(keys, "ab"))).where("not arrays_overlap(a, b)").count() == 0


def test_chains_lead_to_their_first():
    assert chained(np.array([0, 0b1111, 0b111, 0xFF00]), 3).tolist() == [0, 0, 0, 3]


def test_no_documents(spark, tmp_path):
    assert fingerprint_classes(spark.createDataFrame([], SCHEMA), f"{tmp_path}/work").count() == 0
