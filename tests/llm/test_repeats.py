import random
from collections import Counter

import pyarrow as pa
import pytest

from spanscope.llm import repeats
from spanscope.llm.repeats import remove_repeats, suffix_array
from spanscope.llm.similar_texts import ngrams, similar_texts


def words(count, seed):
    random.seed(seed)
    return " ".join("".join(random.choices("abcdefgh", k=random.randint(2, 8))) for _ in range(count))


def test_suffix_array_is_sorted():
    for text in (b"", b"a", b"aaaa", b"banana", b"mississippi", words(200, 1).encode()):
        assert suffix_array(text, len(text) + 1) == sorted(range(len(text)), key=lambda i: text[i:])


def brute_force(texts, length):
    seen, kept = set(), []
    for text in texts:
        raw = (text or "").encode()
        covered = bytearray(len(raw))
        for start in range(len(raw) - length + 1):
            window = raw[start : start + length]
            if window in seen:
                covered[start : start + length] = b"\1" * length
            seen.add(window)
        kept.append(bytes(byte for byte, gone in zip(raw, covered) if not gone))
    return kept


def test_repeats_equal_brute_force(spark, documents, work):
    passage, other = words(40, 2), words(30, 3)
    texts = [
        None, "", "short", passage, words(20, 4) + passage + words(20, 5), passage[5:160] + "é" + passage[10:],
        "a" * 500, "ab" * 200, other + other, other[:99], other[:100], passage, "é" * 130,
    ]
    rows = sorted(remove_repeats(documents(texts), work).collect())
    assert [bytes(row.kept) for row in rows] == brute_force(texts, 100)


@pytest.mark.parametrize("length", [24, 257, 500])
def test_repeats_of_other_lengths(spark, documents, work, length):
    passage = words(300, 2)
    texts = [passage, words(20, 4) + passage[:900] + words(20, 5), "é" + passage[200 : 199 + length], passage[300 : 300 + length] + "é", "ab" * 600]
    rows = sorted(remove_repeats(documents(texts), work, length).collect())
    assert [bytes(row.kept) for row in rows] == brute_force(texts, length)


def test_too_short_a_length(spark, documents, work):
    with pytest.raises(ValueError):
        remove_repeats(documents([]), work, 23)


def test_many_stretches_of_one_anchor(spark, documents, work, monkeypatch):
    # A common line too short to be a repeat by itself; some of its surroundings are repeated as well.
    line, common = words(12, 9)[:60], words(20, 10)[:70]
    texts = [words(30, 100 + i) + (common if i % 3 == 0 else "") + line + words(30, 200 + i // 2) for i in range(60)]
    monkeypatch.setattr(repeats, "LARGE", 2000)
    monkeypatch.setattr(repeats, "BLOCK", 4000)
    rows = sorted(remove_repeats(documents(texts), work).collect())
    assert [bytes(row.kept) for row in rows] == brute_force(texts, 100)
    assert spark.read.parquet(f"{work}/large").count() > 0


def test_windows_of_large_groups_are_dealt_out():
    line, rows = words(12, 9)[:60].encode(), []
    for i in range(300):
        text = words(12, 300 + i)[:50].encode() + line + words(12, 700 + i)[:50].encode()
        rows.append({"anchor": 1, "part": 40, "id": i, "mark": 0, "start": 0, "bytes": text})
    batch = pa.RecordBatch.from_pylist(rows)
    sizes = Counter()
    for part in repeats.cut_windows(iter([batch]), 100):
        for row in part.to_pylist():
            sizes[row["part"]] += len(row["bytes"])
    assert max(sizes.values()) < 0.1 * sum(sizes.values())


def test_repeats_of_rows_and_empty_tables(spark, documents, work):
    text = words(60, 6)
    twice = documents([text]).unionByName(documents([text]))
    assert [bytes(row.kept).decode() for row in remove_repeats(twice, work).collect()] == [text, text]
    line = words(12, 9)[:60]
    near = documents([text + line + words(30, 11), words(30, 12) + line + words(30, 13)])
    rows = remove_repeats(near.unionByName(near), work + "-near").collect()
    assert all(bytes(row.kept).decode() == row.text for row in rows)
    assert remove_repeats(documents([]), work + "-empty").count() == 0


def test_links_equal_brute_force(spark, documents, work):
    base = words(150, 7).split()
    texts = [None, "", "...", "one two", "One, two!", words(100, 8)]
    for seed in range(40):
        random.seed(seed)
        copy = list(base)
        for _ in range(random.randint(0, 5)):
            copy[random.randrange(len(copy))] = f"new{random.random()}"
        texts.append(" ".join(copy))
    texts += texts[-3:]
    sets = [set(ngrams(text or "", 5).tolist()) for text in texts]
    linked = lambda a, b: bool(a and b) and len(a & b) >= 0.8 * len(a | b)
    expected = [sum(linked(a, b) for j, b in enumerate(sets) if i != j) for i, a in enumerate(sets)]
    rows = sorted(similar_texts(documents(texts), work).collect())
    assert [row.n_links for row in rows] == expected
    classes = [row.class_id for row in rows]
    assert all(classes[i] == classes[j] for i, a in enumerate(sets) for j, b in enumerate(sets) if linked(a, b))
    assert classes[:6] == [0, 1, 2, 3, 3, 5]
    assert similar_texts(documents([]), work + "-empty").count() == 0
