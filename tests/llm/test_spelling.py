"""Spelling variants against a comparison of all pairs of words, on texts made up for the test."""

import random
import re
from collections import Counter

import pytest

from spanscope.llm import spelling
from spanscope.llm.spelling import near_pairs, spelling_variants, word_counts


def is_near(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(texts: list[str | None]) -> list[tuple]:
    lower = [re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "") for text in texts]
    counts = Counter(word for text in lower for word in re.findall("[A-Za-zÀ-ÿ]+", text))
    counts = {word: n for word, n in counts.items() if len(word) >= 6 and n >= 5}
    near = {word: [other for other in counts if is_near(word, other)] for word in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        form[word] = best if best and counts[best] >= 5 * counts[word] else None
    rows = []
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        rows.append((word, form[word], root, n, len(near[word]), counts.get(form[word])))
    return sorted(rows)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rnd = random.Random(3)
    words = []
    for _ in range(25):
        word = "".join(rnd.choices("abcdeéÀ", k=rnd.randint(6, 12)))
        chain = [word]
        for count in (700, 130, 25, 5):  # each step a rarer variant of the one before
            words += [chain[-1]] * count
            words += [chain[0][:2] + chain[0][3:]] * rnd.randint(0, 9)
            place = rnd.randrange(len(chain[-1]))
            chain.append(chain[-1][:place] + rnd.choice(["", "x", "yb"]) + chain[-1][place + 1 :])
    rnd.shuffle(words)
    made = [" ".join(words[i : i + 50]) for i in range(0, len(words), 50)]
    return [*made, None, "", "...", "Shorty SHORTY,shorty;shōrty " * 3, "kitten" * 20_000]


@pytest.mark.parametrize("crowd", [500, 1])
def test_variants_equal_all_pairs(spark, documents, work, monkeypatch, texts, crowd):
    monkeypatch.setattr(spelling, "CROWD", crowd)
    found = spelling_variants(documents(texts).withColumnRenamed("lang", "word"), work).collect()
    assert sorted(tuple(row) for row in found) == expected(texts)


def test_a_change_at_any_place_is_found(spark, work):
    word, letters = "signature", "azé"
    changed = {word[:i] + put + word[i + cut :] for i in range(10) for cut in (0, 1) for put in ("", *letters)} - {word}
    table = spark.createDataFrame([(w,) for w in sorted({*changed, word, "signatures" + "xy", "erutangis"})], "word string")
    found = near_pairs(table, work).where(f"a = '{word}' or b = '{word}'").collect()
    assert {row.a if row.b == word else row.b for row in found} == changed


def test_no_words(spark, documents, work):
    assert word_counts(documents(["", None])).count() == 0
    assert spelling_variants(documents([]), work).count() == 0
