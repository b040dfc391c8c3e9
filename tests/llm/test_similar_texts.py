"""Near-duplicate classes and links against a comparison of all pairs, on texts made up for the test."""

import itertools
import random
import re

from spanscope.llm.similar_texts import similar_texts

SCHEMA = "doc_id long, text string, component string, node int"


def runs(text: str | None) -> set:
    words = re.findall(r"\w+", (text or "").lower())
    size = min(5, len(words))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()


def expected(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    """The smallest id of each document's class and its number of links."""
    sets = {i: runs(text) for i, text in texts.items()}
    group, links = {i: i for i in texts}, dict.fromkeys(texts, 0)
    for a, b in itertools.combinations(sorted(texts), 2):
        if sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            links[a], links[b] = links[a] + 1, links[b] + 1
            low, high = sorted((group[a], group[b]))
            group = {i: low if of == high else of for i, of in group.items()}
    return {i: (group[i], links[i]) for i in texts}


def test_classes_and_links(spark, tmp_path):
    """Near copies, chains of them, exact copies, texts without words, and columns whose names the join uses itself."""
    rnd = random.Random(11)
    words = [f"w{i}" for i in range(400)]
    texts: dict[int, str | None] = {}
    for _ in range(12):
        text = rnd.choices(words, k=rnd.choice([60, 200, 900]))
        for _ in range(6):
            texts[len(texts)] = " ".join(text)
            text = text.copy()
            text[rnd.randrange(len(text))] = rnd.choice(words)
    same = " ".join(rnd.choices(words, k=120))
    for text in [None, "", "...", "One two", "one, TWO!", *[same] * 40]:
        texts[len(texts)] = text
    rows = [(i, text, "x", 1) for i, text in texts.items()]
    found = similar_texts(spark.createDataFrame(rows, SCHEMA), f"{tmp_path}/work").collect()
    assert {row.doc_id: (row.class_id, row.n_links) for row in found} == expected(texts)
    assert len(found) == len(texts)


def test_no_documents(spark, tmp_path):
    assert similar_texts(spark.createDataFrame([], SCHEMA), f"{tmp_path}/work").count() == 0
