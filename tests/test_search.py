"""Ranked search over small hand-made texts."""

import math

import pytest

from spanscope.plans.search import ranked_text_search


@pytest.fixture
def folder(spark, tmp_path):
    texts = [("a", "Lung-cancer, LUNG!"), ("b", "cancer of the lungs"), ("c", ""), ("d", "\u00c9tude 42")]
    spark.createDataFrame(texts, "doc_id string, text string").write.parquet(f"{tmp_path}/doc_texts.parquet")
    return str(tmp_path)


def test_scores(spark, folder):
    rows = ranked_text_search(spark, folder, ["cancer lung Lung", "\u00e9TUDE", "?!", "absent", "\u00e9TUDE"]).collect()
    mean = (3 + 4 + 0 + 2) / 4

    def part(n, f, length):
        return math.log(1 + (4 - n + 0.5) / (n + 0.5)) * f * 2.2 / (f + 1.2 * (0.25 + 0.75 * length / mean))

    assert {(row.query, row.doc_id): pytest.approx(row.score) for row in rows} == {
        ("cancer lung Lung", "a"): part(2, 1, 3) + part(1, 2, 3),
        ("cancer lung Lung", "b"): part(2, 1, 4),
        ("\u00e9TUDE", "d"): part(1, 1, 2),
    }


def test_queries_without_words(spark, folder):
    assert ranked_text_search(spark, folder, ["", " - "]).count() == 0
