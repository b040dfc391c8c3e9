import pytest


@pytest.fixture
def documents(spark):
    """A function that makes a table of documents, with columns whose names clash with results."""

    def make(texts, first=0):
        rows = [(i, text, "en", i, "x") for i, text in enumerate(texts, first)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_tokens long, kept string")

    return make


@pytest.fixture
def work(spark, tmp_path):
    return str(tmp_path / "work")
