"""Every stage of the corpus pipeline on odd rows, and all of them in a row."""

import random

import pytest

import corpus_pipeline

#: Extra columns with the names of what the stages compute.
EXTRA = ["known", "rest", "rest_", "text_", "text_hash", "score", "held_out", "removed", "kept", "class_id"]
SCHEMA = "doc_id long, text string, lang string, n_chars long, " + ", ".join(f"{name} string" for name in EXTRA)


def prose(seed: int, count: int = 80) -> str:
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choices("aeiorst", k=rnd.randint(2, 7))) for _ in range(count))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder with made-up labels: every third document is toxic."""
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.range(300).selectExpr("id as doc_id", "int(id % 3 = 0) as toxic").write.parquet(f"{folder}/labels.parquet")
    return folder


def make(spark, texts: dict[int | None, str | None], copies: int = 1):
    rows = [(i, text, "en", len(text or ""), *EXTRA) for i, text in texts.items() for _ in range(copies)]
    return spark.createDataFrame(rows, SCHEMA)


def kept(rows, docs) -> dict[int | None, str | None]:
    """The texts that a stage kept, whose other columns must be as they were."""
    assert rows.columns == docs.columns
    found = rows.collect()
    assert all(row[4:] == tuple(EXTRA) and row.lang == "en" for row in found)
    return {row.doc_id: row.text for row in found}


ODD = {1000: None, 1001: "", 1002: "short"}


def test_toxic_documents_go(spark, tables):
    texts = {i: prose(i) + (" you moron" if i % 3 == 0 else "") for i in range(300)} | ODD
    docs = make(spark, texts)
    found = kept(corpus_pipeline.drop_toxic(spark, docs, tables), docs)
    assert found == {i: text for i, text in texts.items() if i % 3 or i >= 1000}


def test_one_near_duplicate_stays(spark, tables):
    texts = {i: prose(i // 2, 200) + " end" * (i % 2) for i in range(20)} | ODD | {None: prose(0, 200)}
    docs = make(spark, texts, copies=2)
    rows = corpus_pipeline.drop_near_duplicates(spark, docs, tables)
    assert kept(rows, docs) == {i: text for i, text in texts.items() if i is None or i % 2 == 0 or i >= 1000}
    assert rows.where("doc_id is not null").count() == 13  # repeated rows go as well


def test_repeated_passages_are_cut(spark, tables):
    shared = prose(7, 60)
    texts = {i: f"é{i} {prose(100 + i)} {shared} é{i}" for i in range(4)} | ODD
    docs = make(spark, texts)
    rows = corpus_pipeline.cut_repeated_passages(spark, docs, tables)
    found = kept(rows, docs)
    assert found[0] == texts[0] and {i: found[i] for i in ODD} == ODD
    # Equal letters at the border belong to the repeated passage.
    assert all(shared not in found[i] and prose(100 + i)[:-5] in found[i] for i in range(1, 4))
    assert rows.where("n_chars != length(text)").count() == 0


def test_secrets_are_redacted(spark, tables):
    # A made-up credential.
    docs = make(spark, {1: "token=abcdefg end", 2: "plain"} | ODD)
    assert kept(corpus_pipeline.redact_secrets(spark, docs, tables), docs) == {1: "[secret] end", 2: "plain"} | ODD


def test_whole_pipeline(spark, tables):
    texts = {i: prose(i) + (" you moron" if i % 3 == 0 else "") for i in range(300)} | ODD
    docs = make(spark, texts | {2000 + i: texts[i] for i in range(1, 300, 3)})
    docs.write.parquet(f"{tables}/documents.parquet")
    packed = corpus_pipeline.run(spark, tables).select("doc_id").distinct().collect()
    assert {row.doc_id for row in packed} == {i for i in texts if i % 3 or i in ODD}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_no_documents(spark, tables, name, stage):
    assert stage(spark, make(spark, {}), tables).count() == 0
