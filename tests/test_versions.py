"""Versioned tables: documents change as a whole, and only once a change is complete."""

import pytest
from pyspark.sql import functions as F

from spanscope.plans import ingest
from spanscope.schema import STORED_SCHEMA
from spanscope.sources import versions
from spanscope.sources.store import SPAN_FOLDERS, read_annotations, write_annotations
from spanscope.sources.versions import open_version, publish, read_table, write_documents

SPANS = [
    ("1", "pubtator", "gene", 0, 4, 0, None), ("1", "pubtator", "gene", 0, 4, 0, None), ("1", "", "gene", 5, 9, 1, "orig=a&identifier=1"),
    ("2", None, "", 0, 4, 0, ""), ("2", "scnlp", "a/b=c %", 0, 4, 0, ""), ("3", "0012", "gene", 9, 4, 7, "x"), (None, "scnlp", "gene", 1, 2, 3, None),
]


def rows(df):
    return sorted((tuple(row) for row in df.collect()), key=repr)


@pytest.fixture
def spans(spark):
    return spark.createDataFrame(SPANS, STORED_SCHEMA)


def test_span_store_keeps_every_value(spark, spans, tmp_path):
    write_annotations(spans, f"{tmp_path}/store")
    assert rows(read_annotations(spark, f"{tmp_path}/store")) == sorted(SPANS, key=repr)
    assert rows(read_annotations(spark, f"{tmp_path}/store", sets=[""])) == [SPANS[2]]
    genes = read_annotations(spark, f"{tmp_path}/store", sets=["pubtator", "0012"], types=["gene"])
    assert rows(genes) == sorted([*SPANS[:2], SPANS[5]], key=repr)
    assert "PartitionFilters: [coalesce(in_annot_set" in genes._jdf.queryExecution().toString()


def test_changed_documents_are_replaced_and_others_stay(spark, spans, tmp_path):
    root = f"{tmp_path}/store"
    assert open_version(spark, root) == {}
    publish(spark, root, {"spans": spans, "texts": spans.select("doc_id").distinct().withColumn("text", F.lit("old"))}, folders=SPAN_FOLDERS)
    assert rows(read_table(spark, root, "spans")) == sorted(SPANS, key=repr)
    before = open_version(spark, root)
    new = spark.createDataFrame([("1", "pubtator", "gene", 7, 8, 9, None), ("4", "pubtator", "gene", 7, 8, 9, None)], STORED_SCHEMA)
    changed = spark.createDataFrame([("1",), ("2",), ("4",), (None,)], "doc_id string")
    texts = spark.createDataFrame([("new", "1")], "text string, doc_id string")
    for version in (2, 3):  # a repeated change gives the same rows
        assert publish(spark, root, {"spans": new, "texts": texts}, changed) == version
        assert rows(read_table(spark, root, "spans")) == sorted([*rows(new), SPANS[5]], key=repr)
        assert rows(read_table(spark, root, "texts")) == [("1", "new"), ("3", "old")]
    assert rows(before["spans"].buckets()) == sorted(SPANS, key=repr)  # earlier readers go on
    assert rows(open_version(spark, root)["spans"].buckets(annot_set=["0012"])) == [SPANS[5]]


def test_untouched_buckets_are_not_written(spark, tmp_path):
    root, docs = f"{tmp_path}/store", spark.range(200).selectExpr("string(id) as doc_id", "id as n")
    publish(spark, root, {"docs": docs})
    publish(spark, root, {"docs": docs.where("n = 7").withColumn("n", -F.col("n"))}, docs.where("n = 7"))
    holders = open_version(spark, root)["docs"].holders
    assert sorted(map(holders.count, set(holders))) == [1, 15]
    assert read_table(spark, root, "docs").agg(F.sum("n"), F.count("*")).first()[:] == (199 * 100 - 14, 200)


def test_an_interrupted_change_is_not_seen(spark, tmp_path, monkeypatch):
    root, docs = f"{tmp_path}/store", spark.range(50).selectExpr("string(id) as doc_id", "id as n")
    publish(spark, root, {"first": docs, "second": docs})
    write, done = versions.write_in_folders, []

    def stops_after_one(*args, **kwargs):
        if done:
            raise InterruptedError
        done.append(write(*args, **kwargs))

    monkeypatch.setattr(versions, "write_in_folders", stops_after_one)
    changed = {name: docs.withColumn("n", F.lit(0).cast("long")) for name in ("first", "second")}
    with pytest.raises(InterruptedError):
        publish(spark, root, changed, docs)
    assert len(done) == 1 and rows(read_table(spark, root, "first")) == rows(read_table(spark, root, "second")) == rows(docs)
    monkeypatch.undo()
    publish(spark, root, changed, docs)
    assert read_table(spark, root, "first").where("n = 0").count() == read_table(spark, root, "second").where("n = 0").count() == 50


def test_documents_are_stored_once(spark, tmp_path):
    root, schema = f"{tmp_path}/store", "doc_id string, xml string, text string"
    first = [("1", "<a/>\r\n ", None), ("2", " ", ""), ("1", "<a/>\r\n ", None)]
    write_documents(spark.createDataFrame(first, schema), root)
    write_documents(spark.createDataFrame([("2", "<b/>", "b"), ("3", "", None)], schema), root)
    assert rows(read_table(spark, root, "documents")) == [first[0], ("2", "<b/>", "b"), ("3", "", None)]


def test_fetched_documents(spark, odd_dir, tmp_path):
    found = ingest.write_documents(spark, odd_dir, str(tmp_path / "docs"))
    assert rows(found.where("text is not null").select("doc_id", "text")) == rows(ingest.extract_document_text(spark, odd_dir))
    assert rows(found.select("doc_id")) == rows(ingest.current_fetches(spark, odd_dir).select("doc_id"))
    assert rows(ingest.write_documents(spark, odd_dir, str(tmp_path / "docs"))) == rows(found)


def test_upsert_replaces_new_documents(spark, odd_dir, tmp_path):
    new = ingest.extract_entity_spans(spark, odd_dir)
    stored = spark.read.parquet(f"{odd_dir}/entity_spans.parquet").select(*new.columns)
    expected = stored.join(ingest.extract_document_text(spark, odd_dir), "doc_id", "left_anti").unionByName(new)
    for _ in range(2):
        assert rows(ingest.upsert_corpus(spark, odd_dir, str(tmp_path / "corpus"))) == rows(expected)
