"""Filters, counts, fetches and whole jobs on a few made-up rows."""

import pytest

from spanscope.operators import reports, spans
from spanscope.plans import curation, ingest, text_reports
from spanscope.schema import STORED_SCHEMA
from spanscope.sources.fetches import fetch_documents

ROWS = [
    ("1", "pubtator", "gene", 0, 5, 0, "orig=BRCA1&identifier=672"),
    ("1", "pubtator", "gene", 0, 5, 0, "orig=BRCA1&identifier=672"),
    ("1", "pubtator", "cellline", 8, 12, 1, "orig=HeLa%20x&identifier=C1"),
    ("2", "pubtator", "gene", 3, 4, 0, "orig=a&identifier=675&identifier=672"),
    ("2", "pubtator", "gene", 5, 6, 1, "identifier="),
    ("3", "pubtator", "chemical", 1, 2, 0, None),
]


@pytest.fixture
def annots(spark):
    return spark.createDataFrame(ROWS, STORED_SCHEMA)


def rows(df):
    return [tuple(row) for row in df.collect()]


def test_filters_by_property(annots):
    assert sorted(rows(spans.filter_property(annots, "identifier", "672"))) == sorted([*ROWS[:2], ROWS[3]])
    assert rows(spans.filter_property(annots, "identifier", "")) == [ROWS[4]]
    assert spans.filter_property_in(annots, "identifier", []).count() == 0


def test_projected_properties(annots):
    found = rows(spans.project_properties(annots, "orig", "identifier", keep=["doc_id"]))
    assert sorted(found, key=str) == sorted(
        [("1", "BRCA1", "672")] * 2 + [("1", "HeLa x", "C1"), ("2", "a", "672"), ("2", None, ""), ("3", None, None)], key=str
    )


def test_counts_and_first_rows(annots):
    assert rows(reports.count_annotations(annots)) == [(6,)]
    assert sorted(rows(reports.count_annotations(annots, ["annot_type"]))) == [("cellline", 1), ("chemical", 1), ("gene", 4)]
    assert rows(reports.first_n(annots, 3)) == [ROWS[2], *ROWS[:2]]
    counts = annots.sparkSession.createDataFrame([("b", 2), ("a", 2), (None, 2), ("c", 9)], "identifier string, count long")
    assert rows(reports.top_k(counts, 3)) == [("c", 9), ("a", 2), ("b", 2)]


def test_failed_fetches_are_marked(spark):
    def transport(key):
        if key == "down":
            raise ConnectionError("no route")
        return {"ok": (200, "<a/>"), "empty": (200, ""), "none": (None, None)}.get(key, (404, "gone"))

    keys = spark.createDataFrame([(k,) for k in ("ok", "empty", "none", "x", "down")], "doc_id string")
    found = {row.doc_id: (row.http_status, row.xml, row.status, bool(row.error)) for row in fetch_documents(keys, transport, 2).collect()}
    assert found == {
        "ok": (200, "<a/>", "S", False), "empty": (200, "", "F", True), "none": (None, None, "F", True),
        "x": (404, "gone", "F", True), "down": (None, None, "F", True),
    }


def test_agreement_of_two_sources(spark, annots):
    other = [(*ROWS[0][:6], "identifier=672"), (*ROWS[2][:6], "identifier=c1"), ROWS[4], ("9", "x", "disease", 0, 1, 0, None)]
    found = curation.agreement(spark.createDataFrame(other, STORED_SCHEMA), annots).collect()
    assert {r.annot_type: (r.matched, r.only_found, r.only_expected, r.precision, r.recall) for r in found} == {
        "gene": (2, 0, 1, 1.0, 2 / 3), "cellline": (0, 1, 1, 0.0, 0.0), "disease": (0, 1, 0, 0.0, None), "chemical": (0, 0, 1, None, 0.0),
    }


def test_hits_in_context(spark, annots, tmp_path):
    annots.write.parquet(f"{tmp_path}/entity_spans.parquet")
    spark.createDataFrame([("1", "BRCA1 & HeLa x.")], "doc_id string, text string").write.parquet(f"{tmp_path}/doc_texts.parquet")
    found = text_reports.nearby_in_context(spark, str(tmp_path), width=3, ids=["672"], distance=4)
    assert rows(found) == [("1", 1, 8, 12, "C1", " & ", "HeLa", " x.")]
    assert text_reports.nearby_in_context(spark, str(tmp_path), ids=["672"], distance=3).count() == 0


def test_stage_totals(spark, odd_dir, tmp_path):
    outcomes = ingest.build_corpus(spark, odd_dir, str(tmp_path / "corpus")).collect()
    audit = {row.stage: row[1:] for row in ingest.stage_audit(spark, odd_dir).collect()}
    for stage in ("fetch", "parse", "sentences"):
        marks = [row.status for row in outcomes if row.stage == stage]
        assert audit[stage] == (len(marks), marks.count("S"), marks.count("F")) and len(marks) > 100
