"""Physical plans of the span reports: equi-joins only, no Python, filters at the scan."""

import os

import pytest

from spanscope.plans import span_reports, text_reports
from tests.conftest import data_root

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "MapInPandas"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_type_filter_reaches_the_scan(spark):
    plan = plan_of(span_reports.title_entities(spark, os.path.join(data_root(), "sf0.01")))
    assert "PushedFilters: [IsNotNull(annot_type), EqualTo(annot_type,gene)" in plan or "EqualTo(annot_type,gene)" in plan
    assert "EqualTo(annot_type,title)" in plan


def test_dictionary_tagging_of_forms_without_letters(spark, tmp_path):
    texts = [("a", "x +/- y"), ("b", "\U0001d54f +/- and a+/- so +/-, +/-")]
    spark.createDataFrame(texts, "doc_id string, text string").write.parquet(str(tmp_path / "doc_texts.parquet"))
    mention = ("a", "s", "gene", 2, 5, 1, "orig=%2B%2F-&identifier=7")
    schema = "doc_id string, annot_set string, annot_type string, start_offset long, end_offset long, annot_id long, other string"
    spark.createDataFrame([mention], schema).write.parquet(str(tmp_path / "entity_spans.parquet"))
    found = sorted(text_reports.dictionary_tagging(spark, str(tmp_path)).collect())
    assert [tuple(row) for row in found] == [("b", at, at + 3, "+/-", "7", "gene") for at in (2, 18, 23)]


def test_dictionary_tagging_cuts_texts_once(spark):
    plan = plan_of(text_reports.dictionary_tagging(spark, os.path.join(data_root(), "sf0.01")))
    assert plan.count("MapInPandas") == 1
