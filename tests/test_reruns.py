import os

from pyspark.sql import functions as F

from spanscope.operators.graph import connected_components
from spanscope.plans.approximate import approx_document_frequency
from spanscope.plans.ingest import build_corpus
from spanscope.sources.bioc import parse_bioc
from spanscope.sources.caret import is_integer


def test_long_chain_is_one_component(spark):
    edges = spark.range(130).selectExpr("id as src", "id + 1 as dst")
    assert {row.component for row in connected_components(edges).collect()} == {0}


def test_rerun_fetches_new_keys(spark, tmp_path):
    root, out = os.environ["TEST_DATA_DIR"], str(tmp_path / "corpus")
    build_corpus(spark, os.path.join(root, "sf0.001"), out).count()
    again = build_corpus(spark, os.path.join(root, "sf0.01"), out)
    fresh = build_corpus(spark, os.path.join(root, "sf0.01"), str(tmp_path / "fresh"))
    fetched = lambda rows: rows.where("stage = 'fetch' and status = 'S'").count()
    assert fetched(again) == fetched(fresh) > 0


def test_fetch_without_status_failed(spark):
    rows = spark.createDataFrame([("1", None, "<collection></collection>")], "doc_id string, http_status int, xml string")
    assert parse_bioc(rows).first().failed is True


def test_integers_up_to_the_largest(spark):
    rows = spark.createDataFrame([("9223372036854775807",), ("9223372036854775808",), ("1x",), ("-5",)], "v string")
    assert [row[0] for row in rows.select(is_integer(F.col("v"))).collect()] == [True, False, False, True]


def test_estimates_are_within_five_percent(spark, sf001):
    exact = spark.read.parquet(f"{sf001}/entity_spans.parquet").selectExpr(
        "doc_id", "regexp_extract(other, '(?:^|&)identifier=([^&]*)$', 1) as identifier"
    )
    exact = exact.groupBy("identifier").agg(F.countDistinct("doc_id").alias("n"))
    both = approx_document_frequency(spark, sf001).join(exact.where("identifier rlike '^[0-9]+$'"), "identifier")
    assert both.where("n <= 20").count() > 0
    assert both.where("abs(est_documents - n) > 0.05 * n").count() == 0
