"""Keyword in context and inline markup on hand-made documents."""

from spanscope.operators import context
from spanscope.schema import STORED_SCHEMA

# made-up abstract text for the test
TEXT_1 = "BRCA1 loss in breast cancer. MCF-7 cells lack BRCA1 and TP53. BRCA2 in HeLa binds BRCA1."


def texts(spark, rows):
    return spark.createDataFrame(rows, "doc_id string, text string")


def spans_df(spark, rows):
    return spark.createDataFrame(rows, STORED_SCHEMA)


def test_concordance_width_and_clipping(spark):
    hits = spans_df(spark, [("1", "p", "cellline", 71, 75, 9, None), ("1", "p", "gene", 0, 5, 0, None), ("2", "p", "gene", 0, 5, 0, None)])
    out = {r["annot_id"] if r["doc_id"] == "1" else -1: r for r in context.concordance(hits, texts(spark, [("1", TEXT_1)]), 9).collect()}
    assert (out[9]["left_context"], out[9]["match"], out[9]["right_context"]) == ("BRCA2 in ", "HeLa", " binds BR")
    assert out[0]["left_context"] == ""
    assert out[-1]["left_context"] is None and out[-1]["match"] is None


def test_markup_nesting_crossing_and_escaping(spark):
    text = "x <A> BRCA2 in HeLa binds BRCA1 y"
    genes = [
        ("1", "p", "gene", 6, 11, 0, None),    # BRCA2
        ("1", "p", "gene", 6, 19, 1, None),    # BRCA2 in HeLa (encloses the first)
        ("1", "p", "gene", 15, 25, 2, None),   # crosses the enclosing span: dropped
        ("1", "p", "gene", 26, 31, 3, None),   # BRCA1
    ]
    hit = [("1", "p", "cellline", 15, 19, 9, None)]
    out = context.markup_concordance(spans_df(spark, hit), texts(spark, [("1", text)]), spans_df(spark, genes), width=40).first()
    assert out["text"] == "HeLa"
    assert out["markup"] == "x &lt;A&gt; <gene><gene>BRCA2</gene> in HeLa</gene> binds <gene>BRCA1</gene> y"


def test_markup_without_text_or_genes(spark):
    hit = [("1", "p", "cellline", 0, 4, 9, None), ("2", "p", "cellline", 0, 1, 9, None)]
    out = {r["doc_id"]: r for r in context.markup_concordance(
        spans_df(spark, hit), texts(spark, [("1", "HeLa & co")]), spans_df(spark, [("9", "p", "gene", 0, 1, 0, None)]), width=3
    ).collect()}
    assert out["1"]["markup"] == "HeLa &amp; "
    assert out["2"]["markup"] is None and out["2"]["text"] is None


def test_hydrate_keeps_rows_without_text(spark):
    a = spans_df(spark, [("1", "p", "gene", 0, 5, 0, None), ("1", "p", "gene", 0, 5, 0, None), ("3", "p", "gene", 0, 5, 0, None)])
    rows = context.hydrate(a, texts(spark, [("1", TEXT_1)])).collect()
    assert sorted((r["doc_id"], r["text"]) for r in rows) == [("1", "BRCA1"), ("1", "BRCA1"), ("3", None)]


def test_sections_with_markup(spark):
    # "😀" is one character.
    text = "😀 BRCA1 title. HeLa & BRCA2 end"
    sections = [
        ("1", "s", "title", 0, 14, 2, None), ("1", "s", "title", 0, 14, 2, None), ("1", "s", "abstract", 15, 99, 3, None),
        ("2", "s", "title", 0, 9, 2, None),
    ]
    genes = [("1", "p", "gene", 2, 7, 0, None), ("1", "p", "gene", 22, 27, 1, None), ("1", "p", "gene", 10, 20, 2, None)]
    hits = [("1", "p", "cellline", 15, 19, 8, None), ("1", "p", "cellline", 8, 13, 7, None), ("1", "p", "cellline", 12, 17, 6, None), ("2", "p", "cellline", 0, 2, 5, None)]
    out = context.section_concordance(spans_df(spark, hits), spans_df(spark, sections), texts(spark, [("1", text)]), spans_df(spark, genes))
    assert sorted((r["annot_id"], r["section"], r["markup"]) for r in out.collect()) == [
        (5, "title", None),
        (7, "title", "<title>😀 <gene>BRCA1</gene> title.</title>"),
        (8, "abstract", "<abstract>HeLa &amp; <gene>BRCA2</gene> end</abstract>"),
    ]
