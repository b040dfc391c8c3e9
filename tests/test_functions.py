"""Property decoding, percent-encoding, text slices and the sentence rule."""

from pyspark.sql import functions as F

from spanscope.functions.properties import decode_properties, percent_encode, property_value
from spanscope.functions.text import covered_text, xml_escape
from spanscope.operators.sentences import sentence_spans


def test_decoding_rules(spark):
    rows = [("a=1&a=2",), ("a=",), ("b",), ("a=x=y",), ("a=100%",), ("a=x+y",), ("a=%zz",), (None,), ("a=B%20C",)]
    d = spark.createDataFrame(rows, "other string")
    got = [r[0] for r in d.select(property_value("other", "a")).collect()]
    assert got == ["2", "", None, "x=y", "100%", "x+y", "%zz", None, "B C"]
    maps = [r[0] for r in d.select(decode_properties("other")).collect()]
    assert maps[0] == {"a": "2"} and maps[2] == {} and maps[7] == {}


def test_props_and_decode_selection(spark):
    d = spark.createDataFrame([("orig=a%20b&identifier=1%3B2&x=y",)], "other string")
    m = d.select(decode_properties("other", props=["orig", "identifier"], decode=["orig"])).first()[0]
    assert m == {"orig": "a b", "identifier": "1%3B2"}


def test_percent_encode_unreserved_set(spark):
    d = spark.createDataFrame([("a b~*-._+%é",)], "v string")
    assert d.select(percent_encode("v")).first()[0] == "a%20b~%2A-._%2B%25%C3%A9"


def test_covered_text_counts_code_points(spark):
    # an emoji before a mention counts as one character
    d = spark.createDataFrame([("\U0001F600 BRCA1 x", 2, 7), ("abc", -2, 10), ("abc", 5, 9), (None, 0, 1)], "t string, s long, e long")
    assert [r[0] for r in d.select(covered_text("t", "s", "e")).collect()] == ["BRCA1", "abc", "", None]


def test_xml_escape(spark):
    d = spark.createDataFrame([("a<b & c>d",)], "v string")
    assert d.select(xml_escape("v")).first()[0] == "a&lt;b &amp; c&gt;d"


def test_sentence_rule_with_abbreviations(spark):
    text = 'Dr. Li saw E. coli grow 2.5 cm. "It did." Done'
    d = spark.createDataFrame([("1", text)], "doc_id string, text string")
    got = [(r["start_offset"], r["end_offset"], r["annot_id"]) for r in sentence_spans(d).orderBy("annot_id").collect()]
    pieces = [text[s:e] for s, e, _ in got]
    assert pieces == ["Dr. Li saw E. coli grow 2.5 cm.", '"It did."', "Done"]
    assert [i for _, _, i in got] == [0, 1, 2]


def test_sentence_trimming_and_blank_pieces(spark):
    text = "  First one!   Second?\n\n  \t"
    d = spark.createDataFrame([("1", text)], "doc_id string, text string")
    got = [text[r["start_offset"]:r["end_offset"]] for r in sentence_spans(d).orderBy("annot_id").collect()]
    assert got == ["First one!", "Second?"]
    assert sentence_spans(spark.createDataFrame([("2", "")], "doc_id string, text string")).count() == 0
