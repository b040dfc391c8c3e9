"""BioC extraction, caret import and export, key lists."""

from pyspark.sql import functions as F

from spanscope.sources import bioc, caret

# A made-up three-passage document in the shape the annotation service returns.
DOC3 = (
    '<?xml version="1.0" encoding="UTF-8"?>\n<!DOCTYPE collection SYSTEM "BioC.dtd">\n'
    '<collection><document><id>3</id>'
    '<passage><infon key="type">title</infon><infon key="year">2019</infon><offset>0</offset>'
    '<text>BRCA2 and Breast Cancer.</text>'
    '<annotation id="0"><infon key="type">Gene</infon><infon key="identifier">675</infon>'
    '<location offset="0" length="5"/><text>BRCA2</text></annotation>'
    '<annotation id="1"><infon key="type">Disease</infon><infon key="identifier">D001943</infon>'
    '<location offset="10" length="13"/><location offset="30" length="2"/><text>Breast Cancer</text></annotation>'
    '</passage><passage><infon key="type">abstract</infon><offset>25</offset><text>No entities &amp; here.</text></passage>'
    '</document></collection>'
)


def fetch_rows(spark, rows):
    return spark.createDataFrame(rows, "fetch_id long, doc_id string, http_status int, xml string")


def test_golden_document(spark):
    parsed = bioc.parse_bioc(fetch_rows(spark, [(1, "3", 200, DOC3)]))
    assert bioc.document_text(parsed).first()["text"] == "BRCA2 and Breast Cancer. No entities & here."
    secs = {r["annot_type"]: (r["start_offset"], r["end_offset"], r["annot_id"], r["other"]) for r in bioc.section_annotations(parsed).collect()}
    assert secs == {
        "document": (0, 44, 1, "year=2019&origAnnotID=1"),
        "title": (0, 24, 2, "parentId=1&origAnnotID=2"),
        "abstract": (25, 44, 3, "parentId=1&origAnnotID=3"),
    }
    ents = sorted((r["annot_type"], r["start_offset"], r["end_offset"], r["annot_id"], r["other"]) for r in bioc.entity_annotations(parsed).collect())
    assert ents == [
        ("disease", 10, 23, 1, "orig=Breast%20Cancer&identifier=D001943"),
        ("disease", 30, 32, 1, "orig=Breast%20Cancer&identifier=D001943"),
        ("gene", 0, 5, 0, "orig=BRCA2&identifier=675"),
    ]


def test_rejections(spark):
    title_only = DOC3.split("<passage><infon key=\"type\">abstract")[0] + "</document></collection>"
    rows = [
        (1, "a", 200, DOC3[:200]),                               # truncated payload
        (2, "b", 200, DOC3.replace("</document>", "</document><document><id>4</id></document>")),
        (3, "c", 200, DOC3.replace('key="type">title', 'key="type">front')),
        (4, "d", 503, None),
        (5, "e", 200, title_only),
        (6, "f", 200, ""),
    ]
    report = {r["fetch_id"]: r for r in bioc.fetch_report(bioc.parse_bioc(fetch_rows(spark, rows))).collect()}
    assert [report[i]["status"] for i in range(1, 7)] == ["rejected", "rejected", "rejected", "failed", "ok", "failed"]
    assert report[5]["has_abstract"] is False and report[5]["n_mentions"] == 3
    assert all(report[i]["reason"] for i in (1, 2, 3, 4, 6)) and report[5]["reason"] is None
    text = bioc.document_text(bioc.parse_bioc(fetch_rows(spark, [(5, "e", 200, title_only)]))).first()["text"]
    assert text == "BRCA2 and Breast Cancer. "


def test_what_may_stand_around_the_root(spark):
    # Deliberately altered copies of the made-up document.
    subset = '<!DOCTYPE collection SYSTEM "a>b" [<!-- it\'s ] --> <!ELEMENT id (#PCDATA)> <!ENTITY x "]>">]>'
    fine = [
        DOC3 + "\n<!-- </collection> made <b>here</b> -->\n",
        DOC3.replace("</collection>", "</collection >"),
        DOC3.replace('<!DOCTYPE collection SYSTEM "BioC.dtd">', subset),
        DOC3.replace("No entities", "<![CDATA[No </collection> <]]>"),
    ]
    bad = [DOC3 + "junk</collection>", DOC3 + "junk", DOC3 + DOC3[DOC3.index("<collection>") :], "junk" + DOC3, DOC3 + "<a/></collection>"]
    rows = [(i, str(i), 200, xml) for i, xml in enumerate(fine + bad)] + [(9, "9", None, DOC3)]
    report = {r["fetch_id"]: r["status"] for r in bioc.fetch_report(bioc.parse_bioc(fetch_rows(spark, rows))).collect()}
    assert [report[i] for i in range(10)] == ["ok"] * 4 + ["rejected"] * 5 + ["failed"]


def test_caret_import_rules(spark):
    files = spark.createDataFrame(
        [
            ("p/1", "1", "0^pubtator^gene^0^5^orig=A&identifier=1\r\n1^pubtator^gene^6^9\n2^pubtator^gene^7^9^\n\n"
                         "3^pubtator^gene^x^9\n4^a^b^1^2^k=v^extra\n5^a^b\n"),
            ("p/2", "2", ""),
            ("p/3", "3", "***aborted"),
        ],
        "file_path string, doc_id string, payload string",
    )
    accepted, rejects = caret.import_caret(files)
    got = sorted((r["annot_id"], r["start_offset"], r["end_offset"], r["other"]) for r in accepted.collect())
    assert got == [(0, 0, 5, "orig=A&identifier=1"), (1, 6, 9, None), (2, 7, 9, None)]
    assert sorted(r["line_no"] for r in rejects.collect()) == [5, 6, 7]


def test_caret_round_trip(spark):
    from spanscope.schema import STORED_SCHEMA

    rows = [("1", "pubtator", "gene", 5, 9, 1, "orig=a%20b&identifier=1"), ("1", "pubtator", "gene", 0, 3, 0, None),
            ("1", "pubtator", "gene", 0, 3, 0, None), ("2", "scnlp", "sentence", 0, 10, 0, "origAnnotID=0")]
    layer = spark.createDataFrame(rows, STORED_SCHEMA)
    payloads = caret.export_caret(layer)
    assert payloads.where(F.col("doc_id") == "1").first()["payload"] == (
        "0^pubtator^gene^0^3\n0^pubtator^gene^0^3\n1^pubtator^gene^5^9^orig=a%20b&identifier=1"
    )
    back, rejects = caret.import_caret(payloads)
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)
    assert rejects.count() == 0


def test_payloads_are_parsed_once(spark):
    rows = fetch_rows(spark, [(1, "3", 200, DOC3)]).repartition(2)
    plan = bioc.passage_offsets(bioc.parse_bioc(rows))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_xml(") == 1
