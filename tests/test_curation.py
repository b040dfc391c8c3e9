"""Repairs, merged sources and versions of documents, on made-up rows and on the dirty tables."""

from collections import defaultdict
from datetime import datetime, timedelta

from spanscope.plans import curation, ingest, interchange, text_reports
from spanscope.schema import STORED_SCHEMA
from spanscope.streaming.common import FETCH_SCHEMA
from tests.test_watch_alerts import fetch


def rows(df):
    return [tuple(row) for row in df.collect()]


def test_repaired_attributes(spark, tmp_path):
    first = [
        ("1", "p", "gene", 0, 2, 0, "identifier=a b&z=%zz&orig=x%2By&k=1&k=2"),
        ("1", "p", "gene", 0, 2, 0, "identifier=a b&z=%zz&orig=x%2By&k=1&k=2"),
        ("1", "p", "gene", 3, 5, 1, None),
        ("1", "p", "gene", 3, 9, 2, "orig=past"),
        ("1", "p", "gene", 4, 3, 3, "orig=inverted"),
        ("1", "p", "gene", -1, 3, 4, "orig=negative"),
        ("2", "p", "gene", 0, 50, 5, "other"),
    ]
    spark.createDataFrame([("1", "é& 😀z")], "doc_id string, text string").write.parquet(f"{tmp_path}/doc_texts.parquet")
    spark.createDataFrame(first, STORED_SCHEMA).write.parquet(f"{tmp_path}/entity_spans.parquet")
    expected = [
        (*first[0][:6], "orig=x%2By&identifier=a%20b&k=2&z=%25zz"),
        (*first[2][:6], "orig=%F0%9F%98%80z&identifier="),
        (*first[6][:6], "identifier="),
    ]
    assert sorted(rows(curation.repair_entity_layer(spark, str(tmp_path), f"{tmp_path}/bad"))) == expected
    assert sorted((r.annot_id, r.problem) for r in spark.read.parquet(f"{tmp_path}/bad").collect()) == [
        (2, "past_end"), (3, "inverted"), (4, "negative_start"),
    ]


def test_history_of_a_document(spark, tmp_path):
    start = datetime(2026, 1, 5)

    def version(number, landed, fetched, **kwargs):
        row = fetch(number, "d", minute=landed, **kwargs)
        return (*row[:2], start + timedelta(minutes=fetched), *row[3:])

    fetches = [
        version(1, 1, 1), version(2, 5, 4), version(2, 5, 4), version(3, 6, 3),  # lands late
        version(4, 8, 7), version(5, 8, 7), version(6, 9, 9, status=500), (*version(7, 10, 10)[:6], "<broken"),
    ]
    spark.createDataFrame(fetches, FETCH_SCHEMA).write.parquet(f"{tmp_path}/bioc_fetches.parquet")
    minute = lambda moment: moment and (moment - start).seconds // 60
    found = sorted((r.fetch_id, minute(r.valid_from), minute(r.valid_to), r.text) for r in ingest.document_history(spark, str(tmp_path)).collect())
    assert found == [(1, 1, 5, "A b. "), (2, 5, 8, "A b. "), (5, 8, 10, "A b. "), (7, 10, None, None)]


def test_history_ends_with_current_fetches(spark, odd_dir):
    history = ingest.document_history(spark, odd_dir)
    current = ingest.current_fetches(spark, odd_dir).select("doc_id", "fetch_id")
    assert sorted(rows(history.where("valid_to is null").select("doc_id", "fetch_id"))) == sorted(rows(current))


def test_every_document_has_sentences_of_one_source(spark, odd_dir):
    found, texts = curation.complete_sentence_layer(spark, odd_dir).collect(), ingest.extract_document_text(spark, odd_dir).collect()
    sources, layer = defaultdict(set), defaultdict(list)
    for row in found:
        sources[row.doc_id].add(row.source)
        layer[row.doc_id].append(tuple(row)[:-1])
    assert all(len(some) == 1 for some in sources.values()) and {s for some in sources.values() for s in some} == {"tool", "rule"}
    assert set(sources) == {row.doc_id for row in texts if row.text.strip(" \t\r\n")}
    imported = defaultdict(set)
    for row in interchange.import_caret_files(spark, odd_dir).where("annot_set = 'scnlp'").collect():
        imported[row.doc_id].add(tuple(row))
    tool = [doc_id for doc_id, some in sources.items() if some == {"tool"}]
    assert all(sorted(layer[doc_id], key=repr) == sorted(imported[doc_id], key=repr) for doc_id in tool)


def test_merged_sources_equal_plain_sets(spark, odd_dir):
    from spanscope.functions.properties import property_value

    texts = {row.doc_id: row.text for row in ingest.extract_document_text(spark, odd_dir).collect()}
    files = interchange.import_caret_files(spark, odd_dir).where("annot_set != 'scnlp'")
    spans = defaultdict(lambda: defaultdict(lambda: (set(), set())))
    for source, side in (("xml", ingest.extract_entity_spans(spark, odd_dir)), ("file", files)):
        for r in side.withColumn("identifier", property_value("other", "identifier")).collect():
            if r.doc_id in texts:
                types, sources = spans[r.doc_id, r.start_offset, r.end_offset][r.identifier or ""]
                types.add(r.annot_type), sources.add(source)
    expected = []
    for (doc_id, start, end), found in spans.items():
        for identifier, (types, sources) in found.items():
            if identifier or len(found) == 1:
                text = texts[doc_id][max(start, 0) : max(end, 0)]
                expected.append((doc_id, start, end, identifier, sorted(types), sorted(sources), text))
    assert sorted(rows(curation.merge_entity_sources(spark, odd_dir))) == sorted(expected)


def test_bounds_check_still_names_problems(spark, odd_dir):
    assert {r.problem for r in text_reports.span_bounds_check(spark, odd_dir).select("problem").distinct().collect()} >= {"no_text", "past_end"}
