"""One job per span operator, each applied to the whole stored layers.

These show each operator on its own: the reports elsewhere nest them.  Anchors
default to the two most mentioned genes, as in the reports.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanscope.functions.properties import with_properties
from spanscope.operators import context, reports, spans
from spanscope.operators.sentences import sentence_spans
from spanscope.plans.common import anchor_ids, entities, sections, sentences, texts
from spanscope.schema import IDENTITY
from spanscope.sources import bioc, caret
from spanscope.sources.fetches import current_fetches
from spanscope.sources import store
from spanscope.sources.store import read_annotations
from spanscope.tables import load, work_dir


def _anchors(spark, data_dir, ids):
    ents = entities(spark, data_dir)
    return ents, spans.filter_property_in(ents, "identifier", anchor_ids(ents, ids))


def filter_type(spark: SparkSession, data_dir: str, types: Iterable[str] = ("gene",)) -> DataFrame:
    """Entity rows of the given types."""
    return spans.filter_type(entities(spark, data_dir), *types)


def filter_property(spark: SparkSession, data_dir: str, name: str = "identifier", value: str | None = None) -> DataFrame:
    """Entity rows whose decoded property equals a value (default: the most mentioned gene)."""
    ents = entities(spark, data_dir)
    value = value if value is not None else anchor_ids(ents, None)[0]
    return spans.filter_property(ents, name, value)


def filter_property_in(spark: SparkSession, data_dir: str, name: str = "identifier", values: Iterable[str] | None = None) -> DataFrame:
    """Entity rows whose decoded property is one of the values (default: the anchors)."""
    ents = entities(spark, data_dir)
    return spans.filter_property_in(ents, name, anchor_ids(ents, values))


def project_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document spans with their decoded year next to the document id."""
    return spans.project_properties(spans.filter_type(sections(spark, data_dir), "document"), "year", keep=["doc_id"])


def contains(spark: SparkSession, data_dir: str, ids: Iterable[str] | None = None) -> DataFrame:
    """Sentence rows that contain an anchor mention, copies kept."""
    _, anchors = _anchors(spark, data_dir, ids)
    return spans.contains(sentences(spark, data_dir), anchors)


def contained_in(spark: SparkSession, data_dir: str, type: str = "gene") -> DataFrame:
    """Mentions of a type that lie inside a title."""
    return spans.contained_in(spans.filter_type(entities(spark, data_dir), type), spans.filter_type(sections(spark, data_dir), "title"))


def before(spark: SparkSession, data_dir: str, type: str = "cellline", ids: Iterable[str] | None = None, distance: int = 30) -> DataFrame:
    """Mentions of a type ending less than ``distance`` characters before an anchor."""
    ents, anchors = _anchors(spark, data_dir, ids)
    return spans.before(spans.filter_type(ents, type), anchors, distance)


def after(spark: SparkSession, data_dir: str, type: str = "cellline", ids: Iterable[str] | None = None, distance: int = 30) -> DataFrame:
    """Mentions of a type starting less than ``distance`` characters after an anchor."""
    ents, anchors = _anchors(spark, data_dir, ids)
    return spans.after(spans.filter_type(ents, type), anchors, distance)


def either(spark: SparkSession, data_dir: str, distinct: bool = True) -> DataFrame:
    """Union of gene and disease mentions, one row per identity when ``distinct``."""
    ents = entities(spark, data_dir)
    return spans.either(spans.filter_type(ents, "gene"), spans.filter_type(ents, "disease"), distinct=distinct)


def hydrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentence rows with the text they cover."""
    return context.hydrate(sentences(spark, data_dir), texts(spark, data_dir))


def concordance(spark: SparkSession, data_dir: str, type: str = "disease", width: int = 60) -> DataFrame:
    """Every mention of a type in keyword-in-context form."""
    return context.concordance(spans.filter_type(entities(spark, data_dir), type), texts(spark, data_dir), width)


def markup_concordance(spark: SparkSession, data_dir: str, type: str = "disease", markup: str = "gene", width: int = 0) -> DataFrame:
    """Every distinct mention of a type with gene mentions tagged in its window."""
    ents = entities(spark, data_dir)
    hits = spans.filter_type(ents, type).dropDuplicates(IDENTITY)
    return context.markup_concordance(hits, texts(spark, data_dir), spans.filter_type(ents, markup), width)


def count_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per set and type over the three layers."""
    layers = sections(spark, data_dir).unionByName(entities(spark, data_dir)).unionByName(sentences(spark, data_dir))
    return reports.count_annotations(layers, ["annot_set", "annot_type"])


def property_histogram(spark: SparkSession, data_dir: str, name: str = "year") -> DataFrame:
    """Document spans per value of a decoded property."""
    return reports.property_histogram(spans.filter_type(sections(spark, data_dir), "document"), name)


def top_k(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The most mentioned identifiers."""
    return reports.top_k(reports.entity_frequencies(entities(spark, data_dir)), k)


def first_n(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The earliest years and their document counts, in text order."""
    return reports.first_n(reports.property_histogram(spans.filter_type(sections(spark, data_dir), "document"), "year"), n, by=["year"])


def load_properties(spark: SparkSession, data_dir: str, props: Iterable[str] | None = ("orig", "identifier"), decode: Iterable[str] | None = None) -> DataFrame:
    """Entity rows with chosen properties decoded into a map."""
    return with_properties(entities(spark, data_dir), props, decode)


def _parsed(spark, data_dir):
    cur = current_fetches(load(spark, data_dir, "bioc_fetches"), keep_xml=True).withColumn("http_status", F.lit(200))
    return bioc.parse_bioc(cur)


def parse_bioc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of every current fetch's XML."""
    return bioc.fetch_report(_parsed(spark, data_dir))


def document_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text of every parsed current fetch."""
    return bioc.document_text(_parsed(spark, data_dir))


def entity_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entity rows of every parsed current fetch."""
    return bioc.entity_annotations(_parsed(spark, data_dir))


def section_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Section rows of every parsed current fetch."""
    return bioc.section_annotations(_parsed(spark, data_dir))


def sentence_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-based sentence rows of every stored document text."""
    return sentence_spans(texts(spark, data_dir))


def drop_aborted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Caret files worth importing: neither empty nor aborted."""
    return caret.drop_aborted(load(spark, data_dir, "caret_files"))


def import_caret(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted rows of every newest caret file, without writing."""
    accepted, _ = caret.import_caret(caret.latest_files(load(spark, data_dir, "caret_files")))
    return accepted


def write_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the entity layer as a partitioned store and read the gene partition back."""
    path = os.path.join(work_dir(spark, "entity-store"), "spans")
    write_annotations_to(entities(spark, data_dir), path)
    return read_annotations(spark, path, sets=["pubtator"], types=["gene"])


def write_annotations_to(df: DataFrame, path: str) -> None:
    store.write_annotations(df, path)


def read_annotations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A typed scan of a freshly written store, pruned to the sentence set."""
    path = os.path.join(work_dir(spark, "store-read"), "spans")
    layers = sections(spark, data_dir).unionByName(sentences(spark, data_dir))
    write_annotations_to(layers, path)
    return read_annotations(spark, path, sets=["scnlp"])
