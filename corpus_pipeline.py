"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns them with the same
columns; the last one returns where their tokens lie in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanscope.llm.bpe import tokenizer_path
from spanscope.llm.packing import pack
from spanscope.llm.repeats import remove_repeats
from spanscope.llm.secret_scan import redact
from spanscope.llm.similar_texts import similar_texts
from spanscope.llm.toxicity import score_toxicity
from spanscope.tables import load, work_dir


def set_aside(docs: DataFrame) -> DataFrame:
    """Id and text of each document, and all other columns in ``rest``, where no result can replace them."""
    rest = [F.col(f"`{name}`") for name in docs.columns if name not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(*rest or [F.lit(0)]).alias("rest"))


def restored(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` from rows that were set aside."""
    return rows.select(*(F.col(name if name in ("doc_id", "text") else f"rest.`{name}`").alias(name) for name in docs.columns))


def with_length(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` counted again, if they have it."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str, threshold: float = 0.3) -> DataFrame:
    """Documents whose toxicity score stays below ``threshold``."""
    scored = score_toxicity(set_aside(docs), load(spark, sf_dir, "labels"))
    return restored(scored.where(F.col("score") < threshold), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates, the one with the smallest id; rows without an id stay."""
    classes = similar_texts(docs, work_dir(spark, "similar-texts"))
    first = classes.where("doc_id = class_id").select("doc_id").distinct()
    one_each = set_aside(docs).join(first, "doc_id").withColumn("text_hash", F.xxhash64("text"))
    return restored(one_each.dropDuplicates(["doc_id", "text_hash"]), docs).unionByName(docs.where("doc_id is null"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one holds."""
    kept = remove_repeats(set_aside(docs), work_dir(spark, "repeats"), whole_characters=True)
    text = F.when(F.col("text").isNotNull(), F.col("kept").cast("string"))
    return with_length(restored(kept.withColumn("text", text), docs))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with secrets replaced by a mark."""
    return with_length(redact(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each piece of each document in sequences of 4096 tokens."""
    return pack(docs, tokenizer_path("word_bpe_49k.json"), work_dir(spark, "packing"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written to the shared work folder and read again."""
    docs, work = load(spark, sf_dir, "documents"), work_dir(spark, "pipeline")
    for name, stage in STAGES:
        path = f"{work}/{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
