"""Free-text search over the document texts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanscope.plans.common import texts
from spanscope.tables import work_dir


def words(text: str) -> Column:
    """The runs of letters or digits in a text column, in lower case."""
    return F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"[\p{L}\p{Nd}]+"), 0), F.lower)


def ranked_text_search(
    spark: SparkSession,
    data_dir: str,
    queries: Sequence[str] = ("carcinoma fibrosis", "neuropathy patients"),
    k1: float = 1.2,
    b: float = 0.75,
) -> DataFrame:
    """The BM25 score of every document that holds a word of a query: ``query, doc_id, score``.

    Case, punctuation, word order and repeats in a query don't matter; a query without
    words finds nothing.  The texts are read once for all queries.  Each leaves its length
    and those of its words that some query asks for, and only these rows are shuffled.
    """
    asked = spark.createDataFrame([(query,) for query in set(queries)], "query string")
    asked = asked.select("query", F.explode(F.array_distinct(words("query"))).alias("word"))
    wanted = sorted({row.word for row in asked.collect()})

    path = work_dir(spark, "text-search")
    found = texts(spark, data_dir).select("doc_id", words("text").alias("words"))
    hits = F.filter("words", lambda word: word.isin(wanted)) if wanted else F.slice("words", 1, 0)
    found.select("doc_id", F.size("words").alias("length"), hits.alias("hits")).write.parquet(path)
    found = spark.read.parquet(path)

    documents, mean = found.agg(F.count("*"), F.avg("length")).first()
    counts = found.select("doc_id", "length", F.explode("hits").alias("word")).groupBy("doc_id", "length", "word").agg(F.count("*").alias("f"))
    n = F.col("n")
    weights = counts.groupBy("word").agg(F.count("*").alias("n")).select("word", F.log(1 + (documents - n + 0.5) / (n + 0.5)).alias("weight"))
    # Without any word in the corpus there are no rows to divide by the mean.
    saturated = F.col("f") * (k1 + 1) / (F.col("f") + k1 * (1 - b + b * F.col("length") / (mean or 1.0)))
    scored = counts.join(F.broadcast(asked.join(weights, "word")), "word")  # as many rows as the queries have words
    return scored.groupBy("query", "doc_id").agg(F.sum(F.col("weight") * saturated).alias("score"))


# DuckDB statement over views named after the tables.
RANKED_TEXT_SEARCH_SQL = r"""
WITH asked AS (
  SELECT query, unnest(string_split(query, ' ')) AS word
  FROM (VALUES ('carcinoma fibrosis'), ('neuropathy patients')) q(query)
),
d AS (SELECT doc_id, list_transform(regexp_extract_all(text, '[\p{L}\p{Nd}]+'), lambda w: lower(w)) AS words FROM doc_texts),
size AS (SELECT count(*) AS documents, avg(len(words)) AS mean FROM d),
c AS (SELECT doc_id, length, word, count(*) AS f FROM (SELECT doc_id, len(words) AS length, unnest(words) AS word FROM d) GROUP BY ALL),
n AS (SELECT word, count(*) AS n FROM c GROUP BY word)
SELECT query, doc_id, sum(ln(1 + (documents - n + 0.5) / (n + 0.5)) * f * 2.2 / (f + 1.2 * (0.25 + 0.75 * length / mean))) AS score
FROM asked JOIN c USING (word) JOIN n USING (word), size
GROUP BY ALL
"""
