"""Approximate nearest neighbours by cross-polytope hashing.

Each table turns the unit vectors by random signs and Hadamard transforms, three times
over, which acts like a random rotation at the cost of additions.  A vector's bucket is
the signed axis it then lies nearest to.  A query looks into the buckets of its several
nearest axes in every table, and all candidates found there are ranked by their exact
distance.  Vectors and queries meet in tasks that hold one block of one bucket, and only
the nearest of each block go on.  Queries that find too few neighbours in this way are
compared with all vectors, block by block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spanscope.tables import load, work_dir

#: Vectors in a block of a bucket.
BLOCK = 20_000


def rotate(vectors: np.ndarray, table: int) -> np.ndarray:
    """The vectors after the pseudo-rotation of ``table``, padded to a power of two."""
    rows, size = vectors.shape
    width = 1 << max(size - 1, 0).bit_length()
    turned = np.zeros((rows, width))
    turned[:, :size] = vectors
    random = np.random.default_rng(table)
    for _ in range(3):
        turned *= random.choice((-1.0, 1.0), width)
        half = 1
        while half < width:
            pairs = turned.reshape(rows, width // (2 * half), 2, half)
            turned = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2)
            half *= 2
        turned = turned.reshape(rows, width) / np.sqrt(width)
    return turned


def nearest_axes(vectors: np.ndarray, table: int, count: int) -> np.ndarray:
    """The ``count`` nearest signed axes of each vector, nearest first; axis i is 2i or, if negative, 2i + 1."""
    turned = rotate(vectors, table)
    signed = np.stack((turned, -turned), axis=2).reshape(len(turned), -1)
    return np.argsort(-signed, axis=1, kind="stable")[:, :count]


def hashed(vectors: DataFrame, tables: int, probes: int, extra: str = "") -> DataFrame:
    """``vectors`` (id, vector) once for each table and probe."""

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            if len(part):
                matrix = np.stack(part["vector"].to_numpy())
                matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
                for table in range(tables):
                    axes = nearest_axes(matrix, table, probes)
                    for probe in range(axes.shape[1]):
                        yield part.assign(table=table, bucket=axes[:, probe])

    schema = f"{', '.join(f'{c.name} {c.dataType.simpleString()}' for c in vectors.schema)}, table int, bucket int"
    return vectors.mapInPandas(run, schema)


def valid_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` (doubles) of the rows that take part."""
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return table.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector")).where(
        F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    )


def nearest(
    table: DataFrame,
    queries: DataFrame,
    count: int = 10,
    tables: int = 16,
    probes: int = 8,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """``query_id``, ``rank``, ``id`` and ``distance`` of the ``count`` nearest rows found for each query.

    Nearness is Euclidean distance in double precision, ties go to the smaller id, and a
    query is not its own neighbour.  Rows with a null id or vector, a zero vector or null or
    non-finite components take no part; all vectors must have one length.  Of rows with the
    same vector only the ``count`` + 1 smallest ids can be among the nearest, so only these
    are hashed, however many copies there are.  A repeated id counts once for each query.
    Queries get fewer than ``count`` rows only if there are no more.  What the buckets yield
    is written to a new folder under the session's checkpoint folder.
    """
    rows = valid_vectors(table, id_col, vector_col).distinct()
    same = lambda *more: Window.partitionBy("vector", *more).orderBy("id")
    salt = F.pmod(F.xxhash64("id"), F.lit(64))
    few = rows.withColumn("salt", salt).withColumn("n", F.row_number().over(same("salt"))).where(F.col("n") <= count + 1)
    few = few.withColumn("n", F.row_number().over(same())).where(F.col("n") <= count + 1).select("id", "vector")

    index = hashed(few, tables, 1)
    # Large buckets are searched in blocks; each query goes to every block of its buckets.
    sizes = index.groupBy("table", "bucket").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    # There are no more buckets than axes; the vectors stay where they are.
    index = index.join(F.broadcast(sizes), ["table", "bucket"]).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    asked = valid_vectors(queries, id_col, vector_col).distinct()
    probing = hashed(asked, tables, probes).join(F.broadcast(sizes), ["table", "bucket"])
    probing = probing.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            ids, points = right["id"].to_numpy(), np.stack(right["vector"].to_numpy())
            squares = (points**2).sum(axis=1)
            for query, vector in zip(left["id"], left["vector"]):
                rough = squares - 2 * points @ vector
                # A few more than needed, as rounding may swap neighbours; exact distances decide.
                near = np.flatnonzero(rough <= np.partition(rough, min(count, len(rough) - 1))[min(count, len(rough) - 1)] + 1e-9 * (1 + squares.max()))
                exact = np.sqrt(((points[near] - vector) ** 2).sum(axis=1))
                order = np.lexsort((ids[near], exact))[: count + 1]
                found.append(pd.DataFrame({"query_id": query, "id": ids[near][order], "distance": exact[order]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "id": [], "distance": []})

    def ranked(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
        """The nearest of all pairs that agree in ``keys``."""
        candidates = (
            left.select(*keys, "id", "vector").groupBy(*keys)
            .cogroup(right.select(*keys, "id", "vector").groupBy(*keys))
            .applyInPandas(search, "query_id long, id long, distance double")
            .where("id != query_id")
            .groupBy("query_id", "id").agg(F.min("distance").alias("distance"))
        )
        order = Window.partitionBy("query_id").orderBy("distance", "id")
        return (
            candidates.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= count)
            .select("query_id", "rank", "id", "distance")
        )

    spark, work = table.sparkSession, work_dir(table.sparkSession, "neighbours")
    ranked(probing, index, "table", "bucket", "block").write.parquet(work)
    found = spark.read.parquet(work)
    served = found.where(F.col("rank") == count).select(F.col("query_id").alias("id"))
    short = asked.join(served.hint("merge"), "id", "left_anti")
    n_short = short.count()
    if not n_short:
        return found
    # Each block of these queries meets each block of vectors.
    blocks, parts = math.ceil(few.count() / BLOCK), math.ceil(n_short / BLOCK)
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(max(n, 1))).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(max(n, 1) - 1)))
    exact = ranked(
        short.withColumn("part", dealt(parts)).withColumn("block", every(blocks)),
        few.withColumn("block", dealt(blocks)).withColumn("part", every(parts)),
        "part",
        "block",
    )
    return found.join(served.withColumnRenamed("id", "query_id").hint("merge"), "query_id", "left_semi").select(exact.columns).unionByName(exact)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, among all others."""
    vectors = load(spark, data_dir, "embeddings")
    found = nearest(vectors, vectors.where("vec_id % 100 = 0"))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("distance").alias("score"))
