"""Components, PageRank and set similarity against direct computation on small inputs."""

import itertools
import math
import random

from pyspark.sql import functions as F

from spanscope.operators.graph import connected_components, pagerank


def test_components(spark):
    edges = [("a", "b"), ("b", "c"), ("x", "y"), ("c", "a"), ("m", "n"), ("n", "o"), ("o", "p")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "x": "x", "y": "x", "m": "m", "n": "m", "o": "m", "p": "m"}


def test_pagerank_fixed_point(spark):
    edges = [("a", "b", 2.0), ("b", "c", 1.0), ("c", "a", 1.0), ("c", "d", 3.0)]
    df = spark.createDataFrame(edges, "src string, dst string, weight double")
    got = {r["node"]: r["rank"] for r in pagerank(df).collect()}
    nbr = {}
    for s, d, w in edges:
        nbr.setdefault(s, {})[d] = w
        nbr.setdefault(d, {})[s] = w
    n = len(nbr)
    r = {v: 1.0 / n for v in nbr}
    for _ in range(500):
        r = {v: 0.15 / n + 0.85 * sum(r[u] * nbr[u][v] / sum(nbr[u].values()) for u in nbr[v]) for v in nbr}
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert all(abs(got[v] - r[v]) < 1e-8 for v in r)


def test_pagerank_computes_its_edges_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def weigh(weight):
        computed.add(1)
        return weight

    df = spark.createDataFrame([("a", "b", 2.0), ("b", "c", 1.0), ("c", "a", 1.0)], "src string, dst string, weight double")
    weighed = df.select("src", "dst", F.udf(weigh, "double")("weight").alias("weight"))
    assert pagerank(weighed.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))).count() == 3
    assert computed.value == 3


def test_components_of_long_paths_and_hubs(spark):
    """A shuffled path of 131 nodes, a hub, a loop on one node and edges without an end."""
    path = list(range(131))
    random.Random(3).shuffle(path)
    edges = list(itertools.pairwise(path)) + [(1000, n) for n in range(500, 700)] + [(2000, 2000), (7, None), (None, None)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    assert got == dict.fromkeys(path, 0) | dict.fromkeys([1000, *range(500, 700)], 500) | {2000: 2000}


def test_components_of_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "src long, dst long")).count() == 0
