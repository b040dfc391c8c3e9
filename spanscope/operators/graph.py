"""Graph jobs over edge tables: connected components, communities, PageRank and paths of two steps.

Each round of an iterative job is a join and an aggregation; lineage is cut with a table or a reliable
``checkpoint()`` in the shared checkpoint directory, so a lost executor
recomputes at most a few rounds and the plan does not grow with the round count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from spanscope.tables import ensure_checkpoint_dir, work_dir


def _undirected(edges: DataFrame, src: str, dst: str, weight: str) -> DataFrame:
    """Each edge in both directions, from one pass over the edges."""
    w = F.col(weight).cast("double").alias("w")
    ways = [F.struct(F.col(a).alias("src"), F.col(b).alias("dst"), w) for a, b in ((src, dst), (dst, src))]
    return edges.select(F.inline(F.array(*ways)))


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component)`` with component the smallest node reachable from each node.

    Rounds alternate two steps on an ever smaller edge table, until nothing changes: each
    node's larger neighbours, and then its smaller ones, are linked to the smallest
    neighbour instead.  Distances halve, so the number of rounds grows with the logarithm
    of the longest path.  A hub is pre-aggregated before its key is shuffled.  Each round's
    edges are written to the shared work folder.
    """
    spark = edges.sparkSession
    work = work_dir(spark, "components")
    ends = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where("a is not null and b is not null")
    nodes = ends.select(F.explode(F.array("a", "b")).alias("node")).distinct()

    def both_ways(*pairs: tuple[str, str]) -> Column:
        return F.inline(F.array(*(F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in pairs)))

    def relink(pairs: DataFrame) -> DataFrame:
        """Link the neighbours ``b`` of each ``a`` to the smallest of them and ``a``."""
        least = pairs.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
        return pairs.join(least, "a")

    def written(links: DataFrame, step: int) -> tuple[DataFrame, Row]:
        """The links read again, and sums that are equal for equal tables."""
        links.where("a != b").distinct().write.parquet(f"{work}/{step}")
        links = spark.read.schema(links.schema).parquet(f"{work}/{step}")
        return links, links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    links, now = written(ends.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), 0)
    before, step = None, 0
    while now != before:
        before, step = now, step + 1
        large = relink(links.select(both_ways(("a", "b"), ("b", "a")))).where("b > a")
        small = relink(large.select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        links, now = written(small.select(both_ways(("a", "least"), ("b", "least"))), step)
    return nodes.join(links, nodes["node"] == links["a"], "left").select("node", F.coalesce("b", "node").alias("component"))


def communities(edges: DataFrame, src: str, dst: str, weight: str, settled: float = 0.01, rounds: int = 20) -> DataFrame:
    """``(node, community)`` of an undirected weighted graph, with high modularity.

    Each edge is given once, without loops.  In each round a random half of the nodes
    look at the communities of their neighbours and move to the one that raises modularity most;
    as the other half stays, neighbours don't swap places for ever.  Once at most a share ``settled``
    of the nodes moved in each of two rounds, or after ``rounds``, communities become the nodes of a
    smaller graph, until none of them merge.  A community is named after its smallest
    node and never joins nodes without a path between them.
    """
    spark = edges.sparkSession
    work = work_dir(spark, "communities")

    def written(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{work}/{name}")
        return spark.read.schema(table.schema).parquet(f"{work}/{name}")

    links = written(_undirected(edges, src, dst, weight), "links-0")
    total = links.agg(F.sum("w")).first()[0]
    members = links.select(F.col("src").alias("node"), F.col("src").alias("community")).distinct()
    level, merged = 0, bool(total)
    while merged:
        level += 1
        degrees = links.groupBy("src").agg(F.sum("w").alias("k"))
        state = written(degrees.select(F.col("src").alias("node"), "k", F.col("src").alias("community"), F.lit(False).alias("moved")), f"nodes-{level}-0")
        nodes, quiet = state.count(), 0
        for step in range(1, rounds + 1):
            state = written(_moved(links, state, total, step), f"nodes-{level}-{step}")
            quiet = quiet + 1 if state.where("moved").count() <= settled * nodes else 0
            if quiet == 2:
                break
        groups = state.select(F.col("node").alias("old"), F.col("community").alias("new"))
        merged = groups.select("new").distinct().count() < nodes
        if merged:
            members = written(members.join(groups, F.col("community") == F.col("old")).select("node", F.col("new").alias("community")), f"members-{level}")
            ends = links.join(groups.toDF("src", "a"), "src").join(groups.toDF("dst", "b"), "dst")
            links = written(ends.groupBy(F.col("a").alias("src"), F.col("b").alias("dst")).agg(F.sum("w").alias("w")), f"links-{level}")
    names = members.groupBy("community").agg(F.min("node").alias("name"))
    return members.join(names, "community").select("node", F.col("name").alias("community"))


def _moved(links: DataFrame, state: DataFrame, total: float, step: int) -> DataFrame:
    """The nodes after a random half of them moved to their best community."""
    sizes = state.groupBy("community").agg(F.sum("k").alias("size"))
    active = state.where(F.pmod(F.xxhash64("node", F.lit(step)), F.lit(2)) == 0).select("node", "k", F.col("community").alias("own"))
    near = links.where("src != dst").join(state.select(F.col("node").alias("dst"), "community"), "dst")
    near = near.select(F.col("src").alias("node"), "community", "w").unionByName(state.select("node", "community", F.lit(0.0).alias("w")))
    near = near.groupBy("node", "community").agg(F.sum("w").alias("w")).join(active, "node").join(sizes, "community")
    stays = F.col("community") == F.col("own")
    gain = F.col("w") - F.col("k") * (F.col("size") - F.when(stays, F.col("k")).otherwise(0.0)) / total
    # Rounding makes equal gains equal, and then a node stays.
    best = near.groupBy("node").agg(F.max(F.struct(F.round(gain, 9).alias("gain"), stays.alias("stays"), "community")).alias("best"))
    target = F.coalesce("best.community", "community")
    return state.join(best, "node", "left").select("node", "k", target.alias("community"), (target != F.col("community")).alias("moved"))


def pagerank(
    edges: DataFrame, src: str = "src", dst: str = "dst", weight: str = "weight",
    damping: float = 0.85, tol: float = 1e-10, block: int = 5,
) -> DataFrame:
    """Weighted PageRank of an undirected graph: ``(node, rank)`` with ranks summing to 1.

    ``r(v) = (1 - d)/N + d * sum_u r(u) * w(u,v) / W(u)`` where ``W(u)`` is the total
    weight of ``u``'s edges.  Every node has an edge, so no mass dangles.  The walk
    starts from the weighted degree distribution, the fixed point of the walk
    without teleport, and runs in blocks of ``block`` lazy rounds; each block ends
    with a checkpoint.  It stops once the L1 change over the block is below ``tol``,
    which it always reaches, as each round shrinks the change by ``damping``.

    The edges are computed once.  Their transition probabilities stay dealt out by source
    for all rounds, so a round shuffles only what the nodes pass on.
    """
    if not 0 <= damping < 1:
        raise ValueError("the damping must be at least 0 and less than 1")
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    e = _undirected(edges, src, dst, weight).checkpoint()
    out_w = e.groupBy("src").agg(F.sum("w").alias("w_total"))
    total = out_w.agg(F.sum("w_total")).first()[0]
    n = out_w.count()
    ranks = out_w.select(F.col("src").alias("node"), (F.col("w_total") / F.lit(total)).alias("rank")).checkpoint()
    if not n:
        return ranks
    # Unlike a checkpoint, a persisted table keeps its partitioning.
    trans = e.repartition("src").join(out_w, "src").select("src", "dst", (F.col("w") / F.col("w_total")).alias("p")).persist()
    base = (1.0 - damping) / n
    while True:
        new = ranks
        for _ in range(block):
            side = new.withColumnRenamed("node", "src")
            contrib = trans.join(side, "src").select(
                F.col("dst").alias("node"), (F.col("rank") * F.col("p")).alias("c")
            )
            new = contrib.groupBy("node").agg((F.lit(base) + F.lit(damping) * F.sum("c")).alias("rank"))
        new = new.checkpoint()
        delta = new.join(ranks.withColumnRenamed("rank", "old"), "node").agg(F.sum(F.abs(F.col("rank") - F.col("old")))).first()[0]
        ranks = new
        if delta < tol:
            trans.unpersist()
            return ranks


def two_step_pairs(left: DataFrame, right: DataFrame, middle: str, slice_rows: int = 1000) -> DataFrame:
    """Every pair of a left and a right value that share values of ``middle``, and their number ``n_links``.

    Both tables hold distinct links between ``middle`` and one other column.  A middle value
    with many left values is dealt out in slices of about ``slice_rows``, each with a copy of its
    right values, so a value that is linked to nearly everything is the work of many tasks.
    """
    (one,), (other,) = ([column for column in table.columns if column != middle] for table in (left, right))
    slices = left.groupBy(middle).agg(F.ceil(F.count("*") / slice_rows).cast("int").alias("slices"))
    sliced = left.join(slices, middle).withColumn("slice", F.pmod(F.xxhash64(one), F.col("slices")).cast("int")).drop("slices")
    copies = right.join(slices, middle).withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))).drop("slices")
    return sliced.join(copies, [middle, "slice"]).groupBy(one, other).agg(F.count("*").alias("n_links"))
