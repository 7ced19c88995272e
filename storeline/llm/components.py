"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.llm.rows import join_spread
from storeline.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root`` for every node of the undirected ``links``
    (columns ``a`` and ``b``); the root is the least node of its component.

    Every node's larger neighbours are hung on its least neighbour, then its
    smaller ones, until all links lead straight to a root. That takes about as
    many passes as the logarithm of the longest path. Each pass is written to
    the shared checkpoint folder.
    """
    checkpoint_root(links.sparkSession)
    now = _state(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        links, before = now
        now = _state(_hang(_hang(links, larger=True), larger=False))
        if now[1] == before:
            break
    links = now[0].where("a != b")
    roots = links.select(F.col("b").alias("node")).distinct()
    return (links.select(F.col("a").alias("node"), F.col("b").alias("root"))
            .unionByName(roots.withColumn("root", F.col("node"))))


def _state(links: DataFrame) -> tuple[DataFrame, tuple]:
    """The links as stored, with a summary that differs when they do."""
    links = links.checkpoint()
    return links, tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _hang(links: DataFrame, larger: bool) -> DataFrame:
    """Links from each node's larger (or smaller) neighbours to the least of
    the node and its neighbours."""
    if larger:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = links.groupBy("a").agg(F.min("b").alias("least")).select(
        "a", F.least("a", "least").alias("least"))
    joined = join_spread(links, least, "a")
    if larger:
        out = joined.where("b > a or b = least").select(
            F.when(F.col("b") > F.col("a"), F.col("b")).otherwise(F.col("a")).alias("a"),
            F.col("least").alias("b"))
    else:
        own = least.select("a", F.col("least").alias("b"))
        out = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(own)
    return out.where("a != b").distinct()
