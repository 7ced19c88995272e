"""Category tree flattening, source attribution and fuzzy label mapping.

The category tree is a small fixed lookup (tens of nodes); it is the one
input these operators broadcast. Labels come from fact tables and are reduced
to their distinct values before any comparison, then joined back by value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeline.functions.columns import clean_label
from storeline.functions.text import ratio
from storeline.session import checkpoint_root

# Data sources in the order they are consulted when naming a category's source.
SOURCE_ORDER = ("Product", "Commerce", "Transaction")


def flatten_tree(tree: DataFrame) -> DataFrame:
    """Adjacency list to (node_id, cat_id, parent_id, level, cat_name, path).

    A node's position is its 1-based rank among its siblings by sibling_order,
    then node_id; cat_id joins positions from the root with '-'. The tree is
    walked one level per join, and the loop ends at the first empty level.
    """
    pos = tree.withColumn("pos", F.row_number().over(
        Window.partitionBy("parent_id").orderBy("sibling_order", "node_id")).cast("string"))
    checkpoint_root(tree.sparkSession)
    pos = pos.checkpoint()
    level = (pos.where(F.col("parent_id").isNull())
             .select("node_id", F.col("pos").alias("cat_id"), F.lit("-").alias("parent_cat"),
                     F.lit(1).alias("level"), "cat_name", F.col("cat_name").alias("path")))
    out, depth, nodes = level, 1, pos.count()
    while True:
        depth += 1
        if depth > nodes + 1:
            raise ValueError("the category tree has a cycle")
        parents = level.select(F.col("node_id").alias("parent_id"), F.col("cat_id").alias("p_id"),
                               F.col("path").alias("p_path"))
        level = (pos.join(F.broadcast(parents), "parent_id")
                 .select("node_id", F.concat_ws("-", "p_id", "pos").alias("cat_id"),
                         F.col("p_id").alias("parent_cat"), F.lit(depth).alias("level"),
                         "cat_name", F.concat_ws(" > ", "p_path", "cat_name").alias("path")))
        level = level.checkpoint()  # a plan must not grow with the tree's depth
        if level.isEmpty():
            break
        out = out.unionByName(level)
    return out.select("node_id", "cat_id", F.col("parent_cat").alias("parent_id"), "level",
                      "cat_name", "path")


def source_labels(catalog: DataFrame, invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct (source, priority, label) of the three label sources, as written."""
    return (catalog.select(F.lit("Product").alias("source"), F.lit(1).alias("priority"),
                           F.col("category_name").alias("label"))
            .unionByName(invoices.select(F.lit("Commerce").alias("source"), F.lit(2).alias("priority"),
                                         F.col("product_line").alias("label")))
            .unionByName(lines.select(F.lit("Transaction").alias("source"), F.lit(3).alias("priority"),
                                      F.col("category").alias("label")))
            .where(F.col("label").isNotNull())
            .distinct())


def category_sources(flat: DataFrame, labels: DataFrame) -> DataFrame:
    """The first source listing each node's name (ignoring case and outer space),
    else 'Surrogate'."""
    keyed = labels.select("source", "priority", clean_label("label").alias("key")).distinct()
    j = flat.join(keyed, clean_label(flat["cat_name"]) == keyed["key"], "left")
    first = j.groupBy("node_id").agg(F.min_by("source", "priority").alias("source"))
    return flat.join(first, "node_id").withColumn(
        "source", F.coalesce("source", F.lit("Surrogate")))


def best_node(labels: DataFrame, flat: DataFrame, label_col: str = "label") -> DataFrame:
    """Best-matching tree node for each distinct label (no cutoff).

    Score is ``ratio`` on trimmed lower-cased text; ties go to the smallest
    node_id. Comparisons are made once per distinct cleaned label against the
    broadcast tree and joined back, so repeated labels cost nothing extra.
    """
    keys = labels.select(clean_label(label_col).alias("key")).distinct()
    nodes = flat.select("node_id", "cat_id", "path", "level", clean_label("cat_name").alias("name"))
    scored = keys.crossJoin(F.broadcast(nodes)).withColumn("score", ratio("key", "name"))
    best = scored.groupBy("key").agg(
        F.max_by(F.struct("node_id", "cat_id", "path", "level", "score"),
                 F.struct(F.col("score"), -F.col("node_id"))).alias("b"))
    return best.select("key", "b.*")


def map_labels(labels: DataFrame, flat: DataFrame) -> DataFrame:
    """(source, label) rows with their best node, path and score."""
    labels = labels.where(F.col("label") != "")
    best = best_node(labels, flat)
    return (labels.withColumn("key", clean_label("label"))
            .join(best, "key")
            .select("source", "label", "node_id", "cat_id", "path",
                    F.col("score").cast("double").alias("score"),
                    (F.col("score") == 100).alias("exact")))


def leaves(flat: DataFrame) -> DataFrame:
    """Tree nodes that are no node's parent."""
    parents = flat.select(F.col("parent_id").alias("cat_id")).distinct()
    return flat.join(parents, "cat_id", "left_anti")
