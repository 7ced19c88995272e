"""Per-segment purchase behaviour: peak days, visit propensity, category mix and
preferences over the category tree.

Lines are first reduced to one row per (kind, segment, key) with partial
aggregation; windows and joins then run over those small aggregates, never
over a segment's raw lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeline.functions.columns import clean_label


def peak_days(seg_lines: DataFrame, k: int) -> DataFrame:
    """The k days of the month with most lines per (kind, segment)."""
    counts = (seg_lines.where(F.col("purchase_date").isNotNull())
              .groupBy("kind", "segment_id", F.dayofmonth("purchase_date").alias("day_of_month"))
              .agg(F.count(F.lit(1)).alias("lines")))
    w = Window.partitionBy("kind", "segment_id").orderBy(F.col("lines").desc(), "day_of_month")
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("kind", "segment_id", "rank", "day_of_month", "lines"))


def visit_propensity(customers: DataFrame, peaks: DataFrame, peak_score: float = 0.8,
                     other_score: float = 0.3) -> DataFrame:
    """Per customer and day 1..31: cust1 its own visit_prob; cust2 a high score
    on its segment's peak days and a low score otherwise."""
    days = customers.sparkSession.range(1, 32).select(F.col("id").cast("int").alias("day_of_month"))
    grid = customers.crossJoin(F.broadcast(days))
    p = peaks.where(F.col("kind") == "Cust2").select(
        "segment_id", "day_of_month", F.lit(True).alias("_peak"))
    j = grid.join(p, grid["segment_id"].eqNullSafe(p["segment_id"])
                  & (grid["day_of_month"] == p["day_of_month"]), "left")
    prop = F.when(grid["kind"] == "cust1", grid["visit_prob"]).otherwise(
        F.when(F.col("_peak"), F.lit(peak_score)).otherwise(F.lit(other_score)))
    return j.select(grid["kind"], grid["unique_id"], grid["day_of_month"],
                    prop.cast("double").alias("propensity"))


def cluster_mix(seg_lines: DataFrame) -> DataFrame:
    """Line counts per (segment, category), cust1 and cust2 side by side."""
    return (seg_lines.withColumn("category", F.lower(F.trim("category")))
            .groupBy("segment_id", "category")
            .agg(F.count_if(F.col("kind") == "Cust1").alias("cust1_lines"),
                 F.count_if(F.col("kind") == "Cust2").alias("cust2_lines")))


def top_categories(seg_lines: DataFrame, k: int = 2) -> DataFrame:
    counts = (seg_lines.where(F.col("category").isNotNull())
              .withColumn("category", F.lower(F.trim("category")))
              .groupBy("kind", "segment_id", "category").agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("kind", "segment_id").orderBy(F.col("n").desc(), "category")
    ranked = counts.withColumn("r", F.row_number().over(w)).where(F.col("r") <= k)
    return ranked.groupBy("kind", "segment_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("r", "category"))),
                    lambda x: x["category"]).alias("top"))


def tree_matches(flat: DataFrame, leaves: DataFrame) -> DataFrame:
    """For every node name: the leaves a label naming it reaches.

    A label naming a leaf reaches that leaf; a label naming a root (and no
    leaf) reaches every leaf under the root, with weight split equally.
    """
    leaf_rows = leaves.select("cat_id", "path", clean_label("cat_name").alias("key"))
    leaf_keys = leaf_rows.select("key").distinct()
    roots = (flat.where(F.col("level") == 1)
             .select(F.col("cat_id").alias("root_id"), clean_label("cat_name").alias("key"))
             .join(leaf_keys, "key", "left_anti"))
    under = leaf_rows.withColumn("root_id", F.substring_index("cat_id", "-", 1)).select(
        "root_id", F.col("path").alias("leaf_path"))
    root_hits = roots.join(under, "root_id").withColumn(
        "part", 1.0 / F.count(F.lit(1)).over(Window.partitionBy("key")))
    leaf_hits = leaf_rows.select("key", F.col("path").alias("leaf_path"), F.lit(1.0).alias("part"))
    return leaf_hits.unionByName(root_hits.select("key", "leaf_path", "part"))


def segment_preferences(seg_lines: DataFrame, flat: DataFrame, leaves: DataFrame,
                        floor: float = 0.01) -> DataFrame:
    """Each (kind, segment)'s category shares spread over every leaf, floored
    and renormalised."""
    counts = (seg_lines.groupBy("kind", "segment_id", clean_label("category").alias("key"))
              .agg(F.count(F.lit(1)).alias("n")))
    counts = counts.withColumn(
        "share", F.col("n") / F.sum("n").over(Window.partitionBy("kind", "segment_id")))
    hits = tree_matches(flat, leaves)
    spread = (counts.join(F.broadcast(hits), "key")
              .groupBy("kind", "segment_id", "leaf_path")
              .agg(F.sum(F.col("share") * F.col("part")).alias("w")))
    groups = counts.select("kind", "segment_id").distinct()
    all_leaves = leaves.select(F.col("path").alias("leaf_path"))
    grid = groups.crossJoin(F.broadcast(all_leaves))
    j = grid.join(spread, [grid["kind"] == spread["kind"],
                           grid["segment_id"].eqNullSafe(spread["segment_id"]),
                           grid["leaf_path"] == spread["leaf_path"]], "left").select(
        grid["kind"], grid["segment_id"], grid["leaf_path"], spread["w"])
    covered = F.coalesce(F.col("w"), F.lit(0.0))
    floored = F.when(covered > 0, covered).otherwise(F.lit(floor))
    total = F.sum(floored).over(Window.partitionBy("kind", "segment_id"))
    return j.select("kind", "segment_id", "leaf_path", covered.alias("raw_weight"),
                    (floored / total).alias("weight"))
