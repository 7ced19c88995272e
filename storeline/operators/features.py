"""Per-shopper feature vectors and attribute encodings.

Features are built with one grouped aggregate per user (conditional counts per
category), so a heavy user is reduced map-side like any other.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

# Product categories of the shopper purchases, in feature order.
SHOPPER_CATEGORIES = tuple(range(1, 21))


def feature_names(categories=SHOPPER_CATEGORIES) -> list[str]:
    return ["f_purchases", "f_spend"] + [f"f_cat{c}" for c in categories]


def user_features(shoppers: DataFrame, user: str = "user_id", category: str = "product_category",
                  value: str = "purchase", categories=SHOPPER_CATEGORIES) -> DataFrame:
    """(user, purchases, spend, f_*) with f_* = log1p of purchases, spend and
    the per-category row counts."""
    counts = [F.count_if(F.col(category) == c).alias(f"n_cat{c}") for c in categories]
    agg = shoppers.groupBy(user).agg(
        F.count(F.lit(1)).alias("purchases"),
        F.coalesce(F.sum(value), F.lit(0.0)).alias("spend"), *counts)
    return agg.select(
        user, "purchases", "spend",
        F.log1p("purchases").alias("f_purchases"), F.log1p("spend").alias("f_spend"),
        *[F.log1p(f"n_cat{c}").alias(f"f_cat{c}") for c in categories])


def category_counts(shoppers: DataFrame, user: str = "user_id",
                    category: str = "product_category") -> DataFrame:
    """(user, map category -> row count) over non-null categories."""
    per = (shoppers.where(F.col(category).isNotNull())
           .groupBy(user, category).agg(F.count(F.lit(1)).alias("n")))
    return per.groupBy(user).agg(
        F.map_from_entries(F.collect_list(F.struct(category, "n"))).alias("category_counts"))


def standardize(df: DataFrame, col: str, out: str = "z") -> DataFrame:
    """z-score with the population deviation (0 when the deviation is 0)."""
    stats = df.agg(F.avg(col).alias("_mu"), F.stddev_pop(col).alias("_sd"))
    return df.crossJoin(stats).withColumn(
        out, F.when(F.col("_sd") == 0, F.lit(0.0)).otherwise((F.col(col) - F.col("_mu")) / F.col("_sd"))
    ).drop("_mu", "_sd")


def one_hot(df: DataFrame, cols: list[str], keep: list[str] | None = None,
            sep: str = "_") -> DataFrame:
    """0/1 indicator columns ``column_value`` per distinct value, in sorted order
    (numbers by size).

    The distinct values are read first, since they name the output columns: use
    it on columns with few enough values for a table of that width.
    """
    keep = keep or []
    domains = (df.select(*[F.col(c).cast("string").alias(c) for c in cols])
               .unpivot([], cols, "c", "v").where(F.col("v").isNotNull())
               .groupBy("c").agg(F.array_sort(F.collect_set("v")).alias("vals"))
               .collect())
    doms = {r["c"]: r["vals"] for r in domains}
    exprs = []
    for c in cols:
        vals = doms.get(c, [])
        if isinstance(df.schema[c].dataType, NumericType):
            vals = sorted(vals, key=float)
        for v in vals:
            exprs.append(F.when(F.col(c).cast("string") == v, 1).otherwise(0).alias(f"{c}{sep}{v}"))
    return df.select(*keep, *exprs)


def histogram(values: DataFrame, col: str, bins: int = 30) -> DataFrame:
    """Equal-width histogram from min to max; the maximum goes in the last bin,
    empty bins included, with densities (null when min = max)."""
    v = values.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    stats = v.agg(F.min("v").alias("lo_all"), F.max("v").alias("hi_all"),
                  F.count(F.lit(1)).alias("total"))
    width = (F.col("hi_all") - F.col("lo_all")) / bins
    binned = v.crossJoin(stats).withColumn(
        "bin", F.when(F.col("hi_all") == F.col("lo_all"), F.lit(1)).otherwise(
            F.least(F.floor((F.col("v") - F.col("lo_all")) / width).cast("int") + 1, F.lit(bins))))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    idx = values.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    grid = idx.crossJoin(stats)
    j = grid.join(counts, "bin", "left").withColumn("count", F.coalesce("count", F.lit(0)).cast("long"))
    w = (F.col("hi_all") - F.col("lo_all")) / bins
    return j.select(
        "bin", (F.col("lo_all") + (F.col("bin") - 1) * w).alias("lo"),
        (F.col("lo_all") + F.col("bin") * w).alias("hi"), "count",
        F.when(w > 0, F.col("count") / (F.col("total") * w)).alias("density"))


def value_frequencies(df: DataFrame, cols: list[str]) -> DataFrame:
    long = (df.select(*[F.col(c).cast("string").alias(c) for c in cols])
            .unpivot([], cols, "column_name", "value").where(F.col("value").isNotNull()))
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(
        Window.partitionBy("column_name")))


def decode_labels(df: DataFrame, user: str, cols: list[str], default: str = "unknown"
                  ) -> DataFrame:
    """Per user and attribute: the smallest non-null value the user has."""
    labels = df.groupBy(user).agg(*[F.min(F.col(c).cast("string")).alias(c) for c in cols])
    long = labels.unpivot([user], cols, "attribute", "label")
    return long.withColumn("label", F.coalesce("label", F.lit(default)))
