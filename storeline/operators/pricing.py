"""Offline price table and per-category distributions.

Observations from several sources are mapped to taxonomy paths through their
labels (distinct labels only, see :func:`taxonomy.best_node`), pooled with
``unionByName`` and summarised with one grouped aggregate per path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeline.functions.columns import clean_label, keyed_uniform
from storeline.operators.dealing import LINES, parts_for
from storeline.operators.ids import assign_dense_ids
from storeline.operators.taxonomy import best_node


# Name fragments that identify the label, price and quantity columns of a source.
CATEGORY_HINTS = ("category", "product_line")
PRICE_HINTS = ("price", "unit")
QUANTITY_HINTS = ("quantity",)


def discover_columns(df: DataFrame) -> dict[str, str | None]:
    """The first column whose lower-cased name holds a hint, per role."""
    def first(hints):
        for c in df.columns:
            if any(h in c.lower() for h in hints):
                return c
        return None
    return {"label": first(CATEGORY_HINTS), "unit_price": first(PRICE_HINTS),
            "quantity": first(QUANTITY_HINTS)}


def observations(df: DataFrame) -> DataFrame:
    """(label, unit_price, quantity) of a source found by column names; a
    source without a label column contributes nothing, a missing price or
    quantity column gives nulls."""
    cols = discover_columns(df)
    if cols["label"] is None:
        return df.sparkSession.createDataFrame([], "label string, unit_price double, quantity int")
    return df.select(
        F.col(cols["label"]).cast("string").alias("label"),
        (F.col(cols["unit_price"]) if cols["unit_price"] else F.lit(None)).cast("double")
        .alias("unit_price"),
        (F.col(cols["quantity"]) if cols["quantity"] else F.lit(None)).cast("int").alias("quantity"))


def catalog_observations(catalog: DataFrame, seed: int = 42) -> DataFrame:
    """Catalogue prices; the catalogue has no quantity, so each listing gets a
    keyed uniform integer 1-99."""
    qty = (F.floor(keyed_uniform(seed, "catalog_qty", "sku") * 99) + 1).cast("int")
    return observations(catalog.withColumn("quantity", qty))


def invoice_observations(invoices: DataFrame) -> DataFrame:
    return observations(invoices)


def line_observations(lines: DataFrame) -> DataFrame:
    return observations(lines)


def to_paths(obs: DataFrame, flat: DataFrame, drop_roots: bool) -> DataFrame:
    """Attach the best taxonomy path to each observation by its label."""
    obs = obs.where(F.col("label").isNotNull() & (clean_label("label") != ""))
    best = best_node(obs, flat)
    if drop_roots:
        best = best.where(F.col("level") > 1)
    return (obs.withColumn("key", clean_label("label"))
            .join(best.select("key", F.col("path").alias("category_path")), "key")
            .drop("key"))


def price_table(obs: DataFrame) -> DataFrame:
    """Mean and sample deviation of price and quantity per path."""
    return obs.groupBy("category_path").agg(
        F.avg("unit_price").alias("avg_unit_price"),
        F.stddev_samp("unit_price").alias("std_price"),
        F.avg("quantity").alias("avg_quantity"),
        F.stddev_samp("quantity").alias("std_quantity"),
        F.count("quantity").alias("quantity_count"))


def impute_sparse(table: DataFrame) -> DataFrame:
    """Paths with a single quantity observation take their root's means.

    Means are over all paths of the root, computed before any update:
    avg_quantity <- mean quantity_count, std_quantity <- mean std_quantity,
    avg_unit_price <- mean avg_unit_price, std_price <- mean of
    avg_unit_price / std_price (null and zero deviations skipped).
    """
    root = F.trim(F.element_at(F.split("category_path", ">"), 1))
    w = Window.partitionBy("_root")
    t = table.withColumn("_root", root)
    ratio = F.when(F.col("std_price") != 0, F.col("avg_unit_price") / F.col("std_price"))
    t = (t.withColumn("_m_count", F.avg("quantity_count").over(w))
          .withColumn("_m_stdq", F.avg("std_quantity").over(w))
          .withColumn("_m_price", F.avg("avg_unit_price").over(w))
          .withColumn("_m_ratio", F.avg(ratio).over(w)))
    one = F.col("quantity_count") == 1
    return t.select(
        "category_path",
        F.when(one, F.col("_m_price")).otherwise(F.col("avg_unit_price")).alias("avg_unit_price"),
        F.when(one, F.col("_m_ratio")).otherwise(F.col("std_price")).alias("std_price"),
        F.when(one, F.col("_m_count")).otherwise(F.col("avg_quantity")).alias("avg_quantity"),
        F.when(one, F.col("_m_stdq")).otherwise(F.col("std_quantity")).alias("std_quantity"),
        "quantity_count")


def measures(obs: DataFrame) -> DataFrame:
    """Observations in long form: (category_path, measure, value)."""
    return obs.select("category_path", F.lit("price").alias("measure"),
                      F.col("unit_price").cast("double").alias("value")).unionByName(
        obs.select("category_path", F.lit("quantity").alias("measure"),
                   F.col("quantity").cast("double").alias("value")))


def fit_distributions(long_obs: DataFrame, min_kde: int = 5) -> DataFrame:
    """Kernel density (n >= min_kde) or normal parameters per (path, measure)."""
    agg = long_obs.groupBy("category_path", "measure").agg(
        F.count("value").alias("n"), F.avg("value").alias("_mean"),
        F.stddev_pop("value").alias("_pop"), F.stddev_samp("value").alias("_samp"))
    kde = F.col("n") >= min_kde
    return agg.select(
        "category_path", "measure", "n",
        F.when(kde, F.lit("kde")).otherwise(F.lit("normal")).alias("kind"),
        F.when(kde, F.lit(None).cast("double"))
         .when(F.col("n") == 0, F.lit(1.0))
         .otherwise(F.col("_mean"))
         .alias("mean"),
        F.when(kde, F.lit(None).cast("double"))
         .otherwise(F.greatest(F.coalesce("_pop", F.lit(0.0)), F.lit(0.01))).alias("std"),
        F.when(kde, F.pow(F.col("n"), -0.2) * F.col("_samp")).alias("bandwidth"))


def kde_samples(long_obs: DataFrame, dists: DataFrame) -> DataFrame:
    """Stored samples of each 'kde' distribution, numbered 0..n-1 per
    (path, measure) so draws are an equi-join on a sample index."""
    fitted = dists.where(F.col("kind") == "kde")
    rows = fitted.agg(F.sum("n")).first()[0] or 0
    kde = fitted.select("category_path", "measure")
    vals = long_obs.where(F.col("value").isNotNull()).join(kde, ["category_path", "measure"])
    numbered = assign_dense_ids(vals, ["category_path", "measure", "value"], 0, "sample_index",
                                group_by=["category_path", "measure"], parts=parts_for(dists.sparkSession, rows, LINES))
    return numbered.withColumn("sample_index", F.col("sample_index") - 1)
