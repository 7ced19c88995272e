"""Customers over time: versions of their segment, and the erasure of those
who asked for it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeline.functions.columns import clean_label


def segment_versions(cust1: DataFrame, cust2: DataFrame) -> DataFrame:
    """A row for each time that a customer's segment differs from the run
    before, with the first day it holds and the first it no longer does."""
    exports = (cust1.select(F.lit("cust1").alias("kind"), "unique_id", "segment_id", "run_id", "run_time")
               .unionByName(cust2.select(F.lit("cust2").alias("kind"), "unique_id", "segment_id", "run_id", "run_time"))
               .where("unique_id is not null").groupBy("kind", "unique_id", "run_time")
               .agg(F.max(F.struct("run_id", "segment_id")).alias("last"))
               .select("kind", "unique_id", "run_time", "last.segment_id"))
    runs = Window.partitionBy("kind", "unique_id").orderBy("run_time")
    changed = (F.row_number().over(runs) == 1) | ~F.col("segment_id").eqNullSafe(F.lag("segment_id").over(runs))
    starts = exports.withColumn("changed", changed).where("changed").withColumn("valid_from", F.to_date("run_time", "yyyyMMdd"))
    return starts.select("kind", "unique_id", "valid_from", F.lead("valid_from").over(runs).alias("valid_to"), "segment_id",
                         (F.row_number().over(runs) == 1).alias("first"))


def sales_by_version(versions: DataFrame, lines: DataFrame) -> DataFrame:
    """Every version with the lines bought while it held; the first also has
    those before it. Lines are added up by customer and day before the join."""
    days = (lines.where("purchase_date is not null and unique_id is not null")
            .groupBy(clean_label("cust_type").alias("kind"), "unique_id", F.col("purchase_date").alias("day"))
            .agg(F.count("*").alias("n"), F.sum("value").alias("value")))
    v = versions.alias("v")
    holds = ((F.col("v.kind") == F.col("d.kind")) & (F.col("v.unique_id") == F.col("d.unique_id"))
             & (F.col("first") | (F.col("day") >= F.col("valid_from")))
             & (F.col("valid_to").isNull() | (F.col("day") < F.col("valid_to"))))
    return (v.join(days.alias("d"), holds, "left").groupBy("v.kind", "v.unique_id", "valid_from", "valid_to", "segment_id")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("lines"),
                 F.coalesce(F.sum("value"), F.lit(0.0)).alias("revenue")))


def erase(df: DataFrame, deletions: DataFrame, kind: str | None = None, keep_rows: bool = False) -> DataFrame:
    """``df`` without the rows of deleted customers, or with ``keep_rows``
    without their ids. Runs after a customer's latest deletion stay as they are.

    ``kind`` is the customer type of a table that has no such column.
    """
    gone = (deletions.where("unique_id is not null").groupBy(clean_label("cust_type").alias("_kind"), F.col("unique_id").alias("_id"))
            .agg(F.max("deleted_on").alias("_until")))
    kinds = F.lit(kind.lower()) if kind else clean_label("cust_type")
    falls = (kinds == F.col("_kind")) & (F.col("unique_id") == F.col("_id")) & (F.to_date("run_time", "yyyyMMdd") <= F.col("_until"))
    if not keep_rows:
        return df.join(gone, falls, "left_anti")
    named = F.when(F.col("_id").isNull(), F.col("unique_id")).alias("unique_id")
    return df.join(gone, falls, "left").select(*[named if c == "unique_id" else c for c in df.columns])
