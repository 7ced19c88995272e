"""Data-quality checks. Each returns a small result DataFrame (one row per
table, relation or rule) computed with single-pass aggregates and anti-joins."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def key_report(name: str, df: DataFrame, keys: list[str]) -> DataFrame:
    """rows, null_keys, duplicate_keys and extra_rows of one table's key."""
    null_any = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    totals = df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(null_any).alias("null_keys"))
    per_key = (df.where(~null_any).groupBy(*keys).agg(F.count(F.lit(1)).alias("_c"))
               .agg(F.count_if(F.col("_c") > 1).alias("duplicate_keys"),
                    F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).cast("long").alias("extra_rows")))
    return totals.crossJoin(per_key).select(F.lit(name).alias("table_name"), "rows", "null_keys",
                                            "duplicate_keys", "extra_rows")


def orphan_report(relation: str, child: DataFrame, parent: DataFrame, keys: list[str]
                  ) -> DataFrame:
    """Child rows (non-null key) without a parent, and their distinct keys."""
    c = child.select(*keys)
    for k in keys:
        c = c.where(F.col(k).isNotNull())
    orphans = c.join(parent.select(*keys).distinct(), keys, "left_anti")
    per_key = orphans.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("orphan_rows"),
                       F.count(F.lit(1)).alias("orphan_keys")).select(
        F.lit(relation).alias("relation"), "orphan_rows", "orphan_keys")


def rule_report(table: str, df: DataFrame, required: list[str], max_lengths: dict[str, int]
                ) -> DataFrame:
    """One row per rule: required columns and longest allowed string lengths,
    all counted in one pass over the table."""
    aggs, names = [], []
    for c in required:
        aggs.append(F.count_if(F.col(c).isNull()))
        names.append((c, "required"))
    for c, n in max_lengths.items():
        aggs.append(F.count_if(F.length(c) > n))
        names.append((c, "max_length"))
    row = df.agg(*[a.alias(f"_r{i}") for i, a in enumerate(aggs)])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                 F.lit(r).alias("rule"), F.col(f"_r{i}").alias("violations"))
        for i, (c, r) in enumerate(names)]))
    return row.select(stacked.alias("x")).select("x.*")


def freshness(tables: dict[str, DataFrame], as_of: str, warn_hours: float = 24,
              error_hours: float = 48, time_col: str = "run_time") -> DataFrame:
    """Age of the newest run per table: pass, warn or error."""
    parts = []
    for name, df in tables.items():
        parts.append(df.agg(F.max(time_col).alias("_t")).select(
            F.lit(name).alias("table_name"),
            F.to_timestamp(F.col("_t"), "yyyyMMdd").alias("newest")))
    u = reduce(DataFrame.unionByName, parts)
    age = (F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros("newest")) / 3.6e9
    return u.withColumn("age_hours", age).withColumn(
        "status", F.when(F.col("age_hours") > error_hours, "error")
        .when(F.col("age_hours") > warn_hours, "warn").otherwise("pass"))


def table_counts(spark: SparkSession, readers: dict[str, callable]) -> DataFrame:
    """Existence and row count of each table; an unreadable table is absent.

    Only the existence probe runs on the driver; counts are one Spark
    aggregate per table, unioned.
    """
    parts = []
    for name, read in readers.items():
        try:
            df = read()
            df.schema  # resolves the files; raises when the table is missing
            parts.append(df.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table_name"), F.lit(True).alias("present"), "rows"))
        except Exception:
            parts.append(spark.range(1).select(F.lit(name).alias("table_name"),
                                               F.lit(False).alias("present"),
                                               F.lit(0).cast("long").alias("rows")))
    return reduce(DataFrame.unionByName, parts)
