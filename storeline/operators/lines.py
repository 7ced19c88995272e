"""Canonical row selection over run files.

Run files repeat rows: a whole run loaded twice, or one id exported again by a
later run. These helpers pick one row per key with a window over the key,
which shuffles once on the key and never gathers a key's rows beyond its own
(small) group -- ids are near-unique, so there is no hot partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeline.functions.columns import cust_type, parse_date_text
from storeline.operators.dealing import LINES, spread
from storeline.sources.tables import POSITION

RUN_KEYS = ("run_time", "run_id")


def pick_one(df: DataFrame, keys: list[str] | tuple[str, ...], order: list,
             drop_null_keys: bool = True, latest: bool = False) -> DataFrame:
    """One row per key: the first by ``order`` (Column expressions).

    When the frame carries stored positions, rows tied on ``order`` resolve to
    the earlier written row (the later one with ``latest``, as a row-by-row
    load would leave it); the position column is dropped from the result.
    """
    if drop_null_keys:
        for k in keys:
            df = df.where(F.col(k).isNotNull())
    if POSITION in df.columns:
        order = list(order) + [F.col(POSITION).desc() if latest else F.col(POSITION)]
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_pick", F.row_number().over(w)).where("_pick = 1")
            .drop("_pick", POSITION))


def distinct_lines(tx: DataFrame) -> DataFrame:
    """One run_transactions row per transaction_id: the earliest run's row."""
    dealt = spread(tx.where("transaction_id is not null"), tx.count(), LINES, "transaction_id")
    return pick_one(dealt, ["transaction_id"], [F.col("run_time"), F.col("run_id")])


def latest_rows(df: DataFrame, keys: list[str] | tuple[str, ...]) -> DataFrame:
    """One row per key from the greatest (run_time, run_id); null keys set aside."""
    return pick_one(df, keys, [F.col("run_time").desc(), F.col("run_id").desc()], latest=True)


def first_rows(df: DataFrame, keys: list[str] | tuple[str, ...]) -> DataFrame:
    """One row per key from the smallest (run_time, run_id); null keys set aside."""
    return pick_one(df, keys, [F.col("run_time"), F.col("run_id")])


def prepared_lines(tx: DataFrame, trim_other_types: bool = True) -> DataFrame:
    """Distinct lines with parsed date, normalised customer type and line value."""
    return (distinct_lines(tx)
            .withColumn("purchase_date", parse_date_text("date_purchased"))
            .withColumn("cust_type", cust_type("cust_type", trim_other_types))
            .withColumn("value", F.col("unit_price") * F.col("quantity")))


def customer_segments(cust1: DataFrame, cust2: DataFrame) -> DataFrame:
    """(kind, unique_id, segment_id) from each customer's latest export."""
    c1 = latest_rows(cust1, ["unique_id"]).select(
        F.lit("Cust1").alias("kind"), "unique_id", "segment_id")
    c2 = latest_rows(cust2, ["unique_id"]).select(
        F.lit("Cust2").alias("kind"), "unique_id", "segment_id")
    return c1.unionByName(c2)


def segmented_lines(tx: DataFrame, cust1: DataFrame, cust2: DataFrame) -> DataFrame:
    """Distinct lines joined to their customer's latest segment.

    Lines whose customer was never exported for its kind drop out. The line
    side may hold a hot customer; AQE splits a skewed join partition, and the
    customer side is one row per id.
    """
    lines = prepared_lines(tx).withColumnRenamed("cust_type", "kind")
    segs = customer_segments(cust1, cust2)
    return lines.join(segs, ["kind", "unique_id"], "inner")
