"""Purchases that resumed runs exported again under new transaction ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.functions.columns import parse_date_text
from storeline.operators.dealing import LINES, spread

PURCHASE = ["cust_type", "unique_id", "product_id", "unit_price", "quantity", "day"]


def restated_daily_sales(tx: DataFrame) -> DataFrame:
    """Sales of each day with and without lines that are exports of an earlier one.

    A customer may well buy the same thing twice a day, so equal purchases alone
    prove nothing. But a run never exports its own purchase twice: as many of
    the equal lines are real as the run with most of them holds, and the rest
    came in with resumed runs. A purchase with an unknown part is never taken
    for another. Undated lines are left out.

    All rows of a purchase are brought together once; the sums that follow need
    no further exchange up to the days.
    """
    rows = tx.select(F.lower(F.trim("cust_type")).alias("cust_type"), "unique_id", "product_id", "unit_price", "quantity",
                     parse_date_text("date_purchased").alias("day"), "transaction_id", "run_id").where("day is not null")
    dealt = spread(rows.repartition(*PURCHASE), tx.count(), LINES, *PURCHASE)
    lines = dealt.groupBy(*PURCHASE, "transaction_id").agg(F.array_sort(F.collect_set("run_id")).alias("runs"))
    # A line counts once in every run that holds it, and once in all (its first run).
    held = lines.select(*PURCHASE, F.posexplode_outer("runs").alias("place", "run_id"))
    by_run = held.groupBy(*PURCHASE, "run_id").agg(
        F.count(F.lit(1)).alias("in_run"), F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("first_here"))
    whole = F.lit(True)
    for c in PURCHASE:
        whole = whole & F.col(c).isNotNull()
    by_purchase = by_run.groupBy(*PURCHASE).agg(F.sum("first_here").alias("lines"), F.max("in_run").alias("most")).select(
        "day", "lines", F.when(whole, F.col("lines") - F.col("most")).otherwise(0).alias("again"),
        F.coalesce(F.col("unit_price") * F.col("quantity"), F.lit(0.0)).alias("value"))
    return by_purchase.groupBy("day").agg(
        F.sum("lines").alias("lines"), F.sum("again").alias("reexported_lines"),
        F.sum(F.col("value") * F.col("lines")).alias("revenue"),
        F.sum(F.col("value") * (F.col("lines") - F.col("again"))).alias("net_revenue"))
