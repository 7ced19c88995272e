"""How far simulated sales are from the real ones they were modelled on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeline.functions.columns import clean_label, parse_date_text
from storeline.operators.taxonomy import best_node
from storeline.session import checkpoint_root

NUMBERS = ("unit_price", "quantity")
KINDS = ("root_category", "day_of_month")
RANGES = 256


def sales_measures(sales: DataFrame, real: bool, label: str, day: F.Column) -> DataFrame:
    """One row for each known value of each measure: numbers as numbers, the rest as text."""
    none, text = F.lit(None).cast("double"), F.lit(None).cast("string")
    rows = [F.struct(F.lit(n).alias("measure"), F.col(n).cast("double").alias("number"), text.alias("text")) for n in NUMBERS]
    rows += [F.struct(F.lit("root_category").alias("measure"), none.alias("number"), clean_label(label).alias("text")),
             F.struct(F.lit("day_of_month").alias("measure"), none.alias("number"), F.dayofmonth(day).cast("string").alias("text"))]
    return (sales.select(F.lit(real).alias("real"), F.explode(F.array(*rows)).alias("m")).select("real", "m.*")
            .where("number is not null or text <> ''"))


def value_counts(invoices: DataFrame, lines: DataFrame, tree: DataFrame) -> DataFrame:
    """How often each value of each measure occurs among real and simulated sales.

    Invoices count once an id; lines of the online store count once, however
    often a run file was loaded. Labels count for the root of their tree node.
    """
    invoices = invoices.dropDuplicates(["invoice_id"])
    lines = lines.where(F.lower(F.trim("cust_type")) == "cust2").distinct()
    invoice_day = F.substring_index("dtme", " ", 1)
    invoice_day = F.when(invoice_day.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(invoice_day, "yyyy-MM-dd"))
    both = sales_measures(invoices, True, "product_line", invoice_day).unionByName(
        sales_measures(lines, False, "category", parse_date_text("date_purchased")))
    counts = both.groupBy("measure", "number", "text").agg(
        F.count_if("real").alias("real"), F.count_if(~F.col("real")).alias("simulated"))
    labels = counts.where("measure = 'root_category'")
    roots = best_node(labels.select(F.col("text").alias("label")), tree).select(
        F.col("key").alias("text"), F.split("cat_id", "-")[0].alias("root"))
    rooted = labels.join(roots, "text").groupBy("measure", "number", F.col("root").alias("text")).agg(
        F.sum("real").alias("real"), F.sum("simulated").alias("simulated"))
    return counts.where("measure <> 'root_category'").unionByName(rooted)


def greatest_gaps(counts: DataFrame) -> DataFrame:
    """For each measure of numbers the greatest difference between the two
    sides' shares of values up to any x (Kolmogorov-Smirnov).

    Running shares over all values would pass through one task. The values are
    cut into ranges instead: totals of the ranges before give each range its
    start, and only the values of one range are ordered together.
    """
    numbers = counts.where(F.col("measure").isin(*NUMBERS))
    steps = [i / RANGES for i in range(1, RANGES)]
    edges = numbers.groupBy("measure").agg(F.percentile_approx("number", steps, 100 * RANGES).alias("edges"))
    placed = numbers.join(F.broadcast(edges), "measure").withColumn(  # a row a measure
        "range", F.size(F.filter(F.array_distinct("edges"), lambda e: e < F.col("number"))))
    inside = Window.partitionBy("measure", "range").orderBy("number")
    totals = placed.groupBy("measure", "range").agg(F.sum("real").alias("r"), F.sum("simulated").alias("s"))
    before = Window.partitionBy("measure").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    all_of = Window.partitionBy("measure")
    starts = totals.select("measure", "range", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in "rs"],
                           *[F.sum(c).over(all_of).alias(f"{c}_all") for c in "rs"])
    share = lambda c, name: F.try_divide(F.col(f"{c}_before") + F.sum(name).over(inside), F.col(f"{c}_all"))
    gaps = placed.join(F.broadcast(starts), ["measure", "range"]).select(  # at most RANGES rows a measure
        "measure", F.abs(share("r", "real") - share("s", "simulated")).alias("gap"))
    return gaps.groupBy("measure").agg(F.max("gap").alias("distance"))


def share_distances(counts: DataFrame) -> DataFrame:
    """For the other measures half the sum of the differences in share. They
    have few values: days of a month and roots of the tree."""
    kinds = counts.where(F.col("measure").isin(*KINDS))
    whole = kinds.groupBy("measure").agg(F.sum("real").alias("r"), F.sum("simulated").alias("s"))
    gap = F.abs(F.try_divide("real", "r") - F.try_divide("simulated", "s"))
    return kinds.join(whole, "measure").groupBy("measure").agg((F.sum(gap) / 2).alias("distance"))


def compare_sales(invoices: DataFrame, lines: DataFrame, tree: DataFrame) -> DataFrame:
    """One row a measure: known values on both sides and their distance from 0
    (alike) to 1, null where a side has none. ``tree`` is the flattened tree."""
    spark = invoices.sparkSession
    checkpoint_root(spark)
    counts = value_counts(invoices, lines, tree).checkpoint()
    rows = counts.groupBy("measure").agg(F.sum("real").alias("real_rows"), F.sum("simulated").alias("simulated_rows"))
    names = spark.createDataFrame([(m,) for m in NUMBERS + KINDS], "measure string")
    return (names.join(rows, "measure", "left").join(greatest_gaps(counts).unionByName(share_distances(counts)), "measure", "left")
            .select("measure", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("real_rows", "simulated_rows")], "distance"))
