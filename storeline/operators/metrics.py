"""Sales metrics over distinct transaction lines.

Every aggregate here is grouped by a low-cardinality key (customer, product,
day, month, category) and uses partial (map-side) aggregation, so a customer
or product holding a large share of lines is reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeline.functions.columns import cust_type


def customer_spend(lines: DataFrame) -> DataFrame:
    """Value, line count and units per (cust_type, unique_id) over all time."""
    return (lines.where(F.col("unique_id").isNotNull())
            .groupBy("cust_type", "unique_id")
            .agg(F.coalesce(F.sum("value"), F.lit(0.0)).alias("purchase_value"),
                 F.count(F.lit(1)).alias("purchase_count"),
                 F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units")))


def customer_lifetime_value(lines: DataFrame, as_of: str) -> DataFrame:
    """Revenue to date, orders, units and first/last purchase per customer."""
    return (lines.where(F.col("unique_id").isNotNull()
                        & (F.col("purchase_date") <= F.lit(as_of).cast("date")))
            .groupBy("cust_type", "unique_id")
            .agg(F.sum("value").alias("revenue"),
                 F.count_distinct("transaction_id").alias("orders"),
                 F.sum("quantity").cast("long").alias("units"),
                 F.min("purchase_date").alias("first_purchase"),
                 F.max("purchase_date").alias("last_purchase")))


def average_order_value(lines: DataFrame) -> DataFrame:
    """Revenue over distinct transactions per calendar month."""
    monthly = (lines.where(F.col("purchase_date").isNotNull())
               .groupBy(F.trunc("purchase_date", "month").alias("month"))
               .agg(F.sum("value").alias("revenue"),
                    F.count_distinct("transaction_id").alias("orders")))
    return monthly.withColumn("aov", F.try_divide("revenue", "orders"))


def category_spend(lines: DataFrame) -> DataFrame:
    """Revenue and share of the month's revenue per category and month."""
    per = (lines.where(F.col("purchase_date").isNotNull())
           .groupBy(F.trunc("purchase_date", "month").alias("month"),
                    F.lower(F.trim("category")).alias("category"))
           .agg(F.coalesce(F.sum("value"), F.lit(0.0)).alias("revenue")))
    month_total = F.sum("revenue").over(Window.partitionBy("month"))
    return per.withColumn(
        "share", F.when(month_total == 0, F.lit(None).cast("double"))
        .otherwise(F.col("revenue") / month_total))


def line_revenue_cost(lines: DataFrame, master: DataFrame) -> DataFrame:
    """Each line with revenue and cost from the product master (left join)."""
    costs = master.where(F.col("product_id").isNotNull()).dropDuplicates(["product_id"]) \
        .select("product_id", "product_cost")
    return (lines.join(costs, "product_id", "left")
            .select("transaction_id", "product_id", "quantity",
                    (F.col("quantity") * F.col("unit_price")).alias("revenue"),
                    (F.col("quantity") * F.col("product_cost")).alias("cost")))


def calendar(dates: DataFrame, col: str = "d", out: str = "day") -> DataFrame:
    """Every day from the smallest to the largest date in ``dates[col]``.

    Only the two bounds are aggregated; the day rows are generated by one
    ``sequence`` explode, so the calendar never touches the fact rows again.
    """
    bounds = dates.agg(F.min(col).alias("lo"), F.max(col).alias("hi"))
    return (bounds.where(F.col("lo").isNotNull())
            .select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 day"))).alias(out)))


def product_daily_sales(lines: DataFrame, product_ids: DataFrame) -> DataFrame:
    """Revenue per product and day over the full calendar, zero on idle days.

    The product x day grid is built from the distinct products and the
    calendar and then left-joined to the (product, day) aggregate, so the grid
    grows with products x days, not with lines.
    """
    dated = lines.where(F.col("purchase_date").isNotNull())
    cal = calendar(dated.select(F.col("purchase_date").alias("d")), out="sale_date")
    daily = (dated.where(F.col("product_id").isNotNull())
             .groupBy("product_id", F.col("purchase_date").alias("sale_date"))
             .agg(F.sum("value").alias("rev")))
    grid = product_ids.crossJoin(F.broadcast(cal))
    joined = grid.join(daily, ["product_id", "sale_date"], "left") \
        .withColumn("revenue", F.coalesce("rev", F.lit(0.0)))
    lifetime = F.sum("revenue").over(Window.partitionBy("product_id"))
    return joined.select("product_id", "sale_date", "revenue",
                         lifetime.alias("lifetime_revenue"))


def daily_kpi_report(lines: DataFrame, cust1: DataFrame, cust2: DataFrame,
                     products: DataFrame) -> DataFrame:
    """One row per calendar day: sales per customer type, average purchase per
    type, cumulative sales and population sizes.

    The average purchase of a type is the sum over that day's buyers of their
    mean line value, divided by the number of customers of the type.
    """
    dated = lines.where(F.col("purchase_date").isNotNull())
    cal = calendar(dated.select(F.col("purchase_date").alias("d")), out="current_date")
    pops = (cust1.where(F.col("unique_id").isNotNull())
            .agg(F.count_distinct("unique_id").alias("total_cust1"))
            .crossJoin(cust2.where(F.col("unique_id").isNotNull())
                       .agg(F.count_distinct("unique_id").alias("total_cust2")))
            .crossJoin(products.where(F.col("product_id").isNotNull())
                       .agg(F.count_distinct("product_id").alias("total_products"))))
    day_sales = (dated.groupBy(F.col("purchase_date").alias("current_date"))
                 .agg(F.coalesce(F.sum("value"), F.lit(0.0)).alias("day_total"),
                      F.sum(F.col("value").cast("decimal(38,6)")).alias("day_exact"),
                      F.coalesce(F.sum(F.when(F.col("cust_type") == "Cust1", F.col("value"))),
                                 F.lit(0.0)).alias("cust1_sales"),
                      F.coalesce(F.sum(F.when(F.col("cust_type") == "Cust2", F.col("value"))),
                                 F.lit(0.0)).alias("cust2_sales")))
    buyer_means = (dated.where(F.col("value").isNotNull()
                               & F.col("cust_type").isin("Cust1", "Cust2")
                               & F.col("unique_id").isNotNull())
                   .groupBy(F.col("purchase_date").alias("current_date"), "cust_type", "unique_id")
                   .agg(F.avg("value").alias("mean_value"))
                   .groupBy("current_date")
                   .agg(F.sum(F.when(F.col("cust_type") == "Cust1", F.col("mean_value")))
                        .alias("mean_sum1"),
                        F.sum(F.when(F.col("cust_type") == "Cust2", F.col("mean_value")))
                        .alias("mean_sum2")))
    w = Window.orderBy("current_date")
    report = (cal.join(day_sales, "current_date", "left")
              .join(buyer_means, "current_date", "left")
              .crossJoin(F.broadcast(pops)))
    zero = F.lit(0.0)
    return report.select(
        F.row_number().over(w).cast("int").alias("step"),
        "current_date",
        F.sum(F.coalesce("day_total", zero)).over(w.rowsBetween(Window.unboundedPreceding, 0))
        .alias("total_cumulative_sales"),
        F.coalesce("cust1_sales", zero).alias("cust1_sales"),
        F.coalesce(F.try_divide("mean_sum1", "total_cust1"), zero).alias("avg_purchase_cust1"),
        F.coalesce("cust2_sales", zero).alias("cust2_sales"),
        F.coalesce(F.try_divide("mean_sum2", "total_cust2"), zero).alias("avg_purchase_cust2"),
        # truncated from an exact decimal sum, so the cut never depends on
        # the order floating-point partial sums were added in
        F.coalesce(F.col("day_exact"), F.lit(0)).cast("long").alias("total_daily_purchase"),
        "total_cust1", "total_cust2", "total_products")


def period_summary(lines: DataFrame, cust1: DataFrame, cust2: DataFrame) -> DataFrame:
    """One row over the whole sales period."""
    dated = lines.where(F.col("purchase_date").isNotNull())
    agg = dated.agg(
        F.min("purchase_date").alias("first_date"), F.max("purchase_date").alias("last_date"),
        F.sum(F.when(F.col("cust_type") == "Cust1", F.col("value"))).alias("cust1_sales"),
        F.sum(F.when(F.col("cust_type") == "Cust2", F.col("value"))).alias("cust2_sales"),
        F.sum("value").alias("all_sales"),
        F.sum("quantity").cast("long").alias("units"))
    c1 = cust1.where(F.col("unique_id").isNotNull()).agg(
        F.count_distinct("unique_id").alias("cust1_customers"))
    c2 = cust2.where(F.col("unique_id").isNotNull()).agg(
        F.count_distinct("unique_id").alias("cust2_customers"))
    days = F.coalesce(F.datediff("last_date", "first_date") + 1, F.lit(0)).cast("int")
    return agg.crossJoin(c1).crossJoin(c2).select(
        days.alias("days"), "first_date", "last_date", "cust1_customers", "cust2_customers",
        "cust1_sales", "cust2_sales", "units",
        F.when(days > 0, F.col("all_sales") / days).alias("mean_daily_sales"))


def rows_since(report: DataFrame, cursor: int, step_col: str = "step") -> DataFrame:
    """Report rows past a client's cursor, one per step."""
    return report.where(F.col(step_col) > cursor).dropDuplicates([step_col])
