"""Sales and KPI jobs over the run files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.operators import metrics as m
from storeline.operators.lines import prepared_lines
from storeline.session import scratch_path
from storeline.operators.reexports import restated_daily_sales
from storeline.operators.taxonomy import flatten_tree
from storeline.operators.validation import compare_sales
from storeline.sources.tables import POSITION, Tables


def _lines(spark: SparkSession, root: str, trim_other_types: bool = True) -> DataFrame:
    return prepared_lines(Tables(spark, root).run_transactions, trim_other_types)


def customer_spend(spark: SparkSession, root: str) -> DataFrame:
    return m.customer_spend(_lines(spark, root, trim_other_types=False))


def customer_lifetime_value(spark: SparkSession, root: str, as_of: str = "2026-01-01"
                            ) -> DataFrame:
    return m.customer_lifetime_value(_lines(spark, root), as_of)


def average_order_value(spark: SparkSession, root: str) -> DataFrame:
    return m.average_order_value(_lines(spark, root))


def category_spend(spark: SparkSession, root: str) -> DataFrame:
    return m.category_spend(_lines(spark, root))


def line_revenue_cost(spark: SparkSession, root: str) -> DataFrame:
    return m.line_revenue_cost(_lines(spark, root), Tables(spark, root).product_master)


def product_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    products = (Tables(spark, root).run_products.select("product_id")
                .where(F.col("product_id").isNotNull()).distinct())
    return m.product_daily_sales(_lines(spark, root), products)


def _kpi(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return m.daily_kpi_report(_lines(spark, root), t.run_cust1, t.run_cust2, t.run_products)


def daily_kpi_report(spark: SparkSession, root: str) -> DataFrame:
    """The daily report, written as a date-keyed table and read back."""
    path = scratch_path(spark, "daily_kpi_report")
    _kpi(spark, root).write.parquet(path)
    return spark.read.parquet(path)


def period_summary(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return m.period_summary(_lines(spark, root), t.run_cust1, t.run_cust2)


def metrics_since(spark: SparkSession, root: str, cursor: int = 0) -> DataFrame:
    return m.rows_since(_kpi(spark, root), cursor).select(
        "step", "current_date", "total_cumulative_sales", "total_daily_purchase")


def restate_reexported_sales(spark: SparkSession, root: str) -> DataFrame:
    """Daily sales with and without purchases that resumed runs exported again."""
    return restated_daily_sales(Tables(spark, root).run_transactions)


def validate_simulated_sales(spark: SparkSession, root: str) -> DataFrame:
    """How far the simulated online-store sales are from the real invoices."""
    t = Tables(spark, root)
    return compare_sales(t.store_invoices, t.run_transactions.drop(POSITION), flatten_tree(t.category_tree))
