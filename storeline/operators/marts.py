"""Star schema over the loaded warehouse: staging views, dimensions, the order
fact with its incremental growth, the date spine and the schema tests."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeline.functions.columns import date_key
from storeline.operators.quality import key_report
from storeline.operators.warehouse import append_new

FACT_KEY = ["date_key", "customer_id", "product_id", "transaction_id"]
FACT_COLUMNS = ["date_key", "customer_id", "segment_id", "product_id", "transaction_id",
                "quantity", "unit_price", "category"]


def stage_customers(df: DataFrame) -> DataFrame:
    return df.where(F.col("unique_id").isNotNull()).withColumnRenamed(
        "first_run_id", "signup_run_id")


def stage_lookup(df: DataFrame) -> DataFrame:
    return df.where(F.col("cust1_id").isNotNull() | F.col("cust2_id").isNotNull())


def stage_products(df: DataFrame) -> DataFrame:
    return df.where(F.col("product_id").isNotNull()).drop("run_id")


def stage_transactions(df: DataFrame) -> DataFrame:
    return (df.where(F.col("transaction_id").isNotNull() & F.col("customer_id").isNotNull())
            .withColumn("total_amount", F.col("unit_price") * F.col("quantity")))


def dim_customers(lookup: DataFrame, c1: DataFrame, c2: DataFrame) -> DataFrame:
    one = c1.select(F.col("unique_id").alias("cust1_id"), F.lit(True).alias("_m1"),
                    F.col("signup_run_id").alias("_s1"))
    two = c2.select(F.col("unique_id").alias("cust2_id"), F.lit(True).alias("_m2"),
                    F.col("signup_run_id").alias("_s2"))
    j = lookup.join(one, "cust1_id", "left").join(two, "cust2_id", "left")
    return j.select("customer_id", "cust1_id", "cust2_id", "segment_id",
                    F.when(F.col("_m1"), F.lit("cust1")).otherwise(F.lit("cust2"))
                    .alias("source_system"),
                    F.coalesce("_s1", "_s2").alias("signup_run_id"),
                    F.current_timestamp().alias("record_loaded_at"))


def dim_cust1_ext(c1: DataFrame, lookup: DataFrame) -> DataFrame:
    return lookup.select("customer_id", F.col("cust1_id").alias("unique_id")).join(
        c1.drop("segment_id", "run_id"), "unique_id")


def dim_cust2_ext(c2: DataFrame, lookup: DataFrame) -> DataFrame:
    return lookup.select("customer_id", F.col("cust2_id").alias("unique_id")).join(
        c2.drop("segment_id", "run_id"), "unique_id")


def dim_products(products: DataFrame) -> DataFrame:
    return products.select("product_id", "category", "unit_price", "stock", "lead_days",
                           "ordering_cost", "holding_cost_per_unit", "eoq")


def dim_date(tx: DataFrame, start: str, end: str | None = None) -> DataFrame:
    """One row per day from ``start`` to the day of the latest transaction, or to
    before ``end``."""
    first = F.lit(start).cast("date")
    last = F.max("date_purchased") if end is None else F.date_sub(F.lit(end).cast("date"), 1)
    span = tx.agg(last.alias("last")) if end is None else tx.sparkSession.range(1).select(last.alias("last"))
    days = span.where(F.col("last") >= first).select(F.explode(F.sequence(first, "last", F.expr("interval 1 day"))).alias("real_date"))
    return days.select(
        "real_date", date_key("real_date").alias("date_key"), F.year("real_date").alias("year"),
        F.month("real_date").alias("month"), F.dayofmonth("real_date").alias("day"),
        F.rpad(F.date_format("real_date", "EEEE"), 9, " ").alias("weekday_name"))


def fct_order(tx: DataFrame, dim_cust: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per staged transaction whose customer is in the dimension, with
    further columns of the transaction named by ``keep``."""
    return (stage_transactions(tx)
            .join(dim_cust.select("customer_id", "segment_id").hint("shuffle_hash"), "customer_id")
            .select(date_key("date_purchased").alias("date_key"), "customer_id", "segment_id",
                    "product_id", "transaction_id", "quantity", "unit_price", "category", *keep))


def fct_order_incremental(existing: DataFrame | None, source: DataFrame,
                          full_refresh: bool = False) -> DataFrame:
    """Append source rows whose fact key is not yet present (null-safe)."""
    if full_refresh or existing is None:
        return source.select(*FACT_COLUMNS)
    return append_new(existing.select(*FACT_COLUMNS), source.select(*FACT_COLUMNS), FACT_KEY,
                      null_safe=True)


def schema_tests(marts: dict[str, DataFrame]) -> DataFrame:
    """Unique and not-null key tests of every dimension and the fact, plus the
    type of dim_date.real_date. One row per test with its failure count."""
    keys = {"dim_customers": ["customer_id"], "dim_cust1_ext": ["customer_id"],
            "dim_cust2_ext": ["customer_id"], "dim_products": ["product_id"],
            "dim_date": ["date_key"], "fct_order": ["transaction_id"]}
    rows = []
    for name, k in keys.items():
        r = key_report(name, marts[name], k)
        rows.append(r.select("table_name", F.lit("unique").alias("test"),
                             F.col("duplicate_keys").alias("failures")))
        rows.append(r.select("table_name", F.lit("not_null").alias("test"),
                             F.col("null_keys").alias("failures")))
    is_date = dict(marts["dim_date"].dtypes).get("real_date") == "date"
    spark = marts["dim_date"].sparkSession
    rows.append(spark.range(1).select(F.lit("dim_date").alias("table_name"),
                                      F.lit("real_date_is_date").alias("test"),
                                      F.lit(0 if is_date else 1).cast("long").alias("failures")))
    return reduce(DataFrame.unionByName, rows)


def build_marts(spark: SparkSession, wh: dict[str, DataFrame], date_end: str | None = None,
                date_start: str = "2023-01-01") -> dict[str, DataFrame]:
    c1 = stage_customers(wh["cust1"])
    c2 = stage_customers(wh["cust2"])
    lookup = stage_lookup(wh["customers_lookup"])
    dc = dim_customers(lookup, c1, c2)
    return {
        "dim_customers": dc,
        "dim_cust1_ext": dim_cust1_ext(c1, lookup),
        "dim_cust2_ext": dim_cust2_ext(c2, lookup),
        "dim_products": dim_products(stage_products(wh["products"])),
        "dim_date": dim_date(wh["transactions"], date_start, date_end),
        "fct_order": fct_order(wh["transactions"], dc),
    }


def segment_changes(exports: DataFrame, keys: list[str], order: str) -> DataFrame:
    """(keys..., changes): the segments a customer has had, each with the run
    ordinal from which it held, oldest first.

    ``exports`` has one row per export with its ``run_ord`` and ``segment_id``;
    of several in one run the last by ``order`` counts. Only changes are kept,
    so the list stays short however many runs exported the customer.
    """
    rows = F.array_sort(F.collect_list(F.struct("run_ord", order, "segment_id")))
    packed = exports.groupBy(*keys).agg(rows.alias("changes"))
    return packed.withColumn("changes", F.transform(
        F.filter("changes", lambda x, i: (i == 0) | ~x.segment_id.eqNullSafe(F.get("changes", i - 1).segment_id)),
        lambda x: F.struct(x.run_ord.alias("run_ord"), x.segment_id.alias("segment_id"))))


def segment_at_add(fact: DataFrame, changes: DataFrame) -> DataFrame:
    """Segment of each fact row as of the run in which the row was first added.

    ``fact`` carries ``run_ord``, the run ordinal of the line's earliest export;
    ``changes`` has each customer's :func:`segment_changes`. The row enters the
    fact once both the line and its customer were loaded, so at the later of the
    line's run and the customer's first; its segment is the customer's latest
    export up to that run.
    """
    added = F.greatest(F.col("run_ord"), F.col("changes")[0].run_ord)
    until = F.filter("changes", lambda x: x.run_ord <= added)
    return (fact.join(changes, "customer_id")
            .withColumn("segment_id", F.element_at(until, -1).segment_id).select(*FACT_COLUMNS))


def run_ordinals(*frames: DataFrame) -> DataFrame:
    """(run_time, run_id, run_ord) over all runs of the given frames, in run order.

    Runs are few (one per simulated period), so the ordering window runs over
    the distinct runs only.
    """
    runs = reduce(DataFrame.unionByName, [f.select("run_time", "run_id") for f in frames]).distinct()
    return runs.withColumn("run_ord", F.dense_rank().over(Window.orderBy("run_time", "run_id")))
