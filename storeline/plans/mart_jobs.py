"""Star schema jobs: build the marts from the loaded warehouse, grow the order
fact run by run, and report from the fact."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.operators import marts
from storeline.operators import warehouse as wh
from storeline.session import scratch_path
from storeline.sources.tables import POSITION, Tables

LOG = logging.getLogger(__name__)


def _warehouse(t: Tables) -> dict[str, DataFrame]:
    return wh.warehouse_state(t.run_cust1, t.run_cust2, t.run_products, t.run_transactions)


def _loaded(spark: SparkSession, t: Tables) -> dict[str, DataFrame]:
    """Load the warehouse once (published files), so each mart reads stored
    tables instead of recomputing the load."""
    state = _warehouse(t)
    target = scratch_path(spark, "warehouse")
    version = wh.publish(spark, state, target)
    return {n: wh.read_published(spark, target, n, version) for n in state}


def _fct(spark: SparkSession, t: Tables) -> DataFrame:
    return marts.build_marts(spark, _warehouse(t))["fct_order"]


def build_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Write every mart, run the schema tests and return fct_order. Failing tests
    are logged as warnings; all results are written beside the marts."""
    t = Tables(spark, root)
    out = scratch_path(spark, "marts")
    built = marts.build_marts(spark, _loaded(spark, t))
    for name, df in built.items():
        df.write.parquet(f"{out}/{name}")
    written = {name: spark.read.parquet(f"{out}/{name}") for name in built}
    marts.schema_tests(written).write.parquet(f"{out}/_tests")
    for r in spark.read.parquet(f"{out}/_tests").where("failures > 0").collect():
        LOG.warning("%s fails its test %s: %s rows", r.table_name, r.test, r.failures)
    return written["fct_order"]


def star_schema_tests(spark: SparkSession, root: str) -> DataFrame:
    """Failing schema tests of a fresh build (empty when all pass)."""
    t = Tables(spark, root)
    built = marts.build_marts(spark, _warehouse(t))
    return marts.schema_tests(built).where(F.col("failures") > 0)


def fct_order_incremental(spark: SparkSession, root: str, existing: DataFrame | None = None,
                          full_refresh: bool = False) -> DataFrame:
    """The order fact grown run by run, added to ``existing`` rows if there are
    some. ``full_refresh`` builds all of it again, with present segments.

    Each row is added in the first run after which both its line and its
    customer are loaded, and keeps the segment its customer had then. The
    per-run replay is expressed as one plan over run ordinals instead of a
    loop of loads.
    """
    t = Tables(spark, root)
    state = _warehouse(t)
    built = marts.build_marts(spark, state)
    if full_refresh:
        return built["fct_order"]
    runs = F.broadcast(marts.run_ordinals(t.run_transactions, t.run_cust1, t.run_cust2))
    lookup = state["customers_lookup"]
    # lines carry their run through the joins, so that they are sorted by id only once
    lines = wh.resolve_transactions(t.run_transactions, lookup, keep=("run_time",))
    fact = marts.fct_order(lines, built["dim_customers"], keep=("run_time", "run_id")).join(runs, ["run_time", "run_id"])
    columns = ["unique_id", "segment_id", "run_time", "run_id", POSITION]
    exports = (t.run_cust1.select(F.lit("Cust1").alias("kind"), *columns)
               .unionByName(t.run_cust2.select(F.lit("Cust2").alias("kind"), *columns))
               .where(F.col("unique_id").isNotNull()).join(runs, ["run_time", "run_id"]))
    changes = marts.segment_changes(exports, ["kind", "unique_id"], POSITION)
    changes = changes.join(wh.lookup_keys(lookup), ["kind", "unique_id"]).select("customer_id", "changes")
    return marts.fct_order_incremental(existing, marts.segment_at_add(fact, changes))


def segment_category_revenue(spark: SparkSession, root: str) -> DataFrame:
    fact = _fct(spark, Tables(spark, root)).where(F.col("date_key").isNotNull())
    month = F.to_date(F.format_string("%d", (F.col("date_key") / 100).cast("int") * 100 + 1),
                      "yyyyMMdd")
    return (fact.groupBy("segment_id", month.alias("month"),
                         F.lower(F.trim("category")).alias("category"))
            .agg(F.sum(F.col("unit_price") * F.col("quantity")).alias("revenue"),
                 F.count_distinct("transaction_id").alias("orders"),
                 F.count_distinct("customer_id").alias("customers")))
