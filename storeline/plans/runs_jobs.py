"""Run output, checkpoint manifest and snapshot jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeline.operators.lines import latest_rows
from storeline.operators.history import flatten_history
from storeline.session import scratch_path
from storeline.sources import runs, snapshots
from storeline.sources.tables import POSITION, RUN_TABLES, SCHEMAS, Tables


def resume_point(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.resume_point(Tables(spark, root).run_manifest)


def snapshot_retention(spark: SparkSession, root: str, keep_last: int = 5) -> DataFrame:
    return snapshots.retention_plan(Tables(spark, root).run_manifest, keep_last)


def same_day_run_append(spark: SparkSession, root: str) -> DataFrame:
    """Each run date's transactions file after same-day appends.

    All run tables are written under ``run_time=/run_id=`` folders; the
    transactions day file goes under its day's last run id and is read back.
    """
    t = Tables(spark, root)
    out = scratch_path(spark, "runs")
    for name in ("run_cust1", "run_cust2", "run_products"):
        runs.write_run(getattr(t, name).drop(POSITION), out, name)
    days = runs.same_day_append(t.run_transactions.drop(POSITION))
    runs.write_run(days, out, "transactions", run_col="last_run_id")
    schema = T.StructType([f for f in SCHEMAS["run_transactions"].fields
                           if f.name != "run_time"])
    back = runs.read_run_table(spark, out, "transactions", schema, run_col="last_run_id")
    return back.select("run_time", "transaction_id", "unique_id", "product_id", "quantity",
                       "run_id", "last_run_id")


def run_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue of run output files, newest first.

    The run tables are written as run output (one folder per run date and run
    id), their files listed without reading contents, and each run tagged with
    the checkpoint folder of its manifest line.
    """
    t = Tables(spark, root)
    out = scratch_path(spark, "run_output")
    for name in RUN_TABLES:
        runs.write_run(getattr(t, name).drop(POSITION), out, name)
    files = runs.list_run_files(spark, out)
    folders = t.run_manifest.select("run_id", "folder").dropDuplicates(["run_id"])
    return (files.join(folders, "run_id", "left")
            .select("run_id", "run_time", "table_name", "size", "size_bytes", "folder")
            .orderBy(F.col("run_time").desc(), F.col("run_id").desc(), "table_name"))


SNAPSHOT_COLUMNS = {
    "cust1": ["unique_id", "segment_id", "age", "gender", "city_category",
              "stay_in_current_city_years", "marital_status", "visit_prob", "run_id"],
    "cust2": ["unique_id", "segment_id", "branch", "city", "customer_type", "gender",
              "payment_method", "run_id"],
    "product": ["product_id", "category", "unit_price", "lead_days", "ordering_cost", "EOQ",
                "stock", "holding_cost_per_unit", "run_id"],
}


def _snapshot_schema() -> T.StructType:
    fields: dict[str, T.DataType] = {"type": T.StringType()}
    for tag, table in (("cust1", "run_cust1"), ("cust2", "run_cust2"), ("product", "run_products")):
        types = {f.name: f.dataType for f in SCHEMAS[table].fields}
        for c in SNAPSHOT_COLUMNS[tag]:
            fields.setdefault(c, types[c])
    return T.StructType([T.StructField(n, t) for n, t in fields.items()])


def snapshot_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write the latest customer and product state as one tagged gzip JSON
    Lines snapshot, read it back split by type, and report per type how many
    rows were written, read, and differ (0 when the round trip is lossless)."""
    t = Tables(spark, root)
    state = {
        "cust1": latest_rows(t.run_cust1, ["unique_id"]).select(*SNAPSHOT_COLUMNS["cust1"]),
        "cust2": latest_rows(t.run_cust2, ["unique_id"]).select(*SNAPSHOT_COLUMNS["cust2"]),
        "product": latest_rows(t.run_products, ["product_id"]).select(*SNAPSHOT_COLUMNS["product"]),
    }
    path = scratch_path(spark, "snapshot")
    snapshots.write_snapshot(snapshots.tagged_union(state), path)
    back = snapshots.split_by_type(snapshots.read_snapshot(spark, path, _snapshot_schema()),
                                   SNAPSHOT_COLUMNS)
    rows = []
    for tag, df in state.items():
        r = back[tag]
        diff = df.exceptAll(r).union(r.exceptAll(df))
        rows.append(df.agg(F.count(F.lit(1)).alias("written"))
                    .crossJoin(r.agg(F.count(F.lit(1)).alias("read")))
                    .crossJoin(diff.agg(F.count(F.lit(1)).alias("mismatched")))
                    .select(F.lit(tag).alias("type"), "written", "read", "mismatched"))
    return reduce(DataFrame.unionByName, rows)


def reconcile_ids(spark: SparkSession, root: str) -> DataFrame:
    """Check each entity's ids in the run files against the id registry.

    The registry is right when the distinct ids from its seed on number exactly
    ``next_value - seed``: every id was issued and none twice or beyond. A stopped
    run leaves it ahead of the files, or behind them; then the next run would
    skip ids or issue some again.
    """
    t = Tables(spark, root)
    ids = {"Cust1": t.run_cust1.select(F.col("unique_id").alias("id")),
           "Cust2": t.run_cust2.select(F.col("unique_id").alias("id")),
           "Product": t.run_products.select(F.col("product_id").alias("id")),
           "Transaction": t.run_transactions.select(F.col("transaction_id").alias("id"))}
    issued = reduce(DataFrame.unionByName, [df.select(F.lit(entity).alias("entity"), "id") for entity, df in ids.items()])
    issued = issued.where("id is not null").distinct().join(F.broadcast(t.id_registry), "entity")  # a few ranges
    counts = issued.groupBy("entity", "seed", "next_value").agg(
        F.count_if(F.expr("id >= seed")).alias("ids"), F.count_if(F.expr("id >= next_value")).alias("ids_beyond"), F.max("id").alias("largest_id"))
    found = t.id_registry.join(counts, ["entity", "seed", "next_value"], "left").fillna(0, ["ids", "ids_beyond"])
    expected = F.col("next_value") - F.col("seed")
    return found.select("entity", "seed", "next_value", expected.alias("expected"), "ids", "ids_beyond", "largest_id",
                        ((F.col("ids") == expected) & (F.col("ids_beyond") == 0)).alias("consistent"))


def flatten_purchase_history(spark: SparkSession, root: str) -> DataFrame:
    """Every purchase in the customers' saved histories as a flat row."""
    return flatten_history(Tables(spark, root).saved_customers.drop("budget", "run_time"))
