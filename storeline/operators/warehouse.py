"""Warehouse loading: type-1 upserts, the customer key lookup, immutable fact
appends and versioned publishing.

All run files of a load are applied as one ordered batch: for each key the
latest run's row wins and the first run is remembered, which is exactly what
applying the runs one by one would leave, without a driver-side loop over runs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeline.functions.columns import cust_type, parse_date_text
from storeline.operators.ids import assign_dense_ids
from storeline.operators.lines import distinct_lines
from storeline.sources.tables import POSITION, read_if_written

CUST1_COLUMNS = ["unique_id", "segment_id", "age", "gender", "city_category",
                 "stay_in_current_city_years", "marital_status", "visit_prob", "run_id"]
CUST2_COLUMNS = ["unique_id", "segment_id", "branch", "city", "customer_type", "gender",
                 "payment_method", "run_id"]
PRODUCT_COLUMNS = ["product_id", "category", "unit_price", "stock", "lead_days",
                   "ordering_cost", "holding_cost_per_unit", "eoq", "run_id"]
TRANSACTION_COLUMNS = ["transaction_id", "customer_id", "product_id", "unit_price", "quantity",
                       "date_purchased", "category", "run_id"]
LOOKUP_COLUMNS = ["customer_id", "cust1_id", "cust2_id", "segment_id", "run_id"]


def conform(df: DataFrame, columns: list[str], keep: tuple[str, ...] = ("run_time", POSITION)
            ) -> DataFrame:
    """Lower-case incoming names and keep the target columns in target order
    (plus ``keep`` columns used for ordering)."""
    lowered = df.toDF(*[c.lower() for c in df.columns])
    return lowered.select(*columns, *[k for k in keep if k in lowered.columns])


def _run_order_desc(df: DataFrame) -> list:
    order = [F.col("run_time").desc(), F.col("run_id").desc()]
    return order + [F.col(POSITION).desc()] if POSITION in df.columns else order


def upsert(target: DataFrame | None, batch: DataFrame, keys: list[str],
           columns: list[str]) -> DataFrame:
    """Type-1 upsert of ``batch`` (rows of one or more runs) into ``target``.

    The batch row of the greatest (run_time, run_id) per key overwrites every
    loaded column, nulls included; ``first_run_id`` (the creation audit value)
    comes from the target when the key exists, else from the batch's first run.
    Rows with a null key are left out (see :func:`null_key_rows`).
    """
    b = batch
    for k in keys:
        b = b.where(F.col(k).isNotNull())
    by_key = Window.partitionBy(*keys)
    latest = by_key.orderBy(*_run_order_desc(b))
    b = (b.withColumn("_rn", F.row_number().over(latest))
          .withColumn("first_run_id",
                      F.min_by("run_id", F.struct("run_time", "run_id")).over(by_key))
          .where("_rn = 1")
          .select(*columns, "first_run_id"))
    if target is None:
        return b
    loaded = [c for c in columns if c not in keys]
    t = target.select(*keys, *[F.col(c).alias("t_" + c) for c in loaded],
                      F.col("first_run_id").alias("t_first_run_id"))
    b = b.select(*keys, *[F.col(c).alias("b_" + c) for c in loaded],
                 F.col("first_run_id").alias("b_first_run_id"), F.lit(True).alias("_in_batch"))
    j = t.join(b, keys, "full_outer")
    in_batch = F.col("_in_batch").isNotNull()
    return j.select(*keys,
                    *[F.when(in_batch, F.col("b_" + c)).otherwise(F.col("t_" + c)).alias(c)
                      for c in loaded],
                    F.coalesce("t_first_run_id", "b_first_run_id").alias("first_run_id"))


def null_key_rows(batch: DataFrame, keys: list[str]) -> DataFrame:
    """Rows set aside by a load because a key column is null."""
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return batch.where(cond)


def source_ids(cust1: DataFrame, cust2: DataFrame) -> DataFrame:
    """Every exported (kind, source id) with its first and latest run values.

    kind_order is 1 for cust1 and 2 for cust2 so that, within one run, new
    cust1 ids are numbered before new cust2 ids.
    """
    def one(df: DataFrame, kind: int) -> DataFrame:
        by_id = Window.partitionBy("unique_id")
        latest = by_id.orderBy(*_run_order_desc(df))
        first = F.struct("run_time", "run_id")
        return (df.where(F.col("unique_id").isNotNull())
                  .withColumn("_rn", F.row_number().over(latest))
                  .withColumn("first_run_time", F.min("run_time").over(by_id))
                  .withColumn("first_run_id", F.min_by("run_id", first).over(by_id))
                  .where("_rn = 1")
                  .select(F.lit(kind).alias("kind_order"), F.col("unique_id").alias("source_id"),
                          "segment_id", "run_id", "first_run_time", "first_run_id"))
    return one(cust1, 1).unionByName(one(cust2, 2))


def extend_lookup(lookup: DataFrame | None, cust1: DataFrame, cust2: DataFrame) -> DataFrame:
    """Give new source ids the next surrogate keys; refresh known ids.

    Known ids keep ``customer_id`` and take ``segment_id``/``run_id`` from their
    latest export in the batch. New ids are numbered after the current largest
    key in order of first run, then kind (cust1 first), then id.
    """
    ids = source_ids(cust1, cust2)
    if lookup is None:
        start = F.lit(0).cast("long")
        known = None
        new = ids
    else:
        keyed = lookup.select(
            "customer_id", "segment_id", "run_id",
            F.when(F.col("cust1_id").isNotNull(), F.lit(1)).otherwise(F.lit(2)).alias("kind_order"),
            F.coalesce("cust1_id", "cust2_id").alias("source_id"))
        new = ids.join(keyed.select("kind_order", "source_id"), ["kind_order", "source_id"],
                       "left_anti")
        refreshed = keyed.alias("k").join(
            ids.select("kind_order", "source_id", F.col("segment_id").alias("n_seg"),
                       F.col("run_id").alias("n_run"), F.lit(True).alias("_seen")),
            ["kind_order", "source_id"], "left")
        known = refreshed.select(
            "customer_id", "kind_order", "source_id",
            F.when(F.col("_seen"), F.col("n_seg")).otherwise(F.col("k.segment_id")).alias("segment_id"),
            F.when(F.col("_seen"), F.col("n_run")).otherwise(F.col("k.run_id")).alias("run_id"))
        start = F.lit(lookup.agg(F.coalesce(F.max("customer_id"), F.lit(0))).first()[0]).cast("long")
    numbered = assign_dense_ids(
        new, ["first_run_time", "first_run_id", "kind_order", "source_id"], start, "customer_id")
    rows = numbered.select("customer_id", "kind_order", "source_id", "segment_id", "run_id")
    if known is not None:
        rows = known.unionByName(rows)
    return rows.select(
        "customer_id",
        F.when(F.col("kind_order") == 1, F.col("source_id")).alias("cust1_id"),
        F.when(F.col("kind_order") == 2, F.col("source_id")).alias("cust2_id"),
        "segment_id", "run_id")


def check_lookup(lookup: DataFrame) -> None:
    """Fail unless every row has exactly one source id and each is there once."""
    sides = F.col("cust1_id").isNotNull().cast("int") + F.col("cust2_id").isNotNull().cast("int")
    wrong = lookup.where(sides != 1).count()
    repeated = lookup.where(sides == 1).groupBy("cust1_id", "cust2_id").count().where("count > 1").count()
    if wrong or repeated:
        raise ValueError(f"customer lookup: {wrong} rows without exactly one source id, {repeated} source ids more than once")


def lookup_keys(lookup: DataFrame) -> DataFrame:
    """The lookup unpivoted to (kind, unique_id, customer_id) for one equi-join."""
    return lookup.select(
        F.when(F.col("cust1_id").isNotNull(), F.lit("Cust1")).otherwise(F.lit("Cust2")).alias("kind"),
        F.coalesce("cust1_id", "cust2_id").alias("unique_id"), "customer_id")


def resolve_transactions(tx: DataFrame, lookup: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Distinct lines with the source id swapped for the surrogate key.

    The customer type decides which source id a line refers to; unresolved
    lines (null id, or an id never exported for that kind) drop out. ``keep``
    names further columns of the line to carry along.
    """
    lines = (distinct_lines(tx)
             .withColumn("kind", cust_type("cust_type"))
             .where(F.col("unique_id").isNotNull()))
    # customers are few beside their lines: keeping them in a hash table saves sorting the lines
    return (lines.join(lookup_keys(lookup).hint("shuffle_hash"), ["kind", "unique_id"], "inner")
            .select("transaction_id", "customer_id", "product_id", "unit_price", "quantity",
                    parse_date_text("date_purchased").alias("date_purchased"),
                    "category", "run_id", *keep))


def append_new(target: DataFrame | None, batch: DataFrame, keys: list[str],
               null_safe: bool = False) -> DataFrame:
    """Immutable append: only batch rows whose key is not in ``target`` go in."""
    if target is None:
        return batch
    if not null_safe:
        return target.unionByName(batch.join(target.select(*keys), keys, "left_anti"))
    t = target.select(*[F.col(k).alias("_t_" + k) for k in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col("_t_" + k))
        cond = c if cond is None else cond & c
    return target.unionByName(batch.join(t, cond, "left_anti"))


def warehouse_state(cust1: DataFrame, cust2: DataFrame, products: DataFrame,
                    transactions: DataFrame, existing: dict[str, DataFrame] | None = None
                    ) -> dict[str, DataFrame]:
    """The warehouse after applying the given run files to ``existing`` tables
    (or to an empty warehouse). Lazy: nothing runs until a table is used."""
    existing = existing or {}
    c1 = upsert(existing.get("cust1"), conform(cust1, CUST1_COLUMNS), ["unique_id"], CUST1_COLUMNS)
    c2 = upsert(existing.get("cust2"), conform(cust2, CUST2_COLUMNS), ["unique_id"], CUST2_COLUMNS)
    p = upsert(existing.get("products"), conform(products, PRODUCT_COLUMNS), ["product_id"],
               PRODUCT_COLUMNS)
    lookup = extend_lookup(existing.get("customers_lookup"), cust1, cust2)
    tx = append_new(existing.get("transactions"), resolve_transactions(transactions, lookup),
                    ["transaction_id"])
    return {"cust1": c1, "cust2": c2, "products": p, "customers_lookup": lookup,
            "transactions": tx}


COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("rows", T.LongType()),
])


def publish(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> str:
    """Write every table as a new version folder, then commit them together.

    Readers only see versions listed in ``_commits``; the commit rows are
    appended after all table files are complete, so a failed load leaves the
    previous version current and nothing is ever overwritten in place.
    """
    version = uuid.uuid4().hex
    counts = []
    for name, df in tables.items():
        path = f"{root}/v={version}/{name}"
        df.write.mode("errorifexists").parquet(path)
        counts.append((name, spark.read.parquet(path).count()))
    commit = spark.createDataFrame(
        [(version, None, n, c) for n, c in counts], COMMIT_SCHEMA
    ).withColumn("committed_at", F.current_timestamp())
    commit.write.mode("append").parquet(f"{root}/_commits")
    return version


def current_version(spark: SparkSession, root: str) -> str | None:
    """The newest committed version of a published warehouse, if any."""
    commits = read_if_written(spark, COMMIT_SCHEMA, f"{root}/_commits")
    if commits is None:
        return None
    row = commits.agg(F.max_by("version", "committed_at")).first()
    return row[0] if row else None


def read_published(spark: SparkSession, root: str, name: str, version: str | None = None
                   ) -> DataFrame:
    version = version or current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no committed version under {root}")
    return spark.read.parquet(f"{root}/v={version}/{name}")


def load_report(spark: SparkSession, root: str, version: str | None = None) -> DataFrame:
    """Row counts per published table of a version."""
    version = version or current_version(spark, root)
    return (spark.read.schema(COMMIT_SCHEMA).parquet(f"{root}/_commits")
            .where(F.col("version") == version).select("table_name", "rows"))


WAREHOUSE_TABLES = ("cust1", "cust2", "products", "customers_lookup", "transactions")


def load_runs(spark: SparkSession, cust1: DataFrame, cust2: DataFrame, products: DataFrame,
              transactions: DataFrame, target: str) -> str:
    """Apply run files to the warehouse published under ``target`` (empty when
    nothing is committed yet) and publish the result as a new version.

    Loading the same runs again yields the same tables: upserts rewrite the
    same values, known source ids keep their keys and no transaction id is
    appended twice.
    """
    version = current_version(spark, target)
    existing = None
    if version is not None:
        existing = {n: read_published(spark, target, n, version) for n in WAREHOUSE_TABLES}
    state = warehouse_state(cust1, cust2, products, transactions, existing)
    return publish(spark, state, target)
