"""Declared schemas of the run files, raw sources and lookups, and readers.

Every table is read with its declared schema so a file with a drifted type
fails loudly instead of silently changing a join key's type.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

L, I, D, S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "run_transactions": _schema(
        ("transaction_id", L), ("unique_id", L), ("product_id", L), ("unit_price", D),
        ("quantity", I), ("date_purchased", S), ("category", S), ("cust_type", S),
        ("run_id", S), ("run_time", S)),
    "run_cust1": _schema(
        ("unique_id", L), ("segment_id", I), ("age", I), ("gender", S), ("city_category", S),
        ("stay_in_current_city_years", S), ("marital_status", S), ("visit_prob", D),
        ("run_id", S), ("run_time", S)),
    "run_cust2": _schema(
        ("unique_id", L), ("segment_id", I), ("branch", S), ("city", S), ("customer_type", S),
        ("gender", S), ("payment_method", S), ("run_id", S), ("run_time", S)),
    "run_products": _schema(
        ("product_id", L), ("category", S), ("unit_price", D), ("lead_days", I),
        ("ordering_cost", D), ("EOQ", D), ("stock", I), ("holding_cost_per_unit", D),
        ("run_id", S), ("run_time", S)),
    "restock_orders": _schema(
        ("order_id", L), ("product_id", L), ("placed_on", T.DateType()),
        ("arrives_on", T.DateType()), ("quantity", I), ("run_id", S)),
    "run_manifest": _schema(
        ("folder", S), ("run_id", S), ("start_sim_date", S), ("finished_sim_date", S),
        ("actual_date", T.TimestampType()), ("date_simulated", I)),
    "shopper_purchases": _schema(
        ("user_id", L), ("product_code", S), ("gender", S), ("age", S), ("occupation", I),
        ("city_category", S), ("stay_in_current_city_years", S), ("marital_status", I),
        ("product_category", I), ("purchase", D)),
    "store_invoices": _schema(
        ("invoice_id", S), ("branch", S), ("city", S), ("customer_type", S), ("gender", S),
        ("product_line", S), ("unit_price", D), ("quantity", I), ("payment_method", S),
        ("dtme", S), ("time_of_day", S), ("day_name", S), ("rating", D)),
    "catalog_listings": _schema(
        ("sku", S), ("title", S), ("categories", S), ("category_name", S), ("discount", S),
        ("final_price", D), ("rating_stars", S)),
    "product_master": _schema(("product_id", L), ("product_name", S), ("product_cost", D)),
    "category_tree": _schema(
        ("node_id", L), ("parent_id", L), ("sibling_order", I), ("cat_name", S)),
    "category_keywords": _schema(
        ("priority", I), ("main_category", S), ("sub_category", S), ("keyword", S)),
    "saved_customers": _schema(
        ("unique_id", L), ("cust_type", S), ("budget", D),
        ("purchase_history", T.ArrayType(_schema(("category", S), ("purchases", T.ArrayType(_schema(
            ("product_id", L), ("unit_price", D), ("quantity", I), ("date_purchased", S))))))),
        ("run_id", S), ("run_time", S)),
    "customer_deletions": _schema(
        ("deletion_id", L), ("cust_type", S), ("unique_id", L), ("deleted_on", T.DateType())),
    "id_registry": _schema(("entity", S), ("seed", L), ("next_value", L)),
}

RUN_TABLES = ("run_transactions", "run_cust1", "run_cust2", "run_products")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_if_written(spark: SparkSession, schema: T.StructType | str, path: str) -> DataFrame | None:
    """The Parquet files at ``path``, or None if nothing was ever written there.
    Any other failure to read is an error, not an empty table."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


POSITION = "_pos"


def read_table(spark: SparkSession, root: str, name: str, position: bool = False) -> DataFrame:
    """Read one table of a data folder with its declared schema (when it has one).

    With ``position`` a ``_pos`` column (file path, row index) records each
    row's stored position; operators that pick one row among equal keys use it
    to prefer the earlier written row, so ties resolve the same way on every
    run and every cluster.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    df = reader.parquet(table_path(root, name))
    if position:
        df = df.withColumn(POSITION, F.struct(F.col("_metadata.file_name").alias("file"),
                                              F.col("_metadata.row_index").alias("row")))
    return df


class Tables:
    """Lazy access to the tables of one data folder: ``Tables(spark, root).run_cust1``.

    Run tables carry their stored position (see :func:`read_table`).
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name, position=name in RUN_TABLES)
