"""Data-quality jobs over the run files and raw inputs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.functions.columns import cust_type
from storeline.operators import quality as q
from storeline.sources.tables import Tables, read_table

AS_OF = "2026-01-01T00:00:00"

# Longest allowed string lengths of the warehouse columns, per run table.
MAX_LENGTHS = {
    "run_cust1": {"gender": 10, "city_category": 20, "stay_in_current_city_years": 10,
                  "marital_status": 10, "run_id": 20},
    "run_cust2": {"branch": 50, "city": 50, "customer_type": 20, "gender": 10,
                  "payment_method": 20, "run_id": 20},
    "run_products": {"category": 100, "run_id": 20},
}
REQUIRED = {"run_cust1": ["unique_id"], "run_cust2": ["unique_id"],
            "run_products": ["category", "unit_price"]}

INPUT_TABLES = ("run_transactions", "run_cust1", "run_cust2", "run_products", "restock_orders",
                "run_manifest", "shopper_purchases", "store_invoices", "catalog_listings",
                "product_master", "category_tree", "category_keywords")


def check_keys(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reduce(DataFrame.unionByName, [
        q.key_report("run_transactions", t.run_transactions, ["transaction_id"]),
        q.key_report("run_cust1", t.run_cust1, ["unique_id", "run_id"]),
        q.key_report("run_cust2", t.run_cust2, ["unique_id", "run_id"]),
        q.key_report("run_products", t.run_products, ["product_id", "run_id"]),
        q.key_report("restock_orders", t.restock_orders, ["order_id"]),
    ])


def check_references(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    products = t.run_products.select("product_id")
    tx = t.run_transactions.withColumn("kind", cust_type("cust_type"))
    parents = (t.run_cust1.select(F.lit("Cust1").alias("kind"), "unique_id")
               .unionByName(t.run_cust2.select(F.lit("Cust2").alias("kind"), "unique_id")))
    return reduce(DataFrame.unionByName, [
        q.orphan_report("transactions_product", tx, products, ["product_id"]),
        q.orphan_report("transactions_customer", tx, parents, ["kind", "unique_id"]),
        q.orphan_report("orders_product", t.restock_orders, products, ["product_id"]),
        q.orphan_report("master_product", t.product_master, products, ["product_id"]),
    ])


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reduce(DataFrame.unionByName, [
        q.rule_report(name, getattr(t, name), REQUIRED[name], MAX_LENGTHS[name])
        for name in ("run_cust1", "run_cust2", "run_products")])


def source_freshness(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return q.freshness({n: getattr(t, n) for n in
                        ("run_transactions", "run_cust1", "run_cust2", "run_products")}, as_of)


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    return q.table_counts(spark, {n: (lambda n=n: read_table(spark, root, n))
                                  for n in INPUT_TABLES})
