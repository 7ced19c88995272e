"""What became of every exported sales line when it was loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeline.functions.columns import clean_label, order_value
from storeline.operators.dealing import LINES, spread


def load_outcomes(tx: DataFrame, cust1: DataFrame, cust2: DataFrame) -> DataFrame:
    """Every row of ``tx`` with its ``outcome``: ``no_customer`` has no customer
    id, ``unknown_customer`` one that no run exported, ``loaded`` is the row that
    counts for its transaction and ``repeated`` any other of it."""
    known = (cust1.select(F.lit("cust1").alias("_kind"), F.col("unique_id").alias("_id"))
             .unionByName(cust2.select(F.lit("cust2").alias("_kind"), F.col("unique_id").alias("_id")))
             .where("_id is not null").distinct())
    rows = tx.join(known, (clean_label("cust_type") == F.col("_kind")) & (F.col("unique_id") == F.col("_id")), "left")
    rows = spread(rows, tx.count(), LINES, "transaction_id")
    found = F.col("_id").isNotNull()
    first = Window.partitionBy("transaction_id", found).orderBy("run_time", "run_id", order_value().desc_nulls_last())
    return (rows.withColumn("_n", F.row_number().over(first))
            .withColumn("outcome", F.when(F.col("unique_id").isNull(), "no_customer").when(~found, "unknown_customer")
                        .when(F.col("_n") == 1, "loaded").otherwise("repeated"))
            .drop("_n", "_kind", "_id"))


def outcomes_by_run(rows: DataFrame) -> DataFrame:
    """Lines and revenue of each run and outcome."""
    return rows.groupBy("run_id", "outcome").agg(F.count("*").alias("lines"), F.coalesce(F.sum(order_value()), F.lit(0.0)).alias("revenue"))
