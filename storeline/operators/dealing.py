"""Rows dealt over partitions whose number follows the table.

Spark cuts a scan by bytes and a shuffle into a set number of partitions, so on
large tables a task that sorts or keeps its rows needs ever more memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LINES = 500_000  # rows of a task that sorts sales lines
VECTORS = 100_000  # rows of a task that keeps a number for every attribute value
PARTS = 200  # with more, Spark no longer writes rows straight to their part: the writing task holds and sorts them


def parts_for(spark: SparkSession, rows: int, each: int) -> int:
    """How many partitions hold about ``each`` of ``rows`` rows: at most ``PARTS``,
    and 0 if the rows are so few that Spark's own partitions hold them."""
    parts, cores = -(-rows // each), spark.sparkContext.defaultParallelism
    return min(parts, max(PARTS, cores)) if parts > cores else 0


def spread(df: DataFrame, rows: int, each: int, *keys) -> DataFrame:
    """``df`` by ``keys`` over partitions of about ``each`` rows, if it has about
    ``rows``. Few rows stay as they are: Spark's own partitions hold them. Beyond
    ``PARTS`` partitions the partitions grow instead."""
    parts = parts_for(df.sparkSession, rows, each)
    return df.repartition(parts, *keys) if parts else df
