"""Run-partitioned output: write run tables under ``run_time=/run_id=`` folders,
read the newest run back with partition pruning, and catalogue run files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_run(df: DataFrame, root: str, table: str, fmt: str = "parquet",
              run_col: str = "run_id", mode: str = "append") -> None:
    """Write one table of one or more runs under ``root/table/run_time=../run_id=..``.

    ``run_col`` names the column used for the run folder (a day file named by
    the day's last run uses ``last_run_id``).
    """
    (df.write.mode(mode).format(fmt).option("header", "true")
       .partitionBy("run_time", run_col).save(f"{root}/{table}"))


def read_run_table(spark: SparkSession, root: str, table: str, schema: T.StructType,
                   fmt: str = "parquet", run_col: str = "run_id") -> DataFrame:
    """Read a run-partitioned table with its data schema; the folder values come
    back as strings (no partition type inference)."""
    full = T.StructType(list(schema.fields) + [
        T.StructField("run_time", T.StringType()), T.StructField(run_col, T.StringType())])
    return (spark.read.format(fmt).schema(full).option("header", "true")
            .option("basePath", f"{root}/{table}").load(f"{root}/{table}"))


def read_latest_run(spark: SparkSession, root: str, table: str, schema: T.StructType,
                    fmt: str = "parquet") -> DataFrame:
    """Rows of the newest ``run_time`` partition only.

    The newest partition value is found from the folder listing (a metadata
    aggregate), and the filter on the partition column prunes every other run
    folder from the scan.
    """
    df = read_run_table(spark, root, table, schema, fmt)
    newest = df.select("run_time").distinct().agg(F.max("run_time")).first()[0]
    return df.where(F.col("run_time") == F.lit(newest))


def human_size(col: str) -> F.Column:
    """Byte count as 'n B', 'x.y KB' or 'x.y MB'."""
    b = F.col(col)
    return (F.when(b < 1024, F.format_string("%d B", b))
             .when(b < 1024 * 1024, F.format_string("%.1f KB", b / 1024.0))
             .otherwise(F.format_string("%.1f MB", b / (1024.0 * 1024.0))))


def list_run_files(spark: SparkSession, root: str) -> DataFrame:
    """One row per data file under a run output root: table, run date, run id,
    size and modification time. File contents are never read."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(root).select("path", "length", "modificationTime"))
    pattern = r"/([^/=]+)/run_time=([0-9]+)/[a-z_]+=([^/]+)/[^/]+$"
    return (files.where(~F.col("path").rlike(r"/[._][^/]*$"))
            .select("path",
                    F.regexp_extract("path", pattern, 1).alias("table_name"),
                    F.regexp_extract("path", pattern, 2).alias("run_time"),
                    F.regexp_extract("path", pattern, 3).alias("run_id"),
                    F.col("length").alias("size_bytes"), "modificationTime")
            .withColumn("size", human_size("size_bytes")))


def same_day_append(tx: DataFrame) -> DataFrame:
    """Rows of each run date's file after all of the day's runs were appended.

    The day's file starts with its first run's rows; each later run adds only
    rows whose transaction_id the file does not hold yet. A row therefore
    survives exactly when its run is the first run of that day carrying its id,
    which one grouped minimum per (run_time, transaction_id) decides.
    """
    first = Window.partitionBy("run_time", "transaction_id")
    # one row per run date, aggregated map-side: a day's rows are never
    # gathered into one task just to name its last run
    last = tx.groupBy("run_time").agg(F.max("run_id").alias("last_run_id"))
    return (tx.withColumn("_first_run", F.min("run_id").over(first))
            .where(F.col("run_id") == F.col("_first_run"))
            .drop("_first_run")
            .join(F.broadcast(last), "run_time"))
