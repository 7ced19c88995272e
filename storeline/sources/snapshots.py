"""State snapshots as type-tagged, gzip-compressed JSON Lines, and the
checkpoint manifest: resume point and retention plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def tagged_union(parts: dict[str, DataFrame]) -> DataFrame:
    """Rows of several entity types in one frame with a ``type`` tag; columns a
    type lacks are null."""
    out = None
    for tag, df in parts.items():
        df = df.withColumn("type", F.lit(tag))
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    return out


def write_snapshot(entities: DataFrame, path: str) -> None:
    entities.write.mode("errorifexists").option("compression", "gzip").json(path)


def read_snapshot(spark, path: str, schema: T.StructType) -> DataFrame:
    """Read a snapshot back with the declared union schema (no inference)."""
    return spark.read.schema(schema).json(path)


def split_by_type(snapshot: DataFrame, columns: dict[str, list[str]]) -> dict[str, DataFrame]:
    return {tag: snapshot.where(F.col("type") == tag).select(*cols)
            for tag, cols in columns.items()}


def resume_point(manifest: DataFrame, folders: list[str] | None = None) -> DataFrame:
    """The newest checkpoint folder's line with the greatest finished date.

    Given the names of the ``folders`` that exist, the newest of them must have
    a line: one without was not saved completely, and resuming from an older one
    unasked would repeat days.
    """
    if folders and manifest.where(F.col("folder") == max(folders)).isEmpty():
        raise ValueError(f"checkpoint folder {max(folders)} has no line in the manifest")
    newest = manifest.agg(F.max("folder").alias("folder"))
    lines = manifest.join(newest, "folder")
    best = lines.agg(F.max_by(F.struct("folder", "run_id", "finished_sim_date", "start_sim_date",
                                       "date_simulated"),
                              F.struct("finished_sim_date", "run_id")).alias("b"))
    return best.where(F.col("b").isNotNull()).select(
        "b.folder", "b.run_id", F.to_date("b.finished_sim_date").alias("finished_sim_date"),
        F.to_date("b.start_sim_date").alias("start_sim_date"), "b.date_simulated")


def retention_plan(manifest: DataFrame, keep_last: int = 5) -> DataFrame:
    """Rank checkpoint folders newest first and mark all but ``keep_last`` expired.

    One row per folder; the ranking window runs over folders only, never over
    manifest lines.
    """
    folders = manifest.dropDuplicates().groupBy("folder").agg(
        F.max("actual_date").alias("_latest"),
        F.count_distinct("run_id").alias("runs"),
        F.max(F.to_date("finished_sim_date")).alias("latest_finish"))
    w = Window.orderBy(F.col("_latest").desc(), F.col("folder").desc())
    ranked = folders.withColumn("rank", F.dense_rank().over(w).cast("int"))
    return ranked.select("folder", "rank", (F.col("rank") <= keep_last).alias("keep"), "runs",
                         "latest_finish")
