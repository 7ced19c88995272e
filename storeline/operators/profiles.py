"""Segment models of customer tables: weights, value frequencies, kernel
density fits and per-segment profiles."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type


def unpivot_strings(df: DataFrame, ids: list[str], cols: list[str], var: str = "column_name",
                    val: str = "value") -> DataFrame:
    """Long form of ``cols`` (cast to string) keyed by ``ids``."""
    return df.select(*ids, *[F.col(c).cast("string").alias(c) for c in cols]).unpivot(
        ids, cols, var, val)


def segment_weights(customers: DataFrame, segment: str = "segment_id", min_size: int = 3,
                    by: list[str] | None = None) -> DataFrame:
    """Share of customers per segment; segments under ``min_size`` are dropped
    and the rest renormalised."""
    by = by or []
    counts = customers.groupBy(*by, segment).agg(F.count(F.lit(1)).alias("customers")) \
        .where(F.col("customers") >= min_size)
    total = F.sum("customers").over(Window.partitionBy(*by)) if by else \
        F.sum("customers").over(Window.partitionBy())
    return counts.withColumn("weight", F.col("customers") / total)


def segment_frequencies(customers: DataFrame, cols: list[str], segment: str = "segment_id"
                        ) -> DataFrame:
    """P(value | segment) per column, over each column's full value domain."""
    long = unpivot_strings(customers, [segment], cols).where(F.col("value").isNotNull())
    domain = long.select("column_name", "value").distinct()
    segs = customers.select(segment).distinct()
    grid = segs.crossJoin(domain)
    counts = long.groupBy(segment, "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    j = grid.join(counts, [grid[segment].eqNullSafe(counts[segment]),
                           grid["column_name"] == counts["column_name"],
                           grid["value"] == counts["value"]], "left").select(
        grid[segment], grid["column_name"], grid["value"], F.coalesce(counts["n"], F.lit(0)).alias("n"))
    tot = F.sum("n").over(Window.partitionBy(segment, "column_name"))
    return j.select(segment, "column_name", "value",
                    F.when(tot > 0, F.col("n") / tot).alias("probability"))


def fit_kde(customers: DataFrame, cols: list[str], segment: str = "segment_id") -> DataFrame:
    """Sample size, mean, sample deviation and Scott bandwidth per segment and column."""
    long = customers.select(segment, *[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        [segment], cols, "column_name", "v").where(F.col("v").isNotNull())
    agg = long.groupBy(segment, "column_name").agg(
        F.count(F.lit(1)).alias("n"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"))
    return agg.withColumn("bandwidth", F.when(F.col("std") > 0,
                                              F.pow(F.col("n"), -0.2) * F.col("std")))


def kde_density(customers: DataFrame, col: str, fits: DataFrame, points: int = 200,
                segment: str = "segment_id") -> DataFrame:
    """Gaussian KDE of ``col`` per segment on an even grid from min to max.

    Every sample adds to every grid point of its segment. The grid, one row a
    segment, goes to all tasks; each adds up the densities of its own customers
    and returns one number a grid point, so no customer row is shuffled.
    """
    vals = customers.select(segment, F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    h = fits.where((F.col("column_name") == col) & F.col("bandwidth").isNotNull()).select(
        F.col(segment).alias("_s"), "n", F.col("bandwidth").alias("h"))
    spans = vals.groupBy(segment).agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    grid = {r[0]: (np.array([r.lo + i * (r.hi - r.lo) / (points - 1) for i in range(points)]), r.n, r.h)
            for r in spans.join(h, F.col(segment).eqNullSafe(F.col("_s"))).collect()}
    sent = customers.sparkSession.sparkContext.broadcast(grid)

    def add_up(batches):
        total = {}
        for batch in batches:
            held = batch.to_pandas()
            for name, values in held.groupby(held.columns[0], dropna=False)["v"]:
                name = None if pd.isna(name) else name
                if name in sent.value:
                    x, n, h = sent.value[name]
                    for part in np.array_split(values.to_numpy(), len(values) // 4096 + 1):
                        own = np.exp(-((x - part[:, None]) / h) ** 2 / 2).sum(axis=0) / (n * h * math.sqrt(2 * math.pi))
                        total[name] = total.get(name, 0) + own
        for name, sums in total.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * points, kind), pa.array(range(points), pa.int32()), pa.array(sent.value[name][0]), pa.array(sums)],
                names=[segment, "i", "x", "density"])

    kind = to_arrow_type(vals.schema[segment].dataType)
    added = vals.mapInArrow(add_up, f"`{segment}` {vals.schema[segment].dataType.simpleString()}, i int, x double, density double")
    return added.groupBy(segment, "i", "x").agg(F.sum("density").alias("density"))


def column_profiles(customers: DataFrame, cols: list[str], segment: str = "segment_id"
                    ) -> DataFrame:
    """Size, non-null count, sum and mean of each numeric column per segment."""
    size = customers.groupBy(segment).agg(F.count(F.lit(1)).alias("size"))
    long = customers.select(segment, *[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        [segment], cols, "feature", "v")
    agg = long.groupBy(segment, "feature").agg(F.count("v").alias("n"), F.sum("v").alias("total"))
    j = agg.join(size, agg[segment].eqNullSafe(size[segment])).select(
        agg[segment], "feature", "size", "n", "total")
    return j.withColumn("mean", F.when(F.col("n") > 0, F.col("total") / F.col("n")))
