"""Synthetic rows drawn from fitted models.

Every draw is a keyed uniform of (seed, purpose, row key), so a generated table
is reproducible and independent of partitioning. Categorical draws join each
row to the cumulative probability table of its group (a small broadcast:
segments x values) on ``lo <= u < hi``; numeric draws use Box-Muller normals
and, for kernel densities, an equi-join on a uniformly drawn sample index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeline.functions.columns import keyed_normal, keyed_uniform


def cumulative(probs: DataFrame, group: list[str], value: str, p: str) -> DataFrame:
    """(group..., value, lo, hi) intervals of [0, 1) per group, in value order."""
    w = Window.partitionBy(*group).orderBy(value)
    tot = F.sum(p).over(Window.partitionBy(*group))
    hi = F.sum(p).over(w.rowsBetween(Window.unboundedPreceding, 0)) / tot
    # The last interval is left open above so rounding never leaves a gap at 1.
    return (probs.where(F.col(p) > 0).withColumn("_c", hi)
            .withColumn("_lo", F.coalesce(F.lag("_c").over(w), F.lit(0.0)))
            .withColumn("_hi", F.when(F.lead("_c").over(w).isNull(), F.lit(2.0))
                        .otherwise(F.col("_c")))
            .drop("_c"))


def draw_categorical(rows: DataFrame, table: DataFrame, on: list[str], value: str, out: str,
                     seed: int, key: str) -> DataFrame:
    """Add ``out`` drawn from ``table`` (on..., value, _lo, _hi) per row."""
    u = f"_u_{out}"
    r = rows.withColumn(u, keyed_uniform(seed, out, key))
    t = table.select(*[F.col(c).alias(f"_t_{c}") for c in on], F.col(value).alias(out),
                     "_lo", "_hi")
    cond = [r[c].eqNullSafe(t[f"_t_{c}"]) for c in on] + [
        (F.col(u) >= F.col("_lo")) & (F.col(u) < F.col("_hi"))]
    return r.join(F.broadcast(t), cond, "left").drop(u, "_lo", "_hi",
                                                      *[f"_t_{c}" for c in on])


def draw_numeric(rows: DataFrame, dists: DataFrame, samples: DataFrame, keys: list[str],
                 out: str, seed: int, row_keys: list[str]) -> DataFrame:
    """Draw ``out`` per row from its distribution (joined on ``keys``).

    'kde': a stored sample picked uniformly plus bandwidth x N(0, 1);
    'normal': mean + std x N(0, 1).
    """
    d = dists.select(*keys, "kind", "n", "mean", "std", "bandwidth")
    u = keyed_uniform(seed, out + "_pick", *row_keys)
    z = keyed_normal(seed, out + "_z", *row_keys)
    r = (rows.join(d, keys, "left")
         .withColumn("sample_index", F.when(F.col("kind") == "kde",
                                            F.floor(u * F.col("n")).cast("long")))
         .withColumn("_z", z))
    s = samples.select(*keys, "sample_index", F.col("value").alias("_sample"))
    r = r.join(s, [*keys, "sample_index"], "left")
    val = F.when(F.col("kind") == "kde",
                 F.col("_sample") + F.coalesce(F.col("bandwidth"), F.lit(0.0)) * F.col("_z")) \
        .otherwise(F.col("mean") + F.col("std") * F.col("_z"))
    return r.withColumn(out, val).drop("kind", "n", "mean", "std", "bandwidth", "sample_index",
                                       "_z", "_sample")


def normal(seed: int, salt: str, mean: float, sd: float, *keys) -> F.Column:
    return F.lit(mean) + F.lit(sd) * keyed_normal(seed, salt, *keys)
