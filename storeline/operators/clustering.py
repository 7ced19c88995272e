"""Clustering and feature analysis on Spark.

* k-means: MLlib ``KMeans`` (k-means|| start) followed by Lloyd steps run as
  plain DataFrame passes until the assignment is stable, so every point ends
  nearest to the mean of its own cluster. Each pass is one distributed
  aggregate; only the k centres (k x d numbers) reach the driver.
* Silhouettes from sums per cluster, without pairing points.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def assign(df: DataFrame, cols: list[str], centers: list[list[float]], out: str = "cluster"
           ) -> DataFrame:
    """Nearest centre per row (ties to the lower index) and its squared distance.

    The centres travel as data -- one broadcast row holding an array of
    centres -- not as literals, so every Lloyd pass reuses the same compiled
    code however many centres and passes there are.
    """
    spark = df.sparkSession
    cdf = spark.createDataFrame([(centers,)], "_c array<array<double>>")
    vec = F.array(*[F.col(c).cast("double") for c in cols])

    def dist(c):
        return F.aggregate(F.zip_with("_v", c, lambda x, y: (x - y) * (x - y)), F.lit(0.0),
                           lambda acc, v: acc + v)

    best = F.array_min(F.transform("_c", lambda c, j: F.struct(dist(c).alias("d"), j.alias("j"))))
    return (df.withColumn("_v", vec).crossJoin(F.broadcast(cdf))
            .withColumn("_best", best)
            .withColumn(out, F.col("_best.j")).withColumn("sq_dist", F.col("_best.d"))
            .drop("_best", "_v", "_c"))


def _means(assigned: DataFrame, cols: list[str], k: int, out: str) -> dict[int, list[float]]:
    rows = assigned.groupBy(out).agg(*[F.avg(c).alias(c) for c in cols]).collect()
    return {r[out]: [r[c] for c in cols] for r in rows}


def kmeans(df: DataFrame, cols: list[str], k: int, seed: int = 42, max_passes: int = 1000,
           out: str = "cluster", distinct: int | None = None
           ) -> tuple[DataFrame, list[list[float]]]:
    """k-means on the unscaled columns ``cols``; returns (rows with ``out`` and
    ``sq_dist``, centres). k is lowered to the number of distinct vectors.

    MLlib's k-means|| start and iterations come first; Lloyd passes run as
    DataFrame aggregates until the assignment is stable, so every point ends
    nearest to the mean of its own cluster. Each pass is one distributed
    aggregate; only the k centres reach the driver. Empty clusters are
    re-seeded with the points farthest from their centres. The input should be
    cached by the caller: it is scanned once per pass.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    if distinct is None:
        distinct = df.select(*cols).distinct().count()
    k = max(1, min(k, distinct))
    if k == 1:
        center = [list(df.agg(*[F.avg(c) for c in cols]).first())]
        return assign(df, cols, center, out), center
    vec = VectorAssembler(inputCols=cols, outputCol="_features").transform(df.select(*cols))
    # tol=0 lets MLlib iterate until no centre moves; the passes below then
    # usually only confirm the assignment.
    model = KMeans(k=k, seed=seed, featuresCol="_features", maxIter=500, tol=0.0).fit(vec)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    if len(centers) < k:  # the start may find fewer centres than there are distinct vectors
        known = {tuple(c) for c in centers}
        others = [list(map(float, r)) for r in df.select(*cols).distinct().orderBy(*cols).limit(2 * k).collect()]
        centers += [r for r in others if tuple(r) not in known][:k - len(centers)]
    for _ in range(max_passes):
        assigned = assign(df, cols, centers, out)
        means = _means(assigned, cols, k, out)
        if len(means) < k:
            far = (assigned.select(*cols, "sq_dist").distinct()
                   .orderBy(F.col("sq_dist").desc(), *cols).select(*cols).limit(4 * k).collect())
            used = {tuple(v) for v in means.values()}
            spare = [list(r) for r in far if tuple(r) not in used]
            for j in range(k):
                if j not in means and spare:
                    means[j] = spare.pop(0)
        new = [means[j] if j in means else centers[j] for j in range(k)]
        # Sums that were merged in another order differ in their last digits.
        settled = all(math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)
                      for x, y in zip(new, centers) for a, b in zip(x, y))
        if settled:
            break
        centers = new
    else:
        raise RuntimeError(f"k-means has not settled after {max_passes} passes")
    return assign(df, cols, centers, out), centers


def wcss(assigned: DataFrame) -> float:
    return assigned.agg(F.sum("sq_dist")).first()[0] or 0.0


def project_2d(df: DataFrame, cols: list[str], keep: list[str]) -> DataFrame:
    """Coordinates on the two leading principal axes of the centred vectors."""
    from pyspark.ml.feature import PCA, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    means = df.agg(*[F.avg(c).alias(c) for c in cols]).first()
    centred = df.select(*keep, *[(F.col(c) - float(means[c])).alias(c) for c in cols])
    vec = VectorAssembler(inputCols=cols, outputCol="_v").transform(centred)
    model = PCA(k=2, inputCol="_v", outputCol="_pc").fit(vec)
    projected = model.transform(vec).withColumn("_a", vector_to_array("_pc"))
    return projected.select(*keep, F.col("_a")[0].alias("x"), F.col("_a")[1].alias("y"))


def gbt_importance(df: DataFrame, features: list[str], target: str, seed: int = 42
                   ) -> list[tuple[str, float]]:
    """Feature importances of a gradient-boosted regression tree model."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GBTRegressor

    vec = VectorAssembler(inputCols=features, outputCol="_f").transform(df)
    model = GBTRegressor(featuresCol="_f", labelCol=target, seed=seed).fit(vec)
    imp = model.featureImportances.toArray()
    return [(f, float(v)) for f, v in zip(features, imp)]


# ---------------------------------------------------------------- silhouette

def silhouette(df: DataFrame, label: str, x: str, y: str) -> DataFrame:
    """Mean Euclidean silhouette of ``label`` over points (x, y), where ``x`` is
    a discrete coordinate (such as age in whole years) and ``y`` continuous.

    Per point the summed distance to every cluster is needed. It is computed
    without pairing points:

    * same x: the distance is |dy|, summed exactly from per-(cluster, x)
      prefix counts and sums along y;
    * different x: members are grouped into (cluster, x, y-bin) cells with
      their count and central moments, and sqrt(dx^2 + dy^2) is summed by its
      Taylor series to third order around the cell mean. The fourth-order
      remainder is below h^4 / (128 dx_min^3) per pair for bin width h; bins
      are chosen with h <= dx_min / 20, so the result matches the pairwise
      sum to within about 1e-7 of a distance unit per pair, usually far less.

    Work grows with points x cells (cells = clusters x distinct x x bins), not
    with points squared. Returns one row: silhouette, customers.
    """
    pts = (df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
           .select(F.coalesce(F.col(label).cast("string"), F.lit("\u0000null")).alias("c"),
                   F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
           .withColumn("pid", F.monotonically_increasing_id()))
    pts = pts.checkpoint(eager=True)
    stats = pts.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("c").alias("k"),
                    F.min("y").alias("ylo"), F.max("y").alias("yhi")).first()
    spark = df.sparkSession
    if stats["n"] == 0 or stats["k"] < 2:
        return spark.createDataFrame([(0.0, int(stats["n"]))], "silhouette double, customers bigint")
    xs = sorted(r[0] for r in pts.select("x").distinct().collect())
    dx_min = min((b - a for a, b in zip(xs, xs[1:])), default=1.0)
    span = (stats["yhi"] - stats["ylo"]) or 1.0
    bins = max(1, math.ceil(span / (dx_min / 20.0)))
    h = span / bins
    ylo = stats["ylo"]
    members = pts.withColumn("b", F.least(F.floor((F.col("y") - ylo) / h).cast("int"),
                                          F.lit(bins - 1)))
    cell_mean = members.groupBy("c", "x", "b").agg(F.count(F.lit(1)).alias("cn"),
                                                   F.avg("y").alias("cm"))
    cells = (members.join(cell_mean, ["c", "x", "b"])
             .groupBy("c", "x", "b", "cn", "cm")
             .agg(F.sum((F.col("cm") - F.col("y")) ** 2).alias("s2"),
                  F.sum((F.col("cm") - F.col("y")) ** 3).alias("s3")))
    sizes = pts.groupBy("c").agg(F.count(F.lit(1)).alias("size"))
    # far field: every point against every cell of another x
    q = pts.select("pid", F.col("c").alias("own"), F.col("x").alias("px"), F.col("y").alias("py"))
    far = q.join(cells, F.col("px") != F.col("x"))
    a2 = (F.col("px") - F.col("x")) ** 2
    d0 = F.col("py") - F.col("cm")
    r = F.sqrt(a2 + d0 * d0)
    term = (F.col("cn") * r + a2 / (r ** 3) * F.col("s2") / 2.0
            + (-3.0 * a2 * d0 / (r ** 5)) * F.col("s3") / 6.0)
    far_sum = far.groupBy("pid", "c").agg(F.sum(term).alias("far"))
    # near field: same x, exact |dy| from prefix sums along y
    labels = sizes.select(F.col("c").alias("qc"))
    queries = q.crossJoin(F.broadcast(labels)).select(
        F.col("qc").alias("c"), F.col("px").alias("x"), F.col("py").alias("y"), "pid",
        F.lit(0).alias("m"))
    mem = pts.select("c", "x", "y", F.lit(None).cast("long").alias("pid"), F.lit(1).alias("m"))
    both = mem.unionByName(queries)
    w = Window.partitionBy("c", "x").orderBy("y", F.col("m").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    wall = Window.partitionBy("c", "x")
    both = (both.withColumn("cb", F.sum("m").over(w))
                .withColumn("sb", F.sum(F.col("m") * F.col("y")).over(w))
                .withColumn("ct", F.sum("m").over(wall))
                .withColumn("st", F.sum(F.col("m") * F.col("y")).over(wall)))
    near = both.where(F.col("m") == 0).select(
        "pid", "c",
        (F.col("y") * F.col("cb") - F.col("sb") + (F.col("st") - F.col("sb"))
         - F.col("y") * (F.col("ct") - F.col("cb"))).alias("near"))
    total = (near.join(far_sum, ["pid", "c"], "full_outer")
             .select("pid", "c", (F.coalesce("near", F.lit(0.0)) + F.coalesce("far", F.lit(0.0)))
                     .alias("dsum"))
             .join(sizes, "c")
             .join(q.select("pid", "own"), "pid"))
    own = total.where(F.col("c") == F.col("own")).select(
        "pid", "size", F.when(F.col("size") > 1, F.col("dsum") / (F.col("size") - 1)).alias("a"))
    other = total.where(F.col("c") != F.col("own")).groupBy("pid").agg(
        F.min(F.col("dsum") / F.col("size")).alias("b"))
    s = own.join(other, "pid").select(
        F.when((F.col("size") <= 1), F.lit(0.0))
         .when((F.col("a") == 0) & (F.col("b") == 0), F.lit(0.0))
         .otherwise((F.col("b") - F.col("a")) / F.greatest("a", "b")).alias("s"))
    return s.agg(F.avg("s").alias("silhouette"), F.count(F.lit(1)).alias("customers"))
