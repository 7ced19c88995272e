"""Laws of the fitted models, checked on the small data set: segment weights
and value probabilities sum to 1, every row has one segment, the elbow curve's
sums of squares are the true within-cluster sums, principal axes are centred
and uncorrelated, importances form a distribution, and a planted feature is
recovered."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from storeline.operators import clustering as cl
from storeline.plans import model_jobs, shopper_jobs


def test_segment_model_distributions(spark, small_root):
    df = model_jobs.fit_segment_model(spark, small_root).toPandas()
    for source, g in df.groupby("source"):
        w = g.drop_duplicates("segment")["weight"]
        assert math.isclose(w.sum(), 1.0, rel_tol=1e-9)
        sums = g.groupby(["segment", "column_name"])["probability"].sum()
        assert np.allclose(sums.dropna(), 1.0)


def test_elbow_sums_are_true_within_cluster_sums(spark, small_root):
    feats = shopper_jobs._features(spark, small_root).cache()
    pdf = feats.toPandas()
    X = pdf[shopper_jobs.FEATURES].to_numpy()
    for k in (2, 7):
        assigned, _ = cl.kmeans(feats, shopper_jobs.FEATURES, k, 42)
        labels = assigned.select("user_id", "cluster").toPandas().set_index("user_id") \
            .loc[pdf.user_id, "cluster"].to_numpy()
        true = sum(((X[labels == j] - X[labels == j].mean(axis=0)) ** 2).sum()
                   for j in set(labels))
        assert math.isclose(cl.wcss(assigned), true, rel_tol=1e-9)
        assert len(set(labels)) == k


def test_projection_laws(spark, small_root):
    p = shopper_jobs.project_2d(spark, small_root).toPandas()
    assert abs(p.x.mean()) < 1e-9 and abs(p.y.mean()) < 1e-9
    assert p.x.var() >= p.y.var()
    assert abs(np.corrcoef(p.x, p.y)[0, 1]) < 1e-6


def test_importances_form_a_distribution(spark, small_root):
    df = shopper_jobs.feature_importance(spark, small_root).toPandas()
    assert len(df) == 10 and list(df["rank"]) == list(range(1, 11))
    assert (df.importance >= 0).all() and (df.importance <= 1).all()
    assert (df.importance.diff().dropna() <= 1e-12).all()


def test_gbt_recovers_planted_feature(spark):
    # made-up rows: the target depends only on feature "a"
    rng = np.random.default_rng(5)
    rows = [(float(a), float(b), float(c), float(10 * a + rng.normal(0, 0.1)))
            for a, b, c in rng.integers(0, 2, size=(400, 3))]
    df = spark.createDataFrame(rows, "a double, b double, c double, y double")
    imp = dict(cl.gbt_importance(df, ["a", "b", "c"], "y"))
    assert max(imp, key=imp.get) == "a"


def test_meta_clusters_cover_every_customer(spark, small_root):
    out = model_jobs.meta_clusters(spark, small_root)
    shoppers = spark.read.parquet(f"{small_root}/shopper_purchases.parquet") \
        .select("user_id").distinct().count()
    got = out.where(F.col("source") == "shopper").select("customer").distinct().count()
    assert got == shoppers
    assert out.where(F.col("meta_cluster").isNull()).count() == 0
