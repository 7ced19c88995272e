"""Shopper profiling and clustering jobs over the raw store purchases."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeline.operators import clustering as cl
from storeline.operators import features as ft
from storeline.operators import proximity
from storeline.operators.dealing import VECTORS, spread
from storeline.operators.ids import assign_dense_ids
from storeline.operators.lines import latest_rows
from storeline.operators.sweep import sums_of_squares
from storeline.session import checkpoint_root, scratch_path
from storeline.sources.tables import Tables

FEATURES = ft.feature_names()
DEMOGRAPHICS = ["gender", "age", "occupation", "city_category", "stay_in_current_city_years",
                "marital_status"]
ATTRIBUTES = ["gender", "age", "city_category", "stay_in_current_city_years", "marital_status",
              "occupation", "product_category"]


def _features(spark: SparkSession, root: str) -> DataFrame:
    return ft.user_features(Tables(spark, root).shopper_purchases)


def shopper_features(spark: SparkSession, root: str) -> DataFrame:
    shoppers = Tables(spark, root).shopper_purchases
    base = ft.user_features(shoppers).select("user_id", "purchases", "spend",
                                             F.col("f_purchases").alias("log_purchases"),
                                             F.col("f_spend").alias("log_spend"))
    cats = ft.category_counts(shoppers)
    return (base.join(cats, "user_id", "left")
            .select("user_id", "purchases", "spend",
                    F.coalesce("category_counts", F.create_map().cast("map<int,bigint>"))
                    .alias("category_counts"), "log_purchases", "log_spend"))


def standardize_user_spend(spark: SparkSession, root: str) -> DataFrame:
    spend = _features(spark, root).select("user_id", "spend")
    return ft.standardize(spend, "spend")


def one_hot_shopper_attributes(spark: SparkSession, root: str) -> DataFrame:
    """One row per purchase row: its user and a 0/1 column per attribute value."""
    shoppers = Tables(spark, root).shopper_purchases
    return ft.one_hot(shoppers, DEMOGRAPHICS + ["product_category"], keep=["user_id"])


def demographic_mix(spark: SparkSession, root: str) -> DataFrame:
    labels = ft.decode_labels(Tables(spark, root).shopper_purchases, "user_id", DEMOGRAPHICS)
    counts = labels.groupBy("attribute", "label").agg(F.count(F.lit(1)).alias("users"))
    users = labels.select("user_id").distinct().count()
    return counts.withColumn("share", F.col("users") / F.lit(users))


def spend_by_attribute(spark: SparkSession, root: str) -> DataFrame:
    s = Tables(spark, root).shopper_purchases.where(F.col("product_category").isNotNull())
    agg = s.groupBy("product_category").agg(F.count(F.lit(1)).alias("rows"),
                                            F.avg("purchase").alias("mean_purchase"))
    w = Window.orderBy(F.col("mean_purchase").desc_nulls_last(), "product_category")
    return agg.withColumn("rank", F.row_number().over(w).cast("int"))


def purchase_histogram(spark: SparkSession, root: str, bins: int = 30) -> DataFrame:
    s = Tables(spark, root).shopper_purchases.select("purchase")
    raw = ft.histogram(s, "purchase", bins).withColumn("scale", F.lit("raw"))
    log = ft.histogram(s.select(F.log1p("purchase").alias("purchase")), "purchase", bins) \
        .withColumn("scale", F.lit("log"))
    return raw.unionByName(log).select("scale", "bin", "lo", "hi", "count", "density")


def value_frequencies(spark: SparkSession, root: str) -> DataFrame:
    return ft.value_frequencies(Tables(spark, root).shopper_purchases,
                                DEMOGRAPHICS + ["product_category"])


def _cached_features(spark: SparkSession, root: str) -> DataFrame:
    checkpoint_root(spark)
    return _features(spark, root).persist(StorageLevel.MEMORY_AND_DISK)


def shopper_segmentation(spark: SparkSession, root: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Five k-means segments of shoppers with each segment's size and mean
    spend; centres and per-user labels are written as tables."""
    feats = _cached_features(spark, root)
    assigned, centers = cl.kmeans(feats, FEATURES, k, seed)
    out = scratch_path(spark, "segmentation")
    spark.createDataFrame([(j, c) for j, c in enumerate(centers)], "cluster int, center array<double>") \
        .write.parquet(f"{out}/centres")
    labels = assigned.select("user_id", "cluster", "spend")
    labels.write.parquet(f"{out}/labels")
    labels = spark.read.parquet(f"{out}/labels")
    prof = labels.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"),
                                         F.avg("spend").alias("mean_spend"))
    feats.unpersist()
    return labels.join(prof, "cluster").select("user_id", "cluster", "size", "mean_spend")


def elbow_curve(spark: SparkSession, root: str, ks: range = range(2, 50), seed: int = 42) -> DataFrame:
    """Within-cluster sum of squares of the shopper features for each k."""
    rows = sums_of_squares(_features(spark, root).select(*FEATURES), ks, seed)
    return spark.createDataFrame(rows, "k int, wcss double")


def elbow_curve_scaled(spark: SparkSession, root: str, ks: range = range(2, 50), seed: int = 2020) -> DataFrame:
    """The same on features of mean 0 and deviation 1; one that never varies is 0."""
    feats = _features(spark, root).select(*FEATURES)
    stats = feats.agg(*[F.struct(F.avg(c).alias("mean"), F.stddev_pop(c).alias("dev")).alias(c) for c in FEATURES]).first()
    scaled = feats.select(*[(F.lit(0.0) if not stats[c].dev else (F.col(c) - stats[c].mean) / stats[c].dev).alias(c)
                            for c in FEATURES])
    rows = sums_of_squares(scaled, ks, seed)
    return spark.createDataFrame(rows, "k int, wcss double")


def spend_by_occupation(spark: SparkSession, root: str) -> DataFrame:
    """Mean total spend per shopper of each occupation, highest first. A shopper
    counts once, under the lowest occupation number."""
    users = Tables(spark, root).shopper_purchases.groupBy("user_id").agg(
        F.min("occupation").alias("occupation"), F.coalesce(F.sum("purchase"), F.lit(0.0)).alias("spend"))
    per = users.groupBy("occupation").agg(F.count(F.lit(1)).alias("users"), F.avg("spend").alias("mean_spend"))
    by_mean = Window.orderBy(F.col("mean_spend").desc(), "occupation")  # one row an occupation
    return per.withColumn("rank", F.row_number().over(by_mean).cast("int"))


def knn_distances(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Distance to the k-th nearest shopper, ranked ascending; the global rank
    is numbered by range partitions and offsets, not in one task."""
    feats = _cached_features(spark, root)
    kth = proximity.kth_neighbour_distance(feats, "user_id", FEATURES, k)
    joined = feats.select("user_id").join(kth, "user_id", "left")
    return assign_dense_ids(joined, [F.col("kth_distance").asc_nulls_last(), F.col("user_id")],
                            0, "rank").select("user_id", "kth_distance", "rank")


def dbscan_clusters(spark: SparkSession, root: str, eps: float = 1.0, min_samples: int = 3
                    ) -> DataFrame:
    feats = _cached_features(spark, root)
    return proximity.density_clusters(feats, "user_id", FEATURES, eps, min_samples)


def cluster_counts(spark: SparkSession, root: str) -> DataFrame:
    labels = dbscan_clusters(spark, root)
    return labels.agg(F.count_distinct(F.when(F.col("cluster") != -1, F.col("cluster")))
                      .alias("clusters"),
                      F.count_if(F.col("cluster") == -1).alias("noise"),
                      F.count(F.lit(1)).alias("users"))


def silhouette_score(spark: SparkSession, root: str) -> DataFrame:
    customers = latest_rows(Tables(spark, root).run_cust1, ["unique_id"])
    return cl.silhouette(customers, "segment_id", "age", "visit_prob")


def feature_importance(spark: SparkSession, root: str, top: int = 10, seed: int = 42
                       ) -> DataFrame:
    shoppers = Tables(spark, root).shopper_purchases.where(F.col("purchase").isNotNull())
    shoppers = spread(shoppers, shoppers.count(), VECTORS)
    encoded = ft.one_hot(shoppers, ATTRIBUTES, keep=["purchase"], sep="=")
    names = [c for c in encoded.columns if c != "purchase"]
    safe = [f"x{i}" for i in range(len(names))]
    imp = cl.gbt_importance(encoded.toDF("purchase", *safe), safe, "purchase", seed)
    pretty = dict(zip(safe, names))
    rows = sorted(((pretty[s], v) for s, v in imp), key=lambda r: (-r[1], r[0]))[:top]
    return spark.createDataFrame([(i + 1, n, v) for i, (n, v) in enumerate(rows)],
                                 "rank int, feature string, importance double")


def project_2d(spark: SparkSession, root: str) -> DataFrame:
    return cl.project_2d(_features(spark, root), FEATURES, ["user_id"])
