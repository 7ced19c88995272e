"""Segment models of raw customer sources, synthetic customers and products,
and comparisons of synthetic against real data."""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.functions.columns import keyed_uniform
from storeline.operators import clustering as cl
from storeline.operators import features as ft
from storeline.operators import profiles, roles, synthesis, taxonomy
from storeline.operators.cleaning import age_band_bounds
from storeline.operators.dealing import VECTORS, spread
from storeline.operators.ids import assign_dense_ids
from storeline.operators.lines import distinct_lines
from storeline.operators import pricing
from storeline.session import checkpoint_root, scratch_path
from storeline.sources.tables import POSITION, Tables, read_table

SOURCES = {"cust1": "shopper_purchases", "cust2": "store_invoices"}
SYNTH_ATTRIBUTES = ["gender", "age", "city_category", "stay_in_current_city_years",
                    "marital_status"]
INVOICE_ATTRIBUTES = ["branch", "city", "customer_type", "gender", "payment_method"]


def infer_column_roles(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    parts = [roles.roles_frame(spark, name, roles.infer_roles(read_table(spark, root, name, position=True)))
             for name in ("shopper_purchases", "store_invoices")]
    return reduce(DataFrame.unionByName, parts)


def fit_source(df: DataFrame, k: int = 5, seed: int = 42) -> dict:
    """Roles, row segments, weights and value frequencies of one raw source.

    Features are the one-hot categorical columns and the unscaled numeric
    columns (id, datetime and text columns are left out). Every row gets a
    segment; segments of 2 rows or fewer get no weight and the rest are
    renormalised.
    """
    checkpoint_root(df.sparkSession)
    col_roles = roles.infer_roles(df)
    cats = [c for c, r, _ in col_roles if r == "categorical"]
    nums = [c for c, r, _ in col_roles if r == "numeric"]
    rows = spread(df, df.count(), VECTORS).withColumn("_row", F.monotonically_increasing_id()).checkpoint(eager=True)
    enc = ft.one_hot(rows, cats, keep=["_row", *nums], sep="=")
    enc = enc.toDF("_row", *[f"v{i}" for i in range(len(enc.columns) - 1)])
    enc = enc.select("_row", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
                               for c in enc.columns[1:]])
    fcols = [c for c in enc.columns if c != "_row"]
    enc = enc.persist(StorageLevel.MEMORY_AND_DISK)
    assigned, _ = cl.kmeans(enc, fcols, k, seed, out="segment")
    seg = rows.join(assigned.select("_row", "segment"), "_row")
    seg = seg.checkpoint(eager=True)
    enc.unpersist()
    weights = profiles.segment_weights(seg, segment="segment")
    freqs = profiles.segment_frequencies(seg, cats, segment="segment")
    freqs = freqs.join(weights.select("segment", "weight"), "segment")
    return {"roles": col_roles, "rows": seg, "weights": weights, "frequencies": freqs,
            "categorical": cats, "numeric": nums}


def _model(spark: SparkSession, root: str, source: str) -> dict:
    return fit_source(getattr(Tables(spark, root), SOURCES[source]))


def fit_segment_model(spark: SparkSession, root: str) -> DataFrame:
    """Weights and per-segment value frequencies of both sources; roles,
    weights, frequencies and numeric samples with bandwidths are written."""
    out = scratch_path(spark, "segment_model")
    parts = []
    for source in SOURCES:
        m = _model(spark, root, source)
        roles.roles_frame(spark, SOURCES[source], m["roles"]).write.parquet(f"{out}/{source}/roles")
        m["weights"].write.parquet(f"{out}/{source}/weights")
        if m["numeric"]:
            samples = m["rows"].select("segment", *[F.col(c).cast("double") for c in m["numeric"]]) \
                .unpivot(["segment"], m["numeric"], "column_name", "value") \
                .where(F.col("value").isNotNull())
            samples.write.parquet(f"{out}/{source}/samples")
            profiles.fit_kde(m["rows"], m["numeric"], segment="segment") \
                .write.parquet(f"{out}/{source}/bandwidths")
        f = m["frequencies"].select(F.lit(source).alias("source"),
                                    F.col("segment").cast("int").alias("segment"), "weight",
                                    "column_name", "value", "probability")
        f.write.parquet(f"{out}/{source}/frequencies")
        parts.append(spark.read.parquet(f"{out}/{source}/frequencies"))
    return reduce(DataFrame.unionByName, parts)


def _bands(shoppers: DataFrame) -> DataFrame:
    low, high = age_band_bounds("age")
    return shoppers.select("age").distinct().select(
        F.col("age").alias("band"), low.alias("low"), high.alias("high"))


def draw_customers(model: dict, attributes: list[str], n: int, seed: int) -> DataFrame:
    """``n`` rows numbered ``_k``, each with a segment drawn by weight and
    attributes drawn from that segment's frequencies, one by one."""
    rows = model["rows"].sparkSession.range(n).select(F.col("id").alias("_k"))
    w = synthesis.cumulative(model["weights"], [], "segment", "weight")
    out = synthesis.draw_categorical(rows.withColumn("_all", F.lit(1)),
                                     w.withColumn("_all", F.lit(1)), ["_all"], "segment",
                                     "segment_id", seed, "_k").drop("_all")
    freqs = model["frequencies"]
    for col in attributes:
        table = synthesis.cumulative(
            freqs.where(F.col("column_name") == col).select("segment", "value", "probability"),
            ["segment"], "value", "probability").withColumnRenamed("segment", "segment_id")
        out = synthesis.draw_categorical(out, table, ["segment_id"], "value", col, seed, "_k")
    return out


def synthesize_from_model(model: dict, bands: DataFrame, n: int, seed: int, start_id: int
                          ) -> DataFrame:
    out = draw_customers(model, SYNTH_ATTRIBUTES, n, seed)
    b = bands.withColumnRenamed("band", "age")
    out = out.join(F.broadcast(b), "age", "left")
    age = (F.col("low") + F.floor(keyed_uniform(seed, "age_in_band", "_k")
                                  * (F.col("high") - F.col("low")))).cast("int")
    return out.select(
        (F.col("_k") + start_id).alias("unique_id"), F.col("segment_id").cast("int"), age.alias("age"),
        "gender", "city_category", "stay_in_current_city_years", "marital_status",
        synthesis.normal(seed, "visit_prob", 0.10, 0.025, "_k").alias("visit_prob"),
        F.col("age").alias("age_band"))


def synthesize_customers(spark: SparkSession, root: str, n: int = 100000, seed: int = 42
                         ) -> DataFrame:
    t = Tables(spark, root)
    model = _model(spark, root, "cust1")
    start = (t.shopper_purchases.agg(F.max("user_id")).first()[0] or 0) + 1
    return synthesize_from_model(model, _bands(t.shopper_purchases), n, seed, start).drop("age_band")


def synthesize_invoice_customers(spark: SparkSession, root: str, n: int = 100000, seed: int = 42) -> DataFrame:
    """New online-store customers, numbered after those of the run files."""
    start = (Tables(spark, root).run_cust2.agg(F.max("unique_id")).first()[0] or 0) + 1
    out = draw_customers(_model(spark, root, "cust2"), INVOICE_ATTRIBUTES, n, seed)
    return out.select((F.col("_k") + start).alias("unique_id"), F.col("segment_id").cast("int"), *INVOICE_ATTRIBUTES)


def compare_synthetic(spark: SparkSession, root: str, n: int = 100000, seed: int = 42
                      ) -> DataFrame:
    """Total variation distance between real rows and synthetic customers per
    attribute and for the segment mix."""
    t = Tables(spark, root)
    model = _model(spark, root, "cust1")
    start = (t.shopper_purchases.agg(F.max("user_id")).first()[0] or 0) + 1
    synth = synthesize_from_model(model, _bands(t.shopper_purchases), n, seed, start)
    real = model["rows"].select(*[F.col(c).cast("string").alias(c) for c in SYNTH_ATTRIBUTES],
                                F.col("segment").cast("string").alias("segment"))
    fake = synth.select("gender", F.col("age_band").alias("age"), "city_category",
                        "stay_in_current_city_years", "marital_status",
                        F.col("segment_id").cast("string").alias("segment"))
    attrs = SYNTH_ATTRIBUTES + ["segment"]

    def shares(df: DataFrame, side: str) -> DataFrame:
        long = df.unpivot([], attrs, "attribute", "value").where(F.col("value").isNotNull())
        c = long.groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("n"))
        from pyspark.sql import Window
        return c.withColumn(side, F.col("n") / F.sum("n").over(Window.partitionBy("attribute"))) \
            .drop("n")

    j = shares(real, "r").join(shares(fake, "s"), ["attribute", "value"], "full_outer")
    return j.groupBy("attribute").agg(
        (F.sum(F.abs(F.coalesce("r", F.lit(0.0)) - F.coalesce("s", F.lit(0.0)))) / 2).alias("tvd"))


def synthesize_products(spark: SparkSession, root: str, per_category: int = 5, seed: int = 42
                        ) -> DataFrame:
    t = Tables(spark, root)
    flat = taxonomy.flatten_tree(t.category_tree)
    obs = (pricing.invoice_observations(t.store_invoices)
           .unionByName(pricing.line_observations(distinct_lines(t.run_transactions))))
    long_obs = pricing.measures(pricing.to_paths(obs, flat, drop_roots=False))
    out = scratch_path(spark, "product_model")
    long_obs.write.parquet(f"{out}/observations")
    long_obs = spark.read.parquet(f"{out}/observations")
    dists = pricing.fit_distributions(long_obs)
    dists.write.parquet(f"{out}/parameters")
    dists = spark.read.parquet(f"{out}/parameters")
    pricing.kde_samples(long_obs, dists).write.parquet(f"{out}/samples")
    samples = spark.read.parquet(f"{out}/samples")
    idx = spark.range(1, per_category + 1).select(F.col("id").cast("int").alias("idx"))
    rows = dists.select("category_path").distinct().crossJoin(F.broadcast(idx))
    for measure, col in (("price", "unit_price"), ("quantity", "mean_quantity")):
        d = dists.where(F.col("measure") == measure).drop("measure")
        s = samples.where(F.col("measure") == measure).drop("measure")
        rows = synthesis.draw_numeric(rows, d, s, ["category_path"], col, seed,
                                      ["category_path", "idx"])
    keys = ["category_path", "idx"]
    lead = F.greatest(F.round(synthesis.normal(seed, "lead", 7.0, 2.0, *keys)).cast("int"), F.lit(1))
    order = F.greatest(synthesis.normal(seed, "order_cost", 20.0, 5.0, *keys), F.lit(1.0))
    hold = F.greatest(synthesis.normal(seed, "holding", 0.10, 0.02, *keys), F.lit(0.01))
    rows = rows.select(
        *keys, F.when(F.col("unit_price") <= 0, F.lit(1.0)).otherwise(F.col("unit_price"))
        .alias("unit_price"),
        F.greatest(F.col("mean_quantity"), F.lit(1.0)).alias("mean_quantity"),
        lead.alias("lead_days"), order.alias("ordering_cost"), hold.alias("holding_cost_per_unit"))
    eoq = F.sqrt(2.0 * 52.0 * F.col("mean_quantity") * F.col("ordering_cost")
                 / F.col("holding_cost_per_unit"))
    rows = rows.withColumn("eoq", eoq).withColumn(
        "stock", F.least(F.floor("eoq"), F.lit(100)).cast("int"))
    return assign_dense_ids(rows, keys, 0, "product_id").select(
        "product_id", "category_path", "unit_price", "mean_quantity", "lead_days", "ordering_cost",
        "holding_cost_per_unit", "eoq", "stock")


def sample_rows(spark: SparkSession, root: str, max_rows: int = 10000, seed: int = 42
                ) -> DataFrame:
    """Uniform sample without replacement of at most ``max_rows`` rows: those
    with the smallest draws (a bounded top-k, merged per task). A row's draw is
    fixed by the seed and its stored position, however the files are split."""
    df = read_table(spark, root, "shopper_purchases", position=True)
    draw = keyed_uniform(seed, "sample", F.col(f"{POSITION}.file"), F.col(f"{POSITION}.row"))
    return df.orderBy(draw, POSITION).limit(max_rows).drop(POSITION)


def meta_clusters(spark: SparkSession, root: str, k: int = 9, k_meta: int = 3, seed: int = 42
                  ) -> DataFrame:
    """Cluster shoppers and invoice customers separately, then cluster the two
    sets of cluster spend profiles together and give every customer its meta
    cluster.

    Each side's cluster profile is its mean log spend and mean log purchase
    count, standardised within the side so the two populations' scales meet;
    both profile sets are clustered together and the meta label is joined
    back to every customer.
    """
    t = Tables(spark, root)
    checkpoint_root(spark)
    shop = ft.user_features(t.shopper_purchases).select(
        F.lit("shopper").alias("source"), F.col("user_id").cast("string").alias("customer"),
        *ft.feature_names())
    cols = INVOICE_ATTRIBUTES
    inv = t.store_invoices.withColumn("v", F.col("unit_price") * F.col("quantity"))
    ids = assign_dense_ids(inv.select(*cols).distinct(), cols, 0, "cid")
    lines = sorted(r[0] for r in inv.select(F.lower(F.trim("product_line")).alias("pl"))
                   .where(F.col("pl").isNotNull()).distinct().collect())
    inv = inv.join(ids, cols).withColumn("pl", F.lower(F.trim("product_line")))
    inv_feats = inv.groupBy("cid").agg(
        F.log1p(F.count(F.lit(1))).alias("f_purchases"),
        F.log1p(F.coalesce(F.sum("v"), F.lit(0.0))).alias("f_spend"),
        *[F.log1p(F.count_if(F.col("pl") == p)).alias(f"f_line{i}") for i, p in enumerate(lines)])
    inv_cols = [c for c in inv_feats.columns if c != "cid"]
    inv_feats = inv_feats.select(F.lit("invoice").alias("source"),
                                 F.col("cid").cast("string").alias("customer"), *inv_cols)
    sides = []
    for df, fcols in ((shop, ft.feature_names()), (inv_feats, inv_cols)):
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        assigned, _ = cl.kmeans(df, fcols, k, seed)
        sides.append(assigned.select("source", "customer", "cluster", "f_spend", "f_purchases")
                     .checkpoint(eager=True))
        df.unpersist()
    profiles_ = []
    for side in sides:
        p = side.groupBy("source", "cluster").agg(F.avg("f_spend").alias("s"),
                                                  F.avg("f_purchases").alias("p"))
        p = ft.standardize(ft.standardize(p, "s", "zs"), "p", "zp")
        profiles_.append(p.select("source", "cluster", "zs", "zp"))
    prof = profiles_[0].unionByName(profiles_[1]).checkpoint(eager=True)
    meta, _ = cl.kmeans(prof, ["zs", "zp"], k_meta, seed, out="meta_cluster")
    rows = sides[0].unionByName(sides[1])
    return rows.join(meta.select("source", "cluster", "meta_cluster"), ["source", "cluster"]) \
        .select("source", "customer", "cluster", "meta_cluster")
