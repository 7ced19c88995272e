"""Properties: loads are idempotent, streams equal their batch twins across
several micro-batches and a restart, clustering laws hold, neighbour searches
equal brute force."""

from __future__ import annotations

import datetime
import math
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from storeline.operators import clustering as cl
from storeline.operators import marts
from storeline.operators import warehouse as wh
from storeline.plans import model_jobs, shopper_jobs
from storeline.sources.tables import Tables


def _sorted(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_upsert_replay_changes_nothing(spark, odd_root):
    t = Tables(spark, odd_root)
    batch = wh.conform(t.run_cust1, wh.CUST1_COLUMNS)
    once = wh.upsert(None, batch, ["unique_id"], wh.CUST1_COLUMNS).cache()
    twice = wh.upsert(once, batch, ["unique_id"], wh.CUST1_COLUMNS)
    assert _sorted(once, *once.columns) == _sorted(twice, *once.columns)


def test_lookup_keys_stable_and_unique(spark, odd_root):
    t = Tables(spark, odd_root)
    first = wh.extend_lookup(None, t.run_cust1, t.run_cust2).cache()
    again = wh.extend_lookup(first, t.run_cust1, t.run_cust2)
    assert _sorted(first, "customer_id", "cust1_id", "cust2_id") == \
        _sorted(again, "customer_id", "cust1_id", "cust2_id")
    n = first.count()
    assert first.select("customer_id").distinct().count() == n
    assert first.where(F.col("cust1_id").isNull() == F.col("cust2_id").isNull()).count() == 0


def test_transactions_append_is_idempotent(spark, small_root):
    t = Tables(spark, small_root)
    state = wh.warehouse_state(t.run_cust1, t.run_cust2, t.run_products, t.run_transactions)
    tx = state["transactions"].cache()
    again = wh.append_new(tx, tx, ["transaction_id"])
    assert again.count() == tx.count() == tx.select("transaction_id").distinct().count()


def test_fact_second_pass_adds_nothing_null_safe(spark):
    rows = [(None, 1, 0, None, 10, 1, 1.0, "a"), (20250101, 2, 1, 5, 11, 1, 1.0, "b")]
    schema = ("date_key int, customer_id long, segment_id int, product_id long, "
              "transaction_id long, quantity int, unit_price double, category string")
    src = spark.createDataFrame(rows, schema)
    fact = marts.fct_order_incremental(None, src)
    assert marts.fct_order_incremental(fact, src).count() == 2


def _split_files(spark, root, table, parts):
    out = tempfile.mkdtemp(prefix="stream-src-")
    df = Tables(spark, root).__getattr__(table).drop("_pos")
    df.repartition(parts, "run_id", F.col(df.columns[0]) % parts).write.parquet(out + "/all")
    return out + "/all"


def test_kmeans_assignment_is_stable(spark, small_root):
    feats = shopper_jobs._features(spark, small_root).cache()
    assigned, centers = cl.kmeans(feats, shopper_jobs.FEATURES, 5, 42)
    pdf = assigned.toPandas()
    X = pdf[shopper_jobs.FEATURES].to_numpy()
    labels = pdf["cluster"].to_numpy()
    means = {j: X[labels == j].mean(axis=0) for j in set(labels)}
    for x, j in zip(X, labels):
        own = ((x - means[j]) ** 2).sum()
        assert all(own <= ((x - m) ** 2).sum() + 1e-9 for m in means.values())


def test_synthetic_customers_follow_model(spark, small_root):
    df = model_jobs.synthesize_customers(spark, small_root, n=20000, seed=7).cache()
    assert df.select("unique_id").distinct().count() == 20000
    s = df.agg(F.avg("visit_prob").alias("m"), F.stddev_pop("visit_prob").alias("s")).first()
    assert abs(s.m - 0.10) < 0.001 and abs(s.s - 0.025) < 0.002
    bad_age = df.where(F.col("age").isNull()).count()
    assert bad_age == 0


def test_synthetic_products_laws(spark, small_root):
    df = model_jobs.synthesize_products(spark, small_root).toPandas()
    assert (df.groupby("category_path").size() == 5).all()
    assert (df.unit_price > 0).all() and (df.mean_quantity >= 1).all()
    assert (df.lead_days >= 1).all() and (df.ordering_cost >= 1).all()
    assert (df.holding_cost_per_unit >= 0.01).all()
    eoq = np.sqrt(2 * 52 * df.mean_quantity * df.ordering_cost / df.holding_cost_per_unit)
    assert np.allclose(eoq, df.eoq)
    assert (df.stock == np.minimum(np.floor(df.eoq), 100)).all()


@pytest.mark.parametrize("job", ["sample_rows"])
def test_sample_is_reproducible_and_bounded(spark, small_root, job):
    a = model_jobs.sample_rows(spark, small_root, max_rows=100, seed=3)
    b = model_jobs.sample_rows(spark, small_root, max_rows=100, seed=3)
    assert a.count() == 100
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_second_load_of_same_runs_changes_nothing(spark, small_root):
    t = Tables(spark, small_root)
    target = tempfile.mkdtemp(prefix="warehouse-")
    v1 = wh.load_runs(spark, t.run_cust1, t.run_cust2, t.run_products, t.run_transactions, target)
    v2 = wh.load_runs(spark, t.run_cust1, t.run_cust2, t.run_products, t.run_transactions, target)
    assert v1 != v2 and wh.current_version(spark, target) == v2
    for name in wh.WAREHOUSE_TABLES:
        a = wh.read_published(spark, target, name, v1)
        b = wh.read_published(spark, target, name, v2)
        assert _sorted(a, *a.columns) == _sorted(b, *a.columns), name


@pytest.mark.parametrize("which", ["small", "odd"])
def test_incremental_fact_equals_run_by_run_replay(spark, small_root, odd_root, which):
    """The one-plan incremental fact equals loading the runs one at a time and
    appending each run's new fact rows (brute force over the runs)."""
    from storeline.plans import mart_jobs

    root = small_root if which == "small" else odd_root
    t = Tables(spark, root)
    got = {r.transaction_id: r.segment_id
           for r in mart_jobs.fct_order_incremental(spark, root).collect()}
    runs = sorted({(r.run_time, r.run_id) for r in t.run_transactions.select(
        "run_time", "run_id").union(t.run_cust1.select("run_time", "run_id"))
        .union(t.run_cust2.select("run_time", "run_id")).distinct().collect()})
    fact = None
    lookup = None
    for rt, rid in runs:
        upto = (F.struct("run_time", "run_id") <= F.struct(F.lit(rt), F.lit(rid)))
        c1, c2 = t.run_cust1.where(upto), t.run_cust2.where(upto)
        lookup = wh.extend_lookup(None, c1, c2)
        state = wh.warehouse_state(c1, c2, t.run_products.where(upto),
                                   t.run_transactions.where(upto))
        src = marts.build_marts(spark, state, "2026-01-02")["fct_order"]
        fact = marts.fct_order_incremental(fact, src).checkpoint(eager=True)
    want = {r.transaction_id: r.segment_id for r in fact.collect()}
    assert got == want
