"""Rules of single jobs on small rows made up for these tests."""

from __future__ import annotations

import datetime
import logging

import numpy as np
import pytest
from pyspark.sql import functions as F

from storeline.operators import features, marts, offers, reexports, roles, sweep
from storeline.operators import warehouse as wh
from storeline.plans import mart_jobs, model_jobs, runs_jobs, shopper_jobs
from storeline.sources import snapshots
from storeline.sources.tables import POSITION, Tables, read_table


def test_exporting_a_run_again_leaves_net_revenue(spark, small_root):
    tx = Tables(spark, small_root).run_transactions
    last = tx.agg(F.max("run_id")).first()[0]
    full = tx.where((F.col("run_id") == last) & F.expr("unique_id is not null and product_id is not null and "
                                                       "unit_price is not null and quantity is not null"))
    again = full.withColumn("transaction_id", F.col("transaction_id") + 10_000_000).withColumn("run_id", F.lit("later"))
    net = lambda df: {r.day: round(r.net_revenue, 4) for r in reexports.restated_daily_sales(df).collect()}
    assert net(tx.unionByName(again)) == net(tx)


@pytest.mark.parametrize("ranges", [1, 8])
def test_nearest_offers_match_brute_force(spark, ranges):
    rng = np.random.default_rng(4)
    bids = [("x", float(p) / 4, i) for i, p in enumerate(rng.integers(0, 400, 90))] + [("y", 5.0, 1)]
    asks = [("x", float(p) / 8) for p in rng.integers(-40, 900, 150)] + [("y", 2.0), ("z", 1.0), (None, 1.0)]
    got = offers.nearest_offers(spark.createDataFrame(asks, "leaf string, wanted double"),
                                spark.createDataFrame(bids, "leaf string, price double, product_id long"), "leaf", ranges)
    got = {(r.leaf, r.wanted): r.product_id for r in got.collect()}
    best = lambda g, w: min(((round(abs(p - w), 2), p, i) for k, p, i in bids if k == g))[2]
    assert got == {(g, w): best(g, w) for g, w in asks if g in ("x", "y")}


def test_all_k_settle_on_separate_groups(spark):
    rng = np.random.default_rng(7)
    centres = np.array([[0, 0], [50, 0], [0, 50], [50, 50]], float)
    points = np.vstack([c + rng.normal(0, 1, (40, 2)) for c in centres])
    df = spark.createDataFrame([tuple(map(float, p)) for p in points], "a double, b double").repartition(3)
    got = dict(sweep.sums_of_squares(df, range(2, 7), 1))
    own = sum(((points[i:i + 40] - points[i:i + 40].mean(0)) ** 2).sum() for i in range(0, 160, 40))
    assert np.isclose(got[4], own) and got[2] > got[3] > got[4] > got[5] > got[6] > 0
    few = spark.createDataFrame([(1.0,), (1.0,), (3.0,)], "a double")
    assert sweep.sums_of_squares(few, range(2, 4), 1) == [(2, 0.0), (3, 0.0)]


def dealt_to(monkeypatch) -> list[int]:
    """Filled with the number of partitions that each pass of the clusterings compares."""
    parts, one_pass = [], sweep.one_pass
    monkeypatch.setattr(sweep, "one_pass", lambda blocks, *a: parts.append(blocks.getNumPartitions()) or one_pass(blocks, *a))
    return parts


def test_few_vectors_are_compared_on_all_cores(spark, monkeypatch):
    parts = dealt_to(monkeypatch)
    sweep.sums_of_squares(spark.range(100).selectExpr("double(id * id % 37) a").coalesce(1), range(2, 4), 1)
    assert set(parts) == {spark.sparkContext.defaultParallelism}


def test_scaled_features_are_kept_once(spark, small_root, monkeypatch):
    kept = lambda: spark.sparkContext._jsc.getPersistentRDDs().size()
    before, during, one_pass = kept(), [], sweep.one_pass
    monkeypatch.setattr(sweep, "one_pass", lambda *a: during.append(kept()) or one_pass(*a))
    shopper_jobs.elbow_curve_scaled(spark, small_root, range(2, 4))
    assert max(during) <= before + 2 and kept() == before  # the vectors, as rows and as matrices


def test_lookup_check_finds_broken_rows(spark):
    schema = "customer_id long, cust1_id long, cust2_id long"
    wh.check_lookup(spark.createDataFrame([(1, 5, None), (2, None, 5)], schema))
    for rows in ([(1, 5, 6)], [(1, None, None)], [(1, 5, None), (2, 5, None)]):
        with pytest.raises(ValueError, match="customer lookup"):
            wh.check_lookup(spark.createDataFrame(rows, schema))


def test_sample_does_not_depend_on_file_splits(spark, small_root):
    draw = lambda: sorted(map(str, model_jobs.sample_rows(spark, small_root, max_rows=300).collect()))
    first = draw()
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    try:
        assert draw() == first and len(first) == 300
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_roles_sniff_the_first_stored_values(spark, tmp_path):
    rows = spark.range(4000, numPartitions=1).select(F.when(F.col("id") < 100, "2025-01-01").otherwise(
        F.concat(F.lit("x"), F.col("id") % 2000)).alias("when"))
    rows.write.option("parquet.block.size", 4096).parquet(str(tmp_path / "raw.parquet"))
    stored = read_table(spark, str(tmp_path), "raw", position=True)
    assert POSITION in stored.columns
    assert [r[:2] for r in roles.infer_roles(stored.repartition(6))] == [("when", "datetime")]


def test_resuming_needs_a_line_for_the_newest_folder(spark, small_root):
    manifest = Tables(spark, small_root).run_manifest
    folders = [r[0] for r in manifest.select("folder").distinct().collect()]
    assert snapshots.resume_point(manifest, folders).count() == 1
    with pytest.raises(ValueError, match="no line"):
        snapshots.resume_point(manifest, folders + ["run_ts=99991231_001"])


def test_indicator_columns_follow_their_values(spark):
    df = spark.createDataFrame([(i, "b" if i % 2 else "a") for i in range(250)], "n int, s string")
    columns = features.one_hot(df, ["n", "s"]).columns
    assert columns == [f"n_{i}" for i in range(250)] + ["s_a", "s_b"]


def test_calendar_ends_with_the_latest_transaction(spark):
    tx = spark.createDataFrame([(datetime.date(2027, 2, 3),), (None,)], "date_purchased date")
    days = marts.dim_date(tx, "2023-01-01").agg(F.min("date_key"), F.max("date_key"), F.count("*")).first()
    assert tuple(days) == (20230101, 20270203, 1495)


def test_star_schema_reports_failing_tests(spark, small_root, monkeypatch, caplog):
    whole = marts.dim_products
    monkeypatch.setattr(marts, "dim_products", lambda p: whole(p).unionByName(whole(p)))
    with caplog.at_level(logging.WARNING):
        mart_jobs.build_star_schema(spark, small_root)
    assert "dim_products fails its test unique" in caplog.text


def test_fact_reads_sales_lines_once(spark, small_root, capsys):
    mart_jobs.fct_order_incremental(spark, small_root).explain()
    assert capsys.readouterr().out.count("ReadSchema: struct<transaction_id") == 1


def test_fact_grows_on_existing_rows_or_is_built_again(spark, small_root):
    fact = mart_jobs.fct_order_incremental(spark, small_root).checkpoint()
    held = fact.where("transaction_id % 2 = 0").withColumn("segment_id", F.lit(-1))
    grown = mart_jobs.fct_order_incremental(spark, small_root, existing=held)
    assert grown.count() == fact.count() and grown.where("segment_id = -1").count() == held.count()
    assert mart_jobs.fct_order_incremental(spark, small_root, held, full_refresh=True).where("segment_id = -1").count() == 0


def test_histories_flatten_to_every_saved_purchase(spark, small_root):
    saved = Tables(spark, small_root).saved_customers
    n = saved.select(F.expr("aggregate(coalesce(purchase_history, array()), 0, (n, h) -> n + size(h.purchases))").alias("n")).agg(F.sum("n")).first()[0]
    flat = runs_jobs.flatten_purchase_history(spark, small_root)
    assert flat.count() == n and flat.where("date_purchased is null").count() == 0


def test_registry_is_compared_with_the_run_files(spark, small_root):
    t = Tables(spark, small_root)
    got = {r.entity: r for r in runs_jobs.reconcile_ids(spark, small_root).collect()}
    products = {r[0] for r in t.run_products.select("product_id").distinct().collect()}
    r = got["Product"]
    assert set(got) == {"Cust1", "Cust2", "Product", "Transaction"}
    assert r.ids == len(products) and r.consistent == (products == set(range(r.seed, r.next_value)))
