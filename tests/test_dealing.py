"""On large tables a task must hold a bounded number of rows. A few rows stand
in for many here: the bound is lowered instead."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from storeline.operators import audit, lines, pricing, reexports, warehouse
from storeline.operators.dealing import spread
from storeline.plans import model_jobs, shopper_jobs
from storeline.sources.tables import Tables


def most_rows(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.fixture(scope="module")
def sales(spark, small_root):
    return Tables(spark, small_root).run_transactions


def test_few_rows_stay_as_they_are(spark):
    df = spark.range(100)
    assert spread(df, 100, 50, "id") is df
    assert spread(df, 100, 10, "id").rdd.getNumPartitions() == 10


def test_rows_are_never_dealt_over_more_parts_than_are_written_directly(spark):
    assert spread(spark.range(100), 1000, 1, "id").rdd.getNumPartitions() == 200


def test_distinct_lines_are_picked_in_small_parts(monkeypatch, sales):
    whole = lines.distinct_lines(sales)
    monkeypatch.setattr(lines, "LINES", 100)
    parts = lines.distinct_lines(sales)
    assert most_rows(parts) < 200 < most_rows(whole)
    assert parts.exceptAll(whole).isEmpty() and whole.exceptAll(parts).isEmpty()


def test_lines_are_not_sorted_to_find_their_customer(sales, spark, small_root, capsys):
    t = Tables(spark, small_root)
    warehouse.resolve_transactions(sales, warehouse.extend_lookup(None, t.run_cust1, t.run_cust2)).explain()
    assert "ShuffledHashJoin" in capsys.readouterr().out


def test_loads_are_audited_in_small_parts(monkeypatch, sales, spark, small_root):
    t = Tables(spark, small_root)
    monkeypatch.setattr(audit, "LINES", 100)
    assert most_rows(audit.load_outcomes(sales, t.run_cust1, t.run_cust2)) < 250


def test_reexports_are_found_in_small_parts(monkeypatch, sales, capsys):
    monkeypatch.setattr(reexports, "LINES", 100)
    reexports.restated_daily_sales(sales).explain()
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out


def test_samples_are_numbered_in_small_parts(monkeypatch, spark):
    # made-up prices of two categories, the first far larger
    prices = spark.range(1000).selectExpr("if(id < 900, 'a', 'b') AS category_path", "'price' AS measure", "cast(id * 7 % 1000 AS double) AS value")
    monkeypatch.setattr(pricing, "LINES", 100)
    samples = pricing.kde_samples(prices, pricing.fit_distributions(prices))
    assert most_rows(samples) < 250
    for path, size in (("a", 900), ("b", 100)):
        found = samples.where(F.col("category_path") == path).orderBy("sample_index").collect()
        assert [r.sample_index for r in found] == list(range(size))
        assert [r.value for r in found] == sorted(r.value for r in found)


def test_trees_are_grown_from_small_parts(monkeypatch, spark, small_root):
    held = []
    monkeypatch.setattr(shopper_jobs, "VECTORS", 100)
    monkeypatch.setattr(shopper_jobs.cl, "gbt_importance", lambda df, *_: held.append(most_rows(df)) or [("x0", 1.0)])
    shopper_jobs.feature_importance(spark, small_root)
    assert held[0] <= 110


def test_segments_are_fitted_on_small_parts(monkeypatch, spark, small_root):
    held, kmeans = [], model_jobs.cl.kmeans
    monkeypatch.setattr(model_jobs, "VECTORS", 50)
    monkeypatch.setattr(model_jobs.cl, "kmeans", lambda df, *a, **k: held.append(most_rows(df)) or kmeans(df, *a, **k))
    model_jobs.fit_source(Tables(spark, small_root).store_invoices)
    assert held[0] <= 60
