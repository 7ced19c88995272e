"""Recommendations, baskets, forecasts and synthetic customers on small rows made up
for these tests, and the laws that their results keep."""

from __future__ import annotations

import datetime

import pytest
from storeline.plans import model_jobs
from storeline.sources.tables import Tables

LINE = "cust_type string, unique_id long, product_id long, category string, date_purchased string"


def test_synthetic_invoice_customers_follow_the_model(spark, small_root):
    model = model_jobs._model(spark, small_root, "cust2")
    n = 40_000
    rows = model_jobs.draw_customers(model, model_jobs.INVOICE_ATTRIBUTES, n, 7).cache()
    weights = {r.segment: r.weight for r in model["weights"].collect()}
    sizes = {r.segment_id: r["count"] for r in rows.groupBy("segment_id").count().collect()}
    assert all(abs(sizes.get(s, 0) / n - w) < 0.01 for s, w in weights.items())
    chance = {(r.segment, r.column_name, r.value): r.probability for r in model["frequencies"].collect()}
    drawn = rows.unpivot(["segment_id"], model_jobs.INVOICE_ATTRIBUTES, "c", "v").groupBy("segment_id", "c", "v").count().collect()
    assert all(r.v is not None and chance[r.segment_id, r.c, r.v] > 0 for r in drawn)
    assert all(abs(r["count"] / sizes[r.segment_id] - chance[r.segment_id, r.c, r.v]) < 0.03 for r in drawn if sizes[r.segment_id] > 5000)


def test_synthetic_invoice_customers_are_new(spark, small_root):
    got = model_jobs.synthesize_invoice_customers(spark, small_root, n=500)
    old = Tables(spark, small_root).run_cust2.select("unique_id")
    assert got.select("unique_id").distinct().count() == 500 and got.join(old, "unique_id").count() == 0
