"""The standing warehouse: folder by folder equals all at once, old parts stay
as they are, and failed key tests publish nothing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from storeline.operators import standing
from storeline.operators.standing import FailedKeys, StandingWarehouse

CUST = ("unique_id long, segment_id int, age int, gender string, city_category string, stay_in_current_city_years string, "
        "marital_status string, visit_prob double, run_id string, run_time string")
CUST2 = ("unique_id long, segment_id int, branch string, city string, customer_type string, gender string, "
         "payment_method string, run_id string, run_time string")
PRODUCT = ("product_id long, category string, unit_price double, lead_days int, ordering_cost double, EOQ double, stock int, "
           "holding_cost_per_unit double, run_id string, run_time string")
LINE = ("transaction_id long, unique_id long, product_id long, unit_price double, quantity int, date_purchased string, "
        "category string, cust_type string, run_id string, run_time string")


def runs(spark, customers, lines):
    """Run files made up for a test: (id, segment, day) and (id, customer, day)."""
    return (spark.createDataFrame([(i, s, 30, "F", "A", "1", "0", 0.5, f"r{d}", d) for i, s, d in customers], CUST),
            spark.createDataFrame([], CUST2), spark.createDataFrame([(1, "A > B", 2.0, 1, 1.0, 5.0, 3, 1.0, "r1", "20250101")], PRODUCT),
            spark.createDataFrame([(t, c, 1, 2.0, 1, "20250101", "b", " cust1", f"r{d}", d) for t, c, d in lines], LINE))


def files(root):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(root) for f in names
            if f.endswith(".parquet")}


def test_failed_key_tests_publish_nothing(spark, tmp_path, monkeypatch):
    w = StandingWarehouse(spark, str(tmp_path))
    first = runs(spark, [(1, 0, "20250101")], [(10, 1, "20250101")])
    w.load("20250101", *first)
    double = standing.order_rows
    monkeypatch.setattr(standing, "order_rows", lambda *a: double(*a).unionByName(double(*a)))
    with pytest.raises(FailedKeys, match="fct_order: 1 repeated keys"):
        w.load("20250102", *runs(spark, [(1, 0, "20250102")], [(12, 1, "20250102")]))
    assert w.current().number == 1 and w.read("transactions").count() == 1
