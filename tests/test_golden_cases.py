"""Hand-made rows for the business rules, including odd rows: nulls, ties,
empty input and one-row groups. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from storeline.functions.columns import parse_date_text
from storeline.operators import  offers, taxonomy
from storeline.operators.categorize import categorize
from storeline.operators.lines import distinct_lines
from storeline.operators.pricing import impute_sparse
from storeline.sources.tables import SCHEMAS


def _tx(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["run_transactions"])


def test_date_text_spellings(spark):
    df = spark.createDataFrame([("20250101",), ("2025-02-03",), ("20250304.0",), ("20250230",),
                                ("2025/01/01",), (None,), ("",)], "t string")
    got = [r[0] for r in df.select(parse_date_text("t")).collect()]
    assert got == [dt.date(2025, 1, 1), dt.date(2025, 2, 3), dt.date(2025, 3, 4), None, None,
                   None, None]


def test_match_offer_cheapest_else_first(spark):
    products = spark.createDataFrame(
        [(1, "A > Fruit", 9.0, 5, "20250101", "r"), (2, "A > Fruit", 4.0, 5, "20250101", "r"),
         (3, "A>fruit ", 12.0, 5, "20250101", "r")],
        "product_id long, category string, unit_price double, stock int, run_time string, run_id string")
    lines = spark.createDataFrame([(10, "Fruit", 10.0), (11, "fruit", 3.0), (12, "veg", 3.0)],
                                  "transaction_id long, category string, unit_price double")
    got = {r.transaction_id: (r.matched_product_id, r.within_price)
           for r in offers.match_offers(lines, products).collect()}
    assert got == {10: (2, True), 11: (1, False), 12: (None, None)}


def test_distinct_lines_keeps_earliest_run(spark):
    rows = [(1, 7, 1, 2.0, 1, "20250101", "a", "Cust1", "r2", "20250102"),
            (1, 7, 1, 3.0, 1, "20250101", "a", "Cust1", "r1", "20250101"),
            (2, 7, 1, 5.0, 1, "20250101", "a", "Cust1", "r1", "20250101")]
    got = {r.transaction_id: r.unit_price for r in distinct_lines(_tx(spark, rows)).collect()}
    assert got == {1: 3.0, 2: 5.0}


def test_taxonomy_ids_and_paths(spark):
    tree = spark.createDataFrame(
        [(10, None, 1, "Root"), (20, 10, 2, "B"), (21, 10, 1, "A"), (30, 21, 1, "Leaf")],
        SCHEMAS["category_tree"])
    got = {r.node_id: (r.cat_id, r.parent_id, r.level, r.path)
           for r in taxonomy.flatten_tree(tree).collect()}
    assert got[30] == ("1-1-1", "1-1", 3, "Root > A > Leaf")
    assert got[20] == ("1-2", "1", 2, "Root > B")
    assert got[10] == ("1", "-", 1, "Root")


def test_categorize_golden_names(spark):
    kw = spark.createDataFrame(
        [(1, "Produce", "Vegetables", "pepper"), (2, "Meat & Seafood", "Fish", "cod"),
         (3, "Spices", "Seasoning", "pepper"), (4, "Beverages", "Hot", "coffee"),
         (5, "Non-Food Items", "Items", "cup")], SCHEMAS["category_keywords"])
    names = spark.createDataFrame(
        [(1, "Cod - Salted, Boneless", 1.0), (2, "Coffee Cup 8oz 5338cd", 1.0),
         (3, "Pepper - Black", 1.0), (4, None, 1.0), (5, "zzzz qqqq", 1.0)],
        SCHEMAS["product_master"])
    got = {r.product_id: (r.main_category, r.sub_category, r.confidence)
           for r in categorize(names, kw).collect()}
    assert got[1] == ("Meat & Seafood", "Fish", 100)
    assert got[2] == ("Non-Food Items", "Items", 100)
    assert got[3] == ("Produce", "Vegetables", 100)
    assert got[4] == ("Invalid", "Invalid", 0)
    assert got[5] == ("Uncategorized", "Low Confidence", 30)


def test_impute_single_observation_category(spark):
    # siblings with counts 1, 8, 4 under one root
    t = spark.createDataFrame(
        [("R > a", 10.0, 2.0, 3.0, None, 1), ("R > b", 13.7675, 2.556436, 5.0, 30.854497, 8),
         ("R > c", 23.4925, 11.061044, 6.0, 19.345542, 4)],
        "category_path string, avg_unit_price double, std_price double, avg_quantity double, "
        "std_quantity double, quantity_count long")
    r = {x.category_path: x for x in impute_sparse(t).collect()}["R > a"]
    assert math.isclose(r.avg_quantity, 13 / 3, rel_tol=1e-9)
    assert math.isclose(r.std_quantity, (30.854497 + 19.345542) / 2, rel_tol=1e-9)
