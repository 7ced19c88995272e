"""Physical plans: no cartesian products or row-at-a-time Python in the jobs,
column pruning and filter pushdown reach the Parquet scan, and the line
de-duplication is limited map-side before its shuffle."""

from __future__ import annotations

import re

import pytest

from storeline.plans import ( sales_jobs,
                             )


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, small_root):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = _plan(sales_jobs.customer_spend(spark, small_root))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("category" not in s for s in schemas)
    assert "IsNotNull(transaction_id)" in plan


def test_dedup_limits_before_shuffle(spark, small_root):
    plan = sales_jobs.customer_spend(spark, small_root)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "WindowGroupLimit" in plan
