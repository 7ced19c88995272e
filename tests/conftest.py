"""Shared fixtures: one local Spark session, the test data folders and a DuckDB
runner over the same parquet tables."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import pytest

from storeline.session import build_session
from storeline.sources.tables import SCHEMAS

DATA_DIR = os.environ["TEST_DATA_DIR"]
TABLES = list(SCHEMAS) + ["customer", "supplier", "part", "orders", "lineitem"]


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="storeline-test-")
    s = build_session("local[4]", 4, "storeline-tests", {"spark.checkpoint.dir": ckpt})
    yield s
    s.stop()


@pytest.fixture(scope="session")
def small_root() -> str:
    return os.path.join(DATA_DIR, "sf0.001")


@pytest.fixture(scope="session")
def odd_root() -> str:
    return os.path.join(os.path.dirname(DATA_DIR.rstrip("/")), "odd") \
        if not os.path.isdir(os.path.join(DATA_DIR, "odd")) else os.path.join(DATA_DIR, "odd")


def duck(root: str, sql: str):
    """Run SQL in DuckDB with every table of ``root`` registered as a view."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}', "
                        f"file_row_number = true)")
    return con.execute(with_stored_order(sql)).fetchdf()


def with_stored_order(sql: str) -> str:
    """Break ties between rows of one run by their stored position, as the
    jobs do (the earlier row for first picks, the later for latest picks)."""
    return (sql.replace("ORDER BY run_time, run_id)", "ORDER BY run_time, run_id, file_row_number)")
               .replace("ORDER BY run_time DESC, run_id DESC)",
                        "ORDER BY run_time DESC, run_id DESC, file_row_number DESC)"))


def _norm(v):
    import numpy as np
    import pandas as pd

    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def assert_frames_match(spark_df, expected_pdf, rel=1e-9, abs_=1e-6):
    """Same rows (as multisets, in any order); floats within tolerance."""
    cols = list(expected_pdf.columns)
    got_cols = spark_df.columns
    assert got_cols == cols, f"columns differ: {got_cols} != {cols}"
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected_pdf.itertuples(index=False, name=None)]
    assert len(got) == len(exp), f"row counts differ: {len(got)} != {len(exp)}"
    got.sort(key=_key)
    exp.sort(key=_key)
    for g, e in zip(got, exp):
        for c, a, b in zip(cols, g, e):
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None:
                    assert a is None and b is None, f"{c}: {a} != {b} in {g} vs {e}"
                else:
                    assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_), \
                        f"{c}: {a} != {b} in {g} vs {e}"
            elif isinstance(b, datetime.datetime) and not isinstance(a, datetime.datetime) \
                    and isinstance(a, datetime.date):
                assert a == b.date(), f"{c}: {a} != {b}"
            else:
                assert a == b or (str(a) == str(b)), f"{c}: {a!r} != {b!r} in {g} vs {e}"
