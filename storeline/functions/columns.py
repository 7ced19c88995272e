"""Scalar column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date_text(c: str | Column) -> Column:
    """Date from run-file date text: ``YYYYMMDD``, ``YYYY-MM-DD`` or ``YYYYMMDD.0``.

    Any other text, or an impossible calendar date, gives null.
    """
    s = _col(c)
    return (F.when(s.rlike(r"^[0-9]{8}$"), F.try_to_date(s, "yyyyMMdd"))
             .when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(s, "yyyy-MM-dd"))
             .when(s.rlike(r"^[0-9]{8}\.0$"),
                   F.try_to_date(F.substring(s, 1, 8), "yyyyMMdd")))


def date_key(d: str | Column) -> Column:
    """Integer ``yyyyMMdd`` key of a date column (null stays null)."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def cust_type(c: str | Column, trim_others: bool = True) -> Column:
    """'Cust1' / 'Cust2' when the text matches ignoring case and outer spaces.

    Other values are returned trimmed (or exactly as given with
    ``trim_others=False``).
    """
    s = _col(c)
    t = F.lower(F.trim(s))
    return (F.when(t == "cust1", F.lit("Cust1"))
             .when(t == "cust2", F.lit("Cust2"))
             .otherwise(F.trim(s) if trim_others else s))


def clean_label(c: str | Column) -> Column:
    """Trimmed, lower-cased label used when labels are compared across sources."""
    return F.lower(F.trim(_col(c)))


def order_value(price: str | Column = "unit_price", qty: str | Column = "quantity") -> Column:
    """Price times quantity; null when either is null."""
    return _col(price) * _col(qty)


def run_order(time_col: str = "run_time", id_col: str = "run_id") -> list[Column]:
    """Sort expressions that order runs: by run date text, then run id."""
    return [F.col(time_col), F.col(id_col)]


def keyed_uniform(seed: int, salt: str, *keys: str | Column) -> Column:
    """A uniform draw in (0, 1) fixed by ``seed``, ``salt`` and the row's keys.

    Unlike ``rand()`` it does not depend on partitioning or task retries, so a
    recomputed partition (after a lost executor) draws the same values.
    """
    h = F.xxhash64(F.lit(int(seed)), F.lit(salt), *[_col(k) for k in keys])
    return (F.shiftrightunsigned(h, 11).cast("double") + 0.5) / float(2 ** 53)


def keyed_normal(seed: int, salt: str, *keys: str | Column) -> Column:
    """A standard normal draw fixed by its keys (Box-Muller on two keyed uniforms)."""
    u1 = keyed_uniform(seed, salt + "#1", *keys)
    u2 = keyed_uniform(seed, salt + "#2", *keys)
    return F.sqrt(-2.0 * F.log(u1)) * F.cos(2.0 * math.pi * u2)
