"""Saved purchase histories: nested lists of each customer to flat fact rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.functions.columns import parse_date_text


def flatten_history(state: DataFrame, history_col: str = "purchase_history") -> DataFrame:
    """One row for each purchase in lists of ``{category, purchases}``.

    Each purchase keeps every other column of its state row (customer type, id,
    run) plus its category and its position in the category's list. Together
    these identify it: a restored history that is exported again under a new run
    can be told by (customer, category, position), whatever new ids it got.
    Dates are ``YYYYMMDD`` or, once restored, ISO timestamps.
    """
    keep = [c for c in state.columns if c != history_col]
    by_category = state.select(*keep, F.explode(history_col).alias("_h")).select(
        *keep, F.col("_h.category").alias("category"), F.posexplode("_h.purchases").alias("position", "_p"))
    return by_category.select(*keep, "category", "position", "_p.product_id", "_p.unit_price", "_p.quantity",
                              parse_date_text(F.substring_index("_p.date_purchased", "T", 1)).alias("date_purchased"))
