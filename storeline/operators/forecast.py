"""Forecast of product demand."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = 28
RECENT = (56, 112)  # days that the faster forecasts look back
SHARES = (0.25, 0.5)  # how much these weigh beside the mean of all days


def forecast_demand(products: DataFrame, sold: DataFrame, first, last) -> DataFrame:
    """Units of the 28 days after ``last`` for each product, beside a forecast
    of the last 28 days made in the same way and their real units.

    A forecast is a product's mean of all days, mixed with that of recent days
    where this mix would have been nearer to the 28 days before the forecast,
    over all products. ``sold`` holds units by product and day. It is read
    once, into a few sums a product.
    """
    if last is None:
        return products.select("product_id", F.lit(0).cast("long").alias("actual"), F.lit(0.0).alias("backtest"), F.lit(0.0).alias("forecast"))
    length = (last - first).days + 1
    age = F.datediff(F.lit(last), "day")  # 0 on the last day
    sums = {}

    def units(start: int, days: int | None = None) -> Column:
        """Units of ``days`` days (or all) that end ``start`` days before the last one."""
        name = f"u{start}_{days or 'all'}"
        wanted = age >= start if days is None else (age >= start) & (age < start + days)
        sums[name] = F.sum(F.when(wanted, F.col("sold")).otherwise(0)).alias(name)
        return F.coalesce(F.col(name), F.lit(0))

    def estimates(start: int) -> list[Column]:
        """The plain mean, then its mixes with recent days."""
        known = length - start
        if known <= 0:
            return [F.lit(0.0)]
        plain = units(start) * (SPAN / known)
        return [plain] + [plain * (1 - share) + units(start, days) * (SPAN / days) * share
                          for days in RECENT if days < known for share in SHARES]

    choices = {start: (estimates(start), estimates(start + SPAN), units(start, SPAN)) for start in (0, SPAN)}
    table = products.join(sold.groupBy("product_id").agg(*sums.values()), "product_id", "left").checkpoint()
    errors = table.agg(*[F.sum(F.abs(e - real)).alias(f"e{start}_{i}") for start, (_, tried, real) in choices.items()
                         for i, e in enumerate(tried)]).first()

    def chosen(start: int) -> Column:
        made, tried, _ = choices[start]
        best = min(range(len(tried)), key=lambda i: (errors[f"e{start}_{i}"] or 0.0, i))
        return F.greatest(made[best], F.lit(0.0)).cast("double")

    return table.select("product_id", units(0, SPAN).cast("long").alias("actual"),
                        chosen(SPAN).alias("backtest"), chosen(0).alias("forecast"))
