"""Demand forecasts per product, from past sales alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Months of sales before the cutoff that a forecast averages. Single months of a product are mostly noise.
HISTORY_MONTHS = 24


def demand_forecast(products: DataFrame, orders: DataFrame, lines: DataFrame, cutoff: str, months: int = 3,
                    history: int = HISTORY_MONTHS) -> DataFrame:
    """``product_id``, ``month`` and ``units_forecast`` for every product and each of the ``months`` from ``cutoff`` on.

    A month's forecast is the product's mean daily demand over the ``history``
    months before the cutoff, times the month's days. Only orders sold and lines
    arrived before the cutoff count. Products without such sales, or with more
    units taken back than sold, get zero.
    """
    until = F.lit(cutoff).cast("timestamp_ntz")
    since = F.add_months(until, -history)
    recent = orders.where((F.col("sold_at") >= since) & (F.col("sold_at") < until)).select("order_id")
    sold = (
        lines.where(F.col("arrived_at") < until).select("order_id", "product_id", "quantity")
        .join(recent, "order_id", "left_semi")
        .groupBy("product_id").agg(F.sum("quantity").alias("units"))
    )
    daily = F.greatest(F.coalesce("units", F.lit(0)), F.lit(0)) / F.datediff(until, since)
    first = F.trunc(until, "month")
    upcoming = F.sequence(first, F.add_months(first, months - 1), F.expr("INTERVAL 1 MONTH"))
    return (
        products.select("product_id").join(sold, "product_id", "left")
        .select("product_id", daily.alias("daily"), F.explode(upcoming).alias("month"))
        .select("product_id", "month", (F.col("daily") * F.day(F.last_day("month"))).cast("double").alias("units_forecast"))
    )
