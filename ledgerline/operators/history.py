"""What was known when: order totals as they stood at any past moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.money import amount_rate, to_money
from ledgerline.operators.totals import ORDER_TOTAL_TYPE


def order_total_history(lines: DataFrame) -> DataFrame:
    """Every total that an order has had: ``order_id``, ``known_from``, ``known_until`` (null: still valid), ``total_price``.

    Lines that arrive at the same moment are summed first, so an order has one
    row per moment, and the running sum passes over those rows only.
    """
    moments = lines.groupBy("order_id", F.col("arrived_at").alias("known_from")).agg(F.sum(amount_rate()).alias("amount"))
    order = Window.partitionBy("order_id").orderBy("known_from")
    total = F.sum("amount").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return moments.select(
        "order_id", "known_from", F.lead("known_from").over(order).alias("known_until"),
        to_money(total, ORDER_TOTAL_TYPE).alias("total_price"))


def totals_known_at(history: DataFrame, moments: DataFrame) -> DataFrame:
    """Look up the total that was known of ``moments``' ``order_id`` at its ``moment``; rows without one yet stay out."""
    known = (F.col("known_from") <= F.col("moment")) & (F.col("known_until").isNull() | (F.col("known_until") > F.col("moment")))
    return moments.join(history, "order_id").where(known).select(*moments.columns, "total_price")


ORDER_TOTAL_HISTORY_SQL = """
WITH moments AS (
  SELECT order_id, arrived_at, sum(unit_price * quantity * (1 - discount)) AS amount
  FROM order_lines GROUP BY order_id, arrived_at)
SELECT order_id, arrived_at AS known_from, lead(arrived_at) OVER w AS known_until,
       CAST(round(sum(amount) OVER w, 2) AS DECIMAL(10,2)) AS total_price
FROM moments WINDOW w AS (PARTITION BY order_id ORDER BY arrived_at)
"""
