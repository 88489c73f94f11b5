"""Incremental maintenance: stock after new lines, and totals of touched orders only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.totals import ORDER_TOTAL_TYPE, backfill_order_totals, order_totals


def stock_decrement(products: DataFrame, new_lines: DataFrame) -> DataFrame:
    """All columns of ``products``, with stock lowered by the quantities of new lines (null quantity counts 0).

    New lines are summed per product first; products without new lines keep
    their stock, null stays null, and lines of unknown products are ignored.
    """
    sold = new_lines.groupBy("product_id").agg(F.sum(F.coalesce(F.col("quantity"), F.lit(0))).alias("_sold"))
    left = F.col("units_in_stock").cast("bigint") - F.coalesce(F.col("_sold"), F.lit(0)).cast("bigint")
    return products.join(sold, "product_id", "left").withColumn("units_in_stock", left).select(*products.columns)


def refresh_order_totals(stored: DataFrame, lines: DataFrame, new_lines: DataFrame,
                         discount_mode: str = "rate") -> DataFrame:
    """Stored orders with the totals of orders touched by ``new_lines`` recomputed from all their lines.

    ``lines`` holds every line, old and new. Only lines of touched orders are
    re-aggregated (a semi-join on the touched ids), so the cost follows the
    size of the change, not of the ledger.
    """
    touched = new_lines.select("order_id").distinct()
    recomputed = order_totals(lines.join(touched, "order_id", "left_semi"), discount_mode).select(
        "order_id", F.col("total_price").alias("_new"), F.lit(True).alias("_touched")
    )
    return stored.join(recomputed, "order_id", "left").select(
        *[c for c in stored.columns if c != "total_price"],
        F.when(F.col("_touched"), F.coalesce(F.col("_new"), F.lit(0).cast(ORDER_TOTAL_TYPE)))
        .otherwise(F.col("total_price"))
        .cast(ORDER_TOTAL_TYPE)
        .alias("total_price"),
    )


def split_by_arrival(lines: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """(old, new): lines arrived before ``cutoff``, and all others; a line without an arrival time is new."""
    at = F.lit(cutoff).cast("timestamp_ntz")
    return lines.where(F.col("arrived_at") < at), lines.where((F.col("arrived_at") >= at) | F.col("arrived_at").isNull())


def stored_then_refreshed(orders: DataFrame, lines: DataFrame, cutoff: str) -> DataFrame:
    """Totals backfilled from lines before ``cutoff``, then refreshed with the rest."""
    old, new = split_by_arrival(lines, cutoff)
    stored = backfill_order_totals(orders, old)
    return refresh_order_totals(stored, lines, new)


STOCK_DECREMENT_SQL = """
WITH s AS (
  SELECT product_id, sum(coalesce(quantity, 0)) AS sold FROM order_lines
  WHERE arrived_at >= TIMESTAMP '2026-07-01 00:00:00' OR arrived_at IS NULL GROUP BY product_id)
SELECT p.product_id, CAST(p.units_in_stock - coalesce(s.sold, 0) AS BIGINT) AS units_in_stock
FROM products p LEFT JOIN s ON s.product_id = p.product_id
"""

ORDER_TOTALS_REFRESH_SQL = """
WITH t AS (
  SELECT order_id, CAST(round(sum(unit_price * quantity * (1 - discount)), 2) AS DECIMAL(10,2)) AS total
  FROM order_lines GROUP BY order_id)
SELECT o.order_id,
       CAST(CASE WHEN t.order_id IS NULL THEN 0 ELSE coalesce(t.total, 0) END AS DECIMAL(10,2)) AS total_price
FROM sales_orders o LEFT JOIN t ON t.order_id = o.order_id
"""
