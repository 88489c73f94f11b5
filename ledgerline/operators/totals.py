"""Line amounts, order totals, the order-total backfill and customer spend.

All sums are exact decimals, pre-aggregated per order before any join so that
the large line table is shuffled once, as partial sums, on ``order_id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.money import amount, amount_flat, amount_rate, to_money

ORDER_TOTAL_TYPE = "decimal(10,2)"
SPEND_TYPE = "decimal(18,2)"


def line_amounts(lines: DataFrame) -> DataFrame:
    """Each line's amount under both discount readings, exact, one row per line."""
    return lines.select(
        "order_id",
        "product_id",
        "arrived_at",
        amount_rate().alias("amount_rate"),
        amount_flat().alias("amount_flat"),
    )


def order_sums(lines: DataFrame, discount_mode: str = "rate") -> DataFrame:
    """Unrounded per-order sums: ``order_id, amount`` (exact; null when all amounts are null).

    The building block of every money report: grouping lines by order first
    shrinks the line table about fourfold before it meets any other table,
    and partial aggregation runs map-side.
    """
    return lines.groupBy("order_id").agg(F.sum(amount(discount_mode)).alias("amount"))


def order_totals(lines: DataFrame, discount_mode: str = "rate") -> DataFrame:
    """One row per distinct order of ``lines``: the discounted total, rounded once to cents."""
    return order_sums(lines, discount_mode).select(
        "order_id", to_money(F.col("amount"), ORDER_TOTAL_TYPE).alias("total_price")
    )


def add_total_column(orders: DataFrame, default: str = "0.00") -> DataFrame:
    """The stored orders with ``total_price`` added at its default."""
    return orders.withColumn("total_price", F.lit(default).cast(ORDER_TOTAL_TYPE))


def backfill_order_totals(orders: DataFrame, lines: DataFrame, discount_mode: str = "rate") -> DataFrame:
    """Set every order's ``total_price`` from its lines.

    Orders with at least one line take their rounded total (0.00 when every
    amount is null); orders without lines keep the value they hold, or the
    column default 0.00 when the column is new. Lines of unknown orders change
    nothing. Running it on its own output gives the same rows.
    """
    if "total_price" not in orders.columns:
        orders = add_total_column(orders)
    totals = order_totals(lines, discount_mode).withColumn("_matched", F.lit(True))
    return (
        orders.join(totals.withColumnRenamed("total_price", "_new_total"), "order_id", "left")
        .select(
            *[c for c in orders.columns if c != "total_price"],
            F.when(F.col("_matched"), F.coalesce(F.col("_new_total"), F.lit(0).cast(ORDER_TOTAL_TYPE)))
            .otherwise(F.col("total_price"))
            .cast(ORDER_TOTAL_TYPE)
            .alias("total_price"),
        )
    )


def customer_sums(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Unrounded spend per ``customer_id`` value of ``orders`` (exact match), over all their lines."""
    per_order = order_sums(lines)
    return (
        per_order.join(orders.select("order_id", "customer_id").where(F.col("customer_id").isNotNull()), "order_id")
        .groupBy("customer_id")
        .agg(F.sum("amount").alias("amount"))
    )


def customer_spend(customers: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Every customer's lifetime spend, rounded once at the end; 0.00 without lines."""
    sums = customer_sums(orders, lines)
    return customers.select("customer_id").join(sums, "customer_id", "left").select(
        "customer_id",
        F.coalesce(to_money(F.col("amount"), SPEND_TYPE), F.lit(0).cast(SPEND_TYPE)).alias("total_spend"),
    )


def customer_spend_for(spark: SparkSession, ids: Sequence[str | None], orders: DataFrame,
                       lines: DataFrame) -> DataFrame:
    """Spend for a given list of customer ids in one job; unknown and null ids give 0.00.

    Only those customers' orders are read, and only their orders' lines are summed.
    A few customers may hold millions of orders. These are looked up by hash, so
    that the far larger line table meets them once and is never sorted.
    """
    wanted = spark.createDataFrame([(i,) for i in ids], "customer_id string")
    non_null = [i for i in ids if i is not None]
    their_orders = orders.where(F.col("customer_id").isin(non_null)) if non_null else orders.limit(0)
    sums = (
        lines.select("order_id", amount_rate().alias("amount"))
        .join(their_orders.select("order_id", "customer_id").hint("shuffle_hash"), "order_id")
        .groupBy("customer_id").agg(F.sum("amount").alias("amount"))
    )
    return wanted.join(sums, "customer_id", "left").select(
        "customer_id",
        F.coalesce(to_money(F.col("amount"), SPEND_TYPE), F.lit(0).cast(SPEND_TYPE)).alias("total_spend"),
    )


def top_customers_by_spend(customers: DataFrame, orders: DataFrame, lines: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest spend, ties by customer id."""
    spend = customer_spend(customers, orders, lines)
    top = spend.orderBy(F.desc("total_spend"), F.asc("customer_id")).limit(n)
    return (
        top.join(customers.select("customer_id", "company_name", "country"), "customer_id")
        .select("customer_id", "company_name", "country", "total_spend")
        .orderBy(F.desc("total_spend"), F.asc("customer_id"))
    )


def orders_without_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    return orders.join(lines.select("order_id").distinct(), "order_id", "left_anti").select("order_id", "customer_id", "sold_at")


# Oracles in DuckDB SQL over the stored tables, registered as views.

LINE_AMOUNTS_SQL = """
SELECT order_id, product_id, arrived_at,
       CAST(unit_price * quantity * (1 - discount) AS DECIMAL(23,6)) AS amount_rate,
       CAST(unit_price * quantity - discount AS DECIMAL(23,6)) AS amount_flat
FROM order_lines
"""

ORDER_TOTALS_SQL = """
SELECT order_id, CAST(round(sum(unit_price * quantity * (1 - discount)), 2) AS DECIMAL(10,2)) AS total_price
FROM order_lines GROUP BY order_id
"""

ORDER_TOTALS_FLAT_SQL = """
SELECT order_id, CAST(round(sum(unit_price * quantity - discount), 2) AS DECIMAL(10,2)) AS total_price
FROM order_lines GROUP BY order_id
"""

BACKFILL_ORDER_TOTALS_SQL = """
WITH t AS (
  SELECT order_id, CAST(round(sum(unit_price * quantity * (1 - discount)), 2) AS DECIMAL(10,2)) AS total
  FROM order_lines GROUP BY order_id)
SELECT o.order_id, o.customer_id, o.employee_id, o.sold_at, o.freight,
       CAST(CASE WHEN t.order_id IS NULL THEN 0 ELSE coalesce(t.total, 0) END AS DECIMAL(10,2)) AS total_price
FROM sales_orders o LEFT JOIN t ON t.order_id = o.order_id
"""

ADD_COLUMN_DEFAULT_SQL = """
SELECT order_id, customer_id, employee_id, sold_at, freight, CAST(0 AS DECIMAL(10,2)) AS total_price
FROM sales_orders
"""

CUSTOMER_SPEND_SQL = """
WITH s AS (
  SELECT o.customer_id, sum(l.unit_price * l.quantity * (1 - l.discount)) AS amount
  FROM sales_orders o JOIN order_lines l ON l.order_id = o.order_id
  GROUP BY o.customer_id)
SELECT c.customer_id, CAST(coalesce(round(s.amount, 2), 0) AS DECIMAL(18,2)) AS total_spend
FROM customers c LEFT JOIN s ON s.customer_id = c.customer_id
"""

CUSTOMER_SPEND_LOOKUP_SQL = """
WITH ids(customer_id) AS (VALUES ('AA0QMPI'), ('aa0qmpi'), ('AA0QMPI '), ('NOSUCH1'), (NULL)),
s AS (
  SELECT o.customer_id, sum(l.unit_price * l.quantity * (1 - l.discount)) AS amount
  FROM sales_orders o JOIN order_lines l ON l.order_id = o.order_id
  GROUP BY o.customer_id)
SELECT ids.customer_id, CAST(coalesce(round(s.amount, 2), 0) AS DECIMAL(18,2)) AS total_spend
FROM ids LEFT JOIN s ON s.customer_id = ids.customer_id
"""

CUSTOMER_SPEND_UDF_SQL = """
WITH s AS (
  SELECT o.customer_id, sum(l.unit_price * l.quantity * (1 - l.discount)) AS amount
  FROM sales_orders o JOIN order_lines l ON l.order_id = o.order_id
  GROUP BY o.customer_id)
SELECT o.order_id, o.customer_id, CAST(coalesce(round(s.amount, 2), 0) AS DECIMAL(18,2)) AS customer_total
FROM sales_orders o LEFT JOIN s ON s.customer_id = o.customer_id
"""

TOP_CUSTOMERS_BY_SPEND_SQL = """
WITH s AS (
  SELECT o.customer_id, sum(l.unit_price * l.quantity * (1 - l.discount)) AS amount
  FROM sales_orders o JOIN order_lines l ON l.order_id = o.order_id
  GROUP BY o.customer_id),
sp AS (
  SELECT c.customer_id, c.company_name, c.country,
         CAST(coalesce(round(s.amount, 2), 0) AS DECIMAL(18,2)) AS total_spend
  FROM customers c LEFT JOIN s ON s.customer_id = c.customer_id)
SELECT customer_id, company_name, country, total_spend FROM sp
ORDER BY total_spend DESC, customer_id LIMIT 10
"""

ORDERS_WITHOUT_LINES_SQL = """
SELECT order_id, customer_id, sold_at FROM sales_orders o
WHERE NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.order_id = o.order_id)
"""
