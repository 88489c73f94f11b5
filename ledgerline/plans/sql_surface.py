"""The ledger as seen from SQL: named views, bound-parameter queries, a SQL function and schema changes."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.money import to_money
from ledgerline.operators import reports, totals
from ledgerline.schema import LOAD_ORDER
from ledgerline.session import run_dir
from ledgerline.sources.ledger import read_table

REPORT_VIEWS = ("top_products", "top_categories", "top_sellers_with_ties", "order_details")

# A customer's orders in a sale-time window, with their line counts and units.
ORDERS_IN_RANGE_SQL = """
WITH o AS (
  SELECT order_id, sold_at FROM {orders}
  WHERE customer_id = :cust
    AND sold_at >= CAST(:date_from AS TIMESTAMP_NTZ) AND sold_at < CAST(:date_to AS TIMESTAMP_NTZ)),
l AS (
  SELECT order_id, count(*) AS n_lines, sum(quantity) AS units FROM {lines}
  WHERE order_id IN (SELECT order_id FROM o)
  GROUP BY order_id)
SELECT o.order_id, o.sold_at, coalesce(l.n_lines, 0) AS n_lines, CAST(l.units AS BIGINT) AS units
FROM o LEFT JOIN l ON l.order_id = o.order_id
"""

ORDERS_IN_RANGE_PARAMS = {"cust": "AA0QMPI", "date_from": "2025-01-01 00:00:00", "date_to": "2025-07-01 00:00:00"}


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def register_report_views(spark: SparkSession, base_dir: str) -> None:
    """Register the four reports as temporary views under their names, replacing earlier ones."""
    lines, products = _t(spark, base_dir, "order_lines"), _t(spark, base_dir, "products")
    orders, employees = _t(spark, base_dir, "sales_orders"), _t(spark, base_dir, "employees")
    views = {
        "top_products": reports.top_products(lines, products),
        "top_categories": reports.top_categories(lines, products, _t(spark, base_dir, "categories")),
        "top_sellers_with_ties": reports.top_sellers_with_ties(orders, employees),
        "order_details": reports.order_details(orders, _t(spark, base_dir, "customers"), lines, products),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def view_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Register the report views and read the order-details view in full."""
    register_report_views(spark, base_dir)
    return spark.table("order_details")


def orders_in_range(spark: SparkSession, orders: DataFrame, lines: DataFrame, cust: str, date_from: str,
                    date_to: str) -> DataFrame:
    """One customer's orders in [date_from, date_to) with line counts; values are bound, never spliced."""
    return spark.sql(ORDERS_IN_RANGE_SQL, args={"cust": cust, "date_from": date_from, "date_to": date_to},
                     orders=orders, lines=lines)


def sql_parameterized(spark: SparkSession, base_dir: str) -> DataFrame:
    return orders_in_range(spark, _t(spark, base_dir, "sales_orders"), _t(spark, base_dir, "order_lines"),
                           **ORDERS_IN_RANGE_PARAMS)


def register_customer_total(spark: SparkSession, orders: DataFrame, lines: DataFrame,
                            view: str = "ledger_customer_spend") -> None:
    """Register SQL function ``customer_total(id STRING) -> DECIMAL(18,2)``: a customer id's lifetime spend.

    The spend per customer id is computed once into a view; the function is a
    correlated lookup into it, which Catalyst turns into one aggregate and a
    join when applied to a whole table. Unknown and null ids give 0.00.
    """
    spend = totals.customer_sums(orders, lines).select(
        "customer_id", to_money(F.col("amount"), totals.SPEND_TYPE).alias("total_spend")
    )
    spend.createOrReplaceTempView(view)
    spark.sql(
        f"""CREATE OR REPLACE TEMPORARY FUNCTION customer_total(id STRING) RETURNS DECIMAL(18,2)
        RETURN coalesce((SELECT max(s.total_spend) FROM {view} s WHERE s.customer_id = id), CAST(0 AS DECIMAL(18,2)))"""
    )


def customer_spend_udf(spark: SparkSession, base_dir: str) -> DataFrame:
    orders, lines = _t(spark, base_dir, "sales_orders"), _t(spark, base_dir, "order_lines")
    register_customer_total(spark, orders, lines)
    return spark.sql("SELECT order_id, customer_id, customer_total(customer_id) AS customer_total FROM {orders}",
                     orders=orders)


# Customers with a given contact title who spent a given sum, and their lines on best-selling products.
BIG_CUSTOMERS_SQL = """
WITH best AS (
  SELECT product_id FROM products WHERE product_name IN (SELECT product_name FROM top_products)),
bought AS (
  SELECT o.customer_id, count(*) AS n_lines
  FROM order_lines l JOIN best ON best.product_id = l.product_id JOIN sales_orders o ON o.order_id = l.order_id
  GROUP BY o.customer_id),
c AS (
  SELECT customer_id, company_name, customer_total(customer_id) AS total_spend FROM customers WHERE contact_title = :title)
SELECT c.customer_id, c.company_name, c.total_spend, coalesce(b.n_lines, 0) AS n_lines
FROM c LEFT JOIN bought b ON b.customer_id = c.customer_id
WHERE c.total_spend >= :min_spend
"""

BIG_CUSTOMERS_PARAMS = {"title": "Owner", "min_spend": Decimal("30000.00")}


def run_sql(spark: SparkSession, base_dir: str, query: str, params: dict | None = None) -> DataFrame:
    """Run any query text over the ledger: its six tables, the report views and ``customer_total``, all by name.

    ``params`` fill the text's ``:name`` markers as values; they are never read as SQL.
    """
    for name in LOAD_ORDER:
        _t(spark, base_dir, name).createOrReplaceTempView(name)
    register_report_views(spark, base_dir)
    register_customer_total(spark, spark.table("sales_orders"), spark.table("order_lines"))
    return spark.sql(query, args=params or {})


def big_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Owners who spent at least 30,000, with how many lines they bought of the best-selling products."""
    return run_sql(spark, base_dir, BIG_CUSTOMERS_SQL, BIG_CUSTOMERS_PARAMS)


def add_total_column(spark: SparkSession, table: str) -> None:
    """Add ``total_price DECIMAL(10,2) DEFAULT 0`` to a catalog table; existing and later rows read 0.00."""
    spark.sql(f"ALTER TABLE {table} ADD COLUMN total_price DECIMAL(10,2) DEFAULT 0")


def add_column_default(spark: SparkSession, base_dir: str) -> DataFrame:
    """Register the stored orders as a catalog table of the run's database and add the total column."""
    root = run_dir(spark, "add_column_default")
    database = "ledger_" + root.rsplit("/", 1)[-1][:12]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root}/warehouse'")
    spark.sql(f"CREATE TABLE {database}.sales_orders USING parquet AS SELECT * FROM {{orders}}",
              orders=_t(spark, base_dir, "sales_orders"))
    add_total_column(spark, f"{database}.sales_orders")
    return spark.table(f"{database}.sales_orders")


# Oracles in DuckDB SQL over the stored tables, registered as views.

ORDERS_IN_RANGE_ORACLE_SQL = """
SELECT o.order_id, o.sold_at, count(l.order_id) AS n_lines, CAST(sum(l.quantity) AS BIGINT) AS units
FROM sales_orders o LEFT JOIN order_lines l ON l.order_id = o.order_id
WHERE o.customer_id = 'AA0QMPI'
  AND o.sold_at >= TIMESTAMP '2025-01-01 00:00:00' AND o.sold_at < TIMESTAMP '2025-07-01 00:00:00'
GROUP BY o.order_id, o.sold_at
"""
