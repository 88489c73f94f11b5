"""SQL views, bound parameters, the SQL spend function, schema change, publishing, JDBC and estimates."""

from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from ledgerline.operators import reports, totals
from ledgerline.plans import sql_surface
from tests.conftest import data_dir, duck, rows


def test_view_scan_reads_order_details_and_every_view_matches(spark):
    base = data_dir("sf0.001")
    con = duck(base)
    assert rows(sql_surface.view_scan(spark, base).collect()) == rows(con.execute(reports.ORDER_DETAILS_SQL).fetchall())
    assert rows(spark.table("top_products").collect()) == rows(con.execute(reports.TOP_PRODUCTS_SQL).fetchall())
    sql_surface.register_report_views(spark, base)  # replacing existing views is not an error


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_sql_parameterized_matches_sql(spark, scale):
    base = data_dir(scale)
    got = sql_surface.sql_parameterized(spark, base).collect()
    assert rows(got) == rows(duck(base).execute(sql_surface.ORDERS_IN_RANGE_ORACLE_SQL).fetchall())


def test_parameters_are_values_not_sql(spark):
    base = data_dir("odd")
    orders = spark.read.parquet(f"{base}/sales_orders.parquet")
    lines = spark.read.parquet(f"{base}/order_lines.parquet")
    hostile = "x' OR '1'='1"  # made up for the test: an injection attempt
    out = sql_surface.orders_in_range(spark, orders, lines, hostile, "2000-01-01 00:00:00", "2100-01-01 00:00:00")
    assert out.count() == 0


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_customer_spend_udf_matches_sql(spark, scale):
    base = data_dir(scale)
    got = sql_surface.customer_spend_udf(spark, base).collect()
    assert rows(got) == rows(duck(base).execute(totals.CUSTOMER_SPEND_UDF_SQL).fetchall())
    probe = spark.sql("SELECT customer_total(id) AS t FROM VALUES (CAST(NULL AS STRING)), ('NOSUCH1') AS v(id)")
    assert [r.t for r in probe.collect()] == [Decimal("0.00")] * 2


def test_add_column_default_changes_schema_and_defaults_later_rows(spark):
    from ledgerline.session import run_dir

    base = data_dir("sf0.001")
    table = sql_surface.add_column_default(spark, base)
    assert rows(table.collect()) == rows(duck(base).execute(totals.ADD_COLUMN_DEFAULT_SQL).fetchall())
    root = run_dir(spark, "add_column_test")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS add_col_test LOCATION '{root}'")
    spark.sql("CREATE TABLE add_col_test.orders USING parquet AS SELECT * FROM {o}",
              o=spark.read.parquet(f"{base}/sales_orders.parquet"))
    sql_surface.add_total_column(spark, "add_col_test.orders")
    spark.sql("INSERT INTO add_col_test.orders (order_id, customer_id) VALUES (-1, 'NEW')")
    after = spark.table("add_col_test.orders")
    assert after.where("order_id = -1").first().total_price == Decimal("0.00")
    assert after.where("total_price <> 0").count() == 0


def test_any_query_sees_tables_views_and_function_with_bound_values(spark):
    base = data_dir("odd")
    text = """SELECT (SELECT count(*) FROM order_details) AS details, (SELECT count(*) FROM order_lines) AS lines,
                     count(*) AS n, count_if(customer_total(customer_id) >= 0) AS totals FROM customers WHERE company_name <> :name"""
    row = sql_surface.run_sql(spark, base, text, {"name": "x' OR '1'='1"}).first()
    assert row.n == row.totals > 0 and row.lines > 0
    got = {r.customer_id: (r.total_spend, r.n_lines) for r in sql_surface.big_customers(spark, data_dir("sf0.001")).collect()}
    con = duckdb.connect()
    expected = con.execute(f"""
        WITH s AS (SELECT o.customer_id, CAST(round(sum(l.unit_price * l.quantity * (1 - l.discount)), 2) AS DECIMAL(18,2)) AS spend
                   FROM '{data_dir("sf0.001")}/sales_orders.parquet' o JOIN '{data_dir("sf0.001")}/order_lines.parquet' l USING (order_id) GROUP BY 1)
        SELECT customer_id, spend FROM '{data_dir("sf0.001")}/customers.parquet' JOIN s USING (customer_id)
        WHERE contact_title = 'Owner' AND spend >= 30000""").fetchall()
    assert {k: v[0] for k, v in got.items()} == dict(expected)
