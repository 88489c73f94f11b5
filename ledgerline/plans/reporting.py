"""Report and totals jobs over the stored ledger tables in ``base_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import history, lookalikes, reports, totals
from ledgerline.session import run_dir
from ledgerline.sources.ledger import read_table

# The customer ids whose spend the lookup job reports: a real id, its
# lower-case and trailing-space spellings, an unknown id and a null.
LOOKUP_IDS = ("AA0QMPI", "aa0qmpi", "AA0QMPI ", "NOSUCH1", None)


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def top_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_products(_t(spark, base_dir, "order_lines"), _t(spark, base_dir, "products"))


def top_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_categories(
        _t(spark, base_dir, "order_lines"), _t(spark, base_dir, "products"), _t(spark, base_dir, "categories")
    )


def seller_order_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.seller_order_counts(_t(spark, base_dir, "sales_orders"), _t(spark, base_dir, "employees"))


def top_sellers_with_ties(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_sellers_with_ties(_t(spark, base_dir, "sales_orders"), _t(spark, base_dir, "employees"))


def top_sellers_correlated(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_sellers_correlated(
        spark, _t(spark, base_dir, "sales_orders"), _t(spark, base_dir, "employees")
    )


def top_seller_single(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_seller_single(_t(spark, base_dir, "sales_orders"), _t(spark, base_dir, "employees"))


def order_details(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.order_details(
        _t(spark, base_dir, "sales_orders"),
        _t(spark, base_dir, "customers"),
        _t(spark, base_dir, "order_lines"),
        _t(spark, base_dir, "products"),
    )


def seller_order_counts_ci(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.seller_order_counts_ci(_t(spark, base_dir, "sales_orders"), _t(spark, base_dir, "employees"))


def oversold_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.oversold_products(_t(spark, base_dir, "products"), _t(spark, base_dir, "order_lines"))


def revenue_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.revenue_by_category(
        _t(spark, base_dir, "order_lines"), _t(spark, base_dir, "products"), _t(spark, base_dir, "categories")
    )


def seller_revenue_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.seller_revenue_by_country(
        _t(spark, base_dir, "sales_orders"), _t(spark, base_dir, "employees"), _t(spark, base_dir, "order_lines")
    )


def monthly_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.monthly_sales(_t(spark, base_dir, "sales_orders"), _t(spark, base_dir, "order_lines"))


def customers_without_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.customers_without_orders(_t(spark, base_dir, "customers"), _t(spark, base_dir, "sales_orders"))


def products_never_sold(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.products_never_sold(_t(spark, base_dir, "products"), _t(spark, base_dir, "order_lines"))


def discontinued_product_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.discontinued_product_sales(_t(spark, base_dir, "products"), _t(spark, base_dir, "order_lines"))


def price_mismatch_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.price_mismatch_lines(_t(spark, base_dir, "order_lines"), _t(spark, base_dir, "products"))


def country_sales_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.country_sales_summary(
        _t(spark, base_dir, "customers"), _t(spark, base_dir, "sales_orders"), _t(spark, base_dir, "order_lines")
    )


def line_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    return totals.line_amounts(_t(spark, base_dir, "order_lines"))


def order_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return totals.order_totals(_t(spark, base_dir, "order_lines"))


def order_totals_flat(spark: SparkSession, base_dir: str) -> DataFrame:
    return totals.order_totals(_t(spark, base_dir, "order_lines"), discount_mode="flat")


def backfill_order_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Backfill the totals and write the updated orders as a new table (never over the input)."""
    out = f"{run_dir(spark, 'backfill_order_totals')}/sales_orders"
    result = totals.backfill_order_totals(_t(spark, base_dir, "sales_orders"), _t(spark, base_dir, "order_lines"))
    result.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def customer_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    return totals.customer_spend(
        _t(spark, base_dir, "customers"), _t(spark, base_dir, "sales_orders"), _t(spark, base_dir, "order_lines")
    )


def customer_spend_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    return totals.customer_spend_for(
        spark, LOOKUP_IDS, _t(spark, base_dir, "sales_orders"), _t(spark, base_dir, "order_lines")
    )


def top_customers_by_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    return totals.top_customers_by_spend(
        _t(spark, base_dir, "customers"), _t(spark, base_dir, "sales_orders"), _t(spark, base_dir, "order_lines")
    )


def orders_without_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return totals.orders_without_lines(_t(spark, base_dir, "sales_orders"), _t(spark, base_dir, "order_lines"))


def late_lines_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.late_lines_by_month(_t(spark, base_dir, "sales_orders"), _t(spark, base_dir, "order_lines"))


def customer_order_span(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.customer_order_span(_t(spark, base_dir, "customers"), _t(spark, base_dir, "sales_orders"))


def seller_yearly_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.seller_yearly_sales(
        _t(spark, base_dir, "sales_orders"), _t(spark, base_dir, "order_lines"), _t(spark, base_dir, "employees")
    )


def category_monthly_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.category_monthly_revenue(
        _t(spark, base_dir, "order_lines"), _t(spark, base_dir, "sales_orders"), _t(spark, base_dir, "products"),
        _t(spark, base_dir, "categories"),
    )


def returning_customers_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.returning_customers_by_month(_t(spark, base_dir, "sales_orders"))


def products_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.products_bought_together(_t(spark, base_dir, "order_lines"), _t(spark, base_dir, "products"))


def customer_code_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the orders with repaired customer codes as a new table; report what became of every code."""
    repaired = reports.repaired_customer_codes(_t(spark, base_dir, "sales_orders"), _t(spark, base_dir, "customers"))
    path = f"{run_dir(spark, 'customer_code_repair')}/sales_orders"
    repaired.write.parquet(path)
    return spark.read.parquet(path).select("order_id", "original_id", "customer_id", "status")


def mistyped_customer_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers that the orders' unknown codes may have meant, allowing for two typing errors."""
    customers = _t(spark, base_dir, "customers")
    orders = reports.repaired_customer_codes(_t(spark, base_dir, "sales_orders").select("order_id", "customer_id"), customers)
    return lookalikes.mistyped_customer_codes(orders.where("status = 'unknown'").select("customer_id"), customers)


def order_total_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order's total as it was known from one arrival of lines to the next."""
    return history.order_total_history(_t(spark, base_dir, "order_lines"))
