"""Plan shape: no Cartesian products, nested-loop joins or row-at-a-time Python in the report jobs,
and scans that read only the columns they need."""

import pytest

from ledgerline.operators import incremental
from ledgerline.plans import reporting, validation
from tests.conftest import data_dir

REPORT_JOBS = [
    "top_products", "top_categories", "seller_order_counts", "top_sellers_with_ties", "top_seller_single",
    "order_details", "oversold_products", "revenue_by_category", "seller_revenue_by_country", "monthly_sales",
    "customers_without_orders", "products_never_sold", "discontinued_product_sales", "price_mismatch_lines",
    "country_sales_summary", "line_amounts", "order_totals", "order_totals_flat", "customer_spend",
    "customer_spend_lookup", "top_customers_by_spend", "orders_without_lines", "customer_order_span",
    "seller_yearly_sales", "late_lines_by_month", "category_monthly_revenue",
]
CHECK_JOBS = ["check_not_null", "check_domains", "check_foreign_keys", "check_rules", "check_composite_key",
              "top_products_clean", "order_totals_clean"]
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_report_plan_shape(spark, name):
    plan = _plan(getattr(reporting, name)(spark, data_dir("sf0.001")))
    assert not any(bad in plan for bad in FORBIDDEN), plan


@pytest.mark.parametrize("name", CHECK_JOBS)
def test_check_plan_shape(spark, name):
    plan = _plan(getattr(validation, name)(spark, data_dir("sf0.001")))
    assert not any(bad in plan for bad in FORBIDDEN), plan


def test_top_products_reads_two_line_columns_and_aggregates_before_the_join(spark):
    plan = _plan(reporting.top_products(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<product_id:bigint,quantity:smallint>" in plan
    assert plan.index("partial_sum(quantity") > plan.index("Join")  # the partial sum sits below the join


def test_sql_filter_reaches_the_scan(spark):
    from ledgerline.plans import sql_surface
    plan = _plan(sql_surface.sql_parameterized(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(customer_id), IsNotNull(sold_at), EqualTo(customer_id,AA0QMPI)" in plan


def test_a_line_without_an_arrival_time_is_new(spark):
    lines = spark.sql("SELECT * FROM VALUES (1, TIMESTAMP_NTZ'2026-06-30 23:59:59'), (2, TIMESTAMP_NTZ'2026-07-01 00:00:00'), "
                      "(3, CAST(NULL AS TIMESTAMP_NTZ)) AS t(order_id, arrived_at)")
    old, new = incremental.split_by_arrival(lines, "2026-07-01 00:00:00")
    assert [r.order_id for r in old.collect()] == [1] and sorted(r.order_id for r in new.collect()) == [2, 3]
