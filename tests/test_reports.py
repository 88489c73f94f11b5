"""Reports and totals against DuckDB over the same tables, plus the golden fixture."""

import pytest

from ledgerline.operators import reports, totals
from ledgerline.plans import reporting
from tests.conftest import data_dir, duck, rows

ORACLES = {
    "top_products": reports.TOP_PRODUCTS_SQL,
    "top_categories": reports.TOP_CATEGORIES_SQL,
    "seller_order_counts": reports.SELLER_ORDER_COUNTS_SQL,
    "top_sellers_with_ties": reports.TOP_SELLERS_WITH_TIES_SQL,
    "top_sellers_correlated": reports.TOP_SELLERS_WITH_TIES_SQL,
    "top_seller_single": reports.TOP_SELLER_SINGLE_SQL,
    "order_details": reports.ORDER_DETAILS_SQL,
    "oversold_products": reports.OVERSOLD_PRODUCTS_SQL,
    "revenue_by_category": reports.REVENUE_BY_CATEGORY_SQL,
    "seller_revenue_by_country": reports.SELLER_REVENUE_BY_COUNTRY_SQL,
    "monthly_sales": reports.MONTHLY_SALES_SQL,
    "customers_without_orders": reports.CUSTOMERS_WITHOUT_ORDERS_SQL,
    "products_never_sold": reports.PRODUCTS_NEVER_SOLD_SQL,
    "discontinued_product_sales": reports.DISCONTINUED_PRODUCT_SALES_SQL,
    "price_mismatch_lines": reports.PRICE_MISMATCH_LINES_SQL,
    "country_sales_summary": reports.COUNTRY_SALES_SUMMARY_SQL,
    "line_amounts": totals.LINE_AMOUNTS_SQL,
    "order_totals": totals.ORDER_TOTALS_SQL,
    "order_totals_flat": totals.ORDER_TOTALS_FLAT_SQL,
    "backfill_order_totals": totals.BACKFILL_ORDER_TOTALS_SQL,
    "customer_spend": totals.CUSTOMER_SPEND_SQL,
    "customer_spend_lookup": totals.CUSTOMER_SPEND_LOOKUP_SQL,
    "top_customers_by_spend": totals.TOP_CUSTOMERS_BY_SPEND_SQL,
    "orders_without_lines": totals.ORDERS_WITHOUT_LINES_SQL,
}


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_report_matches_sql(spark, scale, name):
    base = data_dir(scale)
    got = getattr(reporting, name)(spark, base).collect()
    expected = duck(base).execute(ORACLES[name]).fetchall()
    assert rows(got) == rows(expected)


def test_top_products_order_is_by_units_then_name(spark):
    got = reporting.top_products(spark, data_dir("odd")).collect()
    keys = [(-(r.units_sold if r.units_sold is not None else -(10**18)), r.product_name or "￿") for r in got]
    assert keys == sorted(keys)


def test_seller_order_counts_ci_folds_case_accents_and_spaces(spark):
    base = data_dir("odd")
    exact = reporting.seller_order_counts(spark, base).groupBy().sum("order_count").first()[0]
    folded = reporting.seller_order_counts_ci(spark, base)
    assert folded.groupBy().sum("order_count").first()[0] == exact
    df = spark.createDataFrame(
        [(" USA", "José"), ("usa", "jose"), ("USA ", "JOSE"), (None, "Łukasz"), ("ﬁnland", None)],
        "country string, seller_name string",
    )
    out = sorted(
        ((r[0], r[1]) for r in df.select(reports.fold_text("country"), reports.fold_text("seller_name")).collect()),
        key=str,
    )
    assert out == sorted([("usa", "jose")] * 3 + [(None, "łukasz"), ("finland", None)], key=str)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_late_lines_by_month_matches_sql(spark, scale):
    base = data_dir(scale)
    got = reporting.late_lines_by_month(spark, base).collect()
    expected = duck(base).execute(reports.LATE_LINES_BY_MONTH_SQL).fetchall()
    assert rows(got) == rows([(*r[:5], float(r[5])) for r in expected])


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_customer_order_span_matches_sql(spark, scale):
    base = data_dir(scale)
    got = reporting.customer_order_span(spark, base).collect()
    expected = duck(base).execute(reports.CUSTOMER_ORDER_SPAN_SQL).fetchall()
    assert rows(got) == rows(expected)


def test_customer_order_span_keeps_orderless_customers_and_undated_orders(spark):
    # Made-up customers and orders for the test: an undated order, an order without a customer,
    # an order of an unknown customer and a customer without orders.
    customers = spark.createDataFrame(
        [("A", "Alpha", "PT"), ("B", "Beta", None), ("C", "Gamma", "BR")],
        "customer_id string, company_name string, country string",
    )
    orders = spark.createDataFrame(
        [(1, "A", "2024-03-01 10:00:00"), (2, "A", None), (3, "A", "2024-01-05 09:00:00"),
         (4, "B", None), (5, None, "2024-02-02 00:00:00"), (6, "Z", "2024-02-02 00:00:00")],
        "order_id bigint, customer_id string, t string",
    ).selectExpr("order_id", "customer_id", "CAST(t AS TIMESTAMP_NTZ) AS sold_at")
    got = {r.customer_id: (str(r.first_order_at), str(r.last_order_at), r.n_orders)
           for r in reports.customer_order_span(customers, orders).collect()}
    assert got == {
        "A": ("2024-01-05 09:00:00", "2024-03-01 10:00:00", 3),
        "B": ("None", "None", 1),
        "C": ("None", "None", 0),
    }


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_seller_yearly_sales_matches_sql(spark, scale):
    base = data_dir(scale)
    got = reporting.seller_yearly_sales(spark, base).collect()
    expected = duck(base).execute(reports.SELLER_YEARLY_SALES_SQL).fetchall()
    assert rows(got) == rows(expected)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_category_monthly_revenue_matches_sql(spark, scale):
    base = data_dir(scale)
    got = reporting.category_monthly_revenue(spark, base).collect()
    expected = duck(base).execute(reports.CATEGORY_MONTHLY_REVENUE_SQL).fetchall()
    assert rows(got) == rows(expected)


def test_returning_customers_by_hand(spark):
    import datetime as dt

    from ledgerline.operators import reports

    jan, feb, apr = dt.datetime(2024, 1, 5), dt.datetime(2024, 2, 28, 23), dt.datetime(2024, 4, 1)
    orders = spark.createDataFrame(
        [("A", jan), ("A", jan), ("A", feb), ("a", feb), ("B", apr), ("A", apr), (None, jan), ("C", None), ("C", apr)],
        "customer_id string, sold_at timestamp_ntz")
    got = sorted(tuple(r) for r in reports.returning_customers_by_month(orders).collect())
    assert got == [(dt.date(2024, 1, 1), 1, 0), (dt.date(2024, 2, 1), 1, 1), (dt.date(2024, 4, 1), 2, 1)]


def test_products_bought_together_by_hand_and_by_sql(spark):
    from ledgerline.operators import reports
    from ledgerline.plans import reporting
    from tests.conftest import data_dir, duck

    lines = spark.createDataFrame([(1, 10), (1, 11), (1, 11), (2, 10), (2, 11), (3, 10), (4, 12), (4, 99)], "order_id long, product_id long")
    products = spark.createDataFrame([(10,), (11,), (12,)], "product_id long")
    # Four orders; 10 is in three, 11 in two, both in two: 2 * 4 / (3 * 2).
    assert [tuple(r) for r in reports.products_bought_together(lines, products).collect()] == [(10, 11, 2, 3, 2, 8 / 6)]
    got = {tuple(r)[:5]: r.lift for r in reporting.products_bought_together(spark, data_dir("odd")).collect()}
    expected = {r[:5]: r[5] for r in duck(data_dir("odd")).execute(reports.PRODUCTS_BOUGHT_TOGETHER_SQL).fetchall()}
    assert got.keys() == expected.keys() and all(abs(got[k] - expected[k]) < 1e-9 * expected[k] for k in got)


def test_customer_codes_are_repaired_only_where_one_customer_is_alike(spark):
    from ledgerline.operators import reports

    customers = spark.createDataFrame([("ABC",), ("DEF",), ("def",), ("ÉTÉ",)], "customer_id string")
    orders = spark.createDataFrame(list(enumerate(["ABC", "abc ", "Def", "def", "ete", "XYZ", None])), "order_id long, customer_id string")
    repaired = reports.repaired_customer_codes(orders, customers)
    got = [(r.original_id, r.customer_id, r.status) for r in repaired.orderBy("order_id").collect()]
    assert got == [("ABC", "ABC", "valid"), ("abc ", "ABC", "repaired"), ("Def", "Def", "ambiguous"), ("def", "def", "valid"),
                   ("ete", "ÉTÉ", "repaired"), ("XYZ", "XYZ", "unknown"), (None, None, "missing")]
    again = reports.repaired_customer_codes(repaired.select("order_id", "customer_id"), customers)
    assert again.where("status = 'repaired'").count() == 0
