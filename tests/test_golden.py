"""A small hand-built ledger whose results are worked out by hand.

It pins down the cases the generated tables rarely hit: shared first names,
tied sellers, a null country, same-named products and categories, orders
without customers or lines, and both discount readings.
"""

from decimal import Decimal as D

import pytest

from ledgerline.operators import reports, totals


@pytest.fixture(scope="module")
def ledger(spark):
    employees = spark.createDataFrame(
        [(1, "Ana", "USA"), (2, "Ana", "USA"), (3, "Bob", "USA"), (4, "Cid", "UK"), (5, "Dee", "UK"),
         (6, "Eve", None), (7, "Fay", "Brazil")],
        "employee_id bigint, first_name string, country string",
    )
    customers = spark.createDataFrame(
        [(c, f"{c} Ltd", f"{c} contact", "X") for c in ("C1", "C2", "C3", "C4")],
        "customer_id string, company_name string, contact_name string, country string",
    )
    categories = spark.createDataFrame(
        [(1, "Drinks"), (2, "Sweets"), (3, "Drinks"), (4, "Empty")], "category_id bigint, category_name string"
    )
    products = spark.createDataFrame(
        [(1, "Tea", 1, 30), (2, "Tea", 3, 10), (3, "Cake", 2, 5), (4, "Salt", None, None), (5, "Rice", 2, 0)],
        "product_id bigint, product_name string, category_id bigint, units_in_stock smallint",
    )
    orders = spark.createDataFrame(
        [(101, "C1", 1), (102, "C1", 2), (103, "C2", 3), (104, "C2", 4), (105, None, 5), (106, "C3", 6),
         (107, "C2", None)],
        "order_id bigint, customer_id string, employee_id bigint",
    ).selectExpr("*", "timestamp_ntz'2024-01-01 00:00:00' AS sold_at")
    lines = spark.createDataFrame(
        [(101, 1, D("18.00"), 10, D("0")), (101, 3, D("10.00"), 2, D("0.25")), (102, 2, D("19.00"), 5, D("0.10")),
         (103, 1, D("18.00"), 4, D("1")), (104, 4, D("2.50"), 1, D("0.15")), (105, 3, D("10.00"), 1, D("0")),
         (107, 4, D("2.50"), 8, D("0.50"))],
        "order_id bigint, product_id bigint, unit_price decimal(10,2), quantity smallint, discount decimal(5,4)",
    ).selectExpr("*", "timestamp_ntz'2024-01-02 00:00:00' AS arrived_at")
    return dict(employees=employees, customers=customers, categories=categories, products=products,
                orders=orders, lines=lines)


def test_top_products_merges_names(ledger):
    got = [tuple(r) for r in reports.top_products(ledger["lines"], ledger["products"]).collect()]
    assert got == [("Tea", 19), ("Salt", 9), ("Cake", 3)]


def test_top_categories_keeps_same_names_apart(ledger):
    got = [tuple(r) for r in
           reports.top_categories(ledger["lines"], ledger["products"], ledger["categories"]).collect()]
    assert got == [("Drinks", 14), ("Drinks", 5), ("Sweets", 3)]


def test_top_sellers_keep_ties_and_drop_null_country(spark, ledger):
    expected = [("UK", "Cid", 1), ("UK", "Dee", 1), ("USA", "Ana", 2)]
    got = [tuple(r) for r in reports.top_sellers_with_ties(ledger["orders"], ledger["employees"]).collect()]
    assert sorted(got) == expected
    got2 = [tuple(r) for r in
            reports.top_sellers_correlated(spark, ledger["orders"], ledger["employees"]).collect()]
    assert sorted(got2) == expected


def test_top_seller_single_keeps_null_country(ledger):
    got = [tuple(r) for r in reports.top_seller_single(ledger["orders"], ledger["employees"]).collect()]
    assert got == [(None, "Eve", 1), ("UK", "Cid", 1), ("USA", "Ana", 2)]


def test_order_details_drops_orders_without_customer_or_lines(ledger):
    got = reports.order_details(ledger["orders"], ledger["customers"], ledger["lines"], ledger["products"])
    assert sorted((r.order_id, r.product_name) for r in got.collect()) == [
        (101, "Cake"), (101, "Tea"), (102, "Tea"), (103, "Tea"), (104, "Salt"), (107, "Salt")]


def test_order_totals_under_both_readings(ledger):
    rate = dict(tuple(r) for r in totals.order_totals(ledger["lines"]).collect())
    assert rate == {101: D("195.00"), 102: D("85.50"), 103: D("0.00"), 104: D("2.13"), 105: D("10.00"),
                    107: D("10.00")}
    flat = dict(tuple(r) for r in totals.order_totals(ledger["lines"], "flat").collect())
    assert flat == {101: D("199.75"), 102: D("94.90"), 103: D("71.00"), 104: D("2.35"), 105: D("10.00"),
                    107: D("19.50")}


def test_backfill_leaves_orders_without_lines_at_default_and_is_idempotent(ledger):
    once = totals.backfill_order_totals(ledger["orders"], ledger["lines"])
    twice = totals.backfill_order_totals(once, ledger["lines"])
    a = dict((r.order_id, r.total_price) for r in once.collect())
    assert a[106] == D("0.00") and a[101] == D("195.00")
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_customer_spend_zero_without_lines(spark, ledger):
    got = dict(tuple(r) for r in totals.customer_spend(ledger["customers"], ledger["orders"], ledger["lines"]).collect())
    assert got == {"C1": D("280.50"), "C2": D("12.13"), "C3": D("0.00"), "C4": D("0.00")}
    look = totals.customer_spend_for(spark, ["C1", "c1", "ZZ", None], ledger["orders"], ledger["lines"])
    assert sorted(map(tuple, look.collect()), key=str) == sorted(
        [("C1", D("280.50")), ("c1", D("0.00")), ("ZZ", D("0.00")), (None, D("0.00"))], key=str)


def test_spend_lookup_never_sorts_the_lines(spark, ledger):
    """Sorted, the lines of a task would take memory in proportion to the whole table."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = totals.customer_spend_for(spark, ["C1", "C2"], ledger["orders"], ledger["lines"])._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "ShuffledHashJoin [order_id" in plan and "Sort [order_id" not in plan
