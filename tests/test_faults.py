"""Injected faults: every rule catches its fault and lets the matching valid value pass."""

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import constraints, hierarchy
from ledgerline.sources.ledger import Ledger


@pytest.fixture(scope="module")
def ledger(spark):
    categories = spark.createDataFrame([(1, "Drinks", None), (2, "A name too long!", "x"), (3, None, None)],
                                       "category_id bigint, category_name string, description string")
    employees = spark.createDataFrame(
        [(1, "Smith", "Ann", None, None, None, None, "Brasil", None, None),
         (2, "Lee", "Bartholomew", None, None, None, "São José do Rio", "USA", None, 1),
         (3, None, "Cid", None, None, None, None, None, None, 3)],
        "employee_id bigint, last_name string, first_name string, job_title string, courtesy_title string, "
        "address string, city string, country string, phone string, supervisor_id bigint")
    customers = spark.createDataFrame(
        [("C1", "Co", None, None, None, None, None, "007"), ("C2", None, None, None, None, None, None, None)],
        "customer_id string, company_name string, contact_name string, contact_title string, address string, "
        "city string, country string, phone string")
    products = spark.createDataFrame(
        [(1, "Tea", 1, D("0"), None, False), (2, "Cake", 99, D("-0.01"), -1, False), (3, None, None, D("1"), 0, None)],
        "product_id bigint, product_name string, category_id bigint, list_price decimal(19,4), "
        "units_in_stock smallint, discontinued boolean")
    orders = spark.createDataFrame([(10, "C1", 1), (11, None, None), (12, "c1", 7)],
                                   "order_id bigint, customer_id string, employee_id bigint") \
        .selectExpr("*", "CAST(NULL AS TIMESTAMP_NTZ) AS sold_at", "CAST(0 AS DECIMAL(10,2)) AS freight")
    lines = spark.createDataFrame(
        [(10, 1, D("1.00"), 1, D("0")), (10, 1, D("1.00"), 1, D("1")), (10, 2, D("-0.01"), 0, D("-0.01")),
         (99, 1, D("0"), 1, D("1.01")), (11, 1, None, None, None)],
        "order_id bigint, product_id bigint, unit_price decimal(10,2), quantity smallint, discount decimal(5,4)",
    ).withColumn("arrived_at", F.expr("timestamp_ntz'2024-01-01 00:00:00'"))
    return Ledger(categories, employees, customers, products, orders, lines)


def test_not_null(ledger):
    got = sorted((r.table_name, r.column_name) for r in constraints.check_not_null(ledger).collect())
    assert got == sorted([("categories", "category_name"), ("employees", "last_name"),
                          ("customers", "company_name"), ("products", "product_name"),
                          ("products", "discontinued"), ("order_lines", "unit_price"),
                          ("order_lines", "quantity"), ("order_lines", "discount")])


def test_domains(ledger):
    got = sorted((r.table_name, r.column_name, r.length) for r in constraints.check_domains(ledger).collect())
    assert got == [("categories", "category_name", 16), ("employees", "first_name", 11)]


def test_foreign_keys(ledger):
    got = sorted((r.table_name, r.column_name, r.value) for r in constraints.check_foreign_keys(ledger).collect())
    assert got == [("order_lines", "order_id", "99"), ("products", "category_id", "99"),
                   ("sales_orders", "customer_id", "c1"), ("sales_orders", "employee_id", "7")]


def test_rules(ledger):
    got = sorted((r.table_name, r.rule) for r in constraints.check_rules(ledger).collect())
    assert got == sorted([("products", "list_price_nonnegative"), ("products", "stock_nonnegative"),
                          ("order_lines", "unit_price_nonnegative"), ("order_lines", "quantity_positive"),
                          ("order_lines", "discount_range"), ("order_lines", "discount_range")])


def test_composite_key(ledger):
    got = [tuple(r) for r in constraints.check_composite_key(ledger.order_lines).collect()]
    assert got == [(10, 1, 2, 2)]


def test_supervisor(spark, ledger):
    got = {r.employee_id: r.accepted for r in hierarchy.supervisor_acceptance(spark, ledger.employees).collect()}
    assert got == {1: True, 2: True, 3: False}


def test_require_none_raises(spark, ledger):
    with pytest.raises(Exception, match="violated"):
        constraints.require_none(constraints.check_rules(ledger), "rule").collect()
    assert constraints.require_none(constraints.check_rules(ledger).limit(0)).count() == 0
