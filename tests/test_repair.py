"""The repaired ledger: hand-built rows for each rule, and the laws that hold for any ledger."""

from datetime import datetime

import pytest

from ledgerline.operators import constraints
from ledgerline.plans import validation
from ledgerline.schema import LEDGER
from ledgerline.sources.ledger import read_ledger, read_table
from tests.conftest import data_dir, rows

DAY = datetime(2026, 1, 1)
LATER = datetime(2026, 1, 2)

# Deliberately broken rows, made up for the test. Columns that aren't named are null.
BROKEN = {
    "categories": [dict(category_id=1, category_name="Tea"), dict(category_id=2, category_name="x" * 16)],
    "employees": [
        dict(employee_id=1, last_name="A", first_name="A", supervisor_id=2),
        dict(employee_id=2, last_name="B", first_name=None),
        dict(employee_id=3, last_name="C", first_name="C", supervisor_id=2, city="y" * 16),
        dict(employee_id=4, last_name="D", first_name="D", supervisor_id=3),
    ],
    "customers": [dict(customer_id="C1", company_name="One", phone="5" * 25), dict(customer_id="C2", company_name=None)],
    "products": [
        dict(product_id=1, product_name="P", category_id=1, units_in_stock=-1, discontinued=False),
        dict(product_id=2, product_name="Q", category_id=2, discontinued=False),
        dict(product_id=3, product_name=None, discontinued=False),
    ],
    "sales_orders": [dict(order_id=1, customer_id="C1", employee_id=2), dict(order_id=2, customer_id="C2", employee_id=4)],
    "order_lines": [
        dict(order_id=1, product_id=1, quantity=1, arrived_at=LATER),
        dict(order_id=1, product_id=1, quantity=0, arrived_at=DAY),
        dict(order_id=2, product_id=2, quantity=1, arrived_at=DAY),
        dict(order_id=2, product_id=2, quantity=1, arrived_at=DAY),
        dict(order_id=2, product_id=3, quantity=1, arrived_at=DAY),
    ],
}


def write_ledger(spark, folder):
    for name, spec in LEDGER.items():
        full = [tuple({"unit_price": 0, "discount": 0, **r}.get(c) for c in spec.column_names) for r in BROKEN[name]]
        plain = ", ".join(f"{c} {'int' if t.startswith('decimal') else t}" for c, t in spec.columns)
        spark.createDataFrame(full, plain).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_rows_are_lost_only_for_required_columns(spark, tmp_path):
    base = write_ledger(spark, tmp_path)
    found = {}
    for r in validation.ledger_repair(spark, base).collect():
        found.setdefault(r.table_name, []).append((r.row_key, r.column_name, r.action))
    lost = lambda key: (key, None, "quarantined")
    assert {t: rows(f) for t, f in found.items()} == {t: rows(f) for t, f in {
        "categories": [lost("2")],
        "employees": [("1", "supervisor_id", "cleared"), lost("2"), ("3", "city", "cleared"), ("3", "supervisor_id", "cleared")],
        "customers": [("C1", "phone", "cleared"), lost("C2")],
        "products": [("1", "units_in_stock", "cleared"), ("2", "category_id", "cleared"), lost("3")],
        "sales_orders": [("1", "employee_id", "cleared"), ("2", "customer_id", "cleared")],
        "order_lines": [lost("1|1|2026-01-01 00:00:00.000000"), lost("2|2|2026-01-01 00:00:00.000000"),
                        lost("2|3|2026-01-01 00:00:00.000000")],
    }.items()}


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_repaired_ledger_breaks_no_rule_and_loses_no_row(spark, scale):
    base = data_dir(scale)
    changes, root = validation.repaired_ledger(spark, base)
    assert constraints.constraint_violations(spark, read_ledger(spark, f"{root}/tables")).isEmpty()
    listed = {r.table_name: r["count"] for r in changes.where("action = 'quarantined'").groupBy("table_name").count().collect()}
    for name in LEDGER:
        before, kept, lost = (read_table(spark, folder, name).count() for folder in (base, f"{root}/tables", f"{root}/quarantine"))
        assert before == kept + lost and listed.get(name, 0) == lost
