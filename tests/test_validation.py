"""Constraint checks, chains, line admission and incremental jobs against SQL, plus hand-built cases."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import admission, constraints, hierarchy, incremental
from ledgerline.plans import validation
from tests.conftest import data_dir, duck, rows

ORACLES = {
    "check_not_null": constraints.CHECK_NOT_NULL_SQL,
    "check_domains": constraints.CHECK_DOMAINS_SQL,
    "check_foreign_keys": constraints.CHECK_FOREIGN_KEYS_SQL,
    "check_rules": constraints.CHECK_RULES_SQL,
    "check_composite_key": constraints.CHECK_COMPOSITE_KEY_SQL,
    "check_supervisor": hierarchy.CHECK_SUPERVISOR_SQL,
    "employee_hierarchy": hierarchy.EMPLOYEE_HIERARCHY_SQL,
    "team_order_counts": hierarchy.TEAM_ORDER_COUNTS_SQL,
    "lines_accepted_first": admission.LINES_ACCEPTED_FIRST_SQL,
    "top_products_clean": admission.TOP_PRODUCTS_CLEAN_SQL,
    "order_totals_clean": admission.ORDER_TOTALS_CLEAN_SQL,
    "stock_decrement": incremental.STOCK_DECREMENT_SQL,
    "order_totals_refresh": incremental.ORDER_TOTALS_REFRESH_SQL,
}


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_sql(spark, scale, name):
    base = data_dir(scale)
    got = getattr(validation, name)(spark, base).collect()
    assert rows(got) == rows(duck(base).execute(ORACLES[name]).fetchall())


def test_accepted_plus_quarantined_equal_input(spark):
    base = data_dir("odd")
    lines = spark.read.parquet(f"{base}/order_lines.parquet")
    clean, quarantine = validation.accepted_lines(spark, base)
    cols = admission.LINE_COLUMNS
    both = clean.select(*cols).unionByName(quarantine.select(*cols))
    assert rows(both.collect()) == rows(lines.select(*cols).collect())
    assert set(r.rule for r in quarantine.select("rule").distinct().collect()) <= set(admission.LINE_RULES)


def test_supervisor_admission_in_arrival_order(spark):
    staff = spark.createDataFrame(
        [(1, None), (10, 1), (11, 10), (12, 99), (13, 12), (14, 14), (15, 16), (16, None)],
        "employee_id bigint, supervisor_id bigint",
    )
    got = {r.employee_id: r.accepted for r in hierarchy.supervisor_acceptance(spark, staff).collect()}
    assert got == {1: True, 10: True, 11: True, 12: False, 13: False, 14: False, 15: False, 16: True}


def test_hierarchy_detects_broken_and_circular_chains(spark):
    staff = spark.createDataFrame(
        [(1, None), (2, 1), (3, 2), (4, 3), (5, 99), (6, 5), (7, 8), (8, 7), (9, 7), (10, 10), (11, 4)],
        "employee_id bigint, supervisor_id bigint",
    )
    got = {r.employee_id: (r.root_id, r.depth, r.n_reports)
           for r in hierarchy.employee_hierarchy(spark, staff).collect()}
    assert got == {
        1: (1, 0, 1), 2: (1, 1, 1), 3: (1, 2, 1), 4: (1, 3, 1), 11: (1, 4, 0),
        5: (None, None, 1), 6: (None, None, 0), 7: (None, None, 2), 8: (None, None, 1),
        9: (None, None, 0), 10: (None, None, 1),
    }


def test_long_chain_resolves(spark):
    n = 300
    staff = spark.range(1, n + 1).select(
        F.col("id").alias("employee_id"), F.when(F.col("id") > 1, F.col("id") - 1).alias("supervisor_id")
    )
    got = hierarchy.employee_hierarchy(spark, staff).where(F.col("employee_id") == n).first()
    assert (got.root_id, got.depth) == (1, n - 1)


def test_refresh_equals_full_backfill_for_any_cutoff(spark):
    base = data_dir("odd")
    orders = spark.read.parquet(f"{base}/sales_orders.parquet")
    lines = spark.read.parquet(f"{base}/order_lines.parquet")
    from ledgerline.operators.totals import backfill_order_totals
    full = rows(backfill_order_totals(orders, lines).select("order_id", "total_price").collect())
    for cutoff in ("2024-06-01 00:00:00", "2030-01-01 00:00:00"):
        refreshed = incremental.stored_then_refreshed(orders, lines, cutoff)
        assert rows(refreshed.select("order_id", "total_price").collect()) == full


def test_pairs_taken_before_keeps_only_the_pairs_a_batch_mentions(spark):
    history = spark.createDataFrame(
        [(1, 10), (1, 10), (2, 20), (3, 30), (None, 30)], "order_id bigint, product_id bigint")
    batch = spark.createDataFrame(
        [(1, 10), (3, 31), (None, 30), (2, 20), (2, 20)], "order_id bigint, product_id bigint")
    got = admission.pairs_taken_before(history, batch)
    assert sorted((r.order_id, r.product_id, r._taken) for r in got.collect()) == [(1, 10, True), (2, 20, True)]


@pytest.mark.parametrize("piece", [1, 3, 1000])
def test_repeat_rows_expands_every_count_exactly(spark, piece):
    df = spark.createDataFrame(
        [("a", 0), ("b", -2), ("c", 1), ("d", 3), ("e", 4), ("f", 10), (None, 7), ("g", None)],
        "k string, n long")
    got = admission.repeat_rows(df, "n", piece=piece)
    assert got.columns == ["k"]
    counts = {}
    for r in got.collect():
        counts[r.k] = counts.get(r.k, 0) + 1
    assert counts == {"c": 1, "d": 3, "e": 4, "f": 10, None: 7}


def test_each_pair_accepts_one_line_and_gives_up_the_rest(spark):
    """Pairs of one line, of copies, of two and of more versions, one of them without an arrival time."""
    schema = "order_id long, product_id long, unit_price decimal(10,2), quantity smallint, discount decimal(5,4), arrived_at timestamp_ntz"
    versions = [(1, 1, 1, 5), (1, 2, 3, 5), (1, 3, 1, 5), (1, 3, 1, 6), (2, 1, 2, 7), (2, 1, 3, 5), (2, 1, 1, 6), (2, 2, 2, None), (2, 2, 1, 5)]
    lines = spark.createDataFrame(
        [(o, p, Decimal(hour or 1), 1, Decimal(0), hour and datetime(2024, 1, 1, hour)) for o, p, n, hour in versions for _ in range(n)], schema)
    clean, quarantine = admission.accept_lines(
        lines, spark.createDataFrame([(1,), (2,)], "order_id long"), spark.createDataFrame([(1,), (2,), (3,)], "product_id long"))
    hours = lambda df: sorted((r.order_id, r.product_id, r.arrived_at.hour if r.arrived_at else 0) for r in df.collect())
    assert hours(clean) == [(1, 1, 5), (1, 2, 5), (1, 3, 5), (2, 1, 5), (2, 2, 0)]
    assert hours(quarantine) == [(1, 2, 5), (1, 2, 5), (1, 3, 6), (2, 1, 5), (2, 1, 5), (2, 1, 6), (2, 1, 7), (2, 1, 7), (2, 2, 0), (2, 2, 5)]
    assert rows(clean.unionByName(quarantine.drop("rule")).collect()) == rows(lines.collect())
