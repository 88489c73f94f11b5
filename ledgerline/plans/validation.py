"""Validation, hierarchy, admission and incremental jobs over the tables in ``base_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import admission, constraints, forecast, hierarchy, incremental, repair, reports, totals
from ledgerline.schema import LOAD_ORDER
from ledgerline.session import materialize, run_dir
from ledgerline.sources.ledger import read_ledger, read_table

# Lines arriving at or after this moment are the "new" lines of the incremental jobs.
NEW_LINES_FROM = "2026-07-01 00:00:00"
# Demand is forecast for the months from this one on.
FORECAST_FROM = "2026-08-01 00:00:00"


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def check_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    return constraints.check_not_null(read_ledger(spark, base_dir))


def check_domains(spark: SparkSession, base_dir: str) -> DataFrame:
    return constraints.check_domains(read_ledger(spark, base_dir))


def check_foreign_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return constraints.check_foreign_keys(read_ledger(spark, base_dir))


def check_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    return constraints.check_rules(read_ledger(spark, base_dir))


def check_composite_key(spark: SparkSession, base_dir: str) -> DataFrame:
    return constraints.check_composite_key(_t(spark, base_dir, "order_lines"))


def check_supervisor(spark: SparkSession, base_dir: str) -> DataFrame:
    return hierarchy.supervisor_acceptance(spark, _t(spark, base_dir, "employees"))


def constraint_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every violation of the stored tables, written as one table."""
    out = f"{run_dir(spark, 'constraint_violations')}/violations"
    return _write(constraints.constraint_violations(spark, read_ledger(spark, base_dir)), out)


def employee_hierarchy(spark: SparkSession, base_dir: str) -> DataFrame:
    return hierarchy.employee_hierarchy(spark, _t(spark, base_dir, "employees"))


def team_order_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return hierarchy.team_order_counts(spark, _t(spark, base_dir, "employees"), _t(spark, base_dir, "sales_orders"))


def accepted_lines(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine) line tables, written under a fresh run folder."""
    accepted, quarantined = admission.accept_lines(
        _t(spark, base_dir, "order_lines"), _t(spark, base_dir, "sales_orders"), _t(spark, base_dir, "products")
    )
    root = run_dir(spark, "lines_accepted_first")
    return _write(accepted, f"{root}/order_lines_clean"), _write(quarantined, f"{root}/order_lines_quarantine")


def lines_accepted_first(spark: SparkSession, base_dir: str) -> DataFrame:
    return accepted_lines(spark, base_dir)[0]


def top_products_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    clean = admission.lines_accepted_first(
        _t(spark, base_dir, "order_lines"), _t(spark, base_dir, "sales_orders"), _t(spark, base_dir, "products")
    )
    return reports.top_products(clean, _t(spark, base_dir, "products"))


def order_totals_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    orders = _t(spark, base_dir, "sales_orders")
    clean = admission.lines_accepted_first(_t(spark, base_dir, "order_lines"), orders, _t(spark, base_dir, "products"))
    return totals.backfill_order_totals(orders, clean)


def stock_decrement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock after the lines that arrived since the cutoff, written as a new products table."""
    _, new = incremental.split_by_arrival(_t(spark, base_dir, "order_lines"), NEW_LINES_FROM)
    result = incremental.stock_decrement(_t(spark, base_dir, "products"), new)
    return _write(result, f"{run_dir(spark, 'stock_decrement')}/products").select("product_id", "units_in_stock")


def order_totals_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Totals stored from old lines, refreshed for the orders new lines touch, written as a new table."""
    orders = _t(spark, base_dir, "sales_orders")
    lines = _t(spark, base_dir, "order_lines")
    root = run_dir(spark, "order_totals_refresh")
    old, new = incremental.split_by_arrival(lines, NEW_LINES_FROM)
    stored = _write(totals.backfill_order_totals(orders, old), f"{root}/sales_orders_stored")
    refreshed = incremental.refresh_order_totals(stored, lines, new)
    return _write(refreshed, f"{root}/sales_orders").select("order_id", "total_price")


def stock_admission(spark: SparkSession, base_dir: str) -> DataFrame:
    """Admit every line against stock in arrival order; write the decisions and each product's closing stock."""
    from ledgerline.operators import stock

    root = run_dir(spark, "stock_admission")
    products = _t(spark, base_dir, "products")
    decisions = _write(stock.stock_admission(_t(spark, base_dir, "order_lines"), products), f"{root}/decisions")
    _write(stock.closing_stock(products, decisions), f"{root}/products_stock")
    return decisions


def product_stockouts(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each stocked product sold out under arrival-order admission, and what was refused."""
    from ledgerline.operators import stock

    decisions = stock.stock_admission(_t(spark, base_dir, "order_lines"), _t(spark, base_dir, "products"))
    return stock.stockouts(decisions)


def stock_admission_by_arrival_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted and refused lines and units per product and arrival day under arrival-order admission."""
    from ledgerline.operators import stock

    decisions = stock.stock_admission(_t(spark, base_dir, "order_lines"), _t(spark, base_dir, "products"))
    return stock.admission_by_arrival_day(decisions)


def reorder_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stocked products with their stock against recent daily sales; smallest days_of_stock run out first."""
    from ledgerline.operators import stock

    return stock.reorder_candidates(
        _t(spark, base_dir, "products"), _t(spark, base_dir, "sales_orders"), _t(spark, base_dir, "order_lines"))


def repaired_ledger(spark: SparkSession, base_dir: str) -> tuple[DataFrame, str]:
    """Write a ledger that satisfies every constraint; return the list of changes and the folder written to.

    The folder holds the six tables under ``tables`` and the rows that were
    taken out, with all their columns, under ``quarantine``.
    """
    root = run_dir(spark, "ledger_repair")
    ledger, kept, listed = read_ledger(spark, base_dir), {}, None
    for name in LOAD_ORDER:
        if name == "order_lines":
            accepted, lost = admission.accept_lines(ledger.order_lines, kept["sales_orders"], kept["products"])
        else:
            judged = materialize(repair.judge_rows(name, ledger.table(name), kept), "judged_rows")
            accepted, lost = repair.repaired_rows(name, judged), repair.lost_rows(name, judged)
        kept[name] = _write(accepted, f"{root}/tables/{name}.parquet")
        lost = _write(lost, f"{root}/quarantine/{name}.parquet")
        found = repair.refused_lines(lost) if name == "order_lines" else repair.changes(name, judged)
        listed = found if listed is None else listed.unionByName(found)
    return listed, root


def ledger_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row taken out of the ledger, and every value cleared, to make it satisfy its constraints."""
    return repaired_ledger(spark, base_dir)[0]


def product_demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units that each product will sell in each of the next three months, for purchasing."""
    return forecast.demand_forecast(
        _t(spark, base_dir, "products"), _t(spark, base_dir, "sales_orders"), _t(spark, base_dir, "order_lines"), FORECAST_FROM)
