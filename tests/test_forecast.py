"""Demand forecasts: a hand-worked case, accuracy against repeating the last month, and independence of later data."""

from datetime import date, datetime

from pyspark.sql import functions as F

from ledgerline.operators.forecast import demand_forecast
from ledgerline.plans import validation
from ledgerline.sources.ledger import read_ledger
from tests.conftest import data_dir, duck

CUTOFF = "2026-08-01 00:00:00"


def test_mean_daily_demand_times_the_days_of_the_month(spark):
    products = spark.createDataFrame([(1,), (2,), (3,)], "product_id long")
    orders = spark.createDataFrame(
        [(1, datetime(2026, 7, 31)), (2, datetime(2026, 8, 1)), (3, datetime(2024, 7, 31)), (4, None)], "order_id long, sold_at timestamp_ntz")
    early, late = datetime(2026, 7, 31, 12), datetime(2026, 8, 1)
    lines = spark.createDataFrame(
        [(1, 1, 700, early), (1, 1, 30, early), (1, 1, None, early), (1, 1, 999, late), (2, 1, 999, early), (3, 1, 999, early),
         (4, 1, 999, early), (1, 2, -5, early)], "order_id long, product_id long, quantity int, arrived_at timestamp_ntz")
    got = {(r.product_id, r.month): r.units_forecast for r in demand_forecast(products, orders, lines, CUTOFF).collect()}
    days = {date(2026, 8, 1): 31.0, date(2026, 9, 1): 30.0, date(2026, 10, 1): 31.0}
    assert got == {(p, m): n if p == 1 else 0.0 for p in (1, 2, 3) for m, n in days.items()}


def test_beats_repeating_the_last_month(spark):
    base = data_dir("sf0.01")
    forecast = {(r.product_id, r.month): r.units_forecast for r in validation.product_demand_forecast(spark, base).collect()}
    sold = dict(((p, m), float(q)) for p, m, q in duck(base).execute("""
        SELECT l.product_id, CAST(date_trunc('month', o.sold_at) AS DATE), sum(l.quantity)
        FROM order_lines l JOIN sales_orders o USING (order_id)
        WHERE o.sold_at >= TIMESTAMP '2026-07-01' AND o.sold_at < TIMESTAMP '2026-11-01' AND l.quantity IS NOT NULL
        GROUP BY ALL""").fetchall())
    error = sum(abs(f - sold.get(key, 0.0)) for key, f in forecast.items())
    repeated = sum(abs(sold.get((p, date(2026, 7, 1)), 0.0) - sold.get((p, m), 0.0)) for p, m in forecast)
    assert error <= 0.9 * repeated


def test_later_orders_and_lines_change_nothing(spark):
    ledger = read_ledger(spark, data_dir("sf0.001"))
    until = F.lit(CUTOFF).cast("timestamp_ntz")
    past = demand_forecast(ledger.products, ledger.sales_orders.where(F.col("sold_at") < until),
                           ledger.order_lines.where(F.col("arrived_at") < until), CUTOFF)
    whole = demand_forecast(ledger.products, ledger.sales_orders, ledger.order_lines, CUTOFF)
    assert sorted(past.collect()) == sorted(whole.collect())
