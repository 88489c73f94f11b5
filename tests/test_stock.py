"""Stock admission against a one-line-at-a-time Python model, and its laws."""

from datetime import datetime, timedelta
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from ledgerline.operators import stock
from tests.conftest import data_dir, rows


def sequential_model(lines, products):
    """Insert lines one at a time in arrival order into a stock-checked ledger."""
    stock_of = {p: s for p, s in products}
    known = set(stock_of)

    def order_key(r):
        return tuple((v is not None, v) for v in (r[5], r[0], r[2], r[3], r[4]))

    remaining = dict(stock_of)
    accepted_pairs = set()
    out = []
    for r in sorted(lines, key=order_key):
        o, p, price, q, disc, at = r
        ok = (p in known and q is not None and q > 0 and (o, p) not in accepted_pairs
              and (remaining[p] is None or remaining[p] >= q))
        if ok:
            accepted_pairs.add((o, p))
            if remaining[p] is not None:
                remaining[p] -= q
        after = remaining.get(p) if p in known else None
        out.append((o, p, at, q, ok, after))
    return out, remaining


def test_fixture_stock_ten_requests_six_seven_three(spark):
    products = spark.createDataFrame([(1, 10)], "product_id bigint, units_in_stock smallint")
    lines = spark.createDataFrame(
        [(100 + i, 1, Decimal("1.00"), q, Decimal("0"), f"2024-01-0{i + 1} 00:00:00") for i, q in enumerate((6, 7, 3))],
        "order_id bigint, product_id bigint, unit_price decimal(10,2), quantity smallint, discount decimal(5,4), t string",
    ).selectExpr("*", "CAST(t AS TIMESTAMP_NTZ) AS arrived_at").drop("t")
    got = sorted((r.order_id, r.accepted, r.stock_after) for r in stock.stock_admission(lines, products).collect())
    assert got == [(100, True, 4), (101, False, 4), (102, True, 1)]


@pytest.mark.parametrize("scale,rows_per_task", [("odd", 1000), ("sf0.001", 10**9), ("sf0.01", 10**9)])
def test_matches_sequential_model(spark, scale, rows_per_task):
    base = data_dir(scale)
    lines = duckdb.sql(f"SELECT order_id, product_id, unit_price, quantity, discount, arrived_at "
                       f"FROM '{base}/order_lines.parquet'").fetchall()
    prods = duckdb.sql(f"SELECT product_id, units_in_stock FROM '{base}/products.parquet'").fetchall()
    expected, remaining = sequential_model(lines, prods)
    l_df = spark.read.parquet(f"{base}/order_lines.parquet")
    p_df = spark.read.parquet(f"{base}/products.parquet")
    decisions = stock.stock_admission(l_df, p_df, rows_per_task=rows_per_task)
    assert rows(decisions.collect()) == rows(expected)
    closing = {r.product_id: r.units_in_stock for r in stock.closing_stock(p_df, decisions).collect()}
    assert closing == remaining


def test_products_straddling_arrow_batches(spark):
    base = data_dir("odd")
    lines = duckdb.sql(f"SELECT order_id, product_id, unit_price, quantity, discount, arrived_at "
                       f"FROM '{base}/order_lines.parquet'").fetchall()
    prods = duckdb.sql(f"SELECT product_id, units_in_stock FROM '{base}/products.parquet'").fetchall()
    expected, _ = sequential_model(lines, prods)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = stock.stock_admission(spark.read.parquet(f"{base}/order_lines.parquet"),
                                    spark.read.parquet(f"{base}/products.parquet")).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert rows(got) == rows(expected)


def test_fold_sees_a_bounded_prefix_of_a_hot_product(spark):
    from pyspark.sql import functions as F
    # A made-up hot product: 20,000 lines over 400 hours against a stock of 5.
    n = 20000
    lines = spark.range(n).select(
        (F.col("id") + 1).alias("order_id"), F.lit(7).cast("long").alias("product_id"),
        F.lit(1).cast("decimal(10,2)").alias("unit_price"), (F.col("id") % 3 + 1).cast("smallint").alias("quantity"),
        F.lit(0).cast("decimal(5,4)").alias("discount"),
        (F.lit("2024-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.col("id") * 72))
        .alias("arrived_at"))
    products = spark.createDataFrame([(7, 5)], "product_id bigint, units_in_stock smallint")
    stocked = (lines.join(products.select("product_id", F.col("units_in_stock").cast("long").alias("_stock")), "product_id")
               .withColumn("_eligible", F.lit(True)))
    relevant = stock._mark_relevant(stocked).where("_relevant").count()
    assert relevant <= 3 * 50 + 5  # at most the hours holding the first few lines of each quantity
    for rows_per_task in (3000, stock.ROWS_PER_TASK):
        decided = stock.stock_admission(lines, products, rows_per_task=rows_per_task)
        got = sorted((r.order_id, r.accepted, r.stock_after) for r in decided.where("order_id <= 8").collect())
        assert got == [(1, True, 4), (2, True, 2), (3, False, 2), (4, True, 1), (5, False, 1), (6, False, 1),
                       (7, True, 0), (8, False, 0)]
        assert decided.where("accepted").count() == 4
        assert decided.where("order_id = 20000").first().stock_after == 0
        assert stock.closing_stock(products, decided).first().units_in_stock == 0


def test_stockouts_match_sequential_model(spark):
    base = data_dir("odd")
    lines = duckdb.sql(f"SELECT order_id, product_id, unit_price, quantity, discount, arrived_at "
                       f"FROM '{base}/order_lines.parquet'").fetchall()
    prods = duckdb.sql(f"SELECT product_id, units_in_stock FROM '{base}/products.parquet'").fetchall()
    decisions, _ = sequential_model(lines, prods)
    expected, accepted = {}, set()
    for o, p, at, q, ok, after in decisions:
        if ok:
            accepted.add((o, p))
        if after is None:
            continue
        e = expected.setdefault(p, [None, 0, None])
        if ok and after <= 0 and (e[0] is None or at < e[0]):
            e[0] = at
        if (o, p) not in accepted and q is not None and q > 0:
            e[1] += 1
            e[2] = (e[2] or 0) + q
    from ledgerline.plans import validation
    got = {r.product_id: [r.sold_out_at, r.n_refused, r.units_refused]
           for r in validation.product_stockouts(spark, base).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_admission_by_arrival_day_matches_sequential_model(spark, scale):
    base = data_dir(scale)
    lines = duckdb.sql(f"SELECT order_id, product_id, unit_price, quantity, discount, arrived_at "
                       f"FROM '{base}/order_lines.parquet'").fetchall()
    prods = duckdb.sql(f"SELECT product_id, units_in_stock FROM '{base}/products.parquet'").fetchall()
    decisions, _ = sequential_model(lines, prods)
    expected = {}
    for o, p, at, q, ok, after in decisions:
        e = expected.setdefault((p, at.date() if at is not None else None), [0, 0, 0, 0])
        if ok:
            e[0] += 1
            e[1] += q or 0
        else:
            e[2] += 1
            e[3] += q if q is not None and q > 0 else 0
    from ledgerline.plans import validation
    got = {(r.product_id, r.arrival_day): [r.n_accepted, r.units_accepted, r.n_refused, r.units_refused]
           for r in validation.stock_admission_by_arrival_day(spark, base).collect()}
    assert got == expected


@pytest.mark.parametrize("rows_per_task", [997, 5000])
def test_hot_products_spanning_many_tasks_match_sequential_model(spark, rows_per_task):
    base = data_dir("odd")
    lines = duckdb.sql(f"SELECT order_id, product_id, unit_price, quantity, discount, arrived_at "
                       f"FROM '{base}/order_lines.parquet'").fetchall()
    prods = duckdb.sql(f"SELECT product_id, units_in_stock FROM '{base}/products.parquet'").fetchall()
    expected, _ = sequential_model(lines, prods)
    got = stock.stock_admission(spark.read.parquet(f"{base}/order_lines.parquet"),
                                spark.read.parquet(f"{base}/products.parquet"),
                                rows_per_task=rows_per_task).collect()
    assert rows(got) == rows(expected)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_reorder_candidates_matches_sql(spark, scale):
    from ledgerline.plans import validation
    from tests.conftest import duck
    base = data_dir(scale)
    got = validation.reorder_candidates(spark, base).collect()
    expected = duck(base).execute(stock.REORDER_CANDIDATES_SQL).fetchall()
    assert rows(got) == rows(expected)


def test_the_cut_hour_is_refined_to_seconds(spark):
    from pyspark.sql import functions as F
    # A made-up hot product: 20,000 lines 72 seconds apart (50 per hour) against a stock of 5; quantities
    # cycle 1, 2, 3, so the fold needs the first few lines of each quantity and nothing of later seconds.
    lines = spark.range(20000).select(
        (F.col("id") + 1).alias("order_id"), F.lit(7).cast("long").alias("product_id"),
        F.lit(1).cast("double").alias("unit_price"), (F.col("id") % 3 + 1).cast("smallint").alias("quantity"),
        F.lit(0).cast("double").alias("discount"),
        (F.lit("2024-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.col("id") * 72))
        .alias("arrived_at"))
    stocked = lines.withColumn("_stock", F.lit(5).cast("long")).withColumn("_eligible", F.lit(True))
    relevant = sorted(r.order_id for r in stock._mark_relevant(stocked).where("_relevant").collect())
    # Only five lines of quantity 1 (orders 1, 4, 7, 10, 13), two of quantity 2 (2, 5) and one of
    # quantity 3 (3) can ever be accepted; all of them arrive within the first hour.
    assert relevant == [1, 2, 3, 4, 5, 7, 10, 13]


def test_exact_redeliveries_take_no_line_out_of_the_fold(spark):
    # Made-up orders 1 to 6 ask for one unit each, an hour apart; order 1 is delivered three times.
    import datetime as dt
    rows_in = [(o, 7, 1.0, 1, 0.0, dt.datetime(2024, 1, 1, o)) for o in (1, 1, 1, 2, 3, 4, 5, 6)]
    lines = spark.createDataFrame(rows_in, "order_id long, product_id long, unit_price double, quantity smallint, "
                                           "discount double, arrived_at timestamp_ntz")
    products = spark.createDataFrame([(7, 5)], "product_id bigint, units_in_stock smallint")
    decided = stock.stock_admission(lines, products)
    assert sorted(r.order_id for r in decided.where("accepted").collect()) == [1, 2, 3, 4, 5]
    assert stock.closing_stock(products, decided).first().units_in_stock == 0
    # Only order 6 was refused for lack of stock: the copies of order 1 repeat an accepted line.
    assert [tuple(r)[2:] for r in stock.stockouts(decided).collect()] == [(1, 1)]


def test_a_redelivery_of_a_line_accepted_without_an_arrival_time_is_no_stockout(spark):
    lines = spark.createDataFrame(
        [(1, 7, 1.0, 1, 0.0, None), (1, 7, 1.0, 1, 0.0, "2024-01-01"), (2, 7, 1.0, 1, 0.0, "2024-01-02")],
        "order_id long, product_id long, unit_price double, quantity smallint, discount double, at string",
    ).withColumn("arrived_at", F.col("at").cast("timestamp_ntz"))
    products = spark.createDataFrame([(7, 1)], "product_id bigint, units_in_stock smallint")
    assert [tuple(r)[2:] for r in stock.stockouts(stock.stock_admission(lines, products)).collect()] == [(1, 1)]


def test_products_with_few_lines_are_decided_in_one_pass(spark, monkeypatch):
    def unexpected(*args):
        raise AssertionError("only products with many lines need cutoffs and a second pass")

    monkeypatch.setattr(stock, "_mark_relevant", unexpected)
    monkeypatch.setattr(stock, "_stock_after", unexpected)
    start = datetime(2024, 1, 1)
    lines = [(i, 1 + i % 3, start + timedelta(hours=i), 1.0, 1 + i % 4, 0.0) for i in range(60)]
    stocks = [(1, 10), (2, 0), (3, 500)]
    l_df = spark.createDataFrame(
        lines, "order_id bigint, product_id bigint, arrived_at timestamp_ntz, unit_price double, quantity smallint, discount double")
    found = stock.stock_admission(l_df, spark.createDataFrame(stocks, "product_id bigint, units_in_stock smallint")).collect()
    left = dict(stocks)
    expected = []
    for order, product, at, _, quantity, _ in lines:
        accepted = left[product] >= quantity
        left[product] -= quantity if accepted else 0
        expected.append((order, product, at, quantity, accepted, left[product]))
    assert sorted(map(tuple, found)) == sorted(expected)
