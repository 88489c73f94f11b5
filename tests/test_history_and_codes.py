"""Past totals against recomputed ones, and mistyped codes against a comparison with every customer."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import history, lookalikes, totals
from ledgerline.plans import reporting
from ledgerline.sources.ledger import read_table
from tests.conftest import data_dir, duck, rows


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_history_matches_its_sql_and_ends_with_the_current_totals(spark, scale):
    base = data_dir(scale)
    found = reporting.order_total_history(spark, base)
    assert rows(found.collect()) == rows(duck(base).execute(history.ORDER_TOTAL_HISTORY_SQL).fetchall())
    current = found.where("known_until is null").select("order_id", "total_price")
    assert rows(current.collect()) == rows(totals.order_totals(read_table(spark, base, "order_lines")).collect())


def test_a_past_total_holds_only_what_had_arrived(spark):
    base, moment = data_dir("sf0.001"), datetime(2025, 1, 1)
    lines = read_table(spark, base, "order_lines")
    asked = lines.select("order_id", F.lit(moment).cast("timestamp_ntz").alias("moment")).distinct()
    found = history.totals_known_at(history.order_total_history(lines), asked).drop("moment")
    assert rows(found.collect()) == rows(totals.order_totals(lines.where(F.col("arrived_at") <= F.lit(moment))).collect())


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
    return row[-1]


def test_mistyped_codes_match_a_comparison_with_every_customer(spark):
    rng = random.Random(6)
    code = lambda: "".join(rng.choice("AB1é") for _ in range(rng.randint(1, 7)))
    strays = [code() for _ in range(150)] + ["", "x" * 3000, " ab1 ", "AB1"]
    known = sorted({code() for _ in range(150)} | {"y" * 5000})
    found = lookalikes.mistyped_customer_codes(
        spark.createDataFrame([(s,) for s in strays], "customer_id string"), spark.createDataFrame([(k,) for k in known], "customer_id string"))
    fold = lambda s: s.strip(" ").lower().replace("é", "e")
    expected = set()
    for s in set(strays):
        near = {(s, strays.count(s), k, d) for k in known if len(k) < 100 and len(s) < 100 and 1 <= (d := _distance(fold(s), fold(k))) <= 2}
        expected |= near or {(s, strays.count(s), None, None)}
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == expected


def test_every_unknown_order_code_is_listed(spark):
    base = data_dir("sf0.01")
    unknown = reporting.customer_code_repair(spark, base).where("status = 'unknown'").groupBy("original_id").count()
    found = reporting.mistyped_customer_codes(spark, base)
    assert rows(found.select("order_code", "n_orders").distinct().collect()) == rows(unknown.collect())


def test_lists_of_shortened_codes_are_never_broadcast(spark, capsys):
    codes = spark.sql("SELECT * FROM VALUES ('AB1'), ('AB2') AS codes(code)")
    lookalikes.similar_codes(codes, codes).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin [left_over" in plan and "BroadcastHashJoin [left_over" not in plan
