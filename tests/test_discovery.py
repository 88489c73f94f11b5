"""Patterns found in the tables, against SQL or a search through every possibility."""

import random
from datetime import datetime, timedelta
from itertools import combinations, permutations

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import sequences
from tests.conftest import  rows


def _sequences(taken, share):
    """All lists of two or more products that enough customers follow, by trying every order of every set."""
    customers = {c for c, _, _ in taken}
    at = {(c, p): t for c, p, t in taken}
    products = sorted({p for _, p, _ in taken})
    follow = lambda ps: sum(
        all((c, p) in at for p in ps) and all(at[c, a] < at[c, b] for a, b in zip(ps, ps[1:])) for c in customers)
    lists = (ps for size in range(2, len(products) + 1) for ps in permutations(products, size))
    return {(ps, n, follow(ps[:-1])) for ps in lists if (n := follow(ps)) >= share * len(customers)}


def test_sequences_match_a_search_through_all_lists(spark):
    rng, start = random.Random(3), datetime(2025, 1, 1)
    taken = [(f"C{c}", p, start + timedelta(days=rng.randint(0, 8) + 3 * p)) for c in range(40) for p in range(6) if rng.random() < 0.8]
    found = sequences.purchase_sequences(spark.createDataFrame(taken, "customer_id string, product_id long, taken_at timestamp_ntz"))
    got = [(tuple(r.products), r.n_customers, r.n_before) for r in found.collect()]
    expected = _sequences(taken, 0.1)
    assert len(got) == len(set(got)) and set(got) == expected and max(len(ps) for ps, _, _ in expected) > 3


def test_a_task_groups_a_bounded_number_of_purchases(spark, monkeypatch):
    monkeypatch.setattr(sequences, "LINES_PER_TASK", 100)
    orders = spark.range(2000).selectExpr("id AS order_id", "concat('C', id) AS customer_id", "timestamp_ntz'2025-01-01' AS sold_at")
    lines, products = spark.range(4000).selectExpr("id % 2000 AS order_id", "id % 7 AS product_id"), spark.range(7).toDF("product_id")
    first = sequences.first_purchases(orders, lines, products)
    in_task = [r["count"] for r in first.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(in_task) == 4000 and max(in_task) < 200


def _rules(table, names):
    """The smallest rules of ``table``, testing every set of columns on all rows."""
    out = set()
    for dependent in [*range(len(names)), None]:
        found = []
        for size in range(len(names) + 1):
            for chosen in combinations([i for i in range(len(names)) if i != dependent], size):
                key = lambda r: tuple(r[i] for i in chosen)
                values = len(table) if dependent is None else len({(key(r), r[dependent]) for r in table})
                if values == len({key(r) for r in table}) and not any(set(f) <= set(chosen) for f in found):
                    found.append(chosen)
        out |= {("t", ",".join(names[i] for i in f), "*" if dependent is None else names[dependent]) for f in found}
    return out
