"""A copy brought up to date equals the table, and only ranges that differ are written."""

import random
import uuid

from ledgerline.session import shared_dir
from ledgerline.sources.replica import Replica
from tests.conftest import rows

SCHEMA = "id long, name string, note string"


def _copy(spark, width=10):
    return Replica(spark, f"{shared_dir(spark)}/replica-test/{uuid.uuid4().hex}", SCHEMA, "id", width)


def test_any_series_of_changes_is_followed(spark):
    rng, copy, now = random.Random(1), _copy(spark), {}
    for _ in range(4):
        before = dict(now)
        for i in rng.sample(range(-30, 200), 25):
            now[i] = (rng.choice([None, "a", "A", "a "]), rng.choice([None, "a"]))
        for i in rng.sample(sorted(now), 8):
            del now[i]
        table = spark.createDataFrame([(i, *v) for i, v in now.items()], SCHEMA)
        expected = {i: "inserted" if i not in before else "deleted" if i not in now else "updated"
                    for i in before.keys() | now.keys() if before.get(i) != now.get(i)}
        assert {r.id: r.change for r in copy.sync(table).collect()} == expected
        assert rows(copy.rows().collect()) == rows(table.collect())
        assert copy.sync(table).collect() == []


def test_only_ranges_that_differ_are_written(spark):
    copy, table = _copy(spark), spark.range(1000).selectExpr("id", "'x' AS name", "'' AS note")
    copy.sync(table)
    changed = table.selectExpr("id", "if(id = 55, 'y', name) AS name", "note").where("id not between 200 and 209")
    assert {r.change for r in copy.sync(changed).collect()} == {"updated", "deleted"}
    assert spark.read.parquet(f"{copy.path}/rows").count() == 1000 + 10
    assert copy.rows().count() == 990


def test_missing_and_repeated_keys_and_swapped_nulls(spark):
    copy = _copy(spark)
    copy.sync(spark.createDataFrame([(None, "a", None), (1, "a", None), (2, "b", "c"), (2, "b", "c")], SCHEMA))
    table = spark.createDataFrame([(None, "a", None), (None, "z", None), (1, None, "a"), (2, "b", "c")], SCHEMA)
    assert rows(copy.sync(table).collect()) == rows([(None, "updated"), (1, "updated"), (2, "updated")])
    assert rows(copy.rows().collect()) == rows(table.collect())
    assert {r.change for r in copy.sync(table.limit(0)).collect()} == {"deleted"} and copy.rows().count() == 0
