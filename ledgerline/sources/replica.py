"""Keep a copy of a table up to date by rewriting only the key ranges that differ.

Both sides are summed up as one digest per range of keys, a narrow aggregate that
each task starts on its own rows. Only rows of ranges with unequal digests are then
compared and written. The copy's folder is only ever added to: ``rows`` holds each
range as it was written, and ``ranges`` logs which writing is the newest. A sync that
is cut off before it logs its ranges leaves the copy as it was.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import materialize

RANGE, WRITING, NUMBER = "_key_range", "_writing", "_number"
#: The range of rows without a key.
NO_KEY = -(1 << 63)


def _digests(columns: list[str]) -> list[Column]:
    """Row count and two order-free sums of row hashes. Hashes pass over nulls, so those are hashed as flags too."""
    hashed = [F.xxhash64(F.lit(seed), *columns, *[F.isnull(c) for c in columns]).cast("decimal(20,0)") for seed in (1, 2)]
    return [F.count("*").alias("n"), *[F.sum(h).alias(f"h{i}") for i, h in enumerate(hashed)]]


def _unequal() -> Column:
    return ~F.struct("mine.n", "mine.h0", "mine.h1").eqNullSafe(F.struct("theirs.n", "theirs.h0", "theirs.h1"))


class Replica:
    """A copy in the folder ``path`` of a table with the whole-number column ``key``, in ranges of ``width`` keys."""

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str, width: int = 4096):
        self.spark, self.path, self.schema, self.key, self.width = spark, path.rstrip("/"), schema, key, width
        self.columns = spark.createDataFrame([], schema).columns

    def _read(self, part: str, schema: str) -> DataFrame:
        path = f"{self.path}/{part}"
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        if not hadoop.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def _log(self) -> DataFrame:
        return self._read("ranges", f"{RANGE} long, {WRITING} string, {NUMBER} long")

    def _ranged_rows(self) -> DataFrame:
        newest = self._log().groupBy(RANGE).agg(F.max_by(WRITING, NUMBER).alias(WRITING))
        return self._read("rows", f"{self.schema}, {RANGE} long, {WRITING} string").join(newest, [RANGE, WRITING], "left_semi")

    def rows(self) -> DataFrame:
        """The copy's present rows."""
        return self._ranged_rows().select(*self.columns)

    def sync(self, table: DataFrame) -> DataFrame:
        """Make the copy equal to ``table`` and return each changed key with ``change``: inserted, deleted or updated.

        Null equals null, and text is compared exactly. Rows that share a key, or lack
        one, are compared together and give one row. Without a difference nothing is written.
        """
        in_range = F.coalesce(F.expr(f"{self.key} div {self.width}"), F.lit(NO_KEY))
        mine = table.select(*self.columns).withColumn(RANGE, in_range)
        theirs = self._ranged_rows()

        def compare(by: str, mine: DataFrame, theirs: DataFrame) -> DataFrame:
            a, b = [side.groupBy(by).agg(*_digests(self.columns)).alias(name) for side, name in ((mine, "mine"), (theirs, "theirs"))]
            return a.join(b, F.col(f"mine.{by}").eqNullSafe(F.col(f"theirs.{by}")), "full").where(_unequal())

        differing = materialize(compare(RANGE, mine, theirs).select(F.coalesce(f"mine.{RANGE}", f"theirs.{RANGE}").alias(RANGE)), "differing_ranges")
        moved = mine.join(differing, RANGE, "left_semi")
        change = F.when(F.col("theirs.n").isNull(), "inserted").when(F.col("mine.n").isNull(), "deleted").otherwise("updated")
        changes = materialize(compare(self.key, moved, theirs.join(differing, RANGE, "left_semi")).select(
            F.coalesce(f"mine.{self.key}", f"theirs.{self.key}").alias(self.key), change.alias("change")), "replica_changes")
        if not differing.isEmpty():
            writing, number = uuid.uuid4().hex, (self._log().agg(F.max(NUMBER)).first()[0] or 0) + 1
            moved.select(*self.columns, RANGE, F.lit(writing).alias(WRITING)).write.mode("append").parquet(f"{self.path}/rows")
            differing.select(RANGE, F.lit(writing).alias(WRITING), F.lit(number).cast("long").alias(NUMBER)).coalesce(1).write.mode(
                "append").parquet(f"{self.path}/ranges")
        return changes
