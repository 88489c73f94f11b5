"""A writable ledger layered over read-only stored tables.

Parquet folders cannot be updated in place, and the stored tables of a run
are inputs that must stay untouched. A store therefore reads each table as
the stored rows plus the rows appended to its own folder; appends are plain
Parquet appends (or, for restartable loads, partition overwrites keyed by the
source file, so a redone file replaces its own rows and nothing else).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.schema import LEDGER
from ledgerline.sources.ledger import Ledger, read_table

SOURCE_COLUMN = "source_file"


class LedgerStore:
    def __init__(self, spark: SparkSession, base_dir: str, delta_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self.delta_dir = delta_dir.rstrip("/")

    def _delta_path(self, name: str) -> str:
        return f"{self.delta_dir}/{name}"

    def _has_delta(self, name: str) -> bool:
        """True when rows were appended to ``name`` (any data file or partition folder exists)."""
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(self._delta_path(name))
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(hpath) and any(
            not status.getPath().getName().startswith(("_", ".")) for status in fs.listStatus(hpath)
        )

    def appended(self, name: str) -> DataFrame | None:
        if not self._has_delta(name):
            return None
        return self.spark.read.schema(_delta_schema(name)).parquet(self._delta_path(name))

    def table(self, name: str) -> DataFrame:
        """Stored rows plus appended rows, in the declared columns."""
        base = read_table(self.spark, self.base_dir, name)
        delta = self.appended(name)
        if delta is None:
            return base
        return base.unionByName(delta.select(*LEDGER[name].column_names))

    def ledger(self) -> Ledger:
        return Ledger(**{name: self.table(name) for name in LEDGER})

    def append(self, name: str, rows: DataFrame) -> None:
        """Append ``rows`` (the table's columns; ``source_file`` optional) to the table."""
        out = rows.select(*LEDGER[name].column_names,
                          *( [F.col(SOURCE_COLUMN)] if SOURCE_COLUMN in rows.columns
                             else [F.lit(None).cast("string").alias(SOURCE_COLUMN)]))
        out.write.mode("append").partitionBy(SOURCE_COLUMN).parquet(self._delta_path(name))

    def replace_sources(self, name: str, rows: DataFrame) -> None:
        """Write ``rows`` so that each ``source_file`` present replaces its earlier rows, atomically per job."""
        out = rows.select(*LEDGER[name].column_names, SOURCE_COLUMN)
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(SOURCE_COLUMN).parquet(self._delta_path(name)))


def _delta_schema(name: str) -> str:
    cols = ", ".join(f"{c} {t}" for c, t in LEDGER[name].columns)
    return f"{cols}, {SOURCE_COLUMN} string"
