"""Read the stored ledger tables with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.schema import LEDGER


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` projected and cast to the declared schema.

    The casts are no-ops when the files already carry the declared types; they
    pin the contract when a producer writes wider or zone-aware types.
    """
    spec = LEDGER[name]
    df = spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
    present = set(df.columns)
    cols = []
    for column, dtype in spec.columns:
        if column in present:
            cols.append(F.col(column).cast(dtype).alias(column))
        else:
            cols.append(F.lit(None).cast(dtype).alias(column))
    return df.select(*cols)


@dataclass
class Ledger:
    """The six ledger tables as DataFrames (lazily read)."""

    categories: DataFrame
    employees: DataFrame
    customers: DataFrame
    products: DataFrame
    sales_orders: DataFrame
    order_lines: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


def read_ledger(spark: SparkSession, base_dir: str) -> Ledger:
    return Ledger(**{name: read_table(spark, base_dir, name) for name in LEDGER})


def read_landing(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw landing text: one row per physical line of a dropped file."""
    df = spark.read.parquet(f"{base_dir.rstrip('/')}/landing_csv.parquet")
    return df.select(
        F.col("file_name").cast("string"),
        F.col("line_no").cast("bigint"),
        F.col("line").cast("string"),
    )


def _number_within_split(batches):
    """Each line's position (from 0) within its (file, split), as the scan partition reads it in order.

    A split is read whole and in order by one task, so positions are counted
    as rows arrive; only the split that straddles two Arrow batches carries
    its count into the next batch.
    """
    carry_key, carry_n = None, 0
    for pdf in batches:
        n = len(pdf)
        if n == 0:
            continue
        path, block = pdf["path"].to_numpy(), pdf["block"].to_numpy()
        new = np.r_[True, (path[1:] != path[:-1]) | (block[1:] != block[:-1])]
        starts = np.flatnonzero(new)
        idx = np.arange(n) - starts[np.cumsum(new) - 1]
        if carry_key == (path[0], block[0]):
            idx[: starts[1] if starts.size > 1 else n] += carry_n
        carry_key, carry_n = (path[-1], block[-1]), int(idx[-1]) + 1
        yield pdf.assign(idx=idx)


def read_landing_files(spark: SparkSession, root: str) -> DataFrame:
    """Dropped files under ``root`` (for example ``inbound/YYYYMMDD/<batch>/*.csv``) as landing lines.

    Files are read line by line and split like any text input, so a large
    drop spreads over many tasks. Lines are cut at ``\\n`` only, so a carriage
    return stays in its line. Each line's number is its position within its
    split plus the lines of the file's earlier splits, taken from a table of
    one count per split. ``file_name`` is the path relative to ``root``; a
    final line break adds no empty last line.
    """
    base = root.rstrip("/")
    rows = (
        spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(base)
        .select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
                F.col("value").alias("line"))
        .mapInPandas(_number_within_split, "path string, block long, line string, idx long")
    )
    earlier = F.sum("n").over(Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    offsets = rows.groupBy("path", "block").agg(F.count(F.lit(1)).alias("n")).select(
        "path", "block", F.coalesce(earlier, F.lit(0)).alias("offset"))
    relative = F.regexp_replace(F.col("path"), r"^.*?" + _escape(base.split(":", 1)[-1].lstrip("/")) + "/", "")
    return rows.join(offsets, ["path", "block"]).select(
        relative.alias("file_name"), (F.col("offset") + F.col("idx") + 1).cast("bigint").alias("line_no"), "line")


def _escape(text: str) -> str:
    import re

    return re.escape(text)
