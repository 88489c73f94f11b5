"""A table of the newest row per key, written batch by batch by a stream.

Each micro-batch overwrites its own ``batch_id=N`` partition, so a replayed batch
rewrites the same rows. Every so many batches the newest rows of all keys are
written beside them, and readers start from there.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch_id"
COMPACT_EVERY = 64


def batch_ids(spark: SparkSession, path: str) -> list[int]:
    """The batches with a partition under ``path``: a listing of folder names, one per batch."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    return sorted(int(name.split("=", 1)[1]) for name in names if name.startswith(f"{BATCH}="))


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Overwrite partition ``batch_id`` of ``path`` only."""
    (df.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(path))


def _compacted(path: str) -> str:
    return f"{path.rstrip('/')}_compacted"


def newest_rows(spark: SparkSession, path: str, key: list[str], before: int | None = None) -> DataFrame:
    """The newest row of every key, from batches before ``before`` or from all: the last compaction and what came since."""
    log = spark.read.parquet(path)
    since = [i for i in batch_ids(spark, _compacted(path)) if before is None or i < before]
    if before is not None:
        log = log.where(F.col(BATCH) < before)
    if since:
        base = spark.read.parquet(_compacted(path)).where(F.col(BATCH) == since[-1])
        log = log.where(F.col(BATCH) >= since[-1]).unionByName(base.withColumn(BATCH, F.col(BATCH) - 1))
    values = [c for c in log.columns if c not in (*key, BATCH)]
    newest = log.groupBy(*key).agg(F.max_by(F.struct(*values), BATCH).alias("newest"))
    return newest.select(*key, "newest.*")


def upsert(path: str, key: list[str], compact_every: int = COMPACT_EVERY) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` sink for batches that hold each ``key`` once at most."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, path, batch_id)
        if batch_id and batch_id % compact_every == 0:  # from earlier batches only, so that a replay writes the same
            write_batch(newest_rows(batch.sparkSession, path, key, before=batch_id), _compacted(path), batch_id)
    return sink
