"""Session construction and the shared work folder.

Jobs that must persist something (new tables, stream checkpoints, cut
lineage) write under the folder the cluster names in ``spark.checkpoint.dir``.
Each run takes a fresh sub-folder so that runs never overwrite each other.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None, app: str = "ledgerline") -> SparkSession:
    """A session with the settings the ledger jobs are tuned for.

    AQE re-plans joins at runtime (size-checked broadcast of small sides,
    skew-join splitting of hot keys, partition coalescing); timestamps are
    zone-free, so the session zone is pinned to UTC. Spark's own number of
    shuffle partitions holds unless one is given; adaptive execution merges
    small ones but never makes more.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``. Only when the session names none and
    runs in local mode (a test or a laptop) is a private folder created and
    registered as the context's checkpoint folder, so every later job of the
    session uses it. A cluster session without the setting is refused: a
    folder on the driver's own disk is invisible to executors and lost with it.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder on storage every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerline-"))
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, job: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet under a fresh folder of the shared folder and read it back.

    Cuts the lineage in one pass (a reliable ``checkpoint()`` computes its
    input twice), and a lost executor re-reads the written files instead of
    recomputing the plan that produced them.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
