"""Streaming order lines: totals, spend, rankings, enrichment, dedup and validation.

Every job survives a restart from its checkpoint without losing or repeating
a line:

* Aggregations keep their running sums in Spark's checkpointed state store
  (RocksDB unless the session names another) and emit the groups each micro-batch touched (update mode). No watermark is
  set, because a line counts however late it arrives; the state therefore
  holds one entry per group.
* Appends go to file sinks, whose commit log makes them exactly-once.
* Jobs that need more than one stateful step use ``foreachBatch``: batch N
  reads only the outputs of batches before N and overwrites its own
  ``batch_id=N`` partition, so a replayed batch rewrites the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions.money import amount_rate, to_money
from ledgerline.operators import admission
from ledgerline.operators.totals import ORDER_TOTAL_TYPE, SPEND_TYPE
from ledgerline.schema import LEDGER
from ledgerline.streaming.upserts import BATCH, newest_rows, upsert, write_batch

LINE_SCHEMA = ", ".join(f"{c} {t}" for c, t in LEDGER["order_lines"].columns)

STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
CHANGELOG_CONF = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
ROW_COUNT_CONF = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
JOIN_STATE_CONF = "spark.sql.streaming.join.stateFormatVersion"


def use_disk_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session already names a state store.

    Without a watermark the state holds one entry per order, customer, product
    name or distinct line for good; RocksDB keeps it on the executors' disks and
    checkpoints only the changes of each batch, where the default store would
    hold all of it in executor memory and snapshot it whole. The store doesn't
    count its rows, as that takes another lookup for every row written, and a
    stream-stream join keeps one store per partition instead of four. A stream
    that is restarted keeps the join state's format it began with.
    """
    if spark.conf.get(STATE_STORE_CONF, None) is None:
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_PROVIDER)
        for conf, value in ((CHANGELOG_CONF, "true"), (ROW_COUNT_CONF, "false"), (JOIN_STATE_CONF, "3")):
            if spark.conf.get(conf, None) is None:
                spark.conf.set(conf, value)


def line_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = 1) -> DataFrame:
    """Order lines read as a stream from Parquet files arriving in ``source_dir``; None takes all new files at once."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and any(not s.getPath().getName().startswith(("_", ".")) for s in fs.listStatus(hpath))


def _before(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    if not _exists(spark, path):
        return None
    return spark.read.parquet(path).where(F.col(BATCH) < batch_id)


def run(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query started with an available-now trigger to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def start(df_writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    df_writer = df_writer.option("checkpointLocation", checkpoint)
    df_writer = df_writer.trigger(availableNow=True) if available_now else df_writer.trigger(processingTime="10 seconds")
    return df_writer.start()


# Order totals -----------------------------------------------------------------

def start_order_totals(lines: DataFrame, checkpoint: str, out_dir: str, available_now: bool = True) -> StreamingQuery:
    """Running exact sum per order; each batch's touched orders are appended to an upsert log."""
    use_disk_state(lines.sparkSession)
    sums = lines.groupBy("order_id").agg(F.sum(amount_rate()).alias("amount"))
    writer = sums.writeStream.outputMode("update").foreachBatch(upsert(out_dir, ["order_id"]))
    return start(writer, checkpoint, available_now)


def order_totals_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current totals: the newest sum of every order, rounded once to cents."""
    latest = newest_rows(spark, out_dir, ["order_id"])
    return latest.select("order_id", to_money(F.col("amount"), ORDER_TOTAL_TYPE).alias("total_price"))


# Customer spend ---------------------------------------------------------------

def start_customer_spend(lines: DataFrame, orders: DataFrame, customers: DataFrame, checkpoint: str, out_dir: str,
                         available_now: bool = True) -> StreamingQuery:
    """Running exact spend per customer; each line joins the stored order to find its customer.

    The batch meets the stored tables one at a time, orders first, so every
    join has a side no larger than the batch; the static tables are never
    joined to each other in a micro-batch.
    """
    use_disk_state(lines.sparkSession)
    spend = (
        lines.select("order_id", amount_rate().alias("amount"))
        .join(orders.select("order_id", "customer_id"), "order_id")
        .join(customers.select("customer_id"), "customer_id")
        .groupBy("customer_id")
        .agg(F.sum("amount").alias("amount"))
    )
    writer = spend.writeStream.outputMode("update").foreachBatch(upsert(out_dir, ["customer_id"]))
    return start(writer, checkpoint, available_now)


def customer_spend_table(spark: SparkSession, out_dir: str) -> DataFrame:
    latest = newest_rows(spark, out_dir, ["customer_id"])
    return latest.select(
        "customer_id",
        F.coalesce(to_money(F.col("amount"), SPEND_TYPE), F.lit(0).cast(SPEND_TYPE)).alias("total_spend"),
    )


# Top products -----------------------------------------------------------------

def start_top_products(lines: DataFrame, products: DataFrame, checkpoint: str, out_dir: str, n: int = 10,
                       available_now: bool = True) -> StreamingQuery:
    """Units per product name (complete mode); after every batch the current top ``n`` is published."""
    use_disk_state(lines.sparkSession)
    units = (
        lines.select("product_id", "quantity")
        .join(products.select("product_id", "product_name"), "product_id")
        .groupBy("product_name")
        .agg(F.sum("quantity").cast("bigint").alias("units_sold"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        top = batch.orderBy(F.desc_nulls_last("units_sold"), F.asc_nulls_last("product_name")).limit(n)
        write_batch(top, out_dir, batch_id)

    writer = units.writeStream.outputMode("complete").foreachBatch(publish)
    return start(writer, checkpoint, available_now)


def top_products_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The ranking published by the newest batch."""
    log = spark.read.parquet(out_dir)
    newest = log.agg(F.max(BATCH)).first()[0]
    return (
        log.where(F.col(BATCH) == newest)
        .select("product_name", "units_sold")
        .orderBy(F.desc_nulls_last("units_sold"), F.asc_nulls_last("product_name"))
    )


# Order details ----------------------------------------------------------------

def start_order_details(lines: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame,
                        checkpoint: str, out_dir: str, available_now: bool = True) -> StreamingQuery:
    """Each line joined to its stored order, customer and product, appended to the details table.

    The batch meets the stored tables one at a time, so no micro-batch joins
    two stored tables to each other.
    """
    details = (
        lines.select("order_id", "product_id")
        .join(orders.select("order_id", "customer_id", "sold_at"), "order_id")
        .join(customers.select("customer_id", "contact_name"), "customer_id")
        .join(products.select("product_id", "product_name"), "product_id")
        .select("order_id", "sold_at", "contact_name", "product_name")
    )
    writer = details.writeStream.outputMode("append").format("parquet").option("path", out_dir)
    return start(writer, checkpoint, available_now)


# Dedup ------------------------------------------------------------------------

def start_dedup(lines: DataFrame, checkpoint: str, out_dir: str, available_now: bool = True) -> StreamingQuery:
    """Pass each distinct line (all six columns, nulls equal) once, however long after its first copy."""
    use_disk_state(lines.sparkSession)
    distinct = lines.dropDuplicates(LEDGER["order_lines"].column_names)
    writer = distinct.writeStream.outputMode("append").format("parquet").option("path", out_dir)
    return start(writer, checkpoint, available_now)


# Validated ingest -------------------------------------------------------------

def start_ingest(lines: DataFrame, orders: DataFrame, products: DataFrame, checkpoint: str, clean_dir: str,
                 quarantine_dir: str, available_now: bool = True) -> StreamingQuery:
    """Validate each batch: accepted lines to the clean table, the rest quarantined with their first rule."""
    spark = lines.sparkSession

    def ingest(batch: DataFrame, batch_id: int) -> None:
        taken = _before(spark, clean_dir, batch_id)
        accepted, quarantined = admission.accept_lines(batch, orders, products, taken_pairs=taken)
        write_batch(accepted, clean_dir, batch_id)
        write_batch(quarantined, quarantine_dir, batch_id)

    writer = lines.writeStream.foreachBatch(ingest)
    return start(writer, checkpoint, available_now)
