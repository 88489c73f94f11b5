"""Random sharding by a two-pass external shuffle.

The first pass scatters the records by a seeded hash into buckets that fit in a
task's memory. The second shuffles each bucket with Fisher-Yates and writes it.
Buckets laid end to end are one random order, which is cut into shards whose
row counts differ by one at most.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import run_dir

#: UTF-8 bytes of text that a bucket holds on average.
BUCKET_BYTES = 8 << 20


def _fisher_yates(seed: int):
    def run(table: pa.Table) -> pa.Table:
        # Rows arrive in any order: a fixed order first makes reruns and retried tasks agree.
        table = table.take(pc.sort_indices(table, [("_id", "ascending"), ("_text", "ascending")]))
        order = np.random.default_rng([seed, table["_bucket"][0].as_py()]).permutation(len(table))  # Fisher-Yates
        table = table.take(pa.array(order))
        position = pa.array(np.arange(len(table), dtype=np.int64) + table["_first"][0].as_py())
        return pa.table({"record": table["record"], "position": position})
    return run


def _as_record(docs: DataFrame) -> tuple[Column, str]:
    """A row with all its columns as one column, and that column's type."""
    record = F.struct(*[docs[c] for c in docs.columns]).alias("record")
    return record, docs.select(record).schema["record"].dataType.simpleString()


def write_shards(docs: DataFrame, shards: int = 16, seed: int = 7, bucket_bytes: int = BUCKET_BYTES,
                 id_col: str = "doc_id", text_col: str = "text") -> str:
    """Shuffle all rows into ``shards`` folders of Parquet files under the shared folder; returns their parent.

    Files hold ``record`` (the row with all its columns, so that no name can
    clash) and ``slot`` (its place in the shard, without gaps from 0), in slot
    order. Null ids and texts are shuffled like others; no rows give no files of rows.
    """
    size = F.coalesce(F.octet_length(text_col), F.lit(0)) + 1
    total = docs.agg(F.coalesce(F.sum(size), F.lit(0)).alias("bytes"), F.count("*").alias("n")).first()
    buckets = -(-total["bytes"] // bucket_bytes) or 1
    # Rows without an id are spread by their text.
    own = F.when(F.col(id_col).isNotNull(), F.xxhash64(id_col)).otherwise(F.xxhash64(text_col))
    record, kind = _as_record(docs)
    keyed = docs.select(F.pmod(F.xxhash64(F.lit(seed), own), F.lit(buckets)).alias("_bucket"), record)
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)  # one row per bucket
    firsts = keyed.groupBy("_bucket").agg(F.count("*").alias("_n")).select(
        "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    inputs = keyed.join(firsts, "_bucket").withColumns(
        {"_id": F.col(f"record.{id_col}"), "_text": F.xxhash64(f"record.{text_col}")})
    shuffled = inputs.groupBy("_bucket").applyInArrow(_fisher_yates(seed), f"record {kind}, position long")
    # Shard s takes the positions from ceil(s * n / shards) on.
    shard = F.floor(F.col("position") * shards / F.lit(max(total["n"], 1))).cast("int")
    start = F.ceil(F.col("shard") * F.lit(total["n"]) / shards)
    path = run_dir(docs.sparkSession, "shards")
    (shuffled.withColumn("shard", shard).withColumn("slot", F.col("position") - start).drop("position")
     .sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path))
    return path


def shard_of_documents(docs: DataFrame, shards: int = 16, seed: int = 7, bucket_bytes: int = BUCKET_BYTES,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the shards and list what they hold: ``doc_id``, ``size`` (UTF-8 bytes and one), ``text_crc32``,
    ``law`` (``rows``: counts differ by one at most), ``shard``, ``slot`` and ``grown_shard`` (null).
    """
    path = write_shards(docs, shards, seed, bucket_bytes, id_col, text_col)
    written = docs.sparkSession.read.schema(f"record {_as_record(docs)[1]}, slot long, shard int").parquet(path)
    text = F.coalesce(F.col(f"record.{text_col}"), F.lit(""))
    return written.select(
        F.col(f"record.{id_col}").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
