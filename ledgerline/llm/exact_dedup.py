"""Exact deduplication that keeps heavy groups of copies out of the shuffle.

A Misra-Gries pass finds the digests that may be frequent. Their exact counts
and surviving rows are broadcast, so that copies of frequent texts are settled
where they are read. All other digests take an ordinary shuffle, in which no
group can be large any more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import fresh_name
from ledgerline.session import materialize

#: A digest held by more than this share of all rows counts as frequent; at most 1 / SUPPORT digests can be.
SUPPORT = 0.001


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def frequent_digests(digests: DataFrame, support: float = SUPPORT) -> DataFrame:
    """``digest``, ``keep_id`` and ``group_size`` of the digests that more than ``support`` of all rows hold.

    ``freqItems`` is a Misra-Gries summary: it misses no such digest but also
    returns rarer ones, so the candidates (2 / ``support`` at most) are counted exactly.
    """
    # The summary compares byte arrays by identity but strings by value.
    found = digests.select(F.hex("digest").alias("name")).stat.freqItems(["name"], support)
    candidates = found.select(F.explode("name_freqItems").alias("name")).select(F.unhex("name").alias("digest"))
    least = support * digests.count()
    return (
        digests.join(F.broadcast(candidates), "digest")
        .groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .where(F.col("group_size") > least)
    )


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", support: float = SUPPORT) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when they are identical after white space is normalised;
    null equals empty. Of equal texts the row with the smallest id is kept, an
    id before a null one; of rows that repeat that id too, exactly one.
    ``keep_id`` is null only if all copies lack an id. No rows give no rows.
    """
    digests = materialize(
        docs.select(F.col(id_col).alias("doc_id"), F.unhex(F.sha2(normalised(F.col(text_col)), 256)).alias("digest"),
                    F.monotonically_increasing_id().alias("row")), "digests")
    frequent = materialize(frequent_digests(digests, support), "frequent")
    heavy = digests.join(F.broadcast(frequent), "digest")
    # Of a frequent text's rows only those with the surviving id can stay, and one row number settles ties.
    survivors = heavy.where(F.col("doc_id").eqNullSafe(F.col("keep_id")))
    survivors = survivors.groupBy("digest").agg(F.min("row").alias("kept_row"))
    heavy = heavy.join(F.broadcast(survivors), "digest").withColumn("kept", F.col("row") == F.col("kept_row"))
    same = Window.partitionBy("digest")
    rest = (
        digests.join(F.broadcast(frequent), "digest", "left_anti")
        .withColumn("keep_id", F.min("doc_id").over(same)).withColumn("group_size", F.count("*").over(same))
        .withColumn("kept", F.row_number().over(same.orderBy(F.col("doc_id").asc_nulls_last(), "row")) == 1)
    )
    columns = ["doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")]
    return heavy.select(*columns).unionByName(rest.select(*columns))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", support: float = SUPPORT) -> DataFrame:
    """The rows of ``docs``, one of each group of equal texts, with the choice and the cases of ``mark_copies``."""
    name = fresh_name(docs)
    docs = docs.withColumn(name, F.unhex(F.sha2(normalised(F.col(text_col)), 256)))
    digests = materialize(docs.select(F.col(id_col).alias("doc_id"), F.col(name).alias("digest")), "digests")
    frequent = materialize(frequent_digests(digests, support), "frequent")
    winners = frequent.select(F.struct("keep_id").alias(f"{name}w"), F.col("digest").alias(f"{name}d"))
    # Copies of frequent texts end here, before the shuffle; what is left has small groups only.
    survivors = docs.join(F.broadcast(winners), F.col(name) == F.col(f"{name}d"), "left").where(
        F.col(f"{name}w").isNull() | F.col(id_col).eqNullSafe(F.col(f"{name}w.keep_id")))
    first = F.row_number().over(Window.partitionBy(name).orderBy(F.col(id_col).asc_nulls_last()))
    return survivors.withColumn(f"{name}n", first).where(F.col(f"{name}n") == 1).drop(name, f"{name}w", f"{name}d", f"{name}n")
