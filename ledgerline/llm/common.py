"""Shared pieces of the corpus operators: narrow inputs, running totals, joining decisions back."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Words are runs of characters other than ASCII white space, as ``bytes.split()`` finds them.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
TEXT_ROWS = 512
#: Bytes of text that a task tokenises at once.
STRETCH = 4 << 20
#: A space after other white space.
SPACE_AFTER_SPACE = r"[\t-\r\x{85}\p{Z}] "


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only ``doc_id`` and ``text`` (null texts become empty), so that no other column can clash."""
    return docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def id_type(docs: DataFrame, id_col: str = "doc_id") -> str:
    return docs.schema[id_col].dataType.simpleString()


def slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into pieces of few rows, to bound what a task holds as Python objects."""
    for batch in batches:
        for start in range(0, batch.num_rows, TEXT_ROWS):
            yield batch.slice(start, TEXT_ROWS)


def stretches(batches: Iterable[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    """Slices that together hold about ``STRETCH`` bytes."""
    held, size = [], 0
    for part in slices(batches):
        held.append(part)
        size += part.nbytes
        if size >= STRETCH:
            yield held
            held, size = [], 0
    if held:
        yield held


def encode_by_word(texts: pa.Array, encode: Callable[[list[str]], list[bytes]]) -> pa.Array:
    """Packed token ids of every text, from those of its distinct words.

    Byte-level BPE starts a new piece at each space that follows another
    character, so texts are cut there and ``encode`` gets every distinct word with
    its space once. Where a space follows other white space, it gets the whole text.
    """
    whole = pc.match_substring_regex(texts, SPACE_AFTER_SPACE)
    words = pc.split_pattern(pc.if_else(whole, "", texts), " ")
    starts, flat = words.offsets.to_numpy()[:-1], words.flatten().dictionary_encode()
    first = pc.if_else(whole, texts, words.flatten().take(pa.array(starts))).to_pylist()  # no space before these
    which = flat.indices.to_numpy().copy()
    which[starts] = len(flat.dictionary) + np.arange(len(starts))
    ids = pa.array(encode([" " + word for word in flat.dictionary.to_pylist()] + first), pa.binary())
    return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids.take(pa.array(which))), b"")


def fresh_name(df: DataFrame) -> str:
    """A column name that no column of ``df`` has."""
    return f"_{uuid.uuid4().hex}"


def chunk_of(hashed: Column, chunks: int) -> Column:
    """Number 0 to ``chunks`` - 1 of a uniform 64-bit hash, growing with the hash."""
    return F.floor((F.shiftright(hashed, 40) + F.lit(1 << 23)) * F.lit(chunks) / F.lit(1 << 24)).cast("long")


def running_total(df: DataFrame, keys: list[str], chunk: str, order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before this one within ``keys``.

    Rows are in the order of (``chunk``, ``order``). Each chunk is summed by
    itself and shifted by the total of the chunks before it, so that a key that
    holds most of the rows is still spread over as many tasks as it has chunks.
    """
    before = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        df.groupBy(*keys, chunk).agg(F.sum(value).alias("_total"))
        .withColumn("_offset", F.coalesce(F.sum("_total").over(before), F.lit(0))).drop("_total")
    )
    within = Window.partitionBy(*keys, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        df.withColumn("_within", F.coalesce(F.sum(value).over(within), F.lit(0)))
        .join(offsets, [*keys, chunk])
        .withColumn(name, F.col("_offset") + F.col("_within")).drop("_offset", "_within")
    )


def drop_rejected(docs: DataFrame, decisions: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose id ``decisions`` (``doc_id``, ``kept``) doesn't reject.

    Rows that share an id stay or go together: they go if none of them is kept.
    Rows without an id stay.
    """
    name = fresh_name(docs)
    gone = decisions.groupBy("doc_id").agg(F.max("kept").alias("kept")).where(~F.col("kept")).select(F.col("doc_id").alias(name))
    return docs.join(gone, docs[id_col] == gone[name], "left_anti")
