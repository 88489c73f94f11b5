"""Best-fit-decreasing packing of tokenised documents into fixed-length sequences.

Best-fit decreasing treats pieces of equal length alike, so it is planned from
the number of pieces of each length: at most ``capacity`` numbers, however large
the corpus. The plan says where the pieces of each length go by their rank, and
every piece then finds its own place in parallel.
"""

from __future__ import annotations

import base64
import os
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import encode_by_word, id_and_text, id_type, stretches
from ledgerline.session import materialize

RANK_FILE = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_ID = 2
#: Encoded words that a worker remembers; only its speed and memory depend on it.
REMEMBERED = 400_000
#: The vocabulary's 50,257 ids fit 16 bits.
ID_TYPE = np.dtype("<u2")


class _Words(dict):
    """Token ids (little-endian, 16 bits) of words with the space before them, encoded when first seen."""

    def __init__(self, encoding: tiktoken.Encoding):
        self.encode = encoding.encode_ordinary

    def __missing__(self, word: str) -> bytes:
        found = np.array(self.encode(word), ID_TYPE).tobytes()
        if len(word) < 64:
            self[word] = found
        return found

    def ids(self, words: list[str]) -> list[bytes]:
        if len(self) > REMEMBERED:
            self.clear()
        return [self[word] for word in words]


@lru_cache(maxsize=2)
def _words(tokenizer_dir: str) -> _Words:
    with open(os.path.join(tokenizer_dir, RANK_FILE), "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return _Words(tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}))


def encode(texts: pa.Array, tokenizer_dir: str) -> pa.Array:
    """The token ids of every text, packed as little-endian 16-bit numbers."""
    return encode_by_word(texts, _words(tokenizer_dir).ids)


def token_pieces(docs: DataFrame, tokenizer_dir: str, capacity: int = 1024, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Tokenise whole texts, end each with id 2 and cut those above ``capacity`` into pieces.

    All pieces but a document's first have ``capacity`` ids. Returns ``doc_id``,
    ``piece``, ``start``, ``length``, ``nth`` (the pieces of this length that the
    same task cut before) and ``ids`` (packed, little-endian 16 bits).
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width, end = ID_TYPE.itemsize, np.array([END_ID], ID_TYPE).tobytes()
        cut_before = [0] * (capacity + 1)
        for parts in stretches(batches):
            doc_ids = pa.concat_arrays([part["doc_id"] for part in parts])
            row, piece, start, ids = [], [], [], []
            for i, packed in enumerate(encode(pa.concat_arrays([part["text"] for part in parts]), tokenizer_dir).to_pylist()):
                packed += end
                n = len(packed) // width
                cuts = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                row += [i] * (len(cuts) - 1)
                piece += range(len(cuts) - 1)
                start += cuts[:-1]
                ids += [packed[width * a:width * b] for a, b in zip(cuts, cuts[1:])]
            length, nth = [len(x) // width for x in ids], []
            for n in length:
                nth.append(cut_before[n])
                cut_before[n] += 1
            yield pa.RecordBatch.from_arrays(
                [doc_ids.take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                 pa.array(length, pa.int64()), pa.array(nth, pa.int64()), pa.array(ids, pa.binary())],
                ["doc_id", "piece", "start", "length", "nth", "ids"])

    schema = f"doc_id {id_type(docs, id_col)}, piece int, start long, length long, nth long, ids binary"
    return id_and_text(docs, id_col, text_col).mapInArrow(run, schema)


class OpenBins:
    """Runs of equally full bins, with a segment tree over remaining capacities to find the tightest that fits."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.open = [False] * (2 * self.leaves)
        self.runs = [deque() for _ in range(capacity + 1)]

    def _mark(self, remaining: int) -> None:
        at = self.leaves + remaining
        self.open[at] = bool(self.runs[remaining])
        while at > 1:
            at //= 2
            self.open[at] = self.open[2 * at] or self.open[2 * at + 1]

    def add(self, remaining: int, first: int, n: int) -> None:
        if n and remaining:
            self.runs[remaining].append((first, n))
            self._mark(remaining)

    def tightest(self, size: int) -> int | None:
        """The smallest remaining capacity of at least ``size`` that an open bin has."""
        at = self.leaves + size
        while not self.open[at]:
            while at & 1:  # a right child: look further up
                at //= 2
            if not at:
                return None
            at += 1
        while at < self.leaves:
            at = 2 * at if self.open[2 * at] else 2 * at + 1
        return at - self.leaves

    def take(self, remaining: int) -> tuple[int, int]:
        run = self.runs[remaining].popleft()
        self._mark(remaining)
        return run


def plan_best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over ``counts`` (pieces of each length).

    Returns runs (length, first rank, pieces, first bin, pieces per bin, offset):
    the pieces of a length with ranks from ``first rank`` on fill consecutive
    bins from ``first bin``, so many in each, from ``offset`` on.
    """
    bins, plan, made = OpenBins(capacity), [], 0
    for size in sorted(counts, reverse=True):
        rank, left = 0, counts[size]
        while left:
            remaining = bins.tightest(size)
            if remaining is None:
                remaining, first, n = capacity, made, -(-left // (capacity // size))
                made += n
            else:
                first, n = bins.take(remaining)
            # Once a piece is in a bin, that bin is the tightest: it takes all the pieces that fit.
            each = remaining // size
            placed = min(left, n * each)
            full, over = divmod(placed, each)
            plan.append((size, rank, placed, first, each, capacity - remaining))
            bins.add(remaining - each * size, first, full)
            if over:
                bins.add(remaining - over * size, first + full, 1)
            bins.add(remaining if remaining < capacity else 0, first + full + bool(over), n - full - bool(over))
            rank, left = rank + placed, left - placed
    return plan


def place_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Replace ``task`` and ``nth`` of ``pieces`` by ``sequence_id`` and ``offset``.

    A piece's rank among those of its ``length`` (1 to ``capacity``) is ``nth``
    plus what earlier tasks hold. These sums take one small row per task, so
    that the pieces stay where they are. ``pieces`` is read several times, so it
    should be a stored table.
    """
    held = pieces.groupBy("task", "length").count()
    counts = {r["length"]: r["n"] for r in held.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    earlier = F.sum("count").over(Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    firsts = held.select("task", F.struct("length", F.coalesce(earlier, F.lit(0)).alias("first")).alias("_first")).groupBy("task").agg(
        F.map_from_entries(F.collect_list("_first")).alias("_firsts"))
    plan = pieces.sparkSession.createDataFrame(
        plan_best_fit(counts, capacity), "length long, _from long, _n long, _bin long, _each long, _offset long")
    j = F.col("_rank") - F.col("_from")
    return (
        pieces.join(F.broadcast(firsts), "task").withColumn("_rank", F.col("_firsts")[F.col("length")] + F.col("nth"))
        .drop("task", "nth", "_firsts")
        .join(F.broadcast(plan), "length").where((j >= 0) & (j < F.col("_n")))
        .withColumn("sequence_id", F.col("_bin") + F.floor(j / F.col("_each")))
        .withColumn("offset", F.col("_offset") + j % F.col("_each") * F.col("length"))
        .drop("_rank", "_from", "_n", "_bin", "_each", "_offset")
    )


def pack(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = 1024, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """Pack all documents into training sequences of at most ``capacity`` tokens.

    Returns ``sequence_id``, ``n_tokens``, ``ids`` (packed, little-endian 16
    bits) and ``pieces``: the ``offset``, ``doc_id``, ``piece``, ``start`` and
    ``length`` of what the sequence holds, in order. A null or empty text is one
    end token. Repeated rows are packed as often as they occur, and rows without
    an id too. No rows give no rows.
    """
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = token_pieces(docs, tokenizer_dir, capacity, id_col, text_col)
    placed = place_pieces(materialize(pieces.withColumn("task", F.spark_partition_id()), "pieces"), capacity)
    # Offsets differ within a sequence, so they alone decide the order.
    parts = placed.groupBy("sequence_id").agg(
        F.array_sort(F.collect_list(F.struct("offset", "doc_id", "piece", "start", "length", "ids"))).alias("parts"))
    fields = ("offset", "doc_id", "piece", "start", "length")
    return parts.select(
        "sequence_id", F.aggregate("parts", F.lit(0).cast("long"), lambda n, p: n + p["length"]).alias("n_tokens"),
        F.aggregate("parts", F.lit(b""), lambda ids, p: F.concat(ids, p["ids"])).alias("ids"),
        F.transform("parts", lambda p: F.struct(*[p[f].alias(f) for f in fields])).alias("pieces"))
