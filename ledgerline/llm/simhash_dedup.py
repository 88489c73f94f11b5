"""Near-duplicate groups by SimHash fingerprints and BK-trees.

Two fingerprints within ``radius`` bits agree on all but ``radius`` of any
``radius + BLOCKS_EQUAL`` blocks of bits. Distinct fingerprints are therefore
dealt into shards, one per choice of equal blocks and their value; each pair to
link meets in at least one shard. A shard is searched with a BK-tree: a node's
children are keyed by their Hamming distance to it, and a search follows only
edges within the radius. A task builds and searches the trees of many shards
together, level by level.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import drop_rejected, id_and_text, id_type, slices
from ledgerline.llm.components import connected_components
from ledgerline.session import materialize

BITS = 64
SEED = 42
#: Blocks that a pair must share to meet: more make smaller shards, but more of them.
BLOCKS_EQUAL = 2
#: Shards above this size are split into parts that meet pair by pair, which bounds a task's memory.
SHARD_SIZE = 4096
#: Pairs of search and tree node held at once.
FRONTIER = 1 << 20


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """SimHash of the lower-cased words' shingles: a bit is set if more than half of the hashes have it.

    Texts with fewer words are one shingle; texts without words give zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]]).tolist()
    stops = (ends[shingle - 1:] - 1).tolist() or [len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, stops)), np.uint64, len(stops))
    # Bit counts in pieces, so that a very long text needs no more memory than its hashes.
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 65536):
        piece = hashes[at:at + 65536].astype(">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(piece, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fp`` (the fingerprint as a signed long), a row per row of ``docs``."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = [fingerprint(t, shingle) for t in part["text"].cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(np.array(found, np.uint64).view(np.int64))], ["doc_id", "fp"])

    return id_and_text(docs, id_col, text_col).mapInArrow(run, f"doc_id {id_type(docs, id_col)}, fp long")


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b).astype(np.int64)


class BKForest:
    """BK-trees over ``fps``, one for each value of ``shard`` (0 to the number of shards - 1)."""

    def __init__(self, fps: np.ndarray, shard: np.ndarray):
        self.fps = fps
        self.root = np.full(int(shard.max(initial=-1)) + 1, -1)
        rest, place = np.arange(len(fps)), shard.astype(np.int64)
        keys, children, top = [], [], True
        while len(rest):
            order = np.argsort(place, kind="stable")
            rest, place = rest[order], place[order]
            first = np.concatenate([[True], place[1:] != place[:-1]])
            nodes = rest[first]
            if top:
                self.root[place[first]], top = nodes, False
            else:
                keys.append(place[first])
                children.append(nodes)
            parent = nodes[np.cumsum(first) - 1][~first]
            rest = rest[~first]
            place = parent * (BITS + 1) + _distance(fps[rest], fps[parent])
        keys, children = np.concatenate([*keys, np.zeros(0, np.int64)]), np.concatenate([*children, np.zeros(0, np.int64)])
        order = np.argsort(keys)
        self.keys, self.children = keys[order], children[order]

    def search(self, queries: np.ndarray, shard: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (query, node) of indexes of fingerprints within ``radius`` in the query's shard."""
        waiting = [(queries, self.root[shard[queries]])]
        while waiting:
            query, node = waiting.pop()
            if len(query) > FRONTIER:
                half = len(query) // 2
                waiting += [(query[:half], node[:half]), (query[half:], node[half:])]
                continue
            apart = _distance(self.fps[query], self.fps[node])
            near = apart <= radius
            yield query[near], node[near]
            for edge in range(-radius, radius + 1):
                key = node * (BITS + 1) + apart + edge
                at = np.minimum(np.searchsorted(self.keys, key), max(len(self.keys) - 1, 0))
                there = (apart + edge >= 0) & (apart + edge <= BITS)
                there &= self.keys[at] == key if len(self.keys) else False
                if there.any():
                    waiting.append((query[there], self.children[at[there]]))


def _join(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give everything that the pairs connect the smallest label, in place."""
    while len(a):
        x, y = label[a], label[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label[label] != label).any():
            label[:] = label[label]


def link_shards(fps: np.ndarray, shard: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what lies within ``radius`` in a shard: each member to its group's first, never all pairs.

    Members search in rounds of growing size; a shard that is one group already needs no further search.
    """
    forest = BKForest(fps, shard)
    order = np.argsort(shard, kind="stable")
    starts = np.searchsorted(shard[order], np.arange(len(forest.root)))
    position = np.empty(len(fps), np.int64)
    position[order] = np.arange(len(fps)) - starts[shard[order]]
    label, low, high = np.arange(len(fps)), 0, 1
    largest = int(position.max(initial=-1)) + 1
    while low < largest:
        groups = np.bincount(shard[label == np.arange(len(fps))], minlength=len(forest.root))
        for a, b in forest.search(np.flatnonzero((position >= low) & (position < high) & (groups[shard] > 1)), shard, radius):
            _join(label, a, b)
        low, high = high, 4 * high
    member = np.flatnonzero(label != np.arange(len(fps)))
    return fps[member], fps[label[member]]


def _shard_keys(fp: str, radius: int) -> F.Column:
    """An array with the number of each choice of equal blocks, and the bits that they hold."""
    n = radius + BLOCKS_EQUAL
    edges = [BITS * i // n for i in range(n + 1)]
    masks = [sum(((1 << (edges[i + 1] - edges[i])) - 1) << edges[i] for i in c) for c in combinations(range(n), BLOCKS_EQUAL)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    return F.array(*[F.struct(F.lit(i).alias("choice"), F.col(fp).bitwiseAND(F.lit(m)).alias("value")) for i, m in enumerate(signed)])


def links(distinct: DataFrame, radius: int = 3, shard_size: int = SHARD_SIZE) -> DataFrame:
    """Links ``a``, ``b`` that connect the distinct fingerprints ``fp`` lying within ``radius`` bits of each other."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            lists = part["fps"]
            sizes = np.diff(lists.offsets.to_numpy())
            a, b = link_shards(lists.flatten().to_numpy().view(np.uint64), np.repeat(np.arange(len(sizes)), sizes), radius)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    dealt = distinct.select("fp", F.explode(_shard_keys("fp", radius)).alias("shard"))
    sizes = dealt.groupBy("shard").agg(F.count("*").alias("n")).where("n > 1")
    # A shard of up to shard_size has one part; in a larger one every two parts meet once.
    parts = F.ceil(F.col("n") / shard_size)
    own = F.pmod(F.xxhash64("fp"), parts)
    met = (
        dealt.join(sizes, "shard").withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
        .groupBy("shard", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
        .agg(F.collect_list("fp").alias("fps")).where(F.size("fps") > 1)
    )
    return met.select("fps").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, radius: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for every row of ``docs``.

    Documents are linked when their fingerprints differ in at most ``radius``
    bits; ``component_id`` is the smallest id that links reach. Texts that are
    null, empty or white space share fingerprint zero. Repeated rows come out
    as often as they went in. Rows without an id are linked too, and get a null
    component only where nothing they reach has an id.
    """
    marked = materialize(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    distinct = materialize(marked.groupBy("fp").agg(F.min("doc_id").alias("first")), "distinct")
    roots = connected_components(links(distinct, radius))
    grouped = distinct.join(roots.withColumnRenamed("node", "fp"), "fp")
    lowest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    linked = grouped.join(lowest, "component").select("fp", "component_id")
    names = materialize(
        distinct.join(linked, "fp", "left").select("fp", F.coalesce("component_id", "first").alias("component_id")), "groups")
    return marked.join(names, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, radius: int = 3) -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of its near-duplicate group; rows without an id stay."""
    found = near_duplicates(docs, id_col, text_col, shingle, radius)
    decisions = found.select("doc_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
    return drop_rejected(docs, decisions, id_col)
