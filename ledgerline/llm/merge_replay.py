"""Byte-level BPE by replaying the merges over many words at once.

The distinct words of a stretch of the corpus lie side by side as byte tokens. An
inverted index leads from each pair of neighbouring tokens that can merge to all
its positions. Merges are replayed in rank order: each is applied at its indexed
positions only, and only the pairs with the two touched neighbours are indexed anew.
Every task replays its own stretch of the corpus and remembers frequent words.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import encode_by_word, id_and_text, id_type, slices, stretches

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: How the vocabulary's texts are split; no merge crosses a split.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPLIT = regex.compile(SPLIT_PATTERN)
#: Words of Western letters are one piece.
PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+").fullmatch
#: Words whose ids a worker remembers; only its speed and memory depend on it.
REMEMBERED = 200_000
#: Chunks of so many characters aren't remembered.
LONG = 64
#: No token: the end of a word, or a position merged into the one before it.
NONE = -1


class Merges:
    """A vocabulary's tokens, and the rank of every pair of tokens that merges to one (which is that token's id)."""

    def __init__(self, path: str):
        with open(path, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.ranks, self.tokens = ranks, {rank: token for token, rank in ranks.items()}
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        splits = ((ranks.get(t[:i]), ranks.get(t[i:]), r) for t, r in ranks.items() for i in range(1, len(t)))
        left, right, rank = np.array([s for s in splits if None not in s]).T
        order = np.argsort(left << 32 | right)
        self.pairs, self.pair_ranks = (left << 32 | right)[order], rank[order].astype(np.int32)
        #: Tokens that can merge further by an earlier rank than their own.
        self.early = set(left[rank < left].tolist()) | set(right[rank < right].tolist())

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, or ``NONE``."""
        pair = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pair) & (right != NONE), self.pair_ranks[at], NONE)


@lru_cache(maxsize=2)
def load_merges(path: str) -> Merges:
    return Merges(path)


def replay(words: list[bytes], merges: Merges) -> list[bytes]:
    """The token ids of every word (packed, little-endian 32 bits), with all merges applied in rank order."""
    if not words:
        return []
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    ids = np.full(ends[-1] + 1, NONE, np.int32)
    ids[np.delete(np.arange(len(ids)), ends)] = merges.bytes[np.frombuffer(b"".join(words), np.uint8)]
    after, before = np.arange(1, len(ids) + 1), np.arange(-1, len(ids) - 1)  # position -1 is the last word's end
    after[-1] = 0
    rank_at = np.full(len(ids), NONE, np.int32)  # rank of the pair that starts at each position
    index: dict[int, list[np.ndarray]] = {}
    ranks: list[int] = []

    def note(spots: np.ndarray) -> None:
        rank_at[spots] = found = merges.rank(ids[spots], ids[after[spots]])
        order = np.argsort(found)
        order = order[np.searchsorted(found, 0, sorter=order):]
        found = found[order]
        starts = np.flatnonzero(np.r_[True, found[1:] != found[:-1]][:len(found)])
        for rank, start, end in zip(found[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(found)]):
            if rank not in index:
                index[rank] = []
                heapq.heappush(ranks, rank)
            index[rank].append(spots[order[start:end]])

    note(np.flatnonzero(ids != NONE))
    while ranks:
        rank = heapq.heappop(ranks)
        spots = np.unique(np.concatenate(index.pop(rank)))
        spots = spots[rank_at[spots] == rank]  # others have lost a token to a merge
        if rank in merges.early:  # what the first merge of a word makes possible may go before its next one
            first = np.unique(np.searchsorted(ends, spots), return_index=True)[1]
            if len(first) < len(spots):
                index[rank] = [np.delete(spots, first)]
                heapq.heappush(ranks, rank)
                spots = spots[first]
        elif len(spots) > 1:  # where pairs overlap, every second one from the left can merge
            n = np.arange(len(spots))
            chained = np.r_[False, after[spots[:-1]] == spots[1:]]
            spots = spots[(n - np.maximum.accumulate(np.where(chained, 0, n))) % 2 == 0]
        right = after[spots]
        beyond = after[right]
        ids[spots], ids[right], rank_at[right] = rank, NONE, NONE
        after[spots], before[beyond] = beyond, spots
        note(np.concatenate([before[spots], spots]))
    kept = ids != NONE
    counts = np.add.reduceat(kept, np.r_[0, ends[:-1] + 1])
    packed, cuts = ids[kept].astype("<i4").tobytes(), (4 * np.r_[0, np.cumsum(counts)]).tolist()
    return [packed[a:b] for a, b in zip(cuts, cuts[1:])]


class Encoder(dict):
    """Packed token ids of words with the space before them; the new words of many texts are encoded together."""

    def __init__(self, merges: Merges):
        super().__init__()
        self.merges = merges

    def ids(self, chunks: list[str]) -> list[bytes]:
        """Packed token ids of every chunk of text."""
        if len(self) > REMEMBERED:
            self.clear()
        new = {c: [c.encode()] if PLAIN_WORD(c) else [p.encode() for p in SPLIT.findall(c)] for c in set(chunks).difference(self)}
        words = list({p for pieces in new.values() for p in pieces})
        ids = dict(zip(words, replay(words, self.merges)))
        found = {c: b"".join(map(ids.__getitem__, pieces)) for c, pieces in new.items()}
        packed = [found[c] if c in found else self[c] for c in chunks]
        self.update((c, x) for c, x in found.items() if len(c) < LONG)
        return packed

    def encode(self, texts: pa.Array) -> pa.Array:
        """Token ids of every text."""
        _, offsets, values = encode_by_word(texts, self.ids).buffers()
        return pa.ListArray.from_arrays(
            pa.array(np.frombuffer(offsets, np.int32)[:len(texts) + 1] // 4), pa.array(np.frombuffer(values or b"", "<i4")))


@lru_cache(maxsize=2)
def load_encoder(path: str) -> Encoder:
    return Encoder(load_merges(path))


def _path(tokenizer_dir: str | None, rank_file: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], rank_file)


def encode(docs: DataFrame, tokenizer_dir: str | None = None, rank_file: str = RANK_FILE, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """Token ids of every whole text: ``doc_id``, ``ids`` (an array of integers).

    A null or empty text has no ids. Every row is encoded by itself, also where
    rows repeat or lack an id; no rows give no rows. Text that spells a special
    token is ordinary text.
    """
    path = _path(tokenizer_dir, rank_file)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(path)
        for parts in stretches(batches):
            ids = encoder.encode(pa.concat_arrays([part["text"] for part in parts]))
            yield pa.RecordBatch.from_arrays([pa.concat_arrays([part["doc_id"] for part in parts]), ids], ["doc_id", "ids"])

    return id_and_text(docs, id_col, text_col).mapInArrow(run, f"doc_id {id_type(docs, id_col)}, ids array<int>")


def decode(encoded: DataFrame, tokenizer_dir: str | None = None, rank_file: str = RANK_FILE) -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for, to the rows of :func:`encode`."""
    path = _path(tokenizer_dir, rank_file)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = load_merges(path).tokens
        table = pa.array([tokens.get(i) for i in range(max(tokens) + 1)], pa.binary())
        for part in slices(batches):
            ids = part["ids"]
            listed = pa.ListArray.from_arrays(pa.array(ids.offsets.to_numpy() - ids.offsets[0].as_py()), table.take(ids.flatten()))
            decoded = pc.binary_join(listed, b"")
            yield pa.RecordBatch.from_arrays([part["doc_id"], ids, decoded], ["doc_id", "ids", "decoded"])

    schema = f"doc_id {id_type(encoded)}, ids array<int>, decoded binary"
    return encoded.select("doc_id", "ids").mapInArrow(run, schema)
