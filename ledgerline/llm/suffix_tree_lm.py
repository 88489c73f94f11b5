"""A probabilistic suffix tree over words: variable-length contexts, smoothed, scored by the longest known suffix.

The tree grows with the corpus: every word is a symbol, and contexts and
continuations enter once they were seen a fixed number of times. It grows level
by level, and a context is kept if its next words diverge from those of its
suffix. The tree is a distributed table of nodes whose values add up to a
token's log probability:

* a word has the log of its smoothed share of the corpus,
* a kept context has the log of the weight that it leaves to its suffix,
* a stored continuation has what it adds to the two.

A text's score is therefore the sum over the nodes that its tokens meet. The most
frequent nodes are broadcast; all others are joined.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import id_type, slices
from ledgerline.session import materialize

#: Share of all tokens from which a node is broadcast. It decides how a node is found, not whether.
COMMON_SHARE = 1e-6
#: Times that a context must be seen to be examined, and a continuation to be stored.
CONTEXT_SEEN = 50
NEXT_SEEN = 5
DEPTH = 3
#: Least divergence from its suffix for a context to be kept, in nats a token and in all.
DIVERGENCE = 0.005
EVIDENCE = 10.0
#: Distinct words that a task counts, or remembers, at once.
HELD = 400_000
TURN = 17


def word_hash(word: bytes) -> int:
    """A signed 64-bit number for a word; the empty word stands for the end of a text."""
    return xxhash.xxh64_intdigest(word) - (1 << 63)


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` (its hash) and ``n`` over all ``texts``, each followed by one end."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def flush() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays(
                [pa.array(list(map(word_hash, counts)), pa.int64()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])
            counts.clear()
            return out

        for part in slices(batches):
            for text in part["text"].cast(pa.binary()).to_pylist():
                counts.update(text.lower().split())
            counts[b""] += part.num_rows
            if len(counts) > HELD:
                yield flush()
        if counts:
            yield flush()

    return texts.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


class _Hashes(dict):
    """Remembered word hashes."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= HELD:
            self.clear()
        found = word_hash(word)
        if len(word) < 64:
            self[word] = found
        return found


def _read(part: pa.RecordBatch, hashes: _Hashes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts of a batch as one run of tokens: word hashes, places in their text, and the texts' lengths."""
    codes, lengths = [], []
    for text in part["text"].cast(pa.binary()).to_pylist():
        words = text.lower().split()
        words.append(b"")
        codes.append(np.fromiter(map(hashes.__getitem__, words), np.int64, len(words)))
        lengths.append(len(words))
    length = np.array(lengths)
    return np.concatenate(codes), np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length), length


def turned(keys: np.ndarray) -> np.ndarray:
    """Keys with their bits rotated: a continuation's key, turned, is the key of the context that it makes."""
    bits = keys.view(np.uint64)
    return (bits << np.uint64(TURN) | bits >> np.uint64(64 - TURN)).view(np.int64)


def _turned(key: Column) -> Column:
    return F.shiftleft(key, TURN).bitwiseOR(F.shiftrightunsigned(key, 64 - TURN))


def contexts(words: np.ndarray, depth: int) -> np.ndarray:
    """The key of the ``depth`` words before each token; a continuation's key is its context's, XOR its word."""
    key = np.zeros(len(words), np.int64)
    if depth:
        key[1:] = turned(contexts(words, depth - 1) ^ words)[:-1]
    return key


def _sieve(keys: DataFrame) -> np.ndarray:
    """A table of 2 ** 27 bits, with one set for each ``key``: it lets all of them pass, and few others while it is sparse."""
    bits = keys.select(F.shiftrightunsigned("key", 43).alias("at"), F.expr("shiftleft(1L, cast(key & 63 as int))").alias("bit"))
    found = bits.groupBy("at").agg(F.bit_or("bit").alias("bit")).toArrow()  # at most 2 ** 21 rows
    table = np.zeros(1 << 21, np.int64)
    table[found["at"].to_numpy()] = found["bit"].to_numpy()
    return table


def _passes(sieve: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return (sieve[keys.view(np.uint64) >> np.uint64(43)] >> (keys & 63) & 1).astype(bool)


def _continuations(texts: DataFrame, depth: int, wanted: DataFrame, shorter: DataFrame) -> DataFrame:
    """``context``, ``word`` and ``n`` of what follows the ``wanted`` contexts, if seen ``NEXT_SEEN`` times.

    A continuation can't be frequent unless it is in the ``shorter`` ones, without its first word.
    """
    shared = texts.sparkSession.sparkContext.broadcast((_sieve(wanted), _sieve(shorter)))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of, suffixes = shared.value
        hashes, held = _Hashes(), []

        def flush() -> pa.RecordBatch:
            context, word = (np.concatenate(x) for x in zip(*held))
            held.clear()
            order = np.argsort(context ^ word)
            context, word = context[order], word[order]
            new = np.ones(len(word), bool)
            new[1:] = (context[1:] != context[:-1]) | (word[1:] != word[:-1])
            first = np.flatnonzero(new)
            n = np.diff(np.append(first, len(word)))
            return pa.RecordBatch.from_arrays([pa.array(x) for x in (context[first], word[first], n)], ["context", "word", "n"])

        for part in slices(batches):
            words, position, _ = _read(part, hashes)
            context = contexts(words, depth)
            known = (position >= depth) & _passes(of, context) & _passes(suffixes, contexts(words, depth - 1) ^ words)
            held.append((context[known], words[known]))
            if sum(len(x) for x, _ in held) > 10 * HELD:
                yield flush()
        if held:
            yield flush()

    found = texts.select("text").mapInArrow(run, "context long, word long, n long")
    return found.groupBy("context", "word").agg(F.sum("n").alias("n")).where(F.col("n") >= NEXT_SEEN)


def grow(texts: DataFrame, vocabulary: DataFrame, total: int, distinct: int, depth: int = DEPTH) -> tuple[DataFrame, list[DataFrame]]:
    """Fit the tree to ``texts``, whose ``vocabulary`` (``word_counts``) has ``total`` tokens, ``distinct`` of them different.

    Returns the words and, for each length of context, its nodes: ``key``, ``n``
    (times seen) and ``value`` (what they add to a token's log10 probability).
    """
    end, key = F.lit(word_hash(b"")), F.col("context").bitwiseXOR(F.col("word"))
    share = (F.col("n") + 0.5) / (total + 0.5 * (distinct + 1))
    words = vocabulary.select(F.col("word").alias("key"), "n", F.log10(share).alias("value"))
    shorter = vocabulary.where(F.col("n") >= NEXT_SEEN).select(F.col("word").alias("key"), share.alias("p"))
    wanted = vocabulary.where((F.col("n") >= CONTEXT_SEEN) & (F.col("word") != end)).select(
        _turned(F.col("word")).alias("key"), F.lit(0).cast("long").alias("suffix"), F.col("n").alias("whole"))
    levels = []
    for length in range(1, depth + 1):
        if wanted.isEmpty():
            break
        found = _continuations(texts, length, wanted, shorter).join(wanted.withColumnRenamed("key", "context"), "context")
        found = found.withColumn("key", F.col("suffix").bitwiseXOR(F.col("word"))).join(shorter, "key").drop("key")
        found = materialize(found, "continuations")
        # A context's rare continuations aren't stored; what they add up to is given to its suffix.
        # Witten-Bell smoothing: a context with many kinds of continuations trusts its suffix more.
        sums = found.groupBy("context").agg((F.count("*") + 1).alias("trust"), F.sum("n").alias("stored"))
        judged = found.join(sums, "context").withColumn("rest", F.col("whole") - F.col("stored"))
        # The divergence from the suffix, each token judged by what the others say, so that chance gains nothing.
        gain = F.expr("sum(n * ln((n - 1 + (trust + rest) * p) / (trust + whole - 1) / p)) + first(rest * "
                      "ln(greatest(trust + rest - 1, 1e-9) / greatest(trust + whole - 1, 1e-9)))")
        kept = judged.groupBy("context").agg(
            gain.alias("gain"), F.first("whole").alias("whole"), F.first(F.expr("(trust + rest) / (trust + whole)")).alias("weight"),
            F.first(F.expr("trust + whole")).alias("of")).where((F.col("gain") >= EVIDENCE) & (F.col("gain") >= DIVERGENCE * F.col("whole")))
        kept = materialize(kept, "contexts")
        stored = materialize(found.drop("whole").join(kept.select("context", "weight", "of"), "context").select(
            key.alias("key"), "word", "suffix", "n", F.expr("weight * p + n / of").alias("p"),
            F.expr("log10(1 + n / of / (weight * p))").alias("value")), "continuations")
        levels.append(kept.select(F.col("context").alias("key"), F.col("whole").alias("n"), F.log10("weight").alias("value"))
                      .unionByName(stored.select("key", "n", "value")))
        # Longer contexts: frequent continuations of kept ones whose own suffix is kept.
        longer = stored.where((F.col("n") >= CONTEXT_SEEN) & (F.col("word") != end)).select(
            _turned(F.col("key")).alias("key"), _turned(F.col("suffix").bitwiseXOR(F.col("word"))).alias("suffix"), F.col("n").alias("whole"))
        wanted = longer.join(kept.select(F.col("context").alias("suffix")), "suffix", "left_semi").select("key", "suffix", "whole")
        shorter = stored.select("key", "p")
    return words, levels


def score(docs: DataFrame, held_out: Column | None = None, depth: int = DEPTH, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """Score every text by a tree learned from those that aren't held out.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one end),
    ``n_known`` (seen in training), ``train_tokens``, ``base_score`` (smoothed
    word frequencies) and ``score`` (the tree), both log10 probabilities. By
    default a fifth of the ids is held out; rows without an id are learned from.
    Null texts are empty: only their end is scored. Each row is scored by itself.
    """
    if held_out is None:
        held_out = F.crc32(F.col(id_col).cast("string")) % 5 == 1
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    training = texts.where(~F.col("held_out"))
    vocabulary = materialize(word_counts(training), "vocabulary")
    total, distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    unseen = float(np.log10(0.5 / (total + 0.5 * (distinct + 1))))
    words, levels = grow(training, vocabulary, total, distinct, depth)
    nodes = words.withColumn("known", F.lit(1))
    for level in levels:
        nodes = nodes.unionByName(level.withColumn("known", F.lit(0)))
    common = nodes.where(F.col("n") >= max(COMMON_SHARE * total, 1)).orderBy("key").toArrow()  # at most 1 / COMMON_SHARE of a kind
    shared = docs.sparkSession.sparkContext.broadcast(
        (common["key"].to_numpy(), common["value"].to_numpy(), [_sieve(level) for level in levels]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values, sieves = shared.value
        hashes = _Hashes()

        def find(wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Whether each wanted node was broadcast, and its value or 0."""
            if not len(keys):
                return np.zeros(len(wanted), bool), np.zeros(len(wanted))
            at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            found = keys[at] == wanted
            return found, np.where(found, values[at], 0.0)

        for part in slices(batches):
            words, position, length = _read(part, hashes)
            row = np.repeat(np.arange(len(length)), length)
            known, base = find(words)
            own, rare = np.bincount(row, base, len(length)), [(row[~known], words[~known])]
            for depth, sieve in enumerate(sieves, 1):
                context = contexts(words, depth)
                for node in (context, context ^ words):
                    at = np.flatnonzero((position >= depth) & _passes(sieve, node))
                    found, value = find(node[at])
                    own += np.bincount(row[at], value, len(length))
                    rare.append((row[at[~found]], node[at[~found]]))
            rows, left = (np.concatenate(x) for x in zip(*rare))
            ends = np.cumsum(np.bincount(rows, minlength=len(length)))
            left = pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(left[np.argsort(rows, kind="stable")]))
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], part["held_out"], pa.array(length), pa.array(np.bincount(row, known, len(length)).astype(np.int64)),
                 pa.array(np.bincount(row, base, len(length))), pa.array(own), left],
                ["doc_id", "held_out", "n_tokens", "n_known", "base", "own", "rare"])

    schema = f"doc_id {id_type(docs, id_col)}, held_out boolean, n_tokens long, n_known long, base double, own double, rare array<long>"
    scored = materialize(texts.mapInArrow(run, schema).withColumn("row", F.monotonically_increasing_id()), "scored")
    # Nodes that are too rare to broadcast are joined.
    rest = scored.select("row", F.explode("rare").alias("key")).join(nodes, "key").groupBy("row").agg(
        F.sum("known").alias("more"), F.sum(F.col("value") * F.col("known")).alias("more_base"), F.sum("value").alias("more_own"))
    or_none = lambda name: F.coalesce(name, F.lit(0))
    n_known = F.col("n_known") + or_none("more")
    missing = (F.col("n_tokens") - n_known) * unseen
    return scored.drop("rare").join(rest, "row", "left").select(
        "doc_id", "held_out", "n_tokens", n_known.alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + or_none("more_base") + missing).alias("base_score"), (F.col("own") + or_none("more_own") + missing).alias("score"))
