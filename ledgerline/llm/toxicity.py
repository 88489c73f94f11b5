"""Toxicity scores by the nearest labelled examples.

A bounded sample of labelled documents is indexed by the words that tell the
labels apart. Each text is compared with the examples by exact TF-IDF cosine over
those words. The index is block-max inverted: examples lie in blocks, and each
word knows its highest weight in every block, so that a search scores only
blocks whose bound can still beat the neighbours found. Votes weigh by
similarity and are calibrated on the examples themselves, each left out in turn.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import id_and_text, id_type, slices
from ledgerline.session import materialize

#: Labelled documents to learn from at most, taken by a hash of their ids.
EXAMPLES = 20_000
NEIGHBOURS = 15
#: Pseudo-votes of the share of toxic examples, which far neighbours can't outweigh.
PRIOR_VOTES = 0.5
BLOCK = 64
#: Examples with a word, log-likelihood ratio and factor between the labels' odds, from which on the word is compared.
#: By chance, a ratio of 20 is reached by one word in 130,000.
LEAST_EXAMPLES = 4
EVIDENCE = 20.0
ODDS = 4.0
TOXIC = 0.7
_BREAKS = str.maketrans({c: " " for c in "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~¡¿«»„“”‘’…"})


def words_of(text: str) -> list[str]:
    return text.lower().translate(_BREAKS).split()


def telling_words(examples: DataFrame) -> list[str]:
    """The words whose presence in ``examples`` (``text``, ``toxic``) is strong evidence for either label."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter(), Counter()
        for part in slices(batches):
            for text, toxic in zip(part["text"].to_pylist(), part["toxic"].to_pylist()):
                counts[toxic].update(set(words_of(text)))
            if len(counts[0]) + len(counts[1]) > 400_000:
                yield _table(counts)
                counts = Counter(), Counter()
        yield _table(counts)

    n_toxic, n = examples.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    if not 0 < n_toxic < n:
        return []
    found = examples.select("text", "toxic").mapInArrow(run, "word string, toxic long, clean long").groupBy("word").agg(
        F.sum("toxic").alias("a"), F.sum("clean").alias("b")).where(F.col("a") + F.col("b") >= LEAST_EXAMPLES)
    term = lambda seen, of, total: F.when(seen > 0, seen * F.log(seen * n / (of * F.lit(total)))).otherwise(0.0)
    a, b = F.col("a"), F.col("b")
    both, rest = a + b, n - a - b
    n_clean = n - n_toxic
    ratio = 2 * (term(a, both, n_toxic) + term(b, both, n_clean) + term(n_toxic - a, rest, n_toxic) + term(n_clean - b, rest, n_clean))
    odds = F.abs(F.log((a + 0.5) * (n_clean - b + 0.5) / ((b + 0.5) * (n_toxic - a + 0.5))))
    telling = found.where((ratio >= EVIDENCE) & (odds >= float(np.log(ODDS))))
    return sorted(r["word"] for r in telling.select("word").collect())


def _table(counts: tuple[Counter, Counter]) -> pa.RecordBatch:
    words = list(counts[0].keys() | counts[1].keys())
    return pa.RecordBatch.from_arrays(
        [pa.array(words, pa.string()), *(pa.array([c[w] for w in words], pa.int64()) for c in reversed(counts))],
        ["word", "toxic", "clean"])


def _isotonic(votes: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The share of toxic labels as a non-decreasing function of the vote (pool adjacent violators)."""
    at, inverse = np.unique(votes, return_inverse=True)
    pools: list[list[float]] = []
    for i, (n, positive) in enumerate(zip(np.bincount(inverse), np.bincount(inverse, labels))):
        pools.append([positive, n, i])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            positive, n, first = pools.pop()
            pools[-1][0] += positive
            pools[-1][1] += n
    firsts = [int(p[2]) for p in pools]
    lasts = [f - 1 for f in firsts[1:]] + [len(at) - 1]
    share = [(p[0] + 0.01) / (p[1] + 0.02) for p in pools]
    return at[np.ravel(list(zip(firsts, lasts)))], np.repeat(share, 2)


class ExampleIndex:
    """Labelled examples as unit TF-IDF vectors over telling words, searched by block-max bounds."""

    def __init__(self, words: list[str], ids: list, vectors: list[dict[int, int]], labels: list[int], block: int = BLOCK):
        self.place = {w: i for i, w in enumerate(words)}
        holders = Counter(t for v in vectors for t in v)
        self.idf = np.array([np.log((1 + len(vectors)) / (1 + holders[t])) + 1 for t in range(len(words))])
        self.prior = float(np.mean(labels)) if labels else 0.0
        empty = [y for v, y in zip(vectors, labels) if not v]
        #: Texts without telling words have no neighbours: they score as the examples without any.
        self.silent = (sum(empty) + self.prior) / (len(empty) + 1)
        # Examples with the same words stand together, which keeps most blocks' bounds low.
        rows = sorted((i for i, v in enumerate(vectors) if v), key=lambda i: (sorted(vectors[i]), i))
        self.ids, self.labels, self.block = [ids[i] for i in rows], np.array([labels[i] for i in rows], float), block
        self.blocks = -(-len(rows) // block)
        self.weights = np.zeros((len(words), self.blocks * block), np.float32)
        for at, i in enumerate(rows):
            terms, values = self.vector(vectors[i])
            self.weights[terms, at] = values
        self.bounds = self.weights.reshape(len(words), self.blocks, block).max(axis=2) if rows else np.zeros((len(words), 0))
        self.curve = None
        votes = np.array([self.vote(*self.nearest(vectors[i], without=at)) for at, i in enumerate(rows)])
        if rows:
            self.curve = _isotonic(votes, self.labels)

    def terms(self, text: str) -> dict[int, int]:
        return Counter(self.place[w] for w in words_of(text) if w in self.place)

    def vector(self, terms: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
        at = np.fromiter(terms, np.int64, len(terms))
        values = (1 + np.log(np.fromiter(terms.values(), float, len(terms)))) * self.idf[at]
        return at, values / np.sqrt((values ** 2).sum())

    def nearest(self, terms: dict[int, int], k: int = NEIGHBOURS, without: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the ``k`` most similar examples; of equal ones the first."""
        at, values = self.vector(terms)
        bounds = values @ self.bounds[at]
        places, cosines = np.zeros(0, np.int64), np.zeros(0)
        order = np.argsort(-bounds, kind="stable")
        for i in range(0, len(order), 8):
            blocks = order[i:i + 8]
            if len(places) == k and bounds[blocks[0]] < cosines[-1] - 1e-6 or bounds[blocks[0]] <= 0:
                break
            new = (blocks[:, None] * self.block + np.arange(self.block)).ravel()
            own = values @ self.weights[at[:, None], new]
            hit = (own > 0) & (new != without)
            places, cosines = np.concatenate([places, new[hit]]), np.concatenate([cosines, own[hit]])
            best = np.lexsort((places, -np.round(cosines, 6)))[:k]
            places, cosines = places[best], cosines[best]
        return places, cosines

    def vote(self, places: np.ndarray, cosines: np.ndarray) -> float:
        return round(float((cosines @ self.labels[places] + PRIOR_VOTES * self.prior) / (cosines.sum() + PRIOR_VOTES)), 3)

    def score(self, text: str) -> tuple[float, list]:
        """The calibrated score, and the nearest examples' ids with their cosines as evidence."""
        terms = self.terms(text)
        if not terms or self.curve is None:
            return self.silent, []
        places, cosines = self.nearest(terms)
        evidence = [(self.ids[p], float(c)) for p, c in zip(places[:3], cosines)]
        return float(np.interp(self.vote(places, cosines), *self.curve)), evidence


def fit(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES, id_col: str = "doc_id", text_col: str = "text") -> ExampleIndex:
    """Index at most ``examples`` of the documents that ``labels`` (``doc_id``, ``toxic`` 0 or 1) marks.

    Rows without an id or label are passed over; an id with both labels counts as toxic.
    """
    marked = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
    chosen = (marked.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples))
    sample = materialize(id_and_text(docs, id_col, text_col).join(F.broadcast(chosen), "doc_id"), "examples")
    words = telling_words(sample)
    place = {w: i for i, w in enumerate(words)}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = [Counter(place[w] for w in words_of(t) if w in place) for t in part["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], part["toxic"], pa.array([list(c) for c in found], pa.list_(pa.int32())),
                 pa.array([list(c.values()) for c in found], pa.list_(pa.int32()))],
                ["doc_id", "toxic", "terms", "times"])

    schema = f"doc_id {id_type(docs, id_col)}, toxic int, terms array<int>, times array<int>"
    rows = sample.mapInArrow(run, schema).orderBy("doc_id").collect()  # as many as ``examples`` at most
    vectors = [dict(zip(r["terms"], r["times"])) for r in rows]
    return ExampleIndex(words, [r["doc_id"] for r in rows], vectors, [r["toxic"] for r in rows])


def score_toxicity(docs: DataFrame, index: ExampleIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``score`` (0 to 1), ``predicted`` (1 from a score of 0.7) and ``evidence`` for every row.

    ``evidence`` holds the nearest examples' ids and cosines. Null and empty
    texts score as examples without telling words do. Each row is scored by itself. No rows give no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = [shared.value.score(t) for t in part["text"].to_pylist()]
            evidence = pa.array([[{"doc_id": i, "cosine": c} for i, c in e] for _, e in found],
                                pa.list_(pa.struct([("doc_id", part["doc_id"].type), ("cosine", pa.float64())])))
            scores = np.array([s for s, _ in found])
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(scores), pa.array((scores >= TOXIC).astype(np.int32)), evidence], ["doc_id", "score", "predicted", "evidence"])

    schema = f"doc_id {kind}, score double, predicted int, evidence array<struct<doc_id:{kind},cosine:double>>"
    return id_and_text(docs, id_col, text_col).mapInArrow(run, schema)
