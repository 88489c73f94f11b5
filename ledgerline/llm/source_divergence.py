"""Audit how the vocabularies of a corpus's sources differ, by a quadtree over the source-term count matrix.

For each language, the sources are the rows and the kept terms the columns of a
count matrix that is mostly zero. Stretches of columns are spread over tasks. Each
task halves its stretch in both directions and marks the quadrants that hold any
count (a K-squared tree). All pairs of sources then descend the tree together: where
neither has a count, all terms cost the same and are priced at once; only elsewhere
does the descent go on, down to the single counts.

All numbers are exact integers. A term's share of a source is in billionths, with
one added to every count.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import slices
from ledgerline.session import materialize

#: Runs of ASCII letters and of all characters beyond ASCII.
TERM = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
BILLION = 10 ** 9
#: Distinct terms that a task counts before it passes them on.
COUNTED = 500_000
#: Source pairs times terms that one descent looks at.
CELLS = 1 << 22


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, ``n`` (occurrences) and ``docs`` (documents with it), several rows for some terms."""
    def rows(counts: dict[tuple, Counter], found: dict[tuple, Counter]) -> Iterator[pa.RecordBatch]:
        for (lang, source), n in counts.items():
            docs = pa.array(map(found[lang, source].__getitem__, n), pa.int64())
            terms = pa.array(n, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(lang, len(n)), pa.repeat(source, len(n)), terms, pa.array(n.values(), pa.int64()), docs],
                ["lang", "source", "term", "n", "docs"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, found = defaultdict(Counter), defaultdict(Counter)
        for part in slices(batches):
            for lang, source, text in zip(*(part[c].to_pylist() for c in ("lang", "source", "text"))):
                terms = TERM.findall(text.encode().lower())
                counts[lang, source].update(terms)
                found[lang, source].update(set(terms))
            if sum(map(len, counts.values())) > COUNTED:
                yield from rows(counts, found)
                counts.clear()
                found.clear()
        yield from rows(counts, found)

    return docs.mapInArrow(run, "lang string, source string, term string, n long, docs long")


def kept_terms(counts: DataFrame, min_docs: int) -> DataFrame:
    """One row per language and kept term: ``lang``, ``term``, ``n`` and ``counts``, the sources that have it with their ``n``."""
    by_source = counts.repartition("lang", "term").groupBy("lang", "term", "source").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    return by_source.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("n"), F.collect_list(F.struct("source", "n")).alias("counts"),
    ).where(F.col("docs") >= min_docs).drop("docs")


def shares(counts: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """1 + a billion times (count + 1) / ``whole``, rounded down; in steps that 64 bits can hold."""
    share, rest = np.zeros(np.broadcast(counts, whole).shape, np.int64), counts + 1
    for _ in range(3):
        step, rest = np.divmod(rest * 1000, whole)
        share = share * 1000 + step
    return share + 1


def cost(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


class QuadTree:
    """Which quadrants of a count matrix (a power of two of rows, a multiple of that of columns) hold a count."""

    def __init__(self, matrix: np.ndarray):
        self.levels = [matrix != 0]
        while len(self.levels[-1]) > 1:
            low = self.levels[-1]
            self.levels.append(low[::2, ::2] | low[1::2, ::2] | low[::2, 1::2] | low[1::2, 1::2])

    def joint(self) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Descend for all pairs of rows: the columns where both are zero, per pair, and the cells (row, row, column) where not."""
        top = self.levels[-1]
        a = b = np.zeros(top.shape[1], np.int64)
        c = np.arange(top.shape[1])
        both_zero = np.zeros((1, 1), np.int64)
        for level in range(len(self.levels) - 1, -1, -1):
            filled = self.levels[level]
            live = filled[a, c] | filled[b, c]
            np.add.at(both_zero, (a[~live], b[~live]), 1 << level)
            a, b, c = a[live], b[live], c[live]
            if level:
                both_zero = both_zero.repeat(2, 0).repeat(2, 1)
                a, b, c = ((2 * x[:, None] + half).ravel() for x, half in zip((a, b, c), np.indices((2, 2, 2)).reshape(3, 1, 8)))
        return both_zero, (a, b, c)


def pair_costs(matrix: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Summed cost of every pair of rows over all columns; ``whole`` is each row's total count plus the number of terms."""
    rows, columns = matrix.shape
    side = 1 << (rows - 1).bit_length()
    padded = np.zeros((side, -(-columns // side) * side), np.int64)
    padded[:rows, :columns] = matrix
    whole = np.r_[whole, np.full(side - rows, BILLION)]
    both_zero, (a, b, c) = QuadTree(padded).joint()
    none = shares(np.zeros(side, np.int64), whole)
    total = cost(none[:, None], none) * (both_zero - (padded.shape[1] - columns))
    share = shares(padded, whole[:, None])
    np.add.at(total, (a, b), cost(share[a, c], share[b, c]))
    return total[:rows, :rows]


def source_pairs(kept: DataFrame, sources: dict[str, dict[str, int]]) -> DataFrame:
    """``lang``, ``source``, ``item`` (another source) and ``value``, their summed cost over the terms of each task.

    ``sources`` gives each source's total count plus the number of terms, by language.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            langs = np.array(batch["lang"].to_pylist(), object)
            for lang in set(langs):
                names = sources[lang]
                number, whole = {s: i for i, s in enumerate(names)}, np.array(list(names.values()))
                total = totals.setdefault(lang, np.zeros((len(names), len(names)), np.int64))
                terms = batch["counts"].take(pa.array(np.flatnonzero(langs == lang)))
                step = max(1, CELLS // len(names) ** 2)
                for at in range(0, len(terms), step):
                    part = terms.slice(at, step)
                    column = np.repeat(np.arange(len(part)), part.value_lengths().to_numpy())
                    matrix = np.zeros((len(names), len(part)), np.int64)
                    cells = part.flatten()
                    matrix[[number[s] for s in cells.field("source").to_pylist()], column] = cells.field("n").to_numpy()
                    total += pair_costs(matrix, whole)
        for lang, total in totals.items():
            names = list(sources[lang])
            for i, row in enumerate(total):
                yield pa.RecordBatch.from_pydict({
                    "lang": [lang] * len(names), "source": [names[i]] * len(names), "item": names, "value": pa.array(row)})

    return kept.select("lang", "counts").mapInArrow(run, "lang string, source string, item string, value long")


def share_of(count: Column, whole: Column) -> Column:
    """The same share as :func:`shares`, as a column."""
    return F.lit(1) + F.call_function("div", (count + 1).cast("decimal(20,0)") * BILLION, whole.cast("decimal(20,0)"))


def audit_sources(docs: DataFrame, min_docs: int = 3, top: int = 200, lang_col: str = "lang", source_col: str = "source",
                  text_col: str = "text") -> DataFrame:
    """How far each source's use of terms is from that of the others and of its whole language.

    Terms are kept where ``min_docs`` documents of a language have them. Returns
    ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Part ``pair``
    compares a source with each other one of its language, over all kept terms.
    Part ``term`` lists the ``top`` terms that a source uses most above its
    language. The cost of a term is the squared difference of its two shares by
    the second share. Nulls count as empty strings, sources without terms appear in
    ``pair``, repeated rows count each time, and no rows give no rows. One row per
    source, where the result has one per pair of sources, passes through the driver.
    """
    spark = docs.sparkSession
    text = {"lang": lang_col, "source": source_col, "text": text_col}
    plain = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for name, c in text.items()])
    kept = materialize(kept_terms(term_counts(plain), min_docs), "kept-terms")
    cells = kept.select("lang", "term", F.col("n").alias("lang_n"), F.inline("counts"))
    by_lang = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_total"))
    groups = materialize(
        plain.select("lang", "source").distinct().join(by_lang, "lang", "left")
        .join(cells.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
        .select("lang", "source", (F.coalesce("total", F.lit(0)) + F.coalesce("terms", F.lit(0))).alias("whole"),
                (F.col("lang_total") + F.col("terms")).alias("lang_whole")), "sources")
    sources = defaultdict(dict)
    for r in groups.sort("lang", "source").collect():
        sources[r.lang][r.source] = r.whole
    costs = source_pairs(kept, dict(sources)).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    others = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where("source != item")
    pairs = others.join(costs, ["lang", "source", "item"], "left").withColumn("value", F.coalesce("value", F.lit(0)))

    p, q = share_of(F.col("n"), F.col("whole")), share_of(F.col("lang_n"), F.col("lang_whole"))
    terms = (
        cells.join(F.broadcast(groups), ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q"))
        .where("p > q").selectExpr("lang", "source", "item", "(p - q) * (p - q) div q as value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    order = ("lang", "source", "part", "item", "value", "rank")
    return (
        pairs.withColumn("part", F.lit("pair")).withColumn("rank", rank).select(*order)
        .unionByName(terms.withColumn("part", F.lit("term")).withColumn("rank", rank).where(F.col("rank") <= top).select(*order)))
