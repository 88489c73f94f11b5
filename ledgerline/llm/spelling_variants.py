"""Group spelling variants: words one edit apart, the rare ones attached to a much more frequent form.

Two words are a single edit apart when their common prefix and suffix together
reach the longer one's length minus one. Of the two, one spans at least half of
that length, so only words that share such a half are compared. Words sorted by
half fill blocks of padded code-point matrices, and blocks that hold the same half
are compared whole. A half that very many words share is split into parts that
meet pair by pair.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import slices
from ledgerline.session import materialize

#: Letters of the Latin-1 range; runs of them are words.
WORD = re.compile("[a-zÀ-ÿ]+")
#: Distinct words that a task counts before it passes them on.
COUNTED = 500_000
#: Words of one half that a task compares at once, and rows and code points of a block.
PART_WORDS = 4096
BLOCK_ROWS = 256
BLOCK_CHARS = 1 << 20


def lower_ascii(text: str) -> str:
    """``text`` with only A-Z in lower case."""
    return text.encode().lower().decode()


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """How often each ``word`` occurs in all texts (``n``); only A-Z are lower-cased."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for part in slices(batches):
            for text in part["text"].to_pylist():
                counts.update(WORD.findall(lower_ascii(text)))
            if len(counts) > COUNTED:
                yield pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())})
                counts.clear()
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    texts = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def halves(words: DataFrame) -> DataFrame:
    """Each word under every half it may share with a near word: ``size`` (the longer one's length), ``tail``, ``half``.

    With a longer word of ``size`` code points, the common prefix has at least
    (size - 1) div 2 of them or the common suffix has the rest of size - 1.
    """
    sizes = words.withColumn("size", F.explode(F.array(F.length("word"), F.length("word") + 1)))
    return sizes.select("word", "n", "size", F.explode(F.array(
        F.struct(F.lit(False).alias("tail"), F.expr("left(word, (size - 1) div 2)").alias("half")),
        F.struct(F.lit(True).alias("tail"), F.expr("right(word, size - 1 - (size - 1) div 2)").alias("half")),
    )).alias("h")).select("word", "n", "size", "h.tail", "h.half")


def tiles(keyed: DataFrame, part_words: int = PART_WORDS) -> DataFrame:
    """Drop halves of a single word and split those of more than ``part_words`` words.

    Adds ``low`` and ``high``, the two parts that meet in a tile, and ``part``, the row's own. Unsplit halves are one tile.
    """
    key = ["size", "tail", "half"]
    shared = keyed.groupBy(*key).agg(F.count("*").alias("words")).where("words > 1").select(
        *key, F.ceil(F.col("words") / part_words).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    return (
        keyed.join(shared, key).withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select(*key, F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "word", "n")
    )


def code_points(words: list[str]) -> np.ndarray:
    """One row of code points per word, padded with zeros."""
    return np.array(words).view(np.uint32).reshape(len(words), -1)


def common_start(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common start of every row of ``a`` with every row of ``b``."""
    same = np.ones((len(a), len(b)), bool)
    length = np.zeros(same.shape, np.int32)
    for x, y in zip(a.T, b.T):
        same &= (x[:, None] == y) & (x != 0)[:, None]
        if not same.any():
            break
        length += same
    return length


class Block:
    """Consecutive rows of the sorted tiles as matrices of code points, from the start and from the end."""

    def __init__(self, rows: dict[str, np.ndarray]):
        self.rows = rows
        words = rows["word"].tolist()
        self.length = np.array([len(w) for w in words])
        self.start, self.end = code_points(words), code_points([w[::-1] for w in words])

    def near(self, other: Block) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers here and in ``other`` of words in the same tile that are one edit apart, each pair in one tile only."""
        a, b = self.rows, other.rows
        size = a["size"][:, None]
        meet = (a["tile"][:, None] == b["tile"]) & (np.maximum(self.length[:, None], other.length) == size)
        # Two parts of a half meet here; each with itself has a tile of its own.
        meet &= (a["part"][:, None] != b["part"]) | a["alone"][:, None]
        if self is other:
            meet = np.triu(meet, 1)
        if not meet.any():
            return np.nonzero(meet)
        head = common_start(self.start, other.start)
        meet &= head + common_start(self.end, other.end) >= size - 1
        meet &= ~a["tail"][:, None] | (head < (size - 1) // 2)  # else the pair is found by its common prefix
        return np.nonzero(meet)


def compare(rows: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Near words, in both directions, among rows of whole tiles in order."""
    blocks, at = [], 0
    while at < len(rows["word"]):
        step = max(1, min(BLOCK_ROWS, BLOCK_CHARS // int(rows["size"][at])))
        while step > 1 and int(rows["size"][at:at + step].max()) * step > BLOCK_CHARS:
            step //= 2
        blocks.append(Block({k: v[at:at + step] for k, v in rows.items()}))
        at += step
    for i, block in enumerate(blocks):
        for other in blocks[i:]:
            if other.rows["tile"][0] > block.rows["tile"][-1]:
                break
            left, right = block.near(other)
            if len(left):
                (w, n), (v, m) = ((b.rows["word"][at], b.rows["n"][at]) for b, at in ((block, left), (other, right)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(x)) for x in ((w, v), (v, w), (m, n))], ["word", "near", "near_n"])


def near_words(words: DataFrame, part_words: int = PART_WORDS) -> DataFrame:
    """All pairs of distinct words (``word``, ``n``) one edit apart, in both directions: ``word``, ``near``, ``near_n``."""
    tile = ["size", "tail", "half", "low", "high"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            tile_no = numbered(held)
            whole = int(np.searchsorted(tile_no, tile_no[-1])) if len(tile_no) else 0  # the last tile may go on
            if whole:
                yield from compare(columns(held.slice(0, whole), tile_no[:whole]))
                held = held.slice(whole).combine_chunks()
        if held is not None and held.num_rows:
            yield from compare(columns(held, numbered(held)))

    def numbered(table: pa.Table) -> np.ndarray:
        new = np.zeros(max(table.num_rows, 1), bool)
        for name in tile:
            values = table[name].to_numpy()
            new[1:] |= values[1:] != values[:-1]
        return np.cumsum(new)[:table.num_rows]

    def columns(table: pa.Table, tile_no: np.ndarray) -> dict[str, np.ndarray]:
        found = {name: table[name].to_numpy() for name in ("word", "n", "size", "tail", "part")}
        return found | {"tile": tile_no, "alone": table["low"].to_numpy() == table["high"].to_numpy()}

    placed = tiles(halves(words), part_words)
    return placed.repartition(*tile).sortWithinPartitions(*tile).mapInArrow(run, "word string, near string, near_n long")


def last_forms(forms: DataFrame) -> DataFrame:
    """The last word reached from each ``word`` by following ``form``: ``word``, ``root``.

    Every round doubles the steps taken, and a form is several times as
    frequent as its word, so there are few rounds.
    """
    links = materialize(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        moved = materialize(links.join(onward, "root", "left").select(
            "word", F.coalesce("onward", "root").alias("root"), F.col("onward").isNotNull().alias("moved")), "forms")
        links = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return links


def group_variants(docs: DataFrame, min_count: int = 5, min_length: int = 6, factor: int = 5, text_col: str = "text",
                   part_words: int = PART_WORDS) -> DataFrame:
    """The frequent, long enough words of all texts with their near words and the form each is a variant of.

    Returns ``word``, ``n`` (its occurrences), ``n_near`` (words one edit
    away), ``form`` and ``form_n`` (its most frequent near word, the first in
    code-point order among equals, if that is ``factor`` times as frequent; else
    null) and ``root`` (the last form reached from it, or itself). Null and empty
    texts hold no words, repeated rows count each time, and no rows give no rows.
    """
    words = materialize(word_counts(docs, text_col).where(
        (F.col("n") >= min_count) & (F.length("word") >= min_length)), "words")
    best = near_words(words, part_words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    is_form = -F.col("best.less") >= factor * F.col("n")
    known = materialize(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"),
        F.when(is_form, -F.col("best.less")).alias("form_n")), "variants")
    roots = last_forms(known.where("form is not null"))
    return known.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
