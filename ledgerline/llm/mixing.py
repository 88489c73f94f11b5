"""Mix sources to target weights by a low-discrepancy schedule.

A source's documents, in a seeded random order, form one stream of words that is
cut into blocks of equal size. Slot i of the mix takes the i-th golden-ratio
point, which falls into one source's part of the cumulative weights; the k-th
slot of a source takes its k-th block, starting over after the last. Any stretch
of the mix is therefore close to the target weights.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import WORD_PATTERN, chunk_of, fresh_name, id_type, running_total, slices
from ledgerline.session import materialize

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_REPEATS = 2
BLOCK_WORDS = 1024
#: Small sources get smaller blocks, so that they too come near their targets.
LEAST_BLOCKS = 256
GOLDEN = (5 ** 0.5 - 1) / 2
_WORD = re.compile(WORD_PATTERN)


def targets(sizes: list[int], weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
            most: float = MOST_REPEATS) -> list[float]:
    """Words to take of each source: ``share`` of all words by weight, at most ``most`` times its size.

    The weights repeat. What a source can't give is shared again among the others until none is above its limit.
    """
    weight = [weights[i % len(weights)] for i in range(len(sizes))]
    found, free, left = [0.0] * len(sizes), set(range(len(sizes))), share * sum(sizes)
    while free:
        unit = left / sum(weight[i] for i in free)
        full = {i for i in free if unit * weight[i] > most * sizes[i]}
        for i in full or free:
            found[i] = float(most * sizes[i]) if full else unit * weight[i]
        left -= sum(found[i] for i in full)
        free = free - full if full else set()
    return found


def schedule(spark, blocks: list[int], slots: list[float]) -> DataFrame:
    """The mix: ``slot``, ``source`` (number), ``block`` and ``pass`` for sources of so many blocks and wanted slots.

    Slots that would take a block more than ``MOST_REPEATS`` times stay out:
    they are the few that the points deal to a source above its exact share.
    """
    total = int(round(sum(slots)))
    cumulative, at = [], 0.0
    for n in slots:
        at += n / (sum(slots) or 1)
        cumulative.append(at)
    ends = F.array(*[F.lit(x) for x in cumulative[:-1]]) if len(cumulative) > 1 else F.array().cast("array<double>")
    point = (F.col("slot") + 1) * F.lit(GOLDEN) % 1
    chunk = max(1, int(total ** 0.5))
    dealt = spark.range(total).withColumnRenamed("id", "slot").withColumn(
        "source", F.size(F.filter(ends, lambda e: e <= point)))
    ranked = running_total(dealt.withColumn("_chunk", F.floor(F.col("slot") / chunk)).withColumn("_one", F.lit(1)),
                           ["source"], "_chunk", ["slot"], "_one", "rank")
    n = F.element_at(F.array(*[F.lit(b) for b in blocks] or [F.lit(1)]), F.col("source") + 1)
    taken = ranked.select("slot", "source", (F.col("rank") % n).alias("block"), F.floor(F.col("rank") / n).alias("pass"))
    return taken.where(F.col("pass") < MOST_REPEATS)


class _Mix:
    """Where each row's words lie in its source's blocks, and which slots of the mix take those blocks."""

    def __init__(self, docs: DataFrame, keep_text: bool = False, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                 block_words: int = BLOCK_WORDS, seed: int = 11, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source"):
        spark = docs.sparkSession
        self.sized = materialize(docs.select(
            F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"),
            F.col(source_col).cast("string").alias("name"),
            F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size"),
            *([F.col(text_col).alias("text")] if keep_text else [])), "sizes")
        totals = sorted(((r["name"] is None, r["name"] or "", r["n"], r["size"]) for r in self.sized.groupBy("name").agg(
            F.count("*").alias("n"), F.sum("size").alias("size")).collect()))
        sizes = [t[3] for t in totals]
        wanted = targets(sizes, weights, share)
        blocks = [max(1, n // block_words, min(n, LEAST_BLOCKS)) for n in sizes]
        slots = [w * b / n if n else 0.0 for w, b, n in zip(wanted, blocks, sizes)]
        sources = spark.createDataFrame(
            [(i, None if t[0] else t[1], t[3], w, b) for i, (t, w, b) in enumerate(zip(totals, wanted, blocks))],
            "source int, source_name string, source_size long, target double, blocks long")
        chunks = max(1, int(sum(t[2] for t in totals) ** 0.5))
        self.known = self.sized.drop("text").join(F.broadcast(sources), F.col("name").eqNullSafe(F.col("source_name")))
        stream = self.known.where("size > 0").withColumn("_hash", F.xxhash64(F.lit(seed), "doc_id", "size"))
        placed = running_total(stream.withColumn("_chunk", chunk_of(F.col("_hash"), chunks)), ["source"], "_chunk", ["_hash", "row"], "size", "start")
        # Block b of a source holds its words from ceil(b * source_size / blocks) on.
        first = F.expr("start * blocks div source_size")
        last = F.expr("(start + size - 1) * blocks div source_size")
        edge = lambda b: F.expr(f"({b} * source_size + blocks - 1) div blocks")
        begin = F.greatest("start", edge("block"))
        words = F.least(F.col("start") + F.col("size"), edge("(block + 1)")) - begin
        #: One row for each stretch of a text that lies in one block; ``place`` is where it begins in its source.
        self.stretches = placed.withColumn("block", F.explode(F.sequence(first, last))).select(
            "row", "source", "block", begin.alias("place"), (begin - F.col("start")).alias("first"), words.alias("words"))
        self.slots = schedule(spark, blocks, slots)


def mix(docs: DataFrame, **options) -> DataFrame:
    """How much the mix takes of every row: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (in words).

    Sources are in the order of their code points, a null source last, and a
    null text has no words. Only a source's totals reach the driver. Each row is
    mixed by itself, also where rows or ids repeat or lack an id. No rows give no rows.
    """
    dealt = _Mix(docs, **options)
    taken = dealt.stretches.join(dealt.slots, ["source", "block"]).groupBy("row").agg(F.sum("words").alias("taken"))
    return dealt.known.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def mixed_blocks(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: ``slot``, ``source``, ``block``, ``pass``, ``place``, ``doc_id``, ``text``.

    One row for each stretch of a document in a slot's block. In the order of
    ``slot`` and ``place``, the texts are the mix, and any run of slots is near the
    target weights. A text is cut before a word, and loses only white space before
    its first one. Takes the options of :func:`mix` and treats odd rows alike;
    texts without words are in no block.
    """
    dealt = _Mix(docs, keep_text=True, **options)
    # As many stretches as the text has words for.
    cuts = dealt.stretches.groupBy("row", "source").agg(F.sort_array(F.collect_list(F.struct("first", "place", "block"))).alias("cuts"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            which, found = [], []
            for i, (text, own) in enumerate(zip(part["text"].to_pylist(), part["cuts"].to_pylist())):
                starts = [m.start() for m in _WORD.finditer(text)]
                ends = [starts[c["first"]] for c in own[1:]] + [len(text)]
                found += [(c["block"], c["place"], text[starts[c["first"]]:end]) for c, end in zip(own, ends)]
                which += [i] * len(own)
            columns = [part[c].take(pa.array(which, pa.int64())) for c in ("doc_id", "name", "source")]
            columns += [pa.array([f[i] for f in found], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "name", "source", "block", "place", "text"])

    texts = dealt.sized.select("row", "doc_id", "name", "text").join(cuts, "row").drop("row").mapInArrow(
        cut, f"doc_id {id_type(dealt.sized)}, name string, source int, block long, place long, text string")
    return texts.join(dealt.slots, ["source", "block"]).select(
        "slot", F.col("name").alias("source"), "block", "pass", "place", "doc_id", "text")


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                    **options) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them.

    Documents stay whole: one that a source's last block cuts counts if half of it is taken, or if it
    holds half of what the mix wants of its source, so that no source is lost. Rows that share an id, or lack one, are taken as often as the most taken of them.
    """
    name = fresh_name(docs)
    taken = mix(docs, id_col=id_col, text_col=text_col, source_col=source_col, **options).where("taken > 0")
    whole = F.greatest(F.round(F.col("taken") / F.col("size")), (2 * F.col("taken") >= F.col("target")).cast("double"))
    copies = taken.groupBy("doc_id").agg(
        F.max(whole).cast("int").alias(f"{name}n")).withColumnRenamed("doc_id", name)
    return (docs.join(copies.where(F.col(f"{name}n") > 0), docs[id_col].eqNullSafe(F.col(name)))
            .withColumn(name, F.explode(F.sequence(F.lit(1), F.col(f"{name}n")))).drop(name, f"{name}n"))
