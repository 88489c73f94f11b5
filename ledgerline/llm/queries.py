"""Jobs over the corpus tables under ``base_dir``: each applies one operator to all documents."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (
    exact_dedup,
    merge_replay,
    mixing,
    packing,
    pseudonyms,
    quality_rules,
    secrets,
    sharding,
    simhash_dedup,
    source_divergence,
    suffix_tree_lm,
    toxicity,
)
from ledgerline.llm.common import id_type

#: Setting that holds the secret key of the pseudonyms. Without it each run draws its own, and only links values within the run.
PSEUDONYM_KEY_CONF = "ledgerline.pseudonym.key"


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labelled ones; a third of the ids is held out to measure it."""
    docs = documents(spark, base_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").where(~held_out)
    scores = toxicity.score_toxicity(docs, toxicity.fit(docs, labels))
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted", "evidence")


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each tokenised document lies in training sequences of 1,024 tokens, with a digest of its ids there."""
    docs = documents(spark, base_dir)

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces, sequence = batch["pieces"].flatten(), batch["pieces"].value_parent_indices()
            column = {name: pieces.field(name) for name in names if name not in ("ids_crc32", "sequence_id")}
            held = [np.frombuffer(ids, packing.ID_TYPE).astype("<u4") for ids in batch["ids"].to_pylist()]
            spans = zip(sequence.to_pylist(), column["offset"].to_pylist(), column["length"].to_pylist())
            crc = pa.array([zlib.crc32(held[i][at:at + n]) for i, at, n in spans], pa.int64())
            columns = {**column, "ids_crc32": crc, "sequence_id": batch["sequence_id"].take(sequence)}
            yield pa.RecordBatch.from_arrays([columns[c] for c in names], names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    schema = f"doc_id {id_type(docs)}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return packing.pack(docs).mapInArrow(digest, schema)


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's group of equal texts and the one document that stays."""
    return exact_dedup.mark_copies(documents(spark, base_dir))


def shard_placement(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in random order in 16 written shards of equal row counts, and where each one is."""
    return sharding.shard_of_documents(documents(spark, base_dir))


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's log probability under a suffix tree learned from four fifths of them."""
    return suffix_tree_lm.score(documents(spark, base_dir))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources at target weights takes."""
    return mixing.mix(documents(spark, base_dir))


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text statistics of each document, and whether line-first cleaning keeps it."""
    return quality_rules.judge_documents(documents(spark, base_dir))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate group."""
    return simhash_dedup.near_duplicates(documents(spark, base_dir))


def pseudonymised_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with personal numbers, dates and addresses replaced by pseudonyms of the same format."""
    key = (spark.conf.get(PSEUDONYM_KEY_CONF, None) or os.urandom(32).hex()).encode()
    return pseudonyms.pseudonymise(documents(spark, base_dir), key)


def found_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """The places of credentials and random-looking strings in every document."""
    return secrets.find_secrets(documents(spark, base_dir))


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's token ids, and of the bytes that they decode to."""
    decoded = merge_replay.decode(merge_replay.encode(documents(spark, base_dir)))
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def diverging_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the sources' vocabularies are from each other, and the terms that set each apart from its language."""
    return source_divergence.audit_sources(documents(spark, base_dir))
