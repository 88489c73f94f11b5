"""From raw documents to packed training sequences: each stage works on all that the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm import exact_dedup, mixing, packing, quality_rules, simhash_dedup
from ledgerline.llm.queries import documents
from ledgerline.session import materialize


def clean(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Remove failing lines, and the documents that lose too much or fail the base rules."""
    return quality_rules.clean_documents(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Take documents by the sources' target weights; a document taken twice is there twice."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Place every token in a training sequence."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", clean),
    ("exact dedup", drop_exact_copies),
    ("near-duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``base_dir``; each stage's result is written and read again."""
    docs = documents(spark, base_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
