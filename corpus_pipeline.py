"""Prepare a training corpus: from raw documents to token ids.

Quality rules drop bad documents, repeated lines go, one document of each group of
near-duplicates stays, sources are mixed to equal weights, and the texts are encoded. Each
stage is written as Parquet to the shared folder and read again as the next one's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from bakeline.llm import bpe, line_dedup, near_duplicates, quality, source_mix
from bakeline.llm.frames import written
from bakeline.llm.jobs import BYTE_BPE, tokenizer_file
from bakeline.tables import TableSet


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules take for good."""
    return quality.keep_good(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that occur before; those with nothing left go."""
    cleaned = line_dedup.remove_repeated_lines(docs)
    cleaned = cleaned.filter((F.col("n_removed") == 0) | F.col("text").rlike(r"\S")).drop("n_removed")
    return cleaned.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else cleaned


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every source with the same share of the text."""
    return source_mix.mix_sources(docs).drop("copy")


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, ready for training shards."""
    return bpe.encode(docs, tokenizer_file(BYTE_BPE)).drop("text")


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate join", drop_near_duplicates),
    ("source mix", mix_to_weights),
    ("token encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = TableSet(spark, sf_dir).read("documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), "stage")
    return docs
