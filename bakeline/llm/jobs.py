"""The text operators applied to whole tables, one function per job.

Each takes a session and the folder that holds the tables as ``<name>.parquet``. Tokenizer
files are read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..tables import TableSet
from .frames import written
from . import bpe, license_scan, line_dedup, near_duplicates, packing, quality, secret_scan, source_mix, token_counts, whitening

BYTE_BPE, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, sf_dir: str, *columns: str) -> DataFrame:
    return TableSet(spark, sf_dir).read("documents").select(*columns)


def encode_decode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document with byte-pair encoding and decode it again; digests of both."""
    path = tokenizer_file(BYTE_BPE)
    encoded = bpe.encode(_documents(spark, sf_dir, "doc_id", "text"), path).drop("text")
    return bpe.decode(encoded, path).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def judge_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The counts, the estimated quality and the verdict on every document."""
    counted = quality.count_features(_documents(spark, sf_dir, "doc_id", "text")).drop("text")
    judged = quality.score_quality(written(counted, "counts"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         quality.base_failed().alias("base_failed"),
                         (~quality.base_failed() & (F.col("quality") >= 0.5)).alias("kept"), "quality")


def join_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's class of near-duplicates and its number of links."""
    return near_duplicates.near_duplicates(_documents(spark, sf_dir, "doc_id", "text"))


def find_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where the documents hold secrets: counts by kind, and spans as text."""
    docs = _documents(spark, sf_dir, "doc_id", "text")
    ratios = secret_scan.train(secret_scan.labelled_strings(docs))
    found = secret_scan.scan_secrets(docs, ratios).drop("text")

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(joined(known), 256).alias("base_sha256"),
                        joined(F.col("secrets")).alias("spans"), count("random"))


def dedup_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that occur before it in the corpus."""
    return line_dedup.remove_repeated_lines(_documents(spark, sf_dir, "doc_id", "text"))


def find_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licences that documents name or quote, and where naming phrases stand."""
    found = license_scan.scan_licenses(_documents(spark, sf_dir, "doc_id", "text")).drop("text")
    places, labels = F.col("named.word"), F.array_sort(F.array_distinct("named.label"))
    return found.select("doc_id", "n_words", F.size("named").cast("long").alias("n_base"),
                        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
                        F.array_join(labels, ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")


def mix_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All sources mixed to equal shares of the text, in random order."""
    return source_mix.mix_sources(TableSet(spark, sf_dir).read("documents"))


def count_unigram_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's number of tokens under a unigram vocabulary."""
    vocabulary = token_counts.read_vocabulary(tokenizer_file(PIECES))
    return token_counts.count_tokens(_documents(spark, sf_dir, "doc_id", "text"), vocabulary).select("doc_id", "n_tokens")


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where the tokens of every document stand in sequences of 2048 tokens."""
    pieces = packing.token_pieces(_documents(spark, sf_dir, "doc_id", "text"), tokenizer_file(BYTE_BPE))
    small = pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    return packing.pack(small)


def whiten_embeddings(spark: SparkSession, sf_dir: str, components: int = 8) -> DataFrame:
    """Every usable embedding on the components that explain most of the variance."""
    vectors = TableSet(spark, sf_dir).read("embeddings").select("vec_id", "embedding")
    whitened, explained = whitening.whiten(vectors, components)
    whitened = written(whitened.drop("embedding"), "whitened")
    error, n = whitening.identity_error(whitened, len(explained)), whitened.count()
    shares = F.lit(explained.tolist()).cast("array<double>")
    return (whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error")))
