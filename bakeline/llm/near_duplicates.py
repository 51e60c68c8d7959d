"""Join documents whose sets of word n-grams are similar.

MinHash signatures are cut into bands; documents that agree in a band are candidates. The
numbers of bands and of rows in a band follow from the recall wanted at the threshold.
Candidates are then compared on their full n-gram sets, block by block within each group of
connected candidates, so that large groups spread over tasks and no list of pairs is made.
"""

from __future__ import annotations

import math
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ..operators.joins import join_lookup
from ..session import ship_package
from .components import connected_groups
from .frames import add_columns, raw_texts, temporary_tables, written
from .shingles import mix, shingle_hashes, word_hashes

NGRAM_WORDS = 5
THRESHOLD = 0.8
RECALL = 0.995
# Most hash functions in a signature.
MOST_HASHES = 256
# Documents with different n-grams, and n-grams in all, that a block of a group has.
BLOCK_SETS, BLOCK_NGRAMS = 256, 2_000_000
# Most candidates whose ids are broadcast to fetch their texts; more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000


def choose_bands(threshold: float = THRESHOLD, recall: float = RECALL, most_hashes: int = MOST_HASHES) -> tuple[int, int]:
    """Bands and rows in a band: as many rows as possible (fewer false candidates) while
    pairs at the threshold agree in some band with probability ``recall``."""
    fits = []
    for rows in range(1, most_hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log1p(-min(threshold ** rows, 1 - 1e-12)))
        if bands * rows > most_hashes:
            break
        fits.append((bands, rows))
    if not fits:
        raise ValueError("too few hash functions for this recall")
    return fits[-1]


def ngram_set(raw: bytes, words: int = NGRAM_WORDS) -> np.ndarray:
    """The sorted hashes of a text's word n-grams; a shorter text has one of all its words."""
    return np.unique(shingle_hashes(word_hashes(raw), words))


def band_hashes(ngrams: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit hash for each band of the set's MinHash signature."""
    random = np.random.default_rng(97)
    factors = random.integers(0, 2**31, bands * rows, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    masks = random.integers(0, 2**32, bands * rows, dtype=np.uint32)
    folded = (ngrams >> np.uint64(32)).astype(np.uint32)
    least = np.full(bands * rows, 2**32 - 1, dtype=np.uint32)
    for at in range(0, len(folded), 4096):
        some = (folded[at:at + 4096, None] ^ masks) * factors
        np.minimum(least, some.min(axis=0), out=least)
    hashes = np.arange(1, bands + 1, dtype=np.uint64)
    for row in least.reshape(bands, rows).T:
        hashes = mix(hashes * np.uint64(0x9E3779B97F4A7C15) + row)
    return hashes.view(np.int64)


def similar_pairs(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """A matrix that tells which of the sets have at least this Jaccard similarity."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    several = uses[column] > 1
    owner, column = owner[several], (np.cumsum(uses > 1) - 1)[column[several]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        low, high = np.searchsorted(column, [first, first + 4096])
        has = np.zeros((len(sets), 4096), dtype=np.float32)
        has[owner[low:high], column[low:high] - first] = 1
        common += has @ has.T
    return common >= threshold * (sizes[:, None] + sizes - common) - 1e-6


def _link_blocks(group: pa.Table, threshold: float) -> pa.Table:
    """Compare a block with itself or with another block of the same group.

    For each document: the number of documents linked to it here, and the first node of
    the links' connected group here.
    """
    first = {}
    for i, key in enumerate(zip(group["node"].to_pylist(), group["set_id"].to_pylist())):
        first.setdefault(key, i)
    group = group.take(list(first.values()))
    node, block = group["node"].to_numpy(), group["block"].to_numpy()
    sets = [np.frombuffer(s, "<u8") for s in group["ngrams"].to_pylist()]
    linked = similar_pairs(sets, threshold)
    np.fill_diagonal(linked, False)
    if group["low"][0].as_py() != group["high"][0].as_py():
        linked &= block[:, None] != block
    links = linked @ group["n_docs"].to_numpy().astype(float)
    label = np.arange(len(node))
    while True:
        lower = np.minimum(label, np.where(linked, label, len(node)).min(axis=1, initial=len(node)))
        if (lower == label).all():
            break
        label = lower
    return pa.table({"node": pa.array(node, pa.int64()), "links": pa.array(links.astype(np.int64)), "to": pa.array(node[label], pa.int64())})


def near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", threshold: float = THRESHOLD,
                    recall: float = RECALL, words: int = NGRAM_WORDS) -> DataFrame:
    """One row for each document: ``doc_id``, ``class_id`` and ``n_links``.

    ``class_id`` is the lowest id among all documents connected by links, so a document
    without links has its own. ``n_links`` counts the other documents whose n-gram sets have
    at least the threshold's Jaccard similarity. Texts with the same n-grams are copies: they
    are linked, and compared with others only once. A text without words has no links, nor has
    a document without an id, whose ``class_id`` is null. Rows with the same id are versions of
    one document and share their links. Ids are integers.
    """
    ship_package(docs.sparkSession)
    bands, rows = choose_bands(threshold, recall)
    plain = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))

    def identity(ngrams: np.ndarray) -> bytes | None:
        return blake2b(ngrams.tobytes(), digest_size=16).digest() if len(ngrams) else None

    def sketch():
        def compute(column):
            sets = [ngram_set(raw, words) for raw in raw_texts(column)]
            return [identity(s) for s in sets], [len(s) for s in sets], [band_hashes(s, bands, rows) for s in sets]
        return compute

    def full_sets():
        def compute(column):
            sets = [ngram_set(raw, words) for raw in raw_texts(column)]
            return [identity(s) for s in sets], [s.tobytes() for s in sets]
        return compute

    sketches = written(add_columns(plain, "text", "set_id binary, size long, bands array<long>", sketch).drop("text"), "sketches")
    sets = written(sketches.filter("set_id IS NOT NULL AND doc_id IS NOT NULL").groupBy("set_id")
                   .agg(F.min("doc_id").alias("node"), F.count("*").alias("n_docs"), F.first("size").alias("size"), F.first("bands").alias("bands")), "sets")

    # Every set is tied to the lowest node in each of its bands: as connected as all pairs.
    banded = sets.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high")).filter("low != high").select("band", "low")
    candidates = connected_groups(banded.join(shared, "band").select(F.col("node").alias("a"), F.col("low").alias("b")))

    members = sets.select("node", "set_id", "n_docs", "size").join(candidates, "node")
    blocks = members.groupBy("component").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("size") / BLOCK_NGRAMS)).cast("int").alias("n_blocks"))
    members = written(members.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("node"), "n_blocks").cast("int")), "members")
    wanted = members.select(F.col("node").alias("doc_id"), "set_id", "component", "n_docs", "n_blocks", "block", "node")
    texts = join_lookup(plain, members.select(F.col("node").alias("doc_id")).distinct(), ["doc_id"], max_rows=BROADCAST_ROWS)
    compared = (add_columns(texts, "text", "set_id binary, ngrams binary", full_sets).drop("text").join(wanted, ["doc_id", "set_id"])
                .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
                .select("component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "node", "set_id", "n_docs", "block", "ngrams"))
    linked = written(compared.groupBy("component", "low", "high").applyInArrow(
        lambda group: _link_blocks(group, threshold), "node long, links long, to long"), "linked")

    links = linked.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_groups(linked.select(F.col("node").alias("a"), F.col("to").alias("b")))
    classes = groups.join(groups.groupBy("component").agg(F.min("node").alias("class_id")), "component").select("node", "class_id")
    found = (sets.select("set_id", "node", "n_docs").join(links, "node", "left").join(classes, "node", "left")
             .select("set_id", F.coalesce("class_id", "node").alias("class_id"), (F.col("n_docs") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    return (sketches.select("doc_id", "set_id").join(found, "set_id", "left")
            .select("doc_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("class_id", "doc_id")).alias("class_id"),
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("n_links", F.lit(0))).otherwise(0).alias("n_links")))


def keep_one_of_each(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The documents without those that :func:`near_duplicates` links to one with a lower
    id, directly or through others. Rows without an id stay."""
    with temporary_tables(docs.sparkSession):
        repeated = near_duplicates(docs, text, doc_id).filter("doc_id != class_id").select("doc_id").distinct()
        repeated = written(repeated, "repeated", outlives=True)
    if repeated.count() <= BROADCAST_ROWS:
        repeated = F.broadcast(repeated)
    return docs.join(repeated, docs[doc_id].cast("long") == repeated["doc_id"], "left_anti")
