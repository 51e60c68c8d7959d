"""SimHash fingerprints of documents, and a search for all within a Hamming radius.

Each pair of neighbouring words is hashed to as many bits as the fingerprint has; every
bit of the hash votes for or against that bit, weighted by how often the pair occurs.
Fingerprints within a radius differ in few bits in at least one block, so looking up each
block of a query with up to so many bits flipped finds all of them.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from .frames import add_columns, raw_texts
from .shingles import mix, shingle_hashes, word_hashes

BITS = 128
# The search's radius, which nearly all texts with four fifths of their five-word runs in
# common lie within, and the blocks a fingerprint is cut into: if at most 20 bits differ, at
# most 2 do in one of 8 blocks.
RADIUS, BLOCKS = 20, 8
# Words in a term, and terms voting at a time (bounds memory for very long texts).
TERM_WORDS, TERMS_AT_ONCE = 2, 1 << 15


def simhash(raw: bytes) -> bytes:
    """The fingerprint of a text: 16 bytes. An empty text has only zeros; so has a bit
    whose votes are equal."""
    terms, counts = np.unique(shingle_hashes(word_hashes(raw), TERM_WORDS), return_counts=True)
    weights = (1 + np.log(counts)).astype(np.float32)
    votes = np.zeros(BITS)
    for at in range(0, len(terms), TERMS_AT_ONCE):
        some = terms[at:at + TERMS_AT_ONCE]
        halves = np.stack([some, mix(some ^ np.uint64(0x5851F42D4C957F2D))], axis=1)
        bits = np.unpackbits(halves.astype(">u8").view(np.uint8), axis=1)
        weight = weights[at:at + TERMS_AT_ONCE]
        votes += 2.0 * (weight @ bits.astype(np.float32)) - float(weight.sum())
    return np.packbits(votes > 1e-3).tobytes()


def add_fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of column ``text`` to every row: 32 hexadecimal digits. Equal
    texts have equal fingerprints; a null text has that of an empty one."""
    return add_columns(docs, text, f"`{name}` string", lambda: lambda column: [[simhash(raw).hex() for raw in raw_texts(column)]])


def distance(a: Column, b: Column) -> Column:
    """Number of bits in which two fingerprints differ."""
    def part(fingerprint: Column, at: int) -> Column:
        return F.conv(F.substring(fingerprint, 1 + at, 8), 16, 10).cast("long")

    return reduce(add, [F.bit_count(part(a, at).bitwiseXOR(part(b, at))) for at in range(0, BITS // 4, 8)])


def likeness(a: Column, b: Column) -> Column:
    """The cosine between two texts' terms as their fingerprints estimate it, 0 to 1."""
    return F.when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), F.cos(F.lit(np.pi) * distance(a, b) / BITS)))


def count_within(docs: DataFrame, queries: DataFrame, radius: int = RADIUS, blocks: int = BLOCKS,
                 fingerprint: str = "fingerprint") -> DataFrame:
    """For each different fingerprint of ``queries``: ``fingerprint`` and ``n_near``, the
    number of rows of ``docs`` whose fingerprint differs in at most ``radius`` bits.

    Every row is found. Rows with equal fingerprints are counted first, so copies cost
    nothing more; null fingerprints are left out. Only queries are looked up with flipped
    bits, so they should be much fewer than the rows.
    """
    digits, flips = BITS // 4 // blocks, radius // blocks
    if digits * blocks * 4 != BITS or digits > 8:
        raise ValueError("blocks must divide the fingerprint into at most 32 bits each")
    masks = [sum(1 << bit for bit in bits) for n in range(flips + 1) for bits in combinations(range(4 * digits), n)]
    width, each = 4 * digits, blocks // 2

    def cut(rows: DataFrame, name: str, *others: str) -> DataFrame:
        """Each fingerprint as two 64-bit numbers, once for each block's number and key."""
        key = F.posexplode(F.array(*[F.conv(F.substring(name, 1 + digits * b, digits), 16, 10).cast("long") for b in range(blocks)]))
        left, right = (F.conv(F.substring(name, at, 16), 16, -10).cast("long") for at in (1, 17))
        return rows.select(*others, left.alias(f"{name}_left"), right.alias(f"{name}_right"), key.alias("block", "key"))

    held = docs.groupBy(F.col(fingerprint).alias("held")).agg(F.count("*").alias("n")).filter("held IS NOT NULL")
    asked = queries.select(F.col(fingerprint).alias("asked")).filter("asked IS NOT NULL").distinct()
    held, asked = cut(held, "held", "n"), cut(asked, "asked")
    asked = asked.withColumn("mask", F.explode(F.lit(masks).cast("array<bigint>"))).withColumn("key", F.col("key").bitwiseXOR(F.col("mask"))).drop("mask")
    differ = [F.col(f"held_{side}").bitwiseXOR(F.col(f"asked_{side}")) for side in ("left", "right")]
    apart = [F.bit_count(F.shiftrightunsigned(differ[b // each], 64 - width * (b % each + 1)).bitwiseAND(F.lit((1 << width) - 1))) for b in range(blocks)]
    # A pair that several blocks lead to counts in the first of them.
    first = F.coalesce(*[F.when(bits <= flips, b) for b, bits in enumerate(apart)])
    # Spark takes the queries for as small as they were before the masks, and would broadcast them.
    near = (held.join(asked.hint("merge"), ["block", "key"]).filter((F.bit_count(differ[0]) + F.bit_count(differ[1]) <= radius) & (first == F.col("block")))
            .groupBy("asked_left", "asked_right").agg(F.sum("n").alias("n_near")))
    return near.select(F.lower(F.concat(*[F.lpad(F.hex(f"asked_{side}"), 16, "0") for side in ("left", "right")])).alias("fingerprint"), "n_near")
