"""Joins of large row sets with per-key lookup tables, guarded against skew.

A lookup table with one row per file (or per upload) is small next to the lines it
annotates, but it still grows with the number of files. It is broadcast only after
counting it against a row bound; above the bound the join shuffles both sides with a
salt, so that a file holding a large share of all lines is spread over many tasks
instead of landing in one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

# Largest lookup table broadcast to every executor (rows of a few small columns).
BROADCAST_MAX_ROWS = 2_000_000

# Number of salt values a large-side key is spread over in a shuffle join.
SALT_BUCKETS = 64


def materialize(df: DataFrame) -> DataFrame:
    """Write a small intermediate table to the shared checkpoint folder and read it
    back: computed once, reused by later plans, and safe from lost executors."""
    from ..session import shared_dir

    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def join_lookup(big: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner",
                spread: str | None = None, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join ``big`` with ``lookup`` (at most one row per key of ``on``).

    The lookup side is counted: at most ``max_rows`` rows are broadcast; beyond that both
    sides shuffle on the key plus a salt taken from column ``spread`` of ``big`` (the
    lookup rows are repeated once per salt value), so hot keys are split.
    """
    on = list(on)
    if lookup.count() <= max_rows:
        return big.join(F.broadcast(lookup), on, how)
    if spread is None:
        return big.join(lookup, on, how)
    salted = big.withColumn("__salt", F.pmod(F.xxhash64(F.col(spread)), F.lit(SALT_BUCKETS)))
    copies = lookup.withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1))))
    return salted.join(copies, on + ["__salt"], how).drop("__salt")
