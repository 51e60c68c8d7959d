"""Column updates keyed by day, the shape every enrichment step takes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F


def set_by_day(table: DataFrame, values: DataFrame, columns: Sequence[str],
               day_col: str = "sale_day_manual") -> DataFrame:
    """Rows on a day present in ``values`` (columns ``day`` and ``columns``) take those
    values, NULLs included; rows on other days keep theirs. No row is added or lost.

    ``values`` holds at most one row per calendar day, so its size is bounded by the
    calendar span rather than the data volume; it is broadcast and the fact table is
    never shuffled for the update.
    """
    v = values.select(F.col("day").alias("__day"), F.lit(True).alias("__hit"),
                      *[F.col(c).alias(f"__new_{c}") for c in columns])
    joined = table.join(F.broadcast(v), table[day_col] == v["__day"], "left")
    hit = F.col("__hit").isNotNull()
    out = []
    for name in table.columns:
        if name in columns:
            out.append(F.when(hit, F.col(f"__new_{name}")).otherwise(F.col(name)).alias(name))
        else:
            out.append(F.col(name))
    return joined.select(*out)
