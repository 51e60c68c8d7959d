"""Uploaded quantities to look at before they reach a forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..functions.numbers import is_number
from ..operators import conform
from ..operators.joins import join_lookup, materialize

ITEM = ("item_name", "variation_id")
# How many distances between the quartiles a quantity may lie outside them, and the table rows
# that an item and variation needs for its quartiles to mean anything.
REACH, LEAST_ROWS = 3.0, 30


def usual_quantities(table: DataFrame) -> DataFrame:
    """``low`` and ``high``, between which quantities of an item and variation usually lie: its
    quartiles (exact, interpolated) widened by ``REACH`` times the distance between them. Items
    with fewer than ``LEAST_ROWS`` quantities are left out.

    Spark counts equal quantities before the shuffle, so an item on very many rows stays small.
    """
    quartiles = F.percentile("quantity", F.array(F.lit(0.25), F.lit(0.75)))
    bounds = table.groupBy(*ITEM).agg(F.count("quantity").alias("n"), quartiles.alias("q")).filter(F.col("n") >= LEAST_ROWS)
    spread = REACH * (F.col("q")[1] - F.col("q")[0])
    return bounds.select(*ITEM, (F.col("q")[0] - spread).alias("low"), (F.col("q")[1] + spread).alias("high"))


def suspect_quantities(files: DataFrame, lines: DataFrame, table: DataFrame) -> DataFrame:
    """The clean sale rows of accepted uploads whose quantity cell ``raw`` held no number, so that 0
    was loaded (``reason`` 'no_number'), or whose quantity is outside the usual bounds of its
    item and variation ('unusual'). ``low`` and ``high`` are NULL for items without bounds.
    """
    layouts = materialize(conform.file_layouts(files, lines))
    keyed = materialize(conform.keyed_lines(conform.line_cells(files, lines, layouts=layouts)))
    sales = conform.parse_sales(files, lines, layouts=layouts, keyed=keyed, keep_raw=True)
    rows = join_lookup(sales, usual_quantities(table), ITEM, "left", spread="line_no")
    reason = (F.when(~is_number(F.col("raw")), "no_number")
              .when((F.col("quantity") < F.col("low")) | (F.col("quantity") > F.col("high")), "unusual"))
    return rows.withColumn("reason", reason).filter("reason IS NOT NULL").select(
        "file_id", "line_no", "sale_day_manual", *ITEM, "raw", "quantity", "reason", "low", "high")
