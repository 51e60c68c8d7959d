"""One spelling for each item in the fact table, so that its history isn't split."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ..functions.text import clean_header
from ..operators.joins import join_lookup, materialize
from ..schema import SALE_KEY
from ..session import ship_package
from ..sources.fact_table import create_sales_table, read_stored, write_sales_table
from .ingest import UploadBatch, prepare_uploads
from .upsert import latest_by_key, merge_keys, split_by_months, touched_months, upload_order


def spellings(names: DataFrame) -> DataFrame:
    """``item_name`` and ``spelling`` for each name in ``names`` that is to be written otherwise.

    Names that differ only in case, white space or the way their letters are encoded mean one
    item. It takes the name on most rows; of equally frequent ones the first by code point.
    """
    ship_package(names.sparkSession)
    counted = names.filter("item_name IS NOT NULL").groupBy("item_name").count()
    named = materialize(counted.withColumn("item", clean_header(F.col("item_name"))))
    best = named.groupBy("item").agg(F.min(F.struct((-F.col("count")).alias("rank"), "item_name")).alias("best"))
    return (named.join(best, "item").filter(F.col("item_name") != F.col("best.item_name"))
            .select("item_name", F.col("best.item_name").alias("spelling")))


def _respelled(rows: DataFrame, changes: DataFrame, spread: str) -> DataFrame:
    """``rows`` under their new names, with the old one in ``old_name`` where it changed."""
    found = join_lookup(rows, changes, ["item_name"], "left", spread=spread)
    return (found.withColumn("old_name", F.when(F.col("spelling").isNotNull(), F.col("item_name")))
            .withColumn("item_name", F.coalesce("spelling", "item_name")).drop("spelling"))


def unify_item_names(spark: SparkSession, table_path: str, files: DataFrame, lines: DataFrame,
                     keep_displaced: Callable[[DataFrame], None]) -> UploadBatch:
    """Merge the accepted uploads into the table at ``table_path``, every item in one spelling.

    Rows of a file that now share a sale key count as one, the last line winning. Of such table
    rows the one stays that already had the spelling, or else the one whose old name comes first;
    ``keep_displaced`` gets the others, with their ``old_name``, before the table is written. Only
    months with uploaded or respelled rows are written. The same uploads again change nothing.
    """
    create_sales_table(spark, table_path)
    batch = prepare_uploads(files, lines)
    table = read_stored(spark, table_path)
    changes = materialize(spellings(table.select("item_name").unionByName(batch.sales.select("item_name"))))

    values = [c for c in batch.sales.columns if c not in ("file_id", *SALE_KEY)]
    sales = (_respelled(batch.sales, changes, "line_no").groupBy("file_id", *SALE_KEY)
             .agg(F.max_by(F.struct(*values), "line_no").alias("last")).select("file_id", *SALE_KEY, "last.*"))
    respelled = join_lookup(table.select("item_name", "sale_day_manual"), changes, ["item_name"], "left_semi", spread="sale_day_manual")
    inside, _ = split_by_months(table, touched_months(sales.select("sale_day_manual").unionByName(respelled.select("sale_day_manual"))))

    # Few rows share a key: one for each spelling of an item.
    same_key = Window.partitionBy(*SALE_KEY).orderBy(F.col("old_name").asc_nulls_first())
    rows = _respelled(inside, changes, "sale_day_manual").withColumn("place", F.rank().over(same_key))
    keep_displaced(rows.filter("place > 1").select(*SALE_KEY, *[c for c in rows.columns if c not in (*SALE_KEY, "place", "_born", "_version")]))
    kept = rows.filter("place = 1").drop("place", "old_name")
    write_sales_table(merge_keys(kept, latest_by_key(sales, upload_order(files))), table_path)
    return batch
