"""What each upload changed in the fact table, told apart from files sent again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ..operators.joins import join_lookup
from ..schema import SALE_KEY
from .upsert import upload_order

_VALUES = ("item_variation_name", "category_name", "quantity")


def upload_changes(table: DataFrame, files: DataFrame, validation: DataFrame, sales: DataFrame) -> DataFrame:
    """One row for each accepted upload: ``new_rows``, ``changed_rows``, ``same_rows`` and
    ``quantity_change``.

    Uploads apply in the order of their arrival, and each is compared with the table as the
    earlier ones left it. That is the row before it in the history of its sale key, which begins
    with the table's own row, so all uploads are compared at once. A key's history has at most
    one row for each upload and is never held in memory as a whole.
    """
    ver = upload_order(files).select("file_id", "ver")
    uploaded = join_lookup(sales, ver, ["file_id"], spread="item_name").select(*SALE_KEY, "file_id", "ver", F.struct(*_VALUES).alias("held"))
    own = table.dropDuplicates(list(SALE_KEY)).select(
        *SALE_KEY, F.lit(None).cast("long").alias("file_id"), F.lit(None).cast(uploaded.schema["ver"].dataType).alias("ver"), F.struct(*_VALUES).alias("held"))
    history = Window.partitionBy(*SALE_KEY).orderBy(F.col("ver").asc_nulls_first())
    steps = own.unionByName(uploaded).withColumn("before", F.lag("held").over(history)).filter("file_id IS NOT NULL")
    new = F.col("before").isNull()
    same = ~new & F.col("held").eqNullSafe(F.col("before"))
    counts = steps.groupBy("file_id").agg(
        F.count_if(new).alias("new_rows"), F.count_if(~new & ~same).alias("changed_rows"), F.count_if(same).alias("same_rows"),
        F.sum(F.col("held.quantity").cast("long") - F.coalesce("before.quantity", F.lit(0))).alias("quantity_change"))
    return validation.filter("accepted").select("file_id").join(counts, "file_id", "left").fillna(0)
