"""A keyed table kept current in place: rows are merged by key, bucket by bucket."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..sources.fact_table import table_exists

# Number of hash buckets the table is partitioned into; an update rewrites only the
# buckets holding changed keys.
BUCKETS = 16


def bucket_of(key: str) -> F.Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(BUCKETS)).cast("int")


def merge_rows(spark: SparkSession, path: str, rows: DataFrame, key: str, merged: Sequence[Column]) -> None:
    """Merge ``rows`` into the table at ``path``: rows with the same ``key`` are aggregated by
    ``merged``. Only buckets with such keys are read and rewritten; old files are replaced when
    the new ones are complete."""
    new = rows.withColumn("bucket", bucket_of(key)).checkpoint(eager=True)
    if table_exists(spark, path):
        touched = [r.bucket for r in new.select("bucket").distinct().collect()]
        new = spark.read.schema(new.schema).parquet(path).filter(F.col("bucket").isin(touched)).unionByName(new)
    (new.groupBy(key, "bucket").agg(*merged).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(path))
