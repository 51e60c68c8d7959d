"""Access to the service's tables stored as Parquet in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The service's own tables.
SERVICE_TABLES = (
    "upload_files",
    "upload_lines",
    "weather_fetches",
    "run_events",
    "daily_items_sale",
    "holiday_days",
    "area_events",
)


class TableSet:
    """Lazily read ``<folder>/<name>.parquet`` tables; each read is a plain Parquet scan,
    so column pruning and filter pushdown reach the files."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in SERVICE_TABLES:
            return self.read(name)
        raise AttributeError(name)
