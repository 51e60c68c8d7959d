"""Read-only reports over uploads and the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..functions.dates import monday_first_weekday, sunday_first_weekday
from ..schema import SALE_KEY, WEATHER_COLUMNS
from ..operators.joins import join_lookup
from .upsert import upload_order


def item_day_weather(sales: DataFrame, files: DataFrame, daily: DataFrame) -> DataFrame:
    """How many of each item sold each day, and the weather: per sale key, the quantity
    of the last upload (arrival order) that has it, with the day's weather (NULL when
    the day has none)."""
    s = join_lookup(sales, upload_order(files).select("file_id", "ver"), ["file_id"],
                    spread="item_name")
    latest = s.groupBy(*SALE_KEY).agg(F.max_by(F.col("quantity"), F.col("ver")).alias("quantity"))
    w = daily.select(F.col("day").alias("sale_day_manual"), *WEATHER_COLUMNS)
    return latest.join(F.broadcast(w), "sale_day_manual", "left").select(
        *SALE_KEY, "quantity", *WEATHER_COLUMNS)


def date_span(sales: DataFrame) -> DataFrame:
    """Per upload with rows: first and last day, number of distinct days and the
    calendar years touched, ascending."""
    days = sales.select("file_id", "sale_day_manual").distinct()
    return days.groupBy("file_id").agg(
        F.min("sale_day_manual").alias("first_day"),
        F.max("sale_day_manual").alias("last_day"),
        F.count(F.lit(1)).alias("n_days"),
        F.array_sort(F.collect_set(F.year("sale_day_manual"))).alias("years"))


def sale_dow(table: DataFrame) -> DataFrame:
    """Both weekday numberings of each distinct sale day: Sunday first for the fact
    table, Monday first for staging."""
    days = table.select("sale_day_manual").filter(F.col("sale_day_manual").isNotNull()).distinct()
    return days.select("sale_day_manual",
                       sunday_first_weekday(F.col("sale_day_manual")).alias("sale_dow"),
                       monday_first_weekday(F.col("sale_day_manual")).alias("staging_dow"))


# Both weekday numberings of each sale day (DuckDB dialect).
SALE_DOW_SQL = """
SELECT DISTINCT sale_day_manual, CAST(dayofweek(sale_day_manual) AS SMALLINT) AS sale_dow,
  CAST(isodow(sale_day_manual) - 1 AS SMALLINT) AS staging_dow
FROM daily_items_sale WHERE sale_day_manual IS NOT NULL
"""
