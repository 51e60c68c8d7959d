"""Reports for planning: weekly totals, what moves demand, and weather still missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

DRIVERS = ("weather_code", "is_holiday", "is_local_event")


def weekly_item_sales(table: DataFrame) -> DataFrame:
    """Quantity per ISO week, item and variation, with the week's holiday and event days.

    The variation's name is the latest one of the week. Holiday and event days count for
    the whole week, whichever item was sold on them.
    """
    day = F.col("sale_day_manual")
    sales = table.withColumn("week_start", F.date_sub(day, F.weekday(day)))
    days = sales.groupBy("week_start").agg(
        F.count_distinct(F.when(F.col("is_holiday") == 1, day)).alias("holiday_days"),
        F.count_distinct(F.when(F.col("is_local_event") == 1, day)).alias("event_days"))
    named = F.when(F.col("item_variation_name").isNotNull(), day)
    items = sales.groupBy("week_start", "item_name", "variation_id").agg(
        F.max_by("item_variation_name", named).alias("item_variation_name"),
        F.sum(F.col("quantity").cast("long")).alias("quantity"))
    # One row per week, so this side is bounded by the calendar.
    return items.join(F.broadcast(days), "week_start").select(
        F.year(F.date_add("week_start", 3)).alias("iso_year"), F.weekofyear("week_start").alias("iso_week"),
        "week_start", "item_name", "variation_id", "item_variation_name", "quantity", "holiday_days", "event_days")


def demand_drivers(table: DataFrame) -> DataFrame:
    """Sales per category and value of each driver, against the items' mean quantities."""
    key = ["item_name", "variation_id"]
    quantity = F.col("quantity").cast("long")
    usual = table.groupBy(*key).agg((F.sum(quantity) / F.count("*")).alias("usual"))
    # Rows are first summed by item and driver values, so a hot item joins as few rows.
    sums = table.groupBy("category_name", *key, *DRIVERS).agg(F.count("*").alias("n"), F.sum(quantity).alias("quantity"))
    values = F.explode(F.array(*[F.struct(F.lit(d).alias("driver"), F.col(d).cast("int").alias("value")) for d in DRIVERS]))
    total = F.sum(F.col("usual") * F.col("n"))
    return (sums.join(usual, key).select("category_name", "n", "quantity", "usual", values.alias("by"))
            .filter("by.value IS NOT NULL").groupBy("category_name", "by.driver", "by.value")
            .agg(F.sum("n").alias("n_rows"), F.sum("quantity").alias("quantity"), total.alias("expected"))
            .select("category_name", "driver", "value", "n_rows", "quantity",
                    F.when(F.abs("expected") > 1e-9, F.col("quantity") / F.col("expected")).alias("demand_index")))


def weather_coverage(file_days: DataFrame, files: DataFrame, file_weather: DataFrame, failed: DataFrame) -> DataFrame:
    """Share of each upload's sale days that received weather, and the failed requests of
    its run that left days without it.

    ``file_days`` and ``file_weather`` hold ``file_id`` and ``day``; ``failed`` has the run's
    ``job_id`` and the range requested.
    """
    runs = files.filter("job_id IS NOT NULL").select("file_id", "job_id")
    days = (file_days.distinct().join(runs, "file_id")
            .join(file_weather.select("file_id", "day", F.lit(1).alias("got")).distinct(), ["file_id", "day"], "left"))
    shares = days.groupBy("file_id", "job_id").agg(F.count("*").alias("sale_days"), F.count("got").alias("weather_days"))
    ranges = failed.select("job_id", F.struct("start_date", "end_date").alias("range"))
    missed = (days.filter("got IS NULL").join(ranges, "job_id").filter("day BETWEEN range.start_date AND range.end_date")
              .groupBy("file_id").agg(F.array_sort(F.collect_set("range")).alias("ranges")))
    none = F.array().cast("array<struct<start_date: date, end_date: date>>")
    return shares.join(missed, "file_id", "left").select(
        "file_id", "job_id", "sale_days", "weather_days", (F.col("weather_days") / F.col("sale_days")).alias("share"),
        F.coalesce("ranges", none).alias("failed_ranges"))


# Weekly totals per item and variation (DuckDB dialect).
WEEKLY_ITEM_SALES_SQL = """
WITH s AS (SELECT *, CAST(date_trunc('week', sale_day_manual) AS DATE) AS week_start FROM daily_items_sale),
d AS (SELECT week_start,
        count(DISTINCT sale_day_manual) FILTER (WHERE is_holiday = 1) AS holiday_days,
        count(DISTINCT sale_day_manual) FILTER (WHERE is_local_event = 1) AS event_days
      FROM s GROUP BY week_start)
SELECT CAST(isoyear(week_start) AS INTEGER) AS iso_year, CAST(weekofyear(week_start) AS INTEGER) AS iso_week,
  week_start, item_name, variation_id,
  arg_max(item_variation_name, sale_day_manual) FILTER (WHERE item_variation_name IS NOT NULL) AS item_variation_name,
  CAST(sum(quantity) AS BIGINT) AS quantity, any_value(holiday_days) AS holiday_days, any_value(event_days) AS event_days
FROM s JOIN d USING (week_start) GROUP BY week_start, item_name, variation_id
"""

# Sales by driver value against the items' usual sales (DuckDB dialect).
DEMAND_DRIVERS_SQL = """
WITH u AS (SELECT *, avg(quantity) OVER (PARTITION BY item_name, variation_id) AS usual FROM daily_items_sale),
v AS (SELECT category_name, 'weather_code' AS driver, weather_code AS value, quantity, usual FROM u
      UNION ALL SELECT category_name, 'is_holiday', is_holiday, quantity, usual FROM u
      UNION ALL SELECT category_name, 'is_local_event', is_local_event, quantity, usual FROM u)
SELECT category_name, driver, CAST(value AS INTEGER) AS value, count(*) AS n_rows,
  CAST(sum(quantity) AS BIGINT) AS quantity,
  CASE WHEN abs(sum(usual)) > 1e-9 THEN sum(quantity) / sum(usual) END AS demand_index
FROM v WHERE value IS NOT NULL GROUP BY category_name, driver, value
"""
