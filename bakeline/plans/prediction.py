"""The input of a prediction: past sales and the days to come, each with what was known before."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from ..functions.dates import sunday_first_weekday
from ..operators.calendars import HOLIDAY_CALENDAR_SQL, day_flags, holiday_calendar
from ..schema import DEFAULT_EVENT_AREA, WEATHER_COLUMNS

PAIR = ("item_name", "variation_id")
# Days before a row whose quantities give its recent mean, and the mean of its weekday.
RECENT_DAYS, WEEKDAY_DAYS = 28, 56


def coming_rows(table: DataFrame, holiday_days: DataFrame | None, area_events: DataFrame | None,
                area: str = DEFAULT_EVENT_AREA, days: int = 14) -> DataFrame:
    """A row with calendar flags, but no quantity and no weather, for every item and variation of
    the table on each of the ``days`` days after its latest one. An empty table has none."""
    spark, last = table.sparkSession, table.agg(F.max("sale_day_manual")).first()[0]
    if last is None:
        return table.select("sale_day_manual", *PAIR, "is_holiday", "is_local_event").limit(0)
    coming = spark.createDataFrame([(last + dt.timedelta(days=i + 1),) for i in range(days)], "day date")
    flags = day_flags(coming, holiday_calendar(holiday_days, spark, ()), area_events, area, every_year=True)
    each = F.array(*[F.struct(F.lit(r.day).alias("sale_day_manual"), F.lit(r.is_holiday).cast("smallint").alias("is_holiday"),
                              F.lit(r.is_local_event).cast("smallint").alias("is_local_event")) for r in flags.collect()])
    return table.select(*PAIR).distinct().select(*PAIR, F.explode(each).alias("on")).select(*PAIR, "on.*")


def prediction_input(table: DataFrame, holiday_days: DataFrame | None, area_events: DataFrame | None,
                     area: str = DEFAULT_EVENT_AREA, days: int = 14) -> DataFrame:
    """The table's rows and :func:`coming_rows`, with their weekday and the recent sales of the same
    item and variation.

    ``last_quantity`` and ``days_since_last`` tell of the latest earlier day with a row,
    ``mean_28_days`` of the 28 calendar days before and ``mean_weekday`` of the same weekday in the
    56 days before. Days without a row don't count as zero; where there is no such row, the value
    is NULL. The row's own day and later ones never count, so a model may learn from past rows
    what it will know about coming ones. Rows without a day have no recent sales.
    """
    coming = coming_rows(table, holiday_days, area_events, area, days)
    known = ["sale_day_manual", *PAIR, "quantity", *WEATHER_COLUMNS, "is_holiday", "is_local_event"]
    rows = (table.select(*known, F.struct("sale_day_manual", "quantity").alias("sold"))
            .unionByName(coming, allowMissingColumns=True)
            .withColumn("sale_dow", sunday_first_weekday(F.col("sale_day_manual")))
            .withColumn("at", F.unix_date("sale_day_manual")))
    # An item and variation has about one row a day, so these windows stay small. Both use one shuffle.
    before = Window.partitionBy(*PAIR).orderBy("at")
    on_weekday = Window.partitionBy(*PAIR, "sale_dow").orderBy("at")
    last = F.last("sold", ignorenulls=True).over(before.rangeBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumns({"last": last, "recent": F.avg("quantity").over(before.rangeBetween(-RECENT_DAYS, -1))})
    rows = rows.withColumn("weekday", F.avg("quantity").over(on_weekday.rangeBetween(-WEEKDAY_DAYS, -1)))
    dated = F.col("at").isNotNull()
    return rows.select(
        "sale_day_manual", *PAIR, "quantity", "sale_dow", *WEATHER_COLUMNS, "is_holiday", "is_local_event",
        F.when(dated, F.col("last.quantity")).alias("last_quantity"),
        F.date_diff("sale_day_manual", "last.sale_day_manual").alias("days_since_last"),
        F.when(dated, F.col("recent")).alias("mean_28_days"), F.when(dated, F.col("weekday")).alias("mean_weekday"))


# The same rows as plain SQL (DuckDB dialect).
PREDICTION_INPUT_SQL = f"""
WITH calendar AS ({HOLIDAY_CALENDAR_SQL}),
coming AS (
  SELECT CAST(d AS DATE) AS day FROM (
    SELECT unnest(generate_series(max(sale_day_manual) + INTERVAL 1 DAY, max(sale_day_manual) + INTERVAL 14 DAY, INTERVAL 1 DAY)) AS d
    FROM daily_items_sale)),
pairs AS (SELECT DISTINCT item_name, variation_id FROM daily_items_sale),
r AS (
  SELECT sale_day_manual, item_name, variation_id, quantity, weather_code, temperature, humidity, precipitation, is_holiday, is_local_event
  FROM daily_items_sale
  UNION ALL
  SELECT day, item_name, variation_id, NULL, NULL, NULL, NULL, NULL,
    CAST(day IN (SELECT day FROM calendar) AS SMALLINT),
    CAST(day IN (SELECT day FROM area_events WHERE day IS NOT NULL AND lower(trim(area, ' \t\n\r')) = lower('{DEFAULT_EVENT_AREA}')) AS SMALLINT)
  FROM coming, pairs),
past AS (
  SELECT r.sale_day_manual AS day, r.item_name, r.variation_id,
    max(s.sale_day_manual) AS last_day, arg_max(s.quantity, s.sale_day_manual) AS last_quantity,
    avg(s.quantity) FILTER (r.sale_day_manual - s.sale_day_manual <= 28) AS mean_28_days,
    avg(s.quantity) FILTER (r.sale_day_manual - s.sale_day_manual IN (7, 14, 21, 28, 35, 42, 49, 56)) AS mean_weekday
  FROM (SELECT DISTINCT sale_day_manual, item_name, variation_id FROM r) r
  JOIN daily_items_sale s ON s.item_name = r.item_name AND s.variation_id = r.variation_id AND s.sale_day_manual < r.sale_day_manual
  GROUP BY ALL)
SELECT r.sale_day_manual, r.item_name, r.variation_id, r.quantity, CAST(dayofweek(r.sale_day_manual) AS SMALLINT) AS sale_dow,
  r.weather_code, r.temperature, r.humidity, r.precipitation, r.is_holiday, r.is_local_event,
  p.last_quantity, r.sale_day_manual - p.last_day AS days_since_last, p.mean_28_days, p.mean_weekday
FROM r LEFT JOIN past p ON p.day = r.sale_day_manual AND p.item_name = r.item_name AND p.variation_id = r.variation_id
"""
