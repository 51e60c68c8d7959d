"""Forecast the demand of coming days, for which the fact table has no rows yet.

An item's level is the mean of its past quantities, in which older days count less. Weekdays
and public holidays change it by a factor; both lean towards no change where there are few
rows. The table is read once and reduced to a few rows for each item before anything else.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from ..functions.dates import sunday_first_weekday
from ..operators.calendars import day_flags, holiday_calendar

ITEM = ("item_name", "variation_id")
# Days after which a past quantity counts half, and days whose quantities bound the forecast.
HALF_LIFE_DAYS, BOUND_DAYS = 90.0, 365
# Weight of "as usual" beside the rows of one weekday, and beside all rows on holidays.
WEEKDAY_PRIOR, HOLIDAY_PRIOR = 3.0, 50.0


def demand_outlook(table: DataFrame, days: int = 14) -> DataFrame:
    """``sale_day``, ``item_name``, ``variation_id`` and ``forecast`` for each of the ``days`` days
    after the latest one in the table, and each item and variation ever sold.

    The forecast is the quantity if the item is sold that day: days without a row don't count as
    zero. It stays between the smallest and the largest quantity of the item's last
    ``BOUND_DAYS`` days, or of all its days if it wasn't sold in these. Negative quantities count
    as 0. An empty table has no forecast.
    """
    last = table.agg(F.max("sale_day_manual")).first()[0]
    coming = table.sparkSession.createDataFrame([(last + dt.timedelta(days=i + 1),) for i in range(days)] if last else [], "day date")
    coming = day_flags(coming, holiday_calendar(None, table.sparkSession, ()), None, every_year=True)

    age = F.date_diff(F.lit(last), "sale_day_manual")
    sold = F.greatest(F.coalesce("quantity", F.lit(0)), F.lit(0)).cast("double")
    # The cap on the age only keeps weights above zero, after a century.
    weight = F.pow(F.lit(2.0), -F.least(age / HALF_LIFE_DAYS, F.lit(400.0)))
    recent = F.when(age < BOUND_DAYS, sold)
    cells = table.filter("sale_day_manual IS NOT NULL").groupBy(
        *ITEM, sunday_first_weekday(F.col("sale_day_manual")).alias("dow"), (F.coalesce("is_holiday", F.lit(0)) == 1).alias("holiday")).agg(
        F.sum(weight).alias("w"), F.sum(weight * sold).alias("wq"), F.count("*").alias("n"), F.min(sold).alias("low"), F.max(sold).alias("high"),
        F.min(recent).alias("recent_low"), F.max(recent).alias("recent_high")).checkpoint(eager=True)

    items = cells.groupBy(*ITEM).agg(
        (F.sum("wq") / F.sum("w")).alias("level"), F.sum("n").alias("rows"), F.sum("w").alias("weight"),
        F.coalesce(F.min("recent_low"), F.min("low")).alias("low"), F.coalesce(F.max("recent_high"), F.max("high")).alias("high"))
    weekdays = cells.groupBy(*ITEM, "dow").agg(F.sum("wq").alias("wq"), F.sum("w").alias("w")).join(items, list(ITEM))
    # Weights are scaled so that an item's add up to its number of rows.
    scale = F.col("rows") / F.col("weight")
    by_weekday = weekdays.select(*ITEM, "dow", ((F.col("wq") * scale + WEEKDAY_PRIOR * F.col("level")) / (F.col("w") * scale + WEEKDAY_PRIOR)).alias("usual"))
    on_holidays = (cells.filter("holiday").join(by_weekday, [*ITEM, "dow"])
                   .agg(F.sum("wq").alias("wq"), F.sum(F.col("w") * F.col("usual")).alias("usual"), F.sum("w").alias("w")).first())
    factor = 1.0
    if on_holidays.usual:
        prior = HOLIDAY_PRIOR * on_holidays.usual / on_holidays.w
        factor = (on_holidays.wq + prior) / (on_holidays.usual + prior)

    each_day = coming.select("day", sunday_first_weekday(F.col("day")).alias("dow"), F.when(F.col("is_holiday") == 1, factor).otherwise(1.0).alias("factor"))
    listed = each_day.agg(F.collect_list(F.struct("day", "dow", "factor")).alias("days")).first().days
    literal = F.array(*[F.struct(F.lit(d.day).alias("day"), F.lit(d.dow).alias("dow"), F.lit(d.factor).alias("factor")) for d in listed])
    if not listed:
        return items.select(F.lit(None).cast("date").alias("sale_day"), *ITEM, F.col("level").alias("forecast")).limit(0)
    rows = items.select(*ITEM, "level", "low", "high", F.explode(literal).alias("on")).select(*ITEM, "level", "low", "high", "on.*")
    expected = F.coalesce("usual", "level") * F.col("factor")
    return rows.join(by_weekday, [*ITEM, "dow"], "left").select(
        F.col("day").alias("sale_day"), *ITEM, F.least(F.greatest(expected, F.col("low")), F.col("high")).alias("forecast"))
