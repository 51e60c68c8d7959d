"""Item demand forecast from the enriched sales table.

A multiplicative model fitted with aggregations only, so it trains on the whole table
in a few shuffles of pre-aggregated rows (factors left out by validation count as 1):

    forecast = item level × weekday factor × holiday factor × event factor
               × rain factor × temperature factor

The item level is the mean quantity of an (item, variation id) in the training days;
the weekday factor is the item's weekday mean over its level, shrunk toward 1 when
the item has few sales on that weekday; calendar and weather factors are shared by all
items: the mean ratio of actual to predicted quantity under each condition. Days
after ``cutoff`` are held out to measure accuracy.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, functions as F

from ..functions.dates import sunday_first_weekday

ITEM = ("item_name", "variation_id")

# Pseudo-count pulling a weekday factor toward 1 for items with few sales that weekday.
WEEKDAY_SHRINK = 3.0

# Precipitation (mm per day) from which a day counts as rainy.
RAIN_MM = 1.0

# Temperature bands (°C) of the temperature factor: below 15, 15 to 25, above 25.
TEMPERATURE_BANDS = (15.0, 25.0)

DEFAULT_HOLDOUT_DAYS = 28


def _conditions(df: DataFrame) -> DataFrame:
    temp = F.col("temperature").cast("double")
    band = (F.when(temp.isNull(), F.lit("unknown"))
            .when(temp < TEMPERATURE_BANDS[0], F.lit("cool"))
            .when(temp <= TEMPERATURE_BANDS[1], F.lit("mild"))
            .otherwise(F.lit("warm")))
    rain = (F.when(F.col("precipitation").isNull(), F.lit("unknown"))
            .when(F.col("precipitation") >= RAIN_MM, F.lit("rain")).otherwise(F.lit("dry")))
    return df.withColumns({
        "dow": sunday_first_weekday(F.col("sale_day_manual")),
        "holiday": F.coalesce(F.col("is_holiday"), F.lit(0)).cast("int"),
        "event": F.coalesce(F.col("is_local_event"), F.lit(0)).cast("int"),
        "rain": rain, "temp_band": band,
    })


def _base(df: DataFrame, levels: DataFrame, weekdays: DataFrame) -> DataFrame:
    """Rows with the level of their item and variation; a new variation takes its item's level,
    a new item that of all items."""
    items = levels.groupBy("item_name").agg((F.sum("total") / F.sum("rows")).alias("item_level"))
    any_level = levels.agg(F.sum("total") / F.sum("rows")).first()[0]
    out = (df.join(levels.select(*ITEM, "level"), list(ITEM), "left").join(weekdays, [*ITEM, "dow"], "left")
           .join(items, "item_name", "left"))
    return out.withColumn("base", F.coalesce("level", "item_level", F.lit(any_level or 0.0))
                          * F.coalesce(F.col("dow_factor"), F.lit(1.0)))


def _factor(train: DataFrame, key: str) -> DataFrame:
    """Mean actual/base ratio per level of ``key``, relative to the overall mean (a
    scalar); the result has one row per level (a handful), so it is broadcast."""
    ratio = F.when(F.col("base") > 0, F.col("quantity") / F.col("base"))
    per = train.groupBy(key).agg(F.avg(ratio).alias("r"))
    overall = train.agg(F.avg(ratio)).first()[0] or 1.0
    return per.select(
        key, F.coalesce(F.col("r") / F.lit(float(overall)), F.lit(1.0)).alias(f"{key}_factor"))


# Model variants tried, from the plain item level to all factors.
VARIANTS = (
    (),
    ("dow",),
    ("dow", "holiday", "event"),
    ("dow", "holiday", "event", "rain", "temp_band"),
)


def _fit_predict(train: DataFrame, score: DataFrame, parts: tuple[str, ...]) -> DataFrame:
    """Fit the factors named in ``parts`` on ``train`` and add ``forecast`` to ``score``."""
    levels = train.groupBy(*ITEM).agg(F.avg("quantity").cast("double").alias("level"), F.sum("quantity").alias("total"), F.count("*").alias("rows"))
    if "dow" in parts:
        dows = train.groupBy(*ITEM, "dow").agg(F.sum("quantity").alias("s"),
                                                F.count(F.lit(1)).alias("n"))
        dows = dows.join(levels, list(ITEM)).select(
            *ITEM, "dow",
            F.when(F.col("level") > 0,
                   ((F.col("s") + F.lit(WEEKDAY_SHRINK) * F.col("level"))
                    / (F.col("n") + F.lit(WEEKDAY_SHRINK))) / F.col("level"))
            .otherwise(F.lit(1.0)).alias("dow_factor"))
    else:
        dows = train.select(*ITEM, "dow").distinct().withColumn("dow_factor", F.lit(1.0))
    train_b = _base(train, levels, dows)
    scored = _base(score, levels, dows)
    factor: Column = F.col("base")
    for key in parts:
        if key == "dow":
            continue
        f = _factor(train_b, key)
        scored = scored.join(F.broadcast(f), key, "left")
        factor = factor * F.coalesce(F.col(f"{key}_factor"), F.lit(1.0))
    return scored.withColumn("forecast", F.round(factor, 3))


def _mae(scored: DataFrame) -> float:
    v = scored.agg(F.avg(F.abs(F.col("quantity") - F.col("forecast")))).first()[0]
    return float("inf") if v is None else float(v)


def sales_forecast(table: DataFrame, cutoff: dt.date | None = None,
                   holdout_days: int = DEFAULT_HOLDOUT_DAYS,
                   validation_days: int = DEFAULT_HOLDOUT_DAYS) -> DataFrame:
    """Forecast per table row: fit on days up to ``cutoff`` (default: the last
    ``holdout_days`` days are held out) and predict every row.

    The factors are chosen on the last ``validation_days`` of the training days: each
    variant in :data:`VARIANTS` is fitted on the days before and scored there, and the
    one with the lowest mean absolute error is refitted on all training days.

    Columns: the key, conditions, actual ``quantity``, ``forecast`` and ``split``
    ('train' or 'holdout').
    """
    df = _conditions(table.filter(F.col("sale_day_manual").isNotNull()))
    if cutoff is None:
        last = df.agg(F.max("sale_day_manual")).first()[0]
        cutoff = last - dt.timedelta(days=int(holdout_days)) if last else dt.date.min
    df = df.withColumn("split", F.when(F.col("sale_day_manual") <= F.lit(cutoff),
                                       F.lit("train")).otherwise(F.lit("holdout")))
    train = df.filter(F.col("split") == "train")
    inner_cut = cutoff - dt.timedelta(days=int(validation_days))
    fit = train.filter(F.col("sale_day_manual") <= F.lit(inner_cut))
    check = train.filter(F.col("sale_day_manual") > F.lit(inner_cut))
    best = min(VARIANTS, key=lambda parts: _mae(_fit_predict(fit, check, parts)))
    scored = _fit_predict(train, df, best)
    return scored.select(
        "sale_day_manual", *ITEM, "dow", "holiday", "event", "rain", "temp_band",
        "quantity", "forecast", "split")


def forecast_accuracy(scored: DataFrame) -> DataFrame:
    """Mean absolute error of the forecast and of the item-level baseline per split."""
    return scored.groupBy("split").agg(
        F.avg(F.abs(F.col("quantity") - F.col("forecast"))).alias("mae"),
        F.count(F.lit(1)).alias("rows"))


def item_accuracy(table: DataFrame, days: int = DEFAULT_HOLDOUT_DAYS) -> DataFrame:
    """How far the forecast is off for each item on the last ``days`` days, after fitting on the
    days before: ``item_name``, ``n_rows``, ``forecast_mae`` and ``baseline_mae``.

    The baseline always forecasts the item's mean so far; it is null for an item without history.
    """
    scored = sales_forecast(table, holdout_days=days)
    means = scored.filter("split = 'train'").groupBy("item_name").agg(F.avg("quantity").alias("mean"))
    held = scored.filter("split = 'holdout'").join(means, "item_name", "left")
    return held.groupBy("item_name").agg(
        F.count("*").alias("n_rows"), F.avg(F.abs(F.col("quantity") - F.col("forecast"))).alias("forecast_mae"),
        F.avg(F.abs(F.col("quantity") - F.col("mean"))).alias("baseline_mae"))
