"""Weather enrichment: hourly readings rolled up to local days and applied by day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ..schema import DEFAULT_CHUNK_DAYS, WEATHER_COLUMNS, WEATHER_TYPES
from ..sources.weather import successful, weather_explode
from .joins import join_lookup
from .update import set_by_day

# Exact decimal type the readings are averaged in before rounding to two places.
_READING = "decimal(20,6)"


def _rounded(value: Column, target: str) -> Column:
    """Round half away from zero to two places and cast to the stored type."""
    return F.round(value, 2).cast(WEATHER_TYPES[target])


def daily_from_hours(hours: DataFrame, by: tuple[str, ...] = (), sources: bool = False) -> DataFrame:
    """Roll hours up to one row per (``by``..., local day).

    A day takes all its hours from the one fetch with hours on that day that has the
    latest ``fetched_at`` (ties to the larger ``fetch_id``). Temperature and humidity
    are means of non-NULL values, the code is the most frequent non-NULL code (ties to
    the lowest), each NULL when all are NULL; precipitation is the sum, 0 when all are
    NULL. Means and sums are exact decimals rounded half away from zero.

    Hours are first combined per (day, fetch) with map-side partial aggregation, so the
    shuffle carries at most one row per fetch and day. With ``sources``, ``fetched_at`` and
    ``fetch_id`` of the fetch that a day is taken from are kept.
    """
    h = hours.withColumn("day", F.to_date("time")).filter(F.col("day").isNotNull())
    per_fetch = h.groupBy(*by, "day", "fetch_id", "fetched_at").agg(
        F.avg(F.col("temperature_2m").cast(_READING)).alias("temperature"),
        F.avg(F.col("relative_humidity_2m").cast(_READING)).alias("humidity"),
        F.sum(F.col("precipitation").cast(_READING)).alias("precipitation"),
        F.mode("weathercode", deterministic=True).alias("weather_code"))
    latest = F.max_by(F.struct("weather_code", "temperature", "humidity", "precipitation"),
                      F.struct("fetched_at", "fetch_id"))
    source = [F.max(F.struct("fetched_at", "fetch_id")).alias("source")] if sources else []
    per_day = per_fetch.groupBy(*by, "day").agg(latest.alias("w"), *source)
    return per_day.select(
        *by, "day", *(["source.fetched_at", "source.fetch_id"] if sources else []),
        F.col("w.weather_code").cast("int").alias("weather_code"),
        _rounded(F.col("w.temperature"), "temperature").alias("temperature"),
        _rounded(F.col("w.humidity"), "humidity").alias("humidity"),
        _rounded(F.coalesce(F.col("w.precipitation"), F.lit(0)), "precipitation")
        .alias("precipitation"))


def daily_weather(fetches: DataFrame) -> DataFrame:
    """Daily weather from all successful responses, the latest response winning a day."""
    hours = weather_explode(successful(fetches), keep=("fetched_at",))
    return daily_from_hours(hours)


def different_responses(fetches: DataFrame) -> DataFrame:
    """The successful responses, each once however many runs it was landed for. Of equal ones the
    largest ``fetch_id`` stays, which is the one that :func:`daily_weather` takes a day from."""
    return successful(fetches).groupBy("fetched_at", "payload").agg(F.max("fetch_id").alias("fetch_id"), F.first("error").alias("error"))


def backfill_daily_weather(fetches: DataFrame) -> DataFrame:
    """Daily weather from the whole-table backfill requests (those made by no run)."""
    return daily_weather(fetches.filter(F.col("job_id").isNull()))


def merge_chunks(fetches: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Daily weather per run: each run's own successful chunks, a day repeated across
    chunks taken from the latest one. One row per (job_id, day). With upload ``files``, only
    the responses of their runs are read, dealt evenly to all tasks."""
    runs = successful(fetches).filter(F.col("job_id").isNotNull())
    if files is not None:
        runs = join_lookup(runs, files.select("job_id").distinct(), ["job_id"], "left_semi", spread="fetch_id").repartition("fetch_id")
    hours = weather_explode(runs, keep=("job_id", "fetched_at"))
    return daily_from_hours(hours, by=("job_id",))


def date_chunks(sale_days: DataFrame, chunk_days: int = DEFAULT_CHUNK_DAYS,
                by: str = "file_id") -> DataFrame:
    """Cut each group's first-to-last day span into inclusive request ranges of
    ``chunk_days`` days, the last clipped; gaps between days are covered too.

    ``sale_days`` has columns ``by`` and ``sale_day_manual``; the result is
    ``(by, chunk_start, chunk_end)``.
    """
    span = sale_days.groupBy(by).agg(F.min("sale_day_manual").alias("lo"),
                                     F.max("sale_day_manual").alias("hi"))
    step = F.expr(f"INTERVAL {int(chunk_days)} DAYS")
    starts = span.select(by, "hi", F.explode(F.sequence("lo", "hi", step)).alias("chunk_start"))
    return starts.select(
        by, "chunk_start",
        F.least(F.date_add("chunk_start", int(chunk_days) - 1), F.col("hi")).alias("chunk_end"))


def weather_for_dates(file_days: DataFrame, files: DataFrame, run_weather: DataFrame) -> DataFrame:
    """Each file's daily weather, only for the days the file contains.

    ``file_days`` is ``(file_id, day)``; ``files`` maps ``file_id`` to ``job_id``;
    ``run_weather`` is :func:`merge_chunks` output. Days without weather are left out.
    """
    runs = files.filter(F.col("job_id").isNotNull()).select("file_id", "job_id")
    days = file_days.join(runs, "file_id")
    return days.join(run_weather, ["job_id", "day"]).select(
        "file_id", "day", *WEATHER_COLUMNS)


def apply_weather(table: DataFrame, daily: DataFrame) -> DataFrame:
    """Overwrite the four weather columns of every row on a day that has a daily
    weather row, NULLs included; other days keep their values."""
    return set_by_day(table, daily.select("day", *WEATHER_COLUMNS), WEATHER_COLUMNS)


def _daily_weather_sql(where: str, by: str = "") -> str:
    """Daily rollup as plain SQL (DuckDB dialect) over ``weather_fetches`` rows matching
    ``where``, grouped by ``by`` (a column list ending in a comma, or empty). Means and
    sums use integer millionths and round half away from zero."""
    key = f"{by} day"
    return f"""
WITH p AS (
  SELECT fetch_id, job_id, fetched_at, json_extract(payload, '$.hourly') AS h
  FROM weather_fetches
  WHERE payload IS NOT NULL AND error IS NULL AND ({where})),
i AS (
  SELECT fetch_id, job_id, fetched_at, h,
         unnest(range(CAST(coalesce(json_array_length(h, '$.time'), 0) AS BIGINT))) AS i
  FROM p WHERE h IS NOT NULL),
hd AS (
  SELECT fetch_id, job_id, fetched_at,
    CAST(CAST(json_extract_string(h, '$.time[' || i || ']') AS TIMESTAMP) AS DATE) AS day,
    CAST(json_extract_string(h, '$.temperature_2m[' || i || ']') AS DOUBLE) AS t,
    CAST(json_extract_string(h, '$.relative_humidity_2m[' || i || ']') AS DOUBLE) AS u,
    CAST(json_extract_string(h, '$.precipitation[' || i || ']') AS DOUBLE) AS r,
    CAST(trunc(CAST(json_extract_string(h, '$.weathercode[' || i || ']') AS DOUBLE))
         AS INTEGER) AS c
  FROM i WHERE json_extract_string(h, '$.time[' || i || ']') IS NOT NULL),
cand AS (SELECT DISTINCT {key}, fetch_id, fetched_at FROM hd),
win AS (
  SELECT {key}, fetch_id FROM (
    SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY fetched_at DESC, fetch_id DESC)
           AS rn FROM cand) WHERE rn = 1),
sel AS (SELECT hd.* FROM hd JOIN win USING ({key}, fetch_id)),
agg AS (
  SELECT {key},
    sum(CAST(round(t * 1000000) AS HUGEINT)) AS ts, count(t) AS tn,
    sum(CAST(round(u * 1000000) AS HUGEINT)) AS us, count(u) AS un,
    coalesce(sum(CAST(round(r * 1000000) AS HUGEINT)), 0) AS rs
  FROM sel GROUP BY {key}),
modes AS (
  SELECT {key}, c FROM (
    SELECT {key}, c, row_number() OVER (PARTITION BY {key} ORDER BY count(*) DESC, c ASC)
           AS rn
    FROM sel WHERE c IS NOT NULL GROUP BY {key}, c) WHERE rn = 1)
SELECT {key}, modes.c AS weather_code,
  CAST(CASE WHEN tn > 0 THEN sign(ts) * ((2 * abs(ts) + tn * 10000) // (2 * tn * 10000))
       END / 100.0 AS DECIMAL(5,2)) AS temperature,
  CAST(CASE WHEN un > 0 THEN sign(us) * ((2 * abs(us) + un * 10000) // (2 * un * 10000))
       END / 100.0 AS DECIMAL(5,2)) AS humidity,
  CAST(sign(rs) * ((2 * abs(rs) + 10000) // 20000) / 100.0 AS DECIMAL(6,2)) AS precipitation
FROM agg LEFT JOIN modes USING ({key})
"""


def _apply_weather_sql(daily_sql: str, days_filter: str = "TRUE") -> str:
    cols = ", ".join(
        f"CASE WHEN d.day IS NOT NULL THEN d.{c} ELSE t.{c} END AS {c}" for c in WEATHER_COLUMNS)
    return f"""
WITH d AS ({daily_sql})
SELECT t.sale_day_manual, t.item_name, t.item_variation_name, t.category_name,
       t.variation_id, t.quantity, {cols}, t.is_holiday, t.is_local_event
FROM daily_items_sale t
LEFT JOIN (SELECT * FROM d WHERE {days_filter}) d ON t.sale_day_manual = d.day
"""


# Daily weather from all successful responses, latest response per day (DuckDB).
DAILY_WEATHER_SQL = _daily_weather_sql("TRUE")

# Daily weather per run from the run's own requests (DuckDB).
MERGE_CHUNKS_SQL = _daily_weather_sql("job_id IS NOT NULL", by="job_id,")

# The fact table with daily weather applied by day (DuckDB).
APPLY_WEATHER_SQL = _apply_weather_sql(DAILY_WEATHER_SQL)

# The fact table refreshed from the whole-table backfill requests (DuckDB).
BACKFILL_ALL_SQL = _apply_weather_sql(_daily_weather_sql("job_id IS NULL"))
