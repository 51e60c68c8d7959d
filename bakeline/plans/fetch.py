"""Request weather for uploads and land the responses, so that the upload job can use them."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators.update import set_by_day
from ..operators.weather import daily_weather, date_chunks, different_responses
from ..schema import DEFAULT_LATITUDE, DEFAULT_LONGITUDE, DEFAULT_TIMEZONE, WEATHER_COLUMNS
from ..sources.fact_table import create_sales_table, read_stored, write_sales_table
from ..sources.weather import Fetcher, fetch_with_cache, http_fetcher, remembering, successful
from .ingest import Fetches, UploadBatch, prepare_uploads, run_counts
from .upsert import latest_by_key, merge_keys, split_by_months, touched_months, upload_order


def land_responses(sales: DataFrame, files: DataFrame, path: str, landed: DataFrame | None = None,
                   latitude: float = DEFAULT_LATITUDE, longitude: float = DEFAULT_LONGITUDE,
                   timezone: str = DEFAULT_TIMEZONE, fetcher: Fetcher | None = None,
                   pause_s: float = 0.4) -> DataFrame:
    """Get the weather of the days from each upload's first sale to its last.

    The responses are appended to the table at ``path``, one row for each run and date
    range, failed requests included; the rows of this call are returned. Each range is
    requested once however many runs need it, and not at all if ``landed``, a table of
    earlier responses, answers it for the same position. Uploads without a run are left out.
    Answers are also kept one by one in ``path``/_answers as they arrive, so that repeated tasks
    and repeated calls with the same ``path`` ask only for ranges that are still open.
    """
    fetcher = remembering(fetcher or http_fetcher(), f"{path}/_answers")
    runs = files.filter(F.col("job_id").isNotNull()).select("file_id", "job_id")
    ranges = date_chunks(sales).join(runs, "file_id").select("job_id", "chunk_start", "chunk_end").distinct()
    responses = fetch_with_cache(ranges, latitude, longitude, timezone, landed, fetcher, pause_s)
    landing = uuid.uuid4().hex
    rows = ranges.join(responses, ["chunk_start", "chunk_end"]).select(
        F.xxhash64(F.lit(landing), "job_id", "chunk_start").alias("fetch_id"), "job_id",
        F.lit(float(latitude)).alias("latitude"), F.lit(float(longitude)).alias("longitude"),
        F.lit(timezone).alias("timezone"), F.col("chunk_start").alias("start_date"),
        F.col("chunk_end").alias("end_date"), "fetched_at", "http_status", "error", "payload")
    # A folder of its own for each call: partition ``landing`` of the table.
    part = f"{path}/landing={landing}"
    rows.write.parquet(part)
    return sales.sparkSession.read.schema(rows.schema).parquet(part)


def weather_on_demand(path: str, **options) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """What the upload job takes as ``fetches`` to request weather while it runs:
    :func:`land_responses` with this ``path`` and these ``options``."""
    return lambda sales, files: land_responses(sales, files, path, **options)


def given_days(sales: DataFrame, fetches: DataFrame, daily: DataFrame) -> DataFrame:
    """``(file_id, day)``: the sale days that each upload gives weather to. They lie in a range
    that was requested for the upload and answered, and have a row in ``daily``."""
    answered = successful(fetches).select(F.col("start_date").alias("chunk_start"), F.col("end_date").alias("chunk_end")).distinct()
    ranges = date_chunks(sales).join(answered, ["chunk_start", "chunk_end"])
    covered = ranges.select("file_id", F.explode(F.sequence("chunk_start", "chunk_end")).alias("day"))
    days = sales.select("file_id", F.col("sale_day_manual").alias("day")).distinct()
    return days.join(covered, ["file_id", "day"], "left_semi").join(daily, "day", "left_semi")


def merge_with_weather(spark: SparkSession, table_path: str, files: DataFrame, lines: DataFrame, fetches: Fetches,
                       tz: str = DEFAULT_TIMEZONE, before_write: Callable[[UploadBatch], None] | None = None) -> UploadBatch:
    """Merge uploads into the fact table and give all rows of their days the weather that the
    archive has for them, in one write. Calendar flags stay as they are.

    A ``job`` for :func:`bakeline.plans.ingest.ingest_logged`, with :func:`weather_on_demand` as
    ``fetches``: each failed range is then logged for its run, and so is the number of days
    given weather. A failed range leaves its days as they are.
    """
    create_sales_table(spark, table_path)
    batch = prepare_uploads(files, lines, tz)
    batch.fetches = fetches(batch.sales, files) if callable(fetches) else fetches
    daily = daily_weather(different_responses(batch.fetches)).checkpoint(eager=True)
    given = given_days(batch.sales, batch.fetches, daily).checkpoint(eager=True)
    days = given.groupBy("file_id").agg(F.count("*").alias("weather_days"))
    none = F.lit(None).cast("long")
    batch.counts = (run_counts(batch.validation, batch.sales, files, batch.fetches.limit(0)).drop("weather_days")
                    .join(days, "file_id", "left").fillna(0, ["weather_days"]).withColumns({"holiday_days": none, "event_days": none}))
    inside, _ = split_by_months(read_stored(spark, table_path), touched_months(batch.sales))
    merged = merge_keys(inside, latest_by_key(batch.sales, upload_order(files)))
    if before_write:
        before_write(batch)
    write_sales_table(set_by_day(merged, daily.join(given, "day", "left_semi"), WEATHER_COLUMNS), table_path)
    return batch
