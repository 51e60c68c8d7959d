"""Runnable jobs over a folder of the service's tables.

Each function takes a session and the folder holding ``<table>.parquet`` files and
returns a DataFrame. Jobs that write (the fact table, staging, ledger, streams) write
below the session's shared folder (``spark.checkpoint.dir``) in a new subfolder.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, functions as F

from .operators import calendars, conform, ledger, weather
from .plans import (
    backfill, changes, demand, fetch, forecast, ingest, outlook, prediction, recovery, reports, spelling, suspects)
from .schema import (
    DEFAULT_CHUNK_DAYS, DEFAULT_EVENT_AREA, DEFAULT_LATITUDE, DEFAULT_LONGITUDE, TABLE_COLUMNS,
    WEATHER_COLUMNS)
from .session import new_work_dir
from .sources import fact_table, uploads
from .sources import weather as weather_source
from .tables import TableSet


log = logging.getLogger(__name__)


def _sales(t: TableSet) -> DataFrame:
    return conform.conform_uploads(t.upload_files, t.upload_lines)[2]


def _sale_days(t: TableSet) -> DataFrame:
    return _sales(t).select(F.col("sale_day_manual").alias("day")).distinct()


def _report(rows: DataFrame, job: str, name: str) -> None:
    """Write what a job reports beside its result, and log how many rows it is and where."""
    path = new_work_dir(rows.sparkSession, f"{job}-{name.replace(' ', '-')}")
    rows.write.parquet(path)
    log.info("%s: %d %s, listed in %s", job, rows.sparkSession.read.schema(rows.schema).parquet(path).count(), name, path)


# Upload conforming -----------------------------------------------------------------

def csv_layouts(spark: SparkSession, folder: str) -> DataFrame:
    """Each CSV upload's delimiter and header width."""
    t = TableSet(spark, folder)
    return uploads.csv_layouts(t.upload_files, t.upload_lines)


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every field of every data line of the CSV uploads."""
    t = TableSet(spark, folder)
    return uploads.csv_scan(t.upload_files, t.upload_lines)


def header_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Each CSV upload's header fields mapped onto the target columns."""
    t = TableSet(spark, folder)
    return conform.header_resolution(t.upload_files, t.upload_lines)


def parse_sale_day(spark: SparkSession, folder: str) -> DataFrame:
    """The parsed sale day of every data line of uploads with a day column."""
    t = TableSet(spark, folder)
    return conform.parse_sale_day_rows(t.upload_files, t.upload_lines)


def created_at_days(spark: SparkSession, folder: str) -> DataFrame:
    """The Sydney sale day of every line of uploads that only have created_at."""
    t = TableSet(spark, folder)
    return conform.created_at_day_rows(t.upload_files, t.upload_lines)


def coerce_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """The integer quantity of every data line."""
    t = TableSet(spark, folder)
    return conform.coerce_quantity_rows(t.upload_files, t.upload_lines)


def upload_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Accept or reject every upload, with the reason."""
    t = TableSet(spark, folder)
    return conform.conform_uploads(t.upload_files, t.upload_lines)[1]


def parse_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Clean sale rows of every accepted upload."""
    return _sales(TableSet(spark, folder))


def date_span(spark: SparkSession, folder: str) -> DataFrame:
    """First and last day, day count and years of each upload."""
    return reports.date_span(_sales(TableSet(spark, folder)))


def date_chunks(spark: SparkSession, folder: str, chunk_days: int = DEFAULT_CHUNK_DAYS
                ) -> DataFrame:
    """Each upload's day span cut into weather request ranges."""
    return weather.date_chunks(_sales(TableSet(spark, folder)), chunk_days)


# Weather -----------------------------------------------------------------------------

def weather_explode(spark: SparkSession, folder: str) -> DataFrame:
    """One row per hour of every landed weather response."""
    return weather_source.weather_explode(TableSet(spark, folder).weather_fetches)


def failed_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Weather requests that failed."""
    return weather_source.failed_chunks(TableSet(spark, folder).weather_fetches)


def daily_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Daily weather from all successful responses, the latest winning a day."""
    return weather.daily_weather(TableSet(spark, folder).weather_fetches)


def merge_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Daily weather per run from its own requests."""
    return weather.merge_chunks(TableSet(spark, folder).weather_fetches)


def weather_for_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's daily weather for the days its upload contains."""
    t = TableSet(spark, folder)
    files = t.upload_files
    batch = ingest.prepare_uploads(files, t.upload_lines)
    file_days = batch.sales.select("file_id", F.col("sale_day_manual").alias("day")).distinct()
    return weather.weather_for_dates(file_days, files, weather.merge_chunks(t.weather_fetches))


def apply_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Daily weather applied to every row of each day that has it, in a month-partitioned
    copy of the fact table where only the months holding those days are rewritten."""
    t = TableSet(spark, folder)
    path = new_work_dir(spark, "daily_items_sale")
    fact_table.create_sales_table(spark, path)
    fact_table.write_sales_table(t.daily_items_sale, path)
    backfill.rewrite_days(spark, path, weather.daily_weather(t.weather_fetches), WEATHER_COLUMNS)
    return fact_table.read_stored(spark, path).select(*TABLE_COLUMNS)


def backfill_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Weather for the days of the accepted uploads, applied to the fact table. The days given
    weather and a log line for each failed range are written beside it."""
    t = TableSet(spark, folder)
    table, given = backfill.backfill_weather(t.daily_items_sale, _sale_days(t), t.weather_fetches)
    _report(given, "backfill_weather", "days given weather")
    _report(backfill.failed_range_log(weather_source.failed_chunks(t.weather_fetches)), "backfill_weather", "failed weather requests")
    return table


def backfill_all(spark: SparkSession, folder: str) -> DataFrame:
    """Weather for every day of the fact table from the whole-table backfill requests."""
    t = TableSet(spark, folder)
    table, _ = backfill.backfill_all(t.daily_items_sale, t.weather_fetches)
    return table


def days_missing_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Sale days whose rows still lack weather."""
    return backfill.days_missing_weather(TableSet(spark, folder).daily_items_sale)


def item_day_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Quantity per item and day from the uploads alone, with the day's weather."""
    t = TableSet(spark, folder)
    return reports.item_day_weather(_sales(t), t.upload_files,
                                    weather.daily_weather(t.weather_fetches))


def weekly_item_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Quantity per ISO week, item and variation, for the weekly re-order report."""
    return demand.weekly_item_sales(TableSet(spark, folder).daily_items_sale)


def demand_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """How each category's sales move with weather, holidays and local events."""
    return demand.demand_drivers(TableSet(spark, folder).daily_items_sale)


def weather_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each upload's sale days with weather, and the failed requests behind the rest."""
    t = TableSet(spark, folder)
    days = _sales(t).select("file_id", F.col("sale_day_manual").alias("day")).distinct()
    found = weather.weather_for_dates(days, t.upload_files, weather.merge_chunks(t.weather_fetches))
    return demand.weather_coverage(days, t.upload_files, found, weather_source.failed_chunks(t.weather_fetches))


# Calendars ---------------------------------------------------------------------------

def holiday_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Public holidays from the fixed rules plus the caller's nationwide days."""
    return calendars.holiday_calendar(TableSet(spark, folder).holiday_days, spark)


def apply_holiday_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Holiday flags set on every row of the uploaded days."""
    t = TableSet(spark, folder)
    table, flags = backfill.set_day_flags(t.daily_items_sale, _sale_days(t), t.holiday_days, None,
                                          events=False)
    _report(flags.select("day", "is_holiday"), "apply_holiday_flags", "days checked for holidays")
    return table


def apply_event_flags(spark: SparkSession, folder: str, area: str = DEFAULT_EVENT_AREA
                      ) -> DataFrame:
    """Local-event flags set on every row of the uploaded days for one area."""
    t = TableSet(spark, folder)
    table, flags = backfill.set_day_flags(t.daily_items_sale, _sale_days(t), None, t.area_events,
                                          area, holidays=False)
    _report(flags.select("day", "is_local_event"), "apply_event_flags", "days checked for local events")
    return table


def refresh_day_flags(spark: SparkSession, folder: str, area: str = DEFAULT_EVENT_AREA
                      ) -> DataFrame:
    """Both calendar flags recomputed for every day of the fact table."""
    t = TableSet(spark, folder)
    return backfill.refresh_day_flags(t.daily_items_sale, t.holiday_days, t.area_events, area)


# Fact table --------------------------------------------------------------------------

def distinct_sale_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct sale days of the fact table."""
    return backfill.distinct_sale_dates(TableSet(spark, folder).daily_items_sale)


def sale_dow(spark: SparkSession, folder: str) -> DataFrame:
    """Both weekday numberings of each sale day."""
    return reports.sale_dow(TableSet(spark, folder).daily_items_sale)


def add_weather_columns(spark: SparkSession, folder: str) -> DataFrame:
    """An older table without weather columns and a current one, both brought to the
    current schema."""
    t = TableSet(spark, folder).daily_items_sale
    cols = ["sale_day_manual", "item_name", "variation_id", "quantity", *WEATHER_COLUMNS,
            "is_holiday", "is_local_event"]
    older = fact_table.add_weather_columns(t.drop(*WEATHER_COLUMNS))
    current = fact_table.add_weather_columns(t)
    return (older.select(F.lit("dropped").alias("variant"), *cols)
            .unionByName(current.select(F.lit("full").alias("variant"), *cols)))


def sales_table(spark: SparkSession, folder: str) -> DataFrame:
    """Create the fact table, write the given rows into it and read it back with the
    declared schema and the generated weekday."""
    path = new_work_dir(spark, "daily_items_sale")
    fact_table.create_sales_table(spark, path)
    fact_table.write_sales_table(TableSet(spark, folder).daily_items_sale, path)
    return fact_table.read_sales_table(spark, path)


def sales_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Every accepted upload upserted into a copy of the fact table; only touched
    months are rewritten."""
    t = TableSet(spark, folder)
    path = new_work_dir(spark, "daily_items_sale")
    fact_table.create_sales_table(spark, path)
    fact_table.write_sales_table(t.daily_items_sale, path)
    ingest.upsert_uploads(spark, path, t.upload_files, t.upload_lines)
    return fact_table.read_sales_table(spark, path)


def ingest_enrich(spark: SparkSession, folder: str, area: str = DEFAULT_EVENT_AREA
                  ) -> DataFrame:
    """The whole upload job for every upload, in arrival order, against a copy of the
    fact table; writes the table once and keeps the run ledger while it works."""
    t = TableSet(spark, folder)
    work = new_work_dir(spark, "ingest")
    path = f"{work}/daily_items_sale"
    fact_table.create_sales_table(spark, path)
    fact_table.write_sales_table(t.daily_items_sale, path)
    ingest.ingest_logged(lambda events: events.write.mode("append").parquet(f"{work}/run_events"),
                         spark, path, t.upload_files, t.upload_lines, t.weather_fetches,
                         t.holiday_days, t.area_events, area)
    return fact_table.read_sales_table(spark, path)


def staging_load(spark: SparkSession, folder: str) -> DataFrame:
    """Clean upload rows loaded into the staging table, each file one load."""
    path = new_work_dir(spark, "staging_sales_unpivot")
    sales = _sales(TableSet(spark, folder))
    _report(ingest.load_staging(spark, path, sales), "staging_load", "rejected loads")
    return spark.read.schema(ingest.staging_load(sales)[0].schema).parquet(path)


def upload_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What each accepted upload changed in the fact table: new, corrected and repeated rows."""
    t = TableSet(spark, folder)
    batch = ingest.prepare_uploads(t.upload_files, t.upload_lines)
    return changes.upload_changes(t.daily_items_sale, t.upload_files, batch.validation, batch.sales)


def suspect_quantities(spark: SparkSession, folder: str) -> DataFrame:
    """Uploaded quantities that were unreadable or are far from the item's usual."""
    t = TableSet(spark, folder)
    return suspects.suspect_quantities(t.upload_files, t.upload_lines, t.daily_items_sale)


def unify_item_names(spark: SparkSession, folder: str) -> DataFrame:
    """Every accepted upload merged into a copy of the fact table in which each item has one
    spelling. Table rows that another spelling displaced are written beside it."""
    t = TableSet(spark, folder)
    path = new_work_dir(spark, "daily_items_sale")
    fact_table.create_sales_table(spark, path)
    fact_table.write_sales_table(t.daily_items_sale, path)
    spelling.unify_item_names(spark, path, t.upload_files, t.upload_lines,
                              lambda rows: _report(rows, "unify_item_names", "displaced rows"))
    return fact_table.read_sales_table(spark, path)


# Run ledger --------------------------------------------------------------------------

def run_state(spark: SparkSession, folder: str) -> DataFrame:
    """One current-state record per run."""
    return ledger.run_state(TableSet(spark, folder).run_events)


def run_status(spark: SparkSession, folder: str) -> DataFrame:
    """Status answers for every run."""
    return ledger.run_status(TableSet(spark, folder).run_events)


def ready_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs whose data may be used for prediction."""
    return ledger.ready_runs(TableSet(spark, folder).run_events)


def upload_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every upload with the state of its run."""
    t = TableSet(spark, folder)
    return ledger.upload_history(t.upload_files, t.run_events)


def run_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per accepted upload: rows kept and upserted, days given weather and flags."""
    t = TableSet(spark, folder)
    batch = ingest.prepare_uploads(t.upload_files, t.upload_lines)
    return ingest.run_counts(batch.validation, batch.sales, batch.files, t.weather_fetches)


def retry_stalled_runs(spark: SparkSession, folder: str, area: str = DEFAULT_EVENT_AREA) -> DataFrame:
    """The files of runs that were cut off or never started, processed again against copies of
    the fact table and the ledger. The ledger's latest event stands for the present."""
    t = TableSet(spark, folder)
    work = new_work_dir(spark, "retry")
    fact_table.create_sales_table(spark, f"{work}/daily_items_sale")
    fact_table.write_sales_table(t.daily_items_sale, f"{work}/daily_items_sale")
    t.run_events.write.parquet(f"{work}/run_events")
    latest = t.run_events.agg(F.max("ts")).first()[0]
    return recovery.retry_stalled_runs(
        spark, f"{work}/daily_items_sale", f"{work}/run_events", t.upload_files, t.upload_lines, t.weather_fetches,
        t.holiday_days, t.area_events, area, as_of=latest)


# Forecast and fetch ------------------------------------------------------------------

def sales_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Demand forecast per row of the enriched sales table, last four weeks held out."""
    return forecast.sales_forecast(TableSet(spark, folder).daily_items_sale)


def forecast_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Per item, how far the forecast is off on the last four weeks, against the item's mean."""
    return forecast.item_accuracy(TableSet(spark, folder).daily_items_sale)


def demand_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """The expected quantity of every item and variation on each of the coming 14 days."""
    return outlook.demand_outlook(TableSet(spark, folder).daily_items_sale)


def prediction_input(spark: SparkSession, folder: str, area: str = DEFAULT_EVENT_AREA) -> DataFrame:
    """Past sales and the coming 14 days, with calendar flags and each item's recent sales."""
    t = TableSet(spark, folder)
    return prediction.prediction_input(t.daily_items_sale, t.holiday_days, t.area_events, area)


def fetch_apply_weather(spark: SparkSession, folder: str, fetcher: weather_source.Fetcher | None = None,
                        pause_s: float = 0.4) -> DataFrame:
    """Every accepted upload merged into a copy of the fact table, with the weather that the
    archive has for its days. ``fetcher`` stands for the archive, by default over HTTPS."""
    t = TableSet(spark, folder)
    work = new_work_dir(spark, "fetch-apply")
    path = f"{work}/daily_items_sale"
    fact_table.create_sales_table(spark, path)
    fact_table.write_sales_table(t.daily_items_sale, path)
    files = t.upload_files.withColumn("job_id", F.coalesce("job_id", ingest.derived_job_id("file_id")))
    ingest.ingest_logged(lambda events: events.write.mode("append").parquet(f"{work}/run_events"), spark, path, files, t.upload_lines,
                         fetch.weather_on_demand(f"{work}/weather_fetches", fetcher=fetcher, pause_s=pause_s), job=fetch.merge_with_weather)
    return fact_table.read_sales_table(spark, path)


def weather_fetch(spark: SparkSession, folder: str, position: tuple[float, float] | None = None,
                  fetcher: weather_source.Fetcher | None = None) -> DataFrame:
    """Weather responses for the days of every accepted upload, landed for each run: taken
    from earlier responses where possible, otherwise requested. Without a ``fetcher`` (see
    :func:`bakeline.sources.weather.http_fetcher`) those ranges are recorded as failed.
    ``position`` (latitude, longitude) is by default that of the latest earlier response."""
    t = TableSet(spark, folder)
    if position is None:
        known = t.weather_fetches.filter("latitude IS NOT NULL AND longitude IS NOT NULL")
        position = known.agg(F.max_by(F.struct("latitude", "longitude"), "fetched_at")).first()[0]
    latitude, longitude = position or (DEFAULT_LATITUDE, DEFAULT_LONGITUDE)
    return fetch.land_responses(
        _sales(t), t.upload_files, new_work_dir(spark, "weather_fetches"), t.weather_fetches,
        latitude, longitude, fetcher=fetcher or weather_source.offline_fetcher(),
        pause_s=0.4 if fetcher else 0.0)
