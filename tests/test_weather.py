"""Weather responses rolled up to days and applied to the fact table."""

import datetime as dt
import decimal
import json

from pyspark.sql import functions as F

from bakeline.operators import weather
from bakeline.sources.weather import failed_chunks, weather_explode

D = dt.date
Dec = decimal.Decimal

FETCH_SCHEMA = ("fetch_id bigint, job_id string, latitude double, longitude double, "
                "timezone string, start_date date, end_date date, fetched_at timestamp, "
                "http_status int, error string, payload string")

PAYLOAD = json.dumps({"hourly": {
    "time": ["2024-12-25T00:00", "2024-12-25T01:00", "2024-12-25T02:00", "2024-12-25T03:00",
             "2024-12-26T00:00"],
    "temperature_2m": [20.0, 21.0, None, 23.0, None],
    "relative_humidity_2m": [60, 70, 80, 90, None],
    "precipitation": [0.0, 0.4, None, 1.1, None],
    "weathercode": [61, 3, 61, 3, None]}})


def _fetches(spark, rows):
    full = []
    for fid, job, fetched, status, error, payload in rows:
        full.append((fid, job, -33.87, 151.2, "Australia/Sydney", D(2024, 12, 25),
                     D(2024, 12, 26), fetched, status, error, payload))
    return spark.createDataFrame(full, FETCH_SCHEMA)


def test_daily_rollup(spark):
    f = _fetches(spark, [(1, "j", dt.datetime(2025, 1, 1), 200, None, PAYLOAD)])
    got = {r.day: (r.weather_code, r.temperature, r.humidity, r.precipitation)
           for r in weather.daily_weather(f).collect()}
    assert got == {D(2024, 12, 25): (3, Dec("21.33"), Dec("75.00"), Dec("1.50")),
                   D(2024, 12, 26): (None, None, None, Dec("0.00"))}


def test_rounding_is_exact_half_away_from_zero(spark):
    p = json.dumps({"hourly": {"time": [f"2024-12-25T0{h}:00" for h in range(4)],
                               "temperature_2m": [20.1, 20.2, 20.1, 20.1],
                               "relative_humidity_2m": [0.125, 0.125, 0.125, 0.125],
                               "precipitation": [0.005, 0, 0, 0],
                               "weathercode": [1, 2, 2, 1]}})
    f = _fetches(spark, [(1, None, dt.datetime(2025, 1, 1), 200, None, p)])
    r = weather.daily_weather(f).collect()[0]
    assert (r.weather_code, r.temperature, r.humidity, r.precipitation) == (
        1, Dec("20.13"), Dec("0.13"), Dec("0.01"))


def test_empty_and_failed_responses(spark):
    f = _fetches(spark, [
        (1, "j", dt.datetime(2025, 1, 1), 200, None, "{}"),
        (2, "j", dt.datetime(2025, 1, 1), 200, None, '{"hourly": {"time": []}}'),
        (3, "j", dt.datetime(2025, 1, 1), 429, "rate limited", None),
        (4, "j", dt.datetime(2025, 1, 1), None, "timeout", None)])
    assert weather_explode(f).count() == 0
    assert sorted(r.fetch_id for r in failed_chunks(f).collect()) == [3, 4]


def test_latest_response_wins_a_day(spark):
    newer = json.dumps({"hourly": {"time": ["2024-12-25T05:00"], "temperature_2m": [30.0],
                                   "weathercode": [2.0]}})
    f = _fetches(spark, [(1, "j", dt.datetime(2025, 1, 1), 200, None, PAYLOAD),
                         (2, "j", dt.datetime(2025, 1, 2), 200, None, newer)])
    got = {r.day: (r.weather_code, r.temperature, r.humidity, r.precipitation)
           for r in weather.merge_chunks(f).collect()}
    assert got[D(2024, 12, 25)] == (2, Dec("30.00"), None, Dec("0.00"))
    assert got[D(2024, 12, 26)] == (None, None, None, Dec("0.00"))


def test_date_chunks_cover_span_once(spark):
    days = spark.createDataFrame([(1, D(2025, 1, 1)), (1, D(2025, 3, 5))],
                                 "file_id long, sale_day_manual date")
    got = sorted((r.chunk_start, r.chunk_end) for r in weather.date_chunks(days).collect())
    assert got == [(D(2025, 1, 1), D(2025, 1, 31)), (D(2025, 2, 1), D(2025, 3, 3)),
                   (D(2025, 3, 4), D(2025, 3, 5))]


def test_apply_weather_overwrites_with_nulls(spark):
    table = spark.createDataFrame(
        [(D(2024, 12, 26), "Loaf", None, None, "NA", 2, 1, Dec("1.00"), Dec("1.00"),
          Dec("1.00"), 0, 0),
         (D(2024, 12, 27), "Bun", None, None, "b1", 1, 1, Dec("1.00"), Dec("1.00"),
          Dec("1.00"), 0, 0)],
        "sale_day_manual date, item_name string, item_variation_name string, "
        "category_name string, variation_id string, quantity int, weather_code int, "
        "temperature decimal(5,2), humidity decimal(5,2), precipitation decimal(6,2), "
        "is_holiday smallint, is_local_event smallint")
    daily = weather.daily_weather(_fetches(spark, [(1, "j", dt.datetime(2025, 1, 1), 200,
                                                    None, PAYLOAD)]))
    out = {r.item_name: r for r in weather.apply_weather(table, daily).collect()}
    assert (out["Loaf"].weather_code, out["Loaf"].temperature,
            out["Loaf"].precipitation) == (None, None, Dec("0.00"))
    assert out["Bun"].temperature == Dec("1.00")
    assert weather.apply_weather(table, daily).count() == 2
    assert daily.filter(F.col("day") == D(2024, 12, 25)).count() == 1


def test_backfill_logs_failed_ranges_and_days(spark, caplog):
    from bakeline import jobs
    from .conftest import data_dir
    with caplog.at_level("INFO", logger="bakeline.jobs"):
        jobs.backfill_weather(spark, data_dir("sf0.001"))
    failed = jobs.failed_chunks(spark, data_dir("sf0.001")).count()
    assert f"backfill_weather: {failed} failed weather requests" in caplog.text and "days given weather" in caplog.text


def test_only_responses_of_the_runs_are_merged(spark):
    payload = json.dumps({"hourly": {"time": ["2025-01-01T00:00"], "temperature_2m": [20.0]}})
    rows = [(i, job, dt.datetime(2025, 1, 2), None, payload) for i, job in enumerate(["a", "b", None, "c"])]
    fetches = spark.createDataFrame(rows, "fetch_id long, job_id string, fetched_at timestamp, error string, payload string")
    files = spark.createDataFrame([(1, "a"), (2, "a"), (3, None), (4, "c")], "file_id long, job_id string")
    assert sorted(r.job_id for r in weather.merge_chunks(fetches, files).collect()) == ["a", "c"]


def test_equal_responses_are_read_once(spark):
    payload = json.dumps({"hourly": {"time": ["2025-01-01T00:00"], "temperature_2m": [20.0]}})
    rows = [(i, "a", dt.datetime(2025, 1, 2), None, payload) for i in range(5)] + [(9, "b", dt.datetime(2025, 1, 1), None, payload)]
    fetches = spark.createDataFrame(rows, "fetch_id long, job_id string, fetched_at timestamp, error string, payload string")
    different = weather.different_responses(fetches)
    assert sorted(r.fetch_id for r in different.collect()) == [4, 9]
    assert weather.daily_weather(different).collect() == weather.daily_weather(fetches).collect()
