"""Requesting weather on the executors: each distinct range once, failures kept as rows,
cached ranges served without a request."""

import datetime as dt
import json
import os
from bakeline.plans.fetch import weather_on_demand
from bakeline.sources import weather

D = dt.date


def _fake_fetcher(latitude, longitude, timezone, start, end):
    # Made-up archive behaviour for the test: ranges starting in February fail.
    if start.month == 2:
        return 503, "HTTP 503: unavailable", None
    days = (end - start).days + 1
    times = [f"{start + dt.timedelta(days=i)}T12:00" for i in range(days)]
    return 200, None, json.dumps({"hourly": {"time": times, "temperature_2m": [20.0] * days}})


def test_fetch_each_range_once_and_keep_failures(spark):
    chunks = spark.createDataFrame(
        [(1, D(2025, 1, 1), D(2025, 1, 31)), (2, D(2025, 1, 1), D(2025, 1, 31)),
         (1, D(2025, 2, 1), D(2025, 2, 3))], "file_id long, chunk_start date, chunk_end date")
    got = weather.weather_fetch(chunks, -33.9, 151.2, "Australia/Sydney", _fake_fetcher,
                                pause_s=0.0, max_parallel=2).collect()
    assert len(got) == 2
    by_start = {r.chunk_start: r for r in got}
    assert by_start[D(2025, 2, 1)].error.startswith("HTTP 503")
    assert by_start[D(2025, 2, 1)].payload is None and by_start[D(2025, 2, 1)].http_status == 503
    ok = by_start[D(2025, 1, 1)]
    assert ok.http_status == 200 and len(json.loads(ok.payload)["hourly"]["time"]) == 31


def test_cached_ranges_are_not_requested(spark):
    landed = spark.createDataFrame(
        [(7, None, -33.9, 151.2, "Australia/Sydney", D(2025, 1, 1), D(2025, 1, 31),
          dt.datetime(2025, 2, 1), 200, None, '{"hourly": {"time": []}}')],
        "fetch_id bigint, job_id string, latitude double, longitude double, timezone string, "
        "start_date date, end_date date, fetched_at timestamp, http_status int, error string, "
        "payload string")
    chunks = spark.createDataFrame([(D(2025, 1, 1), D(2025, 1, 31)), (D(2025, 3, 1), D(2025, 3, 2))],
                                   "chunk_start date, chunk_end date")
    rows = {r.chunk_start: r for r in weather.fetch_with_cache(
        chunks, -33.9, 151.2, "Australia/Sydney", landed=landed,
        fetcher=weather.offline_fetcher(), pause_s=0.0).collect()}
    assert rows[D(2025, 1, 1)].source == "cache"
    assert rows[D(2025, 3, 1)].source == "request" and rows[D(2025, 3, 1)].error.startswith("offline")


def test_a_killed_task_asks_only_for_what_is_still_open(spark, workdir):
    asked = os.path.join(workdir, "asked")

    def dies_once(latitude, longitude, timezone, start, end):
        # Made-up archive: the task that asks for the third range is killed, the first time.
        with open(asked, "a") as f:
            f.write(f"{start}\n")
        if start == D(2025, 1, 3) and open(asked).read().count(str(start)) == 1:
            os._exit(1)
        return _fake_fetcher(latitude, longitude, timezone, start, end)

    days = [D(2025, 1, 1), D(2025, 1, 2), D(2025, 1, 3), D(2025, 2, 1)]
    chunks = spark.createDataFrame([(d, d) for d in days], "chunk_start date, chunk_end date")
    fetcher = weather.remembering(dies_once, os.path.join(workdir, "answers"))
    for _ in range(2):
        got = weather.weather_fetch(chunks, -33.9, 151.2, "Australia/Sydney", fetcher, pause_s=0.0, max_parallel=1).collect()
        assert {r.chunk_start for r in got if r.error is None} == set(days[:3])
    times = [open(asked).read().count(str(d)) for d in days]
    # Each answered range once, and the third again after its task died; the failed one each time.
    assert times[:3] == [1, 1, 2] and times[3] >= 2
