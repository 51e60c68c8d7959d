"""Hourly weather archive responses: landing, failures, and one row per hour."""

from __future__ import annotations

import json
import re
import time
import urllib.error
import urllib.parse
import urllib.request
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, functions as F, types as T

from ..schema import HOURLY_PAYLOAD_SCHEMA

# Hourly variables requested from the archive, in the order of the response arrays.
HOURLY_VARIABLES = ("temperature_2m", "relative_humidity_2m", "precipitation", "weathercode")

# Public historical-weather endpoint the service queries.
ARCHIVE_URL = "https://archive-api.open-meteo.com/v1/archive"


def successful(fetches: DataFrame) -> DataFrame:
    """Requests that returned a payload and no error."""
    return fetches.filter(F.col("payload").isNotNull() & F.col("error").isNull())


def failed_chunks(fetches: DataFrame) -> DataFrame:
    """Requests that failed (an error or no payload), with their run, range, status and
    error text; the run goes on without them. Empty responses are not failures."""
    failed = fetches.filter(F.col("error").isNotNull() | F.col("payload").isNull())
    return failed.select("fetch_id", "job_id", "start_date", "end_date",
                         F.col("http_status").cast("int").alias("http_status"), "error")


def weather_explode(fetches: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per non-NULL element of ``hourly.time`` in each payload.

    ``time`` is local wall-clock time (no zone conversion). Each variable is the element
    at the same position of its array: NULL when the element is null, the array is
    shorter or the variable is absent. Codes written as 3.0 become 3. A payload without
    ``hourly`` or with an empty time array gives no rows. ``keep`` names extra request
    columns to carry along.
    """
    parsed = fetches.select("fetch_id", *keep,
                            F.from_json("payload", HOURLY_PAYLOAD_SCHEMA)["hourly"].alias("h"))
    hours = parsed.select("fetch_id", *keep, "h",
                          F.posexplode(F.col("h.time")).alias("pos", "time_text"))
    hours = hours.filter(F.col("time_text").isNotNull())
    return hours.select(
        "fetch_id", *keep,
        F.col("time_text").try_cast("timestamp_ntz").alias("time"),
        F.get(F.col("h.temperature_2m"), F.col("pos")).alias("temperature_2m"),
        F.get(F.col("h.relative_humidity_2m"), F.col("pos")).alias("relative_humidity_2m"),
        F.get(F.col("h.precipitation"), F.col("pos")).alias("precipitation"),
        F.get(F.col("h.weathercode"), F.col("pos")).cast("int").alias("weathercode"),
    )


FETCH_RESULT_SCHEMA = T.StructType([
    T.StructField("chunk_start", T.DateType()),
    T.StructField("chunk_end", T.DateType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("error", T.StringType()),
    T.StructField("payload", T.StringType()),
])

# A fetcher takes (latitude, longitude, timezone, start, end) and returns
# (http_status, error, payload); it must not raise.
Fetcher = Callable[[float, float, str, object, object], tuple]


def http_fetcher(timeout_s: float = 60.0, url: str = ARCHIVE_URL) -> Fetcher:
    """Fetch the hourly variables for an inclusive date range over HTTPS."""

    def fetch(latitude, longitude, timezone, start, end):
        query = urllib.parse.urlencode({
            "latitude": latitude, "longitude": longitude, "timezone": timezone,
            "start_date": str(start), "end_date": str(end),
            "hourly": ",".join(HOURLY_VARIABLES)})
        try:
            with urllib.request.urlopen(f"{url}?{query}", timeout=timeout_s) as resp:
                body = resp.read().decode("utf-8")
                json.loads(body)
                return resp.status, None, body
        except urllib.error.HTTPError as exc:
            return exc.code, f"HTTP {exc.code}: {exc.reason}", None
        except Exception as exc:  # timeouts, connection and decoding errors
            return None, f"{type(exc).__name__}: {exc}", None

    return fetch


def remembering(fetcher: Fetcher, folder: str) -> Fetcher:
    """``fetcher``, but each answer is landed in ``folder`` as soon as it arrives, and a range
    that has been answered there for the same position is not asked for again. So a task that
    is repeated after a failure only asks for what is still open; failed requests stay open.

    ``folder`` must be one that all machines share: a path, or an address that Arrow's file
    systems know.
    """

    def fetch(latitude, longitude, timezone, start, end):
        from pyarrow import fs

        local = folder.split(":", 1)[-1] if folder.startswith("file:") else folder
        system, root = fs.FileSystem.from_uri(local)
        place = re.sub(r"[^A-Za-z0-9.-]", "-", f"{latitude}_{longitude}_{timezone}_{start}_{end}")
        path = f"{root}/{place}.json"
        if system.get_file_info(path).type == fs.FileType.File:
            with system.open_input_stream(path) as f:
                return 200, None, f.read().decode("utf-8")
        status, error, payload = fetch_new(latitude, longitude, timezone, start, end)
        if error is None and payload is not None:
            system.create_dir(root, recursive=True)
            unfinished = f"{path}.{uuid.uuid4().hex}"
            with system.open_output_stream(unfinished) as f:
                f.write(payload.encode("utf-8"))
            system.move(unfinished, path)
        return status, error, payload

    fetch_new = fetcher
    return fetch


def weather_fetch(chunks: DataFrame, latitude: float, longitude: float, timezone: str,
                  fetcher: Fetcher | None = None, pause_s: float = 0.4,
                  max_parallel: int = 4) -> DataFrame:
    """Request each ``(chunk_start, chunk_end)`` range on the executors and return the
    responses as rows ``(chunk_start, chunk_end, fetched_at, http_status, error,
    payload)``; a failed request is a row with an error, never an exception.

    Distinct ranges are requested once. ``max_parallel`` caps the number of tasks (and
    so concurrent requests) to respect the service's rate limits, and each task pauses
    ``pause_s`` after a successful request. The result should be written out (landed)
    before use, since every action on a lazy plan would request again.
    """
    fetch = fetcher or http_fetcher()
    ranges = chunks.select("chunk_start", "chunk_end").distinct()
    ranges = ranges.repartition(max_parallel, "chunk_start")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for start, end in zip(pdf["chunk_start"], pdf["chunk_end"]):
                status, error, payload = fetch(latitude, longitude, timezone, start, end)
                out.append((start, end, pd.Timestamp.now(tz="UTC"), status, error, payload))
                if error is None and pause_s:
                    time.sleep(pause_s)
            frame = pd.DataFrame(out, columns=[f.name for f in FETCH_RESULT_SCHEMA.fields])
            frame["http_status"] = frame["http_status"].astype("Int32")
            yield frame

    return ranges.mapInPandas(run, FETCH_RESULT_SCHEMA)


def offline_fetcher(reason: str = "offline: archive service not reachable") -> Fetcher:
    """A fetcher for runs without network access: every request fails with ``reason``
    and the range is reported as failed."""

    def fetch(latitude, longitude, timezone, start, end):
        return None, reason, None

    return fetch


def cached_responses(landed: DataFrame, latitude: float, longitude: float, timezone: str) -> DataFrame:
    """Latest successful landed response per requested range at this position and in ``timezone``:
    ``(chunk_start, chunk_end, fetched_at, http_status, error, payload)``."""
    ok = successful(landed).filter(
        (F.col("timezone") == timezone) & (F.col("latitude") == latitude)
        & (F.col("longitude") == longitude))
    latest = F.max_by(F.struct("fetched_at", "http_status", "error", "payload"),
                      F.struct("fetched_at", "fetch_id"))
    return (ok.groupBy(F.col("start_date").alias("chunk_start"),
                       F.col("end_date").alias("chunk_end"))
            .agg(latest.alias("r"))
            .select("chunk_start", "chunk_end", "r.fetched_at",
                    F.col("r.http_status").cast("int").alias("http_status"),
                    "r.error", "r.payload"))


def fetch_with_cache(chunks: DataFrame, latitude: float, longitude: float, timezone: str,
                     landed: DataFrame | None = None, fetcher: Fetcher | None = None,
                     pause_s: float = 0.4, max_parallel: int = 4) -> DataFrame:
    """Responses for each distinct request range: served from earlier landed responses
    when one exists for the same range, otherwise requested with ``fetcher``. Adds
    ``source`` ('cache' or 'request')."""
    ranges = chunks.select("chunk_start", "chunk_end").distinct()
    cols = [f.name for f in FETCH_RESULT_SCHEMA.fields]
    if landed is None:
        missing, served = ranges, None
    else:
        cache = cached_responses(landed, latitude, longitude, timezone)
        served = ranges.join(cache, ["chunk_start", "chunk_end"]).select(*cols)
        missing = ranges.join(cache, ["chunk_start", "chunk_end"], "left_anti")
    requested = weather_fetch(missing, latitude, longitude, timezone, fetcher, pause_s,
                              max_parallel).withColumn("source", F.lit("request"))
    if served is None:
        return requested
    return served.withColumn("source", F.lit("cache")).unionByName(requested)


# Failed requests as plain SQL (DuckDB dialect).
FAILED_CHUNKS_SQL = """
SELECT fetch_id, job_id, start_date, end_date, CAST(http_status AS INTEGER) AS http_status,
       error
FROM weather_fetches WHERE error IS NOT NULL OR payload IS NULL
"""

# One row per hour of each payload (DuckDB dialect).
WEATHER_EXPLODE_SQL = """
WITH p AS (
  SELECT fetch_id, json_extract(payload, '$.hourly') AS h
  FROM weather_fetches WHERE payload IS NOT NULL),
i AS (
  SELECT fetch_id, h, unnest(range(CAST(coalesce(json_array_length(h, '$.time'), 0) AS BIGINT))) AS i
  FROM p WHERE h IS NOT NULL)
SELECT fetch_id,
  CAST(json_extract_string(h, '$.time[' || i || ']') AS TIMESTAMP) AS time,
  CAST(json_extract_string(h, '$.temperature_2m[' || i || ']') AS DOUBLE) AS temperature_2m,
  CAST(json_extract_string(h, '$.relative_humidity_2m[' || i || ']') AS DOUBLE)
      AS relative_humidity_2m,
  CAST(json_extract_string(h, '$.precipitation[' || i || ']') AS DOUBLE) AS precipitation,
  CAST(trunc(CAST(json_extract_string(h, '$.weathercode[' || i || ']') AS DOUBLE)) AS INTEGER)
      AS weathercode
FROM i
WHERE json_extract_string(h, '$.time[' || i || ']') IS NOT NULL
"""
