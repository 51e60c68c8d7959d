"""Streams over landing folders: a crash in the middle of a batch, a restart, and input that
arrives out of order leave the same table."""

import datetime as dt
import os

import pytest

from bakeline.schema import WEATHER_FETCHES_SCHEMA
from bakeline.sources import fact_table
from bakeline.streaming import late_weather_stream

from .test_ingest import _payload

D = dt.date


def test_older_weather_that_arrives_late_changes_nothing(spark, workdir):
    responses, table, days, log, checkpoint = (os.path.join(workdir, n) for n in ("responses", "t", "days", "log", "checkpoint"))
    sold = [(D(2025, 1, i), "Scone", "NA", 3) for i in (1, 2, 3)]
    fact_table.write_sales_table(spark.createDataFrame(sold, "sale_day_manual date, item_name string, variation_id string, quantity int"), table)

    def arrive(fetch_id, payload, error=None):
        row = (fetch_id, None, 0.0, 0.0, "UTC", D(2025, 1, 1), D(2025, 1, 3), dt.datetime(2025, 2, fetch_id), 200, error, payload)
        spark.createDataFrame([row], WEATHER_FETCHES_SCHEMA).write.mode("append").parquet(responses)
        late_weather_stream.start_late_weather_stream(spark, responses, table, days, log, checkpoint).awaitTermination()
        return {r.sale_day_manual.day: r.temperature and float(r.temperature) for r in fact_table.read_sales_table(spark, table).collect()}

    assert arrive(5, _payload([("2025-01-01", 20.0)])) == {1: 20.0, 2: None, 3: None}
    assert arrive(4, _payload([("2025-01-01", 10.0), ("2025-01-02", 11.0)])) == {1: 20.0, 2: 11.0, 3: None}
    assert arrive(6, None, "timeout") == {1: 20.0, 2: 11.0, 3: None}
    assert ["timeout" in r.line for r in spark.read.parquet(log).collect()] == [True]
