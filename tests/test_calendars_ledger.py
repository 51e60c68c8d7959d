"""Holiday calendar, day flags and the run ledger."""

import datetime as dt

import pytest

from bakeline.functions.dates import easter_sunday
from bakeline.schema import RUN_EVENTS_SCHEMA

D = dt.date


def test_easter(spark):
    df = spark.createDataFrame([(2000,), (2011,), (2024,), (2025,)], "y int")
    got = [r.e for r in df.select(easter_sunday(df.y).alias("e")).orderBy("e").collect()]
    assert got == [D(2000, 4, 23), D(2011, 4, 24), D(2024, 3, 31), D(2025, 4, 20)]


def _events(spark, rows):
    full = [(job, seq, dt.datetime(2025, 1, 1, 0, 0, seq), event, value)
            for job, seq, event, value in rows]
    return spark.createDataFrame(full, RUN_EVENTS_SCHEMA)
