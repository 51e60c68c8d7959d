"""Build small upload tables in tests."""

from __future__ import annotations

import datetime as dt

from bakeline.schema import UPLOAD_FILES_SCHEMA, UPLOAD_LINES_SCHEMA


def upload(spark, files: list[tuple]):
    """``files``: (file_id, name, received_at, text) with lines separated by newlines.
    Returns (files, lines) DataFrames; job ids are derived from the file id."""
    f_rows, l_rows = [], []
    for file_id, name, received, text in files:
        f_rows.append((file_id, f"job-{file_id}", name, "tester", received))
        for n, line in enumerate(text.split("\n")):
            l_rows.append((file_id, n, line))
    return (spark.createDataFrame(f_rows, UPLOAD_FILES_SCHEMA),
            spark.createDataFrame(l_rows, UPLOAD_LINES_SCHEMA))


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2025, 1, day, hour, 0, 0)
