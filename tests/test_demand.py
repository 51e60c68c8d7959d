"""Weather coverage of uploads, on rows made up for the test."""

import datetime as dt

from bakeline.plans.demand import weather_coverage

D = dt.date


def test_coverage_names_only_ranges_that_left_days_without_weather(spark):
    days = spark.createDataFrame([(1, D(2025, 1, 1)), (1, D(2025, 1, 2)), (1, D(2025, 2, 1)), (2, D(2025, 1, 1))], "file_id long, day date")
    files = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "file_id long, job_id string")
    got = spark.createDataFrame([(1, D(2025, 1, 1)), (1, D(2025, 1, 2)), (2, D(2025, 1, 1))], "file_id long, day date")
    failed = spark.createDataFrame([("a", D(2025, 1, 1), D(2025, 1, 31)), ("a", D(2025, 2, 1), D(2025, 2, 3)),
                                    ("a", D(2025, 2, 1), D(2025, 2, 3)), ("b", D(2025, 1, 1), D(2025, 1, 3))],
                                   "job_id string, start_date date, end_date date")
    rows = {r.file_id: r for r in weather_coverage(days, files, got, failed).collect()}
    assert sorted(rows) == [1, 2]
    assert (rows[1].sale_days, rows[1].weather_days, rows[1].share) == (3, 2, 2 / 3)
    assert [tuple(r) for r in rows[1].failed_ranges] == [(D(2025, 2, 1), D(2025, 2, 3))]
    assert rows[2].share == 1.0 and rows[2].failed_ranges == []
