"""Day and time results do not depend on the session time zone."""

import pytest

from bakeline import jobs

from .compare import rows_of_spark
from .conftest import data_dir

JOBS = [jobs.created_at_days, jobs.run_status, jobs.daily_weather, jobs.sale_dow,
        jobs.parse_sales]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_session_time_zone_does_not_matter(spark, job):
    folder = data_dir("sf0.001")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = rows_of_spark(job(spark, folder))
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        other = rows_of_spark(job(spark, folder))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert other == utc
