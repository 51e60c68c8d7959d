"""The upload job end to end on small uploads: upsert rules, enrichment reach, repeated
and re-grouped uploads, and the ledger."""

import datetime as dt
import decimal
import json
import os
from bakeline.sources import fact_table
from bakeline.schema import FACT_SCHEMA
from .uploads import upload

D = dt.date
Dec = decimal.Decimal

SECOND = "date,item,sku,qty\n25/12/2024,Scone,s1,9\n28/12/2024,Tart,t1,4"

FETCH_SCHEMA = ("fetch_id bigint, job_id string, latitude double, longitude double, "
                "timezone string, start_date date, end_date date, fetched_at timestamp, "
                "http_status int, error string, payload string")


def _payload(days):
    times, temps = [], []
    for day, temp in days:
        times.append(f"{day}T10:00")
        temps.append(temp)
    return json.dumps({"hourly": {"time": times, "temperature_2m": temps,
                                  "relative_humidity_2m": [50] * len(times),
                                  "precipitation": [0.0] * len(times),
                                  "weathercode": [1] * len(times)}})


def _fetches(spark, rows):
    return spark.createDataFrame(
        [(fid, job, -33.87, 151.2, "Australia/Sydney", D(2024, 12, 1), D(2024, 12, 31),
          dt.datetime(2025, 1, 1, fid), 200, None, _payload(days)) for fid, job, days in rows],
        FETCH_SCHEMA)


def _empty_table(spark, path):
    fact_table.create_sales_table(spark, path)


def _table(spark, path):
    return {(r.sale_day_manual, r.item_name, r.variation_id): r
            for r in fact_table.read_sales_table(spark, path).collect()}


def test_table_schema_is_declared(spark, workdir):
    path = os.path.join(workdir, "t")
    _empty_table(spark, path)
    df = fact_table.read_sales_table(spark, path)
    types = {f.name: f.dataType for f in df.schema.fields}
    for f in FACT_SCHEMA.fields:
        assert types[f.name] == f.dataType
