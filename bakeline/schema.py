"""Fixed schemas, keys and defaults of the sales service."""

from __future__ import annotations

from pyspark.sql import types as T

# Key of the fact table: one row per sale day, item and variation id.
SALE_KEY = ("sale_day_manual", "item_name", "variation_id")

# Columns an upload contributes, in their canonical order.
BATCH_COLUMNS = (
    "sale_day_manual",
    "item_name",
    "item_variation_name",
    "category_name",
    "variation_id",
    "quantity",
)

WEATHER_COLUMNS = ("weather_code", "temperature", "humidity", "precipitation")
FLAG_COLUMNS = ("is_holiday", "is_local_event")

# Fact table columns in storage order, without the generated weekday.
TABLE_COLUMNS = BATCH_COLUMNS + WEATHER_COLUMNS + FLAG_COLUMNS

# Fact table columns as the service reports them, with the Sunday=0 weekday.
REPORT_COLUMNS = BATCH_COLUMNS + ("sale_dow",) + WEATHER_COLUMNS + FLAG_COLUMNS

WEATHER_TYPES = {
    "weather_code": T.IntegerType(),
    "temperature": T.DecimalType(5, 2),
    "humidity": T.DecimalType(5, 2),
    "precipitation": T.DecimalType(6, 2),
}

FACT_SCHEMA = T.StructType([
    T.StructField("sale_day_manual", T.DateType()),
    T.StructField("item_name", T.StringType()),
    T.StructField("item_variation_name", T.StringType()),
    T.StructField("category_name", T.StringType()),
    T.StructField("variation_id", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("weather_code", T.IntegerType()),
    T.StructField("temperature", T.DecimalType(5, 2)),
    T.StructField("humidity", T.DecimalType(5, 2)),
    T.StructField("precipitation", T.DecimalType(6, 2)),
    T.StructField("is_holiday", T.ShortType()),
    T.StructField("is_local_event", T.ShortType()),
])

BATCH_SCHEMA = T.StructType([FACT_SCHEMA[c] for c in BATCH_COLUMNS])

DAILY_WEATHER_SCHEMA = T.StructType(
    [T.StructField("day", T.DateType())] + [FACT_SCHEMA[c] for c in WEATHER_COLUMNS])

HOURLY_PAYLOAD_SCHEMA = T.StructType([
    T.StructField("hourly", T.StructType([
        T.StructField("time", T.ArrayType(T.StringType())),
        T.StructField("temperature_2m", T.ArrayType(T.DoubleType())),
        T.StructField("relative_humidity_2m", T.ArrayType(T.DoubleType())),
        T.StructField("precipitation", T.ArrayType(T.DoubleType())),
        # Codes arrive both as 3 and as 3.0, so they are read as doubles.
        T.StructField("weathercode", T.ArrayType(T.DoubleType())),
    ])),
])

UPLOAD_FILES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("job_id", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("started_by", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

UPLOAD_LINES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

WEATHER_FETCHES_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("job_id", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("error", T.StringType()),
    T.StructField("payload", T.StringType()),
])

RUN_EVENTS_SCHEMA = T.StructType([
    T.StructField("job_id", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("event", T.StringType()),
    T.StructField("value", T.StringType()),
])

RUN_STATE_SCHEMA = T.StructType([
    T.StructField("job_id", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("started_by", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("finished_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("log", T.StringType()),
    T.StructField("ready_for_prediction", T.BooleanType()),
])

# Defaults of the site the service was built for.
DEFAULT_LATITUDE = -33.8908
DEFAULT_LONGITUDE = 151.2495
DEFAULT_TIMEZONE = "Australia/Sydney"
DEFAULT_CHUNK_DAYS = 31
DEFAULT_RUN_KIND = "INGEST_ENRICH"
DEFAULT_EVENT_AREA = "Harbour Quarter"
