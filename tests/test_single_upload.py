"""A single upload run: success, and a rejected file that is logged, marked FAILED and
raised; plus schema evolution of a catalog table."""

import datetime as dt
import os

import pytest
from bakeline.sources import fact_table
from .uploads import upload


def test_add_weather_columns_to_catalog_table(spark, workdir):
    spark.sql("DROP TABLE IF EXISTS old_sales")
    spark.sql(f"CREATE TABLE old_sales (sale_day_manual DATE, item_name STRING, quantity INT) "
              f"USING parquet LOCATION '{os.path.join(workdir, 'old_sales')}'")
    assert fact_table.add_weather_columns_to_catalog_table(spark, "old_sales") == [
        "weather_code", "temperature", "humidity", "precipitation"]
    assert fact_table.add_weather_columns_to_catalog_table(spark, "old_sales") == []
    types = {f.name: f.dataType.simpleString() for f in spark.table("old_sales").schema.fields}
    assert types["temperature"] == "decimal(5,2)" and types["weather_code"] == "int"
    spark.sql("DROP TABLE old_sales")


def test_table_defaults_for_absent_columns(spark, workdir):
    path = os.path.join(workdir, "t")
    df = spark.createDataFrame([(dt.date(2025, 1, 1), "x", "NA")],
                               "sale_day_manual date, item_name string, variation_id string")
    fact_table.write_sales_table(df, path)
    r = fact_table.read_sales_table(spark, path).collect()[0]
    assert (r.quantity, r.is_holiday, r.is_local_event, r.temperature) == (0, 0, 0, None)


def test_files_follow_the_size_of_their_month(spark, workdir):
    path = os.path.join(workdir, "t")
    days = spark.range(0, 5000, 1, 12).selectExpr("date_add(date'2024-01-01', cast(id % 300 as int)) sale_day_manual",
                                                  "uuid() item_name", "'NA' variation_id")
    fact_table.write_sales_table(days, path)
    stored = fact_table.read_stored(spark, path)
    assert stored.count() == 5000 and len(stored.inputFiles()) == 10
