"""The keyed sales fact table, stored as Parquet partitioned by sale month.

The table holds the columns of :data:`~bakeline.schema.FACT_SCHEMA`, partitioned by
``sale_month`` (``yyyymm``) so that an upload rewrites only the months it touches.
Two bookkeeping columns record which upload created a row (``_born``) and which upload
last set its names and quantity (``_version``); they make repeated or out-of-order
uploads converge to the same table, and readers that ask for the declared schema never
see them. The Sunday=0 weekday is computed on read, not stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from ..functions.dates import monday_first_weekday, sunday_first_weekday
from ..schema import FACT_SCHEMA, REPORT_COLUMNS, WEATHER_COLUMNS, WEATHER_TYPES

PARTITION = "sale_month"

# Order of an upload among all uploads: arrival instant, then file id.
UPLOAD_ORDER = T.StructType([
    T.StructField("received_at", T.TimestampType()),
    T.StructField("file_id", T.LongType()),
])

BOOKKEEPING = ("_born", "_version")

STORED_SCHEMA = T.StructType(
    list(FACT_SCHEMA.fields)
    + [T.StructField(c, UPLOAD_ORDER) for c in BOOKKEEPING]
    + [T.StructField(PARTITION, T.IntegerType())])


def sale_month(day) -> "F.Column":
    """Partition value ``yyyymm`` of a sale day."""
    return (F.year(day) * 100 + F.month(day)).cast("int")


def with_bookkeeping(df: DataFrame) -> DataFrame:
    """Add NULL bookkeeping columns where absent (rows of unknown origin)."""
    for c in BOOKKEEPING:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast(UPLOAD_ORDER))
    return df


def add_weather_columns(df: DataFrame) -> DataFrame:
    """Bring an older table up to the current schema: add each absent weather column
    as a typed NULL; present columns keep their values. Repeatable."""
    for c in WEATHER_COLUMNS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast(WEATHER_TYPES[c]))
    return df


def with_sale_dow(df: DataFrame) -> DataFrame:
    """Add the generated weekday ``sale_dow`` (Sunday = 0)."""
    return df.withColumn("sale_dow", sunday_first_weekday(F.col("sale_day_manual")))


# Values of columns a writer leaves out: no quantity is 0 and no flag is 0.
COLUMN_DEFAULTS = {"quantity": 0, "is_holiday": 0, "is_local_event": 0}


def with_defaults(df: DataFrame) -> DataFrame:
    """Add absent table columns with their defaults (NULL where none is declared)."""
    for f in FACT_SCHEMA.fields:
        if f.name not in df.columns:
            df = df.withColumn(f.name, F.lit(COLUMN_DEFAULTS.get(f.name)).cast(f.dataType))
    return df


def conform_table(df: DataFrame) -> DataFrame:
    """Cast a frame to the stored layout: declared columns and types (absent ones take
    their defaults), bookkeeping and partition columns."""
    df = with_bookkeeping(with_defaults(add_weather_columns(df)))
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in FACT_SCHEMA.fields]
    cols += [F.col(c) for c in BOOKKEEPING]
    return df.select(*cols, sale_month(F.col("sale_day_manual")).alias(PARTITION))


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def create_sales_table(spark: SparkSession, path: str) -> None:
    """Create an empty table at ``path`` if nothing is there yet."""
    if not table_exists(spark, path):
        empty = spark.createDataFrame([], STORED_SCHEMA)
        empty.write.mode("errorifexists").partitionBy(PARTITION).parquet(path)


def write_sales_table(df: DataFrame, path: str) -> None:
    """Write rows into the table, replacing exactly the months present in ``df``
    (dynamic partition overwrite); other months are untouched. Writing the same rows
    again gives the same table.

    Rows are first dealt by month, so that a month has as many files as its size needs, and
    a large one is still written by several tasks. ``df`` may read the table itself: old files
    are replaced only when all new ones are complete."""
    (conform_table(df).hint("rebalance", PARTITION).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(PARTITION).parquet(path))


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """Stored rows with bookkeeping and partition columns, read with the declared
    schema (never inferred)."""
    return spark.read.schema(STORED_SCHEMA).parquet(path)


def read_sales_table(spark: SparkSession, path: str) -> DataFrame:
    """The table as the service reports it: declared columns plus ``sale_dow``."""
    return with_sale_dow(read_stored(spark, path)).select(*REPORT_COLUMNS)


def staging_rows(rows: DataFrame) -> DataFrame:
    """Long-format staging rows with the Monday=0 weekday; no variation id."""
    return rows.select("file_id", "item_name", "item_variation_name", "category_name",
                       "sale_day_manual", "quantity",
                       monday_first_weekday(F.col("sale_day_manual")).alias("sale_dow"))



def add_weather_columns_to_catalog_table(spark: SparkSession, name: str) -> list[str]:
    """Add the weather columns a catalog table lacks (``ALTER TABLE ... ADD COLUMNS``);
    returns the names added. Repeatable: present columns are left alone."""
    present = {f.name for f in spark.table(name).schema.fields}
    missing = [c for c in WEATHER_COLUMNS if c not in present]
    if missing:
        cols = ", ".join(f"{c} {WEATHER_TYPES[c].simpleString()}" for c in missing)
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({cols})")
    return missing


def import_jdbc_table(spark: SparkSession, url: str, table: str, path: str,
                      properties: dict[str, str] | None = None,
                      partition_column: str | None = None, lower_bound=None,
                      upper_bound=None, num_partitions: int | None = None) -> None:
    """Copy an existing fact table from a database into the Parquet table at ``path``
    (months present in the source are replaced). Give a numeric or date
    ``partition_column`` with bounds to read it in parallel slices."""
    reader_args = dict(url=url, table=table, properties=properties or {})
    if partition_column:
        reader_args.update(column=partition_column, lowerBound=lower_bound,
                           upperBound=upper_bound, numPartitions=num_partitions or 8)
    source = spark.read.jdbc(**reader_args)
    create_sales_table(spark, path)
    write_sales_table(source, path)


# The fact table as written and read back, with the generated weekday (DuckDB dialect).
SALES_TABLE_SQL = """
SELECT sale_day_manual, item_name, item_variation_name, category_name, variation_id,
  quantity, CAST(dayofweek(sale_day_manual) AS SMALLINT) AS sale_dow, weather_code,
  temperature, humidity, precipitation, is_holiday, is_local_event
FROM daily_items_sale
"""

# An older table without weather columns and a current one, both brought up to date
# (DuckDB dialect).
ADD_WEATHER_COLUMNS_SQL = """
SELECT 'dropped' AS variant, sale_day_manual, item_name, variation_id, quantity,
  CAST(NULL AS INTEGER) AS weather_code, CAST(NULL AS DECIMAL(5,2)) AS temperature,
  CAST(NULL AS DECIMAL(5,2)) AS humidity, CAST(NULL AS DECIMAL(6,2)) AS precipitation,
  is_holiday, is_local_event
FROM daily_items_sale
UNION ALL
SELECT 'full' AS variant, sale_day_manual, item_name, variation_id, quantity, weather_code,
  temperature, humidity, precipitation, is_holiday, is_local_event
FROM daily_items_sale
"""
