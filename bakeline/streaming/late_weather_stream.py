"""Bring the weather of days in the fact table up to date as archive responses arrive.

For each day the latest response counts, whenever it comes in. A small table beside the fact
table remembers which response each day's weather was taken from, one row per calendar day;
so an older response that arrives late changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.weather import daily_from_hours
from ..plans.backfill import failed_range_log, rewrite_days
from ..schema import WEATHER_COLUMNS, WEATHER_FETCHES_SCHEMA
from ..session import shared_dir
from ..sources.versions import read_latest, write_next
from ..sources.weather import failed_chunks, successful, weather_explode


def start_late_weather_stream(spark: SparkSession, responses_dir: str, table_path: str, days_path: str, log_path: str,
                              checkpoint: str, max_files_per_trigger: int | None = None,
                              available_now: bool = True) -> StreamingQuery:
    """Start the stream over responses that land as Parquet files in ``responses_dir``.

    All rows of a day take the day's four values, nulls included; only months with such days
    are rewritten. ``days_path`` keeps the weather of each day with its source, and ``log_path``
    one line for each failed request. The order of arrival, batch boundaries, restarts and
    repeated batches make no difference.
    """
    shared_dir(spark)
    reader = spark.readStream.schema(WEATHER_FETCHES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        (failed_range_log(failed_chunks(batch)).withColumn("batch_id", F.lit(int(batch_id)))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(log_path))
        new = daily_from_hours(weather_explode(successful(batch), keep=("fetched_at",)), sources=True).checkpoint(eager=True)
        if new.isEmpty():
            return
        known = read_latest(session, days_path)
        held = new if known is None else known.unionByName(new)
        rest = [c for c in new.columns if c != "day"]
        latest = (held.groupBy("day").agg(F.max_by(F.struct(*rest), F.struct("fetched_at", "fetch_id")).alias("w"))
                  .select("day", "w.*").checkpoint(eager=True))
        rewrite_days(session, table_path, latest.join(F.broadcast(new.select("day")), "day", "left_semi"), WEATHER_COLUMNS)
        write_next(latest, days_path)

    writer = reader.parquet(responses_dir).writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
