"""Keep the run-state table current while ledger events stream in.

The table holds, for each run, its events folded into a few fields and its log. A micro-batch
folds its own events and merges them into the rows of their runs. So the stream has no state
of its own that would grow with every run and log line: finished runs only take room in the
table, and events that arrive late are still merged. The fold doesn't depend on the order of
events, so batch boundaries, restarts from the checkpoint and replayed events change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..operators.ledger import fold_columns, merge_columns, state_columns
from ..schema import RUN_EVENTS_SCHEMA
from ..session import shared_dir
from .state_table import merge_rows


def start_run_state_stream(spark: SparkSession, events_dir: str, state_path: str,
                           checkpoint: str, max_files_per_trigger: int | None = None,
                           available_now: bool = True) -> StreamingQuery:
    """Start the stream from Parquet event files landing in ``events_dir``."""
    shared_dir(spark)
    reader = spark.readStream.schema(RUN_EVENTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))

    def write(batch: DataFrame, batch_id: int) -> None:
        folded = batch.groupBy("job_id").agg(*fold_columns())
        merge_rows(batch.sparkSession, state_path, folded, "job_id", merge_columns())

    writer = (reader.parquet(events_dir).writeStream.foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_run_state(spark: SparkSession, state_path: str) -> DataFrame:
    """The current state of every run, as :func:`bakeline.operators.ledger.run_state` gives it."""
    return spark.read.parquet(state_path).select(*state_columns())
