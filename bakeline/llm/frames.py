"""Shared plumbing of the text operators: Arrow batches, clashing names, written tables."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType, _parse_datatype_string

from ..session import new_work_dir, ship_package

# Text bytes handed to an operator at a time; bounds a Python worker's memory.
BATCH_BYTES = 8 << 20


def without(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """``df`` without columns that an operator is about to add (compared as Spark does,
    ignoring case), so that its results replace older columns of the same name."""
    taken = {n.lower() for n in names}
    keep = [c for c in df.columns if c.lower() not in taken]
    return df if len(keep) == len(df.columns) else df.select(*[F.col(f"`{c}`") for c in keep])


# Folders of tables written in each open block of :func:`temporary_tables`, the innermost last.
_TEMPORARY: list[list[str]] = []


def written(df: DataFrame, name: str, outlives: bool = False) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back: it is computed once,
    later plans read only the columns they need, and lost executors cost nothing.

    Within a block of :func:`temporary_tables` the table is deleted when the block ends, or, if
    it ``outlives`` the block, when the next outer one does.
    """
    path = f"{new_work_dir(df.sparkSession, name)}/table.parquet"
    if len(_TEMPORARY) > outlives:
        _TEMPORARY[-1 - outlives].append(path)
    # Texts take a third less disk than with Spark's default, and no more time.
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that :func:`written` makes in this block when it ends. No DataFrame that
    reads them may be used afterwards."""
    _TEMPORARY.append([])
    try:
        yield
    finally:
        for path in _TEMPORARY.pop():
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        free_shuffles(spark)


def free_shuffles(spark: SparkSession) -> None:
    """Have the shuffle files of finished plans deleted. Spark does so when the driver collects
    garbage; one with much free memory would let them pile up."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def slices(batch: pa.RecordBatch, limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``limit`` bytes."""
    step = max(1, int(batch.num_rows * limit / max(batch.nbytes, 1)))
    for start in range(0, batch.num_rows, step):
        yield batch.slice(start, step)


def raw_texts(column: pa.Array) -> list[bytes]:
    """The texts as UTF-8 bytes; a null text counts as empty."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def texts(column: pa.Array) -> list[str]:
    """The texts as strings; a null text counts as empty."""
    return [t.decode("utf-8", "replace") for t in raw_texts(column)]


def add_columns(df: DataFrame, source: str, fields: str,
                start: Callable[[], Callable[[pa.Array], Sequence]]) -> DataFrame:
    """Append columns computed in Python from column ``source``, keeping all others.

    ``fields`` is a DDL string. ``start`` runs once per task and returns the function that
    turns an Arrow array into one sequence of values per new column.
    """
    ship_package(df.sparkSession)
    new = _parse_datatype_string(fields)
    df = without(df, new.names)
    schema = StructType([*df.schema.fields, *new.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        compute, kinds = start(), [to_arrow_type(f.dataType) for f in new.fields]
        for batch in batches:
            for part in slices(batch):
                made = compute(part.column(part.schema.get_field_index(source)))
                made = [pa.array(v, type=k) for v, k in zip(made, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns, *made],
                                                 names=[*part.schema.names, *new.names])
            # Workers are used again by later tasks; they shouldn't hold on to free memory.
            batch = part = made = None
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema)
