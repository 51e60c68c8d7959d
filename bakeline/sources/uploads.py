"""Uploaded CSV files, stored one row per physical line, read as fields.

Uploads arrive as rows of ``upload_files`` (one per file) and ``upload_lines`` (one per
line, ``line_no`` 0 being the header). Files of any delimiter and header are read in one
pass: each file's layout is detected from its header line, attached to its lines by a
join on ``file_id``, and every line is split by its own file's delimiter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..functions.text import detect_delimiter, na_to_null, split_fields, unquote
from ..operators.joins import join_lookup

CSV_NAME = r"(?i)\.csv$"

# Most lines that a task parses, on average; it takes several seconds for them.
LINES_PER_TASK = 500_000


def csv_files(files: DataFrame) -> DataFrame:
    """Uploads whose name ends in '.csv' in any case."""
    return files.filter(F.col("file_name").rlike(CSV_NAME))


def header_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """``(file_id, header)``: line 0 of each CSV upload with a leading byte-order mark
    and a trailing carriage return removed. Repeated copies of a line collapse."""
    heads = (lines.filter(F.col("line_no") == 0)
             .groupBy("file_id").agg(F.min("line").alias("line")))
    heads = heads.join(csv_files(files).select("file_id"), "file_id", "left_semi")
    header = F.regexp_replace(F.regexp_replace("line", "^\uFEFF", ""), "\r$", "")
    return heads.select("file_id", header.alias("header"))


def csv_layouts(files: DataFrame, lines: DataFrame) -> DataFrame:
    """``(file_id, delimiter, n_fields)`` for every CSV upload with a header line."""
    h = header_lines(files, lines).withColumn("delimiter", detect_delimiter(F.col("header")))
    return h.select(
        "file_id", "delimiter",
        F.size(split_fields(F.col("header"), F.col("delimiter"))).cast("int").alias("n_fields"))


def _is_plain_scan(df: DataFrame) -> bool:
    """True when ``df`` reads files directly (possibly through a projection or filter),
    so asking for its partition count plans a scan and runs nothing."""
    plan = df._jdf.queryExecution().analyzed()
    while plan.getClass().getSimpleName() in ("Project", "Filter", "SubqueryAlias"):
        plan = plan.child()
    return plan.getClass().getSimpleName() == "LogicalRelation"


def spread_lines(lines: DataFrame) -> DataFrame:
    """Lines dealt to at least as many tasks as there are cores, and to more if tasks would
    parse more than :data:`LINES_PER_TASK` each, so that no task takes longer with more input.
    Hashing on (file, line) keeps a huge file from landing in one task. Well-split scans
    and derived inputs (already partitioned by an earlier step) are left as they are. A scan may
    have many splits and still read most lines in a few, as Parquet's row groups aren't cut, so
    the lines of each split are counted (from the files' footers)."""
    if not _is_plain_scan(lines):
        return lines
    splits = lines.groupBy(F.spark_partition_id().alias("split")).count()
    total, largest = splits.agg(F.sum("count"), F.max("count")).first()
    tasks = max(lines.sparkSession.sparkContext.defaultParallelism, -(-(total or 0) // LINES_PER_TASK))
    if not total or largest * tasks <= 1.5 * total:
        return lines
    return lines.repartition(tasks, "file_id", "line_no")


def data_lines(lines: DataFrame) -> DataFrame:
    """Data lines (``line_no`` 1 and up) without their trailing carriage return,
    skipping lines that are then empty."""
    # Looking for a character costs less than a regular expression for each line.
    text = F.when(F.contains(F.col("line"), F.lit("\r")), F.regexp_replace("line", "\r$", "")).otherwise(F.col("line"))
    return (spread_lines(lines).filter(F.col("line_no") >= 1)
            .select("file_id", "line_no", text.alias("line"))
            .filter(F.col("line") != ""))


def csv_scan(files: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per field of every data line of every CSV upload:
    ``(file_id, line_no, position, value)``, ``value`` unquoted and NULL for NA tokens.

    A short line gives the fields it has and
    a long line all of them.
    """
    layouts = csv_layouts(files, lines).select("file_id", "delimiter")
    fields = join_lookup(data_lines(lines), layouts, ["file_id"], spread="line_no").select(
        "file_id", "line_no",
        F.posexplode(split_fields(F.col("line"), F.col("delimiter"))).alias("position", "raw"))
    return fields.select(
        "file_id", "line_no", F.col("position").cast("int").alias("position"),
        na_to_null(unquote(F.col("raw"))).alias("value"))
