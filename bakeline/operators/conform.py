"""Conform uploaded CSV files into clean, typed sale rows.

Header names are matched against an alias list, cells are typed leniently (day-first
dates, truncated quantities, NA tokens as NULL), whole files are accepted or rejected,
and each file is reduced to one row per sale key, the last line winning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..functions.dates import local_day_of_instant, with_sale_day
from ..functions.numbers import coerce_quantity, out_of_range, whole_quantity, with_number
from ..functions.text import (
    clean_header, detect_delimiter, na_to_null, split_fields, strip_whitespace, unquote)
from ..schema import DEFAULT_TIMEZONE
from ..session import ship_package
from .joins import join_lookup, materialize
from ..sources.uploads import CSV_NAME, data_lines, header_lines

# Accepted header spellings, after cleaning, for each target column.
HEADER_ALIASES = {
    "sale_day_manual": ("sale_day_manual", "sale_date", "order_date", "date"),
    "item_name": ("item_name", "name", "item"),
    "item_variation_name": ("item_variation_name", "item_variation", "variation_name", "variation"),
    "category_name": ("category_name", "category", "cat_name"),
    "variation_id": ("variation_id", "item_variation_id", "sku"),
    "quantity": ("quantity", "qty"),
    "created_at": ("created_at",),
}

# Columns an upload must provide (a created_at column may stand in for the day).
REQUIRED_COLUMNS = ("sale_day_manual", "item_name", "quantity")

# Number of cleaned header names quoted in a missing-column message.
HEADERS_IN_MESSAGE = 25

# Number of offending day cells quoted in a bad-day message.
BAD_DAYS_IN_MESSAGE = 5

# Reason of uploads set aside for a quantity that the table can't hold.
BAD_QUANTITY = "bad_quantity"

TARGETS = tuple(HEADER_ALIASES)


def _alias_map() -> Column:
    pairs = []
    for target, aliases in HEADER_ALIASES.items():
        for alias in aliases:
            pairs += [F.lit(alias), F.lit(target)]
    return F.create_map(*pairs)


def _pos(target: str) -> str:
    return f"pos_{target}"


def header_fields(files: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per header field of each CSV upload: its position, raw (unquoted) name,
    cleaned name, whether it repeats an earlier raw name, and its alias target."""
    ship_package(files.sparkSession)
    h = header_lines(files, lines).withColumn("delimiter", detect_delimiter(F.col("header")))
    fields = h.select(
        "file_id", "delimiter",
        F.size(split_fields(F.col("header"), F.col("delimiter"))).cast("int").alias("n_fields"),
        F.posexplode(split_fields(F.col("header"), F.col("delimiter"))).alias("position", "raw"))
    fields = fields.withColumn("name", unquote(F.col("raw")))
    # Headers are one line per file, so this window over (file, name) stays small.
    first = F.min("position").over(Window.partitionBy("file_id", "name"))
    return fields.select(
        "file_id", "delimiter", "n_fields", F.col("position").cast("int").alias("position"),
        "name", clean_header(F.col("name")).alias("header"),
        (F.col("position") > first).alias("repeated"),
    ).withColumn("target", F.try_element_at(_alias_map(), F.col("header")))


def header_resolution(files: DataFrame, lines: DataFrame) -> DataFrame:
    """``(file_id, target, position, header)``: for each CSV upload and target column,
    the right-most field mapped to it, ignoring fields that repeat an earlier raw name."""
    f = header_fields(files, lines).filter(F.col("target").isNotNull() & ~F.col("repeated"))
    best = F.max_by(F.struct("position", "header"), F.col("position"))
    return (f.groupBy("file_id", "target").agg(best.alias("w"))
            .select("file_id", "target", "w.position", "w.header"))


def file_layouts(files: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per CSV upload with a header: delimiter, header width, the position of
    every target column (NULL when absent) and the first cleaned header names."""
    f = header_fields(files, lines)
    usable = F.col("target").isNotNull() & ~F.col("repeated")
    aggs = [F.max(F.when(usable & (F.col("target") == t), F.col("position"))).alias(_pos(t))
            for t in TARGETS]
    names = F.transform(F.array_sort(F.collect_list(F.struct("position", "header"))),
                        lambda x: x["header"])
    return f.groupBy("file_id").agg(
        F.first("delimiter").alias("delimiter"), F.first("n_fields").alias("n_fields"),
        *aggs, F.slice(names, 1, HEADERS_IN_MESSAGE).alias("headers"))


_CELL_TARGETS = ("sale_day_manual", "created_at", "item_name", "item_variation_name",
                 "category_name", "variation_id", "quantity")


def line_cells(files: DataFrame, lines: DataFrame, tz: str = DEFAULT_TIMEZONE,
               layouts: DataFrame | None = None, only_files: DataFrame | None = None
               ) -> DataFrame:
    """Every data line of every CSV upload with a header, split by its file's delimiter,
    with the cells of the mapped columns (unquoted, NA tokens as NULL) and the sale day.

    ``day_raw`` is the sale-day cell, or the created_at cell when the file has no day
    column; ``sale_day`` is its parsed date (NULL when missing or unparsable). Each step
    adds a column, so every expression is evaluated once per line.
    """
    if layouts is None:
        layouts = materialize(file_layouts(files, lines))
    lookup = layouts.drop("headers")
    # Unquoting and NA tokens are applied to the whole field array in higher-order
    # expressions, which keeps the generated code of this wide stage small.
    fields = F.col("fields")
    plain = F.when(F.contains(F.col("line"), F.lit('"')), F.transform(fields, unquote)).otherwise(fields)
    cells = F.transform(plain, na_to_null)
    data = data_lines(lines)
    if only_files is not None:
        data = join_lookup(data, only_files, ["file_id"], "left_semi", spread="line_no")
    df = join_lookup(data, lookup, ["file_id"], spread="line_no")
    df = df.withColumn("fields", split_fields(F.col("line"), F.col("delimiter"))).select(
        "file_id", "line_no", "n_fields",
        F.col(_pos("sale_day_manual")).isNotNull().alias("has_day"),
        F.col(_pos("created_at")).isNotNull().alias("has_created_at"),
        F.col(_pos("item_name")).isNotNull().alias("has_item_name"),
        F.col(_pos("quantity")).isNotNull().alias("has_quantity"),
        *[F.col(_pos(t)) for t in _CELL_TARGETS],
        cells.alias("cells"))
    df = df.select(
        "file_id", "line_no", "n_fields", F.size("cells").alias("line_fields"),
        "has_day", "has_created_at", "has_item_name", "has_quantity",
        *[F.get(F.col("cells"), F.col(_pos(t))).alias(f"{t}_raw") for t in _CELL_TARGETS])
    df = df.withColumn("day_raw", F.when(F.col("has_day"), F.col("sale_day_manual_raw"))
                       .otherwise(F.col("created_at_raw")))
    df = with_sale_day(df, "sale_day_manual_raw", "parsed_day")
    df = df.withColumn("created_day", local_day_of_instant(F.when(~F.col("has_day"), F.col("created_at_raw")), tz))
    sale_day = F.when(F.col("has_day"), F.col("parsed_day")).when(
        F.col("has_created_at"), F.col("created_day"))
    return df.withColumn("sale_day", sale_day).drop(
        "parsed_day", "created_day", "sale_day_manual_raw", "created_at_raw")


def parse_sale_day_rows(files: DataFrame, lines: DataFrame) -> DataFrame:
    """``(file_id, line_no, raw, sale_day)`` for each data line of CSV uploads that map a
    sale-day column."""
    c = line_cells(files, lines).filter("has_day")
    return (c.select("file_id", "line_no", F.col("day_raw").alias("raw"), "sale_day"))


def created_at_day_rows(files: DataFrame, lines: DataFrame,
                        tz: str = DEFAULT_TIMEZONE) -> DataFrame:
    """``(file_id, line_no, raw, sale_day)`` for CSV uploads that have a created_at column
    and no sale-day column: the calendar day of the instant in ``tz``."""
    c = line_cells(files, lines, tz).filter(~F.col("has_day") & F.col("has_created_at"))
    return (c.select("file_id", "line_no", F.col("day_raw").alias("raw"), "sale_day"))


def coerce_quantity_rows(files: DataFrame, lines: DataFrame) -> DataFrame:
    """``(file_id, line_no, raw, quantity)`` for CSV uploads that map a quantity column."""
    c = line_cells(files, lines).filter("has_quantity")
    return (c.select("file_id", "line_no", F.col("quantity_raw").alias("raw"),
                     coerce_quantity(F.col("quantity_raw")).alias("quantity")))


def keyed_lines(cells: DataFrame) -> DataFrame:
    """All data lines reduced to one row per (file, sale day, trimmed item name,
    variation id): the last line's values (``w``) and the ``number`` in its quantity cell,
    whether the item name is present, the widest line and the number of lines. Lines with an
    unparsable day or no item name form their own groups. Reduced map-side before the shuffle,
    so a hot key or a huge file is combined per partition first, and sorted by a hash, which is
    compared faster than the key's texts."""
    keyed = cells.select(
        "file_id", "line_no", "line_fields",
        F.col("sale_day").alias("sale_day_manual"),
        strip_whitespace(F.col("item_name_raw")).alias("item_name"),
        F.coalesce(F.col("variation_id_raw"), F.lit("NA")).alias("variation_id"),
        "item_variation_name_raw", "category_name_raw", "quantity_raw")
    last = F.max_by(F.struct("line_no", "item_variation_name_raw", "category_name_raw",
                             "quantity_raw"), F.col("line_no"))
    key = ("file_id", "sale_day_manual", "item_name", "variation_id")
    rows = keyed.withColumn("hash", F.xxhash64(*key)).groupBy("hash", *key).agg(
        last.alias("w"),
        F.max(F.col("item_name").isNotNull()).alias("named"),
        F.max("line_fields").alias("max_line_fields"),
        F.count(F.lit(1)).alias("n_lines")).drop("hash")
    return with_number(rows, F.col("w.quantity_raw"), "number")


def file_stats(keyed: DataFrame) -> DataFrame:
    """Per file: the widest data line and the number of lines with a bad day."""
    bad = F.when(F.col("sale_day_manual").isNull(), F.col("n_lines")).otherwise(F.lit(0))
    return keyed.groupBy("file_id").agg(
        F.max("max_line_fields").alias("max_line_fields"),
        F.sum(bad).alias("n_bad_days"))


def _verdict_columns(layouts: DataFrame):
    return layouts.select(
        "file_id", "n_fields",
        *[F.col(_pos(t)).isNotNull().alias(f"has_{t}") for t in
          ("sale_day_manual", "created_at", "item_name", "quantity")])


def _reasons(files: DataFrame, layouts: DataFrame, stats: DataFrame) -> DataFrame:
    v = (files.select("file_id", "file_name").dropDuplicates(["file_id"])
         .join(_verdict_columns(layouts), "file_id", "left")
         .join(stats, "file_id", "left"))
    is_csv = F.col("file_name").rlike(CSV_NAME)
    no_day = ~F.coalesce(F.col("has_sale_day_manual") | F.col("has_created_at"), F.lit(False))
    no_item = ~F.coalesce(F.col("has_item_name"), F.lit(False))
    no_qty = ~F.coalesce(F.col("has_quantity"), F.lit(False))
    missing = F.filter(F.array(F.when(no_day, F.lit("sale_day_manual")),
                               F.when(no_item, F.lit("item_name")),
                               F.when(no_qty, F.lit("quantity"))),
                       lambda x: x.isNotNull())
    reason = (F.when(~is_csv, F.lit("bad_name"))
              .when(F.col("max_line_fields") > F.col("n_fields"), F.lit("surplus_field"))
              .when(no_day | no_item | no_qty, F.lit("missing_columns"))
              .when(F.col("n_bad_days") > 0, F.lit("bad_day")))
    return v.select("file_id", reason.alias("reason"), missing.alias("missing_list"))


def accepted_files(files: DataFrame, layouts: DataFrame, stats: DataFrame) -> DataFrame:
    """``(file_id)`` of the uploads that pass every rule."""
    return _reasons(files, layouts, stats).filter(F.col("reason").isNull()).select("file_id")


def first_bad_days(files: DataFrame, lines: DataFrame, layouts: DataFrame, stats: DataFrame,
                   tz: str = DEFAULT_TIMEZONE) -> DataFrame:
    """``(file_id, bad)``: the first offending lines (line, raw day) of each file that
    has bad days. Only those files' lines are read again."""
    bad_files = stats.filter(F.col("n_bad_days") > 0).select("file_id")
    cells = line_cells(files, lines, tz, layouts, only_files=bad_files)
    # Bad lines first, then by line; the rank filter becomes a per-partition limit
    # before the shuffle, and copies of a line share a rank.
    rank = F.dense_rank().over(Window.partitionBy("file_id").orderBy(
        F.col("sale_day").isNull().desc(), F.col("line_no")))
    return (cells.select("file_id", "line_no", "day_raw", "sale_day")
            .withColumn("rank", rank)
            .filter((F.col("rank") <= BAD_DAYS_IN_MESSAGE) & F.col("sale_day").isNull())
            .groupBy("file_id")
            .agg(F.array_sort(F.collect_set(F.struct("line_no", "day_raw"))).alias("bad")))


def upload_validation(files: DataFrame, lines: DataFrame, cells: DataFrame | None = None,
                      tz: str = DEFAULT_TIMEZONE, layouts: DataFrame | None = None,
                      keyed: DataFrame | None = None, stats: DataFrame | None = None) -> DataFrame:
    """Accept or reject every upload, naming the first rule that fails.

    Rules in order: ``bad_name`` (not '.csv'), ``surplus_field`` (a data line with more
    fields than the header), ``missing_columns`` (no day or created_at, no item name or
    no quantity; ``missing`` lists them), ``bad_day`` (a data line whose day is NULL or
    unparsable; ``bad_days`` quotes the first five such cells by line). A header-only
    file is accepted.
    """
    if layouts is None:
        layouts = materialize(file_layouts(files, lines))
    if keyed is None:
        if cells is None:
            cells = line_cells(files, lines, tz, layouts)
        keyed = keyed_lines(cells)
    if stats is None:
        stats = materialize(file_stats(keyed))
    v = _reasons(files, layouts, stats).join(
        first_bad_days(files, lines, layouts, stats, tz), "file_id", "left")
    empty = F.array().cast("array<string>")
    return v.select(
        "file_id",
        F.col("reason").isNull().alias("accepted"),
        "reason",
        F.when(F.col("reason") == "missing_columns", F.col("missing_list"))
        .otherwise(empty).alias("missing"),
        F.when(F.col("reason") == "bad_day",
               F.transform(F.col("bad"), lambda x: x["day_raw"])).otherwise(empty)
        .alias("bad_days"),
    )


def rejection_message(validation: DataFrame, layouts: DataFrame) -> DataFrame:
    """``(file_id, reason, message)`` for rejected uploads, as the run log reports them."""
    v = validation.filter(~F.col("accepted")).join(
        layouts.select("file_id", "headers"), "file_id", "left")
    msg = (F.when(F.col("reason") == "bad_name", F.lit("the file name does not end in .csv"))
           .when(F.col("reason") == "surplus_field",
                 F.lit("some line has more fields than the header names"))
           .when(F.col("reason") == "missing_columns",
                 F.concat(F.lit("no column found for "),
                          F.array_join(F.col("missing"), ", "),
                          F.lit("; the header has "),
                          F.array_join(F.coalesce(F.col("headers"), F.array()), ", ")))
           .when(F.col("reason") == BAD_QUANTITY, F.lit("a quantity does not fit a 32-bit integer"))
           .otherwise(F.concat(F.lit("sale days that can't be read, such as "),
                               F.array_join(F.col("bad_days"), ", ", "NULL"))))
    return v.select("file_id", "reason", msg.alias("message"))


def set_aside_bad_quantities(validation: DataFrame, keyed: DataFrame) -> DataFrame:
    """``validation`` with uploads rejected that would store a quantity beyond 32 bits, so
    that one such cell fails its own upload instead of all that are loaded with it."""
    bad = (keyed.filter(F.col("named") & out_of_range(F.col("number")))
           .select("file_id", F.lit(True).alias("beyond")).distinct())
    found = F.col("accepted") & F.coalesce("beyond", F.lit(False))
    return (validation.join(bad, "file_id", "left")
            .withColumn("reason", F.when(found, BAD_QUANTITY).otherwise(F.col("reason")))
            .withColumn("accepted", F.col("accepted") & ~found).select(*validation.columns))


def parse_sales(files: DataFrame, lines: DataFrame, validation: DataFrame | None = None,
                tz: str = DEFAULT_TIMEZONE, layouts: DataFrame | None = None,
                cells: DataFrame | None = None, keyed: DataFrame | None = None,
                keep_raw: bool = False, stats: DataFrame | None = None) -> DataFrame:
    """Clean sale rows of every accepted upload, one per (file, day, item, variation id).

    Names are trimmed of Unicode whitespace (case and accents kept); a missing
    variation id becomes 'NA' and ids are not trimmed; quantities are truncated and junk
    gives 0; lines without an item name are dropped. Among a file's lines with the same
    key the last by ``line_no`` wins and quantities are not summed.

    The lines are parsed once: acceptance is derived from the same keyed aggregate (its
    shuffle is reused), so no second pass over the lines is needed. With ``keep_raw`` the
    quantity's cell is kept as ``raw``.
    """
    if layouts is None:
        layouts = materialize(file_layouts(files, lines))
    if keyed is None:
        if cells is None:
            cells = line_cells(files, lines, tz, layouts)
        keyed = keyed_lines(cells)
    if validation is None:
        accepted = accepted_files(files, layouts, file_stats(keyed) if stats is None else stats)
    else:
        accepted = validation.filter("accepted").select("file_id")
    rows = keyed.filter("named").join(accepted, "file_id", "left_semi")
    return rows.select(
        "file_id", F.col("w.line_no").alias("line_no"), "sale_day_manual", "item_name",
        strip_whitespace(F.col("w.item_variation_name_raw")).alias("item_variation_name"),
        strip_whitespace(F.col("w.category_name_raw")).alias("category_name"),
        "variation_id",
        whole_quantity(F.col("number"), F.col("w.quantity_raw")).alias("quantity"),
        *([F.col("w.quantity_raw").alias("raw")] if keep_raw else []))


def conform_uploads(files: DataFrame, lines: DataFrame, tz: str = DEFAULT_TIMEZONE,
                    materialize_keys: bool = True, reject_quantities: bool = False) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(layouts, validation, sales) of a set of uploads.

    The per-file layouts and the keyed lines are materialized in the shared folder, so
    the lines are parsed once however many plans use the validation and the sales, and
    later steps do not depend on recomputing the parse after a lost executor. With
    ``reject_quantities``, a quantity beyond 32 bits rejects its upload; otherwise it
    raises when the sales are read."""
    layouts = materialize(file_layouts(files, lines))
    keyed = keyed_lines(line_cells(files, lines, tz, layouts))
    if materialize_keys:
        keyed = materialize(keyed)
    stats = materialize(file_stats(keyed))
    validation = upload_validation(files, lines, tz=tz, layouts=layouts, keyed=keyed, stats=stats)
    if reject_quantities:
        # One row for each upload. Plans that use the sales would otherwise read the lines of
        # uploads with bad days again, each for itself.
        validation = materialize(set_aside_bad_quantities(validation, keyed))
    sales = parse_sales(files, lines, validation if reject_quantities else None, tz=tz,
                        layouts=layouts, keyed=keyed, stats=stats)
    return layouts, validation, sales
