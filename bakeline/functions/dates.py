"""Date parsing, time-zone and calendar expressions that do not depend on the session
time zone."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from .text import strip_whitespace

# English month names and their three-letter abbreviations, January first.
MONTH_NAMES = ("january", "february", "march", "april", "may", "june", "july",
               "august", "september", "october", "november", "december")
MONTH_ABBREVIATIONS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep",
                       "oct", "nov", "dec")

# A day in any accepted form, with or without a time of day after it. Any other text matches the
# last branch, which has no groups.
_DAY = (r"^(?:(?:(\d{4})([/-])(\d{1,2})\2(\d{1,2})"        # year, month, day
        r"|(\d{4})(\d{2})(\d{2})"                          # the same without marks
        r"|(\d{1,2})([/.-])(\d{1,2})\9(\d{4}|\d{2})"       # day, month, year
        r"|(\d{1,2}) +([A-Za-z]+) +(\d{4}|\d{2}))"         # day, name of the month, year
        r"(?:[ T]\d{1,2}:\d{2}(?::\d{2})?)?|(?s:.*))$")
_YEAR_MONTH_DAY = "$1$5$11$14-$3$6$10$13-$4$7$8$12"


def _month_numbers() -> Column:
    pairs = []
    for i, (name, abbr) in enumerate(zip(MONTH_NAMES, MONTH_ABBREVIATIONS), start=1):
        pairs += [F.lit(name), F.lit(i)]
        if abbr != name:
            pairs += [F.lit(abbr), F.lit(i)]
    return F.create_map(*pairs)


def _year_month_day(raw: Column) -> Column:
    """The year, month and day in a cell, as they are written there, joined by '-'; just '--'
    if it holds no day."""
    return F.regexp_replace(strip_whitespace(raw), _DAY, _YEAR_MONTH_DAY)


def _full_year(text: Column) -> Column:
    """Two-digit years 00-68 are 20xx and 69-99 are 19xx."""
    century = F.when(text < "69", F.lit("20")).otherwise(F.lit("19"))
    return F.when(F.substring(text, 3, 1) == "-", F.concat(century, text)).otherwise(text)


def _day(text: Column) -> Column:
    """The date of year, month and day joined by '-'; the month may be a name."""
    parts = F.split(text, "-")
    month = F.try_element_at(_month_numbers(), F.lower(F.get(parts, 1))).cast("string")
    named = F.concat(F.get(parts, 0), F.lit("-"), month, F.lit("-"), F.get(parts, 2))
    return F.coalesce(text.try_cast("date"), named.try_cast("date"))


def parse_sale_day(raw: Column) -> Column:
    """Sale day from raw text as one expression (see :func:`with_sale_day` for the
    faster column-by-column form).

    Year-first is year-month-day (``yyyy-M-d``, ``yyyy/M/d``, ``yyyyMMdd``); everything
    else is day-first: ``d/M/yy(yy)`` with '/', '-' or '.' (one separator throughout),
    or ``d Month yy(yy)`` and ``d Mon yy(yy)`` in any case. Month-first is never assumed. A time
    of day after it is passed over.
    """
    return _day(_full_year(_year_month_day(raw)))


def with_sale_day(df, raw: str, out: str):
    """Add column ``out``: the sale day parsed from text column ``raw``; NULL when
    ``raw`` is NULL, unparsable or an impossible date. One regular expression runs per row. The
    code that Spark generates has to stay small: Java interprets methods of over 8,000 bytes
    instead of compiling them, which makes parsing several times slower."""
    text = f"__{out}_text"
    df = df.withColumn(text, _year_month_day(F.col(raw)))
    df = df.withColumn(text, _full_year(F.col(text)))
    return df.withColumn(out, _day(F.col(text))).drop(text)


_ISO_INSTANT = (r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?)"
                r"(Z|[+-]\d{2}:\d{2})?$")


def local_day_of_instant(raw: Column, tz: str) -> Column:
    """Calendar day in zone ``tz`` of an ISO-8601 date-time text.

    The text is a date and a time joined by 'T' or a space, with optional seconds and
    fraction, then optionally 'Z' or a ±hh:mm offset; without an offset it is UTC.
    Any other text gives NULL. The arithmetic runs on wall-clock values, so the session
    time zone plays no part.
    """
    ok = raw.rlike(_ISO_INSTANT)
    text = F.concat(F.regexp_extract(raw, _ISO_INSTANT, 1), F.lit("T"),
                    F.regexp_extract(raw, _ISO_INSTANT, 2))
    wall = text.try_cast("timestamp_ntz")
    offset = F.regexp_extract(raw, _ISO_INSTANT, 3)
    sign = F.when(F.substring(offset, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    minutes = F.when(F.length(offset) == 6,
                     sign * (F.substring(offset, 2, 2).cast("int") * 60
                             + F.substring(offset, 5, 2).cast("int"))).otherwise(F.lit(0))
    utc_wall = wall - F.make_dt_interval(F.lit(0), F.lit(0), minutes, F.lit(0))
    local_wall = F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall)
    return F.when(ok, F.to_date(local_wall))


def sunday_first_weekday(day: Column) -> Column:
    """0 for Sunday up to 6 for Saturday."""
    return (F.dayofweek(day) - 1).cast("smallint")


def monday_first_weekday(day: Column) -> Column:
    """0 for Monday up to 6 for Sunday."""
    return F.weekday(day).cast("smallint")


def easter_sunday(year: Column) -> Column:
    """Gregorian Easter Sunday of ``year`` by the anonymous (Meeus/Jones/Butcher) rule."""
    y = year
    a = y % 19
    b = F.floor(y / 100).cast("int")
    c = y % 100
    d = F.floor(b / 4).cast("int")
    e = b % 4
    f = F.floor((b + 8) / 25).cast("int")
    g = F.floor((b - f + 1) / 3).cast("int")
    h = (a * 19 + b - d - g + 15) % 30
    i = F.floor(c / 4).cast("int")
    k = c % 4
    el = (e * 2 + i * 2 - h - k + 32) % 7
    m = F.floor((a + h * 11 + el * 22) / 451).cast("int")
    month = F.floor((h + el - m * 7 + 114) / 31).cast("int")
    day = ((h + el - m * 7 + 114) % 31) + 1
    return F.make_date(y, month, day)


def iso_utc_text(ts: Column) -> Column:
    """ISO-8601 text of an instant in UTC: ``yyyy-MM-ddTHH:mm:ss``, then ``.ffffff`` only
    when the microseconds are not zero, then ``+00:00``. NULL stays NULL.

    Built from epoch microseconds, so the session time zone plays no part.
    """
    us = F.unix_micros(ts)
    secs = F.floor(us / 1_000_000).cast("long")
    frac = (us - secs * 1_000_000).cast("long")
    day = F.date_from_unix_date(F.floor(secs / 86400).cast("int"))
    sod = (secs - F.floor(secs / 86400).cast("long") * 86400).cast("int")
    hms = F.format_string("%02d:%02d:%02d", F.floor(sod / 3600).cast("int"),
                          F.floor((sod % 3600) / 60).cast("int"), sod % 60)
    fraction = F.when(frac != 0, F.format_string(".%06d", frac)).otherwise(F.lit(""))
    return F.when(ts.isNotNull(),
                  F.concat(day.cast("string"), F.lit("T"), hms, fraction, F.lit("+00:00")))
