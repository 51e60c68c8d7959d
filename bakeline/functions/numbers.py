"""Lenient number parsing for upload cells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from .text import strip_whitespace

# Optional sign, digits with an optional fraction (or a bare fraction), optional exponent.
_DECIMAL_NUMBER = r"^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?$"


def _number(raw: Column) -> Column:
    """The finite decimal number in a cell, else NULL."""
    s = strip_whitespace(raw)
    number = F.when(s.rlike(_DECIMAL_NUMBER), s.try_cast("double"))
    return F.when(~F.isnan(number) & (F.abs(number) != F.lit(float("inf"))), number)


def with_number(df: DataFrame, raw: Column, out: str) -> DataFrame:
    """Add column ``out``: the finite decimal number in a cell, else NULL. It is made column by
    column, so that each expression runs once per row."""
    text = strip_whitespace(raw)
    df = df.withColumn(out, F.when(text.rlike(_DECIMAL_NUMBER), text.try_cast("double")))
    return df.withColumn(out, F.when(F.abs(F.col(out)) != F.lit(float("inf")), F.col(out)))


def is_number(raw: Column) -> Column:
    """Whether a cell holds a finite decimal number; false for NULL."""
    return _number(raw).isNotNull()


def out_of_range(number: Column) -> Column:
    """Whether a number is one that a 32-bit integer can't hold."""
    return F.coalesce((number >= F.lit(2147483648.0)) | (number <= F.lit(-2147483649.0)), F.lit(False))


def coerce_quantity(raw: Column) -> Column:
    """Integer quantity from a raw cell, truncated toward zero.

    NULL, blank and anything that is not a finite decimal number ('inf', 'NaN', '2,5',
    '12kg', words) give 0; negatives pass. A value outside the 32-bit range raises,
    failing the job instead of storing a wrong number.
    """
    return whole_quantity(_number(raw), raw)


def whole_quantity(number: Column, raw: Column) -> Column:
    """:func:`coerce_quantity` of a cell whose number is known."""
    return (F.when(out_of_range(number),
                   F.raise_error(F.concat(F.lit("quantity out of integer range: "), raw)).cast("int"))
            .otherwise(F.coalesce(number, F.lit(0.0)).cast("int")))
