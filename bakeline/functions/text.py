"""Text cleaning and CSV field splitting as Spark column expressions."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, functions as F, types as T

# Whole-cell values read as missing (the default NA tokens of common CSV readers).
NA_TOKENS = (
    "", "NA", "N/A", "n/a", "#N/A", "#N/A N/A", "#NA", "<NA>", "NULL", "null",
    "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Delimiters recognised in upload headers, in tie-break order.
DELIMITERS = (",", "\t", ";", "|")

# Every character that Unicode takes for white space.
_WHITESPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
               "\u2028\u2029\u202f\u205f\u3000")


def strip_whitespace(c: Column) -> Column:
    """Remove leading and trailing Unicode whitespace (tabs and no-break spaces too)."""
    return F.btrim(c, F.lit(_WHITESPACE))


def na_to_null(c: Column) -> Column:
    """NULL when the whole value is one of the NA tokens, else the value unchanged."""
    return F.when(c.isin(*NA_TOKENS), F.lit(None).cast("string")).otherwise(c)


def _field_pattern(delimiter: str) -> str:
    d = "\\t" if delimiter == "\t" else "\\" + delimiter if delimiter in "|.^$*+?()[]{}\\" else delimiter
    # A field is either a whole double-quoted run (doubled quotes inside) or any text up
    # to the next delimiter; every field is followed by a delimiter because one is
    # appended to the line. Possessive quantifiers keep long quoted notes cheap.
    return '("(?:[^"]++|"")*+"|[^' + d + ']*+)' + d


def split_fields(line: Column, delimiter: Column) -> Column:
    """Split a CSV line into its raw fields (quotes kept), honouring double quotes.

    ``delimiter`` holds one of :data:`DELIMITERS` per row; each branch uses a constant
    pattern, so the regular expression is compiled once per task. Lines without quotes, which
    most are, need none.
    """
    expr = None
    for d in DELIMITERS:
        quoted = F.regexp_extract_all(F.concat(line, F.lit(d)), F.lit(_field_pattern(d)), 1)
        fields = F.when(F.contains(line, F.lit('"')), quoted).otherwise(F.split(line, "\\|" if d == "|" else d))
        expr = F.when(delimiter == d, fields) if expr is None else expr.when(delimiter == d, fields)
    return expr


def unquote(c: Column) -> Column:
    """A field wholly in double quotes loses them, and a doubled quote inside becomes one.

    Plain string functions (no regular expression) keep this cheap on every cell.
    """
    inner = F.substring(c, F.lit(2), F.length(c) - 2)
    quoted = (F.startswith(c, F.lit('"')) & F.endswith(c, F.lit('"')) & (F.length(c) >= 2)
              & ~F.contains(F.replace(inner, F.lit('""'), F.lit("")), F.lit('"')))
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(c)


def count_outside_quotes(text: Column, ch: str) -> Column:
    """Occurrences of ``ch`` in ``text`` outside double-quoted runs."""
    bare = F.regexp_replace(text, '"[^"]*"', "")
    return F.length(bare) - F.length(F.replace(bare, F.lit(ch), F.lit("")))


def detect_delimiter(header: Column) -> Column:
    """The most frequent of comma, tab, semicolon and pipe outside quotes; ties go to
    that order, and a header with none of them gives comma."""
    counts = [count_outside_quotes(header, d) for d in DELIMITERS]
    best = F.greatest(*counts)
    expr = F.when(best == 0, F.lit(","))
    for d, n in zip(DELIMITERS, counts):
        expr = expr.when(n == best, F.lit(d))
    return expr


@F.pandas_udf(T.StringType())
def compatible_text(texts: pd.Series) -> pd.Series:
    """Texts in Unicode's compatibility composition (NFKC), which turns full-width letters
    into plain ones. Spark has no function for it; only header cells need it."""
    return texts.str.normalize("NFKC")


def clean_header(name: Column) -> Column:
    """A header name as the alias list writes it: compatible letters in lower case, no
    byte-order mark, and one underscore for white space within the name."""
    plain = strip_whitespace(F.replace(compatible_text(name), F.lit("\ufeff"), F.lit("")))
    return F.lower(F.regexp_replace(plain, r"(?U)\s+", "_"))
