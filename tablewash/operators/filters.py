"""Row filters: the WHERE clauses of the cleaning and exploration jobs.

Each takes and returns a DataFrame and keeps the rows where its predicate
is true; a NULL predicate drops the row, as in SQL. All are plain Catalyst
predicates, so comparisons with literals on scanned columns reach the
Parquet reader as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from tablewash.functions.expressions import ColumnLike, col
from tablewash.functions.predicates import (
    all_null,
    compare,
    equals,
    is_missing,
    numeric_text_equals,
    starts_with,
)


def filter_equals(df: DataFrame, c: ColumnLike, value, collation: str | None = None) -> DataFrame:
    """Rows whose column equals a value; text may ignore case and accents."""
    if collation is None or not isinstance(value, str):
        return df.filter(col(c) == value)
    return df.filter(equals(c, value, collation))


def filter_compare(df: DataFrame, c: ColumnLike, op: str, value) -> DataFrame:
    """Rows where ``c <op> value`` for one of ``= <> < <= > >=``."""
    return df.filter(compare(c, op, value))


def filter_null(df: DataFrame, cols: list[ColumnLike]) -> DataFrame:
    """Rows where every listed column is NULL."""
    return df.filter(all_null(*cols))


def filter_not_null(df: DataFrame, expr: ColumnLike | Column) -> DataFrame:
    """Rows where a column or expression has a value."""
    return df.filter(col(expr).isNotNull())


def filter_prefix(df: DataFrame, c: ColumnLike, prefix: str, collation: str | None = None) -> DataFrame:
    """Rows whose text starts with a literal prefix (``LIKE 'prefix%'``)."""
    return df.filter(starts_with(c, prefix, collation))


def filter_missing(df: DataFrame, c: ColumnLike) -> DataFrame:
    """Rows whose text is NULL or exactly empty."""
    return df.filter(is_missing(c))


def filter_numeric_text(df: DataFrame, c: ColumnLike, number: float) -> DataFrame:
    """Rows whose text, read as a number, equals ``number``; other text never matches."""
    return df.filter(numeric_text_equals(c, number))
