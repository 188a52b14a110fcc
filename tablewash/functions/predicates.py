"""Row predicates and case- and accent-insensitive text comparison.

Text collations: ``collated(c)`` wraps a string column in Spark's ICU
collation ``UNICODE_CI_AI``, under which 'É', 'e' and 'E' are equal.
Equality, grouping, joins, windows and ``startswith`` all honour it.
Only key expressions are collated; values shown to users keep their
binary spelling.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewash.functions.expressions import ColumnLike, as_double, col

CASE_ACCENT_INSENSITIVE = "UNICODE_CI_AI"
# Text of printable ASCII characters only.
PLAIN_PATTERN = r"^[\x20-\x7E]*\z"


def collated(c: ColumnLike, collation: str | None = CASE_ACCENT_INSENSITIVE) -> Column:
    """The column under ``collation``; binary comparison when None."""
    c = col(c)
    return F.collate(c, collation) if collation else c


def is_plain(c: ColumnLike, collation: str | None = CASE_ACCENT_INSENSITIVE) -> Column:
    """True for printable ASCII, which compares under ``UNICODE_CI_AI`` as its lower case does in binary.

    Other collations may have rules of their own for such text, so nothing is plain for them.
    """
    c = col(c)
    return c.rlike(PLAIN_PATTERN) if collation == CASE_ACCENT_INSENSITIVE else F.when(c.isNotNull(), F.lit(False))


def equals(c: ColumnLike, value: str, collation: str | None = None) -> Column:
    """Equality with a literal, optionally ignoring case and accents."""
    return collated(c, collation) == F.lit(value)


def compare(c: ColumnLike, op: str, value) -> Column:
    """``c <op> value`` for one of ``= <> < <= > >=``."""
    c = col(c)
    ops = {
        "=": c.__eq__, "<>": c.__ne__, "<": c.__lt__,
        "<=": c.__le__, ">": c.__gt__, ">=": c.__ge__,
    }
    return ops[op](F.lit(value))


def all_null(*cols: ColumnLike) -> Column:
    """True where every listed column is NULL."""
    out = None
    for c in cols:
        cond = col(c).isNull()
        out = cond if out is None else out & cond
    return out


def is_missing(c: ColumnLike) -> Column:
    """NULL or exactly the empty text; text of spaces is not missing."""
    c = col(c)
    return c.isNull() | (c == F.lit(""))


def starts_with(c: ColumnLike, prefix: str, collation: str | None = None) -> Column:
    """Literal prefix test ('%' and '_' have no special meaning).

    With a collation, case and accents are ignored. An empty prefix matches
    every non-NULL value. Plain text is compared in lower case, which is much faster.
    """
    found = collated(c, collation).startswith(F.lit(prefix))
    if collation == CASE_ACCENT_INSENSITIVE and re.fullmatch(r"[\x20-\x7E]*", prefix):
        return F.when(is_plain(c), F.lower(col(c)).startswith(F.lit(prefix.lower()))).otherwise(found)
    return found


def contains_text(c: ColumnLike, term: str, ignore_case: bool = True) -> Column:
    """Literal substring test; optionally ignoring case."""
    c = col(c)
    if ignore_case:
        return F.lower(c).contains(F.lit(term.lower()))
    return c.contains(F.lit(term))


def numeric_text_equals(c: ColumnLike, number: float) -> Column:
    """Text read as a number equals ``number``; non-numbers never match."""
    return F.coalesce(as_double(c, strict=False) == F.lit(float(number)), F.lit(False))


def holds(cond: Column) -> Column:
    """True only where ``cond`` is true, so a NULL predicate counts as false."""
    return F.coalesce(cond, F.lit(False))
