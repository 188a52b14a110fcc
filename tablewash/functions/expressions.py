"""Scalar column expressions: trimming, dates, casts and ratios.

Every function returns a Column built from ``pyspark.sql.functions``, so
the work stays inside the JVM and whole-stage code generation.

``strict`` switches between ANSI behaviour (bad input raises an error)
and lenient behaviour (bad input becomes NULL, via the ``try_`` family).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str

# Month/day/year text: one or two digits for month and day, four for the
# year, separated by slashes and nothing else.
MDY_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
MDY_FORMAT = "M/d/yyyy"

# Integer text: an optional minus sign, then digits.
INTEGER_TEXT_PATTERN = r"^-?[0-9]+\z"

# Number text: digits with an optional sign, fraction and exponent, and nothing
# else. Casts alone would also read '12d', '0x1p0' and padded text as numbers.
NUMBER_TEXT_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Plain decimal text: digits with at most one dot, no sign or spaces, and
# at least one digit.
DECIMAL_TEXT_PATTERN = r"^(?=.*[0-9])[0-9]*\.?[0-9]*\z"


def col(c: ColumnLike) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: ColumnLike) -> Column:
    """Strip U+0020 spaces from both ends; tabs and other blanks stay."""
    return F.trim(col(c))


def trim_trailing(c: ColumnLike, char: str) -> Column:
    """Strip every repetition of one character from the end of the text."""
    if len(char) != 1:
        raise ValueError("trim_trailing removes a single character")
    return F.rtrim(col(c), F.lit(char))


def parse_date(c: ColumnLike, fmt: str = MDY_FORMAT, pattern: str | None = MDY_PATTERN,
               strict: bool = False) -> Column:
    """Text to a date.

    The default reads month/day/year with one- or two-digit month and day
    and a four-digit year. ``pattern`` guards the text shape first, so a
    five-digit year or padding spaces never parse. Lenient mode gives NULL
    for text that is not a valid calendar day (``2/30/2023``, ``N/A``);
    strict mode raises.
    """
    c = col(c)
    if strict:
        parsed = F.to_date(c, fmt)
        if pattern is None:
            return parsed
        return F.when(c.isNull(), None).when(c.rlike(pattern), parsed).otherwise(
            F.raise_error(F.concat(F.lit("not a date: "), c)).cast("date"))
    parsed = F.try_to_date(c, fmt)
    if pattern is None:
        return parsed
    return F.when(c.rlike(pattern), parsed)


def is_valid_date_text(c: ColumnLike, fmt: str = MDY_FORMAT, pattern: str = MDY_PATTERN) -> Column:
    """True where the text is a real calendar day in the given shape."""
    c = col(c)
    return F.coalesce(c.rlike(pattern) & F.try_to_date(c, fmt).isNotNull(), F.lit(False))


def as_date(c: ColumnLike) -> Column:
    """Timestamp to its calendar day; the time of day is dropped, not rounded."""
    return col(c).cast("date")


def year_of(c: ColumnLike) -> Column:
    """Calendar year of a date, as int."""
    return F.year(col(c))


def month_key(c: ColumnLike) -> Column:
    """The 'yyyy-MM' text of a date: the first seven characters of its text."""
    return F.substring(col(c).cast("string"), 1, 7)


def if_null(c: ColumnLike, fallback: ColumnLike) -> Column:
    """Two-argument ISNULL: the value, or the fallback when it is NULL."""
    return F.coalesce(col(c), col(fallback))


def _typed_text(c: ColumnLike, pattern: str, target: str, strict: bool) -> Column:
    c = col(c)
    if not strict:
        return F.when(c.rlike(pattern), c.try_cast(target))
    failed = F.raise_error(F.concat(F.lit("not a number: "), c)).cast(target)
    return F.when(c.isNull(), None).when(c.rlike(pattern), c.cast(target)).otherwise(failed)


def as_double(c: ColumnLike, strict: bool = True) -> Column:
    """Number text to double; strict raises on text that is not a number."""
    return _typed_text(c, NUMBER_TEXT_PATTERN, "double", strict)


def as_integer(c: ColumnLike, wide: bool = False, strict: bool = True) -> Column:
    """Integer text to int, or to bigint when ``wide``; strict raises on other text."""
    return _typed_text(c, INTEGER_TEXT_PATTERN, "bigint" if wide else "int", strict)


def safe_divide(num: ColumnLike, den: ColumnLike) -> Column:
    """True division that gives NULL when either side is NULL or den is 0."""
    num, den = col(num), col(den)
    return F.when(den != 0, num / den)


def percent_of(num: ColumnLike, den: ColumnLike, strict: bool = False) -> Column:
    """``num / den * 100``: divide first, then scale.

    A zero denominator gives NULL; with ``strict`` it raises instead.
    """
    if strict:
        return col(num) / col(den) * 100
    return safe_divide(num, den) * 100
