"""Column expressions: scalar functions and predicates."""

from tablewash.functions.expressions import (
    as_date,
    as_double,
    as_integer,
    if_null,
    is_valid_date_text,
    month_key,
    parse_date,
    percent_of,
    safe_divide,
    trim_spaces,
    trim_trailing,
    year_of,
)
from tablewash.functions.predicates import (
    CASE_ACCENT_INSENSITIVE,
    all_null,
    collated,
    compare,
    contains_text,
    equals,
    holds,
    is_missing,
    numeric_text_equals,
    starts_with,
)

__all__ = [
    "CASE_ACCENT_INSENSITIVE", "all_null", "as_date", "as_double", "as_integer",
    "collated", "compare", "contains_text", "equals", "holds", "if_null",
    "is_missing", "is_valid_date_text", "month_key", "numeric_text_equals",
    "parse_date", "percent_of", "safe_divide", "starts_with", "trim_spaces",
    "trim_trailing", "year_of",
]
