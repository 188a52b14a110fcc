"""Aggregations, windows, ranking and sorts for exploration.

Grouping under a collation: a group of text keys that are equal ignoring
case and accents is labelled by its binary-smallest spelling. Spark can
only sort-aggregate collated keys and string minima, so the work is split
in two levels: a hash aggregate over exact spellings (which combines
map-side and carries all rows), then a small re-grouping of the distinct
spellings under the collation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewash.functions.expressions import ColumnLike, col
from tablewash.functions.predicates import collated

# How a partial result of each measure combines at the second level.
_COMBINE = {"sum": "sum", "max": "max", "min": "min", "count": "sum"}


def aggregate_by_keys(df: DataFrame, keys: list[str | tuple[str, Column]],
                      measures: dict[str, tuple[str, ColumnLike]],
                      collation: str | None = None) -> DataFrame:
    """GROUP BY keys with measures ``{name: (fn, column)}``, fn in sum/max/min/count.

    ``keys`` are column names, or ``(name, expression)`` pairs for grouping
    on an expression such as a year. With a collation, string keys group
    ignoring case and accents and show their binary-smallest spelling.
    Aggregates skip NULLs; a group with no value gives NULL.
    """
    named = [(k, F.col(k)) if isinstance(k, str) else k for k in keys]
    aggs = {n: getattr(F, fn)(col(c)).alias(n) for n, (fn, c) in measures.items()}
    grouped = df.groupBy(*[e.alias(n) for n, e in named]).agg(*aggs.values())
    if collation is None:
        return grouped
    types = dict(grouped.dtypes)
    text_keys = [n for n, _ in named if types[n] == "string"]
    if not text_keys:
        return grouped
    group_on = [collated(n, collation).alias(f"_g_{n}") if n in text_keys else F.col(n)
                for n, _ in named]
    labels = [F.min(n).alias(n) for n in text_keys]
    combined = [getattr(F, _COMBINE[fn])(n).alias(n) for n, (fn, _) in measures.items()]
    out = grouped.groupBy(*group_on).agg(*labels, *combined)
    return out.select(*[n for n, _ in named], *measures.keys())


def max_by_group(df: DataFrame, key: str, value: ColumnLike, name: str,
                 collation: str | None = None) -> DataFrame:
    """Largest single value per key."""
    return aggregate_by_keys(df, [key], {name: ("max", value)}, collation)


def sum_by_period(df: DataFrame, period: Column, period_name: str, value: str,
                  name: str | None = None) -> DataFrame:
    """Total per period expression (a year or a 'yyyy-MM' month)."""
    return aggregate_by_keys(df, [(period_name, period)], {name or value: ("sum", value)})


def aggregate_expression(df: DataFrame, keys: list[ColumnLike], expr: ColumnLike, agg: str,
                         name: str) -> DataFrame:
    """One aggregate (sum, max, min, count) of a per-row expression per key.

    The expression, such as a cast or a ratio, is computed in the same
    projection that feeds the partial aggregate; no key means one row for
    the whole table.
    """
    measure = getattr(F, agg)(col(expr)).alias(name)
    return df.groupBy(*[col(k) for k in keys]).agg(measure) if keys else df.agg(measure)


def distinct_values(df: DataFrame, name: str, collation: str | None = None) -> DataFrame:
    """The distinct values of a column, NULL and blank included, ascending.

    Under a collation each group of equal values shows its binary-smallest
    spelling. The distinct spellings are found by a hash aggregate first.
    """
    if collation is None:
        return df.select(name).distinct().orderBy(F.col(name).asc_nulls_first())
    spellings = counted_spellings(df, [name])
    out = spellings.groupBy(collated(name, collation).alias("_g")).agg(
        min_counted(name).alias(name))
    return out.orderBy(F.col("_g").asc_nulls_first(), F.col(name)).select(name)


def counted_spellings(df: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct exact values of ``cols`` with their row count ``_rows``.

    A hash aggregate on binary values, which combines map-side; it is the
    first level under a collated regrouping, whose sort then sees only
    distinct spellings. Read the regrouped values through
    :func:`min_counted`: a plain ``min`` over a plain ``distinct()`` lets
    Catalyst drop the distinct as redundant (``min`` ignores duplicates),
    and every row would reach the sort.
    """
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_rows"))


def min_counted(name: str) -> Column:
    """Smallest ``name`` over rows of :func:`counted_spellings` (every count is positive)."""
    return F.min(F.when(F.col("_rows") > 0, F.col(name)))


def column_extremes(df: DataFrame, specs: dict[str, tuple[str, ColumnLike]]) -> DataFrame:
    """Whole-table MIN/MAX: ``{output: ("min" | "max", column)}``; one row."""
    return df.agg(*[getattr(F, fn)(col(c)).alias(n) for n, (fn, c) in specs.items()])


def ratio_of_sums(df: DataFrame, num: ColumnLike, den: ColumnLike, num_name: str,
                  den_name: str, ratio_name: str, by: list[str] | None = None) -> DataFrame:
    """Sums of two measures and ``num / den * 100`` (NULL on a zero or NULL den).

    One row for the whole table, or one per ``by`` key.
    """
    from tablewash.functions.expressions import percent_of
    aggs = [F.sum(col(num)).alias(num_name), F.sum(col(den)).alias(den_name)]
    out = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    return out.withColumn(ratio_name, percent_of(F.col(num_name), F.col(den_name)))


def dense_rank_by(df: DataFrame, keys: list[str], value: str, name: str = "ranking") -> DataFrame:
    """Dense rank of ``value`` descending within keys; ties share a rank."""
    w = Window.partitionBy(*keys).orderBy(F.col(value).desc_nulls_last())
    return df.withColumn(name, F.dense_rank().over(w))


def top_n_per_group(df: DataFrame, keys: list[str], value: str, n: int,
                    name: str = "ranking") -> DataFrame:
    """Rows holding the n highest distinct values per group, ties kept.

    Spark pushes the rank limit below the shuffle, so each task forwards at
    most its own top-n ranks per group.
    """
    return dense_rank_by(df, keys, value, name).filter(F.col(name) <= n)


def running_total(df: DataFrame, order: str, value: str, name: str) -> DataFrame:
    """Cumulative sum over the whole (already aggregated) series.

    Rows with equal ``order`` share a total (the SQL default RANGE frame).
    This window has no partition key, so it belongs on small aggregated
    series such as months.
    """
    w = Window.orderBy(F.col(order).asc_nulls_first())
    return df.withColumn(name, F.sum(value).over(w))


def running_total_by(df: DataFrame, keys: list[str], order: str, value: ColumnLike, name: str) -> DataFrame:
    """Cumulative sum of ``value`` per key, in ``order``; equal orders share it.

    NULL values are skipped; the total is NULL while no value has been seen.
    The rows of a key are sorted in one task, so count repeated rows first and
    expand them afterwards (see :func:`~tablewash.operators.joins.counted_pairs`).
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order).asc_nulls_first())
    return df.withColumn(name, F.sum(col(value)).over(w))
