"""Cleaning operators: copies, label unification, blanks and fills.

Rows are copies when every listed column is equal, with text compared
under an optional collation (NULL equals NULL). Within a set of copies,
rows are numbered 1..n in ascending binary order of their values, column
by column, NULL first, so the survivor of a deduplication is
deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewash.functions.predicates import all_null, collated, holds, starts_with
from tablewash.operators.changes import delete_where, update_from_peers
from tablewash.operators.expand import DEFAULT_CHUNK_ROWS, repeat_rows
from tablewash.operators.spellings import add_keys, other_spellings


def _set_key(df: DataFrame, cols: list[str], collation: str | None) -> list[Column]:
    """The columns that define a set of copies, as window partition keys.

    Which order the keys take does not change the sets, but it decides what
    the sort behind the window compares first. Non-text columns lead, so
    most comparisons end on cheap binary values before any collated text
    has to be compared.
    """
    types = dict(df.dtypes)
    plain = [F.col(c) for c in cols if types[c] != "string"]
    text = [collated(c, collation) for c in cols if types[c] == "string"]
    return plain + text


def _binary_order(cols: list[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in cols]


def remove_duplicates(df: DataFrame, cols: list[str] | None = None, collation: str | None = None,
                      row_num: str | None = None) -> DataFrame:
    """Keep the first row of each set of copies.

    With no collation this is ``dropDuplicates``. Otherwise identical rows
    are first merged by a hash aggregate, which combines map-side, so a set
    holding a large share of the table shrinks before it is gathered. The
    rows left are then dealt out by the set key, in which binary keys stand for
    collated text. Dealing them before the keys become columns sends each text
    once; the window alone would send it three times. ``row_num`` keeps the
    number (always 1) as a column.
    """
    cols = cols or df.columns
    if collation is None and row_num is None:
        return df.dropDuplicates(cols)
    exact = df.select(*cols).distinct()
    text = [c for c, kind in exact.dtypes if kind == "string"] if collation else []
    exact, text_keys = add_keys(exact, text, other_spellings(df, text, collation))
    keys = [F.col(c) for c in cols if c not in text] + text_keys
    # struct ordering is column by column, NULL first: the binary row order
    row = F.struct(*[F.col(c) for c in cols])
    first = F.min(row).over(Window.partitionBy(*keys))
    kept = exact.repartition(*keys).withColumn("_first", first).filter(F.equal_null(row, F.col("_first"))).select(*cols)
    return kept.withColumn(row_num, F.lit(1)) if row_num else kept


def copy_variants(df: DataFrame, cols: list[str], collation: str | None = None,
                  set_keys: list[str] | None = None) -> DataFrame:
    """One row per distinct exact row, with its count and position in its set.

    ``_copies`` counts identical rows; ``_before`` counts the rows of the same
    set of copies that sort before them. Sets are rows equal on ``set_keys``
    (default: all ``cols``). Exact rows are counted by a hash aggregate that
    combines map-side, so even a set holding a third of the table reaches
    the window as a handful of rows.
    """
    variants = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    w = (Window.partitionBy(*_set_key(variants, set_keys or cols, collation))
         .orderBy(*_binary_order(cols))
         .rowsBetween(Window.unboundedPreceding, -1))
    return variants.withColumn("_before", F.coalesce(F.sum("_copies").over(w), F.lit(0)))


def number_copies(df: DataFrame, cols: list[str] | None = None, collation: str | None = None,
                  name: str = "row_num", first: int = 1,
                  chunk_rows: int = DEFAULT_CHUNK_ROWS, set_keys: list[str] | None = None) -> DataFrame:
    """Every row with its number within its set of copies (from ``first`` on).

    With ``first=2`` only the surplus copies come out, which is what a
    deduplication would delete. Identical rows are interchangeable, so they
    are counted and then re-expanded with consecutive numbers.
    """
    cols = cols or df.columns
    v = copy_variants(df, cols, collation, set_keys)
    lo = F.greatest(F.col("_before") + 1, F.lit(first).cast("bigint"))
    hi = F.col("_before") + F.col("_copies")
    v = v.withColumn("_lo", lo).withColumn("_n", hi - lo + 1)
    rows = repeat_rows(v.filter(F.col("_n") >= 1), "_n", index="_i", chunk_rows=chunk_rows)
    return rows.select(*cols, (F.col("_lo") + F.col("_i")).cast("int").alias(name))


def find_duplicates(df: DataFrame, cols: list[str] | None = None, collation: str | None = None,
                    name: str = "row_num") -> DataFrame:
    """The surplus copies only (numbered 2 and up), with their number."""
    return number_copies(df, cols, collation, name=name, first=2)


def canonicalize_prefix(c: str | Column, labels: list[str], collation: str | None = None) -> Column:
    """Replace every value that starts with a label by that label.

    Labels are tried in order and the first match wins; other values,
    and NULL, pass through.
    """
    c = F.col(c) if isinstance(c, str) else c
    out = c
    for label in reversed(labels):
        out = F.when(holds(starts_with(c, label, collation)), F.lit(label)).otherwise(out)
    return out


def blank_to_null(df: DataFrame, cols: list[str]) -> DataFrame:
    """Turn exactly-empty text into NULL; whitespace stays."""
    return df.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in cols})


def fill_from_peers(df: DataFrame, keys: list[str], name: str, collation: str | None = None) -> DataFrame:
    """Fill NULLs from another row with the same key (smallest value wins)."""
    return update_from_peers(df, keys, name, collation)


def drop_all_null(df: DataFrame, cols: list[str]) -> DataFrame:
    """Drop rows whose listed columns are all NULL (NaN is a value)."""
    return delete_where(df, all_null(*cols))
