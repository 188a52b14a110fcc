"""Row and schema changes, expressed as new DataFrames.

A DataFrame is immutable, so an UPDATE or DELETE becomes a projection or
filter that the next step reads; Catalyst collapses successive updates into
one projection. Predicates follow SQL: a row changes only where the
condition is true, and rows where it is NULL are left alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.functions.predicates import holds
from tablewash.operators.analysis import counted_spellings, min_counted
from tablewash.operators.spellings import Spellings, add_keys, other_spellings


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Remove rows where ``cond`` is true; rows where it is NULL stay."""
    return df.filter(~holds(cond))


def update_from_join(df: DataFrame, source: DataFrame, on: list[str], name: str,
                     value: str | None = None, cond: Column | None = None,
                     collation: str | None = None) -> DataFrame:
    """Set column ``name`` from the ``value`` column of a ``source`` row with
    the same key; the row count is unchanged.

    Only rows where ``cond`` holds receive (default: rows where ``name`` is
    NULL), and only when a source row has a non-NULL value; among several,
    the binary-smallest wins, so the result is deterministic. NULL keys
    neither give nor receive; with a collation, text keys match ignoring
    case and accents.

    The source is reduced to one row per key before the join, so a hot key
    never fans out; only receiving rows travel through the join, and AQE
    broadcasts the reduced source when its measured size allows.
    """
    receive = F.col(name).isNull() if cond is None else cond
    key_present = None
    for k in on:
        c = F.col(k).isNotNull()
        key_present = c if key_present is None else key_present & c
    receiving = holds(receive & key_present)

    text = [k for k, kind in df.select(*on).dtypes if kind == "string"] if collation else []
    spelled = df.select(*on) if source is df else df.select(*on).unionByName(source.select(*on))
    spellings = other_spellings(spelled, text, collation)
    donors = _smallest_value_per_key(source, on, value or name, text, spellings)
    others = df.filter(~receiving)
    targets, text_keys = add_keys(df.filter(receiving), text, spellings)
    keys = dict(zip(text, text_keys))
    match = None
    for i, k in enumerate(on):
        c = keys.get(k, targets[k]) == donors[f"_key{i}"]
        match = c if match is None else match & c
    filled = (targets.join(donors, match, "left")
              .withColumn(name, F.coalesce(F.col("_donor"), targets[name]))
              .select(*df.columns))
    return others.unionByName(filled)


def update_from_peers(df: DataFrame, keys: list[str], name: str, collation: str | None = None,
                      only_where: Column | None = None) -> DataFrame:
    """Fill a column from another row of the same table with the same key.

    :func:`update_from_join` with the table as its own source: by default
    NULLs are filled with the binary-smallest non-NULL value of the key.
    """
    return update_from_join(df, df, keys, name, name, only_where, collation)


def _smallest_value_per_key(df: DataFrame, keys: list[str], name: str, text: list[str],
                            spellings: dict[str, Spellings]) -> DataFrame:
    """One row per key group with the binary-smallest non-NULL value.

    Distinct (key, value) spellings are found first with a hash aggregate,
    which collapses repeated rows map-side; the ordered string minimum then
    runs only over those distinct pairs. Keys in ``text`` are grouped by their ``spellings``.
    """
    present = F.col(name).isNotNull()
    for k in keys:
        present = present & F.col(k).isNotNull()
    pairs = counted_spellings(df.filter(present), [*keys, name])
    pairs, text_keys = add_keys(pairs, text, spellings)
    by = dict(zip(text, text_keys))
    return (pairs.groupBy(*[by.get(k, F.col(k)).alias(f"_key{i}") for i, k in enumerate(keys)])
            .agg(min_counted(name).alias("_donor")))
