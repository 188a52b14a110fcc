"""Column profiles: estimated distinct counts per column.

The table is unpivoted to (column, value) pairs and each column gets one
HyperLogLog sketch as a grouped aggregate. Sketches merge map-side, so the
shuffle carries one small sketch per column and task, whatever the table size.
The sketches list their values while these are few, so small columns come out
exact and large ones within about a percent, by one method in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Binary logarithm of a sketch's registers: an error of about 0.3%.
SKETCH_SIZE = 17


def approx_distinct_profile(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Rows of (column_name, distinct_values): estimated distinct non-NULL values.

    Values compare exactly: text is binary, and numbers and dates are
    counted through their canonical text, which is equal exactly when the
    values are. NULL is not counted, so an all-NULL column gives 0.
    """
    cols = cols or df.columns
    counted = _values(df, cols).groupBy("column_name").agg(F.coalesce(F.hll_sketch_estimate(
        F.hll_sketch_agg("_value", SKETCH_SIZE)), F.lit(0)).cast("double").alias("distinct_values"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(counted, "column_name", "left").fillna(0.0, ["distinct_values"])


def _values(df: DataFrame, cols: list[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), _as_text(df, c).alias("_value"))
                      for c in cols])
    return df.select(F.inline(pairs))


def _as_text(df: DataFrame, c: str) -> Column:
    """Text that is equal exactly when the values are (-0.0 reads as 0.0)."""
    if dict(df.dtypes)[c] in ("float", "double"):
        v = F.col(c)
        return F.when(v == 0, F.lit(0.0)).otherwise(v).cast("string")
    return F.col(c).cast("string")
