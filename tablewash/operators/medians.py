"""The exact median of each group, without gathering a group's values in one task.

Equal values are counted first, map-side. The middle value is then found digit by
digit: the counts of values that share their leading bits show which of them hold
the middle, and only those are looked at more closely. A group never sends more than
``2^STEP_BITS`` counts to one task, even if it holds most of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewash.session import freeze

STEP_BITS = 16


def exact_median(df: DataFrame, keys: list[str], value: str, name: str = "median",
                 step_bits: int = STEP_BITS) -> DataFrame:
    """``keys`` and the median of the non-NULL integers in ``value``, as a double.

    With an even number of values it is the mean of the two middle ones. Groups
    without a value have no row. NULL keys form groups like any other value.
    """
    same_group = [f"_k{i}" for i in range(len(keys))]
    counts = freeze(df.filter(F.col(value).isNotNull())
                    .groupBy(*[F.col(k).alias(g) for k, g in zip(keys, same_group, strict=True)],
                             F.col(value).cast("bigint").alias("_value"))
                    .agg(F.count(F.lit(1)).alias("_times")))
    # the places of the two middle values, equal if the number of values is odd
    n = F.sum("_times")
    wanted = counts.groupBy(*same_group).agg(F.array(F.floor((n + 1) / 2), F.floor(n / 2) + 1).alias("_places"))
    wanted = wanted.select(*same_group, F.posexplode("_places").alias("_side", "_place"), F.lit(None).cast("bigint").alias("_lead"))
    last = 64
    for shift in [*range(64 - step_bits, 0, -step_bits), 0]:
        leads = counts.groupBy(*same_group, F.shiftright("_value", shift).alias("_next")).agg(F.sum("_times").alias("_times"))
        within = F.col("w._lead").isNull() | (F.shiftright("l._next", last - shift) == F.col("w._lead"))
        last = shift
        met = leads.alias("l").join(wanted.alias("w"), [F.equal_null(f"l.{g}", f"w.{g}") for g in same_group] + [within])
        upto = F.sum("_times").over(Window.partitionBy(*[f"w.{g}" for g in same_group], "_side").orderBy("_next"))
        wanted = met.withColumn("_upto", upto).filter((F.col("_upto") >= F.col("_place")) & (F.col("_upto") - F.col("_times") < F.col("_place"))).select(
            *[F.col(f"w.{g}").alias(g) for g in same_group], "_side",
            (F.col("_place") - (F.col("_upto") - F.col("_times"))).alias("_place"), F.col("_next").alias("_lead"))
    middle = wanted.groupBy(*same_group).agg(F.avg("_lead").alias(name))
    return middle.select(*[F.col(g).alias(k) for k, g in zip(keys, same_group, strict=True)], name)
