"""A quarterly price index that compares each parcel with itself.

Average prices move when other homes are sold. Here every parcel has a level of its
own, and every quarter one that all parcels share: the levels that leave the smallest
squared error in the logarithm of all prices. A parcel sold once says nothing about
the change between quarters and doesn't move the index.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.plans.housing_market import housing_publish_sales


def _equations(sales: DataFrame) -> DataFrame:
    """The least-squares equations of the quarters' levels, with the parcels' levels solved out.

    ``a`` and ``b`` are quarters and ``weight`` their common weight; rows without ``b`` hold the
    right side. Each task adds up its parcels, so what is shuffled depends on the number of quarters only.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parcels, quarters = batch["quarters"], batch["quarters"].flatten()
            number, counts, logs = (quarters.field(c).to_numpy() for c in ("quarter", "n", "log"))
            names, place = np.unique(number, return_inverse=True)
            size = len(names)
            weight, right = np.zeros((size, size)), np.zeros(size)
            at = np.concatenate([[0], np.cumsum(parcels.value_lengths().to_numpy())])
            for begin, end in zip(at[:-1], at[1:], strict=True):
                q, n, s = place[begin:end], counts[begin:end], logs[begin:end]
                weight[np.ix_(q, q)] -= np.outer(n, n / n.sum())
                weight[q, q] += n
                right[q] += s - n * (s.sum() / n.sum())
            a, b = np.nonzero(weight)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([names[a], names])), pa.array([*names[b].tolist(), *[None] * size], pa.int32()),
                 pa.array(np.concatenate([weight[a, b], right]))], ["a", "b", "weight"])

    sold = sales.groupBy("parcel_id", "quarter").agg(F.count(F.lit(1)).cast("double").alias("n"), F.sum(F.ln("sale_price")).alias("log"))
    parcels = sold.groupBy("parcel_id").agg(F.collect_list(F.struct("quarter", "n", "log")).alias("quarters"))
    several = parcels.filter(F.size("quarters") > 1).select("quarters")
    return several.mapInArrow(add_up, "a int, b int, weight double").groupBy("a", "b").agg(F.sum("weight").alias("weight"))


def _solve(quarters: list[int], equations: list[tuple[int, int | None, float]]) -> dict[int, float]:
    """Levels of all quarters that are linked to the first, whose own is 0."""
    place = {q: i for i, q in enumerate(quarters)}
    weight, right = np.zeros((len(quarters), len(quarters))), np.zeros(len(quarters))
    linked = {q: {q} for q in quarters}
    for a, b, w in equations:
        if b is None:
            right[place[a]] = w
        else:
            weight[place[a], place[b]] = w
            linked[a].add(b)
    reached, new = set(), set(quarters[:1])
    while new:
        reached |= new
        new = set().union(*(linked[q] for q in new)) - reached
    rest = sorted(place[q] for q in reached)[1:]
    levels = np.linalg.solve(weight[np.ix_(rest, rest)], right[rest]) if rest else []
    return {quarters[0]: 0.0} | {quarters[i]: float(v) for i, v in zip(rest, levels, strict=True)} if quarters else {}


def price_index(published: DataFrame) -> DataFrame:
    """Sales and index of every quarter with a sale; the earliest quarter has 100.

    Sales without a parcel or a price above 0 are left out. Quarters that no chain of
    resold parcels links to the earliest have no index. Only sums per pair of quarters
    reach the driver; their number depends on the years covered, not on the sales.
    """
    sales = published.filter((F.col("sale_price") > 0) & F.col("parcel_id").isNotNull()).select(
        "parcel_id", "sale_price", (F.year("sale_date") * 4 + F.quarter("sale_date") - 1).alias("quarter"))
    counts = {r["quarter"]: r["count"] for r in sales.groupBy("quarter").count().collect()}
    quarters = sorted(counts)
    levels = _solve(quarters, [tuple(r) for r in _equations(sales).collect()])
    rows = [(q, counts[q], 100 * float(np.exp(levels[q])) if q in levels else None) for q in quarters]
    found = published.sparkSession.createDataFrame(rows, "number int, sales long, price_index double")
    first_day = F.make_date(F.floor(F.col("number") / 4).cast("int"), F.col("number") % 4 * 3 + 1, F.lit(1))
    return found.select(first_day.alias("quarter"), "sales", "price_index")


def housing_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """From the raw sales to the quarterly index of parcels sold more than once."""
    return price_index(housing_publish_sales(spark, data_dir))
