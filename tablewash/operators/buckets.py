"""Splitting a table by key, so that a change to a few keys touches a small part of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 32


def bucket_of(key: Column, buckets: int = BUCKETS) -> Column:
    """The bucket of a key that compares exactly."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def add_buckets(df: DataFrame, key: Column, name: str, collation: str, buckets: int = BUCKETS,
                spelled: DataFrame | None = None) -> DataFrame:
    """Add the bucket of each row's ``key``; keys that are equal under a collation share one.

    Spark deals collated keys to partitions by a hash that equal keys share, and the
    partition's number is the bucket. Only distinct spellings are dealt out, so a key
    that holds much of the table never gathers its rows. NULL counts as empty text.
    The spellings are read from ``spelled``, if given: rows that have all keys of ``df``
    and take less work to compute.
    """
    key = F.coalesce(key, F.lit(""))
    spellings = (spelled or df).select(key.alias("_spelling")).distinct().repartition(buckets, F.collate("_spelling", collation))
    numbered = spellings.select("_spelling", F.spark_partition_id().alias(name))
    return df.join(numbered, key == F.col("_spelling")).drop("_spelling")
