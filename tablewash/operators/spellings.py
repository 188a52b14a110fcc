"""Binary keys for text that compares under a collation.

Comparing or hashing collated text is slow, and the tasks of one executor wait for
each other at it. Most text doesn't need it: printable ASCII is equal ignoring case and
accents exactly if it is equal in lower case. So only distinct texts with other
characters are compared under the collation, and rows are grouped and joined by keys.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewash.functions.predicates import collated, is_plain
from tablewash.session import freeze

# Up to this many texts are sent to every task; more are joined by a shuffle.
FEW_TEXTS = 100_000


class Spellings(NamedTuple):
    """Keys of a column's texts that are not plain: ``_text``, ``_key``, and how many there are."""

    keys: DataFrame
    count: int


def other_spellings(df: DataFrame, cols: list[str], collation: str) -> dict[str, Spellings]:
    """The keys of all texts in ``cols`` that aren't plain, for the columns that have some.

    Such a text takes the key of the plain text it equals, if the column has one,
    or else the binary-smallest text that it equals.
    """
    if not cols:
        return {}
    odd = [F.when(~is_plain(c, collation), F.struct(F.lit(c).alias("_column"), F.col(c).alias("_text"))) for c in cols]
    texts = (df.filter(F.coalesce(*odd).isNotNull()).select(F.explode(F.array(*odd)).alias("_odd"))
             .filter(F.col("_odd").isNotNull()).select("_odd.*").distinct())
    texts = freeze(texts)
    equal = Window.partitionBy(collated("_text", collation))
    found = {}
    for row in texts.groupBy("_column").count().collect():
        c = row["_column"]
        plain = df.filter(is_plain(c, collation)).select(F.lower(c).alias("_text")).distinct().withColumn("_plain", F.col("_text"))
        both = texts.filter(F.col("_column") == c).select("_text", F.lit(None).cast("string").alias("_plain")).unionByName(plain)
        keys = both.withColumn("_key", F.coalesce(F.min("_plain").over(equal), F.min("_text").over(equal)))
        found[c] = Spellings(freeze(keys.filter(F.col("_plain").isNull()).select("_text", "_key")), row["count"])
    return found


def add_keys(df: DataFrame, cols: list[str], others: dict[str, Spellings]) -> tuple[DataFrame, list[Column]]:
    """``df``, with a joined column for each of ``cols`` that has other spellings, and the key of each of ``cols``.

    Two texts have one key exactly if they are equal under the collation that
    ``others`` was made with. NULL has the key NULL.
    """
    keys = []
    for c in cols:
        key = F.lower(c)
        if c in others:
            text, name = f"_{c}_text", f"_{c}_key"
            texts = others[c].keys.select(F.col("_text").alias(text), F.col("_key").alias(name))
            texts = F.broadcast(texts) if others[c].count <= FEW_TEXTS else texts
            df = df.join(texts, F.col(c) == F.col(text), "left").withColumn(name, F.coalesce(name, key)).drop(text)
            key = F.col(name)
        keys.append(key)
    return df, keys
