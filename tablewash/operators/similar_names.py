"""Pairs of names that may mean the same: one extends the other, or one typing slip lies between them.

Names are compared character by character, without case and accents. Two names are a
slip apart if they agree once a character is left out of the longer one, or of both at
the same or neighbouring places. So every name is listed under what is left when each of
its characters is taken out, and under its beginnings that end before a space. Names that
share such an entry meet in a join; no name is compared with all others. Entries are
numbers that follow from one pass over the name, and every pair is checked on the names
themselves afterwards, so names may have any length.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.session import freeze

#: An odd number, so that a factor can be taken back modulo 2^64.
_BASE = 0x9E3779B97F4A7C15
_BACK = np.uint64(pow(_BASE, -1, 1 << 64))


def plain(name: str) -> str:
    """``name`` without case and accents, one character for each letter."""
    return "".join(c for c in unicodedata.normalize("NFD", name.casefold()) if not unicodedata.combining(c))


def entries(name: str) -> tuple[int, np.ndarray, np.ndarray]:
    """Numbers for the whole plain name, for it without each of its characters, and for each beginning before a space."""
    letters = np.array([ord(c) for c in name], np.uint64)
    mixed = (letters + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    powers = np.cumprod(np.full(len(name), _BASE, np.uint64))
    upto = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed * powers)]).astype(np.uint64)
    without = upto[:-1] + (upto[-1] - upto[1:]) * _BACK
    beginnings = upto[np.flatnonzero(letters[:-1] == ord(" "))]
    return int(upto.view(np.int64)[-1]), without.view(np.int64), beginnings.view(np.int64)


def _list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names = [plain(name) for name in batch["name"].to_pylist()]
        found = [entries(name) for name in names]
        longs = pa.list_(pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch["name"], pa.array(names, pa.string()), pa.array([f[0] for f in found], pa.int64()),
             pa.array([f[1] for f in found], longs), pa.array([f[2] for f in found], longs)],
            ["name", "plain", "whole", "without", "beginnings"])


def similar_names(rows: DataFrame, name: str) -> DataFrame:
    """Pairs of ``rows`` with similar names: ``first`` and ``second``, both whole rows, and ``kind``.

    ``extended``: the second name is the first, a space and at least one more character.
    ``slip``: one character inserted, deleted or replaced, or two neighbouring ones
    swapped, turn one name into the other; the binary-smaller name comes first.
    ``rows`` has each name once. Null names and names equal but for case and accents have no pair.
    """
    named = rows.filter(F.col(name).isNotNull()).select(F.col(name).alias("name"))
    listed = freeze(named.mapInArrow(
        _list_entries, "name string, plain string, whole long, without array<long>, beginnings array<long>"))
    key = F.xxhash64("name").alias("id")
    whole = listed.select(F.col("whole").alias("entry"), key)
    shorter = listed.select(key, F.posexplode("without").alias("at", "entry"))
    beginnings = listed.select(key, F.lit(None).cast("int").alias("at"), F.explode("beginnings").alias("entry"))

    a, b = whole.alias("a"), shorter.unionByName(beginnings).alias("b")
    longer = a.join(b, "entry").select("a.id", F.col("b.id").alias("other"), F.lit(None).cast("int").alias("swapped_at"))
    a, b = shorter.alias("a"), shorter.withColumn("before", F.explode(F.array(F.col("at"), F.col("at") - 1))).alias("b")
    alike = a.join(b, (F.col("a.entry") == F.col("b.entry")) & (F.col("a.at") == F.col("b.before"))).filter("a.id != b.id").select(
        "a.id", F.col("b.id").alias("other"), F.when(F.col("b.at") > F.col("a.at"), F.col("a.at")).alias("swapped_at"))

    texts = listed.select(key, "name", "plain")
    found = longer.unionByName(alike).distinct().join(texts, "id").join(
        texts.select(F.col("id").alias("other"), F.col("name").alias("other_name"), F.col("plain").alias("other_plain")), "other")
    swapped = F.expr("concat(left(plain, swapped_at), substr(plain, swapped_at + 2, 1), substr(plain, swapped_at + 1, 1), "
                     "substr(plain, swapped_at + 3))")
    kind = F.when(F.expr("startswith(other_plain, plain || ' ') AND length(other_plain) > length(plain) + 1"), "extended").when(
        (F.levenshtein("plain", "other_plain", 1) == 1) | ((swapped == F.col("other_plain")) & (F.col("plain") != F.col("other_plain"))), "slip")
    in_order = (F.col("kind") == "extended") | (F.col("name") < F.col("other_name"))
    # frozen, so that the joins of all entries run in small parts that need no spill
    pairs = freeze(found.withColumn("kind", kind).filter("kind IS NOT NULL").select(
        F.when(in_order, F.col("name")).otherwise(F.col("other_name")).alias("one"),
        F.when(in_order, F.col("other_name")).otherwise(F.col("name")).alias("two"), "kind").distinct())
    whole_row = F.struct(*[F.col(f"`{c}`") for c in rows.columns])
    first, second = (rows.select(F.col(name).alias(k), whole_row.alias(v)) for k, v in (("one", "first"), ("two", "second")))
    return pairs.join(first, "one").join(second, "two").select("first", "second", "kind")
