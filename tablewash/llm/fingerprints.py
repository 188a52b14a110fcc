"""Near copies by SimHash: fingerprints of 64 bits that differ in few bits.

A document's fingerprint has a bit set where more than half of its shingles'
hashes do. Documents whose fingerprints differ in at most ``DISTANCE`` bits link,
and linked documents form groups.

Links are found at anchor points. Of two halves of a fingerprint, one differs in at
most one bit between linked documents. The anchors for a half are the words of the
Hamming code of 31 bits: every half lies within one bit of exactly one anchor, so
that is the code's covering radius. A fingerprint goes to all anchors within two
bits, radius plus threshold, 16 at most for each half. A linked pair then meets at
the anchor nearest to either of them. With 2^26 anchors a half, unlike fingerprints
rarely meet, also among billions.

Equal fingerprints are one from the start, so a text copied many times costs no more
than one. Where many slightly different copies meet, each is first compared with one
hub per anchor and merged into groups. Afterwards only anchors where different
groups meet remain, and there all pairs of different groups are compared.

Words are runs of anything but ASCII white space, with A-Z in lower case. A text of
fewer words than a shingle is one shingle; null, empty and blank texts have
fingerprint zero and link like any other. Rows that repeat a key are treated one by
one. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.llm.components import connect
from tablewash.session import freeze
from tablewash.sources.tables import read_table

SHINGLE = 3
SEED = 42
DISTANCE = 3
#: Rounds in which fingerprints are compared with hubs before all remaining pairs are.
HUB_ROUNDS = 2
#: Shingles whose bits are counted at once.
COUNTED = 1 << 16


def fingerprint(text: str | None) -> int:
    """The fingerprint of one whole text."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.flatnonzero(np.frombuffer(joined, np.uint8) == 0x20).tolist()
    starts = [0, *(end + 1 for end in ends)][:max(1, len(words) - SHINGLE + 1)]
    ends = [*ends, len(joined)][min(SHINGLE, len(words)) - 1:]
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(starts), COUNTED):
        spans = zip(starts[at:at + COUNTED], ends[at:at + COUNTED], strict=True)
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big")


def add_fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``id`` and ``fingerprint`` (64 bits as a long) of every row."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(text.as_py()) for text in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(prints.view(np.int64))], ["id", "fingerprint"])

    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(add, "id long, fingerprint long")


def at_anchors(prints: DataFrame) -> DataFrame:
    """One row for every anchor that each ``fingerprint`` goes to; ``home`` marks the nearest one.

    A half's syndrome is the number of the bit that separates it from its nearest anchor, 0 if none.
    Changing two bits whose numbers have that exclusive-or leads to the other anchors within two bits.
    """
    halves = prints.select("*", F.posexplode(F.array(
        F.col("fingerprint").bitwiseAND(F.lit(0x7FFFFFFF)),
        F.shiftrightunsigned("fingerprint", 32).bitwiseAND(F.lit(0x7FFFFFFF)))).alias("half", "bits"))
    numbers = [sum(1 << (i - 1) for i in range(1, 32) if i >> k & 1) for k in range(5)]
    syndrome = " | ".join(f"shiftleft(bit_count(bits & {mask}L) % 2, {k})" for k, mask in enumerate(numbers))
    changed = "CASE WHEN {0} = 0 THEN 0L ELSE shiftleft(1L, {0} - 1) END"
    return (halves.withColumn("syndrome", F.expr(syndrome))
            .withColumn("one", F.explode(F.expr("IF(syndrome = 0, array(0), sequence(0, 31))")))
            .withColumn("two", F.expr("one ^ syndrome")).filter("one <= two")
            .withColumn("anchor", F.expr(f"(bits ^ ({changed.format('one')}) ^ ({changed.format('two')})) * 2 + half"))
            .select(*prints.columns, "anchor", (F.col("one") == 0).alias("home")))


def _close() -> Column:
    return F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= DISTANCE


def group_fingerprints(prints: DataFrame) -> DataFrame:
    """``id`` and ``group``, the smallest id reachable, for distinct fingerprints (``id``, ``fingerprint``) with links."""
    placed = at_anchors(prints)
    met = placed.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.max("home").alias("home")).filter("n > 1 AND home")
    rows = freeze(placed.join(met.select("anchor"), "anchor", "left_semi"))
    groups = rows.select("id").distinct().withColumn("group", F.col("id"))
    links = None
    for number in range(HUB_ROUNDS + 1):
        grouped = freeze(rows.join(groups, "id"))
        hubs = grouped.groupBy("anchor").agg(
            F.min("group").alias("least"), F.max("group").alias("most"),
            F.min_by(F.struct("id", "fingerprint", "group"), F.xxhash64("group", F.lit(number))).alias("hub"),
        ).filter("least < most")
        if number < HUB_ROUNDS:
            pairs = grouped.alias("a").join(hubs.select("anchor", "hub.*").alias("b"), [
                F.col("a.anchor") == F.col("b.anchor"), F.col("a.group") != F.col("b.group"), _close()])
        else:
            open_ = freeze(grouped.join(hubs.select("anchor"), "anchor", "left_semi"))
            pairs = open_.filter("home").alias("a").join(open_.alias("b"), [
                F.col("a.anchor") == F.col("b.anchor"), F.col("a.group") != F.col("b.group"), _close()])
        found = freeze(pairs.select(F.col("a.id").alias("a"), F.col("b.id").alias("b")))
        if found.take(1):
            links = found if links is None else links.unionAll(found)
            groups = freeze(groups.select("id").join(connect(links), "id", "left").select(
                "id", F.coalesce("group", "id").alias("group")))
    return groups


def group_by_fingerprint(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``key``, ``fingerprint`` in hexadecimal, and ``component_id``, the smallest key it is linked with."""
    rows = freeze(add_fingerprints(docs, key, text))
    single = freeze(rows.groupBy("fingerprint").agg(F.min("id").alias("id")).filter("id IS NOT NULL"))
    groups = single.join(group_fingerprints(single), "id", "left").select(
        "fingerprint", F.coalesce("group", "id").alias("component_id"))
    return rows.join(groups, "fingerprint", "left").select(
        F.col("id").alias(key), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def fingerprints_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the group of near copies it belongs to."""
    return group_by_fingerprint(read_table(spark, data_dir, "documents"))
