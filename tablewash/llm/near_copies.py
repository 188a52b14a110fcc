"""Near copies among documents: an exact similarity join on word shingles.

A document's set holds its distinct runs of ``SHINGLE`` words. Two documents
link when their sets' Jaccard similarity is at least ``PERCENT`` percent, and
linked documents form groups.

The join filters by prefix. If shingles are put in one order everywhere, two
similar sets must share one of the first few (about a fifth) of each. The order
is rarest first, so frequent passages rarely count. Rarity comes from a table of
fixed size: shingles fall into ``SLOTS`` slots by hash, and all shingles of all
documents are counted by slot. Any order gives right results; a fuller slot only
makes it a little less selective. Two steps keep the comparing small:

1. The first shingles of a document (a quarter at 80 percent) must hold a number that its partner
   shares. Documents that share fewer with all others are out.
2. Of the remaining documents, the shingles in the prefix that several share are
   kept.

Then the order is made exact where it matters. Shingles that stand in the prefixes
of many remaining documents, such as a passage that hundreds of them quote, are moved
to the end of the order, and prefixes are cut again.

What is left is joined on prefix shingles, with filters on length, position and
suffix, and each pair's whole sets are compared once. Many near copies of one text
may be just too different to link with each other. So that their pairs don't leave
the join, a short bitmap of each set's shingles bounds the difference right there. Exact copies are one
document from the start. To avoid all pairs in a large group of near copies,
documents are first compared with one hub per shingle and merged; afterwards
only pairs that share a shingle and are still in different groups remain, and
all of those are compared. So no link between groups is lost.

Null, empty and wordless texts have empty sets and link with nothing; a text of
fewer words than a shingle is one shingle. Rows that repeat a key and its text are
one document. Give rows that share a key but not the text keys of their own first,
such as row numbers: otherwise, if one of them copies another document, the others
link with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.llm.components import connect
from tablewash.llm.tokens import gram_hashes, mix, word_chunks
from tablewash.session import freeze
from tablewash.sources.tables import read_table

SHINGLE = 5
PERCENT = 80
#: Slots by which shingles are counted; the last bits of a shingle's hash are its slot.
SLOTS = 1 << 16
SLOT_BITS = np.uint64(16)
#: A shingle in the prefixes of more documents is common, and comes last in the order.
COMMON_IN = 6
#: The most common shingles that a task is told, 8 bytes each; any others keep their place, which is right too.
COMMON = 1_000_000
#: How often prefixes are cut again. Each time, fewer common shingles are left in them.
COMMON_ROUNDS = 4
_LAST = np.uint64(1 << 63)
#: Parts into which the suffix filter divides sets, a power of two.
PARTS = 128
#: Bits of the bitmap by which pairs are told apart within the join.
BITS = 512
_WORDS = [f"bits{i}" for i in range(BITS // 64)]
#: Up to so many ids are broadcast to pick documents; more are joined by shuffling.
BROADCAST_IDS = 1_000_000
#: Rounds in which documents are compared with hubs before all remaining pairs are.
HUB_ROUNDS = 2


def prefix_size(size: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """How many first shingles of a set of ``size`` hold one of any similar set."""
    return size - (size * percent + 99) // 100 + 1


def shared_in_prefix(size: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """How many shingles similar sets share, at least, if their prefixes are longer by as many less one."""
    return 1 + size * percent // 1600


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint64(SLOTS - 1)).astype(np.int64)


def _sets(texts: pa.Array, ranks: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, set sizes, all sets' shingles in ascending order) of some texts at a time.

    With ``ranks``, the rank of a shingle's slot takes the place of its first bits, after a zero.
    """
    for chunk in word_chunks(texts):
        words, counts = chunk.hashes(), chunk.words_per_text()
        first = np.concatenate([[0], np.cumsum(counts)])
        grams = gram_hashes(words, SHINGLE)
        text = chunk.text[:len(grams)]
        inside = text == chunk.text[SHINGLE - 1:] if len(grams) else np.zeros(0, bool)
        grams, text = grams[inside], text[inside]
        short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
        if len(short):
            whole = [gram_hashes(words[first[i]:first[i + 1]], int(counts[i]))[0] + np.uint64(counts[i]) for i in short]
            grams, text = np.concatenate([grams, np.array(whole, np.uint64)]), np.concatenate([text, short])
        if ranks is not None:
            grams = (ranks[_slots(grams)] << (np.uint64(64) - SLOT_BITS) | (grams >> SLOT_BITS)) >> np.uint64(1)
        order = np.lexsort((grams, text))
        grams, text = grams[order], text[order]
        new = np.ones(len(grams), bool)
        new[1:] = (grams[1:] != grams[:-1]) | (text[1:] != text[:-1])
        yield chunk.first, np.bincount(text[new], minlength=len(counts)), grams[new]


def _lists(hashes: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), pa.array(hashes.view(np.int64)))


def describe_sets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``id``, set size ``n`` and a digest of the set.

    One more row for each partition has the number of its shingles by slot in ``slots``.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "n", "digest", "digest2", "slots"]
        slots = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for row, sizes, shingles in _sets(batch["text"]):
                end = np.cumsum(sizes)
                totals = [np.concatenate([[0], np.cumsum(x)]).astype(np.uint64) for x in (shingles, mix(shingles))]
                slots += np.bincount(_slots(shingles), minlength=SLOTS)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(row, len(sizes)), pa.array(sizes.astype(np.int64)),
                     *(pa.array((total[end] - total[end - sizes]).view(np.int64)) for total in totals),
                     pa.nulls(len(sizes), pa.list_(pa.int64()))], names)
        none = pa.nulls(1, pa.int64())
        yield pa.RecordBatch.from_arrays([none, none, none, none, pa.array([slots], pa.list_(pa.int64()))], names)

    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(describe, "id long, n long, digest long, digest2 long, slots array<long>")


def rank_slots(described: DataFrame) -> np.ndarray:
    """The rank of every slot, the emptiest first."""
    totals = np.zeros(SLOTS, np.int64)
    counts = described.select(F.posexplode("slots").alias("slot", "count")).groupBy("slot").agg(F.sum("count"))
    for slot, count in counts.collect():  # one row for each slot, however many documents
        totals[slot] = count
    ranks = np.empty(SLOTS, np.uint64)
    ranks[np.argsort(totals, kind="stable")] = np.arange(SLOTS, dtype=np.uint64)
    return ranks


def shingle_sets(docs: DataFrame, ranks: np.ndarray, prefix_only: bool = False, key: str = "doc_id",
                 text: str = "text", percent: int = PERCENT) -> DataFrame:
    """Per row: ``id``, set size ``n``, and its ``shingles``, rarest first; only the first ones if so asked."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, sizes, shingles in _sets(batch["text"], shared.value):
                kept = sizes
                if prefix_only:
                    kept = np.where(sizes > 0, prefix_size(sizes, percent) + shared_in_prefix(sizes, percent) - 1, 0)
                    place = np.arange(len(shingles)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                    shingles = shingles[place < np.repeat(kept, sizes)]
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(row, len(sizes)), pa.array(sizes.astype(np.int64)), _lists(shingles, kept)],
                    ["id", "n", "shingles"])

    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(shingle, "id long, n long, shingles array<long>")


def _shared(rows: DataFrame) -> DataFrame:
    """Shingles that stand in several documents, with their number."""
    return rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("documents")).filter("documents > 1")


def shared_prefixes(sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``id``, ``n``, ``place`` and ``shingle`` for the shared shingles in each set's prefix."""
    size = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1
    rows = sets.filter("n > 0").select("id", "n", F.posexplode(F.slice("shingles", 1, size.cast("int"))).alias("place", "shingle"))
    return rows.join(_shared(rows).select("shingle"), "shingle", "left_semi")


def common_last(sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``sets`` with the shingles that many prefixes hold at the end of the order."""
    common = np.zeros(0, np.uint64)
    size = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1
    for _ in range(COMMON_ROUNDS):
        prefixes = _move_last(sets, common).select(F.explode(F.slice("shingles", 1, size.cast("int"))).alias("shingle"))
        # those that were moved before are negative numbers
        counts = prefixes.filter("shingle >= 0").groupBy("shingle").count().filter(F.col("count") > COMMON_IN)
        found = counts.orderBy(F.desc("count"), "shingle").limit(COMMON - len(common)).select("shingle").toArrow()["shingle"]
        if not len(found):
            break
        common = np.sort(np.concatenate([common, found.to_numpy().view(np.uint64)]))
    return freeze(_move_last(sets, common))


def _move_last(sets: DataFrame, common: np.ndarray) -> DataFrame:
    if not len(common):
        return sets
    shared = sets.sparkSession.sparkContext.broadcast(common)

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch["shingles"].offsets.to_numpy()
            shingles = batch["shingles"].values.to_numpy(zero_copy_only=False)[at[0]:at[-1]].view(np.uint64)
            where = np.minimum(np.searchsorted(shared.value, shingles), len(shared.value) - 1)
            shingles = np.where(shared.value[where] == shingles, shingles | _LAST, shingles)
            order = np.lexsort((shingles, np.repeat(np.arange(batch.num_rows), np.diff(at))))
            yield pa.RecordBatch.from_arrays([batch["id"], batch["n"], _lists(shingles[order], np.diff(at))], ["id", "n", "shingles"])

    return sets.mapInArrow(move, "id long, n long, shingles array<long>")


def _may_link(percent: int) -> Column:
    """Length and position filters for a pair of prefix rows ``a`` and ``b``."""
    small, large = F.least("a.n", "b.n"), F.greatest("a.n", "b.n")
    # at most this many shared: one, those before it, and those after it in the smaller rest
    most = 1 + F.least("a.place", "b.place") + F.least(F.col("a.n") - F.col("a.place"), F.col("b.n") - F.col("b.place")) - 1
    return (100 * small >= percent * large) & ((100 + percent) * most >= percent * (F.col("a.n") + F.col("b.n")))


def bitmap_sets(sets: DataFrame) -> DataFrame:
    """``id`` and ``bits``: which of ``BITS`` parts by hash hold an odd number of a set's shingles.

    A shingle that only one of two sets holds changes one bit, so bitmaps differ in no more bits than sets do in shingles.
    """

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch["shingles"].offsets.to_numpy()
            shingles = batch["shingles"].values.to_numpy(zero_copy_only=False)[at[0]:at[-1]]
            part = np.repeat(np.arange(batch.num_rows), np.diff(at)) * BITS + (shingles & (BITS - 1))
            odd = np.bincount(part, minlength=batch.num_rows * BITS).astype(np.uint8) & 1
            words = np.packbits(odd).view(np.int64).reshape(-1, BITS // 64)
            yield pa.RecordBatch.from_arrays([batch["id"], *map(pa.array, words.T.copy())], ["id", *_WORDS])

    return sets.select("id", "shingles").mapInArrow(mark, "id long, " + ", ".join(f"{w} long" for w in _WORDS))


def _differ_little(percent: int) -> Column:
    """Whether the bitmaps of ``a`` and ``b`` leave room for a link."""
    differing = sum((F.bit_count(F.col(f"a.{w}").bitwiseXOR(F.col(f"b.{w}"))) for w in _WORDS), F.lit(0))
    return (100 + percent) * differing <= (100 - percent) * (F.col("a.n") + F.col("b.n"))


def outline_sets(sets: DataFrame) -> DataFrame:
    """``id`` and ``outline``: how many of a set's shingles fall into each of ``PARTS`` parts by hash."""

    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch["shingles"].offsets.to_numpy()
            shingles = batch["shingles"].values.to_numpy(zero_copy_only=False)[at[0]:at[-1]]
            part = np.repeat(np.arange(batch.num_rows), np.diff(at)) * PARTS + (shingles & (PARTS - 1))
            counts = np.bincount(part, minlength=batch.num_rows * PARTS).reshape(-1, PARTS).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array([row.tobytes() for row in counts], pa.binary())],
                                             ["id", "outline"])

    return sets.select("id", "shingles").mapInArrow(outline, "id long, outline binary")


def filter_suffixes(pairs: DataFrame, outlines: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The pairs (``a``, ``b``) that may be similar: sets share at most the smaller count in each part."""

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch[side].to_pylist()), np.int32).reshape(-1, PARTS) for side in ("oa", "ob"))
            most, total = np.minimum(x, y).sum(axis=1, dtype=np.int64), (x.sum(axis=1) + y.sum(axis=1)).astype(np.int64)
            keep = pa.array((100 + percent) * most >= percent * total)
            yield pa.RecordBatch.from_arrays([batch["a"].filter(keep), batch["b"].filter(keep)], ["a", "b"])

    left = pairs.join(outlines.select(F.col("id").alias("a"), F.col("outline").alias("oa")), "a")
    both = left.join(outlines.select(F.col("id").alias("b"), F.col("outline").alias("ob")), "b")
    return both.select("a", "b", "oa", "ob").mapInArrow(bound, "a long, b long")


def verify(pairs: DataFrame, sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The pairs (``a``, ``b``) whose whole sets are similar enough, each compared once."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = []
            for name in ("sa", "sb"):
                lists = batch[name]
                sides.append((lists.offsets.to_numpy(), lists.values.to_numpy(zero_copy_only=False).view(np.uint64)))
            (at, left), (bt, right) = sides
            linked = np.zeros(batch.num_rows, bool)
            for i in range(batch.num_rows):
                x, y = left[at[i]:at[i + 1]], right[bt[i]:bt[i + 1]]
                where = np.searchsorted(y, x)
                linked[i] = (100 + percent) * int((y[np.minimum(where, len(y) - 1)] == x).sum()) >= percent * (len(x) + len(y))
            keep = pa.array(linked)
            yield pa.RecordBatch.from_arrays([batch["a"].filter(keep), batch["b"].filter(keep)], ["a", "b"])

    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = _pick(sets, ids, "left_semi", "id")
    left = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("sa")), "a")
    both = left.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("sb")), "b")
    return both.select("a", "b", "sa", "sb").mapInArrow(compare, "a long, b long")


def similar_groups(prefixes: DataFrame, sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``id`` and ``group`` of every document that links with another.

    ``group`` is the group's smallest id.
    """
    # edits leave shingles of their own in a prefix, so the text that others were copied from shares the most
    groups = freeze(prefixes.groupBy("id").agg((F.count(F.lit(1)) / (F.first("n") + 5)).alias("shares")).withColumn("group", F.col("id")))
    outlines = freeze(outline_sets(sets))
    links = None
    for number in range(HUB_ROUNDS + 1):
        rows = freeze(prefixes.join(groups, "id"))
        # only shingles that still connect different groups can add a link
        open_ = rows.groupBy("shingle").agg(F.min("group").alias("least"), F.max("group").alias("most"),
                                            F.max_by(F.struct("id", "n", "place", "group"), F.struct(
                                                F.col("shares") if number % 2 == 0 else F.xxhash64("group", F.lit(number)),
                                                "id")).alias("hub")).filter("least < most")
        if number < HUB_ROUNDS:
            met = rows.alias("a").join(open_.select("shingle", "hub.*").alias("b"), "shingle")
        else:
            left = freeze(rows.join(open_.select("shingle"), "shingle", "left_semi").join(bitmap_sets(sets), "id"))
            met = left.alias("a").join(left.alias("b"), "shingle").filter("a.group < b.group").filter(_differ_little(percent))
        pairs = met.filter(F.col("a.group") != F.col("b.group")).filter(_may_link(percent)).select(
            F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b")).distinct()
        found = freeze(verify(freeze(filter_suffixes(pairs, outlines, percent)), sets, percent))
        links = found if links is None else links.unionAll(found)
        if found.take(1):
            groups = freeze(groups.drop("group").join(connect(links), "id", "left").withColumn("group", F.coalesce("group", "id")))
    return groups


def _pick(docs: DataFrame, ids: DataFrame, how: str, key: str) -> DataFrame:
    """Rows of ``docs`` whose key is ("left_semi") or isn't ("left_anti") among ``ids``."""
    ids = ids.select(F.col("id").alias("_id"))
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    return docs.join(ids, F.col(key).cast("long") == F.col("_id"), how)


def possible_near_copies(docs: DataFrame, ranks: np.ndarray, key: str = "doc_id", text: str = "text",
                         percent: int = PERCENT) -> DataFrame:
    """``id`` of documents that share enough of their first shingles with others to have a partner."""
    rows = shingle_sets(docs, ranks, True, key, text, percent).select("id", "n", F.explode("shingles").alias("shingle"))
    shared = rows.join(_shared(rows).select("shingle"), "shingle", "left_semi").groupBy("id", "n").count()
    return shared.filter(F.col("count") >= 1 + F.floor(F.col("n") * percent / 1600)).select("id").distinct()


def group_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """Per row: ``key``, ``n_shingles`` and ``component_id``, the smallest key it is linked with."""
    digest = ["n", "digest", "digest2"]
    described = freeze(describe_sets(docs, key, text))
    ranks = rank_slots(described)
    rows = described.filter("slots IS NULL").drop("slots")
    # exact copies of a set are one document from here on, known by the smallest key
    copies = freeze(rows.filter("n > 0").groupBy(*digest).agg(F.min("id").alias("first")))
    surplus = freeze(rows.join(copies, digest).filter("id <> first").select("id"))
    single = _pick(docs, surplus, "left_anti", key)
    near = freeze(possible_near_copies(single, ranks, key, text, percent))
    sets = common_last(freeze(shingle_sets(_pick(single, near, "left_semi", key), ranks, False, key, text)), percent)
    groups = similar_groups(freeze(shared_prefixes(sets, percent)), sets, percent)
    known = copies.join(groups.withColumnRenamed("id", "first"), "first", "left").select(
        *digest, F.coalesce("group", "first").alias("group"))
    return rows.join(known, digest, "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("group", "id").alias("component_id"))


def near_copies_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return group_near_copies(read_table(spark, data_dir, "documents"))
