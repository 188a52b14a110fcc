"""Short codes for embedding vectors: each part of a vector becomes an entry of a codebook.

Components are read as integers, ``floor(1024 x)``, and vectors are cut into
``PARTS`` equal parts with a codebook each. A codebook starts as the parts of the
vectors with the smallest keys. In every round each part goes to its nearest entry,
and each entry becomes the mean of its parts, rounded down. All arithmetic is exact
in integers, so results don't depend on how the rows are dealt to tasks.

Vectors are laid out once for all rounds. Each task sorts some thousand vectors at a
time along a Hilbert curve, part by part, and cuts them into flat blocks that keep
their smallest box and their sum. Since near parts share a block, a round first
compares boxes with entries: an entry can be the nearest to some part of a block only
if the box's least distance to it is no more than the smallest greatest distance to
any entry. Only the entries on this short list are compared with the parts. If just
one is left, the block's sum counts as a whole. What a round returns is a sum for
each entry, whatever the number of vectors.

Null and empty vectors, those with null or non-finite components, and those with
components of ``LARGEST`` or more (their distances would not fit 64 bits) get no
code. Neither do those whose length isn't the most frequent one (the smaller of
equally frequent ones). If it isn't a multiple of ``PARTS``, zeros follow at the end.
Fewer vectors than entries give a smaller codebook. Rows that repeat a key each get
a code. An empty table gives an empty one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.session import freeze
from tablewash.sources.tables import read_table

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
LARGEST = 1 << 16
#: Vectors that are laid out together, and how many of them make a block.
CHUNK = 1 << 14
BLOCK = 64
#: Up to so many labels are broadcast to their vectors; more are joined by shuffling.
BROADCAST_LABELS = 1_000_000

LAYOUT = "array<struct<order: binary, parts: binary, low: binary, high: binary, sums: binary>>"


def usable(vectors: DataFrame, key: str, vector: str, label: str) -> DataFrame:
    """``id``, ``label`` and ``vector`` (doubles) of the rows that can get a code."""
    good = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST))
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(label).alias("label"),
                          F.col(vector).cast("array<double>").alias("vector")).filter((F.size("vector") > 0) & good)
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return rows.filter(F.size("vector") == (lengths["length"] if lengths else 0))


def _integers(vectors: pa.Array) -> np.ndarray:
    """Vectors as (row, part, component)."""
    values = vectors.flatten().to_numpy()
    length = len(values) // max(len(vectors), 1)
    values = np.floor(SCALE * values).astype(np.int64).reshape(len(vectors), length)
    return np.pad(values, ((0, 0), (0, -length % PARTS))).reshape(len(vectors), PARTS, -(-length // PARTS))


def hilbert_order(points: np.ndarray) -> np.ndarray:
    """The order of ``points`` (row, dimension) along a Hilbert curve through their box."""
    points = points[:, :62]
    dims = points.shape[1]
    bits = min(62 // dims, 16)
    low, high = points.min(axis=0), points.max(axis=0)
    cells = ((points - low) * ((1 << bits) - 1) // np.maximum(high - low, 1)).T.copy()
    # from the largest cube down, turn each cube so that the curve enters where the last one ends
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for axis in cells:
            upper = (axis >> bit & 1).astype(bool)
            swapped = np.where(upper, 0, (cells[0] ^ axis) & below)
            cells[0] ^= np.where(upper, below, swapped)
            axis ^= swapped
    cells = np.bitwise_xor.accumulate(cells, axis=0)
    turned = np.zeros(len(points), np.int64)
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where(cells[-1] >> bit & 1, (1 << bit) - 1, 0)
    cells ^= turned
    place = np.zeros(len(points), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in cells:
            place = place << 1 | (axis >> bit & 1)
    return np.argsort(place, kind="stable")


def lay_out(rows: DataFrame) -> DataFrame:
    """``ids``, ``labels`` and blocks for each part of some thousand vectors a row."""
    labels = rows.schema["label"].dataType.simpleString()

    def pack(some: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(some).combine_chunks()
        vectors = _integers(table["vector"].combine_chunks())
        starts = np.arange(0, len(vectors), BLOCK)
        laid = []
        for part in vectors.transpose(1, 0, 2):
            order = hilbert_order(part)
            part = part[order]
            laid.append({"order": order.astype(np.int32).tobytes(), "parts": part.astype(np.int32).tobytes(),
                         "low": np.minimum.reduceat(part, starts).tobytes(), "high": np.maximum.reduceat(part, starts).tobytes(),
                         "sums": np.add.reduceat(part, starts).tobytes()})
        one = [0, len(vectors)]
        return pa.RecordBatch.from_arrays(
            [pa.ListArray.from_arrays(one, table["id"].combine_chunks()),
             pa.ListArray.from_arrays(one, table["label"].combine_chunks()),
             pa.array([laid], pa.list_(pa.struct([(k, pa.binary()) for k in laid[0]])))], ["ids", "labels", "layout"])

    def pack_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK):
                waiting.append(batch.slice(at, CHUNK))
                if sum(b.num_rows for b in waiting) >= CHUNK:
                    yield pack(waiting)
                    waiting = []
        if waiting:
            yield pack(waiting)

    return rows.mapInArrow(pack_all, f"ids array<long>, labels array<{labels}>, layout {LAYOUT}")


def short_lists(low: np.ndarray, high: np.ndarray, book: np.ndarray) -> np.ndarray:
    """(block, entry): whether an entry may be the nearest to some point in a block's box."""
    least = np.zeros((len(low), len(book)), np.int64)
    most = np.zeros_like(least)
    for a, b, entry in zip(low.T, high.T, book.T, strict=True):
        under, over = a[:, None] - entry, entry - b[:, None]
        least += np.maximum(np.maximum(under, over), 0) ** 2
        most += np.maximum(-under, -over) ** 2
    return least <= most.min(axis=1, keepdims=True)


def nearest(layout: dict, book: np.ndarray) -> Iterator[tuple[slice, np.ndarray, np.ndarray | None, np.ndarray]]:
    """(places, short list, index into it for each part or None, sum) of every block, in the layout's order."""
    dims = book.shape[1]
    parts = np.frombuffer(layout["parts"], np.int32).reshape(-1, dims)
    low, high, sums = (np.frombuffer(layout[k], np.int64).reshape(-1, dims) for k in ("low", "high", "sums"))
    size = max(int(np.abs(low).max()), int(np.abs(high).max()), int(np.abs(book).max()))
    # doubles hold these integers exactly while they stay below 2^53, and multiply faster
    exact = np.float64 if 4 * dims * size * size < 1 << 53 else np.int64
    parts, entries, squares = parts.astype(exact), book.astype(exact), (book ** 2).sum(axis=1).astype(exact)
    for i, listed in enumerate(short_lists(low, high, book)):
        places, short = slice(i * BLOCK, min((i + 1) * BLOCK, len(parts))), np.flatnonzero(listed)
        if len(short) == 1:
            yield places, short, None, sums[i]
        else:
            distances = squares[short] - 2 * (parts[places] @ entries[short].T)
            yield places, short, distances.argmin(axis=1), parts[places]


def first_books(rows: DataFrame) -> np.ndarray:
    """The codebooks (part, entry, component) made of the vectors with the smallest keys."""
    first = rows.orderBy(F.col("id").asc_nulls_last(), "vector").limit(ENTRIES).select("vector").collect()
    return _integers(pa.array([r["vector"] for r in first], pa.list_(pa.float64()))).transpose(1, 0, 2)


def improve(laid: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks with the mean of each entry's parts, rounded down; unused entries stay."""
    shared = laid.sparkSession.sparkContext.broadcast(books)

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((*shared.value.shape[:2], shared.value.shape[2] + 1), np.int64)  # the last one counts
        for batch in batches:
            for layout in batch["layout"].to_pylist():
                for part, book, into in zip(layout, shared.value, sums, strict=True):
                    for places, short, chosen, values in nearest(part, book):
                        if chosen is None:
                            into[short[0]] += [*values, places.stop - places.start]
                        else:
                            member = (chosen[:, None] == np.arange(len(short))).astype(np.float64)
                            into[short, :-1] += (member.T @ values).astype(np.int64)
                            into[short, -1] += member.sum(axis=0).astype(np.int64)
        part, entry, component = (x.ravel() for x in np.indices(sums.shape))
        yield pa.RecordBatch.from_arrays([*map(pa.array, (part, entry, component, sums.ravel()))],
                                         ["part", "entry", "component", "value"])

    values = laid.select("layout").mapInArrow(total, "part long, entry long, component long, value long")
    sums = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
    # one row for each number of the codebooks, however many vectors
    for part, entry, component, value in values.groupBy("part", "entry", "component").agg(F.sum("value")).collect():
        sums[part, entry, component] = value
    count = sums[:, :, -1:]
    return np.where(count > 0, sums[:, :, :-1] // np.maximum(count, 1), books)


def encode(laid: DataFrame, books: np.ndarray) -> DataFrame:
    """``id``, ``label``, ``code`` (an entry for each part) and ``error`` (squared distance) of every vector."""
    shared = laid.sparkSession.sparkContext.broadcast(books)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, layout in enumerate(batch["layout"].to_pylist()):
                ids, labels = batch["ids"][i].values, batch["labels"][i].values
                codes, error = np.zeros((len(ids), PARTS), np.int32), np.zeros(len(ids), np.int64)
                for k, (part, book) in enumerate(zip(layout, shared.value, strict=True)):
                    order = np.frombuffer(part["order"], np.int32)
                    found = np.empty(len(ids), np.int64)
                    for places, short, chosen, _ in nearest(part, book):
                        found[places] = short[0] if chosen is None else short[chosen]
                    parts = np.frombuffer(part["parts"], np.int32).reshape(len(ids), -1)
                    codes[order, k] = found
                    error[order] += ((parts - book[found]) ** 2).sum(axis=1)
                code = pa.FixedSizeListArray.from_arrays(pa.array(codes.ravel()), PARTS).cast(pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([ids, labels, code, pa.array(error)], ["id", "label", "code", "error"])

    label = laid.schema["labels"].dataType.elementType.simpleString()
    return laid.mapInArrow(assign, f"id long, label {label}, code array<int>, error long")


def compress(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding",
             label: str = "label") -> tuple[DataFrame, np.ndarray]:
    """The codes of all vectors (see :func:`encode`), and the codebooks (part, entry, component)."""
    rows = usable(vectors, key, vector, label)
    books, laid = first_books(rows), freeze(lay_out(rows))
    if books.size:
        for _ in range(ROUNDS):
            books = improve(laid, books)
    return encode(laid, books), books


def code_digests(codes: DataFrame, books: np.ndarray, key: str = "vec_id") -> DataFrame:
    """Codes in hexadecimal, each label's total error, and a digest of the codebooks."""
    codes = freeze(codes)
    totals = freeze(codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")))
    if totals.count() <= BROADCAST_LABELS:
        totals = F.broadcast(totals)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    code = F.array_join(F.transform("code", lambda entry: F.lower(F.lpad(F.hex(entry), 2, "0"))), "")
    return codes.join(totals, F.col("label").eqNullSafe(F.col("_label"))).select(
        F.col("id").alias(key), code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def codes_of_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code of every embedding, its error, and that of all embeddings with its label."""
    return code_digests(*compress(read_table(spark, data_dir, "embeddings")))
