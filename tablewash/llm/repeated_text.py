"""Text that repeats earlier text, removed byte by byte.

Documents are read as UTF-8, in order of their id. Every string of ``LENGTH``
bytes that also starts earlier, in the same or an earlier document, is removed,
so the first copy of each passage stays.

Suffixes are sorted where equal ones can meet. Each window of ``LENGTH`` bytes
has a landmark, the smallest hash of the ``GRAM``-byte strings in it; equal windows
have equal landmarks. Neighbouring windows mostly share theirs and travel together
as one stretch of text. Landmarks that occur once are dropped, which leaves out
all text that is unique. The stretches of the others are gathered by landmark, and
a suffix array over them gives each window's previous factor. Only matches of
``LENGTH`` bytes count, so suffixes are compared that far and equal ones stand in
text order: the previous smaller position is then the neighbour before, and the
next smaller position can't match any further.

A short passage inside very many texts gives its landmarks a different stretch in
each of them. Such a landmark is split into parts by place. Each part is searched
alone, and the windows that are new to their part then meet under a hash of the
whole window, one row for each part at most. So no task holds all copies.

Whole copies of a document are found by digest first and never sorted. Null text
is empty. Texts shorter than ``LENGTH`` bytes lose nothing. Rows that repeat an id
and its text are one document, which doesn't repeat itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewash.llm.tokens import byte_chunks, mix, span_hashes
from tablewash.session import freeze
from tablewash.sources.tables import read_table

LENGTH = 100
GRAM = 24
#: Bytes of distinct stretches that are sorted at once, unless one landmark has more. Ranks of so few fit into 16 bits.
SORT_BYTES = 50_000
#: Landmarks with more stretches than this are split into parts of about this many.
PART = 1 << 10
#: At most so many landmarks are split, as the list of them is broadcast; on larger inputs parts grow instead.
MOST_SPLIT = 1_000_000
#: Up to so many ids are broadcast to pick documents; more are joined by shuffling.
BROADCAST_IDS = 1_000_000
#: What a search finds: repeated spans, or windows (with landmark and hash) that are new to their part.
FOUND = ["id", "start", "end", "landmark", "window"]


def _stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, first window, windows, landmark) of each run of windows with one landmark."""
    none = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return none, none, none, none
    starts = np.arange(len(data) - GRAM + 1)
    hashes = span_hashes(data, starts, starts + GRAM)
    # the place in the low bits makes the leftmost of equal hashes the smallest
    bits = np.uint64(len(hashes).bit_length())
    best = (hashes >> bits << bits) | starts.astype(np.uint64)
    span, width = LENGTH - GRAM + 1, 1
    while width < span:
        step = min(width, span - width)
        best = np.minimum(best[:-step], best[step:])
        width += step
    at = (best & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    text = np.searchsorted(offsets, np.arange(len(at)), "right") - 1
    inside = np.arange(len(at)) + LENGTH <= offsets[text + 1]
    new = inside.copy()
    new[1:] &= ~inside[:-1] | (at[1:] != at[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    if not len(first):
        return none, none, none, none
    count = np.add.reduceat(inside.astype(np.int64), first)
    return text[first], first - offsets[text[first]], count, hashes[at[first]].view(np.int64)


def find_landmarks(docs: DataFrame) -> DataFrame:
    """``landmark`` and ``id`` of each stretch of ``docs`` (``id``, ``text``)."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in byte_chunks(batch["text"]):
                text, _, _, landmark = _stretches(data, offsets)
                yield pa.RecordBatch.from_arrays([pa.array(landmark), batch["id"].take(pa.array(text + row))],
                                                 ["landmark", "id"])

    return docs.mapInArrow(find, "landmark long, id long")


def _search(stretches: list[tuple[int, int, bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All windows of some stretches: their bytes, where each starts, its stretch, and whether an earlier one equals it.

    The stretches come in text order.
    """
    sizes = np.array([len(s[2]) for s in stretches])
    data = np.frombuffer(b"".join(s[2] for s in stretches) + bytes(LENGTH), np.uint8)
    # suffix order: first 8 bytes, then what is known of two or more places in a row, as many as fit into 64 bits
    rank = np.zeros(len(data) - 8, np.uint64)
    for k in range(8):
        rank = (rank << np.uint64(8)) | data[k:len(data) - 8 + k]
    known = 8
    _, rank = np.unique(rank, return_inverse=True)
    while known < LENGTH:
        bits = max(1, int(rank.max()).bit_length())
        steps = [0]
        while len(steps) < 64 // bits and steps[-1] + known < LENGTH:
            steps.append(min(steps[-1] + known, LENGTH - known))
        rank, joined = rank.astype(np.uint64), np.zeros(len(rank) - steps[-1], np.uint64)
        for step in steps:
            joined = (joined << np.uint64(bits)) | rank[step:step + len(joined)]
        _, rank = np.unique(joined, return_inverse=True)
        known += steps[-1]
    first = np.cumsum(sizes) - sizes
    windows = sizes - LENGTH + 1
    suffixes = np.repeat(first - (np.cumsum(windows) - windows), windows) + np.arange(windows.sum())
    order = np.argsort(rank[suffixes], kind="stable")
    ranks = rank[suffixes][order]
    repeated = np.zeros(len(suffixes), bool)
    repeated[order[1:]] = ranks[1:] == ranks[:-1]
    return data, suffixes, np.repeat(np.arange(len(stretches)), windows), repeated


def _places(stretches: list[tuple[int, int, bytes]], suffixes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(document, byte in it) of windows."""
    doc, at = (np.array([s[k] for s in stretches]) for k in (0, 1))
    sizes = np.array([len(s[2]) for s in stretches])
    return doc[owner], (at - (np.cumsum(sizes) - sizes))[owner] + suffixes


def _spans(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
    nothing = pa.nulls(len(doc), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(doc, pa.int64()), pa.array(start, pa.int64()), pa.array(end, pa.int64()),
                                       nothing, nothing], FOUND)


def _repeated_windows(stretches: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
    """Spans of windows that an earlier stretch, or the same one earlier, holds."""
    stretches.sort()
    _, suffixes, owner, repeated = _search(stretches)
    edge = np.diff(repeated.astype(np.int8), prepend=0) == 1
    edge[1:] |= repeated[1:] & (owner[1:] != owner[:-1])
    begin = np.flatnonzero(edge)
    count = np.add.reduceat(repeated.astype(np.int64), begin) if len(begin) else begin
    doc, start = _places(stretches, suffixes[begin], owner[begin])
    return _spans(doc, start, start + count - 1 + LENGTH)


def _new_windows(stretches: list[tuple[int, int, bytes]], landmark: int) -> pa.RecordBatch:
    """Windows of a part that no earlier one in the part equals, each with a hash of its bytes."""
    data, suffixes, owner, repeated = _search(stretches)
    suffixes, owner = suffixes[~repeated], owner[~repeated]
    doc, start = _places(stretches, suffixes, owner)
    window = span_hashes(data, suffixes, suffixes + LENGTH).view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(doc), pa.array(start), pa.array(start + LENGTH),
                                       pa.array(np.full(len(doc), landmark)), pa.array(window)], FOUND)


def _search_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Search stretches that come sorted by landmark, part and place, one group at a time."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    some: list[tuple[int, int, bytes]] = []
    copies: list[tuple[int, int, int]] = []
    size = 0
    for (landmark, part), group in groupby(rows, itemgetter(0, 1)):
        first: dict[bytes, tuple[int, int]] = {}
        for _, _, doc, at, text in group:
            # of equal stretches only the first is searched; the others are repeated from end to end
            if first.setdefault(text, (doc, at)) != (doc, at):
                copies.append((doc, at, at + len(text)))
        stretches = [(*at, text) for text, at in first.items()]
        if part:
            yield _new_windows(stretches, landmark)
        if len(first) > 1 or len(stretches[0][2]) > LENGTH:
            some += stretches
            size += sum(map(len, first))
        if size > SORT_BYTES:
            yield _repeated_windows(some)
            some, size = [], 0
        if len(copies) > PART:
            yield _spans(*zip(*copies, strict=True))
            copies = []
    if some:
        yield _repeated_windows(some)
    if copies:
        yield _spans(*zip(*copies, strict=True))


def repeated_spans(docs: DataFrame, part: int = PART) -> DataFrame:
    """``id``, ``start`` and ``end`` of bytes that repeat earlier ones; spans may touch and overlap."""
    marks = find_landmarks(docs)
    common = freeze(marks.groupBy("landmark").agg(F.count(F.lit(1)).alias("n")).filter("n > 1"))
    part = max(part, (common.agg(F.sum("n")).first()[0] or 0) // MOST_SPLIT)
    split = common.filter(F.col("n") > part).orderBy("landmark").toArrow()
    crowded = split["landmark"].to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast((crowded, -(-split["n"].to_numpy() // part)))
    wanted = freeze(marks.join(common, "landmark", "left_semi").groupBy("id").agg(
        F.collect_set("landmark").alias("landmarks")))

    def parts_of(landmark: np.ndarray, doc: int, at: np.ndarray) -> np.ndarray:
        """0 for landmarks that stay whole, else the part that takes the stretch at this place."""
        crowded, parts = shared.value
        if not len(crowded):
            return np.zeros(len(landmark), np.int64)
        place = np.minimum(np.searchsorted(crowded, landmark), len(crowded) - 1)
        turn = (mix(mix(np.array([doc]).view(np.uint64)) + at.astype(np.uint64)) >> np.uint64(1)).astype(np.int64)
        return np.where(crowded[place] == landmark, 1 + turn % parts[place], 0)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                text, doc = batch["text"][i].as_py().encode(), batch["id"][i].as_py()
                _, at, windows, landmark = _stretches(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
                common = np.isin(landmark, batch["landmarks"][i].values.to_numpy())
                at, ends, landmark = at[common], (at + windows - 1 + LENGTH)[common], landmark[common]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(landmark), pa.array(parts_of(landmark, doc, at)), pa.array(np.full(len(at), doc)), pa.array(at),
                     pa.array([text[a:b] for a, b in zip(at, ends, strict=True)], pa.binary())],
                    ["landmark", "part", "id", "at", "bytes"])

    texts = _pick(docs, wanted, "left_semi").join(wanted, "id")
    gathered = texts.mapInArrow(cut, "landmark long, part long, id long, at long, bytes binary").repartition(
        "landmark", "part").sortWithinPartitions("landmark", "part", "id", "at")
    found = gathered.mapInArrow(_search_groups, ", ".join(f"{c} long" for c in FOUND))
    if not len(crowded):
        return found.select("id", "start", "end")
    found = freeze(found)
    in_order = Window.partitionBy("landmark", "window").orderBy("id", "start")
    later = found.filter("window IS NOT NULL").withColumn("n", F.row_number().over(in_order)).filter("n > 1")
    return found.filter("window IS NULL").unionByName(later.drop("n")).select("id", "start", "end")


def _pick(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Rows of ``docs`` whose id is ("left_semi") or isn't ("left_anti") among ``ids``."""
    ids = ids.select(F.col("id").alias("_id"))
    return docs.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, F.col("id") == F.col("_id"), how)


def _result(kept: Column, removed: Column, spans: Column) -> list[Column]:
    size = F.octet_length("text").cast("long")
    return ["id", size.alias("n_bytes"), removed.cast("long").alias("n_removed"), spans.cast("long").alias("n_spans"),
            kept.alias("kept_sha256")]


def _cut_out(docs: DataFrame) -> DataFrame:
    """Apply ``spans`` to each text: what is left as binary ``kept``, and the maximal runs removed."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist(), strict=True):
                data, kept, runs, done = text.encode(), [], 0, -1
                for span in sorted(spans, key=lambda s: s["start"]):
                    if span["start"] > done:
                        kept.append(data[max(done, 0):span["start"]])
                        runs += 1
                    done = max(done, span["end"])
                rows.append((b"".join([*kept, data[max(done, 0):]]), runs))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["text"], pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.int64())],
                ["id", "text", "kept", "runs"])

    return docs.mapInArrow(cut, "id long, text string, kept binary, runs long")


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", part: int = PART) -> DataFrame:
    """Per row: ``key``, n_bytes, n_removed, n_spans and a digest of what is left.

    Landmarks with more than ``part`` stretches are searched in parts; results don't depend on it.
    """
    docs = docs.select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    long_enough = docs.filter(F.octet_length("text") >= LENGTH)
    digests = freeze(long_enough.select("id", F.sha2("text", 256).alias("digest")))
    first = digests.groupBy("digest").agg(F.min("id").alias("first"))
    copies = freeze(digests.join(first, "digest").filter("id > first").select("id").distinct())
    spans = freeze(repeated_spans(_pick(long_enough, copies, "left_anti"), part).groupBy("id").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")))
    size = F.octet_length("text")
    removed = _pick(docs, copies, "left_semi").select(*_result(F.sha2(F.lit(""), 256), size, F.lit(1)))
    rest = _pick(docs, copies, "left_anti")
    whole = _pick(rest, spans, "left_anti").select(*_result(F.sha2("text", 256), F.lit(0), F.lit(0)))
    cut = _cut_out(_pick(rest, spans, "left_semi").join(spans, "id")).select(
        *_result(F.sha2("kept", 256), size - F.octet_length("kept"), F.col("runs")))
    return removed.unionAll(whole).unionAll(cut).withColumnRenamed("id", key)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of what is new."""
    return remove_repeats(read_table(spark, data_dir, "documents"))
