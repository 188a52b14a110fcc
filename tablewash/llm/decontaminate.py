"""Benchmark passages in training documents.

Benchmark texts are cut into windows of ``WINDOW`` normalised words (a shorter
text is one window). The distinct windows are broadcast as hashes, with their
words beside them, and every document is scanned once: a hash that is found is
verified word by word. Documents can then be reported, cut or removed.

The broadcast holds at most ``BLOCK`` windows. A larger benchmark is searched
in several blocks, whose hits are put together per document, so its size never
matters to an executor's memory.

A benchmark's windows are never all on the driver, only one block at a time.

Null text has no words and is never hit. Texts without words match nothing.
Repeated benchmark rows count once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewash.llm.tokens import ALPHANUMERIC, Chunk, gram_hashes, word_chunks
from tablewash.session import freeze
from tablewash.sources.tables import read_table

WINDOW = 10
#: Windows in one broadcast, about 100 bytes each.
BLOCK = 500_000
_BITS = 22


def _words(chunk: Chunk, first: int, count: int) -> bytes:
    return b" ".join(chunk.data[chunk.start[i]:chunk.end[i]].tobytes() for i in range(first, first + count))


def benchmark_windows(items: DataFrame) -> DataFrame:
    """Distinct windows: hash, words, count of words, and the items that hold them."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in word_chunks(batch["text"], ALPHANUMERIC):
                hashes, counts = chunk.hashes(), chunk.words_per_text()
                first = np.concatenate([[0], np.cumsum(counts)])
                rows = []
                for i in np.flatnonzero(counts):
                    size = min(int(counts[i]), WINDOW)
                    item = batch["item"][chunk.first + int(i)].as_py()
                    grams = gram_hashes(hashes[first[i]:first[i + 1]], size).view(np.int64)
                    rows += [(int(h), _words(chunk, first[i] + k, size), size, item) for k, h in enumerate(grams)]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows, strict=True)],
                                                     ["hash", "words", "size", "item"])

    cast = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text")
    return cast.mapInArrow(cut, "hash long, words binary, size long, item string").groupBy("hash", "words", "size").agg(
        F.sort_array(F.collect_set("item")).alias("items"))


class _Windows:
    """Some benchmark windows as a worker needs them: by hash, and a quick test for absent hashes."""

    def __init__(self, windows: list):
        self.known: dict = {}
        for w in windows:
            self.known.setdefault((w["hash"], w["size"]), []).append((bytes(w["words"]), list(w["items"])))
        self.sizes = sorted({size for _, size in self.known})

    @cached_property
    def maybe(self) -> dict[int, np.ndarray]:
        """Which first bits of a hash occur; made in each worker once, and not sent to it."""
        maybe = {size: np.zeros(1 << _BITS, bool) for size in self.sizes}
        for h, size in self.known:
            maybe[size][(h & 0xFFFFFFFFFFFFFFFF) >> (64 - _BITS)] = True
        return maybe

    def scan(self, texts: pa.Array) -> tuple[np.ndarray, list[list], list[set]]:
        """Words, verified (start, end) word spans and items found, for each text of a column."""
        n_words = np.zeros(len(texts), np.int64)
        hits: list[list] = [[] for _ in range(len(texts))]
        items: list[set] = [set() for _ in range(len(texts))]
        for chunk in word_chunks(texts, ALPHANUMERIC):
            hashes, counts = chunk.hashes(), chunk.words_per_text()
            n_words[chunk.first:chunk.first + len(counts)] = counts
            first = np.concatenate([[0], np.cumsum(counts)])
            for size in self.sizes:
                grams = gram_hashes(hashes, size)
                for at in np.flatnonzero(self.maybe[size][grams >> np.uint64(64 - _BITS)]):
                    same = self.known.get((int(grams[at:at + 1].view(np.int64)[0]), size))
                    text = int(chunk.text[at])
                    if same and at + size <= first[text + 1]:
                        here = _words(chunk, int(at), size)
                        for words, holders in same:
                            if words == here:
                                start = int(at - first[text])
                                hits[chunk.first + text].append((start, start + size))
                                items[chunk.first + text].update(holders)
        return n_words, hits, items


def _report(rows: DataFrame, key: str, kind: str, windows: list) -> DataFrame:
    """Per document: word count, hit word spans and items found, for some of the windows."""
    shared = rows.sparkSession.sparkContext.broadcast(_Windows(windows))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, hits, items = shared.value.scan(batch["text"])
            yield pa.RecordBatch.from_arrays(
                [batch["key"], batch["row"], pa.array(n_words), pa.array([_merged(h) for h in hits], _SPANS),
                 pa.array([sorted(i) for i in items], pa.list_(pa.string()))],
                [key, "row", "n_words", "spans", "items"])

    return rows.mapInArrow(scan, f"{key} {kind}, row long, n_words long, spans array<struct<start: long, end: long>>, "
                                 "items array<string>")


def _blocks(items: DataFrame, block: int) -> tuple[int, Iterator[list]]:
    """In how many blocks the benchmark's distinct windows come, and these, at most about ``block`` windows each."""
    windows = freeze(benchmark_windows(items))
    parts = max(1, -(-windows.count() // block))
    return parts, (windows.filter(F.pmod(F.xxhash64("words"), F.lit(parts)) == i).collect() for i in range(parts))


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _merged(spans: list[tuple[int, int]]) -> list[dict]:
    out: list[dict] = []
    for start, end in sorted(spans):
        if out and start <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], end)
        else:
            out.append({"start": start, "end": end})
    return out


def find_contamination(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                       block: int = BLOCK) -> DataFrame:
    """Per row of ``docs``: its key, n_words, hit word spans, and the items found.

    Spans count words, end exclusive, and don't overlap.
    """
    rows = docs.select(F.col(key).alias("key"), F.monotonically_increasing_id().alias("row"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    parts, blocks = _blocks(items, block)
    if parts == 1:
        return _report(rows, key, kind, next(blocks)).drop("row")
    rows = freeze(rows)  # row numbers must stay the same over all blocks
    found = reduce(DataFrame.unionAll, [freeze(_report(rows, key, kind, windows)) for windows in blocks])
    merged = F.udf(lambda lists: _merged([(s["start"], s["end"]) for spans in lists for s in spans]),
                   "array<struct<start: long, end: long>>")
    return found.groupBy("row").agg(
        F.first(key).alias(key), F.first("n_words").alias("n_words"), merged(F.collect_list("spans")).alias("spans"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")).drop("row")


def remove_contaminated(docs: DataFrame, items: DataFrame, text: str = "text", block: int = BLOCK) -> DataFrame:
    """``docs`` without the rows whose ``text`` repeats a benchmark window."""
    for windows in _blocks(items, block)[1]:
        shared = docs.sparkSession.sparkContext.broadcast(_Windows(windows))

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array([not hits for hits in shared.value.scan(batch[text])[1]], pa.bool_()))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def _cut(texts: pa.Array, spans: list[list[tuple[int, int]]]) -> pa.Array:
    """The texts without their (start, end) spans of words; null stays null."""
    out: list[str | None] = [None] * len(texts)
    for chunk in word_chunks(texts, ALPHANUMERIC, lower=True):
        first = np.concatenate([[0], np.cumsum(chunk.words_per_text())])
        for i in range(len(first) - 1):
            row = chunk.first + i
            if not texts[row].is_valid:
                continue
            text, kept, done = texts[row].as_py().encode(), [], 0
            for start, end in spans[row]:
                kept.append(text[done:chunk.start[first[i] + start] - chunk.offsets[i]])
                done = chunk.end[first[i] + end - 1] - chunk.offsets[i]
            out[row] = b"".join([*kept, text[done:]]).decode()
    return pa.array(out, texts.type)


def cut_passages(docs: DataFrame, items: DataFrame, text: str = "text", block: int = BLOCK) -> DataFrame:
    """``docs`` with every word that a benchmark window covers cut out of ``text``.

    A passage goes from its first word to its last, with what stands between them;
    all else stays as it is. Words on both sides of a cut become neighbours. If they
    happen to form a window themselves, another call finds it.
    """
    parts, blocks = _blocks(items, block)
    if parts == 1:
        shared = docs.sparkSession.sparkContext.broadcast(_Windows(next(blocks)))

        def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                spans = [[(s["start"], s["end"]) for s in _merged(h)] for h in shared.value.scan(batch[text])[1]]
                yield batch.set_column(batch.schema.get_field_index(text), text, _cut(batch[text], spans))

        return docs.mapInArrow(clean, docs.schema)

    # all blocks are searched in the whole texts before anything is cut
    rows = freeze(docs.select(F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("row"),
                              F.col(text).alias("text")))
    plain = rows.select(F.lit(0).alias("key"), "row", "text")
    found = reduce(DataFrame.unionAll, [freeze(_report(plain, "key", "int", w).filter("size(spans) > 0")) for w in blocks])
    hit = found.groupBy("row").agg(F.flatten(F.collect_list("spans")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[(s["start"], s["end"]) for s in _merged([(s["start"], s["end"]) for s in found or []])]
                     for found in batch["spans"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc"], _cut(batch["text"], spans)], ["doc", "text"])

    done = rows.join(hit, "row", "left").select("doc", "text", "spans").mapInArrow(
        cut, StructType([rows.schema["doc"], rows.schema["text"]]))
    return done.select(*[F.col("text").alias(c) if c == text else F.col("doc")[c].alias(c) for c in docs.columns])


def contamination_digest(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """Counts and one digest per document instead of its spans and items."""
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(key, "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("spans") > 0).alias("contaminated"))


def documents_with_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, and how many items."""
    found = find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return contamination_digest(found)
