"""Periodic runs of words: boilerplate and generated text that repeats back to back.

A run is a stretch of consecutive words with smallest period ``q`` (words ``q``
apart are equal) that holds at least two periods and ``SHORTEST`` words, and that
no neighbouring word extends. All runs of every text are found, however long the
text or the period.

Periods are searched by octave. For periods from ``s`` to ``2 s`` a text is cut into
overlapping tiles around every ``s``-th word. The words that equal the ones a period
later form a stretch at least ``s`` long, so it covers the middle of some tile. Each
tile is solved alone: for every period of the octave that matches at its middle, the
Z-values to both sides say how far the match reaches. An octave takes time in
proportion to the text. Tiles give fragments, a few numbers each. Only those are
shuffled, by document and period, and joined to whole runs. A stretch also repeats
at multiples of its period; of equal stretches, the one with the smallest counts.

Words are runs of anything but ASCII white space. Null, empty and short texts have
no runs. Rows are told apart by key and text, so rows that repeat a key are each
treated by their own text. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewash.llm.tokens import mix, word_chunks
from tablewash.session import freeze

#: Fewest words of a run.
SHORTEST = 12
#: Up to so many runs are broadcast to their texts; more are joined by shuffling.
BROADCAST_RUNS = 1_000_000

RUNS = "array<struct<start: long, period: long, length: long>>"


def _stretch_hashes(words: np.ndarray, longest: int) -> list[np.ndarray]:
    """Hashes of the 1, 2, 4, ... words from every place on, as far as ``longest``."""
    levels = [words]
    while 1 << len(levels) <= longest:
        last, step = levels[-1], 1 << (len(levels) - 1)
        after = np.zeros_like(last)
        after[:-step] = last[step:]
        levels.append(mix(last * np.uint64(0x9E3779B97F4A7C15) + after))
    return levels


def _matches(hashes: np.ndarray, step: int, offset: int) -> tuple[np.ndarray, np.ndarray]:
    """(place, period) where a place ``offset + k * step`` equals the one a period of the octave later."""
    if step < 8:  # the first octave holds all short periods
        found = []
        for period in range(1, 2 * step):
            here = hashes[offset:len(hashes) - period:step]
            at = np.flatnonzero(here == hashes[offset + period::step][:len(here)])
            found.append((offset + at * step, np.full(len(at), period)))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))
    rows = -(-(len(hashes) - offset) // step) + 1
    table = np.zeros(rows * step, np.uint64)
    table[:len(hashes) - offset] = hashes[offset:]
    table = table.reshape(rows, step)
    row, column = np.nonzero(table[1:] == table[:-1, :1])
    return offset + row * step, step + column


def _reach(levels: list[np.ndarray], at: np.ndarray, period: np.ndarray, top: int, back: bool) -> np.ndarray:
    """Z-values: how many words from ``at`` on (or before it) equal those a period later, below ``2 << top``."""
    reach = np.zeros(len(at), np.int64)
    for level in range(top, -1, -1):
        here = at - reach - (1 << level) if back else at + reach
        same = here >= 0
        here = np.maximum(here, 0)
        there = np.minimum(here + period, len(levels[0]) - 1)
        reach[same & (levels[level][here] == levels[level][there])] += 1 << level
    return reach


def _primitive(levels: list[np.ndarray], period: np.ndarray, first: np.ndarray, end: np.ndarray,
               top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The matches without most of those whose period is a multiple of a shorter one.

    If one period of a run is itself periodic, so is the whole run, and it is found at the shorter period.
    """
    for part, count in [(1, 0), (2, 0), (3, 0), (5, 0), (0, 2), (0, 3), (0, 5), (0, 7)]:
        shorter = period // count if count else np.full(len(period), part)
        divides = np.flatnonzero((shorter > 0) & (shorter < period) & (period % np.maximum(shorter, 1) == 0))
        reach = _reach(levels, first[divides], shorter[divides], top, False)
        keep = np.ones(len(period), bool)
        keep[divides[reach >= (period - shorter)[divides]]] = False
        period, first, end = period[keep], first[keep], end[keep]
    return period, first, end


def fragments_of(words: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(period, first, end) of matches around the middles of all tiles, octave by octave.

    ``words`` are hashes of several texts, each with a unique value before and after it;
    the longest text has ``longest`` words. Words ``first`` to ``end`` equal those a period later.
    """
    step, top = 4, 2
    levels = _stretch_hashes(words, max(longest, 8))
    while step == 4 or 2 * step <= longest:
        # a long enough match covers half a step on one side of each middle at least
        half = step // 2
        ahead = _matches(levels[top - 1], step, 0)
        behind = _matches(levels[top - 1], step, step - half)
        middle = np.concatenate([ahead[0], behind[0] + half])
        period = np.concatenate([ahead[1], behind[1]])
        both = np.unique(middle * (2 * step) + period)
        middle, period = both // (2 * step), both % (2 * step)
        after = _reach(levels, middle, period, top, False)
        before = _reach(levels, middle, period, top, True)
        whole = 2 * step - 1  # the match may go on in the next tile
        keep = (after + before >= np.maximum(SHORTEST - period, period)) | (after == whole) | (before == whole)
        yield _primitive(levels, period[keep], (middle - before)[keep], (middle + after)[keep], top)
        step, top = 2 * step, top + 1


def find_fragments(docs: DataFrame) -> DataFrame:
    """Matches within tiles for ``docs`` (``id``, ``digest``, ``text``)."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in word_chunks(batch["text"], lower=False):
                counts = chunk.words_per_text()
                # a unique value before each text and after the last keeps matches within one text
                edges = np.concatenate([[0], np.cumsum(counts + 1)])
                words = mix(np.arange(1, edges[-1] + 2, dtype=np.uint64))
                words[np.arange(len(chunk.text)) + chunk.text + 1] = chunk.hashes()
                for period, first, end in fragments_of(words, int(counts.max(initial=0))):
                    text = np.searchsorted(edges, first, "right") - 1
                    row = pa.array(chunk.first + text)
                    yield pa.RecordBatch.from_arrays(
                        [batch["id"].take(row), batch["digest"].take(row), pa.array(period),
                         pa.array(first - edges[text] - 1), pa.array(end - edges[text] - 1)],
                        ["id", "digest", "period", "first", "end"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(find, f"id {kind}, digest long, period long, first long, end long")


def stitch(fragments: DataFrame) -> DataFrame:
    """``runs`` of each text (``id``, ``digest``) that has some, by start and then period."""
    text = ["id", "digest"]
    earlier = Window.partitionBy(*text, "period").orderBy("first", "end")
    opens = F.coalesce(F.col("first") > F.max("end").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    numbered = fragments.withColumn("opens", opens).withColumn("match", F.sum(F.col("opens").cast("int")).over(earlier))
    matches = numbered.groupBy(*text, "period", "match").agg(F.min("first").alias("start"), F.max("end").alias("end"))
    runs = matches.withColumn("length", F.col("end") - F.col("start") + F.col("period")).filter(
        F.col("length") >= F.greatest(F.lit(SHORTEST), 2 * F.col("period")))
    smallest = runs.groupBy(*text, "start", "length").agg(F.min("period").alias("period"))
    return smallest.groupBy(*text).agg(F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))


def _keyed(docs: DataFrame, key: str, text: str) -> DataFrame:
    return docs.select(F.col(key).alias("id"), F.xxhash64(text).alias("digest"), F.col(text).alias("text"))


def find_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``digest`` (of the text) and ``runs`` of every text with periodic runs."""
    return stitch(find_fragments(_keyed(docs, key, text)))


def collapse_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``key``, its ``runs``, and ``collapsed``, the words left if each run keeps one period.

    Words are joined by one space. A word goes if any run holds it after its first period.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for body, runs in zip(batch["text"], batch["runs"], strict=True):
                words = (body.as_py() or "").encode().split()
                if runs.as_py():
                    change = np.zeros(len(words) + 1, np.int64)
                    for run in runs.as_py():
                        change[run["start"] + run["period"]] += 1
                        change[run["start"] + run["length"]] -= 1
                    words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                out.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays([batch["id"], batch["runs"], pa.array(out, pa.string())],
                                             [key, "runs", "collapsed"])

    runs = freeze(find_runs(docs, key, text))
    few = (runs.agg(F.sum(F.size("runs"))).first()[0] or 0) <= BROADCAST_RUNS
    found = (F.broadcast(runs) if few else runs).withColumnsRenamed({"id": "_id", "digest": "_digest"})
    rows = _keyed(docs, key, text)
    kind = rows.schema["id"].dataType.simpleString()
    joined = rows.join(found, F.col("id").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_digest")), "left")
    return joined.select("id", "text", F.coalesce("runs", F.array().cast(RUNS)).alias("runs")).mapInArrow(
        collapse, f"`{key}` {kind}, runs {RUNS}, collapsed string")


def run_digests(collapsed: DataFrame, key: str = "doc_id") -> DataFrame:
    """The number of runs, the longest one, and digests of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return collapsed.withColumn("longest", longest).select(
        key, F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
        F.floor(-1000 * F.col("longest.length") / F.col("longest.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
