"""A small convolutional network that scores texts for toxicity.

Each word is the sum of two hashed embeddings, one for the word and one for
its first letters, so inflected insults resemble one another. Filters over one,
two and three words slide along the whole text, the strongest answer of each is
kept (max pooling), and a logistic layer turns them into a score. Training is
plain numpy on a bounded sample of labelled texts; scoring runs in Spark tasks.

Only the text enters a score. Languages differ in how high harmless texts score,
so each language has its own threshold for rejecting a text; a language with
few examples uses the common one. Thresholds rest on all labelled texts that
did not train the network, however many: Spark tasks score them and count them
by language, label and a fine range of scores.

Null and empty texts get the score of a text in which no filter answers. With no
labelled texts of both classes, every text scores 0.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tablewash.llm.tokens import ALPHANUMERIC, span_hashes, word_chunks
from tablewash.sources.tables import read_table

#: Labelled texts of either class that are used for training, at most.
MAX_EXAMPLES = 3000
BUCKETS = 1 << 15
STEM_BYTES = 5
DIMENSIONS = 8
FILTERS = 8
WIDTHS = (1, 2, 3)
#: Gradient steps, and texts in each.
STEPS = 1200
BATCH = 32
#: Share of either class that trains the network at most; the others set the thresholds.
TRAINING_SHARE = 0.8
#: Ranges in which scores are counted for thresholds, for each unit of log odds.
RANGES = 64
#: Up to so many labels are broadcast to pick their texts; with more, all texts are scored
#: where they are, and only their scores are shuffled.
BROADCAST_LABELS = 1_000_000
#: Examples of either class that a language needs for a threshold of its own.
MIN_FOR_LANGUAGE = 30


class Network(NamedTuple):
    words: np.ndarray     # embedding of each word bucket
    stems: np.ndarray     # embedding of each stem bucket
    filters: np.ndarray   # dimensions x (a block of FILTERS for each word of each width)
    bias: np.ndarray      # of each filter
    output: np.ndarray    # weight of each filter's strongest answer
    offset: float
    thresholds: dict[str | None, float]  # score from which a text is rejected; None: other languages


def _buckets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, words in each text, word buckets, stem buckets) of some texts at a time."""
    for chunk in word_chunks(texts, ALPHANUMERIC):
        stems = span_hashes(chunk.data, chunk.start, np.minimum(chunk.end, chunk.start + STEM_BYTES))
        keep = np.uint64(BUCKETS - 1)
        yield (chunk.first, chunk.words_per_text(), (chunk.hashes() & keep).astype(np.uint16),
               (stems & keep).astype(np.uint16))


def _blocks() -> list[tuple[int, int, int]]:
    """(width's index, word's place in the window, column of the block) for each block of filters."""
    places = [(i, k) for i, width in enumerate(WIDTHS) for k in range(width)]
    return [(i, k, block * FILTERS) for block, (i, k) in enumerate(places)]


def _answers(projected: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Each filter's answer at each word; words past the end of a text count as zero."""
    out = np.zeros((len(projected), len(WIDTHS) * FILTERS), np.float32)
    for i, k, column in _blocks():
        mine = out[:, i * FILTERS:(i + 1) * FILTERS]
        if k == 0:
            mine += projected[:, column:column + FILTERS]
        elif len(projected) > k:
            same = (text[k:] == text[:-k])[:, None]
            mine[:-k] += projected[k:, column:column + FILTERS] * same
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def log_odds(network: Network, texts: pa.Array) -> np.ndarray:
    """The log odds that each text of a column is toxic."""
    words, stems = network.words @ network.filters, network.stems @ network.filters
    pooled = np.zeros((len(texts), len(network.output)), np.float32)
    for first, counts, word, stem in _buckets(texts):
        text = np.repeat(np.arange(len(counts)), counts)
        begin = np.concatenate([[0], np.cumsum(counts)[:-1]])
        full = np.flatnonzero(counts)
        if len(full):
            answers = _answers(words[word] + stems[stem], text)
            pooled[first + full] = np.maximum(np.maximum.reduceat(answers, begin[full]) + network.bias, 0)
    return (pooled @ network.output).astype(np.float64) + network.offset


def score_texts(network: Network, texts: pa.Array) -> np.ndarray:
    """A score from 0 to 1 for each text of a column."""
    return _sigmoid(log_odds(network, texts))


def fit(examples: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray, seed: int = 0) -> Network:
    """Train on (word buckets, stem buckets) of each text and its label."""
    random = np.random.default_rng(seed)
    words = random.normal(0, 0.02, (BUCKETS, DIMENSIONS)).astype(np.float32)
    stems = random.normal(0, 0.02, (BUCKETS, DIMENSIONS)).astype(np.float32)
    filters = random.normal(0, 0.5, (DIMENSIONS, len(_blocks()) * FILTERS)).astype(np.float32)
    bias = np.zeros(len(WIDTHS) * FILTERS, np.float32)
    output = np.abs(random.normal(0, 0.3, len(bias))).astype(np.float32)
    output[::2] *= -1
    offset = np.zeros(1, np.float32)
    seen = {name: np.full(value.shape, 1e-3, np.float32) for name, value in (
        ("words", words), ("stems", stems), ("filters", filters), ("bias", bias), ("output", output), ("offset", offset))}

    def step(name: str, value: np.ndarray, gradient: np.ndarray, rate: float, rows=slice(None)) -> None:
        seen[name][rows] += gradient * gradient
        value[rows] -= rate * gradient / np.sqrt(seen[name][rows])

    order = np.concatenate([random.permutation(len(examples)) for _ in range(-(-STEPS * BATCH // len(examples)))])
    for number in range(STEPS):
        rate = 0.1 / (1 + 8 * number // STEPS)
        batch = order[number * BATCH:(number + 1) * BATCH]
        change = {"filters": np.zeros_like(filters), "bias": np.zeros_like(bias),
                  "output": np.zeros_like(output), "offset": np.zeros_like(offset)}
        rows: dict[str, list] = {"words": [], "stems": [], "gradient": []}
        for i in batch:
            word, stem = examples[i]
            if not len(word):
                continue
            vectors = words[word] + stems[stem]
            answers = _answers(vectors @ filters, np.zeros(len(word), np.int8))
            best = answers.argmax(axis=0)
            strongest = answers[best, np.arange(len(bias))] + bias
            pooled = np.maximum(strongest, 0)
            wrong = float(_sigmoid(pooled @ output + offset[0]) - toxic[i]) / len(batch)
            change["output"] += wrong * pooled
            change["offset"] += wrong
            back = wrong * output * (strongest > -0.05)
            change["bias"] += back
            for width, k, column in _blocks():
                mine = slice(width * FILTERS, (width + 1) * FILTERS)
                place = best[mine] + k
                live = np.flatnonzero((back[mine] != 0) & (place < len(word)))
                if len(live):
                    place, error = place[live], back[mine][live, None]
                    change["filters"][:, column + live] += (error * vectors[place]).T
                    rows["words"].append(word[place])
                    rows["stems"].append(stem[place])
                    rows["gradient"].append(error * filters[:, column + live].T)
        for name, value in (("filters", filters), ("bias", bias), ("output", output), ("offset", offset)):
            step(name, value, change[name], rate)
        for name, value in (("words", words), ("stems", stems)):
            if rows[name]:
                touched, where = np.unique(np.concatenate(rows[name]), return_inverse=True)
                total = np.zeros((len(touched), DIMENSIONS), np.float32)
                np.add.at(total, where, np.concatenate(rows["gradient"]))
                step(name, value, total, rate, touched)
    return Network(words, stems, filters, bias, output, float(offset[0]), {None: 0.5})


def _best_threshold(ranges: np.ndarray, clean: np.ndarray, toxic: np.ndarray) -> float:
    """The log odds with the best F1 as a threshold, from the number of texts in each range of scores."""
    ranges, where = np.unique(-ranges, return_inverse=True)
    clean, toxic = (np.bincount(where, n, len(ranges)) for n in (clean, toxic))
    hits = np.cumsum(toxic)
    f1 = 2 * hits / (hits + np.cumsum(clean) + toxic.sum())
    best = int(np.flatnonzero(f1 >= f1.max() - 1e-9)[-1])
    # between the lower end of this range and the upper end of the next one that has texts
    following = 1 - ranges[best + 1] if best + 1 < len(ranges) else -ranges[best]
    return float(following - ranges[best]) / 2 / RANGES


def count_scores(docs: DataFrame, labels: DataFrame, network: Network, few_labels: bool) -> DataFrame:
    """``lang``, ``toxic``, ``range`` and ``count`` of the labelled texts; ``range`` is in parts of log odds."""
    shared = docs.sparkSession.sparkContext.broadcast(network)
    texts = docs.join(F.broadcast(labels), "doc_id") if few_labels else docs
    kept = [c for c in texts.columns if c != "text"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranges = np.floor(log_odds(shared.value, batch["text"]) * RANGES).astype(np.int64)
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(ranges)], [*kept, "range"])

    schema = StructType([*(texts.schema[c] for c in kept), StructField("range", LongType())])
    placed = texts.mapInArrow(place, schema)
    return (placed if few_labels else placed.join(labels, "doc_id")).groupBy("lang", "toxic", "range").count()


def set_thresholds(network: Network, counted: list, clean_weight: float) -> Network:
    """The network with 0.5 as the common threshold, and one for each language with enough texts.

    ``counted`` has rows of ``count_scores``; clean texts are ``clean_weight`` times as common as there.
    """
    langs = np.array([r["lang"] for r in counted], object)
    ranges, number, toxic = (np.array([r[c] for r in counted], np.int64) for c in ("range", "count", "toxic"))
    hits, clean = number * toxic, number * (1 - toxic)
    if not hits.any() or not clean.any():
        return network
    common = _best_threshold(ranges, clean * clean_weight, hits)
    thresholds: dict[str | None, float] = {None: 0.5}
    for lang in sorted({lang for lang in langs if lang is not None}):
        mine = langs == lang
        if min(hits[mine].sum(), clean[mine].sum()) >= MIN_FOR_LANGUAGE:
            own = _best_threshold(ranges[mine], clean[mine] * clean_weight, hits[mine])
            thresholds[lang] = float(_sigmoid(own - common))
    return network._replace(offset=network.offset - common, thresholds=thresholds)


def train(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> Network | None:
    """Fit a network to labelled documents, or None without texts of both classes.

    ``labels`` has doc_id and toxic (0 or 1). Up to ``max_examples`` documents of
    either class, and no more than ``TRAINING_SHARE`` of it, are drawn by a hash of
    their id to train the network. All others set the thresholds.
    """
    labels = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counts = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return None
    sizes = {toxic: min(max_examples, math.ceil(TRAINING_SHARE * count)) for toxic, count in counts.items()}
    drawn = reduce(DataFrame.unionAll, [
        labels.filter(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
        for toxic, size in sizes.items()])
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None)
    docs = docs.select("doc_id", lang.cast("string").alias("lang"), "text")
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sizes, word, stem in _buckets(batch["text"]):
                ends = np.cumsum(sizes)
                part = batch.slice(first, len(sizes))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["toxic"],
                     *(pa.array([side[e - n:e].tobytes() for e, n in zip(ends, sizes, strict=True)], pa.binary())
                       for side in (word, stem))], ["doc_id", "toxic", "words", "stems"])

    kinds = dict(rows.dtypes)
    found = rows.mapInArrow(hashed, f"doc_id {kinds['doc_id']}, toxic {kinds['toxic']}, "
                                    "words binary, stems binary").collect()
    found.sort(key=lambda r: (r["doc_id"], r["words"]))
    examples = [(np.frombuffer(r["words"], np.uint16), np.frombuffer(r["stems"], np.uint16)) for r in found]
    toxic = np.array([r["toxic"] for r in found], np.float32)
    if len(set(toxic)) < 2:
        return None
    network = fit(examples, toxic)
    others = labels.join(F.broadcast(drawn.select("doc_id")), "doc_id", "left_anti")
    counted = count_scores(docs, others, network, sum(counts.values()) <= BROADCAST_LABELS).collect()
    # a larger share of the rarer class trained the network
    left = {toxic: max(1, counts[toxic] - sizes[toxic]) / counts[toxic] for toxic in counts}
    return set_thresholds(network, counted, left[1] / left[0])


def add_scores(docs: DataFrame, network: Network | None) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and ``toxic_text`` (at or over its language's threshold).

    Only texts and languages are sent to Python, so other columns may be as large as they like.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def score(texts: pa.Array, langs: pa.Array) -> pa.Array:
        network = shared.value
        scores = np.zeros(len(texts)) if network is None else score_texts(network, texts)
        limits = {None: 0.5} if network is None else network.thresholds
        over = scores >= np.array([limits.get(lang, limits[None]) for lang in langs.to_pylist()])
        return pa.StructArray.from_arrays([pa.array(scores), pa.array(over, pa.bool_())], ["toxicity", "toxic_text"])

    # so marked, a filter on the result doesn't score texts twice
    scored = F.arrow_udf(score, "toxicity double, toxic_text boolean").asNondeterministic()
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None).cast("string")
    return docs.select("*", scored("text", lang).alias("_scored")).select(*[F.col(f"`{c}`") for c in docs.columns], "_scored.*")


def held_out(key: str, parts: int) -> Column:
    """True for every ``parts``-th document, by a checksum of its id."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts == 0


def toxicity_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity; a fifth of the labelled ones never trains the network."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter(~held_out("doc_id", 5))
    scored = add_scores(docs.select("doc_id", "lang", "text"), train(docs, labels))
    return scored.select("doc_id", held_out("doc_id", 5).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), F.col("toxic_text").alias("rejected"))
