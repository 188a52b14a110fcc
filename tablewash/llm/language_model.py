"""A hashed maximum-entropy language model, trained and applied where the texts are.

The probability of a word is that of its class, given the words before it, times that
of its group within the class, given them too, times its share of the group. Groups
hold words of similar frequency: the commonest some hundred words have one of
their own, and all words that are less frequent share the last class. Class and group
are each predicted by a softmax over hashed features: the word before,
the two before together, and the one before that alone (a skip). Without
features, the model is the add-one unigram model that is reported beside it.

The number of weight rows grows with the square root of the training tokens, as
distinct features do, up to ``MOST_FEATURES``, which bounds what tasks hold.

Word counts cover every training text. Each task trains on its own texts by
gradient steps from the same start, and the weights are averaged in a tree, each
by how often its feature was seen. Counts of rare words reach the texts by a join,
so no task or driver holds the vocabulary.

A text ends with one more token. Null texts are empty and consist of that token.
Repeated rows count as often as they occur.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.llm.tokens import gram_hashes, word_chunks
from tablewash.session import freeze
from tablewash.sources.tables import read_table

#: Words that make up more than one in so many tokens are broadcast, so there are fewer than
#: that many of them; all others are looked up by a join.
FREQUENT = 1 << 19
#: Classes, and groups in each.
CLASSES = 24
LEAST_FEATURES, MOST_FEATURES = 1 << 14, 1 << 22
#: Tokens in one gradient step.
BATCH = 4096
RATE = 0.3
#: Stand for the end of a text and for what comes before it.
END, START = np.uint64(1), np.uint64(2)


class Vocabulary(NamedTuple):
    """The commonest words, and how classes share all training tokens."""

    hashes: np.ndarray    # ascending
    logs: np.ndarray      # log10(count + 1) of each
    groups: np.ndarray    # group of each, counted through all classes
    sizes: np.ndarray     # tokens plus types by class and group; unseen words are one type of the last class
    tokens: int
    types: int


def _streams(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, tokens in each text, all tokens) of some texts at a time."""
    for chunk in word_chunks(texts):
        counts = chunk.words_per_text()
        tokens = np.full(len(chunk.text) + len(counts), END)
        tokens[np.arange(len(chunk.text)) + chunk.text] = chunk.hashes()
        yield chunk.first, counts + 1, tokens


def count_tokens(docs: DataFrame, text: str = "text") -> DataFrame:
    """``token`` (a hash) and ``count`` over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            streams = [tokens for _, _, tokens in _streams(batch["text"])]
            if streams:
                tokens, counts = np.unique(np.concatenate(streams), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(tokens.view(np.int64)), pa.array(counts)], ["token", "count"])

    return docs.select(F.col(text).alias("text")).mapInArrow(count, "token long, count long").groupBy("token").agg(
        F.sum("count").alias("count"))


def build_vocabulary(counts: DataFrame, frequent: int = FREQUENT) -> Vocabulary:
    """Groups of about equal weight from the commonest words; the last class is everything else, in one group."""
    total = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.lit(1))).first()
    top = counts.filter(F.col("count") * frequent > total[0]).toArrow()
    number, hashes = (top[c].to_numpy().astype(np.int64) for c in ("count", "token"))
    order = np.lexsort((hashes, -number))
    number, hashes = number[order], hashes[order].view(np.uint64)
    before = np.cumsum(number) - number
    groups = before * ((CLASSES - 1) * CLASSES) // max(1, number.sum())
    sizes = np.bincount(groups, number + 1, minlength=CLASSES * CLASSES).astype(np.float64).reshape(CLASSES, CLASSES)
    sizes[-1, 0] = total[0] - number.sum() + total[1] - len(number) + 1
    order = np.argsort(hashes)
    return Vocabulary(hashes[order], np.log10(number[order] + 1.0), groups[order].astype(np.int16),
                      sizes, total[0], total[1])


def feature_count(tokens: int) -> int:
    """Weight rows for so many training tokens, a power of two."""
    wanted = 1 << math.ceil(math.log2(4 * math.sqrt(tokens) + 1))
    return min(max(wanted, LEAST_FEATURES), MOST_FEATURES)


def _find(vocabulary: Vocabulary, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each token's place among the common words, and whether it is one."""
    if not len(vocabulary.hashes):
        return np.zeros(len(tokens), np.int64), np.zeros(len(tokens), bool)
    place = np.minimum(np.searchsorted(vocabulary.hashes, tokens), len(vocabulary.hashes) - 1)
    return place, vocabulary.hashes[place] == tokens


def _groups(vocabulary: Vocabulary, place: np.ndarray, common: np.ndarray) -> np.ndarray:
    last = (CLASSES - 1) * CLASSES
    return np.where(common, vocabulary.groups[place], last) if len(vocabulary.groups) else np.full(len(place), last)


def _features(counts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Hashes of each token's 3 features."""
    first = np.cumsum(counts) - counts
    one = np.concatenate([[START], tokens[:-1]])
    one[first] = START
    two = np.concatenate([[START], one[:-1]])
    two[first] = START
    both = gram_hashes(np.stack([two, one], 1).ravel(), 2)[::2]
    kinds = (one, both, two + np.uint64(0x5851F42D4C957F2D))
    return np.stack([gram_hashes(k, 1) for k in kinds], 1)


class Choices(NamedTuple):
    """Softmax choices of some tokens: their classes first, or groups within classes."""

    rows: np.ndarray      # 3 weight rows of each
    start: np.ndarray     # log odds without features
    taken: np.ndarray     # what each token takes


def _choices(vocabulary: Vocabulary, features: np.ndarray, groups: np.ndarray, size: int) -> tuple[Choices, Choices, np.ndarray]:
    """Choices of classes and of groups, and which tokens choose a group: all but those of the last class."""
    shift = np.uint64(65 - size.bit_length())
    classes, inner = np.divmod(groups, CLASSES)
    among = np.flatnonzero(classes < CLASSES - 1)
    own = (features[among] ^ (classes[among, None].astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93))
    own *= np.uint64(0x9E3779B97F4A7C15)
    sizes = np.maximum(vocabulary.sizes, 1e-9)
    odds = np.log(sizes.sum(axis=1) / sizes.sum()).astype(np.float32)
    within = np.log(sizes / sizes.sum(axis=1, keepdims=True)).astype(np.float32)
    return (Choices((features >> shift).astype(np.int32), odds, classes),
            Choices((own >> shift).astype(np.int32), within[classes[among]], inner[among]), among)


def _softmax(weights: np.ndarray, choices: Choices) -> np.ndarray:
    out = weights.take(choices.rows[:, 0], axis=0)
    out += weights.take(choices.rows[:, 1], axis=0)
    out += weights.take(choices.rows[:, 2], axis=0)
    out += choices.start
    out -= out.max(axis=1, keepdims=True)
    np.exp(out, out=out)
    out /= (out @ np.ones(out.shape[1], out.dtype))[:, None]
    return out


def _train_on(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Weights after one pass over a task's texts, times how often each was seen; and that number."""
    size = feature_count(vocabulary.tokens)
    weights = np.zeros((size, CLASSES), np.float32)
    squares = np.full(size, 1e-2, np.float32)
    seen = np.zeros(size, np.float32)

    def learn(choices: Choices) -> None:
        error = _softmax(weights, choices)
        error[np.arange(len(error)), choices.taken] -= 1
        # sum the errors by feature, which makes the update a sparse matrix product
        flat = choices.rows.ravel()
        # one number holds feature and place, since plain numbers sort fastest
        both = np.sort(flat.astype(np.int64) << 32 | np.arange(len(flat)))
        features, order = both >> 32, both & 0xFFFFFFFF
        begin = np.flatnonzero(np.diff(features, prepend=-1))
        rows = features[begin]
        step = np.add.reduceat(error.take(order // choices.rows.shape[1], axis=0), begin, axis=0)
        squares[rows] += np.einsum("ij,ij->i", step, step)
        weights[rows] -= RATE * step / np.sqrt(squares[rows])[:, None]
        seen[rows] += np.diff(begin, append=len(flat))

    for batch in batches:
        for _, counts, tokens in _streams(batch["text"]):
            groups, features = _groups(vocabulary, *_find(vocabulary, tokens)), _features(counts, tokens)
            for at in range(0, len(tokens), BATCH):
                outer, inner, among = _choices(vocabulary, features[at:at + BATCH], groups[at:at + BATCH], size)
                learn(outer)
                if len(among):
                    learn(inner)
    weights *= seen[:, None]
    return weights, seen


def train(docs: DataFrame, vocabulary: Vocabulary, text: str = "text") -> np.ndarray:
    """Feature weights learnt from all texts of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, seen = _train_on(batches, shared.value)
        if seen.any():
            yield pa.RecordBatch.from_arrays([pa.array([sums.tobytes()]), pa.array([seen.tobytes()])], ["sums", "seen"])

    def add(a: tuple, b: tuple) -> tuple:
        return tuple((np.frombuffer(x, np.float32) + np.frombuffer(y, np.float32)).tobytes() for x, y in zip(a, b, strict=True))

    parts = docs.select(F.col(text).alias("text")).mapInArrow(learn, "sums binary, seen binary")
    size = feature_count(vocabulary.tokens)
    nothing = (bytes(4 * size * CLASSES), bytes(4 * size))
    sums, seen = parts.rdd.map(tuple).treeAggregate(nothing, add, add, depth=3)
    return np.frombuffer(sums, np.float32).reshape(size, CLASSES) / np.maximum(
        np.frombuffer(seen, np.float32), 1)[:, None]


def score(docs: DataFrame, counts: DataFrame, vocabulary: Vocabulary, weights: np.ndarray,
          keep: list[str], text: str = "text") -> DataFrame:
    """``keep`` columns of every row, its tokens, known tokens, and log10 probabilities.

    ``base_score`` is the unigram model's, ``score`` the trained model's.
    """
    rows = docs.select(*keep, F.col(text).alias("_text"))
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, weights))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, weights = shared.value
        sizes = np.log10(np.maximum(vocabulary.sizes, 1e-9)).ravel()
        for batch in batches:
            for row, counts, tokens in _streams(batch["_text"]):
                first = np.cumsum(counts) - counts
                place, common = _find(vocabulary, tokens)
                groups, features = _groups(vocabulary, place, common), _features(counts, tokens)
                model = np.empty(len(tokens))
                for at in range(0, len(tokens), BATCH):
                    outer, inner, among = _choices(vocabulary, features[at:at + BATCH], groups[at:at + BATCH], len(weights))
                    chances = _softmax(weights, outer)[np.arange(len(outer.taken)), outer.taken]
                    chances[among] *= _softmax(weights, inner)[np.arange(len(among)), inner.taken]
                    model[at:at + BATCH] = chances
                model = np.log10(np.maximum(model, 1e-30)) - sizes[groups]
                logs = np.where(common, vocabulary.logs[place], 0.0) if len(vocabulary.logs) else np.zeros(len(tokens))
                n_common = np.add.reduceat(common.astype(np.int64), first)
                rare = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts - n_common)]).astype(np.int32),
                                                pa.array(tokens[~common].view(np.int64)))
                part = batch.slice(row, len(counts))
                yield pa.RecordBatch.from_arrays(
                    [*(part[c] for c in keep), pa.array(counts.astype(np.int64)), pa.array(n_common),
                     pa.array(np.add.reduceat(logs, first)), pa.array(np.add.reduceat(model, first)), rare],
                    [*keep, "n_tokens", "n_common", "logs", "model", "rare"])

    kinds = dict(rows.dtypes)
    schema = ", ".join([*(f"`{c}` {kinds[c]}" for c in keep), "n_tokens long, n_common long, logs double, model double",
                        "rare array<long>"])
    scored = freeze(rows.mapInArrow(apply, schema).withColumn("_row", F.monotonically_increasing_id()))
    looked_up = scored.select("_row", F.explode("rare").alias("token")).join(counts, "token").groupBy("_row").agg(
        F.count(F.lit(1)).alias("n_rare"), F.sum(F.log10(F.col("count") + 1)).alias("rare_logs"))
    logs = F.col("logs") + F.coalesce("rare_logs", F.lit(0.0))
    whole = float(np.log10(vocabulary.tokens + vocabulary.types + 1))
    return scored.drop("rare").join(looked_up, "_row", "left").select(
        *keep, "n_tokens", (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * whole).alias("base_score"), (logs + F.col("model")).alias("score"))


def held_out() -> Column:
    """True for a seventh of the documents, by a checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2


def likelihood_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is under a model of six sevenths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", held_out().alias("held_out"), "text")
    training = docs.filter("NOT held_out")
    counts = freeze(count_tokens(training))
    vocabulary = build_vocabulary(counts)
    return score(docs, counts, vocabulary, train(training, vocabulary), ["doc_id", "held_out"])
