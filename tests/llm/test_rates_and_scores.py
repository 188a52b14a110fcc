"""Mixing rates, host failure rates and toxicity scores against plain computations of the same quantities."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tablewash.llm import mixing, toxicity
from tablewash.llm.quality_rules import host_verdicts


def test_mixing_rates_solve_the_constraints(spark):
    random = np.random.default_rng(3)
    # made-up sizes: one source holds most words, one is tiny, one has no words, one is null
    sizes = {"a": random.integers(1, 40, 30), "b": random.integers(1, 900, 900), "c": np.array([7, 7, 7, 0]),
             "d": np.array([0, 0]), None: random.integers(1, 300, 200)}
    rows = [(i, source, int(size)) for i, (source, size) in enumerate((k, s) for k, v in sizes.items() for s in v)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    got = {r["doc_id"]: r for r in mixing.add_copies(docs, mixing.mix(docs)).collect()}

    words = {k: int(v.sum()) for k, v in sizes.items()}
    weights = dict(zip(words, (5, 2, 1, 5, 2), strict=True))
    target, open_words, taking = dict.fromkeys(words, 0.0), 1.5 * sum(words.values()), set(words)
    while open_words > 1e-9 and taking:
        shares = {k: open_words * weights[k] / sum(weights[s] for s in taking) for k in taking}
        target = {k: target[k] + shares.get(k, 0) for k in words}
        open_words = sum(max(0, target[k] - 2 * words[k]) for k in words)
        target = {k: min(target[k], 2 * words[k]) for k in words}
        taking = {k for k in taking if target[k] < 2 * words[k]}

    assert len(got) == len(rows)
    for source, size in sizes.items():
        mine = [got[i] for i, s, _ in rows if s == source]
        assert all(r["target"] == pytest.approx(target[source], abs=1e-6) for r in mine)
        assert abs(sum(r["copies"] * r["size"] for r in mine) - target[source]) <= size.max()
        if not words[source]:
            continue
        length = np.sqrt(size * words[source] / (size.astype(float) ** 2).sum())
        low, high = -60.0, 60.0
        for _ in range(200):
            middle = (low + high) / 2
            reached = (size * np.minimum(np.exp(np.minimum(middle * length, 50)), 2)).sum()
            low, high = (middle, high) if reached < target[source] else (low, middle)
        rates = np.where(size == 0, 1, np.minimum(np.exp(np.minimum(high * length, 50)), 2))
        copies = np.array([r["copies"] for r in mine])
        assert (np.abs(copies - rates) < 1 + 1e-3).all()


def test_shrunk_host_rates_are_nearer_the_truth(spark):
    random = np.random.default_rng(4)
    # made-up hosts whose true failure rates follow a beta distribution; one is null, one has a single failed page
    truth = random.beta(2, 6, 800)
    pages = random.integers(1, 25, 800)
    failures = random.binomial(pages, truth)
    pages[1] = failures[1] = 1
    rows = [(None if host == 0 else f"h{host}", bool(page < failures[host])) for host in range(800) for page in range(pages[host])]
    verdicts = host_verdicts(spark.createDataFrame(rows, "host string, failed boolean"), "host", "failed").collect()
    rates = {r["host"]: r["host_failure_rate"] for r in verdicts}
    shrunk = np.array([rates[None if host == 0 else f"h{host}"] for host in range(800)])
    best = (failures + 2) / (pages + 8)
    assert len(verdicts) == 800 and np.abs(shrunk - best).max() < 0.06
    assert ((shrunk - truth) ** 2).mean() < 0.6 * ((failures / pages - truth) ** 2).mean()
    assert {r["host"]: r["host_accepted"] for r in verdicts}["h1"]


def test_convolution_and_pooling_word_by_word():
    random = np.random.default_rng(6)
    blocks = toxicity._blocks()
    filters = len(toxicity.WIDTHS) * toxicity.FILTERS
    network = toxicity.Network(*(random.normal(size=(toxicity.BUCKETS, toxicity.DIMENSIONS)).astype(np.float32) for _ in range(2)),
                               random.normal(size=(toxicity.DIMENSIONS, len(blocks) * toxicity.FILTERS)).astype(np.float32),
                               random.normal(size=filters).astype(np.float32), random.normal(size=filters).astype(np.float32), 0.3, {None: 0.5})
    texts = pa.array(["one", None, "", "one two", "a b c d e f g a b", "!?", "x " * 50 + "end"])
    want = []
    for text in texts:
        (_, _, words, stems), = toxicity._buckets(pa.array([text.as_py()], pa.string())) if text.as_py() else ((0, 0, [], []),)
        vectors = [network.words[w].astype(float) + network.stems[s] for w, s in zip(words, stems, strict=True)]
        total = network.offset
        for i, width in enumerate(toxicity.WIDTHS):
            columns = [column for index, _, column in blocks if index == i]
            assert len(columns) == width
            for f in range(toxicity.FILTERS):
                answers = [sum(vectors[at + k] @ network.filters[:, column + f] for k, column in enumerate(columns) if at + k < len(vectors))
                           for at in range(len(vectors))]
                place = i * toxicity.FILTERS + f
                total += network.output[place] * (max(0, max(answers) + network.bias[place]) if answers else 0)
        want.append(total)
    assert toxicity.log_odds(network, texts) == pytest.approx(want, rel=1e-3, abs=1e-2)


def test_threshold_has_the_best_f1():
    random = np.random.default_rng(8)
    for _ in range(20):
        ranges = random.integers(-50, 50, 40)
        toxic = random.integers(0, 4, 40) * (ranges > random.integers(-40, 40))
        toxic[0] += 1
        clean = random.integers(0, 5, 40)

        def f1(limit):
            caught = (ranges + 0.5) / toxicity.RANGES >= limit
            return 2 * toxic[caught].sum() / (toxic[caught].sum() + clean[caught].sum() + toxic.sum())

        chosen = toxicity._best_threshold(ranges, clean, toxic)
        assert f1(chosen) == pytest.approx(max(f1(r / toxicity.RANGES) for r in range(-51, 51)))


def test_scoring_leaves_other_columns_alone(spark):
    # Python can't take intervals, so this fails if whole rows are sent there
    docs = spark.sql("SELECT id AS doc_id, 'some text' AS text, make_interval(1, 2) AS age FROM range(3)")
    scored = toxicity.add_scores(docs, None)
    assert scored.columns == ["doc_id", "text", "age", "toxicity", "toxic_text"]
    rows = scored.filter("NOT toxic_text").select("doc_id", "toxicity", F.col("age").cast("string")).collect()
    assert sorted(map(tuple, rows)) == [(i, 0.0, "1 years 2 months") for i in range(3)]
