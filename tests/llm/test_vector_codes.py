"""Vector codes against plain loops over all entries, and the properties that the blocks rely on."""

from __future__ import annotations

import hashlib
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from tablewash.llm import vector_codes


def expected(rows: list[tuple], length: int) -> dict:
    kept = sorted((i, [math.floor(1024 * x) for x in v], label) for i, v, label in rows
                  if v and len(v) == length and all(x is not None and math.isfinite(x) and abs(x) < 65536 for x in v))
    size = length // 4
    books, codes = [], defaultdict(list)
    errors = defaultdict(int)
    for at in range(0, length, size):
        parts = [v[at:at + size] for _, v, _ in kept]
        book = parts[:256]
        for turn in range(5):
            near = [min((sum((a - b) ** 2 for a, b in zip(p, e, strict=True)), k) for k, e in enumerate(book)) for p in parts]
            if turn == 4:
                break
            for k in range(len(book)):
                mine = [p for p, (_, best) in zip(parts, near, strict=True) if best == k]
                if mine:
                    book[k] = [sum(column) // len(mine) for column in zip(*mine, strict=True)]
        books += [x for entry in book for x in entry]
        for (i, _, _), (error, k) in zip(kept, near, strict=True):
            codes[i].append(f"{k:02x}")
            errors[i] += error
    totals = defaultdict(int)
    for i, _, label in kept:
        totals[label] += errors[i]
    digest = hashlib.sha256(",".join(map(str, books)).encode()).hexdigest()
    return {i: ("".join(codes[i]), errors[i], totals[label], digest) for i, _, label in kept}


@pytest.fixture(scope="module")
def rows():
    # made-up vectors: clusters, equal ones, and every kind that gets no code
    dice = random.Random(4)
    centers = [[dice.uniform(-1, 1) for _ in range(8)] for _ in range(12)]
    out = [(i, [x + dice.gauss(0, 0.02 * (i % 7)) for x in dice.choice(centers)], i % 5 or None) for i in range(700)]
    out[3:6] = [(i, [0.5] * 8, 1) for i in range(3, 6)]
    odd = [None, [], [0.1] * 7 + [None], [math.nan] + [0.0] * 7, [math.inf] * 8, [1e30] + [0.0] * 7, [0.2] * 12, [900.0] * 8]
    return out + [(1000 - i, v, 2) for i, v in enumerate(odd)]


def test_codes(spark, rows):
    vectors = spark.createDataFrame([(*r, r[0]) for r in rows], "vec_id long, embedding array<double>, label int, id long")
    want = expected(rows, 8)
    for partitions in (1, 7):
        got = vector_codes.code_digests(*vector_codes.compress(vectors.repartition(partitions))).collect()
        assert {r[0]: tuple(r)[1:] for r in got} == want
    assert len(want) == 701


def test_few_repeated_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>, label string"
    few = spark.createDataFrame([(1, [0.5] * 4, "a"), (1, [0.5] * 4, "a"), (2, [-0.25] * 4, None)], schema)
    got = vector_codes.code_digests(*vector_codes.compress(few)).orderBy("vec_id").collect()
    assert [tuple(r)[:4] for r in got] == [(1, "00000000", 0, 0), (1, "00000000", 0, 0), (2, "02020202", 0, 0)]
    assert vector_codes.code_digests(*vector_codes.compress(few.filter("vec_id > 2"))).collect() == []


def test_hilbert_order_steps_to_a_neighbour():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    order = vector_codes.hilbert_order(grid)
    assert sorted(order) == list(range(512))
    assert (np.abs(np.diff(grid[order], axis=0)).sum(axis=1) == 1).all()


def test_short_lists_keep_every_nearest_entry_and_drop_others():
    dice = np.random.default_rng(2)
    book = dice.integers(-900, 900, (40, 4))
    points = dice.integers(-800, 800, (30, 1, 4)) + dice.integers(-40, 40, (30, 16, 4))
    listed = vector_codes.short_lists(points.min(axis=1), points.max(axis=1), book)
    best = ((points[:, :, None] - book) ** 2).sum(axis=-1).argmin(axis=-1)
    assert np.take_along_axis(listed, best, axis=1).all()
    assert listed.mean() < 0.5
