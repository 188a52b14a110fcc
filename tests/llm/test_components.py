"""Connected components against a plain search, and how much work small graphs take."""

from __future__ import annotations

import random

import pytest

from tablewash.llm import components


def reachable(links: list[tuple[int, int]]) -> dict[int, int]:
    """The smallest id that each linked id reaches."""
    group = {i: i for link in links if link[0] != link[1] for i in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if a != b and group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    return group


@pytest.mark.parametrize("links", [
    [(i, i + 1) for i in range(40)],
    [(9, 9), (5, 3), (3, 5), (5, 3)],
    [(random.Random(k).randrange(60), random.Random(-k - 99).randrange(60)) for k in range(45)],
    [],
])
def test_components(spark, links):
    found = components.connect(spark.createDataFrame(links, "a long, b long"))
    assert sorted(map(tuple, found.collect())) == sorted(reachable(links).items())


def test_stars_take_no_round_and_few_tasks(spark, monkeypatch):
    frozen = []
    monkeypatch.setattr(components, "freeze", lambda df, freeze=components.freeze: frozen.append(df) or freeze(df))
    links = spark.range(1, 50, numPartitions=30).selectExpr("id a", "id % 5 * 0 b")
    found = components.connect(links)
    assert {r["group"] for r in found.collect()} == {0}
    assert len(frozen) == 1
    assert found.rdd.getNumPartitions() <= 2
