"""Periodic runs against a search of every period at every word, over small texts."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from tablewash.llm.periodic_runs import collapse_runs, run_digests

# made-up texts: random words over small alphabets repeat at all kinds of periods
RANDOM = random.Random(5)
BLOCK = [f"w{i}" for i in range(70)]
TEXTS = [
    None, "", " \t\n", "a", "a " * 11, "a " * 12, "A a " * 6, "a b " * 300, "x " + "a b c " * 9 + "a y",
    " ".join(BLOCK * 3 + BLOCK[:20]), " ".join([*"pqr", *BLOCK * 2]), " ".join([*BLOCK * 2, *"pqr"][1:]),
    "one two\nthree\n" * 7 + "é ß " * 20, " ".join("a b c d e f".split() * 2), " ".join("a b c d e".split() * 2),
    *(" ".join(RANDOM.choices("ab", k=n)) for n in (13, 40, 100, 257)),
    *(" ".join(RANDOM.choices("abc", k=5) * k + RANDOM.choices("ab", k=30) * 3) for k in (1, 2, 5, 9)),
    *(" ".join(RANDOM.choices("ab", k=RANDOM.randrange(1, 60)) * 4) for _ in range(30)),
]


def runs_of(words: list[str]) -> list[tuple[int, int, int]]:
    """(start, period, length) of every run."""
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // 2 + 1):
        at = 0
        while at < len(words) - q:
            end = at
            while end < len(words) - q and words[end] == words[end + q]:
                end += 1
            if end - at + q >= max(12, 2 * q):
                found.setdefault((at, end - at + q), q)
            at = end + 1
    return sorted((start, q, length) for (start, length), q in found.items())


def test_all_runs_are_found_and_collapsed(spark):
    rows = [(i, t, f"s{i}", i) for i, t in enumerate(TEXTS)] + [(5, "b " * 20, "again", 1), (5, TEXTS[5], "again", 2), (None, "c " * 20, "", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, period long").repartition(4)
    got = sorted((r["doc_id"] is None, r["doc_id"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in collapse_runs(docs).collect())
    want = []
    for doc, text, *_ in rows:
        words = re.findall("[^\x20\x09-\x0D]+", text or "")
        runs = runs_of(words)
        gone = {i for start, q, length in runs for i in range(start + q, start + length)}
        want.append((doc is None, doc, runs, " ".join(w for i, w in enumerate(words) if i not in gone)))
    assert got == sorted(want)
    assert any(len(runs) > 5 for _, _, runs, _ in got)


def test_digests_name_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "x a b a b a b a b a b a b a y z " + "c " * 13), (2, None)], "doc_id long, text string")
    first, second = run_digests(collapse_runs(docs)).orderBy("doc_id").collect()
    assert first[:6] == (1, 2, 1, 13, 2, 6500)
    assert second[:6] == (2, 0, None, None, None, None)
    lines = spark.range(1).select(F.sha2(F.lit("1,13,2\n16,13,1\n"), 256), F.sha2(F.lit(""), 256), F.sha2(F.lit("x a b y z c"), 256))
    assert (first[6], second[7], first[7]) == tuple(lines.first())


def test_empty_table(spark):
    assert run_digests(collapse_runs(spark.createDataFrame([], "doc_id long, text string"))).collect() == []
