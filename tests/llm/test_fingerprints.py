"""Fingerprints against a count of every bit, and their groups against all pairs."""

from __future__ import annotations

import random
import re
from itertools import combinations

import xxhash
from pyspark.sql import functions as F

from tablewash.llm import fingerprints

# made-up texts: null, empty, short, long, and copies with a few changed words
RANDOM = random.Random(3)
LONG = [f"word{RANDOM.randrange(900)}" for _ in range(900)]
TEXTS = [None, "", " \n", "one", "One TWO", "one two", "a b c", "a b  c\t", "É é ß " * 3, " ".join(LONG) * 90,
         *(" ".join([*LONG[:k], "other", *LONG[k + 1:]]) for k in range(0, 900, 45)), " ".join(LONG), " ".join(LONG).upper()]


def bits_of(text: str | None) -> int:
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def grouped(prints: dict[int, int]) -> dict[int, int]:
    group = {i: i for i in prints}
    links = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 3]
    while True:
        before = dict(group)
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
        if group == before:
            return group


def test_fingerprints_and_groups_of_texts(spark):
    rows = [(i, t, 1, "x") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id long, anchor string").repartition(3)
    got = {r[0]: (int(r[1], 16), r[2]) for r in fingerprints.group_by_fingerprint(docs).collect()}
    prints = {i: bits_of(t) for i, t in enumerate(TEXTS)}
    assert {i: p for i, (p, _) in got.items()} == prints
    assert {i: g for i, (_, g) in got.items()} == grouped(prints)
    hashes = docs.filter("doc_id = 6").select(F.xxhash64(F.lit("a b c"))).first()[0]
    assert got[6][0] == hashes % 2**64


def test_all_links_are_found_at_anchors(spark):
    """Chains, dense clusters and pairs at every distance, over all bits."""
    prints = [0, 2**64 - 1]
    for _ in range(150):
        last = RANDOM.getrandbits(64)
        for _ in range(RANDOM.randrange(1, 12)):
            prints.append(last)
            for bit in RANDOM.sample(range(64), RANDOM.randrange(1, 6)):
                last ^= 1 << bit
    center = RANDOM.getrandbits(64)
    prints += [center ^ sum(1 << b for b in RANDOM.sample(range(64), RANDOM.randrange(5))) for _ in range(200)]
    prints = {i: p for i, p in enumerate(dict.fromkeys(prints))}
    rows = spark.createDataFrame([(i, p - 2**64 if p >> 63 else p) for i, p in prints.items()], "id long, fingerprint long")
    got = {i: i for i in prints} | {r["id"]: r["group"] for r in fingerprints.group_fingerprints(rows.repartition(5)).collect()}
    assert got == grouped(prints)


def test_empty_table_and_repeated_keys(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert fingerprints.group_by_fingerprint(none).collect() == []
    twice = spark.createDataFrame([(4, "a b c d"), (4, "a b c d"), (4, "x"), (2, "a b c d"), (None, "lone")], "doc_id long, text string")
    got = sorted((r[0] or -1, r[2] or -1) for r in fingerprints.group_by_fingerprint(twice).collect())
    assert got == [(-1, -1), (2, 2), (4, 2), (4, 2), (4, 4)]
