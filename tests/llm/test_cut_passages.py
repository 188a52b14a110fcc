"""Benchmark passages cut out of texts, whole or in blocks of windows."""

from __future__ import annotations

import pytest

from tablewash.llm.decontaminate import cut_passages, find_contamination

# made-up passages and texts around them
PASSAGE = "The quick brown fox, at 10:30, jumps over THE lazy dog -- twice; then it rests for a while."
SHORT = "grüne Äpfel!"
BEFORE = "Ünder  the bridge\n" * 400
ROWS = [
    (1, BEFORE + PASSAGE + "\nafter it.", "a"), (2, None, "b"), (3, "", "c"), (4, "nothing of it here", "d"),
    (5, f"({SHORT}) and {PASSAGE.lower()} {PASSAGE}", "e"), (5, PASSAGE, None), (6, PASSAGE.split(";")[0], "g"),
]
WANT = [(1, BEFORE + ".\nafter it.", "a"), (2, None, "b"), (3, "", "c"), (4, "nothing of it here", "d"), (5, "(!) and .", "e"), (5, ".", None), (6, "", "g")]


@pytest.mark.parametrize("block", [500_000, 3])
def test_texts_lose_the_passages_and_nothing_else(spark, block):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, spans string").repartition(3)
    items = spark.createDataFrame([("i", PASSAGE), ("j", SHORT), ("k", None), ("j", SHORT)], "item_id string, text string")
    cut = cut_passages(docs, items, block=block)
    assert cut.columns == docs.columns
    assert sorted(map(tuple, cut.collect()), key=str) == sorted(WANT, key=str)
    assert find_contamination(cut, items, block=block).filter("size(spans) > 0").count() == 0
    assert cut_passages(docs.limit(0), items, block=block).count() == 0
