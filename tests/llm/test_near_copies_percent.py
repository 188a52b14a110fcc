"""Near copies at a lower similarity than the usual one."""

from __future__ import annotations

import numpy as np

from tablewash.llm.near_copies import group_near_copies, prefix_size, shared_in_prefix


def test_half_alike_documents_link(spark):
    # made-up texts in pairs; the second shares 70 of 100 words with the first
    texts = [" ".join(f"p{i // 2}w{k}" if k < 70 else f"d{i}w{k}" for k in range(100)) for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for percent, linked in ((50, True), (80, False)):
        groups = {r["doc_id"]: r["component_id"] for r in group_near_copies(docs, percent=percent).collect()}
        assert groups == {i: i - i % 2 if linked else i for i in range(60)}


def test_prefixes_of_similar_sets_share_enough():
    large, small = (x.ravel() for x in np.meshgrid(np.arange(1, 300), np.arange(1, 300)))
    for percent in (10, 50, 80, 95, 100):
        similar = (small <= large) & (100 * small >= percent * large)
        a, b = large[similar], small[similar]
        common = -(-percent * (a + b) // (100 + percent))  # shingles in both sets, at least
        needed = np.maximum(shared_in_prefix(a, percent), shared_in_prefix(b, percent))
        for size in (a, b):
            outside = size - (prefix_size(size, percent) + shared_in_prefix(size, percent) - 1)
            assert (outside >= 0).all() and (common - outside >= needed).all()
