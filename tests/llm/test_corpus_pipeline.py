"""The chain from raw documents to a training mix, over small tables that hold odd cases."""

from __future__ import annotations

import random
import uuid

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

# made-up documents: near and exact copies, toxic ones, a benchmark passage, personal data, odd texts, repeated ids
DICE = random.Random(6)
WORDS = [f"{a}{b}" for a in "bdfgklmnprst" for b in ("ala", "era", "ino", "oru", "ute")]
PASSAGE = "which of these twelve words stand in the question and nowhere else at all"


def prose(count: int) -> str:
    return " ".join(DICE.choices(WORDS, k=count))


PLAIN = [prose(80) for _ in range(120)]
COPIED = prose(200)
TEXTS = [*PLAIN, COPIED, COPIED + " more", COPIED.replace(COPIED.split()[90], "other", 1), f"{prose(30)} {PASSAGE} {prose(9)}",
         f"{prose(40)} write to someone@example.org now", None, "", " \n"]
CLASHING = ["size", "target", "copy", "copies", "multiplier", "toxicity", "toxic_text", "row", "doc", "group", "id", "n", "spans", "source_size"]


@pytest.fixture(scope="module")
def folder(spark, scratch):
    path = f"{scratch}/corpus-{uuid.uuid4().hex}"
    toxic = [(1000 + i, f"{prose(20)} scum vermin {prose(20)} filth", i) for i in range(40)]
    rows = [(i, t, f"s{i % 4}" if i % 9 else None, "en") for i, t in enumerate(TEXTS)] + [(i, t, "s1", "en") for i, t, _ in toxic]
    rows += [(0, prose(70), "s2", None), (3, PLAIN[3], "s2", "en")]  # repeated ids, with another and with the same text
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    docs.select("*", *[F.concat(F.lit(f"{c} "), "doc_id").alias(c) for c in CLASHING]).repartition(3).write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1, 0) for i in range(120)] + [(i, 0, 1) for i, _, _ in toxic]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("q", PASSAGE)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_decides_and_keeps_all_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, folder)
        path = f"{folder}/{uuid.uuid4().hex}"
        out.write.parquet(path)
        docs = spark.read.parquet(path)
        left[name] = docs.collect()
        assert docs.columns == (columns if name != "source mix" else [*columns, "_copy"])
    assert all(r["size"] == f"size {r['doc_id']}" and r["doc"] == f"doc {r['doc_id']}" for r in left["source mix"])
    clean = [r["doc_id"] for r in left["toxicity"] if r["doc_id"] < 1000]
    assert len(clean) >= 125
    assert sum(r["doc_id"] >= 1000 for r in left["toxicity"]) <= 4
    copies = left["near copies"]
    assert sum((r["text"] or "").startswith(COPIED[:200]) for r in copies) == 1
    assert sum(r["text"] == PLAIN[3] for r in copies) == 1
    assert sum(r["doc_id"] == 0 for r in copies) == sum(r["doc_id"] == 0 for r in left["toxicity"])  # two texts under one id
    assert sum(r["text"] is None for r in copies) == 1
    assert len(left["benchmark passages"]) == len(copies) - 1
    assert not any(PASSAGE in (r["text"] or "") for r in left["benchmark passages"])
    assert not any("@example" in (r["text"] or "") for r in left["personal data"])
    assert len(left["personal data"]) == len(left["benchmark passages"])
    assert {r["doc_id"] for r in left["source mix"]} <= {r["doc_id"] for r in left["personal data"]}


def test_no_documents(spark, folder, scratch):
    path = f"{scratch}/none-{uuid.uuid4().hex}"
    for table in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{table}.parquet").limit(0).write.parquet(f"{path}/{table}.parquet")
    assert corpus_pipeline.run(spark, path).count() == 0
