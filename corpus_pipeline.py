"""From raw documents to a training mix, one written table after each stage.

Toxic documents go, one document of each group of near copies stays, documents
that repeat benchmark passages go, personal data is masked, and the sources are
mixed to their target weights.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.llm.decontaminate import remove_contaminated
from tablewash.llm.mixing import add_copies, mix, word_count
from tablewash.llm.near_copies import group_near_copies
from tablewash.llm.personal_data import redact_documents
from tablewash.llm.toxicity import add_scores, train
from tablewash.session import checkpoint_dir, freeze
from tablewash.sources.tables import read_table


def _apart(docs: DataFrame, *columns: str | Column) -> DataFrame:
    """``columns`` that a stage works on, with each whole document beside them in ``doc``.

    So documents may have any other columns, also such as a stage adds on its way.
    """
    return docs.select(*columns, F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a network trained on the labelled ones doesn't reject."""
    network = train(docs.select("doc_id", "text", "lang"), read_table(spark, sf_dir, "labels"))
    return add_scores(_apart(docs, "text", "lang"), network).filter("NOT toxic_text").select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near copies; rows count one by one, also if they repeat an id."""
    # a scan deals out its rows alike each time, so the numbers stay the same
    rows = _apart(docs, F.monotonically_increasing_id().alias("row"))
    groups = group_near_copies(rows.select("row", F.col("doc.text").alias("text")), key="row")
    copies = groups.filter("component_id <> row").select("row")
    return rows.join(copies, "row", "left_anti").select("doc.*")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no window of a benchmark item."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with each piece of personal data replaced by its kind."""
    masked = redact_documents(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, numbered in ``copy`` (``_copy`` if they have such a column)."""
    rows = _apart(docs, "doc_id", "source", word_count(F.col("text")).alias("size"))
    sources = mix(freeze(rows.drop("doc")))
    name = "_copy" if "copy" in docs.columns else "copy"
    return add_copies(rows, sources).filter("copies > 0").select(
        "doc.*", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias(name))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; each stage's table is written and read again."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
