"""Merges and streams give the same tables as one batch job over all rows.

The inputs are the sf0.01 and odd tables, cut here into several deliveries
(and, for the streams, several files in a scratch folder). Every merge is
also replayed, which must change nothing.
"""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.plans import covid, housing, layoffs
from tablewash.sources.streams import stream_files
from tablewash.sources.workspace import Workspace
from tablewash.streaming import jobs


def assert_same_bag(got: DataFrame, expected: DataFrame) -> None:
    got, expected = got.select(*expected.columns), expected
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0
    assert expected.exceptAll(got).count() == 0


def deliveries(df: DataFrame, n: int) -> list[DataFrame]:
    return df.randomSplit([1.0] * n, seed=11)


def workspace(spark, scratch, label: str) -> Workspace:
    name = f"{label}_{uuid.uuid4().hex[:8]}"
    return Workspace(spark, root=str(scratch / name), database=name)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_layoffs_merges_equal_one_clean(spark, scratch, request, folder):
    raw = layoffs.read_raw(spark, request.getfixturevalue(folder)).cache()
    tables = layoffs.LayoffsTables(workspace(spark, scratch, "layoffs_merge"), monthly=True)
    parts = deliveries(raw, 3)
    tables.load(parts[0])
    tables.merge(parts[1])
    tables.merge(parts[2])
    cleaned = tables.merge(parts[2])          # a replayed delivery
    expected = layoffs.clean(raw)
    assert_same_bag(cleaned, expected)
    assert_same_bag(tables.ws.table(tables.MONTHLY), layoffs.monthly_totals(expected))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_housing_upserts_equal_one_clean(spark, scratch, request, folder):
    sales = housing.read_sales(spark, request.getfixturevalue(folder)).cache()
    tables = housing.SalesTables(workspace(spark, scratch, "housing_merge"))
    parts = deliveries(sales, 3)
    tables.load(parts[0])
    tables.merge(parts[1])
    tables.merge(parts[2])
    cleaned = tables.merge(parts[1])          # a replayed delivery
    assert_same_bag(cleaned, housing.clean(sales))


def test_housing_upsert_replaces_sales_by_id(spark, scratch, sf001):
    sales = housing.read_sales(spark, sf001).cache()
    tables = housing.SalesTables(workspace(spark, scratch, "housing_replace"))
    tables.load(sales)
    # a later delivery of some sales with their address withdrawn
    changed = sales.filter(F.col("property_address").isNotNull()).limit(50).withColumn(
        "property_address", F.lit(None).cast("string"))
    cleaned = tables.merge(changed)
    current = sales.join(changed, housing.KEY, "left_anti").unionByName(changed)
    assert_same_bag(cleaned, housing.clean(current))


def write_files(df: DataFrame, folder: str, n: int) -> list[str]:
    """Write ``df`` as ``n`` Parquet files, each under its own name."""
    names = []
    for i, part in enumerate(deliveries(df, n)):
        path = f"{folder}/staging_{i}"
        part.coalesce(1).write.mode("overwrite").parquet(path)
        names.append(path)
    return names


def move_in(spark, staged: str, folder: str) -> None:
    """Land a staged delivery in the streamed folder as one new file."""
    spark.read.parquet(staged).coalesce(1).write.mode("append").parquet(folder)


def test_layoffs_stream_restarts_and_equals_one_clean(spark, scratch, sf001):
    raw = layoffs.read_raw(spark, sf001).cache()
    base = str(scratch / f"layoffs_stream_{uuid.uuid4().hex[:8]}")
    staged = write_files(raw, base, 3)
    landing, run = f"{base}/landing", f"{base}/run"
    move_in(spark, staged[0], landing)
    move_in(spark, staged[1], landing)
    source = stream_files(spark, landing, layoffs.RAW_SCHEMA, "*.parquet", max_files_per_trigger=1)
    jobs.clean_layoffs_stream(source, run, monthly=True)
    move_in(spark, staged[2], landing)
    source = stream_files(spark, landing, layoffs.RAW_SCHEMA, "*.parquet", max_files_per_trigger=1)
    ws = jobs.clean_layoffs_stream(source, run, monthly=True)     # resumes from the checkpoint
    expected = layoffs.clean(raw)
    assert_same_bag(ws.table(layoffs.LayoffsTables.CLEANED), expected)
    assert_same_bag(ws.table(layoffs.LayoffsTables.MONTHLY), layoffs.monthly_totals(expected))


def test_vaccination_ingest_keeps_one_row_per_day_across_files(spark, scratch, odd):
    vax = covid.read_vaccinations(spark, odd).cache()
    base = str(scratch / f"vax_stream_{uuid.uuid4().hex[:8]}")
    landing = f"{base}/landing"
    # every row lands twice, in different files
    for path in write_files(vax, base, 2) * 2:
        move_in(spark, path, landing)
    source = stream_files(spark, landing, vax.schema, "*.parquet", max_files_per_trigger=1)
    out = spark.read.parquet(jobs.ingest_vaccinations_stream(source, f"{base}/run"))
    assert out.count() == vax.select(*covid.KEY).distinct().count()
    assert_same_bag(out.select(*covid.KEY), vax.select(*covid.KEY).distinct())


def test_global_by_date_stream_equals_batch(spark, scratch, sf001):
    deaths = covid.read_deaths(spark, sf001).cache()
    base = str(scratch / f"global_stream_{uuid.uuid4().hex[:8]}")
    landing = f"{base}/landing"
    for path in write_files(deaths, base, 3):
        move_in(spark, path, landing)
    source = stream_files(spark, landing, deaths.schema, "*.parquet", max_files_per_trigger=1)
    ws = jobs.global_by_date_stream(source, f"{base}/run")
    got = ws.table("covid_global_by_date")
    expected = covid.global_totals_by_date(deaths)
    assert_same_bag(got.select("date", "total_cases", "total_deaths"),
                    expected.select("date", "total_cases", "total_deaths"))


def test_layoffs_merge_with_null_companies_and_spelling_variants(spark, scratch):
    # made-up rows: a company spelled three ways, rows without a company, repeated rows
    rows = [
        ("Acme", "Oslo", None, 10, "0.1", "1/5/2023", "Seed", "Norway", 5),
        ("ACME", "Oslo", "Retail", 10, "0.1", "1/5/2023", "Seed", "Norway", 5),
        (None, "Rome", "Food", 3, None, "2/1/2022", "Seed", "Italy", 1),
        (None, "Rome", "Food", 3, None, "2/1/2022", "Seed", "Italy", 1),
        ("Bolt", "Riga", "", None, None, "3/3/2021", "Seed", "Latvia", 2),
    ]
    later = [
        (" Acmé", "Oslo", "Retail", 7, None, "6/1/2023", "Series A", "Norway", 5),
        (None, "Rome", None, 4, "0.2", "2/2/2022", "Seed", "Italy", 1),
        ("bolt", "Riga", "Transport", 2, "0.5", "3/4/2021", "Seed", "Latvia", 2),
        ("ACME", "Oslo", "Retail", 10, "0.1", "1/5/2023", "Seed", "Norway", 5),
    ]
    first = spark.createDataFrame(rows, layoffs.RAW_SCHEMA)
    second = spark.createDataFrame(later, layoffs.RAW_SCHEMA)
    tables = layoffs.LayoffsTables(workspace(spark, scratch, "layoffs_nulls"))
    tables.load(first)
    tables.merge(second)
    cleaned = tables.merge(second)
    assert_same_bag(cleaned, layoffs.clean(first.unionByName(second)))


# What each stream job must equal once its whole table is read.
BATCH_RESULTS = {
    "covid_stream_global_by_date": covid.covid_global_totals_by_date,
    "covid_stream_ingest": lambda spark, folder: covid.read_vaccinations(spark, folder).distinct(),
    "covid_stream_vaccination_progress": covid.covid_vaccination_progress,
    "housing_stream_clean": lambda spark, folder: housing.clean(housing.read_sales(spark, folder)),
    "layoffs_stream_clean": lambda spark, folder: layoffs.clean(layoffs.read_raw(spark, folder)),
    "layoffs_stream_monthly_totals": lambda spark, folder: layoffs.monthly_totals(layoffs.clean(layoffs.read_raw(spark, folder))),
}


@pytest.mark.parametrize("job", BATCH_RESULTS)
def test_streams_read_tables_that_are_folders_of_files(spark, scratch, sf0001, job):
    folder = str(scratch / f"foldered_{uuid.uuid4().hex[:8]}")
    for name in [layoffs.TABLE] if "layoffs" in job else [housing.TABLE] if "housing" in job else [covid.DEATHS, covid.VACCINATIONS]:
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    assert_same_bag(getattr(jobs, job)(spark, folder), BATCH_RESULTS[job](spark, folder))
