"""Written tables stay whole: versions, interrupted writes, changed inputs and shared folders."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from tablewash.plans import covid, layoffs
from tablewash.sources.workspace import Workspace


def new_workspace(spark, scratch) -> Workspace:
    name = f"ws_{uuid.uuid4().hex[:8]}"
    return Workspace(spark, root=str(scratch / name), database=name)


def test_results_keep_their_version_while_others_write(spark, scratch):
    ws = new_workspace(spark, scratch)
    first = ws.save(spark.range(3), "t")
    second = ws.save(spark.range(5), "t")
    assert (first.count(), second.count(), ws.table("t").count()) == (3, 5, 5)
    assert ws.append(spark.range(2), "t").count() == 7
    assert spark.table(ws.qualified("t")).count() == 7


def test_a_write_that_dies_leaves_all_committed_tables(spark, scratch):
    ws = new_workspace(spark, scratch)
    ws.save_all({"a": spark.range(3), "b": spark.range(4)})
    broken = spark.range(10).select(F.when(F.col("id") > 8, F.raise_error(F.lit("lost"))).otherwise("x").alias("id"))
    with pytest.raises(Exception, match="lost"):
        ws.save_all({"a": spark.range(9), "b": broken})
    assert (ws.table("a").count(), ws.table("b").count()) == (3, 4)


def test_another_workspace_object_finds_the_tables(spark, scratch):
    ws = new_workspace(spark, scratch)
    ws.save(spark.range(3), "t")
    assert Workspace(spark, root=ws.root, database="elsewhere").table("t").count() == 3
    assert not ws.exists("u")
    with pytest.raises(LookupError):
        ws.table("u")


def test_interleaved_folders_and_replaced_input(spark, scratch, sf001, odd):
    folders = [str(scratch / uuid.uuid4().hex) for _ in range(2)]
    for folder, source in zip(folders, (sf001, odd), strict=True):
        layoffs.read_raw(spark, source).coalesce(1).write.parquet(f"{folder}/layoffs.parquet")
    one, two = (layoffs.layoffs_clean(spark, folder) for folder in folders)
    years = [layoffs.layoffs_by_year(spark, folder) for folder in folders]
    assert one.count() == layoffs.clean(layoffs.read_raw(spark, sf001)).count()
    assert two.count() == layoffs.clean(layoffs.read_raw(spark, odd)).count()
    assert all(y.count() for y in years)
    # other rows arrive under the same path: the exploration follows them
    layoffs.read_raw(spark, sf001).filter("total_laid_off < 100").write.mode("overwrite").parquet(
        f"{folders[0]}/layoffs.parquet")
    assert layoffs.layoffs_maxima(spark, folders[0]).first()[0] < 100


def test_rows_inserted_later_show_in_the_vaccination_view(spark, sf0001):
    view = covid.covid_vaccination_view(spark, sf0001)
    before = view.count()
    day = covid.read_deaths(spark, sf0001).filter("continent IS NOT NULL").limit(1)
    late = day.withColumn("date", F.expr("date + INTERVAL 9 YEARS"))
    late.write.insertInto("tablewash_series.covid_deaths")
    vaccinated = covid.read_vaccinations(spark, sf0001)
    key = late.select("location", "date", "continent", "iso_code")
    row = vaccinated.limit(1).drop(*key.columns).crossJoin(key).select(*vaccinated.columns)
    row.write.insertInto("tablewash_series.covid_vaccinations")
    assert spark.table(f"tablewash_series.{covid.VIEW_NAME}").count() == before + 1


def test_text_with_a_newline_at_its_end_is_not_a_number(spark):
    from tablewash.functions.expressions import DECIMAL_TEXT_PATTERN, INTEGER_TEXT_PATTERN, MDY_PATTERN

    # made-up values, each followed by a line break
    row = spark.range(1).select(F.lit("5\n").rlike(INTEGER_TEXT_PATTERN), F.lit("0.5\n").rlike(DECIMAL_TEXT_PATTERN),
                                F.lit("1/2/2023\n").rlike(MDY_PATTERN)).first()
    assert tuple(row) == (False, False, False)
