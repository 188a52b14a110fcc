"""Exploration reports publish every result set as its query computes it."""

from __future__ import annotations

from tablewash.plans import covid, layoffs, reports


def same_bag(got, expected) -> bool:
    got = got.select(*expected.columns)
    return (got.count() == expected.count() and got.exceptAll(expected).count() == 0
            and expected.exceptAll(got).count() == 0)


def check(spark, summary, prefix, expected: dict) -> None:
    rows = {r["result_set"]: r for r in summary.collect()}
    assert sorted(rows) == sorted(expected)
    for name, df in expected.items():
        table = spark.table(rows[name]["table_name"])
        assert rows[name]["table_name"].endswith(f"{prefix}_{name}")
        assert rows[name]["rows"] == df.count()
        assert same_bag(table, df), name


def test_layoffs_report_publishes_each_result(spark, sf001):
    summary = reports.layoffs_exploration_report(spark, sf001)
    cleaned = layoffs.cleaned_layoffs(spark, sf001)
    check(spark, summary, "layoffs_report", {n: fn(cleaned) for n, fn in reports.LAYOFFS_RESULTS.items()})


def test_covid_report_publishes_each_result(spark, odd):
    summary = reports.covid_exploration_report(spark, odd)
    deaths, vaccinations = covid.read_deaths(spark, odd), covid.read_vaccinations(spark, odd)
    expected = {n: fn(deaths) for n, fn in reports.COVID_DEATH_RESULTS.items()}
    expected["vaccination_progress"] = covid.vaccination_progress(deaths, vaccinations)
    check(spark, summary, "covid_report", expected)
