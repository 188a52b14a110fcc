"""Plan shapes the jobs rely on at scale: pushdown, pruning, one sort per step."""

from __future__ import annotations

import pytest

from tablewash.plans import covid, layoffs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def no_cached_tables(spark):
    """Cached frames of other tests would replace the Parquet scans in these plans."""
    spark.catalog.clearCache()


def test_country_filters_reach_the_parquet_scan(spark, sf001):
    text = plan(covid.death_percentage(covid.read_deaths(spark, sf001)))
    pushed = text[text.index("PushedFilters: [") :].split("]")[0]
    for f in ("IsNotNull(continent)", "IsNotNull(location)", "EqualTo(location,"):
        assert f in pushed, pushed


def test_scans_read_only_the_columns_a_query_uses(spark, sf001):
    text = plan(covid.deaths_by_location(covid.read_deaths(spark, sf001)))
    read = text[text.index("ReadSchema: ") :].split("\n")[0]
    assert "location" in read and "total_deaths" in read
    assert "new_cases" not in read and "population" not in read


def test_collated_dedupe_sorts_once_after_an_exact_hash_aggregate(spark, sf001):
    text = plan(layoffs.keep_first_copies(layoffs.read_raw(spark, sf001)))
    assert text.count("Sort [") == 1
    assert "WindowGroupLimit" not in text
    assert text.index("Window [") < text.index("HashAggregate(")


def test_copy_numbering_computes_its_window_once(spark, sf001):
    for df in (layoffs.surplus_copies(layoffs.read_raw(spark, sf001)),
               layoffs.number_raw_copies(layoffs.read_raw(spark, sf001))):
        assert plan(df).count("Window [") == 1


def test_collated_regroup_keeps_its_exact_hash_aggregate(spark, sf001):
    text = plan(layoffs.distinct_industries(layoffs.read_raw(spark, sf001)))
    assert "SortAggregate" in text
    assert text.index("SortAggregate") < text.index("HashAggregate(keys=[industry")
