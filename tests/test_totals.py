"""Totals by funding stage and by continent against SQL over the same files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tablewash.plans import covid, covid_sql, layoffs, layoffs_sql
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_totals_match_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(layoffs.layoffs_by_stage(spark, data_dir), layoffs_sql.LAYOFFS_BY_STAGE_SQL, data_dir,
                     ordered_by=["total_laid_off"])
    assert_same_rows(covid.covid_deaths_by_continent_summed(spark, data_dir),
                     covid_sql.COVID_DEATHS_BY_CONTINENT_SUMMED_SQL, data_dir, ordered_by=["summed_death_count"])


def test_rankings_can_be_narrowed_to_places(spark, sf0001):
    deaths = covid.read_deaths(spark, sf0001)
    ghana = F.col("location") == covid.DEFAULT_PLACE
    for ranking in (covid.infected_percentage, covid.peak_infection, covid.deaths_by_location):
        everywhere = ranking(deaths).filter(ghana)
        assert sorted(ranking(deaths, ghana).collect(), key=str) == sorted(everywhere.collect(), key=str)
    assert covid.deaths_by_continent(deaths, ghana).count() == 1
