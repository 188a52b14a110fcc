"""Housing and COVID jobs against reference SQL over the same tables."""

from __future__ import annotations

import pytest

from tablewash.plans import covid as C
from tablewash.plans import covid_sql as CS
from tablewash.plans import housing as H
from tablewash.plans import housing_sql as HS
from tests.oracle import assert_same_rows

CASES = {
    "housing_sale_dates": (H.housing_sale_dates, HS.HOUSING_SALE_DATES_SQL, None),
    "housing_missing_addresses": (H.housing_missing_addresses, HS.HOUSING_MISSING_ADDRESSES_SQL,
                                  ["parcel_id"]),
    "housing_address_candidates": (H.housing_address_candidates, HS.HOUSING_ADDRESS_CANDIDATES_SQL, None),
    "housing_clean": (H.housing_clean, HS.HOUSING_CLEAN_SQL, None),
    "covid_country_rows": (C.covid_country_rows, CS.COVID_COUNTRY_ROWS_SQL, ["location", "date"]),
    "covid_daily_series": (C.covid_daily_series, CS.COVID_DAILY_SERIES_SQL, ["location", "date"]),
    "covid_death_percentage": (C.covid_death_percentage, CS.COVID_DEATH_PERCENTAGE_SQL,
                               ["location", "date"]),
    "covid_infected_percentage": (C.covid_infected_percentage, CS.COVID_INFECTED_PERCENTAGE_SQL,
                                  ["location", "date"]),
    "covid_peak_infection": (C.covid_peak_infection, CS.COVID_PEAK_INFECTION_SQL,
                             ["percent_population_infected"]),
    "covid_deaths_by_location": (C.covid_deaths_by_location, CS.COVID_DEATHS_BY_LOCATION_SQL,
                                 ["total_death_count"]),
    "covid_deaths_by_continent": (C.covid_deaths_by_continent, CS.COVID_DEATHS_BY_CONTINENT_SQL,
                                  ["total_death_count"]),
    "covid_global_totals": (C.covid_global_totals, CS.COVID_GLOBAL_TOTALS_SQL, None),
    "covid_global_totals_by_date": (C.covid_global_totals_by_date, CS.COVID_GLOBAL_TOTALS_BY_DATE_SQL,
                                    ["date"]),
    "covid_location_search_totals": (C.covid_location_search_totals,
                                     CS.COVID_LOCATION_SEARCH_TOTALS_SQL, None),
    "covid_vaccinations_rows": (C.covid_vaccinations_rows, CS.COVID_VACCINATIONS_ROWS_SQL,
                                ["location", "date"]),
    "covid_vaccination_progress": (C.covid_vaccination_progress, CS.COVID_VACCINATION_PROGRESS_SQL, None),
    "covid_vaccination_snapshot": (C.covid_vaccination_snapshot, CS.COVID_VACCINATION_SNAPSHOT_SQL, None),
    "covid_vaccination_view": (C.covid_vaccination_view, CS.COVID_VACCINATION_VIEW_SQL, None),
    "covid_validate_rows": (C.covid_validate_rows, CS.COVID_VALIDATE_ROWS_SQL, None),
    "covid_merge_daily_feed": (C.covid_merge_daily_feed, CS.COVID_MERGE_DAILY_FEED_SQL, None),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    job, sql, order = CASES[name]
    assert_same_rows(job(spark, sf001), sql, sf001, ordered_by=order)


@pytest.mark.parametrize("name", ["housing_clean", "housing_address_candidates",
                                  "covid_vaccination_progress", "covid_validate_rows",
                                  "covid_peak_infection", "covid_merge_daily_feed"])
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    job, sql, order = CASES[name]
    assert_same_rows(job(spark, odd), sql, odd, ordered_by=order)
