"""Layoffs jobs against reference SQL over the same tables."""

from __future__ import annotations

import pytest

from tablewash.plans import layoffs as L
from tablewash.plans import layoffs_sql as S
from tests.oracle import assert_same_rows

# (job, reference SQL, columns whose order the job promises)
CASES = {
    "stage_copy": (L.layoffs_stage_copy, S.LAYOFFS_STAGE_COPY_SQL, None),
    "number_copies": (L.layoffs_number_copies, S.LAYOFFS_NUMBER_COPIES_SQL, None),
    "find_duplicates": (L.layoffs_find_duplicates, S.LAYOFFS_FIND_DUPLICATES_SQL, None),
    "remove_duplicates": (L.layoffs_remove_duplicates, S.LAYOFFS_REMOVE_DUPLICATES_SQL, None),
    "clean": (L.layoffs_clean, S.LAYOFFS_CLEAN_SQL, None),
    "maxima": (L.layoffs_maxima, S.LAYOFFS_MAXIMA_SQL, None),
    "closures_by_size": (L.layoffs_closures_by_size, S.LAYOFFS_CLOSURES_BY_SIZE_SQL, ["total_laid_off"]),
    "closures_by_funding": (L.layoffs_closures_by_funding, S.LAYOFFS_CLOSURES_BY_FUNDING_SQL,
                            ["funds_raised_millions"]),
    "largest_by_company": (L.layoffs_largest_by_company, S.LAYOFFS_LARGEST_BY_COMPANY_SQL, ["max_laid_off"]),
    "date_range": (L.layoffs_date_range, S.LAYOFFS_DATE_RANGE_SQL, None),
    "by_industry": (L.layoffs_by_industry, S.LAYOFFS_BY_INDUSTRY_SQL, ["total_laid_off"]),
    "by_country": (L.layoffs_by_country, S.LAYOFFS_BY_COUNTRY_SQL, ["total_laid_off"]),
    "by_year": (L.layoffs_by_year, S.LAYOFFS_BY_YEAR_SQL, ["year"]),
    "by_month": (L.layoffs_by_month, S.LAYOFFS_BY_MONTH_SQL, ["month"]),
    "running_total": (L.layoffs_running_total, S.LAYOFFS_RUNNING_TOTAL_SQL, ["month"]),
    "by_company_year": (L.layoffs_by_company_year, S.LAYOFFS_BY_COMPANY_YEAR_SQL, ["total_laid_off"]),
    "top_companies": (L.layoffs_top_companies, S.LAYOFFS_TOP_COMPANIES_SQL, None),
    "top_companies_from_raw": (L.layoffs_top_companies_from_raw, S.LAYOFFS_TOP_COMPANIES_FROM_RAW_SQL, None),
    "company_lookup": (L.layoffs_company_lookup, S.LAYOFFS_COMPANY_LOOKUP_SQL, None),
    "company_prefix_lookup": (L.layoffs_company_prefix_lookup, S.LAYOFFS_COMPANY_PREFIX_LOOKUP_SQL, None),
    "missing_industry": (L.layoffs_missing_industry, S.LAYOFFS_MISSING_INDUSTRY_SQL, None),
    "no_measure_rows": (L.layoffs_no_measure_rows, S.LAYOFFS_NO_MEASURE_ROWS_SQL, None),
    "distinct_industries": (L.layoffs_distinct_industries, S.LAYOFFS_DISTINCT_INDUSTRIES_SQL, None),
    "distinct_countries": (L.layoffs_distinct_countries, S.LAYOFFS_DISTINCT_COUNTRIES_SQL, None),
    "country_strip_trailing": (L.layoffs_country_strip_trailing, S.LAYOFFS_COUNTRY_STRIP_TRAILING_SQL, None),
    "industry_donor_pairs": (L.layoffs_industry_donor_pairs, S.LAYOFFS_INDUSTRY_DONOR_PAIRS_SQL, None),
    "quarantine_bad_rows": (L.layoffs_quarantine_bad_rows, S.LAYOFFS_QUARANTINE_BAD_ROWS_SQL, None),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    job, sql, order = CASES[name]
    assert_same_rows(job(spark, sf001), sql, sf001, ordered_by=order)


@pytest.mark.parametrize("name", ["clean", "find_duplicates", "top_companies_from_raw",
                                  "industry_donor_pairs", "quarantine_bad_rows"])
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    job, sql, order = CASES[name]
    assert_same_rows(job(spark, odd), sql, odd, ordered_by=order)
