"""Exploration reports: run every result set once and publish each as a table.

The layoffs report reads the cleaned table once written (the cleaning runs
only when it is missing), so every result set sees the same rows. Each
result is written to ``<prefix>_<result>`` in the workspace; the report
returns one row per result set with its table and row count, read back
from the written tables.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.plans import covid, layoffs
from tablewash.sources.workspace import Workspace

LAYOFFS_RESULTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "maxima": layoffs.maxima,
    "closures_by_size": layoffs.closures_by_size,
    "closures_by_funding": layoffs.closures_by_funding,
    "largest_by_company": layoffs.largest_by_company,
    "date_range": layoffs.date_range,
    "by_industry": layoffs.totals_by_industry,
    "by_country": layoffs.totals_by_country,
    "by_year": layoffs.totals_by_year,
    "by_month": layoffs.totals_by_month,
    "running_total": layoffs.running_monthly_total,
    "by_company_year": layoffs.totals_by_company_year,
    "top_companies": layoffs.top_companies,
}

COVID_DEATH_RESULTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "country_rows": covid.country_rows,
    "daily_series": covid.daily_series,
    "death_percentage": covid.death_percentage,
    "infected_percentage": covid.infected_percentage,
    "peak_infection": covid.peak_infection,
    "deaths_by_location": covid.deaths_by_location,
    "deaths_by_continent": covid.deaths_by_continent,
    "global_totals": covid.global_totals,
    "global_totals_by_date": covid.global_totals_by_date,
}


def publish(ws: Workspace, prefix: str, results: dict[str, DataFrame]) -> DataFrame:
    """Write each result set and return (result_set, table_name, rows) per result."""
    written = []
    for name, df in results.items():
        table = f"{prefix}_{name}"
        written.append(ws.save(df, table).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("result_set"), F.lit(ws.qualified(table)).alias("table_name"), "rows"))
    return reduce(DataFrame.unionByName, written)


def layoffs_exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = layoffs.cleaned_layoffs(spark, data_dir)
    results = {name: fn(cleaned) for name, fn in LAYOFFS_RESULTS.items()}
    return publish(Workspace(spark), "layoffs_report", results)


def covid_exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    deaths = covid.read_deaths(spark, data_dir)
    vaccinations = covid.read_vaccinations(spark, data_dir)
    results = {name: fn(deaths) for name, fn in COVID_DEATH_RESULTS.items()}
    results["vaccination_progress"] = covid.vaccination_progress(deaths, vaccinations)
    return publish(Workspace(spark), "covid_report", results)
