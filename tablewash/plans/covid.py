"""Epidemic case, death and vaccination series: exploration queries.

``covid_deaths`` and ``covid_vaccinations`` hold one row per location and
day. Rows whose continent is NULL are roll-ups (continents, the world,
blocs) beside the countries; each query keeps its own choice of rows.
Counts arrive as integer text and are converted where they are used; text
that is not a number raises an error (ANSI casts). Ratios divide first and
then multiply by 100; a NULL or zero denominator gives NULL.

Running vaccination counts accumulate per location over dates (rows on the
same date share the total); vaccinations on days absent from the case
series never count, because the series are joined first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.functions.expressions import INTEGER_TEXT_PATTERN, as_double, as_integer, percent_of, safe_divide
from tablewash.functions.predicates import contains_text, holds
from tablewash.operators import analysis, cleaning, joins
from tablewash.operators.expand import repeat_rows
from tablewash.operators.validation import quarantine
from tablewash.sources.tables import create_temp_table, create_view, drop_table_if_exists, read_table
from tablewash.sources.workspace import Workspace

DEATHS = "covid_deaths"
VACCINATIONS = "covid_vaccinations"
KEY = ["location", "date"]
DEATHS_COLUMNS = ["iso_code", "continent", "location", "date", "population", "total_cases",
                  "new_cases", "total_deaths", "new_deaths"]
VACCINATIONS_COLUMNS = ["iso_code", "continent", "location", "date", "new_tests",
                        "total_vaccinations", "people_vaccinated", "new_vaccinations"]
PROGRESS_COLUMNS = ["continent", "location", "date", "population", "new_vaccinations",
                    "rolling_people_vaccinated"]

# The one country the death-percentage query follows by default.
DEFAULT_PLACE = "Ghana"
# Default search term of the location search.
DEFAULT_TERM = "an"

# Typed snapshot of the vaccination progress (a session temp table).
SNAPSHOT_NAME = "percent_population_vaccinated"
SNAPSHOT_SCHEMA = ("continent varchar(255), location varchar(255), date timestamp_ntz, "
                   "population decimal(18,0), new_vaccinations decimal(18,0), "
                   "rolling_people_vaccinated decimal(18,0)")
VIEW_NAME = "percentage_population_vaccinated"


def countries(df: DataFrame) -> DataFrame:
    """Country rows only: roll-ups carry a NULL continent."""
    return df.filter(F.col("continent").isNotNull())


def at_places(df: DataFrame, where: Column | None) -> DataFrame:
    """The rows for which ``where`` holds, such as those of one country; all without it."""
    return df if where is None else df.filter(holds(where))


def read_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DEATHS).select(*DEATHS_COLUMNS)


def read_vaccinations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, VACCINATIONS).select(*VACCINATIONS_COLUMNS)


# ------------------------------------------------------ case and death queries

def country_rows(deaths: DataFrame) -> DataFrame:
    return countries(deaths).orderBy("location", "date")


def daily_series(deaths: DataFrame) -> DataFrame:
    return deaths.select("location", "date", "total_cases", "new_cases", "total_deaths",
                         "population").orderBy("location", "date")


def death_percentage(deaths: DataFrame, place: str = DEFAULT_PLACE) -> DataFrame:
    """Cumulative deaths over cumulative cases, by day, for one country."""
    rows = countries(deaths).filter(F.col("location") == F.lit(place))
    return rows.select(
        "location", "date", "total_cases", "total_deaths",
        percent_of(as_double("total_deaths"), as_double("total_cases")).alias("death_percentage"),
    ).orderBy("location", "date")


def infected_percentage(deaths: DataFrame, where: Column | None = None) -> DataFrame:
    """Cumulative cases over population, for every row."""
    return at_places(deaths, where).select(
        "location", "date", "population", "total_cases",
        percent_of(as_double("total_cases"), "population").alias("percent_population_infected"),
    ).orderBy("location", "date")


def peak_infection(deaths: DataFrame, where: Column | None = None) -> DataFrame:
    """Per location and population: the largest case count and infection share."""
    out = at_places(deaths, where).groupBy("location", "population").agg(
        F.max(as_double("total_cases")).alias("highest_infection_count"),
        (F.max(safe_divide(as_double("total_cases"), "population")) * 100)
        .alias("percent_population_infected"),
    )
    return out.orderBy(F.col("percent_population_infected").desc_nulls_last())


def deaths_by_location(deaths: DataFrame, where: Column | None = None) -> DataFrame:
    """Per country, its largest cumulative death count."""
    out = analysis.max_by_group(at_places(countries(deaths), where), "location", as_integer("total_deaths"),
                                "total_death_count")
    return out.orderBy(F.col("total_death_count").desc_nulls_last())


def deaths_by_continent(deaths: DataFrame, where: Column | None = None) -> DataFrame:
    """Per continent, the single highest country peak (a maximum, not a sum)."""
    out = analysis.max_by_group(at_places(countries(deaths), where), "continent", as_integer("total_deaths"),
                                "total_death_count")
    return out.orderBy(F.col("total_death_count").desc_nulls_last())


def global_totals(deaths: DataFrame, where: Column | None = None, by: list[str] | None = None) -> DataFrame:
    """Summed new cases and new deaths over countries, and deaths per 100 cases.

    One row, or one per ``by`` key; ``where`` narrows the rows first.
    """
    rows = at_places(countries(deaths), where)
    return analysis.ratio_of_sums(rows, as_integer("new_deaths"), "new_cases", "total_deaths",
                                  "total_cases", "death_percentage", by=by) \
        .select(*(by or []), "total_cases", "total_deaths", "death_percentage")


def global_totals_by_date(deaths: DataFrame) -> DataFrame:
    return global_totals(deaths, by=["date"]).orderBy("date")


def location_search_totals(deaths: DataFrame, term: str = DEFAULT_TERM) -> DataFrame:
    """Global totals over the countries whose name contains ``term`` (any case)."""
    return global_totals(deaths, where=contains_text("location", term))


# ------------------------------------------------------ vaccination progress

def vaccination_pairs(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Paired rows of a country's day, each with how often it occurs (``_times``) and the sum over these (``_vaccinated``).

    A day delivered k times on both sides gives k * k pairs, which are counted instead.
    """
    d = countries(deaths).select("continent", "location", "date", "population")
    v = vaccinations.select("location", "date", "new_vaccinations")
    pairs = joins.counted_pairs(d, v, KEY)
    return pairs.withColumn("_vaccinated", as_integer("new_vaccinations", wide=True) * F.col("_times"))


def vaccination_progress_rows(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """The six published columns: paired rows of a day with their running vaccination count.

    Pairs are summed by their counts and expanded last.
    """
    running = analysis.running_total_by(vaccination_pairs(deaths, vaccinations), ["location"], "date",
                                        F.col("_vaccinated"), "rolling_people_vaccinated")
    return repeat_rows(running, "_times").select(*PROGRESS_COLUMNS)


def vaccination_progress(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Running vaccinations per country and their share of the population."""
    rows = vaccination_progress_rows(deaths, vaccinations)
    return rows.withColumn("percent_vaccinated",
                           percent_of("rolling_people_vaccinated", "population"))


def snapshot_percentage(snapshot: DataFrame) -> DataFrame:
    """Decimal percentage of a typed snapshot: rolling / population * 100."""
    pct = F.when(F.col("population") != 0,
                 F.col("rolling_people_vaccinated") / F.col("population") * 100)
    return snapshot.withColumn("percent_vaccinated", pct.cast("decimal(38,16)"))


# The stored view: one row per paired day, with its running count. Daily
# sums are accumulated over one row per location and day, then attached to
# the pairs, as in vaccination_progress_rows.
VACCINATION_VIEW_SQL = """
WITH pairs AS (
  SELECT d.continent, d.location, d.date, d.population, v.new_vaccinations
  FROM {deaths} d JOIN {vaccinations} v ON d.location = v.location AND d.date = v.date
  WHERE d.continent IS NOT NULL
),
daily AS (
  SELECT location, date, SUM(CAST(new_vaccinations AS BIGINT)) AS day_total
  FROM pairs GROUP BY location, date
),
running AS (
  SELECT location, date,
         SUM(day_total) OVER (PARTITION BY location ORDER BY date
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rolling_people_vaccinated
  FROM daily
)
SELECT p.continent, p.location, p.date, p.population, p.new_vaccinations, r.rolling_people_vaccinated
FROM pairs p JOIN running r ON p.location = r.location AND p.date = r.date
"""


def publish_vaccination_view(spark: SparkSession, deaths_table: str, vaccinations_table: str,
                             view: str) -> DataFrame:
    """Create (or replace) the stored view over two catalog tables and read it."""
    return create_view(spark, view, VACCINATION_VIEW_SQL.format(deaths=deaths_table,
                                                                vaccinations=vaccinations_table))


# ------------------------------------------------------------- validation

def number_rule() -> dict:
    """Counts must be integer text (or NULL), and new cases whole numbers."""
    def integer_text(c):
        return F.col(c).isNull() | F.col(c).rlike(INTEGER_TEXT_PATTERN)
    whole = F.col("new_cases").isNull() | (F.col("new_cases") == F.floor("new_cases"))
    return {"number": integer_text("total_cases") & integer_text("total_deaths")
            & integer_text("new_deaths") & whole}


def bad_rows(deaths: DataFrame) -> DataFrame:
    """Rows with unreadable counts ('number') and re-delivered days ('repeat').

    For a location and day delivered k times, k-1 copies fail 'repeat'. The
    copies are counted per distinct row, not sorted per key, so a day
    delivered many times costs one counted row.
    """
    numbers = quarantine(deaths, number_rule())
    repeats = cleaning.number_copies(deaths, DEATHS_COLUMNS, set_keys=KEY, first=2, name="_n")
    return numbers.unionByName(repeats.drop("_n").withColumn("reason", F.lit("repeat")))


# ------------------------------------------------------------ keyed merge

def merge_daily_feed(table: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Rows of ``batch`` whose location and day the table does not hold yet.

    Rows with equal location and day are copies, so a distinct over all
    columns (a hash aggregate that combines map-side) keeps one of each;
    keys already stored are left out, which makes the merge an append and
    merging a batch again adds nothing.
    """
    fresh = batch.select(*DEATHS_COLUMNS).distinct()
    if table is None:
        return fresh
    return fresh.join(table.select(*KEY), KEY, "left_anti").select(*DEATHS_COLUMNS)


# ------------------------------------------------------------------- jobs

def covid_country_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return country_rows(read_deaths(spark, data_dir))


def covid_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_series(read_deaths(spark, data_dir))


def covid_death_percentage(spark: SparkSession, data_dir: str, place: str = DEFAULT_PLACE) -> DataFrame:
    return death_percentage(read_deaths(spark, data_dir), place)


def covid_infected_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    return infected_percentage(read_deaths(spark, data_dir))


def covid_peak_infection(spark: SparkSession, data_dir: str) -> DataFrame:
    return peak_infection(read_deaths(spark, data_dir))


def covid_deaths_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return deaths_by_location(read_deaths(spark, data_dir))


def covid_deaths_by_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    return deaths_by_continent(read_deaths(spark, data_dir))


def deaths_by_continent_summed(deaths: DataFrame) -> DataFrame:
    """Each continent's deaths summed over its countries' peaks, beside the highest single peak."""
    peaks = countries(deaths).groupBy("continent", "location").agg(F.max(as_integer("total_deaths")).alias("peak"))
    return peaks.groupBy("continent").agg(
        F.sum("peak").alias("summed_death_count"), F.max("peak").alias("highest_death_count")).orderBy(
        F.col("summed_death_count").desc_nulls_last())


def covid_deaths_by_continent_summed(spark: SparkSession, data_dir: str) -> DataFrame:
    return deaths_by_continent_summed(read_deaths(spark, data_dir))


def covid_global_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return global_totals(read_deaths(spark, data_dir))


def covid_global_totals_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return global_totals_by_date(read_deaths(spark, data_dir))


def covid_location_search_totals(spark: SparkSession, data_dir: str, term: str = DEFAULT_TERM) -> DataFrame:
    return location_search_totals(read_deaths(spark, data_dir), term)


def covid_vaccinations_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_vaccinations(spark, data_dir).orderBy("location", "date")


def covid_vaccination_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    return vaccination_progress(read_deaths(spark, data_dir), read_vaccinations(spark, data_dir))


def covid_vaccination_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop and re-create the typed snapshot, then read it back with a decimal percentage."""
    drop_table_if_exists(spark, SNAPSHOT_NAME)
    rows = vaccination_progress_rows(read_deaths(spark, data_dir), read_vaccinations(spark, data_dir))
    snapshot = create_temp_table(rows, SNAPSHOT_NAME, SNAPSHOT_SCHEMA)
    return snapshot_percentage(snapshot)


def covid_vaccination_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the progress as a stored view over written tables and read it back.

    Rows inserted into the tables later show in the view.
    """
    ws = Workspace(spark, database="tablewash_series")
    ws.save_all({DEATHS: read_deaths(spark, data_dir), VACCINATIONS: read_vaccinations(spark, data_dir)})
    return publish_vaccination_view(spark, ws.qualified(DEATHS), ws.qualified(VACCINATIONS), ws.qualified(VIEW_NAME))


def covid_validate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write failing rows to ``covid_quarantine`` and return them."""
    return Workspace(spark).save(bad_rows(read_deaths(spark, data_dir)), "covid_quarantine")


def covid_merge_daily_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the whole feed into the keyed ``covid_daily`` table; re-merging adds nothing."""
    ws = Workspace(spark)
    ws.create_empty("covid_daily", read_deaths(spark, data_dir).schema)
    return append_daily_feed(ws, read_deaths(spark, data_dir))


def append_daily_feed(ws: Workspace, batch: DataFrame, name: str = "covid_daily") -> DataFrame:
    """Append the unseen days of ``batch`` to the keyed table ``name``."""
    return ws.append(merge_daily_feed(ws.table(name) if ws.exists(name) else None, batch), name)
