"""Indicators and checks over the daily case and death series.

``weekly_incidence`` makes countries of different size comparable: new cases of the
last seven days per 100,000 people. ``rollup_check`` compares each continent's own
series with the sum of its countries, to find missing or miscounted countries.
``waves`` turns the incidence into each country's epidemic waves. ``daily_panel`` joins
both series into one row per country and calendar day, with gaps filled from earlier days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewash.functions.expressions import as_date, as_integer, percent_of, safe_divide
from tablewash.plans.covid import KEY, countries, read_deaths, read_vaccinations
from tablewash.sources.workspace import Workspace

# All of the last seven days: this moment and less than seven days before it.
LAST_SEVEN_DAYS = "RANGE BETWEEN INTERVAL '6 23:59:59.999999' DAY TO SECOND PRECEDING AND CURRENT ROW"

#: Cases in seven days per 100,000 people from which a day belongs to a wave.
WAVE_THRESHOLD = 50.0


def _days_with_incidence(deaths: DataFrame) -> DataFrame:
    days = countries(deaths).select("continent", "location", "date", "population", "new_cases").dropDuplicates(KEY)
    cases = F.expr(f"SUM(new_cases) OVER (PARTITION BY location ORDER BY date {LAST_SEVEN_DAYS})")
    return days.withColumn("cases_7_days", cases).withColumn(
        "incidence", safe_divide("cases_7_days", "population") * 100000)


def weekly_incidence(deaths: DataFrame) -> DataFrame:
    """Per country and day, the cases of seven days and their number per 100,000 people.

    The frame is measured in time, not in rows, so days missing from the series
    don't stretch it. Rows of one country and day are copies and count once.
    """
    return _days_with_incidence(deaths).drop("new_cases")


def waves(deaths: DataFrame, threshold: float = WAVE_THRESHOLD) -> DataFrame:
    """Each country's waves: first, last and peak day, the peak's incidence, and all cases in between.

    Days at or above ``threshold`` that lie at most seven days apart form one wave. Days
    below it count towards a wave's cases if they lie inside it. Every step works on
    days dealt by country, so they are shuffled once.
    """
    high = F.col("cases_7_days") * 100000 >= F.lit(threshold) * F.col("population")
    days = _days_with_incidence(deaths).withColumn("high_day", F.when((F.col("population") > 0) & high, F.col("date")))
    by_date = Window.partitionBy("location").orderBy("date")
    before = F.max("high_day").over(by_date.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.col("high_day").isNotNull() & F.coalesce(F.col("date") > before + F.expr("INTERVAL 7 DAYS"), F.lit(True))
    numbered = days.withColumn("begins", begins).withColumn("wave", F.count_if("begins").over(by_date).cast("int"))
    last = F.max("high_day").over(Window.partitionBy("location", "wave"))
    inside = numbered.withColumn("last_day", last).filter((F.col("wave") > 0) & (F.col("date") <= F.col("last_day")))
    peak = F.min(F.when(F.col("high_day").isNotNull(), F.struct((-F.col("incidence")).alias("below"), "date")))
    return inside.groupBy("location", "wave").agg(
        F.min("date").alias("first_day"), F.max("date").alias("last_day"), peak.alias("peak"), F.sum("new_cases").alias("cases"),
    ).select("location", "wave", "first_day", "last_day", F.col("peak.date").alias("peak_day"),
             (-F.col("peak.below")).alias("peak_incidence"), "cases")


def daily_panel(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """One row per country and calendar day from its first to its last reported day.

    Counts hold the last value known on that day, from either series; what a day adds is
    the difference to the day before. Both series and the calendar are stacked and brought
    together by one aggregate, so no join multiplies repeated days.
    """
    reported = countries(deaths).select(
        "location", as_date("date").alias("date"), "continent", "population",
        *[as_integer(c, wide=True).alias(c) for c in ("total_cases", "total_deaths")])
    doses = vaccinations.select("location", as_date("date").alias("date"),
                                as_integer("people_vaccinated", wide=True).alias("people_vaccinated"))
    calendar = reported.groupBy("location").agg(F.min("date").alias("first"), F.max("date").alias("last")).select(
        "location", F.explode(F.sequence("first", "last")).alias("date"), F.lit(True).alias("listed"))
    values = ["continent", "population", "total_cases", "total_deaths", "people_vaccinated"]
    stacked = reported.unionByName(doses, allowMissingColumns=True).unionByName(calendar, allowMissingColumns=True)
    days = stacked.groupBy("location", "date").agg(*[F.max(c).alias(c) for c in [*values, "listed"]])
    by_date = Window.partitionBy("location").orderBy("date")
    known = days.withColumns({c: F.last(c, ignorenulls=True).over(by_date) for c in values})
    added = {f"{kind}_added": F.col(f"total_{kind}") - F.coalesce(F.lag(f"total_{kind}").over(by_date), F.lit(0))
             for kind in ("cases", "deaths")}
    return known.withColumns(added).filter("listed").select(
        "continent", "location", "date", *values[1:], *added, percent_of("people_vaccinated", "population").alias("percent_vaccinated"))


def rollup_check(deaths: DataFrame) -> DataFrame:
    """Per continent and day: its countries' summed deaths, its own count, and the difference.

    Days that only one side has stay, with NULL for the other.
    """
    days = deaths.dropDuplicates(KEY).select("continent", "location", "date", as_integer("total_deaths", wide=True).alias("deaths"))
    summed = countries(days).groupBy("continent", "date").agg(F.sum("deaths").alias("countries_deaths"))
    own = days.filter(F.col("continent").isNull()).select(F.col("location").alias("continent"), "date", F.col("deaths").alias("rollup_deaths"))
    own = own.join(countries(deaths).select("continent").distinct(), "continent", "left_semi")
    return summed.join(own, ["continent", "date"], "full").withColumn(
        "difference", F.col("rollup_deaths") - F.col("countries_deaths"))


# ------------------------------------------------------------------- jobs

def covid_weekly_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_incidence(read_deaths(spark, data_dir))


def covid_rollup_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollup_check(read_deaths(spark, data_dir))


def covid_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    return waves(read_deaths(spark, data_dir))


def covid_daily_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join both series and write the complete daily table ``covid_daily_panel``."""
    panel = daily_panel(read_deaths(spark, data_dir), read_vaccinations(spark, data_dir))
    return Workspace(spark).save(panel, "covid_daily_panel")
