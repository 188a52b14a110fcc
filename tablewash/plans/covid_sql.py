"""Reference SQL (DuckDB dialect) stating what each COVID query returns."""

COVID_COUNTRY_ROWS_SQL = """
SELECT * FROM covid_deaths WHERE continent IS NOT NULL ORDER BY location, date
"""

COVID_DAILY_SERIES_SQL = """
SELECT location, date, total_cases, new_cases, total_deaths, population FROM covid_deaths
ORDER BY location, date
"""

COVID_DEATH_PERCENTAGE_SQL = """
SELECT location, date, total_cases, total_deaths,
       CAST(total_deaths AS DOUBLE) / nullif(CAST(total_cases AS DOUBLE), 0) * 100 AS death_percentage
FROM covid_deaths WHERE location = 'Ghana' AND continent IS NOT NULL ORDER BY location, date
"""

COVID_INFECTED_PERCENTAGE_SQL = """
SELECT location, date, population, total_cases,
       CAST(total_cases AS DOUBLE) / nullif(population, 0) * 100 AS percent_population_infected
FROM covid_deaths ORDER BY location, date
"""

COVID_PEAK_INFECTION_SQL = """
SELECT location, population, max(CAST(total_cases AS DOUBLE)) AS highest_infection_count,
       max(CAST(total_cases AS DOUBLE) / nullif(population, 0)) * 100 AS percent_population_infected
FROM covid_deaths GROUP BY location, population ORDER BY percent_population_infected DESC NULLS LAST
"""

COVID_DEATHS_BY_LOCATION_SQL = """
SELECT location, max(CAST(total_deaths AS INTEGER)) AS total_death_count
FROM covid_deaths WHERE continent IS NOT NULL GROUP BY location ORDER BY 2 DESC NULLS LAST
"""

COVID_DEATHS_BY_CONTINENT_SQL = """
SELECT continent, max(CAST(total_deaths AS INTEGER)) AS total_death_count
FROM covid_deaths WHERE continent IS NOT NULL GROUP BY continent ORDER BY 2 DESC NULLS LAST
"""

COVID_GLOBAL_TOTALS_SQL = """
SELECT sum(new_cases) AS total_cases, CAST(sum(CAST(new_deaths AS INTEGER)) AS BIGINT) AS total_deaths,
       sum(CAST(new_deaths AS INTEGER)) / nullif(sum(new_cases), 0) * 100 AS death_percentage
FROM covid_deaths WHERE continent IS NOT NULL
"""

COVID_GLOBAL_TOTALS_BY_DATE_SQL = """
SELECT date, sum(new_cases) AS total_cases, CAST(sum(CAST(new_deaths AS INTEGER)) AS BIGINT) AS total_deaths,
       sum(CAST(new_deaths AS INTEGER)) / nullif(sum(new_cases), 0) * 100 AS death_percentage
FROM covid_deaths WHERE continent IS NOT NULL GROUP BY date ORDER BY date
"""

COVID_LOCATION_SEARCH_TOTALS_SQL = """
SELECT sum(new_cases) AS total_cases, CAST(sum(CAST(new_deaths AS INTEGER)) AS BIGINT) AS total_deaths,
       sum(CAST(new_deaths AS INTEGER)) / nullif(sum(new_cases), 0) * 100 AS death_percentage
FROM covid_deaths WHERE continent IS NOT NULL AND contains(lower(location), 'an')
"""

COVID_VACCINATIONS_ROWS_SQL = """
SELECT * FROM covid_vaccinations ORDER BY location, date
"""

COVID_VACCINATION_PROGRESS_SQL = """
WITH progress AS (
  SELECT d.continent, d.location, d.date, d.population, v.new_vaccinations,
         CAST(sum(CAST(v.new_vaccinations AS BIGINT)) OVER (PARTITION BY d.location ORDER BY d.date)
              AS BIGINT) AS rolling_people_vaccinated
  FROM covid_deaths d JOIN covid_vaccinations v ON d.location = v.location AND d.date = v.date
  WHERE d.continent IS NOT NULL
)
SELECT *, rolling_people_vaccinated / nullif(population, 0) * 100 AS percent_vaccinated FROM progress
"""

COVID_VACCINATION_VIEW_SQL = """
SELECT d.continent, d.location, d.date, d.population, v.new_vaccinations,
       CAST(sum(CAST(v.new_vaccinations AS BIGINT)) OVER (PARTITION BY d.location ORDER BY d.date)
            AS BIGINT) AS rolling_people_vaccinated
FROM covid_deaths d JOIN covid_vaccinations v ON d.location = v.location AND d.date = v.date
WHERE d.continent IS NOT NULL
"""

COVID_VACCINATION_SNAPSHOT_SQL = """
WITH progress AS (
  SELECT d.continent, d.location, d.date, CAST(d.population AS DECIMAL(18,0)) AS population,
         CAST(v.new_vaccinations AS DECIMAL(18,0)) AS new_vaccinations,
         CAST(sum(CAST(v.new_vaccinations AS BIGINT)) OVER (PARTITION BY d.location ORDER BY d.date)
              AS DECIMAL(18,0)) AS rolling_people_vaccinated
  FROM covid_deaths d JOIN covid_vaccinations v ON d.location = v.location AND d.date = v.date
  WHERE d.continent IS NOT NULL
)
SELECT *, CAST(CAST(rolling_people_vaccinated AS DOUBLE) / nullif(CAST(population AS DOUBLE), 0) * 100
               AS DECIMAL(38,16)) AS percent_vaccinated
FROM progress
"""

COVID_VALIDATE_ROWS_SQL = """
SELECT *, 'number' AS reason FROM covid_deaths
WHERE (total_cases IS NOT NULL AND NOT regexp_full_match(total_cases, '-?[0-9]+'))
   OR (total_deaths IS NOT NULL AND NOT regexp_full_match(total_deaths, '-?[0-9]+'))
   OR (new_deaths IS NOT NULL AND NOT regexp_full_match(new_deaths, '-?[0-9]+'))
   OR (new_cases IS NOT NULL AND new_cases <> floor(new_cases))
UNION ALL
SELECT * EXCLUDE (n), 'repeat' AS reason FROM (
  SELECT *, row_number() OVER (PARTITION BY location, date) AS n FROM covid_deaths
) WHERE n > 1
"""

COVID_MERGE_DAILY_FEED_SQL = """
SELECT DISTINCT * FROM covid_deaths
"""

COVID_DISTINCT_VACCINATION_DAYS_SQL = """
SELECT DISTINCT * FROM covid_vaccinations
"""

COVID_DEATHS_BY_CONTINENT_SUMMED_SQL = """
SELECT continent, CAST(sum(peak) AS BIGINT) AS summed_death_count, max(peak) AS highest_death_count
FROM (SELECT continent, location, max(CAST(total_deaths AS INTEGER)) AS peak
      FROM covid_deaths WHERE continent IS NOT NULL GROUP BY ALL)
GROUP BY continent ORDER BY 2 DESC NULLS LAST
"""

COVID_WEEKLY_INCIDENCE_SQL = """
WITH days AS (
  SELECT DISTINCT continent, location, date, population, new_cases FROM covid_deaths WHERE continent IS NOT NULL
),
summed AS (
  SELECT continent, location, date, population, sum(new_cases) OVER (
      PARTITION BY location ORDER BY date
      RANGE BETWEEN INTERVAL '604799999999 microseconds' PRECEDING AND CURRENT ROW) AS cases_7_days
  FROM days
)
SELECT *, cases_7_days / nullif(population, 0) * 100000 AS incidence FROM summed
"""

COVID_ROLLUP_CHECK_SQL = """
WITH days AS (SELECT DISTINCT continent, location, date, CAST(total_deaths AS BIGINT) AS deaths FROM covid_deaths),
summed AS (
  SELECT continent, date, CAST(sum(deaths) AS BIGINT) AS countries_deaths
  FROM days WHERE continent IS NOT NULL GROUP BY continent, date
),
own AS (
  SELECT location AS continent, date, deaths AS rollup_deaths FROM days
  WHERE continent IS NULL AND location IN (SELECT continent FROM days WHERE continent IS NOT NULL)
)
SELECT continent, date, countries_deaths, rollup_deaths, rollup_deaths - countries_deaths AS difference
FROM summed FULL JOIN own USING (continent, date)
"""

COVID_WAVES_SQL = """
WITH days AS (
  SELECT DISTINCT location, date, population, new_cases FROM covid_deaths WHERE continent IS NOT NULL
),
summed AS (
  SELECT *, sum(new_cases) OVER (
      PARTITION BY location ORDER BY date
      RANGE BETWEEN INTERVAL '604799999999 microseconds' PRECEDING AND CURRENT ROW) AS cases_7_days
  FROM days
),
high AS (
  SELECT location, date, cases_7_days / population * 100000 AS incidence,
         date - lag(date) OVER (PARTITION BY location ORDER BY date) AS gap
  FROM summed WHERE population > 0 AND cases_7_days * 100000 >= 50 * population
),
numbered AS (
  SELECT *, sum(CASE WHEN gap <= INTERVAL 7 DAY THEN 0 ELSE 1 END) OVER (PARTITION BY location ORDER BY date) AS wave FROM high
),
spans AS (
  SELECT location, CAST(wave AS INTEGER) AS wave, min(date) AS first_day, max(date) AS last_day, max(incidence) AS peak_incidence
  FROM numbered GROUP BY location, wave
)
SELECT location, wave, first_day, last_day,
       (SELECT min(n.date) FROM numbered n
        WHERE n.location = s.location AND n.wave = s.wave AND n.incidence = s.peak_incidence) AS peak_day,
       peak_incidence,
       (SELECT sum(d.new_cases) FROM days d WHERE d.location = s.location AND d.date BETWEEN s.first_day AND s.last_day) AS cases
FROM spans s
"""

COVID_DAILY_PANEL_SQL = """
WITH reported AS (
  SELECT DISTINCT location, CAST(date AS DATE) AS date, continent, population, CAST(total_cases AS BIGINT) AS total_cases,
         CAST(total_deaths AS BIGINT) AS total_deaths
  FROM covid_deaths WHERE continent IS NOT NULL
),
doses AS (
  SELECT DISTINCT location, CAST(date AS DATE) AS date, CAST(people_vaccinated AS BIGINT) AS people_vaccinated FROM covid_vaccinations
),
calendar AS (
  SELECT location, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM reported GROUP BY location
),
known AS (
  SELECT c.location, c.date, last_value(r.continent IGNORE NULLS) OVER w AS continent,
         last_value(r.population IGNORE NULLS) OVER w AS population,
         last_value(r.total_cases IGNORE NULLS) OVER w AS total_cases,
         last_value(r.total_deaths IGNORE NULLS) OVER w AS total_deaths
  FROM calendar c LEFT JOIN reported r USING (location, date) WINDOW w AS (PARTITION BY c.location ORDER BY c.date)
)
SELECT continent, location, k.date, population, total_cases, total_deaths, people_vaccinated,
       total_cases - coalesce(lag(total_cases) OVER w, 0) AS cases_added,
       total_deaths - coalesce(lag(total_deaths) OVER w, 0) AS deaths_added,
       people_vaccinated / nullif(population, 0) * 100 AS percent_vaccinated
FROM known k ASOF LEFT JOIN (SELECT * FROM doses WHERE people_vaccinated IS NOT NULL) d USING (location, date)
WINDOW w AS (PARTITION BY location ORDER BY k.date)
"""
