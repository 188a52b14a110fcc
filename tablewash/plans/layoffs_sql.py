"""Reference SQL (DuckDB dialect) stating what each layoffs query returns.

The tests run these over the same Parquet files, registered as views named
after the tables, and compare them with the Spark jobs. ``lower(strip_accents(x))``
stands in for the case- and accent-insensitive comparison; on this data's
alphabet it groups exactly as the ICU collation does.
"""

# Raw rows numbered within each set of copies (binary order, NULL first).
NUMBERED_LAYOFFS_CTE = """
WITH numbered AS (
  SELECT *, CAST(row_number() OVER (
      PARTITION BY lower(strip_accents(company)), lower(strip_accents(location)),
                   lower(strip_accents(industry)), total_laid_off,
                   lower(strip_accents(percentage_laid_off)), lower(strip_accents(date)),
                   lower(strip_accents(stage)), lower(strip_accents(country)),
                   funds_raised_millions
      ORDER BY company NULLS FIRST, location NULLS FIRST, industry NULLS FIRST,
               total_laid_off NULLS FIRST, percentage_laid_off NULLS FIRST, date NULLS FIRST,
               stage NULLS FIRST, country NULLS FIRST, funds_raised_millions NULLS FIRST
  ) AS INTEGER) AS row_num
  FROM layoffs
)
"""

# Rows after deduplication, standardisation and typing (steps 1 to 4).
STANDARDISED_LAYOFFS_CTE = NUMBERED_LAYOFFS_CTE + """,
standard AS (
  SELECT trim(company, ' ') AS company, location,
         CASE WHEN starts_with(lower(strip_accents(industry)), 'crypto') THEN 'Crypto'
              ELSE industry END AS industry,
         total_laid_off, percentage_laid_off,
         CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(date, '%m/%d/%Y') AS DATE) END AS date,
         stage,
         CASE WHEN starts_with(lower(strip_accents(country)), 'united states') THEN 'United States'
              ELSE country END AS country,
         funds_raised_millions
  FROM numbered WHERE row_num = 1
)
"""

# The cleaned table (steps 1 to 7).
CLEANED_LAYOFFS_CTE = STANDARDISED_LAYOFFS_CTE + """,
blanked AS (SELECT * REPLACE (nullif(industry, '') AS industry) FROM standard),
donors AS (
  SELECT lower(strip_accents(company)) AS company_key, min(industry) AS donor
  FROM blanked WHERE industry IS NOT NULL AND company IS NOT NULL GROUP BY 1
),
cleaned AS (
  SELECT b.company, b.location, coalesce(b.industry, d.donor) AS industry, b.total_laid_off,
         b.percentage_laid_off, b.date, b.stage, b.country, b.funds_raised_millions
  FROM blanked b LEFT JOIN donors d ON lower(strip_accents(b.company)) = d.company_key
  WHERE b.total_laid_off IS NOT NULL OR b.percentage_laid_off IS NOT NULL
)
"""

LAYOFFS_STAGE_COPY_SQL = "SELECT * FROM layoffs"

LAYOFFS_NUMBER_COPIES_SQL = NUMBERED_LAYOFFS_CTE + "SELECT * FROM numbered"

LAYOFFS_FIND_DUPLICATES_SQL = NUMBERED_LAYOFFS_CTE + "SELECT * FROM numbered WHERE row_num > 1"

LAYOFFS_REMOVE_DUPLICATES_SQL = NUMBERED_LAYOFFS_CTE + "SELECT * FROM numbered WHERE row_num = 1"

LAYOFFS_CLEAN_SQL = CLEANED_LAYOFFS_CTE + "SELECT * FROM cleaned"

LAYOFFS_TOP_COMPANIES_FROM_RAW_SQL = CLEANED_LAYOFFS_CTE + """,
company_year AS (
  SELECT min(company) AS company, CAST(year(date) AS INTEGER) AS year,
         CAST(sum(total_laid_off) AS BIGINT) AS total_laid_off
  FROM cleaned GROUP BY lower(strip_accents(company)), year(date)
),
ranked AS (
  SELECT *, CAST(dense_rank() OVER (PARTITION BY year ORDER BY total_laid_off DESC NULLS LAST)
                 AS INTEGER) AS ranking
  FROM company_year WHERE year IS NOT NULL
)
SELECT * FROM ranked WHERE ranking <= 5
"""

LAYOFFS_TOP_COMPANIES_SQL = LAYOFFS_TOP_COMPANIES_FROM_RAW_SQL

LAYOFFS_MAXIMA_SQL = CLEANED_LAYOFFS_CTE + """
SELECT max(total_laid_off) AS max_laid_off, max(percentage_laid_off) AS max_percentage FROM cleaned
"""

LAYOFFS_CLOSURES_BY_SIZE_SQL = CLEANED_LAYOFFS_CTE + """
SELECT * FROM cleaned WHERE try_cast(percentage_laid_off AS DOUBLE) = 1
ORDER BY total_laid_off DESC NULLS LAST
"""

LAYOFFS_CLOSURES_BY_FUNDING_SQL = CLEANED_LAYOFFS_CTE + """
SELECT * FROM cleaned WHERE try_cast(percentage_laid_off AS DOUBLE) = 1
ORDER BY funds_raised_millions DESC NULLS LAST
"""

LAYOFFS_LARGEST_BY_COMPANY_SQL = CLEANED_LAYOFFS_CTE + """
SELECT min(company) AS company, max(total_laid_off) AS max_laid_off
FROM cleaned GROUP BY lower(strip_accents(company)) ORDER BY 2 DESC NULLS LAST
"""

LAYOFFS_DATE_RANGE_SQL = CLEANED_LAYOFFS_CTE + """
SELECT min(date) AS first_date, max(date) AS last_date FROM cleaned
"""

LAYOFFS_BY_INDUSTRY_SQL = CLEANED_LAYOFFS_CTE + """
SELECT min(industry) AS industry, CAST(sum(total_laid_off) AS BIGINT) AS total_laid_off
FROM cleaned GROUP BY lower(strip_accents(industry)) ORDER BY 2 DESC NULLS LAST
"""

LAYOFFS_BY_COUNTRY_SQL = CLEANED_LAYOFFS_CTE + """
SELECT min(country) AS country, CAST(sum(total_laid_off) AS BIGINT) AS total_laid_off
FROM cleaned GROUP BY lower(strip_accents(country)) ORDER BY 2 DESC NULLS LAST
"""

LAYOFFS_BY_STAGE_SQL = CLEANED_LAYOFFS_CTE + """
SELECT min(stage) AS stage, CAST(sum(total_laid_off) AS BIGINT) AS total_laid_off
FROM cleaned GROUP BY lower(strip_accents(stage)) ORDER BY 2 DESC NULLS LAST
"""

LAYOFFS_BY_YEAR_SQL = CLEANED_LAYOFFS_CTE + """
SELECT CAST(year(date) AS INTEGER) AS year, CAST(sum(total_laid_off) AS BIGINT) AS total_laid_off
FROM cleaned GROUP BY 1 ORDER BY 1 DESC NULLS LAST
"""

LAYOFFS_BY_MONTH_SQL = CLEANED_LAYOFFS_CTE + """
SELECT strftime(date, '%Y-%m') AS month, CAST(sum(total_laid_off) AS BIGINT) AS total_laid_off
FROM cleaned WHERE date IS NOT NULL GROUP BY 1 ORDER BY 1
"""

LAYOFFS_RUNNING_TOTAL_SQL = CLEANED_LAYOFFS_CTE + """,
months AS (
  SELECT strftime(date, '%Y-%m') AS month, CAST(sum(total_laid_off) AS BIGINT) AS total_off
  FROM cleaned WHERE date IS NOT NULL GROUP BY 1
)
SELECT month, total_off, CAST(sum(total_off) OVER (ORDER BY month) AS BIGINT) AS rolling_total
FROM months ORDER BY month
"""

LAYOFFS_BY_COMPANY_YEAR_SQL = CLEANED_LAYOFFS_CTE + """
SELECT min(company) AS company, CAST(year(date) AS INTEGER) AS year,
       CAST(sum(total_laid_off) AS BIGINT) AS total_laid_off
FROM cleaned GROUP BY lower(strip_accents(company)), year(date) ORDER BY 3 DESC NULLS LAST
"""

LAYOFFS_COMPANY_LOOKUP_SQL = """
SELECT * FROM layoffs WHERE lower(strip_accents(company)) = lower(strip_accents('Orvantis Group'))
"""

LAYOFFS_COMPANY_PREFIX_LOOKUP_SQL = """
SELECT * FROM layoffs WHERE starts_with(lower(strip_accents(company)), 'orv')
"""

LAYOFFS_MISSING_INDUSTRY_SQL = """
SELECT * FROM layoffs WHERE industry IS NULL OR industry = '' ORDER BY industry NULLS FIRST
"""

LAYOFFS_NO_MEASURE_ROWS_SQL = """
SELECT * FROM layoffs WHERE total_laid_off IS NULL AND percentage_laid_off IS NULL
"""

LAYOFFS_DISTINCT_INDUSTRIES_SQL = """
SELECT min(industry) AS industry FROM layoffs GROUP BY lower(strip_accents(industry))
ORDER BY 1 NULLS FIRST
"""

LAYOFFS_DISTINCT_COUNTRIES_SQL = """
SELECT min(country) AS country FROM layoffs GROUP BY lower(strip_accents(country))
ORDER BY 1 NULLS FIRST
"""

LAYOFFS_COUNTRY_STRIP_TRAILING_SQL = """
SELECT * REPLACE (rtrim(country, '.') AS country) FROM layoffs
"""

LAYOFFS_INDUSTRY_DONOR_PAIRS_SQL = STANDARDISED_LAYOFFS_CTE + """
SELECT a.industry, b.industry AS donor_industry
FROM standard a JOIN standard b ON lower(strip_accents(a.company)) = lower(strip_accents(b.company))
WHERE (a.industry IS NULL OR a.industry = '') AND b.industry IS NOT NULL
"""

LAYOFFS_QUARANTINE_BAD_ROWS_SQL = """
SELECT *, 'date' AS reason FROM layoffs
WHERE date IS NOT NULL AND (NOT regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                            OR try_strptime(date, '%m/%d/%Y') IS NULL)
UNION ALL
SELECT *, 'percentage' AS reason FROM layoffs
WHERE percentage_laid_off IS NOT NULL
  AND NOT (regexp_full_match(percentage_laid_off, '[0-9]*\\.?[0-9]*')
           AND regexp_matches(percentage_laid_off, '[0-9]'))
"""

LAYOFFS_CLEANING_AUDIT_SQL = CLEANED_LAYOFFS_CTE + """,
kept AS (SELECT * FROM numbered WHERE row_num = 1),
filled AS (
  SELECT b.industry AS before, d.donor FROM blanked b LEFT JOIN donors d ON lower(strip_accents(b.company)) = d.company_key
)
SELECT 'copies_removed' AS step, (SELECT count(*) FROM numbered WHERE row_num > 1) AS rows_touched
UNION ALL SELECT 'companies_trimmed', (SELECT count(*) FROM kept WHERE company <> trim(company, ' '))
UNION ALL SELECT 'industries_unified', (SELECT count(*) FROM kept
  WHERE starts_with(lower(strip_accents(industry)), 'crypto') AND industry <> 'Crypto')
UNION ALL SELECT 'countries_unified', (SELECT count(*) FROM kept
  WHERE starts_with(lower(strip_accents(country)), 'united states') AND country <> 'United States')
UNION ALL SELECT 'dates_unreadable', (SELECT count(*) FROM kept WHERE date IS NOT NULL)
  - (SELECT count(*) FROM standard WHERE date IS NOT NULL)
UNION ALL SELECT 'industries_blanked', (SELECT count(*) FROM standard WHERE industry = '')
UNION ALL SELECT 'industries_filled', (SELECT count(*) FROM filled WHERE before IS NULL AND donor IS NOT NULL)
UNION ALL SELECT 'rows_pruned', (SELECT count(*) FROM kept WHERE total_laid_off IS NULL AND percentage_laid_off IS NULL)
"""

LAYOFFS_COMPANY_ROUNDS_SQL = CLEANED_LAYOFFS_CTE + """,
labelled AS (SELECT *, min(company) OVER (PARTITION BY lower(strip_accents(company))) AS label FROM cleaned),
rounds AS (
  SELECT label AS company, date, CAST(sum(total_laid_off) AS BIGINT) AS total_laid_off
  FROM labelled WHERE date IS NOT NULL GROUP BY label, date
)
SELECT company, date, CAST(row_number() OVER w AS INTEGER) AS round,
       CAST(date - lag(date) OVER w AS INTEGER) AS days_since_previous, total_laid_off,
       CAST(sum(total_laid_off) OVER w AS BIGINT) AS laid_off_so_far
FROM rounds WINDOW w AS (PARTITION BY company ORDER BY date)
"""

LAYOFFS_REPEATED_REPORTS_SQL = CLEANED_LAYOFFS_CTE + """
SELECT min(company) AS company, min(location) AS location, date, count(*) AS reports,
       min(total_laid_off) AS smallest_report, max(total_laid_off) AS largest_report,
       CAST(sum(total_laid_off) - max(total_laid_off) AS BIGINT) AS possible_surplus
FROM cleaned WHERE location IS NOT NULL AND date IS NOT NULL
GROUP BY lower(strip_accents(company)), lower(strip_accents(location)), date HAVING count(*) > 1
"""

LAYOFFS_COMPANY_VARIANTS_SQL = CLEANED_LAYOFFS_CTE + """,
companies AS (
  SELECT lower(strip_accents(company)) AS plain, min(company) AS company, CAST(sum(total_laid_off) AS BIGINT) AS laid_off
  FROM cleaned WHERE company IS NOT NULL GROUP BY ALL
)
SELECT a.company, b.company AS variant, 'extended' AS kind, a.laid_off AS company_laid_off, b.laid_off AS variant_laid_off
FROM companies a JOIN companies b ON starts_with(b.plain, a.plain || ' ') AND length(b.plain) > length(a.plain) + 1
UNION ALL
SELECT a.company, b.company, 'slip', a.laid_off, b.laid_off
FROM companies a JOIN companies b ON a.company < b.company AND abs(length(a.plain) - length(b.plain)) <= 1
WHERE damerau_levenshtein(a.plain, b.plain) = 1
"""
