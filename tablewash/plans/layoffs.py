"""Company layoffs: cleaning job and exploration queries.

The raw table holds one row per reported layoff event, with no key. Its
text compares ignoring case and accents (``UNICODE_CI_AI``) in lookups,
grouping, joins and deduplication; a group of equal spellings is shown by
its binary-smallest spelling.

Cleaning, in order (each step sees the previous one's output):

1. keep one row per set of copies (all nine columns equal, text compared
   ignoring case and accents, NULL equal to NULL; the binary-first row
   survives);
2. strip spaces from both ends of the company name;
3. unify industry labels starting with 'Crypto' and country names starting
   with 'United States' (other trailing dots stay);
4. read the month/day/year date text as a date (invalid text gives NULL);
5. turn an empty industry into NULL;
6. fill a NULL industry with the smallest industry of another row of the
   same company, counting rows that step 7 removes;
7. delete rows that carry neither a head count nor a percentage.

There is no second deduplication: cleaning can make rows equal again.

Functions named ``layoffs_*`` take ``(spark, data_dir)`` and run a whole
job, reading ``<data_dir>/layoffs.parquet``; the other functions are the
DataFrame steps they are built from.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tablewash.functions.expressions import (
    DECIMAL_TEXT_PATTERN,
    is_valid_date_text,
    month_key,
    parse_date,
    trim_spaces,
    trim_trailing,
    year_of,
)
from tablewash.functions.predicates import CASE_ACCENT_INSENSITIVE, is_missing
from tablewash.operators import analysis, cleaning, filters, joins
from tablewash.operators.buckets import BUCKETS, add_buckets
from tablewash.operators.profiling import approx_distinct_profile
from tablewash.operators.validation import quarantine
from tablewash.session import freeze
from tablewash.sources.tables import cast_by_position, create_table, create_table_like, files_digest, read_table
from tablewash.sources.workspace import Change, Workspace

TABLE = "layoffs"
COLLATION = CASE_ACCENT_INSENSITIVE

RAW_SCHEMA = StructType([
    StructField("company", StringType()),
    StructField("location", StringType()),
    StructField("industry", StringType()),
    StructField("total_laid_off", IntegerType()),
    StructField("percentage_laid_off", StringType()),
    StructField("date", StringType()),
    StructField("stage", StringType()),
    StructField("country", StringType()),
    StructField("funds_raised_millions", IntegerType()),
])
COLUMNS = RAW_SCHEMA.fieldNames()
NUMBERED_SCHEMA = StructType(RAW_SCHEMA.fields + [StructField("row_num", IntegerType())])
CLEAN_COLUMNS = COLUMNS

# Labels that absorb every value starting with them (ignoring case and accents).
INDUSTRY_LABELS = ["Crypto"]
COUNTRY_LABELS = ["United States"]

# How many dense ranks per year the top-companies report keeps.
TOP_RANKS = 5

# Default lookup values: the heavy company of the table and a prefix of it.
DEFAULT_COMPANY = "Orvantis Group"
DEFAULT_PREFIX = "orv"


# ---------------------------------------------------------------- reading

def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw table, read with its nine-column schema."""
    return read_table(spark, data_dir, TABLE, schema=RAW_SCHEMA)


# ------------------------------------------------------- cleaning steps

def number_raw_copies(raw: DataFrame) -> DataFrame:
    """Every raw row with ``row_num``, its number within its set of copies."""
    return cleaning.number_copies(raw, COLUMNS, COLLATION, name="row_num")


def surplus_copies(raw: DataFrame) -> DataFrame:
    """The copies a deduplication deletes (numbered 2 and up)."""
    return cleaning.find_duplicates(raw, COLUMNS, COLLATION, name="row_num")


def keep_first_copies(raw: DataFrame) -> DataFrame:
    """One row per set of copies, the one numbered 1, with ``row_num``."""
    out = cleaning.remove_duplicates(raw, COLUMNS, COLLATION, row_num="row_num")
    return out.select(*COLUMNS, F.col("row_num").cast("int"))


def standardise(df: DataFrame) -> DataFrame:
    """Steps 2 to 4: trim the company, unify labels, type the date."""
    return df.withColumns({
        "company": trim_spaces("company"),
        "industry": cleaning.canonicalize_prefix("industry", INDUSTRY_LABELS, COLLATION),
        "country": cleaning.canonicalize_prefix("country", COUNTRY_LABELS, COLLATION),
        "date": parse_date("date"),
    })


def fill_and_prune(df: DataFrame) -> DataFrame:
    """Steps 5 to 7: blank industries to NULL, fill them by company, drop empty rows."""
    blanked = cleaning.blank_to_null(df, ["industry"])
    filled = cleaning.fill_from_peers(blanked, ["company"], "industry", COLLATION)
    return cleaning.drop_all_null(filled, ["total_laid_off", "percentage_laid_off"])


def clean_staged(staged: DataFrame, *others: str) -> DataFrame:
    """Steps 2 to 7 over deduplicated rows; the nine cleaned columns, and ``others`` as they are."""
    return standardise(staged.select(*COLUMNS, *others)).transform(fill_and_prune).select(*CLEAN_COLUMNS, *others)


def clean(raw: DataFrame) -> DataFrame:
    """The whole cleaning, steps 1 to 7, as one plan."""
    return clean_staged(keep_first_copies(raw))


# --------------------------------------------------- inspection of raw rows

def company_rows(raw: DataFrame, name: str = DEFAULT_COMPANY) -> DataFrame:
    """Rows of one company, ignoring case and accents; spaces count."""
    return filters.filter_equals(raw, "company", name, COLLATION)


def company_prefix_rows(raw: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Rows whose company starts with a literal prefix, ignoring case and accents."""
    return filters.filter_prefix(raw, "company", prefix, COLLATION)


def missing_industry_rows(raw: DataFrame) -> DataFrame:
    """Rows whose industry is NULL or empty, NULL first, then by company and the other columns.

    The industry has two values here; the other columns spread the sort.
    """
    rest = [c for c in COLUMNS if c != "industry"]
    return filters.filter_missing(raw, "industry").orderBy(F.col("industry").asc_nulls_first(), *rest)


def no_measure_rows(raw: DataFrame) -> DataFrame:
    """Rows with neither a head count nor a percentage."""
    return filters.filter_null(raw, ["total_laid_off", "percentage_laid_off"])


def distinct_industries(raw: DataFrame) -> DataFrame:
    """Distinct industry labels (NULL and blank included), to spot variants."""
    return analysis.distinct_values(raw, "industry", COLLATION)


def distinct_countries(raw: DataFrame) -> DataFrame:
    """Distinct country names, to spot variants such as a trailing dot."""
    return analysis.distinct_values(raw, "country", COLLATION)


def strip_country_dots(raw: DataFrame) -> DataFrame:
    """Every country with its trailing dots removed; idempotent."""
    return raw.withColumn("country", trim_trailing("country", "."))


def industry_donor_pairs(raw: DataFrame) -> DataFrame:
    """Each row lacking an industry paired with every donor row of its company.

    Works on rows after steps 1 to 4. A row lacks an industry when it is
    NULL or empty; a donor is any row of the same company (ignoring case and
    accents) whose industry is not NULL, so an empty industry donates to
    itself. A company with ``a`` lacking rows and ``b`` donors gives
    ``a * b`` rows; they are counted and expanded rather than joined row by
    row (see :func:`~tablewash.operators.joins.self_join`).
    """
    staged = standardise(keep_first_copies(raw).select(*COLUMNS))
    return joins.self_join(staged, ["company"], is_missing("industry"), F.col("industry").isNotNull(),
                           {"industry": "industry"}, {"donor_industry": "industry"}, COLLATION)


def bad_rows(raw: DataFrame) -> DataFrame:
    """Rows whose date or percentage text cannot be typed, with the reason.

    'date' fails when the text is not a real month/day/year calendar day;
    'percentage' when it is not a plain unsigned decimal. A row failing
    both appears twice.
    """
    return quarantine(raw, {
        "date": F.col("date").isNull() | is_valid_date_text("date"),
        "percentage": F.col("percentage_laid_off").isNull()
        | F.col("percentage_laid_off").rlike(DECIMAL_TEXT_PATTERN),
    })


def distinct_profile(raw: DataFrame) -> DataFrame:
    """Estimated distinct non-NULL values per column (within about 1%)."""
    return approx_distinct_profile(raw, COLUMNS)


# -------------------------------------------- exploration of cleaned rows

def maxima(cleaned: DataFrame) -> DataFrame:
    """Largest head count, and largest percentage compared as text."""
    return analysis.column_extremes(cleaned, {
        "max_laid_off": ("max", "total_laid_off"),
        "max_percentage": ("max", "percentage_laid_off"),
    })


def closures(cleaned: DataFrame) -> DataFrame:
    """Events that let go of the whole staff: percentage read as 1."""
    return filters.filter_numeric_text(cleaned, "percentage_laid_off", 1)


def closures_by_size(cleaned: DataFrame) -> DataFrame:
    return closures(cleaned).orderBy(F.col("total_laid_off").desc_nulls_last(), *CLEAN_COLUMNS)


def closures_by_funding(cleaned: DataFrame) -> DataFrame:
    return closures(cleaned).orderBy(F.col("funds_raised_millions").desc_nulls_last(), *CLEAN_COLUMNS)


def largest_by_company(cleaned: DataFrame) -> DataFrame:
    """Each company's largest single event."""
    out = analysis.max_by_group(cleaned, "company", "total_laid_off", "max_laid_off", COLLATION)
    return out.orderBy(F.col("max_laid_off").desc_nulls_last())


def date_range(cleaned: DataFrame) -> DataFrame:
    return analysis.column_extremes(cleaned, {"first_date": ("min", "date"),
                                              "last_date": ("max", "date")})


def _totals_by(cleaned: DataFrame, key: str) -> DataFrame:
    out = analysis.aggregate_by_keys(cleaned, [key], {"total_laid_off": ("sum", "total_laid_off")},
                                     COLLATION)
    return out.orderBy(F.col("total_laid_off").desc_nulls_last())


def totals_by_industry(cleaned: DataFrame) -> DataFrame:
    return _totals_by(cleaned, "industry")


def totals_by_country(cleaned: DataFrame) -> DataFrame:
    return _totals_by(cleaned, "country")


def totals_by_stage(cleaned: DataFrame) -> DataFrame:
    """Total per funding stage; a missing stage is a group apart from 'Unknown'."""
    return _totals_by(cleaned, "stage")


def totals_by_year(cleaned: DataFrame) -> DataFrame:
    """Total per calendar year; rows without a date form the NULL year."""
    out = analysis.sum_by_period(cleaned, year_of("date"), "year", "total_laid_off")
    return out.orderBy(F.col("year").desc_nulls_last())


def monthly_totals(cleaned: DataFrame, total_name: str = "total_laid_off", by: list[str] | None = None) -> DataFrame:
    """Total per 'yyyy-MM' month of a known date, and per ``by`` column if there are some (unsorted)."""
    dated = cleaned.filter(F.col("date").isNotNull())
    return dated.groupBy(*(by or []), month_key("date").alias("month")).agg(F.sum("total_laid_off").alias(total_name))


def totals_by_month(cleaned: DataFrame) -> DataFrame:
    return monthly_totals(cleaned).orderBy("month")


def running_monthly_total(cleaned: DataFrame) -> DataFrame:
    """Monthly totals and their running total; months without rows are absent."""
    months = monthly_totals(cleaned, "total_off")
    return analysis.running_total(months, "month", "total_off", "rolling_total").orderBy("month")


def company_year_totals(cleaned: DataFrame) -> DataFrame:
    """Total per company group and calendar year (unsorted)."""
    return analysis.aggregate_by_keys(
        cleaned, ["company", ("year", year_of("date"))],
        {"total_laid_off": ("sum", "total_laid_off")}, COLLATION)


def totals_by_company_year(cleaned: DataFrame) -> DataFrame:
    return company_year_totals(cleaned).orderBy(F.col("total_laid_off").desc_nulls_last())


def top_companies(cleaned: DataFrame, ranks: int = TOP_RANKS) -> DataFrame:
    """Companies holding each year's top dense ranks of yearly totals, ties kept."""
    yearly = company_year_totals(cleaned).filter(F.col("year").isNotNull())
    ranked = analysis.top_n_per_group(yearly, ["year"], "total_laid_off", ranks, "ranking")
    return ranked.select("company", "year", "total_laid_off", F.col("ranking").cast("int"))


# ------------------------------------------------------ incremental loads

BUCKET = "bucket"


def add_company_buckets(rows: DataFrame, buckets: int, spelled: DataFrame | None = None) -> DataFrame:
    """Add the bucket of each row's company, equal for all spellings of one company."""
    return add_buckets(rows, trim_spaces("company"), BUCKET, COLLATION, buckets, spelled)


class LayoffsTables:
    """Staged, cleaned (and optionally monthly) layoffs tables of one workspace, kept current by merges.

    ``layoffs_staging2`` holds the raw rows that survived deduplication, and
    ``layoffs_clean`` their cleaned form. Copies, fills and the prune all stay within
    one company (ignoring case, accents and surrounding spaces), so both tables are
    split into buckets of companies. A merge cleans and writes the buckets of the
    companies it delivers, from their staged rows and the new ones, and keeps the
    files of all others. The result equals cleaning all rows at once, and merging
    the same batch again changes nothing.

    Choose ``buckets`` once, so that one bucket is quick to clean again.
    """

    STAGED = "layoffs_staging2"
    CLEANED = "layoffs_clean"
    MONTHLY = "layoffs_monthly"
    #: Monthly totals of each bucket, from which MONTHLY is summed.
    BY_BUCKET = "layoffs_monthly_by_bucket"

    def __init__(self, workspace: Workspace, monthly: bool = False, buckets: int = BUCKETS):
        self.ws = workspace
        self.monthly = monthly
        self.buckets = buckets

    def _names(self) -> list[str]:
        return [self.STAGED, self.CLEANED] + ([self.BY_BUCKET, self.MONTHLY] if self.monthly else [])

    def _publish(self, rows: DataFrame, touched: list[int] | None) -> DataFrame:
        """Clean ``rows``, which are all of the touched buckets (None: of the tables), and write them."""
        staged = freeze(add_company_buckets(keep_first_copies(rows), self.buckets, spelled=rows))
        cleaned = clean_staged(staged, BUCKET)
        tables = {self.STAGED: Change(staged, BUCKET, touched)}
        if self.monthly:
            cleaned = freeze(cleaned)
            months = freeze(monthly_totals(cleaned, by=[BUCKET]))
            kept = [] if touched is None else [b for b in range(self.buckets) if b not in touched]
            others = [self.ws.table(self.BY_BUCKET, kept)] if kept else []
            totals = reduce(DataFrame.unionAll, others, months.drop(BUCKET))
            tables |= {self.BY_BUCKET: Change(months, BUCKET, touched),
                       self.MONTHLY: totals.groupBy("month").agg(F.sum("total_laid_off").alias("total_laid_off"))}
        return self.ws.save_all(tables | {self.CLEANED: Change(cleaned, BUCKET, touched)})[self.CLEANED]

    def load(self, raw: DataFrame) -> DataFrame:
        """Replace the tables with a first load cleaned from scratch."""
        return self._publish(raw.select(*COLUMNS), None)

    def merge(self, raw: DataFrame) -> DataFrame:
        """Merge a later batch of raw rows; the first batch is a load.

        Tables are published together, so a missing one means that none was
        ever committed, or that the workspace was loaded without it.
        """
        there = [name for name in self._names() if self.ws.exists(name)]
        if not there:
            return self.load(raw)
        if there != self._names():
            raise ValueError(f"{self.ws.root} has {there}, but {self._names()} are to be kept current")
        incoming = raw.select(*COLUMNS)
        companies = add_company_buckets(incoming.select("company").distinct(), self.buckets)
        touched = [row[BUCKET] for row in companies.select(BUCKET).distinct().collect()]
        return self._publish(self.ws.table(self.STAGED, touched).select(*COLUMNS).unionByName(incoming), touched)


# ------------------------------------------------------------------- jobs

def _workspace(spark: SparkSession) -> Workspace:
    return Workspace(spark)


def layoffs_stage_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the raw table into ``layoffs_staging`` with the same schema."""
    ws, raw = _workspace(spark), read_raw(spark, data_dir)
    create_table_like(ws, "layoffs_staging", raw)
    return ws.append(raw, "layoffs_staging")


def layoffs_number_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declare a typed staging table with ``row_num`` and insert every numbered raw row."""
    numbered = number_raw_copies(read_raw(spark, data_dir))
    ws = _workspace(spark)
    create_table(ws, "layoffs_numbered", NUMBERED_SCHEMA)
    return ws.append(cast_by_position(numbered, NUMBERED_SCHEMA), "layoffs_numbered")


def layoffs_find_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The surplus copies of repeated raw rows, numbered."""
    return surplus_copies(read_raw(spark, data_dir))


def layoffs_remove_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed, numbered staging table without its surplus copies."""
    return _write_deduplicated(read_raw(spark, data_dir), _workspace(spark))


def _write_deduplicated(raw: DataFrame, ws: Workspace) -> DataFrame:
    # The delete of rows numbered above 1 is a filter inside the same plan:
    # Parquet tables have no DELETE, and writing the surplus only to drop it
    # again would double the write.
    typed = cast_by_position(keep_first_copies(raw), NUMBERED_SCHEMA)
    return ws.save(typed, "layoffs_staging2")


def layoffs_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole cleaning job: a staging copy, its deduplicated form, and ``layoffs_clean``.

    The raw table is only read. The deduplicated staging table is written
    once, so the fill step's three reads of it are plain scans.
    """
    ws = _workspace(spark)
    source = files_digest(spark, data_dir, TABLE)
    staged = _write_deduplicated(layoffs_stage_copy(spark, data_dir), ws)
    return ws.save(clean_staged(staged), "layoffs_clean", source=source)


def cleaned_layoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned table for the files now in ``data_dir``, built once and then reused."""
    cleaned = _workspace(spark).made_from("layoffs_clean", files_digest(spark, data_dir, TABLE))
    return layoffs_clean(spark, data_dir) if cleaned is None else cleaned


def layoffs_company_lookup(spark: SparkSession, data_dir: str, name: str = DEFAULT_COMPANY) -> DataFrame:
    return company_rows(read_raw(spark, data_dir), name)


def layoffs_company_prefix_lookup(spark: SparkSession, data_dir: str,
                                  prefix: str = DEFAULT_PREFIX) -> DataFrame:
    return company_prefix_rows(read_raw(spark, data_dir), prefix)


def layoffs_missing_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing_industry_rows(read_raw(spark, data_dir))


def layoffs_no_measure_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return no_measure_rows(read_raw(spark, data_dir))


def layoffs_distinct_industries(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_industries(read_raw(spark, data_dir))


def layoffs_distinct_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_countries(read_raw(spark, data_dir))


def layoffs_country_strip_trailing(spark: SparkSession, data_dir: str) -> DataFrame:
    return strip_country_dots(read_raw(spark, data_dir))


def layoffs_industry_donor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return industry_donor_pairs(read_raw(spark, data_dir))


def layoffs_quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write failing raw rows to ``layoffs_quarantine``; passing rows stay for cleaning."""
    ws = _workspace(spark)
    return ws.save(bad_rows(read_raw(spark, data_dir)), "layoffs_quarantine")


def layoffs_distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_profile(read_raw(spark, data_dir))


def layoffs_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    return maxima(cleaned_layoffs(spark, data_dir))


def layoffs_closures_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return closures_by_size(cleaned_layoffs(spark, data_dir))


def layoffs_closures_by_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    return closures_by_funding(cleaned_layoffs(spark, data_dir))


def layoffs_largest_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    return largest_by_company(cleaned_layoffs(spark, data_dir))


def layoffs_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return date_range(cleaned_layoffs(spark, data_dir))


def layoffs_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals_by_industry(cleaned_layoffs(spark, data_dir))


def layoffs_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals_by_country(cleaned_layoffs(spark, data_dir))


def layoffs_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals_by_stage(cleaned_layoffs(spark, data_dir))


def layoffs_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals_by_year(cleaned_layoffs(spark, data_dir))


def layoffs_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals_by_month(cleaned_layoffs(spark, data_dir))


def layoffs_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return running_monthly_total(cleaned_layoffs(spark, data_dir))


def layoffs_by_company_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals_by_company_year(cleaned_layoffs(spark, data_dir))


def layoffs_top_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_companies(cleaned_layoffs(spark, data_dir))


def layoffs_top_companies_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """From the raw file to each year's top companies; the cleaned table is written once."""
    return top_companies(layoffs_clean(spark, data_dir))
