"""Reviews of layoffs: what cleaning changes, each company's successive rounds, events reported repeatedly, and
companies that may be one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewash.functions.expressions import parse_date, trim_spaces
from tablewash.functions.predicates import all_null, collated
from tablewash.operators import cleaning
from tablewash.operators.similar_names import similar_names
from tablewash.operators.spellings import add_keys, other_spellings
from tablewash.plans import layoffs
from tablewash.session import freeze

AUDIT_STEPS = ["copies_removed", "companies_trimmed", "industries_unified", "countries_unified", "dates_unreadable",
               "industries_blanked", "industries_filled", "rows_pruned"]


def _changes(before: str | Column, after: Column) -> Column:
    return ~F.equal_null(before, after)


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """``step`` and ``rows_touched`` for every cleaning step, 0 if it touches none.

    Each row carries what the steps do to it, and the marks are summed at the end of
    the same pass. Nothing is counted on the side, so tasks that run twice after a
    failure change no count.
    """
    unified = {c: cleaning.canonicalize_prefix(c, labels, layoffs.COLLATION)
               for c, labels in (("industry", layoffs.INDUSTRY_LABELS), ("country", layoffs.COUNTRY_LABELS))}
    staged = freeze(layoffs.keep_first_copies(raw).select(
        "company", "industry", "total_laid_off", "percentage_laid_off",
        _changes("company", trim_spaces("company")).alias("companies_trimmed"),
        _changes("industry", unified["industry"]).alias("industries_unified"),
        _changes("country", unified["country"]).alias("countries_unified"),
        (F.col("date").isNotNull() & parse_date("date").isNull()).alias("dates_unreadable")))
    ready = staged.withColumns({"company": trim_spaces("company"), "industry": unified["industry"]})
    blanked = cleaning.blank_to_null(ready.withColumn("industries_blanked", F.equal_null("industry", F.lit(""))), ["industry"])
    missing = blanked.withColumn("industries_filled", F.col("industry").isNull())
    filled = cleaning.fill_from_peers(missing, ["company"], "industry", layoffs.COLLATION)
    marks = filled.withColumns({
        "industries_filled": F.col("industries_filled") & F.col("industry").isNotNull(),
        "rows_pruned": all_null("total_laid_off", "percentage_laid_off"),
    })
    # surplus copies: rows delivered less rows left
    counts = marks.agg(*[F.count_if(F.col(s)).alias(s) for s in AUDIT_STEPS[1:]], (-F.count(F.lit(1))).alias(AUDIT_STEPS[0]))
    both = counts.unionByName(raw.agg(F.count(F.lit(1)).alias(AUDIT_STEPS[0])), allowMissingColumns=True)
    return both.agg(*[F.sum(s).alias(s) for s in AUDIT_STEPS]).unpivot([], AUDIT_STEPS, "step", "rows_touched")


def company_rounds(cleaned: DataFrame) -> DataFrame:
    """Each company's layoff rounds in order of their dates, one row per company and date.

    Spellings that differ in case or accents are one company, shown by its
    binary-smallest spelling. Rows are summed per spelling and day before the
    spellings are brought together, so a company's window holds its days, not its rows.
    Its days are dealt out once, and rows without a date, which only help to find the
    label, come last.
    """
    daily = cleaned.groupBy("company", "date").agg(F.sum("total_laid_off").alias("total_laid_off"))
    daily, (key,) = add_keys(daily, ["company"], other_spellings(cleaned, ["company"], layoffs.COLLATION))
    rounds = daily.withColumn("_key", key).repartition("_key").groupBy("_key", "date").agg(
        F.min("company").alias("company"), F.sum("total_laid_off").alias("total_laid_off"))
    company = Window.partitionBy("_key")
    by_date = company.orderBy(F.col("date").asc_nulls_last())
    return rounds.select(
        F.min("company").over(company).alias("company"), "date", F.row_number().over(by_date).alias("round"),
        F.date_diff("date", F.lag("date").over(by_date)).alias("days_since_previous"), "total_laid_off",
        F.sum("total_laid_off").over(by_date).alias("laid_off_so_far")).filter(F.col("date").isNotNull())


def repeated_reports(cleaned: DataFrame) -> DataFrame:
    """Events of one company, place and date that several rows report, and how many people may count twice.

    Spellings that differ in case or accents are one name, shown by its binary-smallest
    spelling. Rows are first summed per exact spelling, which combines map-side.
    """
    heads = F.col("total_laid_off")
    exact = cleaned.filter(F.col("location").isNotNull() & F.col("date").isNotNull()).groupBy("company", "location", "date").agg(
        F.count(F.lit(1)).alias("reports"), F.min(heads).alias("smallest"), F.max(heads).alias("largest"), F.sum(heads).alias("total"))
    names = [collated(c, layoffs.COLLATION).alias(f"{c}_key") for c in ("company", "location")]
    events = exact.groupBy(*names, "date").agg(
        F.min("company").alias("company"), F.min("location").alias("location"), F.sum("reports").alias("reports"),
        F.min("smallest").alias("smallest_report"), F.max("largest").alias("largest_report"), F.sum("total").alias("total"))
    return events.filter("reports > 1").select(
        "company", "location", "date", "reports", "smallest_report", "largest_report",
        (F.col("total") - F.col("largest_report")).alias("possible_surplus"))


def company_variants(cleaned: DataFrame) -> DataFrame:
    """Pairs of companies that may be one firm under two names, each with the people it laid off.

    Names equal but for case and accents are one company already, shown by its
    binary-smallest spelling. Pairs aren't merged: which of them are one firm is for a reader to say.
    """
    exact = cleaned.filter(F.col("company").isNotNull()).groupBy("company").agg(F.sum("total_laid_off").alias("laid_off"))
    companies = freeze(exact.groupBy(collated("company", layoffs.COLLATION).alias("key")).agg(
        F.min("company").alias("company"), F.sum("laid_off").alias("laid_off")).drop("key"))
    return similar_names(companies, "company").select(
        F.col("first.company").alias("company"), F.col("second.company").alias("variant"), "kind",
        F.col("first.laid_off").alias("company_laid_off"), F.col("second.laid_off").alias("variant_laid_off"))


# ------------------------------------------------------------------- jobs

def layoffs_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning_audit(layoffs.read_raw(spark, data_dir))


def layoffs_company_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return company_rounds(layoffs.cleaned_layoffs(spark, data_dir))


def layoffs_repeated_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeated_reports(layoffs.cleaned_layoffs(spark, data_dir))


def layoffs_company_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return company_variants(layoffs.cleaned_layoffs(spark, data_dir))
