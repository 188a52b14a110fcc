"""Streaming versions of the cleaning and exploration jobs.

Each job reads its table as a file stream and keeps result tables current
while files arrive. Two patterns are used:

- Where Spark has a stateful operator for the result, it does the work:
  ``dropDuplicates`` on the day key for the vaccination feed, and a
  streaming aggregation for the worldwide daily totals. Their state lives
  in the checkpoint.
- Where a late row can change earlier results (a later copy, a donor
  arriving after the rows it fills, a late vaccination day raising every
  later running count), each micro-batch is merged into keyed tables with
  ``foreachBatch``. The merges are idempotent, so a batch replayed after a
  failure leaves the tables as one run would.

Every job takes a ``run_folder`` holding its checkpoint and tables; running
again with the same folder resumes from the checkpoint. ``trigger`` defaults
to processing everything available and stopping (``availableNow``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.functions.expressions import as_integer
from tablewash.plans import covid, housing, layoffs
from tablewash.sources.streams import new_run_folder, stream_files, stream_table
from tablewash.sources.tables import read_table
from tablewash.sources.workspace import Workspace
from tablewash.streaming.progress import SERIES, ProgressTables


def _workspace(spark: SparkSession, run_folder: str, database: str) -> Workspace:
    return Workspace(spark, root=f"{run_folder}/tables", database=database)


def _run(writer, run_folder: str, trigger: dict | None):
    query = (writer.option("checkpointLocation", f"{run_folder}/checkpoint")
             .trigger(**(trigger or {"availableNow": True})).start())
    query.awaitTermination()
    return query


def _merge_each_batch(ws: Workspace, merge):
    """Merge every micro-batch that has rows, and remove the versions this run has replaced."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            merge(batch)
            ws.drop_old_versions()
    return handle


# ------------------------------------------------------------------ layoffs

def clean_layoffs_stream(source: DataFrame, run_folder: str, trigger: dict | None = None,
                         monthly: bool = False) -> Workspace:
    """Keep ``layoffs_clean`` (and optionally ``layoffs_monthly``) equal to a full clean."""
    ws = _workspace(source.sparkSession, run_folder, "tablewash_layoffs_stream")
    tables = layoffs.LayoffsTables(ws, monthly=monthly)
    _run(source.writeStream.foreachBatch(_merge_each_batch(ws, tables.merge)), run_folder, trigger)
    return ws


def layoffs_stream_clean(spark: SparkSession, data_dir: str, run_folder: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Clean layoff rows as they arrive; the table equals a batch clean of all rows."""
    run_folder = run_folder or new_run_folder(spark, "layoffs_stream_clean")
    source = stream_table(spark, data_dir, layoffs.TABLE, layoffs.RAW_SCHEMA, max_files_per_trigger)
    ws = clean_layoffs_stream(source, run_folder)
    return ws.table(layoffs.LayoffsTables.CLEANED)


def layoffs_stream_monthly_totals(spark: SparkSession, data_dir: str, run_folder: str | None = None,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Monthly layoff totals kept current as rows arrive; late copies count once."""
    run_folder = run_folder or new_run_folder(spark, "layoffs_stream_monthly_totals")
    source = stream_table(spark, data_dir, layoffs.TABLE, layoffs.RAW_SCHEMA, max_files_per_trigger)
    ws = clean_layoffs_stream(source, run_folder, monthly=True)
    return ws.table(layoffs.LayoffsTables.MONTHLY).orderBy("month")


# ------------------------------------------------------------------ housing

def clean_housing_stream(source: DataFrame, run_folder: str, trigger: dict | None = None) -> Workspace:
    """Keep ``housing_clean`` equal to a batch clean of every sale seen so far."""
    ws = _workspace(source.sparkSession, run_folder, "tablewash_housing_stream")
    tables = housing.SalesTables(ws)
    _run(source.writeStream.foreachBatch(_merge_each_batch(ws, tables.merge)), run_folder, trigger)
    return ws


def housing_stream_clean(spark: SparkSession, data_dir: str, run_folder: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    run_folder = run_folder or new_run_folder(spark, "housing_stream_clean")
    schema = read_table(spark, data_dir, housing.TABLE).select(*housing.COLUMNS).schema
    source = stream_table(spark, data_dir, housing.TABLE, schema, max_files_per_trigger)
    ws = clean_housing_stream(source, run_folder)
    return ws.table(housing.SalesTables.CLEANED)


# -------------------------------------------------------------------- COVID

def ingest_vaccinations_stream(source: DataFrame, run_folder: str, trigger: dict | None = None) -> str:
    """Write one row per location and day to a Parquet folder; returns the folder.

    ``dropDuplicates`` keeps the seen keys in the checkpointed state store, so
    a copy arriving much later is still dropped, and the file sink commits
    each batch exactly once.
    """
    out = f"{run_folder}/tables/covid_vaccinations_daily"
    deduped = source.dropDuplicates(covid.KEY)
    _run(deduped.writeStream.format("parquet").option("path", out).outputMode("append"),
         run_folder, trigger)
    return out


def covid_stream_ingest(spark: SparkSession, data_dir: str, run_folder: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    run_folder = run_folder or new_run_folder(spark, "covid_stream_ingest")
    schema = covid.read_vaccinations(spark, data_dir).schema
    source = stream_table(spark, data_dir, covid.VACCINATIONS, schema, max_files_per_trigger)
    return spark.read.parquet(ingest_vaccinations_stream(source, run_folder))


def global_by_date_stream(source: DataFrame, run_folder: str, trigger: dict | None = None) -> Workspace:
    """Worldwide daily totals over country rows, as a streaming aggregation.

    The aggregation state (one row per date) is checkpointed; each trigger
    overwrites the result table with the complete, current totals.
    """
    spark = source.sparkSession
    ws = _workspace(spark, run_folder, "tablewash_covid_stream")
    sums = (covid.countries(source).groupBy("date").agg(
        F.sum("new_cases").alias("total_cases"),
        F.sum(as_integer("new_deaths")).alias("total_deaths")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        ratio = F.when(F.col("total_cases") != 0, F.col("total_deaths") / F.col("total_cases")) * 100
        ws.save(batch.select("date", "total_cases", "total_deaths", ratio.alias("death_percentage")),
                "covid_global_by_date")
        ws.drop_old_versions()

    _run(sums.writeStream.outputMode("complete").foreachBatch(publish), run_folder, trigger)
    return ws


def covid_stream_global_by_date(spark: SparkSession, data_dir: str, run_folder: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    run_folder = run_folder or new_run_folder(spark, "covid_stream_global_by_date")
    schema = covid.read_deaths(spark, data_dir).schema
    source = stream_table(spark, data_dir, covid.DEATHS, schema, max_files_per_trigger)
    return global_by_date_stream(source, run_folder).table("covid_global_by_date").orderBy("date")


def _tagged(df: DataFrame, series: str, all_columns: list[str]) -> DataFrame:
    types = dict(df.dtypes)
    return df.select(F.lit(series).alias(SERIES),
                     *[F.col(c) if c in types else F.lit(None).cast("string").alias(c)
                       for c in all_columns])


def vaccination_progress_stream(deaths: DataFrame, vaccinations: DataFrame, run_folder: str,
                                trigger: dict | None = None) -> ProgressTables:
    """Keep the vaccination progress current while both series stream in."""
    spark = deaths.sparkSession
    ws = _workspace(spark, run_folder, "tablewash_covid_stream")
    columns = list(dict.fromkeys(covid.DEATHS_COLUMNS + covid.VACCINATIONS_COLUMNS))
    d_types, v_types = dict(deaths.dtypes), dict(vaccinations.dtypes)
    typed = {c: d_types.get(c) or v_types[c] for c in columns}
    both = _tagged(deaths, covid.DEATHS, columns).unionByName(_tagged(vaccinations, covid.VACCINATIONS, columns))
    both = both.select(SERIES, *[F.col(c).cast(typed[c]).alias(c) for c in columns])
    tables = ProgressTables(ws)

    def merge(batch: DataFrame, batch_id: int) -> None:
        tables.merge(batch, batch_id)
        ws.drop_old_versions()

    _run(both.writeStream.foreachBatch(merge), run_folder, trigger)
    return tables


def covid_stream_vaccination_progress(spark: SparkSession, data_dir: str, run_folder: str | None = None,
                                      max_files_per_trigger: int | None = None) -> DataFrame:
    run_folder = run_folder or new_run_folder(spark, "covid_stream_vaccination_progress")
    deaths = stream_table(spark, data_dir, covid.DEATHS, covid.read_deaths(spark, data_dir).schema,
                          max_files_per_trigger)
    vax = stream_table(spark, data_dir, covid.VACCINATIONS,
                       covid.read_vaccinations(spark, data_dir).schema, max_files_per_trigger)
    return vaccination_progress_stream(deaths, vax, run_folder).progress()


__all__ = [
    "clean_housing_stream", "clean_layoffs_stream", "covid_stream_global_by_date",
    "covid_stream_ingest", "covid_stream_vaccination_progress", "global_by_date_stream",
    "housing_stream_clean", "ingest_vaccinations_stream", "layoffs_stream_clean",
    "layoffs_stream_monthly_totals", "stream_files", "vaccination_progress_stream",
]
