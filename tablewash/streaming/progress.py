"""The running vaccination count per country, kept current while both series arrive.

Rows are kept by month, and with each of them the count within its month. A small
table holds every location's total per month. The published count is the sum of the
months before plus the count within the month, so:

* a new day continues from its location's total; no earlier row is read or written;
* a day that arrives late, or again, changes the rows of its own month and that
  month's total. All later counts rise with the total, without being rewritten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewash.functions.expressions import percent_of
from tablewash.operators import analysis
from tablewash.operators.expand import repeat_rows
from tablewash.plans import covid
from tablewash.session import freeze
from tablewash.sources.workspace import Change, Workspace

SERIES = "_series"
MONTH = ["location", "month"]


def _plus(a: str, b: str) -> Column:
    """The sum of two counts, of which either may be missing."""
    return F.coalesce(F.col(a) + F.col(b), F.col(a), F.col(b))


class ProgressTables:
    """The rows of both series, the progress over them by month, and each location's monthly totals."""

    ROWS = "covid_series_rows"
    BY_MONTH = "covid_progress_by_month"
    TOTALS = "covid_vaccinated_by_month"

    def __init__(self, workspace: Workspace):
        self.ws = workspace

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Add rows of both series (told apart by ``_series``); a batch that was merged before changes nothing."""
        source = f"batch {batch_id}"
        if self.ws.made_from(self.TOTALS, source) is not None:
            return
        month = (F.year("date") * 100 + F.month("date")).cast("int")
        batch = freeze(batch.withColumns({"month": month, "part": month}))
        arrived = batch.groupBy(*MONTH).agg(F.min("date").alias("first_day"))
        months = [row["month"] for row in arrived.select("month").distinct().collect()]
        if not months:
            return
        work, late, carried = batch, [], None
        if self.ws.exists(self.TOTALS):
            known = self.ws.table(self.TOTALS, months)
            late = [row["month"] for row in known.join(arrived, MONTH).filter("first_day <= last_day").select("month").distinct().collect()]
            carried = known.filter(~F.col("month").isin(late))
            if late:
                work = work.unionByName(self.ws.table(self.ROWS, late).withColumn("part", F.col("month")))
        pairs = freeze(self._pairs(work))
        running = analysis.running_total_by(pairs, MONTH, "date", F.col("_vaccinated"), "in_month")
        changes = [pairs.select(*MONTH, F.col("_vaccinated").alias("vaccinated"), F.lit(None).cast("timestamp_ntz").alias("last_day")),
                   work.select(*MONTH, F.lit(None).cast("bigint"), "date")]
        if carried is not None:
            changes.append(carried.select(*MONTH, "vaccinated", "last_day"))
            before = carried.select(*MONTH, F.col("vaccinated").alias("_carried"))
            running = running.join(before, MONTH, "left").withColumn("in_month", _plus("in_month", "_carried"))
        totals = changes[0]
        for more in changes[1:]:
            totals = totals.unionAll(more)
        totals = totals.groupBy(*MONTH).agg(F.sum("vaccinated").alias("vaccinated"), F.max("last_day").alias("last_day"))
        rows = repeat_rows(running, "_times").select("continent", "location", "date", "population", "new_vaccinations", "month", "in_month")
        self.ws.save_all({
            self.ROWS: Change(batch, "part", []),
            self.BY_MONTH: Change(rows.withColumn("part", F.col("month")), "part", late),
            self.TOTALS: Change(totals.withColumn("part", F.col("month")), "part", months),
        }, source)

    def _pairs(self, rows: DataFrame) -> DataFrame:
        deaths = rows.filter(F.col(SERIES) == covid.DEATHS)
        vaccinations = rows.filter(F.col(SERIES) == covid.VACCINATIONS)
        month = (F.year("date") * 100 + F.month("date")).cast("int")
        return covid.vaccination_pairs(deaths, vaccinations).withColumn("month", month)

    def progress(self) -> DataFrame:
        """The vaccination progress over all rows merged so far."""
        earlier = Window.partitionBy("location").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
        before = self.ws.table(self.TOTALS).select(*MONTH, F.sum("vaccinated").over(earlier).alias("_before"))
        rows = self.ws.table(self.BY_MONTH).join(before, MONTH)
        rows = rows.withColumn("rolling_people_vaccinated", _plus("in_month", "_before")).select(*covid.PROGRESS_COLUMNS)
        return rows.withColumn("percent_vaccinated", percent_of("rolling_people_vaccinated", "population"))
