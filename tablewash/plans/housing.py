"""Property sales: sale-date conversion and address filling by parcel.

One row per recorded sale, several per parcel, keyed by ``unique_id``.
Cleaning adds ``sale_date_converted`` (the calendar day of the sale
timestamp; the time is dropped, never rounded) and fills a NULL
``property_address`` with the binary-smallest address of another sale of
the same parcel. A NULL parcel, or a parcel without any address, leaves it
NULL; addresses that are present never change; the row count is kept.

Incremental loads keep two tables: ``housing_sales`` holds each sale as
delivered (plus its sale day), ``housing_clean`` the filled result. A merge
upserts sales by ``unique_id`` and refills only the parcels it touches, so
an address arriving later fills earlier sales of its parcel, and merging a
batch twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.functions.expressions import as_date, if_null
from tablewash.operators import cleaning, joins
from tablewash.operators.buckets import BUCKETS, bucket_of
from tablewash.session import freeze
from tablewash.sources.tables import read_table
from tablewash.sources.workspace import Change, Workspace

TABLE = "housing"
KEY = "unique_id"
COLUMNS = ["unique_id", "parcel_id", "land_use", "property_address", "sale_date", "sale_price",
           "legal_reference", "sold_as_vacant", "acreage"]
CLEAN_COLUMNS = [*COLUMNS, "sale_date_converted"]


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE).select(*COLUMNS)


def with_sale_day(sales: DataFrame) -> DataFrame:
    """Add ``sale_date_converted``, the calendar day of ``sale_date``."""
    return sales.withColumn("sale_date_converted", as_date("sale_date"))


def missing_addresses(sales: DataFrame) -> DataFrame:
    """Sales with a NULL address (empty text would not count), by parcel, NULL first."""
    return (with_sale_day(sales).filter(F.col("property_address").isNull())
            .orderBy(F.col("parcel_id").asc_nulls_first()))


def fill_addresses(sales_with_day: DataFrame) -> DataFrame:
    """Fill NULL addresses from other sales of the same parcel (smallest wins)."""
    return cleaning.fill_from_peers(sales_with_day, ["parcel_id"], "property_address")


def clean(sales: DataFrame) -> DataFrame:
    """The whole cleaning: sale day added, addresses filled."""
    return fill_addresses(with_sale_day(sales)).select(*CLEAN_COLUMNS)


def address_candidates(sales: DataFrame) -> DataFrame:
    """Each sale lacking an address, paired with every other sale of its parcel.

    One row per pair: the parcel and NULL address of the lacking sale, the
    parcel and address of the other sale, and the address the lacking sale
    could take. A parcel with ``n`` sales of which ``k`` lack an address
    gives ``k * (n - 1)`` rows. Pairs are counted per parcel and address and
    then expanded, so a condominium with hundreds of sales never joins with
    itself row by row.
    """
    pairs = joins.self_join_other_rows(
        sales, ["parcel_id"], KEY, F.col("property_address").isNull(),
        left_cols={"parcel_id": "parcel_id", "property_address": "property_address"},
        right_cols={"donor_parcel_id": "parcel_id", "donor_address": "property_address"})
    return pairs.withColumn("filled_address", if_null("property_address", "donor_address"))


BUCKET = "bucket"


def parcel_bucket(buckets: int) -> Column:
    """The bucket of a sale's parcel; sales without one are spread by their id."""
    return bucket_of(F.coalesce("parcel_id", F.col(KEY).cast("string")), buckets)


class SalesTables:
    """The delivered and cleaned sales tables of one workspace, kept current by merges.

    Addresses fill within one parcel, so both tables are split into buckets of
    parcels. A merge upserts sales by id. It writes the buckets of the parcels it
    delivers and of the sales it replaces, and keeps the files of all others. To find
    replaced sales, it reads the ids and parcels of the delivered table, no more.

    Choose ``buckets`` once, so that one bucket is quick to fill again.
    """

    STAGED = "housing_sales"
    CLEANED = "housing_clean"

    def __init__(self, workspace: Workspace, buckets: int = BUCKETS):
        self.ws = workspace
        self.buckets = buckets

    def _publish(self, sales: DataFrame, touched: list[int] | None) -> DataFrame:
        """Fill ``sales``, which are all of the touched buckets (None: of the tables), and write them."""
        staged = freeze(sales.select(*CLEAN_COLUMNS, parcel_bucket(self.buckets).alias(BUCKET)))
        return self.ws.save_all({self.STAGED: Change(staged, BUCKET, touched),
                                 self.CLEANED: Change(fill_addresses(staged), BUCKET, touched)})[self.CLEANED]

    def load(self, batch: DataFrame) -> DataFrame:
        """Replace both tables with a first load cleaned from scratch."""
        return self._publish(with_sale_day(batch.select(*COLUMNS)), None)

    def merge(self, batch: DataFrame) -> DataFrame:
        """Merge a later batch; the first batch is a load. Both tables are published together."""
        if not self.ws.exists(self.CLEANED):
            return self.load(batch)
        incoming = with_sale_day(batch.select(*COLUMNS))
        ids = incoming.select(KEY).distinct()
        replaced = self.ws.table(self.STAGED).select(KEY, "parcel_id").join(ids, KEY, "left_semi")
        buckets = incoming.select(KEY, "parcel_id").unionByName(replaced).select(parcel_bucket(self.buckets).alias(BUCKET))
        touched = [row[BUCKET] for row in buckets.distinct().collect()]
        kept = self.ws.table(self.STAGED, touched).join(ids, KEY, "left_anti")
        return self._publish(kept.select(*CLEAN_COLUMNS).unionByName(incoming.select(*CLEAN_COLUMNS)), touched)


# ------------------------------------------------------------------- jobs

def housing_sale_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale with ``sale_date_converted`` added and filled."""
    return with_sale_day(read_sales(spark, data_dir))


def housing_missing_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing_addresses(read_sales(spark, data_dir))


def housing_address_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return address_candidates(read_sales(spark, data_dir))


def housing_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean every sale and write ``housing_clean``."""
    return Workspace(spark).save(clean(read_sales(spark, data_dir)), "housing_clean")
