"""Property sales made ready for analysis, and yearly prices per town.

``publish_sales`` turns cleaned sales into one row per sale: vacancy labels are
unified, sales recorded repeatedly under several ids count once, and the address
is split into street and town. ``town_prices`` takes the published sales to the
exact median price of every town and year, and its change from the year before.
``parcel_address_conflicts`` lists parcels whose sales disagree on the address, to
review what the address fill chose.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewash.functions.expressions import safe_divide, trim_spaces, year_of
from tablewash.operators.medians import exact_median
from tablewash.plans import housing
from tablewash.sources.workspace import Workspace

PUBLISHED_COLUMNS = ["unique_id", "parcel_id", "land_use", "street", "town", "sale_date", "sale_price",
                     "legal_reference", "sold_as_vacant", "acreage"]


def publish_sales(cleaned: DataFrame) -> DataFrame:
    """One row per sale, with street and town; of repeated records the smallest id stays.

    Records are repeated if all columns but the id are equal, the time of day
    included. A hash aggregate finds them, which combines map-side.
    """
    unified = cleaned.replace({"Y": "Yes", "N": "No"}, subset=["sold_as_vacant"])
    sale = [c for c in housing.CLEAN_COLUMNS if c != housing.KEY]
    once = unified.groupBy(*sale).agg(F.min(housing.KEY).alias(housing.KEY))
    comma = F.instr("property_address", ",")
    return once.withColumns({
        "street": trim_spaces(F.substring_index("property_address", ",", 1)),
        "town": F.when(comma > 0, trim_spaces(F.substring(F.col("property_address"), comma + 1, F.length("property_address")))),
        "sale_date": F.col("sale_date_converted"),
    }).select(*PUBLISHED_COLUMNS)


def town_prices(published: DataFrame) -> DataFrame:
    """Sales and median price per town and year, with the change from the preceding calendar year in percent.

    Sales without a town form the NULL town. Years without a sale get no row, so
    the year after such a gap has no change.
    """
    sales = published.select("town", year_of("sale_date").alias("year"), "sale_price")
    counts = sales.groupBy("town", "year").agg(F.count(F.lit(1)).alias("sales"))
    medians = exact_median(sales, ["town", "year"], "sale_price", "median_price")
    same = F.equal_null(counts["town"], medians["town"]) & (counts["year"] == medians["year"])
    yearly = counts.join(medians, same, "left").select(counts["town"], counts["year"], "sales", "median_price")
    before = F.max("median_price").over(Window.partitionBy("town").orderBy("year").rangeBetween(-1, -1))
    return yearly.withColumn("change_percent", (safe_divide("median_price", before) - 1) * 100)


def parcel_address_conflicts(sales: DataFrame) -> DataFrame:
    """Parcels with several addresses: how many sales carry each, and how many the fill adds to it.

    Empty text is an address of its own; a sale without an address takes the
    smallest one of its parcel.
    """
    counts = sales.filter(F.col("parcel_id").isNotNull()).groupBy("parcel_id", "property_address").agg(
        F.count(F.lit(1)).alias("sales"))
    parcels = counts.groupBy("parcel_id").agg(
        F.count("property_address").alias("_addresses"), F.min("property_address").alias("_filled"),
        F.coalesce(F.sum(F.when(F.col("property_address").isNull(), F.col("sales"))), F.lit(0)).alias("_missing"),
    ).filter("_addresses > 1")
    filled = F.when(F.col("property_address") == F.col("_filled"), F.col("_missing")).otherwise(0)
    return counts.filter(F.col("property_address").isNotNull()).join(parcels, "parcel_id").select(
        "parcel_id", "property_address", "sales", filled.alias("sales_filled"))


# ------------------------------------------------------------------- jobs

def housing_publish_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean every sale and write the analysis-ready table ``housing_published``."""
    return Workspace(spark).save(publish_sales(housing.housing_clean(spark, data_dir)), "housing_published")


def housing_town_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """From the raw sales to each town's yearly median price."""
    return town_prices(housing_publish_sales(spark, data_dir))


def housing_parcel_address_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return parcel_address_conflicts(housing.read_sales(spark, data_dir))
