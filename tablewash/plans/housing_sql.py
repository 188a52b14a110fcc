"""Reference SQL (DuckDB dialect) stating what each housing query returns."""

HOUSING_SALE_DATES_SQL = """
SELECT *, CAST(sale_date AS DATE) AS sale_date_converted FROM housing
"""

HOUSING_MISSING_ADDRESSES_SQL = """
SELECT *, CAST(sale_date AS DATE) AS sale_date_converted FROM housing
WHERE property_address IS NULL ORDER BY parcel_id NULLS FIRST
"""

HOUSING_ADDRESS_CANDIDATES_SQL = """
SELECT a.parcel_id, a.property_address, b.parcel_id AS donor_parcel_id,
       b.property_address AS donor_address, coalesce(a.property_address, b.property_address) AS filled_address
FROM housing a JOIN housing b ON a.parcel_id = b.parcel_id AND a.unique_id <> b.unique_id
WHERE a.property_address IS NULL
"""

HOUSING_CLEAN_SQL = """
WITH donors AS (
  SELECT parcel_id, min(property_address) AS donor FROM housing
  WHERE parcel_id IS NOT NULL AND property_address IS NOT NULL GROUP BY parcel_id
)
SELECT h.unique_id, h.parcel_id, h.land_use, coalesce(h.property_address, d.donor) AS property_address,
       h.sale_date, h.sale_price, h.legal_reference, h.sold_as_vacant, h.acreage,
       CAST(h.sale_date AS DATE) AS sale_date_converted
FROM housing h LEFT JOIN donors d ON h.parcel_id = d.parcel_id
"""

HOUSING_UPSERT_SALES_SQL = HOUSING_CLEAN_SQL

PUBLISHED_SALES_CTE = f"""
WITH clean AS ({HOUSING_CLEAN_SQL}),
unified AS (SELECT * REPLACE (CASE sold_as_vacant WHEN 'Y' THEN 'Yes' WHEN 'N' THEN 'No' ELSE sold_as_vacant END
                              AS sold_as_vacant) FROM clean),
published AS (
  SELECT min(unique_id) AS unique_id, parcel_id, land_use, trim(split_part(property_address, ',', 1), ' ') AS street,
         CASE WHEN contains(property_address, ',')
              THEN trim(substr(property_address, strpos(property_address, ',') + 1), ' ') END AS town,
         CAST(sale_date AS DATE) AS sale_date, sale_price, legal_reference, sold_as_vacant, acreage
  FROM unified GROUP BY parcel_id, land_use, property_address, unified.sale_date, sale_price, legal_reference,
                        sold_as_vacant, acreage
)
"""

HOUSING_PUBLISH_SALES_SQL = PUBLISHED_SALES_CTE + "SELECT * FROM published"

HOUSING_TOWN_PRICES_SQL = PUBLISHED_SALES_CTE + """,
yearly AS (
  SELECT town, CAST(year(sale_date) AS INTEGER) AS year, count(*) AS sales, median(CAST(sale_price AS DOUBLE)) AS median_price
  FROM published GROUP BY ALL
)
SELECT y.town, y.year, y.sales, y.median_price, (y.median_price / nullif(b.median_price, 0) - 1) * 100 AS change_percent
FROM yearly y LEFT JOIN yearly b ON b.town IS NOT DISTINCT FROM y.town AND b.year = y.year - 1
"""

HOUSING_PARCEL_ADDRESS_CONFLICTS_SQL = """
WITH parcels AS (
  SELECT parcel_id, min(property_address) AS filled, count(*) - count(property_address) AS missing
  FROM housing WHERE parcel_id IS NOT NULL GROUP BY parcel_id HAVING count(DISTINCT property_address) > 1
)
SELECT parcel_id, property_address, count(*) AS sales,
       CASE WHEN property_address = any_value(filled) THEN any_value(missing) ELSE 0 END AS sales_filled
FROM housing JOIN parcels USING (parcel_id) WHERE property_address IS NOT NULL GROUP BY parcel_id, property_address
"""
