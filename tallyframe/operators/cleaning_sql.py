"""Expected-result SQL (DuckDB dialect) stating what the cleaning operators return.

Each constant reads ``housing_sales`` as a view and returns the same rows
and column types as the operator of the same name.
"""

_HOUSING_COLUMNS = [
    "unique_id", "parcel_id", "land_use", "property_address", "sale_date", "sale_price",
    "legal_reference", "sold_as_vacant", "owner_name", "owner_address", "acreage",
    "tax_district", "land_value", "building_value", "total_value", "year_built", "bedrooms",
    "full_bath", "half_bath",
]

STANDARDIZE_DATE_SQL = """
SELECT *, CAST(sale_date AS DATE) AS sale_date_converted FROM housing_sales
"""

MISSING_VALUES_SQL = """
SELECT property_address FROM housing_sales WHERE property_address IS NULL
"""

FILL_CANDIDATES_SQL = """
SELECT a.unique_id, b.unique_id AS donor_unique_id, a.parcel_id, b.parcel_id AS donor_parcel_id,
       a.property_address, b.property_address AS donor_property_address,
       coalesce(a.property_address, b.property_address) AS populated_address
FROM housing_sales a JOIN housing_sales b ON a.parcel_id = b.parcel_id
WHERE a.unique_id <> b.unique_id AND a.property_address IS NULL
"""

_DONORS = """
SELECT parcel_id, arg_min(property_address, unique_id) AS donor
FROM housing_sales WHERE property_address IS NOT NULL GROUP BY parcel_id
"""

FILL_FROM_PEERS_SQL = f"""
SELECT h.* REPLACE (coalesce(h.property_address, d.donor) AS property_address)
FROM housing_sales h LEFT JOIN ({_DONORS}) d ON h.parcel_id = d.parcel_id
"""

_SPLIT_FIRST = """
  CASE WHEN strpos({c}, ',') > 0 THEN substr({c}, 1, strpos({c}, ',') - 1) END
    AS property_split_address,
  CASE WHEN strpos({c}, ',') > 0 THEN substr({c}, strpos({c}, ',') + 1) ELSE {c} END
    AS property_split_city"""

_SPLIT_RIGHT = """
  CASE WHEN len(string_split_regex({c}, '[.,]')) <= 4
       THEN nullif(string_split_regex({c}, '[.,]')[-3], '') END AS owner_split_address,
  CASE WHEN len(string_split_regex({c}, '[.,]')) <= 4
       THEN nullif(string_split_regex({c}, '[.,]')[-2], '') END AS owner_split_city,
  CASE WHEN len(string_split_regex({c}, '[.,]')) <= 4
       THEN nullif(string_split_regex({c}, '[.,]')[-1], '') END AS owner_split_state"""

SPLIT_AT_FIRST_SQL = f"""
SELECT *, {_SPLIT_FIRST.format(c='property_address')} FROM housing_sales
"""

SPLIT_FROM_RIGHT_SQL = f"""
SELECT *, {_SPLIT_RIGHT.format(c='owner_address')} FROM housing_sales
"""

VALUE_COUNTS_SQL = """
SELECT sold_as_vacant, CAST(count(sold_as_vacant) AS BIGINT) AS value_count
FROM housing_sales GROUP BY sold_as_vacant ORDER BY 2
"""

_RECODE = """CASE WHEN sold_as_vacant = 'Y' THEN 'Yes' WHEN sold_as_vacant = 'N' THEN 'No'
     ELSE sold_as_vacant END"""

RECODE_VALUES_SQL = f"""
SELECT * REPLACE ({_RECODE} AS sold_as_vacant) FROM housing_sales
"""

_NUMBERED = """
SELECT *, CAST(row_number() OVER (PARTITION BY property_address, sale_price, sale_date,
                                               legal_reference ORDER BY unique_id) AS INTEGER)
          AS row_num
FROM {src}
"""

FIND_DUPLICATES_SQL = f"""
SELECT * FROM ({_NUMBERED.format(src='housing_sales')}) n WHERE row_num > 1
"""

REMOVE_DUPLICATES_SQL = f"""
SELECT * EXCLUDE (row_num) FROM ({_NUMBERED.format(src='housing_sales')}) n WHERE row_num = 1
"""

DROP_UNUSED_COLUMNS_SQL = """
SELECT * EXCLUDE (sale_date) FROM housing_sales
"""


def _cleaned(dedupe: bool) -> str:
    filled = f"""
    SELECT h.* REPLACE (coalesce(h.property_address, d.donor) AS property_address,
                        {_RECODE.replace('sold_as_vacant', 'h.sold_as_vacant')} AS sold_as_vacant),
           CAST(h.sale_date AS DATE) AS sale_date_converted
    FROM housing_sales h LEFT JOIN ({_DONORS}) d ON h.parcel_id = d.parcel_id
    """
    split = f"""
    SELECT *, {_SPLIT_FIRST.format(c='property_address')},
              {_SPLIT_RIGHT.format(c='owner_address')}
    FROM ({filled}) f
    """
    body = (
        f"SELECT * EXCLUDE (row_num) FROM ({_NUMBERED.format(src='(' + split + ') s')}) n "
        "WHERE row_num = 1"
        if dedupe
        else f"SELECT * FROM ({split}) s"
    )
    return f"SELECT * EXCLUDE (sale_date) FROM ({body}) c"


HOUSING_CLEAN_SQL = _cleaned(True)

HOUSING_CLEAN_AS_WRITTEN_SQL = _cleaned(False)

HOUSING_NULL_PROFILE_SQL = (
    "SELECT column_name, CAST(null_count AS BIGINT) AS null_count FROM (UNPIVOT (SELECT "
    + ", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in _HOUSING_COLUMNS)
    + " FROM housing_sales) ON COLUMNS(*) INTO NAME column_name VALUE null_count)"
)

VACANCY_BY_CITY_SQL = f"""
SELECT property_split_city, sold_as_vacant, CAST(count(*) AS BIGINT) AS sales,
       CAST(sum(sale_price) AS BIGINT) AS total_price
FROM ({HOUSING_CLEAN_SQL}) c GROUP BY 1, 2
"""

OWNER_STATE_COUNTS_SQL = f"""
SELECT owner_split_state, CAST(count(*) AS BIGINT) AS sales
FROM (SELECT {_SPLIT_RIGHT.format(c='owner_address')} FROM housing_sales) s GROUP BY 1
"""

HOUSING_SALES_VALIDATION_SQL = f"""
WITH d AS ({_DONORS}),
f AS (SELECT h.*, d.donor FROM housing_sales h LEFT JOIN d ON h.parcel_id = d.parcel_id)
SELECT 'address_missing' AS rule,
       CAST(count(*) FILTER (WHERE property_address IS NULL) AS BIGINT) AS violations FROM f
UNION ALL
SELECT 'address_unfillable',
       CAST(count(*) FILTER (WHERE property_address IS NULL AND donor IS NULL) AS BIGINT) FROM f
UNION ALL
SELECT 'address_without_comma',
       CAST(count(*) FILTER (WHERE strpos(property_address, ',') = 0) AS BIGINT) FROM f
UNION ALL
SELECT 'owner_address_over_four_parts',
       CAST(count(*) FILTER (WHERE len(string_split_regex(owner_address, '[.,]')) > 4) AS BIGINT)
FROM f
UNION ALL
SELECT 'repeated_sale', CAST(count(*) AS BIGINT) FROM ({FIND_DUPLICATES_SQL}) r
"""

PARCEL_PRICE_CHANGES_SQL = f"""
WITH kept AS (
  SELECT * FROM ({FILL_FROM_PEERS_SQL}) f
  QUALIFY row_number() OVER (PARTITION BY property_address, sale_price, sale_date, legal_reference
                             ORDER BY unique_id) = 1
), p AS (
  SELECT unique_id, parcel_id, CAST(sale_date AS DATE) AS sale_date_converted, sale_price,
         lag(unique_id) OVER w AS previous_unique_id,
         CAST(lag(sale_date) OVER w AS DATE) AS previous_sale_date,
         lag(sale_price) OVER w AS previous_sale_price, row_number() OVER w AS n
  FROM kept WINDOW w AS (PARTITION BY parcel_id ORDER BY sale_date NULLS FIRST, unique_id NULLS FIRST)
)
SELECT unique_id, parcel_id, sale_date_converted, sale_price, previous_unique_id,
       previous_sale_date, previous_sale_price,
       CAST(sale_date_converted - previous_sale_date AS INTEGER) AS days_between,
       sale_price - previous_sale_price AS price_change,
       CAST(sale_price - previous_sale_price AS DOUBLE) / nullif(previous_sale_price, 0) * 100
         AS price_change_percentage
FROM p WHERE n > 1
"""
