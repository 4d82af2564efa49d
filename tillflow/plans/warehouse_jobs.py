"""Jobs over staged canonical rows, the dimensions and the fact table.

Each function takes a session and a data set folder and returns a lazy
DataFrame; nothing is collected except single scalars (largest ids) and the
vendor configuration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.config import WIDE, VendorRules
from tillflow.functions.dates import nearest_saturday
from tillflow.functions.text import pack_count as pack_count_of
from tillflow.functions.text import pouch_count as pouch_count_of
from tillflow.operators import audits, dimensions, locations, matching, warehouse
from tillflow.session import materialize
from tillflow.tables import Tables


def _rules(t: Tables) -> VendorRules:
    return VendorRules.from_df(t.vendor_rules)


def _known(t: Tables) -> DataFrame:
    return locations.known_locations(t.dim_location, t.dim_city, t.dim_state, t.dim_county)


def _transactions(t: Tables, staged: DataFrame | None = None) -> DataFrame:
    staged = t.staged_sales if staged is None else staged
    return warehouse.transactions_load(staged, t.dim_location, t.dim_city, t.dim_state, t.dim_county)


# --- scalar views -----------------------------------------------------------

def nearest_saturday_job(spark: SparkSession, folder: str) -> DataFrame:
    """Week-ending Saturday of every distinct staged transaction date."""
    days = (Tables(spark, folder).staged_sales.select(F.to_date("trans_date").alias("trans_date"))
            .where(F.col("trans_date").isNotNull()).distinct())
    return days.select("trans_date", nearest_saturday(F.col("trans_date")).alias("week_ending"))


def pouch_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pouch count text of every distinct staged product description."""
    p = Tables(spark, folder).staged_sales.select("product").where(F.col("product").isNotNull()).distinct()
    return p.select("product", pouch_count_of(F.col("product")).alias("pouch_cnt"))


def pack_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pack count text of every distinct staged product description."""
    p = Tables(spark, folder).staged_sales.select("product").where(F.col("product").isNotNull()).distinct()
    return p.select("product", pack_count_of(F.col("product")).alias("pack_cnt"))


# --- product matching -------------------------------------------------------

def upc_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fallback lookup keys of every distinct dimension UPC."""
    return matching.upc_keys(Tables(spark, folder).dim_product)


def match_upc_exact_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each staged row's product by exact trimmed UPC."""
    t = Tables(spark, folder)
    rows = t.staged_sales.select("file_key", "product_upc")
    return matching.match_upc_exact(rows, t.dim_product).select("file_key", "product_upc", "prod_id")


def _cascade(t: Tables, *extra: str) -> DataFrame:
    rows = t.staged_sales.select("file_key", "product_upc", *extra)
    return matching.match_upc_cascade(rows, t.dim_product)


def match_upc_cascade_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each staged row's product through the five UPC tiers (0 when unmatched)."""
    return _cascade(Tables(spark, folder)).select("file_key", "product_upc", "prod_id", "tier")


def match_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per canonical file: rows per UPC tier and the UPCs left unmatched."""
    return matching.match_summary(_cascade(Tables(spark, folder)))


def unmatched_upc_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every UPC no tier resolves, with counts and first and last arrival."""
    return matching.unmatched_upc_report(_cascade(Tables(spark, folder), "product", "loaded_at"))


def product_match_suggestions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Known products that every unmatched UPC might be, by likeness of their descriptions."""
    return matching.product_suggestions(materialize(unmatched_upc_report_job(spark, folder)), Tables(spark, folder).dim_product)


def match_rate_by_vendor_week_job(spark: SparkSession, folder: str) -> DataFrame:
    """Share of staged rows whose product resolved, by vendor and week."""
    return matching.match_rate_by_vendor_week(_cascade(Tables(spark, folder), "week_ending"))


def new_products_job(spark: SparkSession, folder: str) -> DataFrame:
    """Staged UPCs the product dimension lacks, with their first row."""
    t = Tables(spark, folder)
    return matching.new_products(t.staged_sales, t.dim_product)


# --- locations --------------------------------------------------------------

def known_locations_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every location with normalised city, ZIP, state and county names."""
    return _known(Tables(spark, folder))


def resolve_geography_job(spark: SparkSession, folder: str) -> DataFrame:
    """City, state and county ids of every staged row."""
    t = Tables(spark, folder)
    rows = t.staged_sales.select("file_key", "store_code", "city", "state", "county", "postal_code")
    return locations.resolve_geography(rows, t.dim_city, t.dim_state, t.dim_county)


def resolve_location_job(spark: SparkSession, folder: str) -> DataFrame:
    """Matching location ids of every staged row (several or NULL)."""
    t = Tables(spark, folder)
    rows = t.staged_sales.select("file_key", "store_code", "store", "store_name", "address")
    return locations.resolve_location(rows, t.dim_location)


def resolve_location_by_geography_job(spark: SparkSession, folder: str) -> DataFrame:
    """Location ids of staged rows under the code-and-geography rule."""
    t = Tables(spark, folder)
    rows = t.staged_sales.select("file_key", "store_code", "store_name", "address", "city", "state",
                                 "county", "postal_code")
    geo = locations.resolve_geography(rows, t.dim_city, t.dim_state, t.dim_county)
    return locations.resolve_location_by_geography(geo, t.dim_location).select(
        "file_key", "store_code", "store_name", "city_id", "state_id", "county_id", "address", "loc_id")


def match_provenance_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which location inputs each staged row carried."""
    t = Tables(spark, folder)
    rows = t.staged_sales.select("file_key", "store_code", "address", "store_name", "city", "state",
                                 "county", "postal_code")
    geo = locations.resolve_geography(rows, t.dim_city, t.dim_state, t.dim_county)
    return geo.select("file_key", "store_code", "address", "store_name", "city_id", "state_id", "county_id",
                      locations.keys_used(geo).alias("keys_used"))


def location_match_multiplicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Staged row groups whose location lookup returns several locations."""
    t = Tables(spark, folder)
    return locations.location_match_multiplicity(t.staged_sales, t.dim_location)


def new_stores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised store keys per vendor that no known location has."""
    t = Tables(spark, folder)
    return locations.new_stores(t.staged_sales, _known(t), _rules(t))


def store_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per vendor: distinct, known and new store keys."""
    t = Tables(spark, folder)
    return locations.store_summary(t.staged_sales, _known(t), _rules(t))


def _new_store_keys(t: Tables) -> DataFrame:
    return locations.new_stores(t.staged_sales, _known(t), _rules(t))


def upsert_names_job(spark: SparkSession, folder: str) -> DataFrame:
    """States and counties that new stores name and the dimensions lack."""
    t = Tables(spark, folder)
    return dimensions.upsert_names(_new_store_keys(t), t.dim_state, t.dim_county)


def upsert_cities_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cities that new stores name and the city dimension lacks."""
    t = Tables(spark, folder)
    return dimensions.upsert_cities(_new_store_keys(t), t.dim_city)


def store_discovery_job(spark: SparkSession, folder: str) -> DataFrame:
    """Location rows added for new stores, after their states, counties and cities."""
    t = Tables(spark, folder)
    keys = materialize(_new_store_keys(t))
    places = locations.unplaced_stores(t.staged_sales, _known(t), _rules(t))
    added = dimensions.store_discovery(keys, places, t.dim_location, t.dim_city, t.dim_state, t.dim_county)
    return added["locations"]


# --- warehouse loads ---------------------------------------------------------

def transactions_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Audit transactions of every staged row."""
    return _transactions(Tables(spark, folder))


def fact_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows the staged rows would append."""
    return warehouse.facts_from_transactions(_transactions(Tables(spark, folder)))


def weekly_store_product_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    """Units, sales and lines per location, product and week, from loaded
    facts plus the facts of the staged rows."""
    t = Tables(spark, folder)
    facts = t.fact_pos.select(*warehouse.FACT_COLUMNS).unionByName(
        warehouse.facts_from_transactions(_transactions(t)))
    return warehouse.weekly_store_product_sales(facts)


def recent_loaded_weeks_job(spark: SparkSession, folder: str) -> DataFrame:
    """The five latest fact dates already loaded for the wide-layout banner."""
    t = Tables(spark, folder)
    banners = [r.store_constant for r in _rules(t).with_layout(WIDE) if r.store_constant]
    if not banners:
        return spark.createDataFrame([], "rank int, trans_date date")
    return warehouse.recent_loaded_weeks(t.fact_pos, t.dim_location, banners[0])


# --- arrival audits -----------------------------------------------------------

def replayed_staged_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical files staged more than once."""
    return audits.replayed_staged_files(Tables(spark, folder).staged_sales)


def late_staged_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows loaded more than two weeks after their week, by vendor and week."""
    return audits.late_staged_rows(Tables(spark, folder).staged_sales)


# --- reference SQL --------------------------------------------------------------
# Plain SQL statements of what some of the jobs above return, over views named
# after the input tables. Tests run them in DuckDB and compare.

EXACT_UPC_MATCHES_SQL = """
SELECT s.file_key, s.product_upc, d.prod_id
FROM staged_sales s
LEFT JOIN (SELECT prod_id, trim(upc) AS u FROM dim_product WHERE trim(upc) <> '') d
  ON nullif(trim(s.product_upc), '') = d.u
"""

def _cascade_sql(extra: str = "") -> str:
    """The five-tier UPC cascade over staged rows, keeping ``extra`` staged columns."""
    return r"""
WITH d AS (SELECT prod_id, trim(upc) AS u FROM dim_product WHERE trim(upc) <> ''),
k AS (
  SELECT prod_id, u,
         right(left(u, length(u) - 1), 12) AS k2,
         right(u, 12) AS k3,
         left(u, length(u) - 1) AS k4,
         CASE WHEN regexp_matches(u, '^[0-9]*\.?[0-9]*$') AND regexp_matches(u, '[0-9]')
              THEN coalesce(nullif(ltrim(regexp_extract(u, '^([0-9]*)', 1), '0'), ''), '0')
              ELSE u END AS k5
  FROM d),
t2 AS (SELECT k2 AS k, min(prod_id) AS p FROM k WHERE k2 <> '' GROUP BY k2),
t3 AS (SELECT k3 AS k, min(prod_id) AS p FROM k WHERE k3 <> '' GROUP BY k3),
t4 AS (SELECT k4 AS k, min(prod_id) AS p FROM k WHERE k4 <> '' GROUP BY k4),
t5 AS (SELECT k5 AS k, min(prod_id) AS p FROM k WHERE k5 <> '' GROUP BY k5),
s AS (SELECT file_key, product_upc""" + extra + r""", nullif(trim(product_upc), '') AS i FROM staged_sales),
s2 AS (
  SELECT *, CASE WHEN regexp_matches(i, '^[0-9]*\.?[0-9]*$') AND regexp_matches(i, '[0-9]')
                 THEN coalesce(nullif(ltrim(regexp_extract(i, '^([0-9]*)', 1), '0'), ''), '0')
                 ELSE i END AS ii
  FROM s)
SELECT s2.file_key, s2.product_upc""" + extra.replace(", ", ", s2.") + r""",
       coalesce(k.prod_id, t2.p, t3.p, t4.p, t5.p, 0) AS prod_id,
       CASE WHEN k.prod_id IS NOT NULL THEN 1 WHEN t2.p IS NOT NULL THEN 2 WHEN t3.p IS NOT NULL THEN 3
            WHEN t4.p IS NOT NULL THEN 4 WHEN t5.p IS NOT NULL THEN 5 END AS tier
FROM s2
LEFT JOIN k ON s2.i = k.u
LEFT JOIN t2 ON s2.i = t2.k
LEFT JOIN t3 ON s2.i = t3.k
LEFT JOIN t4 ON s2.ii = t4.k
LEFT JOIN t5 ON s2.ii = t5.k
"""


CASCADE_UPC_MATCHES_SQL = _cascade_sql()

MATCH_SUMMARY_SQL = "WITH m AS (" + _cascade_sql() + """)
SELECT file_key, count(*) AS total,
       count(*) FILTER (WHERE tier = 1) AS tier1, count(*) FILTER (WHERE tier = 2) AS tier2,
       count(*) FILTER (WHERE tier = 3) AS tier3, count(*) FILTER (WHERE tier = 4) AS tier4,
       count(*) FILTER (WHERE tier = 5) AS tier5, count(tier) AS matched,
       count(*) FILTER (WHERE tier IS NULL) AS unmatched,
       coalesce(list_sort(array_agg(DISTINCT trim(product_upc))
                FILTER (WHERE tier IS NULL AND product_upc IS NOT NULL)), []) AS unmatched_upcs
FROM m GROUP BY file_key
"""

UNMATCHED_UPCS_SQL = "WITH m AS (" + _cascade_sql(", product, loaded_at") + """)
SELECT trim(product_upc) AS upc, count(*) AS rows, count(DISTINCT file_key) AS files,
       min(loaded_at) AS first_seen, max(loaded_at) AS last_seen, min(product) AS product
FROM m WHERE tier IS NULL AND trim(product_upc) <> ''
GROUP BY trim(product_upc)
"""

PRODUCT_SUGGESTIONS_SQL = "WITH u AS (" + UNMATCHED_UPCS_SQL + r"""),
p AS (SELECT prod_id, prod_name, list_distinct(regexp_extract_all(upper(prod_name), '[\p{L}\p{Nd}]+')) AS words FROM dim_product),
q AS (SELECT upc, product, rows, list_distinct(regexp_extract_all(upper(product), '[\p{L}\p{Nd}]+')) AS words FROM u),
size AS (SELECT count(*) AS n FROM p WHERE len(words) > 0),
held AS (SELECT word, count(*) AS n FROM (SELECT unnest(words) AS word FROM p) GROUP BY word),
pw AS (SELECT prod_id, word, ln((size.n + 1) / (held.n + 1)) AS w FROM (SELECT prod_id, unnest(words) AS word FROM p) JOIN held USING (word), size),
qw AS (SELECT upc, word, ln((size.n + 1) / (coalesce(held.n, 0) + 1)) AS w FROM (SELECT upc, unnest(words) AS word FROM q) LEFT JOIN held USING (word), size),
shared AS (SELECT upc, prod_id, sum(qw.w) AS s FROM qw JOIN pw USING (word) GROUP BY ALL),
scored AS (
  SELECT upc, prod_id, CASE WHEN a.t + b.t - s > 0 THEN round(s / (a.t + b.t - s), 6) ELSE 0 END AS similarity
  FROM shared JOIN (SELECT upc, sum(w) AS t FROM qw GROUP BY upc) a USING (upc) JOIN (SELECT prod_id, sum(w) AS t FROM pw GROUP BY prod_id) b USING (prod_id)),
best AS (SELECT *, row_number() OVER (PARTITION BY upc ORDER BY similarity DESC, prod_id) AS rank FROM scored WHERE similarity >= 0.5)
SELECT upc, rank::INTEGER AS rank, product, rows, prod_id, prod_name, similarity
FROM best JOIN q USING (upc) JOIN p USING (prod_id) WHERE rank <= 3
"""

MATCH_RATES_SQL = "WITH m AS (" + _cascade_sql(", week_ending") + """)
SELECT split_part(file_key, '/', 2) AS vendor, week_ending, count(*) AS rows, count(tier) AS matched,
       count(tier) / count(*) AS rate
FROM m GROUP BY split_part(file_key, '/', 2), week_ending
"""

NEW_PRODUCTS_SQL = """
WITH known AS (SELECT DISTINCT trim(upc) AS upc FROM dim_product WHERE trim(upc) <> ''),
r AS (SELECT trim(product_upc) AS upc, product, file_key, loaded_at FROM staged_sales
      WHERE trim(product_upc) <> '' AND trim(product_upc) NOT IN (SELECT upc FROM known)),
o AS (SELECT *, row_number() OVER (PARTITION BY upc ORDER BY loaded_at NULLS FIRST, file_key NULLS FIRST,
                                   product NULLS FIRST) AS rn,
             count(*) OVER (PARTITION BY upc) AS rows
      FROM r)
SELECT upc, product, file_key, loaded_at AS first_seen, rows FROM o WHERE rn = 1
"""

UPC_KEYS_SQL = r"""
SELECT u AS upc, left(u, length(u) - 1) AS drop_last, right(u, 12) AS last12,
       right(left(u, length(u) - 1), 12) AS drop_last_last12,
       CASE WHEN regexp_matches(u, '^[0-9]*\.?[0-9]*$') AND regexp_matches(u, '[0-9]')
            THEN coalesce(nullif(ltrim(regexp_extract(u, '^([0-9]*)', 1), '0'), ''), '0') ELSE u END AS as_int
FROM (SELECT DISTINCT trim(upc) AS u FROM dim_product WHERE trim(upc) <> '')
"""

KNOWN_LOCATIONS_SQL = """
SELECT l.loc_id, l.loc_type, upper(trim(l.loc_name)) AS loc_name, upper(trim(l.store_code)) AS store_code,
       upper(trim(l.address)) AS address, upper(trim(c.city_name)) AS city_name,
       trim(c.postal_code) AS postal_code, upper(trim(s.state_name)) AS state_name,
       upper(trim(k.county_name)) AS county_name
FROM dim_location l
LEFT JOIN dim_city c ON l.city_id = c.city_id
LEFT JOIN dim_state s ON l.state_id = s.state_id
LEFT JOIN dim_county k ON l.county_id = k.county_id
"""

GEOGRAPHY_IDS_SQL = """
SELECT s.file_key, s.store_code, s.city, s.state, s.county, s.postal_code,
  CASE WHEN s.postal_code IS NULL
       THEN (SELECT min(c.city_id) FROM dim_city c WHERE upper(trim(c.city_name)) = upper(trim(s.city)))
       ELSE (SELECT min(c.city_id) FROM dim_city c WHERE upper(trim(c.city_name)) = upper(trim(s.city))
             AND trim(c.postal_code) = trim(s.postal_code)) END AS city_id,
  (SELECT min(st.state_id) FROM dim_state st WHERE upper(trim(st.state_name)) = upper(trim(s.state))) AS state_id,
  (SELECT min(co.county_id) FROM dim_county co
    WHERE upper(trim(co.county_name)) = upper(trim(s.county))) AS county_id
FROM staged_sales s
"""

REPLAYED_FILES_SQL = """
WITH t AS (SELECT file_key, loaded_at, count(*) AS n FROM staged_sales GROUP BY file_key, loaded_at),
g AS (
  SELECT *, CASE WHEN lag(loaded_at) OVER w IS NULL OR loaded_at - lag(loaded_at) OVER w > INTERVAL 10 MINUTE
                 THEN 1 ELSE 0 END AS starts
  FROM t WINDOW w AS (PARTITION BY file_key ORDER BY loaded_at))
SELECT file_key, sum(starts)::BIGINT AS loads, sum(n)::BIGINT AS rows,
       min(loaded_at) AS first_load, max(loaded_at) AS last_load
FROM g GROUP BY file_key HAVING sum(starts) > 1
"""

LATE_ROWS_SQL = """
WITH r AS (
  SELECT split_part(file_key, '/', 2) AS vendor,
         CASE WHEN regexp_matches(trim(week_ending), '^[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?$')
              THEN try_cast(left(trim(week_ending), 10) AS DATE) END AS week,
         loaded_at
  FROM staged_sales)
SELECT vendor, week,
       count(*) FILTER (WHERE loaded_at > week + INTERVAL 15 DAY) AS late_rows,
       count(*) AS rows,
       max(date_diff('day', week::TIMESTAMP, loaded_at))::INTEGER AS max_delay_days
FROM r WHERE week IS NOT NULL
GROUP BY vendor, week
HAVING count(*) FILTER (WHERE loaded_at > week + INTERVAL 15 DAY) > 0
"""

WEEK_ENDINGS_SQL = """
SELECT d AS trans_date,
       d + CAST(CASE dayofweek(d) WHEN 6 THEN 0 WHEN 0 THEN -1 WHEN 1 THEN -2 WHEN 2 THEN -3
                                  WHEN 3 THEN 3 WHEN 4 THEN 2 ELSE 1 END AS INTEGER) AS week_ending
FROM (SELECT DISTINCT CAST(trans_date AS DATE) AS d FROM staged_sales WHERE trans_date IS NOT NULL)
"""

POUCH_COUNTS_SQL = r"""
SELECT product,
       CASE WHEN regexp_matches(upper(trim(product)), '([0-9]+)\s*(CT|COUNT)\b')
            THEN regexp_extract(upper(trim(product)), '([0-9]+)\s*(CT|COUNT)\b', 1) || ' COUNT' END AS pouch_cnt
FROM (SELECT DISTINCT product FROM staged_sales WHERE product IS NOT NULL)
"""

PACK_COUNTS_SQL = r"""
SELECT product,
       CASE WHEN regexp_matches(upper(trim(product)), '([0-9]+)\s*(PK|PCK|PACK)\b')
            THEN regexp_extract(upper(trim(product)), '([0-9]+)\s*(PK|PCK|PACK)\b', 1) || ' Pack'
            ELSE '1 Pack' END AS pack_cnt
FROM (SELECT DISTINCT product FROM staged_sales WHERE product IS NOT NULL)
"""

# Geography ids, location matches and tags of every staged row, as the audit
# transactions are built.
PROVENANCE_SQL = """
WITH g AS (
  SELECT s.*,
    CASE WHEN s.postal_code IS NULL
         THEN (SELECT min(c.city_id) FROM dim_city c WHERE upper(trim(c.city_name)) = upper(trim(s.city)))
         ELSE (SELECT min(c.city_id) FROM dim_city c WHERE upper(trim(c.city_name)) = upper(trim(s.city))
               AND trim(c.postal_code) = trim(s.postal_code)) END AS city_id,
    (SELECT min(st.state_id) FROM dim_state st WHERE upper(trim(st.state_name)) = upper(trim(s.state))) AS state_id,
    (SELECT min(co.county_id) FROM dim_county co
      WHERE upper(trim(co.county_name)) = upper(trim(s.county))) AS county_id
  FROM staged_sales s)
SELECT file_key, store_code, address, store_name, city_id, state_id, county_id,
  concat_ws(' ', CASE WHEN store_code IS NOT NULL THEN 'STORE_CODE' END,
                 CASE WHEN city_id IS NOT NULL AND postal_code IS NOT NULL THEN 'CITY+POSTAL' END,
                 CASE WHEN city_id IS NOT NULL AND postal_code IS NULL THEN 'CITY_ONLY' END,
                 CASE WHEN state_id IS NOT NULL THEN 'STATE' END,
                 CASE WHEN county_id IS NOT NULL THEN 'COUNTY' END,
                 CASE WHEN address IS NOT NULL THEN 'ADDRESS' END,
                 CASE WHEN store_name IS NOT NULL THEN 'STORE_NAME' END) AS keys_used
FROM g
"""

# Normalised store keys of staged rows and of known locations, per non-market
# vendor, on the key columns that vendor supplies.
_STORE_KEYS_SQL = """
WITH v AS (SELECT vendor, list_transform(columns, lambda c: c.canonical) AS canon
           FROM vendor_rules WHERE layout <> 'market'),
staged AS (
  SELECT v.vendor,
    CASE WHEN list_contains(canon, 'Store_Code') THEN coalesce(upper(trim(s.store_code)), '') ELSE '' END AS store_code,
    coalesce(upper(trim(s.store)), '') AS store,
    CASE WHEN list_contains(canon, 'Address') THEN coalesce(upper(trim(s.address)), '') ELSE '' END AS address,
    CASE WHEN list_contains(canon, 'City') THEN coalesce(upper(trim(s.city)), '') ELSE '' END AS city,
    CASE WHEN list_contains(canon, 'County') THEN coalesce(upper(trim(s.county)), '') ELSE '' END AS county,
    CASE WHEN list_contains(canon, 'State') THEN coalesce(upper(trim(s.state)), '') ELSE '' END AS state,
    CASE WHEN list_contains(canon, 'Postal_Code') THEN coalesce(upper(trim(s.postal_code)), '') ELSE ''
         END AS postal_code
  FROM staged_sales s JOIN v ON split_part(s.file_key, '/', 2) = v.vendor),
keys AS (SELECT DISTINCT * FROM staged
         WHERE store_code <> '' OR store <> '' OR address <> '' OR city <> '' OR county <> '' OR state <> ''
               OR postal_code <> ''),
loc AS (
  SELECT upper(trim(l.store_code)) AS store_code, upper(trim(l.loc_name)) AS store,
         upper(trim(l.address)) AS address, upper(trim(c.city_name)) AS city,
         upper(trim(k.county_name)) AS county, upper(trim(st.state_name)) AS state,
         trim(c.postal_code) AS postal_code
  FROM dim_location l LEFT JOIN dim_city c ON l.city_id = c.city_id
  LEFT JOIN dim_state st ON l.state_id = st.state_id LEFT JOIN dim_county k ON l.county_id = k.county_id),
known AS (
  SELECT DISTINCT v.vendor,
    CASE WHEN list_contains(canon, 'Store_Code') THEN coalesce(loc.store_code, '') ELSE '' END AS store_code,
    coalesce(loc.store, '') AS store,
    CASE WHEN list_contains(canon, 'Address') THEN coalesce(loc.address, '') ELSE '' END AS address,
    CASE WHEN list_contains(canon, 'City') THEN coalesce(loc.city, '') ELSE '' END AS city,
    CASE WHEN list_contains(canon, 'County') THEN coalesce(loc.county, '') ELSE '' END AS county,
    CASE WHEN list_contains(canon, 'State') THEN coalesce(loc.state, '') ELSE '' END AS state,
    CASE WHEN list_contains(canon, 'Postal_Code') THEN coalesce(loc.postal_code, '') ELSE '' END AS postal_code
  FROM loc, v),
fresh AS (SELECT * FROM keys EXCEPT SELECT * FROM known)
"""

NEW_STORES_SQL = _STORE_KEYS_SQL + "SELECT * FROM fresh"

STORE_SUMMARY_SQL = _STORE_KEYS_SQL + """
SELECT k.vendor, count(*) AS input_stores, count(*) - count(f.vendor) AS known_stores,
       count(f.vendor) AS new_stores
FROM keys k LEFT JOIN fresh f
  ON k.vendor = f.vendor AND k.store_code = f.store_code AND k.store = f.store AND k.address = f.address
 AND k.city = f.city AND k.county = f.county AND k.state = f.state AND k.postal_code = f.postal_code
GROUP BY k.vendor
"""

RECENT_WEEKS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY trans_date DESC) AS INTEGER) AS rank, trans_date
FROM (SELECT DISTINCT f.trans_date FROM fact_pos f JOIN dim_location l ON f.loc_id = l.loc_id
      WHERE upper(l.loc_name) = (SELECT upper(store_constant) FROM vendor_rules WHERE layout = 'wide')
        AND f.trans_date IS NOT NULL
      ORDER BY trans_date DESC LIMIT 5)
"""


# --- further audits ---------------------------------------------------------------

STAGED_LINE_COLUMNS = ["trans_date", "store_code", "store", "store_name", "address", "city", "county", "state",
                       "postal_code", "product", "product_upc", "prod_id", "sales", "eq_units", "week_ending"]


def duplicate_staged_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lines repeated exactly within one load of a canonical file (they load twice as facts)."""
    return audits.duplicate_staged_lines(Tables(spark, folder).staged_sales, STAGED_LINE_COLUMNS)


def missing_store_weeks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stores with facts in the four weeks before their banner's latest week but none in it."""
    t = Tables(spark, folder)
    return audits.missing_store_weeks(t.fact_pos, t.dim_location)

DUPLICATE_LINES_SQL = """
WITH st AS (SELECT DISTINCT file_key, loaded_at FROM staged_sales),
g AS (
  SELECT *, CASE WHEN lag(loaded_at) OVER w IS NULL OR loaded_at - lag(loaded_at) OVER w > INTERVAL 10 MINUTE
                 THEN 1 ELSE 0 END AS starts
  FROM st WINDOW w AS (PARTITION BY file_key ORDER BY loaded_at)),
n AS (SELECT file_key, loaded_at,
             sum(starts) OVER (PARTITION BY file_key ORDER BY loaded_at ROWS UNBOUNDED PRECEDING) AS load_no
      FROM g)
SELECT s.file_key, n.load_no, s.trans_date, s.store_code, s.store, s.store_name, s.address, s.city, s.county,
       s.state, s.postal_code, s.product, s.product_upc, s.prod_id, s.sales, s.eq_units, s.week_ending,
       count(*) AS copies
FROM staged_sales s JOIN n ON s.file_key = n.file_key AND s.loaded_at = n.loaded_at
GROUP BY ALL HAVING count(*) > 1
"""

MISSING_STORE_WEEKS_SQL = """
WITH w AS (SELECT DISTINCT loc_id, trans_date FROM fact_pos WHERE loc_id IS NOT NULL AND trans_date IS NOT NULL),
d AS (SELECT w.loc_id, w.trans_date, upper(l.loc_name) AS banner, l.store_code
      FROM w JOIN dim_location l ON w.loc_id = l.loc_id),
lt AS (SELECT banner, max(trans_date) AS latest_week FROM d GROUP BY banner),
r AS (SELECT d.*, lt.latest_week FROM d JOIN lt ON d.banner = lt.banner
      WHERE d.trans_date >= CAST(lt.latest_week - INTERVAL 28 DAY AS DATE))
SELECT banner, loc_id, store_code, latest_week, max(trans_date) AS last_seen, count(*) AS weeks_reported
FROM r GROUP BY banner, loc_id, store_code, latest_week HAVING max(trans_date) < latest_week
"""
