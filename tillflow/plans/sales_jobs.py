"""Report jobs over the fact table, each with the same result stated as SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators import sales
from tillflow.tables import Tables


def same_store_growth_job(spark: SparkSession, folder: str) -> DataFrame:
    """Growth of each banner's weekly sales in stores that reported both this year and last."""
    t = Tables(spark, folder)
    return sales.same_store_growth(t.fact_pos, t.dim_location)


def product_distribution_job(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each banner's stores that sell a product each week."""
    t = Tables(spark, folder)
    return sales.product_distribution(t.fact_pos, t.dim_location)


def demand_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast units per banner, product and week, with a back-test on the latest four weeks."""
    t = Tables(spark, folder)
    return sales.demand_forecast(t.fact_pos, t.dim_location)


def brand_market_share_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each brand's share of every panel market's sales over the latest 4, 13 and 52 weeks."""
    t = Tables(spark, folder)
    return sales.brand_market_share(t.fact_pos, t.dim_location, t.dim_product, t.dim_brand)


def distribution_voids_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten products that each store lacks and most comparable stores sell."""
    t = Tables(spark, folder)
    return sales.distribution_voids(t.fact_pos, t.dim_location)


SAME_STORE_GROWTH_SQL = """
WITH stores AS (
    SELECT upper(trim(loc_name)) AS banner, loc_id, trans_date AS week, sum(trans_qty) AS u, sum(total_sales) AS s
    FROM fact_pos JOIN dim_location USING (loc_id) WHERE loc_type = 1 GROUP BY ALL),
sums AS (
    SELECT n.banner, n.week, count(*) AS stores, sum(n.u) AS units, sum(b.u) AS units_last_year, sum(n.s) AS sales, sum(b.s) AS sales_last_year
    FROM stores n JOIN stores b ON n.loc_id = b.loc_id AND b.week + 364 = n.week GROUP BY ALL)
SELECT *, units::DOUBLE / nullif(units_last_year, 0)::DOUBLE AS unit_index, sales::DOUBLE / nullif(sales_last_year, 0)::DOUBLE AS sales_index FROM sums
"""

PRODUCT_DISTRIBUTION_SQL = """
WITH placed AS (
    SELECT upper(trim(loc_name)) AS banner, loc_id, prod_id, trans_date AS week, trans_qty
    FROM fact_pos JOIN dim_location USING (loc_id) WHERE loc_type = 1),
active AS (SELECT banner, week, count(DISTINCT loc_id) AS active_stores FROM placed WHERE trans_qty > 0 GROUP BY ALL),
selling AS (
    SELECT banner, prod_id, week, loc_id, sum(trans_qty) AS units FROM placed WHERE prod_id <> 0 GROUP BY ALL HAVING sum(trans_qty) > 0)
SELECT banner, prod_id, week, count(*) AS selling_stores, any_value(active_stores) AS active_stores, count(*)::DOUBLE / any_value(active_stores) AS distribution,
       sum(units) AS units, sum(units)::DOUBLE / count(*) AS units_per_store
FROM selling JOIN active USING (banner, week) GROUP BY banner, prod_id, week
"""

BRAND_MARKET_SHARE_SQL = """
WITH placed AS (
    SELECT upper(trim(loc_name)) AS market, brand_id, trans_date, trans_qty, total_sales
    FROM fact_pos JOIN dim_location USING (loc_id) LEFT JOIN dim_product USING (prod_id) WHERE loc_type = 2),
spans AS (SELECT *, (SELECT max(trans_date) FROM placed) - trans_date AS days, unnest([4, 13, 52]) AS weeks FROM placed),
sums AS (
    SELECT market, brand_id, weeks,
           coalesce(sum(trans_qty) FILTER (days < weeks * 7), 0) AS units,
           coalesce(sum(total_sales) FILTER (days < weeks * 7), 0) AS sales,
           coalesce(sum(total_sales) FILTER (days >= 364 AND days < 364 + weeks * 7), 0) AS sales_last_year
    FROM spans WHERE days < weeks * 7 OR (days >= 364 AND days < 364 + weeks * 7) GROUP BY ALL)
SELECT s.*, brand_name, s.sales::DOUBLE / nullif(sum(s.sales) OVER m, 0)::DOUBLE AS share,
       s.sales_last_year::DOUBLE / nullif(sum(s.sales_last_year) OVER m, 0)::DOUBLE AS share_last_year
FROM sums s LEFT JOIN dim_brand USING (brand_id) WINDOW m AS (PARTITION BY market, weeks)
"""

DISTRIBUTION_VOIDS_SQL = """
WITH sold AS (
    SELECT loc_id, upper(trim(loc_name)) AS banner, state_id, prod_id, sum(trans_qty) AS units
    FROM fact_pos JOIN dim_location USING (loc_id)
    WHERE loc_type = 1 AND prod_id <> 0 AND trans_date > (SELECT max(trans_date) FROM fact_pos) - 91
    GROUP BY ALL HAVING sum(trans_qty) > 0),
stores AS (SELECT DISTINCT loc_id, banner, state_id FROM sold),
peers AS (SELECT banner, state_id, count(*) AS peer_stores FROM stores GROUP BY ALL),
range AS (SELECT banner, state_id, prod_id, count(*) AS selling_stores, sum(units) AS units FROM sold GROUP BY ALL),
voids AS (
    SELECT s.loc_id, r.*, row_number() OVER (PARTITION BY s.loc_id ORDER BY selling_stores DESC, units DESC, prod_id) AS rank
    FROM stores s JOIN range r ON s.banner = r.banner AND s.state_id IS NOT DISTINCT FROM r.state_id
    WHERE NOT EXISTS (SELECT 1 FROM sold o WHERE o.loc_id = s.loc_id AND o.prod_id = r.prod_id))
SELECT loc_id, rank::INTEGER AS rank, prod_id, selling_stores, peer_stores, units::DOUBLE / selling_stores AS units_per_store
FROM voids v JOIN peers p ON v.banner = p.banner AND v.state_id IS NOT DISTINCT FROM p.state_id
WHERE rank <= 10
"""
