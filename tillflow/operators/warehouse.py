"""Loading staged canonical rows into audit transactions and weekly facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.dates import week_ending_date
from tillflow.operators.locations import keys_used, resolve_geography, resolve_location

FACT_COLUMNS = ("loc_id", "prod_id", "trans_date", "trans_qty", "total_sales")


def with_fact_values(rows: DataFrame) -> DataFrame:
    """Add ``trans_date``, ``trans_qty`` and ``total_sales`` as facts hold them.

    The date comes from the staged week ending (never the transaction date);
    measures become fixed decimals rounded half up, with out-of-range values
    NULL rather than failing the load.
    """
    return rows.withColumns({"trans_date": week_ending_date(F.col("week_ending")),
                             "trans_qty": F.col("eq_units").try_cast("decimal(18,2)"),
                             "total_sales": F.col("sales").try_cast("decimal(18,4)")})


def to_transactions(resolved: DataFrame) -> DataFrame:
    """The twelve audit columns of rows carrying geography and location ids."""
    return with_fact_values(resolved).select(
        F.col("loc_id").cast("bigint"), F.col("prod_id").cast("bigint"), "store_code",
        F.col("city_id").cast("bigint"), F.col("state_id").cast("bigint"),
        F.col("county_id").cast("bigint"), "address",
        "keys_used", "product_upc", "trans_date", "trans_qty", "total_sales",
    )


def transactions_load(staged: DataFrame, locations: DataFrame, cities: DataFrame,
                      states: DataFrame, counties: DataFrame) -> DataFrame:
    """Resolve staged rows to geography and location ids as audit transactions.

    Each staged row gives one transaction per matching location, or one with a
    NULL location.
    """
    geo = resolve_geography(staged, cities, states, counties)
    geo = geo.withColumn("keys_used", keys_used(geo))
    return to_transactions(resolve_location(geo, locations))


def facts_from_transactions(transactions: DataFrame) -> DataFrame:
    """Dated transactions that have a location or a product (product 0 counts)."""
    return (transactions
            .where(F.col("trans_date").isNotNull()
                   & (F.col("loc_id").isNotNull() | F.col("prod_id").isNotNull()))
            .select(*FACT_COLUMNS))


def weekly_store_product_sales(facts: DataFrame) -> DataFrame:
    """Units, sales and line count per location, product and week."""
    return facts.groupBy("loc_id", "prod_id", "trans_date").agg(
        F.sum("trans_qty").alias("units"),
        F.sum("total_sales").alias("sales"),
        F.count(F.lit(1)).alias("lines"),
    )


def recent_loaded_weeks(facts: DataFrame, locations: DataFrame, banner: str, k: int = 5) -> DataFrame:
    """The ``k`` latest distinct fact dates of one banner, rank 1 the latest.

    The banner filter shrinks the location side before the semi-join, and the
    distinct dates are a tiny aggregate before the top-k sort.
    """
    banner_locs = locations.where(F.upper(F.col("loc_name")) == F.upper(F.lit(banner))).select("loc_id")
    dates = (facts.where(F.col("trans_date").isNotNull()).join(banner_locs, "loc_id", "left_semi")
             .select("trans_date").distinct())
    top = dates.orderBy(F.col("trans_date").desc()).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("trans_date").desc())).cast("int").alias("rank"),
        "trans_date")

