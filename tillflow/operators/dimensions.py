"""Dimension upkeep: add the states, counties, cities, stores and products
that arriving reports name but the dimensions lack.

Every upsert is an anti-join against the current dimension followed by
distributed id assignment, so running it again adds nothing. Writers append
the materialised new rows; the rows are computed before the write because
they are read from the table they are appended to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.config import HOUSE_BRAND
from tillflow.functions.text import (norm_key, normalize_flavour, normalize_strength,
                                     pack_count, pouch_count, strip_ws)
from tillflow.operators.ids import assign_ids, max_id
from tillflow.operators.locations import PLACE_KEY


def _new_names(values: DataFrame, dim: DataFrame, name_col: str) -> DataFrame:
    existing = dim.select(F.upper(F.col(name_col)).alias("name")).where(F.col("name").isNotNull()).distinct()
    return values.where(F.col("name") != "").distinct().join(existing, "name", "left_anti")


def upsert_names(stores: DataFrame, states: DataFrame, counties: DataFrame) -> DataFrame:
    """States and counties named by new store keys that the dimensions lack.

    ``stores`` holds normalised new store keys (upper-trimmed, '' for none).
    Ids continue above each dimension's largest id.
    """
    new_states = _new_names(stores.select(F.col("state").alias("name")), states, "state_name")
    new_counties = _new_names(stores.select(F.col("county").alias("name")), counties, "county_name")
    s = assign_ids(new_states, "id", ["name"], max_id(states, "state_id")).select(
        F.lit("state").alias("kind"), "id", "name")
    c = assign_ids(new_counties, "id", ["name"], max_id(counties, "county_id")).select(
        F.lit("county").alias("kind"), "id", "name")
    return s.unionByName(c)


def upsert_cities(stores: DataFrame, cities: DataFrame) -> DataFrame:
    """Cities named by new store keys that the city dimension lacks.

    A city is new when no city has its name (the ZIP is not compared); it
    stores the smallest non-empty ZIP among its new store keys.
    """
    named = stores.select(F.col("city").alias("name"), F.when(F.col("postal_code") != "", F.col("postal_code"))
                          .alias("zip")).where(F.col("name") != "")
    existing = cities.select(F.upper(F.col("city_name")).alias("name")).where(F.col("name").isNotNull()).distinct()
    fresh = (named.join(existing, "name", "left_anti").groupBy("name")
             .agg(F.min("zip").alias("postal_code")))
    return assign_ids(fresh, "city_id", ["name"], max_id(cities, "city_id")).select(
        "city_id", F.col("name").alias("city_name"), "postal_code")


def _lowest_by_name(dim: DataFrame, name_col: str, id_col: str, alias: str) -> DataFrame:
    return (dim.where(F.col(name_col).isNotNull()).groupBy(F.upper(F.trim(F.col(name_col))).alias(f"{alias}_name"))
            .agg(F.min(id_col).alias(alias)))


def new_location_rows(places: DataFrame, cities: DataFrame, states: DataFrame, counties: DataFrame, start_id: int) -> DataFrame:
    """Location rows for stores without one, with ids above ``start_id``.

    ``places`` comes from ``locations.unplaced_stores``; ``cities``, ``states`` and
    ``counties`` already include the rows added for these stores.
    """
    blank = lambda c: F.when(F.col(c) != "", F.col(c))
    rows = (places
            .join(_lowest_by_name(cities, "city_name", "city_id", "_cid"), F.col("city") == F.col("_cid_name"), "left")
            .join(_lowest_by_name(states, "state_name", "state_id", "_sid"), F.col("state") == F.col("_sid_name"), "left")
            .join(_lowest_by_name(counties, "county_name", "county_id", "_kid"), F.col("county") == F.col("_kid_name"), "left"))
    numbered = assign_ids(rows, "loc_id", list(PLACE_KEY), start_id)
    return numbered.select("loc_id", F.lit(1).cast("int").alias("loc_type"), F.col("spelling").alias("store_code"), blank("store").alias("loc_name"),
                           blank("address").alias("address"), F.col("_cid").alias("city_id"), F.col("_sid").alias("state_id"), F.col("_kid").alias("county_id"))


def store_discovery(stores: DataFrame, places: DataFrame, locations: DataFrame, cities: DataFrame, states: DataFrame,
                    counties: DataFrame, last_location_id: int = 0) -> dict[str, DataFrame]:
    """All rows added for new stores: states, counties, cities, locations.

    ``stores`` are the new store keys, ZIP included, and ``places`` those of them
    that no known location is. Location ids start above ``last_location_id`` too,
    so an id that was given out and dropped since is not used again.
    """
    names = upsert_names(stores, states, counties)
    new_cities = upsert_cities(stores, cities)
    all_states = states.select("state_id", "state_name").unionByName(
        names.where(F.col("kind") == "state").select(F.col("id").alias("state_id"), F.col("name").alias("state_name")))
    all_counties = counties.select("county_id", "county_name").unionByName(
        names.where(F.col("kind") == "county").select(F.col("id").alias("county_id"),
                                                      F.col("name").alias("county_name")))
    all_cities = cities.select("city_id", "city_name", "postal_code").unionByName(new_cities)
    start = max(max_id(locations, "loc_id"), last_location_id)
    return {"names": names, "cities": new_cities, "locations": new_location_rows(places, all_cities, all_states, all_counties, start)}


# ---------------------------------------------------------------------------
# Products


def house_brand_id(brands: DataFrame, house_brand: str = HOUSE_BRAND) -> int | None:
    """Id of the house brand, whose products are never added from reports."""
    value = brands.where(norm_key(F.col("brand_name")) == house_brand.strip().upper()) \
        .agg(F.min("brand_id")).first()[0]
    return int(value) if value is not None else None


def resolve_brand(names: DataFrame, brands: DataFrame, house_id: int | None) -> DataFrame:
    """Brand id (lowest on ties, else NULL) and house flag per distinct brand text."""
    lookup = (brands.groupBy(norm_key(F.col("brand_name")).alias("_bkey"))
              .agg(F.min("brand_id").alias("brand_id")))
    out = (names.select(F.col("brand")).where(F.col("brand").isNotNull()).distinct()
           .withColumn("_bkey", norm_key(F.col("brand")))
           .join(lookup, "_bkey", "left").drop("_bkey"))
    is_house = F.lit(False) if house_id is None else F.coalesce(F.col("brand_id") == F.lit(house_id), F.lit(False))
    return out.withColumn("is_house", is_house)


def discover_products(rows: DataFrame, products: DataFrame, brands: DataFrame,
                      start_id: int | None = None, seen_upcs: DataFrame | None = None,
                      house_brand: str = HOUSE_BRAND) -> DataFrame:
    """Products first seen in market report rows, with the UPCs left out.

    ``rows`` has ``upc, description, brand, flavor, strength`` plus the order
    columns ``first_time, file_id, row_no`` (arrival time of the file, its id
    and the row number). One row per new UPC from its first row; UPCs in
    ``seen_upcs`` (decided by an earlier batch) are not new. A UPC whose
    first row is of the house brand keeps a NULL ``prod_id`` and is not
    added. Ids continue above ``start_id`` (default: the dimension's largest)
    in order of first arrival, so a stream numbers exactly like a batch.
    """
    known = products.select(strip_ws(F.col("upc")).alias("upc")).where(F.col("upc") != "").distinct()
    cand = rows.withColumn("upc", strip_ws(F.col("upc"))).where(F.col("upc") != "") \
        .join(known, "upc", "left_anti")
    if seen_upcs is not None:
        cand = cand.join(seen_upcs.select("upc").distinct(), "upc", "left_anti")
    first = F.min(F.struct("file_id", "row_no", "description", "brand", "flavor", "strength"))
    arrival = F.min(F.struct("first_time", "file_id", "row_no"))
    per_upc = cand.groupBy("upc").agg(first.alias("f"), arrival.alias("a"))
    house = house_brand_id(brands, house_brand)
    brand_ids = resolve_brand(per_upc.select(F.col("f.brand").alias("brand")), brands, house)
    per_upc = per_upc.join(brand_ids, F.col("f.brand") == F.col("brand"), "left")
    shaped = per_upc.select(
        "upc",
        strip_ws(F.col("f.description")).alias("prod_name"),
        "brand_id",
        normalize_flavour(F.col("f.flavor")).alias("flavour"),
        F.when(F.col("f.strength").isNotNull(), normalize_strength(F.col("f.strength"))).alias("strength"),
        pack_count(F.col("f.description")).alias("pack_cnt"),
        F.when(F.col("f.description").isNotNull(), pouch_count(F.col("f.description"))).alias("pouch_cnt"),
        F.coalesce(F.col("is_house"), F.lit(False)).alias("_house"),
        F.col("a.first_time").alias("_t"), F.col("a.file_id").alias("_f"), F.col("a.row_no").alias("_r"))
    start = max_id(products, "prod_id") if start_id is None else start_id
    numbered = assign_ids(shaped.where(~F.col("_house")), "prod_id", ["_t", "_f", "_r", "upc"], start)
    dropped = shaped.where(F.col("_house")).withColumn("prod_id", F.lit(None).cast("bigint"))
    cols = ["prod_id", "upc", "prod_name", F.col("brand_id").cast("bigint").alias("brand_id"), "flavour",
            "strength", "pack_cnt", "pouch_cnt"]
    return numbered.select(*cols).unionByName(dropped.select(*cols))
