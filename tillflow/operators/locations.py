"""Store, market and geography resolution.

Lookups run on the distinct location keys of the input, which are few even
when rows are many; the resolved keys join back to the rows once, as a
broadcast after a size check. Both branches of the location rule are
equi-joins, so no nested-loop join is ever planned.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.config import MARKET, STORE_KEY_COLUMNS, VendorRules
from tillflow.functions.text import key_or_empty, norm_key, strip_ws
from tillflow.operators.matching import vendor_of_key
from tillflow.session import bounded_broadcast

LOCATION_KEY = ("store_code", "store", "store_name", "address")
PLACE_NAMES = ("city", "state", "county", "postal_code")
GEO_LOCATION_KEY = ("store_code", "store_name", "city_id", "state_id", "county_id", "address")


def join_null_safe(left: DataFrame, right: DataFrame, cols, how: str = "left") -> DataFrame:
    """Join on columns where NULL equals NULL, keeping the left columns.

    A broadcast mark on ``right`` is kept, so a bounded lookup stays a
    broadcast hash join.
    """
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in cols else F.col(c) for c in right.columns])
    cond = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_r_{c}")) for c in cols])
    return left.join(renamed, cond, how).drop(*[f"_r_{c}" for c in cols])


def known_locations(locations: DataFrame, cities: DataFrame, states: DataFrame,
                    counties: DataFrame) -> DataFrame:
    """Every location with its city, ZIP, state and county names, upper-trimmed."""
    return (
        locations.alias("l")
        .join(cities.alias("c"), F.col("l.city_id") == F.col("c.city_id"), "left")
        .join(states.alias("s"), F.col("l.state_id") == F.col("s.state_id"), "left")
        .join(counties.alias("k"), F.col("l.county_id") == F.col("k.county_id"), "left")
        .select(
            F.col("l.loc_id"), F.col("l.loc_type"),
            norm_key(F.col("l.loc_name")).alias("loc_name"),
            norm_key(F.col("l.store_code")).alias("store_code"),
            norm_key(F.col("l.address")).alias("address"),
            norm_key(F.col("c.city_name")).alias("city_name"),
            F.trim(F.col("c.postal_code")).alias("postal_code"),
            norm_key(F.col("s.state_name")).alias("state_name"),
            norm_key(F.col("k.county_name")).alias("county_name"),
        )
    )


def _lowest_id_by_name(dim: DataFrame, name: str, ident: str, alias: str) -> DataFrame:
    return (dim.where(F.col(name).isNotNull()).groupBy(norm_key(F.col(name)).alias(f"{alias}_name"))
            .agg(F.min(ident).alias(alias)))


def resolve_geography(df: DataFrame, cities: DataFrame, states: DataFrame,
                      counties: DataFrame) -> DataFrame:
    """Attach ``city_id``, ``state_id`` and ``county_id`` to every row.

    Names compare upper-trimmed. A city must also match the row's ZIP when the
    row has one; among candidates the lowest id wins, so one row stays one row.
    Each combination of names is resolved once.
    """
    city_by_name = _lowest_id_by_name(cities, "city_name", "city_id", "_cid_n")
    city_by_zip = (cities.where(F.col("city_name").isNotNull() & F.col("postal_code").isNotNull())
                   .groupBy(norm_key(F.col("city_name")).alias("_cid_z_name"),
                            F.trim(F.col("postal_code")).alias("_cid_z_zip"))
                   .agg(F.min("city_id").alias("_cid_z")))
    state_map = _lowest_id_by_name(states, "state_name", "state_id", "_sid")
    county_map = _lowest_id_by_name(counties, "county_name", "county_id", "_kid")
    keys = df.select(*PLACE_NAMES).distinct().withColumns({
        "_city_k": norm_key(F.col("city")), "_zip_k": F.trim(F.col("postal_code")),
        "_state_k": norm_key(F.col("state")), "_county_k": norm_key(F.col("county"))})
    city_id = F.when(F.col("postal_code").isNull(), F.col("_cid_n")).otherwise(F.col("_cid_z"))
    found = (
        keys.join(city_by_name, F.col("_city_k") == F.col("_cid_n_name"), "left")
        .join(city_by_zip, (F.col("_city_k") == F.col("_cid_z_name")) & (F.col("_zip_k") == F.col("_cid_z_zip")),
              "left")
        .join(state_map, F.col("_state_k") == F.col("_sid_name"), "left")
        .join(county_map, F.col("_county_k") == F.col("_kid_name"), "left")
        .select(*PLACE_NAMES, city_id.alias("city_id"), F.col("_sid").alias("state_id"), F.col("_kid").alias("county_id"))
    )
    return join_null_safe(df.drop("city_id", "state_id", "county_id"), bounded_broadcast(found), PLACE_NAMES)


def location_candidates(keys: DataFrame, locations: DataFrame) -> DataFrame:
    """Matching ``loc_id`` for each distinct ``(store_code, store, store_name, address)``.

    A location matches a store row by code, banner name and (when the row has
    one) address among type-1 locations, or a market row by name. Locations
    matching by both rules count once; keys without a match are absent.
    """
    locs = locations.select(
        "loc_id", "loc_type", F.col("store_code").alias("_l_code"),
        norm_key(F.col("loc_name")).alias("_l_name"), norm_key(F.col("address")).alias("_l_addr"))
    k = keys.select(*LOCATION_KEY).withColumn("_k_store", norm_key(F.col("store"))) \
        .withColumn("_k_addr", norm_key(F.col("address"))) \
        .withColumn("_k_market", norm_key(F.col("store_name")))
    by_store = k.join(
        locs.where(F.col("loc_type") == 1),
        (F.col("store_code") == F.col("_l_code")) & (F.col("_k_store") == F.col("_l_name"))
        & (F.col("address").isNull() | (F.col("_k_addr") == F.col("_l_addr"))),
        "inner").select(*LOCATION_KEY, "loc_id")
    by_market = k.where(F.col("store_name").isNotNull()).join(
        locs, F.col("_k_market") == F.col("_l_name"), "inner").select(*LOCATION_KEY, "loc_id")
    return by_store.unionByName(by_market).distinct()


def resolve_location(df: DataFrame, locations: DataFrame) -> DataFrame:
    """One row per row and matching location, or one row with NULL ``loc_id``."""
    keys = df.select(*LOCATION_KEY).distinct()
    cands = bounded_broadcast(location_candidates(keys, locations))
    return join_null_safe(df.drop("loc_id"), cands, list(LOCATION_KEY))


def resolve_lowest_location(df: DataFrame, locations: DataFrame) -> DataFrame:
    """Every row once, with its lowest matching ``loc_id`` and that location's ``loc_name``."""
    cands = location_candidates(df.select(*LOCATION_KEY).distinct(), locations)
    lowest = (cands.join(locations.select("loc_id", norm_key(F.col("loc_name")).alias("loc_name")), "loc_id")
              .groupBy(*LOCATION_KEY).agg(F.min(F.struct("loc_id", "loc_name")).alias("_l"))
              .select(*LOCATION_KEY, "_l.loc_id", "_l.loc_name"))
    return join_null_safe(df.drop("loc_id", "loc_name"), bounded_broadcast(lowest), list(LOCATION_KEY))


def resolve_location_by_geography(df: DataFrame, locations: DataFrame) -> DataFrame:
    """Earlier location rule over rows that carry geography ids.

    A location matches when the store code is equal and each of city, state,
    county and upper-trimmed address equals the location's wherever the row
    gives it, or when the market name equals the location name.
    """
    keys = df.select(*GEO_LOCATION_KEY).distinct()
    locs = locations.select(
        "loc_id", F.col("store_code").alias("_l_code"), F.col("city_id").alias("_l_city"),
        F.col("state_id").alias("_l_state"), F.col("county_id").alias("_l_county"),
        norm_key(F.col("address")).alias("_l_addr"), norm_key(F.col("loc_name")).alias("_l_name"))
    optional = [("city_id", "_l_city"), ("state_id", "_l_state"), ("county_id", "_l_county")]
    cond = F.col("store_code") == F.col("_l_code")
    for mine, theirs in optional:
        cond = cond & (F.col(mine).isNull() | (F.col(mine) == F.col(theirs)))
    cond = cond & (F.col("address").isNull() | (norm_key(F.col("address")) == F.col("_l_addr")))
    by_code = keys.join(locs, cond, "inner").select(*GEO_LOCATION_KEY, "loc_id")
    by_market = (keys.where(F.col("store_name").isNotNull())
                 .join(locs, norm_key(F.col("store_name")) == F.col("_l_name"), "inner")
                 .select(*GEO_LOCATION_KEY, "loc_id"))
    cands = bounded_broadcast(by_code.unionByName(by_market).distinct())
    return join_null_safe(df.drop("loc_id"), cands, list(GEO_LOCATION_KEY))


def keys_used(df: DataFrame) -> Column:
    """Space-separated tags of the location inputs a row carried."""
    tags = [
        ("STORE_CODE", F.col("store_code").isNotNull()),
        ("CITY+POSTAL", F.col("city_id").isNotNull() & F.col("postal_code").isNotNull()),
        ("CITY_ONLY", F.col("city_id").isNotNull() & F.col("postal_code").isNull()),
        ("STATE", F.col("state_id").isNotNull()),
        ("COUNTY", F.col("county_id").isNotNull()),
        ("ADDRESS", F.col("address").isNotNull()),
        ("STORE_NAME", F.col("store_name").isNotNull()),
    ]
    return F.concat_ws(" ", *[F.when(cond, F.lit(tag)) for tag, cond in tags])


def location_match_multiplicity(staged: DataFrame, locations: DataFrame) -> DataFrame:
    """Row groups whose location lookup returns more than one location."""
    group = ["file_key", *LOCATION_KEY]
    counts = staged.groupBy(*group).agg(F.count(F.lit(1)).alias("rows"))
    keys = staged.select(*LOCATION_KEY).distinct()
    multi = (location_candidates(keys, locations).groupBy(*LOCATION_KEY)
             .agg(F.count(F.lit(1)).alias("locations"), F.array_sort(F.collect_list("loc_id")).alias("loc_ids"))
             .where(F.col("locations") > 1))
    return join_null_safe(counts, multi, list(LOCATION_KEY), "inner") \
        .select("file_key", *LOCATION_KEY, "rows", "locations", "loc_ids")


# ---------------------------------------------------------------------------
# New stores


STORE_KEY = tuple(c for c, _ in STORE_KEY_COLUMNS)


def _store_vendors(rules: VendorRules) -> list[str]:
    return [r.vendor for r in rules if r.layout != MARKET]


def _mask_key(df: DataFrame, rules: VendorRules) -> DataFrame:
    """Normalise the store key columns, blanking those the vendor lacks."""
    masked = {}
    for col, canonical in STORE_KEY_COLUMNS:
        used = rules.by_vendor(F.col("vendor"), lambda r, c=canonical: r.has(c), default=False)
        masked[col] = F.when(used, key_or_empty(F.col(col))).otherwise(F.lit(""))
    return df.withColumns(masked)


def staged_store_keys(staged: DataFrame, rules: VendorRules) -> DataFrame:
    """Distinct normalised store keys per non-market vendor."""
    vendors = _store_vendors(rules)
    rows = (staged.select(vendor_of_key(F.col("file_key")).alias("vendor"), *STORE_KEY)
            .where(F.col("vendor").isin(vendors)))
    rows = _mask_key(rows, rules)
    any_used = reduce(lambda a, b: a | b, [F.col(c) != "" for c in STORE_KEY])
    return rows.where(any_used).distinct()


def known_store_keys(known: DataFrame, rules: VendorRules) -> DataFrame:
    """Known location keys, normalised per vendor on that vendor's columns.

    Each location is repeated once per configured store vendor (a number fixed
    by configuration) by an ``explode``, not a join.
    """
    vendors = _store_vendors(rules)
    rows = known.select(
        F.explode(F.array(*[F.lit(v) for v in vendors])).alias("vendor"),
        F.col("store_code"), F.col("loc_name").alias("store"), "address",
        F.col("city_name").alias("city"), F.col("county_name").alias("county"),
        F.col("state_name").alias("state"), "postal_code")
    return _mask_key(rows, rules).distinct()


def new_stores(staged: DataFrame, known: DataFrame, rules: VendorRules) -> DataFrame:
    """Normalised store keys that no known location has, per vendor."""
    return staged_store_keys(staged, rules).join(
        known_store_keys(known, rules), ["vendor", *STORE_KEY], "left_anti")


#: Values that make a store of its own; its ZIP belongs to the city.
PLACE_KEY = tuple(c for c in STORE_KEY if c != "postal_code")


def unplaced_stores(staged: DataFrame, known: DataFrame, rules: VendorRules) -> DataFrame:
    """Stores in canonical rows that no known location is, whatever their ZIP.

    One row per store with its normalised ``PLACE_KEY`` values and ``spelling``,
    the store code as the reports write it (the least text where they differ).
    """
    rows = (staged.select(vendor_of_key(F.col("file_key")).alias("vendor"), *STORE_KEY, strip_ws(F.col("store_code")).alias("spelling"))
            .where(F.col("vendor").isin(_store_vendors(rules))))
    rows = _mask_key(rows, rules).withColumn("spelling", F.when(F.col("store_code") != "", F.col("spelling")))
    named = rows.where(reduce(lambda a, b: a | b, [F.col(c) != "" for c in PLACE_KEY]))
    stores = named.groupBy("vendor", *PLACE_KEY).agg(F.min("spelling").alias("spelling"))
    fresh = stores.join(known_store_keys(known, rules).select("vendor", *PLACE_KEY).distinct(), ["vendor", *PLACE_KEY], "left_anti")
    return fresh.groupBy(*PLACE_KEY).agg(F.min("spelling").alias("spelling"))


def store_summary(staged: DataFrame, known: DataFrame, rules: VendorRules) -> DataFrame:
    """Per vendor: distinct store keys named, how many are known and new."""
    keys = staged_store_keys(staged, rules)
    flagged = keys.join(known_store_keys(known, rules).withColumn("_known", F.lit(True)),
                        ["vendor", *STORE_KEY], "left")
    return (flagged.groupBy("vendor").agg(
        F.count(F.lit(1)).alias("input_stores"),
        F.count("_known").alias("known_stores"))
        .withColumn("new_stores", F.col("input_stores") - F.col("known_stores"))
        .select("vendor", "input_stores", "known_stores", "new_stores"))
