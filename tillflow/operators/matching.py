"""Product matching by UPC.

The cascade runs on the *distinct* trimmed UPCs of the input, not on every
row: five left joins against per-key dimension lookups produce a small
``upc -> (prod_id, tier)`` map, and one join attaches it to the rows. The map
is as large as the number of distinct barcodes; it is broadcast after a size
check, so the big side is never shuffled for matching and a hot UPC that
holds a tenth of all rows costs nothing extra.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.upc import clean_upc, drop_last, last12, upc_int
from tillflow.session import bounded_broadcast


def upc_keys(products: DataFrame) -> DataFrame:
    """Derived lookup keys of every distinct dimension UPC."""
    u = clean_upc(F.col("upc"))
    return (
        products.select(u.alias("upc")).where(F.col("upc").isNotNull()).distinct()
        .select(
            "upc",
            drop_last(F.col("upc")).alias("drop_last"),
            last12(F.col("upc")).alias("last12"),
            last12(drop_last(F.col("upc"))).alias("drop_last_last12"),
            upc_int(F.col("upc")).alias("as_int"),
        )
    )


def _product_keys(products: DataFrame) -> DataFrame:
    u = clean_upc(F.col("upc"))
    return (
        products.select("prod_id", u.alias("u")).where(F.col("u").isNotNull())
        .select(
            "prod_id", "u",
            last12(drop_last(F.col("u"))).alias("k2"),
            last12(F.col("u")).alias("k3"),
            drop_last(F.col("u")).alias("k4"),
            upc_int(F.col("u")).alias("k5"),
        )
    )


def _lowest_per_key(keys: DataFrame, key: str, name: str) -> DataFrame:
    return (keys.where(F.col(key) != "").groupBy(F.col(key).alias(f"{name}_key"))
            .agg(F.min("prod_id").alias(name)))


def upc_match_map(upcs: DataFrame, products: DataFrame) -> DataFrame:
    """``(upc, prod_id, tier)`` for distinct trimmed UPCs in column ``upc``.

    Tier 1 is the exact UPC and keeps every product holding it. Tiers 2 to 5
    compare the last 12 characters of the UPC without its check digit, the
    last 12 characters, the integer form against the UPC without its check
    digit, and the two integer forms; a key held by several products resolves
    to the lowest ``prod_id``. The first tier to hit wins. UPCs that no tier
    resolves keep one row with NULL product and tier.
    """
    keys = _product_keys(products)
    exact = keys.select(F.col("u").alias("t1_key"), F.col("prod_id").alias("p1"))
    t2 = _lowest_per_key(keys, "k2", "p2")
    t3 = _lowest_per_key(keys, "k3", "p3")
    t4 = _lowest_per_key(keys, "k4", "p4")
    t5 = _lowest_per_key(keys, "k5", "p5")
    m = upcs.select("upc").withColumn("upc_as_int", upc_int(F.col("upc")))
    m = (
        m.join(exact, F.col("upc") == F.col("t1_key"), "left")
        .join(t2, F.col("upc") == F.col("p2_key"), "left")
        .join(t3, F.col("upc") == F.col("p3_key"), "left")
        .join(t4, F.col("upc_as_int") == F.col("p4_key"), "left")
        .join(t5, F.col("upc_as_int") == F.col("p5_key"), "left")
    )
    tier = (F.when(F.col("p1").isNotNull(), 1).when(F.col("p2").isNotNull(), 2)
            .when(F.col("p3").isNotNull(), 3).when(F.col("p4").isNotNull(), 4)
            .when(F.col("p5").isNotNull(), 5))
    return m.select(
        "upc",
        F.coalesce("p1", "p2", "p3", "p4", "p5").alias("prod_id"),
        tier.cast("int").alias("tier"),
    )


def match_upc_cascade(df: DataFrame, products: DataFrame, upc_col: str = "product_upc",
                      prod_col: str = "prod_id", tier_col: str = "tier") -> DataFrame:
    """Attach ``prod_id`` (0 when unmatched) and ``tier`` to every row.

    Rows multiply only where tier 1 finds several products with the UPC.
    """
    key = "_upc_key"
    rows = df.drop(prod_col, tier_col).withColumn(key, clean_upc(F.col(upc_col)))
    upcs = rows.select(F.col(key).alias("upc")).where(F.col("upc").isNotNull()).distinct()
    mapping = bounded_broadcast(upc_match_map(upcs, products)
                                .select(F.col("upc").alias(key), F.col("prod_id").alias("_m_prod"),
                                        F.col("tier").alias("_m_tier")))
    out = rows.join(mapping, key, "left")
    return (out.withColumn(prod_col, F.coalesce(F.col("_m_prod"), F.lit(0)).cast("bigint"))
            .withColumn(tier_col, F.col("_m_tier"))
            .drop(key, "_m_prod", "_m_tier"))


def match_lowest_product(df: DataFrame, products: DataFrame, upc_col: str = "product_upc") -> DataFrame:
    """Attach ``prod_id`` by the same keys to every row, once: the lowest where several match, 0 where none does."""
    rows = df.drop("prod_id").withColumn("_upc_key", clean_upc(F.col(upc_col)))
    upcs = rows.select(F.col("_upc_key").alias("upc")).where("upc is not null").distinct()
    lowest = upc_match_map(upcs, products).groupBy(F.col("upc").alias("_upc_key")).agg(F.min("prod_id").alias("prod_id"))
    return (rows.join(bounded_broadcast(lowest), "_upc_key", "left").drop("_upc_key")
            .withColumn("prod_id", F.coalesce("prod_id", F.lit(0)).cast("bigint")))


def match_upc_exact(df: DataFrame, products: DataFrame, upc_col: str = "product_upc") -> DataFrame:
    """Left join on exact trimmed UPC; a UPC held by several products gives
    one row per product, no match one row with NULL ``prod_id``."""
    rows = df.drop("prod_id").withColumn("_upc_key", clean_upc(F.col(upc_col)))
    dim = products.select(clean_upc(F.col("upc")).alias("_upc_key"), "prod_id")
    held = dim.join(rows.select("_upc_key").distinct(), "_upc_key", "left_semi")
    return rows.join(bounded_broadcast(held), "_upc_key", "left").drop("_upc_key")


def match_summary(matched: DataFrame, group_col: str = "file_key") -> DataFrame:
    """Per file: rows per tier, matched and unmatched counts, unmatched UPCs."""
    tier = F.col("tier")
    unmatched_upc = F.when(tier.isNull(), F.trim(F.col("product_upc")))
    return (
        matched.groupBy(group_col).agg(
            F.count(F.lit(1)).alias("total"),
            *[F.count_if(tier == i).alias(f"tier{i}") for i in range(1, 6)],
            F.count(tier).alias("matched"),
            F.count_if(tier.isNull()).alias("unmatched"),
            F.array_sort(F.collect_set(unmatched_upc)).alias("unmatched_upcs"),
        )
    )


def unmatched_upc_report(matched: DataFrame) -> DataFrame:
    """Every UPC that no tier resolves, with how often and when it appeared."""
    upc = clean_upc(F.col("product_upc"))
    return (
        matched.where(F.col("tier").isNull()).withColumn("upc", upc).where(F.col("upc").isNotNull())
        .groupBy("upc").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("file_key").alias("files"),
            F.min("loaded_at").alias("first_seen"),
            F.max("loaded_at").alias("last_seen"),
            F.min("product").alias("product"),
        )
    )


def vendor_of_key(file_key) -> "F.Column":
    """Vendor segment of a ``canonical/<vendor>/...`` file key."""
    return F.split_part(file_key, F.lit("/"), F.lit(2))


def match_rate_by_vendor_week(matched: DataFrame) -> DataFrame:
    """Share of rows whose product resolved, by vendor and staged week."""
    return (
        matched.groupBy(vendor_of_key(F.col("file_key")).alias("vendor"), "week_ending")
        .agg(F.count(F.lit(1)).alias("rows"), F.count("tier").alias("matched"))
        .withColumn("rate", F.col("matched") / F.col("rows"))
    )


def new_products(staged: DataFrame, products: DataFrame) -> DataFrame:
    """UPCs the dimension lacks exactly, each with its first staged row."""
    known = products.select(clean_upc(F.col("upc")).alias("upc")).where(F.col("upc").isNotNull())
    rows = staged.select(clean_upc(F.col("product_upc")).alias("upc"), "product", "file_key", "loaded_at") \
        .where(F.col("upc").isNotNull())
    fresh = rows.join(known.distinct(), "upc", "left_anti")
    first = F.min(F.struct("loaded_at", "file_key", "product"))
    return (
        fresh.groupBy("upc").agg(first.alias("first"), F.count(F.lit(1)).alias("rows"))
        .select("upc", F.col("first.product").alias("product"), F.col("first.file_key").alias("file_key"),
                F.col("first.loaded_at").alias("first_seen"), "rows")
    )


#: Least likeness of two descriptions, and how many products are suggested for a UPC.
LIKENESS = 0.5
SUGGESTIONS = 3


def description_words(text: Column) -> Column:
    """The distinct words of a description in upper case: runs of letters and digits."""
    return F.array_distinct(F.regexp_extract_all(F.upper(text), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)))


def _weighed_words(texts: DataFrame, key: str, weights: DataFrame, rarest: Column) -> DataFrame:
    """Per text its ``words`` with their weights, rarest first, and their ``total`` weight.

    A word that ``weights`` does not hold gets the weight ``rarest``.
    """
    word = F.struct((-F.coalesce("weight", rarest)).alias("order"), "word")
    return (texts.select(key, F.explode("words").alias("word")).join(weights, "word", "left")
            .groupBy(key).agg(F.array_sort(F.collect_list(word)).alias("words"))
            .withColumn("total", F.aggregate("words", F.lit(0.0), lambda a, w: a - w["order"])))


def _telling_words(least: float) -> Column:
    """The rarest words of a text, of which any text that is like it has at least one.

    What the words after them weigh together is less than two like texts share.
    """
    need = F.col("total") * (1 - least) + 1e-9
    step = lambda s, w: F.struct((s["before"] - w["order"]).alias("before"),
                                 F.when(s["before"] <= need, F.array_append(s["kept"], w["word"])).otherwise(s["kept"]).alias("kept"))
    return F.aggregate("words", F.struct(F.lit(0.0).alias("before"), F.array().cast("array<string>").alias("kept")), step, lambda s: s["kept"])


def product_suggestions(unmatched: DataFrame, products: DataFrame, least: float = LIKENESS, most: int = SUGGESTIONS) -> DataFrame:
    """Products whose names are most like the descriptions of UPCs that no key matched.

    ``unmatched`` has ``upc, product, rows``. Likeness is the weight of the words that
    two texts share by the weight of all their words; rare words weigh more. Only
    texts that share one of their rarest words are compared, which loses no pair of
    the least likeness. Texts with the same words are compared once, and of
    products with the same words only the lowest ids can be suggested.
    """
    words = lambda df, text: df.withColumn("key", F.array_sort(description_words(F.col(text)))).where(F.size("key") > 0)
    named = words(products.select("prod_id", "prod_name"), "prod_name")
    asked = words(unmatched.select("upc", "product", "rows"), "product")
    count = named.count()
    weights = (named.select(F.explode("key").alias("word")).groupBy("word").agg(F.count("*").alias("n"))
               .select("word", F.log((count + 1) / (F.col("n") + 1)).alias("weight")))
    rarest = F.lit(math.log(count + 1))
    sides = {}
    for side, texts in (("asked", asked), ("named", named)):
        weighed = _weighed_words(texts.select("key").distinct().withColumn("words", F.col("key")), "key", weights, rarest)
        sides[side] = weighed.select(F.struct(F.col("key"), F.col("total"), F.col("words")).alias(side), F.explode(_telling_words(least - 1e-6)).alias("word"))
    pairs = sides["asked"].join(sides["named"], "word").drop("word").distinct()
    shared = F.aggregate(F.filter("asked.words", lambda w: F.array_contains("named.key", w["word"])), F.lit(0.0), lambda a, w: a - w["order"])
    either = F.col("asked.total") + F.col("named.total") - shared
    like = (pairs.select(F.col("asked.key").alias("asked_key"), F.col("named.key").alias("key"),
                         F.when(either > 0, F.round(shared / either, 6)).otherwise(0.0).alias("similarity")).where(F.col("similarity") >= least))
    lowest = named.withColumn("at", F.row_number().over(Window.partitionBy("key").orderBy("prod_id"))).where(F.col("at") <= most).drop("at")
    best = Window.partitionBy("asked_key").orderBy(F.desc("similarity"), "prod_id")
    found = like.join(lowest, "key").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most).drop("key")
    return (asked.join(found, F.col("key") == F.col("asked_key"))
            .select("upc", "rank", "product", "rows", "prod_id", "prod_name", "similarity"))
