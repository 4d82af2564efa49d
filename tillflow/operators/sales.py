"""Reports on weekly facts: growth in the same stores, distribution, market share, gaps and forecasts.

Every report first sums facts to the finest grain it needs, so a product or store
that holds much of the data costs no more than others in what follows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.text import norm_key
from tillflow.operators.locations import join_null_safe

STORE, PANEL_MARKET = 1, 2

#: A week is compared with the one 52 weeks before it.
YEAR_DAYS = 364

#: Shares of a new week in the smoothed level that the forecast chooses from; 1 repeats the last week.
SMOOTHING = (0.05, 0.1, 0.2, 0.3, 0.45, 0.6, 0.8, 1.0)
HORIZON = 4

#: Days of facts that say what a store sells, and products suggested to each store.
RANGE_DAYS = 91
VOIDS = 10


def placed_facts(facts: DataFrame, locations: DataFrame, loc_type: int, name: str) -> DataFrame:
    """Facts at locations of one type, with the location's upper-trimmed name."""
    named = locations.where(F.col("loc_type") == loc_type).select("loc_id", norm_key(F.col("loc_name")).alias(name))
    return facts.join(named, "loc_id")


def ratio(part: Column, whole: Column) -> Column:
    """``part / whole`` as a double, NULL where the whole is NULL or 0."""
    return F.when(whole != 0, part.cast("double") / whole.cast("double"))


def same_store_growth(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Each banner's weekly units and sales against last year's, over stores with facts in both weeks.

    The sums of every store and week go to that week and to the one a year later,
    where both meet by grouping, without joining the facts to themselves.
    """
    per_store = facts.groupBy("loc_id", F.col("trans_date").alias("week")).agg(F.sum("trans_qty").alias("u"), F.sum("total_sales").alias("s"))
    sums = F.struct("u", "s")
    shifted = per_store.select("loc_id", F.explode(F.array(
        F.struct("week", sums.alias("now"), F.lit(None).cast("struct<u:decimal(28,2),s:decimal(28,4)>").alias("before")),
        F.struct(F.date_add("week", YEAR_DAYS).alias("week"), F.lit(None).cast("struct<u:decimal(28,2),s:decimal(28,4)>").alias("now"), sums.alias("before")))).alias("x"))
    both = (shifted.groupBy("loc_id", "x.week").agg(F.max("x.now").alias("now"), F.max("x.before").alias("before"))
            .where("now is not null and before is not null"))
    total = lambda c, kind: F.sum(c).cast(kind)
    out = placed_facts(both, locations, STORE, "banner").groupBy("banner", "week").agg(
        F.count("*").alias("stores"), total("now.u", "decimal(28,2)").alias("units"), total("before.u", "decimal(28,2)").alias("units_last_year"),
        total("now.s", "decimal(28,4)").alias("sales"), total("before.s", "decimal(28,4)").alias("sales_last_year"))
    return out.withColumns({"unit_index": ratio(F.col("units"), F.col("units_last_year")), "sales_index": ratio(F.col("sales"), F.col("sales_last_year"))})


def product_distribution(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """The share of each banner's active stores that sell a product in a week, and units per selling store."""
    per_store = facts.groupBy("loc_id", F.col("trans_date").alias("week"), "prod_id").agg(
        F.sum("trans_qty").alias("units"), F.max(F.col("trans_qty") > 0).alias("active"))
    per_store = placed_facts(per_store, locations, STORE, "banner")
    active = (per_store.where("active").select("banner", "week", "loc_id").distinct()
              .groupBy("banner", "week").agg(F.count("*").alias("active_stores")))
    selling = (per_store.where("units > 0 and prod_id != 0").groupBy("banner", "prod_id", "week")
               .agg(F.count("*").alias("selling_stores"), F.sum("units").cast("decimal(28,2)").alias("units")))
    return selling.join(active, ["banner", "week"]).select(
        "banner", "prod_id", "week", "selling_stores", "active_stores", ratio(F.col("selling_stores"), F.col("active_stores")).alias("distribution"),
        "units", ratio(F.col("units"), F.col("selling_stores")).alias("units_per_store"))


def smoothed_level(history: Column) -> Column:
    """The level that exponential smoothing gives at the end of a series, at least 0.

    Each series takes the share from ``SMOOTHING`` that would have forecast its own
    past best, one week ahead.
    """
    def run(share: float) -> Column:
        start = F.struct(F.get(history, 0).alias("level"), F.lit(0.0).alias("error"))
        step = lambda s, x: F.struct((s["level"] + F.lit(share) * (x - s["level"])).alias("level"), (s["error"] + (x - s["level"]) * (x - s["level"])).alias("error"))
        return F.aggregate(history, start, step, lambda s: F.struct(s["error"].alias("error"), F.lit(share).alias("share"), s["level"].alias("level")))
    return F.greatest(F.array_min(F.array(*map(run, SMOOTHING)))["level"], F.lit(0.0))


def demand_forecast(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Weekly units of each banner and product: the last four weeks as forecast before them, and the four to come.

    Weeks end on the latest fact date and every seventh day before and after. A
    series starts with its first fact and has a number for every week since, 0
    where nothing was sold.
    """
    last = facts.agg(F.max("trans_date")).first()[0]
    age = F.floor(F.datediff(F.lit(last), "trans_date") / 7).cast("int")
    weekly = (placed_facts(facts.where("prod_id != 0"), locations, STORE, "banner").groupBy("banner", "prod_id", age.alias("age"))
              .agg(F.coalesce(F.sum("trans_qty"), F.lit(0)).cast("decimal(28,2)").alias("units")))
    series = (weekly.groupBy("banner", "prod_id").agg(F.map_from_entries(F.collect_list(F.struct("age", "units"))).alias("units"), F.max("age").alias("oldest"))
              .where(F.col("oldest") >= HORIZON))
    units_at = lambda a: F.coalesce(F.element_at("units", a), F.lit(0).cast("decimal(28,2)"))
    history = series.withColumn("history", F.transform(F.sequence("oldest", F.lit(0), F.lit(-1)), lambda a: units_at(a).cast("double")))
    levels = history.select("banner", "prod_id", "units", smoothed_level(F.slice("history", F.lit(1), F.size("history") - HORIZON)).alias("earlier"),
                            smoothed_level(F.col("history")).alias("latest"))
    known = [F.struct(F.lit(a).alias("age"), units_at(F.lit(a)).alias("actual"), F.col("earlier").alias("forecast")) for a in range(HORIZON)]
    ahead = [F.struct(F.lit(-a).alias("age"), F.lit(None).cast("decimal(28,2)").alias("actual"), F.col("latest").alias("forecast")) for a in range(1, HORIZON + 1)]
    return levels.select("banner", "prod_id", F.explode(F.array(*known, *ahead)).alias("x")).select(
        "banner", "prod_id", F.date_add(F.lit(last), F.col("x.age") * -7).alias("week"), F.col("x.actual").alias("units"), "x.forecast")


def brand_market_share(facts: DataFrame, locations: DataFrame, products: DataFrame, brands: DataFrame, spans: tuple[int, ...] = (4, 13, 52)) -> DataFrame:
    """Each brand's part of a panel market's sales over the latest weeks, and over the same weeks last year.

    Facts whose product is unknown or has no brand count as one group without a brand.
    """
    daily = placed_facts(facts.groupBy("loc_id", "prod_id", "trans_date").agg(F.sum("trans_qty").alias("u"), F.sum("total_sales").alias("s")),
                         locations, PANEL_MARKET, "market")
    by_brand = (daily.join(products.select("prod_id", "brand_id"), "prod_id", "left").groupBy("market", "brand_id", "trans_date")
                .agg(F.sum("u").alias("u"), F.sum("s").alias("s")))
    latest = by_brand.agg(F.max("trans_date").alias("latest"))
    days = F.datediff("latest", "trans_date")
    rows = by_brand.join(F.broadcast(latest)).select("*", days.alias("days"), F.explode(F.array(*map(F.lit, spans))).alias("weeks"))
    inside = lambda shift: (F.col("days") >= shift) & (F.col("days") < shift + F.col("weeks") * 7)
    total = lambda column, shift, kind: F.coalesce(F.sum(F.when(inside(shift), F.col(column))), F.lit(0)).cast(kind)
    sums = rows.where(inside(0) | inside(YEAR_DAYS)).groupBy("market", "brand_id", "weeks").agg(
        total("u", 0, "decimal(28,2)").alias("units"), total("s", 0, "decimal(28,4)").alias("sales"), total("s", YEAR_DAYS, "decimal(28,4)").alias("sales_last_year"))
    market = Window.partitionBy("market", "weeks")
    return sums.join(brands.select("brand_id", "brand_name"), "brand_id", "left").select(
        "market", "brand_id", "weeks", "brand_name", "units", "sales", "sales_last_year",
        ratio(F.col("sales"), F.sum("sales").over(market)).alias("share"), ratio(F.col("sales_last_year"), F.sum("sales_last_year").over(market)).alias("share_last_year"))


def distribution_voids(facts: DataFrame, locations: DataFrame, days: int = RANGE_DAYS, voids: int = VOIDS) -> DataFrame:
    """For each active store, the products it lacks that most stores of its banner and state sell.

    The products of a group of peers are ranked once. A store that sells k of them
    finds its first voids among the first k + ``voids`` ranks, so what it lacks follows
    from the ranks that it sells, without pairing stores with products.
    """
    last = facts.agg(F.max("trans_date")).first()[0]
    recent = facts.where((F.col("prod_id") != 0) & (F.col("trans_date") > F.date_sub(F.lit(last).cast("date"), days)))
    sold = recent.groupBy("loc_id", "prod_id").agg(F.sum("trans_qty").alias("units")).where("units > 0")
    sold = sold.join(locations.where(F.col("loc_type") == STORE).select("loc_id", norm_key(F.col("loc_name")).alias("banner"), "state_id"), "loc_id")
    group = ["banner", "state_id"]
    order = Window.partitionBy(*group).orderBy(F.desc("selling_stores"), F.desc("units"), "prod_id")
    ranked = (sold.groupBy(*group, "prod_id").agg(F.count("*").alias("selling_stores"), F.sum("units").alias("units"))
              .withColumn("place", F.row_number().over(order)))
    stores = (join_null_safe(sold.select(*group, "prod_id", "loc_id"), ranked.select(*group, "prod_id", "place"), [*group, "prod_id"])
              .groupBy(*group, "loc_id").agg(F.collect_list("place").alias("sells")))
    peers = stores.groupBy(*group).agg(F.count("*").alias("peer_stores"))
    lacks = F.slice(F.array_except(F.sequence(F.lit(1), F.size("sells") + voids), "sells"), 1, voids)
    leads = join_null_safe(stores.select(*group, "loc_id", F.posexplode(lacks).alias("at", "place")), ranked, [*group, "place"], "inner")
    return join_null_safe(leads, peers, group, "inner").select(
        "loc_id", (F.col("at") + 1).alias("rank"), "prod_id", "selling_stores", "peer_stores", ratio(F.col("units"), F.col("selling_stores")).alias("units_per_store"))
