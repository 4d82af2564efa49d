"""The landed-report transform as one lazy plan over a batch of files.

``ReportBatch`` wires the steps for any set of landed files: expand archives,
read grids, find headers, clean, conform the three layouts, verdict each
file, add new products from market reports, match products and stamp weeks.
Every stage is a DataFrame attribute. What is known per file (column
positions, verdict, week) is broadcast after a size check, so the many rows
stay where they were decoded. The stages many others branch from
(decoded members, grid, cleaned body, verdicts) are checkpointed to the
shared checkpoint folder: each is computed once, a lost executor never
forces a re-decode, and later plans stay small. The batch job and the
streaming job both use this class, so they compute the same rows.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.config import (DAILY, HOUSE_BRAND, LONG_LAYOUTS, MARKET, MARKET_BRAND_HEADER, MARKET_FLAVOR_HEADER,
                             MARKET_STRENGTH_HEADER, WIDE, VendorRules)
from tillflow.functions.dates import date_text, parse_period
from tillflow.functions.text import normalize_zip, plain_number, strip_ws
from tillflow.functions.upc import clean_upc
from tillflow.operators import conform, matching
from tillflow.operators.dimensions import discover_products
from tillflow.operators.warehouse import recent_loaded_weeks
from tillflow.sources.files import decode_files, grid_of, members_of
from tillflow.session import bounded_broadcast, materialize, release_lookups, spread
from tillflow.sources.paths import path_metadata

CANONICAL_SCHEMA = (
    ("file_id", "string"), ("trans_date", "timestamp"), ("store_code", "string"), ("store", "string"),
    ("store_name", "string"), ("address", "string"), ("city", "string"), ("county", "string"),
    ("state", "string"), ("postal_code", "string"), ("product", "string"), ("product_upc", "string"),
    ("prod_id", "bigint"), ("sales", "double"), ("eq_units", "double"), ("week_ending", "string"),
)


class ReportBatch:
    """All stages of transforming one batch of landed report files.

    ``files`` has ``path, modification_time, content``. ``products`` is the
    product dimension as given; market rows also match the products this
    batch discovers (``extra_products`` adds those found by earlier batches
    of a stream). ``facts`` and ``locations`` tell which wide-report weeks
    are already loaded.
    """

    def __init__(self, files: DataFrame, rules: VendorRules, products: DataFrame, brands: DataFrame,
                 locations: DataFrame, facts: DataFrame, extra_products: DataFrame | None = None,
                 next_product_id: int | None = None, seen_upcs: DataFrame | None = None,
                 house_brand: str = HOUSE_BRAND, materialize: bool = True):
        self.files = files
        self.rules = rules
        self.products = products
        self.brands = brands
        self.locations = locations
        self.facts = facts
        self.extra_products = extra_products
        self.next_product_id = next_product_id
        self.seen_upcs = seen_upcs
        self.house_brand = house_brand
        self._materialize = materialize
        self._cached: list[DataFrame] = []

    def _keep(self, df: DataFrame) -> DataFrame:
        """Checkpoint a stage that is costly to recompute (decoded bytes)."""
        return materialize(df) if self._materialize else df

    def _cache(self, df: DataFrame) -> DataFrame:
        """Cache a stage many others read; it is cheap to recompute if lost."""
        if not self._materialize:
            return df
        cached = df.persist(StorageLevel.MEMORY_AND_DISK)
        self._cached.append(cached)
        return cached

    # --- decoding -------------------------------------------------------------

    @cached_property
    def metadata(self) -> DataFrame:
        return path_metadata(self.files.select("path", "modification_time"))

    @cached_property
    def decoded(self) -> DataFrame:
        """Members of every file, and grid rows of configured vendors' files, decoded once."""
        vendor = path_metadata(spread(self.files.select("path", "content"), "path"))
        configured = self.rules.layout_of(F.col("vendor")).isNotNull()
        return self._keep(decode_files(vendor, parse=configured))

    @cached_property
    def members(self) -> DataFrame:
        """Every landed file or archive member with ``file_id``, vendor and layout."""
        meta = self.metadata.select("path", "vendor", "batch_ts", "file_name", "modification_time")
        meta = meta.withColumn("layout", self.rules.layout_of(F.col("vendor")))
        return members_of(self.decoded).join(meta, "path")

    @cached_property
    def grid(self) -> DataFrame:
        """Grid rows of readable members of configured vendors."""
        return grid_of(self.decoded)

    @cached_property
    def headers(self) -> DataFrame:
        return conform.detect_header(self.grid)

    @cached_property
    def body(self) -> DataFrame:
        """Rows below the header, with the file's vendor and layout."""
        rows = conform.promote_header(self.grid, self.headers)
        files = bounded_broadcast(self.members.select("file_id", "vendor", "layout", "modification_time"))
        return self._cache(rows.join(files, "file_id"))

    @cached_property
    def positions(self) -> DataFrame:
        """Per long-layout file: anchor and configured column positions."""
        files = (self.body.where(F.col("layout").isin(*LONG_LAYOUTS))
                 .select("file_id", "vendor", "header").dropDuplicates(["file_id"]))
        return bounded_broadcast(conform.file_positions(files, self.rules))

    @cached_property
    def long_rows(self) -> DataFrame:
        """Daily and market data rows after dropping empty and total lines."""
        return conform.drop_summary_rows(self.body.where(F.col("layout").isin(*LONG_LAYOUTS)), self.positions)

    @cached_property
    def weeks(self) -> DataFrame:
        return conform.unpivot_weeks(self.body.where(F.col("layout") == WIDE))

    @cached_property
    def long_conformed(self) -> DataFrame:
        matched = self.positions.where(F.col("columns_matched"))
        return self._cache(conform.conform_long(self.long_rows, matched))

    @cached_property
    def wide_conformed(self) -> DataFrame:
        return conform.conform_wide(self.weeks, self.rules)

    # --- verdicts ---------------------------------------------------------------

    @cached_property
    def verdicts(self) -> DataFrame:
        """One verdict per file: the first rejection reason, or ``accepted``."""
        m = self.members.select("file_id", "vendor", "layout", "name", "error")
        name = F.lower(F.col("name"))
        readable = name.endswith(".csv") | name.endswith(".xlsx")
        headers = self.headers.select("file_id", F.col("error").alias("header_error"), "header_row")
        cleaned = (self.long_rows.select("file_id").unionByName(self.body.where(F.col("layout") == WIDE)
                                                              .select("file_id"))
                   .groupBy("file_id").agg(F.count(F.lit(1)).alias("clean_rows")))
        matched_long = self.positions.select("file_id", F.col("columns_matched").alias("matched"))
        matched_wide = (self.body.where(F.col("layout") == WIDE).select("file_id", "vendor")
                        .dropDuplicates(["file_id"])
                        .select("file_id", conform.columns_matched_wide(self.rules).alias("matched")))
        bad_long = self.long_conformed.select(
            "file_id", (F.col("c_trans_date").isNotNull() & parse_period(F.col("c_trans_date")).isNull())
            .alias("bad"))
        bad_wide = self.wide_conformed.select(
            "file_id", (F.col("c_trans_date").isNotNull() & parse_period(F.col("c_trans_date")).isNull())
            .alias("bad"))
        bad = bad_long.unionByName(bad_wide).groupBy("file_id").agg(F.max("bad").alias("bad_date"))
        j = (m.join(headers, "file_id", "left").join(cleaned, "file_id", "left")
             .join(matched_long.unionByName(matched_wide), "file_id", "left").join(bad, "file_id", "left"))
        verdict = (
            F.when(F.col("layout").isNull(), "no_vendor_config")
            .when(F.col("error").isNotNull(), F.col("error"))
            .when(~readable, "unsupported_type")
            .when(F.col("header_row").isNull(), F.coalesce(F.col("header_error"), F.lit("header_not_found")))
            .when(F.coalesce(F.col("clean_rows"), F.lit(0)) == 0, "empty_after_clean")
            .when(~F.coalesce(F.col("matched"), F.lit(False)), "no_columns_matched")
            .when(F.coalesce(F.col("bad_date"), F.lit(False)), "bad_date")
            .otherwise("accepted")
        )
        return self._cache(j.select("file_id", "vendor", verdict.alias("verdict")))

    @cached_property
    def accepted(self) -> DataFrame:
        return bounded_broadcast(self.verdicts.where(F.col("verdict") == "accepted").select("file_id"))

    # --- product discovery --------------------------------------------------------

    @cached_property
    def market_attribute_rows(self) -> DataFrame:
        """UPC, description, brand, flavour and strength cells of market rows."""
        rows = self.long_conformed.where(F.col("layout") == MARKET)

        def by_name(header_name):
            return conform.cell_at(F.col("cells"), conform.header_index(F.col("header"), header_name))

        return rows.select(
            "file_id", "row_no", F.col("modification_time").alias("first_time"),
            F.col("c_product_upc").alias("upc"),
            F.col("c_product").alias("description"),
            by_name(MARKET_BRAND_HEADER).alias("brand"),
            by_name(MARKET_FLAVOR_HEADER).alias("flavor"),
            by_name(MARKET_STRENGTH_HEADER).alias("strength"),
        )

    @cached_property
    def known_products(self) -> DataFrame:
        base = self.products.select("prod_id", "upc")
        if self.extra_products is not None:
            base = base.unionByName(self.extra_products.select("prod_id", "upc"))
        return base

    @cached_property
    def product_candidates(self) -> DataFrame:
        """Every UPC first seen in this batch's market reports; house-brand
        ones keep a NULL ``prod_id`` and are not added."""
        return discover_products(self.market_attribute_rows, self.known_products, self.brands,
                                 start_id=self.next_product_id, seen_upcs=self.seen_upcs,
                                 house_brand=self.house_brand)

    @cached_property
    def discovered_products(self) -> DataFrame:
        """Products to add to the dimension from this batch's market reports."""
        return self.product_candidates.where(F.col("prod_id").isNotNull())

    # --- completeness -----------------------------------------------------------------

    @cached_property
    def completeness(self) -> DataFrame:
        """Per accepted file: its lines, those whose product no key matches, and whether that holds it back."""
        upcs = ["file_id", "layout", "c_product_upc"]
        wide = conform.wide_lines(self.body.where(F.col("layout") == WIDE)).withColumns({"week_label": F.lit(None), "sale": F.lit(None)})
        store_lines = (self.long_conformed.where(F.col("layout") == DAILY).select(*upcs)
                       .unionByName(conform.conform_wide(wide, self.rules).withColumn("layout", F.lit(WIDE)).select(*upcs)))
        market_lines = self.long_conformed.where(F.col("layout") == MARKET).select(*upcs)
        all_products = self.known_products.unionByName(self.discovered_products.select("prod_id", "upc"))
        matched = (matching.match_lowest_product(store_lines, self.products, "c_product_upc")
                   .unionByName(matching.match_lowest_product(market_lines, all_products, "c_product_upc")))
        unmatched = F.col("prod_id") == 0
        per_file = matched.groupBy("file_id").agg(
            F.count(F.lit(1)).alias("lines"), F.count_if(unmatched).alias("unmatched_lines"),
            F.array_sort(F.collect_set(F.when(unmatched, clean_upc(F.col("c_product_upc"))))).alias("unmatched_upcs"))
        return (self.verdicts.where(F.col("verdict") == "accepted").join(per_file, "file_id")
                .select("file_id", "vendor", "lines", "unmatched_lines", "unmatched_upcs", (F.col("unmatched_lines") > 0).alias("held")))

    # --- canonical rows -------------------------------------------------------------

    def _accepted_only(self, df: DataFrame) -> DataFrame:
        return df.join(self.accepted, "file_id", "left_semi")

    @cached_property
    def file_weeks(self) -> DataFrame:
        return bounded_broadcast(conform.stamp_file_week(self.long_conformed))

    def _long_rows(self, layout: str, products: DataFrame | None) -> DataFrame:
        rows = self._accepted_only(self.long_conformed.where(F.col("layout") == layout))
        rows = rows.join(self.file_weeks.select("file_id", "week_ending"), "file_id", "left")
        sales = F.when(F.col("_has_sales"), plain_number(F.col("c_sales")))
        units_given = F.when(F.col("_has_units"), plain_number(F.col("c_eq_units")))
        price = self.rules.by_vendor(F.col("vendor"), lambda r: r.unit_price)
        derived = F.bround(plain_number(F.col("c_sales")) / price, 0)
        rows = (rows
                .withColumn("_has_sales", self.rules.by_vendor(F.col("vendor"), lambda r: r.has("Sales"), False))
                .withColumn("_has_units", self.rules.by_vendor(F.col("vendor"), lambda r: r.has("EQ_Units"), False)))
        store = (self.rules.by_vendor(F.col("vendor"), lambda r: r.store_constant)
                 if layout != MARKET else F.lit(None).cast("string"))
        out = rows.select(
            "file_id",
            F.to_timestamp(parse_period(F.col("c_trans_date"))).alias("trans_date"),
            F.col("c_store_code").alias("store_code"),
            store.alias("store"),
            F.col("c_store_name").alias("store_name"),
            F.col("c_address").alias("address"), F.col("c_city").alias("city"),
            F.col("c_county").alias("county"), F.col("c_state").alias("state"),
            normalize_zip(F.col("c_postal_code")).alias("postal_code"),
            F.col("c_product").alias("product"),
            strip_ws(F.col("c_product_upc")).alias("product_upc"),
            sales.alias("sales"),
            F.when(price.isNotNull(), derived).otherwise(units_given).cast("double").alias("eq_units"),
            date_text(F.col("week_ending")).alias("week_ending"),
        )
        return out if products is None else matching.match_upc_cascade(out, products)

    @cached_property
    def daily_rows(self) -> DataFrame:
        """Canonical rows of accepted daily reports."""
        return _canonical(self._long_rows(DAILY, self.products))

    @cached_property
    def market_rows(self) -> DataFrame:
        """Canonical rows of accepted market reports, matching new products too."""
        products = self.known_products.unionByName(self.discovered_products.select("prod_id", "upc"))
        return _canonical(self._long_rows(MARKET, products))

    @cached_property
    def latest_weeks(self) -> DataFrame:
        return conform.keep_latest_period(self.weeks)

    @cached_property
    def loaded_weeks(self) -> DataFrame:
        """(vendor, week_ending) of the latest weeks already loaded per wide banner."""
        parts = []
        for rule in self.rules.with_layout(WIDE):
            if rule.store_constant is None:
                continue
            recent = recent_loaded_weeks(self.facts, self.locations, rule.store_constant)
            parts.append(recent.select(F.lit(rule.vendor).alias("vendor"),
                                       F.col("trans_date").alias("week_ending")))
        if not parts:
            return self.files.sparkSession.createDataFrame([], "vendor string, week_ending date")
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    @cached_property
    def skip_weeks(self) -> DataFrame:
        """Per wide file and latest week: already loaded, and rows kept."""
        per = self.latest_weeks.groupBy("file_id", "vendor", "week_ending").agg(F.count(F.lit(1)).alias("n"))
        flagged = per.join(self.loaded_weeks.withColumn("_loaded", F.lit(True)), ["vendor", "week_ending"], "left")
        loaded = F.coalesce(F.col("_loaded"), F.lit(False))
        return flagged.select("file_id", "week_ending", loaded.alias("loaded"),
                              F.when(loaded, F.lit(0)).otherwise(F.col("n")).cast("bigint").alias("rows_kept"))

    @cached_property
    def wide_rows(self) -> DataFrame:
        """Canonical rows of accepted wide reports: latest week, not yet loaded."""
        return _canonical(matching.match_upc_cascade(self._wide_unmatched, self.products))

    @cached_property
    def _wide_unmatched(self) -> DataFrame:
        latest = self._accepted_only(conform.conform_wide(self.latest_weeks, self.rules))
        fresh = latest.join(self.loaded_weeks, ["vendor", "week_ending"], "left_anti")
        has_units = self.rules.by_vendor(F.col("vendor"), lambda r: r.has("EQ_Units"), False)
        has_sales = self.rules.by_vendor(F.col("vendor"), lambda r: r.has("Sales"), False)
        out = fresh.select(
            "file_id",
            F.to_timestamp(F.col("period_date")).alias("trans_date"),
            F.col("c_store_code").alias("store_code"),
            self.rules.by_vendor(F.col("vendor"), lambda r: r.store_constant).alias("store"),
            F.col("c_store_name").alias("store_name"),
            F.col("c_address").alias("address"), F.col("c_city").alias("city"),
            F.col("c_county").alias("county"), F.col("c_state").alias("state"),
            normalize_zip(F.col("c_postal_code")).alias("postal_code"),
            F.col("c_product").alias("product"),
            strip_ws(F.col("c_product_upc")).alias("product_upc"),
            F.when(has_sales, plain_number(F.col("c_sales"))).cast("double").alias("sales"),
            F.when(has_units, plain_number(F.col("c_eq_units"))).cast("double").alias("eq_units"),
            date_text(F.col("week_ending")).alias("week_ending"),
        )
        return out

    @cached_property
    def canonical_rows(self) -> DataFrame:
        """Canonical rows of every accepted report in the batch.

        Daily and wide rows match the product dimension as given in one
        cascade; market rows also match the products this batch adds.
        """
        store_rows = self._long_rows(DAILY, None).unionByName(self._wide_unmatched)
        matched = _canonical(matching.match_upc_cascade(store_rows, self.products))
        return matched.unionByName(self.market_rows)

    def unpersist(self) -> None:
        """Free this batch's cached stages and lookups."""
        while self._cached:
            self._cached.pop().unpersist()
        release_lookups()


def _canonical(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in CANONICAL_SCHEMA])
