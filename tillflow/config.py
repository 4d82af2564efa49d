"""Vendor configuration.

Each vendor is one row of the ``vendor_rules`` table: how to recognise its
mail, which report layout it sends and which report header feeds each
canonical column. The table has one row per configured vendor, so it is read
once to the driver and compiled into Column expressions; nothing that grows
with the data passes through here.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Report layouts.
DAILY = "daily"     # long: one row per store, item and date
WIDE = "wide"       # one column per week
MARKET = "market"   # long: one row per market, item and date
LONG_LAYOUTS = (DAILY, MARKET)

# Canonical column names used by the vendor column maps, and the staging
# column each one becomes.
CANONICAL_TO_STAGING = {
    "Trans_date": "trans_date",
    "Store_Code": "store_code",
    "Store": "store",
    "Store_Name": "store_name",
    "Address": "address",
    "City": "city",
    "County": "county",
    "State": "state",
    "Postal_Code": "postal_code",
    "Product": "product",
    "Product UPC": "product_upc",
    "Sales": "sales",
    "EQ_Units": "eq_units",
}

# Location key columns of a canonical row, in key order, with the canonical
# name that tells whether a vendor supplies it ("Store" always counts).
STORE_KEY_COLUMNS = (
    ("store_code", "Store_Code"),
    ("store", "Store"),
    ("address", "Address"),
    ("city", "City"),
    ("county", "County"),
    ("state", "State"),
    ("postal_code", "Postal_Code"),
)

# Optional attribute headers of market reports used when adding products.
MARKET_BRAND_HEADER = "Brand"
MARKET_FLAVOR_HEADER = "Flavor"
MARKET_STRENGTH_HEADER = "Strength"

# The house brand, whose products are never added from market reports.
HOUSE_BRAND = "KESTREL (KESTREL GOODS US)"


@dataclass(frozen=True)
class VendorRule:
    vendor: str
    position: int
    layout: str
    keywords: tuple[str, ...] = ()
    senders: tuple[str, ...] = ()
    file_filters: tuple[str, ...] = ()
    subject_filters: tuple[str, ...] = ()
    store_constant: str | None = None
    unit_price: float | None = None
    notify_sender: str | None = None
    columns: tuple[tuple[str, str], ...] = field(default_factory=tuple)

    def source_of(self, canonical: str) -> str | None:
        """Report header configured for a canonical column, if any."""
        for name, source in self.columns:
            if name == canonical:
                return source
        return None

    def has(self, canonical: str) -> bool:
        return canonical == "Store" or self.source_of(canonical) is not None


class VendorRules:
    """The configured vendors, in tie-break order."""

    def __init__(self, rules: list[VendorRule]):
        self.rules = sorted(rules, key=lambda r: (r.position, r.vendor))

    @classmethod
    def from_df(cls, df: DataFrame) -> "VendorRules":
        out = []
        for row in df.collect():
            unit = row["unit_price"]
            out.append(VendorRule(
                vendor=row["vendor"],
                position=int(row["position"]),
                layout=row["layout"],
                keywords=tuple(row["keywords"] or ()),
                senders=tuple(row["senders"] or ()),
                file_filters=tuple(row["file_filters"] or ()),
                subject_filters=tuple(row["subject_filters"] or ()),
                store_constant=row["store_constant"],
                unit_price=None if unit is None or unit != unit else float(unit),
                notify_sender=row["notify_sender"],
                columns=tuple((c["canonical"], c["source"]) for c in (row["columns"] or ())),
            ))
        return cls(out)

    def __iter__(self):
        return iter(self.rules)

    def __len__(self):
        return len(self.rules)

    def get(self, vendor: str) -> VendorRule | None:
        for rule in self.rules:
            if rule.vendor == vendor:
                return rule
        return None

    def with_layout(self, *layouts: str) -> list[VendorRule]:
        return [r for r in self.rules if r.layout in layouts]

    def vendors(self, *layouts: str) -> list[str]:
        return [r.vendor for r in self.rules if not layouts or r.layout in layouts]

    def notify_senders(self) -> list[str]:
        return [r.notify_sender for r in self.rules if r.notify_sender]

    def by_vendor(self, vendor_col: Column, value_of, default=None) -> Column:
        """A Column that takes ``value_of(rule)`` for the row's vendor.

        ``value_of`` returns a Column or a Python literal per rule; vendors
        without a rule get ``default``.
        """
        expr = None
        for rule in self.rules:
            value = value_of(rule)
            value = value if isinstance(value, Column) else F.lit(value)
            cond = vendor_col == F.lit(rule.vendor)
            expr = F.when(cond, value) if expr is None else expr.when(cond, value)
        fallback = default if isinstance(default, Column) else F.lit(default)
        return fallback if expr is None else expr.otherwise(fallback)

    def layout_of(self, vendor_col: Column) -> Column:
        return self.by_vendor(vendor_col, lambda r: r.layout)
