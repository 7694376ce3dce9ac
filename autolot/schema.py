"""The listing record and the raw tables the jobs read, as explicit schemas."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, BinaryType, BooleanType, DoubleType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampType,
)

# Allowed values of the enumerated listing fields, stored as their text.
FUEL_TYPES = ["Petrol", "Diesel", "Gasoline", "Hybrid", "Electric", "GPL", "Unknown"]
GEARBOX_TYPES = ["Manual", "Automatic", "Semi-Automatic", "Electric", "Unknown"]
SELLER_TYPES = ["Private", "Dealer", "Unknown"]
CONDITIONS = ["Great", "Good", "Fair", "Poor", "Unknown"]

_S, _I, _D, _B, _T = StringType(), IntegerType(), DoubleType(), BooleanType(), TimestampType()

# The 31-field listing record in output order.
LISTING_FIELDS: list[tuple[str, object]] = [
    ("listing_id", _S), ("source", _S), ("url", _S), ("title", _S), ("make", _S),
    ("model", _S), ("generation", _S), ("engine", _S), ("cylinder_capacity", _I),
    ("year", _I), ("mileage_km", _I), ("fuel_type", _S), ("gearbox_type", _S),
    ("color", _S), ("doors", _I), ("places", _I), ("fiscal_power", _I),
    ("usage_status", _S), ("global_status", _S), ("price_tnd", _D), ("price_raw", _S),
    ("negotiable", _B), ("region", _S), ("city", _S), ("seller_type", _S),
    ("seller_name", _S), ("seller_phone", _S), ("seller_address", _S),
    ("image_urls", ArrayType(_S)), ("posted_at", _T), ("scraped_at", _T),
]
LISTING_COLUMNS = [name for name, _ in LISTING_FIELDS]
LISTING_SCHEMA = StructType([StructField(n, t) for n, t in LISTING_FIELDS])

INTEGER_FIELDS = ["cylinder_capacity", "year", "mileage_km", "doors", "places", "fiscal_power"]

# Defaults of the record for a key that is absent from its input.
LISTING_DEFAULTS = {
    "fuel_type": "Unknown", "gearbox_type": "Unknown", "global_status": "Unknown",
    "seller_type": "Unknown", "negotiable": False, "image_urls": [],
}

CRAWL_RUNS_SCHEMA = StructType([
    StructField("run_id", _S), StructField("source", _S), StructField("spider", _S),
    StructField("seed_url", _S), StructField("started_at", _T), StructField("max_pages", _I),
])

PAGE_ARCHIVE_SCHEMA = StructType([
    StructField("seq", LongType()), StructField("source", _S), StructField("run_id", _S),
    StructField("url", _S), StructField("fetched_at", _T), StructField("status", _I),
    StructField("error", _S), StructField("retry_times", _I), StructField("rendered", _B),
    StructField("body", BinaryType()),
])

_L = LongType()
# listing_items carries the fields in extraction order, source first.
LISTING_ITEMS_SCHEMA = StructType(
    [StructField("seq", _L), StructField("source", _S), StructField("run_id", _S),
     StructField("listing_id", _S), StructField("url", _S), StructField("title", _S),
     StructField("make", _S), StructField("model", _S), StructField("generation", _S),
     StructField("engine", _S), StructField("cylinder_capacity", _L), StructField("year", _L),
     StructField("mileage_km", _L), StructField("fuel_type", _S), StructField("gearbox_type", _S),
     StructField("color", _S), StructField("doors", _L), StructField("places", _L),
     StructField("fiscal_power", _L), StructField("usage_status", _S),
     StructField("global_status", _S), StructField("price_tnd", _D), StructField("price_raw", _S),
     StructField("negotiable", _B), StructField("region", _S), StructField("seller_type", _S),
     StructField("seller_name", _S), StructField("seller_phone", _S),
     StructField("seller_address", _S), StructField("image_urls", ArrayType(_S)),
     StructField("posted_at", _T), StructField("scraped_at", _T)]
)

AD_TEXT_FIELDS = [
    "title", "make_text", "model_text", "generation_text", "engine_text", "cylinder_text",
    "registration_text", "mileage_text", "energy_text", "gearbox_text", "fiscal_text",
    "color_text", "doors_text", "places_text", "condition_text", "owners_text",
    "governorate_text", "posted_text", "seller_name", "seller_address",
]
AD_TEXTS_SCHEMA = StructType(
    [StructField("seq", _L), StructField("source", _S), StructField("run_id", _S),
     StructField("url", _S)]
    + [StructField(n, _S) for n in AD_TEXT_FIELDS]
    + [StructField("phone_nodes", ArrayType(_S)), StructField("image_srcs", ArrayType(_S)),
       StructField("price_text", _S), StructField("description", _S)]
)

EXPORT_LINES_SCHEMA = StructType([
    StructField("path", _S), StructField("line_no", _L), StructField("line", _S),
])

HOST_DELAYS_SCHEMA = StructType([StructField("domain", _S), StructField("delay_s", _D)])

SELLER_CONTACTS_SCHEMA = StructType([
    StructField("seq", _L), StructField("source", _S), StructField("run_id", _S), StructField("url", _S),
    StructField("seller_name", _S), StructField("phones", ArrayType(_S)), StructField("seller_address", _S),
])

TABLE_SCHEMAS = {
    "crawl_runs": CRAWL_RUNS_SCHEMA,
    "page_archive": PAGE_ARCHIVE_SCHEMA,
    "listing_items": LISTING_ITEMS_SCHEMA,
    "ad_texts": AD_TEXTS_SCHEMA,
    "export_lines": EXPORT_LINES_SCHEMA,
    "host_delays": HOST_DELAYS_SCHEMA,
    "partner_pages": PAGE_ARCHIVE_SCHEMA,
    "seller_contacts": SELLER_CONTACTS_SCHEMA,
}
