"""Raw extracted ad texts to typed listing fields.

Each function maps raw text columns to one listing field with Spark SQL
expressions; ``raw_listing_row`` assembles the 29 extracted fields of a detail
page in one projection (no shuffle).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from autolot.functions.dates import posted_date
from autolot.functions.numbers import free_form_mileage, read_decimal, registration_year, spec_integer
from autolot.functions.text import clean_text, strip_ws, title_case
from autolot.functions.vocab import (
    CONDITION_MAP, FUEL_MAP, GEARBOX_MAP, MAKE_ALIASES, REGION_MAP, lookup,
)

# Negotiability markers, matched anywhere in any letter case.
NEGOTIABLE_RE = r"(?iu)n[ée]go|à débattre"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fuel_type(c) -> Column:
    """Fuel category of a raw energy text; ``Unknown`` when it misses."""
    return F.coalesce(lookup(FUEL_MAP, F.lower(clean_text(c))), F.lit("Unknown"))


def gearbox_type(c) -> Column:
    return F.coalesce(lookup(GEARBOX_MAP, F.lower(clean_text(c))), F.lit("Unknown"))


def condition_key(c) -> Column:
    """Condition text as its vocabulary matches it: lower-cased and stripped only."""
    return strip_ws(F.lower(_col(c)))


def global_status(c) -> Column:
    return F.coalesce(lookup(CONDITION_MAP, condition_key(c)), F.lit("Unknown"))


def canonical_region(c) -> Column:
    """Governorate (Latin or Arabic script) to its canonical name, else the
    cleaned text title-cased."""
    cleaned = clean_text(c)
    return F.coalesce(lookup(REGION_MAP, F.lower(cleaned)), title_case(cleaned))


def canonical_make(c) -> Column:
    """Make through the alias list, else the cleaned text title-cased."""
    cleaned = clean_text(c)
    return F.coalesce(lookup(MAKE_ALIASES, F.lower(cleaned)), title_case(cleaned))


def seller_type(name) -> Column:
    """Dealer when a seller name is present (whitespace counts), else Private."""
    name = _col(name)
    return F.when(name.isNotNull() & (F.length(name) > 0), F.lit("Dealer")).otherwise(F.lit("Private"))


def seller_phone(nodes) -> Column:
    """Second line of the second phone text node, stripped."""
    second = F.get(_col(nodes), 1)
    return strip_ws(F.get(F.split(second, "\n", -1), 1))


def image_urls(srcs) -> Column:
    """Non-empty image sources in order; duplicates kept."""
    return F.coalesce(F.filter(_col(srcs), lambda x: F.length(x) > 0),
                      F.array().cast("array<string>"))


def negotiable(description) -> Column:
    return F.coalesce(_col(description).rlike(NEGOTIABLE_RE), F.lit(False))


def price_raw(c) -> Column:
    """Page price text, cleaned and without spaces; null when empty."""
    return F.nullif(F.replace(clean_text(c), F.lit(" "), F.lit("")), F.lit(""))


def listing_id_from_url(url) -> Column:
    """Last path segment after trailing slashes are removed, when all digits."""
    last = F.substring_index(F.regexp_replace(_col(url), "/+$", ""), "/", -1)
    return F.when(last.rlike(r"^\p{Nd}+$"), last)


def numeric_fields(df: DataFrame) -> list[Column]:
    pr = price_raw("price_text")
    return [
        pr.alias("price_raw"),
        read_decimal(pr).alias("price_tnd"),
        free_form_mileage("mileage_text").alias("mileage_km"),
        spec_integer("cylinder_text", clean=True).alias("cylinder_capacity"),
        spec_integer("fiscal_text", clean=True).alias("fiscal_power"),
        spec_integer("doors_text").alias("doors"),
        spec_integer("places_text").alias("places"),
        registration_year("registration_text").alias("year"),
    ]


def raw_listing_row(ad: DataFrame, scraped_at: Column | None = None) -> DataFrame:
    """The 29 extracted fields of each ad (plus seq, run_id and scraped_at).

    Make and model stay raw here; the listing record title-cases them.
    """
    pr = price_raw("price_text")
    return ad.select(
        "seq", "run_id",
        listing_id_from_url("url").alias("listing_id"),
        F.col("source"),
        F.col("url"),
        clean_text("title").alias("title"),
        F.col("make_text").alias("make"),
        F.col("model_text").alias("model"),
        F.col("generation_text").alias("generation"),
        F.col("engine_text").alias("engine"),
        spec_integer("cylinder_text", clean=True).alias("cylinder_capacity"),
        registration_year("registration_text").alias("year"),
        free_form_mileage("mileage_text").alias("mileage_km"),
        fuel_type("energy_text").alias("fuel_type"),
        gearbox_type("gearbox_text").alias("gearbox_type"),
        F.col("color_text").alias("color"),
        spec_integer("doors_text").alias("doors"),
        spec_integer("places_text").alias("places"),
        spec_integer("fiscal_text", clean=True).alias("fiscal_power"),
        F.col("owners_text").alias("usage_status"),
        global_status("condition_text").alias("global_status"),
        read_decimal(pr).alias("price_tnd"),
        pr.alias("price_raw"),
        negotiable("description").alias("negotiable"),
        canonical_region("governorate_text").alias("region"),
        seller_type("seller_name").alias("seller_type"),
        F.col("seller_name"),
        seller_phone("phone_nodes").alias("seller_phone"),
        F.col("seller_address"),
        image_urls("image_srcs").alias("image_urls"),
        posted_date("posted_text").alias("posted_at"),
        (scraped_at if scraped_at is not None else F.lit(None).cast("timestamp")).alias("scraped_at"),
    )
