"""Listing-record rules: casing of arriving items and the valid/reject split.

Each rule is one boolean expression; a row's failures are collected into an
``errors`` array in listing-field order, all in one projection without a
shuffle or a Python step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from autolot.functions.numbers import clean_price_raw
from autolot.functions.text import strip_title
from autolot.schema import CONDITIONS, FUEL_TYPES, GEARBOX_TYPES, SELLER_TYPES

ERROR_TYPE = "array<struct<field:string,rule:string>>"

REQUIRED = ["listing_id", "source", "url", "make", "model"]


def range_bounds(as_of_year: int) -> dict[str, tuple[int, int]]:
    """Inclusive bounds of the bounded integer fields; null passes."""
    return {
        "cylinder_capacity": (1, 8000),
        "year": (1970, as_of_year + 1),
        "mileage_km": (0, 2_000_000),
        "doors": (1, 7),
        "places": (1, 9),
        "fiscal_power": (1, 200),
    }


ENUMS = {
    "fuel_type": FUEL_TYPES,
    "gearbox_type": GEARBOX_TYPES,
    "global_status": CONDITIONS,
    "seller_type": SELLER_TYPES,
}

# Fields whose null value is a type error (they have defaults when absent).
NOT_NULL_TYPED = ["negotiable", "image_urls", "scraped_at"]

# Listing-field order of the checked fields, which orders a row's errors.
_CHECK_ORDER = [
    "listing_id", "source", "url", "make", "model", "cylinder_capacity", "year",
    "mileage_km", "fuel_type", "gearbox_type", "doors", "places", "fiscal_power",
    "global_status", "price_tnd", "negotiable", "seller_type", "image_urls", "scraped_at",
]


def rule_checks(as_of_year: int) -> list[tuple[str, str, Column]]:
    """(field, rule, failed) for every rule, in listing-field order."""
    bounds = range_bounds(as_of_year)
    checks = []
    for field in _CHECK_ORDER:
        c = F.col(field)
        if field in REQUIRED:
            checks.append((field, "required", c.isNull()))
        elif field in bounds:
            lo, hi = bounds[field]
            checks.append((field, "range", c.isNotNull() & ~c.between(lo, hi)))
        elif field == "price_tnd":
            checks.append((field, "range", c.isNotNull() & (F.isnan(c) | (c < 0))))
        elif field in ENUMS:
            checks.append((field, "enum", ~F.coalesce(c.isin(ENUMS[field]), F.lit(False))))
        elif field in NOT_NULL_TYPED:
            checks.append((field, "type", c.isNull()))
    return checks


def listing_errors(as_of_year: int) -> Column:
    """``errors``: every failed rule of the row as (field, rule), in field order."""
    entries = [
        F.when(failed, F.struct(F.lit(field).alias("field"), F.lit(rule).alias("rule")))
        for field, rule, failed in rule_checks(as_of_year)
    ]
    return F.array_compact(F.array(*entries)).cast(ERROR_TYPE)


def cased_items(items: DataFrame) -> DataFrame:
    """Apply the record's before-validation steps to arriving items:
    make and model stripped and title-cased, region stripped and title-cased,
    and the raw price text cleaned."""
    return items.withColumns({
        "make": strip_title("make"),
        "model": strip_title("model"),
        "region": strip_title("region"),
        "price_raw": clean_price_raw("price_raw"),
    })


def with_errors(items: DataFrame, as_of_year: int = 2024) -> DataFrame:
    """Items with ``errors`` and ``outcome`` (valid or invalid) added."""
    checked = cased_items(items).withColumn("errors", listing_errors(as_of_year))
    return checked.withColumn(
        "outcome", F.when(F.size("errors") == 0, F.lit("valid")).otherwise(F.lit("invalid")))
