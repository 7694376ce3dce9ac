"""Jobs over raw extracted ad texts, each a function of ``(spark, base_dir)``.

``ad_texts`` holds one row per detail page (``seq`` unique), so these are
narrow projections of one scan, except the vocabulary report (one aggregate).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autolot.functions.dates import general_date as parse_general_date
from autolot.functions.dates import iso_utc_seconds, posted_date
from autolot.functions.numbers import coerce_mileage, free_form_price as parse_free_form_price
from autolot.functions.text import clean_text
from autolot.functions.vocab import FUEL_MAP, GEARBOX_MAP, CONDITION_MAP, REGION_MAP, lookup
from autolot.operators import normalize as N
from autolot.operators.sellers import contact_changes
from autolot.operators.sellers import seller_phone_groups as group_phones
from autolot.session import use_utc
from autolot.sources.tables import read_table


def _ads(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base_dir, "ad_texts")


def text_cleanup(spark: SparkSession, base_dir: str) -> DataFrame:
    return _ads(spark, base_dir).select("seq", clean_text("title").alias("title_clean"))


def ad_text_numeric_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    ads = _ads(spark, base_dir)
    return ads.select("seq", *N.numeric_fields(ads))


def ad_text_category_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    return _ads(spark, base_dir).select(
        "seq",
        N.fuel_type("energy_text").alias("fuel_type"),
        N.gearbox_type("gearbox_text").alias("gearbox_type"),
        N.global_status("condition_text").alias("global_status"),
    )


def region_canonical(spark: SparkSession, base_dir: str) -> DataFrame:
    return _ads(spark, base_dir).select("seq", N.canonical_region("governorate_text").alias("region"))


def make_canonical(spark: SparkSession, base_dir: str) -> DataFrame:
    return _ads(spark, base_dir).select("seq", N.canonical_make("make_text").alias("make"))


def ad_text_descriptive_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    return _ads(spark, base_dir).select(
        "seq",
        N.seller_type("seller_name").alias("seller_type"),
        N.seller_phone("phone_nodes").alias("seller_phone"),
        N.image_urls("image_srcs").alias("image_urls"),
        N.negotiable("description").alias("negotiable"),
        posted_date("posted_text").alias("posted_at"),
    )


def free_form_price(spark: SparkSession, base_dir: str) -> DataFrame:
    return _ads(spark, base_dir).select(
        "seq", parse_free_form_price("price_text").alias("price_value"))


def general_date(spark: SparkSession, base_dir: str) -> DataFrame:
    return _ads(spark, base_dir).select(
        "seq", iso_utc_seconds(parse_general_date("posted_text")).alias("posted_iso"))


def mileage_coercion(spark: SparkSession, base_dir: str) -> DataFrame:
    return _ads(spark, base_dir).select("seq", coerce_mileage("mileage_text").alias("mileage_km"))


def vocabulary_misses(ads: DataFrame) -> DataFrame:
    """Raw category texts their vocabulary fails to map, with counts.

    The four fields are unpivoted into (field, value, hit) rows in one
    projection and counted with map-side partial aggregation.
    """
    fuel = F.lower(clean_text("energy_text"))
    gear = F.lower(clean_text("gearbox_text"))
    cond = N.condition_key("condition_text")
    region = F.lower(clean_text("governorate_text"))
    entries = F.array(
        F.struct(F.lit("fuel").alias("field"), fuel.alias("value"),
                 lookup(FUEL_MAP, fuel).isNotNull().alias("hit")),
        F.struct(F.lit("gearbox").alias("field"), gear.alias("value"),
                 lookup(GEARBOX_MAP, gear).isNotNull().alias("hit")),
        F.struct(F.lit("condition").alias("field"), cond.alias("value"),
                 lookup(CONDITION_MAP, cond).isNotNull().alias("hit")),
        F.struct(F.lit("region").alias("field"), region.alias("value"),
                 lookup(REGION_MAP, region).isNotNull().alias("hit")),
    )
    misses = (ads.select(F.inline(entries))
              .filter(F.col("value").isNotNull() & (F.col("value") != "") & ~F.col("hit")))
    return misses.groupBy("field", "value").agg(F.count(F.lit(1)).alias("n"))


def seller_phone_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Phones grouped into sellers, so that a dealer with several numbers counts once."""
    return group_phones(_ads(spark, base_dir))


def seller_contact_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sellers whose phone numbers or address changed between runs."""
    return contact_changes(read_table(spark, base_dir, "seller_contacts").dropDuplicates(["seq"]))


def vocabulary_miss_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return vocabulary_misses(_ads(spark, base_dir))
