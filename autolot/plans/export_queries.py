"""Reprocessing of earlier JSON Lines exports, each job a function of
``(spark, base_dir)``.

Lines are conformed to the listing record, normalised, validated and
deduplicated across runs; corrupt lines are kept apart with their path and
line number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autolot.functions.text import clean_text, strip_title
from autolot.operators.conform import conform_lines
from autolot.operators.normalize import canonical_region, fuel_type, gearbox_type, global_status
from autolot.operators.validate import listing_errors
from autolot.schema import CONDITIONS, FUEL_TYPES, GEARBOX_TYPES
from autolot.session import job_dir, use_utc
from autolot.sources.lines import numbered_lines
from autolot.sources.tables import read_table

AS_OF_YEAR = 2024

CONFORM_COLUMNS = [
    "path", "line_no", "listing_id", "source", "url", "title", "make", "model",
    "cylinder_capacity", "year", "mileage_km", "fuel_type", "gearbox_type", "color", "doors",
    "places", "fiscal_power", "global_status", "price_tnd", "price_raw", "negotiable", "region",
    "city", "seller_type", "image_urls", "posted_at", "scraped_at", "type_errors",
]
CLEAN_COLUMNS = [
    "source", "listing_id", "run_id", "url", "title", "make", "model", "year", "mileage_km",
    "fuel_type", "gearbox_type", "global_status", "price_tnd", "negotiable", "region",
    "seller_type", "posted_at", "scraped_at",
]


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base_dir, "export_lines")


def conform_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conformed rows of the export lines; corrupt and blank lines are written
    apart with their path and line number."""
    conformed = conform_lines(_lines(spark, base_dir).dropDuplicates(["path", "line_no"]))
    out = job_dir(spark, "conform")
    conformed.filter("corrupt").select("path", "line_no").write.mode("overwrite").parquet(
        f"{out}/corrupt")
    return conformed.filter(~F.col("corrupt")).select(*CONFORM_COLUMNS)


def keep_or_classify(value, allowed: list[str], classify) -> F.Column:
    """Keep a value already in its enum, else classify the raw text."""
    value = F.col(value) if isinstance(value, str) else value
    return F.when(value.isin(allowed), value).otherwise(classify(value))


def normalise_exported(conformed: DataFrame) -> DataFrame:
    """Normalise conformed export rows the way the item path does, keeping
    values that are already canonical (so normalising twice changes nothing)."""
    return conformed.withColumns({
        # The run is a folder or the file itself.
        "run_id": F.coalesce(F.nullif(F.regexp_extract("path", r"/run_id=([^/]+)/[^/]+$", 1), F.lit("")),
                             F.regexp_extract("path", r"([^/]+)\.jsonl$", 1)),
        "title": clean_text("title"),
        "make": strip_title("make"),
        "model": strip_title("model"),
        "region": canonical_region("region"),
        "fuel_type": keep_or_classify("fuel_type", FUEL_TYPES, fuel_type),
        "gearbox_type": keep_or_classify("gearbox_type", GEARBOX_TYPES, gearbox_type),
        "global_status": keep_or_classify("global_status", CONDITIONS, global_status),
    })


def reprocess_exports(lines: DataFrame, as_of_year: int = AS_OF_YEAR) -> tuple[DataFrame, DataFrame]:
    """(clean listings, corrupt lines).

    One row per (source, listing_id) over all runs: the valid row of the
    smallest run, then line number.  ``min_by`` is a hash aggregate with
    map-side combining, so a listing repeated across many files shuffles once
    per partition, not once per line.
    """
    # Written once to the checkpoint folder: the per-field conversions are then
    # read as plain columns instead of being inlined into every later rule.
    conformed = conform_lines(lines.dropDuplicates(["path", "line_no"])).checkpoint()
    corrupt = conformed.filter("corrupt").select("path", "line_no")
    rows = normalise_exported(conformed.filter(~F.col("corrupt")))
    valid = rows.filter((F.size("type_errors") == 0) & (F.size(listing_errors(as_of_year)) == 0))
    values = [c for c in CLEAN_COLUMNS if c not in ("source", "listing_id")]
    first = F.min_by(F.struct(*values), F.struct("run_id", "line_no"))
    clean = (valid.groupBy("source", "listing_id").agg(first.alias("_r"))
             .select("source", "listing_id", *[F.col("_r." + c).alias(c) for c in values]))
    clean = clean.withColumns({"year": F.col("year").cast("int"),
                               "mileage_km": F.col("mileage_km").cast("int")})
    return clean.select(*CLEAN_COLUMNS), corrupt


def reprocess_export_files(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(clean listings, corrupt lines) of all export files below ``folder``, as ``write_json_lines`` writes them."""
    use_utc(spark)
    return reprocess_exports(numbered_lines(spark, folder))


def export_reprocessing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reload exports into one clean listing table, written with corrupt lines
    kept apart; returns the clean table."""
    clean, corrupt = reprocess_exports(_lines(spark, base_dir))
    out = job_dir(spark, "reprocess")
    corrupt.write.mode("overwrite").parquet(f"{out}/corrupt")
    clean.write.mode("overwrite").parquet(f"{out}/listings")
    return spark.read.parquet(f"{out}/listings")
