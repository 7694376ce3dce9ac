"""Streaming jobs, each a function of ``(spark, base_dir)``.

Each job streams a table's Parquet files from ``base_dir`` with a checkpoint
in a fresh job folder under the shared checkpoint folder, processes all
available input (``availableNow``), and returns what its sinks committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autolot.operators.normalize import raw_listing_row
from autolot.operators.pages import extract_page_features, successful_fetches
from autolot.plans.page_queries import SITE_PROFILES
from autolot.session import job_dir, use_utc
from autolot.sources.tables import read_table, read_table_stream
from autolot.streaming import ingest

INGEST_COLUMNS = ["seq", "run_id", "listing_id", "source", "url", "make", "model", "year",
                  "mileage_km", "fuel_type", "price_tnd", "region", "scraped_at"]


def streaming_first_wins_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    out = job_dir(spark, "first-wins")
    ingest.run_first_wins(spark, read_table_stream(spark, base_dir, "listing_items"), out,
                          f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/first_wins").drop("batch_id")


def running_validation_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    out = job_dir(spark, "item-ingest")
    ingest.run_item_ingest(spark, read_table_stream(spark, base_dir, "listing_items"), out,
                           f"{out}/checkpoint")
    return ingest.running_totals(spark, out)


def incremental_item_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    out = job_dir(spark, "item-ingest")
    ingest.run_item_ingest(spark, read_table_stream(spark, base_dir, "listing_items"), out,
                           f"{out}/checkpoint")
    return ingest.read_kept(spark, out).select(*INGEST_COLUMNS)


def running_response_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    out = job_dir(spark, "response-stream")
    ingest.run_response_counts(spark, read_table_stream(spark, base_dir, "page_archive"), out,
                               f"{out}/checkpoint")
    return ingest.latest_counts(spark, out)


def incremental_page_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Extract, validate, deduplicate and export listings from detail pages as
    fetches arrive.  Each successful detail-page fetch (a page without listing
    cards whose URL ends in a listing id) is parsed in the stream; the
    first-wins state then keeps one listing per run, source and id."""
    use_utc(spark)
    out = job_dir(spark, "page-ingest")
    runs = read_table(spark, base_dir, "crawl_runs")
    pages = successful_fetches(read_table_stream(spark, base_dir, "page_archive"))
    feats = extract_page_features(pages, runs, SITE_PROFILES)
    raw = raw_listing_row(feats.filter(F.col("n_cards") == 0), scraped_at=F.col("fetched_at"))
    details = raw.filter(F.col("listing_id").isNotNull())
    ingest.run_item_ingest(spark, details, out, f"{out}/checkpoint")
    return ingest.read_kept(spark, out).select(*INGEST_COLUMNS)
