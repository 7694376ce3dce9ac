"""Pages and prices from outside the archive: saved page files and a second marketplace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from autolot.functions.text import strip_title
from autolot.operators import history, marketplaces
from autolot.operators.normalize import raw_listing_row
from autolot.operators.pages import extract_page_features, successful_fetches
from autolot.plans.listing_queries import kept_items
from autolot.session import job_dir, use_utc
from autolot.sources.saved_pages import read_saved_pages
from autolot.sources.tables import read_table


def cross_marketplace_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cars of the partner marketplace that other sources offer too, with both asking prices."""
    use_utc(spark)
    facts = marketplaces.page_facts(successful_fetches(read_table(spark, base_dir, "partner_pages")))
    current = history.current_listings(kept_items(spark, base_dir, *history.CURRENT_VALUES))
    return marketplaces.offered_elsewhere(marketplaces.partner_cars(facts), current)


def import_saved_pages(manifest: DataFrame, folder: str, out: str | None = None) -> DataFrame:
    """Turn saved detail pages into listings with all extracted fields, written to ``out``
    (a fresh job folder if not given). Pages without specifications are no detail pages.

    ``manifest`` gives the ``file``, ``run_id`` and ``url`` of each page.
    """
    spark = manifest.sparkSession
    use_utc(spark)
    pages = read_saved_pages(manifest, folder)
    # Links are not followed, so that no site root is needed.
    seeds = spark.createDataFrame([], "run_id string, seed_url string")
    listings = raw_listing_row(extract_page_features(pages, seeds).filter("has_specs"))
    out = out or job_dir(spark, "saved-pages")
    listings.withColumns({name: strip_title(name) for name in ("make", "model")}).write.parquet(out)
    return spark.read.schema(listings.schema).parquet(out)
