"""Item-side jobs, each a function of ``(spark, base_dir)``.

``base_dir`` holds the raw tables as ``<name>.parquet``.  Jobs whose duty
includes writing files write them under the session's shared checkpoint folder
(``spark.checkpoint.dir``) and return the result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autolot.functions.numbers import clean_price_raw
from autolot.functions.text import strip_title
from autolot.operators import history, market
from autolot.operators.completeness import field_completeness
from autolot.operators.dedup import one_per_seq
from autolot.operators.price_index import price_index
from autolot.plans import items as item_ops
from autolot.plans.item_job import materialize_outcomes, run_item_job
from autolot.session import job_dir, use_utc
from autolot.sources.run_tables import apply_runs
from autolot.sources.sinks import read_listings, write_listings, write_rejects, write_run_metrics
from autolot.sources.tables import read_table

AS_OF_YEAR = 2024


def _items(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base_dir, "listing_items")


def kept_items(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """Kept rows with the named columns, or with all."""
    return item_ops.kept_rows(_items(spark, base_dir), AS_OF_YEAR, list(columns))


def item_validation_dedup_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate items, keep the first valid item per run, source and listing id,
    and write the JSON Lines export, rejects, run metrics and per-run counts.
    Returns the kept rows."""
    runs = read_table(spark, base_dir, "crawl_runs")
    out = run_item_job(spark, _items(spark, base_dir), runs, job_dir(spark, "items"), AS_OF_YEAR)
    return out["kept"]


def valid_reject_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every arrival with its outcome and all its rule failures."""
    return item_ops.valid_reject_split(_items(spark, base_dir), AS_OF_YEAR)


def reject_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dropped items with reasons or the winning seq, written by outcome."""
    out = job_dir(spark, "rejects")
    rejects = item_ops.reject_rows(materialize_outcomes(spark, _items(spark, base_dir), out, AS_OF_YEAR))
    write_rejects(rejects, f"{out}/rejects")
    return spark.read.schema(rejects.schema).parquet(f"{out}/rejects")


def listing_fingerprint(spark: SparkSession, base_dir: str) -> DataFrame:
    return item_ops.listing_fingerprints(_items(spark, base_dir), AS_OF_YEAR)


def run_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """One metrics record per crawl run, written per source and run."""
    runs = read_table(spark, base_dir, "crawl_runs")
    out = job_dir(spark, "metrics")
    metrics = item_ops.run_metrics(materialize_outcomes(spark, _items(spark, base_dir), out, AS_OF_YEAR), runs)
    write_run_metrics(metrics, f"{out}/metrics")
    return metrics


def reject_reasons_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return item_ops.reject_reasons(_items(spark, base_dir), AS_OF_YEAR)


def json_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    return item_ops.json_projection(kept_items(spark, base_dir))


def make_model_casing(spark: SparkSession, base_dir: str) -> DataFrame:
    items = one_per_seq(_items(spark, base_dir).select("seq", "make", "model"))
    return items.select("seq", strip_title("make").alias("make"), strip_title("model").alias("model"))


def region_casing(spark: SparkSession, base_dir: str) -> DataFrame:
    items = one_per_seq(_items(spark, base_dir).select("seq", "region"))
    return items.select("seq", strip_title("region").alias("region"))


def raw_price_cleanup(spark: SparkSession, base_dir: str) -> DataFrame:
    items = one_per_seq(_items(spark, base_dir).select("seq", "price_raw"))
    return items.select("seq", clean_price_raw("price_raw").alias("price_raw"))


def region_fuel_price_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return market.region_fuel_price_summary(kept_items(spark, base_dir, "region", "fuel_type", "price_tnd", "mileage_km"))


def make_model_price_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return market.make_model_price_summary(kept_items(spark, base_dir, "make", "model", "year", "price_tnd"))


def monthly_market_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return market.monthly_market_trend(kept_items(spark, base_dir, "make", "scraped_at", "price_tnd", "mileage_km"))


def seller_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    return market.seller_inventory(kept_items(spark, base_dir, "seller_phone", "seller_name", "price_tnd", "scraped_at"))


def approx_distinct_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    items = _items(spark, base_dir).select("source", "listing_id", "scraped_at")
    return market.approx_distinct_listings(items)


def approx_price_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return market.approx_price_quantiles(kept_items(spark, base_dir, "make", "price_tnd"))


def listing_price_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.listing_price_history(kept_items(spark, base_dir, "price_tnd"))


def new_and_removed_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    runs = read_table(spark, base_dir, "crawl_runs")
    return history.new_and_removed_listings(kept_items(spark, base_dir, "source"), runs)


def listing_lifecycle(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.listing_lifecycle(kept_items(spark, base_dir, "scraped_at", "posted_at", "price_tnd"))


def listing_days_on_market(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.days_on_market(kept_items(spark, base_dir, "scraped_at", "posted_at"))


def comparable_price_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Asking prices against those of comparable cars, to find bargains and overpriced cars."""
    return market.comparable_prices(history.current_listings(kept_items(spark, base_dir, *history.CURRENT_VALUES)))


def market_price_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Asking prices month by month for like cars, 100 in the first month."""
    runs = read_table(spark, base_dir, "crawl_runs").select("run_id", F.to_date(F.date_trunc("month", "started_at")).alias("month"))
    kept = kept_items(spark, base_dir, "make", "model", "year", "price_tnd")
    priced = kept.filter((F.col("price_tnd") > 0) & (F.col("price_tnd") < float("inf")) & F.col("year").isNotNull())
    return price_index(priced.join(runs, "run_id"))


def field_completeness_by_run(spark: SparkSession, base_dir: str) -> DataFrame:
    return field_completeness(_items(spark, base_dir))


def current_listing_upsert(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Merge the kept listings of runs not merged yet into the current-state table
    at ``root`` (a fresh job folder if not given)."""
    state = apply_runs(kept_items(spark, base_dir, *history.CURRENT_VALUES), root or job_dir(spark, "current"), history.merge_current)
    return state.select(*history.CURRENT_COLUMNS)


def listing_version_history(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Continue the history table at ``root`` (a fresh job folder if not given) with
    the runs it lacks. Returns every version of each listing."""
    versions = apply_runs(kept_items(spark, base_dir), root or job_dir(spark, "versions"), history.merge_versions, in_order=True)
    return versions.select(
        "source", "listing_id", "version", "valid_from_run", "valid_to_run", "runs_seen", "changed",
        "fields.price_tnd", "fields.mileage_km")


def listing_export_to_path(spark: SparkSession, base_dir: str, fmt: str = "parquet",
                           path: str | None = None) -> DataFrame:
    """Write the kept listings with all 31 fields once to ``path`` (a fresh job
    folder if not given) as ``fmt``: json, parquet or csv.  Returns the main
    columns of what was written, read back."""
    kept = item_ops.as_listing_record(kept_items(spark, base_dir)).drop("seq", "run_id")
    path = path or job_dir(spark, f"export-{fmt}")
    write_listings(kept, path, fmt)
    return read_listings(spark, path, kept.schema, fmt).select(
        "listing_id", "source", "url", "make", "model", "year", "mileage_km", "fuel_type",
        "price_tnd", "region", "scraped_at")
