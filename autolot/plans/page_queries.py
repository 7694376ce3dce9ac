"""Jobs over the page archive, each a function of ``(spark, base_dir)``.

Fetch-log audits read narrow fetch rows (the body reduced to its length in the
scan).  Link and extraction jobs parse each successful fetch once
(``operators.pages``) and shuffle only the extracted features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autolot.functions.html import DEFAULT_PROFILE, SiteProfile
from autolot.operators import fetchlog
from autolot.operators.links import link_key, number_pages, without_fragment
from autolot.operators.normalize import listing_id_from_url as url_listing_id
from autolot.operators.normalize import raw_listing_row
from autolot.operators.pages import usable_page_features
from autolot.plans.item_job import run_item_job
from autolot.session import job_dir, use_utc
from autolot.sources.sinks import write_partitioned
from autolot.sources.tables import read_table

AS_OF_YEAR = 2024

# Page profile of each marketplace whose archived pages the jobs read.
SITE_PROFILES: dict[str, SiteProfile] = {
    "Voitures_tn": DEFAULT_PROFILE,
}


def _archive(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base_dir, "page_archive")


def _runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "crawl_runs")


def _fetches(spark: SparkSession, base_dir: str) -> DataFrame:
    return fetchlog.fetches(_archive(spark, base_dir))


def _features(spark: SparkSession, base_dir: str) -> DataFrame:
    return usable_page_features(_archive(spark, base_dir), _runs(spark, base_dir), SITE_PROFILES)


def _links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cards and next links of usable pages, without their detail fields."""
    pages = usable_page_features(_archive(spark, base_dir), _runs(spark, base_dir), SITE_PROFILES, links_only=True)
    return pages.select("run_id", "url", "n_cards", "cards", "has_next", "next_href", "next_url")


# Fetch-log audits -----------------------------------------------------------

def usable_page_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    return fetchlog.usable_pages(_fetches(spark, base_dir)).select(
        "run_id", "url", "seq", "fetched_at", "n_bytes")


def js_shell_detection(spark: SparkSession, base_dir: str) -> DataFrame:
    return fetchlog.shell_pages(_fetches(spark, base_dir))


def retry_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    return fetchlog.retry_candidates(_fetches(spark, base_dir))


def failed_fetch_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return fetchlog.failed_fetches(_fetches(spark, base_dir))


def fetch_latency_by_domain(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far apart successful fetches of each domain lie, to tune politeness delays."""
    return fetchlog.fetch_latency(_fetches(spark, base_dir))


def response_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Responses per source, domain and status; also written per run."""
    fetch_rows = _fetches(spark, base_dir)
    per_run = (fetch_rows.filter(F.col("status").isNotNull())
               .groupBy("source", "run_id", fetchlog.domain("url").alias("domain"), "status")
               .agg(F.count(F.lit(1)).alias("n")))
    write_partitioned(per_run, job_dir(spark, "response-counts"), "json")
    return fetchlog.response_counts(fetch_rows)


def request_gap_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    delays = read_table(spark, base_dir, "host_delays")
    return fetchlog.request_gaps(_fetches(spark, base_dir), delays)


def crawl_health_by_run(spark: SparkSession, base_dir: str) -> DataFrame:
    return fetchlog.crawl_health(_fetches(spark, base_dir), _runs(spark, base_dir))


def listing_id_from_url(spark: SparkSession, base_dir: str) -> DataFrame:
    urls = _archive(spark, base_dir).select("url").distinct()
    return urls.select("url", url_listing_id("url").alias("listing_id"))


# Page features --------------------------------------------------------------

def card_link_extraction(spark: SparkSession, base_dir: str) -> DataFrame:
    pages = _links(spark, base_dir)
    return (pages.select("run_id", F.col("url").alias("page_url"), F.explode("cards").alias("c"))
            .select("run_id", "page_url", "c.card_no", "c.href", "c.url"))


def next_page_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    pages = _links(spark, base_dir)
    return (pages.filter(F.col("has_next"))
            .select("run_id", F.col("url").alias("page_url"), F.col("next_href").alias("href"),
                    "next_url", (F.col("n_cards") > 0).alias("has_cards")))


def spec_label_values(spark: SparkSession, base_dir: str) -> DataFrame:
    pages = _features(spark, base_dir).filter(F.col("n_cards") == 0)
    return (pages.select("run_id", "url", F.explode("spec_values").alias("s"))
            .select("run_id", "url", "s.label", "s.value"))


def description_text(spark: SparkSession, base_dir: str) -> DataFrame:
    return _features(spark, base_dir).select("run_id", "url", "description")


def unreadable_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable pages that the HTML reader could read in part only, with its message."""
    return (_features(spark, base_dir).filter(F.col("parse_error").isNotNull())
            .select("run_id", "url", "seq", "parse_error"))


def discover_links(pages: DataFrame, runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Numbered index pages and the distinct detail links they reach.

    Returns ``(numbered, links)``: (run_id, url, page_no) and
    (run_id, url, source_page), one link per fragment-free, query-sorted key,
    keeping the smallest source page, then the smallest URL.
    """
    index = pages.select("run_id", "url", "n_cards", "next_url").checkpoint()
    numbered = number_pages(index, runs).checkpoint()
    reached = (numbered.join(pages.select("run_id", "url", "n_cards", "cards"), ["run_id", "url"])
               .filter(F.col("n_cards") > 0))
    # A malformed link has no url.
    cards = reached.select("run_id", "page_no", F.explode("cards").alias("c")).filter("c.url is not null")
    best = F.min(F.struct(F.col("page_no").alias("source_page"), F.col("c.url").alias("url")))
    links = (cards.groupBy("run_id", link_key(F.col("c.url")).alias("_key")).agg(best.alias("_b"))
             .select("run_id", "_b.url", "_b.source_page"))
    return numbered, links


def link_discovery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Follow pagination from each seed and list the distinct detail links;
    the links table is written per source and run."""
    runs = _runs(spark, base_dir)
    _, links = discover_links(_links(spark, base_dir).checkpoint(), runs)
    links = links.checkpoint()
    write_partitioned(links.join(runs.select("run_id", "source"), "run_id"),
                      job_dir(spark, "links"), "parquet")
    return links


def empty_index_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    pages = _links(spark, base_dir).checkpoint()
    numbered, _ = discover_links(pages, _runs(spark, base_dir))
    return (numbered.join(pages.select("run_id", "url", "n_cards"), ["run_id", "url"])
            .filter(F.col("n_cards") == 0).select("run_id", "url", "page_no"))


def crawl_coverage_by_run(spark: SparkSession, base_dir: str) -> DataFrame:
    runs = _runs(spark, base_dir)
    pages = _links(spark, base_dir).checkpoint()
    numbered, links = discover_links(pages, runs)
    caps = runs.select("run_id", F.coalesce(F.col("max_pages"), F.lit(100)).alias("cap"))
    last = (numbered.join(caps, "run_id").filter(F.col("page_no") == F.col("cap"))
            .join(pages.select("run_id", "url", "n_cards", "next_url"), ["run_id", "url"])
            .filter((F.col("n_cards") > 0) & F.col("next_url").isNotNull()))
    already = numbered.select("run_id", F.col("url").alias("next_url"), F.lit(True).alias("_seen"))
    cap_hit = (last.join(already, ["run_id", "next_url"], "left")
               .filter(F.col("_seen").isNull())
               .select("run_id", F.lit(True).alias("cap_hit")).distinct())
    # A run without pages has not even reached its seed.
    index_pages = (numbered.join(pages.select("run_id").distinct(), "run_id", "left_semi")
                   .groupBy("run_id").agg(F.count(F.lit(1)).alias("index_pages")))
    fetched = pages.select("run_id", without_fragment("url").alias("_u")).distinct()
    link_counts = (links.withColumn("_u", without_fragment("url"))
                   .join(fetched.withColumn("_f", F.lit(True)), ["run_id", "_u"], "left")
                   .groupBy("run_id").agg(F.count(F.lit(1)).alias("links"),
                                          F.count("_f").alias("links_fetched")))
    zero = F.lit(0).cast("bigint")
    out = (runs.select("run_id", "source").join(index_pages, "run_id", "left")
           .join(cap_hit, "run_id", "left").join(link_counts, "run_id", "left"))
    return out.select(
        "run_id", "source",
        F.coalesce("index_pages", zero).alias("index_pages"),
        F.coalesce("cap_hit", F.lit(False)).alias("cap_hit"),
        F.coalesce("links", zero).alias("links"),
        F.coalesce("links_fetched", zero).alias("links_fetched"),
    )


def link_fetch_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    pages = _links(spark, base_dir).checkpoint()
    numbered, links = discover_links(pages, _runs(spark, base_dir))
    linked = links.select("run_id", without_fragment("url").alias("url")).distinct()
    fetched = pages.select("run_id", without_fragment("url").alias("url")).distinct()
    index = numbered.select("run_id", without_fragment("url").alias("url")).distinct()
    not_fetched = (linked.join(fetched, ["run_id", "url"], "left_anti")
                   .withColumn("state", F.lit("linked_not_fetched")))
    not_linked = (fetched.join(linked, ["run_id", "url"], "left_anti")
                  .join(index, ["run_id", "url"], "left_anti")
                  .withColumn("state", F.lit("fetched_not_linked")))
    return not_fetched.unionByName(not_linked)


# Extraction -----------------------------------------------------------------

def linked_detail_pages(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Usable pages that a reached index page links to (fragments ignored)."""
    _, links = discover_links(pages, runs)
    keys = links.select("run_id", without_fragment("url").alias("_u")).distinct()
    return (pages.withColumn("_u", without_fragment("url"))
            .join(keys, ["run_id", "_u"], "left_semi").drop("_u"))


def extract_listings(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """One raw 29-field listing row per linked detail page, with ``seq``,
    ``run_id`` and ``scraped_at`` (the fetch time)."""
    details = linked_detail_pages(pages, runs)
    return raw_listing_row(details, scraped_at=F.col("fetched_at"))


def detail_page_extraction(spark: SparkSession, base_dir: str) -> DataFrame:
    return extract_listings(_features(spark, base_dir).checkpoint(), _runs(spark, base_dir))


def per_source_extraction(spark: SparkSession, base_dir: str,
                          profiles: dict[str, SiteProfile] | None = None) -> DataFrame:
    """Detail pages of every source, each read with its own page profile, as
    one table of raw listing rows.  One scan serves all sources: the profile is
    chosen per page inside the parsing pass."""
    profiles = {**SITE_PROFILES, **(profiles or {})}
    runs = _runs(spark, base_dir)
    pages = usable_page_features(_archive(spark, base_dir), runs, profiles).checkpoint()
    return extract_listings(pages, runs)


def crawl_archive_to_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Discover links, extract detail pages, then validate, deduplicate and
    export with rejects and run metrics.  Returns the kept listings."""
    runs = _runs(spark, base_dir)
    raw = extract_listings(_features(spark, base_dir).checkpoint(), runs)
    out = run_item_job(spark, raw, runs, job_dir(spark, "crawl"), AS_OF_YEAR)
    return out["kept"]
