"""Fetch-log audits over the page archive (one row per fetch attempt).

Page bodies are reduced to their byte length in the scan, so no shuffle below
moves HTML.  Rows stored twice (equal ``seq``) are one fetch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from autolot.operators.joins import join_small
from autolot.operators.market import median_of_ranked, value_counts_ranked

RETRYABLE_STATUS = [429, 500, 502, 503, 504, 522, 524]
MAX_RETRIES = 4
MAX_BACKOFF_S = 120.0
BACKOFF_JITTER_S = 5.0
DEFAULT_DELAY_S = 3.0
SHELL_MIN_BYTES = 500
# Markers of a page that needs a browser to render its content.
SHELL_MARKERS = ['<div id="root"></div>', '<div id="app"></div>', "__NEXT_DATA__", "window.__NUXT__"]


def domain(url) -> F.Column:
    """Third '/'-piece of the URL: host with port and case kept."""
    url = F.col(url) if isinstance(url, str) else url
    return F.get(F.split(url, "/", -1), 2)


def is_ok(status: F.Column) -> F.Column:
    return status.between(200, 299)


def fetches(archive: DataFrame) -> DataFrame:
    """Narrow fetch rows (no body), one per ``seq``, with body length and the
    shell test evaluated in the scan."""
    body = F.col("body")
    text = body.cast("string")
    marker = F.lit(False)
    for m in SHELL_MARKERS:
        marker = marker | F.coalesce(text.contains(m), F.lit(False))
    n_bytes = F.coalesce(F.octet_length(body), F.lit(0)).cast("bigint")
    narrow = archive.select(
        "seq", "source", "run_id", "url", "fetched_at", "status", "error", "retry_times",
        "rendered", n_bytes.alias("n_bytes"), body.isNotNull().alias("has_body"),
        ((n_bytes < SHELL_MIN_BYTES) | marker).alias("_shell_body"),
    )
    return narrow.dropDuplicates(["seq"])


def latest_attempts(fetch_rows: DataFrame) -> DataFrame:
    """The latest attempt per (run_id, url): greatest fetched_at, then seq."""
    cols = [c for c in fetch_rows.columns if c not in ("run_id", "url")]
    latest = F.max_by(F.struct(*cols), F.struct("fetched_at", "seq"))
    return (fetch_rows.groupBy("run_id", "url").agg(latest.alias("_a"))
            .select("run_id", "url", "_a.*"))


def usable_pages(fetch_rows: DataFrame) -> DataFrame:
    """Per (run_id, url), the latest successful fetch (2xx with a body)."""
    ok = fetch_rows.filter(is_ok(F.col("status")) & F.col("has_body"))
    return latest_attempts(ok.select("run_id", "url", "seq", "fetched_at", "n_bytes", "source"))


def shell_pages(fetch_rows: DataFrame) -> DataFrame:
    """Successful, not yet rendered fetches whose body is short or a script shell."""
    return (fetch_rows.filter(is_ok(F.col("status")) & ~F.col("rendered") & F.col("_shell_body"))
            .select("seq", "run_id", "url", "n_bytes"))


def _retryable(status: F.Column, error: F.Column, retries: F.Column) -> F.Column:
    transport = status.isNull() & error.isNotNull()
    return (F.coalesce(status.isin(RETRYABLE_STATUS), F.lit(False)) | transport) & (retries < MAX_RETRIES)


def retry_candidates(fetch_rows: DataFrame) -> DataFrame:
    """URLs whose latest attempt failed in a retryable way with retries left,
    with the backoff window min(2^n, 120) to min(2^n + 5, 120) seconds."""
    latest = latest_attempts(fetch_rows.select("run_id", "url", "seq", "fetched_at", "status",
                                               "error", "retry_times"))
    cand = latest.filter(_retryable(F.col("status"), F.col("error"), F.col("retry_times")))
    base = F.pow(F.lit(2.0), F.col("retry_times").cast("double"))
    return cand.select(
        "run_id", "url", "seq", "status", "error", "retry_times",
        F.least(base, F.lit(MAX_BACKOFF_S)).alias("backoff_min_s"),
        F.least(base + BACKOFF_JITTER_S, F.lit(MAX_BACKOFF_S)).alias("backoff_max_s"),
    )


def failed_fetches(fetch_rows: DataFrame) -> DataFrame:
    """URLs whose latest attempt finally failed (not retryable any more), with
    the cause: the transport error, or ``HTTP <status>``."""
    latest = latest_attempts(fetch_rows.select("source", "run_id", "url", "seq", "fetched_at",
                                               "status", "error", "retry_times"))
    failed = F.col("status").isNull() | ~is_ok(F.col("status"))
    retry = _retryable(F.col("status"), F.col("error"), F.col("retry_times"))
    cause = F.when(F.col("status").isNull(), F.col("error")).otherwise(
        F.concat(F.lit("HTTP "), F.col("status").cast("string")))
    return (latest.filter(failed & ~retry)
            .select("source", "run_id", "url", "seq", "status", cause.alias("cause")))


def response_counts(fetch_rows: DataFrame) -> DataFrame:
    """Responses per source, domain and status; transport failures excluded."""
    return (fetch_rows.filter(F.col("status").isNotNull())
            .groupBy("source", domain("url").alias("domain"), "status")
            .agg(F.count(F.lit(1)).alias("n")))


def since_previous(fetch_rows: DataFrame, bucket_s: int) -> DataFrame:
    """Each fetch with ``gap_us``, the microseconds since the previous one of its source, run
    and domain; null for the first.

    The previous request of each fetch is found per (source, run, domain) in
    time order.  A group is split into ``bucket_s``-second time buckets so one
    busy domain is spread over many tasks: the lag runs within each bucket, and
    the first fetch of a bucket takes the last fetch of the nearest earlier
    non-empty bucket, found on a per-bucket table that is tiny by comparison.
    """
    group = ["source", "run_id", "domain"]
    rows = (fetch_rows.select("seq", "source", "run_id", domain("url").alias("domain"), "fetched_at")
            .withColumn("_t", F.unix_micros("fetched_at"))
            .withColumn("_b", F.floor(F.col("_t") / (bucket_s * 1_000_000))))
    w_in = Window.partitionBy(*group, "_b").orderBy("_t", "seq")
    rows = rows.withColumn("_prev_t", F.lag("_t").over(w_in))
    # Last fetch time of each bucket, then the previous bucket's last time.
    last_per_bucket = rows.groupBy(*group, "_b").agg(F.max("_t").alias("_last_t"))
    w_b = Window.partitionBy(*group).orderBy("_b")
    # A URL without a host has a null domain; within a struct nulls are equal.
    carry = (last_per_bucket.withColumn("_carry_t", F.lag("_last_t").over(w_b))
             .select(F.struct(*group).alias("_g"), "_b", "_carry_t"))
    rows = rows.withColumn("_g", F.struct(*group)).join(carry, ["_g", "_b"], "left")
    return rows.select("seq", *group, (F.col("_t") - F.coalesce("_prev_t", "_carry_t")).alias("gap_us"))


def fetch_latency(fetch_rows: DataFrame, bucket_s: int = 3600) -> DataFrame:
    """The spread of gaps between consecutive successful fetches per source, run and domain.

    Equal gaps are counted first, so that a busy domain reaches the ranking as one row
    per distinct gap. A group's first fetch has no gap and ranks before all others.
    """
    group = ["source", "run_id", "domain"]
    gaps = since_previous(fetch_rows.filter(is_ok(F.col("status"))), bucket_s)
    ranked = (value_counts_ranked(gaps, group, "gap_us")
              .withColumn("_cum", F.col("_cum") - 1).withColumn("_n", F.col("_n") - 1))
    gap, second = F.col("gap_us"), 1_000_000.0
    return ranked.groupBy(*group).agg(
        F.sum("_c").alias("fetches"),
        (F.min(gap) / second).alias("min_gap_s"),
        (F.sum(gap * F.col("_c")) / F.max(F.nullif("_n", F.lit(0))) / second).alias("avg_gap_s"),
        (median_of_ranked("gap_us") / second).alias("median_gap_s"),
        (F.min(F.when(F.col("_cum") * 100 >= F.col("_n") * 95, gap)) / second).alias("p95_gap_s"),
        (F.max(gap) / second).alias("max_gap_s"))


def request_gaps(fetch_rows: DataFrame, delays: DataFrame, bucket_s: int = 60) -> DataFrame:
    """Requests sent to a domain sooner after the previous one than its delay."""
    gaps = (since_previous(fetch_rows, bucket_s).filter(F.col("gap_us").isNotNull())
            .withColumn("gap_s", F.col("gap_us") / 1_000_000.0))
    with_delay = join_small(gaps, delays.select("domain", "delay_s"), ["domain"], "left")
    with_delay = with_delay.withColumn("delay_s", F.coalesce(F.col("delay_s"), F.lit(DEFAULT_DELAY_S)))
    return (with_delay.filter(F.col("gap_s") < F.col("delay_s"))
            .select("seq", "run_id", "domain", "gap_s", "delay_s",
                    (F.col("delay_s") - F.col("gap_s")).alias("shortfall_s")))


def crawl_health(fetch_rows: DataFrame, runs: DataFrame) -> DataFrame:
    """One health record per crawl run, runs without fetches included."""
    per_run = fetch_rows.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(is_ok(F.col("status"))).alias("ok_fetches"),
        F.count_if(F.col("status").isNull()).alias("transport_errors"),
        F.count_if(F.col("retry_times") > 0).alias("retried"),
        F.count_if(is_ok(F.col("status")) & ~F.col("rendered") & F.col("_shell_body")).alias("shells"),
        F.min("fetched_at").alias("first_fetch_at"),
        F.max("fetched_at").alias("last_fetch_at"),
    )
    usable = usable_pages(fetch_rows).groupBy("run_id").agg(F.count(F.lit(1)).alias("usable_pages"))
    zero = F.lit(0).cast("bigint")
    out = runs.select("run_id", "source").join(per_run, "run_id", "left").join(usable, "run_id", "left")
    return out.select(
        "run_id", "source",
        *[F.coalesce(F.col(c), zero).alias(c)
          for c in ("fetches", "ok_fetches", "transport_errors", "retried", "shells", "usable_pages")],
        "first_fetch_at", "last_fetch_at",
    )
