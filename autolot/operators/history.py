"""Listing history across crawl runs: current state, price changes, arrivals
and removals, and life on the market.

Run ids are ``yyyyMMdd_HHmmss`` text, so their text order is time order.
Each run keeps at most one row per (source, listing id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from autolot.schema import LISTING_COLUMNS

LISTING = ["source", "listing_id"]
CURRENT_VALUES = ["make", "model", "year", "mileage_km", "price_tnd", "region", "seller_phone",
                  "scraped_at"]
CURRENT_COLUMNS = (["source", "listing_id", "first_run_id", "last_run_id", "runs_seen"]
                   + CURRENT_VALUES)


def merge_current(state: DataFrame | None, kept: DataFrame) -> DataFrame:
    """The current-state table after the kept rows of further runs: the row of the
    greatest run wins. Every run must be merged once only; their order doesn't matter.

    ``final`` is false throughout, since any listing may come back.
    """
    rows = kept.select(*LISTING, F.col("run_id").alias("first_run_id"), F.col("run_id").alias("last_run_id"),
                       F.lit(1).cast("long").alias("runs_seen"), *CURRENT_VALUES)
    if state is not None:
        rows = rows.unionByName(state.select(rows.columns))
    latest = F.max_by(F.struct(*CURRENT_VALUES), "last_run_id")
    merged = rows.groupBy(*LISTING).agg(
        F.min("first_run_id").alias("first_run_id"), F.max("last_run_id").alias("last_run_id"),
        F.sum("runs_seen").alias("runs_seen"), latest.alias("latest"))
    return merged.select(*LISTING, "first_run_id", "last_run_id", "runs_seen", "latest.*", F.lit(False).alias("final"))


def current_listings(kept: DataFrame) -> DataFrame:
    """The current-state table of all runs at once."""
    return merge_current(None, kept).select(*CURRENT_COLUMNS)


VERSION_VALUES = [name for name in LISTING_COLUMNS if name not in (*LISTING, "scraped_at")]


def merge_versions(state: DataFrame | None, kept: DataFrame) -> DataFrame:
    """Every version of each listing with the runs it was valid in.

    ``kept`` holds rows of runs later than all in ``state``, the open versions so far.
    A version starts where a listing's row differs from the one before it in any
    field but ``scraped_at``; null equals null. ``final`` tells that a later version
    has taken its place.
    """
    rows = kept.select(*LISTING, F.col("run_id").alias("valid_from_run"), F.lit(1).cast("long").alias("runs_seen"),
                       F.struct(*VERSION_VALUES).alias("fields"), F.lit(None).cast("long").alias("version"),
                       F.lit(None).cast("array<string>").alias("changed"))
    if state is not None:
        rows = rows.unionByName(state.select(*LISTING, "valid_from_run", "runs_seen", "fields", "version", "changed"))
    runs = Window.partitionBy(*LISTING).orderBy("valid_from_run")
    differs = [F.when(~F.col(f"before.{name}").eqNullSafe(F.col(f"fields.{name}")), F.lit(name)) for name in VERSION_VALUES]
    compared = rows.withColumn("before", F.lag("fields").over(runs)).withColumn("changed", F.coalesce(
        "changed", F.when(F.col("before").isNull(), F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differs)))))
    starts = F.col("version").isNotNull() | F.col("before").isNull() | (F.size("changed") > 0)
    # An open version comes first of its listing's rows and brings its number with it.
    # All windows share one order, so that the wide rows are sorted once.
    numbered = compared.select(
        *LISTING, "valid_from_run", "fields", "changed", starts.alias("starts"),
        F.sum(F.when(starts, F.coalesce("version", F.lit(1).cast("long")))).over(runs).alias("version"),
        (F.sum("runs_seen").over(runs) - F.col("runs_seen")).alias("seen_before"),
        F.sum("runs_seen").over(runs.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("seen_in_all"))
    versions = numbered.filter("starts").withColumns({
        "valid_to_run": F.lead("valid_from_run").over(runs),
        "runs_seen": F.coalesce(F.lead("seen_before").over(runs), "seen_in_all") - F.col("seen_before")})
    return versions.select(
        *LISTING, "version", "valid_from_run", "valid_to_run", "runs_seen", "fields", "changed",
        F.col("valid_to_run").isNotNull().alias("final"))


def listing_price_history(kept: DataFrame) -> DataFrame:
    """Each price change of a listing between consecutive runs that kept it
    (null counts as a value of its own; the first sighting is no change)."""
    w = Window.partitionBy(*LISTING).orderBy("run_id")
    seq = (kept.select(*LISTING, "run_id", "price_tnd")
           .withColumn("prev_run_id", F.lag("run_id").over(w))
           .withColumn("old_price", F.lag("price_tnd").over(w)))
    return (seq.filter(F.col("prev_run_id").isNotNull() & ~F.col("old_price").eqNullSafe(F.col("price_tnd")))
            .select(*LISTING, "run_id", "prev_run_id", "old_price",
                    F.col("price_tnd").alias("new_price")))


def new_and_removed_listings(kept: DataFrame, runs: DataFrame) -> DataFrame:
    """Per source and run, listings new since the source's previous run and
    listings gone since it; runs without items count as runs."""
    w = Window.partitionBy("source").orderBy("run_id")
    run_pairs = (runs.select("source", "run_id").distinct()
                 .withColumn("prev_run_id", F.lag("run_id").over(w))
                 .filter(F.col("prev_run_id").isNotNull()))
    present = kept.select("source", "run_id", "listing_id").distinct()
    prev_present = present.select("source", F.col("run_id").alias("prev_run_id"), "listing_id")
    # Present now, absent in the previous run.
    now = present.join(run_pairs, ["source", "run_id"])
    new = (now.join(prev_present, ["source", "prev_run_id", "listing_id"], "left_anti")
           .select("source", "run_id", "listing_id", F.lit("new").alias("change")))
    # Present in the previous run, absent now.
    before = prev_present.join(run_pairs, ["source", "prev_run_id"])
    removed = (before.join(present, ["source", "run_id", "listing_id"], "left_anti")
               .select("source", "run_id", "listing_id", F.lit("removed").alias("change")))
    return new.unionByName(removed)


def listing_lifecycle(kept: DataFrame) -> DataFrame:
    """When and how often each listing was seen, and its first and last price."""
    return kept.groupBy(*LISTING).agg(
        F.min("scraped_at").alias("first_seen_at"),
        F.max("scraped_at").alias("last_seen_at"),
        F.count_distinct("run_id").alias("runs_seen"),
        F.min_by("price_tnd", "run_id").alias("first_price"),
        F.max_by("price_tnd", "run_id").alias("last_price"),
        F.min("posted_at").alias("first_posted_at"),
    )


def days_on_market(kept: DataFrame) -> DataFrame:
    """Calendar days (UTC) from each listing's first posting date to its last sighting:
    negative if it was posted later, null if no run knew the posting date."""
    dates = kept.groupBy(*LISTING).agg(F.to_date(F.min("posted_at")).alias("first_posted_on"),
                                       F.to_date(F.max("scraped_at")).alias("last_seen_on"))
    return dates.withColumn("days_on_market", F.date_diff("last_seen_on", "first_posted_on"))
