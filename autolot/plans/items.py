"""The item job: validate arriving listing items, keep the first valid item per
run, source and listing id, and derive the export, rejects and run metrics.

One projection adds the rule failures, one window resolves first-wins, and
every output below is a narrow projection or a small aggregate of that frame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autolot.functions.dates import iso_utc_text
from autolot.operators.dedup import LISTING_KEY, first_wins, fingerprint, one_per_seq
from autolot.operators.validate import with_errors
from autolot.schema import LISTING_FIELDS, LISTING_COLUMNS

ITEM_KEEP_COLUMNS = ["seq", "run_id"] + LISTING_COLUMNS


def validated_items(items: DataFrame, as_of_year: int = 2024) -> DataFrame:
    """One row per arrival (distinct ``seq``) with ``errors`` and ``outcome``."""
    return with_errors(one_per_seq(items), as_of_year)


def item_outcomes(items: DataFrame, as_of_year: int = 2024) -> DataFrame:
    """Every arrival once, with outcome ``kept``, ``duplicate`` or ``invalid``,
    its ``errors`` and, for duplicates, the ``kept_seq`` that won its key."""
    return first_wins(with_errors(items, as_of_year), LISTING_KEY)


def as_listing_record(df: DataFrame) -> DataFrame:
    """Project to ``seq``, ``run_id`` and the 31 listing fields in order, typed.

    Bounded integers are narrowed only here, after the range rules passed.
    """
    cols = [F.col("seq").cast("bigint"), F.col("run_id")]
    for name, dtype in LISTING_FIELDS:
        if name in df.columns:
            cols.append(F.col(name).cast(dtype).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*cols)


def kept_listings(outcomes: DataFrame) -> DataFrame:
    """The surviving listing rows: one per kept item."""
    return as_listing_record(outcomes.filter(F.col("outcome") == "kept"))


def kept_rows(items: DataFrame, as_of_year: int = 2024, columns: list[str] | None = None) -> DataFrame:
    """The surviving listing rows straight from the items, for jobs that don't need the rejects.

    The first valid item of a key is found by a minimum that is combined before the one
    shuffle, with only ``columns`` (default: seq and all listing fields) beside the key.
    """
    valid = as_listing_record(with_errors(items, as_of_year).filter(F.col("outcome") == "valid"))
    names = [c for c in columns or ITEM_KEEP_COLUMNS if c not in LISTING_KEY] or ["seq"]
    first = valid.groupBy(*LISTING_KEY).agg(F.min_by(F.struct(*names), "seq").alias("first"))
    order = [c for c in ITEM_KEEP_COLUMNS if c in LISTING_KEY or c in names]
    return first.select(*[F.col(c if c in LISTING_KEY else f"first.{c}") for c in order])


def reject_rows(outcomes: DataFrame) -> DataFrame:
    """Every dropped item: invalid ones with their errors, duplicates with the
    seq that was kept and an empty error list."""
    return (outcomes.filter(F.col("outcome") != "kept")
            .select("seq", "source", "run_id", "url", "listing_id", "outcome", "errors",
                    "kept_seq"))


def valid_reject_split(items: DataFrame, as_of_year: int = 2024) -> DataFrame:
    return validated_items(items, as_of_year).select("seq", "outcome", "errors")


def listing_fingerprints(items: DataFrame, as_of_year: int = 2024) -> DataFrame:
    """Fingerprint of source and listing id for each valid arrival."""
    return (validated_items(items, as_of_year)
            .filter(F.col("outcome") == "valid")
            .select("seq", "source", "listing_id",
                    fingerprint(F.col("source"), F.col("listing_id")).alias("fingerprint")))


def reject_reasons(items: DataFrame, as_of_year: int = 2024) -> DataFrame:
    """Failure counts per source, run, field and rule (an item adds to each of
    its errors)."""
    failures = (validated_items(items, as_of_year)
                .select("source", "run_id", F.explode("errors").alias("e")))
    return (failures.groupBy("source", "run_id", F.col("e.field").alias("field"),
                             F.col("e.rule").alias("rule"))
            .agg(F.count(F.lit(1)).alias("n")))


def run_counts(outcomes: DataFrame) -> DataFrame:
    """Validation, duplicate and written counts per source and run."""
    return (outcomes.groupBy("source", "run_id").agg(
        F.count(F.lit(1)).alias("items_validated"),
        F.count_if(F.col("outcome") == "invalid").alias("items_invalid"),
        F.count_if(F.col("outcome") == "duplicate").alias("items_duplicate"),
        F.count_if(F.col("outcome") == "kept").alias("items_scraped"),
        F.max("scraped_at").alias("_last_item_at"),
    ))


def run_metrics(outcomes: DataFrame, runs: DataFrame) -> DataFrame:
    """One metrics record per crawl run, runs without items included.

    ``finished_at`` is the latest item time of the run (its start when empty),
    a value derived from the data rather than from the clock.
    """
    per_run = run_counts(outcomes).drop("source")
    per_run = per_run.groupBy("run_id").agg(
        *[F.sum(c).alias(c) for c in ("items_validated", "items_invalid", "items_duplicate",
                                       "items_scraped")],
        F.max("_last_item_at").alias("_last_item_at"))
    joined = runs.select("run_id", "source", "started_at").join(per_run, "run_id", "left")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "source", "run_id", "started_at",
        F.coalesce(F.greatest("_last_item_at", "started_at"), F.col("started_at")).alias("finished_at"),
        *[F.coalesce(F.col(c), zero).alias(c)
          for c in ("items_validated", "items_invalid", "items_duplicate", "items_scraped")],
        (F.coalesce(F.col("items_invalid"), zero) + F.coalesce(F.col("items_duplicate"), zero))
        .alias("items_dropped"),
    )


def json_object(df: DataFrame) -> F.Column:
    """The export line of a listing row: one JSON object with the 31 keys,
    nulls written, non-ASCII unescaped, timestamps as ISO text in UTC."""
    fields = []
    for name, _ in LISTING_FIELDS:
        if name in ("posted_at", "scraped_at"):
            fields.append(iso_utc_text(F.col(name)).alias(name))
        else:
            fields.append(F.col(name))
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def json_projection(kept: DataFrame) -> DataFrame:
    return kept.select("seq", json_object(kept).alias("line"))
