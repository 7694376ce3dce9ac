"""Structured Streaming ingest of listing items and fetches.

Each micro-batch is resolved with the batch job's own operators.  What has
arrived before is remembered beside the checkpoint, one narrow row per item (see
``seen``): a batch reads only the runs it touches.  An item counts once
however often it is delivered, in whatever order.  A key that was exported stays
with that item; should one with a lower ``seq`` arrive later, it is a duplicate.
Every output of a batch goes to a folder named for its batch id with overwrite,
so a batch replayed after a failure rewrites the same files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autolot.operators import fetchlog
from autolot.operators.dedup import LISTING_KEY, first_wins
from autolot.operators.validate import with_errors
from autolot.plans.items import as_listing_record, json_object
from autolot.sources.tables import read_table_stream
from autolot.streaming.seen import SeenLog

SEEN_ITEMS = "seq long, source string, listing_id string, outcome string, run_id string"
SEEN_FETCHES = "seq long, source string, domain string, status int, run_id string"
COUNTS = ("validated", "invalid", "duplicate", "written")


def resolve_batch(batch: DataFrame, seen: DataFrame) -> DataFrame:
    """Outcomes (kept, duplicate, invalid) of the items not in ``seen``, which
    holds the earlier items of the same runs with their outcomes."""
    fresh = first_wins(batch.join(seen.select("seq"), "seq", "left_anti"))
    taken = seen.filter("outcome = 'kept'").select(*LISTING_KEY, F.col("seq").alias("_taken"))
    late = (F.col("outcome") != "invalid") & F.col("_taken").isNotNull()
    return (fresh.join(taken, LISTING_KEY, "left")
            .withColumns({"outcome": F.when(late, "duplicate").otherwise(F.col("outcome")),
                          "kept_seq": F.when(late, F.col("_taken")).otherwise(F.col("kept_seq"))})
            .select(*fresh.columns))


def _resolved(batch: DataFrame, batch_id: int, checkpoint: str, as_of_year: int) -> DataFrame:
    """Resolve a micro-batch, write it beside the checkpoint's logs and remember its items."""
    spark = batch.sparkSession
    arrived = f"{checkpoint}/arrived/batch_id={batch_id}"
    with_errors(batch, as_of_year).write.mode("overwrite").parquet(arrived)
    items = spark.read.parquet(arrived)
    runs = [r.run_id for r in items.select("run_id").distinct().collect()]
    log = SeenLog(spark, f"{checkpoint}/seen", SEEN_ITEMS)
    seen = log.before(batch_id, runs)
    outcomes = f"{checkpoint}/outcomes/batch_id={batch_id}"
    resolve_batch(items, seen).write.mode("overwrite").parquet(outcomes)
    resolved = spark.read.schema(items.schema.add("kept_seq", "long")).parquet(outcomes)
    log.add(batch_id, resolved)
    return resolved


def _write_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Write one micro-batch's exports and the updated counts under its batch id."""
    part = f"batch_id={batch_id}"
    kept = as_listing_record(batch.filter(F.col("outcome") == "kept"))
    kept.write.mode("overwrite").parquet(f"{out_dir}/kept/{part}")
    lines = kept.select(F.col("source").alias("site"), "run_id", json_object(kept).alias("value"))
    (lines.write.mode("overwrite").partitionBy("site", "run_id").option("compression", "none")
     .text(f"{out_dir}/export/{part}"))
    totals = batch.groupBy("source", "run_id").agg(
        F.count(F.lit(1)).alias("validated"),
        F.count_if(F.col("outcome") == "invalid").alias("invalid"),
        F.count_if(F.col("outcome") == "duplicate").alias("duplicate"),
        F.count_if(F.col("outcome") == "kept").alias("written"),
    )
    if batch_id:
        before = batch.sparkSession.read.parquet(f"{out_dir}/count_totals/batch_id={batch_id - 1}")
        totals = totals.unionByName(before).groupBy("source", "run_id").agg(
            *[F.sum(c).alias(c) for c in COUNTS])
    totals.write.mode("overwrite").parquet(f"{out_dir}/count_totals/{part}")


def running_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Counts per source and run as of the last micro-batch."""
    totals = spark.read.parquet(f"{out_dir}/count_totals")
    last = totals.agg(F.max("batch_id")).first()[0]
    return totals.filter(F.col("batch_id") == F.lit(last)).drop("batch_id")


def _run(items: DataFrame, checkpoint: str, sink) -> None:
    """Process every available micro-batch, then stop."""
    query = (items.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def run_item_ingest(spark: SparkSession, items: DataFrame, out_dir: str, checkpoint: str,
                    as_of_year: int = 2024) -> None:
    """Validate, deduplicate and export the items that have arrived; call again
    with the same folders to go on with new ones."""
    _run(items, checkpoint, lambda batch, batch_id: _write_batch(
        _resolved(batch, batch_id, checkpoint, as_of_year), batch_id, out_dir))


def read_kept(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/kept").drop("batch_id")


def run_first_wins(spark: SparkSession, items: DataFrame, out_dir: str, checkpoint: str,
                   as_of_year: int = 2024) -> None:
    """Write the first valid item per (run, source, listing id) under ``first_wins``."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        resolved = _resolved(batch, batch_id, checkpoint, as_of_year)
        (resolved.filter("outcome = 'kept'").select(*LISTING_KEY, "seq").write.mode("overwrite")
         .parquet(f"{out_dir}/first_wins/batch_id={batch_id}"))

    _run(items, checkpoint, sink)


def run_response_counts(spark: SparkSession, archive: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Keep response counts per source, domain and status up to date.

    Every fetch counts once, by ``seq``, however often and late it is delivered. Each
    micro-batch writes all counts as they then stand under its batch id.
    """
    log = SeenLog(spark, f"{checkpoint}/seen", SEEN_FETCHES)
    keys = ["source", "domain", "status"]

    def sink(batch: DataFrame, batch_id: int) -> None:
        fetches = batch.filter(F.col("status").isNotNull()).select(
            "seq", "source", fetchlog.domain("url").alias("domain"), "status", "run_id").dropDuplicates(["seq"])
        runs = [r.run_id for r in fetches.select("run_id").distinct().collect()]
        new = log.add(batch_id, fetches.join(log.before(batch_id, runs).select("seq"), "seq", "left_anti"))
        counts = new.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
        if batch_id:
            earlier = spark.read.schema(counts.schema).parquet(f"{out_dir}/counts/batch_id={batch_id - 1}")
            counts = counts.unionByName(earlier).groupBy(*keys).agg(F.sum("n").alias("n"))
        counts.write.mode("overwrite").parquet(f"{out_dir}/counts/batch_id={batch_id}")

    _run(archive, checkpoint, sink)


def latest_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Response counts as of the last micro-batch."""
    counts = spark.read.parquet(f"{out_dir}/counts")
    last = counts.agg(F.max("batch_id")).first()[0]
    return counts.filter(F.col("batch_id") == F.lit(last)).drop("batch_id")


def item_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Listing items arriving as Parquet files or folders (``listing_items*.parquet``) in ``folder``."""
    return read_table_stream(spark, folder, "listing_items", max_files_per_trigger)
