"""The exported listing dataset, brought up to date where it lies."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autolot.plans.item_job import materialize_outcomes
from autolot.plans.items import kept_listings, reject_rows, run_metrics
from autolot.session import job_dir
from autolot.sources.run_tables import read_stored
from autolot.sources.sinks import write_json_lines, write_partitioned, write_run_metrics

RUN = ["source", "run_id"]
LOG_SCHEMA = "source string, run_id string, items long, listings long, mark decimal(38,0), refreshed_at timestamp, refresh string"


def run_marks(items: DataFrame, runs: DataFrame) -> DataFrame:
    """Per source and run the number of its items, and a sum over their ``seq`` that
    tells whether a run still has the same ones. Runs of ``runs`` without items count 0."""
    arrivals = items.select(*RUN, "seq").distinct()
    marks = arrivals.groupBy(*RUN).agg(F.count(F.lit(1)).alias("items"),
                                       F.sum(F.xxhash64("seq").cast("decimal(20,0)")).alias("mark"))
    empty = runs.select(*RUN).distinct().join(marks, RUN, "left_anti")
    return marks.unionByName(empty.withColumns({"items": F.lit(0).cast("long"), "mark": F.lit(0)}))


def dataset_log(spark, root: str) -> DataFrame:
    """The latest entry of each source and run in the log of the dataset at ``root``."""
    entries = read_stored(spark, f"{root.rstrip('/')}/log", LOG_SCHEMA)
    latest = F.max_by(F.struct("items", "listings", "mark"), "refreshed_at")
    return entries.groupBy(*RUN).agg(latest.alias("latest")).select(*RUN, "latest.*")


def refresh_dataset(items: DataFrame, runs: DataFrame, root: str, as_of_year: int = 2024) -> DataFrame:
    """Bring the dataset at ``root`` up to date with all ``items``: exports, rejects and run
    metrics per source and run. Returns the runs it wrote, with ``action`` added or redone.

    Only runs whose items changed since the last call are written, each in place of its
    earlier files; the files of all others stay as they are. Items may be added between
    calls but not taken away. The log is written last, so a call that fails is made
    good by the next one.
    """
    spark, root = items.sparkSession, root.rstrip("/")
    known = dataset_log(spark, root).select(*RUN, F.col("items").alias("had"), F.col("mark").alias("old_mark"))
    changed = (run_marks(items, runs).join(known, RUN, "left")
               .filter(~F.col("mark").eqNullSafe(F.col("old_mark")) | ~F.col("items").eqNullSafe(F.col("had")))
               .withColumn("action", F.when(F.coalesce("had", F.lit(0)) == 0, "added").otherwise("redone")))
    work = job_dir(spark, "refresh")
    changed.write.parquet(f"{work}/changed")
    changed = spark.read.schema(changed.schema).parquet(f"{work}/changed")
    if changed.isEmpty():
        return changed.select(*RUN, "action", "items")
    outcomes = materialize_outcomes(spark, items.join(changed.select(*RUN), RUN, "left_semi").select(items.columns),
                                    work, as_of_year)
    write_json_lines(kept_listings(outcomes), f"{root}/export")
    write_partitioned(reject_rows(outcomes), f"{root}/rejects")
    write_run_metrics(run_metrics(outcomes, runs.join(changed.select("run_id"), "run_id", "left_semi")), f"{root}/metrics")
    listings = outcomes.filter(F.col("outcome") == "kept").groupBy(*RUN).agg(F.count(F.lit(1)).alias("listings"))
    entries = changed.join(listings, RUN, "left").select(
        *RUN, "items", F.coalesce("listings", F.lit(0)).alias("listings"), "mark",
        F.current_timestamp().alias("refreshed_at"), F.lit(uuid.uuid4().hex).alias("refresh"))
    entries.coalesce(1).write.mode("append").parquet(f"{root}/log")
    return changed.select(*RUN, "action", "items")
