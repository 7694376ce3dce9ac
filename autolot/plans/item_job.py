"""Run the item job end to end and write its sinks.

The resolved outcome of every arrival is written once to the job folder,
partitioned by outcome; that cuts the lineage (a lost executor re-reads files
instead of re-running the dedup shuffle) and lets each sink read only the
partitions it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from autolot.plans.items import (
    item_outcomes, kept_listings, reject_rows, run_counts, run_metrics,
)
from autolot.sources.sinks import (
    write_json_lines, write_partitioned, write_rejects, write_run_metrics,
)


def materialize_outcomes(spark: SparkSession, items: DataFrame, out_dir: str,
                         as_of_year: int = 2024) -> DataFrame:
    """Resolve outcomes and write them to ``<out_dir>/outcomes``; return the
    written table."""
    path = f"{out_dir.rstrip('/')}/outcomes"
    outcomes = item_outcomes(items, as_of_year)
    outcomes.write.mode("overwrite").partitionBy("outcome").parquet(path)
    return spark.read.schema(outcomes.schema).parquet(path)


def run_item_job(spark: SparkSession, items: DataFrame, runs: DataFrame, out_dir: str,
                 as_of_year: int = 2024) -> dict[str, DataFrame]:
    """Validate, deduplicate and export items; write rejects, run metrics and
    per-run counts.  Returns the written outputs as DataFrames."""
    out_dir = out_dir.rstrip("/")
    outcomes = materialize_outcomes(spark, items, out_dir, as_of_year)
    kept = kept_listings(outcomes)
    write_json_lines(kept, f"{out_dir}/export")
    rejects = reject_rows(outcomes)
    write_rejects(rejects, f"{out_dir}/rejects")
    metrics = run_metrics(outcomes, runs)
    write_run_metrics(metrics, f"{out_dir}/metrics")
    counts = run_counts(outcomes).drop("_last_item_at")
    write_partitioned(counts, f"{out_dir}/counts", "json")
    return {
        "outcomes": outcomes,
        "kept": kept,
        "rejects": spark.read.schema(rejects.schema).parquet(f"{out_dir}/rejects"),
        "metrics": metrics,
        "counts": counts,
    }
