"""Tables that grow run by run at a place the caller names.

Beside its rows a table keeps a log of the runs it holds. A call adds the runs
that the log lacks; the log is written last, so a call that fails leaves the table
as it was and the next one does the work again. Nothing stored is ever deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LOG_SCHEMA = "number long, batch string, run_id string"


def read_stored(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The Parquet table at ``path``, or an empty one if nothing was written there yet."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    if place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def _stored_rows(spark: SparkSession, root: str, schema: StructType, batches: list[str]) -> DataFrame:
    """The table after ``batches``: rows that are final come from all of them, the others from the last."""
    rows = read_stored(spark, f"{root}/rows", StructType([*schema.fields]).add("batch", "string"))
    newest = batches[-1] if batches else None
    return rows.filter(F.col("batch").isin(batches) & (F.col("final") | F.col("batch").eqNullSafe(F.lit(newest)))).drop("batch")


def apply_runs(rows: DataFrame, root: str, merge: Callable[[DataFrame | None, DataFrame], DataFrame],
               in_order: bool = False) -> DataFrame:
    """Add to the table at ``root`` those runs of ``rows`` that it lacks, and return the whole table.

    ``merge`` makes the table's rows from its open rows (None at first) and the new
    ones. Its column ``final`` marks rows that no later run can change: they are
    stored once and not passed to ``merge`` again. With ``in_order``, runs older
    than the newest one applied are refused.
    """
    spark, root = rows.sparkSession, root.rstrip("/")
    schema = merge(None, rows).schema
    log = read_stored(spark, f"{root}/log", LOG_SCHEMA)
    # One row per call.
    known = log.groupBy("number", "batch").agg(F.max("run_id").alias("newest")).orderBy("number").collect()
    batches = [row["batch"] for row in known]
    new = rows.join(log.select("run_id"), "run_id", "left_anti") if known else rows
    runs = [row["run_id"] for row in new.select("run_id").distinct().orderBy("run_id").collect()]
    if not runs:
        return _stored_rows(spark, root, schema, batches).drop("final")
    newest = max((row["newest"] for row in known), default=None)
    if in_order and newest is not None and runs[0] < newest:
        raise ValueError(f"run {runs[0]} is older than run {newest}, which the table at {root} already holds")
    stored = _stored_rows(spark, root, schema, batches).filter(~F.col("final")) if known else None
    batch = f"{len(batches):06d}-{uuid.uuid4().hex[:8]}"
    merged = merge(stored, new).withColumn("batch", F.lit(batch))
    merged.write.mode("append").partitionBy("batch", "final").parquet(f"{root}/rows")
    (spark.createDataFrame([(len(batches), batch, run) for run in runs], LOG_SCHEMA)
     .coalesce(1).write.mode("append").parquet(f"{root}/log"))
    return _stored_rows(spark, root, schema, [*batches, batch]).drop("final")
