"""Scans of the raw tables with their declared schemas.

Reading with an explicit schema skips footer inference, fixes the column types
the jobs rely on, and lets Catalyst prune columns and push filters into the
Parquet scan of each job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from autolot.schema import TABLE_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table (``<base_dir>/<name>.parquet``) with its declared schema."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def read_table_stream(spark: SparkSession, base_dir: str, name: str,
                      max_files_per_trigger: int | None = 1000) -> DataFrame:
    """Read one raw table as a file stream: every new Parquet file named for the
    table in ``base_dir`` (``<name>.parquet`` or ``<name>-*.parquet``), or in a
    folder of such a name, is a new arrival.  A micro-batch takes at most
    ``max_files_per_trigger`` files, so a long backlog is worked off in parts."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{base_dir.rstrip('/')}/{name}{{.parquet,-*.parquet}}")
