"""Sinks: JSON Lines export, rejects, run metrics and caller-chosen formats.

Exports are partitioned by site and run with dynamic partition overwrite, so
re-running one run replaces exactly its own files and keeps the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from autolot.plans.items import json_object


def _dynamic(writer):
    return writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")


def write_json_lines(kept: DataFrame, path: str) -> int:
    """JSON Lines per source and run: ``<path>/site=<source>/run_id=<run>/``. Returns the
    number of lines, counted as they are written.

    Each line holds all 31 listing keys (``site`` repeats ``source`` because
    partition columns are left out of the files). Rows are dealt by source and run
    first: a small run is one file, a large one several of about equal size.
    """
    written = Observation("written")
    lines = kept.select(F.col("source").alias("site"), "run_id", json_object(kept).alias("value"))
    dealt = lines.hint("rebalance", F.col("site"), F.col("run_id")).observe(written, F.count(F.lit(1)).alias("lines"))
    _dynamic(dealt.write.partitionBy("site", "run_id")).option("compression", "none").text(path)
    return written.get["lines"]


def write_rejects(rejects: DataFrame, path: str) -> None:
    """Dropped items, partitioned by outcome (invalid, duplicate)."""
    _dynamic(rejects.write.partitionBy("outcome")).parquet(path)


def write_run_metrics(metrics: DataFrame, path: str) -> None:
    """One metrics record per source and run; earlier runs' records stay."""
    out = metrics.withColumn("site", F.col("source"))
    _dynamic(out.write.partitionBy("site", "run_id")).json(path)


def write_partitioned(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """A table written per source and run with dynamic partition overwrite."""
    out = df.withColumn("site", F.col("source"))
    _dynamic(out.write.partitionBy("site", "run_id")).format(fmt).save(path)


EXPORT_FORMATS = ("json", "parquet", "csv")
# Text comes back from CSV as it was: quotes doubled, outer spaces kept, null apart from empty.
CSV_TEXT = {"escape": '"', "quoteAll": True, "nullValue": "\\N", "emptyValue": "", "lineSep": "\n",
            "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def _csv_text(text: Column) -> Column:
    r"""Text that could be taken for the null mark ``\N`` gets one more backslash."""
    return F.when(text.rlike(r"^\\+N$"), F.concat(F.lit("\\"), text)).otherwise(text)


def _text_of_csv(text: Column) -> Column:
    return F.when(text.rlike(r"^\\\\+N$"), F.substring(text, 2, 1 << 30)).otherwise(text)


def write_listings(df: DataFrame, path: str, fmt: str = "json") -> None:
    """Write rows to the new folder ``path`` in ``fmt`` (json, parquet or csv), UTF-8.

    Array columns are JSON-encoded for CSV, which has no array type.
    """
    if fmt not in EXPORT_FORMATS:
        raise ValueError(f"unsupported format {fmt!r}; use one of {EXPORT_FORMATS}")
    writer_df = df
    if fmt == "csv":
        writer_df = df.select(*[
            F.to_json(F.col(f.name)).alias(f.name) if f.dataType.typeName() == "array"
            else _csv_text(F.col(f.name)).alias(f.name) if f.dataType.typeName() == "string" else F.col(f.name)
            for f in df.schema.fields])
    writer = writer_df.write.format(fmt)
    if fmt == "json":
        writer = writer.option("ignoreNullFields", "false").option(
            "timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    if fmt == "csv":
        writer = writer.option("header", "true").option("encoding", "UTF-8").option(
            "timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").options(**CSV_TEXT)
    writer.save(path)


def read_listings(spark, path: str, schema, fmt: str = "json") -> DataFrame:
    """Read back what ``write_listings`` wrote, with the same schema."""
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "json":
        return (spark.read.schema(schema)
                .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(path))
    array_cols = [f.name for f in schema.fields if f.dataType.typeName() == "array"]
    from pyspark.sql.types import StringType, StructField, StructType
    text_schema = StructType([
        StructField(f.name, StringType()) if f.name in array_cols else f for f in schema.fields])
    raw = (spark.read.schema(text_schema).option("header", "true").option("encoding", "UTF-8")
           .options(multiLine=True, **CSV_TEXT).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
           .csv(path))
    return raw.select(*[
        F.from_json(F.col(f.name), f.dataType).alias(f.name) if f.name in array_cols
        else _text_of_csv(F.col(f.name)).alias(f.name) if f.dataType.typeName() == "string" else F.col(f.name)
        for f in schema.fields])
