"""Text files read line by line, with line numbers, by as many tasks as their size asks for.

Spark splits a large file and reads the parts in separate tasks, each of which knows
its own lines only. The lines of each part are counted; a running total over the
parts of a file gives the number of each part's first line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the uncompressed files below ``folder``: ``path``, ``size`` of the file,
    the ``part`` of it (by first byte), the line's ``place`` in growing order, and ``line``.
    Only a line feed ends a line."""
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(folder)
    return lines.select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size"),
        F.col("_metadata.file_block_start").alias("part"), F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"))


def file_parts(lines: DataFrame, *counts: Column) -> DataFrame:
    """Per ``path`` and ``part`` its number of ``lines``, the place of its ``first`` one, the lines ``before``
    it in the file, and ``counts``. ``marked`` tells that the file begins with a byte-order mark, which
    Spark leaves out of the first line: the lines are then three bytes short of the file's size."""
    parts = lines.groupBy("path", "size", "part").agg(
        F.count(F.lit(1)).alias("lines"), F.min("place").alias("first"),
        F.sum(F.octet_length("line") + F.lit(1).cast("long")).alias("bytes"), *counts)
    file = Window.partitionBy("path")
    earlier = file.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return parts.withColumns({"before": F.coalesce(F.sum("lines").over(earlier), F.lit(0)),
                              "marked": F.col("size") - F.sum("bytes").over(file) >= 2}).drop("size", "bytes")


def numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``path``, ``line_no`` (from 1) and ``line`` of all files below ``folder``, a leading byte-order mark included.

    Lines are written once to the checkpoint folder, so that they are numbered in the parts they were counted in.
    """
    lines = file_lines(spark, folder).checkpoint()
    line_no = F.col("place") - F.col("first") + F.col("before") + 1
    marked = F.when(F.col("marked") & (F.col("line_no") == 1), F.lit("\ufeff")).otherwise(F.lit(""))
    return (lines.join(file_parts(lines), ["path", "part"]).withColumn("line_no", line_no)
            .select("path", "line_no", F.concat(marked, "line").alias("line")))
