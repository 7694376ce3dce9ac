"""Damage report of JSON Lines files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autolot.operators.conform import parse_object
from autolot.sources.lines import file_parts


def damaged_files(lines: DataFrame) -> DataFrame:
    """One row per file of ``lines`` (see ``file_lines``): its number of ``lines`` and of
    ``corrupt_lines``, the ``first_corrupt_line`` (from 1, null if none) and whether the
    last one is corrupt (``cut_off``), as after a crash. A byte-order mark makes the
    line it leads corrupt.

    Lines are reduced to a few numbers per part of a file before anything is shuffled.
    """
    _, corrupt = parse_object(F.col("line"))
    parts = file_parts(
        lines.withColumn("corrupt", corrupt), F.count_if("corrupt").alias("bad"),
        F.min(F.when(F.col("corrupt"), F.col("place"))).alias("first_bad"),
        F.min_by("corrupt", "place").alias("starts_bad"), F.max_by("corrupt", "place").alias("ends_bad"))
    only_mark = F.col("marked") & (F.col("before") == 0) & ~F.col("starts_bad")
    first_bad = F.when(only_mark, F.lit(1)).otherwise(F.col("first_bad") - F.col("first") + F.col("before") + 1)
    ends_bad = F.col("ends_bad") | (only_mark & (F.col("lines") == 1))
    return parts.groupBy("path").agg(
        F.sum("lines").alias("lines"), F.sum(F.col("bad") + only_mark.cast("long")).alias("corrupt_lines"),
        F.min(first_bad).alias("first_corrupt_line"), F.max_by(ends_bad, "part").alias("cut_off"))
