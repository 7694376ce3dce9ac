"""How often each listing field is filled, run by run: a sudden drop shows that a
site's layout changed and extraction no longer finds the field."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField

from autolot.functions.text import strip_ws
from autolot.schema import LISTING_ITEMS_SCHEMA

FIELDS = [f for f in LISTING_ITEMS_SCHEMA.fields if f.name not in ("seq", "source", "run_id")]
# Category fields in which the text "Unknown" stands for a missing value.
UNKNOWN_IS_MISSING = ["fuel_type", "gearbox_type", "global_status", "seller_type"]


def is_filled(field: StructField) -> Column:
    """Whether a value is there: not null, NaN, blank text, an empty list or an unknown category."""
    value = F.col(field.name)
    filled = value.isNotNull()
    if isinstance(field.dataType, DoubleType):
        filled &= ~F.isnan(value)
    elif isinstance(field.dataType, ArrayType):
        filled &= F.size(value) > 0
    elif isinstance(field.dataType, StringType):
        filled &= strip_ws(value) != ""
        if field.name in UNKNOWN_IS_MISSING:
            filled &= value != "Unknown"
    return F.coalesce(filled, F.lit(False))


def field_completeness(items: DataFrame) -> DataFrame:
    """One row per source, run and field, with the change against the source's previous run.

    Rows shrink to flags in the scan, and each run to one row of counts, before
    anything is laid out by field.
    """
    flags = items.select("seq", "source", "run_id", *[is_filled(f).alias(f.name) for f in FIELDS])
    per_run = flags.dropDuplicates(["seq"]).groupBy("source", "run_id").agg(
        F.count(F.lit(1)).alias("items"), *[F.count_if(f.name).alias(f.name) for f in FIELDS])
    by_field = per_run.unpivot(["source", "run_id", "items"], [f.name for f in FIELDS], "field", "filled")
    previous = F.lag("fill_rate").over(Window.partitionBy("source", "field").orderBy("run_id"))
    return (by_field.withColumn("fill_rate", F.col("filled") / F.col("items"))
            .withColumn("prev_fill_rate", previous)
            .select("source", "run_id", "field", "items", "filled", "fill_rate", "prev_fill_rate",
                    (F.col("fill_rate") - F.col("prev_fill_rate")).alias("change")))
