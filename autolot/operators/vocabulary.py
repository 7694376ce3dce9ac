"""Cleaned ad values through vocabularies that a caller keeps in a table.

A vocabulary has the columns ``field``, ``alias`` and ``value`` and may have any size:
it is joined, and Spark broadcasts it only if it is small. Case doesn't matter; of
several values of one alias the first in text order counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from autolot.functions.text import clean_text, title_case
from autolot.functions.vocab import VOCABULARIES
from autolot.operators.normalize import condition_key

# Field of the vocabulary -> raw text of the ad and the cleaned value it gives.
FIELDS = {"make": ("make_text", "make"), "region": ("governorate_text", "region"), "fuel": ("energy_text", "fuel_type"),
          "gearbox": ("gearbox_text", "gearbox_type"), "condition": ("condition_text", "global_status")}


def builtin_vocabulary(spark: SparkSession) -> DataFrame:
    """The vocabulary that the library's own column functions use, as a table."""
    rows = [(field, alias, value) for field, entries in VOCABULARIES.items() for alias, value in entries.items()]
    return spark.createDataFrame(rows, "field string, alias string, value string")


def _prepared(field: str) -> Column:
    """An ad's text as its vocabulary matches it, in its own case."""
    text = FIELDS[field][0]
    return F.nullif(condition_key(text), F.lit("")) if field == "condition" else clean_text(text)


def _by_alias(vocabulary: DataFrame, name: str) -> DataFrame:
    return vocabulary.groupBy("field", F.lower("alias").alias("text")).agg(F.min("value").alias(name))


def _or_default(value: str, field: Column, text: Column) -> Column:
    """A vocabulary's answer; on a miss the text in title case for makes and regions, else Unknown."""
    return F.coalesce(value, F.when(field.isin("make", "region"), title_case(text)).otherwise(F.lit("Unknown")))


def vocabulary_values(ads: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``seq`` with make, region, fuel_type, gearbox_type and global_status of each ad."""
    rows = ads.select("seq", *[_prepared(field).alias(f"_{field}") for field in FIELDS])
    entries = _by_alias(vocabulary, "_value")
    for field, (_, name) in FIELDS.items():
        own = entries.filter(F.col("field") == field).select(F.col("text").alias("_text"), "_value")
        text = F.col(f"_{field}")
        rows = rows.join(own, F.lower(text) == F.col("_text"), "left").withColumn(
            name, _or_default("_value", F.lit(field), text)).drop("_text", "_value")
    return rows.select("seq", *[name for _, name in FIELDS.values()])


def vocabulary_changes(ads: DataFrame, old: DataFrame, new: DataFrame) -> DataFrame:
    """Ad texts whose cleaned value differs between two vocabularies, with the number of ads.

    Equal texts are counted before they meet the vocabularies.
    """
    texts = ads.select(F.inline(F.array(*[F.struct(F.lit(f).alias("field"), _prepared(f).alias("own")) for f in FIELDS])))
    counted = texts.filter("own is not null").groupBy("field", F.lower("own").alias("text")).agg(
        F.min("own").alias("own"), F.count(F.lit(1)).alias("ads"))
    both = counted.join(_by_alias(old, "old"), ["field", "text"], "left").join(_by_alias(new, "new"), ["field", "text"], "left")
    answer = lambda name: _or_default(name, F.col("field"), F.col("own"))
    return both.select("field", "text", answer("old").alias("old_value"), answer("new").alias("new_value"), "ads").filter(
        "old_value != new_value")
