"""Sellers behind phone numbers: numbers that ads show together are one seller's."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from autolot.functions.text import clean_text


def smallest_connected(links: DataFrame) -> DataFrame:
    """``high`` and ``low`` for every value of ``links`` (low < high) but the smallest of each
    group: the smallest value that it is linked with, directly or through others.

    Each round first hangs a value's greater neighbours, then its smaller ones, below the
    smallest of all. Chains shrink by about half a round, and no group is ever gathered in
    one task: the smallest neighbour is a combined minimum that is joined back.
    """
    links = links.select("low", "high").distinct().checkpoint()
    while True:
        around = links.unionByName(links.select(F.col("high").alias("low"), F.col("low").alias("high")))
        least = around.groupBy("low").agg(F.least("low", F.min("high")).alias("least"))
        raised = (around.filter("low < high").join(least, "low")
                  .select(F.col("least").alias("low"), "high").distinct().checkpoint())
        least = raised.groupBy("high").agg(F.min("low").alias("least"))
        both = raised.join(least, "high")
        joined = (both.select(F.col("least").alias("low"), "high")
                  .unionByName(both.filter("least < low").select(F.col("least").alias("low"), F.col("low").alias("high")))
                  .distinct().checkpoint())
        if joined.count() == links.count() and joined.join(links, ["low", "high"], "left_anti").isEmpty():
            return joined
        links = joined


def seller_phone_groups(ads: DataFrame) -> DataFrame:
    """One row per phone: its seller (the smallest phone of the group), the seller's number of
    phones, and the number of ads that show any of them."""
    digits = F.transform("phone_nodes", lambda node: F.regexp_replace(node, "[^0-9]", ""))
    shown = (ads.select(F.array_sort(F.array_distinct(F.filter(digits, lambda p: p != ""))).alias("phones"))
             .filter(F.size("phones") > 0).groupBy("phones").agg(F.count(F.lit(1)).alias("ads")).checkpoint())
    first = F.col("phones")[0]
    links = shown.select(first.alias("low"), F.explode("phones").alias("high")).filter("low < high")
    sellers = smallest_connected(links).select(F.col("high").alias("phone"), F.col("low").alias("seller_id"))

    def with_seller(phones: DataFrame) -> DataFrame:
        return phones.join(sellers, "phone", "left").withColumn("seller_id", F.coalesce("seller_id", "phone"))

    phones = with_seller(shown.select(F.explode("phones").alias("phone")).distinct())
    ad_counts = (with_seller(shown.groupBy(first.alias("phone")).agg(F.sum("ads").alias("ads")))
                 .groupBy("seller_id").agg(F.sum("ads").alias("ads")))
    sizes = phones.groupBy("seller_id").agg(F.count(F.lit(1)).alias("phones"))
    return (phones.join(sizes, "seller_id").join(ad_counts, "seller_id")
            .select("phone", "seller_id", "phones", "ads"))


def contact_changes(ads: DataFrame) -> DataFrame:
    """Sellers whose phones or addresses differ from those of their run before.

    A seller is a source and a cleaned name. Their phones in a run are the digits of all
    numbers in their ads there, their addresses the cleaned texts; runs without any are
    skipped for that field. Values are made distinct before they meet in one row, so a
    seller may have any number of ads.
    """
    seller = ["source", "seller_name", "field"]
    named = ads.select("source", "run_id", clean_text("seller_name").alias("seller_name"), "phones",
                       clean_text("seller_address").alias("address")).filter("seller_name is not null")
    phones = F.transform("phones", lambda p: F.struct(F.lit("phone").alias("field"), F.nullif(
        F.regexp_replace(p, "[^0-9]", ""), F.lit("")).alias("value")))
    address = F.array(F.struct(F.lit("address").alias("field"), F.col("address").alias("value")))
    values = named.select("source", "seller_name", "run_id", F.inline(
        F.concat(F.coalesce(phones, F.array().cast("array<struct<field: string, value: string>>")), address)))
    by_run = (values.filter("value is not null").distinct()
              .groupBy(*seller, "run_id").agg(F.array_sort(F.collect_list("value")).alias("now")))
    runs = Window.partitionBy(*seller).orderBy("run_id")
    compared = by_run.withColumns({"prev_run_id": F.lag("run_id").over(runs), "before": F.lag("now").over(runs)})
    return compared.filter("now != before").select(
        *seller, "run_id", "prev_run_id", F.array_except("now", "before").alias("added"),
        F.array_except("before", "now").alias("removed"))
