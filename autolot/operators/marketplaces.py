"""Cars on a marketplace whose pages list their facts as terms and descriptions, and
the same cars elsewhere."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from autolot.functions.html import definition_list
from autolot.functions.text import clean_text
from autolot.session import ship_package

FACTS = "source string, url string, fetched_at timestamp, seq long, facts array<struct<label: string, value: string>>"
# Labels of the page's facts, in lower case, and the fields they fill.
LABELS = {"marque": "make", "modèle": "model", "année": "year", "kilométrage": "mileage_km", "prix": "price",
          "téléphone": "phone"}
MATCHED = ["make", "model", "year", "mileage_km", "phone"]


def digits(text) -> Column:
    """The digits 0-9 of a text; null if it has none."""
    return F.nullif(F.regexp_replace(text, "[^0-9]", ""), F.lit(""))


def page_facts(pages: DataFrame, list_class: str = "facts") -> DataFrame:
    """The labelled facts of each page, read where the page lies."""
    ship_package(pages.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("label", pa.string()), ("value", pa.string())]))
        for batch in batches:
            facts = [[{"label": label, "value": value} for label, value in definition_list(
                body.as_py().decode("utf-8", errors="replace"), list_class)] for body in batch.column(4)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(facts, kind)],
                                             names=["source", "url", "fetched_at", "seq", "facts"])

    return pages.select("source", "url", "fetched_at", "seq", "body").mapInArrow(read, FACTS)


def partner_cars(facts: DataFrame) -> DataFrame:
    """One car per url, from its latest fetch: make, model, year, mileage_km, price and phone.

    The first term of a label counts, in any case. Years, mileages, prices and phones are
    read from their digits alone; what has none is null.
    """
    latest = facts.groupBy("url").agg(F.max_by(F.struct("source", "facts"), F.struct("fetched_at", "seq")).alias("page"))
    terms = latest.select("url", "page.source", F.posexplode_outer("page.facts").alias("place", "fact"))
    read = terms.select("url", "source", "place", F.lower(clean_text("fact.label")).alias("label"),
                        clean_text("fact.value").alias("value"))
    cars = read.groupBy("url", "source").agg(*[
        F.min_by("value", F.when(F.col("label") == label, F.col("place"))).alias(name) for label, name in LABELS.items()])
    return cars.withColumns({
        "year": digits("year").try_cast("long"), "mileage_km": digits("mileage_km").try_cast("long"),
        "price": digits("price").try_cast("double"), "phone": digits("phone")})


def offered_elsewhere(cars: DataFrame, current: DataFrame) -> DataFrame:
    """Every current listing of another source that is one of ``cars`` by make, model, year,
    mileage and phone, with both prices. Nulls match nothing."""
    same = lambda name: F.lower(clean_text(name)).alias(name)
    here = cars.select("url", F.col("source").alias("here"), "price", same("make"), same("model"), "year", "mileage_km", "phone")
    there = current.select("source", "listing_id", "price_tnd", same("make"), same("model"), F.col("year").cast("long"),
                           F.col("mileage_km").cast("long"), digits("seller_phone").alias("phone"))
    return here.join(there, MATCHED).filter("source != here").select(
        "url", "source", "listing_id", F.col("price").alias("page_price"), F.col("price_tnd").alias("listing_price"),
        (F.col("price") - F.col("price_tnd")).alias("price_gap"))
