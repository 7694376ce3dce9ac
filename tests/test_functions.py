"""Column functions against Python's own string and number semantics."""

import re
import unicodedata

from pyspark.sql import functions as F

from autolot.functions.dates import general_date, iso_utc_seconds, posted_date
from autolot.functions.numbers import (
    clean_price_raw, coerce_mileage, free_form_mileage, free_form_price, read_decimal, spec_integer,
)
from autolot.functions.text import clean_text, strip_title
from autolot.operators.normalize import (
    canonical_make, canonical_region, fuel_type, global_status, listing_id_from_url, negotiable,
    seller_phone,
)

# Made-up samples: French and Arabic car texts with odd spacing and case.
SAMPLES = [
    "BMW", "320d", "c3 aircross", "l'aventure", "alfa-romeo", "Škoda", "  vw  ", "",
    "   ", "ÉLYSÉE", "mercedes benz", "ben  arous", "بن عروس", " tunis ", "école",
    "x​y", "\tPeugeot\n208 ", "ǅemal", "1er main", "ß-klasse",
]


def _collect(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    rows = df.select("i", expr(F.col("v")).alias("o")).orderBy("i").collect()
    return [r.o for r in rows]


def _py_clean(s):
    if s is None:
        return None
    s = unicodedata.normalize("NFC", s)
    s = re.sub(r"[​‌‍﻿]", "", s)
    s = re.sub(r"\s+", " ", s).strip()
    return s or None


def test_strip_title_matches_python(spark):
    values = SAMPLES + [None]
    got = _collect(spark, values, strip_title)
    want = [None if v is None else v.strip().title() for v in values]
    assert got == want


def test_strip_title_is_idempotent(spark):
    once = _collect(spark, SAMPLES, strip_title)
    twice = _collect(spark, once, strip_title)
    assert once == twice


def test_clean_text_matches_python(spark):
    values = SAMPLES + [None, "a\x1cb", "a‏b", "  ​  "]
    assert _collect(spark, values, clean_text) == [_py_clean(v) for v in values]


def test_free_form_price_examples(spark):
    cases = {"45 000 DT": 45000.0, "45,5": 45.5, "45,000": 45.0, "1,234.56": 1234.56,
             "1.234,56": 1.23456, "1,234,567": None, "45 000 D.T.": None, "Sur demande": None,
             "٤٥٠٠٠": 45000.0, "-300": 300.0, None: None}
    assert _collect(spark, list(cases), free_form_price) == list(cases.values())


def test_free_form_mileage_examples(spark):
    cases = {"120 000 km": 120000, "120,000": 120000, "120,5": 120, "120.000": 120,
             "1.234.567": None, "km": None, "1,234,567": 1234567}
    assert _collect(spark, list(cases), free_form_mileage) == list(cases.values())


def test_coerce_mileage_examples(spark):
    cases = {"120 000 km": 120000, "120,000": 120, "120 Km": None, "-5": -5, "1e3": 1000,
             "120 000": None, "abc": None, None: None}
    assert _collect(spark, list(cases), coerce_mileage) == list(cases.values())


def test_raw_price_and_decimal(spark):
    cases = {"45 000 DT": "45000", "45,5 TND": "45.5", "DT": None, "45 000 dt": "45000dt",
             "45 000": "45 000"}
    assert _collect(spark, list(cases), clean_price_raw) == list(cases.values())
    nums = {"45000": 45000.0, "45,5": None, "45000DT": None, "1_000.5": 1000.5, "-2e2": -200.0,
            "nan": None, ".5": 0.5}
    assert _collect(spark, list(nums), read_decimal) == list(nums.values())


def test_spec_integer(spark):
    cases = {"5": 5, " 5 ": 5, "5 CV": None, "1 600": None, "5.0": None, "cinq": None,
             "1_600": 1600, "-3": -3, "٥": 5}
    assert _collect(spark, list(cases), spec_integer) == list(cases.values())


def test_dates(spark):
    posted = {"05.03.2024": "2024-03-05T00:00:00+00:00", "5.3.2024": "2024-03-05T00:00:00+00:00",
              "31.02.2024": None, "05.03.24": None, " 1.12.2023 ": "2023-12-01T00:00:00+00:00"}
    got = _collect(spark, list(posted), lambda c: iso_utc_seconds(posted_date(c)))
    assert got == list(posted.values())
    general = {"2024-03-05T10:00:00+01:00": "2024-03-05T09:00:00+00:00",
               "05/03/2024": "2024-05-03T00:00:00+00:00", "25/03/2024": "2024-03-25T00:00:00+00:00",
               "hier": None, "05.03.2024": None, "2024-03-05": "2024-03-05T00:00:00+00:00"}
    got = _collect(spark, list(general), lambda c: iso_utc_seconds(general_date(c)))
    assert got == list(general.values())


def test_vocabularies(spark):
    assert _collect(spark, ["Essence", " DIESEL ", "Gasoline", "كهربائي", None], fuel_type) == [
        "Gasoline", "Diesel", "Unknown", "Electric", "Unknown"]
    assert _collect(spark, ["Très bon", "tres bon", "très  bon", "BON"], global_status) == [
        "Great", "Unknown", "Unknown", "Good"]
    assert _collect(spark, ["béja", "le kef", "MAHDIA", "تونس", None], canonical_region) == [
        "Béja", "Le Kef", "Mehdia", "Tunis", None]
    assert _collect(spark, ["vw", "mercedes benz", "alfa-romeo", "  ", "SKODA"], canonical_make) == [
        "Volkswagen", "Mercedes Benz", "Alfa-Romeo", None, "Škoda"]


def test_negotiable_and_ids(spark):
    assert _collect(spark, ["Prix NÉGO", "non négociable", "a debattre", "À DÉBATTRE", None,
                            "négo"], negotiable) == [True, True, False, True, False, False]
    urls = ["https://x.example/fr/occasion/golf/007", "https://x.example/a/123/",
            "https://x.example/a/123?x=1", "https://x.example/a/golf-7", "https://x.example/a/12#p"]
    assert _collect(spark, urls, listing_id_from_url) == ["007", "123", None, None, None]


def test_seller_phone(spark):
    df = spark.createDataFrame(
        [(1, ["\n ", "\n  00 100 100\n", "\n"]), (2, []), (3, None), (4, ["x"])],
        "i int, nodes array<string>")
    got = [r.p for r in df.select("i", seller_phone("nodes").alias("p")).orderBy("i").collect()]
    assert got == ["00 100 100", None, None, None]
