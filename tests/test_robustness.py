"""Odd pages, lines and exports: nothing is lost and nothing stops a job. All input is made up."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from autolot.functions.html import DEFAULT_PROFILE, Page, SiteProfile, page_features
from autolot.operators.conform import conform_lines
from autolot.operators.dedup import first_wins
from autolot.operators.fetchlog import request_gaps
from autolot.operators.pages import extract_page_features
from autolot.schema import LISTING_SCHEMA
from autolot.sources.sinks import read_listings, write_listings

CARD = '<div class="occasion-item-v2"><a class="occasion-link-overlay" href="{}"></a></div>'
SPEC = '<ul><li>Moteur<span class="spec-value">{}</span></li></ul>'


def test_plain_less_than_is_part_of_its_text_node():
    page = page_features(SPEC.format("1.2 < 1.4 TSI") + '<p class="text">a < b<!-- x -->c</p>')
    assert page["engine_text"] == "1.2 < 1.4 TSI"
    assert page["description"] == "a < b c"


def test_cut_tag_is_no_text_and_deep_nesting_is_read():
    assert page_features(SPEC.format("<b>x</b></sp"))["engine_text"] is None
    deep = Page("<b>" * 5000 + "x")
    assert deep.error is None and deep.text(deep.elements[0]) == "x"


def test_odd_pages_leave_good_ones_whole(spark):
    bodies = [CARD.format("/fr/occasion/polo/7"), CARD.format("http://[x/y") + CARD.format("/z"),
              "<b>" * 1200 + SPEC.format("2.0"), "", SPEC.format("1 < 2")]
    now = dt.datetime(2024, 1, 1)
    pages = spark.createDataFrame([(i, "s", "r", f"u{i}", now, b.encode()) for i, b in enumerate(bodies)],
                                  "seq long, source string, run_id string, url string, fetched_at timestamp, body binary")
    runs = spark.createDataFrame([("r", "https://cars.example/fr")], "run_id string, seed_url string")
    rows = {r.seq: r for r in extract_page_features(pages, runs).collect()}
    assert [c.url for c in rows[0].cards] == ["https://cars.example/fr/occasion/polo/7"]
    assert [c.url for c in rows[1].cards] == [None, "https://cars.example/z"]
    assert (rows[2].engine_text, rows[3].engine_text, rows[4].engine_text) == ("2.0", None, "1 < 2")
    assert all(r.parse_error is None for r in rows.values())


def test_two_sites_in_one_pass(spark):
    other = SiteProfile(spec_value_class="v", labels={**DEFAULT_PROFILE.labels, "engine_text": "Engine"})
    now = dt.datetime(2024, 1, 1)
    pages = spark.createDataFrame(
        [(1, "one", "r", "a", now, SPEC.format("1.6").encode()),
         (2, "two", "r", "b", now, b"<li>Engine <i class='v'>V8</i></li>")],
        "seq long, source string, run_id string, url string, fetched_at timestamp, body binary")
    runs = spark.createDataFrame([("r", None)], "run_id string, seed_url string")
    rows = extract_page_features(pages, runs, {"two": other}).collect()
    assert {r.source: r.engine_text for r in rows} == {"one": "1.6", "two": "V8"}


def test_only_whole_single_objects_conform(spark):
    lines = ['{"source": "a"}', '{"source": "a"} x', '{"a": 1}{"b": 2}', '{"a": 1}, {"b": 2}', "", "[1]",
             '\ufeff{"source": "a"}', '{"source": "a"', ' {"source": "a"} ']
    frame = spark.createDataFrame([("p", i, s) for i, s in enumerate(lines)], "path string, line_no long, line string")
    good = {r.line_no for r in conform_lines(frame).filter("not corrupt").collect()}
    assert good == {0, 8}


@pytest.mark.parametrize("fmt", ["json", "parquet", "csv"])
def test_export_round_trip(spark, scratch, fmt):
    texts = [" Golf\n7 ", 'say "hi", ok', "", None, "a\\b", "é\tß", "\\N", "\\\\N", "N"]
    rows = [{f.name: None for f in LISTING_SCHEMA.fields} | {"listing_id": str(i), "title": t, "image_urls": ["x", ""]}
            for i, t in enumerate(texts)]
    listings = spark.createDataFrame(rows, LISTING_SCHEMA)
    path = os.path.join(scratch, fmt)
    write_listings(listings, path, fmt)
    back = read_listings(spark, path, LISTING_SCHEMA, fmt)
    assert sorted(back.collect(), key=lambda r: r.listing_id) == listings.collect()


def test_one_key_may_hold_most_rows(spark):
    rows = spark.range(20000).select(
        F.col("id").alias("seq"), F.lit("s").alias("source"), F.lit("r").alias("run_id"),
        F.when(F.col("id") % 10 == 0, F.col("id").cast("string")).otherwise("0").alias("listing_id"),
        F.lit("valid").alias("outcome"))
    resolved = first_wins(rows.unionByName(rows.limit(5)))
    counts = {r.outcome: r["count"] for r in resolved.groupBy("outcome").count().collect()}
    assert counts == {"kept": 2000, "duplicate": 18000}
    assert [r.kept_seq for r in resolved.filter("outcome = 'duplicate'").select("kept_seq").distinct().collect()] == [0]


def test_gaps_of_urls_without_a_host_cross_time_buckets(spark):
    start = dt.datetime(2024, 1, 1, 0, 0, 59)
    fetches = spark.createDataFrame([(i, "s", "r", "/x", start + dt.timedelta(seconds=2 * i)) for i in range(2)],
                                    "seq long, source string, run_id string, url string, fetched_at timestamp")
    delays = spark.createDataFrame([], "domain string, delay_s double")
    assert [(r.seq, r.gap_s) for r in request_gaps(fetches, delays).collect()] == [(1, 2.0)]
