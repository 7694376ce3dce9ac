"""Jobs over a folder of small made-up tables, with results worked out by hand."""

import datetime as dt
import json

import pytest

from autolot.plans import ad_text_queries, export_queries, listing_queries, page_queries, valuation
from autolot.schema import CRAWL_RUNS_SCHEMA, EXPORT_LINES_SCHEMA, LISTING_COLUMNS, PAGE_ARCHIVE_SCHEMA, TABLE_SCHEMAS
from test_items import T0, frame, item
from test_pages import DETAIL, index_page

R1, R2, R3 = "20240101_000000", "20240201_000000", "20240301_000000"
FEB = dt.datetime(2024, 2, 1, 8)
SITE = "https://w.example"
SEED = f"{SITE}/fr/occasion"
SOURCE = "Voitures_tn"
PAD = f"<!--{'x' * 600}-->"
SHELL = '<div id="root"></div>'

ITEMS = [
    item(1, R1, "a", price_tnd=10.0, mileage_km=100, year=2010, region=" sfax ", seller_phone="1", seller_name="X"),
    item(2, R1, "b", price_tnd=20.0, year=2010, region="SFAX", seller_phone="1", seller_name="Y"),
    item(3, R1, "b", price_tnd=99.0),
    item(4, R1, "c", make="fiat", model="500 é", fuel_type="Petrol"),
    item(5, R1, "d", fuel_type=None, year=1900),
    item(6, R2, "a", price_tnd=15.0, mileage_km=300, year=2010, region="Sfax", seller_phone="1", seller_name="X", scraped_at=FEB),
    item(7, R2, "e", price_tnd=40.0, year=2010, region="Tunis", seller_phone="2", scraped_at=FEB),
]
RUNS = [(run, SOURCE, "s", SEED, T0, None) for run in (R1, R2, R3)]


def fetch(seq, url, html, status=200, retries=0, rendered=False, run=R1):
    return (seq, SOURCE, run, url, T0 + dt.timedelta(minutes=seq), status, None if status else "timeout", retries, rendered,
            html.encode() if html is not None else None)


PAGES = [
    fetch(1, SEED, index_page(["/fr/occasion/x/1", "/fr/occasion/x/2", "/fr/occasion/x/3"], "/fr/occasion/2") + PAD),
    fetch(2, f"{SEED}/2", index_page([], "/fr/occasion/3") + PAD),
    fetch(3, f"{SEED}/x/1", DETAIL + PAD),
    fetch(4, f"{SEED}/x/9", DETAIL + PAD, retries=1),
    fetch(5, f"{SEED}/x/2", None, status=None),
    fetch(6, f"{SEED}/x/2", SHELL),
    fetch(7, f"{SEED}/x/2", DETAIL + PAD, rendered=True),
]
ADS = [
    {"energy_text": " Essence ", "gearbox_text": "CVT", "condition_text": "Très  bon", "governorate_text": "Le Kef", "seller_name": " ",
     "image_srcs": ["a", "", "a"], "phone_nodes": ["", "\n 12 \n"], "description": "NÉGO", "registration_text": "03.2019",
     "posted_text": " 5.3.2024 "},
    {"energy_text": "eau", "gearbox_text": "cvt", "condition_text": "bon", "governorate_text": None, "seller_name": "",
     "image_srcs": [], "phone_nodes": ["1"], "description": None, "registration_text": "mars 2019", "posted_text": "31.02.2024"},
]
LINES = [
    ("data/raw/S/r2.jsonl", 1, json.dumps({"listing_id": "1", "source": "S", "url": "u", "make": "KIA", "model": "rio", "doors": "5",
                                           "mileage_km": "12 000 km", "scraped_at": "2024-01-01T10:00:00+00:00", "extra": 1})),
    ("data/raw/S/r2.jsonl", 2, "{cut"),
    ("data/raw/S/r1.jsonl", 7, json.dumps({"listing_id": "1", "source": "S", "url": "u", "make": "kia", "model": "Rio", "fuel_type": "Essence",
                                           "region": "تونس", "title": " a \t b", "scraped_at": "2024-01-01T10:00:00+00:00"})),
    ("data/raw/S/r1.jsonl", 8, json.dumps({"listing_id": "2", "source": "S", "url": "u", "make": "kia", "model": "Rio", "doors": "many",
                                           "scraped_at": "2024-01-01T10:00:00+00:00"})),
]


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    ads = TABLE_SCHEMAS["ad_texts"]
    rows = [tuple({"seq": i, "source": SOURCE, "run_id": R1, "url": f"{SEED}/x/{i}", **ad}.get(f.name) for f in ads.fields)
            for i, ad in enumerate(ADS)]
    tables = {"listing_items": frame(spark, ITEMS), "crawl_runs": spark.createDataFrame(RUNS, CRAWL_RUNS_SCHEMA),
              "page_archive": spark.createDataFrame(PAGES, PAGE_ARCHIVE_SCHEMA), "ad_texts": spark.createDataFrame(rows, ads),
              "export_lines": spark.createDataFrame(LINES, EXPORT_LINES_SCHEMA)}
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder


def day(month):
    return dt.date(2024, month, 1)


def at(minute):
    return T0 + dt.timedelta(minutes=minute)


EXPECTED = {
    listing_queries.region_fuel_price_summary: [
        ("Sfax", "Diesel", 3, 3, 15.0, 45.0, 400), (None, "Petrol", 1, 0, None, None, None), ("Tunis", "Diesel", 1, 1, 40.0, 40.0, None)],
    listing_queries.make_model_price_summary: [("Peugeot", "208", 2010, 4, 10.0, 40.0, 21.25, 17.5)],
    listing_queries.monthly_market_trend: [
        ("Peugeot", day(1), 2, 15.0, 100.0), ("Peugeot", day(2), 2, 27.5, 300.0), ("Fiat", day(1), 1, None, None)],
    listing_queries.seller_inventory: [("1", 2, 3, 2, 15.0, FEB), ("2", 1, 1, 0, 40.0, FEB)],
    listing_queries.approx_distinct_listings: [(SOURCE, day(1), 4.0), (SOURCE, day(2), 2.0)],
    listing_queries.approx_price_quantiles: [("Peugeot", 4, 10.0, 15.0, 20.0)],
    listing_queries.listing_price_history: [(SOURCE, "a", R2, R1, 10.0, 15.0)],
    listing_queries.new_and_removed_listings: [
        (SOURCE, R2, "e", "new"), (SOURCE, R2, "b", "removed"), (SOURCE, R2, "c", "removed"),
        (SOURCE, R3, "a", "removed"), (SOURCE, R3, "e", "removed")],
    listing_queries.listing_lifecycle: [
        (SOURCE, "a", T0, FEB, 2, 10.0, 15.0, None), (SOURCE, "b", T0, T0, 1, 20.0, 20.0, None), (SOURCE, "c", T0, T0, 1, None, None, None),
        (SOURCE, "e", FEB, FEB, 1, 40.0, 40.0, None)],
    listing_queries.reject_reasons_summary: [(SOURCE, R1, "year", "range", 1), (SOURCE, R1, "fuel_type", "enum", 1)],
    page_queries.link_discovery: [(R1, f"{SEED}/x/{i}", 1) for i in (1, 2, 3)],
    page_queries.empty_index_pages: [(R1, f"{SEED}/2", 2)],
    page_queries.crawl_coverage_by_run: [(R1, SOURCE, 2, False, 3, 2), (R2, SOURCE, 0, False, 0, 0), (R3, SOURCE, 0, False, 0, 0)],
    page_queries.link_fetch_reconciliation: [
        (R1, f"{SEED}/x/3", "linked_not_fetched"), (R1, f"{SEED}/x/9", "fetched_not_linked")],
    page_queries.js_shell_detection: [(6, R1, f"{SEED}/x/2", len(SHELL))],
    page_queries.crawl_health_by_run: [
        (R1, SOURCE, 7, 6, 1, 1, 1, 5, at(1), at(7)), (R2, SOURCE, 0, 0, 0, 0, 0, 0, None, None), (R3, SOURCE, 0, 0, 0, 0, 0, 0, None, None)],
    ad_text_queries.vocabulary_miss_report: [
        ("fuel", "eau", 1), ("gearbox", "cvt", 2), ("condition", "très  bon", 1), ("region", "le kef", 1)],
    ad_text_queries.ad_text_descriptive_fields: [
        (0, "Dealer", "12", ["a", "a"], True, dt.datetime(2024, 3, 5)), (1, "Private", None, [], False, None)],
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_result(spark, base, job):
    assert sorted(map(repr, map(tuple, job(spark, base).collect()))) == sorted(map(repr, EXPECTED[job]))


def test_registration_year(spark, base):
    assert {r["seq"]: r["year"] for r in ad_text_queries.ad_text_numeric_fields(spark, base).collect()} == {0: 2019, 1: None}


def test_export_lines_hold_the_whole_record(spark, base):
    lines = {r["seq"]: json.loads(r["line"]) for r in listing_queries.json_projection(spark, base).collect()}
    assert set(lines) == {1, 2, 4, 6, 7} and list(lines[4]) == LISTING_COLUMNS
    assert {k: lines[4][k] for k in ("make", "model", "price_tnd", "negotiable", "image_urls", "scraped_at", "city")} == {
        "make": "Fiat", "model": "500 É", "price_tnd": None, "negotiable": False, "image_urls": [],
        "scraped_at": "2024-01-01T10:00:00+00:00", "city": None}


def test_linked_detail_pages_become_listings(spark, base):
    raw = {r["url"]: r for r in page_queries.detail_page_extraction(spark, base).collect()}
    assert set(raw) == {f"{SEED}/x/1", f"{SEED}/x/2"}
    expected = {"listing_id": "1", "title": "Peugeot 208", "make": "peugeot", "model": "208", "mileage_km": 120000, "fuel_type": "Unknown",
                "global_status": "Great", "price_tnd": 45000.0, "price_raw": "45000", "negotiable": True, "seller_type": "Dealer",
                "seller_name": "Auto Centre", "seller_phone": "00 100 100", "seller_address": "Route 1", "image_urls": ["/u/1.jpg"],
                "posted_at": dt.datetime(2024, 3, 5), "scraped_at": at(3), "region": None, "year": None}
    assert {k: raw[f"{SEED}/x/1"][k] for k in expected} == expected
    kept = page_queries.crawl_archive_to_listings(spark, base).collect()
    assert {(r["listing_id"], r["make"], r["scraped_at"]) for r in kept} == {("1", "Peugeot", at(3)), ("2", "Peugeot", at(7))}


def test_exports_are_conformed_and_cleaned(spark, base):
    rows = {(r["path"][-8:-6], r["line_no"]): r for r in export_queries.conform_schema(spark, base).collect()}
    assert set(rows) == {("r2", 1), ("r1", 7), ("r1", 8)}
    first = rows["r2", 1]
    assert (first["doors"], first["mileage_km"], first["fuel_type"], first["negotiable"], first["image_urls"], first["type_errors"]) == (
        5, 12000, "Unknown", False, [], [])
    assert rows["r1", 8]["type_errors"] == ["doors"]
    (clean,) = export_queries.export_reprocessing(spark, base).collect()
    assert (clean["run_id"], clean["make"], clean["fuel_type"], clean["region"], clean["title"]) == ("r1", "Kia", "Gasoline", "Tunis", "a b")


def test_price_model_is_measured_on_held_out_listings_and_loaded_again(spark, scratch):
    prices = {"Clio": 20000.0, "Golf": 50000.0}
    rows = [(str(i), model, price + i % 7) for i in range(400) for model, price in [list(prices.items())[i % 2]]]
    cars = spark.createDataFrame(rows, "listing_id string, model string, price_tnd double").selectExpr(
        "*", "'s' source", "'M' make", "'Diesel' fuel_type", "'Manual' gearbox_type", "'Good' global_status",
        "'Tunis' region", "2015 year", "90000 mileage_km", "false negotiable")
    _, metrics = valuation.train_price_model(cars, f"{scratch}/model")
    found = {r["metric"]: r["value"] for r in metrics.collect()}
    assert found["mae"] < 1500 and found["rmse"] >= found["mae"] and found["r2"] > 0.9
    assert found["baseline_rmse"] == pytest.approx(15000, rel=0.05)
    loaded = valuation.PipelineModel.load(f"{scratch}/model")
    again = valuation.predict_with(loaded, cars.withColumn("price_tnd", cars.price_tnd * 0)).collect()
    assert all(abs(r["predicted_price_tnd"] - prices[r["model"]]) < 1500 for r in again)
