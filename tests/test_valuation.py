"""Ad valuation and the quarterly backtest of the price model on small made-up rows."""

import datetime as dt

from autolot.plans.valuation import ad_features, backtest
from autolot.sources.tables import read_table

from conftest import data_dir


def test_ads_take_the_form_of_kept_listings(spark):
    ads = read_table(spark, data_dir("sf0.001"), "ad_texts")
    blank = {name: None for name in ads.columns} | {"phone_nodes": [], "image_srcs": [], "url": "https://x.example/1"}
    rows = [blank | {"seq": 1, "make_text": " VW ", "model_text": "golf  7", "mileage_text": "90 000 km"},
            blank | {"seq": 2, "mileage_text": "9 000 000 km", "price_text": "12 000"}]
    made = spark.createDataFrame([tuple(r[name] for name in ads.columns) for r in rows], ads.schema)
    first, second = ad_features(made).orderBy("seq").collect()
    assert (first.make, first.model, first.mileage_km, first.price_tnd) == ("Vw", "Golf 7", 90000, None)
    assert (second.make, second.mileage_km, second.price_tnd, second.fuel_type) == (None, None, 12000.0, "Unknown")


def test_backtest_values_only_new_listings_from_earlier_quarters(spark):
    quarters = [dt.date(2023, 10, 1), dt.date(2024, 1, 1), dt.date(2024, 4, 1)]
    models = [("Clio", 10000.0), ("Golf", 40000.0)]
    rows = [("s", f"{q}-{i}", quarters[q], "Make", *models[i % 2]) for q in (0, 1) for i in range(20)]
    rows += [("s", f"0-{i}", quarters[2], "Make", *models[i % 2]) for i in range(20)]  # seen before: no test rows
    priced = spark.createDataFrame(rows, "source string, listing_id string, quarter date, make string, model string, "
                                         "price_tnd double").selectExpr(
        "*", "'Diesel' fuel_type", "'Manual' gearbox_type", "'Good' global_status", "'Tunis' region",
        "2015 year", "90000 mileage_km", "false negotiable")
    (row,) = backtest(priced).collect()
    assert (row.quarter, row.train_rows, row.test_rows, row.baseline_mae) == (quarters[1], 20, 20, 15000.0)
    assert row.mae < 1000
