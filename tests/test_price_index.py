"""Price index and price ranges on made-up cars."""

import datetime as dt
import random

import numpy as np
import pytest

from autolot.operators.price_index import price_index
from autolot.plans.valuation import predict_range, train_range_model

MONTHS = [dt.date(2024, m, 1) for m in (1, 2, 4, 5, 6)]
PRICED = "make string, model string, year int, month date, price_tnd double"


def plain_index(rows):
    """Least squares with one column per kind and per month but the first."""
    kinds = sorted({r[:3] for r in rows}, key=repr)
    months = sorted({r[3] for r in rows})
    matrix = np.zeros((len(rows), len(kinds) + len(months)))
    for i, row in enumerate(rows):
        matrix[i, kinds.index(row[:3])] = matrix[i, len(kinds) + months.index(row[3])] = 1
    fit = np.linalg.lstsq(np.delete(matrix, len(kinds), 1), np.log([r[4] for r in rows]), rcond=None)[0]
    return dict(zip(months, 100 * np.exp(np.append(0, fit[len(kinds):])), strict=True))


def test_index_equals_least_squares(spark):
    rng = random.Random(2)
    rows = [("M", rng.choice(["a", "b", "c", None]), rng.choice([2010, 2015]), rng.choice(MONTHS), rng.uniform(5e3, 9e4)) for _ in range(300)]
    found = {r["month"]: r["price_index"] for r in price_index(spark.createDataFrame(rows, PRICED)).collect()}
    assert found == pytest.approx(plain_index(rows))
    dearer = [(*r[:4], r[4] * (1.1 if r[3] == MONTHS[3] else 1)) for r in rows]
    again = {r["month"]: r["price_index"] for r in price_index(spark.createDataFrame(dearer, PRICED)).collect()}
    assert again == pytest.approx(found | {MONTHS[3]: found[MONTHS[3]] * 1.1})


def test_months_without_a_link_to_the_first_have_no_index(spark):
    rows = [("M", "a", 2010, MONTHS[0], 10.0), ("M", "a", 2010, MONTHS[1], 20.0), ("M", "b", 2010, MONTHS[1], 10.0),
            ("M", "b", 2010, MONTHS[2], 5.0), ("M", "c", 2010, MONTHS[3], 1.0), ("M", "c", 2010, MONTHS[4], 2.0)]
    found = [tuple(r)[1:] for r in price_index(spark.createDataFrame(rows, PRICED)).orderBy("month").collect()]
    assert found == [(1, 100.0), (2, pytest.approx(200.0)), (1, pytest.approx(100.0)), (1, None), (1, None)]
    assert price_index(spark.createDataFrame([], PRICED)).count() == 0


def test_ranges_hold_most_prices(spark, scratch):
    rng = random.Random(4)
    levels = {"Clio": 20000, "Golf": 50000, None: 9000}
    rows = [(str(i), model, levels[model] * rng.uniform(0.8, 1.2)) for i in range(900) for model in [rng.choice(list(levels))]]
    cars = spark.createDataFrame(rows, "listing_id string, model string, price_tnd double").selectExpr(
        "*", "'s' source", "'M' make", "'Diesel' fuel_type", "'Manual' gearbox_type", "'Good' global_status",
        "string(null) region", "int(null) year", "90000 mileage_km", "boolean(null) negotiable")
    train_range_model(cars.filter("listing_id < '7'"), f"{scratch}/model")
    found = predict_range(cars.filter("listing_id >= '7'"), f"{scratch}/model").collect()
    inside = sum(r["low_price"] <= r["price_tnd"] <= r["high_price"] for r in found)
    assert 0.7 * len(found) <= inside <= 0.9 * len(found)
    assert len({(r["model"], r["low_price"], r["high_price"]) for r in found}) == 3
