"""The item job on small made-up rows, checked against a brute-force version."""

import datetime as dt

from pyspark.sql import functions as F

from autolot.plans.items import item_outcomes, kept_listings, reject_rows, valid_reject_split
from autolot.schema import LISTING_ITEMS_SCHEMA

T0 = dt.datetime(2024, 1, 1, 10, 0, 0)


def item(seq, run="20240101_000000", lid="1", **kw):
    row = {f.name: None for f in LISTING_ITEMS_SCHEMA.fields}
    row.update(seq=seq, source="Voitures_tn", run_id=run, listing_id=lid,
               url=f"https://x.example/fr/occasion/a/{lid}", make="peugeot", model="208",
               fuel_type="Diesel", gearbox_type="Manual", global_status="Good",
               seller_type="Dealer", negotiable=False, image_urls=[], scraped_at=T0)
    row.update(kw)
    return row


def frame(spark, rows):
    return spark.createDataFrame([tuple(r[f.name] for f in LISTING_ITEMS_SCHEMA.fields) for r in rows],
                                 LISTING_ITEMS_SCHEMA)


# Made-up arrivals: repeats of one key, a stored copy, leading-zero ids, and invalid rows.
ROWS = [
    item(1, lid="7"), item(2, lid="7", price_tnd=10.0), item(2, lid="7", price_tnd=10.0),
    item(3, lid="007"), item(4, lid=None), item(5, lid="9", year=2031),
    item(6, lid="9"), item(7, run="20240201_000000", lid="7"), item(8, lid="10", fuel_type=None),
    item(9, lid="11", price_tnd=float("nan")), item(10, lid="12", make="  ", model=" x "),
    item(11, lid="13", mileage_km=3_000_000_000, scraped_at=None),
]


def brute_force(rows):
    seen, out = {}, {}
    by_seq = {r["seq"]: r for r in rows}
    for seq in sorted(by_seq):
        r = by_seq[seq]
        bad = (r["listing_id"] is None or (r["year"] is not None and not 1970 <= r["year"] <= 2025)
               or r["fuel_type"] is None or (r["price_tnd"] is not None and r["price_tnd"] != r["price_tnd"])
               or (r["mileage_km"] is not None and not 0 <= r["mileage_km"] <= 2_000_000)
               or r["scraped_at"] is None)
        if bad:
            out[seq] = ("invalid", None)
            continue
        key = (r["run_id"], r["source"], r["listing_id"])
        if key in seen:
            out[seq] = ("duplicate", seen[key])
        else:
            seen[key] = seq
            out[seq] = ("kept", None)
    return out


def test_outcomes_match_brute_force(spark):
    got = {r.seq: (r.outcome, r.kept_seq)
           for r in item_outcomes(frame(spark, ROWS)).select("seq", "outcome", "kept_seq").collect()}
    assert got == brute_force(ROWS)


def test_outcomes_do_not_depend_on_partitioning(spark):
    df = frame(spark, ROWS)
    a = sorted(item_outcomes(df.repartition(1)).select("seq", "outcome").collect())
    b = sorted(item_outcomes(df.repartition(5, "seq")).select("seq", "outcome").collect())
    assert a == b


def test_every_arrival_is_kept_or_rejected_once(spark):
    out = item_outcomes(frame(spark, ROWS))
    kept = {r.seq for r in kept_listings(out).collect()}
    rejected = [r.seq for r in reject_rows(out).collect()]
    assert len(rejected) == len(set(rejected))
    assert kept.isdisjoint(rejected)
    assert kept | set(rejected) == {r["seq"] for r in ROWS}


def test_errors_in_field_order(spark):
    rows = {r.seq: [(e.field, e.rule) for e in r.errors]
            for r in valid_reject_split(frame(spark, ROWS)).collect()}
    assert rows[11] == [("mileage_km", "range"), ("scraped_at", "type")]
    assert rows[9] == [("price_tnd", "range")]
    assert rows[8] == [("fuel_type", "enum")]
    assert rows[4] == [("listing_id", "required")]
    assert rows[10] == []


def test_kept_record_is_cased(spark):
    kept = {r.seq: r for r in kept_listings(item_outcomes(frame(spark, ROWS))).collect()}
    assert kept[10].make == "" and kept[10].model == "X"
    assert kept[1].make == "Peugeot" and kept[1].city is None
    assert set(kept) == {1, 3, 6, 7, 10}
