"""Market and crawl reports on small made-up rows, against brute force or values worked out by hand."""

import datetime as dt
import random
from statistics import median

from autolot.operators.completeness import FIELDS, field_completeness
from autolot.operators.fetchlog import fetch_latency
from autolot.operators.history import days_on_market
from autolot.operators.market import comparable_prices
from autolot.operators.sellers import seller_phone_groups
from autolot.schema import LISTING_ITEMS_SCHEMA

T0 = dt.datetime(2024, 1, 1, 23, 0, tzinfo=dt.timezone.utc)


def test_comparable_prices_leave_the_listing_itself_out(spark):
    draw = random.Random(3)
    rows = [("s", str(i), draw.choice(["208", "Golf"]), draw.choice([2010, 2011, 2012, 2014, 2020, None]),
             draw.choice([0.0, 5.0, 7.0, 7.0, 9.5, 12.0, None])) for i in range(150)]
    rows += [("s", "alone", "Rare", 2001, 3.0), ("s", "pair-1", "Two", 2001, 3.0), ("s", "pair-2", "Two", 2002, 4.0)]
    current = spark.createDataFrame([(s, i, "Make", m, y, p) for s, i, m, y, p in rows],
                                    "source string, listing_id string, make string, model string, year int, price_tnd double")
    priced = [r for r in rows if r[3] is not None and r[4]]
    expected = {}
    for _, i, m, y, p in priced:
        others = [r[4] for r in priced if r[1] != i and r[2] == m and abs(r[3] - y) <= 1]
        middle = median(others) if others else None
        expected[i] = (len(others), middle, p / middle if others else None)
    got = {r.listing_id: (r.comparables, r.median_price, r.price_ratio) for r in comparable_prices(current).collect()}
    assert got == expected
    assert got["alone"] == (0, None, None) and got["pair-1"][:2] == (1, 4.0)


def test_phones_linked_through_chains_are_one_seller(spark):
    draw = random.Random(5)
    chain = [[f"{i:04d}", f"{i + 1:04d}"] for i in range(100, 160)]
    hub = [["0777", f"9{draw.randrange(40):03d}"] for _ in range(80)]
    odd = [["Tél. 55 1", None, "--", "551"], [], None, ["0551"], ["551", "12"], ["12"]]
    ads = chain + hub + odd
    draw.shuffle(ads)
    shown = [{"".join(c for c in p if c in "0123456789") for p in ad or [] if p} - {""} for ad in ads]
    groups = []
    for phones in filter(None, shown):
        joined = set(phones).union(*[g for g in groups if g & phones])
        groups = [g for g in groups if not g & phones] + [joined]
    expected = {(p, min(g), len(g), sum(bool(s & g) for s in shown)) for g in groups for p in g}
    got = seller_phone_groups(spark.createDataFrame([(ad,) for ad in ads], "phone_nodes array<string>")).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_no_phones_give_no_sellers(spark):
    assert seller_phone_groups(spark.createDataFrame([(None,)], "phone_nodes array<string>")).count() == 0


def test_fetch_latency_matches_brute_force(spark):
    draw = random.Random(7)
    rows = [(i, "s", draw.choice(["r1", "r2"]), draw.choice(["https://a.example/x", "https://b.example/y", "no-host"]),
             T0 + dt.timedelta(seconds=draw.choice([0, 1, 2.5, 4, 3700, 9000]) + draw.randrange(40)),
             draw.choice([200, 204, 404, None])) for i in range(200)]
    rows.append((900, "s", "r3", "https://a.example/x", T0, 200))
    fetches = spark.createDataFrame(rows, "seq long, source string, run_id string, url string, fetched_at timestamp, status int")
    groups = {}
    for _, source, run, url, at, status in sorted(rows, key=lambda r: (r[4], r[0])):
        if status and 200 <= status < 300:
            groups.setdefault((source, run, url.split("/")[2] if "/" in url else None), []).append(at)
    got = {(r.source, r.run_id, r.domain): r for r in fetch_latency(fetches).collect()}
    assert got.keys() == groups.keys()
    for key, times in groups.items():
        gaps = sorted((b - a).total_seconds() for a, b in zip(times, times[1:]))
        row = got[key]
        assert row.fetches == len(times)
        if not gaps:
            assert list(row)[4:] == [None] * 5
            continue
        p95 = next(g for g in gaps if sum(x <= g for x in gaps) * 100 >= 95 * len(gaps))
        assert (row.min_gap_s, row.median_gap_s, row.p95_gap_s, row.max_gap_s) == (gaps[0], median(gaps), p95, gaps[-1])
        assert abs(row.avg_gap_s - sum(gaps) / len(gaps)) < 1e-6


def test_days_on_market_count_calendar_days(spark):
    day = dt.timedelta(days=1)
    kept = spark.createDataFrame([
        ("s", "1", T0, T0 + dt.timedelta(hours=2)), ("s", "1", T0 + 5 * day, T0 + 9 * day), ("s", "01", None, T0),
        ("s", "2", T0 + day, T0)], "source string, listing_id string, posted_at timestamp, scraped_at timestamp")
    got = {r.listing_id: r.days_on_market for r in days_on_market(kept).collect()}
    assert got == {"1": 9, "01": None, "2": -1}


def test_completeness_counts_what_is_really_filled(spark):
    def item(seq, run, **values):
        row = dict.fromkeys(LISTING_ITEMS_SCHEMA.fieldNames()) | {"seq": seq, "source": "s", "run_id": run} | values
        return tuple(row[name] for name in LISTING_ITEMS_SCHEMA.fieldNames())

    items = spark.createDataFrame([
        item(1, "r1", make="Kia", fuel_type="Diesel", image_urls=["a"], price_tnd=1.0),
        item(1, "r1", make="Kia", fuel_type="Diesel", image_urls=["a"], price_tnd=1.0),
        item(2, "r1", make=" \n", fuel_type="Unknown", image_urls=[], price_tnd=float("nan")),
        item(3, "r3", make="Unknown", fuel_type="", negotiable=False)], LISTING_ITEMS_SCHEMA)
    rows = field_completeness(items).collect()
    got = {(r.run_id, r.field): (r.items, r.filled, r.fill_rate, r.prev_fill_rate, r.change) for r in rows}
    assert len(rows) == 2 * len(FIELDS) == 58
    for field in ("make", "fuel_type", "image_urls", "price_tnd"):
        assert got["r1", field] == (2, 1, 0.5, None, None)
    assert got["r3", "make"] == (1, 1, 1.0, 0.5, 0.5) and got["r3", "fuel_type"] == (1, 0, 0.0, 0.5, -0.5)
    assert got["r3", "negotiable"][1] == 1 and got["r3", "doors"] == (1, 0, 0.0, 0.0, 0.0)
