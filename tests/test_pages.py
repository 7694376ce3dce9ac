"""HTML extraction, pagination and link discovery on made-up archived pages."""

import datetime as dt
import tracemalloc

import pyarrow as pa

from autolot.functions.html import page_features
from autolot.plans.page_queries import discover_links
from autolot.operators.pages import _extract_batches, usable_page_features
from autolot.schema import CRAWL_RUNS_SCHEMA, PAGE_ARCHIVE_SCHEMA

# A made-up detail page: an unclosed li, a linked make, a condition span, seller box.
DETAIL = """<html><body><h1 class="occasion-title">Peugeot 208</h1>
<div class="price">45 000 <small>DT</small></div>
<ul><li>Marque<span class="spec-value text-end"><a>peugeot</a></span>
<li>Modèle<span class="spec-value text-end"><a>208</a></span>
<li>Kilométrage<span class="spec-value">120 000 km</span></li>
<li>État général<span class="spec-value"><span>Très bon</span></span></li>
<li>Date de l'annonce<span class="spec-value">05.03.2024</span></li></ul>
<div class="box pro"><div><span>Auto Centre</span></div><p class="address">Route 1</p></div>
<a id="phone" class="phone">
 <i></i>
  00 100 100<i></i></a>
<div class="f-carousel__slide" data-src="/u/1.jpg"></div><div class="f-carousel__slide"></div>
<p class="text">Prix <b>négo</b> &amp; ferme</p></body></html>"""


def test_detail_page_fields():
    f = page_features(DETAIL)
    assert f["n_cards"] == 0 and f["cards"] == [] and not f["has_next"]
    assert f["title"] == "Peugeot 208"
    assert f["price_text"] == "45 000 "
    assert f["make_text"] == "peugeot" and f["model_text"] == "208"
    assert f["mileage_text"] == "120 000 km"
    assert f["condition_text"] == "Très bon"
    assert f["posted_text"] == "05.03.2024"
    assert f["seller_name"] == "Auto Centre" and f["seller_address"] == "Route 1"
    assert f["phone_nodes"][1] == "\n  00 100 100"
    assert f["image_srcs"] == ["/u/1.jpg", ""]
    assert f["description"] == "Prix  négo  & ferme"
    specs = {s["label"]: s["value"] for s in f["spec_values"]}
    assert specs["Kilométrage"] == "120 000 km" and specs["Marque"] is None


def index_page(cards, next_href=None):
    body = "".join(
        f'<div class="occasion-item-v2"><a class="occasion-link-overlay" href="{h}"></a></div>'
        if h is not None else '<div class="occasion-item-v2"><span>promo</span></div>'
        for h in cards)
    nav = f'<ul><li class="page-item next"><a href="{next_href}"></a></li></ul>' if next_href else ""
    return f"<html><body>{body}{nav}</body></html>"


def test_card_links_and_next():
    f = page_features(index_page(["/fr/occasion/a/1", None, "fr/occasion/b/2#x", ""], "/fr/occasion/2"))
    assert f["n_cards"] == 4
    assert [(c["card_no"], c["href"]) for c in f["cards"]] == [(1, "/fr/occasion/a/1"),
                                                               (3, "fr/occasion/b/2#x")]
    assert f["has_next"] and f["next_href"] == "/fr/occasion/2"


def _archive(spark, pages):
    t0 = dt.datetime(2024, 1, 1)
    rows = [(i, "Voitures_tn", run, url, t0 + dt.timedelta(seconds=i), 200, None, 0, False,
             html.encode()) for i, (run, url, html) in enumerate(pages)]
    return spark.createDataFrame(rows, PAGE_ARCHIVE_SCHEMA)


def test_pagination_cycles_caps_and_empty_pages(spark):
    site = "https://w.example"
    seed = f"{site}/fr/occasion"
    pages = [
        # Run A: 1 -> 2 -> 3 -> back to 1 (a cycle).
        ("A", seed, index_page(["/fr/occasion/x/1", "http://[broken/7"], "/fr/occasion/2")),
        ("A", f"{seed}/2", index_page(["/fr/occasion/x/1#p", "/fr/occasion/x/2?b=1&a=2"], "/fr/occasion/3")),
        ("A", f"{seed}/3", index_page(["fr/occasion/x/3", "/fr/occasion/x/2?a=2&b=1"], "/fr/occasion")),
        # Run B: capped at 2 pages; page 3 is never reached.
        ("B", seed, index_page(["/fr/occasion/y/1"], "/fr/occasion/2")),
        ("B", f"{seed}/2", index_page(["/fr/occasion/y/2"], "/fr/occasion/3")),
        ("B", f"{seed}/3", index_page(["/fr/occasion/y/3"], "/fr/occasion/4")),
        # Run C: an empty page stops pagination.
        ("C", seed, index_page([], "/fr/occasion/2")),
        ("C", f"{seed}/2", index_page(["/fr/occasion/z/1"])),
    ]
    runs = spark.createDataFrame(
        [("A", "Voitures_tn", "s", seed, dt.datetime(2024, 1, 1), None),
         ("B", "Voitures_tn", "s", seed, dt.datetime(2024, 1, 2), 2),
         ("C", "Voitures_tn", "s", seed, dt.datetime(2024, 1, 3), 100)], CRAWL_RUNS_SCHEMA)
    feats = usable_page_features(_archive(spark, pages), runs)
    numbered, links = discover_links(feats, runs)
    got_pages = sorted((r.run_id, r.url, r.page_no) for r in numbered.collect())
    assert got_pages == [("A", seed, 1), ("A", f"{seed}/2", 2), ("A", f"{seed}/3", 3),
                         ("B", seed, 1), ("B", f"{seed}/2", 2), ("C", seed, 1)]
    got_links = sorted((r.run_id, r.url, r.source_page) for r in links.collect())
    assert got_links == [
        ("A", f"{site}/fr/occasion/x/1", 1),
        ("A", f"{site}/fr/occasion/x/2?b=1&a=2", 2),
        ("A", f"{site}/fr/occasion/x/3", 3),
        ("B", f"{site}/fr/occasion/y/1", 1),
        ("B", f"{site}/fr/occasion/y/2", 2),
    ]


def test_memory_of_extraction_does_not_grow_with_the_batch():
    def extracted(n):
        batch = pa.RecordBatch.from_pydict({
            "seq": list(range(n)), "source": ["Voitures_tn"] * n, "run_id": ["A"] * n,
            "url": [f"https://w.example/{i}" for i in range(n)],
            "fetched_at": pa.array([dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)] * n, pa.timestamp("us", "UTC")),
            "body": [DETAIL.encode()] * n, "seed_url": ["https://w.example/fr"] * n})
        tracemalloc.start()
        seqs = [seq for out in _extract_batches({}, False)([batch]) for seq in out.column("seq").to_pylist()]
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert seqs == list(range(n))
        return peak

    extracted(1)
    assert extracted(2100) < 1.5 * extracted(300)
