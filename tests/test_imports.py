"""A second marketplace, saved pages, vocabularies in tables and seller contacts, on made-up rows."""

import datetime as dt

from autolot.functions.html import definition_list
from autolot.operators.marketplaces import offered_elsewhere, page_facts, partner_cars
from autolot.operators.sellers import contact_changes
from autolot.operators.vocabulary import builtin_vocabulary, vocabulary_changes, vocabulary_values
from autolot.plans.ad_text_queries import ad_text_category_fields, make_canonical, region_canonical
from autolot.plans.import_queries import import_saved_pages
from autolot.schema import PAGE_ARCHIVE_SCHEMA, SELLER_CONTACTS_SCHEMA
from autolot.sources.tables import read_table
from conftest import data_dir

T0 = dt.datetime(2024, 1, 1)
# Made-up page: end tags left out, labels in capitals, a second price, another car's facts below.
CAR = """<html><h2 class=name>Clio</h2><dl class="big facts"><dt>Marque<dd> renault
<dt>MODÈLE</dt><dd>Clio&nbsp;4<dt>Année<dd>2015 (mars)<dt>Kilométrage</dt> <dd><b>98 500</b> km</dd>
<dt>Prix<dd>{price}<dt>Prix<dd>1<dt>Boîte<dt>Téléphone<dd>+00 12-34</dl>
<dl><dt>Marque<dd>Fiat<dt>Ville<dd>Sfax</dl>"""


def test_terms_and_descriptions():
    facts = dict(reversed(definition_list(CAR, "facts")))
    assert {k: v and " ".join(v.split()) for k, v in facts.items()} == {
        "Marque": "renault", "MODÈLE": "Clio 4", "Année": "2015 (mars)", "Kilométrage": "98 500 km", "Prix": "{price}",
        "Boîte": None, "Téléphone": "+00 12-34"}
    assert definition_list("", "facts") == definition_list("<dl class=facts><dd>x</dl>", "facts") == []


def test_cars_offered_elsewhere(spark):
    def page(seq, url, price, when):
        return (seq, "Partner", "r", url, when, 200, None, 0, False, CAR.replace("{price}", price).encode())

    pages = spark.createDataFrame([
        page(1, "u1", "30 000 DT", T0), page(2, "u1", "28.500", T0 + dt.timedelta(1)), page(2, "u1", "28.500", T0 + dt.timedelta(1)),
        page(3, "u2", "à discuter", T0)], PAGE_ARCHIVE_SCHEMA)
    current = spark.createDataFrame([
        ("Site", "1", "Renault", "Clio 4", 2015, 98500, "001234", 29000.0), ("Site", "2", "RENAULT ", "clio 4", 2015, 98500, "00 12 34", None),
        ("Partner", "3", "Renault", "Clio 4", 2015, 98500, "001234", 1.0), ("Site", "4", "Renault", "Clio 4", 2015, 98501, "001234", 1.0),
        ("Site", "5", "Renault", "Clio 4", 2015, 98500, None, 1.0)],
        "source string, listing_id string, make string, model string, year int, mileage_km int, seller_phone string, price_tnd double")
    found = offered_elsewhere(partner_cars(page_facts(pages)), current)
    assert sorted(map(tuple, found.collect()), key=repr) == [
        ("u1", "Site", "1", 28500.0, 29000.0, -500.0), ("u1", "Site", "2", 28500.0, None, None),
        ("u2", "Site", "1", None, 29000.0, None), ("u2", "Site", "2", None, None, None)]


def test_saved_pages_become_listings(spark, scratch):
    detail = ('<li>Marque <span class="spec-value">peugeot</span><li>Modèle <span class="spec-value text-end"><a>208</a></span>'
              '<li>Kilométrage <span class="spec-value">12 000 km</span><div class="price">45 000</div><p class="tex')
    for name, html in {"a.html": detail, "b.html": "<p>no specifications</p>", "unlisted.html": detail}.items():
        with open(f"{scratch}/{name}", "w", encoding="utf-8") as file:
            file.write(html)
    manifest = spark.createDataFrame([("a.html", "r1", "https://x.example/fr/occasion/208/77"), ("b.html", "r1", "https://x.example/b"),
                                      ("gone.html", "r1", "https://x.example/c")], "file string, run_id string, url string")
    rows = import_saved_pages(manifest, scratch, f"{scratch}/listings").collect()
    assert [(r["run_id"], r["listing_id"], r["make"], r["model"], r["mileage_km"], r["price_tnd"]) for r in rows] == [
        ("r1", "77", "Peugeot", "208", 12000, 45000.0)]


def test_vocabulary_table_gives_the_same_values_as_column_functions(spark):
    base = data_dir("sf0.001")
    ads = read_table(spark, base, "ad_texts")
    found = {r["seq"]: tuple(r)[1:] for r in vocabulary_values(ads, builtin_vocabulary(spark)).collect()}
    expected = {}
    for part in (make_canonical, region_canonical, ad_text_category_fields):
        for row in part(spark, base).collect():
            expected[row["seq"]] = expected.get(row["seq"], ()) + tuple(row)[1:]
    assert found == expected


def test_changed_vocabulary(spark):
    names = ["make_text", "governorate_text", "energy_text", "gearbox_text", "condition_text"]
    ads = spark.createDataFrame([(" ZX  auto", "Sfax", None, "", "Bon"), ("zx auto", "sfax", "Gaz", " ", "bon "), (None, None, "gaz", None, "  ")],
                                ", ".join(f"{n} string" for n in names))
    old = spark.createDataFrame([("region", "sfax", "Sfax"), ("fuel", "gaz", "GPL"), ("condition", "bon", "Good")],
                                "field string, alias string, value string")
    new = spark.createDataFrame([("make", "ZX Auto", "ZXAUTO"), ("region", "sfax", "Sfax"), ("condition", "BON", "Great")], old.schema)
    assert sorted(map(tuple, vocabulary_changes(ads, old, new).collect())) == [
        ("condition", "bon", "Good", "Great", 2), ("fuel", "gaz", "GPL", "Unknown", 2), ("make", "zx auto", "Zx Auto", "ZXAUTO", 2)]
    assert vocabulary_changes(ads, old, old).count() == 0


def test_contact_changes(spark):
    def ad(run, phones, address, name="Garage A"):
        return (0, "S", run, "u", name, phones, address)

    ads = spark.createDataFrame([
        ad("r1", ["00 1", "00-2", ""], "1 rue X"), ad("r1", ["001"], None), ad("r2", None, " 1  rue X"), ad("r2", [], "2 rue Y"),
        ad("r3", ["00 3", None, "tel"], "2 rue Y"), ad("r3", ["00.1"], None, " Garage​ A "), ad("r3", ["9"], "z", None),
        ad("r4", ["001", "003"], "  ")], SELLER_CONTACTS_SCHEMA)
    assert sorted(map(tuple, contact_changes(ads).drop("source", "seller_name").collect())) == [
        ("address", "r2", "r1", ["2 rue Y"], []), ("address", "r3", "r2", [], ["1 rue X"]), ("phone", "r3", "r1", ["003"], ["002"])]
