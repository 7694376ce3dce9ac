"""Archived pages to extracted features, in one Arrow pass per partition.

Only successful fetches are parsed, and each body is reduced to short strings
(links, spec texts, seller fields) inside the scan, so later shuffles move
features rather than HTML.  Link resolution happens in the same pass.
"""

from __future__ import annotations

from urllib.parse import urljoin, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, BooleanType, IntegerType, LongType, StringType, StructField, StructType,
    TimestampType,
)

from autolot.functions.html import DEFAULT_PROFILE, SiteProfile, page_features
from autolot.operators.joins import join_small
from autolot.session import ship_package
from autolot.schema import AD_TEXT_FIELDS

_S = StringType()
CARD_TYPE = StructType([StructField("card_no", IntegerType()), StructField("href", _S),
                        StructField("url", _S)])
SPEC_TYPE = StructType([StructField("label", _S), StructField("value", _S)])

FEATURE_FIELDS = (
    [StructField("n_cards", IntegerType()), StructField("cards", ArrayType(CARD_TYPE)),
     StructField("has_next", BooleanType()), StructField("next_href", _S),
     StructField("next_url", _S), StructField("has_specs", BooleanType()), StructField("spec_values", ArrayType(SPEC_TYPE))]
    + [StructField(n, _S) for n in AD_TEXT_FIELDS]
    + [StructField("phone_nodes", ArrayType(_S)), StructField("image_srcs", ArrayType(_S)),
       StructField("price_text", _S), StructField("description", _S), StructField("parse_error", _S)]
)
PAGE_KEY_FIELDS = [
    StructField("seq", LongType()), StructField("source", _S), StructField("run_id", _S),
    StructField("url", _S), StructField("fetched_at", TimestampType()),
]
PAGE_FEATURES_SCHEMA = StructType(PAGE_KEY_FIELDS + FEATURE_FIELDS)
# Pages whose features a Python worker holds before it hands them to Spark.
PAGES_AT_ONCE = 200


def site_root(seed_url: str | None) -> str | None:
    """Scheme and host of the seed URL followed by '/': the base of links."""
    if not seed_url:
        return None
    try:
        parts = urlsplit(seed_url)
    except ValueError:
        return None
    return f"{parts.scheme}://{parts.netloc}/"


def resolve(base: str | None, href: str | None) -> str | None:
    """The absolute URL of a link; null if the link is malformed."""
    if href is None:
        return None
    if base is None:
        return href
    try:
        return urljoin(base, href)
    except ValueError:
        return None


def _arrow_type(dt):
    from pyspark.sql.pandas.types import to_arrow_type
    return to_arrow_type(dt)


def _extract_batches(profiles: dict[str, SiteProfile], links_only: bool):
    """Pages to features, a few pages at a time: an Arrow batch may hold thousands,
    whose features take many times its memory as Python objects."""
    out_schema = pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in PAGE_FEATURES_SCHEMA.fields])

    def run(batches):
        for batch in (b.slice(at, PAGES_AT_ONCE) for b in batches for at in range(0, b.num_rows, PAGES_AT_ONCE)):
            cols = batch.drop_columns("body").to_pydict()
            bodies = batch.column("body")
            rows = []
            for i in range(batch.num_rows):
                body = bodies[i].as_py()
                html = body.decode("utf-8", errors="replace") if body is not None else ""
                profile = profiles.get(cols["source"][i], DEFAULT_PROFILE)
                feats = page_features(html, profile, links_only)
                base = site_root(cols["seed_url"][i])
                for card in feats["cards"]:
                    card["url"] = resolve(base, card["href"])
                feats["next_url"] = resolve(base, feats["next_href"]) if feats["has_next"] else None
                row = {k: cols[k][i] for k in ("seq", "source", "run_id", "url", "fetched_at")}
                row.update(feats)
                rows.append(row)
            yield pa.RecordBatch.from_pylist(rows, schema=out_schema)

    return run


def extract_page_features(pages: DataFrame, runs: DataFrame,
                          profiles: dict[str, SiteProfile] | None = None, links_only: bool = False,
                          partitions: int | None = None) -> DataFrame:
    """Parse each page (``seq, source, run_id, url, fetched_at, body``) once.

    ``runs`` supplies each run's ``seed_url``, whose site root resolves links.
    ``profiles`` maps a source to its page profile (default: the built-in one).
    ``links_only`` leaves the detail fields null.  Pages are parsed where they are
    read; ``partitions`` deals them out first, for an archive in a few large files.
    """
    ship_package(pages.sparkSession)
    seeds = runs.select("run_id", "seed_url")
    pages = pages.select("seq", "source", "run_id", "url", "fetched_at", "body")
    if partitions:
        pages = pages.repartition(partitions)
    with_seed = join_small(pages, seeds, "run_id", "left")
    return with_seed.mapInArrow(_extract_batches(profiles or {}, links_only), PAGE_FEATURES_SCHEMA)


def successful_fetches(archive: DataFrame) -> DataFrame:
    return archive.filter(F.col("status").between(200, 299) & F.col("body").isNotNull())


def latest_per_url(features: DataFrame) -> DataFrame:
    """Keep the latest parsed fetch per (run_id, url) (fetched_at, then seq);
    copies of one fetch collapse here."""
    cols = [c for c in features.columns if c not in ("run_id", "url")]
    latest = F.max_by(F.struct(*cols), F.struct("fetched_at", "seq"))
    return features.groupBy("run_id", "url").agg(latest.alias("_p")).select("run_id", "url", "_p.*")


def usable_page_features(archive: DataFrame, runs: DataFrame,
                         profiles: dict[str, SiteProfile] | None = None, links_only: bool = False) -> DataFrame:
    """Features of the latest successful fetch of every (run, URL)."""
    return latest_per_url(extract_page_features(successful_fetches(archive), runs, profiles, links_only))
