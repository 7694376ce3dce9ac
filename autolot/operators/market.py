"""Market summaries over clean listings: supply, prices, sellers.

All are hash aggregates with map-side partial aggregation.  Exact medians are
computed from per-price counts, so a hot group contributes one row per distinct
price rather than one row per listing to the final step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from autolot.functions.dates import utc_month


def region_fuel_price_summary(kept: DataFrame) -> DataFrame:
    """Clean listings, priced listings and price totals per region and fuel type."""
    return kept.groupBy("region", "fuel_type").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count("price_tnd").alias("with_price"),
        F.avg("price_tnd").alias("avg_price"),
        F.sum("price_tnd").alias("sum_price"),
        F.sum(F.col("mileage_km").cast("bigint")).alias("sum_mileage"),
    )


def value_counts_ranked(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Rows counted per (keys, value), with map-side combining, plus the
    running count ``_cum`` in value order and the group size ``_n``."""
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    w_run = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    w_all = Window.partitionBy(*keys)
    return (counts
            .withColumn("_cum", F.sum("_c").over(w_run))
            .withColumn("_n", F.sum("_c").over(w_all)))


def median_of_ranked(value: str) -> F.Column:
    """Exact median from ``value_counts_ranked`` rows (mean of the two middle
    values when the count is even)."""
    lo, hi = middle_places(F.col("_n"))
    return (value_at(value, lo) + value_at(value, hi)) / 2


def middle_places(n: F.Column) -> tuple[F.Column, F.Column]:
    """Places (from 1) of the two middle values of ``n``; the same place twice if ``n`` is odd."""
    return F.floor((n + 1) / 2), F.floor(n / 2) + 1


def value_at(value: str, place: F.Column) -> F.Column:
    """The value at a place in the order of ``value_counts_ranked`` rows."""
    first = F.col("_cum") - F.col("_c") + 1
    return F.max(F.when((first <= place) & (F.col("_cum") >= place), F.col(value)))


def make_model_price_summary(kept: DataFrame) -> DataFrame:
    """Price guide per make, model and year of listings priced above zero.

    The exact median never gathers a group's rows in one task: prices are
    first counted per group and price, so a hot group reaches the final step
    as one row per distinct price.
    """
    keys = ["make", "model", "year"]
    priced = kept.filter(F.col("price_tnd") > 0).select(*keys, "price_tnd")
    ranked = value_counts_ranked(priced, keys, "price_tnd")
    return ranked.groupBy(*keys).agg(
        F.sum("_c").alias("n"),
        F.min("price_tnd").alias("min_price"),
        F.max("price_tnd").alias("max_price"),
        (F.sum(F.col("price_tnd") * F.col("_c")) / F.sum("_c")).alias("avg_price"),
        median_of_ranked("price_tnd").alias("median_price"),
    )


def comparable_prices(current: DataFrame) -> DataFrame:
    """Each listing's price against the median of comparable ones: same make and model,
    at most one year apart, the listing itself left out.

    Listings are never paired. Each price counts for its own year and both neighbours; a
    group then keeps the few values around its middle, and taking one price out moves the
    middle by one place at most.
    """
    keys = ["make", "model", "year"]
    priced = current.filter((F.col("price_tnd") > 0) & F.col("year").isNotNull()).select(
        "source", "listing_id", *keys, "price_tnd")
    years = F.explode(F.sequence(F.col("year") - 1, F.col("year") + 1))
    ranked = value_counts_ranked(priced.select("make", "model", years.alias("year"), "price_tnd"), keys, "price_tnd")
    others = F.col("_n") - 1
    places = dict(zip(("_lo", "_hi"), middle_places(others), strict=True))
    middles = ranked.groupBy(*keys).agg(
        F.max(others).alias("_others"),
        *[value_at("price_tnd", place + step).alias(f"{name}{step}")
          for name, place in places.items() for step in (0, 1)])

    def without_own(name: str) -> F.Column:
        return F.when(F.col(f"{name}0") < F.col("price_tnd"), F.col(f"{name}0")).otherwise(F.col(f"{name}1"))

    median = F.when(F.col("_others") > 0, (without_own("_lo") + without_own("_hi")) / 2)
    return priced.join(middles, keys, "left").withColumn("median_price", median).select(
        "source", "listing_id", "price_tnd", F.coalesce("_others", F.lit(0)).cast("bigint").alias("comparables"),
        "median_price", (F.col("price_tnd") / F.col("median_price")).alias("price_ratio"))


def monthly_market_trend(kept: DataFrame) -> DataFrame:
    """Distinct listings, average asking price and mileage per make and month."""
    dated = kept.filter(F.col("scraped_at").isNotNull()).withColumn("month", utc_month("scraped_at"))
    return dated.groupBy("make", "month").agg(
        F.count_distinct("source", "listing_id").alias("listings"),
        F.avg(F.when(F.col("price_tnd") > 0, F.col("price_tnd"))).alias("avg_price"),
        F.avg(F.col("mileage_km").cast("double")).alias("avg_mileage"),
    )


def seller_inventory(kept: DataFrame) -> DataFrame:
    """Per seller phone: distinct listings, items, names, average price, last seen.

    Distinct counts are planned with an expand step that shuffles on
    (phone, distinct value), so one dominant seller is spread over many tasks
    before its final merge.
    """
    phones = kept.filter(F.col("seller_phone").isNotNull())
    return phones.groupBy("seller_phone").agg(
        F.count_distinct("source", "listing_id").alias("listings"),
        F.count(F.lit(1)).alias("items"),
        F.count_distinct("seller_name").alias("names"),
        F.avg("price_tnd").alias("avg_price"),
        F.max("scraped_at").alias("last_seen_at"),
    )


def approx_distinct_listings(items: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct listing ids per source and UTC month."""
    dated = (items.filter(F.col("listing_id").isNotNull() & F.col("scraped_at").isNotNull())
             .withColumn("month", utc_month("scraped_at")))
    return dated.groupBy("source", "month").agg(
        F.approx_count_distinct("listing_id", rsd).cast("double").alias("approx_listings"))


def approx_price_quantiles(kept: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles per make from a bounded-memory quantile sketch; ``n`` is exact."""
    priced = kept.filter(F.col("price_tnd") > 0)
    q = F.percentile_approx("price_tnd", [0.25, 0.5, 0.75], accuracy)
    return (priced.groupBy("make").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("make", "n", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p75")))
