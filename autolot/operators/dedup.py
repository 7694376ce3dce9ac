"""First-wins deduplication and arrival-copy removal.

Arrival order is the ``seq`` column: a DataFrame has no order of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LISTING_KEY = ["run_id", "source", "listing_id"]


def one_per_seq(df: DataFrame, seq: str = "seq") -> DataFrame:
    """Collapse rows stored more than once (equal ``seq`` means the same arrival)."""
    return df.dropDuplicates([seq])


def fingerprint(source: Column, listing_id: Column) -> Column:
    """Hex SHA-256 of ``source::listing_id`` (UTF-8)."""
    return F.sha2(F.concat_ws("::", source, listing_id), 256)


def first_wins(checked: DataFrame, key: list[str] | None = None, seq: str = "seq") -> DataFrame:
    """Resolve outcomes of validated items.

    Input has an ``outcome`` of ``valid`` or ``invalid``.  Among valid rows the
    lowest ``seq`` per key is ``kept`` and later ones are ``duplicate`` (with
    ``kept_seq`` naming the winner); invalid rows claim no key.  Rows that
    repeat a ``seq`` are dropped, so each arrival appears once.

    The winner per key is a minimum, combined before its shuffle.  Rows meet it
    in a join rather than in a window: one key may hold most rows of a run, and
    Spark splits such a key over many tasks only in a join whose two sides are
    both shuffled for it, hence the extra hash in the join key.
    """
    key = key or LISTING_KEY
    valid = F.col("outcome") == "valid"
    hashed = F.xxhash64(*key)
    winners = (checked.filter(valid).groupBy(*key).agg(F.min(seq).alias("_first"))
               .select(*[F.col(c).alias(f"_k_{c}") for c in key], "_first").withColumn(
                   "_kh", F.xxhash64(*[f"_k_{c}" for c in key])))
    rows = one_per_seq(checked, seq).withColumn("_h", F.when(valid, hashed).otherwise(F.xxhash64(seq)))
    same = (F.col("_h") == F.col("_kh")) & valid
    for c in key:
        same &= F.col(c).eqNullSafe(F.col(f"_k_{c}"))
    joined = rows.join(winners, same, "left")
    outcome = (F.when(~valid, F.lit("invalid")).when(F.col(seq) == F.col("_first"), F.lit("kept"))
               .otherwise(F.lit("duplicate")))
    kept_seq = F.when(valid & (F.col(seq) != F.col("_first")), F.col("_first"))
    return joined.withColumns({"outcome": outcome, "kept_seq": kept_seq}).select(*checked.columns, "kept_seq")
