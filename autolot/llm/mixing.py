"""Mix sources to target weights by fitting each source's word budget exactly.

Every source gets a share of the budget by weight. A target above the source's
own size repeats all its documents; what is left is a subset-sum problem over
the source's document sizes. It is solved on counts per exact size, never on
documents: sizes are taken in proportion first, and a bounded-knapsack dynamic
program fits the remaining budget. Which documents of a size are taken is then
decided by a seeded hash.
"""

from __future__ import annotations

import math
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from autolot.llm.common import staged
from autolot.session import ship_package

WORD = r"[^\x20\x09-\x0D]+"
KNAPSACK_DOCUMENTS = 8


def word_count(text: Column) -> Column:
    """Words between ASCII white space; null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: list[tuple[str | None, int]], weights: tuple[int, ...] = (5, 2, 1),
                   share: float = 1.5, most: float = 2.0) -> dict[str | None, float]:
    """Words each source should give.

    Sources by code point, null last, take the weights in turn and share
    ``share`` times all words; none gets more than ``most`` times its own size,
    and what is over goes to the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s[0] is None, s[0] or ""))
    weight = {name: weights[i % len(weights)] for i, (name, _) in enumerate(order)}
    own, target = dict(order), {}
    left = share * sum(own.values())
    while open_ := [s for s in own if s not in target]:
        unit = left / sum(weight[s] for s in open_)
        over = [s for s in open_ if unit * weight[s] > most * own[s]]
        for s in over or open_:
            target[s] = most * own[s] if over else unit * weight[s]
        left -= sum(target[s] for s in over)
        if not over:
            break
    return target


def fit_budget(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each size to take so that their words add up to
    ``budget`` or, where no subset does, to the nearest total below it.

    Sizes are distinct and ascending. First every size gives its share of all but
    the last part of the budget, with what rounding leaves carried to the next
    size. The last part, some lengths of the longest document, is a bounded
    knapsack over the spare documents.
    """
    total = int((sizes * counts).sum())
    taken = np.zeros(len(sizes), "i8")
    if not total or budget <= 0:
        return taken
    if budget >= total:
        return counts.copy()
    bulk = max(0, budget - KNAPSACK_DOCUMENTS * int(sizes[-1]))
    want = np.floor(np.cumsum(sizes.astype(float) * counts) * (bulk / total))
    given = 0
    for i, size in enumerate(sizes.tolist()):
        if size:
            taken[i] = min(counts[i], int(want[i] - given) // size)
            given += int(taken[i]) * size
    rest = budget - given
    spare = counts - taken
    steps = np.flatnonzero((sizes > 0) & (sizes <= rest) & (spare > 0)).tolist()

    def with_size(sums: int, i: int) -> int:
        """``sums`` has bit s set if some documents add up to s; let those of the i-th size join them."""
        many, lot = int(min(spare[i], rest // sizes[i])), 1
        while many:
            lot = min(lot, many)
            sums |= (sums << lot * int(sizes[i])) & ((1 << (rest + 1)) - 1)
            many -= lot
            lot *= 2
        return sums

    # Only every n-th set of sums is kept; those between are worked out again on the way back.
    every = math.isqrt(len(steps)) + 1
    kept, sums = [], 1
    for k, i in enumerate(steps):
        if sums >> rest & 1:
            steps = steps[:k]
            break
        if k % every == 0:
            kept.append(sums)
        sums = with_size(sums, i)
    at = sums.bit_length() - 1
    for part in range(-(-len(steps) // every) - 1, -1, -1):
        members = steps[part * every:(part + 1) * every]
        reach = list(accumulate(members[:-1], with_size, initial=kept[part]))
        for i, before in zip(reversed(members), reversed(reach), strict=True):
            while not before >> at & 1:
                at -= int(sizes[i])
                taken[i] += 1
    return taken


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5,
                most: float = 2.0, seed: int = 17, key: str = "doc_id", source: str = "source",
                text: str = "text", carried: tuple[str, ...] = ()) -> DataFrame:
    """One row per document: doc_id, source, size, source_size, target and taken,
    then the columns ``carried`` over from ``docs``.

    ``taken`` is the words the mix takes of the document, repeats counted: a
    multiple of its size. The same input gives the same mix. Documents without
    words add nothing; rows that share a doc_id and size are told apart only by
    chance order. A source counts as one row on the driver, its sizes as one
    group of counts.
    """
    ship_package(docs.sparkSession)
    sized = staged(docs.select(F.col(key).alias("doc_id"), F.col(source).alias("source"),
                               word_count(F.col(text)).alias("size"), *carried)
                   .withColumn("draw", F.xxhash64("doc_id", F.lit(seed))), "mix-sizes")
    # Documents of one size are counted in slots of the hash, so that no group of equals meets in one task.
    slot = F.shiftrightunsigned("draw", 56)
    slots = staged(sized.groupBy("source", "size", slot.alias("slot")).count(), "mix-counts")
    by_source = slots.groupBy("source").agg(F.sum(F.col("size") * F.col("count")).alias("words"))
    own = {r["source"]: int(r["words"]) for r in by_source.collect()}
    target = source_targets(list(own.items()), weights, share, most)
    plan = docs.sparkSession.createDataFrame(
        [(s, own[s], float(target[s])) for s in own], "source string, source_size long, target double")

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("size").reset_index(drop=True)
        name = group["source"].iloc[0]
        name = None if pd.isna(name) else name
        repeats = int(target[name] // own[name]) if own[name] else 0
        extra = fit_budget(group["size"].to_numpy("i8"), group["count"].to_numpy("i8"),
                           round(target[name] - repeats * own[name]))
        return group.assign(repeats=repeats, extra=extra)[["source", "size", "repeats", "extra"]]

    quota = (slots.groupBy("source", "size").agg(F.sum("count").alias("count"))
             .groupBy("source").applyInPandas(fit, "source string, size long, repeats long, extra long"))
    # The slots below the cut are taken whole; only the slot in which the quota ends is ranked.
    before = Window.partitionBy("q.source", "q.size").orderBy("slot").rowsBetween(
        Window.unboundedPreceding, -1)
    same = F.col("s.source").eqNullSafe(F.col("q.source")) & (F.col("s.size") == F.col("q.size"))
    cut = staged(slots.alias("s").join(staged(quota, "mix-quota").alias("q"), same).select(
        "q.source", "q.size", "slot", "repeats",
        (F.col("extra") - F.coalesce(F.sum("count").over(before), F.lit(0))).alias("room")), "mix-cut")
    ranked = Window.partitionBy("d.source", "d.size", "d.slot").orderBy("draw", "doc_id")
    same = (F.col("d.source").eqNullSafe(F.col("c.source")) & (F.col("d.size") == F.col("c.size"))
            & (F.col("d.slot") == F.col("c.slot")))
    chosen = (sized.withColumn("slot", slot).alias("d").join(cut.alias("c"), same)
              .withColumn("times", F.col("repeats")
                          + (F.row_number().over(ranked) <= F.col("room")).cast("long")))
    # One row per source: as small as the list of sources itself.
    return (chosen.select("doc_id", "d.source", "d.size", "times", *carried).alias("t")
            .join(F.broadcast(plan.alias("p")), F.col("t.source").eqNullSafe(F.col("p.source")))
            .select("doc_id", "t.source", "size", "source_size", "target",
                    (F.col("size") * F.col("times")).alias("taken"), *carried))


def take_mix(docs: DataFrame, mix: DataFrame, key: str = "doc_id") -> DataFrame:
    """The documents of a mix, each as often as the mix takes it, with their columns.
    Documents without words are in no mix. Keys must be unique, as in ``docs``."""
    times = mix.filter("taken > 0").select(
        F.col("doc_id").alias("_mix_key"), F.expr("int(taken / size)").alias("_mix_times"))
    return (docs.join(times, F.col(key) == F.col("_mix_key"))
            .withColumn("_mix_copy", F.explode(F.sequence(F.lit(1), F.col("_mix_times"))))
            .select(*[docs[c] for c in docs.columns]))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix of ``docs``, each row as often as the mix takes it.
    Keys may be null or repeated: rows are told apart by a number written with them."""
    numbered = staged(docs.withColumn("_mix_row", F.monotonically_increasing_id()), "mix-rows")
    mix = mix_sources(numbered, carried=("_mix_row",)).withColumn("doc_id", F.col("_mix_row"))
    return take_mix(numbered, mix, key="_mix_row").select(*docs.columns)
