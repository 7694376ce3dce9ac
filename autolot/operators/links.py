"""Pagination and link discovery over parsed index pages.

Each index page has at most one next link, so a run's pagination is a chain
from its seed.  Page numbers are found by pointer doubling: round k extends
every numbered page by 2^k steps through a jump table that is itself squared
each round, so a chain of N pages needs about log2(N) joins, all over the
small table of index pages, never a job per page.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_PAGES = 100


def link_key(url) -> F.Column:
    """Identity of a link for deduplication: fragment dropped, query
    arguments sorted."""
    url = F.col(url) if isinstance(url, str) else url
    no_frag = F.regexp_replace(url, "#.*$", "")
    has_query = no_frag.contains("?")
    base = F.substring_index(no_frag, "?", 1)
    query = F.regexp_extract(no_frag, r"\?(.*)$", 1)
    sorted_query = F.array_join(F.array_sort(F.split(query, "&", -1)), "&")
    return F.when(has_query, F.concat(base, F.lit("?"), sorted_query)).otherwise(no_frag)


def without_fragment(url) -> F.Column:
    url = F.col(url) if isinstance(url, str) else url
    return F.regexp_replace(url, "#.*$", "")


def number_pages(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Page numbers reached by pagination: (run_id, url, page_no).

    ``pages`` are usable index-page features (run_id, url, n_cards, next_url).
    A reached page with cards follows its next link; its target takes the next
    number unless it already has a lower one; numbers above the run's
    ``max_pages`` (100 when null) are not reached.
    """
    caps = runs.select("run_id", F.coalesce(F.col("max_pages"), F.lit(DEFAULT_MAX_PAGES)).alias("cap"))
    jumps = (pages.filter((F.col("n_cards") > 0) & F.col("next_url").isNotNull())
                  .select("run_id", F.col("url").alias("src"), F.col("next_url").alias("dst"))
                  .checkpoint())
    reached = runs.select("run_id", F.col("seed_url").alias("url"), F.lit(0).alias("d"))
    max_cap = caps.agg(F.max("cap")).first()[0] or 0
    rounds = math.ceil(math.log2(max_cap)) if max_cap > 1 else 0
    step = 1
    known = None
    for _ in range(rounds):
        ext = (reached.alias("r").join(jumps.alias("j"), (F.col("r.run_id") == F.col("j.run_id"))
                                       & (F.col("r.url") == F.col("j.src")))
               .select(F.col("r.run_id").alias("run_id"), F.col("j.dst").alias("url"),
                       (F.col("r.d") + step).alias("d")))
        # Each round's tables are written to the checkpoint folder, so the plan
        # stays one join deep instead of doubling with every round.
        reached = (reached.unionByName(ext).join(caps, "run_id")
                   .filter(F.col("d") < F.col("cap"))
                   .groupBy("run_id", "url").agg(F.min("d").alias("d"))
                   .checkpoint())
        # First-visit distances along a chain are contiguous, so a round that
        # numbers no new page means no page lies further along any chain.
        count = reached.count()
        if count == known:
            break
        known = count
        jumps = (jumps.alias("a").join(jumps.alias("b"), (F.col("a.run_id") == F.col("b.run_id"))
                                       & (F.col("a.dst") == F.col("b.src")))
                 .select(F.col("a.run_id").alias("run_id"), F.col("a.src").alias("src"),
                         F.col("b.dst").alias("dst"))
                 .checkpoint())
        step *= 2
    reached = reached.join(caps, "run_id").filter(F.col("d") < F.col("cap"))
    return reached.select("run_id", "url", (F.col("d") + 1).cast("int").alias("page_no"))
