"""Approximate nearest neighbours with a permutation index.

A vector is represented by its nearest pivots in order. An inverted file per pivot
and rank level marks the vectors that have the pivot at least that near. A query adds
up the files of its own near pivots; the more marks a vector has, the smaller its
footrule distance from the query, ranks taken by level. The closest part of each
block is reranked by the exact inner product. Files are bitmaps over a block of
vectors, so that one matrix product adds them up for many queries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from autolot.llm.common import staged
from autolot.session import ship_package

PIVOTS, RERANKED = 256, 0.05
#: Ranks count as nearest quarter, nearest half, or far.
LEVELS = (0.25, 0.5)
QUERIES_AT_ONCE = 512


def _usable(vector: Column) -> Column:
    """Not null, not all zero, every component finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _files(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The inverted files of some vectors as columns, pivot by pivot and level by level: 1 where a
    vector (row) has the pivot within the level."""
    order = np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")
    marks = np.zeros((len(LEVELS), len(vectors), len(pivots)), "f4")
    for level, share in enumerate(LEVELS):
        np.put_along_axis(marks[level], order[:, :max(int(share * len(pivots)), 1)], 1, axis=1)
    return np.concatenate(marks, axis=1)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


class Block:
    """The inverted files of one block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors, self.pivots = ids[order], vectors[order].astype("f8"), pivots
        self.files = _files(self.vectors.astype("f4"), pivots)

    def search(self, own: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query ids and inner products of the best ``k`` vectors that are not its ``own``."""
        want = max(int(RERANKED * len(self.ids)), 10 * k)
        for start in range(0, len(own), QUERIES_AT_ONCE):
            some = queries[start:start + QUERIES_AT_ONCE]
            agreement = _files(some.astype("f4"), self.pivots) @ self.files.T
            least = np.partition(agreement, -want, axis=1)[:, -want] if want < len(self.ids) else np.zeros(len(some))
            for name, query, marks, enough in zip(own[start:], some, agreement, least, strict=False):
                rows = np.flatnonzero(marks >= enough)
                rows = rows[self.ids[rows] != name]
                score = self.vectors[rows] @ query
                if len(rows) > k:
                    rows, score = (x[score >= np.partition(score, -k)[-k]] for x in (rows, score))
                best = np.lexsort((self.ids[rows], -score))[:k]
                yield self.ids[rows[best]], score[best]


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 20, key: str = "vec_id",
                       vector: str = "embedding", block_rows: int = 8192,
                       query_rows: int = 65536) -> DataFrame:
    """The ``k`` vectors of largest inner product found for each row where ``queries`` holds.

    Returns query_id, rank (from 1), vec_id and score, ties to the smaller id; a
    row is never its own neighbour. Of rows that repeat a key each is a candidate and,
    if asked for, a query, whose results share one ranking. Vectors that are null,
    zero, hold a null or non-finite component, or are not as long as most take no part.
    Pivots are up to 256 vectors picked by hash; every vector is indexed. Queries go to
    every block of ``block_rows`` vectors, which are copied only for each further
    ``query_rows`` queries: blocks and groups have bounded size, and a task holds one of either.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.filter(_usable(F.col(vector))).select(
        F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"), queries.alias("asks"))
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.filter(F.size("vector") == (length["n"] if length else 0))
    picked = (rows.groupBy("vector").agg(F.min("id").alias("id"))
              .orderBy(F.xxhash64("id"), "id").limit(PIVOTS).toArrow()["vector"])
    pivots = spark.sparkContext.broadcast(_matrix(picked).astype("f4") if len(picked) else np.zeros((0, 1), "f4"))
    total, asked = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks, groups = total // block_rows + 1, asked // query_rows + 1
    found = "query_id long, vec_id long, score double"

    def search(block: pa.Table, group: pa.Table) -> pa.Table:
        ids, best, scores = [np.empty(0, "i8")], [np.empty(0, "i8")], [np.empty(0)]
        if len(block) and len(group):
            index = Block(block["id"].to_numpy(), _matrix(block["vector"]), pivots.value)
            asking = _matrix(group["vector"]).astype("f8")
            own = group["id"].to_numpy()
            for name, (hits, score) in zip(own, index.search(own, asking, k), strict=True):
                ids.append(np.full(len(hits), name))
                best.append(hits)
                scores.append(score)
        return pa.table({"query_id": np.concatenate(ids), "vec_id": np.concatenate(best),
                         "score": np.concatenate(scores)})

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    slot = lambda n, salt: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n)).cast("int")
    index = rows.select("id", "vector", slot(blocks, 1).alias("block"), every(groups).alias("group"))
    asking = rows.filter("asks").select("id", "vector", slot(groups, 2).alias("group"), every(blocks).alias("block"))
    partial = index.groupBy("block", "group").cogroup(asking.groupBy("block", "group")).applyInArrow(search, found)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (staged(partial, "neighbours").withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
