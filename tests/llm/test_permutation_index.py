"""Nearest neighbours of made-up vectors against brute force."""

import numpy as np
from pyspark.sql import functions as F

from autolot.llm.permutation_index import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>"


def test_recall_and_exact_scores(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1500, 24)).astype("f4")
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[1000:1300] = vectors[0]
    odd = [(2000, None), (2020, []), (2040, [0.0] * 24), (2060, [None] + [1.0] * 23), (2080, [float("nan")] * 24),
           (2100, [float("inf")] * 24), (2120, [1.0])]
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, SCHEMA)
    found = nearest_neighbours(frame, F.col("vec_id") % 20 == 0, k=10, block_rows=400, query_rows=50).toPandas()
    assert set(found.query_id) == set(range(0, 1500, 20))
    exact, hits = vectors.astype("f8"), 0
    for query, group in found.groupby("query_id"):
        group = group.sort_values("rank")
        scores = exact @ exact[query]
        assert np.allclose(group.score, scores[group.vec_id], atol=1e-12) and query not in set(group.vec_id)
        scores[query] = -9
        best = np.lexsort((np.arange(1500), -scores))[:10]
        hits += len(set(best) & set(group.vec_id))
    assert hits >= 0.9 * 10 * found.query_id.nunique()
    assert found[found.query_id == 0].sort_values("rank").vec_id.tolist() == list(range(1000, 1010))


def test_recall_with_a_tenth_reranked(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(4000, 64)).astype("f4")
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], SCHEMA)
    found = nearest_neighbours(frame, F.col("vec_id") % 40 == 0).toPandas()
    hits = 0
    for query, group in found.groupby("query_id"):
        scores = vectors @ vectors[query]
        scores[query] = -9
        hits += len(set(np.argsort(-scores)[:20]) & set(group.vec_id))
    assert hits >= 0.9 * 20 * 100


def test_fewer_candidates_than_asked_for(spark):
    frame = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [0.0, 1.0])], SCHEMA)
    found = nearest_neighbours(frame, F.col("vec_id") == 0).collect()
    assert [(r.rank, r.vec_id, r.score) for r in sorted(found, key=lambda r: r.rank)] == [(1, 1, 0.5), (2, 2, 0.0)]
    assert nearest_neighbours(frame.filter("false"), F.col("vec_id") == 0).count() == 0
