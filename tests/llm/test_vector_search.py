"""Nearest vectors against brute force."""

import numpy as np

from feedlens.llm.vector_search import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, leaf string"


def test_recall_order_and_scores(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(1500, 16)).astype(np.float32)
    vectors[100:700] = vectors[100]
    rows = [(k, v.tolist(), "x") for k, v in enumerate(vectors)]
    odd = [(2000, None, "x"), (2020, [0.0] * 16, "x"), (2040, [float("nan")] + [1.0] * 15, "x"),
           (2060, [None] + [1.0] * 15, "x"), (None, [1.0] * 16, "x"), (2080, [], "x"), rows[5]]
    found = nearest_vectors(spark.createDataFrame(rows + odd, SCHEMA)).toPandas()
    scores = vectors.astype(float) @ vectors.astype(float).T
    hits = 0
    assert set(found.query_id) == set(range(0, 1500, 20))
    for query, group in found.groupby("query_id"):
        assert list(group.sort_values("rank")["rank"]) == list(range(1, 21))
        group = group.sort_values("rank")
        assert np.allclose(group.score, scores[query, group.vec_id], rtol=1e-12)
        assert list(zip(-group.score, group.vec_id)) == sorted(zip(-group.score, group.vec_id))
        own = scores[query].round(10)
        own[query] = -np.inf
        hits += len(set(np.lexsort((np.arange(1500), -own))[:20]) & set(group.vec_id))
    assert hits >= 0.9 * len(found)


def test_few_rows(spark):
    found = nearest_vectors(spark.createDataFrame([(0, [1.0, 0.0], ""), (1, [1.0, 0.0], ""), (3, [0.5, 1.0], "")], SCHEMA))
    assert [tuple(r) for r in found.orderBy("rank").collect()] == [(0, 1, 1, 1.0), (0, 2, 3, 0.5)]
    assert nearest_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_ties_at_the_cut_keep_the_smaller_ids():
    import pyarrow as pa

    from feedlens.llm.vector_search import _searcher

    vectors = [[1.0, 0.0, 0.0], [1.0, 1.0, 0.0], [1.0, 0.0, 1.0], [1.0, 1.0, 1.0], [1.0, 0.0, 0.0]]
    batch = pa.RecordBatch.from_arrays(
        [pa.array([0] * 5), pa.array([[9], [7], [3], [5], None], pa.list_(pa.int64())),
         pa.array(vectors, pa.list_(pa.float32())), pa.array([None] * 4 + [1], pa.int64())],
        names=["block", "ids", "embedding", "point"])
    (result,) = _searcher(1)([batch])
    assert [found["ids"] for found in result.column("found")[0].as_py()] == [[3], [5]]
