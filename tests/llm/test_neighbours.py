"""Recall of the graph index against brute force, with odd vectors (made up)."""

import numpy as np

from thermoscope.llm.neighbours import nearest_neighbours


def test_recall_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(12, 16)) * 8
    vectors = (centres[rng.integers(0, 12, 3000)] + rng.normal(size=(3000, 16))).astype(np.float32)
    vectors[100:400] = vectors[100]  # a large group of equal vectors
    rows = [(i, v.tolist(), None) for i, v in enumerate(vectors)]
    odd = [(5000, None, 1), (5050, [0.0] * 16, 1), (5100, [float("nan")] * 16, 1), (5150, [1.0, None], 1), (5200, [1.0, 2.0], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, score int")
    found = nearest_neighbours(table, "vec_id % 50 = 0", shard_rows=700).toPandas()
    exact, hits = vectors.astype(np.float64), 0
    for query, own in found.groupby("query_id"):
        distance = np.sqrt(((exact - exact[query]) ** 2).sum(1))
        nearest = [i for i in np.lexsort((np.arange(3000), distance)) if i != query][:10]
        own = own.sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 11))
        np.testing.assert_allclose(own["score"], distance[own["vec_id"]], rtol=1e-12)
        hits += len(set(nearest) & set(own["vec_id"]))
    assert found["query_id"].nunique() == 60
    assert hits / 600 >= 0.95


def test_no_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest_neighbours(empty, "true").count() == 0
