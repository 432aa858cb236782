"""Nearest neighbours against brute force, with vectors that have no direction."""

import numpy as np

from cashcast.llm.vector_graph import nearest


def test_neighbours_match_brute_force(spark):
    x = np.random.default_rng(1).normal(size=(1500, 12))
    x[100:200] = x[100]  # many equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(2000, None), (2001, [0.0] * 12), (2002, [float("nan")] * 12), (2003, [None] * 12), (2004, [1.0, 2.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = nearest(vectors.where("vec_id % 20 = 0"), vectors).toPandas()
    x = x.astype(np.float32).astype(float)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    hits = 0
    for query, part in got.groupby("query_id"):
        part = part.sort_values("rank")
        assert list(part["rank"]) == [1, 2, 3, 4, 5] and query not in set(part["vec_id"])
        score = unit @ unit[query]
        assert np.allclose(score[part["vec_id"]], part["score"])
        score[query] = -2
        hits += len(set(part["vec_id"]) & set(np.lexsort((np.arange(1500), -score.round(12)))[:5]))
    assert got["query_id"].nunique() == 75 and hits >= 0.95 * 375
    assert nearest(vectors.limit(0), vectors.limit(0)).count() == 0
