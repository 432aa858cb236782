import math
import random

import numpy as np
from pyspark.sql import functions as F

from cashcast.operators import correlation


def test_matches_numpy_and_handles_degenerate_columns(spark):
    rng = random.Random(11)
    rows = []
    for _ in range(200):
        a = rng.gauss(0, 1)
        b = 2 * a + rng.gauss(0, 0.1)
        c = None if rng.random() < 0.2 else rng.gauss(0, 1)
        rows.append((a, b, c, 5.0, None))
    rows[0] = (rows[0][0], rows[0][1], rows[0][2], 5.0, 1.0)
    df = spark.createDataFrame(rows, "a double, b double, c double, k double, lone double")
    got = {(r.feature_a, r.feature_b): r.r for r in correlation.correlation_matrix(df, ["a", "b", "c", "k", "lone"]).collect()}
    assert len(got) == 25
    arr = np.array([(r[0], r[1]) for r in rows])
    assert math.isclose(got[("a", "b")], np.corrcoef(arr[:, 0], arr[:, 1])[0, 1], rel_tol=1e-9)
    pairs = np.array([(r[0], r[2]) for r in rows if r[2] is not None])
    assert math.isclose(got[("a", "c")], np.corrcoef(pairs[:, 0], pairs[:, 1])[0, 1], rel_tol=1e-9)
    assert got[("a", "a")] == 1.0 and got[("b", "a")] == got[("a", "b")]
    assert got[("a", "k")] is None and got[("k", "k")] is None
    assert got[("a", "lone")] is None


def test_collinearity_screen_is_order_free(spark):
    rng = random.Random(5)
    rows = []
    for _ in range(300):
        x = rng.gauss(0, 1)
        rows.append((3 * x + rng.gauss(0, 0.5), x, x + rng.gauss(0, 0.01), rng.gauss(0, 1)))
    df = spark.createDataFrame(rows, "y double, x1 double, x2 double, z double")
    a = {r.feature: (r.kept, r.dropped_for) for r in correlation.screen_collinear(df, ["x1", "x2", "z"], "y").collect()}
    b = {r.feature: (r.kept, r.dropped_for) for r in correlation.screen_collinear(df, ["z", "x2", "x1"], "y").collect()}
    assert a == b
    assert a["z"] == (True, None)
    assert sorted(v[0] for k, v in a.items() if k != "z") == [False, True]


def test_redundant_predictors_find_a_planted_sum(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(600, 4)) * [1, 50, 0.01, 3]
    x = np.column_stack([x, (x / [1, 50, 0.01, 3]).sum(1) * 8 + 5, np.full(600, 2.0), x[:, 0] + rng.normal(size=600)])
    names = ["a", "b", "c", "d", "total", "still", "like_a"]
    df = spark.createDataFrame([*map(tuple, x.tolist()), (None, *[1.0] * 6)], ", ".join(f"{n} double" for n in names))
    assert df.select([F.abs(correlation._pair_r("total", n)) < 0.9 for n in names[:4]]).first() == (True,) * 4  # pairs do not show it
    got = {r["feature"]: r for r in correlation.drop_redundant(df, names).collect()}
    dropped = {n: r["drop_order"] for n, r in got.items() if not r["kept"]}
    assert len(dropped) == 2 and {"still"} < set(dropped) and sorted(dropped.values()) == [1, 2] and all(got[n]["vif"] is None for n in dropped)
    kept = [n for n in names if n not in dropped]
    data = {n: x[:, i] for i, n in enumerate(names)}
    for n in kept:
        others = np.column_stack([np.ones(600), *[data[m] for m in kept if m != n]])
        rest = data[n] - others @ np.linalg.lstsq(others, data[n])[0]
        assert abs(got[n]["vif"] - data[n].var() / rest.var()) < 1e-6 * got[n]["vif"]
    assert {r["vif"] for r in correlation.drop_redundant(df.limit(0), names).collect()} == {None}
