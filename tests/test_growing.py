"""Growing trees over blocks of binned rows, against plain loops."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cashcast.models import forest, growing

SIZES = [4, 1, 6]  # bins of each predictor


def test_blocks_are_merged_into_the_best_split(monkeypatch):
    monkeypatch.setattr(growing, "_TIMES", np.ones(65536))  # every row counts once
    rng = random.Random(3)
    rows = [([rng.randrange(n) for n in SIZES], float(rng.randrange(100))) for _ in range(90)]
    starts = np.cumsum([0, *SIZES])
    root = {"feature": np.zeros(1, np.int64), "bin": np.full(1, 1 << 16), "left": np.zeros(1, np.int64), "open": 1}
    blocks = []
    for number, part in enumerate((rows[:50], rows[50:])):
        x = np.array([bins for bins, _ in part]).T + starts[:-1, None]
        blocks.append({"block": number, "group": 0, "x": x.astype(np.uint16).tobytes(), "y": np.array([y for _, y in part]).tobytes()})
    sums = growing._level_sums([root], 0, starts, 1, 42)(iter([pa.RecordBatch.from_pylist(blocks)]))
    found = growing._best_splits(pa.Table.from_batches(sums), starts).to_pylist()[0]

    def spread(labels):
        return sum((y - sum(labels) / len(labels)) ** 2 for y in labels) if labels else 0.0

    best = min(
        (spread([y for b, y in rows if b[i] <= cut]) + spread([y for b, y in rows if b[i] > cut]), i, cut)
        for i, n in enumerate(SIZES) for cut in range(n - 1)
    )
    assert (found["feature"], found["bin"], found["rows"]) == (best[1], best[2], 90)
    assert found["gain"] == pytest.approx((spread([y for _, y in rows]) - best[0]) / 90)


@pytest.mark.parametrize("block", [40, 4_000_000])
def test_nodes_hold_the_rows_that_their_splits_send_them(spark, workdir, monkeypatch, block):
    monkeypatch.setattr(growing, "ROWS_PER_BLOCK", block)
    df = spark.range(300).select((F.col("id") % 20).alias("a"), (F.col("id") % 7 * 1.5).alias("b"))
    df = df.withColumn("y", F.when(F.col("a") < 10, 5.0).otherwise(F.col("b") * 8))
    model = forest.fit_forest(df, ["a", "b"], "y", forest.ForestSettings(num_trees=3, max_depth=6))
    # With so few values each has a bin of its own, so the trees fit every row.
    assert model.transform(df).where("abs(prediction - y) > 1e-9").isEmpty()
    forest.save_model(model, workdir + "/model")
    nodes = spark.read.parquet(workdir + "/model/stages/1_*/data").select("treeID", "nodeData.*").collect()
    at = {(n["treeID"], n["id"]): n for n in nodes}
    for n in nodes:
        if n["leftChild"] >= 0:
            children = [at[n["treeID"], n[side]] for side in ("leftChild", "rightChild")]
            assert sum(c["rawCount"] for c in children) == n["rawCount"] and all(c["rawCount"] for c in children)


def test_predictors_counted_together_have_the_same_sums(monkeypatch):
    rng = np.random.default_rng(9)
    starts = np.cumsum([0, *SIZES])
    x = np.stack([rng.integers(0, n, 400) + start for n, start in zip(SIZES, starts)]).astype(np.uint16)
    node, weight, label = rng.integers(0, 3, 400), rng.integers(1, 4, 400).astype(float), rng.integers(0, 100, 400).astype(float)
    found = {}
    for limit in (0, 20, 1 << 14):
        monkeypatch.setattr(growing, "JOINT_CELLS", limit)
        cells = growing._Cells(3, starts)
        cells.add(x, node, weight, label)
        found[len(cells.found)] = cells.by_node()
    expected = np.zeros((2, 3, starts[-1]))
    for bins in x:
        np.add.at(expected, (0, node, bins), weight)
        np.add.at(expected, (1, node, bins), weight * label)
    assert set(found) == {3, 2, 1} and all((f == expected).all() for f in found.values())


def test_missing_labels_are_refused(spark):
    df = spark.createDataFrame([(float(i), None if i == 30 else 1.0 * i) for i in range(40)], "x double, y double")
    with pytest.raises(Exception, match="need a value in y"):
        forest.fit_forest(df, ["x"], "y", forest.ForestSettings(num_trees=2, max_depth=2))


def test_whole_trees_equal_those_grown_by_level(spark, monkeypatch):
    rng = np.random.default_rng(5)
    starts = np.cumsum([0, *SIZES])
    x = np.stack([rng.integers(0, n, 500) + start for n, start in zip(SIZES, starts)]).astype(np.uint16)
    block = {"block": 0, "group": 0, "x": x.tobytes(), "y": rng.integers(0, 100, 500).astype(float).tobytes()}
    whole = pa.Table.from_batches(growing._whole_trees(3, 4, starts, 1, 42)(iter([pa.RecordBatch.from_pylist([block])])))
    tasks = spark.createDataFrame([tuple(block.values())], "block int, group int, x binary, y binary")
    levels = growing._grow_by_level(tasks, 3, 4, starts, 1, 42)
    order = [("tree", "ascending"), ("node", "ascending")]
    assert whole.num_rows > 30 and whole.sort_by(order).to_pylist() == levels.sort_by(order).to_pylist()


def test_only_the_smaller_of_two_siblings_is_added_up(monkeypatch):
    added = []
    add = growing._Cells.add
    monkeypatch.setattr(growing._Cells, "add", lambda self, x, node, weight, label: added.append(weight.sum()) or add(self, x, node, weight, label))
    rng = np.random.default_rng(8)
    starts = np.cumsum([0, *SIZES])
    x = np.stack([rng.integers(0, n, 500) + start for n, start in zip(SIZES, starts)]).astype(np.uint16)
    block = {"block": 0, "group": 0, "x": x.tobytes(), "y": rng.integers(0, 100, 500).astype(float).tobytes()}
    nodes = pa.Table.from_batches(growing._whole_trees(1, 4, starts, 1, 42)(iter([pa.RecordBatch.from_pylist([block])]))).to_pylist()
    rows = {n["node"]: n["rows"] for n in nodes}
    levels = [[0]]
    while children := [n["left"] for n in nodes if n["node"] in levels[-1] and n["left"] >= 0]:
        levels.append([c for left in children for c in (left, left + 1)])
    smaller = [sum(min(rows[a], rows[b]) for a, b in zip(level[::2], level[1::2])) for level in levels[1:4]]
    assert len(levels) == 5 and added == [rows[0], *smaller]
