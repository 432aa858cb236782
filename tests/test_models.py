"""Forest fitting on a planted signal: importances, errors, persistence."""

import random

import pytest
from pyspark.sql import functions as F

from cashcast.models import forest
from cashcast.models.forest import ForestSettings

SMALL = ForestSettings(num_trees=20, max_depth=6)


@pytest.fixture(scope="module")
def planted(spark):
    rng = random.Random(42)
    rows = []
    for _ in range(600):
        x1, x2, x3 = rng.uniform(0, 10), rng.uniform(0, 10), rng.uniform(0, 10)
        rows.append((x1, x2, x3, 50.0 * x1 + rng.gauss(0, 5)))
    return spark.createDataFrame(rows, "x1 double, x2 double, x3 double, y double")


def test_planted_signal_ranks_first(spark, planted):
    model = forest.fit_forest(planted, ["x3", "x1", "x2"], "y", SMALL)
    imp = forest.feature_importances(model, spark).collect()
    assert imp[0].feature == "x1" and imp[0].rank == 1
    assert abs(sum(r.importance for r in imp) - 1.0) < 1e-9 and all(r.importance >= 0 for r in imp)


def test_errors_and_prediction_range(spark, planted):
    train, test = planted.randomSplit([0.8, 0.2], seed=1)
    model = forest.fit_forest(train, ["x1", "x2", "x3"], "y", SMALL)
    scored = model.transform(test)
    m = forest.error_metrics(scored, "y").first()
    assert 0 <= m.mae <= m.rmse
    lo, hi = train.agg(F.min("y"), F.max("y")).first()
    p_lo, p_hi = scored.agg(F.min("prediction"), F.max("prediction")).first()
    assert lo <= p_lo and p_hi <= hi
    mean_y = train.agg(F.avg("y")).first()[0]
    naive = test.agg(F.avg(F.abs(F.col("y") - F.lit(mean_y)))).first()[0]
    assert m.mae < naive
    from pyspark.ml.evaluation import RegressionEvaluator

    ev = RegressionEvaluator(labelCol="y", predictionCol="prediction")
    assert abs(ev.setMetricName("rmse").evaluate(scored) - m.rmse) < 1e-6
    assert abs(ev.setMetricName("mae").evaluate(scored) - m.mae) < 1e-6


def test_saved_model_keeps_order_and_predictions(spark, planted, workdir):
    model = forest.fit_forest(planted, ["x2", "x1", "x3"], "y", SMALL)
    path = workdir + "/model"
    forest.save_model(model, path)
    forest.save_model(model, path)  # overwriting an earlier save
    again = forest.load_model(path)
    assert forest.predictor_list(again) == ["x2", "x1", "x3"]
    a = [r.prediction for r in model.transform(planted).orderBy("x1", "x2").collect()]
    b = [r.prediction for r in again.transform(planted).orderBy("x1", "x2").collect()]
    assert a == b


def test_complete_rows_drop_nulls_and_nan(spark):
    df = spark.createDataFrame([(1.0, 1.0), (None, 1.0), (float("nan"), 1.0), (1.0, None)], "x double, y double")
    assert forest.complete_rows(df, ["x"], "y").count() == 1


def test_cut_forest_equals_a_smaller_fit(spark, planted, workdir):
    deep = forest.fit_forest(planted, ["x1", "x2", "x3"], "y", ForestSettings(num_trees=5, max_depth=6))
    flat = forest.fit_forest(planted, ["x1", "x2", "x3"], "y", ForestSettings(num_trees=5, max_depth=3))
    cut = forest.cut_forest(deep, workdir + "/depth", 3, 2)
    a, b = ([r.prediction for r in m.transform(planted).orderBy("x1", "x2").collect()] for m in (cut, flat))
    assert a == pytest.approx(b)


def test_small_nodes_are_not_split(spark, planted, workdir):
    deep = forest.fit_forest(planted, ["x1", "x2", "x3"], "y", ForestSettings(num_trees=5, max_depth=8))
    forest.save_model(forest.cut_forest(deep, workdir + "/split", 8, 5), workdir + "/saved")
    nodes = spark.read.parquet(workdir + "/saved/stages/1_*/data").select("nodeData.*")
    split = nodes.where("leftChild >= 0")
    assert split.agg(F.min("rawCount")).first()[0] >= 5
    whole = spark.read.parquet(workdir + "/split/whole/stages/1_*/data").select("nodeData.*").where("leftChild >= 0")
    assert whole.where("rawCount < 5").count() > 0


def test_partitions_of_training_frames_follow_their_rows(spark, monkeypatch):
    monkeypatch.setattr(forest, "ROWS_PER_PARTITION", 10)
    for rows, partitions in ((5, spark.sparkContext.defaultParallelism), (400, 40)):
        assert forest.materialize(spark.range(rows)).rdd.getNumPartitions() == partitions


def test_shuffling_shows_which_predictor_matters(spark):
    rng = random.Random(4)
    rows = [(i, rng.random(), rng.random(), 1.0) for i in range(400)]
    df = spark.createDataFrame([(*r, 10 * r[1]) for r in rows], "k int, useful double, useless double, still double, y double")
    model = forest.fit_forest(df.where("k < 200"), ["useful", "useless", "still"], "y", forest.ForestSettings(num_trees=5, max_depth=4))
    test = df.where("k >= 200")
    got = forest.shuffled_importance(model, test, "y", ["k"]).collect()
    assert [r["rank"] for r in got] == [1, 2, 3] and got[0]["feature"] == "useful"
    value = {r["feature"]: r["importance"] for r in got}
    assert value["useful"] > 2 and abs(value["useless"]) < 0.1 and abs(value["still"]) < 1e-12
    assert forest.shuffled_importance(model, test, "y", ["k"]).collect() == got


def test_scores_equal_those_of_the_model(spark, planted):
    model = forest.fit_forest(planted, ["x1", "x2", "x3"], "y", SMALL)
    wanted = model.transform(planted).select("x1", "prediction").collect()
    scored = forest.score(model, planted)
    assert scored.columns == [*planted.columns, "prediction"]
    assert sorted(scored.select("x1", "prediction").collect()) == sorted(wanted)
    with pytest.raises(Exception, match="need a value in every predictor"):
        forest.score(model, planted.withColumn("x2", F.lit(None).cast("double"))).collect()


def test_a_smaller_forest_is_the_start_of_a_larger_one(spark, planted):
    small, large = forest.fit_forests(planted, ["x1", "x2", "x3"], "y", [2, 5], ForestSettings(max_depth=3))
    alone = forest.fit_forest(planted, ["x1", "x2", "x3"], "y", ForestSettings(num_trees=2, max_depth=3))
    assert (small.stages[-1].getNumTrees, large.stages[-1].getNumTrees) == (2, 5)
    assert small.stages[-1].toDebugString.split("\n")[1:] == alone.stages[-1].toDebugString.split("\n")[1:]
