"""Forest jobs with small forests: tuning, backtests, buffers and errors by location, deliveries."""

import os

import pytest
from pyspark.sql import functions as F

from cashcast.models.forest import ForestSettings
from cashcast.plans import forecasting
from helpers import d

SMALL = ForestSettings(num_trees=3, max_depth=3)


@pytest.fixture(scope="module")
def source(data_root):
    return os.path.join(data_root, "sf0.001")


def test_backtest_scores_every_later_row_once(spark, source):
    rows = forecasting.rolling_origin_backtest(spark, source, settings=SMALL).collect()
    assert [r["train_percent"] for r in rows] == [50, 60, 70, 80, 90]
    past = forecasting.past_only_feature_matrix(spark, source).where("cash_out IS NOT NULL")
    assert sum(r["scored_rows"] for r in rows) == past.where(F.col("date") > F.lit(rows[0]["origin"])).count()
    assert all(0 <= r["mae"] <= r["rmse"] and r["naive_mae"] > 0 for r in rows)


def test_backtest_leaves_out_shares_without_an_origin(spark):
    days = [d("2024-01-01")] * 55 + [d("2024-01-02")] * 30 + [d("2024-01-03")] * 15
    past = spark.createDataFrame([(x,) for x in days], "date date")
    assert forecasting.backtest_origins(past) == [(60, d("2024-01-01")), (90, d("2024-01-02"))]
    with pytest.raises(ValueError):
        forecasting.backtest_origins(past.where("date = '2024-01-01'"))


def test_grid_names_eight_points_and_one_choice(spark, source):
    grid = [(t, depth, m) for t in (2, 3) for depth in (2, 3) for m in (2, 5)]
    rows = forecasting.tune_forest_grid(spark, source, grid).collect()
    assert sorted((r["num_trees"], r["max_depth"], r["min_split"]) for r in rows) == grid
    best = min(rows, key=lambda r: (r["validation_rmse"], r["num_trees"], r["max_depth"], r["min_split"]))
    assert [r for r in rows if r["chosen"]] == [best]


def test_buffers_follow_the_errors(spark, source):
    rows = forecasting.forest_safety_buffers(spark, source, SMALL).collect()
    mean_square = sum(r["test_days"] * r["rmse"] ** 2 for r in rows) / sum(r["test_days"] for r in rows)
    assert abs(mean_square - rows[0]["network_rmse"] ** 2) < 1e-6 * mean_square
    assert all(0 <= r["coverage"] <= 1 for r in rows)


def test_a_plan_without_a_forecaster_trains_one_alone(spark, data_root, tmp_path, monkeypatch):
    fits = []
    fit = forecasting.forest.fit_forest
    monkeypatch.setattr(forecasting, "model_path", lambda spark, source_dir, name: f"{tmp_path}/{name}")
    monkeypatch.setattr(forecasting.forest, "fit_forest", lambda *args: fits.append(1) or fit(*args[:3], SMALL))
    forecasting.plan_cash_deliveries(spark, os.path.join(data_root, "sf0.001")).collect()
    assert len(fits) == 1
