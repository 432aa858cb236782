"""Quantiles of a forest against a plain loop over its leaves."""

import os
import random

import pytest

from cashcast.models import forest
from cashcast.plans import forecasting
from cashcast.sources import sinks

SMALL = forest.ForestSettings(num_trees=4, max_depth=3)
LEVELS = {"low": 0.1, "mid": 0.5, "high": 0.999}


def test_demand_levels_rise_and_report_their_coverage(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    rows = forecasting.forecast_demand_quantiles(spark, source, SMALL).collect()
    assert rows and all(r["p50"] <= r["p90"] <= r["p99"] <= r["p999"] for r in rows)
    report = {r["forecast"]: r["covered"] for r in spark.read.parquet(sinks.job_dir(spark, source, "demand_quantile_coverage")).collect()}
    assert report["p90"] == pytest.approx(sum(r["cash_out"] <= r["p90"] for r in rows) / len(rows))
    assert set(report) == {*forecasting.DEMAND_LEVELS, "buffer"} and report["p999"] > 0.9
