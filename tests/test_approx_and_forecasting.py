"""Queries without an exact SQL statement: sketch error bounds and forecast laws."""

import os

import pytest
from pyspark.sql import functions as F

from cashcast.models.forest import ForestSettings
from cashcast.plans import forecasting, panel, reports
from helpers import write_tables


@pytest.fixture(scope="module")
def source(data_root):
    return os.path.join(data_root, "odd")


def test_approx_median_rank_error(spark, source):
    r = reports.approx_debt_ratio_median(spark, source).first()
    vals = [x[0] for x in panel.daily_table(spark, source).where("debt_equity_ratio IS NOT NULL").select("debt_equity_ratio").collect()]
    assert r.n_values == len(vals)
    assert sum(v <= r.approx_median for v in vals) >= 0.49 * len(vals)
    assert sum(v >= r.approx_median for v in vals) >= 0.49 * len(vals)


def test_approx_quantiles_rank_error(spark, source):
    q = {r.atm_number: r for r in reports.approx_demand_quantiles(spark, source).collect()}
    by_machine = {}
    for r in panel.machine_panel(spark, source).where("cash_out IS NOT NULL").collect():
        by_machine.setdefault(r.atm_number, []).append(r.cash_out)
    assert set(q) == set(by_machine)
    for m, vals in by_machine.items():
        n = len(vals)
        assert q[m].n_values == n and q[m].p50 <= q[m].p90 <= q[m].p99
        for p, x in ((0.5, q[m].p50), (0.9, q[m].p90), (0.99, q[m].p99)):
            assert sum(v < x for v in vals) <= (p + 0.01) * n
            assert sum(v <= x for v in vals) >= (p - 0.01) * n


def test_approx_active_machines_within_five_percent(spark, source):
    from cashcast.functions import machine_number
    from cashcast.sources import tables

    tx = tables.transactions(spark, source).withColumn("n", machine_number("atm_id"))
    exact = {
        r.date: (r.rows, r.machines)
        for r in tx.where("date IS NOT NULL AND n IS NOT NULL")
        .groupBy("date")
        .agg(F.count("*").alias("rows"), F.countDistinct("n").alias("machines"))
        .collect()
    }
    got = {r.date: r for r in reports.approx_active_machines(spark, source).collect()}
    assert set(got) == set(exact)
    for day, (rows, machines) in exact.items():
        assert got[day].row_count == rows
        assert abs(got[day].active_machines - machines) <= 0.05 * machines


@pytest.fixture(scope="module")
def trained(spark, source):
    return forecasting.train_past_only_forest(spark, source).first()


def test_past_only_forest_laws(spark, source, trained):
    assert trained.train_rows > 0 and trained.test_rows > 0
    assert 0 <= trained.mae <= trained.rmse
    assert trained.baseline_mae > 0


def test_forecasts_from_the_saved_model(spark, source, trained):
    labels = panel.past_only_feature_matrix(spark, source).where("cash_out IS NOT NULL")
    first = forecasting.forecast_next_day(spark, source).collect()
    again = forecasting.forecast_next_day(spark, source).collect()
    assert sorted(first) == sorted(again)
    machines = panel.machine_panel(spark, source).select("atm_number").distinct().count()
    assert len(first) == machines
    lo, hi = labels.agg(F.min("cash_out"), F.max("cash_out")).first()
    assert all(lo <= r.prediction <= hi for r in first)
    three = forecasting.recursive_three_day_forecast(spark, source).collect()
    h1 = {(r.atm_number, r.forecast_date): r.prediction for r in three if r.horizon == 1}
    assert h1 == {(r.atm_number, r.forecast_date): r.prediction for r in first}
    totals = {}
    for r in three:
        totals.setdefault(r.atm_number, []).append(r)
    for rows in totals.values():
        assert sorted(r.horizon for r in rows) == [1, 2, 3]
        assert abs(sum(r.prediction for r in rows) - rows[0].three_day_total) < 1e-6
    alerts = forecasting.model_based_replenishment_alerts(spark, source).collect()
    for a in alerts:
        if a.headroom is None:
            assert a.status is None
        elif a.demand_3d >= a.headroom:
            assert a.status == "breach"
        elif a.demand_3d >= 0.9 * a.headroom:
            assert a.status == "approaching"
        else:
            assert a.status == "ok"
        assert 3 * lo - 1e-6 <= a.demand_3d <= 3 * hi + 1e-6


def test_export_round_trip(spark, data_root):
    out = forecasting.export_forest_model(spark, os.path.join(data_root, "sf0.001"))
    assert [r.feature for r in out.orderBy("position").collect()] == [
        "total_transactions",
        "day_of_week",
        "is_weekend",
        "day_of_month",
        "month",
        "cash_out_lag_1",
        "cash_out_lag_2",
        "cash_out_rolling_mean_3d",
    ]


def test_retrain_decision_follows_drift_flags(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    r = forecasting.retrain_on_macro_drift(spark, source).first()
    flagged = reports.macro_drift(spark, source).where("out_of_range OR inflation_over_limit").count()
    assert r.retrain == (flagged > 0) and r.flagged_days == flagged
    assert (r.train_rows > 0) == r.retrain


def test_fit_follows_the_inputs(spark, data_root, workdir):
    small = ForestSettings(num_trees=3, max_depth=3)
    tables = {name: spark.read.parquet(os.path.join(data_root, "sf0.001", name + ".parquet")) for name in ("atm_transactions", "atm_master", "corporate_risk")}
    source = write_tables(spark, workdir, tables)
    first = forecasting.forest_feature_importance(spark, source, small).collect()
    write_tables(spark, workdir, {"atm_transactions": tables["atm_transactions"].withColumn("amount", F.col("number_of_trxs") * 100.0)})
    assert forecasting.forest_feature_importance(spark, source, small).collect() != first
