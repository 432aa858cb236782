"""A hand-worked example: fan-out, date gaps, nulls, text order and cleaning."""

import pytest
from pyspark.sql import functions as F

from cashcast.operators import cleaning, daily, features
from helpers import MASTER_SCHEMA, RISK_SCHEMA, TX_SCHEMA, d, ts


@pytest.fixture(scope="module")
def golden(spark):
    t0 = ts("2018-01-11 06:00:00")
    tx = spark.createDataFrame(
        [
            (1, d("2018-01-05"), "2", 100.0, 1, t0),
            (2, d("2018-01-05"), "2", 50.0, 2, t0),
            (3, d("2018-01-06"), "2", 300.0, 3, t0),
            (4, d("2018-01-07"), "2", None, 1, t0),
            (5, d("2018-01-10"), "2", 600.0, 4, t0),
            (6, d("2018-01-05"), "10", 40.0, 1, t0),
            (7, d("2018-01-06"), "10", 80.0, 2, t0),
            (8, d("2018-01-06"), "7", 500.0, 5, t0),
        ],
        TX_SCHEMA,
    )
    master = spark.createDataFrame(
        [
            (d("2022-01-01"), "ATM_0002", "Mall", 1000.0),
            (d("2022-01-02"), "ATM_0002", "Airport", 1200.0),
            (d("2022-01-01"), "ATM_0010", None, 900.0),
            (d("2022-01-01"), "ATM_0099", "Mall", 700.0),
        ],
        MASTER_SCHEMA,
    )
    risk = spark.createDataFrame(
        [
            (d("2018-01-05"), 1.0, "Low", "0.05", "0.03"),
            (d("2018-01-06"), 2.0, "Medium", "0.04", "0.02"),
            (d("2018-01-06"), 4.0, "High", "bad", "0.045"),
        ],
        RISK_SCHEMA,
    )
    return tx, master, risk


def _by_key(df):
    return {(r.atm_id, str(r.transaction_date)): r for r in df.collect()}


def test_daily_table_true_and_inflated_totals(golden):
    tx, master, risk = golden
    true = _by_key(daily.daily_features(tx, master, risk))
    fan = _by_key(daily.daily_features(tx, master, risk, fanout=True))
    expected = {
        ("10", "2018-01-05"): ("Unknown", 40.0, 40.0, 1),
        ("10", "2018-01-06"): ("Unknown", 80.0, 160.0, 2),
        ("2", "2018-01-05"): ("Airport", 150.0, 300.0, 3),
        ("2", "2018-01-06"): ("Airport", 300.0, 1200.0, 3),
        ("2", "2018-01-07"): ("Airport", None, None, 1),
        ("2", "2018-01-10"): ("Airport", 600.0, 1200.0, 4),
        ("7", "2018-01-06"): ("Unknown", 500.0, 1000.0, 5),
    }
    assert set(true) == set(expected)
    for k, (loc, cash, inflated, trx) in expected.items():
        assert true[k].location_type == loc
        assert true[k].total_cash_out == cash
        assert fan[k].total_cash_out == inflated
        assert true[k].total_transactions == trx
    # The greatest risk row of a date is kept whole; junk rates become null.
    r = true[("2", "2018-01-06")]
    assert (r.debt_equity_ratio, r.financial_risk_label, r.gdp_growth_rate, r.inflation_rate) == (4.0, "High", None, 0.045)
    assert true[("2", "2018-01-10")].debt_equity_ratio is None


def test_feature_matrix_lags_and_rolling_mean(golden):
    tx, master, risk = golden
    fm = _by_key(features.feature_matrix(daily.daily_features(tx, master, risk)))
    expected = {
        ("10", "2018-01-05"): (4, 0.0, 0.0, 40.0),
        ("10", "2018-01-06"): (5, 40.0, 0.0, 60.0),
        ("2", "2018-01-05"): (4, 0.0, 0.0, 150.0),
        ("2", "2018-01-06"): (5, 150.0, 0.0, 225.0),
        ("2", "2018-01-07"): (6, 300.0, 150.0, 225.0),
        ("2", "2018-01-10"): (2, 0.0, 300.0, 450.0),
        ("7", "2018-01-06"): (5, 0.0, 0.0, 500.0),
    }
    for k, (dow, lag1, lag2, mean3) in expected.items():
        r = fm[k]
        assert (r.day_of_week, r.cash_out_lag_1, r.cash_out_lag_2, r.cash_out_rolling_mean_3d) == (dow, lag1, lag2, mean3)
        assert r.is_weekend == (1 if dow >= 5 else 0)


def test_cleaning_pass(golden):
    tx, master, risk = golden
    clean = _by_key(cleaning.clean_daily(daily.daily_features(tx, master, risk)))
    assert clean[("10", "2018-01-05")].location_type == "Standard_Branch"
    assert clean[("2", "2018-01-05")].location_type == "Airport"
    late = clean[("2", "2018-01-07")]
    assert (late.financial_risk_label, late.debt_equity_ratio, late.gdp_growth_rate, late.inflation_rate) == (
        "Stable",
        4.0,
        0.052,
        0.032,
    )
    assert clean[("2", "2018-01-06")].gdp_growth_rate == 0.052


def test_true_totals_conserve_cash(golden):
    tx, master, risk = golden
    total = daily.daily_features(tx, master, risk).agg(F.sum("total_cash_out")).first()[0]
    assert total == tx.agg(F.sum("amount")).first()[0]


def test_modes_agree_on_unique_keys(spark, golden):
    tx, master, risk = golden
    m1 = master.where(F.col("date") == F.lit("2022-01-02").cast("date"))
    r1 = risk.where(F.col("debt_equity_ratio") != 2.0)
    a = daily.daily_features(tx, m1, r1).collect()
    b = daily.daily_features(tx, m1, r1, fanout=True).collect()
    assert sorted(a, key=str) == sorted(b, key=str)


def test_null_date_and_id_are_their_own_groups(spark):
    t0 = ts("2024-01-02 06:00:00")
    tx = spark.createDataFrame(
        [(1, None, "7", 10.0, 1, t0), (2, None, "7", float("nan"), 1, t0), (3, d("2024-01-01"), None, 5.0, None, t0)],
        TX_SCHEMA,
    )
    empty_m = spark.createDataFrame([], MASTER_SCHEMA)
    empty_r = spark.createDataFrame([], RISK_SCHEMA)
    rows = {(r.transaction_date, r.atm_id): r for r in daily.daily_features(tx, empty_m, empty_r).collect()}
    assert rows[(None, "7")].total_cash_out == 10.0
    assert rows[(d("2024-01-01"), None)].total_transactions is None
    assert rows[(d("2024-01-01"), None)].location_type == "Unknown"


def test_empty_inputs_are_reported_and_stop_training(spark, workdir):
    import pytest

    from cashcast.plans import forecasting, reports
    from helpers import LINES_SCHEMA, POS_SCHEMA, write_tables

    folder = write_tables(
        spark,
        workdir,
        {
            "atm_transactions": spark.createDataFrame([], TX_SCHEMA),
            "atm_master": spark.createDataFrame([], MASTER_SCHEMA),
            "corporate_risk": spark.createDataFrame([], RISK_SCHEMA),
            "cash_positions": spark.createDataFrame([], POS_SCHEMA),
            "landing_lines": spark.createDataFrame([], LINES_SCHEMA),
        },
    )
    counts = {r.table_name: (r.row_count, r.is_empty) for r in reports.table_row_counts(spark, folder).collect()}
    assert counts["daily_features"] == (0, True) and counts["atm_master"] == (0, True)
    with pytest.raises(ValueError):
        forecasting.train_evaluate_forest(spark, folder)
    with pytest.raises(ValueError):
        reports.feature_correlations(spark, folder)
