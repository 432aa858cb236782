"""The exact median by narrowing ranges, against a sorted list."""

import random
import statistics

import pytest

from cashcast.operators import cleaning
from helpers import d


@pytest.mark.parametrize("n", [1, 2, 601, 700])
def test_median_is_exact_with_ties_and_far_values(spark, monkeypatch, n):
    monkeypatch.setattr(cleaning, "SORTED_VALUES", 5)
    monkeypatch.setattr(cleaning, "_PRECISION", 40)
    rng = random.Random(n)
    values = [rng.choice([1.5, 2.5, -1e300, 1e-300, rng.random() * 5, rng.gauss(2, 1e-9)]) for _ in range(n)]
    df = spark.createDataFrame([(v,) for v in [*values, None, None]], "x double")
    assert cleaning.exact_median(df, "x") == statistics.median(values)


def test_median_without_values(spark):
    assert cleaning.exact_median(spark.createDataFrame([(None,)], "x double"), "x") is None


def test_gaps_are_filled_from_the_nearest_period_with_a_value(spark):
    rows = [
        ("2024-01-05", 1.0, 7.0), ("2024-01-06", 3.0, None), ("2024-01-07", None, None), ("2024-02-01", None, None),
        ("2024-08-01", None, None), ("2025-01-01", None, 9.0), (None, None, None), (None, 50.0, 50.0),
    ]
    daily = spark.createDataFrame([(d(day) if day else None, str(i), g, f) for i, (day, g, f) in enumerate(rows)], "transaction_date date, atm_id string, gdp_growth_rate double, inflation_rate double")
    got = {int(r["atm_id"]): (r["gdp_growth_rate"], r["gdp_level"], r["inflation_rate"], r["inflation_level"]) for r in cleaning.period_mean_macro_fill(daily).collect()}
    assert got == {
        0: (1.0, None, 7.0, None), 1: (3.0, None, 7.0, "month"), 2: (2.0, "month", 7.0, "month"), 3: (2.0, "quarter", 7.0, "quarter"),
        4: (2.0, "year", 7.0, "year"), 5: (0.052, "baseline", 9.0, None), 6: (0.052, "baseline", 0.032, "baseline"), 7: (50.0, None, 50.0, None),
    }
