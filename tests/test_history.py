"""Totals and features as they were known at a time, against plain loops over the loads."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from cashcast.operators import daily, history
from cashcast.sources import tables
from helpers import TX_SCHEMA


def _loads():
    """Batches that arrive late, repeat, change amounts, and move to other days and machines."""
    rng = random.Random(7)
    start, rows = dt.date(2024, 1, 1), []
    for batch in range(150):
        day = start + dt.timedelta(days=rng.randrange(25))
        at = dt.datetime.combine(day, dt.time()) + dt.timedelta(hours=rng.choice([24, 24, 30, 30, 60, 200]))
        machine, amount = rng.choice(["7", "ATM_7", "8", None]), rng.choice([50.0, 20.0, None, float("nan")])
        for _ in range(rng.choice([1, 1, 2, 3])):
            rows.append((batch, day, machine, amount, rng.choice([1, None]), at))
            at += dt.timedelta(hours=rng.choice([6, 24, 90]))
            change = rng.randrange(4)
            if change == 0:
                day = start + dt.timedelta(days=rng.randrange(25))
            elif change == 1:
                machine = rng.choice(["ATM_000007", "8", "junk"])
            elif change == 2:
                amount = 70.0
    return rows


def test_versions_give_the_table_of_any_moment(spark):
    tx = spark.createDataFrame(_loads(), TX_SCHEMA)
    versions = history.daily_cash_versions(tx).cache()
    for moment in ("2024-01-05 00:00:00", "2024-01-12 06:00:00", "2024-03-01 00:00:00"):
        t = F.to_timestamp_ntz(F.lit(moment))
        held = versions.where((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t)))
        want = daily.machine_daily_cash(tx.where(F.col("loaded_at") <= t))
        assert sorted(map(str, held.select(want.columns).collect())) == sorted(map(str, want.collect()))


def test_features_use_what_was_loaded_before_the_day(spark):
    tx = spark.createDataFrame(_loads(), TX_SCHEMA)
    panel = daily.machine_daily_cash(tx)
    got = {(r["atm_number"], r["date"]): r for r in history.as_known_features(tx, panel).collect()}
    assert len(got) == panel.count()
    for date in sorted({d for _, d in got})[::6]:
        before = daily.machine_daily_cash(tx.where(F.col("loaded_at") < F.lit(date).cast("timestamp_ntz"))).where(F.col("date") < F.lit(date)).collect()
        for machine in (7, 8):
            if (machine, date) not in got:
                continue
            days = sorted((r for r in before if r["atm_number"] == machine), key=lambda r: r["date"], reverse=True)[:3]
            cash = [r["cash_out"] for r in days if r["cash_out"] is not None]
            row = got[machine, date]
            assert row["known_until"] == (days[0]["date"] if days else None)
            assert row["lag_1"] == (days[0]["cash_out"] or 0 if days else 0)
            assert row["prev_transactions"] == (days[0]["transactions"] or 0 if days else 0)
            assert row["past_count_3"] == len(cash) and abs(row["past_mean_3"] - (sum(cash) / len(cash) if cash else 0)) < 1e-9


def test_later_loads_change_no_earlier_feature(spark, data_root):
    tx = tables.transactions(spark, os.path.join(data_root, "odd"))
    panel = daily.machine_daily_cash(tx)
    cut = F.lit("2024-05-01").cast("date")
    early = tx.where(F.col("loaded_at") < cut.cast("timestamp_ntz"))
    features = [c for c in history.as_known_features(tx, panel).columns if c != "cash_out"]
    full = history.as_known_features(tx, panel).where(F.col("date") <= cut).select(features)
    cut_off = history.as_known_features(early, panel).where(F.col("date") <= cut).select(features)
    assert full.exceptAll(cut_off).count() == 0 and full.count() == cut_off.count() > 0
