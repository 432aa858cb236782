"""Alerts for silent machines, followed over made-up feeds with restarts."""

import datetime as dt
import os
import random

from cashcast.streaming import silence
from helpers import TX_SCHEMA

START = dt.date(2024, 1, 1)


def _drop(spark, feed, name, rows):
    rows = [(i, START + dt.timedelta(day), atm, 10.0, 1, dt.datetime(2024, 1, 1) + dt.timedelta(loaded)) for i, (atm, day, loaded) in enumerate(rows)]
    spark.createDataFrame(rows, TX_SCHEMA).coalesce(1).write.parquet(os.path.join(feed, name))


def _alerts(df):
    return sorted((r["atm_number"], (r["last_date"] - START).days, r["silent_days"]) for r in df.collect())


def test_alerts_are_raised_once_and_withdrawn(spark, workdir):
    feed, state = os.path.join(workdir, "feed"), os.path.join(workdir, "state")
    steps = [
        ([("7", 0, 1), ("8", 0, 1), ("9", 30, 1)], []),  # a day after its load is no sign of life
        ([("8", 7, 8)], []),
        ([("8", 8, 9), ("x", 20, 21)], [(7, 0, 8)]),
        ([("8", 9, 10)], [(7, 0, 9)]),
        ([("ATM_7", 8, 11)], []),
        ([("8", 20, 21)], [(7, 8, 12)]),
        ([("7", 10, 22)], [(7, 10, 10)]),
    ]
    for k, (rows, want) in enumerate(steps):
        _drop(spark, feed, f"f{k}", rows)
        assert _alerts(silence.silent_machine_stream(spark, feed, state)) == want
        assert _alerts(silence.silent_machine_stream(spark, feed, state)) == want  # nothing new arrived
    changes = sorted(((r["network_date"] - START).days, r["change"], (r["last_date"] - START).days) for r in silence.alert_changes(spark, state).collect())
    assert changes == [(8, "raised", 0), (9, "withdrawn", 0), (20, "raised", 8), (20, "raised", 10), (20, "withdrawn", 8)]


def test_order_of_arrival_does_not_matter(spark, workdir):
    rng = random.Random(4)
    rows = [(str(rng.randrange(12)), day, 40) for day in range(40) for _ in range(rng.randrange(3))]
    results = []
    for turn in range(2):
        feed = os.path.join(workdir, f"feed{turn}")
        for k in range(4):
            _drop(spark, feed, f"f{k}", rows[k::4] + rows[:3])
        results.append(_alerts(silence.silent_machine_stream(spark, feed, os.path.join(workdir, f"state{turn}"), max_files=1)))
        rng.shuffle(rows)
    last = {int(atm): max(day for a, day, _ in rows if a == atm) for atm, _, _ in rows}
    end = max(last.values())
    assert results[0] == results[1] == sorted((atm, day, end - day) for atm, day in last.items() if end - day > 7)
