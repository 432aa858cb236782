import random

import pytest
from pyspark.sql import functions as F

from cashcast.operators import splits
from helpers import d


def test_exclusive_prefix_sum_matches_python(spark):
    rng = random.Random(7)
    keys = sorted({"".join(rng.choice("ab12") for _ in range(rng.randint(1, 4))) for _ in range(300)})
    rows = [(k, rng.randint(0, 9)) for k in keys]
    df = spark.createDataFrame(rows, "k string, v bigint")
    got = {r.k: r.off for r in splits.exclusive_prefix_sum(df, [F.col("k")], "v", "off", 5).collect()}
    run = 0
    for k, v in rows:
        assert got[k] == run
        run += v


def test_positional_split_orders_ids_as_text(spark):
    rows = []
    for atm in ["2", "10", "7", None]:
        for day in range(1, 6):
            rows.append((d(f"2024-01-0{day}"), atm, 1.0))
    rows.append((None, "10", 1.0))
    df = spark.createDataFrame(rows, "transaction_date date, atm_id string, total_cash_out double")
    got = {(r.atm_id, r.transaction_date): r.split for r in splits.positional_split(df).collect()}
    order = sorted(rows, key=lambda r: (r[1] is None, r[1] or "", r[0] is None, r[0] or d("2000-01-01")))
    cut = int(len(rows) * 0.8)
    for i, r in enumerate(order):
        assert got[(r[1], r[0])] == ("train" if i < cut else "test")


def test_chronological_split_keeps_dates_whole(spark):
    rows = [(d(f"2024-01-{day:02d}"), str(m)) for day in range(1, 11) for m in range(day % 3 + 1)]
    df = spark.createDataFrame(rows + [(None, "9")], "transaction_date date, atm_id string")
    out = splits.chronological_split(df, "transaction_date").collect()
    assert len(out) == len(rows)
    train_max = max(r.transaction_date for r in out if r.split == "train")
    test_min = min(r.transaction_date for r in out if r.split == "test")
    assert train_max < test_min and all(r.cutoff == train_max for r in out)
    assert sum(r.split == "train" for r in out) <= int(0.8 * len(rows))


def test_chronological_split_fails_on_one_date(spark):
    df = spark.createDataFrame([(d("2024-01-01"), str(i)) for i in range(5)], "transaction_date date, atm_id string")
    with pytest.raises(Exception):
        splits.chronological_split(df, "transaction_date").collect()
