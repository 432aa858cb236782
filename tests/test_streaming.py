"""Streaming jobs: micro-batches, replays and restarts over made-up feeds."""

import datetime as dt
import os
import random

import pyspark.sql.functions as F

from cashcast.functions import machine_number
from cashcast.operators import batches, daily
from cashcast.operators.incremental import CashLedger
from cashcast.plans import panel, streams
from cashcast.sources import landing
from cashcast.streaming import landing as landing_stream
from cashcast.streaming import transactions as tx_stream
from helpers import LINES_SCHEMA, POS_SCHEMA, TX_SCHEMA, write_tables


def _feed_rows(seed=3, n=400):
    rng = random.Random(seed)
    rows = []
    t = dt.datetime(2024, 1, 2, 1)
    for i in range(n):
        t += dt.timedelta(hours=rng.randint(1, 5))
        day = (t - dt.timedelta(days=rng.choice([1, 1, 1, 2, 9, 12]))).date()
        bid = i if rng.random() > 0.1 else rng.randint(0, max(0, i - 1))
        atm = rng.choice(["7", "ATM_000007", " 8 ", "9", "atm_9", None])
        amt = rng.choice([float(rng.randint(1, 90) * 50), float("nan"), None, -100.0])
        date = None if rng.random() < 0.02 else day
        rows.append((bid, date, atm, amt, rng.choice([1, 2, None]), t))
        if rng.random() < 0.05:
            rows.append(rows[-1])  # exact repeat of a load
    return sorted(rows, key=lambda r: r[5])


def _write_feed(spark, folder, rows, parts):
    os.makedirs(folder, exist_ok=True)
    size = len(rows) // parts + 1
    for k in range(parts):
        chunk = rows[k * size : (k + 1) * size]
        if chunk:
            spark.createDataFrame(chunk, TX_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"part{k:03d}"))


def _sorted(df):
    return sorted(map(str, df.collect()))


def test_batch_upsert_resumes_after_restart(spark, workdir):
    rows = _feed_rows()
    feed, state = os.path.join(workdir, "feed"), os.path.join(workdir, "state")
    _write_feed(spark, feed, rows[:200], 3)
    tx_stream.batch_upsert_stream(spark, feed, state, max_files=1)
    _write_feed(spark, os.path.join(feed, "later"), rows[200:], 2)
    out = tx_stream.batch_upsert_stream(spark, feed, state, max_files=1)
    want = batches.current_batches(spark.createDataFrame(rows, TX_SCHEMA))
    assert _sorted(out) == _sorted(want)


def test_loading_again_changes_nothing(spark, workdir):
    rows = _feed_rows(seed=9, n=150)
    ledger = CashLedger(spark, workdir, daily=False)
    ledger.apply(spark.createDataFrame(rows, TX_SCHEMA))
    before = _sorted(ledger.batches())
    ledger.apply(spark.createDataFrame(rows, TX_SCHEMA))
    ledger.apply(spark.createDataFrame(rows[:40], TX_SCHEMA))
    assert _sorted(ledger.batches()) == before


def test_daily_totals_and_late_rows_across_restart(spark, workdir):
    rows = _feed_rows(seed=5)
    feed, state = os.path.join(workdir, "feed"), os.path.join(workdir, "state")
    late_state = os.path.join(workdir, "late-state")
    _write_feed(spark, feed, rows[:250], 4)
    tx_stream.daily_totals_stream(spark, feed, state, max_files=2)
    tx_stream.late_rows_stream(spark, feed, late_state, max_files=2)
    _write_feed(spark, os.path.join(feed, "later"), rows[250:], 3)
    tx_stream.daily_totals_stream(spark, feed, state, max_files=2)
    got = tx_stream.daily_totals_stream(spark, feed, state)  # nothing new: no change
    all_rows = spark.createDataFrame(rows, TX_SCHEMA)
    late_cond = F.col("loaded_at") >= F.date_add("date", 8).cast("timestamp_ntz")
    # Rows without a machine number are dropped before versions are compared.
    on_time = all_rows.where(F.col("date").isNotNull() & machine_number("atm_id").isNotNull() & ~late_cond)
    assert _sorted(got) == _sorted(daily.machine_daily_cash(on_time).select(got.columns))
    late = tx_stream.late_rows_stream(spark, feed, late_state)
    assert late.count() == all_rows.where(F.col("date").isNotNull() & late_cond).count()
    assert late.agg(F.min("delay_days")).first()[0] >= 8


def test_jobs_accept_an_empty_feed(spark, workdir):
    empty = {"atm_transactions": spark.createDataFrame([], TX_SCHEMA), "cash_positions": spark.createDataFrame([], POS_SCHEMA)}
    source = write_tables(spark, os.path.join(workdir, "empty"), empty)
    for job in (panel.incremental_daily_refresh, panel.upsert_batch_table, streams.stream_daily_totals, streams.stream_late_rows, streams.stream_cash_floor_alerts):
        assert job(spark, source).count() == 0


def test_landing_files_are_ingested_once(spark, workdir):
    # Made-up landing files for the test.
    files = {
        "a_trans.csv": ["Date,ATM_ID,Amount,Number_of_Trxs", "2024-01-01,7,10,1", "bad,7,1,1"],
        "b_master.csv": ["Date,ATM_ID,Location_Type,Cash_Demand_Next_Day", "2022-01-01,ATM_000007,Mall,5"],
        "notes.txt": ["hello"],
        "c_trans.csv": ["ATM_ID,Date,Amount,Number_of_Trxs", "8,2024-01-02,20,2", "9,2024-01-03,30,3"],
    }
    feed, state = os.path.join(workdir, "feed"), os.path.join(workdir, "state")
    os.makedirs(feed)
    for k, (name, lines) in enumerate(files.items()):
        rows = [(name, i + 1, line) for i, line in enumerate(lines)]
        spark.createDataFrame(rows, LINES_SCHEMA).coalesce(1).write.parquet(os.path.join(feed, f"f{k}"))
        landing_stream.landing_ingest_stream(spark, feed, state)
    log = {r.file_name: (r.target_table, r.rows_appended, r.lines_quarantined) for r in landing_stream.landing_ingest_stream(spark, feed, state).collect()}
    assert log == {
        "a_trans.csv": ("atm_transactions", 1, 1),
        "b_master.csv": ("atm_master", 1, 0),
        "c_trans.csv": ("atm_transactions", 2, 0),
    }
    tx = spark.read.parquet(os.path.join(state, "tables", "atm_transactions"))
    assert tx.count() == 3
    assert landing.TABLE_FIELDS
