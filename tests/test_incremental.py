import os

import pytest

from pyspark.sql import functions as F

from cashcast.operators import incremental
from cashcast.operators.batches import current_batches
from cashcast.operators.daily import machine_daily_cash
from cashcast.operators.incremental import CashLedger
from cashcast.plans import panel


@pytest.mark.parametrize("cutoff", ["2023-01-01 00:00:00", "2024-06-15 12:00:00", "2026-01-01 00:00:00"])
def test_refresh_equals_full_rebuild_for_any_cutoff(spark, data_root, cutoff):
    source = os.path.join(data_root, "odd")
    inc = panel.incremental_daily_refresh(spark, source, cutoff)
    full = panel.machine_panel(spark, source)
    merged = inc.drop("touched")
    assert merged.exceptAll(full).count() == 0 and full.exceptAll(merged).count() == 0
    if cutoff.startswith("2026"):
        assert inc.where("touched").count() == 0


def _loads(spark, *rows):
    schema = "batch_id bigint, date string, atm_id string, amount double, number_of_trxs bigint, loaded_at string"
    df = spark.createDataFrame(rows, schema)
    return df.selectExpr("batch_id", "to_date(date) date", "atm_id", "amount", "number_of_trxs", "to_timestamp_ntz(loaded_at) loaded_at")


def _files(folder):
    found = {}
    for place, _, names in os.walk(folder):
        for name in names:
            path = os.path.join(place, name)
            found[path] = os.stat(path).st_mtime_ns
    return found


def test_load_stopped_on_the_way_counts_once(spark, workdir, monkeypatch):
    """A correction moves a batch to another machine and day; the job stops after
    the first of the two tables, and the same load comes again."""
    ledger = CashLedger(spark, workdir)
    ledger.apply(_loads(spark, (1, "2024-01-01", "7", 100.0, 1, "2024-01-02 06:00:00"), (2, "2024-01-01", "7", 5.0, 1, "2024-01-02 06:00:00")))
    moved = _loads(spark, (1, "2024-02-03", "8", 100.0, None, "2024-02-04 06:00:00"))
    before = _files(workdir)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(CashLedger, "_day_changes", stop)
        with pytest.raises(RuntimeError):
            ledger.apply(moved, 1)
    assert {(r["atm_number"], r["cash_out"]) for r in ledger.panel().collect()} == {(7, 105.0)}
    for _ in range(2):
        assert ledger.apply(moved, 1) == 1
    got = {(r["atm_number"], str(r["date"])): (r["batches"], r["cash_out"], r["transactions"]) for r in ledger.panel().collect()}
    assert got == {(7, "2024-01-01"): (1, 5.0, 1), (8, "2024-02-03"): (1, 100.0, None)}
    assert {r["atm_number"] for r in ledger.touched_days(1).collect()} == {7, 8}
    # Nothing that was stored before the load has been written again.
    after = _files(workdir)
    assert all(after[path] == changed for path, changed in before.items())


def test_many_small_loads_merge_into_few_pieces(spark, data_root, workdir, monkeypatch):
    monkeypatch.setattr(incremental, "MERGE_WIDTH", 2)
    monkeypatch.setattr(incremental, "ID_RANGE", 500)
    tx = spark.read.parquet(os.path.join(data_root, "odd", "atm_transactions.parquet")).where("batch_id % 40 = 0").cache()
    ledger = CashLedger(spark, workdir)
    for part in range(5):  # versions of one batch arrive in any order
        ledger.apply(tx.where(F.pmod(F.xxhash64("batch_id", "loaded_at"), F.lit(5)) == part))
    assert ledger._pieces() == [(0, 3), (4, 4)]
    for got, want in ((ledger.panel(), machine_daily_cash(tx)), (ledger.batches(), current_batches(tx))):
        assert sorted(map(str, got.select(want.columns).collect())) == sorted(map(str, want.collect()))
