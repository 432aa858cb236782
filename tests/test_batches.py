"""Current batch versions, validation and load reports on made-up loads."""

import itertools

from pyspark.sql import functions as F

from cashcast.operators import batches, daily
from helpers import TX_SCHEMA, d, ts

NAN = float("nan")


def _loads(spark):
    return spark.createDataFrame(
        [
            (1, d("2024-01-01"), "7", 100.0, 2, ts("2024-01-02 01:00:00")),
            (1, d("2024-01-01"), "7", 100.0, 2, ts("2024-01-02 01:00:00")),  # exact repeat
            (1, d("2024-01-01"), "ATM_7", 120.0, 3, ts("2024-01-05 01:00:00")),  # correction
            (2, d("2024-01-01"), " 7 ", NAN, None, ts("2024-01-02 02:00:00")),
            (3, d("2024-01-02"), "atm_000007", 50.0, 1, ts("2024-01-03 02:00:00")),
            (4, None, "7", 30.0, 1, ts("2024-01-03 03:00:00")),
            (5, d("2024-01-02"), "ATM_000008", -20.0, 1, ts("2024-01-20 03:00:00")),
            (6, d("2024-01-02"), "8", None, None, ts("2024-01-03 03:00:00")),
        ],
        TX_SCHEMA,
    )


def test_current_batches_keep_latest_load(spark):
    cur = {r.batch_id: r for r in batches.current_batches(_loads(spark)).collect()}
    assert len(cur) == 6
    assert (cur[1].atm_id, cur[1].amount) == ("ATM_7", 120.0)


def test_merge_in_any_grouping_gives_the_same_table(spark):
    loads = _loads(spark).collect()
    whole = sorted(map(str, batches.current_batches(_loads(spark)).collect()))
    for cut in list(itertools.combinations(range(len(loads)), 2))[::4]:
        parts = [loads[: cut[0]], loads[cut[0] : cut[1]], loads[cut[1] :]]
        stored = spark.createDataFrame([], TX_SCHEMA)
        for part in parts[::-1]:  # also out of load order
            stored = batches.merge_batches(stored, spark.createDataFrame(part, TX_SCHEMA))
        stored = batches.merge_batches(stored, spark.createDataFrame(parts[0], TX_SCHEMA))  # replayed load
        assert sorted(map(str, stored.collect())) == whole


def test_machine_panel_merges_spellings(spark):
    rows = {(r.atm_number, str(r.date)): r for r in daily.machine_daily_cash(_loads(spark)).collect()}
    assert set(rows) == {(7, "2024-01-01"), (8, "2024-01-02")}
    seven = rows[(7, "2024-01-01")]
    assert (seven.batches, seven.cash_out, seven.transactions) == (2, 120.0, 3)
    eight = rows[(8, "2024-01-02")]
    assert (eight.batches, eight.cash_out, eight.transactions) == (2, -20.0, 1)


def test_machine_panel_takes_all_values_from_the_latest_load_without_sorting(spark):
    loads = [
        (1, d("2024-01-01"), "7", 100.0, 3, ts("2024-01-02 01:00:00")),
        (1, d("2024-01-03"), "ATM_8", None, None, ts("2024-01-04 01:00:00")),
        (1, d("2024-01-03"), "ATM_8", None, None, ts("2024-01-04 01:00:00")),
        (2, d("2024-01-03"), "8", 50.0, 2, ts("2024-01-04 01:00:00")),
        (3, d("2024-01-03"), "8", 70.0, 1, ts("2024-01-04 01:00:00")),
        (3, None, "8", 90.0, 1, ts("2024-01-05 01:00:00")),
    ]
    panel = daily.machine_daily_cash(spark.createDataFrame(loads, TX_SCHEMA))
    assert [tuple(r) for r in panel.collect()] == [(8, d("2024-01-03"), 2, 50.0, 2)]
    plan = panel._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_validation_reasons(spark):
    checked = batches.with_reject_reason(_loads(spark))
    reasons = sorted((r.batch_id, r.reason) for r in checked.where(F.col("reason").isNotNull()).collect())
    assert reasons == [(2, "missing_amount"), (3, "bad_machine_id"), (4, "null_date"), (6, "missing_amount")]
    assert checked.count() == _loads(spark).count()


def test_duplicate_and_late_reports(spark):
    dup = {str(r.date): r for r in batches.duplicate_batch_report(_loads(spark)).collect()}
    jan1 = dup["2024-01-01"]
    assert (jan1.row_count, jan1.repeated_rows, jan1.corrected_batches, jan1.versions) == (4, 1, 1, 3)
    late = {str(r.date): r for r in batches.late_arrival_report(_loads(spark)).collect()}
    assert (late["2024-01-02"].batches, late["2024-01-02"].late_batches, late["2024-01-02"].max_delay_days) == (3, 1, 18)
    assert late["2024-01-01"].late_batches == 0
