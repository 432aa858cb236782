"""Plan shapes the jobs rely on at scale: pruning, pushdown, broadcasts, shuffles."""

import os

from cashcast.plans import panel, reports
from cashcast.sources import tables
from pyspark.sql import functions as F


def plan_text(df, mode="formatted"):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), mode)


def test_feature_matrix_prunes_columns_and_broadcasts_the_date_table(spark, data_root):
    text = plan_text(panel.same_day_feature_matrix(spark, os.path.join(data_root, "sf0.001")))
    tx_schema = [line for line in text.splitlines() if "ReadSchema" in line and "amount" in line]
    assert tx_schema and all("loaded_at" not in s and "batch_id" not in s for s in tx_schema)
    assert "BroadcastExchange" in text
    assert "SinglePartition" not in text


def test_load_filters_reach_the_scan(spark, data_root):
    tx = tables.transactions(spark, os.path.join(data_root, "sf0.001"))
    text = plan_text(tx.where(F.col("loaded_at") < F.to_timestamp_ntz(F.lit("2024-12-01 00:00:00"))))
    assert "PushedFilters: [IsNotNull(loaded_at), LessThan(loaded_at" in text


def test_machine_panel_aggregates_map_side(spark, data_root):
    text = plan_text(panel.machine_panel(spark, os.path.join(data_root, "sf0.001")), "simple")
    # Both the batch reduction and the daily sums combine before their shuffle.
    assert "partial_max_by" in text and "partial_sum" in text
    assert "SinglePartition" not in text


def test_profiles_have_no_single_partition_step_over_rows(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    for job in (reports.demand_by_location, reports.weekday_profile, reports.monthly_totals, reports.floor_breaches):
        assert "SinglePartition" not in plan_text(job(spark, source), "simple")
