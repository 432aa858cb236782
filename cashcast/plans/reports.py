"""Audit, data-quality and demand-profile jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashcast.operators import approx, audit, batches, cleaning, features, positions, profile, splits
from cashcast.plans.panel import (
    cleaned_daily_table,
    daily_table,
    machine_panel,
    past_only_feature_matrix,
    require_daily_rows,
    same_day_feature_matrix,
)
from cashcast.sources import sinks, tables


def machine_id_map(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.normalize_machine_ids(
        {
            "atm_transactions": tables.transactions(spark, source_dir),
            "atm_master": tables.master(spark, source_dir),
            "cash_positions": tables.positions(spark, source_dir),
        }
    )


def validate_and_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write usable transaction rows to a clean table and the rest, with their
    reason, to a quarantine table; return the quarantine."""
    checked = batches.with_reject_reason(tables.transactions(spark, source_dir))
    checked = sinks.write_table(checked, sinks.job_dir(spark, source_dir, "transactions_checked"))
    sinks.write_table(
        checked.where(F.col("reason").isNull()).drop("reason"), sinks.job_dir(spark, source_dir, "transactions_clean")
    )
    bad = checked.where(F.col("reason").isNotNull()).select("batch_id", "loaded_at", "atm_id", "reason")
    return sinks.write_table(bad, sinks.job_dir(spark, source_dir, "transactions_quarantine"))


def duplicate_loads(spark: SparkSession, source_dir: str) -> DataFrame:
    return batches.duplicate_batch_report(tables.transactions(spark, source_dir))


def late_loads(spark: SparkSession, source_dir: str) -> DataFrame:
    return batches.late_arrival_report(tables.transactions(spark, source_dir))


def machines_without_master(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.unmatched_machine_days(machine_panel(spark, source_dir), tables.master(spark, source_dir))


def master_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.master_fanout(tables.master(spark, source_dir))


def conflicting_risk_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.risk_date_conflicts(tables.risk(spark, source_dir))


def panel_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.machine_date_gaps(machine_panel(spark, source_dir))


def table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    named = {n: tables.read_table(spark, source_dir, n) for n in tables.RAW_COLUMNS}
    named["daily_features"] = daily_table(spark, source_dir)
    return audit.row_counts(named)


def input_date_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.date_ranges(tables.transactions(spark, source_dir), tables.master(spark, source_dir))


def daily_column_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.column_nulls(daily_table(spark, source_dir))


def daily_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    order = [F.col("transaction_date").asc_nulls_last(), F.col("atm_id").asc_nulls_last()]
    cols = ["transaction_date", "atm_id", "total_cash_out", "total_transactions"]
    return audit.preview(daily_table(spark, source_dir), order, cols, 5)


def liquidity_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    require_daily_rows(spark, source_dir)
    return profile.machine_liquidity_profile(daily_table(spark, source_dir))


def network_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    require_daily_rows(spark, source_dir)
    return profile.network_daily_trend(same_day_feature_matrix(spark, source_dir))


def weekend_peaks(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.weekend_days(network_trend(spark, source_dir))


def weekday_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.weekday_demand_profile(machine_panel(spark, source_dir))


def weekend_uplift(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.machine_weekend_uplift(machine_panel(spark, source_dir))


def busiest_machines(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.top_utilization_machines(machine_panel(spark, source_dir), 20)


def demand_by_location(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.location_demand_summary(machine_panel(spark, source_dir), tables.master(spark, source_dir))


def demand_by_risk_label(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.risk_label_demand_summary(cleaned_daily_table(spark, source_dir))


def monthly_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.monthly_network_totals(machine_panel(spark, source_dir))


def network_capacity(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.capacity_utilization(machine_panel(spark, source_dir))


# Buckets of the location history table (by machine number).
HISTORY_BUCKETS = 16


def location_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the periods built from the master snapshots into the history table.

    The table is keyed by (atm_number, valid_from) and bucketed by machine;
    every machine in the new build has its periods replaced as a whole (a
    period that no longer exists is withdrawn), and only buckets holding a
    rebuilt machine are rewritten.  Machines that left the master sheet keep
    their stored periods but are not returned.
    """
    hist = profile.machine_location_history(tables.master(spark, source_dir))
    hist = hist.withColumn("bucket", F.pmod(F.xxhash64("atm_number"), F.lit(HISTORY_BUCKETS)))
    path = sinks.job_dir(spark, source_dir, "machine_location_history")
    touched = hist.select("atm_number", "bucket").distinct()
    sinks.replace_keys(path, touched, hist, ["atm_number"], "bucket")
    stored = sinks.read_stored(spark, path, hist).drop("bucket")
    return stored.join(touched.select("atm_number"), "atm_number", "left_semi").select(*stored.columns)


def spike_days(spark: SparkSession, source_dir: str) -> DataFrame:
    past = past_only_feature_matrix(spark, source_dir)
    hits = past.where(
        F.col("cash_out").isNotNull()
        & (F.col("past_count_3") == 3)
        & (F.col("past_mean_3") > 0)
        & (F.col("cash_out") > 3 * F.col("past_mean_3"))
    )
    return hits.select("atm_number", "date", "cash_out", "past_mean_3", (F.col("cash_out") / F.col("past_mean_3")).alias("ratio"))


def feature_correlations(spark: SparkSession, source_dir: str) -> DataFrame:
    from cashcast.operators import correlation

    require_daily_rows(spark, source_dir)
    return correlation.correlation_matrix(same_day_feature_matrix(spark, source_dir), correlation.CORRELATION_COLUMNS)


def collinear_predictors(spark: SparkSession, source_dir: str) -> DataFrame:
    from cashcast.operators import correlation

    return correlation.screen_collinear(
        same_day_feature_matrix(spark, source_dir), features.SAME_DAY_PREDICTORS, features.SAME_DAY_LABEL
    )


def redundant_predictors(spark: SparkSession, source_dir: str) -> DataFrame:
    from cashcast.operators import correlation

    return correlation.drop_redundant(same_day_feature_matrix(spark, source_dir), features.SAME_DAY_PREDICTORS)


def latest_positions(spark: SparkSession, source_dir: str) -> DataFrame:
    return positions.latest_cash_positions(tables.positions(spark, source_dir))


def floor_breaches(spark: SparkSession, source_dir: str) -> DataFrame:
    return positions.cash_floor_breaches(tables.positions(spark, source_dir), machine_panel(spark, source_dir))


def reconciled_positions(spark: SparkSession, source_dir: str) -> DataFrame:
    return positions.reconcile_positions(tables.positions(spark, source_dir), machine_panel(spark, source_dir))


def naive_refill_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alerts from the naive three-day demand; breach/approaching rows are written
    to the alert table."""
    latest = positions.latest_cash_positions(tables.positions(spark, source_dir))
    alerts = sinks.write_table(
        positions.replenishment_alerts(latest, machine_panel(spark, source_dir)),
        sinks.job_dir(spark, source_dir, "replenishment_status"),
    )
    sinks.write_table(
        alerts.where(F.col("status").isin("breach", "approaching")),
        sinks.job_dir(spark, source_dir, "replenishment_alerts"),
    )
    return alerts


def days_to_floor(spark: SparkSession, source_dir: str) -> DataFrame:
    latest = positions.latest_cash_positions(tables.positions(spark, source_dir))
    return positions.days_until_cash_floor(latest, machine_panel(spark, source_dir))


def positional_split(spark: SparkSession, source_dir: str) -> DataFrame:
    return splits.positional_split(same_day_feature_matrix(spark, source_dir)).select(
        "transaction_date", "atm_id", "split"
    )


def chronological_split(spark: SparkSession, source_dir: str) -> DataFrame:
    s = splits.chronological_split(same_day_feature_matrix(spark, source_dir), "transaction_date")
    return s.select("transaction_date", "atm_id", "split", "cutoff")


def naive_forecast_errors(spark: SparkSession, source_dir: str) -> DataFrame:
    from cashcast.operators import policy

    return policy.baseline_forecast_errors(past_only_feature_matrix(spark, source_dir))


def machine_volatility(spark: SparkSession, source_dir: str) -> DataFrame:
    from cashcast.operators import policy

    return policy.volatility_tiers(past_only_feature_matrix(spark, source_dir))


def machine_buffers(spark: SparkSession, source_dir: str) -> DataFrame:
    from cashcast.operators import policy

    return policy.safety_buffers(past_only_feature_matrix(spark, source_dir))


def macro_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    from cashcast.operators import policy

    return policy.macro_drift_flags(cleaning.clean_macro_series(tables.risk(spark, source_dir)))


def approx_debt_ratio_median(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_median(daily_table(spark, source_dir), "debt_equity_ratio")


def approx_demand_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_quantiles_by(machine_panel(spark, source_dir), "atm_number", "cash_out")


def approx_active_machines(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_active_machines(tables.transactions(spark, source_dir))


def naive_error_by_location(spark: SparkSession, source_dir: str) -> DataFrame:
    from cashcast.operators import policy

    return policy.naive_error_by_location(
        past_only_feature_matrix(spark, source_dir), profile.latest_location_keys(tables.master(spark, source_dir))
    )


def weekday_forecast_bias(spark: SparkSession, source_dir: str) -> DataFrame:
    from cashcast.operators import policy

    return policy.weekday_forecast_bias(past_only_feature_matrix(spark, source_dir))
