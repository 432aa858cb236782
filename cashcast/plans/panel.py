"""Jobs that build the daily tables and the feature matrices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashcast.operators import batches, cleaning, daily, features, history
from cashcast.operators.incremental import CashLedger
from cashcast.sources import sinks, tables


def require_daily_rows(spark: SparkSession, source_dir: str) -> None:
    """Stop a training or profiling job when the daily table would be empty.

    Every transaction row yields a daily row, so probing one raw row (a
    limit-1 scan) decides it without building the daily table.
    """
    from cashcast.operators import audit

    audit.require_rows(tables.transactions(spark, source_dir), "the daily table (no transaction rows)")


def daily_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lazy daily table (ten columns, true totals) over the raw tables."""
    return daily.daily_features(
        tables.transactions(spark, source_dir),
        tables.master(spark, source_dir),
        tables.risk(spark, source_dir),
    )


def build_daily_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the stored daily table: typed, ordered by date then atm_id.

    The table is overwritten, so a rerun over the same inputs leaves it
    unchanged.
    """
    path = sinks.job_dir(spark, source_dir, "daily_features")
    return sinks.write_table(
        daily_table(spark, source_dir),
        path,
        order_by=[F.col("transaction_date").asc_nulls_last(), F.col("atm_id").asc_nulls_last()],
    )


def daily_table_with_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily table with totals inflated as a sum over non-unique join keys."""
    return daily.daily_features(
        tables.transactions(spark, source_dir),
        tables.master(spark, source_dir),
        tables.risk(spark, source_dir),
        fanout=True,
    )


def same_day_feature_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily table with calendar, lag and three-row rolling-mean columns."""
    return features.feature_matrix(daily_table(spark, source_dir))


def cleaned_daily_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.clean_daily(sinks.stored_once(daily_table(spark, source_dir)))


def macro_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.clean_macro_series(tables.risk(spark, source_dir))


def month_mean_macro_fill(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.group_mean_macro_fill(sinks.stored_once(daily_table(spark, source_dir)))


def period_mean_macro_fill(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.period_mean_macro_fill(sinks.stored_once(daily_table(spark, source_dir)))


def machine_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lazy clean machine panel from the current batches."""
    return daily.machine_daily_cash(tables.transactions(spark, source_dir))


def build_machine_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the machine panel partitioned by month and return the stored rows."""
    path = sinks.job_dir(spark, source_dir, "machine_daily_cash")
    panel = machine_panel(spark, source_dir).withColumn("month", F.trunc("date", "month"))
    stored = sinks.write_table(panel, path, partition_by=["month"])
    return stored.drop("month")


def past_only_feature_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return features.past_only_features(machine_panel(spark, source_dir))


def cash_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Totals of each machine-day at every moment since its first load."""
    return history.daily_cash_versions(tables.transactions(spark, source_dir))


def as_known_feature_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Past-only features from what had been loaded when each day began."""
    return history.as_known_features(tables.transactions(spark, source_dir), machine_panel(spark, source_dir))


def current_batch_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lazy current version of every batch."""
    return batches.current_batches(tables.transactions(spark, source_dir))


def upsert_batch_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the transaction loads into the stored batch table keyed by batch_id.

    The table persists between runs: a later loaded_at replaces an earlier one,
    and running the job again over the same feed adds nothing.
    """
    ledger = CashLedger(spark, sinks.job_dir(spark, source_dir, "batch_ledger"), daily=False)
    ledger.apply(tables.transactions(spark, source_dir))
    return ledger.batches()


# Default cutoff of the incremental refresh: loads from this moment on are
# merged into a panel built from the earlier loads.
REFRESH_CUTOFF = "2024-12-01 00:00:00"


def incremental_daily_refresh(spark: SparkSession, source_dir: str, cutoff: str = REFRESH_CUTOFF) -> DataFrame:
    """Build the panel from loads before ``cutoff``, then add the later loads.

    The later loads append changes of the machine-days they touch (their own,
    and those of the versions they replace) and rewrite nothing.  The result
    equals a full rebuild; ``touched`` marks the changed machine-days.
    """
    ledger = CashLedger(spark, sinks.job_dir(spark, source_dir, "incremental_refresh", sinks.run_id()))
    tx = tables.transactions(spark, source_dir)
    t = F.to_timestamp_ntz(F.lit(cutoff))
    ledger.apply(tx.where(F.col("loaded_at") < t))
    later = ledger.apply(tx.where(F.col("loaded_at") >= t))
    flags = ledger.touched_days(later).withColumn("touched", F.lit(True))
    return ledger.panel().join(flags, ["atm_number", "date"], "left").withColumn("touched", F.coalesce("touched", F.lit(False)))


def _incremental_refresh_sql(cutoff: str) -> str:
    from cashcast.functions.sqltext import machine_number_sql
    from cashcast.operators.daily import MACHINE_DAILY_CASH_SQL

    t = f"TIMESTAMP '{cutoff}'"
    return f"""
WITH cur AS ({MACHINE_DAILY_CASH_SQL}),
pre AS (
  SELECT batch_id, date, atm_id FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY loaded_at DESC) AS rn
    FROM atm_transactions WHERE loaded_at < {t}) WHERE rn = 1
),
post AS (SELECT batch_id, date, atm_id FROM atm_transactions WHERE loaded_at >= {t}),
touched AS (
  SELECT DISTINCT {machine_number_sql('atm_id')} AS atm_number, date FROM (
    SELECT date, atm_id FROM post
    UNION ALL SELECT date, atm_id FROM pre WHERE batch_id IN (SELECT batch_id FROM post))
)
SELECT cur.*, t.atm_number IS NOT NULL AS touched
FROM cur LEFT JOIN touched t ON t.atm_number = cur.atm_number AND t.date = cur.date
"""


INCREMENTAL_DAILY_REFRESH_SQL = _incremental_refresh_sql(REFRESH_CUTOFF)
