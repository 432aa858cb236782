"""Streaming jobs over the transaction feed.

State lives in a folder of the caller's choice:
    ledger/       batch versions and the daily totals per machine number and day
    late/         rows that arrived too late to count (one folder per micro-batch)
    alerts/       cash-floor alerts, one per snapshot (partitioned by machine bucket)
    checkpoint/   streaming progress
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashcast.functions import machine_number
from cashcast.functions.sqltext import machine_number_sql, valid_amount_sql
from cashcast.operators import positions
from cashcast.operators.incremental import CashLedger
from cashcast.sources import sinks
from cashcast.streaming.feeds import TRANSACTION_SCHEMA, parquet_feed, run_available

# Rows loaded at or after midnight of date + LATE_AFTER_DAYS do not count.
LATE_AFTER_DAYS = 8
# Buckets of the alert table (by machine number).
ALERT_BUCKETS = 16
LATE_SCHEMA = "batch_id bigint, loaded_at timestamp_ntz, date date, atm_id string, amount double, delay_days int"


def late_flag() -> F.Column:
    return F.col("loaded_at") >= F.date_add("date", LATE_AFTER_DAYS).cast("timestamp_ntz")


def ledger(spark: SparkSession, state_dir: str, daily: bool = True) -> CashLedger:
    """The batch versions and daily totals that a stream keeps in its state folder."""
    return CashLedger(spark, os.path.join(state_dir, "ledger"), daily)


def batch_upsert_stream(spark: SparkSession, feed_path: str, state_dir: str, max_files: int | None = None) -> DataFrame:
    """Merge the transaction feed into the batch table, micro-batch by micro-batch."""
    kept = ledger(spark, state_dir, daily=False)

    def handle(micro: DataFrame, epoch_id: int) -> None:
        kept.apply(micro, epoch_id)

    run_available(parquet_feed(spark, feed_path, TRANSACTION_SCHEMA, max_files), handle, os.path.join(state_dir, "checkpoint"))
    return kept.batches()


def daily_totals_stream(spark: SparkSession, feed_path: str, state_dir: str, max_files: int | None = None) -> DataFrame:
    """Keep daily totals of the rows that arrive on time, and return them.

    Rows without a date or a machine number, and late ones, do not count.
    """
    kept = ledger(spark, state_dir)
    on_time = F.col("date").isNotNull() & machine_number("atm_id").isNotNull() & ~late_flag()

    def handle(micro: DataFrame, epoch_id: int) -> None:
        kept.apply(micro.where(on_time), epoch_id)

    run_available(parquet_feed(spark, feed_path, TRANSACTION_SCHEMA, max_files), handle, os.path.join(state_dir, "checkpoint"))
    return kept.panel()


def late_rows_stream(spark: SparkSession, feed_path: str, state_dir: str, max_files: int | None = None) -> DataFrame:
    """Write the rows that :func:`daily_totals_stream` leaves out as late to a table of their own, and return it.

    A null date never counts as late.  A micro-batch has its own folder, which a
    repeat writes anew instead of adding copies.
    """
    late_path = os.path.join(state_dir, "late")

    def handle(micro: DataFrame, epoch_id: int) -> None:
        late = micro.where(F.col("date").isNotNull() & late_flag())
        delay = F.datediff(F.to_date("loaded_at"), F.col("date")).cast("int").alias("delay_days")
        late = late.select("batch_id", "loaded_at", "date", "atm_id", "amount", delay)
        late.write.mode("overwrite").parquet(os.path.join(late_path, f"epoch={epoch_id}"))

    run_available(parquet_feed(spark, feed_path, TRANSACTION_SCHEMA, max_files), handle, os.path.join(state_dir, "checkpoint"))
    return read_late_rows(spark, state_dir)


def read_late_rows(spark: SparkSession, state_dir: str) -> DataFrame:
    path = os.path.join(state_dir, "late")
    if not sinks.table_exists(spark, path):
        return spark.createDataFrame([], LATE_SCHEMA)
    return spark.read.schema(LATE_SCHEMA).parquet(path).drop("epoch")


def cash_floor_alert_stream(
    spark: SparkSession, feed_path: str, positions_df: DataFrame, state_dir: str, max_files: int | None = None
) -> DataFrame:
    """Maintain cash-floor alerts as the feed arrives.

    Per micro-batch the ledger takes the new loads, then the alerts
    of every machine the micro-batch touched are recomputed from the panel
    (earlier alerts of those machines are revised or withdrawn) and merged by
    position_id, so each alert is stored once however often it is revised or
    a micro-batch is replayed.
    """
    kept = ledger(spark, state_dir)
    alert_path = os.path.join(state_dir, "alerts")
    snaps = positions.snapshots(positions_df).select("position_id", "atm_number")

    def handle(micro: DataFrame, epoch_id: int) -> None:
        kept.apply(micro, epoch_id)
        machines = kept.touched_days(epoch_id).select("atm_number").distinct()
        panel = kept.panel().join(machines, "atm_number", "left_semi")
        pos = positions_df.withColumn("__n", machine_number("atm_id")).join(
            machines.withColumnRenamed("atm_number", "__n"), "__n", "left_semi"
        ).drop("__n")
        fresh = positions.cash_floor_breaches(pos, panel).withColumn(
            "bucket", F.pmod(F.xxhash64("atm_number"), F.lit(ALERT_BUCKETS))
        )
        touched = snaps.join(machines, "atm_number", "left_semi").withColumn(
            "bucket", F.pmod(F.xxhash64("atm_number"), F.lit(ALERT_BUCKETS))
        )
        sinks.replace_keys(alert_path, touched, fresh, ["position_id"], "bucket")

    run_available(parquet_feed(spark, feed_path, TRANSACTION_SCHEMA, max_files), handle, os.path.join(state_dir, "checkpoint"))
    none = positions.cash_floor_breaches(positions_df, kept.panel().limit(0))
    if not sinks.table_exists(spark, alert_path):
        return none
    return spark.read.schema(none.schema).parquet(alert_path).select(none.columns)


STREAMING_DAILY_TOTALS_SQL = f"""
WITH ok AS (
  SELECT * FROM atm_transactions
  WHERE date IS NOT NULL AND {machine_number_sql('atm_id')} IS NOT NULL
    AND loaded_at < CAST(date + INTERVAL 8 DAY AS TIMESTAMP)
), cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY loaded_at DESC) AS rn FROM ok) WHERE rn = 1
)
SELECT {machine_number_sql('atm_id')} AS atm_number, date, count(*)::BIGINT AS batches,
  CAST(sum({valid_amount_sql('amount')}) AS DOUBLE) AS cash_out, CAST(sum(number_of_trxs) AS BIGINT) AS transactions
FROM cur GROUP BY 1, 2
"""

STREAMING_LATE_ROWS_SQL = """
SELECT batch_id, loaded_at, date, atm_id, amount,
  CAST(date_diff('day', date, CAST(loaded_at AS DATE)) AS INTEGER) AS delay_days
FROM atm_transactions
WHERE date IS NOT NULL AND loaded_at >= CAST(date + INTERVAL 8 DAY AS TIMESTAMP)
"""
