"""Streaming jobs over a source folder's raw tables.

Each call runs the stream from a fresh state folder over everything the
feed holds and returns the resulting table; the streaming functions in
:mod:`cashcast.streaming` take the state folder explicitly for deployments
that resume a stream.
"""

from pyspark.sql import DataFrame, SparkSession

from cashcast.sources import sinks, tables
from cashcast.streaming import landing as landing_stream
from cashcast.streaming import silence
from cashcast.streaming import transactions as tx_stream


def _state(spark: SparkSession, source_dir: str, name: str) -> str:
    return sinks.job_dir(spark, source_dir, "streams", name, sinks.run_id())


def stream_batch_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    return tx_stream.batch_upsert_stream(
        spark, tables.table_path(source_dir, "atm_transactions"), _state(spark, source_dir, "batch_upsert")
    )


def stream_daily_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return tx_stream.daily_totals_stream(
        spark, tables.table_path(source_dir, "atm_transactions"), _state(spark, source_dir, "daily_totals")
    )


def stream_late_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return tx_stream.late_rows_stream(
        spark, tables.table_path(source_dir, "atm_transactions"), _state(spark, source_dir, "late_rows")
    )


def stream_cash_floor_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    return tx_stream.cash_floor_alert_stream(
        spark,
        tables.table_path(source_dir, "atm_transactions"),
        tables.positions(spark, source_dir),
        _state(spark, source_dir, "cash_floor_alerts"),
    )


def stream_silent_machines(spark: SparkSession, source_dir: str) -> DataFrame:
    return silence.silent_machine_stream(
        spark, tables.table_path(source_dir, "atm_transactions"), _state(spark, source_dir, "silent_machines")
    )


def stream_landing_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    return landing_stream.landing_ingest_stream(
        spark, tables.table_path(source_dir, "landing_lines"), _state(spark, source_dir, "landing_ingest")
    )
