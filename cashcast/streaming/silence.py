"""Alerts for machines that stop paying out cash while the network goes on.

State lives in a folder of the caller's choice:
    machines/     last day of each machine, one small table per micro-batch
    changes/      alerts raised and withdrawn, one table per micro-batch
    checkpoint/   streaming progress
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashcast.functions import machine_number
from cashcast.functions.sqltext import machine_number_sql
from cashcast.sources import sinks
from cashcast.streaming.feeds import TRANSACTION_SCHEMA, parquet_feed, run_available

SILENT_AFTER_DAYS = 7
_MACHINES = "atm_number bigint, last_date date, earlier_date date"
_CHANGES = "atm_number bigint, last_date date, network_date date, change string"


def _table(state_dir: str, name: str, epoch_id: int) -> str:
    return os.path.join(state_dir, name, f"{epoch_id:012d}")


def silent_machine_stream(
    spark: SparkSession, feed_path: str, state_dir: str, silent_after: int = SILENT_AFTER_DAYS, max_files: int | None = None
) -> DataFrame:
    """Follow the feed and return the machines that are silent at its end.

    A machine is silent when its last day lies more than ``silent_after`` days
    before the network's.  Any row with a machine number and a date not after
    its load is a sign of life.  An alert is raised once, and withdrawn when
    the machine has a newer day; :func:`alert_changes` lists both.

    A micro-batch reads the machines as the one before left them and writes
    tables of its own, so a repeat after a failure writes the same rows again.
    """
    alive = F.col("date").isNotNull() & (F.col("date") <= F.to_date("loaded_at")) & F.col("atm_number").isNotNull()
    made: list[str] = []

    def handle(micro: DataFrame, epoch_id: int) -> None:
        seen = micro.withColumn("atm_number", machine_number("atm_id")).where(alive)
        seen = seen.groupBy("atm_number").agg(F.max("date").alias("seen_date"))
        before = spark.createDataFrame([], _MACHINES)
        if epoch_id > 0:
            before = spark.read.schema(_MACHINES).parquet(_table(state_dir, "machines", epoch_id - 1))
        before = before.select("atm_number", F.col("last_date").alias("earlier_date"))
        last = F.greatest("seen_date", "earlier_date").alias("last_date")
        path = _table(state_dir, "machines", epoch_id)
        machines = sinks.write_table(before.join(seen, "atm_number", "full").select("atm_number", last, "earlier_date"), path)
        now, then = machines.agg(F.max("last_date"), F.max("earlier_date")).first()

        def silent(network_date, day: str) -> F.Column:
            return F.coalesce(F.datediff(F.lit(network_date).cast("date"), day) > silent_after, F.lit(False))

        moved = ~F.col("last_date").eqNullSafe(F.col("earlier_date"))
        stood = silent(then, "earlier_date")
        withdrawn = machines.where(stood & moved).select("atm_number", F.col("earlier_date").alias("last_date"), F.lit("withdrawn").alias("change"))
        raised = machines.where(silent(now, "last_date") & (moved | ~stood)).select("atm_number", "last_date", F.lit("raised").alias("change"))
        changes = withdrawn.unionByName(raised).withColumn("network_date", F.lit(now).cast("date"))
        sinks.write_table(changes.select("atm_number", "last_date", "network_date", "change"), _table(state_dir, "changes", epoch_id))
        # A repeat of this micro-batch needs the table before it, but none that is older.
        made.append(path)
        if len(made) > 2:
            sinks.remove_own_folder(spark, made.pop(0))

    run_available(parquet_feed(spark, feed_path, TRANSACTION_SCHEMA, max_files), handle, os.path.join(state_dir, "checkpoint"))
    tables = sinks.finished_tables(spark, os.path.join(state_dir, "machines"))
    machines = spark.createDataFrame([], _MACHINES)
    if tables:
        machines = spark.read.schema(_MACHINES).parquet(os.path.join(state_dir, "machines", tables[-1]))
    network_date = F.lit(machines.agg(F.max("last_date")).first()[0]).cast("date")
    days = F.datediff(network_date, "last_date").cast("int")
    return machines.where(days > silent_after).select("atm_number", "last_date", network_date.alias("network_date"), days.alias("silent_days"))


def alert_changes(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every alert raised or withdrawn so far; a withdrawn one names the last day it was raised for."""
    root = os.path.join(state_dir, "changes")
    tables = [os.path.join(root, name) for name in sinks.finished_tables(spark, root)]
    return spark.read.schema(_CHANGES).parquet(*tables) if tables else spark.createDataFrame([], _CHANGES)


SILENT_MACHINES_SQL = f"""
WITH machines AS (
  SELECT {machine_number_sql('atm_id')} AS atm_number, max(date) AS last_date FROM atm_transactions
  WHERE date <= CAST(loaded_at AS DATE) AND {machine_number_sql('atm_id')} IS NOT NULL
  GROUP BY 1
), network AS (SELECT max(last_date) AS network_date FROM machines)
SELECT atm_number, last_date, network_date, CAST(date_diff('day', last_date, network_date) AS INTEGER) AS silent_days
FROM machines, network WHERE date_diff('day', last_date, network_date) > 7
"""
