"""Settlement batches: current versions, validation and load quality reports.

The transaction feed is a log of loads.  A batch can be loaded several times:
exact repeats (same batch_id and loaded_at) and corrections (a later loaded_at
with new figures).  The *current* version of a batch is its load with the
greatest loaded_at.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashcast.functions import machine_number, valid_amount
from cashcast.functions.sqltext import machine_number_sql

BATCH_COLUMNS = ["batch_id", "date", "atm_id", "amount", "number_of_trxs", "loaded_at"]


def current_batches(tx: DataFrame) -> DataFrame:
    """One row per batch_id: its load with the greatest loaded_at, unchanged.

    Rows equal in (batch_id, loaded_at) are copies, so the winner is unique.
    A grouped ``max_by`` combines map-side before the shuffle on batch_id, so
    repeats collapse early and no batch is ever sorted with another's rows.
    """
    payload = [c for c in BATCH_COLUMNS if c != "batch_id"]
    return (
        tx.groupBy("batch_id")
        .agg(F.max_by(F.struct(*payload), "loaded_at").alias("v"))
        .select("batch_id", *[F.col("v." + c).alias(c) for c in payload])
    )


def current_values(tx: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of the current version of every batch, beside its ``batch_id``.

    Numbers and dates are combined in a hash table, without sorting the loads
    first; :func:`current_batches` also takes text.
    """
    return tx.groupBy("batch_id").agg(*[F.max_by(c, "loaded_at").alias(c) for c in columns])


def merge_batches(stored: DataFrame, loads: DataFrame) -> DataFrame:
    """Upsert ``loads`` into a stored batch table keyed by batch_id.

    A new batch_id is inserted, a later loaded_at replaces the stored row and an
    equal or earlier one changes nothing.  Because the result is the latest
    load per batch_id, merging loads in any grouping or replaying one gives the
    same table.
    """
    return current_batches(stored.select(*BATCH_COLUMNS).unionByName(loads.select(*BATCH_COLUMNS)))


CURRENT_BATCHES_SQL = """
SELECT batch_id, date, atm_id, amount, number_of_trxs, loaded_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY loaded_at DESC) AS rn
  FROM atm_transactions
) WHERE rn = 1
"""

# Reasons a transaction row cannot feed any daily total, checked in this order.
QUARANTINE_REASONS = ["null_date", "bad_machine_id", "missing_amount"]


def with_reject_reason(tx: DataFrame) -> DataFrame:
    """Add ``reason``: the first failed check, or null for a usable row."""
    return tx.withColumn(
        "reason",
        F.when(F.col("date").isNull(), F.lit("null_date"))
        .when(machine_number("atm_id").isNull(), F.lit("bad_machine_id"))
        .when(~valid_amount("amount"), F.lit("missing_amount")),
    )


VALIDATE_TRANSACTIONS_SQL = f"""
SELECT batch_id, loaded_at, atm_id, reason FROM (
  SELECT batch_id, loaded_at, atm_id,
    CASE WHEN date IS NULL THEN 'null_date'
         WHEN {machine_number_sql('atm_id')} IS NULL THEN 'bad_machine_id'
         WHEN amount IS NULL OR isnan(amount) THEN 'missing_amount' END AS reason
  FROM atm_transactions
) WHERE reason IS NOT NULL
"""


def duplicate_batch_report(tx: DataFrame) -> DataFrame:
    """Per business day: rows, exact repeat loads, corrected batches, versions.

    Loads are first reduced to distinct (date, batch_id, loaded_at) versions
    with their copy counts, then to one row per (date, batch_id), so the final
    per-date aggregate never holds a distinct set in memory.
    """
    versions = (
        tx.where(F.col("date").isNotNull())
        .groupBy("date", "batch_id", "loaded_at")
        .agg(F.count("*").alias("copies"))
    )
    per_batch = versions.groupBy("date", "batch_id").agg(
        F.sum("copies").alias("rows"), F.count("*").alias("versions")
    )
    return per_batch.groupBy("date").agg(
        F.sum("rows").cast("bigint").alias("row_count"),
        (F.sum("rows") - F.sum("versions")).cast("bigint").alias("repeated_rows"),
        F.count(F.when(F.col("versions") > 1, True)).cast("bigint").alias("corrected_batches"),
        F.sum("versions").cast("bigint").alias("versions"),
    )


DUPLICATE_BATCH_REPORT_SQL = """
SELECT date,
  count(*)::BIGINT AS row_count,
  (count(*) - count(DISTINCT (batch_id, loaded_at)))::BIGINT AS repeated_rows,
  (SELECT count(*) FROM (
      SELECT batch_id FROM atm_transactions t2 WHERE t2.date = t.date
      GROUP BY batch_id HAVING count(DISTINCT loaded_at) > 1))::BIGINT AS corrected_batches,
  count(DISTINCT (batch_id, loaded_at))::BIGINT AS versions
FROM atm_transactions t
WHERE date IS NOT NULL
GROUP BY date
"""


def late_arrival_report(tx: DataFrame, late_after_days: int = 8) -> DataFrame:
    """Per business day: batches, batches first loaded late, worst delay in days.

    A batch's day is the date of its current version; its first load is the
    least loaded_at over all its rows.  Late means the first load came at or
    after midnight starting day ``date + late_after_days``.
    """
    per_batch = tx.groupBy("batch_id").agg(
        F.max_by("date", "loaded_at").alias("date"),
        F.min("loaded_at").alias("first_load"),
    )
    per_batch = per_batch.where(F.col("date").isNotNull())
    late = F.col("first_load") >= F.date_add("date", late_after_days).cast("timestamp_ntz")
    return per_batch.groupBy("date").agg(
        F.count("*").alias("batches"),
        F.count(F.when(late, True)).alias("late_batches"),
        F.max(F.datediff(F.to_date("first_load"), F.col("date"))).cast("int").alias("max_delay_days"),
    )


LATE_ARRIVAL_REPORT_SQL = """
WITH b AS (
  SELECT batch_id, date, first_load FROM (
    SELECT batch_id, date,
      min(loaded_at) OVER (PARTITION BY batch_id) AS first_load,
      row_number() OVER (PARTITION BY batch_id ORDER BY loaded_at DESC) AS rn
    FROM atm_transactions
  ) WHERE rn = 1
)
SELECT date, count(*)::BIGINT AS batches,
  count(*) FILTER (WHERE first_load >= CAST(date + INTERVAL 8 DAY AS TIMESTAMP))::BIGINT AS late_batches,
  max(date_diff('day', date, CAST(first_load AS DATE)))::INTEGER AS max_delay_days
FROM b WHERE date IS NOT NULL GROUP BY date
"""
