"""What was known about each machine-day, and when.

Transactions have two times: the business day they belong to, and the moment
they were loaded.  Every version of a batch holds from its own load until the
next one that changes it.  These intervals give the totals of a machine-day at
any past moment, and the features that a forecast could really have used on the
evening before.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cashcast.functions import machine_number, valid_amount
from cashcast.functions.sqltext import is_weekend_sql, machine_number_sql, valid_amount_sql, weekday_sql
from cashcast.operators.daily import CHANGE_SUMS, MACHINE_DAILY_CASH_SQL, signed_sums, totals_of_sums
from cashcast.operators.features import calendar_columns


def batch_periods(tx: DataFrame) -> DataFrame:
    """Unbroken periods in which a batch held the same values on the same machine-day.

    Repeated loads and corrections without effect start no new period.
    Versions without a date or a machine number belong to no machine-day, so
    they only end the period before them.
    """
    number = machine_number("atm_id")
    loads = tx.select(
        "batch_id",
        "loaded_at",
        F.when(
            F.col("date").isNotNull() & number.isNotNull(),
            F.struct(number.alias("atm_number"), "date", F.when(valid_amount("amount"), F.col("amount")).alias("amount"), "number_of_trxs"),
        ).alias("v"),
    )
    loads = loads.groupBy("batch_id", "loaded_at").agg(F.first("v").alias("v"))
    w = Window.partitionBy("batch_id").orderBy("loaded_at")
    changes = loads.withColumn("same", F.col("v").eqNullSafe(F.lag("v").over(w))).where(~F.col("same"))
    periods = changes.withColumn("until", F.lead("loaded_at").over(w)).where(F.col("v").isNotNull())
    return periods.select("batch_id", "v.*", F.col("loaded_at").alias("since"), "until")


def daily_cash_versions(tx: DataFrame) -> DataFrame:
    """Totals of every machine-day for each period in which its batches stayed the same.

    ``valid_to`` is null while a period lasts.  A machine-day whose last batch
    moved elsewhere has no row until it gets one again.
    """
    periods = batch_periods(tx)
    ends = F.array(F.struct(F.col("since").alias("at"), F.lit(1).alias("sign")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("sign")))
    events = periods.select("atm_number", "date", "amount", "number_of_trxs", F.inline(ends)).where(F.col("at").isNotNull())
    changes = events.groupBy("atm_number", "date", "at").agg(*signed_sums())
    w = Window.partitionBy("atm_number", "date").orderBy("at")
    sums = [F.sum(c).over(w).alias(c) for c in CHANGE_SUMS]
    states = changes.select("atm_number", "date", F.col("at").alias("valid_from"), F.lead("at").over(w).alias("valid_to"), *sums)
    return states.where("batches > 0").select("atm_number", "date", "valid_from", "valid_to", *totals_of_sums())


_FORGET, _LEARN, _ASK = range(3)
_KNOWN = "atm_number long, date date, cash_out double, known_until date, prev_transactions long, lag_1 double, lag_2 double, past_mean_3 double, past_count_3 int"


def _follow_knowledge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Learn and forget days in the order of the calendar, and answer what was known.

    Rows come sorted by machine, midnight and kind of event.  Only the known
    days of one machine are held at a time, never more than the calendar has.
    """
    machine, days, values = None, [], {}
    types = (pa.int64(), pa.date32(), pa.float64(), pa.date32(), pa.int64(), pa.float64(), pa.float64(), pa.float64(), pa.int32())
    names = [c.split()[0] for c in _KNOWN.split(", ")]
    for batch in batches:
        out = []
        for atm, kind, day, cash, trxs in zip(*(batch.column(c).to_pylist() for c in ("atm_number", "kind", "day", "cash_out", "transactions"))):
            if atm != machine:
                machine, days, values = atm, [], {}
            if kind == _LEARN:
                insort(days, day)
                values[day] = (cash, trxs)
            elif kind == _FORGET:
                del days[bisect_left(days, day)], values[day]
            else:
                end = bisect_left(days, day)
                known = days[max(0, end - 3) : end]
                recent = [values[d] for d in reversed(known)]
                lags = [c or 0.0 for c, _ in recent] + [0.0, 0.0]
                usable = [c for c, _ in recent if c is not None]
                mean = sum(usable) / len(usable) if usable else 0.0
                out.append((atm, day, cash, known[-1] if known else None, recent[0][1] or 0 if recent else 0, lags[0], lags[1], mean, len(usable)))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)


def as_known_features(tx: DataFrame, panel: DataFrame) -> DataFrame:
    """Forecast features of each ``panel`` row from what was loaded before its day began.

    The label is the final ``cash_out``.  Loads that arrive on the day or later
    change no feature of it, however long a model is trained afterwards.
    """
    # A state counts from the first midnight after it began to the last one before it ended.
    first, last = F.date_add(F.to_date("valid_from"), 1), F.to_date("valid_to")
    states = daily_cash_versions(tx).select("atm_number", F.col("date").alias("day"), "cash_out", "transactions", first.alias("first"), last.alias("last"))
    # Changes within one day cancel out here, which leaves even a busy machine few rows.
    states = states.where(F.col("last").isNull() | (F.col("first") <= F.col("last")))
    events = F.array(
        F.struct(F.col("first").alias("at"), F.lit(_LEARN).alias("kind")), F.struct(F.date_add("last", 1).alias("at"), F.lit(_FORGET).alias("kind"))
    )
    told = states.select("atm_number", "day", "cash_out", "transactions", F.inline(events)).where(F.col("at").isNotNull())
    asked = panel.select("atm_number", F.col("date").alias("day"), "cash_out", "transactions", F.col("date").alias("at"), F.lit(_ASK).alias("kind"))
    ordered = told.unionByName(asked).repartition("atm_number").sortWithinPartitions("atm_number", "at", "kind")
    known = calendar_columns(ordered.mapInArrow(_follow_knowledge, _KNOWN), "date")
    return known.select(
        "atm_number", "date", "cash_out", "day_of_week", "day_of_month", "month", "is_weekend",
        "known_until", "prev_transactions", "lag_1", "lag_2", "past_mean_3", "past_count_3",
    )


_BATCH_VERSIONS_SQL = f"""
SELECT *, lead(loaded_at) OVER (PARTITION BY batch_id ORDER BY loaded_at) AS until FROM (
  SELECT DISTINCT batch_id, loaded_at, date, {machine_number_sql('atm_id')} AS atm_number,
    {valid_amount_sql('amount')} AS amount, number_of_trxs
  FROM atm_transactions)
"""

DAILY_CASH_VERSIONS_SQL = f"""
WITH v AS ({_BATCH_VERSIONS_SQL}),
moments AS (
  SELECT DISTINCT atm_number, date, t FROM (
    SELECT atm_number, date, unnest([loaded_at, until]) AS t FROM v
    WHERE atm_number IS NOT NULL AND date IS NOT NULL)
  WHERE t IS NOT NULL
),
states AS (
  SELECT m.atm_number, m.date, m.t, count(v.batch_id) AS batches, sum(v.amount) AS cash_out,
    sum(v.number_of_trxs) AS transactions,
    coalesce(string_agg(concat(v.batch_id, ':', v.amount, ':', v.number_of_trxs), ',' ORDER BY v.batch_id), '') AS held
  FROM moments m LEFT JOIN v ON v.atm_number = m.atm_number AND v.date = m.date
    AND v.loaded_at <= m.t AND (v.until IS NULL OR v.until > m.t)
  GROUP BY 1, 2, 3
),
changes AS (
  SELECT *, lead(t) OVER (PARTITION BY atm_number, date ORDER BY t) AS valid_to FROM (
    SELECT *, lag(held) OVER (PARTITION BY atm_number, date ORDER BY t) AS before FROM states)
  WHERE held IS DISTINCT FROM before
)
SELECT atm_number, date, t AS valid_from, valid_to, batches::BIGINT AS batches, CAST(cash_out AS DOUBLE) AS cash_out,
  CAST(transactions AS BIGINT) AS transactions
FROM changes WHERE batches > 0
"""

AS_KNOWN_FEATURE_MATRIX_SQL = f"""
WITH v AS ({_BATCH_VERSIONS_SQL}), panel AS ({MACHINE_DAILY_CASH_SQL}),
known AS (
  SELECT p.atm_number, p.date, v.date AS day, sum(v.amount) AS cash, sum(v.number_of_trxs) AS trxs,
    row_number() OVER (PARTITION BY p.atm_number, p.date ORDER BY v.date DESC) AS rn
  FROM panel p JOIN v ON v.atm_number = p.atm_number AND v.date < p.date
    AND v.loaded_at < p.date AND (v.until IS NULL OR v.until >= p.date)
  GROUP BY 1, 2, 3
),
recent AS (
  SELECT atm_number, date, max(day) AS known_until,
    max(trxs) FILTER (rn = 1) AS prev_transactions, max(cash) FILTER (rn = 1) AS lag_1, max(cash) FILTER (rn = 2) AS lag_2,
    avg(cash) AS past_mean_3, count(cash) AS past_count_3
  FROM known WHERE rn <= 3 GROUP BY 1, 2
)
SELECT p.atm_number, p.date, p.cash_out,
  CAST({weekday_sql('p.date')} AS INTEGER) AS day_of_week,
  CAST(dayofmonth(p.date) AS INTEGER) AS day_of_month,
  CAST(month(p.date) AS INTEGER) AS month,
  CAST({is_weekend_sql('p.date')} AS INTEGER) AS is_weekend,
  r.known_until, CAST(coalesce(r.prev_transactions, 0) AS BIGINT) AS prev_transactions,
  coalesce(r.lag_1, 0.0) AS lag_1, coalesce(r.lag_2, 0.0) AS lag_2,
  coalesce(r.past_mean_3, 0.0) AS past_mean_3, CAST(coalesce(r.past_count_3, 0) AS INTEGER) AS past_count_3
FROM panel p LEFT JOIN recent r ON r.atm_number = p.atm_number AND r.date = p.date
"""
