"""Daily tables: the raw-id daily table and the clean machine panel.

``daily_features`` is the daily table of the published workflow: one row per
(date, raw atm_id) with every transaction row counted, the machine's location
from the master sheet and the day's risk indicators.  The dimensions are
reduced to one row per key *before* the join, so the join never multiplies
transaction rows; the inflated totals of a sum over joined rows are available on request
(``fanout=True``) by multiplying with the dimension row counts.

``machine_daily_cash`` is the clean panel forecasting uses: current batch
versions only, keyed by machine number so every id spelling merges.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cashcast.functions import decimal_text, machine_number, nan_to_null, valid_amount
from cashcast.functions.sqltext import (
    decimal_text_sql,
    machine_number_sql,
    nan_to_null_sql,
    valid_amount_sql,
)
from cashcast.operators.batches import CURRENT_BATCHES_SQL, current_values

DAILY_COLUMNS = [
    ("transaction_date", "date"),
    ("atm_id", "string"),
    ("location_type", "string"),
    ("cash_demand_next_day", "double"),
    ("total_cash_out", "double"),
    ("total_transactions", "bigint"),
    ("debt_equity_ratio", "double"),
    ("financial_risk_label", "string"),
    ("gdp_growth_rate", "double"),
    ("inflation_rate", "double"),
]

# Location written for machine-days whose machine has no usable master row.
UNKNOWN_LOCATION = "Unknown"


def daily_totals(tx: DataFrame) -> DataFrame:
    """Sum cash out and withdrawals per (date, raw atm_id), every row counted.

    Amounts that are null or NaN are skipped; a group without any usable value
    gives null.  Money arrives in whole cash units, so double sums are exact
    and independent of the order partial sums are combined in.
    """
    return tx.groupBy(F.col("date").alias("transaction_date"), "atm_id").agg(
        F.sum(F.when(valid_amount("amount"), F.col("amount"))).alias("total_cash_out"),
        F.sum("number_of_trxs").alias("total_transactions"),
    )


def master_by_machine(master: DataFrame) -> DataFrame:
    """One master row per machine number, with the number of rows it had.

    The representative is the greatest row by (date, cash_demand_next_day,
    location_type) with nulls lowest, so it never mixes values of two rows.
    """
    m = master.withColumn("atm_number", machine_number("atm_id")).where(F.col("atm_number").isNotNull())
    return m.groupBy("atm_number").agg(
        F.max(F.struct("date", "cash_demand_next_day", "location_type")).alias("m"),
        F.count("*").alias("master_rows"),
    )


def typed_risk(risk: DataFrame) -> DataFrame:
    """Risk rows with numeric rates and NaN ratios as null; rates may be text or numbers."""
    kinds = dict(risk.dtypes)
    rate = {c: (decimal_text if kinds[c] == "string" else nan_to_null)(c).alias(c) for c in ("gdp_growth_rate", "inflation_rate")}
    return risk.select(
        "date",
        nan_to_null("debt_equity_ratio").alias("debt_equity_ratio"),
        "financial_risk_label",
        rate["gdp_growth_rate"],
        rate["inflation_rate"],
    )


def risk_by_date(risk: DataFrame) -> DataFrame:
    """One typed risk record per non-null date and the number of rows it had.

    The kept record is the greatest by (debt_equity_ratio, financial_risk_label,
    gdp_growth_rate, inflation_rate), nulls lowest.  The result has at most one
    row per calendar day, so it stays small whatever the feed volume.
    """
    r = typed_risk(risk).where(F.col("date").isNotNull())
    return r.groupBy("date").agg(
        F.max(
            F.struct("debt_equity_ratio", "financial_risk_label", "gdp_growth_rate", "inflation_rate")
        ).alias("r"),
        F.count("*").alias("risk_rows"),
    )


def daily_features(tx: DataFrame, master: DataFrame, risk: DataFrame, fanout: bool = False) -> DataFrame:
    """The daily table: ten typed columns, one row per (transaction_date, atm_id).

    With ``fanout=True`` the totals are multiplied by max(1, master rows of the
    machine) * max(1, risk rows of the date), which is what summing after
    joining on non-unique keys produces.
    """
    daily = daily_totals(tx).withColumn("atm_number", machine_number("atm_id"))
    joined = daily.join(master_by_machine(master), "atm_number", "left").join(
        F.broadcast(risk_by_date(risk)), F.col("transaction_date") == F.col("date"), "left"
    )
    cash, trx = F.col("total_cash_out"), F.col("total_transactions")
    if fanout:
        factor = F.greatest(F.lit(1), F.coalesce("master_rows", F.lit(0))) * F.greatest(
            F.lit(1), F.coalesce("risk_rows", F.lit(0))
        )
        cash, trx = cash * factor, trx * factor
    return joined.select(
        F.col("transaction_date").cast("date"),
        F.col("atm_id").cast("string"),
        F.coalesce(F.col("m.location_type"), F.lit(UNKNOWN_LOCATION)).alias("location_type"),
        F.col("m.cash_demand_next_day").cast("double").alias("cash_demand_next_day"),
        cash.cast("double").alias("total_cash_out"),
        trx.cast("bigint").alias("total_transactions"),
        F.col("r.debt_equity_ratio").alias("debt_equity_ratio"),
        F.col("r.financial_risk_label").alias("financial_risk_label"),
        F.col("r.gdp_growth_rate").alias("gdp_growth_rate"),
        F.col("r.inflation_rate").alias("inflation_rate"),
    )


_MASTER_BEST_SQL = f"""
SELECT atm_number, location_type, cash_demand_next_day, master_rows FROM (
  SELECT {machine_number_sql('atm_id')} AS atm_number, location_type, cash_demand_next_day,
    count(*) OVER (PARTITION BY {machine_number_sql('atm_id')}) AS master_rows,
    row_number() OVER (PARTITION BY {machine_number_sql('atm_id')}
      ORDER BY date DESC NULLS LAST, cash_demand_next_day DESC NULLS LAST,
               location_type DESC NULLS LAST) AS rn
  FROM atm_master
) WHERE rn = 1 AND atm_number IS NOT NULL
"""

_RISK_BEST_SQL = f"""
SELECT date, debt_equity_ratio, financial_risk_label, gdp_growth_rate, inflation_rate, risk_rows FROM (
  SELECT *, count(*) OVER (PARTITION BY date) AS risk_rows,
    row_number() OVER (PARTITION BY date ORDER BY debt_equity_ratio DESC NULLS LAST,
      financial_risk_label DESC NULLS LAST, gdp_growth_rate DESC NULLS LAST,
      inflation_rate DESC NULLS LAST) AS rn
  FROM (
    SELECT date, {nan_to_null_sql('debt_equity_ratio')} AS debt_equity_ratio, financial_risk_label,
      {decimal_text_sql('gdp_growth_rate')} AS gdp_growth_rate,
      {decimal_text_sql('inflation_rate')} AS inflation_rate
    FROM corporate_risk WHERE date IS NOT NULL
  )
) WHERE rn = 1
"""


def _daily_features_sql(fanout: bool) -> str:
    factor = (
        "(greatest(1, coalesce(m.master_rows, 0)) * greatest(1, coalesce(r.risk_rows, 0)))"
        if fanout
        else "1"
    )
    return f"""
WITH d AS (
  SELECT date AS transaction_date, atm_id,
    sum({valid_amount_sql('amount')}) AS total_cash_out,
    sum(number_of_trxs) AS total_transactions
  FROM atm_transactions GROUP BY date, atm_id
), m AS ({_MASTER_BEST_SQL}), r AS ({_RISK_BEST_SQL})
SELECT d.transaction_date, d.atm_id,
  coalesce(m.location_type, 'Unknown') AS location_type,
  m.cash_demand_next_day,
  CAST(d.total_cash_out * {factor} AS DOUBLE) AS total_cash_out,
  CAST(d.total_transactions * {factor} AS BIGINT) AS total_transactions,
  r.debt_equity_ratio, r.financial_risk_label, r.gdp_growth_rate, r.inflation_rate
FROM d
LEFT JOIN m ON {machine_number_sql('d.atm_id')} = m.atm_number
LEFT JOIN r ON d.transaction_date = r.date
"""


DAILY_FEATURES_SQL = _daily_features_sql(False)
DAILY_FEATURES_FANOUT_SQL = _daily_features_sql(True)


def machine_daily_cash(tx: DataFrame) -> DataFrame:
    """Clean daily panel: current batches per (atm_number, date).

    Batches with a null date or an id without a machine number are left out.
    cash_out sums usable amounts (reversals included), null when none;
    transactions sums non-null withdrawal counts, null when none.  Days without
    a kept batch have no row.
    """
    numbered = tx.withColumn("atm_number", machine_number("atm_id"))
    cur = current_values(numbered, ["atm_number", "date", "amount", "number_of_trxs"])
    cur = cur.where(F.col("atm_number").isNotNull() & F.col("date").isNotNull())
    return daily_cash_from_batches(cur)


def daily_cash_from_batches(cur: DataFrame) -> DataFrame:
    """Aggregate batches that carry ``atm_number`` into the daily panel."""
    return cur.groupBy("atm_number", "date").agg(
        F.count("*").alias("batches"),
        F.sum(F.when(valid_amount("amount"), F.col("amount"))).cast("double").alias("cash_out"),
        F.sum("number_of_trxs").cast("bigint").alias("transactions"),
    )


# Sums that machine-days are kept by where batches come and go; they can be added up in any order.
CHANGE_SUMS = ["batches", "cash", "amounts", "trxs", "counts"]


def signed_sums() -> list[Column]:
    """Sums over batches that arrive (``sign`` 1), leave (-1) or are only mentioned (0).

    Money comes in whole units, so adding and taking away leaves exact sums.
    """
    amount, trxs, sign = F.when(valid_amount("amount"), F.col("amount")), F.col("number_of_trxs"), F.col("sign")
    return [
        F.sum(sign).alias("batches"),
        F.sum(sign * F.coalesce(amount, F.lit(0.0))).alias("cash"),
        F.sum(F.when(amount.isNotNull(), sign).otherwise(0)).alias("amounts"),
        F.sum(sign * F.coalesce(trxs, F.lit(0))).alias("trxs"),
        F.sum(F.when(trxs.isNotNull(), sign).otherwise(0)).alias("counts"),
    ]


def totals_of_sums() -> list[Column]:
    """The panel's totals from added-up ``CHANGE_SUMS``: null where no value is left."""
    return [
        F.col("batches").cast("bigint").alias("batches"),
        F.when(F.col("amounts") > 0, F.col("cash")).alias("cash_out"),
        F.when(F.col("counts") > 0, F.col("trxs")).cast("bigint").alias("transactions"),
    ]


MACHINE_DAILY_CASH_SQL = f"""
WITH cur AS ({CURRENT_BATCHES_SQL})
SELECT {machine_number_sql('atm_id')} AS atm_number, date,
  count(*)::BIGINT AS batches,
  CAST(sum({valid_amount_sql('amount')}) AS DOUBLE) AS cash_out,
  CAST(sum(number_of_trxs) AS BIGINT) AS transactions
FROM cur
WHERE date IS NOT NULL AND {machine_number_sql('atm_id')} IS NOT NULL
GROUP BY 1, 2
"""
