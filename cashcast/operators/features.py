"""Calendar, lag and rolling features over a daily panel.

Windows are partitioned by machine and ordered by date; positions count rows,
so lags reach across missing days (the calendar is not filled).  A machine
has at most one row per day, so each window partition is bounded by the
number of days in the period, however busy the machine is.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cashcast.functions import day_of_week, is_weekend
from cashcast.functions.sqltext import is_weekend_sql, weekday_sql
from cashcast.operators.daily import DAILY_FEATURES_SQL, MACHINE_DAILY_CASH_SQL

# Predictors of the same-day forest, in model order.
SAME_DAY_PREDICTORS = [
    "total_transactions",
    "day_of_week",
    "is_weekend",
    "day_of_month",
    "month",
    "cash_out_lag_1",
    "cash_out_lag_2",
    "cash_out_rolling_mean_3d",
]
SAME_DAY_LABEL = "total_cash_out"

# Predictors of the past-only forecaster, in model order.
PAST_ONLY_PREDICTORS = [
    "prev_transactions",
    "day_of_week",
    "is_weekend",
    "day_of_month",
    "month",
    "lag_1",
    "lag_2",
    "past_mean_3",
]
PAST_ONLY_LABEL = "cash_out"


def calendar_columns(df: DataFrame, date_col: str) -> DataFrame:
    """Add day_of_week (Mon 0), day_of_month, month and is_weekend."""
    d = F.col(date_col)
    return df.withColumns(
        {
            "day_of_week": day_of_week(d).cast("int"),
            "day_of_month": F.dayofmonth(d).cast("int"),
            "month": F.month(d).cast("int"),
            "is_weekend": is_weekend(d).cast("int"),
        }
    )


def feature_matrix(daily: DataFrame) -> DataFrame:
    """The same-day model input: the daily table plus seven derived columns.

    cash_out_lag_1/2 are the totals one and two rows earlier for the same raw
    atm_id (0 when absent or null).  cash_out_rolling_mean_3d averages the
    non-null totals of the current row and the two before it, so it contains
    the label; forecasting uses :func:`past_only_features` instead.
    """
    w = Window.partitionBy("atm_id").orderBy(F.col("transaction_date").asc_nulls_last())
    cash = F.col("total_cash_out")
    out = calendar_columns(daily, "transaction_date")
    out = out.select(
        *daily.columns,
        "day_of_week",
        "day_of_month",
        "month",
        "is_weekend",
        F.coalesce(F.lag(cash, 1).over(w), F.lit(0.0)).alias("cash_out_lag_1"),
        F.coalesce(F.lag(cash, 2).over(w), F.lit(0.0)).alias("cash_out_lag_2"),
        F.avg(cash).over(w.rowsBetween(-2, 0)).alias("cash_out_rolling_mean_3d"),
    )
    return out


FEATURE_MATRIX_SQL = f"""
WITH d AS ({DAILY_FEATURES_SQL})
SELECT d.*,
  CAST({weekday_sql('transaction_date')} AS INTEGER) AS day_of_week,
  CAST(dayofmonth(transaction_date) AS INTEGER) AS day_of_month,
  CAST(month(transaction_date) AS INTEGER) AS month,
  CAST({is_weekend_sql('transaction_date')} AS INTEGER) AS is_weekend,
  coalesce(lag(total_cash_out, 1) OVER w, 0.0) AS cash_out_lag_1,
  coalesce(lag(total_cash_out, 2) OVER w, 0.0) AS cash_out_lag_2,
  avg(total_cash_out) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS cash_out_rolling_mean_3d
FROM d
WINDOW w AS (PARTITION BY atm_id ORDER BY transaction_date ASC NULLS LAST)
"""


def past_only_features(panel: DataFrame) -> DataFrame:
    """Forecast-grade features of the machine panel from earlier rows only.

    No column depends on the row's own cash_out or transactions, so a model
    trained on them can score a day before it happens.
    """
    w = Window.partitionBy("atm_number").orderBy("date")
    cash = F.col("cash_out")
    past3 = w.rowsBetween(-3, -1)
    out = calendar_columns(panel, "date")
    return out.select(
        "atm_number",
        "date",
        "cash_out",
        "day_of_week",
        "day_of_month",
        "month",
        "is_weekend",
        F.coalesce(F.lag("transactions", 1).over(w), F.lit(0)).cast("bigint").alias("prev_transactions"),
        F.coalesce(F.lag(cash, 1).over(w), F.lit(0.0)).alias("lag_1"),
        F.coalesce(F.lag(cash, 2).over(w), F.lit(0.0)).alias("lag_2"),
        F.coalesce(F.avg(cash).over(past3), F.lit(0.0)).alias("past_mean_3"),
        F.count(cash).over(past3).cast("int").alias("past_count_3"),
    )


PAST_ONLY_FEATURE_MATRIX_SQL = f"""
WITH p AS ({MACHINE_DAILY_CASH_SQL})
SELECT atm_number, date, cash_out,
  CAST({weekday_sql('date')} AS INTEGER) AS day_of_week,
  CAST(dayofmonth(date) AS INTEGER) AS day_of_month,
  CAST(month(date) AS INTEGER) AS month,
  CAST({is_weekend_sql('date')} AS INTEGER) AS is_weekend,
  CAST(coalesce(lag(transactions, 1) OVER w, 0) AS BIGINT) AS prev_transactions,
  coalesce(lag(cash_out, 1) OVER w, 0.0) AS lag_1,
  coalesce(lag(cash_out, 2) OVER w, 0.0) AS lag_2,
  coalesce(avg(cash_out) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING), 0.0) AS past_mean_3,
  CAST(count(cash_out) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS INTEGER) AS past_count_3
FROM p
WINDOW w AS (PARTITION BY atm_number ORDER BY date)
"""


DEMAND_SPIKE_DAYS_SQL = f"""
SELECT atm_number, date, cash_out, past_mean_3, cash_out / past_mean_3 AS ratio
FROM ({PAST_ONLY_FEATURE_MATRIX_SQL})
WHERE cash_out IS NOT NULL AND past_count_3 = 3 AND past_mean_3 > 0 AND cash_out > 3 * past_mean_3
"""
