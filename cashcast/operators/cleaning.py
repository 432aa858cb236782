"""Cleaning passes over the daily table and the macro series."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cashcast.functions.sqltext import decimal_text_sql, nan_to_null_sql
from cashcast.operators.daily import DAILY_FEATURES_SQL, risk_by_date

# Fill values of the cleaning pass: label for days without risk data, the name
# given to the location sentinel, and baseline macro rates (5.2% growth, 3.2%
# inflation).
FILL_RISK_LABEL = "Stable"
LOCATION_SENTINEL = "Unknown"
LOCATION_SENTINEL_RENAMED = "Standard_Branch"
BASELINE_GDP_GROWTH = 0.052
BASELINE_INFLATION = 0.032


# A range with so many values is searched by sorting it; larger ones are narrowed first.
SORTED_VALUES = 100_000
_PRECISION = 10_000


def value_at(values: DataFrame, n: int, rank: int) -> float:
    """The value with ``rank`` others before it in sorted order, among the ``n`` rows of ``values(v)``.

    Each pass estimates two values that enclose the rank, counts exactly what lies
    below, at and between them, and goes on in the range that holds the rank.
    A range shrinks several thousandfold per pass, so no task ever holds or
    sorts all values.
    """
    while n > SORTED_VALUES:
        share = rank / n
        around = [max(0.0, share - 2 / _PRECISION), min(1.0, share + 2 / _PRECISION)]
        low, high = values.agg(F.percentile_approx("v", around, _PRECISION)).first()[0]
        v = F.col("v")
        ranges = [v < low, v == low, (v > low) & (v < high), (v == high) & (v > low), v > high]
        counts = values.agg(*[F.count(F.when(r, True)) for r in ranges]).first()
        for r, n in zip(ranges, counts):
            if rank < n:
                break
            rank -= n
        if r is ranges[1] or r is ranges[3]:
            return low if r is ranges[1] else high
        values = values.where(r)
    return values.orderBy("v").offset(rank).first()["v"]


def exact_median(df: DataFrame, col: str) -> float | None:
    """The exact median of a column's non-null values, however many distinct ones it has.  Reads ``df`` several times."""
    values = df.select(F.col(col).cast("double").alias("v")).where("v IS NOT NULL")
    n = values.count()
    if not n:
        return None
    lower = value_at(values, n, (n - 1) // 2)
    up_to, above = values.agg(F.count(F.when(F.col("v") <= lower, True)), F.min(F.when(F.col("v") > lower, F.col("v")))).first()
    return lower if up_to > n // 2 else (lower + above) / 2


def clean_daily(daily: DataFrame) -> DataFrame:
    """Fill risk labels and macro gaps, rename the location sentinel, fill the
    debt ratio with its exact median over all daily rows.  ``daily`` is read
    several times, so it should be a stored table."""
    median = F.lit(exact_median(daily, "debt_equity_ratio")).cast("double")
    return daily.select(
        "transaction_date",
        "atm_id",
        F.when(F.col("location_type") == LOCATION_SENTINEL, F.lit(LOCATION_SENTINEL_RENAMED))
        .otherwise(F.col("location_type"))
        .alias("location_type"),
        "cash_demand_next_day",
        "total_cash_out",
        "total_transactions",
        F.coalesce("debt_equity_ratio", median).alias("debt_equity_ratio"),
        F.coalesce("financial_risk_label", F.lit(FILL_RISK_LABEL)).alias("financial_risk_label"),
        F.coalesce("gdp_growth_rate", F.lit(BASELINE_GDP_GROWTH)).alias("gdp_growth_rate"),
        F.coalesce("inflation_rate", F.lit(BASELINE_INFLATION)).alias("inflation_rate"),
    )


CLEAN_DAILY_TABLE_SQL = f"""
WITH d AS ({DAILY_FEATURES_SQL}),
med AS (SELECT median(debt_equity_ratio) AS m FROM d)
SELECT transaction_date, atm_id,
  CASE WHEN location_type = 'Unknown' THEN 'Standard_Branch' ELSE location_type END AS location_type,
  cash_demand_next_day, total_cash_out, total_transactions,
  coalesce(debt_equity_ratio, med.m) AS debt_equity_ratio,
  coalesce(financial_risk_label, 'Stable') AS financial_risk_label,
  coalesce(gdp_growth_rate, 0.052) AS gdp_growth_rate,
  coalesce(inflation_rate, 0.032) AS inflation_rate
FROM d, med
"""


def clean_macro_series(risk: DataFrame) -> DataFrame:
    """One typed risk record per non-null date, with the rows it resolved."""
    return risk_by_date(risk).select(
        "date",
        "r.debt_equity_ratio",
        "r.financial_risk_label",
        "r.gdp_growth_rate",
        "r.inflation_rate",
        F.col("risk_rows").cast("bigint"),
    )


CLEAN_MACRO_SERIES_SQL = f"""
SELECT date, debt_equity_ratio, financial_risk_label, gdp_growth_rate, inflation_rate,
  risk_rows::BIGINT AS risk_rows FROM (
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


def group_mean_macro_fill(
    daily: DataFrame,
    fallback_gdp: float = BASELINE_GDP_GROWTH,
    fallback_inflation: float = BASELINE_INFLATION,
) -> DataFrame:
    """Fill missing macro rates with the mean of the same calendar month.

    Each machine-day row counts once in the month mean; a month without any
    value, or a null date, falls back to the baseline rate.  The per-month
    means are one row per month, so the join back is a broadcast.
    """
    month = F.trunc("transaction_date", "month")
    means = (
        daily.where(F.col("transaction_date").isNotNull())
        .groupBy(month.alias("month_start"))
        .agg(F.avg("gdp_growth_rate").alias("gdp_mean"), F.avg("inflation_rate").alias("inflation_mean"))
    )
    out = daily.withColumn("month_start", month).join(F.broadcast(means), "month_start", "left")
    return out.select(
        "transaction_date",
        "atm_id",
        F.coalesce("gdp_growth_rate", "gdp_mean", F.lit(fallback_gdp)).alias("gdp_growth_rate"),
        F.coalesce("inflation_rate", "inflation_mean", F.lit(fallback_inflation)).alias("inflation_rate"),
        F.col("gdp_growth_rate").isNull().alias("gdp_filled"),
        F.col("inflation_rate").isNull().alias("inflation_filled"),
    )


GROUP_MEAN_MACRO_FILL_SQL = f"""
WITH d AS ({DAILY_FEATURES_SQL}),
mm AS (
  SELECT date_trunc('month', transaction_date) AS ms, avg(gdp_growth_rate) AS g, avg(inflation_rate) AS i
  FROM d WHERE transaction_date IS NOT NULL GROUP BY 1
)
SELECT transaction_date, atm_id,
  coalesce(gdp_growth_rate, mm.g, 0.052) AS gdp_growth_rate,
  coalesce(inflation_rate, mm.i, 0.032) AS inflation_rate,
  gdp_growth_rate IS NULL AS gdp_filled,
  inflation_rate IS NULL AS inflation_filled
FROM d LEFT JOIN mm ON date_trunc('month', d.transaction_date) = mm.ms
"""


def period_mean_macro_fill(daily: DataFrame, fallback_gdp: float = BASELINE_GDP_GROWTH, fallback_inflation: float = BASELINE_INFLATION) -> DataFrame:
    """Fill missing macro rates with the mean of the nearest period that has one.

    That is the month, else the quarter, else the year; without any, or without
    a date, it is the baseline rate.  ``gdp_level`` and ``inflation_level`` name
    what a value was filled from, and are null where it was there already.  One
    ``ROLLUP`` yields the means of all periods; the lookup has one row per month.
    """
    periods = {name: F.trunc("transaction_date", name) for name in ("year", "quarter", "month")}
    rates = {"gdp": ("gdp_growth_rate", fallback_gdp), "inflation": ("inflation_rate", fallback_inflation)}
    means = (
        daily.where(F.col("transaction_date").isNotNull())
        .select(*[p.alias(name) for name, p in periods.items()], *[c for c, _ in rates.values()])
        .rollup(*periods)
        .agg(*[F.avg(c).alias(short) for short, (c, _) in rates.items()])
        .where("year IS NOT NULL")
    )
    in_quarter, in_year = Window.partitionBy("year", "quarter"), Window.partitionBy("year")
    of_quarter = F.col("month").isNull() & F.col("quarter").isNotNull()
    lookup = means.select(
        "month",
        *[F.col(short).alias(f"{short}_month") for short in rates],
        *[F.max(F.when(of_quarter, F.col(short))).over(in_quarter).alias(f"{short}_quarter") for short in rates],
        *[F.max(F.when(F.col("quarter").isNull(), F.col(short))).over(in_year).alias(f"{short}_year") for short in rates],
    ).where("month IS NOT NULL")
    out = daily.withColumn("month", periods["month"]).join(F.broadcast(lookup), "month", "left")
    filled, levels = [], []
    for short, (rate, fallback) in rates.items():
        nearest = [(F.col(f"{short}_{name}"), name) for name in ("month", "quarter", "year")]
        filled.append(F.coalesce(rate, *[mean for mean, _ in nearest], F.lit(fallback)).alias(rate))
        named = F.coalesce(*[F.when(mean.isNotNull(), F.lit(name)) for mean, name in nearest], F.lit("baseline"))
        levels.append(F.when(F.col(rate).isNull(), named).alias(f"{short}_level"))
    return out.select("transaction_date", "atm_id", *filled, *levels)


PERIOD_MEAN_MACRO_FILL_SQL = f"""
WITH d AS ({DAILY_FEATURES_SQL}),
m AS (
  SELECT *,
    avg(gdp_growth_rate) OVER (PARTITION BY date_trunc('month', transaction_date)) AS gm,
    avg(gdp_growth_rate) OVER (PARTITION BY date_trunc('quarter', transaction_date)) AS gq,
    avg(gdp_growth_rate) OVER (PARTITION BY date_trunc('year', transaction_date)) AS gy,
    avg(inflation_rate) OVER (PARTITION BY date_trunc('month', transaction_date)) AS im,
    avg(inflation_rate) OVER (PARTITION BY date_trunc('quarter', transaction_date)) AS iq,
    avg(inflation_rate) OVER (PARTITION BY date_trunc('year', transaction_date)) AS iy
  FROM d WHERE transaction_date IS NOT NULL
  UNION ALL SELECT *, NULL, NULL, NULL, NULL, NULL, NULL FROM d WHERE transaction_date IS NULL
)
SELECT transaction_date, atm_id,
  coalesce(gdp_growth_rate, gm, gq, gy, 0.052) AS gdp_growth_rate,
  coalesce(inflation_rate, im, iq, iy, 0.032) AS inflation_rate,
  CASE WHEN gdp_growth_rate IS NOT NULL THEN NULL WHEN gm IS NOT NULL THEN 'month'
    WHEN gq IS NOT NULL THEN 'quarter' WHEN gy IS NOT NULL THEN 'year' ELSE 'baseline' END AS gdp_level,
  CASE WHEN inflation_rate IS NOT NULL THEN NULL WHEN im IS NOT NULL THEN 'month'
    WHEN iq IS NOT NULL THEN 'quarter' WHEN iy IS NOT NULL THEN 'year' ELSE 'baseline' END AS inflation_level
FROM m
"""
