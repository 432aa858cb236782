"""Audits of the raw inputs and the daily table, and data-quality reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cashcast.functions import machine_number, nan_to_null, strip_ws
from cashcast.functions.sqltext import machine_number_sql, strip_ws_sql
from cashcast.operators.daily import DAILY_FEATURES_SQL, MACHINE_DAILY_CASH_SQL


def normalize_machine_ids(sources: dict[str, DataFrame]) -> DataFrame:
    """Every distinct raw id spelling per source table, with its machine number.

    Each table is reduced to (atm_id, rows) before the union, so the shuffle
    carries one row per spelling and partition, not one per raw row.
    """
    parts = [
        df.groupBy("atm_id").agg(F.count("*").alias("row_count")).withColumn("source_table", F.lit(name))
        for name, df in sources.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "source_table", "atm_id", machine_number("atm_id").alias("atm_number"), F.col("row_count").cast("bigint")
    )


NORMALIZE_MACHINE_IDS_SQL = f"""
SELECT source_table, atm_id, {machine_number_sql('atm_id')} AS atm_number, count(*)::BIGINT AS row_count
FROM (
  SELECT 'atm_transactions' AS source_table, atm_id FROM atm_transactions
  UNION ALL SELECT 'atm_master', atm_id FROM atm_master
  UNION ALL SELECT 'cash_positions', atm_id FROM cash_positions
) GROUP BY source_table, atm_id
"""


def row_counts(named: dict[str, DataFrame]) -> DataFrame:
    """Row count and emptiness flag of each named table."""
    parts = [df.agg(F.count("*").alias("row_count")).withColumn("table_name", F.lit(n)) for n, df in named.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", F.col("row_count").cast("bigint"), (F.col("row_count") == 0).alias("is_empty"))


AUDIT_ROW_COUNTS_SQL = f"""
SELECT table_name, row_count::BIGINT AS row_count, row_count = 0 AS is_empty FROM (
  SELECT 'atm_transactions' AS table_name, count(*) AS row_count FROM atm_transactions
  UNION ALL SELECT 'atm_master', count(*) FROM atm_master
  UNION ALL SELECT 'corporate_risk', count(*) FROM corporate_risk
  UNION ALL SELECT 'cash_positions', count(*) FROM cash_positions
  UNION ALL SELECT 'landing_lines', count(*) FROM landing_lines
  UNION ALL SELECT 'daily_features', count(*) FROM ({DAILY_FEATURES_SQL})
)
"""


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Stop a downstream job when its input is empty (one cheap probe)."""
    if df.isEmpty():
        raise ValueError(f"{what} is empty; rebuild it before running this job")
    return df


def date_ranges(tx: DataFrame, master: DataFrame) -> DataFrame:
    """First and last date of transactions and master, and whether they overlap."""
    a = tx.agg(F.min("date").alias("first_date"), F.max("date").alias("last_date")).withColumn(
        "table_name", F.lit("atm_transactions")
    )
    b = master.agg(F.min("date").alias("first_date"), F.max("date").alias("last_date")).withColumn(
        "table_name", F.lit("atm_master")
    )
    both = a.unionByName(b)
    w = Window.partitionBy()
    overlap = F.coalesce(
        F.max("first_date").over(w) <= F.min("last_date").over(w), F.lit(False)
    ) & (F.count("first_date").over(w) == 2)
    return both.select("table_name", "first_date", "last_date", overlap.alias("overlaps"))


AUDIT_DATE_RANGES_SQL = """
WITH r AS (
  SELECT 'atm_transactions' AS table_name, min(date) AS first_date, max(date) AS last_date FROM atm_transactions
  UNION ALL SELECT 'atm_master', min(date), max(date) FROM atm_master
)
SELECT table_name, first_date, last_date,
  coalesce((SELECT max(first_date) <= min(last_date) AND count(first_date) = 2 FROM r), false) AS overlaps
FROM r
"""


def column_nulls(df: DataFrame) -> DataFrame:
    """Type, non-null and null count of every column, from one pass."""
    aggs = [F.count("*").alias("__n")] + [F.count(F.col(c)).alias(c) for c in df.columns]
    counts = df.agg(*aggs)
    types = dict((f.name, f.dataType.simpleString()) for f in df.schema.fields)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(types[c]).alias("data_type"),
                F.col(c).cast("bigint").alias("non_null_count"),
                (F.col("__n") - F.col(c)).cast("bigint").alias("null_count"),
            )
            for c in df.columns
        ]
    )
    return counts.select(F.inline(rows))


def _column_nulls_sql() -> str:
    cols = [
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
    parts = [
        f"SELECT '{c}' AS column_name, '{t}' AS data_type, count({c})::BIGINT AS non_null_count, "
        f"(count(*) - count({c}))::BIGINT AS null_count FROM d"
        for c, t in cols
    ]
    return f"WITH d AS ({DAILY_FEATURES_SQL})\n" + "\nUNION ALL ".join(parts)


AUDIT_COLUMN_NULLS_SQL = _column_nulls_sql()


def master_fanout(master: DataFrame) -> DataFrame:
    """Per machine number: master rows, distinct dates, locations and spellings."""
    m = master.withColumn("atm_number", machine_number("atm_id")).where(F.col("atm_number").isNotNull())
    return m.groupBy("atm_number").agg(
        F.count("*").alias("master_rows"),
        F.countDistinct("date").alias("distinct_dates"),
        F.countDistinct("location_type").alias("distinct_locations"),
        F.countDistinct("atm_id").alias("spellings"),
    )


MASTER_FANOUT_REPORT_SQL = f"""
SELECT {machine_number_sql('atm_id')} AS atm_number, count(*)::BIGINT AS master_rows,
  count(DISTINCT date)::BIGINT AS distinct_dates, count(DISTINCT location_type)::BIGINT AS distinct_locations,
  count(DISTINCT atm_id)::BIGINT AS spellings
FROM atm_master WHERE {machine_number_sql('atm_id')} IS NOT NULL GROUP BY 1
"""


def risk_date_conflicts(risk: DataFrame) -> DataFrame:
    """Dates holding several risk rows, with how many distinct values they carry."""
    r = risk.where(F.col("date").isNotNull())
    out = r.groupBy("date").agg(
        F.count("*").alias("risk_rows"),
        F.countDistinct("financial_risk_label").alias("distinct_labels"),
        F.countDistinct(nan_to_null("debt_equity_ratio")).alias("distinct_ratios"),
        F.countDistinct(strip_ws("inflation_rate")).alias("distinct_inflation"),
    )
    return out.where(F.col("risk_rows") > 1)


RISK_DATE_CONFLICTS_SQL = f"""
SELECT date, count(*)::BIGINT AS risk_rows,
  count(DISTINCT financial_risk_label)::BIGINT AS distinct_labels,
  count(DISTINCT CASE WHEN NOT isnan(debt_equity_ratio) THEN debt_equity_ratio END)::BIGINT AS distinct_ratios,
  count(DISTINCT {strip_ws_sql('inflation_rate')})::BIGINT AS distinct_inflation
FROM corporate_risk WHERE date IS NOT NULL GROUP BY date HAVING count(*) > 1
"""


def machine_date_gaps(panel: DataFrame) -> DataFrame:
    """Runs of missing days between consecutive active days of each machine."""
    w = Window.partitionBy("atm_number").orderBy("date")
    nxt = panel.select("atm_number", "date", F.lead("date").over(w).alias("next_date"))
    gaps = nxt.where(F.datediff("next_date", "date") > 1)
    return gaps.select(
        "atm_number",
        F.date_add("date", 1).alias("gap_start"),
        F.date_sub("next_date", 1).alias("gap_end"),
        (F.datediff("next_date", "date") - 1).cast("int").alias("missing_days"),
    )


MACHINE_DATE_GAPS_SQL = f"""
WITH p AS ({MACHINE_DAILY_CASH_SQL}),
n AS (SELECT atm_number, date, lead(date) OVER (PARTITION BY atm_number ORDER BY date) AS nd FROM p)
SELECT atm_number, CAST(date + 1 AS DATE) AS gap_start, CAST(nd - 1 AS DATE) AS gap_end,
  CAST(nd - date - 1 AS INTEGER) AS missing_days
FROM n WHERE nd - date > 1
"""


def unmatched_machine_days(panel: DataFrame, master: DataFrame) -> DataFrame:
    """Machines with cash out but no master row, with the cash lacking a location."""
    known = master.select(machine_number("atm_id").alias("atm_number")).where(F.col("atm_number").isNotNull())
    missing = panel.join(known.distinct(), "atm_number", "left_anti")
    return missing.groupBy("atm_number").agg(
        F.count("*").alias("machine_days"),
        F.sum("cash_out").alias("cash_out"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


UNMATCHED_MACHINE_DAYS_SQL = f"""
WITH p AS ({MACHINE_DAILY_CASH_SQL})
SELECT atm_number, count(*)::BIGINT AS machine_days, sum(cash_out) AS cash_out,
  min(date) AS first_date, max(date) AS last_date
FROM p WHERE atm_number NOT IN (
  SELECT {machine_number_sql('atm_id')} FROM atm_master WHERE {machine_number_sql('atm_id')} IS NOT NULL)
GROUP BY atm_number
"""


def preview(df: DataFrame, order: list, columns: list[str], n: int = 5) -> DataFrame:
    """First ``n`` rows in a stated total order, numbered from 1.

    ``orderBy().limit()`` plans as a per-partition top-n and one small merge.
    """
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("row_pos"), *columns)


PREVIEW_DAILY_ROWS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY transaction_date ASC NULLS LAST, atm_id ASC NULLS LAST) AS INTEGER)
  AS row_pos, transaction_date, atm_id, total_cash_out, total_transactions
FROM ({DAILY_FEATURES_SQL})
ORDER BY transaction_date ASC NULLS LAST, atm_id ASC NULLS LAST LIMIT 5
"""
