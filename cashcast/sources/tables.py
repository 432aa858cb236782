"""Raw input tables.

Each raw table is a Parquet dataset named ``<table>.parquet`` inside a source
folder.  Readers select the documented columns by name so that Parquet column
pruning reaches the scan, and extra columns in the files are ignored.
"""

import os

from pyspark.sql import DataFrame, SparkSession

# Documented columns of each raw table, in their natural order.
RAW_COLUMNS = {
    "atm_transactions": ["batch_id", "date", "atm_id", "amount", "number_of_trxs", "loaded_at"],
    "atm_master": ["date", "atm_id", "location_type", "cash_demand_next_day"],
    "corporate_risk": [
        "date",
        "debt_equity_ratio",
        "financial_risk_label",
        "gdp_growth_rate",
        "inflation_rate",
    ],
    "cash_positions": [
        "position_id",
        "atm_id",
        "reported_at",
        "cash_on_hand",
        "safety_floor",
        "cassette_capacity",
    ],
    "landing_lines": ["file_name", "line_no", "line"],
}


def table_path(source_dir: str, name: str) -> str:
    return os.path.join(source_dir, f"{name}.parquet")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw table from a source folder, keeping its documented columns.

    Tables loaded from CSV files lack the columns that only the settlement
    feed has (``batch_id``, ``loaded_at``); jobs on daily totals need none.
    """
    df = spark.read.parquet(table_path(source_dir, name))
    cols = RAW_COLUMNS.get(name)
    return df.select(*[c for c in cols if c in df.columns]) if cols else df


def transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "atm_transactions")


def master(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "atm_master")


def risk(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "corporate_risk")


def positions(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "cash_positions")


def landing(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "landing_lines")
