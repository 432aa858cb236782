"""Small helpers shared by the tests."""

import datetime as dt
import math
import os

import duckdb

RAW_TABLES = ["atm_transactions", "atm_master", "corporate_risk", "cash_positions", "landing_lines"]


def d(s):
    return dt.date.fromisoformat(s) if s else None


def ts(s):
    return dt.datetime.fromisoformat(s) if s else None


def _coarse(v):
    """Sort key part: floats at 4 significant digits, so engine noise in the
    last bits never changes the order of rows."""
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.4g}")
    return v


def _key(r):
    return tuple((x is None, str(type(x)), _coarse(x) if x is not None else 0) for x in r)


class Rows(list):
    """Sorted result rows; equality treats floats as equal within 1e-9 relative."""

    def __eq__(self, other):
        if len(self) != len(other):
            return False
        for a, b in zip(self, other):
            if len(a) != len(b):
                return False
            for x, y in zip(a, b):
                if isinstance(x, float) and isinstance(y, float):
                    if math.isnan(x) and math.isnan(y):
                        continue
                    if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9):
                        return False
                elif x != y:
                    return False
        return True

    __hash__ = None


def rows_of(df):
    return Rows(sorted((tuple(r) for r in df.collect()), key=_key))


def duck_rows(folder, sql):
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return Rows(sorted((tuple(r) for r in con.execute(sql).fetchall()), key=_key))


def write_tables(spark, folder, frames):
    """Write small DataFrames as <name>.parquet tables into ``folder``."""
    for name, df in frames.items():
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


TX_SCHEMA = "batch_id bigint, date date, atm_id string, amount double, number_of_trxs bigint, loaded_at timestamp_ntz"
MASTER_SCHEMA = "date date, atm_id string, location_type string, cash_demand_next_day double"
RISK_SCHEMA = (
    "date date, debt_equity_ratio double, financial_risk_label string, gdp_growth_rate string, inflation_rate string"
)
POS_SCHEMA = (
    "position_id bigint, atm_id string, reported_at timestamp_ntz, cash_on_hand double, safety_floor double, "
    "cassette_capacity double"
)
LINES_SCHEMA = "file_name string, line_no bigint, line string"
