"""DuckDB spellings of the column rules in this package.

The reference SQL kept beside each job is plain SQL over tables named
atm_transactions, atm_master, corporate_risk, cash_positions and
landing_lines.  These helpers write the shared rules (machine number, decimal
text, weekday) once so every query states them the same way.
"""


def strip_ws_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"


def machine_number_sql(expr: str) -> str:
    rest = f"regexp_replace({strip_ws_sql(expr)}, '^ATM_', '')"
    return f"(CASE WHEN regexp_matches({rest}, '^[0-9]{{1,18}}$') THEN CAST({rest} AS BIGINT) END)"


def decimal_text_sql(expr: str) -> str:
    s = strip_ws_sql(expr)
    return f"(CASE WHEN regexp_matches({s}, '^[+-]?[0-9]+(\\.[0-9]+)?$') THEN CAST({s} AS DOUBLE) END)"


def nan_to_null_sql(expr: str) -> str:
    return f"(CASE WHEN NOT isnan({expr}) THEN {expr} END)"


def valid_amount_sql(expr: str) -> str:
    return f"(CASE WHEN {expr} IS NOT NULL AND NOT isnan({expr}) THEN {expr} END)"


def weekday_sql(expr: str) -> str:
    """Monday 0 to Sunday 6."""
    return f"(isodow({expr}) - 1)"


def is_weekend_sql(expr: str) -> str:
    return f"(CASE WHEN isodow({expr}) >= 6 THEN 1 ELSE 0 END)"
