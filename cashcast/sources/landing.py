"""Raw landing files: routing by name, CSV parsing and quarantine.

The landing folder arrives as lines: (file_name, line_no, line).  Files are
routed to a raw table by their lower-cased name (first rule wins, the
extension is not checked); the greatest routed name per table is the one a
full load keeps.  Lines are parsed as comma-separated text with a header
line, entirely with JVM string functions: one regex pass splits each line
into fields (commas inside double quotes do not split, ``""`` is a quote, an
unclosed quote runs to the end of the line), header names are matched
case-insensitively, and values are typed by pattern.  Lines that cannot
become rows are kept with a reason instead of being dropped silently.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cashcast.functions import strip_ws
from cashcast.functions.numeric import DECIMAL_PATTERN

# File-name routing rules, first match wins: name fragments -> raw table.
ROUTING_RULES = [
    (("manage", "master"), "atm_master"),
    (("trans",), "atm_transactions"),
    (("risk", "assess"), "corporate_risk"),
]

# Field texts that mean "no value".
MISSING_TOKENS = ["", "NA", "N/A", "n/a", "#N/A", "<NA>", "NaN", "nan", "NULL", "null", "None"]

# One field, preceded by a comma (one is prepended to the line): plain runs and
# quoted runs, whose closing quote may be missing at the end of the line.  The
# possessive quantifiers keep the regex stack flat for fields of any length.
FIELD_PATTERN = r',((?:[^",]++|"[^"]*+(?:"|$))*+)'
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Typed columns of each raw table: (output column, CSV header, kind).
TABLE_FIELDS = {
    "atm_transactions": [
        ("date", "date", "date"),
        ("atm_id", "atm_id", "text"),
        ("amount", "amount", "decimal"),
        ("number_of_trxs", "number_of_trxs", "count"),
    ],
    "atm_master": [
        ("date", "date", "date"),
        ("atm_id", "atm_id", "text"),
        ("location_type", "location_type", "text"),
        ("cash_demand_next_day", "cash_demand_next_day", "decimal"),
    ],
    "corporate_risk": [
        ("date", "date", "date"),
        ("debt_equity_ratio", "debt_equity_ratio", "decimal"),
        ("financial_risk_label", "financial_risk_label", "text"),
        ("gdp_growth_rate", "gdp_growth_rate", "decimal"),
        ("inflation_rate", "inflation_rate", "decimal"),
    ],
}


def route_target(file_name) -> Column:
    """Raw table a file feeds, by its lower-cased name; null when skipped."""
    low = F.lower(F.col(file_name) if isinstance(file_name, str) else file_name)
    expr = None
    for fragments, table in ROUTING_RULES:
        cond = None
        for frag in fragments:
            c = low.contains(frag)
            cond = c if cond is None else (cond | c)
        expr = F.when(cond, F.lit(table)) if expr is None else expr.when(cond, F.lit(table))
    return expr


def clean_text(lines: DataFrame) -> DataFrame:
    """Add ``text``: the line without a trailing CR, and without a BOM on line 1."""
    t = F.regexp_replace("line", "\r$", "")
    t = F.when(F.col("line_no") == 1, F.regexp_replace(t, "^\\x{FEFF}", "")).otherwise(t)
    return lines.withColumn("text", t)


def is_data_line() -> Column:
    return (F.col("line_no") > 1) & (strip_ws("text") != "")


def route_files(lines: DataFrame) -> DataFrame:
    """One row per file: target table, data lines, and whether a load keeps it."""
    per_file = clean_text(lines).groupBy("file_name").agg(F.count(F.when(is_data_line(), True)).alias("data_rows"))
    per_file = per_file.withColumn("target_table", route_target("file_name"))
    newest = F.max("file_name").over(Window.partitionBy("target_table"))
    return per_file.select(
        "file_name",
        "target_table",
        F.col("data_rows").cast("bigint"),
        F.when(F.col("target_table").isNotNull(), F.col("file_name") == newest).alias("loaded"),
    )


def split_fields(text: Column) -> Column:
    """Array of field values: split, unquoted, trimmed, missing tokens as null."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), 1)
    def one(f):
        f = F.regexp_replace(f, r"^\s+|\s+$", "")
        unq = F.when(
            f.startswith('"'), F.replace(F.regexp_replace(f, r'^"|"$', ""), F.lit('""'), F.lit('"'))
        ).otherwise(f)
        v = F.regexp_replace(unq, r"^\s+|\s+$", "")
        return F.when(~v.isin(*MISSING_TOKENS), v)

    return F.transform(raw, one)


def _typed(value: Column, kind: str) -> Column:
    if kind == "date":
        return F.when(value.rlike(ISO_DATE_PATTERN), F.try_to_date(value, "yyyy-MM-dd"))
    if kind == "decimal":
        return F.when(value.rlike(DECIMAL_PATTERN), value.cast("double"))
    if kind == "count":
        return F.when(value.rlike(r"^[0-9]+$"), value.try_cast("bigint"))
    return value


def parsed_lines(lines: DataFrame, routes: DataFrame | None = None) -> DataFrame:
    """Data lines of routed files with their fields and their file's header.

    The header table has one row per file.  The join on file_name is left to
    adaptive execution: it broadcasts the header table when it is small and
    splits a skewed file across tasks otherwise, so one huge file never
    lands in a single task.
    """
    routes = routes if routes is not None else route_files(lines)
    routed = routes.where(F.col("target_table").isNotNull()).select("file_name", "target_table", "loaded")
    text = clean_text(lines).join(routed, "file_name")
    text = text.withColumn("fields", split_fields(F.col("text")))
    header = text.where(F.col("line_no") == 1).select(
        "file_name", F.transform("fields", lambda h: F.lower(h)).alias("header")
    )
    data = text.where(is_data_line()).join(header, "file_name", "left")
    date_at = F.array_position(F.col("header"), "date")
    date_value = F.when(date_at > 0, F.element_at("fields", date_at.cast("int")))
    same_width = F.size("fields") == F.coalesce(F.size("header"), F.lit(-1))
    reason = F.when(~same_width, F.lit("field_count")).when(
        _typed(date_value, "date").isNull(), F.lit("bad_date")
    )
    return data.withColumn("reason", reason)


def typed_rows(parsed: DataFrame, table: str) -> DataFrame:
    """Typed rows of the parsed lines routed to ``table`` that pass the checks."""
    rows = parsed.where((F.col("target_table") == table) & F.col("reason").isNull())
    cols = []
    for out, header_name, kind in TABLE_FIELDS[table]:
        at = F.array_position(F.col("header"), header_name)
        value = F.when(at > 0, F.element_at("fields", at.cast("int")))
        cols.append(_typed(value, kind).alias(out))
    return rows.select("file_name", "line_no", *cols)


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Data lines of routed files that cannot become rows, with the reason."""
    return parsed.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "target_table", "reason", "line"
    )


def _fields_sql(text: str) -> str:
    """DuckDB spelling of :func:`split_fields`."""
    tokens = ", ".join("'" + t + "'" for t in MISSING_TOKENS)
    unq = (
        "CASE WHEN starts_with(trim(f), '\"') "
        "THEN replace(regexp_replace(regexp_replace(f, '^\\s+|\\s+$', '', 'g'), '^\"|\"$', '', 'g'), '\"\"', '\"') ELSE f END"
    )
    pattern = FIELD_PATTERN.replace("++", "+").replace("*+", "*")  # this dialect never backtracks
    v = f"regexp_replace({unq}, '^\\s+|\\s+$', '', 'g')"
    return (
        f"list_transform(regexp_extract_all(',' || {text}, '{pattern}', 1), "
        f"lambda f: CASE WHEN {v} IN ({tokens}) THEN NULL ELSE {v} END)"
    )


def _route_sql() -> str:
    parts = []
    for fragments, table in ROUTING_RULES:
        cond = " OR ".join(f"contains(lower(file_name), '{f}')" for f in fragments)
        parts.append(f"WHEN {cond} THEN '{table}'")
    return "CASE " + " ".join(parts) + " END"


_CLEAN_TEXT_SQL = (
    "CASE WHEN line_no = 1 THEN regexp_replace(regexp_replace(line, '\\r$', ''), '^\\x{FEFF}', '') "
    "ELSE regexp_replace(line, '\\r$', '') END"
)

ROUTE_LANDING_FILES_SQL = f"""
WITH f AS (
  SELECT file_name,
    count(*) FILTER (WHERE line_no > 1 AND regexp_replace({_CLEAN_TEXT_SQL}, '^\\s+|\\s+$', '', 'g') <> '')::BIGINT
      AS data_rows
  FROM landing_lines GROUP BY file_name
), r AS (SELECT file_name, {_route_sql()} AS target_table, data_rows FROM f)
SELECT file_name, target_table, data_rows,
  CASE WHEN target_table IS NOT NULL THEN file_name = max(file_name) OVER (PARTITION BY target_table) END AS loaded
FROM r
"""

_PARSED_SQL = f"""
WITH l AS (
  SELECT file_name, line_no, line, {_CLEAN_TEXT_SQL} AS text, {_route_sql()} AS target_table FROM landing_lines
), l2 AS (SELECT *, {_fields_sql('text')} AS fields FROM l WHERE target_table IS NOT NULL),
h AS (SELECT file_name, list_transform(fields, lambda x: lower(x)) AS header FROM l2 WHERE line_no = 1),
d AS (
  SELECT l2.*, h.header,
    CASE WHEN list_position(h.header, 'date') > 0 THEN fields[list_position(h.header, 'date')] END AS dv
  FROM l2 LEFT JOIN h USING (file_name)
  WHERE line_no > 1 AND regexp_replace(text, '^\\s+|\\s+$', '', 'g') <> ''
)
SELECT *, CASE WHEN len(fields) <> coalesce(len(header), -1) THEN 'field_count'
  WHEN NOT coalesce(regexp_matches(dv, '{ISO_DATE_PATTERN}'), false) OR try_strptime(dv, '%Y-%m-%d') IS NULL
  THEN 'bad_date' END AS reason
FROM d
"""


def _typed_sql(value: str, kind: str) -> str:
    if kind == "date":
        return f"CAST(CASE WHEN regexp_matches({value}, '{ISO_DATE_PATTERN}') THEN try_strptime({value}, '%Y-%m-%d') END AS DATE)"
    if kind == "decimal":
        return f"CASE WHEN regexp_matches({value}, '{DECIMAL_PATTERN}') THEN CAST({value} AS DOUBLE) END"
    if kind == "count":
        return f"CASE WHEN regexp_matches({value}, '^[0-9]+$') THEN TRY_CAST({value} AS BIGINT) END"
    return value


def _read_sql(table: str) -> str:
    cols = []
    for out, header_name, kind in TABLE_FIELDS[table]:
        pos = f"list_position(header, '{header_name}')"
        value = f"(CASE WHEN {pos} > 0 THEN fields[{pos}] END)"
        cols.append(f"{_typed_sql(value, kind)} AS {out}")
    return (
        f"SELECT file_name, line_no, {', '.join(cols)} FROM ({_PARSED_SQL}) "
        f"WHERE target_table = '{table}' AND reason IS NULL"
    )


READ_TRANSACTION_CSV_SQL = _read_sql("atm_transactions")
READ_MASTER_CSV_SQL = _read_sql("atm_master")
READ_RISK_CSV_SQL = _read_sql("corporate_risk")
QUARANTINE_LANDING_LINES_SQL = (
    f"SELECT file_name, line_no, target_table, reason, line FROM ({_PARSED_SQL}) WHERE reason IS NOT NULL"
)


def read_landing_folder(spark, folder: str) -> DataFrame:
    """Read a folder of raw landing files into (file_name, line_no, line) rows.

    Large files are read by many tasks, each of which sees one or more splits.  A
    line's number is its place in its split plus the lines of the file's
    earlier splits.  Only the line break is removed; a trailing carriage return
    stays for the parser to strip.  An empty file has no lines.
    """
    split = ["file_path", "split_start"]
    lines = spark.read.option("lineSep", "\n").text(folder).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line"),
        # Ids count up by one within a task, so also within a split.
        F.monotonically_increasing_id().alias("id"),
    )
    # One row per split; adaptive execution broadcasts them while they are few.
    splits = lines.groupBy(*split).agg(F.min("id").alias("first_id"), F.count("*").alias("n"))
    earlier = Window.partitionBy("file_path").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    number = F.col("before") + F.col("id") - F.col("first_id") + 1
    return lines.join(splits, split).select("file_name", number.cast("bigint").alias("line_no"), "line")
