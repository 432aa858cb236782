"""Landing-folder ingest jobs: routing, parsing, quarantine and full loads."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashcast.operators import features
from cashcast.plans import panel
from cashcast.sources import landing, sinks, tables


def routed_files(spark: SparkSession, source_dir: str) -> DataFrame:
    return landing.route_files(tables.landing(spark, source_dir))


def _typed(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return landing.typed_rows(landing.parsed_lines(tables.landing(spark, source_dir)), table)


def transaction_csv_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return _typed(spark, source_dir, "atm_transactions")


def master_csv_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return _typed(spark, source_dir, "atm_master")


def risk_csv_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return _typed(spark, source_dir, "corporate_risk")


def quarantine_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write unparseable data lines of routed files to a side table and return them."""
    bad = landing.quarantined_lines(landing.parsed_lines(tables.landing(spark, source_dir)))
    return sinks.write_table(bad, sinks.job_dir(spark, source_dir, "landing_quarantine"))


def load_landing_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole ingest over the landing_lines table of a source folder."""
    return load_routed_tables(tables.landing(spark, source_dir), sinks.job_dir(spark, source_dir))


def load_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Whole ingest over a folder of raw landing files."""
    return load_routed_tables(landing.read_landing_folder(spark, folder), sinks.job_dir(spark, folder))


def load_routed_tables(lines: DataFrame, out_root: str) -> DataFrame:
    """Replace each routed raw table with the typed rows of its loaded file.

    Fails before writing anything when no file routes to a table.  Parsed
    lines are written once to a staging table, so routing and parsing run a
    single time for all three targets; each target is then overwritten,
    which makes a rerun leave the tables unchanged.
    """
    routed = landing.route_files(lines)
    # At most one row per raw table reaches the driver.
    targets = [r["target_table"] for r in routed.where(F.col("target_table").isNotNull()).select("target_table").distinct().collect()]
    if not targets:
        raise ValueError("no landing file routes to a raw table")
    routes = sinks.write_table(routed, os.path.join(out_root, "landing_routes"))
    parsed = landing.parsed_lines(lines, routes).where(F.col("loaded"))
    parsed = sinks.write_table(parsed, os.path.join(out_root, "landing_parsed"))
    quarantine = parsed.where(F.col("reason").isNotNull()).groupBy("target_table").agg(
        F.count("*").alias("lines_quarantined")
    )
    sinks.write_table(landing.quarantined_lines(parsed), os.path.join(out_root, "loaded_quarantine"))
    reports = []
    for table in sorted(targets):
        rows = landing.typed_rows(parsed, table)
        stored = sinks.write_table(rows.drop("file_name", "line_no"), tables.table_path(os.path.join(out_root, "loaded"), table))
        reports.append(
            stored.groupBy().agg(F.count("*").alias("rows_loaded")).select(F.lit(table).alias("target_table"), "rows_loaded")
        )
    report = reports[0]
    for r in reports[1:]:
        report = report.unionByName(r)
    loaded = routes.where(F.col("loaded")).select("target_table", "file_name")
    out = loaded.join(report, "target_table").join(quarantine, "target_table", "left")
    return out.select(
        "target_table",
        "file_name",
        F.col("rows_loaded").cast("bigint"),
        F.coalesce("lines_quarantined", F.lit(0)).cast("bigint").alias("lines_quarantined"),
    )


def load_all_files(lines: DataFrame, folder: str) -> None:
    """Replace the three raw tables in ``folder`` with the typed rows of every routed file.

    Lines that cannot become rows go to the table ``landing_quarantine``
    beside them.  Fails before writing anything when no file routes.
    """
    routes = landing.route_files(lines)
    if routes.where(F.col("target_table").isNotNull()).isEmpty():
        raise ValueError("no landing file routes to a raw table")
    parsed = sinks.write_table(landing.parsed_lines(lines, routes), os.path.join(folder, "landing_parsed"))
    sinks.write_table(landing.quarantined_lines(parsed), os.path.join(folder, "landing_quarantine"))
    for table in landing.TABLE_FIELDS:
        sinks.write_table(landing.typed_rows(parsed, table).drop("file_name", "line_no"), tables.table_path(folder, table))


def features_from_landing_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """From landing files to the model's input: load them all, rebuild the daily table, derive its features."""
    folder = sinks.job_dir(spark, source_dir, "all_landing_files")
    load_all_files(tables.landing(spark, source_dir), folder)
    return features.feature_matrix(panel.build_daily_table(spark, folder))


LOAD_LANDING_TABLES_SQL = f"""
WITH p AS ({landing._PARSED_SQL}),
r AS ({landing.ROUTE_LANDING_FILES_SQL})
SELECT r.target_table, r.file_name,
  count(*) FILTER (WHERE p.reason IS NULL)::BIGINT AS rows_loaded,
  count(*) FILTER (WHERE p.reason IS NOT NULL)::BIGINT AS lines_quarantined
FROM r LEFT JOIN p ON p.file_name = r.file_name
WHERE r.loaded GROUP BY r.target_table, r.file_name
"""
