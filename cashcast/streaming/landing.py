"""Streaming ingest of the landing folder.

Each arriving landing file is routed by name and parsed exactly as the batch
ingest does, but its rows are *appended*: every routed file keeps its rows,
instead of one file per table replacing the table.  Outputs are partitioned
by file name and written with a dynamic partition overwrite, so a replayed
micro-batch rewrites its own files' partitions and a file is never counted
twice.  A landing Parquet file is expected to hold whole text files.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashcast.sources import landing, sinks
from cashcast.streaming.feeds import LANDING_SCHEMA, parquet_feed, run_available


def _write_by_file(df: DataFrame, path: str) -> None:
    sinks.overwrite_partitions(df, path, ["file_name"])


def landing_ingest_stream(spark: SparkSession, feed_path: str, state_dir: str, max_files: int | None = None) -> DataFrame:
    """Append routed landing files to the raw tables as they arrive; return the
    per-file ingest log (target table, rows appended, lines quarantined)."""
    log_path = os.path.join(state_dir, "ingest_log")

    def handle(micro: DataFrame, epoch_id: int) -> None:
        routes = landing.route_files(micro).where(F.col("target_table").isNotNull())
        parsed = landing.parsed_lines(micro, routes)
        sinks.shared_root(spark)
        parsed = parsed.checkpoint(eager=True)
        counts = []
        for table in landing.TABLE_FIELDS:
            rows = landing.typed_rows(parsed, table)
            _write_by_file(rows, os.path.join(state_dir, "tables", table))
            counts.append(rows.groupBy("file_name").agg(F.count("*").alias("rows_appended")))
        appended = counts[0]
        for c in counts[1:]:
            appended = appended.unionByName(c)
        bad = landing.quarantined_lines(parsed)
        _write_by_file(bad, os.path.join(state_dir, "quarantine"))
        bad_counts = bad.groupBy("file_name").agg(F.count("*").alias("lines_quarantined"))
        log = (
            routes.select("file_name", "target_table")
            .join(appended, "file_name", "left")
            .join(bad_counts, "file_name", "left")
            .select(
                "target_table",
                F.coalesce("rows_appended", F.lit(0)).cast("bigint").alias("rows_appended"),
                F.coalesce("lines_quarantined", F.lit(0)).cast("bigint").alias("lines_quarantined"),
                "file_name",
            )
        )
        _write_by_file(log, log_path)

    run_available(parquet_feed(spark, feed_path, LANDING_SCHEMA, max_files), handle, os.path.join(state_dir, "checkpoint"))
    if not sinks.table_exists(spark, log_path):
        return spark.createDataFrame([], "file_name string, target_table string, rows_appended bigint, lines_quarantined bigint")
    return spark.read.parquet(log_path).select("file_name", "target_table", "rows_appended", "lines_quarantined")


STREAMING_LANDING_INGEST_SQL = f"""
WITH p AS ({landing._PARSED_SQL}),
r AS ({landing.ROUTE_LANDING_FILES_SQL})
SELECT r.file_name, r.target_table,
  count(p.file_name) FILTER (WHERE p.reason IS NULL)::BIGINT AS rows_appended,
  count(p.file_name) FILTER (WHERE p.reason IS NOT NULL)::BIGINT AS lines_quarantined
FROM r LEFT JOIN p ON p.file_name = r.file_name
WHERE r.target_table IS NOT NULL GROUP BY r.file_name, r.target_table
"""
