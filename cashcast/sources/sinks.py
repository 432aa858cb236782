"""Result tables and the shared folder they live in.

Jobs write their tables below the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), in a sub-folder per source folder, so reruns over
the same inputs replace the same tables.  Writing a table also cuts the
lineage of long plans: later steps read the written files instead of
recomputing the plan.
"""

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_root(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without the setting gets a fresh folder of its
    own; a cluster session must name a shared folder.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cashcast-"))
        return sc.getCheckpointDir()
    raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")


def _strip_scheme(path: str) -> str:
    return path[len("file:") :] if path.startswith("file:") else path


def job_dir(spark: SparkSession, source_dir: str, *parts: str) -> str:
    """Folder for the tables a job derives from one source folder."""
    src = os.path.abspath(source_dir)
    tag = os.path.basename(src.rstrip("/")) + "-" + hashlib.sha1(src.encode()).hexdigest()[:10]
    return os.path.join(_strip_scheme(shared_root(spark)), "cashcast", tag, *parts)


def write_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    order_by: list | None = None,
) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the stored table.

    ``order_by`` stores rows range-partitioned and sorted, so file order follows
    the key.  The returned DataFrame reads the written files, keeping the
    column order of ``df``.
    """
    out = df.orderBy(*order_by) if order_by else df
    # A full replacement: stale partitions must go even when the session
    # defaults to dynamic partition overwrites.
    writer = out.write.mode("overwrite").option("partitionOverwriteMode", "static").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions of ``path`` that ``df`` holds rows for."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .format("parquet")
        .save(path)
    )


def read_stored(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a stored table with the schema and column order of ``like``."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def stored_once(df: DataFrame) -> DataFrame:
    """Store rows in the checkpoint folder, for plans that read them more than once."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def table_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def finished_tables(spark: SparkSession, path: str) -> list[str]:
    """Names of the tables below ``path`` that were written to their end."""
    p, fs = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(p)]
    return sorted(name for name in names if table_exists(spark, f"{path}/{name}/_SUCCESS"))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this process created earlier in the same run."""
    p, fs = _hadoop_path(spark, path)
    fs.delete(p, True)


def replace_keys(
    path: str, touched: DataFrame, rows: DataFrame, keys: list[str], partition_by: str
) -> None:
    """Replace every stored row whose key is in ``touched`` by ``rows``.

    ``touched`` carries the keys and their partition value; ``rows`` holds
    the new rows of those keys (a touched key without a new row is deleted).
    Only partitions holding a touched key are read and rewritten: their
    untouched rows are copied, staged (a table cannot be overwritten while
    it is read) and swapped in with a dynamic partition overwrite.  A
    partition left without rows is overwritten empty.  Other partitions are
    not touched.
    """
    spark = rows.sparkSession
    if not table_exists(spark, path):
        rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(partition_by).parquet(path)
        return
    existing = read_stored(spark, path, rows)
    parts = touched.select(F.col(partition_by).alias("__part")).distinct()
    # Null is a partition value of its own (rows without a date); the filter keeps it.
    in_parts = existing.where(partition_filter(touched, partition_by))
    kept = in_parts.join(touched.select(*keys).distinct(), keys, "left_anti")
    staging = path.rstrip("/") + "._staging_" + uuid.uuid4().hex
    kept.unionByName(rows).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(partition_by).parquet(staging)
    staged = read_stored(spark, staging, rows)
    overwrite_partitions(staged, path, [partition_by])
    present = staged.select(F.col(partition_by).alias("__have")).distinct()
    emptied = parts.join(present, parts["__part"].eqNullSafe(present["__have"]), "left_anti").collect()
    for r in emptied:
        value = r["__part"]
        folder = os.path.join(path, f"{partition_by}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}")
        if table_exists(spark, folder):
            rows.limit(0).drop(partition_by).write.mode("overwrite").parquet(folder)
    remove_own_folder(spark, staging)


def merge_partitions(updates: DataFrame, path: str, keys: list[str], partition_by: str) -> DataFrame:
    """Upsert ``updates`` into a partitioned table by ``keys``."""
    replace_keys(path, updates.select(*keys, partition_by), updates, keys, partition_by)
    return read_stored(updates.sparkSession, path, updates)


def run_id() -> str:
    """A fresh folder name for one run of a job that keeps state between steps."""
    return "run-" + uuid.uuid4().hex[:12]


def partition_filter(values: DataFrame, partition_by: str) -> F.Column:
    """A static filter on the partition values present in ``values``.

    The distinct values (months, buckets -- a short list) are collected so
    the scan prunes partitions when the plan is built, instead of reading
    every partition and filtering after a join.
    """
    found = [r[0] for r in values.select(partition_by).distinct().collect()]
    present = [v for v in found if v is not None]
    cond = F.col(partition_by).isin(present) if present else F.lit(False)
    if len(present) < len(found):
        cond = cond | F.col(partition_by).isNull()
    return cond
