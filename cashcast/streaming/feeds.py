"""Streaming sources for the raw tables."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TRANSACTION_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("atm_id", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("number_of_trxs", T.LongType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)
LANDING_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


def stream_path(path: str) -> str:
    """A path the file stream source accepts for a folder or a single file.

    The source pins a non-glob path as its partition base, which must be a
    folder; a one-character glob class matches the same file without that.
    """
    path = path.rstrip("/")
    if os.path.isdir(path):
        return path
    head, tail = os.path.split(path)
    return os.path.join(head, tail[:-1] + "[" + tail[-1] + "]")


def parquet_feed(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    # Feed folders may hold sub-folders of files (one per drop).
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_path(path))


def run_available(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything that has arrived, one micro-batch at a time, then stop."""
    q = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    ).start()
    q.awaitTermination()
