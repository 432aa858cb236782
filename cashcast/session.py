"""A SparkSession configured for the cashcast jobs."""

from pyspark.sql import SparkSession

# Settings the jobs are designed around: adaptive execution re-plans joins from
# measured sizes (broadcasting only small sides), splits skewed partitions of a
# hot machine or file, and merges small shuffle partitions; timestamps are UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(app_name: str = "cashcast", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or get a session with :data:`RECOMMENDED_CONF` plus ``conf``.

    ``spark.checkpoint.dir`` should name a folder every executor can reach;
    jobs keep their tables and checkpoints below it.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
