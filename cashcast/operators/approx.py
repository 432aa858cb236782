"""Approximate aggregates for scale: quantile sketches and distinct counts.

Each keeps a bounded sketch per group and merges sketches map-side, so memory
does not grow with the rows of a group -- the exact counterparts keep every
distinct value of a group together.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashcast.functions import machine_number

# Sketch accuracy for quantiles: rank error at most 1/ACCURACY of the values.
QUANTILE_ACCURACY = 10000
# Size of the distinct-count sketch (log2 of its buckets): relative standard
# error about 0.8%, and exact counts while a group is small (the sketch keeps
# a list of hashes until it grows past that).
DISTINCT_LG_K = 14


def approx_median(df: DataFrame, col: str) -> DataFrame:
    """Exact count and approximate median (rank error 0.01%) of a column."""
    return df.agg(
        F.count(col).alias("n_values"),
        F.percentile_approx(col, 0.5, QUANTILE_ACCURACY).alias("approx_median"),
    )


def approx_quantiles_by(df: DataFrame, key: str, col: str, qs=(0.5, 0.9, 0.99)) -> DataFrame:
    """Per key: exact count and approximate quantiles of the non-null values."""
    d = df.where(F.col(col).isNotNull())
    out = d.groupBy(key).agg(
        F.count(col).alias("n_values"),
        F.percentile_approx(col, list(qs), QUANTILE_ACCURACY).alias("q"),
    )
    names = ["p" + str(int(round(q * 100))) for q in qs]
    return out.select(key, "n_values", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def approx_active_machines(tx: DataFrame) -> DataFrame:
    """Per date: exact row count and approximate distinct machine numbers."""
    t = tx.withColumn("atm_number", machine_number("atm_id")).where(
        F.col("date").isNotNull() & F.col("atm_number").isNotNull()
    )
    out = t.groupBy("date").agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg("atm_number", DISTINCT_LG_K).alias("sketch"),
    )
    return out.select("date", "row_count", F.hll_sketch_estimate("sketch").cast("bigint").alias("active_machines"))
