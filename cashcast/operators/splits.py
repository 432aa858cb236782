"""Train/test splits of the feature matrices.

``positional_split`` is the published workflow's split: rows in (atm_id text,
date) order, the first 80% train.  Row positions over the whole table are a
prefix sum; it is computed without a global single-partition window: rows
are counted per atm_id, the per-id counts are range-partitioned and summed
within each partition, and only one subtotal per partition is combined.

``chronological_split`` is the forecasting split: whole dates, the test days
strictly after the training days.  Its running count runs over one row per
date, which the calendar bounds.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cashcast.operators.features import FEATURE_MATRIX_SQL
from cashcast.sources import sinks

TRAIN_FRACTION = 0.8


def exclusive_prefix_sums(df: DataFrame, order: list, sums: dict[str, str], partitions: int | None = None) -> DataFrame:
    """Add sums over all rows that precede each row; ``sums`` names the new column and the one it adds up.

    ``order`` must be a total order over ``df``.  Rows are range-partitioned by
    it, and stored so that the partitions stay as they are.  Each partition has
    running sums of its own; the partition totals, one row for each, become
    offsets that are broadcast back.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    local = sinks.stored_once(df.repartitionByRange(n_parts, *order).withColumn("__part", F.spark_partition_id()))
    totals = local.groupBy("__part").agg(*[F.sum(c).alias(f"__{out}") for out, c in sums.items()])
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("__part", *[F.coalesce(F.sum(f"__{out}").over(before), F.lit(0)).alias(f"__{out}") for out in sums])
    inside = Window.partitionBy("__part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    running = {out: F.coalesce(F.sum(c).over(inside), F.lit(0)) for out, c in sums.items()}
    joined = local.withColumns(running).join(F.broadcast(offsets), "__part")
    return joined.select(*df.columns, *[(F.col(out) + F.col(f"__{out}")).alias(out) for out in sums])


def exclusive_prefix_sum(df: DataFrame, order: list, value: str, out: str, partitions: int | None = None) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all rows that precede each row."""
    return exclusive_prefix_sums(df, order, {out: value}, partitions)


def positional_split(fm: DataFrame, fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Add ``split``: 'train' for the first floor(fraction * n) rows in
    (atm_id, transaction_date) order with nulls last, 'test' for the rest."""
    fm = sinks.stored_once(fm)  # counted first and numbered then, but built once
    id_order = [F.col("atm_id").asc_nulls_last()]
    per_id = fm.groupBy("atm_id").agg(F.count("*").alias("n_rows"))
    offsets = exclusive_prefix_sum(per_id, id_order, "n_rows", "id_offset")
    total = offsets.agg(F.sum("n_rows").alias("n_total"))
    offsets = offsets.select(F.col("atm_id").alias("__id"), "id_offset").crossJoin(F.broadcast(total))
    w = Window.partitionBy("atm_id").orderBy(F.col("transaction_date").asc_nulls_last())
    pos = fm.withColumn("__pos", F.row_number().over(w))
    pos = pos.join(offsets, pos["atm_id"].eqNullSafe(offsets["__id"]))
    cut = F.floor(F.col("n_total") * F.lit(fraction))
    split = F.when(F.col("id_offset") + F.col("__pos") <= cut, F.lit("train")).otherwise(F.lit("test"))
    return pos.select(*fm.columns, split.alias("split"))


POSITIONAL_SPLIT_SQL = f"""
SELECT transaction_date, atm_id,
  CASE WHEN row_number() OVER (ORDER BY atm_id ASC NULLS LAST, transaction_date ASC NULLS LAST)
    <= floor(0.8 * count(*) OVER ()) THEN 'train' ELSE 'test' END AS split
FROM ({FEATURE_MATRIX_SQL})
"""


def chronological_cutoff(df: DataFrame, date_col: str, fraction: float = TRAIN_FRACTION) -> DataFrame:
    """One-row frame with ``cutoff``: last date whose running row count is at
    most floor(fraction * n).  Evaluating it fails when no date qualifies."""
    per_date = df.where(F.col(date_col).isNotNull()).groupBy(F.col(date_col).alias("d")).agg(F.count("*").alias("c"))
    w = Window.orderBy("d").rowsBetween(Window.unboundedPreceding, 0)
    run = per_date.withColumn("run", F.sum("c").over(w)).withColumn("n", F.sum("c").over(Window.partitionBy()))
    cut = run.agg(F.max(F.when(F.col("run") <= F.floor(F.col("n") * F.lit(fraction)), F.col("d"))).alias("c"))
    return cut.select(
        F.when(
            F.col("c").isNull(),
            F.raise_error(F.lit("chronological split: no date fits in the training share")),
        )
        .otherwise(F.col("c"))
        .cast("date")
        .alias("cutoff")
    )


def chronological_split(df: DataFrame, date_col: str, fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Add ``split`` and ``cutoff``: 'train' on or before the cutoff date, else 'test'.

    Rows with a null date are left out.
    """
    cut = chronological_cutoff(df, date_col, fraction)
    out = df.where(F.col(date_col).isNotNull()).crossJoin(F.broadcast(cut))
    return out.withColumn(
        "split", F.when(F.col(date_col) <= F.col("cutoff"), F.lit("train")).otherwise(F.lit("test"))
    )


CHRONOLOGICAL_SPLIT_SQL = f"""
WITH f AS (SELECT transaction_date, atm_id FROM ({FEATURE_MATRIX_SQL}) WHERE transaction_date IS NOT NULL),
c AS (SELECT transaction_date AS d, count(*) AS c FROM f GROUP BY 1),
r AS (SELECT d, sum(c) OVER (ORDER BY d) AS run, sum(c) OVER () AS n FROM c),
cut AS (SELECT max(d) AS cutoff FROM r WHERE run <= floor(0.8 * n))
SELECT transaction_date, atm_id, CASE WHEN transaction_date <= cutoff THEN 'train' ELSE 'test' END AS split,
  cutoff
FROM f, cut
"""
