import os

from cashcast.sources import sinks
from helpers import d

SCHEMA = "k bigint, month date, v string"


def _read(spark, path):
    return sorted(tuple(r) for r in spark.read.schema(SCHEMA).parquet(path).select("k", "month", "v").collect())


def test_replace_keys_updates_inserts_and_deletes(spark, workdir):
    path = os.path.join(workdir, "t")
    jan, feb, mar = d("2024-01-01"), d("2024-02-01"), d("2024-03-01")
    base = spark.createDataFrame([(1, jan, "a"), (2, jan, "b"), (3, feb, "c"), (4, None, "n"), (5, mar, "m")], SCHEMA)
    sinks.replace_keys(path, base.select("k", "month"), base, ["k"], "month")
    assert len(_read(spark, path)) == 5
    # Update key 1, delete key 3 (February becomes empty), insert key 6 in the null partition,
    # leave March untouched.
    new = spark.createDataFrame([(1, jan, "a2"), (6, None, "n2")], SCHEMA)
    touched = spark.createDataFrame([(1, jan), (3, feb), (6, None)], "k bigint, month date")
    sinks.replace_keys(path, touched, new, ["k"], "month")
    assert _read(spark, path) == [(1, jan, "a2"), (2, jan, "b"), (4, None, "n"), (5, mar, "m"), (6, None, "n2")]
    # No staging folders are left behind.
    assert [f for f in os.listdir(workdir) if "_staging_" in f] == []


def test_merge_partitions_upserts(spark, workdir):
    path = os.path.join(workdir, "f")
    jan = d("2024-01-01")
    first = spark.createDataFrame([(1, jan, "x"), (2, jan, "y")], SCHEMA)
    sinks.merge_partitions(first, path, ["k", "month"], "month")
    second = spark.createDataFrame([(2, jan, "y2"), (3, jan, "z")], SCHEMA)
    out = sorted(tuple(r) for r in sinks.merge_partitions(second, path, ["k", "month"], "month").select("k", "month", "v").collect())
    assert out == [(1, jan, "x"), (2, jan, "y2"), (3, jan, "z")]
