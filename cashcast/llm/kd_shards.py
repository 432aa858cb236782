"""Shards of documents with near-equal bytes and similar metadata, by a k-d tree.

Each node of the tree is split at the median of its bytes along the metadata
dimension that spreads widest in it, until the leaves are as small as asked
for.  All nodes of a level are split together, from sums over value ranges.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cashcast.llm.lookup import look_up
from cashcast.llm.workspace import Workspace

RANGES = 4096  # value ranges per dimension and node
TEXT_RANGES = 1 << 16
LIGHT = 0.01  # texts of less than this share of a node are not divided between its halves
SLOT_ROWS = 4096


def _cut(rows: DataFrame, key: str, goal: Column, carry: list[str]) -> DataFrame:
    """Per node, the value of ``key`` in which the running sum of bytes passes ``goal``, and the sum before it."""
    sums = rows.groupBy("node", key, *carry).agg(F.sum("size").alias("w"), F.count("*").alias("n"))
    running = F.sum("w").over(Window.partitionBy("node").orderBy(key))
    sums = sums.withColumn("upto", running).where(F.col("upto") >= goal)
    first = sums.groupBy("node").agg(F.min(F.struct(key, "upto", "w", "n", *carry)).alias("c"))
    return first.select("node", f"c.{key}", (F.col("c.upto") - F.col("c.w")).alias("before"), "c.w", "c.n", *[f"c.{c}" for c in carry])


def _split(rows: DataFrame, dimensions: list[str], work: Workspace) -> DataFrame:
    """Halve every node of ``rows``."""
    spread = [F.struct((F.max(d) - F.min(d)).alias("spread"), F.lit(-i).alias("i")) for i, d in enumerate(dimensions)]
    nodes = rows.groupBy("node").agg(F.greatest(*spread).alias("w") if len(spread) > 1 else spread[0].alias("w"), (F.sum("size") / 2).alias("half"))
    nodes = nodes.select("node", (-F.col("w.i")).alias("dimension"), "half")
    value = F.get(F.array(*dimensions), F.col("dimension"))
    rows = rows.join(nodes, "node").withColumn("range", F.floor(value * (RANGES - 1)).cast("int"))
    ranges = _cut(rows, "range", F.col("half"), ["half"]).select("node", F.col("range").alias("cut_range"), F.col("before").alias("below"))
    rows = rows.join(ranges, "node")
    # Within the range that holds the median, texts are in the order of their checksums.
    rows = rows.withColumn("text_range", F.floor(F.col("text_crc32") / (2**32 // TEXT_RANGES)).cast("int"))
    rest = rows.where("range = cut_range").withColumn("goal", F.col("half") - F.col("below"))
    texts = _cut(rest, "text_range", F.col("goal"), ["goal", "half"])
    missing = (F.col("goal") - F.col("before")) / F.col("w")
    whole = (F.col("n") == 1) | (F.col("w") < LIGHT * 2 * F.col("half"))
    # A text with very many copies is the only one to be divided, by the hash of the id.
    part = F.when(whole, F.round(missing)).otherwise(missing)
    texts = texts.select("node", F.col("text_range").alias("cut_text"), part.alias("part"))
    at = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    right = F.when(F.col("range") != F.col("cut_range"), F.col("range") > F.col("cut_range")).when(
        F.col("text_range") != F.col("cut_text"), F.col("text_range") > F.col("cut_text")
    ).otherwise(at >= F.col("part"))
    halves = rows.join(texts, "node").withColumn("node", F.col("node") * 2 + right.cast("int"))
    return work.save(halves.select("doc_id", "size", "text_crc32", *dimensions, "node"), "nodes")


def kd_shards(docs: DataFrame, dimensions: dict[str, Column], target_bytes: int | None = None, shards: int | None = None) -> DataFrame:
    """Put every row of ``docs(doc_id, text)`` into a shard.

    ``dimensions`` names numeric expressions over ``docs``; nulls count as the
    least value.  The tree stops where leaves hold at most ``target_bytes`` on
    average, or at ``shards`` leaves, a power of two.  A row's size is its text's UTF-8
    bytes plus one; null texts have none.  Equal texts share a shard, whatever their
    metadata, unless their copies outweigh the balance; the least value that one of
    them has in a dimension stands for all.

    Returns ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``, a
    number without gaps in each shard.  No rows give no shards.
    """
    work = Workspace(docs.sparkSession, "kd-shards")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    names = [f"dimension_{i}" for i in range(len(dimensions))]
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        *(d.cast("double").alias(name) for name, d in zip(names, dimensions.values())),
    )
    rows = work.save(rows, "rows")
    if names:  # equal texts count as equal in every dimension, so that splits keep them together
        texts = rows.groupBy("text_crc32").agg(*[F.min(name).alias(name) for name in names], F.count("*").alias("n"))
        rows = work.save(look_up(rows.drop(*names), texts, "text_crc32"), "alike")
    ends = rows.agg(F.sum("size"), F.count("*"), *(f(n) for n in names for f in (F.min, F.max))).first()
    total, count = ends[0] or 0, ends[1]
    for i, name in enumerate(names):
        low, high = ends[2 + 2 * i], ends[3 + 2 * i]
        unit = (F.col(name) - F.lit(low)) / F.lit(high - low) if count and low is not None and high > low else F.lit(0.0)
        rows = rows.withColumn(name, F.coalesce(unit, F.lit(0.0)))
    leaves = shards or max(1, math.ceil(total / target_bytes))
    rows = rows.withColumn("node", F.lit(0).cast("long"))
    for _ in range(math.ceil(math.log2(leaves))):
        rows = _split(rows, names, work)
    # Slots are numbered in parts of bounded size, each after the rows of the parts before it.
    parts = max(1, count // SLOT_ROWS)
    rows = rows.withColumn("part", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(parts)))
    sizes = rows.groupBy("node", "part").agg(F.count("*").alias("n"))
    before = sizes.withColumn("before", F.sum("n").over(Window.partitionBy("node").orderBy("part")) - F.col("n")).drop("n")
    own = F.row_number().over(Window.partitionBy("node", "part").orderBy("doc_id", "text_crc32")) - 1
    out = rows.withColumn("own", own).join(before, ["node", "part"])
    return work.finish(out.select("doc_id", "size", "text_crc32", F.col("node").cast("int").alias("shard"), (F.col("before") + F.col("own")).alias("slot")))


def document_shards(spark: SparkSession, source_dir: str, shards: int = 8) -> DataFrame:
    """The ``documents`` table in shards of near-equal bytes, by language and length."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    dimensions = {
        "language": F.pmod(F.xxhash64("lang"), F.lit(1024)),
        "length": F.log2(F.octet_length(F.coalesce("text", F.lit(""))) + 1),
    }
    out = kd_shards(docs, dimensions, shards=shards)
    return out.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
