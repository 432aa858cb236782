"""Prefix trie of conversations, with subtree totals by time-forward processing.

Nodes are sorted by reverse level order, so that every node comes after its
children.  A finished node sends its totals to its parent through a priority
queue, from which the parent takes them when its turn comes.  The trie is cut
into shards below the nodes that many conversations share; the shards' roots
then send their totals to those few nodes above them.
"""

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cashcast.llm.lookup import look_up
from cashcast.llm.workspace import Workspace

SHARD_MEMBERS = 1000  # conversations below which a subtree is never cut
UPPER_NODES = 100_000  # at most so many nodes lie above the shards
QUEUE_MESSAGES = 200_000  # waiting in memory; more spill
IDS_AT_ONCE = 10_000
ROOT = bytes(32)
_NODES = "shard binary, node binary, parent binary, conv_id long, depth long, n_convs long, words long, n_children long, n_leaves long, saved_tokens long"
_TOTALS = ("n_children", "n_leaves", "saved_tokens")


class SpillingQueue:
    """A priority queue of messages that writes sorted runs to the task's scratch disk when memory is full.

    The scratch files have no name and vanish with the task; a repeated task
    makes its own.
    """

    def __init__(self, in_memory: int = QUEUE_MESSAGES):
        self._in_memory = in_memory
        self._heap: list[tuple] = []
        self._runs: list[tuple] = []  # the next message of each run, and the rest of it

    def push(self, message: tuple) -> None:
        heapq.heappush(self._heap, message)
        if len(self._heap) > self._in_memory:
            file = tempfile.TemporaryFile()
            for m in sorted(self._heap):
                pickle.dump(m, file)
            file.seek(0)
            self._heap = []
            self._advance(len(self._runs), file)

    def _advance(self, number: int, file) -> None:
        try:
            heapq.heappush(self._runs, (pickle.load(file), number, file))
        except EOFError:
            file.close()

    def peek(self) -> tuple | None:
        spilled = self._runs[0][0] if self._runs else None
        if self._heap and (spilled is None or self._heap[0] <= spilled):
            return self._heap[0]
        return spilled

    def pop(self) -> tuple:
        message = self.peek()
        if self._heap and self._heap[0] is message:
            return heapq.heappop(self._heap)
        _, number, file = heapq.heappop(self._runs)
        self._advance(number, file)
        return message


def _follow_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Name the node of every turn by a digest over all turns up to it; rows come sorted by conversation and turn."""
    names = ["conv_id", "depth", "node", "parent", "words"]
    conv, depth, node = None, 0, ROOT
    for batch in batches:
        out = []
        for c, turn, words in zip(*(batch.column(k).to_pylist() for k in ("conv_id", "digest", "words"))):
            if c != conv:
                conv, depth, node = c, 0, ROOT
            parent, depth = node, depth + 1
            node = hashlib.sha256(parent + turn).digest()
            out.append((c, depth, node, parent, words))
        if out:
            types = (pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*out), types)], names)


def send_totals_up(nodes: Iterator[dict], queue: SpillingQueue) -> Iterator[dict]:
    """Add the totals of their subtrees to nodes sorted by shard, falling depth and name.

    Totals that nodes bring along come from shards below them.
    """
    shard = None
    for row in nodes:
        if row["shard"] != shard:
            shard = row["shard"]
            while queue.peek():  # what the last shard's root sent leaves the shard
                queue.pop()
        own = (-row["depth"], row["node"])
        children, leaves, saved = (row[c] for c in _TOTALS)
        while (message := queue.peek()) and message[:2] <= own:
            queue.pop()
            children, leaves, saved = children + 1, leaves + message[2], saved + message[3]
        row["n_children"], row["n_leaves"] = children, leaves if children else 1
        row["saved_tokens"] = saved + (row["n_convs"] - 1) * row["words"]
        if row["depth"]:
            queue.push((1 - row["depth"], row["parent"], row["n_leaves"], row["saved_tokens"]))
        yield row


def _time_forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = None

    def rows():
        nonlocal schema
        for batch in batches:
            schema = batch.schema
            yield from batch.to_pylist()

    out = []
    for row in send_totals_up(rows(), SpillingQueue()):
        out.append(row)
        if len(out) == 10_000:
            yield pa.RecordBatch.from_pylist(out, schema)
            out = []
    if out:
        yield pa.RecordBatch.from_pylist(out, schema)


def _subtree_totals(nodes: DataFrame) -> DataFrame:
    """Totals of all nodes, each shard in one task; a task takes the nodes in order and keeps none."""
    ordered = nodes.repartition("shard").sortWithinPartitions("shard", F.desc("depth"), "node")
    return ordered.mapInArrow(_time_forward, _NODES)


def _digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's comma-joined ids, which come in pieces sorted by node and place."""

    def finished(node, digest):
        return pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])

    node = digest = None
    for batch in batches:
        done = []
        for name, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
            if name == node:
                digest.update(b",")
            else:
                if digest:
                    done.append(finished(node, digest))
                node, digest = name, hashlib.sha256()
            digest.update(ids.encode())
        if done:
            yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
    if digest:
        yield finished(node, digest)


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_members: int = SHARD_MEMBERS) -> DataFrame:
    """Build the trie of all prefixes that conversations start with.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  Turns follow each other by ``turn``, null first, then by role and by
    a digest of the text; repeated rows are turns of their own.  A null role or
    text is empty.  ``conversations`` may name further ``conv_id``s: one without
    turns ends at the root.  Rows without a ``conv_id`` are left out.

    Returns one row per distinct sequence of first turns, the empty one (the root)
    included:  ``conv_id`` and ``depth``, the smallest conversation that starts
    with it and its length; ``parent_conv_id``, the ``conv_id`` of its parent;
    ``n_convs``, the conversations that start with it; ``n_children``;
    ``n_leaves``, the childless nodes of its subtree; ``saved_tokens``, the words
    that need no second encoding if each node of the subtree is encoded once; and
    ``ends_sha256``, a digest of the ids of the conversations that end here.
    Without conversations there are no rows.
    """
    work = Workspace(turns.sparkSession, "prefix-trie")
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    told = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"),
        F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)).alias("digest"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")).cast("long").alias("words"),
    )
    # A conversation is followed turn by turn in one task, which keeps nothing but the last node.
    paths = told.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "digest")
    paths = work.save(paths.mapInArrow(_follow_turns, "conv_id long, depth long, node binary, parent binary, words long"), "paths")

    last = paths.groupBy("conv_id").agg(F.max(F.struct("depth", "node")).alias("last")).select("conv_id", F.col("last.node").alias("node"))
    if conversations is not None:
        named = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(ROOT).alias("node"))
        last = last.withColumn("told", F.lit(1)).unionByName(named.withColumn("told", F.lit(0)))
        last = last.groupBy("conv_id").agg(F.max(F.struct("told", "node")).alias("last")).select("conv_id", F.col("last.node").alias("node"))
    ends = work.save(last, "ends")

    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        F.lit(ROOT).alias("node"), F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("words"), "conv_id", "n_convs"
    )
    nodes = paths.groupBy("node").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.first("words").alias("words"), F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")
    )
    nodes = work.save(nodes.unionByName(root), "nodes")

    # The nodes' conversations add up to the number of turns, so no more than UPPER_NODES reach the limit.
    size = nodes.where("depth > 0").agg(F.sum("n_convs")).first()[0] or 0
    limit = max(shard_members, size // UPPER_NODES)
    upper = work.save(nodes.where((F.col("n_convs") >= limit) | (F.col("depth") == 0)), "upper")
    above = F.broadcast(upper.select("node"))
    # Prefixes lose conversations as they grow: the first node of a path below the upper ones is the root of its shard.
    shards = paths.join(above, "node", "left_anti").groupBy("conv_id").agg(F.min(F.struct("depth", "node")).alias("top"))
    shards = shards.select("conv_id", F.col("top.node").alias("shard"))
    zero = {c: F.lit(0).cast("long") for c in _TOTALS}
    order = [c.split()[0] for c in _NODES.split(", ")]
    lower = nodes.join(above, "node", "left_anti").join(shards, "conv_id").withColumns(zero).select(order)
    lower = work.save(_subtree_totals(lower), "lower")

    sent = lower.where("node = shard").groupBy("parent").agg(F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    sent = sent.withColumnRenamed("parent", "node")
    joined = upper.join(sent, "node", "left").fillna(0, list(_TOTALS)).withColumn("shard", F.lit(ROOT)).select(order)
    whole = work.save(lower.unionByName(_subtree_totals(joined)), "whole")

    parents = whole.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("n"))
    result = look_up(whole.drop("shard", "words"), parents, "parent")
    # Ids of one node are joined in pieces of bounded size, which one task then reads in order.
    pieces = ends.groupBy("node", F.expr(f"conv_id div {IDS_AT_ONCE}").alias("place")).agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
    digests = pieces.repartition("node").sortWithinPartitions("node", "place").mapInArrow(_digest_ids, "node binary, ends_sha256 string")
    result = result.join(digests, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    )
    return work.finish(result)


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """Number the turns of each conversation from 1: by ``turn`` (null first), role and text; null texts and roles are empty."""
    filled = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    return filled.withColumn("turn", F.row_number().over(order))
