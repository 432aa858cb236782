"""Near-duplicate documents by a chosen-path set similarity join.

Documents are sets of word shingles.  In each of several independent trees a
node picks a few of its documents' minwise tokens, and documents that agree on
a token go down the same branch; similar documents stay together far longer
than others.  Nodes with little left to compare are compared exhaustively, and
every link is confirmed on the full shingle sets.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashcast.llm.components import unite_components
from cashcast.llm.word_arrays import SET_BITS, mix, shingle_keys, text_blocks
from cashcast.llm.workspace import Workspace

TOKENS = 64  # minwise tokens of each document that nodes choose from
SKETCH = 256  # bytes, one per minwise token, by which similarity is estimated
TREES = 4
BRANCHES = 2  # a pair of similarity 0.8 shares a path at any depth with probability 0.94 per tree
MAX_DEPTH = 8
SMALL = 256  # a node is compared when at most so many documents lie outside its main component
BLOCK = 1024  # documents of a node compared in one task
SKETCH_MARGIN = 0.1  # four standard deviations of the estimate at a similarity of 0.8

_FACTORS = mix(np.arange(1, SKETCH + 1, dtype=np.uint64)) | np.uint64(1)
_SIGNATURES = "doc_id long, n_shingles long, set_a long, set_b long, tokens array<int>, sketch binary"


def _signatures(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            for row, offsets, data in text_blocks(batch.column("text")):
                n = len(offsets) - 1
                keys = shingle_keys(offsets, data, words)
                sizes = np.bincount((keys >> np.uint64(SET_BITS)).astype(np.int64), minlength=n)
                full = np.flatnonzero(sizes)
                tokens, sketch = np.zeros((n, TOKENS), np.int32), np.zeros((n, SKETCH), np.uint8)
                sums = np.zeros((2, n), np.uint64)
                if len(full):
                    at = (np.cumsum(sizes) - sizes)[full]
                    keys = mix(keys & np.uint64((1 << SET_BITS) - 1))
                    for i, factor in enumerate(_FACTORS):
                        least = np.minimum.reduceat(keys * factor, at)
                        sketch[full, i] = (least >> np.uint64(20)).astype(np.uint8)
                        if i < TOKENS:
                            tokens[full, i] = (least >> np.uint64(32)).astype(np.uint32).view(np.int32)
                    sums[0, full] = np.add.reduceat(keys, at)
                    sums[1, full] = np.add.reduceat(mix(keys), at)
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.slice(row, n),
                        pa.array(sizes.astype(np.int64)),
                        pa.array(sums[0].view(np.int64)),
                        pa.array(sums[1].view(np.int64)),
                        pa.ListArray.from_arrays(np.arange(0, n * TOKENS + 1, TOKENS, dtype=np.int32), tokens.ravel()),
                        pa.array(list(map(bytes, sketch)), pa.binary()),
                    ],
                    ["doc_id", "n_shingles", "set_a", "set_b", "tokens", "sketch"],
                )

    return run


def _whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Batches of rows sorted by ``key``, recut so that no group is divided."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        keys = table.column(key).to_numpy()
        if not len(keys):
            continue
        cut = int(np.flatnonzero(keys != keys[-1])[-1]) + 1 if keys[0] != keys[-1] else 0
        if cut:
            yield table.slice(0, cut).combine_chunks()
        rest = table.slice(cut)
    if rest is not None and rest.num_rows:
        yield rest.combine_chunks()


def _similar_pairs(threshold: float):
    """Compare the probes of each cell with all its rows; rows come sorted by cell, probes first.

    Yields likely pairs, and the documents of each cell that have a partner in
    it (``b`` is null) with their component, which are never more than the rows of the cell.
    """
    floor = max(0.0, threshold - SKETCH_MARGIN) * SKETCH
    names = ["cell", "a", "b", "agree", "part"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, "cell"):
            cell, probe, doc, part, size = (
                table.column(c).to_numpy() for c in ("cell", "probe", "doc_id", "component", "n_shingles")
            )
            sketch = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(-1, SKETCH)
            opens = np.flatnonzero(np.concatenate(([True], cell[1:] != cell[:-1])))
            group = np.repeat(np.arange(len(opens)), np.diff(np.append(opens, len(cell))))
            probes = np.add.reduceat(probe.astype(np.int64), opens)[group]
            row = 0
            met = np.zeros(len(cell), bool)
            best, partner = np.full(len(cell), -1, np.int32), np.zeros(len(cell), np.int64)
            done = np.cumsum(probes)
            while row < len(cell):
                base = done[row - 1] if row else 0
                stop = max(row + 1, int(np.searchsorted(done, base + 50_000, "right")))
                n = probes[row:stop]
                right = np.repeat(np.arange(row, stop), n)
                left = np.arange(len(right)) - np.repeat(np.cumsum(n) - n, n) + opens[group[right]]
                # Two probes meet twice; one order is enough.
                ok = (part[left] != part[right]) & ((doc[left] < doc[right]) | ~probe[right])
                ok &= np.minimum(size[left], size[right]) >= threshold * np.maximum(size[left], size[right])
                left, right = left[ok], right[ok]
                agree = (sketch[left] == sketch[right]).sum(1, dtype=np.int32)
                ok = agree >= floor
                left, right, agree = left[ok], right[ok], agree[ok]
                met[left] = met[right] = True
                # Each row keeps its likeliest partner alone, so a large group gives no more pairs than it has rows.
                left, right, agree = np.append(left, right), np.append(right, left), np.append(agree, agree)
                order = np.lexsort((-agree, left))
                order = order[np.concatenate((np.ones(min(1, len(order)), bool), left[order][1:] != left[order][:-1]))]
                order = order[agree[order] > best[left[order]]]
                best[left[order]], partner[left[order]] = agree[order], right[order]
                row = stop
            left = np.flatnonzero(best >= 0)
            right = partner[left]
            a, b = np.maximum(doc[left], doc[right]), np.minimum(doc[left], doc[right])
            yield pa.RecordBatch.from_arrays([*[pa.array(c) for c in (cell[left], a, b, best[left])], pa.nulls(len(left), pa.int64())], names)
            met = np.flatnonzero(met)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(cell[met]), pa.array(doc[met]), pa.nulls(len(met), pa.int64()),
                    pa.array(np.zeros(len(met), np.int32)), pa.array(part[met]),
                ],
                names,
            )

    return run


def _confirmed(words: int, percent: int):
    """Components of the pairs whose full shingle sets reach the similarity."""

    def keys(column: pa.Array) -> np.ndarray:
        _, offsets, data = next(text_blocks(column, 1 << 62))
        return shingle_keys(offsets, data, words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 128):
                part = batch.slice(at, 128)
                a, b = keys(part.column("text_a")), keys(part.column("text_b"))
                high = np.uint64(SET_BITS)
                n = part.num_rows
                shared = np.intersect1d(a, b, assume_unique=True)
                shared, a, b = (np.bincount((x >> high).astype(np.int64), minlength=n) for x in (shared, a, b))
                yield part.select(["part_a", "part_b"]).filter(pa.array(100 * shared >= percent * (a + b - shared)))

    return run


def _links_in_cells(words: int, percent: int):
    """Confirmed links between the components of each cell."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, "cell"):
            cells = table.column("cell").to_numpy()
            bounds = np.flatnonzero(np.concatenate(([True], cells[1:] != cells[:-1], [True])))
            links = set()
            for start, end in zip(bounds, bounds[1:]):
                part = table.slice(start, end - start)
                doc, component = part.column("doc_id").to_numpy(), part.column("component").to_numpy()
                _, offsets, data = next(text_blocks(part.column("text"), 1 << 62))
                keys = shingle_keys(offsets, data, words)
                row = (keys >> np.uint64(SET_BITS)).astype(np.int64)
                keys &= np.uint64((1 << SET_BITS) - 1)
                size = np.bincount(row, minlength=len(doc))
                names, own, members = np.unique(component, return_inverse=True, return_counts=True)
                outside = own != members.argmax()
                mine = outside[row]
                order = np.argsort(keys[mine], kind="stable")
                known, owner = keys[mine][order], row[mine][order]
                low, high = np.searchsorted(known, keys), np.searchsorted(known, keys, "right")
                ends = np.searchsorted(row, np.arange(len(doc) + 1))
                for i in range(len(doc)):
                    a, b = low[ends[i] : ends[i + 1]], high[ends[i] : ends[i + 1]]
                    n = b - a
                    shared = np.bincount(owner[np.arange(n.sum()) + np.repeat(a - (np.cumsum(n) - n), n)], minlength=len(doc))
                    similar = (shared > 0) & (own != own[i]) & (100 * shared >= percent * (size + size[i] - shared))
                    links.update((int(component[i]), int(other)) for other in np.unique(component[similar]))
            columns = zip(*links) if links else [[]] * 2
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["a", "b"])

    return run


def _links_of_rest(cells: DataFrame, components: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """All links that are left between the components of each cell.

    ``cells`` name the component, ``part``, that each document was in before
    components were united.  Such a part moves as a whole, so new names are looked
    up once for each part of a cell, and documents of united cells are left out.
    """
    parts = cells.select("cell", "part").distinct().join(components.withColumnRenamed("id", "part"), "part", "left")
    parts = parts.select("cell", "part", F.coalesce("component", "part").alias("component"))
    mixed = parts.groupBy("cell").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    cells = cells.join(parts.join(mixed.select("cell"), "cell"), ["cell", "part"])
    cells = cells.join(texts, "doc_id").select("cell", "doc_id", "component", "text")
    return cells.repartition("cell").sortWithinPartitions("cell", "doc_id").mapInArrow(_links_in_cells(words, percent), "a long, b long")


def _links(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between components, from the ``pairs(a, b)`` whose full texts are similar."""
    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return (
        pairs.join(left, "a").join(right, "b").select("part_a", "part_b", "text_a", "text_b")
        .mapInArrow(_confirmed(words, percent), "part_a long, part_b long")
        .toDF("a", "b")
    )


def _branch(rows: DataFrame, branches: int) -> DataFrame:
    """Send each document of a node down the branches of the tokens that the node picks."""
    nodes = []
    for j in range(branches):
        pick = F.pmod(F.xxhash64("node", F.lit(j)), F.lit(TOKENS)).cast("int")
        nodes.append(F.xxhash64("node", F.lit(j), F.get("tokens", pick)))
    return rows.select("doc_id", "component", F.explode(F.array_distinct(F.array(*nodes))).alias("node"))


def _cells(live: DataFrame, sets: DataFrame) -> DataFrame:
    """Deal the rows of nodes over cells of bounded size, each with all probes it is to meet."""
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    probe_blocks = F.ceil(F.col("n_probes") / BLOCK).cast("int")
    own = F.xxhash64("doc_id")
    targets = live.select(
        "node", "doc_id", "component", F.pmod(own, blocks).cast("int").alias("t"),
        F.explode(F.sequence(F.lit(0), probe_blocks - 1)).alias("p"), F.lit(False).alias("probe"),
    )
    probes = live.where("probe").select(
        "node", "doc_id", "component", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("t"),
        F.pmod(own, probe_blocks).cast("int").alias("p"), F.lit(True).alias("probe"),
    )
    return (
        targets.unionByName(probes)
        .select(F.xxhash64("node", "t", "p").alias("cell"), "probe", "doc_id", "component")
        .join(sets.select("doc_id", "n_shingles", "sketch"), "doc_id")
        .repartition("cell")
        .sortWithinPartitions("cell", F.desc("probe"))
    )


def _walk(sets: DataFrame, components: DataFrame, scout: bool, seed: int, threshold: float, work: Workspace) -> DataFrame:
    """Candidate pairs between different components, and the cells they met in, from all trees at once.

    A scouting walk takes one branch at each node and compares large nodes
    only with one member of theirs; it ties most of a large group together
    cheaply, so that the full walk finds little left to compare in it.
    """
    trees = F.transform(F.sequence(F.lit(1), F.lit(TREES)), lambda t: F.xxhash64(t, F.lit(seed)))
    with_parts = sets.join(components, sets["doc_id"] == components["id"], "left").select(
        "doc_id", "tokens", F.coalesce("component", "doc_id").alias("component")
    )
    live = with_parts.select("doc_id", "tokens", "component", F.explode(trees).alias("node"))
    steps = {}
    for depth in range(1, (3 if scout else MAX_DEPTH) + 1):
        live = work.save(_branch(live, 1 if scout else BRANCHES), "live")
        parts = live.groupBy("node", "component").agg(F.count("*").alias("n"), F.min(F.struct(F.xxhash64("doc_id", "node"), "doc_id")).alias("first"))
        nodes = parts.groupBy("node").agg(
            F.sum("n").alias("members"),
            F.max(F.struct("n", "component")).alias("main"),
            F.min("first").alias("first"),
            F.count("*").alias("n_parts"),
        ).where("n_parts > 1")
        nodes = nodes.select("node", "members", F.col("main.component").alias("main"), F.col("first.doc_id").alias("pivot"),
                             (F.col("members") - F.col("main.n")).alias("outside"))
        if scout:
            whole = F.col("members") <= 16
            probe = whole | (F.col("doc_id") == F.col("pivot"))
            n_probes = F.when(whole, F.col("members")).otherwise(1)
            ready, further = F.lit(True), ~whole
        else:
            # At the last depth every node is compared whole, in as many cells as it takes.
            probe, n_probes = F.col("component") != F.col("main"), F.col("outside")
            ready = F.lit(depth == MAX_DEPTH) | (F.col("outside") <= SMALL)
            further = ~ready
        name = f"nodes-{depth}"
        steps[name] = work.save(live.join(nodes, "node").select(
            "node", "doc_id", "component", "members", probe.alias("probe"), n_probes.alias("n_probes"),
            ready.alias("ready"), further.alias("further"),
        ), name)
        left = steps[name].where("further")
        if left.isEmpty():
            break
        live = left.select("doc_id", "component", "node").join(sets.select("doc_id", "tokens"), "doc_id")
    # Nodes of all depths are compared in one go.
    cells = _cells(reduce(DataFrame.union, steps.values()).where("ready"), sets)
    pairs = work.save(cells.mapInArrow(_similar_pairs(threshold), "cell long, a long, b long, agree int, part long"), "pairs")
    work.drop("live", *steps)
    return pairs


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group near-duplicate documents.

    Reads ``doc_id`` (unique, not null) and ``text``; other columns are
    ignored.  Two documents are linked when their sets of distinct
    ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``percent`` / 100; a text of fewer words is one shingle.  Null texts and
    texts without words are linked with nothing.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest ``doc_id`` that links lead to, its own included) and ``kept``
    (true for one document of each group).
    """
    spark: SparkSession = docs.sparkSession
    work = Workspace(spark, "near-duplicates")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signatures = work.save(texts.mapInArrow(_signatures(shingle_words), _SIGNATURES), "signatures")
    # Documents with one and the same shingle set act as one from here on.
    same = ["n_shingles", "set_a", "set_b"]
    firsts = signatures.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first"))
    sets = work.save(
        signatures.join(firsts.select("first"), signatures["doc_id"] == F.col("first"), "left_semi")
        .select("doc_id", "n_shingles", "tokens", "sketch"), "sets",
    )
    threshold = percent / 100
    components = spark.createDataFrame([], "id long, component long")
    for step, scout in enumerate((True, False)):
        met = _walk(sets, components, scout, step, threshold, work)
        pairs = work.save(met.where("b IS NOT NULL").groupBy("a", "b").agg(F.max("agree").alias("agree")), "candidates")
        # Few pairs tie most of a group together; only what is still apart needs more of them.
        for choose in (_best_partners, _best_between) if scout else (_best_between,):
            links = _links(choose(_open(pairs, components)), texts, shingle_words, percent)
            components = unite_components(components, links, work)
    rest = met.where("b IS NULL").select("cell", F.col("a").alias("doc_id"), "part").distinct()
    components = unite_components(components, _links_of_rest(rest, components, texts, shingle_words, percent), work)
    members = signatures.join(firsts, same, "left").join(
        components.withColumnRenamed("id", "first"), "first", "left"
    )
    result = members.select(
        "doc_id", "n_shingles", F.coalesce("component", "first", "doc_id").alias("component_id")
    ).withColumn("kept", F.col("doc_id") == F.col("component_id"))
    return work.finish(result)


def _best_partners(pairs: DataFrame) -> DataFrame:
    """For each document, its likeliest pair."""
    ends = pairs.select("a", "b", "agree", "part_a", "part_b", F.explode(F.array("a", "b")).alias("doc_id"))
    best = ends.groupBy("doc_id").agg(F.max(F.struct("agree", "a", "b", "part_a", "part_b")).alias("p"))
    return best.select("p.a", "p.b", "p.part_a", "p.part_b").distinct()


def _best_between(pairs: DataFrame) -> DataFrame:
    """For each two components, the likeliest pair between them."""
    return pairs.groupBy("part_a", "part_b").agg(F.max(F.struct("agree", "a", "b")).alias("p")).select("p.a", "p.b", "part_a", "part_b")


def _open(pairs: DataFrame, components: DataFrame) -> DataFrame:
    """Pairs whose ends lie in different components, with those components."""
    for end in ("a", "b"):
        part = components.select(F.col("id").alias(end), F.col("component").alias(f"part_{end}"))
        pairs = pairs.join(part, end, "left").withColumn(f"part_{end}", F.coalesce(f"part_{end}", end))
    low, high = F.least("part_a", "part_b"), F.greatest("part_a", "part_b")
    return pairs.where("part_a <> part_b").withColumns({"part_a": low, "part_b": high})


def document_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table on two-word shingles."""
    return near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"), shingle_words=2)
