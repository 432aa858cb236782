"""Near-duplicate documents by SimHash fingerprints and pigeonring filtering.

A fingerprint of 64 bits is cut into a ring of 16 segments.  If two fingerprints
differ in at most ``d`` bits, then from at least one segment onwards every chain
of consecutive segments stays within its proportional budget: the first ``l``
segments differ in at most ``l * d / 16`` bits.  With ``d`` = 2 the first seven
segments of such a chain are equal, so fingerprints only meet where those agree;
the rest of the chain must hold at most one difference before the last segment.
Only pairs that pass reach the full comparison.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashcast.llm.components import connected_components
from cashcast.llm.lookup import look_up
from cashcast.llm.workspace import Workspace

SEED = 42
DISTANCE = 2
SEGMENTS = 16
SEGMENT_BITS = 64 // SEGMENTS
EQUAL_BITS = SEGMENT_BITS * (SEGMENTS // DISTANCE - 1)  # the budget of these segments rounds down to nothing
NEXT_BITS = 12  # by which crowded meeting places are divided further; their budget is a single bit
CROWDED = 20_000  # fingerprints that one meeting place may hold before it is divided
CROWDED_PLACES = 100_000  # at most so many places are divided, so that their list stays small
PAIRWISE = 64  # larger groups are searched by common neighbours instead of pair by pair
_READ_BYTES = 1 << 20


def _words(text: memoryview) -> Iterator[list[bytes]]:
    """The lower-cased words of a text, about a megabyte of it at a time."""
    rest = b""
    for at in range(0, len(text), _READ_BYTES):
        part = rest + bytes(text[at : at + _READ_BYTES]).lower()
        words = part.split()
        rest = b""
        # A word that touches the end of a part may go on in the next one.
        if words and not part[-1:].isspace():
            rest = words.pop()
        yield words
    if rest:
        yield [rest]


def fingerprint(text: memoryview, shingle_words: int = 3) -> int:
    """SimHash of a UTF-8 text: a bit is 1 if it is set in more than half of the shingles' hashes."""
    counts, n, kept = np.zeros(64, np.int64), 0, []
    digest = xxhash.xxh64_intdigest
    for words in _words(text):
        kept += words
        if len(kept) < shingle_words:
            continue
        hashes = np.array([digest(b" ".join(kept[i : i + shingle_words]), SEED) for i in range(len(kept) - shingle_words + 1)], ">u8")
        for at in range(0, len(hashes), 1 << 14):
            counts += np.unpackbits(hashes[at : at + (1 << 14)].view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
        n += len(hashes)
        kept = kept[len(kept) - shingle_words + 1 :]
    if not n and kept:
        return digest(b" ".join(kept), SEED)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), "big")


def _fingerprints(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column("text"), "")
            prints = [fingerprint(memoryview(t.as_buffer() or b""), shingle_words) for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.array(prints, np.uint64).view(np.int64))], ["doc_id", "print"])

    return run


def _turned(prints: np.ndarray, start: np.ndarray | int) -> np.ndarray:
    """Turn the ring so that segment ``start`` comes first, in the highest bits."""
    left = np.asarray(start * SEGMENT_BITS, np.uint64)
    return np.where(left > 0, (prints << left) | (prints >> ((np.uint64(64) - left) % np.uint64(64))), prints)


def _places(divided: frozenset[int] = frozenset()):
    """Every fingerprint once for each start of a chain, with the place where it meets others.

    Only places in ``divided`` are returned if there are any, each fingerprint
    once for every way in which the next segments may differ in a single bit.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chosen = np.fromiter(divided, np.int64, len(divided))
        for batch in batches:
            prints = batch.column("print").to_numpy().view(np.uint64)
            for start in range(SEGMENTS):
                turned = _turned(prints, start)
                place = (turned >> np.uint64(64 - EQUAL_BITS)) << np.uint64(4) | np.uint64(start)
                rows = np.arange(len(place))
                if divided:
                    rows = np.flatnonzero(np.isin(place.view(np.int64), chosen))
                    following = (turned[rows] >> np.uint64(64 - EQUAL_BITS - NEXT_BITS)) & np.uint64((1 << NEXT_BITS) - 1)
                    flips = np.concatenate(([0], 1 << np.arange(NEXT_BITS))).astype(np.uint64)
                    place = ((place[rows, None] << np.uint64(NEXT_BITS)) | (following[:, None] ^ flips)).ravel()
                    rows = np.repeat(rows, len(flips))
                columns = [pa.array(place.view(np.int64)), batch.column("print").take(pa.array(rows)), batch.column("first").take(pa.array(rows))]
                yield pa.RecordBatch.from_arrays(columns, ["place", "print", "first"])

    return run


def _close_pairs(place: np.ndarray, prints: np.ndarray, divided: bool) -> tuple[np.ndarray, np.ndarray]:
    """Rows of one place whose fingerprints are close; rows are sorted by place."""
    opens = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
    sizes = np.diff(np.append(opens, len(place)))
    start = place.view(np.uint64) >> np.uint64(NEXT_BITS if divided else 0) & np.uint64(15)
    left, right = [], []
    small = np.repeat(sizes <= PAIRWISE, sizes)
    end = np.repeat(opens + sizes, sizes)
    rows = np.flatnonzero(small)
    for step in range(1, PAIRWISE):
        rows = rows[rows + step < end[rows]]
        if not len(rows):
            break
        differing = _turned(prints[rows] ^ prints[rows + step], start[rows])
        chained = np.bitwise_count(differing >> np.uint64(SEGMENT_BITS)) < DISTANCE
        a = rows[chained][np.bitwise_count(differing[chained]) <= DISTANCE]
        left.append(a)
        right.append(a + step)
    # Two fingerprints are close exactly if one value is at most one bit away from both.
    flips = np.concatenate(([np.uint64(0)], np.uint64(1) << np.arange(64, dtype=np.uint64)))
    for at, size in zip(opens[sizes > PAIRWISE], sizes[sizes > PAIRWISE]):
        own = prints[at : at + size]
        free = np.flatnonzero([np.bitwise_or.reduce(own ^ own[0]) & flip for flip in flips[1:]]) + 1
        near = (own[:, None] ^ flips[np.append(0, free)]).ravel()
        order = np.argsort(near, kind="stable")
        same = near[order][1:] == near[order][:-1]
        owner = order // (len(free) + 1) + at
        left.append(owner[:-1][same])
        right.append(owner[1:][same])
    return (np.concatenate(c) if c else np.zeros(0, np.int64) for c in (left, right))


def _spanning(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest row that links lead to, for each of ``n`` rows."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _links(divided: bool):
    """Links that tie together what is close in each place, never more than its rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_places(batches):
            place, prints, first = (table.column(c).to_numpy() for c in ("place", "print", "first"))
            a, b = _close_pairs(place, prints.view(np.uint64), divided)
            docs, own = np.unique(first, return_inverse=True)
            label = _spanning(own[a], own[b], len(docs))
            tied = np.flatnonzero(label != np.arange(len(docs)))
            yield pa.RecordBatch.from_arrays([pa.array(docs[tied]), pa.array(docs[label[tied]])], ["a", "b"])

    return run


def whole_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches of rows sorted by place, recut so that no place is divided."""
    waiting = []
    for batch in batches:
        place = batch.column("place").to_numpy()
        if not len(place):
            continue
        cut = int(np.searchsorted(place, place[-1]))
        if cut or (waiting and waiting[-1].column("place")[-1].as_py() != place[0]):
            yield pa.Table.from_batches([*waiting, batch.slice(0, cut)]).combine_chunks()
            waiting = []
        waiting.append(batch.slice(cut))
    if waiting:
        yield pa.Table.from_batches(waiting).combine_chunks()


def close_fingerprints(prints: DataFrame, work: Workspace, crowded: int = CROWDED) -> DataFrame:
    """Links ``(a, b)`` that tie together all close fingerprints of ``prints(print, first)``.

    Fingerprints are distinct; ``first`` names a document that has it.
    """
    columns = "place long, print long, first long"
    places = prints.mapInArrow(_places(), columns)
    limit = max(crowded, prints.count() * SEGMENTS // CROWDED_PLACES)
    full = places.groupBy("place").count().where(F.col("count") > limit)
    full = frozenset(r["place"] for r in full.select("place").collect())

    def tied(rows: DataFrame, divided: bool) -> DataFrame:
        return rows.repartition("place").sortWithinPartitions("place").mapInArrow(_links(divided), "a long, b long")

    if not full:
        return tied(places, False)
    rest = places.join(F.broadcast(prints.sparkSession.createDataFrame([(p,) for p in full], "place long")), "place", "left_anti")
    return tied(rest.select("place", "print", "first"), False).union(tied(prints.mapInArrow(_places(full), columns), True))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, crowded: int = CROWDED) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in two bits or fewer.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Words are runs of
    characters other than ASCII white space, with A-Z lower-cased.  A text of
    fewer than ``shingle_words`` words is one shingle; a null text or one without
    words has the fingerprint zero, and such documents are linked like any other.

    Returns one row per input row, repeated ones included: ``doc_id``,
    ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest
    ``doc_id`` that links lead to.  Rows without a ``doc_id`` get a component but
    never name one; it is null if all rows of their fingerprint lack an id.
    """
    work = Workspace(docs.sparkSession, "simhash-chains")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = work.save(texts.mapInArrow(_fingerprints(shingle_words), "doc_id long, print long"), "fingerprints")
    distinct = work.save(rows.groupBy("print").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")), "distinct")
    links = close_fingerprints(distinct.where("first IS NOT NULL").select("print", "first"), work, crowded)
    components = connected_components(links, work).select(F.col("id").alias("first"), "component")
    named = distinct.join(components, "first", "left").select("print", F.coalesce("component", "first").alias("component_id"), "n")
    named = work.save(named, "named")
    result = look_up(rows, named, "print")
    return work.finish(result.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"))


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints and near-duplicate groups of all ``documents``."""
    return near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"))
