"""Product-quantised vector codes whose nearest entries are found with pivots.

Vectors are cut into parts, and every part position has a codebook of its own.
The distances from each part to a few fixed pivots are measured once and kept.
Whatever the codebooks become later, the triangle inequality turns the distance
between a pivot and an entry into a lower bound for the distance between a part
and that entry.  Entries are tried in the order of their bounds, exactly and in
integers, until no bound lies below the best distance found.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashcast.llm.lookup import look_up
from cashcast.llm.workspace import Workspace

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
PIVOTS = 4
LARGEST = 1 << 28  # components of whole-number vectors stay below this, so squared distances fit into 64 bits


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    """Components times ``SCALE``, rounded down."""
    scaled = np.floor(vectors.astype(np.float64) * SCALE)
    if len(scaled) and np.abs(scaled).max() >= LARGEST:
        raise ValueError(f"vector components must lie within {LARGEST // SCALE}")
    return scaled.astype(np.int64)


def choose_pivots(book: np.ndarray, n: int) -> np.ndarray:
    """``n`` entries of a codebook that lie far apart; equal entries may repeat."""
    chosen = [0]
    near = ((book - book[0]) ** 2).sum(1)
    while len(chosen) < n:
        chosen.append(int(near.argmax()))
        near = np.minimum(near, ((book - book[chosen[-1]]) ** 2).sum(1))
    return book[chosen]


def distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distance of every point to every pivot."""
    return np.sqrt(((points[:, None] - pivots[None]) ** 2).sum(2).astype(np.float64))


def nearest_entries(points: np.ndarray, to_pivots: np.ndarray, book: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Index of the entry nearest to each point, its squared distance, and the number of distances computed.

    ``to_pivots`` holds the kept distances of the points.  Ties go to the lower index.
    """
    reach = distances(book, pivots)
    bound = np.zeros((len(points), len(book)))
    for i in range(len(pivots)):
        np.maximum(bound, np.abs(to_pivots[:, i, None] - reach[None, :, i]), out=bound)
    # Kept distances are rounded; the bounds give way by more than that.
    bound -= 1e-6 * (to_pivots.max(1, initial=0)[:, None] + reach.max())
    bound = np.square(np.maximum(bound, 0))
    order = np.argsort(bound, 1)
    best = np.full(len(points), np.iinfo(np.int64).max)
    entry = np.full(len(points), len(book))
    open_rows = np.arange(len(points))
    computed = 0
    for step in range(len(book)):
        tried = order[open_rows, step]
        useful = bound[open_rows, tried] <= best[open_rows]
        open_rows, tried = open_rows[useful], tried[useful]
        if not len(open_rows):
            break
        far = ((points[open_rows] - book[tried]) ** 2).sum(1)
        computed += len(far)
        better = (far < best[open_rows]) | ((far == best[open_rows]) & (tried < entry[open_rows]))
        best[open_rows[better]], entry[open_rows[better]] = far[better], tried[better]
    return entry, best, computed


def _measure(pivots: np.ndarray):
    """Turn vectors into whole numbers and measure each part's distances to the pivots of its position."""
    parts, n_pivots, width = pivots.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = whole_numbers(batch.column("vector").flatten().to_numpy().reshape(-1, parts * width))
            cut = rows.reshape(-1, parts, width)
            far = np.stack([distances(cut[:, p], pivots[p]) for p in range(parts)], 1).astype(np.float32)
            columns = [pa.array(list(map(bytes, block.reshape(len(rows), -1))), pa.binary()) for block in (rows.astype(np.int32), far)]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), *columns], ["vec_id", "label", "points", "to_pivots"])

    return run


def _assigned(batch: pa.RecordBatch, books: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The parts of a batch's vectors, the entry of each and its squared distance."""
    parts, _, width = books.shape
    points, far = (b"".join(batch.column(c).to_pylist()) for c in ("points", "to_pivots"))
    points = np.frombuffer(points, np.int32).astype(np.int64).reshape(-1, parts, width)
    far = np.frombuffer(far, np.float32).astype(np.float64).reshape(len(points), parts, -1)
    found = [nearest_entries(points[:, p], far[:, p], books[p], pivots[p])[:2] for p in range(parts)]
    entry, error = (np.stack(columns, 1) for columns in zip(*found))
    return points, entry, error


def _sum_cells(books: np.ndarray, pivots: np.ndarray):
    """Component sums and number of the parts that each entry attracts, one set of rows per task."""
    parts, entries, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((parts * entries, width), np.int64), np.zeros(parts * entries, np.int64)
        for batch in batches:
            points, entry, _ = _assigned(batch, books, pivots)
            cell = (entry + np.arange(parts) * entries).ravel()
            np.add.at(total, cell, points.reshape(-1, width))
            count += np.bincount(cell, minlength=len(count))
        used = np.flatnonzero(count)
        cell, place = np.repeat(used, width), np.tile(np.arange(width), len(used))
        columns = [cell, place, total[used].ravel(), np.repeat(count[used], width)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["cell", "place", "total", "n"])

    return run


def _encode(books: np.ndarray, pivots: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, entry, error = _assigned(batch, books, pivots)
            code = [row.tobytes().hex() for row in entry.astype(np.uint8)]
            columns = [batch.column("vec_id"), batch.column("label"), pa.array(code, pa.string()), pa.array(error.sum(1))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "code", "error"])

    return run


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """Compress vectors to one codebook index (of at most 256 entries) per part.

    Reads ``vec_id``, ``embedding`` and ``label``; other columns are ignored.
    Vectors that are null, or hold a null or non-finite component, are left out,
    as are those of another length than the vector with the smallest ``vec_id``.
    Repeated rows count and return as often as they occur.  The length must be
    a multiple of ``parts``.

    Codebooks start as the parts of the vectors with the smallest ids (fewer than
    ``entries``, if there are no more) and move to the rounded-down mean of what
    they attract, ``rounds`` times; an entry that attracts nothing stays.

    Returns ``vec_id``, ``code`` (two hexadecimal digits per part), ``error`` (the
    squared distance to the entries), ``label_error`` (its sum over all vectors
    with the same label, nulls together) and ``codebooks_sha256``.  Without
    usable vectors there are no rows.
    """
    spark = vectors.sparkSession
    work = Workspace(spark, "pivot-codes")
    usable = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("vector")
    ).where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size("vector") > 0))
    first = usable.select("vec_id", "vector").orderBy("vec_id", "vector").limit(entries).collect()
    if not first:
        return spark.createDataFrame([], "vec_id long, code string, error long, label_error long, codebooks_sha256 string")
    length = len(first[0]["vector"])
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    start = whole_numbers(np.array([r["vector"] for r in first if len(r["vector"]) == length]))
    books = start.reshape(len(start), parts, -1).transpose(1, 0, 2)
    pivots = np.stack([choose_pivots(book, PIVOTS) for book in books])
    usable = usable.where(F.size("vector") == length)
    measured = work.save(usable.mapInArrow(_measure(pivots), "vec_id long, label long, points binary, to_pivots binary"), "measured")
    for _ in range(rounds):
        sums = measured.mapInArrow(_sum_cells(books, pivots), "cell long, place long, total long, n long")
        # At most one row per number of the codebooks reaches the driver.
        moved = sums.groupBy("cell", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect()
        books = books.copy()
        for r in moved:
            books[r["cell"] // books.shape[1], r["cell"] % books.shape[1], r["place"]] = r["total"] // r["n"]
    coded = work.save(measured.mapInArrow(_encode(books, pivots), "vec_id long, label long, code string, error long"), "coded")
    work.drop("measured")
    labels = coded.groupBy("label").agg(F.sum("error").alias("label_error"), F.count("*").alias("n"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    result = look_up(coded, labels, "label").select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
    return work.finish(result)


def compressed_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Codes of all ``embeddings``."""
    return compress(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
