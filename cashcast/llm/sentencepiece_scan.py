"""Encode documents with a SentencePiece vocabulary, however long they are, and decode them.

A giant document is dealt over tasks in chunks.  The last piece of a chunk may
reach into the next one, so each chunk first gives a matrix: the best score
for every pair of characters taken by the chunk before and taken from the
chunk after.  Matrices combine by (max, +), which is associative; a scan over
them yields where each chunk really begins and ends, and then every chunk is
cut into pieces on its own.
"""

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashcast.llm.segmentation import SPACE, Vocabulary, _string, codes
from cashcast.llm.workspace import Workspace

CHUNK = 1 << 16
BATCH_CHARS = 1 << 19  # characters that a task cuts or restores at once
_NONE = -1e18


@lru_cache(maxsize=1)
def _vocabulary(model: bytes) -> Vocabulary:
    return Vocabulary(model)


def max_plus(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Best score over the state between the two factors, for stacks of matrices."""
    return (a[..., :, :, None] + b[..., None, :, :]).max(-2)


def scan(matrices: np.ndarray) -> np.ndarray:
    """Products of the first 1, 2, ... matrices, in a logarithmic number of stacked steps."""
    out, step = matrices.copy(), 1
    while step < len(out):
        out[step:] = max_plus(out[:-step], out[step:])
        step *= 2
    return out


def transfer(vocabulary: Vocabulary, text: str, length: int) -> np.ndarray:
    """Scores of one chunk by characters already taken from it and characters it takes beyond ``length``."""
    width = vocabulary.longest
    cut = [i for i in range(width, min(length, len(text) - 1) + 1) if text[i] == SPACE != text[i - 1]]
    out = np.full((width, width), _NONE)
    exits = range(min(width, len(text) - length + 1))
    if cut:  # every cut of the text passes these places, so what lies between does not matter
        tail = vocabulary.best_cut(text, cut[-1])[0]
        for k in range(width):
            head = vocabulary.best_cut(text, k, cut[0])[0][-1]
            out[k, : len(exits)] = [head + tail[length + e - cut[-1]] for e in exits]
    else:
        for k in range(min(width, length + 1)):
            scores = vocabulary.best_cut(text, k)[0]
            out[k, : len(exits)] = [scores[length + e - k] for e in exits]
    return out


def chunk_bounds(matrices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Characters that each chunk of a document leaves to the one before, and takes from the one after."""
    # Scores are taken relative to the best one, which keeps them exact over any number of chunks.
    matrices = np.maximum(matrices - matrices.max((1, 2), keepdims=True), _NONE)
    before = scan(matrices)[:, 0, :]
    after = scan(matrices[::-1].transpose(0, 2, 1))[::-1][:, 0, :]
    exits = np.append((before[:-1] + after[1:]).argmax(1), 0)
    return np.concatenate(([0], exits[:-1])), exits


def _slices(batch: pa.RecordBatch, sizes: pa.Array) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in order, in slices of up to ``BATCH_CHARS`` in size or one larger row."""
    ends = np.cumsum(pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False).astype(np.int64))
    row = 0
    while row < len(ends):
        done = ends[row - 1] if row else 0
        end = max(row + 1, int(np.searchsorted(ends, done + BATCH_CHARS, "right")))
        yield batch.slice(row, end - row)
        row = end


def _encode_batches(model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(model)
        for batch in batches:
            for part in _slices(batch, pc.utf8_length(batch.column("text"))):
                ids, offsets = vocabulary.encode([t or "" for t in part.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(offsets.astype(np.int32), pa.array(ids.astype(np.int32)))],
                    ["doc_id", "ids"],
                )

    return run


def _giants(docs: DataFrame, model: bytes, chunk: int) -> DataFrame:
    spark = docs.sparkSession
    width = _vocabulary(model).longest
    # One row per document and text; ``copies`` brings repeated rows back at the end.
    docs = docs.groupBy("doc_id", F.xxhash64("text").alias("key")).agg(F.first("text").alias("text"), F.count("*").alias("copies"))
    length = F.length("text") + 1
    starts = F.sequence(F.lit(0), length - 1, F.lit(chunk))
    pieces = F.transform(starts, lambda p: F.substring(F.concat(F.lit(" "), F.col("text")), p + 1, F.lit(chunk + width - 1)))
    chunks = docs.select("doc_id", "key", "copies", length.alias("length"), F.posexplode(pieces).alias("chunk", "text"))
    chunks = chunks.withColumn("size", F.least(F.lit(chunk), F.col("length") - F.col("chunk") * chunk)).drop("length")
    chunks = chunks.repartition(max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))), "doc_id", "key", "chunk")

    def matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(model)
        for batch in batches:
            out = [transfer(vocabulary, _string(codes(t)), n).ravel() for t, n in zip(batch.column("text").to_pylist(), batch.column("size").to_pylist())]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "key", "chunk")), pa.array(out, pa.list_(pa.float64()))], ["doc_id", "key", "chunk", "matrix"])

    def bounds(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("chunk")
        first, last = chunk_bounds(np.stack(list(rows["matrix"])).reshape(-1, width, width))
        return rows[["doc_id", "key", "chunk"]].assign(skip=first, extra=last)

    def pieces_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(model)
        for batch in batches:
            skip, extra, size = (batch.column(c).to_pylist() for c in ("skip", "extra", "size"))
            ids = []
            for text, a, b, n in zip(batch.column("text").to_pylist(), skip, extra, size):
                part = codes(text)[a : n + b]
                ids.append(vocabulary.encode_codes(part, np.array([0, len(part)]))[0])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "key", "copies", "chunk")), pa.array(ids, pa.list_(pa.int32()))],
                ["doc_id", "key", "copies", "chunk", "ids"],
            )

    found = (
        chunks.select("doc_id", "key", "chunk", "text", "size")
        .mapInArrow(matrices, "doc_id long, key long, chunk int, matrix array<double>")
        .groupBy("doc_id", "key").applyInPandas(bounds, "doc_id long, key long, chunk int, skip int, extra int")
    )
    encoded = chunks.join(found, ["doc_id", "key", "chunk"]).mapInArrow(pieces_of, "doc_id long, key long, copies long, chunk int, ids array<int>")
    whole = encoded.groupBy("doc_id", "key", "copies").agg(F.sort_array(F.collect_list(F.struct("chunk", "ids"))).alias("parts"))
    return whole.select("doc_id", F.flatten("parts.ids").alias("ids"), F.explode(F.sequence(F.lit(1), "copies"))).select("doc_id", "ids")


def encode_documents(docs: DataFrame, model_file: str, chunk: int = CHUNK) -> DataFrame:
    """One ``(doc_id, ids)`` per row of ``docs(doc_id, text)``; null and empty texts have no ids.

    Texts of more than ``chunk`` characters are cut in parallel.  The cut is
    the one with the greatest sum of piece scores (where a chunk ends inside a
    run like ``%%%``, the same pieces may come in another order);
    :func:`decode_documents` restores the text exactly.
    """
    with open(model_file, "rb") as f:
        model = f.read()
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    giant = F.coalesce(F.length("text") > chunk, F.lit(False))
    short = docs.where(~giant).mapInArrow(_encode_batches(model), "doc_id long, ids array<int>")
    return short.union(_giants(docs.where(giant), model, chunk))


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """The rows of ``encoded(doc_id, ids)`` with their ``text``."""
    with open(model_file, "rb") as f:
        model = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(model)
        for batch in batches:
            for part in _slices(batch, pc.list_value_length(batch.column("ids"))):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("ids"), vocabulary.decode(part.column("ids"))], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")


def document_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Piece ids of every document, with the CRC-32 of the text that they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    # Stored first, so that a task holds one tokenizer process at a time.
    encoded = Workspace(spark, "pieces").save(encode_documents(docs, model), "ids")
    decoded = decode_documents(encoded, model)
    return decoded.select("doc_id", F.size("ids").alias("n_ids"), "ids", F.crc32("text").alias("text_crc32"))
