"""Document quality by co-training on two views of each page.

One classifier sees how a text is written, the other what the page says about
itself.  Over a few rounds each one labels the unlabelled documents it is sure
of, and the other learns from them.  A last small fit on labels that neither
has seen calibrates both views and joins them into one score.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashcast.llm import logistic
from cashcast.llm.folds import held_out
from cashcast.llm.word_arrays import SET_BITS, hash_words, text_blocks
from cashcast.llm.workspace import Workspace

LEVELS = 16  # steps into which each measure of a text is cut
TEXT_MEASURES = 9
PAGE_BUCKETS = 1024
ROUNDS = 4
SURE = 0.95  # a view passes on a pseudo-label from this probability

_CLASSES = np.zeros((5, 256), np.uint8)
_CLASSES[0, 97:123] = _CLASSES[0, 65:91] = _CLASSES[0, 128:] = 1  # letters
_CLASSES[1, 65:91] = 1  # capitals
_CLASSES[2, 48:58] = 1  # digits
_CLASSES[3, [9, 10, 11, 12, 13, 32]] = 1  # white space
_CLASSES[4, 10] = 1  # line ends


def _text_view(offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Measures of each text, from 0 to 1: character classes, word lengths and repetition."""
    n = len(offsets) - 1
    size = np.diff(offsets)
    full = np.flatnonzero(size)
    out = np.zeros((n, TEXT_MEASURES))
    for i, table in enumerate(_CLASSES):
        if len(full):
            out[full, i] = np.add.reduceat(table[data], offsets[full], dtype=np.int64) / size[full]
    out[:, 4] = np.minimum(1, out[:, 4] * 10)
    rows, starts, ends, hashes = hash_words(offsets, data)
    words = np.maximum(1, np.bincount(rows, minlength=n))
    keys = np.unique((rows.astype(np.uint64) << np.uint64(SET_BITS)) | (hashes >> np.uint64(64 - SET_BITS)))
    distinct = np.bincount((keys >> np.uint64(SET_BITS)).astype(np.int64), minlength=n)
    again = (hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])
    out[:, 5] = distinct / words
    out[:, 6] = np.bincount(rows[1:][again], minlength=n) / words
    out[:, 7] = np.minimum(1, np.bincount(rows, ends - starts, n) / words / 20)
    out[:, 8] = np.minimum(1, np.log2(words) / 20)
    return out


def _views(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, offsets, data in text_blocks(batch.column("text")):
            n = len(offsets) - 1
            level = np.minimum(LEVELS - 1, (_text_view(offsets, data) * LEVELS).astype(np.int32))
            level += np.arange(TEXT_MEASURES, dtype=np.int32) * LEVELS
            lists = pa.ListArray.from_arrays(np.arange(0, n * TEXT_MEASURES + 1, TEXT_MEASURES, dtype=np.int32), level.astype(np.int32).ravel())
            own = batch.slice(row, n)
            yield pa.RecordBatch.from_arrays([own.column("doc_id"), lists, own.column("page_view")], ["doc_id", "text_view", "page_view"])


def _flat(column) -> tuple[np.ndarray, np.ndarray]:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(column.offsets.to_numpy())
    return np.repeat(np.arange(len(column)), sizes), column.flatten().to_numpy()


def _log_odds(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-6, 1 - 1e-6)
    return np.log(p / (1 - p))


class QualityModel:
    """One weight list per view, and the weights that join their log odds."""

    def __init__(self, text: np.ndarray, page: np.ndarray, joint: np.ndarray):
        self.text, self.page, self.joint = text, page, joint

    def join(self, text: np.ndarray, page: np.ndarray) -> np.ndarray:
        z = self.joint[0] * _log_odds(text) + self.joint[1] * _log_odds(page) + self.joint[2]
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))

    def run(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, page = (
                logistic.scores(w, *_flat(batch.column(c)), batch.num_rows)
                for w, c in ((self.text, "text_view"), (self.page, "page_view"))
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(self.join(text, page)), pa.array(text), pa.array(page)],
                ["doc_id", "score", "text_score", "page_score"],
            )


def _co_train(sample: pa.Table) -> QualityModel:
    label = sample.column("quality").to_numpy(zero_copy_only=False).astype(float)
    views = [(_flat(sample.column("text_view")), TEXT_MEASURES * LEVELS), (_flat(sample.column("page_view")), PAGE_BUCKETS)]
    n = len(label)
    known = ~np.isnan(label)
    calibrate = known & (np.arange(n) % 5 == 0)
    learn = known & ~calibrate
    targets = [np.where(learn, label, 0.0) for _ in views]
    trust = [learn.astype(float) for _ in views]
    for turn in range(ROUNDS + 1):
        models = [
            logistic.fit(*flat, target, size, weight=weight + 1e-9, ridge=1e-3)
            for (flat, size), target, weight in zip(views, targets, trust)
        ]
        guess = [logistic.scores(w, *flat, n) for w, (flat, _) in zip(models, views)]
        if turn == ROUNDS:
            break
        for i, other in enumerate(guess[::-1]):
            # What one view is sure of teaches the other, at half the weight of a real label.
            sure = ~known & (np.abs(other - 0.5) >= SURE - 0.5)
            targets[i] = np.where(sure, (other > 0.5).astype(float), targets[i])
            trust[i] = np.where(known, trust[i], 0.5 * sure)
    joint = np.array([1.0, 1.0, 0.0])
    if calibrate.any():
        x = np.stack([_log_odds(g[calibrate]) for g in guess] + [np.ones(int(calibrate.sum()))], 1)
        y = label[calibrate]
        for _ in range(50):  # Newton steps on three weights, held near "text view alone"
            p = 1 / (1 + np.exp(-np.clip(x @ joint, -30, 30)))
            slope = x.T @ (p - y) + 0.1 * (joint - [1, 0, 0])
            joint = joint - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3), slope)
    return QualityModel(*models, joint)


def quality_scores(docs: DataFrame, labels: DataFrame, page_columns: list[str], max_labelled: int = 20_000, max_unlabelled: int = 20_000) -> DataFrame:
    """Score every document: ``doc_id``, ``score`` (joint), ``text_score``, ``page_score``.

    ``docs`` has ``doc_id``, ``text`` and ``page_columns``, whose values (null
    among them) make up the second view.  ``labels(doc_id, quality)`` are
    learned from; null labels are ignored, and of repeated ones the highest
    counts.  The fit sees at most ``max_labelled`` labelled and
    ``max_unlabelled`` other documents, those whose ids hash lowest.  Without
    labels every score is one half.
    """
    work = Workspace(docs.sparkSession, "quality")
    page = F.array(*[
        F.pmod(F.xxhash64(F.lit(c), F.coalesce(F.col(c).cast("string"), F.lit("\0"))), F.lit(PAGE_BUCKETS)).cast("int")
        for c in page_columns
    ]).alias("page_view")
    views = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), page)
    views = work.save(views.mapInArrow(_views, "doc_id long, text_view array<int>, page_view array<int>"), "views")
    labels = labels.where("quality IS NOT NULL").groupBy("doc_id").agg(F.max("quality").cast("double").alias("quality"))
    order = F.xxhash64("doc_id")
    known = views.join(labels, "doc_id").orderBy(order, "doc_id").limit(max_labelled)
    others = views.join(labels, "doc_id", "left_anti").withColumn("quality", F.lit(None).cast("double")).orderBy(order, "doc_id").limit(max_unlabelled)
    model = _co_train(known.unionByName(others).toArrow())
    return views.mapInArrow(model.run, "doc_id long, score double, text_score double, page_score double")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document; ``held_out`` marks those whose labels are never learned."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    docs = docs.withColumn("length_class", F.floor(F.log2(F.col("n_chars") + 1) * 2))
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").where(~held_out())
    scored = quality_scores(docs, labels, ["source", "lang", "length_class"])
    return scored.select("*", held_out().alias("held_out"), (F.col("score") >= 0.5).cast("int").alias("predicted"))
