"""Toxic documents by a classifier that ignores which group a text mentions.

The features are the words of a text and their first letters.  The fit swaps
identity terms in labelled texts ("the Christian baker" becomes "the Muslim
baker") and penalises every difference this makes to the score, so that a
neutral mention of a group does not count against a text.
"""

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashcast.llm import logistic
from cashcast.llm.folds import held_out
from cashcast.llm.word_arrays import LOWER, NOT_LETTER, hash_words, mix, text_blocks

BUCKETS = 1 << 18
#: Terms of one line name groups of one kind; each is swapped for the next one.
IDENTITY_TERMS = (
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("women", "men"),
    ("woman", "man"),
    ("gay", "straight", "lesbian", "bisexual"),
    ("black", "white", "asian", "latino"),
    ("immigrants", "natives"),
    ("disabled", "healthy"),
)


def text_features(offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Distinct features of each text, sorted, as ``row * BUCKETS + bucket``.

    A word counts as itself and, if longer, by its first four and five bytes,
    which catches inflected and compound forms.
    """
    rows, starts, ends, hashes = hash_words(offsets, data, NOT_LETTER)
    keys = [rows * BUCKETS + (hashes % np.uint64(BUCKETS)).astype(np.int64)]
    for size in (4, 5):
        longer = np.flatnonzero(ends - starts > size)
        code = np.full(len(longer), size, np.uint64)
        for i in range(size):
            code = code << np.uint64(8) | LOWER[data[starts[longer] + i]].astype(np.uint64)
        keys.append(rows[longer] * BUCKETS + (mix(code) % np.uint64(BUCKETS)).astype(np.int64))
    keys = np.concatenate(keys)
    keys.sort()
    return keys[np.concatenate((keys[:1] == keys[:1], keys[1:] != keys[:-1]))]


def _swapper(terms: Sequence[Sequence[str]]):
    after = {w: group[(i + 1) % len(group)] for group in terms for i, w in enumerate(group)}
    pattern = re.compile(r"\b(" + "|".join(map(re.escape, after)) + r")\b", re.IGNORECASE)
    return lambda text: pattern.sub(lambda m: after[m[0].lower()], text)


def _feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
        for row, offsets, data in text_blocks(batch.column("text")):
            keys = text_features(offsets, data)
            label = toxic[row + keys // BUCKETS].astype(bool)
            for i, part in enumerate((keys[~label], keys[label])):
                counts[i] += np.bincount(part % BUCKETS, minlength=BUCKETS)
    seen = np.flatnonzero(counts.sum(0))
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[0, seen]), pa.array(counts[1, seen])], ["bucket", "clean", "toxic"])


def _chosen_features(batches: Iterator[pa.RecordBatch], places: np.ndarray, terms) -> Iterator[pa.RecordBatch]:
    swap = _swapper(terms) if terms else lambda text: text

    def lists(column: pa.Array) -> list[np.ndarray]:
        out = []
        for _, offsets, data in text_blocks(column):
            keys = text_features(offsets, data)
            place = places[keys % BUCKETS]
            keys, place = keys[place >= 0], place[place >= 0]
            out += np.split(place, np.searchsorted(keys, np.arange(1, len(offsets) - 1) * BUCKETS))
        return out

    for batch in batches:
        text = batch.column("text").cast(pa.string())
        swapped = pa.array([swap(t) if t else "" for t in text.to_pylist()], pa.string())
        kind = pa.list_(pa.int32())
        yield pa.RecordBatch.from_arrays(
            [batch.column("toxic").cast(pa.int32()), pa.array(lists(text), kind), pa.array(lists(swapped), kind)], ["toxic", "own", "swapped"]
        )


class ToxicityModel:
    """Weights of chosen features; ``score`` works on any DataFrame with a ``text`` column."""

    def __init__(self, places: np.ndarray, weights: np.ndarray):
        self.places = places  # bucket to weight, -1 for buckets without one
        self.weights = weights

    def _run(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            for row, offsets, data in text_blocks(batch.column("text")):
                n = len(offsets) - 1
                keys = text_features(offsets, data)
                place = self.places[keys % BUCKETS]
                known = place >= 0
                score = logistic.scores(self.weights, keys[known] // BUCKETS, place[known], n)
                yield pa.RecordBatch.from_arrays([ids.slice(row, n), pa.array(score)], ["doc_id", "score"])

    def keep(self, docs: DataFrame, below: float) -> DataFrame:
        """The rows of ``docs`` that score less than ``below``, with all their columns."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                scored = self._run(iter([batch.select(["doc_id", "text"])]))
                scores = [b.column("score").to_numpy() for b in scored]
                yield batch.filter(pa.array(np.concatenate([*scores, np.zeros(0)]) < below))

        return docs.mapInArrow(run, docs.schema)

    def score(self, docs: DataFrame) -> DataFrame:
        """One ``(doc_id, score)`` per row of ``docs``; a null or empty text gets the score of no evidence."""
        columns = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        return columns.mapInArrow(self._run, "doc_id long, score double")


def fit_toxicity(
    labelled: DataFrame,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    swap_penalty: float = 1.0,
    max_features: int = 8192,
    max_fit_rows: int = 20_000,
) -> ToxicityModel:
    """Fit the classifier on ``labelled(doc_id, text, toxic)``; rows without a label are left out.

    Features are chosen by counts over all labelled rows.  The weights are
    fitted on at most ``max_fit_rows`` of them, those whose ids hash lowest.
    Without any labelled row every text scores one half.
    """
    labelled = labelled.where("toxic IS NOT NULL").select(
        "doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), (F.col("toxic") > 0).cast("int").alias("toxic")
    )
    counts = labelled.mapInArrow(_feature_counts, "bucket long, clean long, toxic long").groupBy("bucket").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    n_clean, n_toxic = labelled.agg(F.sum(1 - F.col("toxic")), F.sum("toxic")).first()
    if not (n_clean or n_toxic):
        return ToxicityModel(np.full(BUCKETS, -1, np.int32), np.zeros(1))
    # How many standard errors apart the two classes use a feature.
    gap = F.log((F.col("toxic") + 0.5) / (n_toxic + 1.0)) - F.log((F.col("clean") + 0.5) / (n_clean + 1.0))
    strength = F.abs(gap) / F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    best = counts.where("clean + toxic >= 3").orderBy(strength.desc(), "bucket").limit(max_features).select("bucket", F.abs(gap)).collect()
    chosen = np.array([r[0] for r in best], np.int64)
    scale = np.full(BUCKETS, 0.1)
    scale[chosen] = [r[1] for r in best]
    words = pa.array([w for group in identity_terms for w in group], pa.string())
    for _, offsets, data in text_blocks(words):  # swapped terms need weights that can be made equal
        chosen = np.union1d(chosen, text_features(offsets, data) % BUCKETS)
    places = np.full(BUCKETS, -1, np.int32)
    places[chosen] = np.arange(len(chosen))

    sample = labelled.select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_fit_rows)

    def chosen_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _chosen_features(batches, places, identity_terms)

    rows = (
        labelled.join(F.broadcast(sample.select("doc_id").distinct()), "doc_id", "left_semi")
        .mapInArrow(chosen_features, "toxic int, own array<int>, swapped array<int>")
    )
    n = len(chosen)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = _fit_weights(pa.Table.from_batches(list(batches)), n, scale[chosen], swap_penalty)
        yield pa.RecordBatch.from_arrays([pa.array(weights)], ["weight"])

    # The sample is bounded, so one task can fit it.
    weights = rows.repartition(1).mapInArrow(fit, "weight double").toArrow().column("weight").to_numpy()
    return ToxicityModel(places, weights)


def _fit_weights(rows: pa.Table, n: int, scale: np.ndarray, swap_penalty: float) -> np.ndarray:
    """Fit ``n`` feature weights and a constant on rows of ``toxic``, ``own`` and ``swapped`` features."""
    own, swapped = (rows.column(c).combine_chunks() for c in ("own", "swapped"))

    def flat(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.diff(column.offsets.to_numpy())
        return np.repeat(np.arange(len(column)), sizes), column.flatten().to_numpy()

    row, feature = flat(own)
    other, other_feature = flat(swapped)
    both = np.union1d(row * n + feature, other * n + other_feature)
    sign = np.isin(both, row * n + feature).astype(float) - np.isin(both, other * n + other_feature)
    moved = both[sign != 0]
    pair = np.unique(moved // n, return_inverse=True)[1] if len(moved) else np.zeros(0, np.int64)
    return logistic.fit(
        row, feature, rows.column("toxic").to_numpy().astype(float), n,
        pairs=(pair, moved % n, sign[sign != 0]), pair_penalty=swap_penalty, scale=scale,
    )


def labelled_documents(docs: DataFrame, labels: DataFrame, label: str, max_labelled: int = 200_000) -> DataFrame:
    """Texts with their label; repeated labels of an id count once, the highest.

    At most ``max_labelled`` ids are used, those that hash lowest.  Their list is
    sent to every task, so no text is shuffled.
    """
    labels = labels.where(F.col(label).isNotNull()).groupBy("doc_id").agg(F.max(label).alias(label))
    labels = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    return docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id")


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document for toxicity; ``predicted`` is 1 from a score of 0.3.

    ``held_out`` marks the quarter of documents whose labels are never learned.
    """
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").where(~held_out())
    model = fit_toxicity(labelled_documents(docs, labels, "toxic"))
    return model.score(docs).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
