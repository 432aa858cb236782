"""Language of texts by the nearest of several centroids per language.

A text is a vector of hashed three-byte letter grams, weighted by how rare a
gram is over all training texts and scaled to length one.  Each language has a
few centroids, found by clustering some of its texts, and a text takes the
language of the centroid at the smallest angle, unless all are too far away.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashcast.llm.folds import held_out
from cashcast.llm.word_arrays import LOWER, NOT_LETTER, text_blocks

GRAMS = 4096
ROWS = 512

_LETTER = np.where(NOT_LETTER, 32, LOWER).astype(np.uint32)


def gram_counts(offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Counts of three-byte grams of each text; every run of other characters counts as one space."""
    n = len(offsets) - 1
    code = _LETTER[data]
    keep = code != 32
    keep[1:] |= code[:-1] != 32
    at = np.flatnonzero(keep)
    code = code[at]
    if len(code) < 3:
        return np.zeros((n, GRAMS), np.float32)
    row = np.searchsorted(offsets, at, "right") - 1
    gram = code[:-2] << np.uint32(16) | code[1:-1] << np.uint32(8) | code[2:]
    gram = (gram * np.uint32(2654435761)) >> np.uint32(20)
    own = row[:-2] == row[2:]
    cell = row[:-2][own] * GRAMS + gram[own].astype(np.int64)
    return np.bincount(cell, minlength=n * GRAMS).reshape(n, GRAMS).astype(np.float32)


def _blocks(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    for row, offsets, data in text_blocks(column):
        for a in range(0, len(offsets) - 1, ROWS):
            part = offsets[a : a + ROWS + 1]
            yield row + a, gram_counts(part - part[0], data[part[0] : part[-1]])


def unit_vectors(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    x = np.log1p(counts) * rarity
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(GRAMS + 1, np.int64)
    for batch in batches:
        total[-1] += batch.num_rows
        for _, counts in _blocks(batch.column("text")):
            total[:-1] += (counts > 0).sum(0)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(GRAMS + 1)), pa.array(total)], ["gram", "n"])


def _cluster(texts: pd.DataFrame, rarity: np.ndarray, clusters: int, passes: int = 8) -> pd.DataFrame:
    """Spherical k-means over the texts of one language."""
    texts = texts.sort_values("doc_id", kind="stable")
    x = np.concatenate([unit_vectors(c, rarity) for _, c in _blocks(pa.array(texts["text"], pa.string()))])
    x = x[np.linalg.norm(x, axis=1) > 0.5]
    if not len(x):
        return pd.DataFrame({"lang": [], "centroid": [], "nearest": []})
    centers = x[:1]
    while len(centers) < min(clusters, len(x)):  # each new start is the text farthest from the others
        centers = np.vstack([centers, x[np.argmin((x @ centers.T).max(1))]])
    for _ in range(passes):
        own = (x @ centers.T).argmax(1)
        centers = np.stack([x[own == k].mean(0) if (own == k).any() else centers[k] for k in range(len(centers))])
        centers /= np.linalg.norm(centers, axis=1, keepdims=True)
    cosine = x @ centers.T
    own = cosine.argmax(1)
    least = [float(np.quantile(cosine[own == k, k], 0.001)) if (own == k).any() else 1.0 for k in range(len(centers))]
    return pd.DataFrame({"lang": texts["lang"].iloc[0], "centroid": list(centers), "nearest": least})


class LanguageModel:
    def __init__(self, rarity: np.ndarray, langs: list[str], centroids: np.ndarray, limits: np.ndarray):
        self.rarity, self.langs, self.centroids, self.limits = rarity, langs, centroids, limits

    def _run(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*self.langs, "und"], object)
        for batch in batches:
            ids, lettered = batch.column("doc_id"), batch.column("lettered").to_numpy(zero_copy_only=False)
            for row, counts in _blocks(batch.column("text")):
                n = len(counts)
                known = lettered[row : row + n].astype(bool)
                if self.langs:
                    cosine = unit_vectors(counts, self.rarity) @ self.centroids.T
                    best = cosine.argmax(1)
                    score = np.where(known, np.clip(cosine[np.arange(n), best], 0, 1), 0).astype(float)
                    far = ~known | (score < self.limits[best])
                    best = np.where(known, best, -1)
                else:
                    best, score, far = np.full(n, -1), np.zeros(n), np.ones(n, bool)
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(row, n), pa.array(names[best], pa.string()), pa.array(score), pa.array(far)],
                    ["doc_id", "nearest_lang", "score", "rejected"],
                )

    def predict(self, docs: DataFrame) -> DataFrame:
        """``doc_id``, ``lang_pred``, ``nearest_lang``, ``score`` (cosine) and ``rejected`` for every row of ``docs``.

        ``lang_pred`` is ``und`` where the nearest centroid is farther away
        than nearly all of its own texts.  A null text, or one without any
        letter, is ``und`` in both columns with a score of 0.
        """
        columns = docs.select(
            F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
            F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered"),
        )
        out = columns.mapInArrow(self._run, "doc_id long, nearest_lang string, score double, rejected boolean")
        return out.withColumn("lang_pred", F.when(F.col("rejected"), "und").otherwise(F.col("nearest_lang")))


def fit_languages(docs: DataFrame, clusters: int = 4, max_texts: int = 1500) -> LanguageModel:
    """Learn from ``docs(doc_id, text, lang)``; rows without a language or text are left out.

    Gram weights come from all these texts.  The centroids of each language
    come from about ``max_texts`` of its texts, chosen by the hash of the id.
    """
    docs = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")
    total = np.zeros(GRAMS + 1)
    counts = docs.select("text").mapInArrow(_document_counts, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    for gram, n in counts.collect():
        total[gram] = n
    rarity = np.log((total[-1] + 1) / (total[:-1] + 1)).astype(np.float32) + np.float32(0.1)
    shares = docs.groupBy("lang").agg((F.lit(max_texts) / F.count("*") * 1e9).cast("long").alias("share"))
    chosen = docs.join(F.broadcast(shares), "lang").where(F.pmod(F.xxhash64("doc_id"), F.lit(10**9)) < F.col("share"))

    def cluster(texts: pd.DataFrame) -> pd.DataFrame:
        return _cluster(texts, rarity, clusters)

    found = (
        chosen.select("doc_id", "text", "lang").groupBy("lang")
        .applyInPandas(cluster, "lang string, centroid array<float>, nearest double")
        .toPandas().sort_values("lang", kind="stable")
    )
    centroids = np.stack(list(found["centroid"])).astype(np.float32) if len(found) else np.zeros((0, GRAMS), np.float32)
    return LanguageModel(rarity, list(found["lang"]), centroids, found["nearest"].to_numpy(float))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nearest language of every document, learned from three quarters of them.

    ``lang_pred`` names the nearest language even where ``rejected`` says that
    the text is unlike all of them; only texts without a letter are ``und``.
    """
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    model = fit_languages(docs.where(~held_out()))
    return model.predict(docs).select(
        "doc_id", held_out().alias("held_out"), F.col("nearest_lang").alias("lang_pred"), "score", "rejected"
    )
