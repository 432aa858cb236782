"""Benchmark items that stand in documents, with a few words changed or not.

Both sides are sequences of words (runs of letters and digits, case ignored).
In scripts without spaces between words each character counts as a word.
An item that may differ in ``k`` words is cut into ``k + 1`` pieces.  An edit
touches one piece at most, so every match holds one of the pieces unchanged.
Documents are searched for the pieces, and the surroundings of each one found
are compared with the whole item by edit distance; no match is missed.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashcast.llm.word_arrays import NOT_LETTER, hash_words, mix, text_blocks

LONGEST = 8  # words of a piece that are looked up
ITEMS_PER_PASS = 50_000

_BETWEEN = NOT_LETTER.copy()
_BETWEEN[48:58] = False
#: Thai to Myanmar, Khmer, kana and ideographs, ideographs for compatibility, narrow kana.
_UNSPACED = ((0x0E00, 0x109F), (0x1780, 0x17FF), (0x2E80, 0x312F), (0x31A0, 0x9FFF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F))
#: Punctuation: general, of ideographs, and wide.
_MARKS = ((0x2000, 0x206F), (0x3000, 0x3004), (0x3008, 0x3020), (0xFF01, 0xFF0F), (0xFF1A, 0xFF20), (0xFF3B, 0xFF40), (0xFF5B, 0xFF65))


def _within(codes: np.ndarray, ranges: tuple[tuple[int, int], ...]) -> np.ndarray:
    return np.any([(codes >= low) & (codes <= high) for low, high in ranges], axis=0)


def _words(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, first byte, end byte and hash of each word of a block."""
    at = np.flatnonzero((data >= 0xE0) & (data < 0xF0))  # characters of three bytes
    codes = (data[at].astype(np.int32) & 15) << 12 | (data[at + 1].astype(np.int32) & 63) << 6 | data[at + 2] & 63
    marks, alone = at[_within(codes, _MARKS)], at[_within(codes, _UNSPACED)]
    if len(marks):
        data = data.copy()
        for byte in range(3):
            data[marks + byte] = 32
    rare = np.flatnonzero(data == 0xF0)
    rare = rare[data[rare + 1] >= 0xA0]  # further ideographs, of four bytes
    return hash_words(offsets, data, _BETWEEN, np.concatenate([alone, alone + 3, rare, rare + 4]))


def _runs(words: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each length up to ``longest``, with the hashes of the runs of so many words from every start."""
    keys = words.copy()
    for size in range(1, min(longest, len(words)) + 1):
        if size > 1:
            keys = keys[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[size - 1 :]
        yield size, mix(keys)


def edit_distance(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Fewest word edits between ``item`` and any stretch of ``text``, and where the stretch ends."""
    place = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    for i, word in enumerate(item, 1):
        row = np.concatenate(([i], np.minimum(row[:-1] + (text != word), row[1:] + 1)))
        row = np.minimum.accumulate(row - place) + place
    end = int(row.argmin())
    return int(row[end]), end


class _Index:
    """Hashes of the pieces of some benchmark items."""

    def __init__(self, items: list[tuple[int, str]], share: float):
        self.ids, self.words, self.distinct, self.limits = [], [], [], []
        found = defaultdict(list)
        column = pa.array([t for _, t in items], pa.string())
        for row, offsets, data in text_blocks(column):
            rows, _, _, hashes = _words(offsets, data)
            bounds = np.searchsorted(rows, np.arange(len(offsets)))
            runs = dict(_runs(hashes, LONGEST))
            for i, (a, b) in enumerate(zip(bounds.tolist(), bounds[1:].tolist())):
                if a == b:
                    continue
                number = len(self.ids)
                limit = int(share * (b - a))
                self.ids.append(items[row + i][0])
                self.words.append(hashes[a:b])
                self.distinct.append(frozenset(hashes[a:b].tolist()))
                self.limits.append(limit)
                cuts = [(b - a) * piece // (limit + 1) for piece in range(limit + 2)]
                for place, end in zip(cuts, cuts[1:]):
                    size = min(end - place, LONGEST)
                    found[size].append((int(runs[size][a + place]), number, place))
        self.tables = {}
        for size, rows in found.items():
            rows.sort()
            keys = np.array([r[0] for r in rows], np.uint64)
            maybe = np.zeros(1 << 20, bool)
            maybe[keys >> np.uint64(44)] = True
            self.tables[size] = keys, np.array([r[1:] for r in rows], np.int64), maybe

    def _places(self, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Distinct ``(row, item number, first word)`` where an item would begin by one of its pieces, sorted."""
        found = [np.zeros(0, np.int64)]
        longest = max(map(len, self.words), default=0)
        span = len(words) + longest  # an item can begin before the first word
        for size, own in _runs(words, max(self.tables, default=0)):
            if size not in self.tables:
                continue
            keys, owners, maybe = self.tables[size]
            hits = np.flatnonzero(maybe[own >> np.uint64(44)])
            low, high = np.searchsorted(keys, own[hits]), np.searchsorted(keys, own[hits], "right")
            n = high - low
            at = np.repeat(hits, n)
            number, place = owners[np.arange(len(at)) + np.repeat(low - np.cumsum(n) + n, n)].T
            row = np.searchsorted(bounds, at, "right") - 1
            found.append(np.unique((row * len(self.ids) + number) * span + at - place + longest))
        which, begin = np.divmod(np.unique(np.concatenate(found)), max(1, span))
        return np.stack([*np.divmod(which, max(1, len(self.ids))), begin - longest], 1)

    def matches(self, words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """Row, item number, first word, end word and edits of the best match of each item in each text."""
        for (row, number), group in groupby(self._places(words, bounds).tolist(), lambda p: (p[0], p[1])):
            match = self._best(words, int(bounds[row]), int(bounds[row + 1]), number, [begin for *_, begin in group])
            if match:
                edits, begin, end = match
                yield row, number, begin, end, edits

    def _best(self, words: np.ndarray, low: int, high: int, number: int, begins: list[int]) -> tuple[int, int, int] | None:
        """Edits, first and end word of the best match near ``begins`` in one text, the words from ``low`` to ``high``."""
        item, limit = self.words[number], self.limits[number]
        stretches: list[list[int]] = []
        for begin in begins:
            first, last = max(begin - limit, low), min(begin + len(item) + limit, high)
            if stretches and first <= stretches[-1][1]:
                stretches[-1][1] = last
            else:
                stretches.append([first, last])
        best = None
        for first, last in stretches:
            part = words[first:last]
            if len(self.distinct[number].difference(part.tolist())) > limit:
                continue  # each word that is missing costs an edit
            edits, end = edit_distance(item, part)
            if edits <= limit and (best is None or edits < best[0]):
                # The same search from the end backwards finds where the stretch begins.
                _, size = edit_distance(item[::-1], part[max(0, end - len(item) - limit) : end][::-1])
                best = edits, first + end - size, first + end
        return best


def _passes(benchmark: DataFrame, max_edits: float) -> Iterator[_Index]:
    """Indexes of at most about ``ITEMS_PER_PASS`` items each, which together hold all of them."""
    items = benchmark.where("text IS NOT NULL AND item_id IS NOT NULL").select(
        F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")
    ).distinct()
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    for turn in range(passes):
        chosen = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == turn)
        yield _Index(sorted(map(tuple, chosen.collect())), max_edits)


def _found(index: _Index, texts: pa.Array) -> Iterator[tuple[int, int, int, int, int]]:
    """Row, item id, first and end character, and edits of the matches in ``texts``."""
    for row, offsets, data in text_blocks(texts):
        rows, starts, ends, words = _words(offsets, data)
        bounds = np.searchsorted(rows, np.arange(len(offsets)))
        for own, number, begin, end, edits in index.matches(words, bounds):
            a, b, c = offsets[own], starts[begin], ends[end - 1]
            before, inside = (int(np.count_nonzero(data[x:y] & 0xC0 != 0x80)) for x, y in ((a, b), (b, c)))
            yield row + own, index.ids[number], before, before + inside, edits


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, max_edits: float = 0.2) -> DataFrame:
    """Find items of ``benchmark(item_id, text)`` in ``docs(doc_id, text)``.

    An item matches where a stretch of the document differs from it in at most
    ``max_edits`` of its words.  Returns one row per document and item, for the
    best match (the first of equal ones): ``doc_id``, ``item_id``, ``start``
    and ``end`` in characters, ``edits``.  Null texts and texts without words
    match nothing; items too short for an edit match word for word, even those
    of a single word.  Repeated rows of documents give repeated rows.

    The documents are read once for every ``ITEMS_PER_PASS`` items.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    types = {"doc_id": pa.int64(), "item_id": pa.int64(), "start": pa.int32(), "end": pa.int32(), "edits": pa.int32()}

    def search(index: _Index) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch.column("doc_id")
                rows = [(ids[row].as_py(), *match) for row, *match in _found(index, batch.column("text"))]
                columns = zip(*rows) if rows else [[]] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values())], list(types))

        return docs.mapInArrow(run, "doc_id long, item_id long, start int, end int, edits int")

    return reduce(DataFrame.union, map(search, _passes(benchmark, max_edits)))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, max_edits: float = 0.2) -> DataFrame:
    """The rows of ``docs`` that hold no item of ``benchmark``, with all their columns."""

    def drop(docs: DataFrame, index: _Index) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                keep[[row for row, *_ in _found(index, batch.column("text"))]] = False
                yield batch.filter(pa.array(keep))

        return docs.mapInArrow(run, docs.schema)

    return reduce(drop, _passes(benchmark, max_edits), docs)


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document of ``documents`` that holds an item of ``benchmark``, with the places."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return benchmark_matches(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))
