"""Words and shingles of many texts at once, as numpy arrays over Arrow's text buffers.

Words are maximal runs of characters other than space and the ASCII controls
tab to carriage return; A-Z count as a-z.  A null text is an empty one.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SET_BITS = 48  # shingle hashes keep 48 bits, which leaves 16 for a row number beside them
MAX_ROWS = 1 << 14
_SEGMENT = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Separators that leave runs of letters: every ASCII byte but A-Z and a-z.
NOT_LETTER = np.ones(256, bool)
NOT_LETTER[65:91] = NOT_LETTER[97:123] = NOT_LETTER[128:] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_BYTE_CODE = mix(LOWER.astype(np.uint64) + np.uint64(1))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_UP, _DOWN = _powers(_BASE, _SEGMENT * 2), _powers(_INVERSE, _SEGMENT * 2)


def text_blocks(column: pa.Array, max_bytes: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, byte offsets of its rows, UTF-8 bytes)`` per block of whole texts.

    A block holds at most ``max_bytes`` unless a single text is longer.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "")
    if not len(column):
        return
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(column.buffers()[1], kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1
        end = min(max(end, row + 1), row + MAX_ROWS, len(column))
        yield row, offsets[row : end + 1] - offsets[row], data[offsets[row] : offsets[end]]
        row = end


def hash_words(offsets: np.ndarray, data: np.ndarray, between: np.ndarray = _SPACE, cuts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, first byte, end byte and 64-bit hash of each word of a block.

    ``between`` marks the bytes that separate words; words also end at the
    byte places ``cuts``.
    """
    n = len(data)
    inside = np.zeros(n + 2, bool)
    np.logical_not(between[data], out=inside[1:-1])
    cut = offsets if cuts is None else np.concatenate([offsets, cuts])
    cut = cut[(cut > 0) & (cut < n)]
    first = inside[1:-1] & ~inside[:-2]
    first[cut] = inside[cut + 1]
    last = inside[1:-1] & ~inside[2:]
    last[cut - 1] = inside[cut]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = np.empty(len(starts), np.uint64)
    word = 0
    while word < len(starts):  # a few segments, cut between words, however long the text is
        stop = max(word + 1, int(np.searchsorted(ends, starts[word] + _SEGMENT, "right")))
        a, b = starts[word], ends[stop - 1]
        up, down = (_UP, _DOWN) if b - a <= len(_UP) else (_powers(_BASE, b - a), _powers(_INVERSE, b - a))
        sums = np.zeros(b - a + 1, np.uint64)
        np.cumsum(_BYTE_CODE[data[a:b]] * up[: b - a], out=sums[1:])
        s, e = starts[word:stop] - a, ends[word:stop] - a
        hashes[word:stop] = mix((sums[e] - sums[s]) * down[s] + (e - s).astype(np.uint64))
        word = stop
    rows = np.searchsorted(offsets, starts, "right") - 1
    return rows, starts, ends, hashes


def shingle_keys(offsets: np.ndarray, data: np.ndarray, words: int) -> np.ndarray:
    """Distinct shingles of each text, sorted: row number in the high 16 bits, hash in the low 48.

    A text of fewer than ``words`` words has its whole sequence as one shingle;
    a text without words has none.
    """
    rows, _, _, hashes = hash_words(offsets, data)
    if not len(rows):
        return np.zeros(0, np.uint64)
    n = len(rows)
    total = np.zeros(n, np.uint64)
    factor = 1
    complete = np.zeros(n, bool)
    for j in range(min(words, n)):
        same = rows[j:] == rows[: n - j]
        total[: n - j] += np.where(same, hashes[j:] * np.uint64(factor), np.uint64(0))
        factor = factor * 0xC2B2AE3D27D4EB4F % (1 << 64)
        if j == words - 1:
            complete[: n - j] = same
    opens = np.ones(n, bool)
    opens[1:] = rows[1:] != rows[:-1]
    keep = complete | (opens & ~complete)
    keys = (mix(total[keep]) >> np.uint64(64 - SET_BITS)) | (rows[keep].astype(np.uint64) << np.uint64(SET_BITS))
    keys.sort()
    return keys[np.concatenate(([True], keys[1:] != keys[:-1]))]
