"""Best segmentation of text into the pieces of a SentencePiece vocabulary.

Each piece has a score, and a text is cut so that the sum of its pieces'
scores is greatest.  Characters without a piece become their UTF-8 bytes.
Scores are scaled to whole numbers with a small part of their own per piece,
so sums are exact; of equal cuts, the one with the shorter last piece is taken.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

SPACE = "▁"  # stands for a space in pieces, and opens every text
_LONG = 128  # longer runs without a space are cut one at a time
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _code(x: np.ndarray) -> np.ndarray:
    x = (x.astype(np.uint64) + np.uint64(1)) * np.uint64(0xC2B2AE3D27D4EB4F)
    return x ^ (x >> np.uint64(29))


class Vocabulary:
    """Pieces, scores and byte ids of a model file, given as its bytes."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        p = self.processor
        ids = [i for i in range(p.get_piece_size()) if not (p.is_control(i) or p.is_unknown(i) or p.is_unused(i) or p.is_byte(i))]
        scores = np.array([p.get_score(i) for i in ids], float)
        # Some models mark pieces of last resort with a huge negative score; they rank just below the others.
        real = scores > -1e8
        lowest = scores[real].min() if real.any() else 0.0
        scores[~real] = lowest - 10
        self.unknown = (lowest - 1000) * 4096
        scores = np.round(scores * 4096) + np.array(ids) * 2654435761 % 4096
        self.pieces = {p.id_to_piece(i): (s, i) for i, s in zip(ids, scores.tolist())}
        self.byte_ids = [p.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.spellings = pa.array([self._spelling(i) for i in range(p.get_piece_size())], pa.binary())
        self.longest = max(map(len, self.pieces), default=1)
        self._tables()

    def _spelling(self, i: int) -> bytes:
        """The UTF-8 bytes that an id stands for; control ids stand for none."""
        p = self.processor
        if p.is_byte(i):
            return bytes([int(p.id_to_piece(i)[3:-1], 16)])
        return b"" if p.is_control(i) else p.id_to_piece(i).replace(SPACE, " ").encode()

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids that :meth:`encode` gave; empty for null."""
        first, last = ids.offsets[0].as_py(), ids.offsets[-1].as_py()
        own = self.spellings.take(ids.values.slice(first, last - first))
        spelled = pa.ListArray.from_arrays(pc.subtract(ids.offsets, ids.offsets[0]), own)
        text = pc.binary_join(spelled, b"").cast(pa.string())
        return pc.replace_substring_regex(text, r"\A ", "")

    def _tables(self) -> None:
        """Hash tables by piece; each has those whose places in the ones before were taken."""
        self.bits = max(12, (8 * len(self.pieces)).bit_length())
        text = np.frombuffer("".join(self.pieces).encode("utf-32-le"), np.uint32)
        sizes = np.array([len(p) for p in self.pieces])
        up = _powers(_STEP, len(text) + 1)
        at = np.cumsum(sizes) - sizes
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_code(text) * up[:-1])))
        keys = (sums[at + sizes] - sums[at]) * _powers(_BACK, len(text) + 1)[at]
        values = list(self.pieces.values())
        score, ids = np.array([v[0] for v in values]), np.array([v[1] for v in values], np.int32)
        self.tables, rest = [], np.arange(len(keys))
        for shift in (0, 17, 31, 7, 23, 41, 3, 29):
            slots = self.slot(keys[rest], shift)
            _, first = np.unique(slots, return_index=True)
            table = np.zeros(1 << self.bits, np.uint64), np.full(1 << self.bits, -np.inf), np.zeros(1 << self.bits, np.int32)
            for column, value in zip(table, (keys, score, ids)):
                column[slots[first]] = value[rest[first]]
            self.tables.append((shift, *table))
            rest = np.delete(rest, first)
            if not len(rest):
                return
        raise ValueError("pieces cannot be told apart")

    def slot(self, keys: np.ndarray, shift: int) -> np.ndarray:
        return ((keys ^ (keys >> np.uint64(32))) * np.uint64(2 * shift + 0x9E3779B1) >> np.uint64(60 - self.bits)) & np.uint64((1 << self.bits) - 1)

    def _find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        shift, own, score, ids = self.tables[0]
        slot = self.slot(keys, shift)
        hit = own[slot] == keys
        found, found_ids = np.where(hit, score[slot], -np.inf), ids[slot]
        for shift, own, score, ids in self.tables[1:]:
            slot = self.slot(keys, shift)
            other = np.flatnonzero(own[slot] == keys)
            found[other], found_ids[other] = score[slot[other]], ids[slot[other]]
        return found, found_ids

    def best_cut(self, text: str, start: int = 0, end: int | None = None) -> tuple[list[float], list[int]]:
        """Best score of ``text[start:i]`` for every ``i`` up to ``end``, and the pieces of the whole."""
        end = len(text) if end is None else end
        best = [-np.inf] * (end - start + 1)
        back: list[tuple[int, int]] = [(0, 0)] * (end - start + 1)
        best[0] = 0.0
        for i in range(start, end):
            base = best[i - start]
            if base + self.unknown > best[i - start + 1]:
                best[i - start + 1], back[i - start + 1] = base + self.unknown, (i, -ord(text[i]) - 1)
            for j in range(i + 1, min(i + self.longest, end) + 1):
                piece = self.pieces.get(text[i:j])
                if piece and base + piece[0] >= best[j - start]:
                    best[j - start], back[j - start] = base + piece[0], (i, piece[1])
        ids, at = [], end
        while at > start:
            at, piece = back[at - start]
            ids.append(piece)
        return best, ids[::-1]

    def spell(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters without a piece by their bytes; also return how many ids each id became."""
        size = np.ones(len(ids), np.int64)
        unknown = np.flatnonzero(ids < 0)
        if not len(unknown):
            return ids, size
        parts = [[self.byte_ids[b] for b in chr(min(-c - 1, 0x10FFFF) if -c - 1 != 0x110000 else 0x2581).encode("utf-8", "replace")] for c in ids[unknown].tolist()]
        size[unknown] = [len(x) for x in parts]
        out = np.repeat(ids, size)
        out[np.repeat(ids < 0, size)] = [b for x in parts for b in x]
        return out, size

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the offset at which each text's ids begin (one more at the end)."""
        sizes = np.array([len(t) + 1 if t else 0 for t in texts], np.int64)
        offsets = np.concatenate(([0], np.cumsum(sizes)))
        return self.encode_codes(codes(" ".join(["", *[t for t in texts if t]])), offsets)

    def encode_codes(self, text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n = len(text)
        if not n:
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        # No piece has a space after another character, so each run of spaces opens a part of its own.
        gap = text == ord(SPACE)
        opens = gap.copy()
        opens[1:] &= ~gap[:-1]
        opens[offsets[offsets < n]] = True
        start = np.flatnonzero(opens)
        size = np.diff(np.append(start, n))
        up, down = _powers(_STEP, n + 1), _powers(_BACK, n + 1)
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_code(text) * up[:-1])))
        whole = (sums[start + size] - sums[start]) * down[start]
        _, first, same = np.unique(whole, return_index=True, return_inverse=True)
        start_u, size_u = start[first], size[first]
        counts = np.zeros(len(first), np.int64)
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for w in np.flatnonzero(size_u > _LONG).tolist():
            part = text[start_u[w] : start_u[w] + size_u[w]]
            _, ids = self.best_cut(_string(part))
            ids = [-0x110001 if i == -0xFFFF - 1 else i for i in ids]
            counts[w] = len(ids)
            found.append((np.full(len(ids), w), np.arange(len(ids))[::-1], np.array(ids)))
        short = np.flatnonzero(size_u <= _LONG)
        short = short[np.argsort(-size_u[short], kind="stable")]
        s, z = start_u[short], size_u[short]
        longest = int(z[0]) if len(z) else 0
        active = np.searchsorted(-z, -np.arange(longest + 2), "right")  # words of at least so many characters
        best, back, piece = [np.zeros(active[0])], [np.zeros(active[0], np.int16)], [np.zeros(active[0], np.int32)]
        for end in range(1, longest + 1):
            k = active[end]
            at = s[:k] + end
            total = best[end - 1][:k] + self.unknown
            length, own = np.ones(k, np.int16), -text[at - 1].astype(np.int32) - 1
            for size_p in range(1, min(end, self.longest) + 1):
                score, ids = self._find((sums[at] - sums[at - size_p]) * down[at - size_p])
                score += best[end - size_p][:k]
                better = np.flatnonzero(score > total)
                total[better], length[better], own[better] = score[better], size_p, ids[better]
            best.append(total)
            back.append(length)
            piece.append(own)
        row = np.cumsum([0] + [len(b) for b in back])
        back_all, piece_all = np.concatenate(back), np.concatenate(piece)
        word, at, turn = np.arange(len(z)), z.copy(), 0
        while len(word):
            cell = row[at] + word
            found.append((short[word], np.full(len(word), turn), piece_all[cell]))
            at = at - back_all[cell]
            word, at, turn = word[at > 0], at[at > 0], turn + 1
        owner, turn, ids = (np.concatenate(x) for x in zip(*found))
        counts = np.bincount(owner, minlength=len(first))
        begin = np.cumsum(counts) - counts
        flat = np.empty(len(ids), np.int32)
        flat[begin[owner] + counts[owner] - 1 - turn] = ids
        n_ids = counts[same]
        ends = np.cumsum(n_ids)
        out = flat[np.arange(ends[-1]) + np.repeat(begin[same] - (ends - n_ids), n_ids)]
        bounds = np.concatenate(([0], ends))[np.searchsorted(start, offsets)]
        out, grown = self.spell(out)
        return out, np.concatenate(([0], np.cumsum(grown)))[bounds]


def codes(text: str) -> np.ndarray:
    """Characters as numbers; spaces as pieces have them, and the sign used for them as one without a piece."""
    out = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32).copy()
    out[out == ord(SPACE)] = 0x110000
    out[out == 32] = ord(SPACE)
    return out


def _string(part: np.ndarray) -> str:
    return np.where(part == 0x110000, 0xFFFF, part).astype(np.uint32).tobytes().decode("utf-32-le")
