"""Vector codes against plain k-means on whole numbers.  All vectors are made up."""

import hashlib

import numpy as np

from cashcast.llm.pivot_codes import PIVOTS, choose_pivots, compress, distances, nearest_entries


def test_pivots_skip_distances_and_find_the_nearest_entry():
    rng = np.random.default_rng(2)
    points, book = rng.integers(-90, 90, (500, 4)), rng.integers(-90, 90, (64, 4))
    book[7] = book[3]  # a tie
    pivots = choose_pivots(book, PIVOTS)
    entry, error, computed = nearest_entries(points, distances(points, pivots).astype(np.float32).astype(float), book, pivots)
    far = ((points[:, None] - book) ** 2).sum(2)
    assert (entry == far.argmin(1)).all() and (error == far.min(1)).all()
    assert computed < far.size / 2


def plain(rows, parts, entries, rounds):
    rows = sorted((r for r in rows if r[1] and all(x is not None and np.isfinite(x) for x in r[1])), key=lambda r: r[0])
    x = np.floor(np.array([r[1] for r in rows], np.float32).astype(float) * 256).astype(int).reshape(len(rows), parts, -1)
    books = x[:entries].transpose(1, 0, 2).copy()
    for step in range(rounds + 1):
        far = ((x[:, :, None] - books[None]) ** 2).sum(3)
        entry = far.argmin(2)
        if step < rounds:
            for p in range(parts):
                for e in range(books.shape[1]):
                    own = x[entry[:, p] == e, p]
                    if len(own):
                        books[p, e] = own.sum(0) // len(own)
    error = far.min(2).sum(1)
    digest = hashlib.sha256(",".join(str(v) for v in books.ravel()).encode()).hexdigest()
    of_label = {}
    for r, e in zip(rows, error):
        of_label[r[2]] = of_label.get(r[2], 0) + int(e)
    return sorted((r[0], "".join(f"{v:02x}" for v in c), int(e), of_label[r[2]], digest) for r, c, e in zip(rows, entry, error))


def test_codes_match_plain_rounds(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(700, 8)) * 0.2
    x[50:300] = x[50]  # a vector that a third of the rows share
    rows = [(int(i) * 3, v.tolist(), None if i % 5 == 0 else int(i % 7 > 0)) for i, v in enumerate(x)]
    rows += [(1, None, 1), (2, [float("nan")] * 8, 1), (4, [None] * 8, None), (5, [float("inf")] * 8, 0), rows[9]]
    schema = "vec_id long, embedding array<float>, label int"
    vectors = spark.createDataFrame(rows, schema).selectExpr("*", "'x' AS code", "1 AS n", "2 AS _key")
    got = sorted(map(tuple, compress(vectors, parts=4, entries=16).collect()))
    assert got == plain(rows, 4, 16, 2)
    few = rows[:5]
    assert sorted(map(tuple, compress(spark.createDataFrame(few, schema), parts=2).collect())) == plain(few, 2, 64, 2)
    assert compress(vectors.limit(0)).count() == 0
