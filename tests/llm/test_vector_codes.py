"""Vector codes against a plain version in Python integers, on rows made up for the tests."""

import hashlib
import math
import random

import numpy as np

from tidemark.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain(rows):
    kept = sorted((i, [math.floor(4096 * x) for x in v], label) for i, v, label in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    n = len(kept[0][1]) // 8
    cut = lambda v: [v[k * n:k * n + n] for k in range(8)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    books = [list(b) for b in zip(*(cut(v) for _, v, _ in kept[:16]))]
    nearest = lambda p, book: min((far(p, e), k) for k, e in enumerate(book))
    for _ in range(6):
        for k, book in enumerate(books):
            members = {}
            for _, v, _ in kept:
                members.setdefault(nearest(cut(v)[k], book)[1], []).append(cut(v)[k])
            for e, found in members.items():
                book[e] = [sum(c) // len(found) for c in zip(*found)]
    found = [(i, label, [nearest(p, b) for p, b in zip(cut(v), books)]) for i, v, label in kept]
    error = {i: sum(d for d, _ in near) for i, _, near in found}
    sums = {}
    for i, label, _ in found:
        sums[label] = sums.get(label, 0) + error[i]
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    return {(i, "".join(f"{k:02x}" for _, k in near), error[i], sums[label], digest) for i, label, near in found}


def test_codes_equal_the_plain_version(spark):
    r = random.Random(4)
    centres = [[r.gauss(0, 0.2) for _ in range(16)] for _ in range(20)]
    as_float = lambda v: [float(np.float32(x)) for x in v]
    rows = [(3 * i - 50, as_float([x + r.gauss(0, 0.05) for x in r.choice(centres)]), r.choice([None, 1, 2])) for i in range(400)]
    rows += [(5000 + i, as_float([0.25] * 16), 1) for i in range(100)]  # one vector many times
    odd = [(-900, None, 1), (-901, [None] * 16, 1), (-902, [float("nan")] * 16, 2), (-903, [float("inf")] + [0.0] * 15, None)]
    df = spark.createDataFrame([(*row, "x") for row in rows + odd], SCHEMA)
    got = [tuple(row) for row in vector_codes.compress(df).collect()]
    assert len(got) == len(rows) and set(got) == plain(rows + odd)


def test_few_rows_and_none(spark):
    few = [(1, [0.5] * 8, None), (2, [-0.5] * 8, 3), (3, [0.5] * 8, 3)]
    got = {tuple(row) for row in vector_codes.compress(spark.createDataFrame([(*row, "x") for row in few], SCHEMA)).collect()}
    assert got == plain(few)
    assert vector_codes.compress(spark.createDataFrame([], SCHEMA)).count() == 0


def test_cells_lose_no_nearest_entry():
    r = np.random.default_rng(3)
    entries = r.integers(-2000, 2000, (16, 3))
    entries[9] = entries[4]
    memo = vector_codes.CellMemo(entries)
    for _ in range(3):
        points = r.integers(-3000, 3000, (5000, 3))
        every = ((points[:, None] - entries) ** 2).sum(axis=2)
        entry, distance = memo.nearest(points)
        assert (entry == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()
