"""Vector codes against a plain quantiser in Python integers, on made-up vectors."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from strata.llm import vector_codes

VECTORS = "vec_id bigint, embedding array<float>, label int, code string"


def _plain(vectors, parts, entries, rounds):
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in vectors.items() if v and all(x is not None and math.isfinite(x) for x in v)}
    width = len(next(iter(whole.values()))) // parts
    cut = {i: [v[p * width : (p + 1) * width] for p in range(parts)] for i, v in whole.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def assign():
        return {i: [min((sum((a - b) ** 2 for a, b in zip(v[p], e)), k) for k, e in enumerate(books[p])) for p in range(parts)] for i, v in cut.items()}

    for _ in range(rounds):
        found = assign()
        for p in range(parts):
            for k in range(len(books[p])):
                own = [cut[i][p] for i in cut if found[i][p][1] == k]
                if own:
                    books[p][k] = [sum(column) // len(own) for column in zip(*own)]
    return {i: (bytes(k for _, k in f), sum(d for d, _ in f)) for i, f in assign().items()}, books


@pytest.mark.parametrize("width", [12, 16])
def test_codes_equal_plain_integers(spark, width):
    r = random.Random(width)
    vectors = {i: [r.choice([-0.5, 0.25, r.gauss(0, 0.2)]) for _ in range(width)] for i in range(150)}
    vectors = {i: [float(np.float32(x)) for x in v] for i, v in vectors.items()}
    vectors |= {i + 150: vectors[i] for i in range(20)}
    # Odd rows come first by vec_id.
    vectors |= {-1: None, -2: [None] * width, -3: [math.nan] + [0.0] * (width - 1), -4: [math.inf] * width}
    rows = spark.createDataFrame([(i, v, i % 3 or None, "x") for i, v in vectors.items()], VECTORS)
    coded, books = vector_codes.compress_vectors(rows, entries=20, rounds=3)
    expected, entries = _plain(vectors, 4, 20, 3)
    assert {r.vec_id: (bytes(r.code), r.error) for r in coded.collect()} == expected
    assert books.tolist() == entries


def test_nearest_entry_with_large_values_and_ties():
    r = np.random.default_rng(2)
    for reach in (2, 50, vector_codes.LARGEST):
        parts, entries = (r.integers(-reach, reach + 1, (n, 5)) for n in (700, 40))
        best, distance = vector_codes.nearest_entries(parts, entries)
        exact = ((parts[:, None] - entries) ** 2).sum(axis=2)
        assert (best == exact.argmin(axis=1)).all() and (distance == exact.min(axis=1)).all()


def test_no_vectors(spark):
    coded, books = vector_codes.compress_vectors(spark.createDataFrame([(1, None, 2, "x")], VECTORS))
    assert coded.count() == 0 and books.size == 0
    assert vector_codes.codebook_digest(books) == vector_codes.hashlib.sha256(b"").hexdigest()
