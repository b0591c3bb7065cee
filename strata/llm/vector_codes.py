"""Vectors compressed to short codes by product quantisation, in integers throughout.

Every vector is scaled, rounded down to integers and cut into equal parts.  Each
part position has its own codebook, and a part is stored as the index of the
nearest entry.

The nearest entry is searched in the Walsh-Hadamard domain.  The transform of a
part, padded with zeros to a power of two, keeps squared distances up to that
factor.  Its coefficients are compared from few sign changes to many; an entry
whose sum has passed the distance of a known one cannot win and is left out.
Sums of integers have no rounding, so the outcome is exact on every machine.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.storage import materialize

# Components saturate here after scaling, so that no sum of squares overflows 64 bits.
LARGEST = 1 << 26
# Vectors compared with a whole codebook at once.
BLOCK = 512


def sequency_matrix(width: int) -> np.ndarray:
    """Walsh-Hadamard matrix whose row i changes sign i times; ``width`` is a power of two."""
    matrix = np.ones((1, 1), np.int64)
    while len(matrix) < width:
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    return matrix[np.argsort((np.diff(matrix) != 0).sum(axis=1))]


def transform(parts: np.ndarray) -> np.ndarray:
    """Coefficients of every row of ``parts``, padded with zeros to a power of two."""
    width = 1 << max(0, parts.shape[1] - 1).bit_length()
    return parts @ sequency_matrix(width)[:, : parts.shape[1]].T


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest row of ``entries`` for every row of ``parts``, and the squared distance.

    Of entries equally near, the first wins.
    """
    width = 1 << max(0, parts.shape[1] - 1).bit_length()
    x, c = transform(parts), transform(entries)
    # The whole sum is width times the squared distance, which bounds every partial sum.
    reach = int(np.abs(parts).max(initial=0)) + int(np.abs(entries).max(initial=0))
    kind = np.int32 if width * parts.shape[1] * reach**2 < 2**31 else np.int64
    x, c = x.astype(kind), np.ascontiguousarray(c.T.astype(kind))
    best, distance = np.empty(len(x), np.int64), np.empty(len(x), np.int64)
    half = (width + 1) // 2
    for start in range(0, len(x), BLOCK):
        rows = x[start : start + BLOCK]
        sums = np.zeros((len(rows), len(entries)), kind)
        for k in range(half):
            gap = rows[:, k, None] - c[k]
            gap *= gap
            sums += gap
        # The full distance of the entry that leads so far is one that the winner does not exceed.
        leader = sums.argmin(axis=1)
        limit = ((rows - c.T[leader]) ** 2).sum(axis=1, dtype=kind)
        row, entry = np.nonzero(sums <= limit[:, None])
        total = sums[row, entry]
        for k in range(half, width):
            total += (rows[row, k] - c[k, entry]) ** 2
            left = total <= limit[row]
            row, entry, total = row[left], entry[left], total[left]
        order = np.lexsort((entry, total, row))
        first = order[np.unique(row[order], return_index=True)[1]]
        best[start : start + BLOCK], distance[start : start + BLOCK] = entry[first], total[first] // width
    return best, distance


def _whole_vectors(scale: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Arrow function: drops vectors that are null or not finite throughout, scales the others to integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector")
            flat = vectors.flatten()
            values = flat.to_numpy(zero_copy_only=False).astype(np.float64)
            lengths = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            ends = np.cumsum(lengths)
            # Nulls have become NaN.
            bad = np.concatenate([[0], np.cumsum(~np.isfinite(values))])
            keep = (bad[ends] == bad[ends - lengths]) & vectors.is_valid().to_numpy(zero_copy_only=False)
            whole = np.floor(values[np.repeat(keep, lengths)] * scale)
            whole = np.clip(whole, -LARGEST, LARGEST).astype(np.int32)
            offsets = np.concatenate([[0], np.cumsum(lengths[keep])]).astype(np.int32)
            kept = batch.filter(pa.array(keep))
            yield pa.RecordBatch.from_arrays(
                [kept.column("vec_id"), kept.column("label"), pa.ListArray.from_arrays(offsets, pa.array(whole))],
                names=["vec_id", "label", "x"],
            )

    return run


def _matrix(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return batch.column("x").flatten().to_numpy().astype(np.int64).reshape(-1, width)


def _part_sums(books: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Arrow function: per codebook entry, how many parts are nearest to it, and their sum."""
    parts, entries, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros((parts, entries), np.int64), np.zeros(books.shape, np.int64)
        for batch in batches:
            vectors = _matrix(batch, parts * width).reshape(-1, parts, width)
            for p in range(parts):
                best = nearest_entries(vectors[:, p], books[p])[0]
                order = np.argsort(best, kind="stable")
                used, start, n = np.unique(best[order], return_index=True, return_counts=True)
                counts[p, used] += n
                sums[p, used] += np.add.reduceat(vectors[order, p], start)
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_pydict(
            {"part": part, "entry": entry, "n": counts[part, entry], **{f"s{i}": sums[part, entry, i] for i in range(width)}}
        )

    return run


def _codes(books: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Arrow function: code and squared error of every vector."""
    parts, _, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch, parts * width).reshape(-1, parts, width)
            found = [nearest_entries(vectors[:, p], books[p]) for p in range(parts)]
            codes = np.stack([best for best, _ in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id"),
                    batch.column("label"),
                    pa.array([code.tobytes() for code in codes], pa.binary()),
                    pa.array(sum(distance for _, distance in found), pa.int64()),
                ],
                names=["vec_id", "label", "code", "error"],
            )

    return run


def compress_vectors(
    vectors: DataFrame, *, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks that decode them.

    ``vectors`` needs vec_id (unique, not null), embedding (an array of numbers)
    and label; other columns are ignored.  Rows whose embedding is null or holds
    a null, an infinity or a NaN are dropped, as are those whose length is not
    that of the first vector by vec_id.  That length must be a multiple of
    ``parts``.  Components are ``floor(scale * x)``, at most 2**26 either way.

    Codebooks start as the parts of the first ``entries`` (256 at most) vectors by
    vec_id.  In each round every entry becomes the mean, rounded down, of the
    parts nearest to it; an entry without any stays.

    Returns rows vec_id, label, code (one byte per part) and error (squared
    distance to the decoded vector), and an integer array of shape (parts,
    entries, length / parts).  Without vectors that array is empty.
    """
    if not 0 < entries <= 256:
        raise ValueError("an entry's index has to fit in one byte")
    shape = "vec_id {}, label {}, x array<int>".format(*(vectors.schema[c].dataType.simpleString() for c in ("vec_id", "label")))
    given = vectors.select("vec_id", "label", F.col("embedding").alias("vector"))
    whole = materialize(given.mapInArrow(_whole_vectors(scale), shape), "whole_vectors")
    length = len(row.x) if (row := whole.orderBy("vec_id").first()) else 0
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    whole = whole.filter(F.size("x") == length)
    first = [row.x for row in whole.orderBy("vec_id").limit(entries).collect()]
    books = np.array(first, np.int64).reshape(len(first), parts, length // parts).transpose(1, 0, 2)
    shape = shape.replace("x array<int>", "code binary, error bigint")
    if not books.size:
        return whole.limit(0).select("vec_id", "label", F.lit(b"").alias("code"), F.lit(0).cast("bigint").alias("error")), books
    sums = [f"s{i}" for i in range(books.shape[2])]
    for _ in range(rounds):
        found = whole.mapInArrow(_part_sums(books), ", ".join(f"{c} bigint" for c in ["part", "entry", "n", *sums]))
        # One row per codebook entry.
        totals = found.groupBy("part", "entry").agg(*[F.sum(c).alias(c) for c in ["n", *sums]]).collect()
        books = books.copy()
        for row in totals:
            books[row.part, row.entry] = [row[s] // row.n for s in sums]
    return whole.mapInArrow(_codes(books), shape), books


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in decimal, by part, entry and position, separated by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
