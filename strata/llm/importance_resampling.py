"""Documents drawn so that their words are distributed like those of a target corpus.

Texts become counts of hashed features: runs of consecutive words, each put into
a bucket by its CRC.  Buckets that are commoner in the target than in the
documents have a gain above zero.  A document's weight is its mean gain; with
Gumbel noise added, the highest scores are a sample without replacement in
proportion to the exponential of the weights.

Words are looked up in an Aho-Corasick automaton of the different words of a
block of texts.  Each carries its CRC and length, which is all it takes to compose
the CRC of a run from those of adjacent words: no run is ever built as text.  The
features found are stored, for the counts of all texts and then for the weights.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from operator import itemgetter

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.numbering import number_rows, store_ordered
from strata.operators.storage import materialize

# Bytes of text, about, that share an automaton; one text may be longer.
BLOCK_BYTES = 1 << 23
# Lower-cases A-Z and turns all other ASCII characters but letters and digits into spaces.
DELIMITED = bytes(
    b if b > 127 or chr(b).isdigit() or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256)
)


def _zero_tables() -> np.ndarray:
    """For i in 0..31, the effect of 2**i zero bytes on each byte of a CRC-32."""
    # The inversions undo those of zlib, which leaves a linear function.
    tables = [np.array([[zlib.crc32(b"\0", b << 8 * k ^ 0xFFFFFFFF) ^ 0xFFFFFFFF for b in range(256)] for k in range(4)], np.uint32)]
    for _ in range(31):
        tables.append(_shift(tables[-1], tables[-1]))
    return np.array(tables)


def _shift(crc: np.ndarray, table: np.ndarray) -> np.ndarray:
    return table[0, crc & 255] ^ table[1, crc >> 8 & 255] ^ table[2, crc >> 16 & 255] ^ table[3, crc >> 24]


ZERO_TABLES = _zero_tables()


def join_crcs(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of joined strings, from those of both parts and the byte length of the second."""
    out = first.copy()
    for i in range(int(length.max(initial=0)).bit_length()):
        longer = (length >> i & 1).astype(bool)
        out[longer] = _shift(out[longer], ZERO_TABLES[i])
    return out ^ second


def word_automaton(texts: list[bytes]) -> ahocorasick.Automaton:
    """Automaton of the different words between spaces, each with its CRC and, above 32 bits, its length."""
    automaton = ahocorasick.Automaton()
    for word in set().union(*(text.split() for text in texts)):
        automaton.add_word(f" {word.decode('latin-1')} ", zlib.crc32(word) | len(word) << 32)
    automaton.make_automaton()
    return automaton


def _blocks(texts: pd.Series) -> Iterator[list[bytes]]:
    block, size = [], 0
    for text in texts:
        block.append((text or "").encode("utf-8", "replace").translate(DELIMITED))
        size += len(block[-1])
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def text_features(texts: pd.Series, words: int, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Number of words and bucket of every feature (run of 1 to ``words`` words) of each text."""
    space = np.uint32(zlib.crc32(b" "))
    for block in _blocks(texts):
        automaton = word_automaton(block)
        for text in block:
            # One character per byte; every word is found between its own delimiters.
            found = automaton.iter(f" {text.decode('latin-1')} ") if len(automaton) else ()
            payload = np.fromiter(map(itemgetter(1), found), np.int64)
            crc, length = (payload & 0xFFFFFFFF).astype(np.uint32), payload >> 32
            runs = [crc]
            if words > 1 and len(crc) > 1:
                spaced = join_crcs(np.full(len(crc), space), crc, length)
                for n in range(1, min(words, len(crc))):
                    runs.append(join_crcs(runs[-1][:-1], spaced[n:], length[n:] + 1))
            yield len(crc), np.concatenate(runs) % np.uint32(buckets)


def _stored_features(texts: DataFrame, words: int, buckets: int, name: str) -> DataFrame:
    """``texts`` with the number of words and the features of each text in place of ``text``.

    Finding the words takes most of the time, so it is done once and the buckets
    are stored, as packed integers of :func:`_packing`.
    """
    packing = _packing(buckets)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [(n, f.astype(packing).tobytes()) for n, f in text_features(frame["text"], words, buckets)]
            found = pd.DataFrame(rows, columns=["n_words", "features"], index=frame.index)
            yield pd.concat([frame.drop(columns="text"), found], axis=1)

    others = [f"{c} {kind}" for c, kind in texts.dtypes if c != "text"]
    return materialize(texts.mapInPandas(run, ", ".join([*others, "n_words bigint", "features binary"])), name)


def _packing(buckets: int) -> np.dtype:
    """The smallest integers that hold every bucket."""
    return np.min_scalar_type(buckets - 1)


def _bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """Features of all texts per bucket."""
    packing = _packing(buckets)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(buckets, np.int64)
        for frame in frames:
            counts += np.bincount(np.frombuffer(b"".join(frame["features"]), packing), minlength=buckets)
        yield pd.DataFrame({"bucket": np.nonzero(counts)[0], "n": counts[counts > 0]})

    found = features.select("features").mapInPandas(run, "bucket bigint, n bigint")
    counts = np.zeros(buckets, np.int64)
    # One row per bucket, whatever the size of the corpus.
    for row in found.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the source, each count raised by 1."""
    s, t = source.astype(np.float64), target.astype(np.float64)
    ratio = (t + 1) * (s.sum() + len(s)) / ((s + 1) * (t.sum() + len(t)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def _gumbel(doc_id: Column, seed: int) -> Column:
    """Thousandths of a Gumbel variable that depends on the seed and the document only."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("bigint") + 0.5) / float(2**32)
    return F.floor(-1000 * F.log(-F.log(uniform)))


def importance_resample(
    docs: DataFrame,
    target: DataFrame,
    *,
    percent: int = 10,
    words: int = 1,
    buckets: int = 10_000,
    min_words: int = 20,
    seed: int = 2024,
) -> DataFrame:
    """Weight, score and rank of every document, for a sample that resembles ``target``.

    ``docs`` needs ``doc_id`` (unique, not null) and ``text``, ``target`` only
    ``text``; other columns are ignored.  Words are runs of letters, digits and
    non-ASCII characters, A-Z lower-cased.  Null texts have no words, and texts
    without words weight 0.

    Of the documents with at least ``min_words`` words, ``percent`` percent
    (rounded down) are drawn: those with the highest scores, the smaller doc_id
    first among equals.  Returns doc_id, n_features, weight, score and rank (from
    1; null for documents not drawn).
    """
    features = _stored_features(docs.select("doc_id", "text"), words, buckets, "document_features")
    wanted = _stored_features(target.select("text"), words, buckets, "target_features")
    gains, packing = bucket_gains(_bucket_counts(features, buckets), _bucket_counts(wanted, buckets)), _packing(buckets)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [np.frombuffer(packed, packing) for packed in frame["features"]]
            weights = [int(gains[f].sum()) // max(len(f), 1) for f in found]
            yield frame[["doc_id", "n_words"]].assign(n_features=[len(f) for f in found], weight=weights)

    kind = docs.schema["doc_id"].dataType.simpleString()
    weighed = features.mapInPandas(run, f"doc_id {kind}, n_words bigint, n_features bigint, weight bigint")
    scored = materialize(weighed.withColumn("score", F.col("weight") + _gumbel(F.col("doc_id"), seed)), "scored_documents")
    eligible = scored.filter(F.col("n_words") >= min_words)
    ranked = number_rows(store_ordered(eligible, [F.desc("score"), F.asc("doc_id")], "ranked_documents"), "before")
    rank = F.when(F.col("before") < eligible.count() * percent // 100, F.col("before") + 1)
    columns = ["doc_id", "n_features", "weight", "score"]
    others = scored.filter(F.col("n_words") < min_words).select(*columns, F.lit(None).cast("bigint").alias("rank"))
    return ranked.select(*columns, rank.cast("bigint").alias("rank")).union(others)
