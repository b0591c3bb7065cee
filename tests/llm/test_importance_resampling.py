"""Importance resampling against plain word counts, on made-up texts."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from strata.llm import importance_resampling as resampling

DOCS = "doc_id bigint, text string, rank string, weight int"


def _features(text, words):
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(found[i : i + n]) for n in range(1, words + 1) for i in range(len(found) - n + 1)]
    return len(found), [zlib.crc32(run.encode()) % 500 for run in runs]


def _texts(seed=4):
    r = random.Random(seed)
    vocabulary = ["river", "Stone", "été", "ÉTÉ", "日本", "a1", "w" * 300, "gate\xa0x", "x"]
    texts = ["".join(r.choice(vocabulary) + r.choice([" ", ", ", "\n", "--"]) for _ in range(r.randrange(60))) for _ in range(120)]
    return [*texts, *texts[:20], None, "", " .,\x00", "One", "x " * 50_000]


@pytest.mark.parametrize("words", [1, 3])
def test_equals_plain_counts(spark, words):
    texts, items = _texts(), ["river gate, river STONE", "日本 river", None]
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)], DOCS)
    target = spark.createDataFrame([(t,) for t in items], "text string")
    got = resampling.importance_resample(docs, target, words=words, buckets=500, percent=30).collect()
    features = [_features(t, words) for t in texts]
    source, wanted = (Counter(b for _, f in fs for b in f) for fs in (features, [_features(t, words) for t in items]))
    n, m = source.total() + 500, wanted.total() + 500
    rows = {}
    for i, (_, found) in enumerate(features):
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * n / ((source[b] + 1) * m))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    order = sorted((i for i in rows if features[i][0] >= 20), key=lambda i: (-rows[i][2], i))
    for rank, i in enumerate(order[: len(order) * 30 // 100], 1):
        rows[i][3] = rank
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in got} == rows


def test_joined_crcs():
    pairs = [(b"", b""), (b"a", b""), (b"", b"b"), (b"river", b" stone"), ("été".encode(), b"\0" * 1000), (b"x", b"y" * 70_000)]
    first, second = (np.array([zlib.crc32(p[k]) for p in pairs], np.uint32) for k in (0, 1))
    joined = resampling.join_crcs(first, second, np.array([len(b) for _, b in pairs]))
    assert joined.tolist() == [zlib.crc32(a + b) for a, b in pairs]


def test_blocks_do_not_change_features(monkeypatch):
    texts = pd.Series(_texts())
    whole = [(n, f.tolist()) for n, f in resampling.text_features(texts, 2, 500)]
    monkeypatch.setattr(resampling, "BLOCK_BYTES", 100)
    assert [(n, f.tolist()) for n, f in resampling.text_features(texts, 2, 500)] == whole


def test_words_are_found_once(spark):
    reads = spark.sparkContext.accumulator(0)

    def count(frames):
        for frame in frames:
            reads.add(len(frame))
            yield frame

    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(_texts())], DOCS)
    resampling.importance_resample(docs.mapInPandas(count, DOCS), docs).collect()
    assert reads.value == len(_texts())


def test_no_documents(spark):
    empty = spark.createDataFrame([], DOCS)
    assert resampling.importance_resample(empty, empty).count() == 0
