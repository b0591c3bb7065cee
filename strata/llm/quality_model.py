"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages of which only the bag is labelled.  Every
passage is encoded from its byte histogram and the variety of its words; gated
attention learns from the document labels which passages matter, and the
weighted sum of the encoded passages is scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PASSAGE_BYTES = 512
FEATURES = 258
HIDDEN, ATTENTION = 16, 8
# Labelled documents that the model is fitted on at most.
TRAINING_DOCS = 4000


def passages(text: str | None) -> np.ndarray:
    """One row of features per passage of the whole text; an empty text is one empty passage."""
    data = (text or "").encode("utf-8", "replace")
    pieces = [data[i : i + PASSAGE_BYTES] for i in range(0, max(1, len(data)), PASSAGE_BYTES)]
    out = np.zeros((len(pieces), FEATURES), np.float32)
    for row, piece in zip(out, pieces, strict=True):
        words = piece.split()
        row[:256] = np.bincount(np.frombuffer(piece, np.uint8), minlength=256)
        row[256] = len(set(words)) / max(1, len(words))
        row[257] = len(piece) / PASSAGE_BYTES
    out[:, :256] = np.sqrt(out[:, :256] / np.maximum(1, out[:, :256].sum(axis=1, keepdims=True)))
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _forward(p: dict[str, np.ndarray], x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
    """All layers for the passages ``x`` of the bags that begin at ``starts``."""
    sizes = np.diff(np.append(starts, len(x)))
    h = np.tanh(x @ p["encode"] + p["encode_bias"])
    t, g = np.tanh(h @ p["value"]), _sigmoid(h @ p["gate"])
    raw = (t * g) @ p["attend"]
    weight = np.exp(raw - np.repeat(np.maximum.reduceat(raw, starts), sizes))
    weight /= np.repeat(np.add.reduceat(weight, starts), sizes)
    bag = np.add.reduceat(weight[:, None] * h, starts)
    return {"h": h, "t": t, "g": g, "weight": weight, "bag": bag, "score": _sigmoid(bag @ p["out"] + p["out_bias"]), "sizes": sizes}


def fit(bags: list[np.ndarray], labels: np.ndarray, *, steps: int = 400, rate: float = 0.02, decay: float = 1e-4) -> dict[str, np.ndarray]:
    """Weights that minimise the log loss of the document labels (Adam, all bags at once)."""
    random = np.random.default_rng(0)
    shapes = {
        "encode": (FEATURES, HIDDEN), "encode_bias": (HIDDEN,), "value": (HIDDEN, ATTENTION), "gate": (HIDDEN, ATTENTION),
        "attend": (ATTENTION,), "out": (HIDDEN,), "out_bias": (1,),
    }
    p = {k: random.normal(0, 0.0 if k.endswith("bias") else 0.3, s).astype(np.float32) for k, s in shapes.items()}
    first, second = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    x, starts = np.concatenate(bags), np.cumsum([0, *map(len, bags[:-1])])
    for step in range(1, steps + 1):
        a = _forward(p, x, starts)
        error = ((a["score"] - labels) / len(labels)).astype(np.float32)
        d_bag = np.repeat(error, a["sizes"])[:, None] * p["out"]
        per_passage = (a["h"] * d_bag).sum(axis=1)
        mean = np.add.reduceat(a["weight"] * per_passage, starts)
        d_raw = (a["weight"] * (per_passage - np.repeat(mean, a["sizes"])))[:, None]
        d_t = d_raw * p["attend"] * a["g"] * (1 - a["t"] ** 2)
        d_g = d_raw * p["attend"] * a["t"] * a["g"] * (1 - a["g"])
        d_h = (a["weight"][:, None] * d_bag + d_t @ p["value"].T + d_g @ p["gate"].T) * (1 - a["h"] ** 2)
        slopes = {
            "encode": x.T @ d_h, "encode_bias": d_h.sum(axis=0), "value": a["h"].T @ d_t, "gate": a["h"].T @ d_g,
            "attend": (d_raw * a["t"] * a["g"]).sum(axis=0), "out": a["bag"].T @ error, "out_bias": error.sum(keepdims=True),
        }
        for k, slope in slopes.items():
            slope = slope + decay * p[k]
            first[k] += 0.1 * (slope - first[k])
            second[k] += 0.01 * (slope**2 - second[k])
            p[k] -= rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    return p


def held_out(doc_id: str = "doc_id") -> F.Column:
    """A fixed quarter of the documents whose labels are never learned."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def score_quality(docs: DataFrame, labels: DataFrame, *, training_docs: int = TRAINING_DOCS) -> DataFrame:
    """Quality score of every document.

    ``docs`` needs ``doc_id`` (unique, not null) and ``text``; ``labels`` needs
    ``doc_id`` and ``quality`` (0 or 1).  Other columns are ignored.  The model
    learns from at most ``training_docs`` labelled documents outside the held-out
    quarter, taken in the order of a hash, and every whole text is scored.  A null
    text counts as empty.  Without labels every score is near 0.5.

    Returns doc_id, held_out, score (0 to 1) and predicted (1 from 0.7).
    """
    known = labels.filter(~held_out() & F.col("quality").isNotNull()).select("doc_id", "quality")
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_docs)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(features=[passages(text).tobytes() for text in batch["text"]]).drop(columns="text")

    sample = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
    sample = sample.mapInPandas(encode, "doc_id bigint, quality int, features binary").toPandas().sort_values("doc_id")
    bags = [np.frombuffer(f, np.float32).reshape(-1, FEATURES) for f in sample["features"]]
    weights = fit(bags or [passages("")], sample["quality"].to_numpy(np.float32) if bags else np.array([0.5], np.float32))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores = [float(_forward(weights, passages(text), np.array([0]))["score"][0]) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": scores})

    scored = docs.select("doc_id", "text").mapInPandas(score, "doc_id bigint, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
