"""Packing of tokenised documents into sequences by the sum-of-squares rule.

Each piece goes where the sum of squares of the numbers of open bins per
remaining gap becomes smallest, which keeps the gaps varied enough for later
pieces to close them.  Pieces are placed from the longest to the shortest, first
where they are cut: sequences that come out full stay as they are.  Only the
others' pieces are dealt to packing groups of bounded size and placed anew, so few
token ids have to move.
"""

from __future__ import annotations

import os
import struct
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.storage import materialize

# Pieces that one task packs.
GROUP_PIECES = 100_000
# Words whose ids a worker remembers.
CACHED_WORDS = 1_000_000

_LITTLE = struct.Struct("<I").pack


class WordEncoder:
    """Encodes texts word by word, each frequent word once.

    White space separates tokens in this kind of tokenizer (lower-casing BPE with
    word ends), so the ids of a text are those of its words.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.known: dict[bytes, bytes] = {}

    def _ids(self, word: bytes) -> bytes:
        text = word.decode("utf-8")
        stem, mark = (text[:-1], text[-1]) if text[-1] in ".,!?;:" else (text, "")
        stem = unicodedata.normalize("NFC", stem).lower()
        if not stem.isalpha() or "\N{GREEK SMALL LETTER FINAL SIGMA}" in stem:
            return b"".join(map(_LITTLE, self.tokenizer.encode(text, add_special_tokens=False).ids))
        # A run of letters is one unit of the model; a single mark behind it is another.
        units = [stem if stem.isascii() else self.spell(stem)[0][0], *mark]
        return b"".join(_LITTLE(t.id) for unit in units for t in self.tokenizer.model.tokenize(unit))

    def encode(self, text: str | None) -> bytes:
        """Token ids as little-endian unsigned 32-bit numbers."""
        words = (text or "").encode("utf-8", "replace").split()
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        known = self.known
        for word in set(words).difference(known):
            known[word] = self._ids(word)
        return b"".join(map(known.__getitem__, words))


def encoder(path: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


_encoders: dict[str, WordEncoder] = {}


def tokenized_pieces(docs: DataFrame, tokenizer: str, length: int, end_id: int) -> DataFrame:
    """Rows doc_id, piece, start, length, ids and ids_crc32 of every document's ids, numbered by ``row``.

    Each document ends with ``end_id``; only one longer than ``length`` is cut.
    Pieces that fill whole sequences with others of their batch have sequence_id
    (below 0) and offset, the others nulls.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, end = encoder(tokenizer).encode, end_id.to_bytes(4, "little")
        # A task has fewer pieces than this leaves room for.
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"], map(encode, batch["text"]), strict=True):
                ids += end
                for piece, start in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[start : start + 4 * length]
                    rows.append((doc_id, piece, start // 4, len(part) // 4, part, zlib.crc32(part)))
            pieces = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids", "ids_crc32"])
            sizes = pieces["length"].to_numpy(np.int64)
            bins, offsets = longest_first(sizes, length)
            full = np.bincount(bins, sizes)[bins] == length
            places = {"sequence_id": -1 - row - bins, "offset": offsets}
            yield pieces.assign(
                row=row + np.arange(len(pieces)), **{c: pd.Series(v, dtype="Int64").where(full) for c, v in places.items()}
            )
            row += len(pieces)

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary, ids_crc32 bigint, row bigint, sequence_id bigint, offset bigint"
    return docs.select("doc_id", "text").mapInPandas(cut, schema)


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each piece, placed in the order given."""
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    counts = np.zeros(capacity + 1, np.int64)
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    made = 0
    for i, size in enumerate(lengths.tolist()):
        # Change of the sum when a bin with gap g gets the piece: 2 * (N(g - size) - N(g)) + 2.
        change = counts[: capacity + 1 - size] - counts[size:]
        if size < capacity:
            change[0] = -counts[size]
        change[counts[size:] == 0] = np.iinfo(np.int64).max
        change[-1] = counts[capacity - size] if size < capacity else -1
        gap = int(change.argmin()) + size
        if gap == capacity:
            bins[i], made = made, made + 1
        else:
            bins[i] = open_bins[gap].pop()
            counts[gap] -= 1
        offsets[i] = capacity - gap
        if gap > size:
            open_bins[gap - size].append(bins[i])
            counts[gap - size] += 1
    return bins, offsets


def longest_first(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each piece, placed from the longest to the shortest."""
    order = np.argsort(-lengths, kind="stable")
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    bins[order], offsets[order] = sum_of_squares(lengths[order], capacity)
    return bins, offsets


def pack(docs: DataFrame, tokenizer: str, *, length: int = 4096, end_id: int = 1) -> DataFrame:
    """All documents as pieces of sequences of at most ``length`` tokens.

    ``docs`` needs ``doc_id`` (unique, not null) and ``text``; other columns are
    ignored.  ``tokenizer`` is the path of a tokenizer file that every executor
    can read.  A null or empty text is just ``end_id``.

    Returns doc_id, piece (from 0), start (ids of the document before it),
    length, ids (little-endian unsigned 32-bit), ids_crc32, sequence_id and
    offset (place in the sequence; pieces leave no gap).
    """
    pieces = materialize(tokenized_pieces(docs, tokenizer, length, end_id), "pieces")
    left = pieces.filter("sequence_id is null").drop("sequence_id", "offset")
    groups = left.count() // GROUP_PIECES + 1

    def place(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("row")
        bins, offsets = longest_first(rows["length"].to_numpy(), length)
        return rows[["row"]].assign(sequence_id=bins * groups + key[0], offset=offsets)

    lengths = left.select("row", "length", F.pmod(F.xxhash64("row"), F.lit(groups)).alias("g"))
    places = materialize(lengths.groupBy("g").applyInPandas(place, "row bigint, sequence_id bigint, offset bigint"), "places")
    return pieces.filter("sequence_id is not null").unionByName(left.join(places, "row")).drop("row")
