"""Near-duplicate documents by min-max hashing.

A document is the set of its distinct word shingles.  Under each random
permutation both the smallest and the largest value of the set are kept, so
one evaluation gives two signature values.  Values are cut into bands; documents
that agree on a whole band are candidates, and a candidate becomes a link only
when the Jaccard similarity of the full shingle sets reaches the threshold.

Documents with equal shingle sets are merged before any comparison.  In a band
bucket every member is compared with the smallest one; once these links have
been joined into components, documents of a bucket that still lie in different
components are compared in blocks: first by bit maps that can only rule a pair
out, then, where a document has a possible partner left, by full sets.  Pairs are
never rows.  A large group of copies thus costs a few comparisons per member,
documents that share a template cost a few bytes, and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.words import hash_words, mix, spaced_words
from strata.operators.storage import materialize

# 40 bands of 6 values: a pair at similarity 0.8 shares no band in 5 of a million cases.
BANDS = 40
BAND_VALUES = 6
# Shingles hashed at once; bounds the memory that a very long text takes.
BLOCK = 4096
# Shingles of one side when two blocks of a bucket are compared in a task.
BLOCK_SHINGLES = 1_000_000
# Least bits a shingle in the bit map of a document.
MAP_BITS = 4


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the word shingles of ``text``; a shorter text is one shingle."""
    found = spaced_words(text)
    if not found:
        return np.empty(0, np.uint64)
    hashes = hash_words(found)
    size = min(words, len(hashes))
    rolled = np.zeros(len(hashes) - size + 1, np.uint64)
    for i in range(size):
        rolled = mix(rolled + hashes[i : i + len(rolled)] + np.uint64(i + 1))
    return np.unique(rolled)


def min_max_signature(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Smallest and largest value of the set under each permutation (factor)."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    low = np.full(len(factors), 2**32 - 1, np.uint32)
    high = np.zeros(len(factors), np.uint32)
    for start in range(0, len(short), BLOCK):
        values = short[None, start : start + BLOCK] * factors[:, None]
        np.minimum(low, values.min(axis=1), out=low)
        np.maximum(high, values.max(axis=1), out=high)
    return np.concatenate([low, high])


def _signatures(words: int, bands: int, band_values: int):
    """Arrow function: documents to set size, set key and band keys."""
    random = np.random.default_rng(7)
    factors = random.integers(0, 2**32, (bands * band_values + 1) // 2, dtype=np.uint32) | np.uint32(1)
    order = random.permutation(2 * len(factors))[: bands * band_values]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, found = [], [], []
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py(), words)
                sizes.append(len(shingles))
                if not len(shingles):
                    keys.append(None)
                    found.append(None)
                    continue
                spread = mix(shingles)
                keys.append(shingles.sum().tobytes() + spread.sum().tobytes())
                values = min_max_signature(shingles, factors)[order].astype(np.uint64).reshape(bands, band_values)
                band = np.arange(bands, dtype=np.uint64)
                for i in range(band_values):
                    band = mix(band + values[:, i])
                found.append(band.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(sizes, pa.int64()),
                    pa.array(keys, pa.binary()),
                    pa.array(found, pa.list_(pa.int64())),
                ],
                names=["doc_id", "n_shingles", "set_key", "bands"],
            )

    return run


def _confirmed(words: int, percent: int):
    """Arrow function: keeps the pairs whose full sets reach the similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, last_set = None, None
        for batch in batches:
            keep = []
            for text_a, text_b in zip(batch.column("text_a"), batch.column("text_b"), strict=True):
                first, second = text_a.as_py(), text_b.as_py()
                if second != last:
                    last, last_set = second, shingle_set(second, words)
                own = shingle_set(first, words)
                both = len(np.intersect1d(own, last_set, assume_unique=True))
                keep.append(100 * both >= percent * (len(own) + len(last_set) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def confirm_pairs(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose texts' shingle sets are similar enough."""
    named = lambda c: texts.select(F.col("doc_id").alias(c), F.col("text").alias(f"text_{c}"))
    both = pairs.join(named("a"), "a").join(named("b"), "b").select("a", "b", "text_a", "text_b")
    return both.mapInArrow(_confirmed(words, percent), "a bigint, b bigint")


def _links_between(first: pd.DataFrame, second: pd.DataFrame, percent: int) -> Iterator[tuple[int, int]]:
    """One link per document of ``first`` and component of ``second`` that are similar enough."""
    sizes = second["shingles"].map(len).to_numpy()
    owners = np.repeat(np.arange(len(second)), sizes)
    values = np.concatenate(second["shingles"].to_list())
    order = np.argsort(values, kind="stable")
    values, owners = values[order], owners[order]
    ids, components = second["doc_id"].to_numpy(), second["component"].to_numpy()
    for doc_id, component, own in zip(first["doc_id"], first["component"], first["shingles"], strict=True):
        starts, ends = np.searchsorted(values, own, "left"), np.searchsorted(values, own, "right")
        lengths = ends - starts
        places = np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        both = np.bincount(owners[places], minlength=len(second))
        alike = (100 * both >= percent * (len(own) + sizes - both)) & (components != component)
        for i in np.unique(components[alike], return_index=True)[1]:
            yield doc_id, ids[alike][i]


def bit_map(shingles: np.ndarray) -> np.ndarray:
    """Bits at the places that the shingles name, in a power of two of 64-bit numbers.

    Two sets differ in at least as many shingles as their maps do in bits.
    """
    bits = max(64, 1 << (MAP_BITS * len(shingles) - 1).bit_length())
    places = np.zeros(bits, bool)
    places[shingles & np.uint64(bits - 1)] = True
    return np.packbits(places).view(np.uint64)


def _bit_maps(words: int):
    """Arrow function: adds set size and bit map to documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py(), words) for text in batch.column("text")]
            sizes, maps = pa.array(map(len, sets), pa.int64()), pa.array([bit_map(s).tobytes() for s in sets], pa.binary())
            columns = [batch.column("doc_id"), batch.column("text"), sizes, maps]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text", "n_shingles", "map"])

    return run


def _by_width(rows: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and bit maps of the rows, those with maps of one width together."""
    widths = rows["map"].map(len).to_numpy()
    for width in np.unique(widths):
        places = np.flatnonzero(widths == width)
        yield places, np.frombuffer(b"".join(rows["map"].iloc[places]), np.uint64).reshape(len(places), -1)


def _folded(maps: np.ndarray, longs: int) -> np.ndarray:
    """The maps as they would be with fewer bits."""
    return np.bitwise_or.reduce(maps.reshape(len(maps), -1, longs), axis=1)


def _with_possible_partner(first: pd.DataFrame, second: pd.DataFrame, percent: int) -> np.ndarray:
    """Which documents of ``first`` may be similar enough to one of ``second`` in another component."""
    found = np.zeros(len(first), bool)
    sizes, components = first["n_shingles"].to_numpy(), first["component"].to_numpy()
    for others, other_maps in _by_width(second):
        other_sizes, other_components = (second[c].to_numpy()[others] for c in ("n_shingles", "component"))
        for places, maps in _by_width(first):
            longs = min(maps.shape[1], other_maps.shape[1])
            short = _folded(other_maps, longs)
            for i, own in zip(places, _folded(maps, longs), strict=True):
                fits = 100 * np.minimum(other_sizes, sizes[i]) >= percent * np.maximum(other_sizes, sizes[i])
                fits = np.flatnonzero(fits & (other_components != components[i]))
                if len(fits) and not found[i]:
                    differing = np.bitwise_count(short[fits] ^ own).sum(axis=1, dtype=np.int64)
                    found[i] = np.any((100 + percent) * differing <= (100 - percent) * (other_sizes[fits] + sizes[i]))
    return found


def _in_blocks(members: DataFrame) -> DataFrame:
    """Members (band, doc_id, component, n_shingles) of buckets, dealt to pairs (i, j) of blocks of bounded size."""
    blocks = members.groupBy("band").agg(F.ceil(F.sum("n_shingles") / F.lit(BLOCK_SHINGLES)).cast("int").alias("blocks"))
    return (
        members.join(blocks, "band")
        .withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"i": F.least("own", "other"), "j": F.greatest("own", "other")})
        .drop("blocks", "other")
    )


def links_in_buckets(members: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) between documents of one bucket that lie in different components.

    ``members`` has band, doc_id and component.  A document is linked with one
    document at least of every component of the bucket that holds a similar one.
    """
    # All texts are searched once; both comparisons read the few that are needed.
    needed = texts.join(members.select("doc_id").distinct(), "doc_id").select("doc_id", "text")
    needed = materialize(
        needed.mapInArrow(_bit_maps(words), "doc_id bigint, text string, n_shingles bigint, map binary"), "bucket_texts"
    )
    members = members.join(needed.drop("text"), "doc_id")

    def narrow(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        first, second = rows[rows["own"] == key[1]], rows[rows["own"] == key[2]]
        kept = [first[_with_possible_partner(first, second, percent)]]
        if key[1] != key[2]:
            kept.append(second[_with_possible_partner(second, first, percent)])
        return pd.concat(kept)[["band", "doc_id", "component", "n_shingles"]]

    columns = "band bigint, doc_id bigint, component bigint, n_shingles bigint"
    likely = _in_blocks(members).groupBy("band", "i", "j").applyInPandas(narrow, columns).distinct()
    likely = materialize(likely, "likely_members")

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.assign(shingles=[shingle_set(text, words) for text in rows["text"]])
        first, second = rows[rows["own"] == key[1]], rows[rows["own"] == key[2]]
        found = _links_between(first, second, percent) if len(first) and len(second) else ()
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    dealt = _in_blocks(likely).join(needed.select("doc_id", "text"), "doc_id")
    return dealt.groupBy("band", "i", "j").applyInPandas(compare, "a bigint, b bigint")


def near_duplicates(
    docs: DataFrame,
    *,
    words: int = 5,
    percent: int = 80,
    bands: int = BANDS,
    band_values: int = BAND_VALUES,
) -> DataFrame:
    """Component of near-duplicates of every document.

    ``docs`` needs ``doc_id`` (unique, not null) and ``text``; other columns are
    ignored.  Two documents are linked when 100 * intersection >= ``percent`` *
    union of their sets of ``words``-word shingles (words lie between ASCII white
    space, A-Z lower-cased).  A text with fewer words is one shingle; a null or
    blank text has an empty set and no links.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable over
    links, itself included) and kept (doc_id = component_id).  An empty table
    gives an empty result.
    """
    source = docs.select("doc_id", "text")
    signed = materialize(
        source.mapInArrow(
            _signatures(words, bands, band_values),
            "doc_id bigint, n_shingles bigint, set_key binary, bands array<bigint>",
        ),
        "signatures",
    )
    sets = signed.filter(F.col("set_key").isNotNull())
    groups = sets.groupBy("set_key").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    copies = (
        sets.select("doc_id", "set_key")
        .join(groups.filter("copies > 1"), "set_key")
        .filter("doc_id != first_id")
        .select("doc_id", "first_id")
    )
    copies = materialize(copies, "equal_sets")

    banded = sets.join(copies.select("doc_id"), "doc_id", "left_anti").select(
        "doc_id", F.explode("bands").alias("band")
    )
    buckets = banded.groupBy("band").agg(F.min("doc_id").alias("b"), F.count(F.lit(1)).alias("members"))
    members = materialize(
        banded.join(buckets.filter("members > 1"), "band").select("band", "doc_id", "b", "members"), "buckets"
    )
    stars = members.filter("doc_id != b").select(F.col("doc_id").alias("a"), "b").distinct()
    links = materialize(confirm_pairs(stars, source, words, percent), "star_links")

    # Documents of one bucket that no chain of links joins yet.
    placed = connected_components(links.select(F.col("a").alias("u"), F.col("b").alias("v")))
    crowded = (
        members.filter("members > 2 and doc_id != b")
        .join(placed, members["doc_id"] == placed["node"], "left")
        .select("band", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    )
    # Documents that share several bands often fill buckets with the same members; one of these is enough.
    same = [F.bit_xor(F.xxhash64(F.lit(i), "doc_id")).alias(f"h{i}") for i in range(2)]
    mixed = crowded.groupBy("band").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("size"), *same
    )
    mixed = mixed.filter("low != high").groupBy("size", "h0", "h1").agg(F.min("band").alias("band"))
    crowded = materialize(crowded.join(mixed.select("band"), "band"), "crowded")
    links = links.union(links_in_buckets(crowded, source, words, percent))
    edges = links.select(F.col("a").alias("u"), F.col("b").alias("v")).union(copies)
    final = connected_components(edges)
    return (
        signed.select("doc_id", "n_shingles")
        .join(final, signed["doc_id"] == final["node"], "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def drop_near_duplicates(docs: DataFrame, *, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document, the smallest doc_id, of every group of near-duplicates."""
    others = near_duplicates(docs, words=words, percent=percent).filter(~F.col("kept"))
    return docs.join(others.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
