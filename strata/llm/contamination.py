"""Benchmark decontamination with a generalised suffix automaton.

The automaton of all test items accepts every run of consecutive item words.
A document's words are fed through it one after the other; the state knows the
longest run of item words that ends at the current word, so a document is read
once however many items there are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.storage import materialize

# Item words of one automaton; larger benchmarks are matched block by block.
BLOCK_WORDS = 500_000

# Bytes that are part of a word after lower-casing: digits, a-z and all of non-ASCII.
_WORD = {*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)}
_FOLD = bytes((b + 32 if 65 <= b <= 90 else b) if (b + 32 if 65 <= b <= 90 else b) in _WORD else 32 for b in range(256))


def normalised_words(text: str | None) -> list[bytes]:
    """Lower-cased words of digits, letters and non-ASCII characters; none for null."""
    return text.encode("utf-8", "replace").translate(_FOLD).split() if text else []


class ItemAutomaton:
    """Suffix automaton over the words of several items.

    A window is ``window`` consecutive words of an item, or all words of a
    shorter one.
    """

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int) -> None:
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        owners: list[set[str]] = [set()]
        short: list[list[tuple[int, str]]] = [[]]
        for item, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
                while len(owners) < len(self.next):
                    owners.append(set())
                    short.append([])
                if len(words) >= window:
                    owners[last].add(item)
            if words and len(words) < window:
                short[last].append((len(words), item))
        # Longer states first: a state's items also end in every shorter suffix of it.
        order = sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True)
        for state in order:
            if self.length[self.link[state]] >= window:
                owners[self.link[state]] |= owners[state]
        # What ends at a state: (words, item) of every window that is a suffix of it.
        self.ends: list[tuple[tuple[int, str], ...]] = [()] * len(self.next)
        for state in reversed(order):
            ends = self.ends[self.link[state]] + tuple(short[state])
            if self.length[self.link[state]] < window <= self.length[state]:
                ends += tuple((window, item) for item in owners[state])
            self.ends[state] = ends
        self.words = {word for _, words in items for word in words}
        self.shortest = min([window, *(len(words) for _, words in items if words)])

    def _extend(self, last: int, word: bytes) -> int:
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        state = self._add({}, self.length[last] + 1, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last >= 0:
            known = self.next[last][word]
            self.link[state] = (
                known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
            )
        return state

    def _split(self, last: int, word: bytes, known: int) -> int:
        copy = self._add(dict(self.next[known]), self.length[last] + 1, self.link[known])
        self.link[known] = copy
        while last >= 0 and self.next[last].get(word) == known:
            self.next[last][word] = copy
            last = self.link[last]
        return copy

    def _add(self, following: dict[bytes, int], length: int, link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Disjoint spans of words inside windows, in order, and the items of these windows."""
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        # Only stretches of item words can hold a window.
        known = bytes(map(self.words.__contains__, words))
        for stretch in re.finditer(b"\x01{%d,}" % self.shortest, known):
            state = length = 0
            for end, word in enumerate(islice(words, *stretch.span()), stretch.start() + 1):
                while word not in self.next[state]:
                    state = self.link[state]
                    length = self.length[state]
                state = self.next[state][word]
                length += 1
                if length < self.shortest:
                    continue
                hit = 0
                for size, item in self.ends[state]:
                    if size <= length:
                        items.add(item)
                        hit = max(hit, size)
                if hit:
                    start = end - hit
                    while spans and spans[-1][1] >= start:
                        start = min(start, spans.pop()[0])
                    spans.append((start, end))
        return spans, items


def _blocks(benchmark: DataFrame, window: int, block_words: int) -> Iterator[list[tuple[str, list[bytes]]]]:
    """Items in blocks of bounded size; a longer item is cut into parts that overlap by a window."""
    block, size = [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        words = normalised_words(row.text)
        for start in range(0, max(1, len(words) - window + 1), block_words):
            part = words[start : start + block_words + window - 1]
            if block and size + len(part) > block_words:
                yield block
                block, size = [], 0
            block.append((str(row.item_id), part))
            size += len(part)
    yield block


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, *, window: int = 10, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Where benchmark windows occur in documents.

    ``docs`` needs ``doc_id`` (unique, not null) and ``text``, ``benchmark`` needs
    ``item_id`` and ``text``; other columns are ignored.  Null and wordless texts
    have no words, so they contain nothing and are contained in nothing; rows of
    one item_id count as one item.

    Returns doc_id, n_words, spans (disjoint [start, end) word ranges that lie in
    windows) and item_ids (sorted as strings), one row per document.
    """
    context = docs.sparkSession.sparkContext
    passes = []
    for block in _blocks(benchmark, window, block_words):
        automaton = context.broadcast(ItemAutomaton(block, window))

        def scan(batches: Iterator[pd.DataFrame], automaton=automaton) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = []
                for text in batch["text"]:
                    words = normalised_words(text)
                    spans, items = automaton.value.scan(words)
                    rows.append((len(words), [{"start": a, "end": b} for a, b in spans], sorted(items)))
                out = pd.DataFrame(rows, columns=["n_words", "spans", "item_ids"])
                yield out.assign(doc_id=batch["doc_id"])

        schema = "n_words bigint, spans array<struct<start: bigint, end: bigint>>, item_ids array<string>, doc_id bigint"
        passes.append(docs.select("doc_id", "text").mapInPandas(scan, schema))
    found = passes[0]
    if len(passes) > 1:
        for other in passes[1:]:
            found = found.union(other)
        found = found.groupBy("doc_id").agg(
            F.max("n_words").alias("n_words"),
            F.flatten(F.collect_list("spans")).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("item_ids"),
        )
        found = found.withColumn("spans", _joined("spans"))
    return found.select("doc_id", "n_words", "spans", "item_ids")


def _joined(spans: str) -> F.Column:
    """Spans in order, those that touch or overlap as one."""
    return F.expr(f"""
        aggregate(array_sort({spans}), cast(array() as array<struct<start: bigint, end: bigint>>), (done, s) ->
            if(size(done) > 0 and element_at(done, -1).end >= s.start,
               concat(slice(done, 1, size(done) - 1),
                      array(struct(element_at(done, -1).start as start, greatest(element_at(done, -1).end, s.end) as end))),
               concat(done, array(s))))""")


def remove_contamination(
    docs: DataFrame, benchmark: DataFrame, *, window: int = 10, max_coverage: float = 0.5
) -> DataFrame:
    """``docs`` without benchmark passages.

    Words inside windows are cut out together with what separates them.  A
    document of which more than ``max_coverage`` of the words are hit goes
    altogether.  Columns stay; ``n_chars``, where it exists, is the new length.
    """
    hit_words = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    hits = materialize(
        find_contamination(docs, benchmark, window=window)
        .filter(F.size("spans") > 0)
        .select("doc_id", F.col("spans").alias("_hit_spans"), (hit_words / F.col("n_words")).alias("_coverage")),
        "contamination",
    )

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(text=[cut_words(t, s) for t, s in zip(batch["text"], batch["_hit_spans"], strict=True)])

    mended = docs.join(hits.filter(F.col("_coverage") <= max_coverage), "doc_id").select(*docs.columns, "_hit_spans")
    mended = mended.mapInPandas(cut, mended.schema).drop("_hit_spans")
    if "n_chars" in docs.columns:
        mended = mended.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return docs.join(hits, "doc_id", "left_anti").select(*docs.columns).union(mended)


def cut_words(text: str, spans: list[dict[str, int]]) -> str:
    """``text`` without the words of the given spans; the rest stays as it is."""
    data = text.encode("utf-8", "replace")
    places = [m.span() for m in re.finditer(rb"[^ ]+", data.translate(_FOLD))]
    kept, at = [], 0
    for span in spans:
        kept.append(data[at : places[span["start"]][0]])
        at = places[span["end"]][0] if span["end"] < len(places) else len(data)
    return b"".join([*kept, data[at:]]).decode("utf-8")
