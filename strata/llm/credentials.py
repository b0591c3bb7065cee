"""Secret scan that links the parts of multipart credentials.

Strong patterns are reported wherever they occur.  Weak candidates (user names,
endpoints, opaque strings) say little alone; they are reported when
complementary parts lie in one scope, found by an interval join of the
candidates of a text.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame

# Strong kinds: pattern, group whose length counts, least length.
STRONG = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        2,
        12,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]{14,}"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}
# Weak kinds by the part of a credential that they can be.
WEAK = {
    "login": re.compile(r"""\b(?:user|username|login|account|client_id|access_id)["']?\x20*[:=]\x20*["']?[\w.@+-]{3,64}""", re.I | re.A),
    "endpoint": re.compile(r"\b(?:https?|ftp|jdbc:[a-z]{2,16}|postgres|mysql|mongodb|redis|amqp)://[^\s\"'<>]{4,}", re.A),
    "opaque": re.compile(r"(?<![A-Za-z0-9+/=_-])(?=[a-z+/_-]*[A-Z0-9])(?=[A-Z0-9+/_-]*[a-z])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{20,}={0,2}"),
}
PARTS = {"access": "identifier", "login": "identifier", "endpoint": "endpoint", "assign": "secret", "hex": "secret", "opaque": "secret"}
# Parts of one credential lie at most so many characters apart.
SCOPE = 300

Span = tuple[str, int, int]


def strong_spans(text: str) -> list[Span]:
    """Matches of the strong patterns as (kind, start, end), in order."""
    found = [
        (kind, *match.span())
        for kind, (pattern, group, least) in STRONG.items()
        for match in pattern.finditer(text)
        if len(match[group]) >= least
    ]
    order = list(STRONG)
    return sorted(found, key=lambda span: (span[1], order.index(span[0])))


def linked_spans(text: str, strong: list[Span], scope: int = SCOPE) -> list[Span]:
    """Weak candidates with an identifier, a secret or an endpoint beside them that completes them.

    A secret needs an identifier or an endpoint within ``scope`` characters, an
    identifier or endpoint needs a secret.  The gap counts, from the end of one
    to the start of the other.
    """
    weak = [(kind, *match.span()) for kind, pattern in WEAK.items() for match in pattern.finditer(text)]
    # A candidate that overlaps a strong span is part of it: the furthest end before its own end lies behind its start.
    starts = [start for _, start, _ in strong]
    furthest = list(accumulate((end for _, _, end in strong), max))
    weak = [s for s in weak if not (before := bisect_left(starts, s[2])) or furthest[before - 1] <= s[1]]
    # Starts in order, and the furthest end of the parts up to each.
    places: dict[bool, tuple[list[int], list[int]]] = {True: ([], []), False: ([], [])}
    for kind, start, end in sorted([*strong, *weak], key=lambda span: span[1]):
        begins, ends = places[PARTS[kind] == "secret"]
        begins.append(start)
        ends.append(max(end, ends[-1]) if ends else end)
    out = []
    for kind, start, end in weak:
        begins, ends = places[PARTS[kind] != "secret"]
        before = bisect_right(begins, end + scope)
        if before and ends[before - 1] >= start - scope:
            out.append((kind, start, end))
    return out


def find_credentials(docs: DataFrame, *, scope: int = SCOPE) -> DataFrame:
    """Credentials of every document, as spans of code points with the end exclusive.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, and a null
    text has no spans.  Returns doc_id, strong (spans of the kinds assign, access
    and hex) and linked (weak candidates of the kinds login, endpoint and opaque
    that complementary parts confirm), each in text order.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            strong = [strong_spans(text or "") for text in batch["text"]]
            linked = [
                sorted(linked_spans(text or "", found, scope), key=lambda s: (s[1], s[0]))
                for text, found in zip(batch["text"], strong, strict=True)
            ]
            named = lambda spans: [{"kind": k, "start": a, "end": b} for k, a, b in spans]
            yield pd.DataFrame(
                {"doc_id": batch["doc_id"], "strong": list(map(named, strong)), "linked": list(map(named, linked))}
            )

    span = "array<struct<kind: string, start: bigint, end: bigint>>"
    return docs.select("doc_id", "text").mapInPandas(scan, f"doc_id bigint, strong {span}, linked {span}")
