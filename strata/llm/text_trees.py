"""Merkle fingerprints of texts, in column functions only.

A text is a tree of sections, paragraphs and short runs of characters.  Every
node is the SHA-256 of its children, so equal roots mean equal texts.  Below the
root a fingerprint keeps the first digits of every run's hash in the shape of the
tree: two fingerprints tell, without the texts, how alike these are and in which
paragraphs they differ.

A fingerprint is the root (64 hex digits), then the sections, each after a ``/``;
their paragraphs, separated by ``.``; and in these 8 hex digits per run.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.llm.columns import let

ROOT_DIGITS = 64
RUN_DIGITS = 8
# A section begins after an empty line and at a Markdown heading.
SECTION_START = r"(?<=\n\n)(?!\n|\z)|(?<=\n)(?=#{1,6} )"
# A paragraph is a line with the line feeds that follow it.
PARAGRAPH_START = r"(?<=\n)(?!\n|\z)"
# A run ends with its sentence, or after 80 characters of a longer one.  Runs begin
# anew with every sentence, so an edit changes no run of the sentences around it.
RUN = r"(?s).{1,80}?(?:[.!?]\s+|[。！？])|.{1,80}"


def _node(children: Column) -> Column:
    return F.sha2(F.array_join(children, ""), 256)


def _paragraph(text: Column) -> Column:
    """Hash of a paragraph and the first digits of its runs' hashes."""
    runs = F.transform(F.regexp_extract_all(text, F.lit(RUN), F.lit(0)), lambda run: F.sha2(run, 256))
    return let(
        runs,
        lambda hashes: F.struct(
            _node(hashes).alias("hash"),
            F.array_join(F.transform(hashes, lambda h: F.substring(h, 1, RUN_DIGITS)), "").alias("runs"),
        ),
    )


def _parent(parts: Column, separator: str) -> Column:
    """The node above ``parts`` and their runs, separated."""
    return let(parts, lambda p: F.struct(_node(p["hash"]).alias("hash"), F.array_join(p["runs"], separator).alias("runs")))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text; a null text counts as empty."""
    sections = F.transform(
        F.split(F.coalesce(text, F.lit("")), SECTION_START),
        lambda section: _parent(F.transform(F.split(section, PARAGRAPH_START), _paragraph), "."),
    )
    return let(_parent(sections, "/"), lambda root: F.concat(root["hash"], F.lit("/"), root["runs"]))


def _root(print_: Column) -> Column:
    return F.substring(print_, 1, ROOT_DIGITS)


def _sections(print_: Column) -> Column:
    return F.split(F.substr(print_, F.lit(ROOT_DIGITS + 2)), "/")


def _runs(print_: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.substr(print_, F.lit(ROOT_DIGITS + 2)), F.lit(rf"[0-9a-f]{{{RUN_DIGITS}}}"), F.lit(0)))


def likeness(a: Column, b: Column) -> Column:
    """Likeness of two fingerprinted texts, from 0 to 1.

    1 for equal texts only; otherwise the runs found in both, as a share of those
    found in either.  Repeats of a run count once, but texts that differ only in
    these or in their order count as differing in one run.  An empty text has
    likeness 0 to all others.
    """
    shared = let(
        F.struct(_runs(a).alias("a"), _runs(b).alias("b")),
        lambda runs: let(
            F.size(F.array_intersect(runs["a"], runs["b"])),
            lambda common: common / F.greatest(F.size(runs["a"]) + F.size(runs["b"]) - common, common + 1),
        ),
    )
    return F.when(_root(a) == _root(b), F.lit(1.0)).otherwise(shared)


def edited_paragraphs(old: Column, new: Column) -> Column:
    """Where ``new`` differs from ``old``: section and paragraph (from 0) of every paragraph that ``old`` lacks.

    Only sections that ``old`` lacks are searched.  Empty for equal texts and where
    text was only removed or moved.
    """
    known = F.struct(
        _sections(old).alias("sections"),
        F.flatten(F.transform(_sections(old), lambda s: F.split(s, r"\."))).alias("paragraphs"),
    )

    def search(have: Column) -> Column:
        def changed(section: Column, i: Column) -> Column:
            places = F.transform(
                F.split(section, r"\."),
                lambda p, j: F.when(~F.array_contains(have["paragraphs"], p), F.struct(i.alias("section"), j.alias("paragraph"))),
            )
            return F.when(~F.array_contains(have["sections"], section), F.array_compact(places))

        return F.flatten(F.array_compact(F.transform(_sections(new), changed)))

    none = F.from_json(F.lit("[]"), "array<struct<section: int, paragraph: int>>")
    return F.when(_root(old) == _root(new), none).otherwise(let(known, search))
