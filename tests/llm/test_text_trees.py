"""Merkle fingerprints against a plain Python tree, and what two of them tell about an edit."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from strata.llm import text_trees

# Made-up texts.
TEXT = "# River\nIt runs. It turns! It ends?\nA second paragraph\n\nA new section.\n\n\n## Hill\nSteep " + "and steeper " * 30
TEXTS = [TEXT, "", None, "\n", "\n\n\n", " ", "one", "日本語の文です。次の文。\n終わり", "a. b. a. b. a", "x" * 200_000, "é\r\n\r\nz", "tail. \n"]


def _hash(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _tree(text):
    root, shown = [], []
    for section in re.split(r"(?<=\n\n)(?!\n|\Z)|(?<=\n)(?=#{1,6} )", text):
        nodes, parts = [], []
        for paragraph in re.split(r"(?<=\n)(?!\n|\Z)", section):
            runs = re.findall(r"(?s)(.{1,80}?(?:[.!?]\s+|[。！？])|.{1,80})", paragraph)
            assert "".join(runs) == paragraph
            nodes.append(_hash("".join(map(_hash, runs))))
            parts.append("".join(_hash(run)[:8] for run in runs))
        root.append(_hash("".join(nodes)))
        shown.append(".".join(parts))
    return _hash("".join(root)) + "/" + "/".join(shown)


def _rows(spark, rows, schema="a string, b string"):
    return spark.createDataFrame(rows, schema)


def test_fingerprints_equal_a_plain_tree(spark):
    got = _rows(spark, [(t, None) for t in TEXTS]).select("a", text_trees.fingerprint(F.col("a")).alias("f")).collect()
    assert [r.f for r in got] == [_tree(t or "") for t in TEXTS]
    different = {t or "" for t in TEXTS}
    assert len({r.f[:64] for r in got}) == len(different)


def test_likeness_and_places_of_edits(spark):
    edited = TEXT.replace("It turns!", "It bends!").replace("Steep", "Sheer")
    pairs = [(TEXT, TEXT), (TEXT, edited), (TEXT, "Nothing of that."), ("", None), ("", "one"), (edited, TEXT), ("So. Be it. ", "Be it. So. So. ")]
    rows = _rows(spark, pairs).select(text_trees.fingerprint(F.col("a")).alias("a"), text_trees.fingerprint(F.col("b")).alias("b"))
    got = rows.select(text_trees.likeness(F.col("a"), F.col("b")).alias("like"), text_trees.edited_paragraphs(F.col("a"), F.col("b")).alias("at")).collect()
    assert [r.like for r in got][::2] == [1, 0, 0, 2 / 3] and got[3].like == 1
    # Of twelve runs on either side, ten are shared.
    assert got[1].like == got[5].like == 10 / 14
    assert [tuple(p) for p in got[1].at] == [(0, 1), (2, 1)]
    assert got[0].at == got[3].at == []
