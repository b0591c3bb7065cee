"""Quality rules: repetition, and divergence from what is usual in a language.

Every language's reference is counted over the whole corpus: how characters are
spread over classes, and how often its most common words occur.  A document
whose own histograms lie too far from the reference, by Jensen-Shannon distance,
is rejected; one whose language has too little text for a reference is not.  Short documents have noisy histograms, so each comparison has a
least length.  Only DataFrame operations are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.storage import materialize

SPACE = r"[ \t-\r]"
COMMON_WORDS, COMMON_CHARS = 20, 5
# Languages with fewer words in the corpus get no reference.
REFERENCE_WORDS = 5000
# Largest distance allowed, and least length that is compared.
MAX_CLASS_DISTANCE, MIN_CHARS = 0.25, 250
# The word limit is a share of the distance that a text without any common word has.
MAX_WORD_DISTANCE, MIN_WORDS = 0.9, 100
REPEAT_WORDS = 5


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE + "+"), "")


def _count(text: Column, kind: str) -> Column:
    """Characters of ``text`` in the given class; cutting there is much faster than replacing the others."""
    return F.size(F.split(text, kind)) - 1


def _count_classes(docs: DataFrame) -> DataFrame:
    """Adds visible, upper, digits and symbols: how many characters of ``text`` are of each class."""
    return docs.select(
        "*",
        (F.length("text") - _count(F.col("text"), SPACE)).alias("visible"),
        _count(F.col("text"), "[A-Z]").alias("upper"),
        _count(F.col("text"), "[0-9]").alias("digits"),
        _count(F.col("text"), "[#*$%&|<>]").alias("symbols"),
    )


# Counts of capitals, digits, symbols, other visible characters and white space.
CLASSES = ("upper", "digits", "symbols", "visible - upper - digits - symbols", "length(text) - visible")


def _shares(counts: Column) -> Column:
    total = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
    return F.transform(counts, lambda c: c / F.greatest(total, F.lit(1.0)))


def jensen_shannon(first: Column, second: Column) -> Column:
    """Distance (0 to 1) of two arrays of shares that each sum to 1."""

    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    terms = F.zip_with(first, second, lambda p, q: (part(p, q) + part(q, p)) / 2)
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, b: a + b), F.lit(0.0)))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, computing ``value`` once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _window_hashes(words: Column) -> Column:
    """A hash per window of five words, joined from hashes of one, two and four words."""

    def joined(left: Column, right: Column, shift: int) -> Column:
        return F.zip_with(left, F.slice(right, shift + 1, F.size(right)), lambda a, b: F.xxhash64(a, b))

    def windows(one: Column) -> Column:
        five = _with(joined(one, one, 1), lambda two: joined(joined(two, two, 2), one, 4))
        return F.slice(five, 1, F.greatest(F.size(one) - REPEAT_WORDS + 1, F.lit(0)))

    return _with(F.transform(words, lambda w: F.xxhash64(w)), windows)


def _repeated_words(words: Column) -> Column:
    """Words that lie in windows of REPEAT_WORDS words found twice or more."""
    hashes = F.when(F.size(words) > REPEAT_WORDS, _window_hashes(words))

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = F.transform(
            F.array(placed),
            lambda rows: F.sort_array(
                F.transform(
                    F.filter(
                        rows,
                        lambda r, k: F.coalesce(r["h"] == F.get(rows, k + 1)["h"], F.lit(False))
                        | F.coalesce(r["h"] == F.get(rows, k - 1)["h"], F.lit(False)),
                    ),
                    lambda r: r["i"],
                )
            ),
        )
        gaps = F.transform(
            twice,
            lambda at: F.aggregate(
                F.transform(at, lambda i, k: F.least(F.lit(REPEAT_WORDS), F.coalesce(F.get(at, k + 1) - i, F.lit(REPEAT_WORDS)))),
                F.lit(0),
                lambda a, b: a + b,
            ),
        )
        return F.get(gaps, F.lit(0))

    count = _with(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))
    return F.coalesce(count, F.lit(0))


def language_references(docs: DataFrame) -> DataFrame:
    """Per language: lang, usual_classes (shares), usual_words (the most common), usual_shares (other words last) and word_limit."""
    texts = docs.filter("lang != ''").select("lang", F.coalesce("text", F.lit("")).alias("text"))
    # Long words are counted but not told apart: they are many, and none is common.
    short = F.when(F.length("word") <= COMMON_CHARS, F.col("word"))
    words = (
        texts.select("lang", F.explode(_words(F.col("text"))).alias("word"))
        .groupBy("lang", short.alias("word"))
        .count()
    )
    totals = words.groupBy("lang").agg(F.sum("count").alias("total")).filter(F.col("total") >= REFERENCE_WORDS)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word"))
    common = (
        words.filter("word is not null")
        .withColumn("rank", rank)
        .filter(F.col("rank") <= COMMON_WORDS)
        .groupBy("lang")
        .agg(F.array_sort(F.collect_list(F.struct("rank", "word", "count"))).alias("common"))
    )
    sums = (
        _count_classes(texts)
        .groupBy("lang")
        .agg(F.array(*[F.sum(F.expr(part)) for part in CLASSES]).alias("classes"))
    )
    joined = sums.join(totals, "lang").join(common, "lang")
    found = F.transform("common", lambda w: w["count"] / F.col("total"))
    rest = F.lit(1.0) - F.aggregate(found, F.lit(0.0), lambda a, b: a + b)
    none = F.concat(F.transform("usual_words", lambda _: F.lit(0.0)), F.array(F.lit(1.0)))
    return joined.select(
        "lang",
        _shares(F.col("classes").cast("array<double>")).alias("usual_classes"),
        F.col("common.word").alias("usual_words"),
        F.concat(found, F.array(rest)).alias("usual_shares"),
    ).withColumn("word_limit", MAX_WORD_DISTANCE * jensen_shannon(none, F.col("usual_shares")))


def judge_quality(docs: DataFrame) -> DataFrame:
    """Counts and verdict for every document.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``; other columns are ignored.
    Words lie between ASCII white space; a null text has none.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed (fewer than 10 words, or over 20% of them repeated),
    class_distance, word_distance (null below the least length, and where the
    language is unknown or has no reference) and kept.
    """
    # Stored, so that its true size decides how it is joined.
    references = materialize(language_references(docs), "language_references")
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    counted = (
        _count_classes(docs.select("doc_id", "lang", F.coalesce("text", F.lit("")).alias("text")))
        .join(references, "lang", "left")
        .withColumn("words", _words(F.col("text")))
        .withColumn("lines", lines)
        .select(
            "doc_id",
            "usual_classes",
            "usual_words",
            "usual_shares",
            "word_limit",
            F.size("words").cast("bigint").alias("n_words"),
            F.col("visible").cast("bigint").alias("word_chars"),
            F.col("symbols").cast("bigint").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
            _repeated_words(F.col("words")).cast("bigint").alias("n_repeat_words"),
            _shares(F.array(*map(F.expr, CLASSES)).cast("array<double>")).alias("classes"),
            F.filter("words", lambda w: F.array_contains("usual_words", w)).alias("common"),
        )
    )
    found = F.transform("usual_words", lambda w: F.size(F.filter("common", lambda x: x == w)) / F.col("n_words"))
    shares = _with(found, lambda s: F.concat(s, F.array(F.greatest(F.lit(0.0), 1 - F.aggregate(s, F.lit(0.0), lambda a, b: a + b)))))
    classes = jensen_shannon(F.col("classes"), F.col("usual_classes"))
    words = _with(shares, lambda s: jensen_shannon(s, F.col("usual_shares")))
    judged = F.col("usual_words").isNotNull()
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    far = (F.coalesce("class_distance", F.lit(0.0)) > MAX_CLASS_DISTANCE) | (
        F.coalesce(F.col("word_distance") > F.col("word_limit"), F.lit(False))
    )
    return counted.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        F.when(judged & (F.col("word_chars") >= MIN_CHARS), classes).alias("class_distance"),
        F.when(judged & (F.col("n_words") >= MIN_WORDS), words).alias("word_distance"),
        "word_limit",
    ).withColumn("kept", ~F.col("base_failed") & ~far).drop("word_limit")


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`judge_quality` keeps, unchanged."""
    # Stored first: a filter on the verdict would be moved below and repeat its expressions.
    verdicts = materialize(judge_quality(docs).select("doc_id", "kept"), "quality_verdicts")
    return docs.join(verdicts.filter(~F.col("kept")), "doc_id", "left_anti").select(*docs.columns)
