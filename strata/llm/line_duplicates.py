"""Fuzzy line deduplication by MinHash, in DataFrame operations only.

A line is the set of its character shingles, one from every character on.  Its
signature is the smallest hashes of longer and fewer shingles that still cover the
line: those that start after white space, inside long words and, in scripts
written without spaces, at every character.  Every pair of these hashes is a band
key, so two similar lines meet unless they share fewer than two of them.

Most signature values belong to one line only and go before any pair is made.
Lines that meet are compared first with a few random leaders of their bucket and,
once these links are joined into components, with the other members that still lie
in different components, in blocks.  Small bit maps of the sets of all their
shingles, made once a line, rule out most pairs; the others are compared on the full
sets, which are cut from the texts where the pair is.  One line of each component is kept: the first
by document and position.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.columns import let
from strata.llm.components import connected_components
from strata.operators.storage import materialize

# Characters of a shingle when lines are compared, so that one changed word alters few of them.
SHINGLE_CHARS = 5
# Characters of the rarer shingles that make lines meet.
SIGNATURE_CHARS = 12
# Five hashes give ten bands: a pair that shares 0.8 of these shingles meets in 99.3% of cases, one at 0.9 in 99.95%.
SIGNATURE = 5
# Random members of a bucket that the others are compared with first.
LEADERS = 3
# Lines, about, of the random crowds into which a bucket is dealt before all its lines are compared.
CROWD_LINES = 50
# Lines of one side, about, when two blocks of a bucket are compared.
BLOCK_LINES = 500
# Longs in the bit map of a shingle set.
MAP_LONGS = 16


def shingle_set(line: Column) -> Column:
    """Hashes of the shingles that begin at every character of a line; those at its end are shorter."""
    found = F.regexp_extract_all(line, F.lit(rf"(?s)(?=(.{{1,{SHINGLE_CHARS}}}))"), F.lit(1))
    # Sets of numbers take a third of the time that sets of texts take.
    return F.array_distinct(F.transform(found, lambda s: F.xxhash64(s)))


def line_signature(line: Column) -> Column:
    """The smallest hashes of shingles that together cover the whole line."""
    # The search goes on behind the word, or one character further in a longer one and where scripts have no spaces.
    further = rf"(?:(?<![\x21-⿿])[\x21-⿿]{{1,{SIGNATURE_CHARS}}}+|.)[\x00-\x20]*+"
    found = F.regexp_extract_all(line, F.lit(rf"(?s)(?=(.{{1,{SIGNATURE_CHARS}}})){further}"), F.lit(1))
    return F.slice(F.array_distinct(F.sort_array(F.transform(found, lambda s: F.xxhash64(s)))), 1, SIGNATURE)


def split_lines(docs: DataFrame) -> DataFrame:
    """Rows doc_id, line_no (from 0) and line of every text, cut at line feeds; h1 and h2 are 128 bits that tell lines apart."""
    return docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")).select(
        "*", F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2")
    )


def _buckets(first: DataFrame, values: list[str]) -> DataFrame:
    """Rows band and row of every band key that several lines have.

    A key is a pair of signature values; a line with a single value pairs it with itself.
    """
    alone = F.when(F.col(values[1]).isNull(), F.col(values[0]))
    every = first.select("row", F.explode(F.array_compact(F.array(*values, alone))).alias("value"))
    shared = every.groupBy("value").agg(F.min("row").alias("low"), F.max("row").alias("high")).filter("low != high").select("value")
    # At most six values a line.
    found = every.join(shared, "value").groupBy("row").agg(F.sort_array(F.collect_list("value")).alias("values"))
    pairs = [F.xxhash64(F.get("values", F.lit(i)), F.get("values", F.lit(j))) for i, j in combinations(range(SIGNATURE), 2)]
    kept = [F.when(F.size("values") > j, key) for key, (_, j) in zip(pairs, combinations(range(SIGNATURE), 2))]
    keys = F.array_compact(F.array(*kept))
    banded = materialize(found.filter(F.size("values") > 1).select("row", F.explode(keys).alias("band")), "line_bands")
    # Lines that share several bands fill buckets with the same members; one of these is enough.
    same = [F.bit_xor(F.xxhash64(F.lit(i), "row")).alias(f"h{i}") for i in range(2)]
    met = banded.groupBy("band").agg(F.min("row").alias("low"), F.max("row").alias("high"), F.count(F.lit(1)).alias("size"), *same)
    met = met.filter("low != high").groupBy("size", "h0", "h1").agg(F.min("band").alias("band"))
    return materialize(banded.join(met.select("band"), "band"), "line_buckets")


def _mixed_buckets(buckets: DataFrame, placed: DataFrame) -> DataFrame:
    """Rows band, row and component of the buckets whose members lie in several components, with their numbers of crowds and blocks."""
    members = buckets.join(placed, buckets["row"] == placed["node"], "left")
    members = members.select("band", "row", F.coalesce("component", "row").alias("component"))
    parts = [F.ceil(F.count(F.lit(1)) / n).cast("int").alias(name) for name, n in [("crowds", CROWD_LINES), ("blocks", BLOCK_LINES)]]
    mixed = members.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"), *parts)
    return materialize(members.join(mixed.filter("low != high").drop("low", "high"), "band"), "mixed_buckets")


def _pairs_with_leaders(mixed: DataFrame) -> DataFrame:
    """Pairs (u, v) of the members of a bucket with its leaders in other components; the same lines tend to lead all their buckets."""
    member = F.struct("row", "component")
    chosen = [F.min_by(member, F.xxhash64("row", F.lit(i))) for i in range(LEADERS)]
    leaders = mixed.groupBy("band").agg(F.array_distinct(F.array(*chosen)).alias("leaders"))
    led = mixed.join(leaders, "band").select("row", "component", F.explode("leaders").alias("leader"))
    led = led.filter(F.col("component") != F.col("leader.component"))
    return led.select(F.greatest("row", "leader.row").alias("u"), F.least("row", "leader.row").alias("v")).distinct()


def _bit_maps(texts: DataFrame) -> DataFrame:
    """Size n and bits m0, m1, ... of every line's set; a bit tells whether an odd number of hashes falls on it.

    Hashes that two sets share cancel out, so the sets differ in at least as many
    hashes as their maps do in bits, and in few more however large they are.
    """
    hashes = texts.select("row", F.explode(shingle_set(F.col("line"))).alias("h"))
    hashes = hashes.select("row", F.expr(f"h & {MAP_LONGS - 1}").alias("k"), F.expr("shiftleft(1L, cast((h >> 8) & 63 as int))").alias("bit"))
    bits = [F.bit_xor(F.when(F.col("k") == k, F.col("bit")).otherwise(F.lit(0).cast("bigint"))).alias(f"m{k}") for k in range(MAP_LONGS)]
    return hashes.groupBy("row").agg(F.count(F.lit(1)).alias("n"), *bits)


def _may_be_similar(x: str, y: str, percent: int) -> Column:
    """Whether the bit maps of two sets, in the columns of ``x`` and ``y``, leave room for the similarity."""
    n, m = F.col(f"{x}.n"), F.col(f"{y}.n")
    other_bits = reduce(add, [F.bit_count(F.col(f"{x}.m{k}").bitwiseXOR(F.col(f"{y}.m{k}"))) for k in range(MAP_LONGS)])
    # Similar sets differ in so many hashes at most.
    return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & ((100 + percent) * other_bits <= (100 - percent) * (n + m))


def _likely(pairs: DataFrame, maps: DataFrame, percent: int) -> DataFrame:
    """The pairs (u, v) of line numbers that their bit maps do not rule out."""
    met = pairs.join(maps.alias("x"), F.col("u") == F.col("x.row")).join(maps.alias("y"), F.col("v") == F.col("y.row"))
    return met.filter(_may_be_similar("x", "y", percent)).select("u", "v")


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (u, v) of line numbers whose shingle sets are similar enough."""
    for row, line in [("u", "a"), ("v", "b")]:
        pairs = pairs.join(texts.select(F.col("row").alias(row), F.col("line").alias(line)), row)

    def similar(sets: Column) -> Column:
        size = F.size(sets["a"]) + F.size(sets["b"])
        return let(F.size(F.array_intersect(sets["a"], sets["b"])), lambda common: 100 * common >= percent * (size - common))

    return pairs.filter(let(F.struct(shingle_set(F.col("a")).alias("a"), shingle_set(F.col("b")).alias("b")), similar)).select("u", "v")


def _pairs_in_crowds(mixed: DataFrame, maps: DataFrame, percent: int) -> DataFrame:
    """Pairs (u, v) in one random crowd of a mixed bucket that lie in different components and may be similar enough.

    Every bucket deals its lines anew, so a line meets a few of the many that are
    like it.  A bucket of one crowd is compared in full.
    """
    dealt = mixed.withColumn("crowd", F.pmod(F.xxhash64("row", "band"), F.col("crowds"))).join(maps, "row")
    return _unlinked_pairs(dealt.alias("x"), dealt.alias("y"), ["band", "crowd"], percent)


def _unlinked_pairs(x: DataFrame, y: DataFrame, keys: list[str], percent: int) -> DataFrame:
    """Pairs (u, v) of lines of ``x`` and ``y`` with equal keys that lie in different components and may be similar enough."""
    return (
        x.join(y, keys)
        .filter("x.row > y.row and x.component != y.component")
        .filter(_may_be_similar("x", "y", percent))
        .select(F.col("x.row").alias("u"), F.col("y.row").alias("v"))
        .distinct()
    )


def _pairs_in_buckets(members: DataFrame, texts: DataFrame, percent: int, maps: DataFrame | None = None) -> DataFrame:
    """Pairs (u, v) in mixed buckets that lie in different components and may be similar enough.

    A bucket is cut into blocks of bounded size that meet in different tasks,
    and the join itself drops the pairs whose bit maps rule them out.  ``maps``
    are those of ``texts``, made here where not given.
    """
    maps = _bit_maps(texts) if maps is None else maps
    own = F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = members.join(maps, "row")
    x = dealt.withColumn("i", own).withColumn("j", every).alias("x")
    y = dealt.withColumn("j", own).withColumn("i", every).alias("y")
    return _unlinked_pairs(x, y, ["band", "i", "j"], percent)


def duplicate_lines(docs: DataFrame, *, percent: int = 80) -> DataFrame:
    """The component of every line of ``docs``, and whether the line is kept.

    ``docs`` needs ``doc_id`` (unique, not null) and ``text``; other columns are
    ignored.  Lines are linked when 100 * intersection >= ``percent`` * union of
    their shingle sets; equal lines always are.  Lines without a letter or digit
    are kept and linked with nothing; a null text has no lines.

    Where thousands of lines are alike, comparing them with the leaders of a
    bucket joins them, so only lines that are not pay for more.

    Returns doc_id, line_no, first_doc_id, first_line_no (the first line of the
    component) and kept.
    """
    values = [f"s{i}" for i in range(SIGNATURE)]
    # Never stored: splitting the texts again is cheaper than a second copy of them.
    lines = split_lines(docs)
    first = materialize(
        lines.filter(F.col("line").rlike(r"[\p{L}\p{N}]"))
        .withColumn("signature", line_signature(F.col("line")))
        .select("doc_id", "line_no", "h1", "h2", *[F.get("signature", F.lit(i)).alias(v) for i, v in enumerate(values)])
        .groupBy("h1", "h2")
        .agg(F.min(F.struct("doc_id", "line_no")).alias("at"), F.count(F.lit(1)).alias("copies"), *[F.min(v).alias(v) for v in values])
        .select(F.monotonically_increasing_id().alias("row"), "h1", "h2", "at.*", "copies", *values),
        "first_lines",
    )
    buckets = _buckets(first, values)
    places = materialize(first.join(buckets.select("row").distinct(), "row").select("doc_id", "line_no", "h1", "h2", "row"), "line_places")
    # Only lines that meet others are read again, each once even where a document comes twice.
    texts = lines.join(places, ["doc_id", "line_no", "h1", "h2"]).select("row", "line").dropDuplicates(["row"])
    texts = materialize(texts, "met_lines")
    maps = materialize(_bit_maps(texts), "bit_maps")
    pairs = materialize(_likely(_pairs_with_leaders(buckets.withColumn("component", F.col("row"))), maps, percent), "leader_pairs")
    alike = connected_components(_confirmed(pairs, texts, percent))

    def joined(pairs: DataFrame) -> DataFrame:
        """Components after the similar ones of these pairs are linked, too."""
        return connected_components(alike.select(F.col("node").alias("u"), F.col("component").alias("v")).union(_confirmed(pairs, texts, percent)))

    # Crowds join most of what the leaders have left apart; what is still apart then is compared in full.
    mixed = _mixed_buckets(buckets, alike)
    alike = joined(materialize(_pairs_in_crowds(mixed, maps, percent), "crowd_pairs"))
    mixed = _mixed_buckets(mixed.filter("crowds > 1").select("band", "row"), alike)
    alike = joined(materialize(_pairs_in_buckets(mixed, texts, percent, maps), "bucket_pairs"))

    # Different lines that have company, with the first place of any line of their component.
    heads = alike.select(F.col("component").alias("node"), "component").distinct()
    grouped = first.join(alike.union(heads), first["row"] == F.col("node"), "left").filter("copies > 1 or node is not null")
    grouped = grouped.select("h1", "h2", F.coalesce("component", "row").alias("component"), F.struct("doc_id", "line_no").alias("at"))
    grouped = materialize(grouped, "line_groups")
    heads = grouped.groupBy("component").agg(F.min("at").alias("first"))
    placed = lines.drop("line").join(
        materialize(grouped.join(heads, "component").select("h1", "h2", "first"), "line_heads"), ["h1", "h2"], "left"
    )
    own = F.struct("doc_id", "line_no")
    return placed.withColumn("first", F.coalesce("first", own)).select(
        "doc_id",
        "line_no",
        F.col("first.doc_id").alias("first_doc_id"),
        F.col("first.line_no").alias("first_line_no"),
        (own == F.col("first")).alias("kept"),
    )


def drop_duplicate_lines(docs: DataFrame, *, percent: int = 80) -> DataFrame:
    """``docs`` with one line of every group of similar lines.

    A document that loses all its lines goes; every other one keeps its columns,
    with the remaining lines in ``text`` and their length in ``n_chars`` where
    that column exists.
    """
    removed = (
        duplicate_lines(docs, percent=percent)
        .filter(~F.col("kept"))
        .groupBy("doc_id")
        .agg(F.collect_set("line_no").alias("_removed_lines"))
    )

    def remaining(lines: Column) -> Column:
        places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "_removed_lines")
        return F.transform(places, lambda i: F.get(lines, i))

    left = let(F.split("text", "\n"), remaining)
    cut = docs.join(removed, "doc_id", "left").withColumn("_left_lines", F.when(F.col("_removed_lines").isNotNull(), left))
    cut = cut.filter(F.col("_left_lines").isNull() | F.exists("_left_lines", lambda s: F.trim(s) != ""))
    changed = {"text": F.coalesce(F.array_join("_left_lines", "\n"), "text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("_left_lines").isNull(), F.col("n_chars")).otherwise(
            F.length(F.array_join("_left_lines", "\n"))
        )
    return cut.withColumns(changed).select(*docs.columns)
