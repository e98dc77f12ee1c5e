"""Line deduplication as an exact set-similarity join, in DataFrame functions only.

A line is the set of its words, ordered by rarity. Two lines of Jaccard similarity t or more differ in few
words, and each of these parts at most one pair of neighbours among the words that they share. So they have two
neighbours in common whose place is at most ``2 * (1 - t) * n`` in a line of n words. Lines that share such a pair
and pass the length and positional filters and a sketch of 64 bits are compared in full, and of two similar
lines the later one is removed. One rare word would do as a key as well, but the lines that share a word
grow with the corpus, while two rare neighbours hardly ever meet in unrelated lines.

The rarity of a word is read from a table of ``BUCKETS`` word counts over the whole corpus. Equal sets count
once. Among lines that share a key, all are first compared with the earliest; only those that don't match
it meet the others.
"""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.common import Scratch, free_name, possibly_in, row_key, stored

#: Counters of the word table; their number bounds what reaches the driver.
BUCKETS = 1 << 16
SEPARATORS = "[ \\t\\x0B\\f\\r]+"


def _words(line: Column) -> Column:
    return F.filter(F.split(line, SEPARATORS), lambda w: w != "")


def word_rarity(docs: DataFrame) -> Column:
    """Literal array: rank of every bucket of words, the rarest first."""
    words = docs.select(F.explode(F.split("text", "[ \\t\\x0B\\f\\r\\n]+")).alias("w"))
    counts = words.groupBy(F.xxhash64("w").bitwiseAND(F.lit(BUCKETS - 1)).alias("b")).count().collect()
    ranks = [0] * BUCKETS
    for rank, r in enumerate(sorted(counts, key=lambda r: (r["count"], r["b"]))):
        ranks[r["b"]] = rank
    return F.from_json(F.lit(json.dumps(ranks)), "array<int>")


def line_members(line: Column, rarity: Column) -> Column:
    """The set of a line as sorted longs, the rarest word first: 16 bits of rank, 47 of hash."""

    def coded(word: Column) -> Column:
        rank = F.get(rarity, word.bitwiseAND(F.lit(BUCKETS - 1)).cast("int"))
        return F.shiftleft(rank.cast("bigint"), 47).bitwiseOR(F.shiftrightunsigned(word, 17))

    hashed = F.transform(_words(line), lambda w: F.xxhash64(w))
    return F.sort_array(F.array_distinct(F.transform(hashed, coded)))


def neighbours(members: Column, percent: int) -> Column:
    """Hashes of the pairs of neighbours of which any similar set shares one, in order of their place."""
    last = F.floor(F.size(members) * (2 * (100 - percent)) / 100) + 1
    firsts = F.slice(members, F.lit(1), F.greatest(F.least(last, F.size(members) - 1), F.lit(0)).cast("int"))
    return F.transform(firsts, lambda word, i: F.xxhash64(word, F.get(members, i + 1)))


def _sketch(members: Column) -> Column:
    """Parities of the numbers of words that fall on each of 64 bits: sets differ in as many words at least."""
    one = F.lit(1).cast("bigint")
    bit = lambda word: F.call_function("shiftleft", one, word.bitwiseAND(F.lit(63)).cast("int"))
    return F.aggregate(members, F.lit(0).cast("bigint"), lambda bits, word: bits.bitwiseXOR(bit(word)))


def _passing(percent: int) -> Column:
    """Length, positional and sketch filters of sets of n and m words that share a key at the places i and j.

    What stands before the key in one set can only be matched before it in the other, and so after it.
    """
    apart = F.greatest(
        F.abs(F.col("i") - F.col("j")) + F.abs(F.col("n") - F.col("i") - F.col("m") + F.col("j")),
        F.bit_count(F.col("sketch").bitwiseXOR(F.col("other"))),
    )
    return (100 * F.least("n", "m") >= percent * F.greatest("n", "m")) & ((100 + percent) * apart <= (100 - percent) * (F.col("n") + F.col("m")))


def _full_sets(wanted: DataFrame, docs: DataFrame, rarity: Column, scratch: Scratch) -> DataFrame:
    """(set, members) of the wanted sets, read again from the line where each occurs first."""
    lines = wanted.groupBy(F.col("first.row_key").alias("row_key")).agg(
        F.collect_list(F.struct("set", F.col("first.line").alias("line"))).alias("lines")
    )
    lines = scratch.keep(lines, "wanted-lines")
    texts = docs.select(row_key(F.col("doc_id"), F.col("text")).alias("row_key"), "text")
    texts = texts.where(possibly_in(lines.select("row_key"))(F.col("row_key"))).join(lines, "row_key")
    chosen = texts.dropDuplicates(["row_key"]).select(F.split("text", "\n").alias("all"), "lines")
    chosen = chosen.select("all", F.explode("lines").alias("c")).select("c.set", F.get("all", F.col("c.line")).alias("line"))
    return scratch.keep(chosen.select("set", line_members(F.col("line"), rarity).alias("members")), "line-sets")


def _sides(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct()


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of sets whose Jaccard similarity reaches ``percent``."""
    both = pairs.join(sets.select(F.col("set").alias("a"), F.col("members").alias("x")), "a").join(
        sets.select(F.col("set").alias("b"), F.col("members").alias("y")), "b"
    )
    shared = F.size(F.array_intersect("x", "y"))
    return both.where(100 * shared >= percent * (F.size("x") + F.size("y") - shared)).select("a", "b")


def later_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Lines to remove: row_key and ``removed``, the sorted places of a document's lines that match an earlier one.

    Earlier means a smaller doc_id (null last), then a smaller place. Lines without words match nothing.
    Rows that repeat id and text count as one document. ``percent`` is 80 at least: shorter lines of less
    similarity need not have two neighbours in common.
    """
    if percent < 80:
        raise ValueError("percent must be 80 or more")
    with Scratch(docs.sparkSession) as scratch:
        rarity = word_rarity(docs)
        lines = docs.select(
            "doc_id", row_key(F.col("doc_id"), F.col("text")).alias("row_key"), F.posexplode(F.split("text", "\n")).alias("line", "text")
        )
        # the one-element array binds the members to a name, so that they are computed once
        found = F.transform(
            F.array(line_members(F.col("text"), rarity)),
            lambda m: F.struct(F.size(m).alias("n"), F.xxhash64(m).alias("set"), _sketch(m).alias("sketch"), neighbours(m, percent).alias("keys")),
        )
        lines = scratch.keep(lines.select("doc_id", "row_key", "line", F.inline(found)), "lines").where("n > 0")
        place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key", "line")
        of_set = [F.min(c).alias(c) for c in ("n", "sketch")]
        firsts = scratch.keep(lines.groupBy("set").agg(F.min(place).alias("first"), *of_set), "first-lines")

        keys = lines.select("set", F.posexplode("keys").alias("i", "key"))
        often = keys.groupBy("key").agg(F.min("set").alias("low"), F.max("set").alias("high")).where("low <> high")
        often = scratch.keep(often.select("key"), "often")
        shared = keys.where(possibly_in(often, 1 << 18)(F.col("key"))).join(often, "key").distinct().join(firsts, "set")
        shared = scratch.keep(shared, "shared-keys")
        earlier = lambda columns: [F.col(c).alias(name) for c, name in zip(columns, ("a", "m", "j", "other", "before"))]
        lead = shared.groupBy("key").agg(F.min(F.struct("first", "set", "n", "i", "sketch")).alias("lead"))
        lead = lead.select("key", *earlier(["lead.set", "lead.n", "lead.i", "lead.sketch", "lead.first"]))
        with_lead = shared.join(lead, "key").where((F.col("set") != F.col("a")) & _passing(percent))
        with_lead = scratch.keep(with_lead.select("a", F.col("set").alias("b")).distinct(), "lead-pairs")
        sets = _full_sets(_sides(with_lead).join(firsts, "set"), docs, rarity, scratch)
        matched = scratch.keep(_similar(with_lead, sets, percent).select(F.col("b").alias("set")).distinct(), "matched")

        rest = shared.join(matched, "set", "left_anti")
        others = shared.select("key", *earlier(["set", "n", "i", "sketch", "first"]))
        pairs = rest.join(others, "key").where((F.col("before") < F.col("first")) & _passing(percent))
        pairs = pairs.select("a", F.col("set").alias("b")).distinct().join(with_lead, ["a", "b"], "left_anti")
        pairs = scratch.keep(pairs, "rest-pairs")
        sets = _full_sets(_sides(pairs).join(firsts, "set"), docs, rarity, scratch)
        matched = matched.unionByName(_similar(pairs, sets, percent).select(F.col("b").alias("set")).distinct())

        gone = lines.select("doc_id", "row_key", "line", "set").join(firsts, "set").join(matched.withColumn("late", F.lit(True)), "set", "left")
        gone = gone.where(F.col("late").isNotNull() | (place != F.col("first")))
        return stored(gone.groupBy("row_key").agg(F.sort_array(F.collect_set("line")).alias("removed")), "later-lines")


def remove_later_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` without the lines that match an earlier line of the corpus; all rows and columns stay.

    A document of which no line is left keeps an empty text; null texts stay null.
    """
    key, removed = free_name(docs, "_row_key"), free_name(docs, "_removed")
    found = later_lines(docs, percent).select(F.col("row_key").alias(key), F.col("removed").alias(removed))
    keyed = docs.withColumn(key, row_key(F.col("doc_id"), F.col("text"))).join(found, key, "left")
    lines = F.split("text", "\n")
    # what stays lies between one removed line and the next
    starts = F.concat(F.array(F.lit(-1)), F.col(removed))
    ends = F.concat(F.col(removed), F.array(F.size(lines)))
    kept = F.flatten(F.zip_with(starts, ends, lambda a, b: F.slice(lines, a + 2, b - a - 1)))
    text = F.when(F.col(removed).isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return keyed.withColumn("text", text).select(*docs.columns)
