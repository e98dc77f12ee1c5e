"""Near-duplicate documents by the Jaccard similarity of their word n-grams, as an exact join.

A document is its set of distinct n-grams. Two sets of Jaccard similarity t share at least one of the
first ``n - ceil(t * n) + 1`` members of either, in any order of all n-grams that both follow. Three
different orders are used: pairs come from the first, and only those that also share such a prefix
under the two others are compared in full. Sizes, places in the first order and a small sketch of every
set sort out most pairs before, so that few arrays move. N-grams found in many documents come last in every order,
so a passage that a third of the corpus quotes does not pair up its documents.

Equal sets count once. Among the sets that share a prefix member, every set is first compared with one
leader; only sets that do not end up linked to their leader meet the others. A group of near copies
thus costs comparisons in proportion to its size, and no link between two groups is lost. Where many sets stay
apart, as in a group whose members are barely similar, they first meet a few more leaders at a time, for as long
as each turn saves a quarter of what is left to compare. Of the others, every set is compared with the nearest by
sketch first, and pairs that are linked by then are left out.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.common import Scratch, as_bytes, free_name, hashes, mixed, possibly_in, row_key, stored, window_hashes
from quotelake.llm.components import connected_components

#: Most n-grams kept as common ones, and the share of a batch's documents that makes one common.
MAX_COMMON = 1 << 16
COMMON_SHARE = 0.002
#: A prefix member is crowded if its sets meet so many of other groups on average; the leaders they then meet at a time.
CROWDED = 128
MORE_LEADERS = 32


def ngrams(text: bytes, width: int) -> np.ndarray:
    """Sorted distinct hashes of the n-grams of a text in lower case (A-Z only).

    A text of fewer words than ``width`` is one n-gram; one without words has none.
    """
    words = hashes(text.lower().split())
    return np.unique(window_hashes(words, min(width, len(words)))) if len(words) else words


def sketch(grams: np.ndarray) -> bytes:
    """Parities of the numbers of n-grams that fall on each of two to four bits per n-gram.

    Two sketches differ in no more bits than their sets have members that only one of them holds.
    """
    bits = 1 << max(8, (2 * len(grams)).bit_length())
    odd = np.bincount((grams & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def differing_bits(left: Column, right: Column) -> Column:
    """Number of bits in which two sketches differ; the longer one is folded to the length of the other."""

    @F.arrow_udf("bigint")
    def run(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for pair in zip(left, right):
            x, y = sorted((np.frombuffer(s.as_py(), np.uint64) for s in pair), key=len)
            while len(y) > len(x):
                y = y[: len(y) // 2] ^ y[len(y) // 2 :]
            out.append(int(np.bitwise_count(x ^ y).sum()))
        return pa.array(out, pa.int64())

    return run(left, right)


def frequent_ngrams(texts: Iterable[bytes], width: int, least: float) -> tuple[np.ndarray, np.ndarray]:
    """N-grams that at least ``least`` of the texts hold, sorted, and in how many each occurs.

    The n-grams of all texts are held once, in one buffer that is sorted in place.
    """
    held = bytearray()
    for text in texts:
        held += ngrams(text, width).data
    grams = np.frombuffer(held, np.uint64)
    grams.sort()
    # an n-gram found ``least`` times equals the one that many places on
    later = grams[max(1, int(np.ceil(least))) - 1 :]
    found = np.unique(later[grams[: len(later)] == later])
    return found, np.searchsorted(grams, found, "right") - np.searchsorted(grams, found)


def common_ngrams(docs: DataFrame, width: int, text: str = "text") -> np.ndarray:
    """Sorted hashes of n-grams that many documents hold, at most ``MAX_COMMON``.

    Batches of documents report what is frequent in them. The list only steers the order of n-grams:
    the join is exact whatever it holds.
    """

    def frequent(batches):
        for batch in batches:
            found, count = frequent_ngrams(as_bytes(batch.column(0)), width, max(4, COMMON_SHARE * batch.num_rows))
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(count)], names=["ngram", "n"])

    counted = docs.select(text).mapInArrow(frequent, "ngram bigint, n bigint").groupBy("ngram").agg(F.sum("n").alias("n"))
    top = counted.orderBy(F.desc("n"), "ngram").limit(MAX_COMMON).toPandas()["ngram"]
    return np.sort(top.to_numpy(np.int64).view(np.uint64))


def profile(text: Column, width: int, percent: int, common: np.ndarray) -> Column:
    """Struct of a text's set: size ``n``, identity ``set``, its sketch, and its prefixes under three orders."""

    @F.arrow_udf("struct<n:bigint,set:bigint,sketch:binary,first:array<bigint>,second:array<int>,third:array<int>>")
    def run(texts: pa.Array) -> pa.Array:
        sizes, ids, sketches, prefixes = [], [], [], ([], [], [])
        for t in as_bytes(texts):
            grams = ngrams(t, width)
            n = len(grams)
            sizes.append(n)
            ids.append(xxhash.xxh3_64_intdigest(grams.tobytes()) - 2**63 if n else None)
            sketches.append(sketch(grams))
            late = np.zeros(n, np.uint64)
            if len(common) and n:
                late = (common[np.minimum(np.searchsorted(common, grams), len(common) - 1)] == grams).astype(np.uint64)
            for k, out in enumerate(prefixes):
                order = (mixed(grams + np.uint64(k)) >> np.uint64(1)) | (late << np.uint64(63))
                out.append(grams[np.argsort(order)[: n + 1 + (-n * percent) // 100]] if n else grams)
        lists = []
        for out, kind in zip(prefixes, (np.int64, np.int32, np.int32)):
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in out])]).astype(np.int32)
            flat = np.concatenate([*out, np.empty(0, np.uint64)])
            flat = flat.view(np.int64) if kind is np.int64 else flat.astype(np.uint32).view(np.int32)
            lists.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat)))
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), pa.array(sketches, pa.binary()), *lists],
            names=["n", "set", "sketch", "first", "second", "third"],
        )

    return run(text)


def ngram_set(text: Column, width: int) -> Column:
    """All distinct n-grams of a text, as hashes."""

    @F.arrow_udf("array<bigint>")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([ngrams(t, width).view(np.int64) for t in as_bytes(texts)], pa.list_(pa.int64()))

    return run(text)


def _verified(
    pairs: DataFrame, sets: DataFrame, docs: DataFrame, width: int, percent: int, scratch: Scratch, links: DataFrame | None = None
) -> DataFrame:
    """Pairs (a, b) of sets whose similarity reaches ``percent``, after the remaining filters.

    All such pairs, or with known ``links`` as many as connect the same sets. What it stores on the way
    goes before the next round of pairs.
    """
    with Scratch(docs.sparkSession) as own:
        left = _filtered(pairs, sets, percent, own)
        full = own.keep(_full_sets(_ends(left), sets, docs, width, own), "grams")
        if links is None:
            return scratch.keep(_similar(left, full, percent), "similar")
        nearest = left.groupBy("a").agg(F.min(F.struct("apart", "b", "n_a", "n_b")).alias("to")).select("a", "to.*")
        found = scratch.keep(_similar(nearest, full, percent), "nearest")
        group = connected_components(links.unionByName(found), own)
        for side in ("a", "b"):
            left = left.join(group.select(F.col("node").alias(side), F.col("component").alias(f"in_{side}")), side, "left")
        left = left.where(F.coalesce("in_a", "a") != F.coalesce("in_b", "b")).join(nearest.select("a", "b"), ["a", "b"], "left_anti")
        return found.unionByName(scratch.keep(_similar(left, full, percent), "similar"))


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct()


def _with_sides(pairs: DataFrame, sets: DataFrame, *columns: str) -> DataFrame:
    """``pairs`` with the named columns of both sets, as ``<column>_a`` and ``<column>_b``."""
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("set").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in columns]), side)
    return pairs


def _filtered(pairs: DataFrame, sets: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """Pairs that neither their sketches nor the two other orders rule out, with sizes and differing bits ``apart``."""
    sketches = scratch.keep(sets.select("set", "n", "sketch").dropDuplicates(["set"]), "sketches")
    close = _with_sides(pairs, sketches, "n", "sketch").withColumn("apart", differing_bits("sketch_a", "sketch_b"))
    close = close.where((100 + percent) * F.col("apart") <= (100 - percent) * (F.col("n_a") + F.col("n_b")))
    close = scratch.keep(close.drop("sketch_a", "sketch_b"), "close")
    brief = scratch.keep(sets.select("set", "second", "third").join(_ends(close), "set").dropDuplicates(["set"]), "brief")
    left = _with_sides(close, brief, "second", "third").where(
        F.arrays_overlap("second_a", "second_b") & F.arrays_overlap("third_a", "third_b")
    )
    return scratch.keep(left.select("a", "b", "n_a", "n_b", "apart"), "filtered")


def _full_sets(wanted: DataFrame, sets: DataFrame, docs: DataFrame, width: int, scratch: Scratch) -> DataFrame:
    """(set, grams) of the wanted sets, each read again from the text of one document, however many share it."""
    wanted = wanted.join(sets.select("set", "row_key"), "set").groupBy("set").agg(F.min("row_key").alias("row_key"))
    wanted = scratch.keep(wanted, "wanted")
    texts = docs.select(row_key(F.col("doc_id"), F.col("text")).alias("row_key"), "text")
    texts = texts.where(possibly_in(wanted.select("row_key"))(F.col("row_key"))).join(wanted, "row_key").dropDuplicates(["row_key"])
    return texts.select("set", ngram_set(F.col("text"), width).alias("grams"))


def _similar(pairs: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    shared = F.size(F.array_intersect("grams_a", "grams_b"))
    similar = _with_sides(pairs, full, "grams").where(100 * shared >= percent * (F.col("n_a") + F.col("n_b") - shared))
    return similar.select("a", "b")


def _could_link(percent: int, n_a: str, at_a: str, n_b: str, at_b: str) -> Column:
    """Length and positional filter of two sets of sizes ``n`` that share the members at ``at`` in the first order.

    If it is their first common one, they share no more than it and what follows it in the set with less to come.
    Any similar pair passes at its first common member.
    """
    most = F.least(F.col(n_a) - F.col(at_a), F.col(n_b) - F.col(at_b))
    return (100 * F.least(n_a, n_b) >= percent * F.greatest(n_a, n_b)) & ((100 + percent) * most >= percent * (F.col(n_a) + F.col(n_b)))


def _placed(shared: DataFrame, links: DataFrame, scratch: Scratch) -> DataFrame:
    """``shared`` with the groups that ``links`` make of each set and its leader, ``own`` and ``leads``."""
    group = connected_components(links, scratch)
    placed = shared.join(group.withColumnsRenamed({"node": "set", "component": "own"}), "set", "left").join(
        group.withColumnsRenamed({"node": "lead", "component": "leads"}), "lead", "left"
    )
    return placed.select("gram", "set", "n", "at", "lead", F.coalesce("own", "set").alias("own"), F.coalesce("leads", "lead").alias("leads"))


def _crowded(placed: DataFrame, scratch: Scratch) -> tuple[DataFrame, int]:
    """Rows of ``placed`` at crowded members, and how many pairs of sets of different groups meet there."""
    many = placed.where("own <> leads").groupBy("gram").count().where(F.col("count") >= CROWDED // 2).select("gram")
    inside = scratch.keep(placed.join(many, "gram").select("gram", "set", "n", "at", "own"), "inside")
    size = inside.groupBy("gram", "own").count().groupBy("gram").agg(
        F.sum("count").alias("sets"), F.sum(F.col("count") * F.col("count")).alias("within")
    )
    size = size.withColumn("between", F.col("sets") * F.col("sets") - F.col("within")).where(F.col("between") >= CROWDED * F.col("sets"))
    size = scratch.keep(size.select("gram", "between"), "crowded")
    return inside.join(size.select("gram"), "gram"), (size.agg(F.sum("between")).first()[0] or 0) // 2


def _with_more_leaders(inside: DataFrame, percent: int, turn: int) -> DataFrame:
    """Pairs of sets at crowded members with a few leaders of other groups.

    Every ``turn`` deals the sets anew, and the smallest set of each share leads.
    """
    share = F.pmod(F.xxhash64("set", F.lit(turn)), F.lit(MORE_LEADERS))
    leaders = inside.groupBy("gram", share.alias("share")).agg(F.min(F.struct("set", "n", "at", "own")).alias("x"))
    leaders = leaders.select("gram", *[F.col(f"x.{c}").alias(f"x_{c}" if c != "set" else "x") for c in ("set", "n", "at", "own")])
    pairs = inside.join(leaders, "gram").where((F.col("own") != F.col("x_own")) & _could_link(percent, "n", "at", "x_n", "x_at"))
    return pairs.select(F.least("set", "x").alias("a"), F.greatest("set", "x").alias("b")).distinct()


def _links(sets: DataFrame, docs: DataFrame, width: int, percent: int, scratch: Scratch) -> DataFrame:
    """Links (a, b) between sets that connect every group of similar sets."""
    members = sets.select("set", "n", F.posexplode("first").alias("at", "gram"))
    place = F.shiftleft(F.col("n"), 31) + F.col("at")  # one number, so that the aggregate needs no sort
    leads = members.groupBy("gram").agg(F.min("set").alias("lead"), F.max("set").alias("last"), F.min_by(place, "set").alias("place"))
    leads = leads.where("lead <> last").select(
        "gram", "lead", F.shiftright("place", 31).alias("lead_n"), F.col("place").bitwiseAND(F.lit(2**31 - 1)).alias("lead_at")
    )
    leads = scratch.keep(leads, "leads")
    members = members.where(possibly_in(leads.select("gram"))(F.col("gram")))
    shared = scratch.keep(members.join(leads, "gram").distinct(), "shared")
    with_lead = shared.where((F.col("set") != F.col("lead")) & _could_link(percent, "n", "at", "lead_n", "lead_at"))
    with_lead = with_lead.select(F.col("lead").alias("a"), F.col("set").alias("b")).distinct()
    links = _verified(with_lead, sets, docs, width, percent, scratch)

    placed, turn, before = _placed(shared, links, scratch), 0, None
    while True:
        inside, left = _crowded(placed, scratch)
        if not left or (before and 4 * left > 3 * before):
            break
        pairs = scratch.keep(_with_more_leaders(inside, percent, turn), "leader-pairs")
        links = links.unionByName(_verified(pairs, sets, docs, width, percent, scratch))
        placed, turn, before = _placed(shared, links, scratch), turn + 1, left
    apart = placed.where("own <> leads").select(
        "gram", F.col("set").alias("x"), F.col("own").alias("x_own"), F.col("n").alias("x_n"), F.col("at").alias("x_at")
    )
    others = placed.where("set <> lead").join(apart, "gram").where(
        _could_link(percent, "n", "at", "x_n", "x_at")
        & (F.col("own") != F.col("x_own")) & ((F.col("own") == F.col("leads")) | (F.col("set") < F.col("x")))
    )
    rest = scratch.keep(others.select(F.least("set", "x").alias("a"), F.greatest("set", "x").alias("b")).distinct(), "rest")
    return links if rest.isEmpty() else links.unionByName(_verified(rest, sets, docs, width, percent, scratch, links))


def ngram_join(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Near-duplicate groups of ``docs`` (doc_id, text).

    Returns a row per row of ``docs``: doc_id, n_shingles (distinct n-grams), component_id (smallest
    doc_id reachable through links, its own included) and row_key (identity of the row's id and text).
    Documents link when their Jaccard similarity is at least ``percent`` / 100. Null and empty texts
    link with nothing and form a group of their own id. Null ids never name a group unless all its ids
    are null.
    """
    docs = docs.select("doc_id", "text")
    with Scratch(docs.sparkSession) as scratch:
        common = common_ngrams(docs, width)
        rows = scratch.keep(
            docs.withColumn("p", profile(F.col("text"), width, percent, common)).select(
                "doc_id", row_key(F.col("doc_id"), F.col("text")).alias("row_key"), "p.*"
            ),
            "profiles",
        )
        links = _links(rows.where("set IS NOT NULL"), docs, width, percent, scratch)
        group = connected_components(links, scratch).withColumnsRenamed({"node": "set", "component": "group"})
        grouped = rows.select("doc_id", "row_key", "set", F.col("n").alias("n_shingles")).join(group, "set", "left")
        grouped = grouped.withColumn("group", F.coalesce("group", "set"))
        least = grouped.where("group IS NOT NULL").groupBy("group").agg(F.min("doc_id").alias("least"))
        return stored(
            grouped.join(least, "group", "left").select(
                "doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"), "row_key"
            ),
            "near-duplicates",
        )


def one_per_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without near duplicates: of each group the document with the smallest id stays, once.

    Null and empty texts are no duplicates of each other; rows that repeat id and text stay once.
    """
    found = ngram_join(docs, width, percent)
    kept = found.where(F.col("component_id").eqNullSafe(F.col("doc_id"))).select("row_key").distinct()
    key = free_name(docs, "_row_key")
    keyed = docs.withColumn(key, row_key(F.col("doc_id"), F.col("text")))
    out = keyed.join(kept.withColumnRenamed("row_key", key), key, "left_semi")
    return out.dropDuplicates([key]).select(*docs.columns)
