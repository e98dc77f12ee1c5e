"""What document filters remove together, whatever the order they run in.

Five filters can run in 120 orders. A document's fate depends only on the set of filters it fails, so the
corpus is reduced to counts per part and failed set first. The filters applied so far form a state of the
subset lattice, and applying one more is an edge; its removals are computed once, although many orders take it:

* counting paths forwards (orders reaching a state) and backwards (orders leaving it) gives the number of
  orders through every edge. Removals weighted with it add up to a filter's Shapley value, unscaled: what it
  removes, summed over all orders;
* an order is a path, so its steps are read from the edges it takes.

Rows with a null or empty part belong to the part ''. A null text counts as empty. Of documents with equal
texts, the one with the smallest id passes the filter of copies and all others fail it; of rows that share that
id too, one passes. An empty table has no parts and gives no rows.
"""

from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.llm.common import as_bytes

#: Letter and condition of every filter; the last needs the whole table, the others only the text.
FILTERS = {
    "A": "fewer than 100 words",
    "B": "distinct words are less than 80 % of all words",
    "C": "capitals A-Z are more than 10 % of the characters",
    "D": "holds one of # $ % & * |",
    "E": "the text of a document with a smaller id",
}
MARKS = b"#$%&*|"
_CONTINUATION = bytes(range(0x80, 0xC0))
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_COPY = 1 << 4


def failed_by_text(text: bytes) -> int:
    """Bits of the filters A to D that a text fails."""
    words = text.split()
    characters = len(text.translate(None, _CONTINUATION))
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    marked = len(text) != len(text.translate(None, MARKS))
    checks = (len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * capitals > 10 * characters, marked)
    return sum(failed << bit for bit, failed in enumerate(checks))


def _failed(text: Column) -> Column:
    @F.arrow_udf("int")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([failed_by_text(t) for t in as_bytes(texts)], pa.int32())

    return run(text)


def failure_counts(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """(part, failed, documents, good, toxic): documents by the exact set of filters they fail.

    Equal texts are combined before they meet, so a text with very many copies is a few rows.
    """
    marks = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    rows = docs.select(
        "doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), _failed(F.col("text")).alias("failed"),
        F.unhex(F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)).alias("digest"),
    ).join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    alike = rows.groupBy("digest", "part", "failed", "good", "toxic").agg(
        F.count("*").alias("rows"), F.min("doc_id").alias("first_id")
    )
    place = F.row_number().over(Window.partitionBy("digest").orderBy("first_id", "part", "good", "toxic"))
    alike = alike.withColumn("originals", F.when(place == 1, 1).otherwise(0))
    split = F.array(
        F.struct("failed", F.col("originals").cast("bigint").alias("n")),
        F.struct((F.col("failed") + _COPY).alias("failed"), (F.col("rows") - F.col("originals")).alias("n")),
    )
    return alike.select("part", "good", "toxic", F.inline(split)).groupBy("part", "failed").agg(
        F.sum("n").alias("documents"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic")
    )


def lattice_edges(filters: int) -> list[tuple[int, int, int]]:
    """(state, filter, orders): every step from a set of applied filters (bits) to one more filter."""
    states = range(1 << filters)
    bits = lambda state, value: [f for f in range(filters) if state >> f & 1 == value]
    reaching, leaving = [1] * len(states), [1] * len(states)
    for s in states[1:]:
        reaching[s] = sum(reaching[s ^ 1 << f] for f in bits(s, 1))
    for s in reversed(states[:-1]):
        leaving[s] = sum(leaving[s | 1 << f] for f in bits(s, 0))
    return [(s, f, reaching[s] * leaving[s | 1 << f]) for s in states for f in bits(s, 0)]


def order_steps(letters: str) -> list[tuple[str, int, int, int]]:
    """(filter_order, step, state, filter): the edges that every order takes."""
    return [
        ("".join(letters[f] for f in order), i + 1, sum(1 << f for f in order[:i]), order[i])
        for order in permutations(range(len(letters))) for i in range(len(letters))
    ]


def filter_interactions(counts: DataFrame, letters: str = "".join(FILTERS)) -> DataFrame:
    """One row per part, order of the filters and step, from the counts of ``failure_counts``.

    kept, removed, redundant (failed, but removed earlier), unique_fails (failed this filter only), good_lost,
    toxic_lost and shapley. The lattice has a fixed number of edges, so each count meets all of them in its row.
    """
    edges = F.array(*[
        F.struct(F.lit(s).alias("state"), F.lit(f).alias("filter"), F.lit(n).alias("orders"))
        for s, f, n in lattice_edges(len(letters))
    ])
    there = F.col("failed").bitwiseAND(F.col("state")) == 0
    fails = F.col("failed").bitwiseAND(F.expr("shiftleft(1, filter)")) != 0
    only = F.col("failed") == F.expr("shiftleft(1, filter)")
    total = lambda condition, of="documents": F.sum(F.when(condition, F.col(of)).otherwise(0))
    taken = counts.select("*", F.inline(edges)).groupBy("part", "state", "filter", "orders").agg(
        total(there & ~fails).alias("kept"), total(there & fails).alias("removed"), total(~there & fails).alias("redundant"),
        total(only).alias("unique_fails"), total(there & fails, "good").alias("good_lost"),
        total(there & fails, "toxic").alias("toxic_lost"),
    )
    weighted = F.sum(F.col("removed") * F.col("orders")).over(Window.partitionBy("part", "filter"))
    steps = counts.sparkSession.createDataFrame(order_steps(letters), "filter_order string, step int, state int, filter int")
    return taken.withColumn("shapley", weighted).join(F.broadcast(steps), ["state", "filter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )
