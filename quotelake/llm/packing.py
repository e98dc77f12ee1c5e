"""Packing of tokenised documents into fixed windows, by patterns fitted to the length histogram.

Documents longer than a window fill whole windows; what is left of each has a length below the window.
Shallow combinations of two or three lengths that fill a window exactly are enumerated, their repeat
counts solved as non-negative least squares against the histogram of lengths, rounded down, and topped
up greedily. Pieces outside any pattern follow one another in a stream that is cut at window borders,
so only the last window has padding.

The plan depends on the histogram alone (``window`` counts), so the driver's work does not grow with
the corpus. A piece finds its place from its length and its number among pieces of that length.
"""

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.llm.common import stored

#: White space for Python's split that the tokenizer takes for symbols; texts with it go through whole.
_ODD_SPACE = ("\x1c", "\x1d", "\x1e", "\x1f")
#: Words whose ids a task remembers at most.
_MEMORY = 1_000_000
#: Lengths used as the second member of three-piece patterns.
_COMMON_LENGTHS = 48
#: Parts that the pieces of one length are numbered in, so that no length is numbered by one task.
PARTS = 64


def token_ids(text: Column, tokenizer: str, end_id: int) -> Column:
    """Ids of a whole text and ``end_id``, as little-endian unsigned 32-bit integers.

    ``tokenizer`` is the content of a tokenizers JSON file that splits at white space and drops it, so
    a text's ids are those of its words in order. Null counts as empty.
    """

    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        model = Tokenizer.from_str(tokenizer)
        end = np.uint32(end_id).astype("<u4").tobytes()
        known: dict[str, bytes] = {}
        ids = lambda items: [np.array(e.ids, "<u4").tobytes() for e in model.encode_batch_fast(items, add_special_tokens=False)]
        for batch in texts:
            out = []
            for t in (text.as_py() for text in batch):
                if t and any(c in t for c in _ODD_SPACE):
                    out.append(ids([t])[0] + end)
                    continue
                words = (t or "").split()
                new = list({w for w in words if w not in known})
                known.update(zip(new, ids(new)))
                out.append(b"".join(map(known.__getitem__, words)) + end)
                if len(known) > _MEMORY:
                    known.clear()
            yield pa.array(out, pa.binary())

    return F.arrow_udf(encode, "binary")(text)


def patterns(counts: np.ndarray, window: int) -> np.ndarray:
    """Combinations (a, b, c) of lengths that fill a window, c being 0 in a pair; only lengths that occur."""
    have = np.flatnonzero(counts[1:window]) + 1
    pairs = [(a, window - a, 0) for a in have if a <= window - a and counts[window - a]]
    common = have[np.argsort(-counts[have], kind="stable")[:_COMMON_LENGTHS]]
    triples = {
        tuple(sorted((int(a), int(b), int(window - a - b)), reverse=True))
        for b in common for a in have if 0 < window - a - b < window and counts[window - a - b]
    }
    return np.array(pairs + sorted(triples), np.int64).reshape(-1, 3)


def repeats(combos: np.ndarray, counts: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Whole repeat counts of the patterns that use no length more often than it occurs.

    Non-negative least squares by accelerated projected gradient, rounded down, then topped up
    greedily with the pieces that are left.
    """
    if not len(combos):
        return np.zeros(0, np.int64)
    target = counts.astype(float).copy()
    target[0] = 0
    used = lambda x: np.bincount(combos.ravel(), np.repeat(x, 3), len(counts)) * (np.arange(len(counts)) > 0)
    step = 1 / max(1.0, 3.0 * np.bincount(combos[combos > 0], minlength=len(counts)).max())
    x = z = np.zeros(len(combos))
    momentum = 1.0
    for _ in range(rounds):
        miss = target - used(z)
        new = np.maximum(0, z + step * miss[combos].sum(1))
        faster = (1 + (1 + 4 * momentum**2) ** 0.5) / 2
        x, z, momentum = new, new + (momentum - 1) / faster * (new - x), faster
    left, out = counts.copy(), np.zeros(len(combos), np.int64)
    for most in (np.floor(x), np.full(len(combos), np.inf)):
        for i in np.argsort(-x, kind="stable"):
            lengths, times = np.unique(combos[i][combos[i] > 0], return_counts=True)
            n = int(min(most[i], (left[lengths] // times).min()))
            left[lengths] -= n * times
            out[i] += n
    return out


def plan(counts: np.ndarray, window: int) -> tuple[pd.DataFrame, pd.DataFrame, int]:
    """Where the pieces of each length go: runs of patterns, starts in the stream, and windows used by patterns.

    A run sends the pieces numbered ``low`` to ``high`` - 1 of a ``size`` to consecutive windows from
    ``first`` on, at ``at`` in each. Pieces from ``patterned`` on stand in the stream from ``stream``.
    """
    combos = patterns(counts, window)
    taken, runs, first = np.zeros(window + 1, np.int64), [], 0
    for lengths, n in zip(combos.tolist(), repeats(combos, counts).tolist()):
        at = 0
        for size in lengths if n else ():
            if size:
                runs.append((size, int(taken[size]), int(taken[size]) + n, first, at))
                taken[size] += n
                at += size
        first += n
    rest = (counts - taken) * np.arange(window + 1)
    streams = pd.DataFrame({"size": np.arange(window + 1), "patterned": taken, "stream": np.cumsum(rest) - rest})
    return pd.DataFrame(runs, columns=["size", "low", "high", "first", "at"], dtype="int64"), streams, first


def pack(docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1) -> DataFrame:
    """Every token of ``docs`` (doc_id, text) in exactly one piece of one sequence.

    Returns doc_id, start (tokens of the document before the piece), length, ids (little-endian unsigned
    32-bit), doc_tokens, sequence_id and offset (place in the sequence). Sequences hold at most
    ``window`` tokens; all but the last are full. Null and empty texts give the end id alone.
    """
    spark = docs.sparkSession
    tokens = docs.select("doc_id", token_ids(F.col("text"), tokenizer, end_id).alias("ids"))
    tokens = stored(tokens.withColumn("doc_tokens", (F.octet_length("ids") / 4).cast("bigint")), "token-ids")
    whole = F.floor(F.col("doc_tokens") / window)

    def cut(start: Column, length: Column) -> Column:
        return F.substring(F.col("ids"), (start * 4 + 1).cast("int"), (length * 4).cast("int"))

    full = tokens.where(whole > 0).select(
        "doc_id", "doc_tokens", "ids", F.explode(F.sequence(F.lit(0), whole - 1)).alias("k")
    ).select(
        "doc_id", (F.col("k") * window).alias("start"), F.lit(window).cast("bigint").alias("length"),
        cut(F.col("k") * window, F.lit(window)).alias("ids"), "doc_tokens",
        (2 * F.monotonically_increasing_id() + 1).alias("sequence_id"), F.lit(0).cast("bigint").alias("offset"),
    )  # odd numbers; windows of several pieces have even ones

    rest = tokens.withColumn("start", whole * window).withColumn("size", F.col("doc_tokens") - F.col("start")).where("size > 0")
    rest = rest.withColumn("part", F.pmod(F.xxhash64("doc_id", "doc_tokens", F.substring("ids", 1, 64)), F.lit(PARTS)).cast("int"))
    groups = rest.groupBy("size", "part").count().toPandas().sort_values(["size", "part"])
    groups["before"] = groups.groupby("size")["count"].cumsum() - groups["count"]
    counts = np.zeros(window + 1, np.int64)
    np.add.at(counts, groups["size"].to_numpy(np.int64), groups["count"].to_numpy(np.int64))
    runs, streams, first = plan(counts, window)

    # small tables by construction: at most window * PARTS and a few thousand rows
    numbers = F.broadcast(spark.createDataFrame(groups[["size", "part", "before"]], "size bigint, part int, before bigint"))
    runs = F.broadcast(spark.createDataFrame(runs, "size bigint, low bigint, high bigint, first bigint, at bigint"))
    streams = F.broadcast(spark.createDataFrame(streams, "size bigint, patterned bigint, stream bigint"))

    order = Window.partitionBy("size", "part").orderBy("doc_id")
    placed = rest.withColumn("number", F.row_number().over(order) - 1).join(numbers, ["size", "part"])
    placed = placed.withColumn("number", F.col("number") + F.col("before")).join(streams, "size")
    piece = lambda start, length: F.struct(start.alias("start"), length.alias("length"))

    in_pattern = placed.where("number < patterned").join(runs, "size").where("number >= low AND number < high").select(
        "doc_id", "start", F.col("size").alias("length"), cut(F.col("start"), F.col("size")).alias("ids"), "doc_tokens",
        (2 * (F.col("first") + F.col("number") - F.col("low"))).alias("sequence_id"), F.col("at").alias("offset"),
    )
    position = F.col("stream") + (F.col("number") - F.col("patterned")) * F.col("size")
    room = window - position % window
    streamed = placed.where("number >= patterned").withColumn("position", position).withColumn("p", F.explode(F.when(
        room < F.col("size"), F.array(piece(F.col("start"), room), piece(F.col("start") + room, F.col("size") - room))
    ).otherwise(F.array(piece(F.col("start"), F.col("size"))))))
    place = F.col("position") + F.col("p.start") - F.col("start")
    streamed = streamed.select(
        "doc_id", F.col("p.start").alias("start"), F.col("p.length").alias("length"),
        cut(F.col("p.start"), F.col("p.length")).alias("ids"), "doc_tokens",
        (2 * (first + F.floor(place / window))).alias("sequence_id"), (place % window).alias("offset"),
    )
    return full.unionByName(in_pattern).unionByName(streamed)
