"""Removal of passages that repeat across or within documents, found as runs of words.

From every sentence starts one run: the fewest consecutive sentences that make at least
``min_sentences`` sentences and ``min_words`` words. Passages needn't keep to sentences, so texts are also
cut at words chosen by their hashes: every ``CUT_WINDOW`` words hold a cut, and it depends on these words
alone. From every cut a run leads to the first cut after ``CUT_RUN`` words, so that every passage of ``PASSAGE``
words holds one, wherever it begins. Of such a passage fewer than CUT_WINDOW words stay at its beginning and fewer
than 2 * CUT_WINDOW at its end.

A run that occurs more than once in the corpus is kept where it occurs first (by doc_id, then place) and
its words are removed everywhere else. White space between words doesn't matter.
"""

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.common import BASE, Scratch, as_bytes, free_name, hashes, mixed, possibly_in, row_key, stored

#: A sentence ends after its closing marks and the white space that follows, or after line feeds.
SENTENCE_END = re.compile(rb"(?:[.!?]+[ \t\r\x0b\x0c]+|\n)\s*")
WORD = re.compile(rb"\S+")

#: Words of a passage that is found wherever it begins, words that hold a cut, and words between two cuts
#: that both copies of such a passage have in common, at least.
PASSAGE, CUT_WINDOW = 50, 6
CUT_RUN = PASSAGE + 3 - 4 * CUT_WINDOW


def sentences(text: bytes) -> list[bytes]:
    """Consecutive pieces of a text, one for each sentence; joined they give the text."""
    ends = [m.end() for m in SENTENCE_END.finditer(text)]
    if not ends or ends[-1] < len(text):
        ends.append(len(text))
    return [text[a:b] for a, b in zip([0, *ends], ends)]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE ** k and its inverse modulo 2 ** 64, for k below n."""
    up, down = np.full(n, BASE, np.uint64), np.full(n, pow(BASE, -1, 1 << 64), np.uint64)
    up[:1] = down[:1] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def sentence_runs(counts: np.ndarray, min_sentences: int, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and end of the run of every sentence, from the number of words of each."""
    total = np.concatenate([[0], np.cumsum(counts[counts > 0])])  # sentences without a word don't count
    start = np.arange(len(total) - 1)
    end = np.maximum(np.searchsorted(total, total[:-1] + min_words), start + min_sentences)
    found = end < len(total)
    return total[start[found]], total[end[found]]


def cut_runs(own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and end of the shortest run from every cut to a later one, from the hash of each word."""
    n = len(own)
    if n < CUT_RUN:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    chosen = np.lib.stride_tricks.sliding_window_view(own, CUT_WINDOW).argmin(1)
    cuts = np.unique(np.arange(len(chosen)) + chosen)
    starts, ends = np.union1d(cuts, [0]), np.union1d(cuts, [n])
    after = np.searchsorted(ends, starts + CUT_RUN)
    found = after < len(ends)
    return starts[found], ends[after[found]]


def run_hashes(text: bytes, min_sentences: int, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first word and number of words of every run in a text."""
    own = hashes(text.split())
    counts = np.array([len(s.split()) for s in sentences(text)], np.int64)
    start, end = map(np.concatenate, zip(sentence_runs(counts, min_sentences, min_words), cut_runs(own)))
    start, end = np.divmod(np.unique(start * (len(own) + 1) + end), len(own) + 1)
    up, down = _powers(len(own) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(own * up[:-1])])
    return mixed((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64)), start, end - start


def runs(text: Column, min_sentences: int, min_words: int) -> Column:
    """Array of the runs of a text: hash, first word, number of words."""

    @F.arrow_udf("array<struct<run:bigint,at:int,length:int>>")
    def find(texts: pa.Array) -> pa.Array:
        found = [run_hashes(t, min_sentences, min_words) for t in as_bytes(texts)]
        offsets = np.concatenate([[0], np.cumsum([len(f[0]) for f in found])]).astype(np.int32)
        columns = [np.concatenate([*c]) if found else np.empty(0) for c in zip(*found)] or [np.empty(0)] * 3
        entries = pa.StructArray.from_arrays(
            [pa.array(columns[0].astype(np.uint64).view(np.int64)), *(pa.array(c.astype(np.int32)) for c in columns[1:])],
            names=["run", "at", "length"],
        )
        return pa.ListArray.from_arrays(pa.array(offsets), entries)

    return find(text)


def without_words(text: bytes, spans: list[dict]) -> bytes:
    """The text without the words of ``spans`` (at, length) and the white space after them."""
    starts = [m.start() for m in WORD.finditer(text)] + [len(text)]
    kept, done = [], 0
    for at, end in sorted((s["at"], s["at"] + s["length"]) for s in spans):
        kept.append(text[done : starts[at]])
        done = max(done, starts[end])
    return b"".join([*kept, text[done:]]).strip()


def without_spans(text: Column, removed: Column) -> Column:
    """The text without the words covered by ``removed``, an array of (at, length); null changes nothing."""

    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(texts.cast(pa.large_binary()).to_pylist(), spans.to_pylist())
        return pa.array([without_words(t, s) if t is not None and s else t for t, s in pairs], pa.binary()).cast(pa.string())

    return cut(text, removed)


def repeated_spans(docs: DataFrame, min_sentences: int = 2, min_words: int = 20) -> DataFrame:
    """Runs to remove: row_key, doc_id and ``spans``, an array of (at, length) in words.

    Rows that repeat id and text count as one document.
    """
    keyed = docs.select("doc_id", row_key(F.col("doc_id"), F.col("text")).alias("row_key"), "text")
    with Scratch(docs.sparkSession) as scratch:
        found = scratch.keep(
            keyed.select("doc_id", "row_key", F.explode(runs(F.col("text"), min_sentences, min_words)).alias("r")).select(
                "doc_id", "row_key", "r.*"
            ),
            "runs",
        )
        often = scratch.keep(found.groupBy("run").agg(F.count("*").alias("n")).where("n > 1").select("run"), "often")
        again = found.where(possibly_in(often, 1 << 18)(F.col("run"))).join(often, "run")
        again = scratch.keep(again, "repeated-runs")
        place = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key", "at")
        first = again.groupBy("run").agg(F.min(place).alias("first"))
        later = again.join(first, "run").where(place != F.col("first"))
        return stored(later.groupBy("row_key").agg(F.collect_set(F.struct("at", "length")).alias("spans")), "spans")


def remove_repeated_spans(docs: DataFrame, min_sentences: int = 2, min_words: int = 20) -> DataFrame:
    """``docs`` with repeated passages removed from ``text``; all other columns and all rows stay.

    A document that only repeats earlier ones keeps an empty text. Null texts stay null, and texts
    without a repeated run stay as they are.
    """
    key, spans = free_name(docs, "_row_key"), free_name(docs, "_spans")
    found = repeated_spans(docs, min_sentences, min_words).select(F.col("row_key").alias(key), F.col("spans").alias(spans))
    keyed = docs.withColumn(key, row_key(F.col("doc_id"), F.col("text"))).join(found, key, "left")
    return keyed.withColumn("text", without_spans(F.col("text"), F.col(spans))).select(*docs.columns)
