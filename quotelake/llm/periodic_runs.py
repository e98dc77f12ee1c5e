"""Find stretches of text in which a few words repeat over and over.

A run is a stretch of words with smallest period p (words p apart are equal) that is at least four periods long
and can't be extended. Runs are found at scales of 1, 2, 4, ... words with string synchronising sets:

* at scale s, a position is chosen if the hash of the s words there, or of the s words after them, is the least of
  all that begin between the two. Equal surroundings of 2s words are always chosen alike, and every s positions
  hold a chosen one, unless the words there have a period of at most s / 4;
* chosen positions whose next 2s words are equal, without another such position between them, propose their
  distance as a period of s to 2s words. Comparing words in both directions settles the run;
* regions with periods of at most s / 4 choose no positions. They are known from the smaller scales.

The work grows with the number of words times the number of scales, however repetitive a text is. Documents of
like length are searched together, divided by marks that equal no word.

A null or empty text has no runs and collapses to an empty text. Texts are taken whole.
"""

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from quotelake.llm.common import BASE, as_bytes, mixed

RUNS_TYPE = "struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>"
PERIODS = 4
#: Words searched together; a longer document is searched alone.
TOGETHER = 1 << 19
_NONE = np.uint64(2**64 - 1)
Run = tuple[int, int, int]


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """Number of leading items that ``a`` and ``b`` share."""
    done, step = 0, 64
    n = min(len(a), len(b))
    while done < n:
        end = min(n, done + step)
        unlike = a[done:end] != b[done:end]
        if unlike.any():
            return done + int(unlike.argmax())
        done, step = end, 2 * step
    return n


def chosen_positions(blocks: np.ndarray, scale: int, known: list[Run]) -> np.ndarray:
    """The synchronising set at ``scale``; ``blocks`` has the hash of the ``scale`` words at every position."""
    ids = blocks.copy()
    for start, length, period in known:
        if PERIODS * period <= scale <= length:
            ids[start : start + length - scale + 1] = _NONE
    least, width = ids, 1
    while width < scale:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    here, after = ids[:-scale], ids[scale:]
    least = np.minimum(least[: len(here)], after)
    return np.flatnonzero(((least == here) | (least == after)) & (least != _NONE))


def find_runs(words: np.ndarray, longest: int) -> list[Run]:
    """(start, length, period) of every run in ``words``, integers; no run is longer than ``longest``."""
    found: list[Run] = []
    blocks, scale = mixed(words.astype(np.uint64) + np.uint64(BASE)), 1
    while PERIODS * scale <= longest:
        doubled = mixed(blocks[:-scale] * np.uint64(BASE) + blocks[scale:])
        places = chosen_positions(blocks, scale, found)
        places = places[np.argsort(doubled[places], kind="stable")]
        alike = doubled[places[1:]] == doubled[places[:-1]]
        gaps = np.diff(places)
        proposed = np.flatnonzero(alike & (gaps >= scale) & (gaps < 2 * scale))
        found += _settled(words, places[proposed], gaps[proposed])
        blocks, scale = doubled, 2 * scale
    return found


def _settled(words: np.ndarray, places: np.ndarray, periods: np.ndarray) -> list[Run]:
    """The runs around the proposed ``places`` and ``periods``, each once."""
    runs = []
    for period in np.unique(periods).tolist():
        at, i = np.sort(places[periods == period]), 0
        while i < len(at):
            place = int(at[i])
            end = place + period + _agreeing(words[place:], words[place + period :])
            start = place - _agreeing(words[:place][::-1], words[: place + period][::-1])
            if end - start >= PERIODS * period:
                runs.append((start, end - start, period))
            i = max(i + 1, int(np.searchsorted(at, end - period)))
    return runs


def runs_of(documents: list[np.ndarray], min_length: int) -> list[list[Run]]:
    """The runs of each document, by start and period; ``documents`` has a number for every word."""
    marks = [np.array([-1 - i]) for i in range(len(documents))]
    joined = np.concatenate([part for pair in zip(documents, marks) for part in pair])
    starts = np.cumsum([0] + [len(d) + 1 for d in documents])
    out: list[list[Run]] = [[] for _ in documents]
    for start, length, period in find_runs(joined, max(map(len, documents))):
        if length >= min_length:
            owner = int(np.searchsorted(starts, start, side="right")) - 1
            out[owner].append((start - int(starts[owner]), length, period))
    return [sorted(runs, key=lambda r: (r[0], r[2])) for runs in out]


def collapse(text: bytes, runs: list[Run]) -> bytes:
    """The words of ``text`` joined by spaces, each run reduced to its first period."""
    words = text.split()
    if runs:
        keep = np.ones(len(words), bool)
        for start, length, period in runs:
            keep[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(keep)]
    return b" ".join(words)


def _numbered(text: bytes) -> np.ndarray:
    """A number for every word, equal for equal words."""
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    return np.array([*map(numbers.__getitem__, text.split())], np.int64)


def periodic_runs(text: Column, min_length: int = 6) -> Column:
    """Runs of at least ``min_length`` words and the text in which each run is reduced to its first period."""

    @F.arrow_udf(RUNS_TYPE)
    def run(texts: pa.Array) -> pa.Array:
        found: list[list[Run]] = [[] for _ in range(len(texts))]
        waiting: dict[int, list[tuple[int, np.ndarray]]] = defaultdict(list)

        def search(length_class: int) -> None:
            rows, documents = zip(*waiting.pop(length_class))
            for row, runs in zip(rows, runs_of(list(documents), min_length)):
                found[row] = runs

        held: dict[int, int] = defaultdict(int)
        for row, t in enumerate(as_bytes(texts)):
            numbers = _numbered(t)
            if len(numbers) < min_length:
                continue
            length_class = len(numbers).bit_length()
            waiting[length_class].append((row, numbers))
            held[length_class] += len(numbers)
            if held[length_class] >= TOGETHER:
                search(length_class)
                held[length_class] = 0
        for length_class in list(waiting):
            search(length_class)
        flat = np.array([r for runs in found for r in runs], np.int64).reshape(-1, 3)
        fields = pa.StructArray.from_arrays([pa.array(c) for c in flat.T], names=["start", "length", "period"])
        offsets = pa.array(np.cumsum([0] + [len(runs) for runs in found]), pa.int32())
        collapsed = pa.array([collapse(t, runs).decode("utf-8") for t, runs in zip(as_bytes(texts), found)], pa.string())
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(offsets, fields), collapsed], names=["runs", "collapsed"])

    return run(text)
