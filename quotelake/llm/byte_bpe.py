"""Byte-level BPE encoding and decoding.

A text is split into words by a pattern; a fold merges the adjacent pieces of a word's bytes whose joined bytes have
the lowest rank, one pair at a time, until no pair has a rank. Every task folds each distinct word once and looks it up
from then on, so no text and no word is shuffled. Decoding joins the binary pieces of the ids with Spark's
higher-order functions; there, bytes are written as the characters U+0000 to U+00FF, so joining strings joins bytes.

A null text counts as empty and has no ids. Rows that repeat are coded alike; an empty table gives no rows.
"""

import base64
import json
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space of Unicode.
SPACE = r"\t-\r \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
#: How a text is split before encoding: contractions, letters, digits, other signs, white space.
WORDS = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
#: Distinct words whose ids a task remembers; beyond that it starts anew.
REMEMBERED = 1 << 19


def read_ranks(content: str) -> dict[str, int]:
    """Rank, which is also the id, of every piece of a .tiktoken file; bytes as characters."""
    pairs = (line.split() for line in content.splitlines() if line)
    return {base64.b64decode(piece).decode("latin-1"): int(rank) for piece, rank in pairs}


def fold_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one word, by merging the leftmost pair of lowest rank until no adjacent pair has a rank.

    Pairs wait in a heap, so the steps grow with the word's length times its logarithm.
    """
    if word in ranks:
        return [ranks[word]]
    n = len(word)
    end, before = list(range(1, n + 1)), list(range(-1, n - 1))  # of the piece that begins at each byte
    pairs = [(ranks[word[i : i + 2]], i, i + 1, i + 2) for i in range(n - 1) if word[i : i + 2] in ranks]
    heapify(pairs)

    def propose(start: int, middle: int, stop: int) -> None:
        rank = ranks.get(word[start:stop])
        if rank is not None:
            heappush(pairs, (rank, start, middle, stop))

    while pairs:
        _, start, middle, stop = heappop(pairs)
        if end[start] != middle or end[middle] != stop:
            continue  # one of the two has been merged since
        end[start], end[middle] = stop, -1
        if stop < n:
            before[stop] = start
            propose(start, stop, end[stop])
        if start:
            propose(before[start], start, stop)
    ids, at = [], 0
    while at < n:
        ids.append(ranks[word[at : end[at]]])
        at = end[at]
    return ids


class _Encodings(dict):
    """Ids of the words met so far, as bytes of 32-bit numbers."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = self[word] = np.array(fold_word(word.encode("utf-8"), self.ranks), np.int32).tobytes()
        return ids


def encode(text: Column, ranks: dict[str, int]) -> Column:
    """ARRAY of the ids of a whole text."""
    by_bytes = {piece.encode("latin-1"): rank for piece, rank in ranks.items()}

    @F.arrow_udf("array<int>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encodings, words = _Encodings(by_bytes), regex.compile(WORDS).findall
        for texts in batches:
            ids = [b"".join(map(encodings.__getitem__, words(t.as_py() or ""))) for t in texts]
            offsets = np.cumsum([0, *[len(i) // 4 for i in ids]])
            yield pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))

    return run(text)


def decoder(ranks: dict[str, int]) -> Callable[[Column], Column]:
    """Decoder of arrays of ids to the bytes they stand for."""
    pieces = [""] * (max(ranks.values()) + 1)
    for piece, rank in ranks.items():
        pieces[rank] = piece
    table = F.from_json(F.lit(json.dumps(pieces)), "array<string>")
    return lambda ids: F.encode(F.array_join(F.transform(ids, lambda i: F.get(table, i)), ""), "ISO-8859-1")


def encode_and_decode(docs: DataFrame, ranks: dict[str, int]) -> DataFrame:
    """``doc_id``, the text's ``ids`` and the bytes ``decoded`` from them."""
    encoded = docs.select("doc_id", encode(F.col("text"), ranks).alias("ids"))
    return encoded.select("doc_id", "ids", decoder(ranks)(F.col("ids")).alias("decoded"))
