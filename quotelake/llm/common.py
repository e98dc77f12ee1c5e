"""Helpers shared by the operators: stored intermediates, row identity, word hashes."""

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.sources.lake import new_run_root

#: The ASCII characters that separate words.
WORD_SEPARATORS = b" \t\n\x0b\x0c\r"
#: Odd multiplier of the rolling hashes (arithmetic is modulo 2**64).
BASE = 0x9E3779B97F4A7C15


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the cluster's shared folder and read back.

    Cuts the lineage and survives lost executors. The files stay until the shared folder is
    cleaned, since later plans may still read them.
    """
    return _written(df, f"{new_run_root(df.sparkSession, 'llm')}/{name}")


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Tables that an operator stores on the way to its result.

    They lie in one new folder of the cluster's shared folder, which is removed at the end of the
    ``with`` block. What leaves the block must not read them any more: pass it through ``stored``.
    """

    def __init__(self, spark: SparkSession):
        self.spark, self.folder = spark, new_run_root(spark, "llm-scratch")

    def __enter__(self) -> "Scratch":
        return self

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` written as Parquet and read back."""
        return _written(df, f"{self.folder}/{name}-{uuid.uuid4().hex[:8]}")

    def __exit__(self, *_: object) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def possibly_in(keys: DataFrame, words: int = 1 << 16) -> Callable[[Column], Column]:
    """Test for 64-bit hashes: false only if a value isn't among ``keys``, a one-column DataFrame.

    A bitmap of ``words`` longs, whatever the number of keys. Put before a join it keeps rows without
    a partner out of the shuffle; the join itself decides. Plans refer to the bitmap as a subquery: as a literal
    it would be spelled out in every description of a plan that the driver keeps.
    """
    key = F.col(keys.columns[0])
    word = lambda c: F.shiftrightunsigned(c, 6).bitwiseAND(F.lit(words - 1)).cast("int")
    bits = keys.groupBy(word(key).alias("w")).agg(F.bit_or(F.expr("shiftleft(1L, cast(%s & 63 as int))" % keys.columns[0])).alias("bits"))
    table = np.zeros(words, np.int64)
    for r in bits.collect():
        table[r["w"]] = r["bits"]
    row = pa.table({"bitmap": pa.ListArray.from_arrays(pa.array([0, words], pa.int32()), pa.array(table))})
    bitmap = keys.sparkSession.createDataFrame(row).scalar()
    return lambda c: F.getbit(F.get(bitmap, word(c)), c.bitwiseAND(F.lit(63)).cast("int")) == 1


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """``rows`` with the columns of their group, null if there is none; ``groups`` has one row per ``key``.

    Groups that hold a thousandth of all ``total`` rows or more, by their column ``size``, are broadcast, so
    their rows stay where they are. There can't be more than a thousand such groups.
    """
    large = F.col(size) * 1000 >= total
    hot = F.broadcast(groups.where(large))
    found = rows.join(hot, key)
    others = rows.join(hot.select(key), key, "left_anti")
    return found.unionByName(others.join(groups.where(~large), key, "left"))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as it takes to be none of the columns of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def row_key(row_id: Column, text: Column) -> Column:
    """64-bit identity of a document row: rows that repeat id and text are one document."""
    return F.xxhash64(row_id, text)


def as_bytes(texts: pa.Array) -> Iterator[bytes]:
    """UTF-8 bytes of each text, one at a time; null counts as empty."""
    return (t.as_py() or b"" for t in texts.cast(pa.large_binary()))


def hashes(items: list[bytes]) -> np.ndarray:
    """64-bit hash of each byte string."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, items), np.uint64, len(items))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (finaliser of splitmix64), a bijection."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def window_hashes(h: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive items; empty if there are fewer."""
    n = len(h) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = h[:n].copy()
    for k in range(1, width):
        out *= np.uint64(BASE)
        out += h[k : k + n]
    return mixed(out)
