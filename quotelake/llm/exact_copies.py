"""Find documents with equal texts through counting quotient filters.

Every partition counts the 64-bit fingerprints of its texts in a counting quotient filter: the upper bits of a
fingerprint (the quotient) name a run, the run holds the lower bits (the remainders) sorted, each with its count.
The runs of one quotient merge without loss, by remainder, whatever partitions they come from, so no task holds
more than some thousand fingerprints. A fingerprint counted once belongs to a unique text, which is done.
Texts of the others are verified by the SHA-256 of all their bytes; the texts themselves never move.

The row with the largest id stays; of rows that also share the id, one stays. A null id counts as the smallest, a
null text as empty. An empty table gives no rows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.common import Scratch, join_groups, stored

#: Fingerprints in the runs of one quotient, on average.
RUN = 1 << 12
RUNS_TYPE = "quotient bigint, remainders array<bigint>, counts array<bigint>"


def quotient_bits(rows: int) -> int:
    """Bits of the quotient at which ``rows`` fingerprints make runs of about ``RUN``."""
    return max(1, (rows // RUN).bit_length())


def filter_runs(fingerprints: np.ndarray, bits: int) -> pa.RecordBatch:
    """Counting quotient filter of unsigned 64-bit ``fingerprints``: one row per occupied quotient."""
    distinct, counts = np.unique(fingerprints, return_counts=True)
    quotients = distinct >> np.uint64(64 - bits)
    remainders = distinct & np.uint64((1 << 64 - bits) - 1)
    occupied, starts = np.unique(quotients, return_index=True)
    offsets = np.append(starts, len(distinct)).astype(np.int32)
    runs = lambda values: pa.ListArray.from_arrays(offsets, pa.array(values.astype(np.int64)))
    return pa.record_batch([pa.array(occupied.astype(np.int64)), runs(remainders), runs(counts)], ["quotient", "remainders", "counts"])


def merged_runs(remainders: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Remainders of several runs of one quotient, each once and in order, with the sum of its counts."""
    order = np.argsort(remainders, kind="stable")
    distinct, starts = np.unique(remainders[order], return_index=True)
    return distinct, np.add.reduceat(counts[order], starts) if len(starts) else counts


def repeated_fingerprints(fingerprints: DataFrame, rows: int) -> DataFrame:
    """(fingerprint, times) of the values that occur more than once in the one column of ``fingerprints``."""
    bits = quotient_bits(rows)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b.column(0).to_numpy(zero_copy_only=False) for b in batches]
        if parts:
            yield filter_runs(np.concatenate(parts).view(np.uint64), bits)

    def merge(runs: pa.Table) -> pa.Table:
        flat = lambda name: runs[name].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        remainders, counts = merged_runs(flat("remainders"), flat("counts"))
        again = counts > 1
        quotient = np.uint64(runs["quotient"][0].as_py()) << np.uint64(64 - bits)
        found = (remainders[again].astype(np.uint64) | quotient).view(np.int64)
        return pa.table({"fingerprint": found, "times": counts[again]})

    runs = fingerprints.mapInArrow(build, RUNS_TYPE)
    return runs.groupBy("quotient").applyInArrow(merge, "fingerprint bigint, times bigint")


def exact_copies(docs: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) of every row of ``docs`` (doc_id, text)."""
    text = F.coalesce("text", F.lit(""))
    with Scratch(docs.sparkSession) as scratch:
        rows = scratch.keep(
            docs.select(
                "doc_id", F.monotonically_increasing_id().alias("row"), F.xxhash64(text).alias("fingerprint"),
                F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"),
            ),
            "rows",
        )
        total = rows.count()
        repeated = scratch.keep(repeated_fingerprints(rows.select("fingerprint"), total), "repeated")
        alike = join_groups(rows, repeated, "fingerprint", "times", total).where("times is not null")
        groups = alike.groupBy("digest").agg(
            F.count("*").alias("size"), F.max(F.struct("doc_id", "row")).alias("last")
        )
        found = join_groups(rows, scratch.keep(groups, "groups"), "digest", "size", total)
        return stored(
            found.select(
                "doc_id", F.when(F.col("last").isNull(), F.col("doc_id")).otherwise(F.col("last.doc_id")).alias("keep_id"),
                F.coalesce("size", F.lit(1)).cast("bigint").alias("group_size"),
                F.coalesce(F.col("row") == F.col("last.row"), F.lit(True)).alias("kept"),
                F.lower(F.hex("digest")).alias("text_sha256"),
            ),
            "copies",
        )
