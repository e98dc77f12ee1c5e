"""Shards balanced in bytes, tokens and rows at once, by vector bin packing.

Documents of equal text form a group, and a group stays in one shard unless it is large. The groups are
gathered in parcels: a group heavier than ``1 / (shards * SPLIT)`` of the corpus in any measure is
split into parcels of its own, all others share parcels by the hash of their text. Parcels, the
largest first, go to the shard where the dot product of the parcel's and the shard's residual capacity
vector is highest. Their number depends on the number of shards, not on the corpus.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.llm.common import Scratch, stored

#: Parcels shared by small groups, and largest parts of a heavy group, per shard.
PARCELS = 128
SPLIT = 4
#: Weight of bytes, tokens and rows in the dot product.
WEIGHTS = np.array([6.0, 1.0, 1.0])


def place(loads: np.ndarray, shards: int) -> np.ndarray:
    """Shard of every parcel; ``loads`` has its bytes, tokens and rows."""
    loads = loads / np.maximum(loads.sum(0), 1) * shards  # a shard's fair capacity is 1 in every measure
    room, out = np.ones((shards, loads.shape[1])), np.zeros(len(loads), np.int64)
    for i in np.argsort(-loads @ WEIGHTS, kind="stable"):
        out[i] = np.argmax(room @ (WEIGHTS * loads[i]))
        room[out[i]] -= loads[i]
    return out


def pack_shards(docs: DataFrame, shards: int = 40, overhead: int = 16) -> DataFrame:
    """Shard and slot of every row of ``docs`` (doc_id, text).

    Returns doc_id, size (UTF-8 bytes and ``overhead``), text_crc32, shard (from 0) and slot (gapless
    from 0 in each shard). Null texts have no bytes and count as equal to empty ones.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit(""))) + 1
    with Scratch(docs.sparkSession) as scratch:
        rows = scratch.keep(
            docs.select(
                "doc_id", (F.octet_length(text) + overhead).cast("bigint").alias("size"), words.cast("bigint").alias("tokens"),
                F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("group"),
            ),
            "sizes",
        )
        total = rows.agg(F.sum("size"), F.sum("tokens"), F.count("*")).first()
        if not total[2]:
            return docs.sparkSession.createDataFrame([], "doc_id bigint, size bigint, text_crc32 bigint, shard int, slot bigint")
        largest = [max(1, t // (shards * SPLIT)) for t in total]
        groups = rows.groupBy("group").agg(F.sum("size").alias("b"), F.sum("tokens").alias("t"), F.count("*").alias("n"))
        parts = F.greatest(*[F.ceil(F.col(c) / most) for c, most in zip(("b", "t", "n"), largest)])
        # fewer than three times shards * SPLIT groups can be this heavy, so the table is small at any scale
        heavy = groups.where((F.col("n") > 1) & (parts > 1)).select("group", F.least(parts, "n").cast("int").alias("parts"))
        rows = rows.join(F.broadcast(heavy), "group", "left")
        salt = F.pmod(F.xxhash64("doc_id"), F.col("parts"))
        shared = F.pmod(F.xxhash64("group"), F.lit(shards * PARCELS))
        parcel = F.when(F.col("parts").isNull(), shared).otherwise(-1 - F.pmod(F.xxhash64("group", salt), F.lit(1 << 40)))
        rows = scratch.keep(rows.select("doc_id", "size", "tokens", "text_crc32", parcel.alias("parcel")), "parcels")

        loads = rows.groupBy("parcel").agg(F.sum("size").alias("b"), F.sum("tokens").alias("t"), F.count("*").alias("n")).toPandas()
        loads = loads.sort_values("parcel", ignore_index=True)
        loads["shard"] = place(loads[["b", "t", "n"]].to_numpy(float), shards)
        loads["before"] = loads.groupby("shard")["n"].cumsum() - loads["n"]
        places = docs.sparkSession.createDataFrame(
            pd.DataFrame(loads[["parcel", "shard", "before"]]), "parcel bigint, shard int, before bigint"
        )
        number = F.row_number().over(Window.partitionBy("parcel").orderBy("doc_id", "text_crc32")) - 1
        out = rows.withColumn("number", number).join(F.broadcast(places), "parcel")
        return stored(
            out.select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("number")).alias("slot")), "shards"
        )
