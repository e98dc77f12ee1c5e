"""Links between near-duplicate vectors, found by comparing all vectors of a cluster.

Vectors are dealt to their ``OVERLAP`` nearest clusters, so that clusters overlap. A dense group may draw
many centres; those within the wanted cosine of each other make one cluster, which holds it whole. Vectors
that share a cluster are all compared, in double precision, so no number of near neighbours hides a link.

A cluster larger than ``BLOCK`` is cut into blocks, and each pair of blocks is compared, so a task stays
small and a dense group stays whole. A pair of vectors is counted in one task only: that of the first
cluster they share. Tasks return counts and the groups they found, never the pairs.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.common import Scratch, stored
from quotelake.llm.components import connected_components

OVERLAP, BLOCK = 2, 1500
#: Vectors that the cluster centres are fitted to at most, and vectors per cluster aimed at.
SAMPLE, CLUSTER = 20_000, 600


def fit_centres(vectors: np.ndarray, k: int, rounds: int = 5) -> np.ndarray:
    """Unit centres of k clusters by spherical k-means."""
    centres = vectors[np.linspace(0, len(vectors) - 1, k).astype(int)]
    for _ in range(rounds):
        nearest = np.argmax(vectors @ centres.T, 1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 1e-9, sums / np.maximum(norms, 1e-9), centres)
    return centres


def near_groups(near: np.ndarray) -> np.ndarray:
    """Smallest row reachable from each row of a symmetric boolean matrix of links."""
    root = np.full(len(near), -1)
    for i in range(len(near)):
        ahead = np.array([i] if root[i] < 0 else [], np.int64)
        root[ahead] = i
        while len(ahead):
            ahead = np.flatnonzero(near[ahead].any(0) & (root < 0))
            root[ahead] = i
    return root


def fit_clusters(vectors: np.ndarray, k: int, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Centres ordered by cluster, and the place of each cluster's first one.

    Centres with a cosine of ``least`` or more make one cluster, as links run between their vectors.
    """
    centres = fit_centres(vectors, k)
    root = near_groups(centres @ centres.T >= least)
    return centres[np.argsort(root, kind="stable")], np.unique(np.sort(root), return_index=True)[1]


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """Vectors of one length as rows of length 1."""
    x = np.stack(vectors.to_numpy()).astype(float)
    x /= np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def usable(v: Column) -> Column:
    """True for vectors with a direction: all components finite, not all zero."""
    finite = ~F.exists(v, lambda c: F.isnull(c) | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.coalesce(finite & F.exists(v, lambda c: c != 0), F.lit(False))


def link_recall(vectors: DataFrame, links: DataFrame, least: float = 0.9, every: int = 50) -> float:
    """Share of all links that ``links``, a result of ``near_vectors``, counts; 1 if there are none.

    Measured on the vectors whose vec_id is divisible by ``every``: each is compared with all vectors, in
    blocks. That grows with the square of the table, so it is a check to run now and then.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v")).where(usable(F.col("v")))
    rows = rows.withColumn("size", F.size("v"))
    asked = F.col("vec_id") % every == 0
    blocks = [max(1, math.ceil(n / BLOCK)) for n in rows.agg(F.count("*"), F.count_if(asked)).first()]
    own = [F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int") for n in blocks]
    every_block = [F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in blocks]
    pairs = rows.select("size", "v", F.lit(False).alias("asked"), own[0].alias("i"), every_block[1].alias("j")).unionByName(
        rows.where(asked).select("size", "v", F.lit(True).alias("asked"), every_block[0].alias("i"), own[1].alias("j"))
    )

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        chosen = part["asked"].to_numpy()
        if chosen.all() or not chosen.any():
            return pd.DataFrame({"links": [0]})
        x = unit_rows(part["v"])
        return pd.DataFrame({"links": [int((x[chosen] @ x[~chosen].T >= least).sum())]})

    near = pairs.groupBy("size", "i", "j").applyInPandas(compare, "links bigint").agg(F.sum("links")).first()[0] or 0
    true = near - rows.where(asked).count()  # each finds itself
    return (links.where(asked).agg(F.sum("n_links")).first()[0] or 0) / true if true else 1.0


def near_vectors(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """Links of every row of ``vectors`` (vec_id, embedding) by cosine.

    Returns vec_id, n_links (other rows linked directly), component_id (smallest vec_id reachable) and
    kept (it is its own component_id). Vectors that are null, zero or hold null or non-finite components
    link with nothing. Equal vectors are compared once and count with their number. Vectors of
    different lengths never link.
    """
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v"))
    with Scratch(spark) as scratch:
        distinct = rows.where(usable(F.col("v"))).groupBy("v").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
        distinct = scratch.keep(distinct.withColumn("size", F.size("v")), "distinct")
        counts = {r["size"]: r["count"] for r in distinct.groupBy("size").count().collect()}
        centres = {}
        for size, n in counts.items():
            drawn = distinct.where(F.col("size") == size).orderBy(F.xxhash64("id")).limit(SAMPLE).select("v").toPandas()["v"]
            centres[size] = fit_clusters(unit_rows(drawn), max(1, min(len(drawn) // 4, n // CLUSTER)), least)

        def dealt(batches):
            for batch in batches:
                for size, part in batch.groupby("size"):
                    x = unit_rows(part["v"])
                    points, firsts = centres[size]
                    nearest = np.argsort(-np.maximum.reduceat(x @ points.T, firsts, 1), 1, kind="stable")[:, :OVERLAP]
                    yield pd.DataFrame({
                        "id": part["id"], "copies": part["copies"], "size": part["size"], "v": list(x), "clusters": list(np.sort(nearest, 1)),
                    })

        dealt_type = "id bigint, copies bigint, size int, v array<double>, clusters array<int>"
        placed = scratch.keep(distinct.mapInPandas(dealt, dealt_type), "placed")
        members = placed.withColumn("cluster", F.explode("clusters"))
        large = members.groupBy("size", "cluster").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
        members = members.join(large, ["size", "cluster"]).withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
        pair = lambda b: F.struct(F.least(b, "block").alias("i"), F.greatest(b, "block").alias("j"))
        tasks = members.withColumn("pair", F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), pair)))
        tasks = scratch.keep(tasks.select("size", "cluster", "pair.*", "block", "id", "copies", "v", "clusters"), "tasks")
        key = ["size", "cluster", "i", "j"]

        def compare(part: pd.DataFrame) -> pd.DataFrame:
            ids, x, block = part["id"].to_numpy(), np.stack(part["v"].to_numpy()), part["block"].to_numpy()
            near = x @ x.T >= least
            np.fill_diagonal(near, False)
            root = ids[near_groups(near)]
            # two clusters at most, in order: an earlier one that a pair shares is the first of both
            first = np.stack(part["clusters"].to_numpy())[:, 0]
            near &= (first[:, None] != first) | (first == part["cluster"].iloc[0])
            if part["i"].iloc[0] != part["j"].iloc[0]:
                near &= block[:, None] != block
            return pd.DataFrame({"id": ids, "links": near @ part["copies"].to_numpy(), "root": root})

        found = tasks.groupBy(*key).applyInPandas(compare, "id bigint, links bigint, root bigint")
        found = scratch.keep(found, "found")
        groups = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")), scratch)
        links = found.groupBy("id").agg(F.sum("links").alias("links")).join(distinct.select("id", "copies", "v"), "id")
        links = links.join(groups.withColumnRenamed("node", "id"), "id", "left")
        out = rows.withColumn("key", F.when(usable(F.col("v")), F.col("v"))).join(links.withColumnRenamed("v", "key"), "key", "left")
        component = F.coalesce("component", "id", "vec_id")
        return stored(
            out.select(
                "vec_id", F.coalesce(F.col("links") + F.col("copies") - 1, F.lit(0)).cast("bigint").alias("n_links"),
                component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
            ),
            "vector-links",
        )
