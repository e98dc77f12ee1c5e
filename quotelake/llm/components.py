"""Connected components of an edge list, without gathering a component in one task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.common import Scratch


def _rewired(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Point the neighbours of every node at the smallest node among them and itself.

    With ``larger_only`` each node moves its larger neighbours, else its smaller ones and itself.
    """
    if larger_only:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        moved = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        least = edges.groupBy("a").agg(F.min("b").alias("root"))
        moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        moved = moved.unionByName(least.select("a", F.col("root").alias("b")))
    return moved.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """(node, component) for every node of the links ``edges`` (a, b); component is the smallest node.

    Alternates two rewirings until every node points at its root: a number of rounds that grows
    with the logarithm of the longest chain. Each round is stored in ``scratch``, so none is computed twice.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = scratch.keep(edges, "links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = state
        edges = scratch.keep(_rewired(_rewired(edges, True), False), "links")
