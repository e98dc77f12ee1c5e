"""Transitive closure of quoted currency pairs per day, by rounds of one extra leg.

Round k joins the pairs first reached with k legs to the day's direct quotes on (day, currency)
and keeps only pairs not reached before (an anti-join on (day, code, codein)), so every pair
appears once, with a chain of the fewest legs; among equally short chains the one whose list of
currencies sorts first wins. Rounds stop when a round adds nothing; there can be no more rounds
than currencies. Each round is written as a table under the session's checkpoint directory and
read back, so the plan does not grow with the rounds and each round is computed once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.operators.ranking import deduplicate
from quotelake.sources.lake import checkpoint_dir


def rate_closure(edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """All (day, code, codein) reachable through chains of ``edges`` (day, code, codein, rate).

    Returns day, code, codein, rate (product along the chain), legs and path (the currencies).
    """
    spark = edges.sparkSession
    stage = f"{checkpoint_dir(spark)}/closure-{uuid.uuid4().hex[:12]}"

    def save(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{stage}/{name}")
        return spark.read.parquet(f"{stage}/{name}")

    legs = edges.select("day", F.col("code").alias("__from"), F.col("codein").alias("__to"), F.col("rate").alias("__r"))
    known = edges.select(
        "day", "code", "codein", "rate", F.lit(1).alias("legs"), F.array("code", "codein").alias("path")
    )
    first = save(deduplicate(known, ["day", "code", "codein"], [F.col("path").cast("string")]), "round-1")
    paths = [f"{stage}/round-1"]
    known, frontier = first, first
    rounds = 1
    while max_rounds is None or rounds < max_rounds:
        step = frontier.join(legs, (frontier["day"] == legs["day"]) & (frontier["codein"] == legs["__from"]))
        step = step.where(~F.array_contains("path", F.col("__to"))).select(
            frontier["day"], "code", F.col("__to").alias("codein"), (F.col("rate") * F.col("__r")).alias("rate"),
            (F.col("legs") + 1).alias("legs"), F.concat("path", F.array("__to")).alias("path"),
        )
        fresh = step.join(known.select("day", "code", "codein"), ["day", "code", "codein"], "left_anti")
        fresh = save(deduplicate(fresh, ["day", "code", "codein"], [F.col("path").cast("string")]), f"round-{rounds + 1}")
        if fresh.isEmpty():
            break
        paths.append(f"{stage}/round-{rounds + 1}")
        known = spark.read.parquet(*paths)
        frontier = fresh
        rounds += 1
    return known
