"""The feed catalogue: normalised pairs, catalogue problems and the request table built from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions import normalize_pair
from quotelake.plans.reports import currency_list


def pair_normalization(feeds: DataFrame, codes: DataFrame) -> DataFrame:
    """Each feed's pair as CODE-CODEIN, its halves, and whether both are listed currencies."""
    norm = feeds.select("feed_id", "pair", normalize_pair("pair").alias("norm_pair")).withColumns(
        {
            "code": F.substring("norm_pair", 1, 3),
            "codein": F.substring("norm_pair", 5, 3),
        }
    )
    listed = currency_list(codes)
    base = listed.select(F.col("code").alias("__base"))
    quote = listed.select(F.col("code").alias("__quote"))
    marked = norm.join(base, norm["code"] == base["__base"], "left").join(quote, F.col("codein") == quote["__quote"], "left")
    known = F.when(F.col("norm_pair").isNotNull(), F.col("__base").isNotNull() & F.col("__quote").isNotNull())
    return marked.select("feed_id", "pair", "norm_pair", "code", "codein", known.alias("known"))


def feed_catalog_validation(feeds: DataFrame, codes: DataFrame) -> DataFrame:
    """One row per feed and problem found in the catalogue."""
    norm = pair_normalization(feeds, codes).select("feed_id", "norm_pair", "known")
    rows = feeds.select("feed_id", "provider", "url", "num_days").join(norm, "feed_id")
    expected_url = F.concat(F.lit("https://"), F.col("provider"), F.lit("/json/daily/"), F.col("norm_pair"))
    same_definition = Window.partitionBy("provider", "norm_pair")
    rows = rows.withColumn(
        "__duplicated", F.col("norm_pair").isNotNull() & (F.count(F.lit(1)).over(same_definition) > 1)
    )
    checks = [
        ("pair_invalid", F.col("norm_pair").isNull()),
        ("unknown_code", F.col("known") == F.lit(False)),
        ("url_missing", F.col("url").isNull()),
        ("url_mismatch", F.col("url").isNotNull() & ~F.col("url").eqNullSafe(expected_url)),
        ("num_days_invalid", F.col("num_days").isNull() | (F.col("num_days") < 1)),
        ("duplicate_definition", F.col("__duplicated")),
    ]
    problems = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda p: p.isNotNull())
    return rows.select("feed_id", F.explode(problems).alias("problem"))


def request_table(feeds: DataFrame, codes: DataFrame) -> DataFrame:
    """Active feeds fit to be requested: no catalogue problem, and one feed per repeated definition.

    Of feeds that repeat a provider and pair, the lowest feed_id is kept.
    """
    problems = feed_catalog_validation(feeds, codes)
    blocking = problems.where(F.col("problem") != "duplicate_definition").select("feed_id")
    ok = feeds.where(F.col("active")).join(blocking, "feed_id", "left_anti")
    norm = pair_normalization(ok, codes).select("feed_id", "norm_pair")
    ok = ok.join(norm, "feed_id")
    first = Window.partitionBy("provider", "norm_pair").orderBy("feed_id")
    return ok.withColumn("__n", F.row_number().over(first)).where(F.col("__n") == 1).drop("__n", "norm_pair")
