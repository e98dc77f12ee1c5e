"""Quality rules whose cutoffs are certified to reject few good documents.

Each rule compares one ratio of a text with a cutoff. The bad ones of the labelled holdout documents and half
of the good ones, by a hash of their text, propose the cutoffs: per stratum and rule, cutoffs are tested from the loosest to the strictest
while an exact binomial test shows that each rejects at most ``max_rejection`` of the good documents, and
the one that separates bad from good documents best is proposed.

The other good ones certify what the rules of a stratum reject together. Rules are added one by one, the one
that caught most first, while the same test holds for their joint verdict. The order is fixed beforehand and
the first failure ends it, so the tests need no correction among themselves (fixed sequence testing); the
confidence is divided by the number of strata (Bonferroni). A stratum without enough labels, or a rule that
catches nothing, has no cutoff.

Only counts per (stratum, rule, ratio step) reach the driver, whatever the size of the holdout.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.common import WORD_SEPARATORS, Scratch, as_bytes, hashes, window_hashes

COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_capitals", "n_marks", "n_distinct_words",
)
MEASURES_TYPE = "struct<" + ",".join(f"{c}:bigint" for c in COUNTS) + ">"
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
#: Ratios are counted in steps of 1 / STEPS, those above 1 at the last step.
STEPS = 200

#: Name of each rule and its ratio between 0 and 1; a higher ratio is worse.
RULES = {
    "symbols": lambda m: F.try_divide(m["n_symbols"], m["n_words"]),
    "duplicate_lines": lambda m: F.try_divide(m["n_dup_lines"], m["n_lines"]),
    "repeated_words": lambda m: F.try_divide(m["n_repeat_words"], m["n_words"]),
    "capitals": lambda m: F.try_divide(m["n_capitals"], m["word_chars"]),
    "marks": lambda m: F.try_divide(m["n_marks"], m["n_words"]),
    "same_words": lambda m: 1 - F.try_divide(m["n_distinct_words"], m["n_words"]),
    "long_words": lambda m: F.try_divide(m["word_chars"], 40 * m["n_words"]),
}

_CONTINUATION = bytes(range(0x80, 0xC0))
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))


def repeated_positions(words: list[bytes], width: int) -> int:
    """Number of words inside a window of ``width`` words that occurs at least twice in ``words``."""
    if len(words) <= width:
        return 0
    found = window_hashes(hashes(words), width)
    ordered = np.sort(found)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    starts = np.isin(found, again).astype(np.int64)
    edges = np.zeros(len(words) + 1, np.int64)
    edges[: len(starts)] += starts
    edges[width : width + len(starts)] -= starts
    return int((np.cumsum(edges[:-1]) > 0).sum())


def measure(text: bytes) -> tuple[int, ...]:
    """The counts named in ``COUNTS`` of one whole text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip(WORD_SEPARATORS)]
    return (
        len(words),
        len(text.translate(None, WORD_SEPARATORS + _CONTINUATION)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_positions(words, REPEAT_WINDOW),
        len(lines),
        len(text) - len(text.translate(None, _CAPITALS)),
        text.count(b"!") + text.count(b"?"),
        len(set(words)),
    )


def measures(text: Column) -> Column:
    """The counts of a text as a struct; a null text counts as empty.

    Declared nondeterministic so that a filter on the counts is not pushed below them, which would count twice.
    """

    @F.arrow_udf(MEASURES_TYPE)
    def run(texts: pa.Array) -> pa.Array:
        columns = np.array([measure(t) for t in as_bytes(texts)], np.int64).reshape(-1, len(COUNTS)).T
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], names=list(COUNTS))

    return run.asNondeterministic()(text)


def base_failed(m: Column) -> Column:
    """Too short, or too much of the text repeats itself."""
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])


def _steps(m: Column) -> Column:
    """Ratio of every rule, in whole steps; 0 where the ratio is undefined."""
    ratios = [F.least(ratio(m), F.lit(1.0)) for ratio in RULES.values()]
    return F.array(*[F.coalesce(F.floor(r * STEPS).cast("int"), F.lit(0)) for r in ratios])


def binomial_cdf(k: int, n: int, p: float) -> float:
    """P(X <= k) for X of n trials with probability p, by the incomplete beta function."""
    if k >= n:
        return 1.0
    return _beta_ratio(n - k, k + 1, 1 - p)


def _beta_ratio(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta function I_x(a, b) (continued fraction, Lentz's method)."""
    if x > (a + 1) / (a + b + 2):
        return 1 - _beta_ratio(b, a, 1 - x)
    front = math.exp(
        math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    ) / a
    tiny, c, d = 1e-300, 1.0, 1 / max(1 - (a + b) * x / (a + 1), 1e-300)
    total = d
    for m in range(1, 10_000):
        for num in (
            m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)),
            -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1)),
        ):
            d = 1 / ((1 + num * d) or tiny)
            c = (1 + num / c) or tiny
            total *= c * d
        if abs(c * d - 1) < 1e-12:
            break
    return min(1.0, front * total)


def certified_cutoff(good: np.ndarray, bad: np.ndarray, max_rejection: float, error: float) -> int | None:
    """Strictest useful cutoff step of one rule in one stratum, or None.

    ``good`` and ``bad`` hold the number of documents per ratio step. A cutoff c rejects steps > c.
    """
    n, rejected, caught = int(good.sum()), 0, 0
    best, best_gain = None, 0.0
    if not n or not bad.sum():
        return None
    for cutoff in range(len(good) - 2, -1, -1):
        rejected += int(good[cutoff + 1])
        caught += int(bad[cutoff + 1])
        if binomial_cdf(rejected, n, max_rejection) > error:
            break
        gain = caught / bad.sum() - 10 * rejected / n
        if gain > best_gain + 0.002:
            best, best_gain = cutoff, gain
    return best


def jointly_certified(rules: list[tuple[int, int]], rejected: np.ndarray, max_rejection: float, error: float) -> list[int | None]:
    """Cutoff of every rule, or None, of the longest certified beginning of ``rules`` (rule, cutoff).

    ``rejected`` has the number of good documents by the first of the rules that rejects them; the last
    entry counts those that none rejects.
    """
    out: list[int | None] = [None] * len(RULES)
    for (rule, cutoff), together in zip(rules, np.cumsum(rejected).tolist()):
        if binomial_cdf(together, int(rejected.sum()), max_rejection) > error:
            break
        out[rule] = cutoff
    return out


def fit_cutoffs(
    docs: DataFrame, labels: DataFrame, stratum: str = "lang", max_rejection: float = 0.03, error: float = 0.05
) -> dict[str, list[int | None]]:
    """Certified cutoff of every rule per stratum, learnt from labelled documents.

    ``labels`` has doc_id and quality (1 good, 0 bad; anything else is ignored). With probability
    1 - ``error`` the cutoffs of no stratum together reject more than ``max_rejection`` of its good documents.
    Strata must be few (languages, not hosts); their counts are gathered on the driver.
    """
    known = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("_good"))
    held = docs.select(
        "doc_id", F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("_stratum"), measures(F.col("text")).alias("_m"),
        (F.pmod(F.xxhash64("text"), F.lit(2)) == 0).alias("_proposes"),
    )
    held = held.where(~base_failed(F.col("_m"))).join(known, "doc_id")  # the counts are shuffled, not the texts
    with Scratch(docs.sparkSession) as scratch:
        held = scratch.keep(held.select("_stratum", "_good", "_proposes", _steps(F.col("_m")).alias("_steps")), "held-out")
        counts = (
            held.where("_proposes OR _good = 0").select("_stratum", "_good", F.posexplode("_steps").alias("rule", "step"))
            .groupBy("_stratum", "rule", "step", "_good").count().collect()
        )
        tables: dict[str, np.ndarray] = {}
        for r in counts:
            tables.setdefault(r["_stratum"], np.zeros((len(RULES), 2, STEPS + 1), np.int64))[r["rule"], r["_good"], r["step"]] += r["count"]
        share = error / max(1, len(tables))
        proposed: dict[str, list[tuple[int, int]]] = {}
        for s, t in tables.items():
            found = [(i, certified_cutoff(t[i, 1], t[i, 0], max_rejection, error)) for i in range(len(RULES))]
            proposed[s] = sorted([(i, c) for i, c in found if c is not None], key=lambda f: -t[f[0], 0, f[1] + 1 :].sum())
        broken = [
            F.when((F.col("_stratum") == s) & (F.col("_steps")[i] > c), k) for s, rules in proposed.items() for k, (i, c) in enumerate(rules)
        ]
        first = F.coalesce(*broken, F.lit(len(RULES))).alias("first")
        rejected = {s: np.zeros(len(RULES) + 1, np.int64) for s in tables}
        for r in held.where("NOT _proposes AND _good = 1").groupBy("_stratum", first).count().collect():
            if r["_stratum"] in rejected:
                rejected[r["_stratum"]][r["first"]] = r["count"]
    return {s: jointly_certified(rules, rejected[s], max_rejection, share) for s, rules in proposed.items()}


def verdict(m: Column, stratum: Column, cutoffs: dict[str, list[int | None]]) -> Column:
    """True where a document passes the base checks and every certified rule of its stratum."""
    stratum, steps, rejected = F.coalesce(stratum.cast("string"), F.lit("")), _steps(m), F.lit(False)
    for name, rules in cutoffs.items():
        broken = [steps[i] > c for i, c in enumerate(rules) if c is not None]
        for b in broken:
            rejected = rejected | ((stratum == name) & b)
    return ~base_failed(m) & ~rejected


def judge(docs: DataFrame, cutoffs: dict[str, list[int | None]], stratum: str = "lang") -> DataFrame:
    """``docs`` with its counts in a struct ``_measures`` and the verdict in ``_kept``.

    Null and empty texts fail the base check. Columns of ``docs`` keep their names and values.
    """
    out = docs.withColumn("_measures", measures(F.col("text")))
    return out.withColumn("_kept", verdict(F.col("_measures"), F.col(stratum), cutoffs))
