"""Exact copies, filter interactions and periodic runs against brute force, on made-up and given rows."""

import hashlib
import itertools
import re
from collections import Counter

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quotelake.llm import exact_copies, filter_audit, periodic_runs, queries, reference_sql
from tests.conftest import data_dir

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
LONG = " ".join(f"word{i % 4001}" for i in range(60_000))
# Made-up rows: null and empty texts, a repeated row, a null id, equal texts, a very long text.
ODD = [
    (1, None, None), (2, "", "en"), (3, "a text", "en"), (3, "a text", "en"), (4, "a text", "de"), (5, "a text ", ""),
    (None, "a text", "de"), (6, LONG, "en"), (7, LONG, "en"), (8, "é" * 50 + " $ BIG", "de"), (9, "x\x00y", "en"),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows, with columns whose names an operator could take for its own."""
    rows = spark.createDataFrame(ODD, "doc_id bigint, text string, lang string")
    return rows.withColumns({c: F.lit(1) for c in ("row", "digest", "size", "times", "failed", "part", "state", "n")}).cache()


# --- exact copies ---------------------------------------------------------------------------

def test_copies_of_odd_rows(docs):
    got = exact_copies.exact_copies(docs).collect()
    assert len(got) == len(ODD)
    groups = Counter(t or "" for _, t, _ in ODD)
    kept = Counter()
    for r in got:
        text = next(t or "" for i, t, _ in ODD if i == r["doc_id"] and hashlib.sha256((t or "").encode()).hexdigest() == r["text_sha256"])
        assert r["group_size"] == groups[text]
        assert r["keep_id"] == max(i or 0 for i, t, _ in ODD if (t or "") == text)
        kept[text] += r["kept"]
    assert kept == {t: 1 for t in groups}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_copies_match_sql(spark, scale):
    tables = data_dir(scale)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{tables}/documents.parquet')")
    want = con.execute(reference_sql.EQUAL_DOCUMENTS).fetchall()
    assert sorted(map(tuple, queries.equal_documents(spark, tables).collect())) == sorted(want)


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 2**64 - 1) | st.sampled_from([0, 5, 2**63, 2**64 - 1]), min_size=1), min_size=1), st.integers(1, 20))
def test_quotient_filters_merge_without_loss(parts, bits):
    """Filters of several partitions, merged run by run, hold every fingerprint with its count."""
    runs = [r for p in parts for r in exact_copies.filter_runs(np.array(p, np.uint64), bits).to_pylist()]
    got = {}
    for quotient in {r["quotient"] for r in runs}:
        same = [r for r in runs if r["quotient"] == quotient]
        flat = lambda name: np.array([v for r in same for v in r[name]], np.int64)
        for remainder, count in zip(*exact_copies.merged_runs(flat("remainders"), flat("counts"))):
            got[quotient << 64 - bits | int(remainder)] = count
    assert got == Counter(f for p in parts for f in p)


# --- filter interactions --------------------------------------------------------------------

def brute_interactions(rows, labels):
    """Apply every order of the filters to the documents one by one."""
    first = {}
    for i, text, _ in rows:
        first[text or ""] = min(i, first.get(text or "", i))

    def failing(i, text):
        words = WORDS.findall(text)
        return {
            letter for letter, failed in {
                "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
                "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                "E": first[text] < i,
            }.items() if failed
        }

    fates = [(part or "", failing(i, text or ""), labels.get(i, (0, 0))) for i, text, part in rows]
    out, shapley = {}, Counter()
    for part in {f[0] for f in fates}:
        for order in map("".join, itertools.permutations("ABCDE")):
            left = [f for f in fates if f[0] == part]
            for step, letter in enumerate(order, 1):
                gone = [f for f in left if letter in f[1]]
                left = [f for f in left if letter not in f[1]]
                mine = [f for f in fates if f[0] == part and letter in f[1]]
                shapley[part, letter] += len(gone)
                out[part, order, step] = [
                    len(left), len(gone), len(mine) - len(gone), sum(len(f[1]) == 1 for f in mine),
                    sum(f[2][0] == 1 for f in gone), sum(f[2][1] == 1 for f in gone),
                ]
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_interactions_match_brute_force(spark, scale):
    tables = data_dir(scale)
    rows = [tuple(r) for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "lang").collect()]
    labels = {r["doc_id"]: (r["quality"], r["toxic"]) for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    got = {tuple(r[:3]): tuple(r[3:]) for r in queries.filter_interactions(spark, tables).collect()}
    assert got == brute_interactions(rows, labels)


def test_interactions_of_odd_rows(spark, docs):
    labels = spark.createDataFrame([(3, 1, None), (3, 1, 1), (99, 1, 1)], "doc_id bigint, quality int, toxic int")
    got = filter_audit.filter_interactions(filter_audit.failure_counts(docs, labels)).collect()
    assert len(got) == 3 * 600
    start = {r["part"]: r["kept"] + r["removed"] for r in got if r["step"] == 1}
    assert start == {p: sum((part or "") == p for _, _, part in ODD) for p in ("", "en", "de")}


def test_paths_through_the_lattice():
    """Every order passes one edge out of each size of state."""
    edges = filter_audit.lattice_edges(4)
    for applied in range(4):
        assert sum(n for s, _, n in edges if s.bit_count() == applied) == 24
    taken = Counter((s, f) for _, _, s, f in filter_audit.order_steps("abcd"))
    assert taken == {(s, f): n for s, f, n in edges}


# --- periodic runs --------------------------------------------------------------------------

def brute_runs(words, min_length):
    """Runs of a list by comparing all words with those q places on, for every q."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i < len(words) - q:
            start = i
            while i < len(words) - q and words[i] == words[i + q]:
                i += 1
            if i - start + q >= max(4 * q, min_length):
                found.setdefault((start, i - start + q), q)
            i += 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


pieces = st.tuples(st.lists(st.integers(0, 4), min_size=1, max_size=30), st.integers(1, 9))
texts = st.lists(pieces, max_size=6).map(lambda parts: [w for words, times in parts for w in words * times])


@settings(deadline=None, max_examples=300)
@given(st.lists(texts.filter(bool), min_size=1, max_size=4))
def test_runs_match_brute_force(documents):
    got = periodic_runs.runs_of([np.array(d) for d in documents], 6)
    assert got == [brute_runs(d, 6) for d in documents]


def test_runs_of_a_long_sequence():
    """A repeated Thue-Morse word (which defeats plain polynomial hashes) and long periods."""
    word = [i.bit_count() % 2 for i in range(4096)]
    rng = np.random.default_rng(3)
    noise = rng.integers(10**6, size=5000).tolist()
    [got] = periodic_runs.runs_of([np.array(noise + word * 5 + noise[:3000] * 4)], 6)
    assert [r for r in got if r[2] > 100] == [(5000, 5 * 4096, 4096), (5000 + 5 * 4096, 12_000, 3000)]


def test_runs_and_collapsed_texts_of_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " one \n two"), (4, "so very very very very very very bad"), (5, "a b " * 50_000), (6, "é" * 10)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r[0]: r[1] for r in docs.select("doc_id", periodic_runs.periodic_runs(F.col("text"))).collect()}
    assert {i: [tuple(x) for x in r["runs"]] for i, r in got.items()} == {1: [], 2: [], 3: [], 4: [(1, 6, 1)], 5: [(0, 100_000, 2)], 6: []}
    assert {i: r["collapsed"] for i, r in got.items()} == {1: "", 2: "", 3: "one two", 4: "so very bad", 5: "a b", 6: "é" * 10}


# --- empty tables ---------------------------------------------------------------------------

def test_empty_tables_give_no_rows(spark, docs):
    none, labels = docs.limit(0), spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert exact_copies.exact_copies(none).count() == 0
    assert filter_audit.filter_interactions(filter_audit.failure_counts(none, labels)).count() == 0
    assert none.select(periodic_runs.periodic_runs(F.col("text"))).count() == 0
