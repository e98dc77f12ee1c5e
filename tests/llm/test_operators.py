"""Corpus operators against brute force, exact round trips and held-out labels, on small made-up rows."""

import random
import re
import os
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotelake.llm import (
    byte_bpe, line_join, main_text, ngram_join, packing, quality, sentence_spans, sharding, toxicity, vector_graph,
)
from quotelake.llm.common import Scratch, possibly_in, row_key
from quotelake.llm.queries import tokenizer_file

LONG = " ".join(f"word{i} and{i % 7} more{i % 11}." for i in range(400))
ODD = [
    (1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, LONG), (6, LONG), (6, LONG), (7, LONG.replace("word9 ", "new ")),
    (None, "A text without an id. It has two sentences."), (8, "Ünïcode \U0001F600 l'été 123.\nSecond line here, it is.\n\nEnd"),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows, with columns whose names an operator could take for its own."""
    rows = spark.createDataFrame(ODD, "doc_id bigint, text string")
    return rows.withColumns({"lang": F.lit(None).cast("string"), "n": F.lit(7), "set": F.lit("x"), "line": F.lit(1), "ids": F.lit("y")}).cache()


def similarity(a, b, width):
    grams = []
    for t in (a, b):
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        grams.append({tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())
    return len(grams[0] & grams[1]) / max(1, len(grams[0] | grams[1]))


def test_near_duplicate_groups(docs):
    got = {r["doc_id"]: r["component_id"] for r in ngram_join.ngram_join(docs).collect()}
    assert similarity(ODD[4][1], ODD[7][1], 5) >= 0.8
    assert got == {1: 1, 2: 2, 3: 3, 4: 4, 5: 5, 6: 5, 7: 5, 8: 8, None: None}


@pytest.mark.parametrize("width,percent", [(4, 85), (5, 80)])
def test_near_duplicate_groups_equal_brute_force(spark, width, percent):
    """Edited copies around the limit, whole groups of them, and a passage that many texts share."""
    rng = np.random.default_rng(width)
    words = lambda n: [f"w{k}" for k in rng.integers(3000, size=n)]
    passage, texts = words(40), []
    for _ in range(25):
        base = words(int(rng.integers(8, 200)))
        for _ in range(int(rng.integers(1, 12))):
            copy = list(base)
            for at in rng.integers(len(copy), size=int(rng.integers(0, 1 + len(copy) // 40))):
                copy[at] = "new" + str(rng.integers(100))
            texts.append(" ".join([*copy, *passage] if rng.random() < 0.2 else copy))
    grams = []
    for t in texts:
        w = t.split()
        grams.append({tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))})
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(grams[a] & grams[b]) >= percent * len(grams[a] | grams[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = ngram_join.ngram_join(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), width, percent)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found.collect()} == {
        i: (len(g), group[i]) for i, g in enumerate(grams)
    }
    assert len(set(group)) < len(texts) / 2


def test_later_lines_go_and_columns_stay(docs):
    out = line_join.remove_later_lines(docs)
    assert out.columns == docs.columns
    got = {r["doc_id"]: r["text"] for r in out.collect()}
    assert got[5] == LONG and got[6] == "" and got[7] == "" and got[1] is None and got[8] == ODD[9][1]


def test_columns_named_like_helpers_keep_their_values(docs):
    named = docs.withColumns({c: F.lit(c) for c in ("_row_key", "_removed", "_SPANS")})
    for clean in (line_join.remove_later_lines, ngram_join.one_per_group, sentence_spans.remove_repeated_spans):
        out = clean(named)
        assert out.columns == named.columns
        assert {tuple(r) for r in out.select("_row_key", "_removed", "_SPANS").collect()} == {("_row_key", "_removed", "_SPANS")}


def test_repeated_spans_go(docs):
    got = {r["doc_id"]: r["text"] for r in sentence_spans.remove_repeated_spans(docs).collect()}
    assert got[5] == LONG and got[6] == "" and got[1] is None and got[8] == ODD[9][1]
    assert "new" in got[7] and len(got[7]) < 600


def test_repeated_passages_go_wherever_they_begin(spark):
    """Texts without end marks share 50 words, from inside the one to inside the other."""
    rng = np.random.default_rng(8)
    words = lambda n: [f"w{k}" for k in rng.integers(10**6, size=n)]
    rows, own = [], []
    for k in range(40):
        passage, before, after = words(50), words(30), words(30)
        rows += [(k, " ".join(words(20 + k) + passage + words(9))), (100 + k, " ".join(before + passage + after))]
        own.append((before, passage, after))
    got = dict(sentence_spans.remove_repeated_spans(spark.createDataFrame(rows, "doc_id bigint, text string")).select("doc_id", "text").collect())
    for k, (before, passage, after) in enumerate(own):
        left = got[100 + k].split()
        assert got[k] == dict(rows)[k] and left[:30] == before and left[-30:] == after and len(left) <= 60 + 16


def test_packing_keeps_every_token_once(docs):
    from tokenizers import Tokenizer

    content = tokenizer_file("word_bpe_49k.json")
    pieces = packing.pack(docs, content, window=256).where("doc_id IS NOT NULL").toPandas().sort_values(["doc_id", "start"])
    model = Tokenizer.from_str(content)
    for doc_id, text in ODD:
        if doc_id is not None and doc_id != 6:
            ids = b"".join(pieces.loc[pieces.doc_id == doc_id, "ids"])
            assert ids == np.array(model.encode(text or "", add_special_tokens=False).ids + [1], "<u4").tobytes()
    assert (pieces["offset"] + pieces["length"] <= 256).all()


def test_byte_bpe_equals_the_library_and_decodes(docs):
    import tiktoken

    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks={k.encode("latin-1"): v for k, v in ranks.items()}, special_tokens={})
    texts = dict(ODD)
    for r in byte_bpe.encode_and_decode(docs, ranks).collect():
        text = texts[r["doc_id"]] or ""
        assert list(r["ids"]) == library.encode_ordinary(text) and bytes(r["decoded"]) == text.encode()


def test_byte_bpe_folds_any_word_like_the_library():
    """Random bytes, and a word of 100,000 letters."""
    import tiktoken

    ranks = {k.encode("latin-1"): v for k, v in byte_bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken")).items()}
    library = tiktoken.Encoding("own", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
    rng = np.random.default_rng(5)
    words = ["".join(rng.choice(list("aeinrst éöñ中"), size=n)) for n in rng.integers(1, 60, size=3000)]
    for word in [*words, "a" * 1000, "".join(rng.choice(list("theinr"), size=100_000))]:
        assert byte_bpe.fold_word(word.encode(), ranks) == library.encode_ordinary(word)


def test_shards_are_gapless_and_empty_input_gives_no_rows(docs):
    got = sharding.pack_shards(docs, shards=3).toPandas()
    assert len(got) == len(ODD)
    for _, shard in got.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    assert sharding.pack_shards(docs.limit(0)).count() == 0


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(40, 16))
    x = np.concatenate([base, base[:10] + rng.normal(0, 0.1, (10, 16)), base[:3]])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(1) - 1
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(100, None), (101, [0.0] * 16), (102, [float("nan")] * 16)]
    got = {r["vec_id"]: r["n_links"] for r in vector_graph.near_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()}
    assert got == {**dict(enumerate(links.tolist())), 100: 0, 101: 0, 102: 0}


def links_of(spark, x):
    """n_links of every row of x by ``near_vectors``, by brute force, and the number of groups."""
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id bigint, embedding array<double>")
    got = vector_graph.near_vectors(rows).orderBy("vec_id").toPandas()
    return got["n_links"].to_numpy(), (unit @ unit.T >= 0.9).sum(1) - 1, got["component_id"].nunique()


def test_links_in_a_dense_group_over_many_clusters(spark, monkeypatch):
    monkeypatch.setattr(vector_graph, "CLUSTER", 50)
    monkeypatch.setattr(vector_graph, "BLOCK", 300)
    rng = np.random.default_rng(5)
    dense = rng.normal(size=64) + rng.normal(0, 0.2, (800, 64))
    got, expected, groups = links_of(spark, np.concatenate([rng.normal(size=(700, 64)), dense]))
    assert got.tolist() == expected.tolist() and groups == 701


def test_links_between_two_groups_of_near_copies(spark):
    """Each group has more members than a vector has near neighbours, and a third one lies in the middle of all."""
    rng = np.random.default_rng(6)
    a, b, c = np.linalg.qr(rng.normal(size=(64, 3)))[0].T
    centres = np.repeat([a, 0.95 * a + (1 - 0.95**2) ** 0.5 * b, c], [60, 60, 200], axis=0)
    got, expected, groups = links_of(spark, centres + rng.normal(0, 0.018, (320, 64)))
    assert got.tolist() == expected.tolist() and groups == 2


def test_recall_of_links_over_many_clusters(spark, monkeypatch):
    monkeypatch.setattr(vector_graph, "CLUSTER", 50)
    monkeypatch.setattr(vector_graph, "BLOCK", 300)
    rng = np.random.default_rng(7)
    single, dense = rng.normal(size=(400, 64)), rng.normal(size=64) + rng.normal(0, 0.25, (300, 64))
    x = np.concatenate([single, single + rng.normal(0, 0.3, single.shape), dense])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    true = ((unit @ unit.T >= 0.9).sum(1) - 1)[::5]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id bigint, embedding array<double>")
    links = vector_graph.near_vectors(rows)
    found = links.where("vec_id % 5 = 0").agg(F.sum("n_links")).first()[0]
    recall = vector_graph.link_recall(rows, links, every=5)
    assert recall == found / true.sum() and 0.9 <= recall <= 1
    assert vector_graph.link_recall(rows, links.withColumn("n_links", F.lit(0)), every=5) == 0


def test_repeated_words_and_certified_cutoffs():
    words = b"a b c d e f g h x a b c d e f g h".split()
    assert quality.repeated_positions(words, 8) == 16 and quality.repeated_positions(words[:16], 8) == 0
    assert abs(quality.binomial_cdf(1, 10, 0.1) - (0.9**10 + 10 * 0.1 * 0.9**9)) < 1e-9
    good, bad = np.zeros(201, int), np.zeros(201, int)
    good[5], bad[90] = 1000, 50
    assert quality.certified_cutoff(good, bad, 0.03, 0.001) is not None
    assert quality.certified_cutoff(good // 100, bad, 0.03, 0.001) is None  # ten documents prove nothing


def test_rules_together_reject_few_good_documents(spark):
    """Two rules that each reject 1.8 % of the good documents, and never the same ones."""
    rows = []
    for i in range(7000):
        good, text = i < 6000, " ".join(f"word{i}x{k}" for k in range(25))
        kind = i % 1000 // 18 if good else i % 2
        rows.append((i, "xx", text + " #" * 9 if kind == 0 else text.upper() if kind == 1 else text, int(good)))
    docs = spark.createDataFrame(rows, "doc_id bigint, lang string, text string, quality int").repartition(8)
    cutoffs = quality.fit_cutoffs(docs, docs.select("doc_id", "quality"))
    kept = dict(quality.judge(docs, cutoffs).groupBy("quality").agg(F.avg(F.col("_kept").cast("int"))).collect())
    assert kept[1] >= 0.97 and kept[0] < 0.6


def test_page_text_leaves_out_everything_around_the_article():
    weights = main_text.train(main_text.labelled_pages())
    page = """<header>Site</header><div class="cookie notice"><p>We use</p></div><article><h1>T &amp; U</h1><script>"</p>"</script>
    <p>One <b>bold</b>\n word<p>Two<div class="ad">Buy</div></article><div class="comments"><p>Nice</p></div><footer>F</footer>"""
    assert main_text.extract(page, weights) == "T & U\nOne bold word\nTwo"
    assert main_text.extract("", weights) == ""


def test_page_text_after_hidden_elements_without_an_end_tag():
    weights = main_text.train(main_text.labelled_pages())
    text = lambda page: main_text.extract(page, weights)
    assert text("<head><title>T</title><body><article><p>One</p></article>") == "One"
    assert text("<head><meta charset=utf-8><noscript><img src=x></noscript><title>T</title><article><p>One</p></article>") == "One"
    for tag in ("select", "button", "object", "noscript"):
        assert text(f"<article><div><{tag}>Hidden<div>this</div> too</div><p>One</p></article>") == "One"
    assert text("<article><p>One</p><button>A<button>B</button><p>Two</p></article>") == "One\nTwo"
    assert text("<article><p>One <a href=x><svg></a> two</p></article>") == "One two"


def test_toxicity_on_held_out_texts():
    """The insult is a made-up word."""
    rng = np.random.default_rng(1)
    text = lambda bad: " ".join(["grumbolt" if bad and i % 20 == 7 else f"w{rng.integers(50)}" for i in range(60)]).encode()
    labels = np.arange(200) % 2
    model = toxicity.train([text(b) for b in labels], labels.astype(np.float32), rounds=5)
    inputs = lambda t: toxicity.project(model, np.array([toxicity.word_inputs(w) for w in t.split()[:16]]))[:, None]
    found = [toxicity.logits(model, inputs(text(b)))[0][0] for b in labels[:40]]
    assert min(found[1::2]) > max(found[::2])


def _groups_by_brute_force(texts, width, percent):
    """component (smallest id) of every text by comparing all pairs of n-gram sets."""
    def grams(text):
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text.lower()) if w]
        k = min(width, len(words))
        return {tuple(words[i : i + k]) for i in range(len(words) - k + 1)} if words else set()

    sets, root = [grams(t) for t in texts], list(range(len(texts)))
    for _ in texts:
        before = list(root)
        for i, x in enumerate(sets):
            for j, y in enumerate(sets[:i]):
                if x and y and 100 * len(x & y) >= percent * len(x | y):
                    root[i] = root[j] = min(root[i], root[j])
        if root == before:
            return root
    return root


@pytest.mark.parametrize("width, percent", [(4, 85), (5, 80)])
def test_groups_of_near_copies_equal_a_comparison_of_all_pairs(spark, width, percent):
    """Made-up texts: chains of edits drift away from their first text, so that groups hang together by few links."""
    rng = random.Random(width)
    texts = ["", "one two", "One  two", "\t"]
    for _ in range(6):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.choice([30, 90, 300]))]
        for _ in range(14):
            texts.append(" ".join(words))
            for _ in range(rng.randrange(1 + len(words) // 60, 3 + len(words) // 40)):
                words[rng.randrange(len(words))] = f"w{rng.randrange(400)}"
    rng.shuffle(texts)
    found = ngram_join.ngram_join(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), width, percent)
    assert [r["component_id"] for r in found.orderBy("doc_id").collect()] == _groups_by_brute_force(texts, width, percent)


def _rows_joined(plan):
    """Most rows that any join of an executed plan gave."""
    below = [plan.children().apply(i) for i in range(plan.children().size())]
    own = plan.metrics().apply("numOutputRows").value() if "Join" in plan.nodeName() else 0
    return max([own, *map(_rows_joined, below)])


def test_texts_of_copies_are_read_once(spark):
    """Made-up copies: the rows that a join gives must not grow with the square of a group of equal texts."""
    docs = spark.createDataFrame([(i, LONG) for i in range(300)] + [(300, LONG + " end")], "doc_id bigint, text string")
    sets = docs.select(F.xxhash64("text").alias("set"), row_key(F.col("doc_id"), F.col("text")).alias("row_key"))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        with Scratch(spark) as scratch:
            full = ngram_join._full_sets(sets.select("set").distinct(), sets, docs, 4, scratch)
            assert len(full.collect()) == 2
            assert _rows_joined(full._jdf.queryExecution().executedPlan()) == 2
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def test_bitmap_of_keys_keeps_every_key_and_plans_short(spark):
    keys = spark.range(-500, 500).select(F.xxhash64("id").alias("key"))
    rows = spark.range(-500, 20000).select("id", F.xxhash64("id").alias("hash"))
    kept = rows.where(possibly_in(keys)(F.col("hash")))
    ids = {r["id"] for r in kept.collect()}
    assert set(range(-500, 500)) <= ids and len(ids) < 1100
    assert len(kept._jdf.queryExecution().toString()) < 20000


def test_later_lines_equal_a_comparison_of_all_lines(spark):
    """Made-up lines: edits of one word or more, words in another order, and a passage that every third line quotes."""
    rng = random.Random(3)
    word = lambda: f"w{int(rng.paretovariate(0.5)) % 500}"
    quoted, lines = [word() for _ in range(12)], ["", "  ", "one", "one", "two one", "one  two", "a b c d", "a b c d e", "a b c e f"]
    for _ in range(40):
        words = [word() for _ in range(rng.choice([3, 5, 9, 12, 30, 80]))] + (quoted if rng.random() < 0.3 else [])
        for _ in range(6):
            lines.append(" ".join(words))
            for _ in range(rng.randrange(1, 3 + len(words) // 12)):
                words[rng.randrange(len(words))] = word()
            if rng.random() < 0.2:
                rng.shuffle(words)
    rng.shuffle(lines)
    texts = ["\n".join(lines[i : i + 5]) for i in range(0, len(lines), 5)]
    kept, before = [], []
    for text in texts:
        stay = []
        for line in text.split("\n"):
            words = set(line.split())
            if not any(words and 100 * len(words & x) >= 80 * len(words | x) for x in before):
                stay.append(line)
            before.append(words)
        kept.append("\n".join(stay))
    out = line_join.remove_later_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    assert [r["text"] for r in out.orderBy("doc_id").collect()] == kept
    assert sum(map(len, kept)) < 0.7 * sum(map(len, texts))


def test_frequent_ngrams_are_counted_in_little_more_memory_than_they_take():
    texts = [b" ".join(b"%d" % (n * k) for n in range(300)) for k in range(1, 1501)]
    counts = Counter(g for t in texts for g in ngram_join.ngrams(t, 2).tolist())
    assert [len(x) for x in ngram_join.frequent_ngrams([b"", b"a b"], 2, 4)] == [0, 0]
    for least in (1, 2, 3.5):
        tracemalloc.start()
        found, n = ngram_join.frequent_ngrams(texts, 2, least)
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert dict(zip(found.tolist(), n.tolist())) == {g: c for g, c in counts.items() if c >= least}
        assert least == 1 or peak < 2 * 8 * counts.total()


def test_a_group_of_barely_similar_texts_does_not_meet_in_all_pairs(spark, monkeypatch):
    """Made-up near copies of one text: each is similar to some of the others only, whichever of them leads."""
    rng = random.Random(5)
    base, texts = [f"w{i}" for i in range(120)], []
    for i in range(700):
        words = list(base)
        for k in range(2):
            words[rng.randrange(120)] = f"new{i}-{k}"
        texts.append(" ".join(words))
    compared, verified = [], ngram_join._verified
    monkeypatch.setattr(ngram_join, "_verified", lambda pairs, *rest: compared.append(pairs.count()) or verified(pairs, *rest))
    found = ngram_join.ngram_join(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), 4, 80)
    assert {r["component_id"] for r in found.collect()} == {0}
    assert sum(compared) < 700 * 699 / 2 / 3
