"""Jobs over a folder of tables (documents, labels, pages, embeddings), with production parameters."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm import (
    byte_bpe, exact_copies, filter_audit, line_join, main_text, ngram_join, packing, quality, sentence_spans, sharding,
    toxicity, vector_graph,
)
from quotelake.tables import read_table


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Text of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def balanced_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Every document in one of 40 shards that hold nearly the same bytes, tokens and rows."""
    placed = sharding.pack_shards(read_table(spark, tables, "documents"), shards=40)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def byte_bpe_round_trip(spark: SparkSession, tables: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Byte-level ids of every document and the text decoded from them, as digests."""
    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_folder))
    coded = byte_bpe.encode_and_decode(read_table(spark, tables, "documents"), ranks)
    return coded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document; a third of the ids, by checksum, is held out of training."""
    docs, labels = read_table(spark, tables, "documents"), read_table(spark, tables, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    score = toxicity.toxicity(F.col("text"), toxicity.fit(docs, labels.where(~held_out)))
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def vector_links(spark: SparkSession, tables: str) -> DataFrame:
    """Number of near duplicates (cosine 0.9 or more) and group of every embedding."""
    return vector_graph.near_vectors(read_table(spark, tables, "embeddings"))


def page_text(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, tables, "pages").select("page_id", "url", main_text.main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("bigint"))


def quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and verdict of every document; the cutoffs are certified on the labelled ones."""
    docs = read_table(spark, tables, "documents")
    judged = quality.judge(docs, quality.fit_cutoffs(docs, read_table(spark, tables, "labels")))
    m = F.col("_measures")
    return judged.select(
        "doc_id", *[m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        quality.base_failed(m).alias("base_failed"), F.col("_kept").alias("kept"),
    )


def sequence_packing(spark: SparkSession, tables: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Every document's tokens in windows of 2048, with a checksum of each piece's ids."""
    pieces = packing.pack(read_table(spark, tables, "documents"), tokenizer_file("word_bpe_49k.json", tokenizer_folder))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def line_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the lines that match an earlier line of the corpus."""
    return line_join.remove_later_lines(read_table(spark, tables, "documents"))


def ngram_jaccard_join(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate group of every document: word 4-grams, similarity 0.85 or more."""
    found = ngram_join.ngram_join(read_table(spark, tables, "documents"), width=4, percent=85)
    return found.select("doc_id", "n_shingles", "component_id")


def substring_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the passages that occur earlier in the corpus."""
    return sentence_spans.remove_repeated_spans(read_table(spark, tables, "documents"))


def filter_interactions(spark: SparkSession, tables: str) -> DataFrame:
    """What five document filters remove, alone and together, per language and in every order."""
    counts = filter_audit.failure_counts(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))
    return filter_audit.filter_interactions(counts)


def equal_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the size of its group of equal texts and the one that stays."""
    return exact_copies.exact_copies(read_table(spark, tables, "documents"))
