"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables) and returns a DataFrame; all but the last return the columns of
``documents``. ``run`` writes every stage as Parquet to the cluster's shared folder and rereads it, so
a stage starts from a finished table and lost executors cost only their running tasks.
"""

from pyspark.sql import DataFrame, SparkSession

from quotelake.llm import line_join, ngram_join, packing, quality, sentence_spans
from quotelake.llm.common import stored
from quotelake.llm.queries import tokenizer_file
from quotelake.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that pass the base checks and the rules certified on labelled documents."""
    cutoffs = quality.fit_cutoffs(docs, read_table(spark, tables, "labels"))
    return quality.judge(docs, cutoffs).where("_kept").select(*docs.columns)


def line_dedup(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without lines that match an earlier line."""
    return line_join.remove_later_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near duplicates (five-word shingles, similarity 0.8)."""
    return ngram_join.one_per_group(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without passages that occur earlier."""
    return sentence_spans.remove_repeated_spans(docs)


def sequence_packing(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token pieces packed into sequences of 2048."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("n-gram Jaccard join", near_duplicates),
    ("substring dedup", substring_dedup),
    ("packing", sequence_packing),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents of ``tables``."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
