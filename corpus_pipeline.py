"""Turns raw documents into training text: drops poor ones, copies and leaked test items, and settles spelling.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame; run() writes each result to the session's
shared folder and hands the reread table to the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.decontaminate import remove_contaminated
from loglens.llm.near_duplicates import drop_near_duplicates
from loglens.llm.pieces import round_trip
from loglens.llm.quality import quality_score
from loglens.llm.queries import GOOD_SCORE, piece_model, quality_model
from loglens.plans.iterate import scratch_path
from loglens.sources.lines import read_table, table_path


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, learned from the labels beside them, doesn't reject.

    Labels that teach nothing are an error: every text would get the same score, and all would go. Without
    documents there is nothing to learn or to reject.
    """
    if docs.isEmpty():
        return docs
    model = quality_model(spark, sf_dir)
    if not model.weights.any():
        raise ValueError("no quality classifier can be learned: the labels need good and poor documents of this corpus")
    return docs.where(quality_score(docs["text"], model, spark) >= GOOD_SCORE)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: five-word shingles, similarity of 0.8 or more."""
    return drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no ten words in a row of any benchmark item."""
    return remove_contaminated(docs, read_table(spark, table_path(sf_dir, "benchmark")))


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their SentencePiece ids and the text that these decode to, ready for training."""
    return round_trip(docs, piece_model()).withColumn("n_tokens", F.size("ids").cast("bigint"))


STAGES = [
    ("quality classifier", good_documents),
    ("MinHash near-dedup", one_of_each),
    ("benchmark decontamination", without_benchmark),
    ("SentencePiece encoding and decoding", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order over the documents table."""
    docs = read_table(spark, table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = read_table(spark, path)
    return docs
