"""The operators of this package applied to the tables of a corpus folder, each with its usual settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.decontaminate import find_passages
from loglens.llm.host_rules import judge_by_host
from loglens.llm.html_text import extract_text, learn_content
from loglens.llm.near_duplicates import near_duplicates
from loglens.llm.page_examples import labelled_pages
from loglens.llm.pieces import round_trip
from loglens.llm.quality import QualityModel, learn_quality, quality_score
from loglens.llm.rows import look_up
from loglens.llm.suffix_tree_lm import score_texts
from loglens.llm.token_counts import count_tokens
from loglens.llm.url_rules import judge_urls
from loglens.llm.value_codes import encode_vectors
from loglens.llm.vector_search import search_vectors
from loglens.llm.word_codes import draw_like_target
from loglens.plans.iterate import Checkpointer
from loglens.sources.lines import read_table, table_path


#: The score from which a text counts as good.
GOOD_SCORE = 0.7

#: Parts of sites that are always allowed or blocked.
URL_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


def part_of(key: str, parts: int) -> Column:
    """The part, from 0, that a row belongs to by the CRC-32 of its key as text; a null key is in part 0."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % parts, F.lit(0))


def quality_model(spark: SparkSession, tables_dir: str) -> QualityModel:
    """Learned from three quarters of the labelled documents; part 2 of 4 stays unseen, to measure it on."""
    labels = read_table(spark, table_path(tables_dir, "labels")).where(part_of("doc_id", 4) != 2)
    docs = read_table(spark, table_path(tables_dir, "documents")).select("doc_id", "text")
    return learn_quality(docs, labels.select("doc_id", (F.col("quality") == 1).alias("good")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is to be worth training on, and whether the model has seen its part."""
    model = quality_model(spark, tables_dir)
    docs = read_table(spark, table_path(tables_dir, "documents")).select("doc_id", "text")
    scored = docs.select("doc_id", (part_of("doc_id", 4) == 2).alias("held_out"), quality_score(docs["text"], model, spark).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def piece_model() -> bytes:
    """The SentencePiece model in the folder that TOKENIZER_DIR names; the session sends it to the executors."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats ten-word passages of the benchmark, and of which items."""
    docs = read_table(spark, table_path(tables_dir, "documents")).select("doc_id", "text")
    found = find_passages(docs, read_table(spark, table_path(tables_dir, "benchmark")), window=10)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        "n_items",
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles, and the one to keep."""
    docs = read_table(spark, table_path(tables_dir, "documents")).select("doc_id", "text")
    return near_duplicates(docs, shingle=3, percent=85)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 4096 tokens."""
    docs = read_table(spark, table_path(tables_dir, "documents")).select("doc_id", "text")
    return count_tokens(docs, piece_model(), limit=4096).drop("text")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's piece ids and of the text that they decode to."""
    docs = read_table(spark, table_path(tables_dir, "documents")).select("doc_id", "text")
    return round_trip(docs, piece_model()).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of each web page, without what surrounds it."""
    pages = read_table(spark, table_path(tables_dir, "pages")).select("page_id", "url", "html")
    return extract_text(pages, learn_content(labelled_pages())).drop("html")


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is under a language model learned from six sevenths of them."""
    docs = read_table(spark, table_path(tables_dir, "documents")).select("doc_id", "text")
    docs = docs.withColumn("held_out", part_of("doc_id", 7) == 2)
    return score_texts(docs, ~F.col("held_out"), keep_text=False)


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages to use, by rules for parts of sites and by the links between hosts."""
    pages = read_table(spark, table_path(tables_dir, "pages")).select("page_id", "url", "html")
    return judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest rows, by inner product, of every hundredth embedding among all of them."""
    vectors = read_table(spark, table_path(tables_dir, "embeddings"))
    return search_vectors(vectors, F.col("vec_id") % 100 == 0, k=10)


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding in eight bytes, what that loses, and what it loses for all rows with the same label."""
    vectors = read_table(spark, table_path(tables_dir, "embeddings")).select("vec_id", "embedding", "label")
    coded, books = encode_vectors(vectors, parts=8, entries=16, rounds=6)
    coded = Checkpointer(spark).cut(coded.select("vec_id", "label", "code", "error"))
    losses = Checkpointer(spark).cut(coded.groupBy("label").agg(F.try_sum("error").alias("label_error")))
    found = look_up(coded, losses, "label")
    return found.select("vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))


def host_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents to keep by simple rules, applied to each text and to the whole of its source."""
    docs = read_table(spark, table_path(tables_dir, "documents")).select("doc_id", "source", "text")
    return judge_by_host(docs, keep_text=False).drop("source")


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draws one document in twenty, favouring those whose words and phrases are frequent in the benchmark."""
    docs = read_table(spark, table_path(tables_dir, "documents")).select("doc_id", "text")
    return draw_like_target(docs, read_table(spark, table_path(tables_dir, "benchmark")))
