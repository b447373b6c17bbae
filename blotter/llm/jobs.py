"""The text operators applied to the tables of a folder.

Each job is a function (spark, folder) -> DataFrame over the folder's Parquet
tables documents, pages, labels, benchmark and embeddings.  Tokenizer files are
looked up in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import (bpe_codec, html_text, importance, language_id, line_dedup, nearest_vectors, packing, quality,
                         simhash, suffix_dedup, token_counts, vector_copies)
from blotter.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every text's BPE ids and of what they decode to."""
    return bpe_codec.encoded_digests(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model that never sees the third of
    them marked ``held_out``."""
    docs = read_table(spark, folder, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 3 == 1)
    model = language_id.train_language_model(docs.where("NOT held_out"))
    return language_id.identify_languages(docs.select("doc_id", "held_out", "text"), model).drop("text")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among all documents, with fingerprints in hex."""
    found = simhash.near_copies(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of at most 2048 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and a verdict on quality for every document."""
    docs = read_table(spark, folder, "documents")
    model = quality.train_quality_model(docs, read_table(spark, folder, "labels"))
    return quality.judge_quality(docs, model)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector."""
    return nearest_vectors.nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_pages(read_table(spark, folder, "pages"))


def line_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document, counted in its whole text."""
    return token_counts.count_section_tokens(read_table(spark, folder, "documents"),
                                             tokenizer_file("byte_bpe_50k.json"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the chunks of lines that earlier ones have."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_chunks(docs)


def repeated_byte_digests(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier ones, and a digest of the rest."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return suffix_dedup.remove_repeated_bytes(docs, raw=True).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors of one label that point almost the same way."""
    return vector_copies.group_near_vectors(read_table(spark, folder, "embeddings"))


def sample_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn towards the language of the benchmark."""
    return importance.resample_towards(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
