"""The operators applied to whole tables of a folder: documents, pages and vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktally.llm.language_id import language_report
from clicktally.llm.line_dedup import line_dedup_report
from clicktally.llm.mixing import words_taken
from clicktally.llm.near_duplicates import near_duplicate_report
from clicktally.llm.order_minhash import fingerprint_report
from clicktally.llm.packing import packed_pieces
from clicktally.llm.repeated_text import repeated_text_report
from clicktally.llm.secret_scan import secret_report
from clicktally.llm.storage import share_package
from clicktally.llm.token_counts import token_counts
from clicktally.llm.vector_search import nearest_vectors, whole_vectors
from clicktally.llm.web_archive import archive_report


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return share_package(spark).read.parquet(f"{folder}/{name}.parquet")


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses when lines shared by several documents stay in one of them only."""
    return line_dedup_report(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return words_taken(_table(spark, folder, "documents"))


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document stands in sequences packed for training."""
    return packed_pieces(_table(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and which are over the token limit."""
    return token_counts(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, by a model trained on three quarters of the labelled ones."""
    return language_report(_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents share at least 85 percent of their word shingles with others, and which one of each group stays."""
    return near_duplicate_report(_table(spark, folder, "documents"), similarity=0.85)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited form of each and with the next document."""
    return fingerprint_report(_table(spark, folder, "documents"))


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = whole_vectors(_table(spark, folder, "embeddings"))
    return nearest_vectors(vectors, F.col("vec_id") % 50 == 0, k=5)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives, read them back through the index, and list the records."""
    return archive_report(_table(spark, folder, "pages"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses when passages of 400 bytes or more that occur more than once are removed."""
    return repeated_text_report(_table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds passwords, keys and other strings that look secret."""
    return secret_report(_table(spark, folder, "documents"))
