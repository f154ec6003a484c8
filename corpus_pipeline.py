"""Turn raw documents into packed training sequences.

Each stage takes the documents that the one before kept. Run it as
``run(spark, folder)``, or stage by stage through ``STAGES``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktally.llm.language_id import in_known_languages, train_on
from clicktally.llm.line_dedup import without_shared_lines
from clicktally.llm.mixing import mixed_documents
from clicktally.llm.near_duplicates import without_near_duplicates
from clicktally.llm.packing import packed_pieces
from clicktally.llm.storage import share_package, stored


#: Large enough to leave most documents whole.
MIX_BLOCK_WORDS = 512


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those that fit no language."""
    share_package(spark)
    return in_known_languages(docs, train_on(docs))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep lines that at least three documents share in one of them only."""
    share_package(spark)
    return without_shared_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    share_package(spark)
    return without_near_duplicates(docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take as much text from each source as its weight asks for."""
    return mixed_documents(docs, block_words=MIX_BLOCK_WORDS)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the mix into training sequences, related documents together."""
    share_package(spark)
    return packed_pieces(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("shared lines", drop_shared_lines),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages on the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
