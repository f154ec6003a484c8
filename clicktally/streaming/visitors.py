"""Streams about visitors: their sessions, and how many different ones there are."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clicktally.operators.clicks import CATEGORY_KEY, counted
from clicktally.operators.parse import RECORD_ID, accepted_clicks, classify_lines, decode_records
from clicktally.operators.sessions import click_sessions
from clicktally.plans.batch_log import BatchLog
from clicktally.plans.session_store import SessionStore
from clicktally.streaming.click_stream import checkpoint_writer_id, start_batches

#: Stored sessions are corrected after so many batches.
CORRECT_EVERY = 100
#: Sketches have 2**12 registers: a standard error of 1.6 percent.
SKETCH_SIZE = 12
VISITOR_SCHEMA = (
    T.StructType().add("day", T.StringType()).add("category_id", T.IntegerType()).add("clicks", T.LongType()).add("visitors", T.BinaryType())
)


def _clicks(batch: DataFrame) -> DataFrame:
    return accepted_clicks(classify_lines(batch), RECORD_ID, extra=("event_time",))


def start_session_stream(
    spark: SparkSession,
    messages: DataFrame,
    store: SessionStore,
    checkpoint: str,
    *,
    trigger: Mapping[str, object] | None = None,
    correct_every: int = CORRECT_EVERY,
) -> StreamingQuery:
    """Keep visitors' sessions up to date from a stream of log-topic messages.

    Each batch adds its clicks as parts of sessions; every ``correct_every``
    batches the stored sessions take them in. No click is too late, and
    replayed batches and restarts change nothing.
    """
    owner = checkpoint_writer_id(spark, checkpoint)

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.log.write(owner, batch_id, click_sessions(_clicks(batch), store.gap_seconds))
        if batch_id % correct_every == correct_every - 1:
            store.correct()

    return start_batches(decode_records(messages, RECORD_ID), handle, checkpoint, trigger)


def visitor_log(spark: SparkSession, root: str) -> BatchLog:
    """The visitor summaries stored under ``root``."""
    return BatchLog(spark, root, VISITOR_SCHEMA)


def summarize_visitors(clicks: DataFrame) -> DataFrame:
    """Clicks per day and category with a sketch of their visitors, which can be merged with others."""
    return counted(clicks).groupBy(*CATEGORY_KEY).agg(
        F.count("*").alias("clicks"), F.hll_sketch_agg(F.xxhash64("ip"), SKETCH_SIZE).alias("visitors")
    )


def start_visitor_stream(
    spark: SparkSession, messages: DataFrame, log: BatchLog, checkpoint: str, *, trigger: Mapping[str, object] | None = None
) -> StreamingQuery:
    """Store a summary of each batch's visitors; a replayed batch replaces its own."""
    owner = checkpoint_writer_id(spark, checkpoint)

    def handle(batch: DataFrame, batch_id: int) -> None:
        log.write(owner, batch_id, summarize_visitors(_clicks(batch)))

    return start_batches(decode_records(messages, RECORD_ID), handle, checkpoint, trigger)


def unique_visitors(log: BatchLog) -> DataFrame:
    """Clicks and different visitors per day and category, per day, per category, and over all, from stored summaries.

    A row over all days or categories has a null there. ``visitors`` is an
    estimate with a standard error of 1.6 percent, however many batches it covers.
    """
    merged = (F.sum("clicks").alias("clicks"), F.hll_union_agg("visitors").alias("visitors"))
    by_both = log.rows().groupBy(*CATEGORY_KEY).agg(*merged)
    sets = by_both.groupingSets([["day", "category_id"], ["day"], ["category_id"], []], "day", "category_id").agg(*merged)
    return sets.where("clicks > 0").select(*CATEGORY_KEY, "clicks", F.hll_sketch_estimate("visitors").alias("visitors"))
