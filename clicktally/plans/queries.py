"""Ready-to-run reports and jobs over a folder of Parquet tables.

Each function takes a session and the folder holding the tables
(``log_records``, ``log_archive_lines``, ``category_increments``,
``channel_increments``, ``category_keys``, ``channel_keys``,
``cell_snapshot``, ``cell_writes``) and returns a DataFrame. Jobs that must
leave durable output (counter stores, checkpoints, merged cells) write it to
a new folder under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktally.operators import clicks as K
from clicktally.operators import counters as C
from clicktally.operators.layout import spread
from clicktally.operators.parse import RECORD_ID, accepted_clicks, classify_lines, decode_records, rejected_lines
from clicktally.operators.sessions import GAP_SECONDS, channel_credit, click_sessions, session_report
from clicktally.plans import jobs
from clicktally.plans.session_store import SessionStore
from clicktally.session import run_folder
from clicktally.sources.messages import read_messages, subscribe_log_topics
from clicktally.streaming.visitors import start_session_stream, start_visitor_stream, unique_visitors, visitor_log

LOG_TOPICS = ("weblogs", "weblogs-edge")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def log_records(spark: SparkSession, folder: str) -> DataFrame:
    """Recorded messages, spread over all cores for parsing."""
    return spread(read_messages(spark, f"{folder}/log_records.parquet"))


def recorded_topics(spark: SparkSession, folder: str, topics) -> DataFrame:
    """The recorded ``log_records`` table of ``folder`` as a message stream from the earliest offset."""
    # Written as a pattern, the path may name one file or a folder of files.
    return subscribe_log_topics(spark, topics, path=f"{folder}/log_records.parque[t]")


def topic_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted clicks of the recorded log topics (category 0 included)."""
    return accepted_clicks(classify_lines(decode_records(log_records(spark, folder))))


def archive_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted clicks of the archived log lines."""
    lines = spread(table(spark, folder, "log_archive_lines")).select("file_name", "line_no", F.col("value").alias("line"))
    return accepted_clicks(classify_lines(lines), ("file_name", "line_no"))


# parsing -----------------------------------------------------------------------


def decode_record_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Each message's payload as text, ready for line parsing."""
    return decode_records(log_records(spark, folder), RECORD_ID)


def structure_access_log(spark: SparkSession, folder: str) -> DataFrame:
    """ETL: write the typed click table and the rejects, return the click table."""
    out = run_folder(spark, "structured-log")
    jobs.write_structured_log(log_records(spark, folder), out)
    return jobs.read_clicks(spark, out)


def access_log_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine: every message whose line fails parsing, with the first failing check."""
    out = run_folder(spark, "structured-log")
    jobs.write_rejects(log_records(spark, folder), out)
    return jobs.read_rejects(spark, out)


def reject_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected messages per topic and reason."""
    rejects = rejected_lines(classify_lines(decode_records(log_records(spark, folder))))
    return K.reject_reason_counts(rejects, "topic")


def attribute_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Counted clicks with their referring channel."""
    return K.attribute_channel(topic_clicks(spark, folder)).select(*RECORD_ID, "day", "channel", "category_id")


def click_event_epoch_millis(spark: SparkSession, folder: str, zone: str = "UTC") -> DataFrame:
    """Event time of each accepted line as epoch milliseconds, read in ``zone``."""
    classified = classify_lines(decode_records(log_records(spark, folder)))
    clicks = accepted_clicks(classified, RECORD_ID, extra=("event_time",))
    return K.event_epoch_millis(clicks, zone)


# counts and reports ------------------------------------------------------------


def daily_category_clicks(spark: SparkSession, folder: str) -> DataFrame:
    return K.daily_category_clicks(topic_clicks(spark, folder))


def daily_channel_category_clicks(spark: SparkSession, folder: str) -> DataFrame:
    return K.daily_channel_category_clicks(topic_clicks(spark, folder))


def category_row_keys(spark: SparkSession, folder: str) -> DataFrame:
    return K.category_row_keys(daily_category_clicks(spark, folder))


def channel_row_keys(spark: SparkSession, folder: str) -> DataFrame:
    return K.channel_row_keys(daily_channel_category_clicks(spark, folder))


def top_channels_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return K.top_channels_by_category(daily_channel_category_clicks(spark, folder), 10)


def referred_click_share(spark: SparkSession, folder: str) -> DataFrame:
    return K.referred_click_share(topic_clicks(spark, folder))


def visitor_sessions(spark: SparkSession, folder: str, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Each visitor's clicks in sessions, which end with a pause longer than ``gap_seconds``."""
    classified = classify_lines(decode_records(log_records(spark, folder)))
    return session_report(click_sessions(accepted_clicks(classified, RECORD_ID, extra=("event_time",)), gap_seconds))


def session_channel_credit(spark: SparkSession, folder: str, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """How many clicks each channel brought, and how many more its visitors made afterwards without a channel."""
    classified = classify_lines(decode_records(log_records(spark, folder)))
    return channel_credit(accepted_clicks(classified, RECORD_ID, extra=("event_time",)), gap_seconds)


def copied_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Archived log files that are copies of another one, with the clicks that they would add again."""
    lines = spread(table(spark, folder, "log_archive_lines")).select("file_name", "line_no", F.col("value").alias("line"))
    return K.copied_files(classify_lines(lines))


def late_click_counts(spark: SparkSession, folder: str) -> DataFrame:
    classified = classify_lines(decode_records(log_records(spark, folder), (*RECORD_ID, "timestamp")))
    clicks = accepted_clicks(classified, RECORD_ID, extra=("timestamp",))
    return K.late_click_counts(clicks, "timestamp")


# counters ------------------------------------------------------------------------


def category_count_lookup(spark: SparkSession, folder: str) -> DataFrame:
    requests = table(spark, folder, "category_keys")
    return C.lookup_increments(requests, table(spark, folder, "category_increments"), C.CATEGORY_KEY)


def channel_count_lookup(spark: SparkSession, folder: str) -> DataFrame:
    requests = table(spark, folder, "channel_keys")
    return C.lookup_increments(requests, table(spark, folder, "channel_increments"), C.CHANNEL_KEY)


def counter_referred_share(spark: SparkSession, folder: str) -> DataFrame:
    """Referred-click share per day and category read from the two stored counters.

    Unlike ``referred_click_share`` (one pass over raw lines), this joins the
    durable totals, so it also covers increments from backfills and outside
    writers; partial or corrective increments can push the share outside 0..1,
    which is what ``counter_consistency_audit`` flags.
    """
    return K.referred_share_from_counters(C.accumulate(table(spark, folder, "category_increments"), C.CATEGORY_KEY), C.accumulate(table(spark, folder, "channel_increments"), C.CHANNEL_KEY))


def counter_consistency_audit(spark: SparkSession, folder: str) -> DataFrame:
    return C.consistency_audit(C.accumulate(table(spark, folder, "category_increments"), C.CATEGORY_KEY), C.accumulate(table(spark, folder, "channel_increments"), C.CHANNEL_KEY))


def cell_upsert(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Apply the pending cell writes to the store under ``root``, or to a new one that starts from the cell snapshot."""
    cells = None if root else table(spark, folder, "cell_snapshot")
    return jobs.merge_cells(spark, table(spark, folder, "cell_writes"), root or run_folder(spark, "cells"), cells)


# jobs ------------------------------------------------------------------------------


def click_backfill_job(
    spark: SparkSession, folder: str, root: str | None = None, writer_id: str = "backfill-archive", batch_id: int = 0
) -> DataFrame:
    """Count all archived log lines as one batch of a counter store (new, unless ``root`` names one)."""
    root = root or run_folder(spark, "click-backfill")
    lines = spread(table(spark, folder, "log_archive_lines"))
    return jobs.click_backfill(spark, lines, f"{root}/store", writer_id, batch_id)
