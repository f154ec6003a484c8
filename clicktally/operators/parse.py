"""Turn raw access-log lines into typed clicks, or set them aside with a reason.

``classify_lines`` runs every check once per line and tags the row with the
first failing check (``reason``) or with the parsed click fields. Callers split
the tagged rows into the click table and the rejects table, so batch jobs and
each streaming micro-batch share one parse.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktally.functions import logline as L

CLICK_COLUMNS = ("ip", "day", "url", "category_id", "referrer", "status")
RECORD_ID = ("topic", "partition", "offset")
ON_ERROR_MODES = ("quarantine", "fail")


def decode_records(records: DataFrame, keep: Sequence[str] = RECORD_ID) -> DataFrame:
    """Message rows to ``keep`` + ``line``: the payload as text, key and metadata dropped."""
    return records.select(*keep, L.decode_utf8(F.col("value")).alias("line"))


def classify_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``reason`` (null for an accepted line) and the parsed click columns.

    Checks run in order: at least five fields, event time, request with a URL,
    integer status, and for ``www`` URLs an integer category. A line that
    fails a check gets that check's reason and null click columns. Each step
    is its own projection, so every piece is computed once per line.
    """
    text = F.col(line)
    fields = lines.select("*", L.split_fields(text).alias("_f"))
    f = F.col("_f")
    pieces = fields.select(
        "*",
        L.field(f, 2).alias("_time"),
        L.request_body(L.field(f, 3)).alias("_request"),
        L.to_int32(L.field(f, 5)).alias("_status"),
    )
    pieces = pieces.select("*", L.request_url(F.col("_request")).alias("_url"))
    url = F.col("_url")
    category = F.when(L.is_category_url(url), L.to_int32(L.category_segment(url))).otherwise(F.lit(0))
    reason = (
        F.when(text.isNull() | (F.size(f) < L.FIELD_COUNT), F.lit(L.TOO_FEW_FIELDS))
        .when(~L.is_event_time(F.col("_time")), F.lit(L.BAD_TIME))
        .when(~L.has_url(F.col("_request")), F.lit(L.BAD_REQUEST))
        .when(F.col("_status").isNull(), F.lit(L.BAD_STATUS))
        .when(F.col("_category").isNull(), F.lit(L.BAD_CATEGORY))
    )
    pieces = pieces.select("*", category.alias("_category"))
    # The reason is tied to the task (spark_partition_id is never negative), which
    # makes it nondeterministic to the optimizer: filters on it stay above the
    # parse instead of being pushed below it with every check copied into them.
    pieces = pieces.select("*", F.when(F.spark_partition_id() >= 0, reason).alias("reason"))
    ok = F.col("reason").isNull()

    def accepted(value: Column) -> Column:
        return F.when(ok, value)

    return pieces.select(
        *lines.columns,
        "reason",
        accepted(L.field(f, 1)).alias("ip"),
        accepted(F.col("_time")).alias("event_time"),
        accepted(L.event_day(F.col("_time"))).alias("day"),
        accepted(url).alias("url"),
        accepted(F.col("_category")).alias("category_id"),
        accepted(L.field(f, 4)).alias("referrer"),
        accepted(F.col("_status")).alias("status"),
    )


def fail_on_reject(classified: DataFrame) -> DataFrame:
    """Stop the job at the first rejected line.

    The check sits in a filter so the optimizer can never prune it away, and
    it runs before any later filter of the caller.
    """
    message = F.concat(F.lit("rejected access-log line: "), F.col("reason"))
    return classified.where(F.when(F.col("reason").isNull(), F.lit(True)).otherwise(F.raise_error(message)))


def accepted_clicks(classified: DataFrame, keep: Sequence[str] = RECORD_ID, extra: Sequence[str] = ()) -> DataFrame:
    """The typed click table: one row per accepted line, category 0 included."""
    return classified.where(F.col("reason").isNull()).select(*keep, *CLICK_COLUMNS, *extra)


def rejected_lines(classified: DataFrame, keep: Sequence[str] = RECORD_ID, line: str = "line") -> DataFrame:
    """The quarantine table: each rejected line as text, with its reason."""
    return classified.where(F.col("reason").isNotNull()).select(*keep, F.col(line).alias("value"), "reason")
