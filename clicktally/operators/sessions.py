"""Visitors' sessions, built from clicks or from parts of sessions in any order.

A session is a run of a visitor's clicks without a pause longer than a gap. It
is kept as its first and last time, its counts and its set of categories, and
such parts join in any order to the same sessions that all clicks give at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktally.functions import logline as L
from clicktally.operators.clicks import attribute_channel

GAP_SECONDS = 1800
SESSION_SCHEMA = (
    T.StructType()
    .add("ip", T.StringType())
    .add("session_start", T.StringType())
    .add("session_end", T.StringType())
    .add("clicks", T.LongType())
    .add("category_ids", T.ArrayType(T.IntegerType()))
    .add("referred_clicks", T.LongType())
)


def _joined(parts: DataFrame, gap_seconds: int, within: Sequence[str]) -> DataFrame:
    """Join parts that overlap or lie at most the gap apart, among those equal in ``within``."""
    order = Window.partitionBy(*within).orderBy("session_start", "session_end")
    reached = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    pause = L.epoch_millis(F.col("session_start"), "UTC") - L.epoch_millis(F.col("reached"), "UTC")
    opens = F.coalesce(pause > 1000 * gap_seconds, F.lit(True)).cast("int")
    numbered = parts.withColumn("reached", reached).withColumn("opens", opens).withColumn("number", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*within, "number").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("clicks").alias("clicks"),
        F.array_distinct(F.flatten(F.collect_set("category_ids"))).alias("category_ids"),
        F.sum("referred_clicks").alias("referred_clicks"),
    )


def join_sessions(parts: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Whole sessions from parts of them."""
    return _joined(parts, gap_seconds, ["ip"]).select(*SESSION_SCHEMA.names)


def click_sessions(clicks: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Sessions of counted clicks per ``ip``, as rows of ``SESSION_SCHEMA``.

    Clicks are first summed by second and joined by hour, so a value such as
    ``-`` that stands for very many visitors is no task of its own.
    """
    moments = attribute_channel(clicks).groupBy("ip", "event_time").agg(
        F.count("*").alias("clicks"), F.collect_set("category_id").alias("category_ids"), F.count_if(F.coalesce(F.col("channel") != "", F.lit(False))).alias("referred_clicks")
    )
    parts = moments.select("*", F.col("event_time").alias("session_start"), F.col("event_time").alias("session_end"), F.left("event_time", F.lit(13)).alias("hour"))
    return join_sessions(_joined(parts, gap_seconds, ["ip", "hour"]), gap_seconds)


def channel_credit(clicks: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Clicks per day, channel and category, where clicks without a channel go to the one that brought their visitor.

    That is the channel of the latest referred click in the same session, up to
    the click's own second; of several in that second, the first in binary
    order. Without one the channel is empty.
    """
    counts = attribute_channel(clicks).groupBy("ip", "event_time", "day", "category_id", F.coalesce("channel", F.lit("")).alias("channel")).agg(F.count("*").alias("n"))
    moments = counts.groupBy("ip", "event_time").agg(F.min(F.when(F.col("channel") != "", F.col("channel"))).alias("brought_by"))
    order = Window.partitionBy("ip").orderBy("event_time")
    pause = L.epoch_millis(F.col("event_time"), "UTC") - L.epoch_millis(F.col("before"), "UTC")
    moments = moments.withColumn("before", F.lag("event_time").over(order)).withColumn("opens", F.coalesce(pause > 1000 * gap_seconds, F.lit(True)).cast("int"))
    moments = moments.withColumn("session", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    so_far = Window.partitionBy("ip", "session").orderBy("event_time").rowsBetween(Window.unboundedPreceding, 0)
    moments = moments.select(F.col("ip").alias("of"), F.col("event_time").alias("at"), F.last("brought_by", ignorenulls=True).over(so_far).alias("credited"))
    joined = counts.join(moments, F.col("ip").eqNullSafe(F.col("of")) & (F.col("event_time") == F.col("at")))
    referred, channel = F.col("channel") != "", F.when(F.col("channel") != "", F.col("channel")).otherwise(F.coalesce("credited", F.lit("")))
    keyed = joined.select("day", channel.alias("channel"), "category_id", F.when(referred, F.col("n")).otherwise(0).alias("r"), F.when(referred, 0).otherwise(F.col("n")).alias("c"))
    return keyed.groupBy("day", "channel", "category_id").agg(F.sum("r").alias("referred_clicks"), F.sum("c").alias("credited_clicks"), F.sum(F.col("r") + F.col("c")).alias("click_count"))


def session_report(sessions: DataFrame) -> DataFrame:
    """Sessions with the number of their categories."""
    categories = F.size("category_ids").cast("bigint").alias("categories")
    return sessions.select("ip", "session_start", "session_end", "clicks", categories, "referred_clicks")
