"""Aggregations and reports over the typed click table.

All counts are hash aggregations with a partial (map-side) step, so a hot
category or a referring host that brings a large share of all clicks is
collapsed inside each task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktally.functions import logline as L

CATEGORY_KEY = ("day", "category_id")
CHANNEL_KEY = ("day", "channel", "category_id")


def counted(clicks: DataFrame) -> DataFrame:
    """Clicks that reach the counters: category 0 (non-content pages) counts nowhere."""
    return clicks.where(F.col("category_id") != 0)


def attribute_channel(clicks: DataFrame) -> DataFrame:
    """Counted clicks with their referring channel ('' when there is none)."""
    return counted(clicks).withColumn("channel", L.channel_of(F.col("referrer")))


def daily_category_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks per day and content category."""
    return counted(clicks).groupBy(*CATEGORY_KEY).agg(F.count(F.lit(1)).alias("click_count"))


def daily_channel_category_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks per day, referring channel and content category; clicks without a channel are left out."""
    referred = attribute_channel(clicks).where(F.col("channel") != "")
    return referred.groupBy(*CHANNEL_KEY).agg(F.count(F.lit(1)).alias("click_count"))


def category_row_keys(category_counts: DataFrame) -> DataFrame:
    """Legacy export key: the day directly followed by the category id (``201805296``)."""
    key = F.concat(F.col("day"), F.col("category_id").cast("string"))
    return category_counts.select(key.alias("row_key"), "day", "category_id", "click_count")


def channel_row_keys(channel_counts: DataFrame) -> DataFrame:
    """Legacy export key ``day_channel_category``; the channel is copied as is."""
    key = F.concat(F.col("day"), F.lit("_"), F.col("channel"), F.lit("_"), F.col("category_id").cast("string"))
    return channel_counts.select(key.alias("row_key"), "day", "channel", "category_id", "click_count")


def top_channels_by_category(channel_counts: DataFrame, limit: int = 10) -> DataFrame:
    """The ``limit`` channels with most clicks per day and category.

    Ties go to the lower channel in binary order. The rank filter lets Spark
    keep only the top rows of each group inside every task before the shuffle.
    """
    order = Window.partitionBy(*CATEGORY_KEY).orderBy(F.col("click_count").desc(), F.col("channel").asc())
    ranked = channel_counts.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= limit).select("day", "category_id", "rank", "channel", "click_count")


def referred_click_share(clicks: DataFrame) -> DataFrame:
    """Per day and category: all clicks, clicks with a referring channel, and their ratio.

    The channel counter's sum over channels equals the number of referred
    clicks, so both counters come out of one aggregation with no join.
    """
    channel = L.channel_of(F.col("referrer"))
    sums = counted(clicks).groupBy(*CATEGORY_KEY).agg(
        F.count(F.lit(1)).alias("total_clicks"),
        F.count_if(channel != "").alias("referred_clicks"),
    )
    return sums.withColumn("share", F.col("referred_clicks").cast("double") / F.col("total_clicks"))


def referred_share_from_counters(category_totals: DataFrame, channel_totals: DataFrame) -> DataFrame:
    """The same report over two stored counters: channel totals summed per key, then joined.

    A key whose category total is 0 (corrections can cancel out) has a null share.
    """
    referred = channel_totals.groupBy(*CATEGORY_KEY).agg(F.sum("click_count").alias("referred_clicks"))
    joined = category_totals.join(referred, list(CATEGORY_KEY), "left")
    return joined.select(
        "day",
        "category_id",
        F.col("click_count").alias("total_clicks"),
        F.coalesce(F.col("referred_clicks"), F.lit(0)).cast("bigint").alias("referred_clicks"),
    ).withColumn(
        "share",
        F.when(F.col("total_clicks") != 0, F.col("referred_clicks").cast("double") / F.col("total_clicks")),
    )


def late_click_counts(clicks: DataFrame, arrival: str = "timestamp") -> DataFrame:
    """Counted clicks dated before the UTC day their message arrived, per arrival and event day."""
    arrival_day = L.utc_day(F.col(arrival))
    late = counted(clicks).withColumn("arrival_day", arrival_day).where(F.col("day") < F.col("arrival_day"))
    per_day = late.groupBy("arrival_day", "day").agg(F.count(F.lit(1)).alias("late_clicks"))
    days_late = F.datediff(L.day_to_date(F.col("arrival_day")), L.day_to_date(F.col("day"))).cast("int")
    return per_day.select("arrival_day", "day", days_late.alias("days_late"), "late_clicks")


def reject_reason_counts(rejects: DataFrame, by: str = "topic") -> DataFrame:
    """Number of set-aside lines per source and reason."""
    return rejects.groupBy(by, "reason").agg(F.count(F.lit(1)).alias("rejected_lines"))


def event_epoch_millis(clicks: DataFrame, zone: str = "UTC", keep=("topic", "partition", "offset")) -> DataFrame:
    """Each click's written event time as milliseconds since the epoch, read in ``zone``."""
    return clicks.select(*keep, L.epoch_millis(F.col("event_time"), zone).alias("event_ms"))


def copied_files(classified: DataFrame) -> DataFrame:
    """Files with the same lines as another: ``file_name``, ``original``, ``lines``, ``repeated_clicks``.

    ``classified`` are the classified lines of all files, with ``file_name``,
    ``line_no`` and ``line``. Each file is reduced to its number of lines and two
    64-bit hashes, which don't depend on the order of rows. Of equal files the
    one that comes first by name is the original.
    """
    prints = (F.bit_xor(F.xxhash64(F.lit(salt), "line_no", "line")).alias(f"print{salt}") for salt in (1, 2))
    clicks = F.count_if(F.col("reason").isNull() & (F.col("category_id") != 0)).alias("repeated_clicks")
    files = classified.groupBy("file_name").agg(F.count("*").alias("lines"), *prints, clicks)
    same = Window.partitionBy("lines", "print1", "print2")
    files = files.withColumn("original", F.min("file_name").over(same)).where(F.col("file_name") != F.col("original"))
    return files.select("file_name", "original", "lines", "repeated_clicks")
