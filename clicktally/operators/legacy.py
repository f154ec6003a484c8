"""Read counters back that an older key-value store kept under text keys.

A category's key is the day, an optional ``_`` and the category id; a
channel's is the day, the channel and the category id with ``_`` between them.
Channels may contain ``_`` themselves, so the category id is read from the
right.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The older tables, and the pattern of their keys: day, channel, category id.
LEGACY_TABLES = {
    "category_counter": ("category", r"(?s)\A([0-9]{8})()_?([+-]?[0-9]+)\z"),
    "channel_counter": ("channel", r"(?s)\A([0-9]{8})_(.+)_([+-]?[0-9]+)\z"),
}
BAD_KEY, BAD_VALUE = "bad_key", "bad_value"


def legacy_counts(cells: DataFrame) -> DataFrame:
    """The count cells among ``cells``, with ``counter``, its key and ``click_count``, or the ``reason`` why they can't be read."""
    found = cells.where((F.col("family") == "info") & (F.col("qualifier") == "click_count") & F.col("table_name").isin(*LEGACY_TABLES))

    def of_table(choose) -> Column:
        return F.coalesce(*(F.when(F.col("table_name") == name, choose(*how)) for name, how in LEGACY_TABLES.items()))

    def part(group: int) -> Column:
        return of_table(lambda _, pattern: F.regexp_extract("row_key", pattern, group))

    amount = F.when(F.col("value").rlike(r"\A[+-]?[0-9]+\z"), F.col("value").try_cast("bigint"))
    read = found.select("*", of_table(lambda counter, _: F.lit(counter)).alias("counter"), part(1).alias("day"), part(2).alias("channel"), part(3).try_cast("int").alias("category_id"), amount.alias("click_count"))
    reason = F.when(F.col("category_id").isNull(), BAD_KEY).when(F.col("click_count").isNull(), BAD_VALUE)
    return read.withColumn("channel", F.when(F.col("channel") != "", F.col("channel"))).withColumn("reason", reason)
