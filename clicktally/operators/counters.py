"""Running counters kept as increments, and the reads built on them.

A counter is a table of increments: ``writer_id, batch_id, attempt`` plus the
counter's key columns and ``click_count``. A total is the sum of the
increments of each batch's highest attempt, so a replayed batch replaces its
earlier output instead of adding to it, and totals do not depend on the order
in which batches arrive.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CATEGORY_KEY = ("day", "category_id")
CHANNEL_KEY = ("day", "channel", "category_id")
BATCH_ID = ("writer_id", "batch_id")


def latest_attempts(increments: DataFrame) -> DataFrame:
    """Only the rows of each batch's highest attempt; lower attempts are dropped whole."""
    winners = increments.groupBy(*BATCH_ID).agg(F.max("attempt").alias("attempt"))
    return increments.join(winners, [*BATCH_ID, "attempt"], "left_semi")


def sum_by_key(increments: DataFrame, key: Sequence[str]) -> DataFrame:
    """Sum of ``click_count`` per key, without sign checks."""
    return increments.groupBy(*key).agg(F.sum("click_count").cast("bigint").alias("click_count"))


def accumulate(increments: DataFrame, key: Sequence[str]) -> DataFrame:
    """Durable totals per key from per-batch increments; a key never written has no row."""
    return sum_by_key(latest_attempts(increments), key)


def totals_as_of(increments: DataFrame, dates: Sequence[dt.date], key: Sequence[str]) -> DataFrame:
    """Totals per key as they stood at the end of each of ``dates`` (``as_of``).

    ``increments`` also have ``committed_at``. At any date a batch counts with
    the highest attempt committed by then. Each attempt therefore stands from
    its own commit to the first one of a higher attempt, and every increment is
    read once and counted for the dates in between.
    """
    attempts = increments.groupBy(*BATCH_ID, "attempt").agg(F.min(F.to_date("committed_at")).alias("since"))
    higher = Window.partitionBy(*BATCH_ID).orderBy(F.desc("attempt")).rowsBetween(Window.unboundedPreceding, -1)
    attempts = attempts.withColumn("until", F.min("since").over(higher))
    attempts = attempts.select("*", F.explode(F.array(*map(F.lit, dates))).alias("as_of"))
    stands = (F.col("as_of") >= F.col("since")) & (F.col("until").isNull() | (F.col("as_of") < F.col("until")))
    attempts = attempts.where(stands).select(F.col("writer_id").alias("w"), F.col("batch_id").alias("b"), F.col("attempt").alias("a"), "as_of")
    # Null-safe, so that rows without a writer or batch id count as one batch.
    same = F.col("writer_id").eqNullSafe(F.col("w")) & F.col("batch_id").eqNullSafe(F.col("b")) & F.col("attempt").eqNullSafe(F.col("a"))
    return sum_by_key(increments.join(attempts, same), ("as_of", *key))


def lookup(requests: DataFrame, totals: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row per request with the stored total for exactly its key, or 0.

    Keys match as exact text and integers; a null key part never matches.
    Repeated requests for one key each get a row with the same answer.
    """
    joined = requests.join(totals.select(*key, "click_count"), list(key), "left")
    return joined.select(
        *requests.columns, F.coalesce(F.col("click_count"), F.lit(0)).cast("bigint").alias("click_count")
    )


def lookup_increments(requests: DataFrame, increments: DataFrame, key: Sequence[str]) -> DataFrame:
    """Bulk counter read straight from increments.

    The highest attempt per batch is decided over whole batches; only then are
    the increments narrowed to the requested keys and summed, so the
    aggregation touches only keys somebody asked for.
    """
    wanted = requests.select(*key).dropna().dropDuplicates()
    narrowed = latest_attempts(increments).join(wanted, list(key), "left_semi")
    return lookup(requests, sum_by_key(narrowed, key), key)


def combine_totals(parts: Sequence[DataFrame], key: Sequence[str]) -> DataFrame:
    """Add several counters' totals key by key; a part with no row for a key adds 0."""
    stacked = parts[0].select(*key, "click_count")
    for part in parts[1:]:
        stacked = stacked.unionByName(part.select(*key, "click_count"))
    return sum_by_key(stacked, key)


def consistency_audit(category_totals: DataFrame, channel_totals: DataFrame) -> DataFrame:
    """Day and category keys whose channel totals add up to more than the category total.

    Both sides are summed to one row per key and stacked, so the check needs a
    single aggregation instead of a full outer join.
    """
    channel_sum = channel_totals.groupBy(*CATEGORY_KEY).agg(F.sum("click_count").alias("click_count"))
    stacked = category_totals.select(
        *CATEGORY_KEY, F.col("click_count").alias("category_part"), F.lit(None).cast("bigint").alias("channel_part")
    ).unionByName(
        channel_sum.select(
            *CATEGORY_KEY, F.lit(None).cast("bigint").alias("category_part"), F.col("click_count").alias("channel_part")
        )
    )
    both = stacked.groupBy(*CATEGORY_KEY).agg(
        F.coalesce(F.sum("category_part"), F.lit(0)).cast("bigint").alias("category_total"),
        F.coalesce(F.sum("channel_part"), F.lit(0)).cast("bigint").alias("channel_sum"),
    )
    return both.where(F.col("channel_sum") > F.col("category_total"))
