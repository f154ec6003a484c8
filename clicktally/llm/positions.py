"""Number the rows of groups in order, however large a group is."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktally.llm.storage import stored

_ROW_BITS = 33  # monotonically_increasing_id counts the rows of a partition in its lower bits


def numbered(rows: DataFrame, group: str, order: Sequence[str | Column]) -> DataFrame:
    """``rows`` with ``position`` (from 0, in ``order``) within their ``group`` and ``group_size``.

    Rows are dealt out by range and sorted, so a large group spreads over many
    tasks; a summary of one row for each group in each range then tells where
    each range begins. A null group is a group of its own. The result is
    stored, and rows of one range stay together in it.
    """
    ranges = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    placed = stored(ranges.withColumn("row", F.monotonically_increasing_id()), "ranges")
    part = F.shiftright("row", _ROW_BITS)
    parts = placed.groupBy(F.col(group).alias("of"), part.alias("part")).agg(F.min("row").alias("first"), F.count("*").alias("n"))
    by_part = Window.partitionBy("of").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        "of", "part", (F.coalesce(F.sum("n").over(by_part), F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(Window.partitionBy("of")).alias("group_size")
    )
    joined = placed.join(parts, F.col(group).eqNullSafe(F.col("of")) & (part == F.col("part")))
    return joined.select(*rows.columns, (F.col("row") + F.col("shift")).alias("position"), "group_size")
