"""Partition layout helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(frame: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread rows over at least ``min_partitions`` tasks (default: the cluster's parallelism).

    Parsing is CPU-bound, so an input read as fewer partitions than there are
    cores (one large file, a topic with few partitions) is dealt round-robin
    over all cores first. An input that already has enough partitions, as any
    large input does, is returned unchanged and costs no shuffle.
    """
    target = min_partitions or frame.sparkSession.sparkContext.defaultParallelism
    if frame.rdd.getNumPartitions() < target:
        return frame.repartition(target)
    return frame
