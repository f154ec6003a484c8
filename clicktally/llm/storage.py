"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import clicktally

from clicktally.session import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back.

    What follows no longer depends on the executors that computed ``df``, and
    several readers share one computation.
    """
    spark = SparkSession.getActiveSession()
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def share_package(spark: SparkSession) -> SparkSession:
    """Let Python workers import this package from where the driver has it, if they have no copy installed."""
    environment = spark.sparkContext.environment
    folders = environment.get("PYTHONPATH", "").split(os.pathsep)
    here = str(Path(clicktally.__file__).resolve().parent.parent)
    if here not in folders:
        environment["PYTHONPATH"] = os.pathsep.join([here, *filter(None, folders)])
    return spark


FILTER_BUCKETS, BUCKET_BITS = 2048, 32768


def split_by_ids(table: DataFrame, ids: DataFrame, column: str = "doc_id") -> tuple[DataFrame, DataFrame]:
    """The rows whose ``column`` may be in ``ids``, and the rows where it surely isn't.

    The ids are folded into a bitmap of a fixed size (8 MB), so a large table
    can be thinned out before it is shuffled for a join.
    """

    def place(name: str) -> Column:
        return F.pmod(F.xxhash64(name), F.lit(FILTER_BUCKETS * BUCKET_BITS))

    bitmaps = ids.select(place(column).alias("place")).groupBy(F.floor(F.col("place") / BUCKET_BITS).alias("bucket"))
    bitmaps = stored(bitmaps.agg(F.bitmap_construct_agg(F.col("place") % BUCKET_BITS).alias("bitmap")), "id-filter")
    placed = table.withColumn("place", place(column)).withColumn("bucket", F.floor(F.col("place") / BUCKET_BITS))
    joined = placed.join(F.broadcast(bitmaps), "bucket", "left")
    byte = F.substring("bitmap", F.floor(F.col("place") % BUCKET_BITS / 8).cast("int") + 1, F.lit(1))
    listed = F.coalesce(F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (F.col("place") % 8).cast("int")) == 1, F.lit(False))
    return joined.filter(listed).select(*table.columns), joined.filter(~listed).select(*table.columns)
