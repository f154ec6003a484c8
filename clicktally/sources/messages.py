"""Log-topic messages: the message-queue row schema and how to read it.

Live deployments subscribe to Kafka topics. Recorded topic data (for replay,
backfill and tests) is a Parquet table in the same seven-column schema, read
either whole or as a file stream; both paths give identical DataFrames.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)
MESSAGE_COLUMNS = tuple(MESSAGE_SCHEMA.fieldNames())
STARTING_POSITIONS = ("earliest", "latest")
#: Files count however old they are; by default a stream skips those a week older than the newest.
ANY_AGE = "36500d"
#: A backlog is read in batches of at most so many files or Kafka messages.
FILES_PER_TRIGGER, MESSAGES_PER_TRIGGER = "64", "5000000"


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Recorded messages as a batch DataFrame."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def kafka_options(
    bootstrap_servers: str, topics: Sequence[str], starting: str, extra: Mapping[str, str] | None = None
) -> dict[str, str]:
    """Options of Spark's Kafka source for a topic subscription."""
    if starting not in STARTING_POSITIONS:
        raise ValueError(f"starting must be one of {STARTING_POSITIONS}, not {starting!r}")
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(topics),
        "startingOffsets": starting,
        "maxOffsetsPerTrigger": MESSAGES_PER_TRIGGER,
    }
    options.update(extra or {})
    return options


def subscribe_log_topics(
    spark: SparkSession,
    topics: Sequence[str],
    *,
    starting: str = "earliest",
    bootstrap_servers: str | None = None,
    path: str | None = None,
    start_offsets: DataFrame | None = None,
    checkpoint: str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """A stream of raw messages from ``topics``, in the fixed message schema.

    With ``bootstrap_servers`` this is Spark's Kafka source (the
    ``spark-sql-kafka`` package must be on the classpath). With ``path`` it
    streams recorded messages from Parquet files; topic names match exactly.
    For recorded data a ``latest`` start needs ``start_offsets`` (one row per
    topic partition with the last offset to skip, see ``latest_offsets``) and
    the query's ``checkpoint`` folder: the offsets of the first start are kept
    there and hold for every restart.
    Consumed positions are kept in the query's checkpoint, so a restart
    resumes right after them.
    """
    if not topics:
        raise ValueError("topics must name at least one topic")
    if bootstrap_servers is not None:
        reader = spark.readStream.format("kafka").options(
            **kafka_options(bootstrap_servers, topics, starting, options)
        )
        return reader.load().select(*MESSAGE_COLUMNS)
    if path is None:
        raise ValueError("give bootstrap_servers for Kafka or path for recorded messages")
    if starting not in STARTING_POSITIONS:
        raise ValueError(f"starting must be one of {STARTING_POSITIONS}, not {starting!r}")
    settings = {"maxFileAge": ANY_AGE, "maxFilesPerTrigger": FILES_PER_TRIGGER, **(options or {})}
    stream = spark.readStream.schema(MESSAGE_SCHEMA).options(**settings).parquet(path)
    stream = stream.where(F.col("topic").isin(list(topics)))
    if starting == "latest":
        if start_offsets is None or checkpoint is None:
            raise ValueError("a latest start on recorded messages needs start_offsets and the query's checkpoint")
        first = _first_start(spark, start_offsets, f"{checkpoint.rstrip('/')}/start_offsets")
        skip = first.select("topic", "partition", F.col("offset").alias("_skip_to"))
        stream = stream.join(skip, ["topic", "partition"], "left")
        stream = stream.where(F.col("_skip_to").isNull() | (F.col("offset") > F.col("_skip_to")))
        stream = stream.select(*MESSAGE_COLUMNS)
    return stream


def _first_start(spark: SparkSession, offsets: DataFrame, path: str) -> DataFrame:
    """The offsets stored at ``path`` by the first start, or ``offsets``, stored now."""
    schema = "topic string, partition int, offset bigint"
    try:
        kept = spark.read.schema(schema).parquet(path)
        if not kept.isEmpty():
            return kept
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    offsets.select("topic", "partition", "offset").coalesce(1).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def latest_offsets(messages: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Last offset per topic partition already present: where a ``latest`` start begins.

    One row per topic partition, so the table stays tiny however much data
    the topics hold.
    """
    present = messages.where(F.col("topic").isin(list(topics)))
    return present.groupBy("topic", "partition").agg(F.max("offset").alias("offset"))
