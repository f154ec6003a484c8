"""Batch jobs: structure a log dump into clicks and rejects, fill and repair counters, merge cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktally.operators.cells import CELL_ADDRESS, CELL_COLUMNS, invalid_writes, valid_writes
from clicktally.operators.counters import CHANNEL_KEY
from clicktally.operators.legacy import legacy_counts
from clicktally.operators.parse import (
    CLICK_COLUMNS,
    ON_ERROR_MODES,
    RECORD_ID,
    classify_lines,
    decode_records,
    fail_on_reject,
    rejected_lines,
)
from clicktally.operators.tally import count_both
from clicktally.plans.cell_store import CellStore
from clicktally.plans.store import COUNTERS, CounterStore
from clicktally.session import run_folder
from clicktally.streaming.click_stream import FILE_LINE_ID, counted_lines, counter_totals, write_counts

OUTCOME = "outcome"
ACCEPTED = "accepted"
REJECTED = "rejected"
#: A log without messages leaves no file to take the columns from.
STRUCTURED_SCHEMA = (
    "topic string, partition int, offset bigint, ip string, day string, url string, category_id int, "
    "referrer string, status int, value string, reason string, outcome string"
)


def write_structured_log(records: DataFrame, path: str, on_error: str = "quarantine") -> None:
    """Parse log-topic messages and write clicks and rejects in one pass.

    One scan and one write: rows land in ``outcome=accepted`` (the typed click
    table) or ``outcome=rejected`` (the line and its reason), so the input is
    never read twice nor held in memory.
    """
    if on_error not in ON_ERROR_MODES:
        raise ValueError(f"on_error must be one of {ON_ERROR_MODES}, not {on_error!r}")
    classified = classify_lines(decode_records(records, RECORD_ID))
    if on_error == "fail":
        classified = fail_on_reject(classified)
    outcome = F.when(F.col("reason").isNull(), F.lit(ACCEPTED)).otherwise(F.lit(REJECTED))
    rows = classified.select(
        *RECORD_ID,
        *CLICK_COLUMNS,
        F.when(F.col("reason").isNotNull(), F.col("line")).alias("value"),
        "reason",
        outcome.alias(OUTCOME),
    )
    rows.write.mode("errorifexists").partitionBy(OUTCOME).parquet(path)


def write_rejects(records: DataFrame, path: str) -> None:
    """Write only the quarantine table of ``write_structured_log``, for ``read_rejects``."""
    rejects = rejected_lines(classify_lines(decode_records(records, RECORD_ID)))
    rejects.withColumn(OUTCOME, F.lit(REJECTED)).write.mode("errorifexists").partitionBy(OUTCOME).parquet(path)


def read_clicks(spark: SparkSession, path: str) -> DataFrame:
    """The typed click table written by ``write_structured_log``."""
    table = spark.read.schema(STRUCTURED_SCHEMA).parquet(path).where(F.col(OUTCOME) == ACCEPTED)
    return table.select(*RECORD_ID, *CLICK_COLUMNS)


def read_rejects(spark: SparkSession, path: str) -> DataFrame:
    """The quarantine table written by ``write_structured_log``."""
    table = spark.read.schema(STRUCTURED_SCHEMA).parquet(path).where(F.col(OUTCOME) == REJECTED)
    return table.select(*RECORD_ID, "value", "reason")


def click_backfill(
    spark: SparkSession,
    archive_lines: DataFrame,
    store_root: str,
    writer_id: str,
    batch_id: int,
    on_error: str = "quarantine",
) -> DataFrame:
    """Count archived log lines (``file_name, line_no, value``) into both counters as one batch.

    Increments are stored under the caller's writer and batch id, so running
    the same batch again replaces its earlier output, while other writers'
    increments are kept and added to. Returns the store's totals.
    """
    # Parsed once into a narrow table, which both counters and the rejects are read from.
    classified = classify_lines(archive_lines.select(*FILE_LINE_ID, F.col("value").alias("line")))
    lines, parsed = counted_lines(classified, FILE_LINE_ID, on_error), run_folder(spark, "parsed-archive")
    lines.write.parquet(parsed)
    store = CounterStore(spark, store_root)
    write_counts(spark.read.schema(lines.schema).parquet(parsed), store, writer_id, batch_id, FILE_LINE_ID)
    return counter_totals(store)


def import_legacy_counters(spark: SparkSession, cells: DataFrame, store: CounterStore, writer_id: str, batch_id: int) -> DataFrame:
    """Add the counts of an older key-value store (see ``legacy_counts``) as one batch; returns that batch's increments.

    Cells that can't be read are quarantined with their address, value and
    reason. Importing again under the same ids replaces the import.
    """
    read = legacy_counts(cells)
    counts = read.where("reason is null").groupBy("counter", *CHANNEL_KEY).agg(F.sum("click_count").alias("click_count"))
    store.write_batch(writer_id, batch_id, counts, read.where("reason is not null").select(*CELL_ADDRESS, "value", "reason"))
    return store.batch(writer_id, batch_id)


def repair_counters(spark: SparkSession, clicks: DataFrame, store: CounterStore, writer_id: str, batch_id: int) -> DataFrame:
    """Correct the stored counters where they differ from a recount of all ``clicks``.

    ``clicks`` are the accepted clicks of every log there is. The corrections
    are stored as one batch, after which each total equals the recount; other
    writers' increments stay as they are. An earlier repair under the same ids
    is left out of what counts as stored and then replaced, so running it again
    changes nothing. Returns a row for each corrected key.
    """
    columns, none = ("counter", *CHANNEL_KEY), F.lit(0).cast("bigint")
    parts = count_both(clicks).select(*columns, none.alias("stored"), F.col("click_count").alias("recounted"))
    for counter in COUNTERS:
        totals = store.totals(counter, without=(writer_id, batch_id)).withColumn("counter", F.lit(counter))
        totals = totals if counter == "channel" else totals.withColumn("channel", F.lit(None).cast("string"))
        parts = parts.unionByName(totals.select(*columns, F.col("click_count").alias("stored"), none.alias("recounted")))
    sums = parts.groupBy(*columns).agg(F.sum("stored").alias("stored"), F.sum("recounted").alias("recounted"))
    found = sums.withColumn("correction", F.col("recounted") - F.col("stored")).where("correction != 0")
    # Kept as they are: once the corrections are stored, nothing would differ any more.
    report = run_folder(spark, "counter-repair")
    found.write.parquet(report)
    found = spark.read.schema(found.schema).parquet(report)
    store.write_batch(writer_id, batch_id, found.select(*columns, F.col("correction").alias("click_count")), found.limit(0).select(F.lit("").alias("reason")))
    return found


def merge_cells(spark: SparkSession, writes: DataFrame, root: str, cells: DataFrame | None = None) -> DataFrame:
    """Apply a batch of cell writes to the store under ``root`` and keep the rejected writes beside it.

    ``cells`` are merged in the same step, as when a new store takes over
    existing cells. Writes without a value are rejected with their
    ``write_id``; any other error fails the job. Returns the store's cells.
    """
    invalid_writes(writes).write.mode("append").parquet(f"{root}/rejected_writes")
    incoming = valid_writes(writes)
    store = CellStore(spark, f"{root}/store")
    store.merge(incoming if cells is None else incoming.unionByName(cells.select(*CELL_COLUMNS)))
    return store.cells()
