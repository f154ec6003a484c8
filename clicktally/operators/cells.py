"""Last-writer-wins merge of string cell writes into a wide-column cell store.

A cell is addressed by ``table_name, row_key, family, qualifier`` (exact
text). Among a cell's stored value and its valid writes, the highest ``seq``
wins, and among equal ``seq`` the greatest value in binary (UTF-8 byte) order,
so the merge is deterministic, idempotent and independent of write order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELL_ADDRESS = ("table_name", "row_key", "family", "qualifier")
CELL_COLUMNS = (*CELL_ADDRESS, "value", "seq")


def invalid_writes(writes: DataFrame) -> DataFrame:
    """Writes that change nothing because they carry no value, with their ``write_id``."""
    return writes.where(F.col("value").isNull()).select(
        "write_id", *CELL_ADDRESS, "seq", F.lit("null_value").alias("reason")
    )


def valid_writes(writes: DataFrame) -> DataFrame:
    """The cells that ``writes`` set."""
    return writes.where(F.col("value").isNotNull()).select(*CELL_COLUMNS)


def newest_cells(cells: DataFrame) -> DataFrame:
    """One row per cell: its value with the highest ``seq``.

    ``max(struct(seq, value))`` is an ordinary aggregate with a map-side step,
    so a hot cell hit by many writes is reduced inside each task before the
    shuffle instead of piling up in one group.
    """
    best = cells.groupBy(*CELL_ADDRESS).agg(F.max(F.struct("seq", "value")).alias("_best"))
    return best.select(*CELL_ADDRESS, F.col("_best.value").alias("value"), F.col("_best.seq").alias("seq"))


def upsert_cells(cells: DataFrame, writes: DataFrame) -> DataFrame:
    """The store after the writes: one row per cell present in either input."""
    return newest_cells(cells.select(*CELL_COLUMNS).unionByName(valid_writes(writes)))
