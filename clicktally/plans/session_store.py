"""A durable store of visitors' sessions that late clicks correct."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktally.operators.sessions import GAP_SECONDS, SESSION_SCHEMA, join_sessions
from clicktally.plans.batch_log import BatchLog
from clicktally.plans.snapshots import DaySnapshots


class SessionStore:
    """Sessions under one root folder: parts that batches wrote, and snapshots in which all parts are joined.

    Snapshots keep sessions by the day they end on. A click can only change
    sessions that end on its day or later, or just before, so earlier days are
    never written again.
    """

    def __init__(self, spark: SparkSession, root: str, gap_seconds: int = GAP_SECONDS):
        self.gap_seconds = gap_seconds
        self.log = BatchLog(spark, root, SESSION_SCHEMA)
        self.snapshots = DaySnapshots(spark, root, "sessions", SESSION_SCHEMA)

    def _parts(self) -> tuple[DataFrame, DataFrame]:
        """The stored sessions, and the parts that batches wrote since."""
        newest = self.snapshots.newest()
        return self.snapshots.read(newest), self.snapshots.not_folded(self.log.rows(after=newest), newest)

    def sessions(self) -> DataFrame:
        """Current sessions: the stored ones, with all later parts joined to them."""
        stored, later = self._parts()
        return join_sessions(stored.select(*SESSION_SCHEMA.names).unionByName(later.select(*SESSION_SCHEMA.names)), self.gap_seconds)

    def correct(self) -> DataFrame:
        """Join what batches wrote to the stored sessions, lengthening and joining them; returns all stored sessions."""
        snapshot = self.log.next_generation()
        stored, later = self._parts()
        days = F.date_sub(F.to_date(F.left(F.min("session_start"), F.lit(10))), self.gap_seconds // 86_400 + 1)
        first = later.agg(days.cast("string")).first()[0]
        if first is not None:
            changed = stored.where(F.col("day_folder") >= first).select(*SESSION_SCHEMA.names).unionByName(later.select(*SESSION_SCHEMA.names))
            sessions = join_sessions(changed, self.gap_seconds).withColumn("day_folder", F.left("session_end", F.lit(10)))
            replaced = [day for day in self.snapshots.days(self.snapshots.newest()) if day >= first]
            self.snapshots.write(snapshot, sessions, replaced, later)
        return self.snapshots.read(self.snapshots.newest()).select(*SESSION_SCHEMA.names)
