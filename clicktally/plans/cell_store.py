"""A wide-column cell store in Parquet whose merges write only what they bring.

Layout under the store root::

    cells/merge=M/bucket=B/   the cells that merge M brought to a bucket, or all of them after a fold
    merges/                   the buckets that each finished merge wrote, and whether it folded them

Cells are dealt over buckets by a hash of their address. A merge adds its cells
as new files beside the old ones, so a small batch never rewrites the store.
Reads take the newest value of each cell; ``fold`` does so once and for all for
buckets that gathered many files. Merges and folds that stopped halfway change
nothing. They must run one after the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktally.operators.cells import CELL_ADDRESS, CELL_COLUMNS, newest_cells
from clicktally.plans.batch_log import clock_id, folder_names

#: Take more for a large store, so that folds can go bucket by bucket.
BUCKETS = 32
#: A bucket that so many merges wrote to since its last fold is worth folding.
FOLD_AFTER = 16

_CELLS = "table_name string, row_key string, family string, qualifier string, value string, seq bigint"
_MERGES = "merge string, bucket int, buckets int, folded boolean"


class CellStore:
    """Cells under one root folder; ``buckets`` counts for a new store, an existing one keeps its number."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets

    def _merges(self) -> DataFrame:
        path = f"{self.root}/merges"
        return self.spark.read.schema(_MERGES).parquet(path) if folder_names(self.spark, path) else self.spark.createDataFrame([], _MERGES)

    def bucket_merges(self) -> dict[int, list[str]]:
        """The merges whose files make up each bucket, oldest first: its last fold and all merges since."""
        merges = self._merges()
        folds = merges.where("folded").groupBy("bucket").agg(F.max("merge").alias("fold"))
        since = merges.join(folds, "bucket", "left").where(F.col("fold").isNull() | (F.col("merge") >= F.col("fold")))
        return {r["bucket"]: r["merges"] for r in since.groupBy("bucket").agg(F.array_sort(F.collect_set("merge")).alias("merges")).collect()}

    def _read(self, merges: dict[int, list[str]]) -> DataFrame:
        """The cells of some buckets, each with its newest value."""

        def files(whole: bool) -> DataFrame:
            paths = [f"{self.root}/cells/merge={m}/bucket={b}" for b, found in sorted(merges.items()) if (len(found) == 1) == whole for m in found]
            return self.spark.read.schema(_CELLS).parquet(*paths) if paths else self.spark.createDataFrame([], _CELLS)

        # A bucket that one merge wrote has each cell once.
        return files(whole=True).unionByName(newest_cells(files(whole=False)))

    def cells(self) -> DataFrame:
        """Every cell with its current value."""
        return self._read(self.bucket_merges())

    def _write(self, cells: DataFrame, buckets: int, folded: bool) -> None:
        merge, bucket = clock_id(), F.pmod(F.hash(*CELL_ADDRESS), F.lit(buckets))
        rows = cells.withColumn("bucket", bucket).hint("rebalance", "bucket")
        rows.write.mode("errorifexists").partitionBy("bucket").parquet(f"{self.root}/cells/merge={merge}")
        written = [int(name.partition("=")[2]) for name in folder_names(self.spark, f"{self.root}/cells/merge={merge}") if name.startswith("bucket=")]
        if written:
            done = self.spark.createDataFrame([(merge, b, buckets, folded) for b in written], _MERGES)
            done.coalesce(1).write.mode("append").parquet(f"{self.root}/merges")

    def merge(self, cells: DataFrame) -> None:
        """Merge ``cells`` into the store; the newest value of each cell stays (see ``newest_cells``)."""
        buckets = self._merges().agg(F.max("buckets")).first()[0] or self.buckets
        self._write(newest_cells(cells.select(*CELL_COLUMNS)), buckets, folded=False)

    def fold(self, after: int = FOLD_AFTER) -> list[int]:
        """Write the buckets anew that at least ``after`` merges wrote to since their last fold; returns them."""
        due = {bucket: merges for bucket, merges in self.bucket_merges().items() if len(merges) >= max(2, after)}
        if due:
            self._write(self._read(due), self._merges().agg(F.max("buckets")).first()[0], folded=True)
        return sorted(due)
