"""Exact nearest vectors by inner product, with candidates ruled out by their distances to pivots.

Every vector's distances to a fixed set of pivots are computed once. For a
query they bound from below how far each vector lies, and so from above what
its score can be. Candidates are scored in order of their bounds until no bound
reaches the worst score that is kept.

Vectors and queries are packed into blocks. Queries travel to every block of
vectors; a block of vectors is copied only once for each large group of query
blocks, which bounds both what is moved and the work of a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktally.llm.storage import stored

BLOCK_VECTORS, BLOCK_QUERIES = 8192, 2048
#: Query blocks that one task compares with a block of vectors.
GROUPED_BLOCKS = 64
PIVOTS = 32
FIRST_CHUNK = 64

PACKED = "block int, width int, ids binary, vectors binary, distances binary"


def whole_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``vector``: each component times ``scale``, rounded down. Vectors that are null, empty or hold a null or non-finite component are left out."""
    components = F.col("embedding").cast("array<double>")
    usable = F.forall(components, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.filter(F.col("vec_id").isNotNull() & (F.size("embedding") > 0)).filter(usable)
    return rows.select(F.col("vec_id").cast("long"), F.transform(components, lambda x: F.floor(x * scale).cast("double")).alias("vector"))


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (vectors**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1) - 2 * vectors @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def _pack(rows: DataFrame, size: int, pivots: dict[int, np.ndarray]) -> tuple[DataFrame, int]:
    """Blocks of about ``size`` vectors of one width, each with its distances to the pivots, and the number of blocks of a width."""
    blocks = max(1, -(-rows.count() // size))
    shared = SparkSession.getActiveSession().sparkContext.broadcast(pivots)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, block, out = [batch for batch in batches if batch.num_rows], TaskContext.get().partitionId(), []
        if held:
            table = pa.Table.from_batches(held)
            ids, vectors = table["vec_id"].to_numpy(), table["vector"].combine_chunks()
            widths = np.diff(vectors.offsets.to_numpy())
            starts, values = vectors.offsets.to_numpy()[:-1], vectors.values.to_numpy()
            for width in np.unique(widths):
                some = np.flatnonzero(widths == width)
                matrix = values[starts[some][:, None] + np.arange(width)]
                out.append((block, int(width), ids[some].tobytes(), matrix.tobytes(), _distances(matrix, shared.value[int(width)]).tobytes()))
        columns = list(zip(*out, strict=True)) or [[]] * 5
        types = [pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["block", "width", "ids", "vectors", "distances"])

    return stored(rows.repartition(blocks).mapInArrow(pack, PACKED), "vector-blocks"), blocks


def search_block(queries: np.ndarray, to_pivots: np.ndarray, own: np.ndarray, vectors: np.ndarray, distances: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query, its place and the ``k`` best ids and scores of a block, leaving out the query's own id."""
    norms, columns = (vectors**2).sum(axis=1), np.ascontiguousarray(distances.T)
    for i, query in enumerate(queries):
        apart = np.zeros(len(vectors))
        for column, distance in zip(columns, to_pivots[i], strict=True):
            np.maximum(apart, np.abs(column - distance), out=apart)
        highest = (norms + query @ query - apart**2) / 2
        highest += 1 + 1e-9 * (norms + query @ query)  # more than rounding can take away
        highest[ids == own[i]] = -np.inf
        left, found, scores, size = np.arange(len(vectors)), np.zeros(0, np.int64), np.zeros(0), FIRST_CHUNK
        while len(left):
            if len(left) > size:
                split = np.argpartition(-highest[left], size)
                chunk, left = left[split[:size]], left[split[size:]]
            else:
                chunk, left = left, left[:0]
            chunk = chunk[highest[chunk] > -np.inf]
            found, scores = np.concatenate([found, ids[chunk]]), np.concatenate([scores, vectors[chunk] @ query])
            best = np.lexsort((found, -scores))[:k]
            found, scores, size = found[best], scores[best], size * 4
            if len(found) == k:
                left = left[highest[left] >= scores[-1]]
        yield i, found, scores


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, pivots: int = PIVOTS) -> DataFrame:
    """The ``k`` highest inner products of each query with all other vectors: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and ``vector`` with whole numbers, as
    ``whole_vectors`` gives them; ``is_query`` marks the queries among them.
    Ties go to the smaller ``vec_id``, and fewer than ``k`` others are all
    returned. Vectors meet only vectors of the same length. Repeated rows are
    candidates as often as they occur, but never for their own ``vec_id``.
    """
    vectors = stored(vectors, "vectors")
    drawn = Window.partitionBy(F.size("vector")).orderBy(F.xxhash64("vec_id"), "vec_id")
    chosen: dict[int, list] = {}
    for row in vectors.withColumn("rank", F.row_number().over(drawn)).filter(F.col("rank") <= pivots).collect():
        chosen.setdefault(len(row.vector), []).append(row.vector)
    points = {width: np.array(rows) for width, rows in chosen.items()}
    data, data_blocks = _pack(vectors, BLOCK_VECTORS, points)
    asked, query_blocks = _pack(vectors.filter(is_query), BLOCK_QUERIES, points)

    groups = -(-query_blocks // GROUPED_BLOCKS)
    data = data.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    asked = asked.select(F.floor(F.col("block") / GROUPED_BLOCKS).cast("int").alias("group"), "width", *(F.col(c).alias(f"query_{c}") for c in ("ids", "vectors", "distances")))
    asked = asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(data_blocks - 1))))
    pairs = asked.join(data.hint("merge"), ["block", "group", "width"]).drop("block", "group")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, own = (np.frombuffer(row[c], np.int64) for c in ("ids", "query_ids"))
                matrix, queries = (np.frombuffer(row[c]).reshape(-1, row["width"]) for c in ("vectors", "query_vectors"))
                tables = (np.frombuffer(row[c]).reshape(len(x), -1) for c, x in (("distances", ids), ("query_distances", own)))
                distances, to_pivots = tables
                found = list(search_block(queries, to_pivots, own, matrix, distances, ids, k))
                columns = [np.repeat(own, [len(x[1]) for x in found]), *(np.concatenate([x[c] for x in found]).astype(np.int64) for c in (1, 2))]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
