"""Groups of linked documents: links within groups of any size, and connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktally.llm.storage import stored


class Comparison(Protocol):
    """Distances, in a metric, between the documents of one group."""

    def compare(self, one: int, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``others`` are linked with ``one``, and their distances."""


#: The links of a document are dealt to so many join keys, as most of a large component link to its first.
LINK_PARTS = 32

LINKS = "group long, part int, doc_id long, weight double, root long, distance double"


def _connect(ids: np.ndarray, comparison: Comparison) -> tuple[np.ndarray, np.ndarray]:
    """For documents in ascending order: the smallest one each is connected to, and its distance from the first."""
    roots, distances, left = ids.copy(), np.zeros(len(ids)), np.arange(1, len(ids))
    first, queue = 0, [0]
    while len(left):
        if not queue:
            first, left = int(left[0]), left[1:]
            queue = [first]
            continue
        one = queue.pop()
        linked, found = comparison.compare(one, left)
        if one == 0:
            distances[left] = found
        roots[left[linked]] = ids[first]
        queue += left[linked].tolist()
        left = left[~linked]
    return roots, distances


def _link(kind: Callable[[pa.Table], Comparison]) -> Callable:
    """Connect the documents of each (group, part) in a stream sorted by group, part and document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def connect(table: pa.Table) -> pa.RecordBatch:
            columns = [table[c].to_numpy() for c in ("group", "part", "doc_id", "weight")]
            edges = np.flatnonzero((columns[0][1:] != columns[0][:-1]) | (columns[1][1:] != columns[1][:-1])) + 1
            found = [_connect(columns[2][a:b], kind(table.slice(a, b - a))) for a, b in zip([0, *edges], [*edges, len(table)], strict=True)]
            results = [pa.array(np.concatenate(x)) for x in zip(*found, strict=True)]
            return pa.RecordBatch.from_arrays([*map(pa.array, columns), *results], names=["group", "part", "doc_id", "weight", "root", "distance"])

        waiting = None  # the last group may go on in the next batch
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if waiting is None else pa.concat_tables([waiting, table])
            if not len(table):
                continue
            group, part = table["group"].to_numpy(), table["part"].to_numpy()
            cut = len(table) - int(np.argmin(((group == group[-1]) & (part == part[-1]))[::-1])) if group[0] != group[-1] or part[0] != part[-1] else 0
            if cut:
                yield connect(table.slice(0, cut).combine_chunks())
            waiting = table.slice(cut)
        if waiting is not None and len(waiting):
            yield connect(waiting.combine_chunks())

    return run


def _run(rows: DataFrame, kind: Callable[[pa.Table], Comparison]) -> DataFrame:
    order = ["group", "part", "doc_id"]
    return rows.repartition("group", "part").sortWithinPartitions(*order).mapInArrow(_link(kind), LINKS)


def link_within_groups(members: DataFrame, kind: Callable[[pa.Table], Comparison], radius: float, limit: int) -> DataFrame:
    """Links (``doc_id``, ``root``) that connect all documents linked within a group.

    ``members`` has ``group``, ``doc_id``, what ``kind`` compares, and ``weight``,
    the number of ordinary documents whose memory a document takes. Documents
    are linked up to the distance ``radius``. No task compares documents of more
    than about ``limit`` in weight: a larger group is split, and every part gets the
    group's first document besides. Documents that remain apart from it are
    then compared with the rest of their group, again in parts. By the triangle
    inequality this leaves out, without losing a link, the documents that lie
    closer to the first one than any of the others by more than ``radius``.
    """
    groups = members.groupBy("group").agg(F.count("*").alias("members"), F.sum("weight").alias("size"), F.min("doc_id").alias("leader")).filter("members > 1")
    groups = groups.select("group", "leader", F.least("size", F.col("members") * limit).alias("size"))  # no more parts than members
    sized = members.join(groups, "group").withColumn("parts", F.ceil(F.col("size") / limit).cast("int"))
    own_part = F.array(F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int"))
    parts = F.when((F.col("doc_id") == F.col("leader")) & (F.col("parts") > 1), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(own_part)
    links = stored(_run(sized.withColumn("part", F.explode(parts)).drop("size", "leader", "parts"), kind), "links")
    result = links.filter("doc_id != root").select("doc_id", "root")

    split = stored(groups.filter(F.col("size") > limit), "split-groups")
    if split.isEmpty():
        return result
    placed = links.join(split, "group").withColumn("apart", F.col("root") != F.col("leader"))
    nearest = placed.filter("apart").groupBy("group").agg(F.min("distance").alias("nearest"))
    open_rows = placed.join(nearest, "group").filter(F.col("apart") | (F.col("distance") >= F.col("nearest") - radius - 1e-9))
    open_rows = stored(open_rows.groupBy("group", "doc_id").agg(F.max("weight").alias("weight")), "open-members")
    cells = open_rows.groupBy("group").agg(F.ceil(F.least(2 * F.sum("weight") / limit, F.count("*"))).cast("int").alias("cells"))
    cell = F.pmod(F.xxhash64("doc_id"), F.col("cells")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("cells") - 1), lambda other: F.least(cell, other) * F.col("cells") + F.greatest(cell, other))
    rows = members.join(open_rows.drop("weight"), ["group", "doc_id"]).join(cells, "group").withColumn("part", F.explode(pairs)).drop("cells")
    return result.unionByName(_run(rows, kind).filter("doc_id != root").select("doc_id", "root"))


def _link_part(neighbour: str) -> Column:
    return F.pmod(F.xxhash64(neighbour), F.lit(LINK_PARTS)).cast("int")


def _least_neighbours(links: DataFrame) -> DataFrame:
    """The smallest neighbour ``m`` of each document ``u``, in one row for each part that the document's links fall into."""
    least = links.groupBy("u").agg(F.min("v").alias("m"), F.bit_or(F.call_function("shiftleft", F.lit(1), _link_part("v"))).alias("parts"))
    parts = F.filter(F.sequence(F.lit(0), F.lit(LINK_PARTS - 1)), lambda part: F.getbit("parts", part) == 1)
    return least.select("u", "m", F.explode(parts).alias("part"))


def components(links: DataFrame) -> DataFrame:
    """The smallest document that each linked document is connected to: ``doc_id``, ``component``.

    Links are rewired toward smaller documents, in turn from each document's
    larger and smaller neighbours, until every document points to the smallest
    of its component; the number of turns grows with the logarithm of the
    longest chain. Documents without links, and the smallest ones, have no row.
    """
    edges, before = stored(links.select(F.greatest("doc_id", "root").alias("u"), F.least("doc_id", "root").alias("v")).filter("u != v").distinct(), "edges"), None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            return edges.select(F.col("u").alias("doc_id"), F.col("v").alias("component"))
        before = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))).withColumn("part", _link_part("v"))
        least = _least_neighbours(both).withColumn("m", F.least("u", "m"))
        larger = both.filter("v > u").join(least, ["u", "part"]).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = _least_neighbours(larger)
        joined = larger.withColumn("part", _link_part("v")).join(least, ["u", "part"])
        smaller = joined.select(F.col("v").alias("u"), F.col("m").alias("v")).filter("u != v").unionByName(least.select("u", F.col("m").alias("v")))
        edges = stored(smaller.distinct(), "edges")
