"""Remove long passages that occur more than once, in any documents, to the byte.

Every string of the given length has an anchor, the substring of it with the
smallest hash, so equal strings have equal anchors wherever they stand.
Neighbouring strings with one anchor form a run, and the bytes that a run
covers are its hull. Runs are compared by the hashes of their hulls: where a
hull occurs twice, so does every string in it. Only around the ends of repeated
passages do runs share an anchor but not a hull; a suffix array of those hulls
tells which of their strings are repeated.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktally.llm.arrays import BYTE_VALUES, SubstringHashes, mix, row_blocks, utf8
from clicktally.llm.storage import split_by_ids, stored
from clicktally.llm.suffix_order import suffix_order

LENGTH = 400
ANCHOR_BYTES = 100
#: Hulls with one anchor that one task puts into a suffix array, of some hundred MB at most while it is built. The strings
#: of a more frequent anchor are dealt out and compared by their hashes.
GROUP_HULLS = 1000
#: Size of the table in which a task counts substrings.
COUNTED_HASHES = 1 << 22
#: In a suffix array's text bytes stand two higher, above the marks between stretches. UTF-8 has no bytes that this takes past 255.
TEXT_VALUES = np.roll(BYTE_VALUES, 2)

RUNS = "anchor long, hull long, doc_id long, first int, last int"
REPEATED = "hull long, first int, last int"
REPORT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each run of ``width`` values."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, ~np.uint64(0))
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def anchored_runs(data: np.ndarray, starts: np.ndarray, length: int = LENGTH, anchor: int = ANCHOR_BYTES) -> tuple[np.ndarray, ...]:
    """The runs of strings of ``length`` bytes with one anchor: hash of the anchor, hash of the hull, row, first and last start in the row."""
    if len(data) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    hashes, at = SubstringHashes(data), np.arange(len(data) - anchor + 1)
    grams = hashes(at, at + anchor)
    # The low bits hold the place, so that the first of equal substrings is taken and can be found.
    low = (np.uint64(1) << np.uint64(max(1 << 22, len(data)).bit_length())) - np.uint64(1)
    chosen = (sliding_minimum((grams & ~low) | at.astype(np.uint64), length - anchor + 1) & low).astype(np.int64)
    row = np.repeat(np.arange(len(starts) - 1), np.diff(starts))[: len(chosen)]
    whole = np.arange(len(chosen)) + length <= starts[row + 1]
    first = np.concatenate([[0], np.flatnonzero((chosen[1:] != chosen[:-1]) | (row[1:] != row[:-1]) | (whole[1:] != whole[:-1])) + 1])
    last = np.append(first[1:], len(chosen)) - 1
    first, last = first[whole[first]], last[whole[first]]
    begin = starts[row[first]]
    return grams[chosen[first]].view(np.int64), hashes(first, last + length).view(np.int64), row[first], first - begin, last - begin


def _find_runs(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            data, starts = utf8(batch.column(1))
            for a, b in row_blocks(starts):
                anchors, hulls, rows, first, last = anchored_runs(data[starts[a] : starts[b]], starts[a : b + 1] - starts[a], length, length // 4)
                columns = [anchors, hulls, ids[a:b][rows], first.astype(np.int32), last.astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor", "hull", "doc_id", "first", "last"])

    return run


def _cut_hulls(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, runs in zip(batch.column(0), batch.column(1), strict=True):
                data = text.as_py().encode()
                rows += [(r["anchor"], r["part"], r["hull"], r["single"], data[r["first"] : r["last"] + length]) for r in runs.as_py()]
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            types = [pa.int64(), pa.int32(), pa.int64(), pa.bool_(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["anchor", "part", "hull", "single", "bytes"])

    return run


def _strings(batch: pa.RecordBatch, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each string in the hulls of a batch, with its hull's row and its place in it."""
    held = batch.column("bytes").to_pylist()
    sizes = np.fromiter(map(len, held), np.int64, len(held))
    counts, begins = sizes - length + 1, np.cumsum(sizes) - sizes
    row = np.repeat(np.arange(len(held)), counts)
    place = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = begins[row] + place
    return SubstringHashes(np.frombuffer(b"".join(held), np.uint8))(at, at + length), row, place


def _ranges(hulls: np.ndarray, row: np.ndarray, place: np.ndarray) -> pa.RecordBatch:
    """Neighbouring places of a row as ranges."""
    opens = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (place[1:] != place[:-1] + 1)])) if len(row) else np.zeros(0, np.int64)
    closes = np.append(opens[1:], len(row))[: len(opens)] - 1
    columns = [hulls[row[opens]], place[opens].astype(np.int32), place[closes].astype(np.int32)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["hull", "first", "last"])


def _shared_stretches(data: np.ndarray, sizes: np.ndarray, anchors: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Stretches of hulls that may hold repeated strings: the row, first byte and end in ``data`` of each.

    In a repeated string every substring of half its length is repeated too.
    Those are counted in a table of hashes, where a clash only adds a stretch.
    """
    half = length // 2
    counts, begins = sizes - half + 1, np.cumsum(sizes) - sizes
    row = np.repeat(np.arange(len(sizes)), counts)
    at = np.arange(len(row)) + np.repeat(begins - np.cumsum(counts) + counts, counts)
    slots = (mix(SubstringHashes(data)(at, at + half) ^ anchors.view(np.uint64)[row]) & np.uint64(COUNTED_HASHES - 1)).astype(np.int64)
    often = np.flatnonzero(np.bincount(slots, minlength=COUNTED_HASHES)[slots] > 1)
    row, at = row[often], at[often]
    opens = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (at[1:] != at[:-1] + 1)])) if len(row) else often
    closes = np.append(opens[1:], len(row))[: len(opens)] - 1
    first, end = at[opens], at[closes] + half
    long = end - first >= length
    return row[opens][long], first[long], end[long]


def repeated_in(data: np.ndarray, first: np.ndarray, end: np.ndarray, length: int) -> np.ndarray:
    """Where in ``data`` a string of ``length`` bytes starts that occurs more than once in the given stretches.

    The suffix array of the stretches puts equal strings side by side.
    """
    text = np.concatenate([np.append(data[a:b].astype(np.int64) + 2, 1) for a, b in zip(first, end, strict=True)] + [[0]])
    origin = np.concatenate([np.arange(a, b + 1) for a, b in zip(first, end, strict=True)] + [[0]])
    whole = np.concatenate([np.arange(b - a + 1) <= b - a - length for a, b in zip(first, end, strict=True)] + [[False]])
    order = np.array(suffix_order(text.tolist()))
    order = order[whole[order]]
    strings = SubstringHashes(text.astype(np.uint8), TEXT_VALUES)(order, order + length)
    same = strings[1:] == strings[:-1]
    return origin[order[np.append(same, False) | np.append(False, same)]]


def _repeated_in_groups(length: int):
    """Among hulls sorted by anchor: where the strings of single hulls occur in another one. An anchor's hulls are compared together."""

    def compare(table: pa.Table) -> pa.RecordBatch:
        batch = table.combine_chunks().to_batches()[0]
        held, anchors = batch.column("bytes").to_pylist(), batch.column("anchor").to_numpy()
        sizes = np.fromiter(map(len, held), np.int64, len(held))
        data = np.frombuffer(b"".join(held), np.uint8)
        row, first, end = _shared_stretches(data, sizes, anchors, length)
        groups = np.flatnonzero(np.concatenate([[True], anchors[row[1:]] != anchors[row[:-1]]])) if len(row) else row
        found = [repeated_in(data, first[a:b], end[a:b], length) for a, b in zip(groups, np.append(groups[1:], len(row))[: len(groups)], strict=True)]
        at = np.sort(np.concatenate([np.zeros(0, np.int64), *found]))
        begins = np.cumsum(sizes) - sizes
        row = np.searchsorted(begins, at, side="right") - 1
        single = batch.column("single").to_numpy(zero_copy_only=False)[row]
        return _ranges(batch.column("hull").to_numpy(), row[single], (at - begins[row])[single])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if waiting is None else pa.concat_tables([waiting, table])
            anchors = table["anchor"].to_numpy()
            cut = int(np.searchsorted(anchors, anchors[-1])) if len(anchors) else 0
            for at in range(0, cut, 5000):  # whole groups, some thousand hulls at a time
                a, b = (int(np.searchsorted(anchors, anchors[min(x, len(anchors) - 1)])) if x < cut else cut for x in (at, at + 5000))
                if a < b:
                    yield compare(table.slice(a, b - a))
            waiting = table.slice(cut)
        if waiting is not None and len(waiting):
            yield compare(waiting)

    return run


def _hash_strings(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                some = batch.slice(at, 1000)
                hashes, row, place = _strings(some, length)
                columns = [hashes.view(np.int64), some.column("hull").to_numpy()[row], place.astype(np.int32), some.column("single").to_numpy(zero_copy_only=False)[row]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["string", "hull", "first", "single"])

    return run


def repeated_starts(docs: DataFrame, length: int = LENGTH, group_hulls: int = GROUP_HULLS) -> DataFrame:
    """Ranges of places where a string of ``length`` bytes starts that also starts elsewhere: ``doc_id``, ``first``, ``last``.

    ``docs`` has ``doc_id`` and ``text``, without null ids.
    """
    runs = stored(docs.mapInArrow(_find_runs(length), RUNS), "runs")
    hulls = runs.groupBy("anchor", "hull").agg(F.count("*").alias("times"), F.min(F.struct("doc_id", "first", "last")).alias("sample"))
    hulls = stored(hulls, "hulls")
    mixed = hulls.groupBy("anchor").agg(F.count("*").alias("hulls"), F.min("times").alias("fewest")).filter("hulls > 1 and fewest = 1")

    # One sample of every hull whose anchor also has other hulls, cut from its document.
    samples = hulls.join(mixed.select("anchor", "hulls"), "anchor").select(
        "sample.doc_id", F.struct("anchor", F.when(F.col("hulls") > group_hulls, 1).otherwise(0).alias("part"), "hull", (F.col("times") == 1).alias("single"), "sample.first", "sample.last").alias("run")
    )
    samples = stored(samples.groupBy("doc_id").agg(F.collect_list("run").alias("runs")), "hull-samples")
    listed, _ = split_by_ids(docs, samples)
    cut = listed.dropDuplicates(["doc_id", "text"]).join(samples.hint("shuffle_hash"), "doc_id").select("text", "runs")
    cut = stored(cut.mapInArrow(_cut_hulls(length), "anchor long, part int, hull long, single boolean, bytes binary"), "hull-bytes")
    grouped = cut.filter("part = 0").drop("part").repartition("anchor").sortWithinPartitions("anchor")
    partly = grouped.mapInArrow(_repeated_in_groups(length), REPEATED)
    strings = cut.filter("part = 1").mapInArrow(_hash_strings(length), "string long, hull long, first int, single boolean")
    twice = strings.groupBy("string").agg(F.count("*").alias("times")).filter("times > 1").select("string")
    partly = partly.unionByName(strings.filter("single").join(twice, "string").select("hull", "first", F.col("first").alias("last")))

    everywhere = hulls.filter("times > 1").select("hull", F.lit(None).cast("int").alias("from"), F.lit(None).cast("int").alias("to"))
    found = everywhere.unionByName(partly.select("hull", F.col("first").alias("from"), F.col("last").alias("to")))
    found = runs.select("doc_id", "hull", "first", "last").join(found, "hull")
    return found.select("doc_id", (F.col("first") + F.coalesce("from", F.lit(0))).alias("first"), F.coalesce(F.col("first") + F.col("to"), "last").alias("last"))


def without_ranges(data: bytes, firsts: np.ndarray, lasts: np.ndarray, length: int) -> tuple[bytes, int]:
    """The bytes outside all strings that start in the ranges, and the number of separate passages that go."""
    order = np.argsort(firsts, kind="stable")
    begins, ends = firsts[order], np.maximum.accumulate(lasts[order] + length)
    opens = np.concatenate([[True], begins[1:] > ends[:-1]])
    begins, ends = begins[opens], np.append(ends[:-1][opens[1:]], ends[-1])
    kept = [data[a:b] for a, b in zip([0, *ends], [*begins, len(data)], strict=True)]
    return b"".join(kept), len(begins)


def _remove(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, ranges in zip(*(batch.column(i) for i in range(3)), strict=True):
                data, spans = (text.as_py() or "").encode(), 0
                kept = data
                if ranges.is_valid and len(ranges):
                    kept, spans = without_ranges(data, *(ranges.values.field(i).to_numpy().astype(np.int64) for i in range(2)), length)
                rows.append((doc_id.as_py(), len(data), len(data) - len(kept), spans, hashlib.sha256(kept).hexdigest()))
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            types = [pa.int64()] * 4 + [pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=[f.split()[0] for f in REPORT.split(", ")])

    return run


def repeated_text_report(docs: DataFrame, length: int = LENGTH, group_hulls: int = GROUP_HULLS) -> DataFrame:
    """Remove every byte that a repeated string of ``length`` bytes covers.

    Returns ``doc_id``, ``n_bytes`` before, ``n_removed``, ``n_spans`` and the
    SHA-256 of the bytes that stay. Strings are judged on the input, may overlap
    and may repeat within one document, but never cross documents, so repeated
    rows of at least ``length`` bytes lose everything. Null texts count as
    empty, rows with a null ``doc_id`` are left out, and other columns are
    ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text").filter("doc_id is not null")
    ranges = repeated_starts(texts, length, group_hulls).groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))
    ranges = stored(ranges, "repeated-ranges")
    listed, others = split_by_ids(texts, ranges)
    joined = listed.join(ranges.hint("shuffle_hash"), "doc_id", "left")
    others = others.withColumn("ranges", F.lit(None).cast(ranges.schema["ranges"].dataType))
    return joined.unionByName(others).mapInArrow(_remove(length), REPORT)
