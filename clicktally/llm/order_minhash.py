"""Document fingerprints that follow edit distance: order MinHash.

The substrings of a fixed length are numbered by occurrence, so repeats count.
Each of several hash functions picks the substrings with the smallest values,
and their hash in the order of the text is one element of the fingerprint.
Texts agree in an element if they share the substrings and their order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktally.llm.arrays import BASE, BLOCK_BYTES, SubstringHashes, mix, row_blocks, utf8
from clicktally.llm.storage import stored

LENGTH = 12
ELEMENTS = 32
#: Rows are taken in runs of so many bytes, whose hashes fit a processor's cache.
CACHED_BYTES = 1 << 16
FACTORS = np.random.default_rng(11).integers(1, 1 << 63, ELEMENTS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

REPORT = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def _substrings(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the occurrence-numbered substrings of each row, and where each row's begin. A shorter row is one substring."""
    sizes = np.diff(starts)
    counts = np.maximum(sizes - length + 1, 1)
    first = np.concatenate([[0], np.cumsum(counts)])
    row = np.repeat(np.arange(len(sizes)), counts)
    begins = starts[row] + np.arange(first[-1]) - first[row]
    hashes = SubstringHashes(data)(begins, np.minimum(begins + length, starts[row + 1]))
    salted = hashes ^ mix(row.astype(np.uint64) + np.uint64(1))
    order = np.argsort(salted, kind="stable")
    again = np.flatnonzero(salted[order[1:]] == salted[order[:-1]]) + 1
    if len(again):
        opens = np.ones(len(order), bool)
        opens[again] = False
        runs = np.flatnonzero(opens)
        occurrence = again - runs[np.searchsorted(runs, again, side="right") - 1]
        hashes[order[again]] = mix(hashes[order[again]] + occurrence.astype(np.uint64) * BASE)
    return hashes, first


def order_minhash(data: np.ndarray, starts: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Fingerprints of rows of UTF-8 bytes: (rows, elements) of 16 bits."""
    out = np.zeros((len(starts) - 1, ELEMENTS), np.uint16)
    for a, b in row_blocks(starts, CACHED_BYTES):
        hashes, first = _substrings(data[starts[a] : starts[b]], starts[a : b + 1] - starts[a], length)
        # The low bits of each value hold its place, so that the smallest value also tells where it stands.
        bits = np.uint64(max(2 * BLOCK_BYTES, len(hashes)).bit_length())
        places, low = np.arange(len(hashes), dtype=np.uint64), (np.uint64(1) << bits) - np.uint64(1)
        values = np.empty_like(hashes)
        for i, factor in enumerate(FACTORS):
            np.multiply(hashes, factor, out=values)
            values &= ~low
            values |= places
            one = (np.minimum.reduceat(values, first[:-1]) & low).astype(np.int64)
            values[one] = ~np.uint64(0)
            two = np.minimum.reduceat(values, first[:-1])
            two = np.where(np.diff(first) > 1, two & low, one.astype(np.uint64)).astype(np.int64)
            pair = mix(hashes[np.minimum(one, two)] * BASE + hashes[np.maximum(one, two)])
            out[a:b, i] = pair >> np.uint64(48)
    return out


def likeness(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Likeness of fingerprints, 0 to 1: the root of the share of equal elements, as each element stands for two substrings."""
    return np.sqrt((one == other).mean(axis=1))


def _with_end(text: str, following: str) -> str:
    """The text with its last quarter replaced by as much of the start of the following one."""
    quarter = len(text) // 4
    return text[: len(text) - quarter] + following[:quarter]


def _compare(ids: list[int], texts: list[str]) -> dict[str, pa.Array]:
    """The report's columns for all texts but the last, each with the one after it."""
    edited = [_with_end(a, b) for a, b in zip(texts[:-1], texts[1:], strict=True)]
    own, changed = (order_minhash(*utf8(pa.array(x, pa.large_string()))) for x in (texts, edited))
    values = [
        ids[: len(edited)],
        [len(text) for text in texts[:-1]],
        [hashlib.sha256(text.encode()).hexdigest() for text in edited],
        [x.astype(">u2").tobytes().hex() for x in own[:-1]],
        [x.astype(">u2").tobytes().hex() for x in changed],
        likeness(own[:-1], changed),
        likeness(own[:-1], own[1:]),
    ]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    return {name.split()[0]: pa.array(v, t) for name, v, t in zip(REPORT.split(", "), values, types, strict=True)}


def _stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the neighbours in a sorted range, and hand on its first and last text for the ranges beside it."""
    part, waiting = TaskContext.get().partitionId(), None

    def rows(columns: dict[str, pa.Array], end: str | None = None, text: str | None = None) -> pa.RecordBatch:
        count = len(columns["doc_id"])
        extra = {"part": pa.array([part] * count, pa.int32()), "end": pa.array([end] * count, pa.string()), "text": pa.array([text] * count, pa.string())}
        return pa.RecordBatch.from_pydict(columns | extra)

    def end_row(which: str, doc_id: int, text: str) -> pa.RecordBatch:
        empty = {name: pa.nulls(1, x.type) for name, x in _compare([], [""]).items()}
        return rows(empty | {"doc_id": pa.array([doc_id], pa.int64())}, which, text)

    for batch in batches:
        if not batch.num_rows:
            continue
        ids, texts = batch.column(0).to_pylist(), batch.column(1).fill_null("").to_pylist()
        if waiting is None:
            yield end_row("first", ids[0], texts[0])
        else:
            ids, texts = [waiting[0], *ids], [waiting[1], *texts]
        waiting = ids[-1], texts[-1]
        for a in range(0, len(texts) - 1, 1000):
            yield rows(_compare(ids[a : a + 1001], texts[a : a + 1001]))
    if waiting is not None:
        yield end_row("last", *waiting)


def fingerprint_report(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited form, and how near both and the next text are.

    The edited form has the last quarter of the text replaced by the start of
    the next document, in order of ``doc_id`` and round from the last to the
    first. Null texts count as empty; an empty text is one empty substring.
    Rows that repeat a ``doc_id`` follow each other in order of their text, null
    ids come first, other columns are ignored, and an empty table gives an
    empty one.
    """
    spark = SparkSession.getActiveSession()
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    ranges = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    found = stored(ranges.mapInArrow(_stream, f"{REPORT}, part int, end string, text string"), "fingerprints")

    # Each range's last text meets the first text of the next range that has any: one row for each range.
    parts = sorted(row.part for row in found.filter("end = 'first'").select("part").collect())
    following = spark.createDataFrame(list(zip(parts, parts[1:] + parts[:1], strict=True)), "part int, next_part int")
    firsts = found.filter("end = 'first'").select(F.col("part").alias("next_part"), F.col("text").alias("next_text"))
    lasts = found.filter("end = 'last'").select("doc_id", "text", "part").join(following, "part").join(firsts, "next_part")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, next_text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                yield pa.RecordBatch.from_pydict(_compare([doc_id], [text, next_text]))

    between = lasts.select("doc_id", "text", "next_text").mapInArrow(compare, REPORT)
    return found.filter("end is null").drop("part", "end", "text").unionByName(between)
