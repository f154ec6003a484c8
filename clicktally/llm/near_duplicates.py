"""Near-duplicate documents by MinHash, odd sketches and exact confirmation.

Each document's set of word shingles gives a row of MinHash samples. Bands of
samples propose candidates. An odd sketch folds the samples into a bitmap of
parities; the bits in which two bitmaps differ tell how many samples differ,
precisely so for similar sets, which settles candidates without their texts.
What remains similar is confirmed on the full sets of shingles.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktally.llm.arrays import combine, mix, row_blocks, utf8, word_hashes
from clicktally.llm.graph import components, link_within_groups
from clicktally.llm.storage import stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
SAMPLES, BAND_SAMPLES = 128, 4
SKETCH_BITS = 512
#: Candidates go on if their sketches allow a similarity that is lower than asked for by this much, over five standard errors.
MARGIN = 0.2
#: A task compares about so many documents at a time, fewer if they have more bytes than this on average.
GROUP_LIMIT, ORDINARY_BYTES = 2048, 1 << 14
FACTORS = np.random.default_rng(7).integers(1, 1 << 63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

SIGNATURES = "doc_id long, n_shingles long, set_key binary, sketch binary, bands array<long>"


def shingles(data: np.ndarray, starts: np.ndarray, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words of each row, and where each row's begin (one more than rows).

    A row with fewer words has them all as one shingle, a row without words none.
    """
    words, first = word_hashes(data, starts)
    counts = np.diff(first)
    hashes, valid = np.zeros(len(words), np.uint64), np.ones(len(words), bool)
    full = combine(words, width)
    hashes[: len(full)] = full
    for back in range(1, width):
        valid[first[1:][counts >= back] - back] = False
    for row in np.flatnonzero((counts > 0) & (counts < width)):
        hashes[first[row]], valid[first[row]] = combine(words[first[row] : first[row + 1]], int(counts[row]))[0] + np.uint64(counts[row]), True
    return hashes[valid], np.concatenate([[0], np.cumsum(np.where(counts < width, counts > 0, counts - width + 1))])


def odd_sketches(samples: np.ndarray, bits: int = SKETCH_BITS) -> np.ndarray:
    """Fold each row of samples into a bitmap where a bit is set if an odd number of samples falls on it."""
    rows, count = samples.shape
    places = mix(samples + np.arange(count, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(bits)
    flips = np.bincount((places.astype(np.int64) + np.arange(rows)[:, None] * bits).ravel(), minlength=rows * bits)
    return np.packbits((flips & 1).astype(np.uint8).reshape(rows, bits), axis=1)


def most_differing_bits(similarity: float) -> int:
    """The differing bits to expect of two odd sketches at ``similarity``."""
    return round(SKETCH_BITS / 2 * (1 - math.exp(-4 * SAMPLES * (1 - similarity) / SKETCH_BITS)))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    bands = SAMPLES // BAND_SAMPLES
    for batch in batches:
        data, offsets = utf8(batch.column(1))
        for a, b in row_blocks(offsets):
            hashes, first = shingles(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
            some = np.flatnonzero(np.diff(first))
            samples = np.zeros((len(some), SAMPLES), np.uint64)
            sizes, keys = np.zeros(b - a, np.int64), [None] * (b - a)
            for i, factor in enumerate(FACTORS if len(some) else ()):
                samples[:, i] = np.minimum.reduceat(hashes * factor, first[some])
            for row in some:
                distinct = np.unique(hashes[first[row] : first[row + 1]])
                sizes[row], keys[row] = len(distinct), hashlib.blake2b(distinct.tobytes(), digest_size=16).digest()
            banded = np.stack([combine(samples[:, i * BAND_SAMPLES : (i + 1) * BAND_SAMPLES].ravel(), BAND_SAMPLES)[::BAND_SAMPLES] + np.uint64(i) for i in range(bands)], axis=1) if len(some) else samples[:, :bands]
            sketches, lists = [None] * (b - a), [None] * (b - a)
            for row, sketch, keys_of_row in zip(some, odd_sketches(samples), mix(banded).view(np.int64), strict=True):
                sketches[row], lists[row] = sketch.tobytes(), keys_of_row
            columns = [pa.array(sizes), pa.array(keys, pa.binary()), pa.array(sketches, pa.binary()), pa.array(lists, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), *columns], names=["doc_id", "n_shingles", "set_key", "sketch", "bands"])


class Sketches:
    """Compares odd sketches by the number of differing bits."""

    def __init__(self, table: pa.Table, most: int):
        self.sketches, self.most = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint64).reshape(len(table), -1), most

    def compare(self, one: int, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        differing = np.bitwise_count(self.sketches[others] ^ self.sketches[one]).sum(axis=1, dtype=np.int64)
        return differing <= self.most, differing


class ShingleSets:
    """Compares full sets of shingles by their Jaccard distance."""

    def __init__(self, table: pa.Table, percent: int):
        data, starts = utf8(table["text"].combine_chunks() if isinstance(table["text"], pa.ChunkedArray) else table["text"])
        hashes, first = shingles(data, starts)
        self.sets, self.percent = [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)], percent
        values, numbers = np.unique(np.concatenate(self.sets), return_inverse=True)
        self.sizes = np.fromiter(map(len, self.sets), np.int64, len(self.sets))
        self.sets = np.split(numbers, np.cumsum(self.sizes)[:-1])
        self.marks = np.zeros(len(values), bool)

    def compare(self, one: int, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        self.marks[self.sets[one]] = True
        sizes = self.sizes[others]
        found = self.marks[np.concatenate([self.sets[i] for i in others])]
        common = np.add.reduceat(found, np.cumsum(sizes) - sizes, dtype=np.int64)
        self.marks[self.sets[one]] = False
        union = sizes + self.sizes[one] - common
        return 100 * common >= self.percent * union, 1 - common / union


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, group_limit: int = GROUP_LIMIT) -> DataFrame:
    """Groups of near-duplicates: ``doc_id``, ``n_shingles``, ``component_id``, one row per document.

    Documents are linked if the Jaccard similarity of their sets of five-word
    shingles is at least ``similarity``, in whole percent; a component holds all
    that links reach and is named for its smallest ``doc_id``. A text with
    fewer than five words is one shingle; null texts and texts without words
    have no shingles and no links. Documents with equal sets are represented by
    one of them until the end, so many copies cost no more than a few. Rows
    with a null ``doc_id`` are left out, repeated rows are copies of each other,
    and other columns are ignored.

    Candidates share a band of samples. A pair at similarity ``s`` shares none with
    probability ``(1 - s**4) ** 32``, about 1 in 20 million at 0.8, and is then
    linked only through other documents.
    """
    percent = round(100 * similarity)
    texts = docs.select(F.col("doc_id").cast("long"), "text").filter("doc_id is not null")
    signatures = stored(texts.mapInArrow(_signatures, SIGNATURES), "signatures")
    sets = signatures.filter("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("first_id"))
    first = stored(sets, "distinct-sets")
    alone = signatures.join(first.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    buckets = alone.select(F.explode("bands").alias("group"), "doc_id")
    shared = buckets.groupBy("group").agg(F.count("*").alias("size")).filter("size > 1").select("group")
    candidates = stored(buckets.join(shared, "group"), "candidates").join(signatures.select("doc_id", "sketch", F.lit(1.0).alias("weight")).dropDuplicates(["doc_id"]), "doc_id")

    most = most_differing_bits(max(0.0, similarity - MARGIN))
    groups = components(link_within_groups(candidates, _comparing(Sketches, most), most, group_limit))
    members = groups.select("doc_id", F.col("component").alias("group")).unionByName(groups.select(F.col("component").alias("doc_id"), F.col("component").alias("group")).distinct())
    members = texts.join(members.hint("shuffle_hash"), "doc_id").withColumn("weight", F.greatest(F.lit(1.0), F.octet_length("text") / ORDINARY_BYTES))
    confirmed = components(link_within_groups(members, _comparing(ShingleSets, percent), 1 - similarity, group_limit))

    named = first.join(confirmed.withColumnRenamed("doc_id", "first_id"), "first_id", "left")
    named = named.select("set_key", F.coalesce("component", "first_id").alias("component_id"))
    return signatures.select("doc_id", "n_shingles", "set_key").join(named, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _comparing(kind: Callable, setting: int) -> Callable:
    return lambda table: kind(table, setting)


def near_duplicate_report(docs: DataFrame, similarity: float) -> DataFrame:
    """``near_duplicates``, and whether a document stays if each component keeps its first."""
    return near_duplicates(docs, similarity).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def without_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The documents that are first in their component. Rows with a null ``doc_id`` go, repeated rows stay together."""
    kept = near_duplicates(docs, similarity).filter("doc_id = component_id").select("doc_id").distinct()
    rows = docs.select(F.struct("*").alias("doc"))
    return rows.join(kept.hint("shuffle_hash"), F.col("doc.doc_id") == F.col("doc_id"), "left_semi").select("doc.*")
