"""Pack documents into training sequences, related documents together.

Terms are weighted by BM25 over all documents. Documents are dealt to shards of
a bounded number of tokens by the terms that weigh most in them, so that related
ones meet wherever they were stored, and each shard has an inverted index. A
sequence starts with the next unused document of its shard, its seed, and takes
the unused documents that match the seed best until its window is full. The last
one is cut there, and the rest of it is the seed of the next sequence. What is
left at the end of a shard goes into sequences as long as powers of two, so
nothing is padded.

A seed finds neighbours in its own shard only: documents that resemble each other
but differ in their leading terms may be dealt to different ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktally.llm.storage import stored
from clicktally.llm.vocabulary import LowerCaseEncoder, shared_table, vocabulary_file

WINDOW = 4096
END_OF_DOCUMENT = 2
SHARD_TOKENS = 1 << 20
#: Beyond so many shards, a partition holds several.
MOST_PARTITIONS = 50_000
#: BM25's usual saturation of repeated terms and weight of document length.
K1, B = 1.2, 0.75
#: Token ids have 16 bits. Documents with the same leading term are told apart by so many groups of second terms.
TOKENS, SECOND_GROUPS = 1 << 16, 32

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
PIECES_ARROW = pa.schema([(n, pa.binary() if n == "ids" else pa.int64()) for n in ("doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset")])


class TermWeights(NamedTuple):
    """What BM25 needs to know of all documents."""

    rarity: np.ndarray
    mean_length: float

    def of(self, tokens: np.ndarray, times: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Weights of ``tokens`` that occur so many ``times`` in documents of so many tokens."""
        return self.rarity[tokens] * times * (K1 + 1) / (times + K1 * (1 - B + B * lengths / self.mean_length))


class Dealer:
    """Deals documents to shards by their two leading terms.

    A leading term is found in enough documents to fill a shard: rarer ones would
    tie a few documents together and part them from all others. Groups of
    documents with the same leading terms stand in a row, which is cut into
    shards. Only a group that is larger than a shard is spread over several.
    """

    def __init__(self, weights: TermWeights, found_in: np.ndarray, shard_tokens: int):
        self.weights, self.shard_tokens = weights, shard_tokens
        self.leading = found_in * weights.mean_length >= shard_tokens
        self.sizes = self.starts = np.zeros(0, np.int64)

    def group(self, ids: np.ndarray) -> int:
        tokens, times = _terms(ids)
        weights = np.where(self.leading[tokens], self.weights.of(tokens, times, len(ids)), 0)
        first = int(weights.argmax())
        lead, weights[first] = int(tokens[first]), -1
        return lead * SECOND_GROUPS + int(tokens[weights.argmax()]) % SECOND_GROUPS

    def measure(self, sizes: np.ndarray) -> int:
        """Take the number of tokens of each group, and return the number of shards."""
        self.sizes, self.starts = sizes, np.cumsum(sizes) - sizes
        return max(1, -(-int(sizes.sum()) // self.shard_tokens))

    def shard(self, doc_id: int | None, ids: np.ndarray) -> int:
        group = self.group(ids)
        place, size = int(self.starts[group]), int(self.sizes[group])
        if size > self.shard_tokens:
            place += crc32(ids.tobytes(), crc32(str(doc_id).encode())) * size >> 32
        return place // self.shard_tokens


def _terms(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different tokens of a document and how often each occurs."""
    ids = np.sort(ids, kind="stable")
    begins = np.concatenate([[0], np.flatnonzero(ids[1:] != ids[:-1]) + 1])
    return ids[begins], np.diff(begins, append=len(ids))


class LexicalIndex:
    """A BM25 inverted index over token ids, with documents taken out once they are used."""

    def __init__(self, documents: list[np.ndarray], weights: TermWeights):
        lengths = np.fromiter(map(len, documents), np.int64, len(documents))
        # Sorting (token, document) pairs puts each token's postings together, with equal pairs as runs.
        pairs = np.concatenate(documents).astype(np.int64) * len(documents) + np.repeat(np.arange(len(documents)), lengths)
        pairs.sort()
        begins = np.concatenate([[0], np.flatnonzero(pairs[1:] != pairs[:-1]) + 1])
        times = np.diff(np.append(begins, len(pairs)))
        tokens, self.documents = np.divmod(pairs[begins], len(documents))
        self.first = np.searchsorted(tokens, np.arange(int(tokens[-1]) + 2))
        self.weights = weights.of(tokens, times, lengths[self.documents]).astype(np.float32)
        self.unused = np.ones(len(documents), dtype=bool)

    def neighbours(self, tokens: np.ndarray) -> np.ndarray:
        """Unused documents by BM25 score for ``tokens``, best first, ties in document order."""
        terms = np.unique(tokens)
        begins, lengths = self.first[terms], self.first[terms + 1] - self.first[terms]
        at = np.repeat(begins - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        scores = np.bincount(self.documents[at], self.weights[at], len(self.unused))
        left = np.flatnonzero(self.unused)
        return left[np.argsort(-scores[left], kind="stable")]


class Packer:
    """Fills windows with pieces of documents and hands out full ones as sequences."""

    def __init__(self, window: int, first_sequence: int):
        self.window, self.sequences = window, count(first_sequence)
        self.pieces: list[tuple[int, int, np.ndarray, int]] = []
        self.room = window
        self.rows: list[tuple] = []

    def _close(self) -> None:
        sequence, offset = next(self.sequences), 0
        for doc_id, start, ids, doc_tokens in self.pieces:
            self.rows.append((doc_id, start, len(ids), ids.astype("<u4").tobytes(), doc_tokens, sequence, offset))
            offset += len(ids)
        self.pieces, self.room = [], self.window

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        """Append a document, cut wherever a window is full."""
        start = 0
        while start < len(ids):
            piece = ids[start : start + self.room]
            self.pieces.append((doc_id, start, piece, len(ids)))
            self.room -= len(piece)
            start += len(piece)
            if not self.room:
                self._close()

    def finish(self) -> None:
        """Cut the last, partly filled window into sequences as long as powers of two."""
        left, self.pieces = self.pieces, []
        size = self.window - self.room
        while size:
            room = self.room = 1 << (size.bit_length() - 1)
            size -= room
            while room:
                doc_id, start, ids, doc_tokens = left.pop(0)
                self.pieces.append((doc_id, start, ids[:room], doc_tokens))
                if len(ids) > room:
                    left.insert(0, (doc_id, start + room, ids[room:], doc_tokens))
                room -= min(room, len(ids))
            self._close()

    def take_rows(self) -> pa.RecordBatch:
        rows, self.rows = self.rows, []
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), PIECES_ARROW.types, strict=True)] if rows else [pa.array([], t) for t in PIECES_ARROW.types], schema=PIECES_ARROW)


def pack_shard(packer: Packer, documents: list[tuple[int, np.ndarray]], weights: TermWeights) -> None:
    """Pack all documents of a shard: each seed is followed by its best unused neighbours until the window is full."""
    tokens = [ids for _, ids in documents]
    index = LexicalIndex(tokens, weights)
    for seed in range(len(documents)):
        if not index.unused[seed]:
            continue
        index.unused[seed] = False
        packer.add(*documents[seed])
        while packer.room < packer.window and len(found := index.neighbours(tokens[seed])):
            sizes = np.cumsum([len(tokens[i]) for i in found[: packer.room]])
            found = found[: int(np.searchsorted(sizes, packer.room)) + 1]
            index.unused[found] = False
            for i in found:
                packer.add(*documents[i])
            seed = found[-1]  # what the window cut off of it leads the next one


def _ids(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    return (np.frombuffer(ids.as_buffer(), "<u2") for ids in batch.column("ids"))


def _sums(encoded: DataFrame, add: Callable[[np.ndarray, np.ndarray], None], size: int) -> np.ndarray:
    """What ``add`` adds up in an array of ``size`` numbers over all documents; each task sends its sums only."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(size, np.int64)
        for batch in batches:
            for ids in _ids(batch):
                add(sums, ids)
        some = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(sums[some])], names=["place", "n"])

    found = encoded.select("ids").mapInArrow(tally, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    sums = np.zeros(size, np.int64)
    sums[found["place"].to_numpy()] = found["n"].to_numpy()
    return sums


def _weights(encoded: DataFrame) -> tuple[TermWeights, np.ndarray]:
    """Weights of all terms, and the number of documents that each is found in."""

    def add(sums: np.ndarray, ids: np.ndarray) -> None:
        sums[_terms(ids)[0]] += 1
        sums[TOKENS:] += 1, len(ids)

    sums = _sums(encoded, add, TOKENS + 2)
    found_in, documents, tokens = sums[:TOKENS], int(sums[TOKENS]), int(sums[TOKENS + 1])
    return TermWeights(np.log1p((documents - found_in + 0.5) / (found_in + 0.5)), tokens / max(1, documents)), found_in


def _dealer(encoded: DataFrame, shard_tokens: int) -> tuple[Dealer, int]:
    """A dealer that knows all documents, and the number of shards."""
    context = SparkSession.getActiveSession().sparkContext
    dealer = Dealer(*_weights(encoded), shard_tokens)
    shared = context.broadcast(dealer)

    def add(sums: np.ndarray, ids: np.ndarray) -> None:
        sums[shared.value.group(ids)] += len(ids)

    return dealer, dealer.measure(_sums(encoded, add, TOKENS * SECOND_GROUPS))


def pack_documents(docs: DataFrame, vocabulary: str = "word_bpe_49k.json", folder: str | None = None, window: int = WINDOW, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Pack all tokens of all documents into sequences of at most ``window`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (tokens of its document
    before it), ``length``, ``ids`` (little-endian unsigned 32-bit),
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence. Each document
    ends with an end mark, so a null or empty text is that mark alone. Repeated
    rows are packed as often as they occur, other columns are ignored, and an
    empty table gives an empty one. The order and partitions in which documents
    are stored make no difference. A task holds one shard at a time.
    """
    context = SparkSession.getActiveSession().sparkContext
    contents = context.broadcast(vocabulary_file(vocabulary, folder))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_table(LowerCaseEncoder, contents.value)
        for batch in batches:
            ids = [np.append(encoder.ids(text.as_py() or ""), np.uint16(END_OF_DOCUMENT)).astype("<u2").tobytes() for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    encoded = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids binary"), "token-ids")
    dealer, shards = _dealer(encoded, shard_tokens)
    shared = context.broadcast(dealer)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = [shared.value.shard(doc_id, ids) for doc_id, ids in zip(batch.column("doc_id").to_pylist(), _ids(batch), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), *batch.columns], names=["shard", "doc_id", "ids"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, packer = shared.value.weights, None
        shard, size, number = [], 0, None
        for batch in batches:
            for its_shard, doc_id, ids in zip(batch.column("shard").to_pylist(), batch.column("doc_id").to_pylist(), _ids(batch), strict=True):
                # Shards hold less than twice their size, unless the very same row occurs that often.
                if shard and (its_shard != number or size >= 2 * shard_tokens):
                    pack_shard(packer, shard, weights)
                    shard, size = [], 0
                    if its_shard != number:
                        packer.finish()
                    yield packer.take_rows()
                if its_shard != number:
                    number, packer = its_shard, Packer(window, its_shard << 32)
                shard.append((doc_id, ids))
                size += len(ids)
        if shard:
            pack_shard(packer, shard, weights)
            packer.finish()
            yield packer.take_rows()

    together = -(-shards // MOST_PARTITIONS)
    dealt = encoded.mapInArrow(deal, "shard int, doc_id long, ids binary")
    dealt = dealt.repartitionById(-(-shards // together), F.floor(F.col("shard") / together).cast("int"))
    return dealt.sortWithinPartitions("shard", "doc_id", "ids").mapInArrow(pack, PIECES)


def packed_pieces(docs: DataFrame, **settings: object) -> DataFrame:
    """The pieces of ``pack_documents`` with a checksum in place of their token ids."""
    pieces = pack_documents(docs, **settings)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
