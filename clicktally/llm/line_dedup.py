"""Drop lines that many documents share, keeping each in one document.

Line hashes are dealt out by range of (hash, document) and sorted within each
range, so equal lines meet in document order and a line found in very many
documents spreads over several tasks. Each task streams its rows, sees the
first occurrence of a line first, and settles all but a handful of rows at the
ends of its range; those are settled from one short summary for each range.
The outcome is a compressed bitmap of kept lines for each document that loses
any; texts move only when the bitmaps are applied.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktally.llm.storage import stored

BLANKS = b" \t\n\x0b\x0c\r"
MIN_CHARS = 20
MIN_DOCUMENTS = 3

KEYS = "h1 long, h2 long, doc_id long, n_lines int, lines array<int>"
KEYS_ARROW = pa.schema([("h1", pa.int64()), ("h2", pa.int64()), ("doc_id", pa.int64()), ("n_lines", pa.int32()), ("lines", pa.list_(pa.int32()))])
#: kind: drop (settled), open (settled by the summaries), run (a summary: documents of a run at the end of a range).
FOUND = KEYS + ", kind string, documents long"


def line_keys(text: str, min_chars: int = MIN_CHARS) -> tuple[int, dict[bytes, list[int]]]:
    """The number of lines, and where each distinct key of at least ``min_chars`` characters stands.

    A key is the line without white space at its ends and with A-Z in lower case.
    """
    lines = text.encode("utf-8", "surrogatepass").lower().split(b"\n")
    found: dict[bytes, list[int]] = {}
    for i, line in enumerate(lines):
        key = line.strip(BLANKS)
        if len(key) >= min_chars and (key.isascii() or len(key.decode("utf-8", "surrogatepass")) >= min_chars):
            found.setdefault(key, []).append(i)
    return len(lines), found


def _hash_lines(min_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, docs, counts, places = [], [], [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                n_lines, found = line_keys(text.as_py() or "", min_chars)
                digests += [xxhash.xxh3_128_digest(key) for key in found]
                docs += [doc_id] * len(found)
                counts += [n_lines] * len(found)
                places += found.values()
            hashes = np.frombuffer(b"".join(digests), dtype=np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[:, 0]), pa.array(hashes[:, 1]), *(pa.array(x, type=t) for x, t in ((docs, pa.int64()), (counts, pa.int32()), (places, pa.list_(pa.int32()))))],
                schema=KEYS_ARROW,
            )

    return run


def _settle(min_documents: int):
    """Stream one sorted range of (key, document) rows, where a key's largest document comes first."""

    def rows(table: pa.Table, kind: str) -> Iterator[pa.RecordBatch]:
        table = table.append_column("kind", pa.array([kind] * len(table), pa.string()))
        yield from table.append_column("documents", pa.nulls(len(table), pa.int64())).combine_chunks().to_batches()

    def summary(key: tuple[int, int], top: int, documents: int) -> pa.RecordBatch:
        values = [*key, top, None, None, "run", documents]
        return pa.RecordBatch.from_arrays([pa.array([v], type=t) for v, t in zip(values, [*KEYS_ARROW.types, pa.string(), pa.int64()], strict=True)], names=[*KEYS_ARROW.names, "kind", "documents"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, top, settled = None, 0, 0  # of the run that may go on: its key, largest document and rows settled so far
        waiting = KEYS_ARROW.empty_table()  # its rows while they are too few to settle
        opening = True  # no second run has begun: the first may have begun in the range before
        for batch in batches:
            table = pa.concat_tables([waiting, pa.Table.from_batches([batch]).cast(KEYS_ARROW)])
            if not len(batch):
                continue
            h1, h2, docs = (table[c].to_numpy() for c in ("h1", "h2", "doc_id"))
            begins = np.concatenate([[0], np.flatnonzero((h1[1:] != h1[:-1]) | (h2[1:] != h2[:-1])) + 1])
            if (h1[0], h2[0]) != key:
                if opening and key is not None:
                    yield summary(key, top, settled)
                    opening = False
                top, settled = int(docs[0]), 0
            lengths = np.diff(np.append(begins, len(h1)))
            totals = lengths.copy()
            totals[0] += settled
            rank = np.arange(len(h1)) - np.repeat(begins, lengths)
            rank[: lengths[0]] += settled
            run_of = np.repeat(np.arange(len(begins)), lengths)
            many, last, first = totals[run_of] >= min_documents, run_of == len(begins) - 1, (run_of == 0) & opening
            yield from rows(table.filter(many & (rank > 0)), "drop")
            yield from rows(table.filter(first & np.where(many, rank == 0, ~last)), "open")
            waiting = table.filter(last & ~many)
            if len(begins) > 1:
                if opening:
                    yield summary((int(h1[0]), int(h2[0])), top, int(totals[0]))
                    opening = False
                top = int(docs[begins[-1]])
            key, settled = (int(h1[-1]), int(h2[-1])), int(totals[-1]) if many[-1] else 0
        if key is not None:
            yield from rows(waiting, "open")
            yield summary(key, top, settled or len(waiting))

    return run


def keep_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """The lines that documents keep: ``doc_id``, ``n_lines``, ``keep``, one row per document that loses lines.

    ``keep`` is a zlib-compressed bitmap, one bit per line, first line first.
    A line goes if its key has at least ``min_chars`` characters and stands in
    at least ``min_documents`` documents, except in the largest ``doc_id``
    that has it. Rows with a null ``doc_id`` are left alone. Rows that repeat
    a ``doc_id`` count as documents of their own and share what they lose.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text").filter("doc_id is not null and text is not null")
    keys = stored(texts.mapInArrow(_hash_lines(min_chars), KEYS), "line-keys")
    order = ["h1", "h2", F.col("doc_id").desc()]
    ranges = keys.repartitionByRange(*order).sortWithinPartitions(*order)
    found = stored(ranges.mapInArrow(_settle(min_documents), FOUND), "line-runs")
    # At most two summaries and a few open rows for each range.
    runs = found.filter("kind = 'run'").groupBy("h1", "h2").agg(F.sum("documents").alias("total"), F.max("doc_id").alias("top"))
    opened = found.filter("kind = 'open'").drop("documents").join(runs, ["h1", "h2"]).filter((F.col("total") >= min_documents) & (F.col("doc_id") != F.col("top")))
    dropped = found.filter("kind = 'drop'").select("doc_id", "n_lines", "lines").unionByName(opened.select("doc_id", "n_lines", "lines"))
    grouped = dropped.groupBy("doc_id").agg(F.max("n_lines").alias("n_lines"), F.flatten(F.collect_list("lines")).alias("lines"))
    return grouped.mapInArrow(_to_bitmaps, "doc_id long, n_lines int, keep binary")


def _to_bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bitmaps = []
        for n_lines, lines in zip(batch.column(1).to_pylist(), batch.column(2), strict=True):
            keep = np.ones(n_lines, dtype=np.uint8)
            keep[lines.values.to_numpy()] = 0
            bitmaps.append(zlib.compress(np.packbits(keep).tobytes()))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(bitmaps, pa.binary())], names=["doc_id", "n_lines", "keep"])


def kept_lines(text: str | None, keep: bytes | None) -> tuple[str, int, int]:
    """The text without the lines that ``keep`` leaves out, its lines before, and how many went."""
    text = text or ""
    if keep is None:
        return text, text.count("\n") + 1, 0
    lines = text.split("\n")
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), dtype=np.uint8), count=len(lines))
    return "\n".join([lines[i] for i in np.flatnonzero(bits)]), len(lines), len(lines) - int(bits.sum())


def with_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """The rows of ``docs`` as ``doc``, with ``keep``, null where every line stays. The texts are not sorted for it."""
    rows = docs.select(F.struct("*").alias("doc"))
    return rows.join(bitmaps.select("doc_id", "keep").hint("shuffle_hash"), F.col("doc.doc_id") == F.col("doc_id"), "left").select("doc", "keep")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [kept_lines(text.as_py(), keep.as_py()) for text, keep in zip(batch.column(1), batch.column(2), strict=True)]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array([n for _, n, _ in rows], pa.int64()),
                pa.array([n for _, _, n in rows], pa.int64()),
                pa.array([hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest() for text, _, _ in rows], pa.string()),
            ],
            names=["doc_id", "n_lines", "n_dropped", "kept_sha256"],
        )


def line_dedup_report(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``n_lines`` before, ``n_dropped``, and the SHA-256 of the text that stays.

    A null text counts as one empty line; an empty table gives an empty one.
    For repeated rows see ``keep_bitmaps``.
    """
    joined = with_bitmaps(docs.select(F.col("doc_id").cast("long"), "text"), keep_bitmaps(docs))
    return joined.select("doc.*", "keep").mapInArrow(_digest, "doc_id long, n_lines long, n_dropped long, kept_sha256 string")


def without_shared_lines(docs: DataFrame) -> DataFrame:
    """The documents with the texts that stay; a null text stays null, ``n_chars`` is the new length, other columns are kept."""
    keep = F.pandas_udf(lambda texts, bitmaps: texts.combine(bitmaps, lambda t, b: t if b is None else kept_lines(t, b)[0]), "string")
    out = with_bitmaps(docs, keep_bitmaps(docs))
    out = out.withColumn("text", F.when(F.col("keep").isNull(), F.col("doc.text")).otherwise(keep("doc.text", "keep")))
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        new["n_chars"] = F.when(F.col("keep").isNull(), F.col("doc.n_chars")).otherwise(length)
    return out.select(*(new.get(c, F.col("doc").getField(c)).alias(c) for c in docs.columns))
