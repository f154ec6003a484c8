"""Web archives in the WARC format, with a two-level index of captures.

Pages become records of gzipped WARC files, each record a gzip member of its
own. The index lists captures by URL with the host reversed, so pages of a site
and its subdomains stand together. It is sorted across files and compressed in
blocks; a sparse directory has the first key of each block. A lookup bisects
the first keys of the files, then a file's directory, reads one block, and from
it the place of the record: two short range reads whatever the archive's size.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktally.llm.storage import stored
from clicktally.session import run_folder

BLOCK_CAPTURES = 1000
FILE_BYTES = 1 << 30
#: Bytes of records that a task reads back.
TASK_BYTES = 16 << 20
CAPTURED_AT = "1970-01-01T00:00:00Z"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CAPTURES = "url_key string, page_id long, file string, start long, size long"
RECORDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def url_key(url: str | None) -> str:
    """A URL with its host reversed and in lower case: ``https://News.Example.org:8080/a?b`` is ``org,example,news:8080)/a?b``."""
    rest = (url or "").partition("://")[2] or (url or "")
    end = min((i for i in map(rest.find, "/?#") if i >= 0), default=len(rest))
    host, colon, port = rest[:end].rpartition("@")[2].lower().partition(":")
    return ",".join(reversed(host.split("."))) + colon + port + ")" + (rest[end:] or "/")


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One gzipped record: a response, or a revisit that keeps the headers of a response and refers to its record."""
    http = HTTP_HEAD.format(len(payload)).encode()
    kind = [("WARC-Type", "response")] if refers_to is None else [("WARC-Type", "revisit"), ("WARC-Profile", SAME_PAYLOAD), ("WARC-Refers-To", f"<urn:page:{refers_to}>")]
    block = http + payload if refers_to is None else http
    headers = [
        *kind,
        ("WARC-Record-ID", f"<urn:page:{page_id}>"),
        ("WARC-Date", CAPTURED_AT),
        ("WARC-Target-URI", f"urn:page:{page_id}" if url is None else quote(url, safe="".join(map(chr, range(33, 127))))),
        ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"),
        ("Content-Type", "application/http;msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in headers) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", compresslevel=6, mtime=0)


def read_record(data: bytes) -> tuple:
    """A record's page, URL, payload size and digest, type, page referred to, and payload (null for revisits)."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.decode().rpartition("Content-Length: ")[2])
    digest, refers_to = headers["WARC-Payload-Digest"].removeprefix("sha1:"), headers.get("WARC-Refers-To")
    page_id = int(headers["WARC-Record-ID"].strip("<>").rpartition(":")[2])
    if refers_to is None and (len(payload), payload_digest(payload)) != (size, digest):
        raise ValueError(f"the record of page {page_id} is damaged")
    reference = None if refers_to is None else int(refers_to.strip("<>").rpartition(":")[2])
    return page_id, headers["WARC-Target-URI"], size, digest, headers["WARC-Type"], reference, payload if refers_to is None else None


class _Output:
    """A new file in a shared folder. A task that is run again writes another; only files that the index names count."""

    def __init__(self, folder: str, ending: str):
        self.path = f"{folder}/{uuid.uuid4().hex}{ending}"
        system, path = fs.FileSystem.from_uri(folder)
        system.create_dir(path, recursive=True)
        self.stream, self.size = system.open_output_stream(f"{path}/{self.path.rpartition('/')[2]}", compression=None), 0

    def write(self, data: bytes) -> tuple[str, int, int]:
        """The file, and the start and size of what was written."""
        self.stream.write(data)
        self.size += len(data)
        return self.path, self.size - len(data), len(data)

    def close(self) -> None:
        self.stream.close()


@lru_cache(maxsize=64)
def _opened(path: str) -> pa.NativeFile:
    folder, _, name = path.rpartition("/")
    system, inner = fs.FileSystem.from_uri(folder)
    return system.open_input_file(f"{inner}/{name}")


def _range(path: str, start: int, size: int) -> bytes:
    return _opened(path).read_at(size, start)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    types = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary(), "int": pa.int32()}
    fields = [field.split() for field in schema.split(", ")]
    columns = list(zip(*rows, strict=True)) or [[]] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, types[kind]) for c, (_, kind) in zip(columns, fields, strict=True)], names=[name for name, _ in fields])


def write_records(pages: DataFrame, folder: str, revisit_bytes: int = 0) -> DataFrame:
    """Write a record per page and return where each is: ``url_key``, ``page_id``, ``file``, ``start``, ``size``.

    ``pages`` has ``page_id``, ``url`` and ``html``, a null ``html`` being
    empty. Of pages with equal payloads of at least ``revisit_bytes`` the one
    with the largest ``page_id`` is stored and the others refer to it.
    """
    digest = F.sha1(F.coalesce("html", F.lit("")).cast("binary"))
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"), digest.alias("digest"))
    large = pages.filter(F.coalesce(F.octet_length("html"), F.lit(0)) >= revisit_bytes)
    repeated = large.groupBy("digest").agg(F.max("page_id").alias("stored_as"), F.count("*").alias("copies")).filter("copies > 1").select(F.col("digest").alias("same"), "stored_as")
    referred = pages.join(repeated.hint("shuffle_hash"), F.col("digest") == F.col("same"), "left")
    referred = referred.select("page_id", "url", "html", F.when(F.col("stored_as") != F.col("page_id"), F.col("stored_as")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output = None
        for batch in batches:
            rows = []
            for page_id, url, html, refers_to in zip(*(batch.column(i) for i in range(4)), strict=True):
                output = output or _Output(folder, ".warc.gz")
                page_id, url = page_id.as_py(), url.as_py()
                record = warc_record(page_id, url, (html.as_py() or "").encode(), refers_to.as_py())
                rows.append((url_key(url), page_id, *output.write(record)))
                if output.size >= FILE_BYTES:
                    output = output.close()
            yield _batch(rows, CAPTURES)
        if output:
            output.close()

    return stored(referred.mapInArrow(write, CAPTURES), "captures")


@dataclass(frozen=True)
class CaptureIndex:
    """The first capture and the directory of each index file, in order. There is one entry per file, whatever the files hold."""

    files: tuple[tuple[str, int, str, int, int], ...]
    record_bytes: int

    @staticmethod
    @lru_cache(maxsize=16)
    def directory(path: str, start: int, size: int) -> list[tuple[tuple[str, int], int, int]]:
        """The first capture, start and size of each block of a file."""
        return [((key, page_id), at, length) for key, page_id, at, length in json.loads(gzip.decompress(_range(path, start, size)))]

    @staticmethod
    @lru_cache(maxsize=16)
    def block(path: str, start: int, size: int) -> dict[tuple[str, int], tuple[str, int, int]]:
        """The places of the captures in a block."""
        rows = (json.loads(line) for line in gzip.decompress(_range(path, start, size)).splitlines())
        return {(key, page_id): (file, at, length) for key, page_id, file, at, length in rows}

    def find(self, key: str, page_id: int) -> tuple[str, int, int] | None:
        """Where a capture's record is."""
        wanted = key.encode("utf-8", "surrogatepass"), page_id
        at = bisect_right(self.files, wanted, key=lambda f: (f[0].encode("utf-8", "surrogatepass"), f[1])) - 1
        if at < 0:
            return None
        _, _, path, start, size = self.files[at]
        blocks = self.directory(path, start, size)
        at = bisect_right(blocks, wanted, key=lambda b: (b[0][0].encode("utf-8", "surrogatepass"), b[0][1])) - 1
        return self.block(path, *blocks[at][1:]).get((key, page_id))


def build_index(captures: DataFrame, folder: str, block_captures: int = BLOCK_CAPTURES) -> CaptureIndex:
    """Sort captures by URL key and page into index files of compressed blocks, each file ending with its directory."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output, lines, blocks = None, [], []

        def flush() -> None:
            data = gzip.compress("\n".join(map(json.dumps, lines)).encode(), mtime=0)
            blocks.append([*lines[0][:2], *output.write(data)[1:]])
            lines.clear()

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                output = output or _Output(folder, ".cdx.gz")
                lines.append(row)
                if len(lines) == block_captures:
                    flush()
        if lines:
            flush()
        if output:
            place = output.write(gzip.compress(json.dumps(blocks).encode(), mtime=0))
            output.close()
            yield _batch([(*blocks[0][:2], *place)], CAPTURES)

    order = ["url_key", "page_id"]
    ranges = captures.repartitionByRange(*order).sortWithinPartitions(*order)
    files = stored(ranges.mapInArrow(write, CAPTURES), "index-files")
    return CaptureIndex(tuple(map(tuple, files.orderBy(*order).collect())), captures.agg(F.sum("size")).first()[0] or 0)


def read_captures(wanted: DataFrame, index: CaptureIndex) -> DataFrame:
    """The records of the captures in ``wanted`` (``url``, ``page_id``), found through the index; those it lacks are left out.

    Requests are sorted like the index, so a task reads each block once. They
    are small beside the records that they stand for, so the size of the
    archive sets the number of tasks.
    """
    shared = SparkSession.getActiveSession().sparkContext.broadcast(index)
    key = F.pandas_udf(lambda urls: urls.map(url_key), "string")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, pages = (c.to_pylist() for c in batch.columns)
            for at in range(0, len(keys), 500):
                places = (shared.value.find(k, p) for k, p in zip(keys[at : at + 500], pages[at : at + 500], strict=True))
                yield _batch([read_record(_range(*place)) for place in places if place], RECORDS)

    order = ["url_key", "page_id"]
    requests = wanted.select(key(F.coalesce("url", F.lit(""))).alias("url_key"), F.col("page_id").cast("long"))
    tasks = 1 + index.record_bytes // TASK_BYTES
    return requests.repartitionByRange(tasks, *order).sortWithinPartitions(*order).mapInArrow(read, RECORDS)


def archive_report(pages: DataFrame, revisit_bytes: int = 0) -> DataFrame:
    """Archive all pages, read every capture back through the index, and describe its record.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``
    and ``refers_to``. Pages with a null ``page_id`` are left out; null URLs
    stand for no address, null pages for empty ones; repeated rows are read back
    as often as they occur; other columns are ignored.
    """
    pages = pages.select("page_id", "url", "html").filter("page_id is not null")
    folder = run_folder(SparkSession.getActiveSession(), "web-archive")
    folder = folder if "://" in folder or not folder.startswith("file:") else f"file://{folder.removeprefix('file:')}"
    index = build_index(write_records(pages, folder, revisit_bytes), folder)
    return read_captures(pages, index).drop("url", "payload")
