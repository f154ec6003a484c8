"""Find secrets in texts: known forms by pattern, others by how evenly their characters are spread.

Long runs of one character class are candidates. A window slides over each,
keeping the count of every character in it, so that each step updates the
window's Shannon entropy from the two counts that change. Stretches where the
entropy is high are reported, unless the candidate fits a form on the allow
list, such as numbers, paths and identifiers that aren't secret.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from math import log2

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Known forms: the pattern, the group that has to be long enough, and its least length.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
WINDOW = 24
#: Character classes, and the bits a character from which a window counts as random.
#: Windows of random characters have about 3.4 (hexadecimal) and 4.2 bits (base 64), those of words and names under 3.8.
CLASSES = {
    "random_hex": (re.compile(r"(?<![0-9A-Fa-f])[0-9A-Fa-f]{%d,}" % WINDOW), 3.0),
    "random_base64": (re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{%d,}" % WINDOW), 4.0),
}
KINDS = (*PATTERNS, *CLASSES)
#: Candidates that fit one of these as a whole are no secrets.
ALLOWED = (
    r"[0-9]+",  # numbers
    r"(?:[A-Za-z]?[a-z]+|[A-Z]+|[0-9]{1,8})(?:[/_+-]+(?:[A-Za-z]?[a-z]+|[A-Z]+|[0-9]{1,8}))*[/_+-]*",  # words and short numbers, as in paths and names
    r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",  # UUIDs
    r"(?:0123456789|[Aa][Bb][Cc][Dd][Ee][Ff]).*",  # alphabets written out
)
SPANS = "array<struct<kind: string, start: int, end: int>>"
_SPAN = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
#: n * log2(n) as whole numbers, so that no rounding error builds up along a candidate.
_UNIT = 1 << 32
_WEIGHTS = [0, *(round(n * log2(n) * _UNIT) for n in range(1, WINDOW + 1))]


def random_stretches(text: str, least_bits: float) -> Iterator[tuple[int, int]]:
    """Where windows of ``text`` have at least ``least_bits`` of entropy a character; overlapping windows are joined."""
    # Entropy is log2(window) - sum(n * log2(n)) / window over the counts n.
    most = (log2(WINDOW) - least_bits) * WINDOW * _UNIT
    counts = dict.fromkeys(text, 0)
    total, start, end = 0, -1, -1
    for i, char in enumerate(text):
        n = counts[char] = counts[char] + 1
        total += _WEIGHTS[n] - _WEIGHTS[n - 1]
        if i >= WINDOW - 1:
            if total <= most:
                if end < i - WINDOW + 1:
                    if end > 0:
                        yield start, end
                    start = i - WINDOW + 1
                end = i + 1
            gone = text[i - WINDOW + 1]
            n = counts[gone] = counts[gone] - 1
            total -= _WEIGHTS[n + 1] - _WEIGHTS[n]
    if end > 0:
        yield start, end


def secret_spans(text: str, allowed: re.Pattern[str]) -> list[tuple[str, int, int]]:
    """``kind, start, end`` of each secret, by start and then in the order of ``KINDS``; positions count characters."""
    found = []
    for kind, (pattern, group, least) in PATTERNS.items():
        found += [(kind, *m.span()) for m in pattern.finditer(text) if len(m[group]) >= least]
    for kind, (candidates, least_bits) in CLASSES.items():
        for m in candidates.finditer(text):
            if not allowed.fullmatch(m[0]):
                found += [(kind, m.start() + a, m.start() + b) for a, b in random_stretches(m[0], least_bits)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def find_secrets(docs: DataFrame, allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """Per document: ``doc_id`` and ``secrets``, an array of ``kind, start, end`` in the order of the text.

    ``allowed`` lists patterns of strings that are no secrets however random
    they look; they don't hold back what a known form finds. A string that a
    known form and its entropy both give away has a span for each.

    A null text counts as empty and has no secrets. Repeated rows are scanned
    one by one, an empty table gives an empty one, and columns other than
    ``doc_id`` and ``text`` are ignored.
    """
    allow_list = "|".join(f"(?:{p})" for p in allowed) or r"(?!)"

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pattern = re.compile(allow_list)
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in secret_spans(text.as_py() or "", pattern)] for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, _SPAN)], names=["doc_id", "secrets"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, f"doc_id long, secrets {SPANS}")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: how many secrets of each known form it has, a digest of where they are, and all spans as text."""

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("secrets", lambda s: s["kind"].isin(*PATTERNS))
    return find_secrets(docs).select("doc_id", *map(count, PATTERNS), F.sha2(written(known), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans"))
