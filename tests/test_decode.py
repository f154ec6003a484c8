"""Payload decoding: invalid UTF-8 is repaired exactly as the Unicode maximal-subpart rule says."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clicktally.functions.logline import decode_utf8

# made up for the test: byte strings with deliberately broken UTF-8 sequences
EDGE = [b"\xffab", b"a\xe2\x82b", b"\xe2\x82", b"\xf0\x9f\x98", b"\xed\xa0\x80x", b"\xc0\xafz", b"\xf4\x90\x80\x80",
        b"ok\x80\x80", b"\xe2(\xa1", b"caf\xc3\xa9", b"tab\there\r", b""]


def _decode_all(spark, payloads):
    frame = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "i int, b binary")
    rows = frame.select("i", decode_utf8(F.col("b")).alias("s")).collect()
    return [r.s for r in sorted(rows, key=lambda r: r.i)]


def test_edge_payloads(spark):
    assert _decode_all(spark, EDGE) == [p.decode("utf-8", "replace") for p in EDGE]


def test_null_payload_stays_null(spark):
    frame = spark.createDataFrame([(None,)], "b binary")
    assert frame.select(decode_utf8(F.col("b")).alias("s")).first().s is None


@settings(max_examples=20, deadline=None)
@given(st.lists(st.binary(max_size=12), min_size=1, max_size=30))
def test_random_payloads(spark, payloads):
    assert _decode_all(spark, payloads) == [p.decode("utf-8", "replace") for p in payloads]
