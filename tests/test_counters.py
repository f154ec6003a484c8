"""Counters kept as per-batch increments: accumulation, lookups, audit, compaction."""

import datetime as dt
from collections import defaultdict

import pytest

from clicktally.operators import counters as C
from clicktally.operators.clicks import category_row_keys, channel_row_keys

INC = "writer_id string, batch_id long, attempt int, day string, category_id int, click_count long"
CH_INC = "writer_id string, batch_id long, attempt int, day string, channel string, category_id int, click_count long"


def _brute_totals(rows, key_len):
    """Reference: only each batch's highest attempt counts; every row of it adds."""
    top = {}
    for w, b, a, *_ in rows:
        top[(w, b)] = max(top.get((w, b), a), a)
    totals = defaultdict(int)
    for w, b, a, *rest in rows:
        if a == top[(w, b)]:
            totals[tuple(rest[:key_len])] += rest[key_len]
    return dict(totals)


ROWS = [
    ("w1", 0, 0, "20171122", 11, 300),
    ("w1", 0, 0, "20171122", 11, 300),  # exact copy: adds again
    ("w1", 1, 0, "20171122", 12, 5),  # replaced by attempt 1 below
    ("w1", 1, 1, "20171122", 12, 7),
    ("w1", 1, 1, "20171123", 12, -2),  # negative correction
    ("w2", 0, 0, "20171122", 11, 0),
    ("w2", 1, 3, "20171124", -1, 4),  # negative category id is an ordinary key
    ("w2", 1, 2, "20171125", 9, 100),  # lower attempt: ignored in full
]


def test_accumulate_matches_brute_force(spark):
    frame = spark.createDataFrame(ROWS, INC)
    got = {(r.day, r.category_id): r.click_count for r in C.accumulate(frame, C.CATEGORY_KEY).collect()}
    assert got == _brute_totals(ROWS, 2)
    assert got[("20171122", 11)] == 600
    assert ("20171125", 9) not in got


def test_totals_do_not_depend_on_arrival_order(spark):
    shuffled = list(reversed(ROWS))
    a = C.accumulate(spark.createDataFrame(ROWS, INC), C.CATEGORY_KEY).collect()
    b = C.accumulate(spark.createDataFrame(shuffled, INC).repartition(3), C.CATEGORY_KEY).collect()
    assert sorted(a) == sorted(b)


def test_lookup_reads_zero_for_missing_and_null_keys(spark):
    frame = spark.createDataFrame(ROWS, INC)
    keys = spark.createDataFrame(
        [(1, "20171122", 11), (2, "20171122", 11), (3, "2017-11-22", 11), (4, None, 11), (5, "20171122", None), (6, "20990101", 1)],
        "request_id long, day string, category_id int",
    )
    got = {r.request_id: r.click_count for r in C.lookup_increments(keys, frame, C.CATEGORY_KEY).collect()}
    assert got == {1: 600, 2: 600, 3: 0, 4: 0, 5: 0, 6: 0}


def test_channel_lookup_is_exact_text(spark):
    rows = [("w", 0, 0, "20171122", "1", 1, 300), ("w", 0, 0, "20171122", "a.example", 2, 300)]
    frame = spark.createDataFrame(rows, CH_INC)
    keys = spark.createDataFrame(
        [(1, "20171122", "1", 1), (2, "20171122", " a.example", 2), (3, "20171122", "A.EXAMPLE", 2), (4, "20171122", "a.example", 2)],
        "request_id long, day string, channel string, category_id int",
    )
    got = {r.request_id: r.click_count for r in C.lookup_increments(keys, frame, C.CHANNEL_KEY).collect()}
    assert got == {1: 300, 2: 0, 3: 0, 4: 300}


def test_audit_finds_channel_sums_above_category_total(spark):
    cat = spark.createDataFrame([("d", 1, 10), ("d", 2, 5)], "day string, category_id int, click_count long")
    ch = spark.createDataFrame(
        [("d", "a", 1, 6), ("d", "b", 1, 4), ("d", "a", 2, 9), ("d", "a", 3, 1)],
        "day string, channel string, category_id int, click_count long",
    )
    got = sorted(tuple(r) for r in C.consistency_audit(cat, ch).collect())
    assert got == [("d", 2, 5, 9), ("d", 3, 0, 1)]


def test_legacy_row_keys(spark):
    cat = spark.createDataFrame([("20180529", 6, 11), ("20180529", 4, 12), ("20180529", -3, 1)], "day string, category_id int, click_count long")
    assert sorted(r.row_key for r in category_row_keys(cat).collect()) == ["20180529-3", "201805294", "201805296"]
    ch = spark.createDataFrame([("20171122", "1", 1, 300), ("20171122", "a_b", 2, 1)], "day string, channel string, category_id int, click_count long")
    assert sorted(r.row_key for r in channel_row_keys(ch).collect()) == ["20171122_1_1", "20171122_a_b_2"]


def _batch(spark, day, count):
    counts = spark.createDataFrame([("category", day, None, 1, count)], "counter string, day string, channel string, category_id int, click_count long")
    return counts, spark.createDataFrame([], "value string, reason string")


def _scanned(frame, folder):
    """The paths under ``folder`` that a query reads."""
    return {path.split(f"/{folder}/")[1] for path in frame.inputFiles() if f"/{folder}/" in path}
