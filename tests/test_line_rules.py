"""Edge cases of line parsing, channel attribution and event time, one changed field at a time."""

import pytest
from pyspark.sql import functions as F

from clicktally.functions import logline as L
from clicktally.operators.clicks import attribute_channel
from clicktally.operators.parse import accepted_clicks, classify_lines, fail_on_reject

# made up for the test: one access-log line, varied one field at a time below
BASE = ["10.0.0.1", "2018-05-27 10:49:00", "GET www/2 HTTP/1.1", "https://a.example/s?q=x", "200"]
FIELD = {"ip": 0, "time": 1, "request": 2, "referrer": 3, "status": 4}

# (field, value, expected): expected is (day, category_id, channel) or a reject reason.
CASES = [
    ("ip", "not-an-ip", ("20180527", 2, "a.example")),
    ("time", "2018-05-27 23:59:59", ("20180527", 2, "a.example")),
    ("time", "2018-05-28 00:00:00", ("20180528", 2, "a.example")),
    ("time", "2020-02-29 12:00:00", ("20200229", 2, "a.example")),
    ("time", "2024-03-10 02:30:00", ("20240310", 2, "a.example")),
    ("time", "2018-02-30 00:00:00", "bad_time"),
    ("time", "2018-5-27 1:2:3", "bad_time"),
    ("time", "yesterday", "bad_time"),
    ("time", "2018-05-27T10:49:00", "bad_time"),
    ("time", "2018-05-27 10:49:00.5", "bad_time"),
    ("time", "2018-06-31 10:49:00", "bad_time"),
    ("time", "２018-05-27 10:49:00", "bad_time"),
    ("request", "POST www/2", ("20180527", 2, "a.example")),
    ("request", "GET  www/2 HTTP/1.1", ("20180527", 0, "a.example")),
    ("request", "GET www2/5/list HTTP/1.1", ("20180527", 5, "a.example")),
    ("request", "GET /www/3 HTTP/1.1", ("20180527", 0, "a.example")),
    ("request", "GET WWW/3 HTTP/1.1", ("20180527", 0, "a.example")),
    ("request", "GET www/007 HTTP/1.1", ("20180527", 7, "a.example")),
    ("request", "GET www/+4 HTTP/1.1", ("20180527", 4, "a.example")),
    ("request", "GET www/-3 HTTP/1.1", ("20180527", -3, "a.example")),
    ("request", "GET www/0 HTTP/1.1", ("20180527", 0, "a.example")),
    ("request", "GET www/2?x=1 HTTP/1.1", "bad_category"),
    ("request", "GET www/ HTTP/1.1", "bad_category"),
    ("request", "GET www HTTP/1.1", "bad_category"),
    ("request", "GET www/2147483648 HTTP/1.1", "bad_category"),
    ("request", "GET www/２ HTTP/1.1", "bad_category"),
    ("request", "GET www/top HTTP/1.1", "bad_category"),
    ("request", "GET ", "bad_request"),
    ("request", "GET", "bad_request"),
    ("request", "", "bad_request"),
    ("request", " www/2", ("20180527", 2, "a.example")),
    ("request", "GET www/2 ", ("20180527", 2, "a.example")),
    ("referrer", "http://b.example", ("20180527", 2, "b.example")),
    ("referrer", "https://u@C.example:8443/x", ("20180527", 2, "u@C.example:8443")),
    ("referrer", "https://a.example?q=x", ("20180527", 2, "a.example?q=x")),
    ("referrer", "//d_e.example/x", ("20180527", 2, "d_e.example")),
    ("referrer", "/local/page", ("20180527", 2, "local")),
    ("referrer", "a.example/path", ("20180527", 2, "path")),
    ("referrer", "-", ("20180527", 2, "")),
    ("referrer", "", ("20180527", 2, "")),
    ("referrer", "file:///saved", ("20180527", 2, "")),
    ("referrer", "direct", ("20180527", 2, "")),
    ("referrer", "http://", ("20180527", 2, "")),
    ("status", "404", ("20180527", 2, "a.example")),
    ("status", "200\textra", ("20180527", 2, "a.example")),
    ("status", "+200", ("20180527", 2, "a.example")),
    ("status", " 200", "bad_status"),
    ("status", "200\r", "bad_status"),
    ("status", "OK", "bad_status"),
    ("status", "2OO", "bad_status"),
    ("status", "200.0", "bad_status"),
    ("status", "2147483648", "bad_status"),
    ("status", "", "too_few_fields"),
]


def _line(field, value):
    parts = list(BASE)
    parts[FIELD[field]] = value
    return "\t".join(parts)


def _outcomes(spark, lines):
    frame = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "id long, line string")
    classified = classify_lines(frame)
    rows = classified.withColumn("channel", L.channel_of(F.col("referrer"))).collect()
    return {r.id: (r.reason if r.reason else (r.day, r.category_id, r.channel)) for r in rows}


def test_field_cases(spark):
    lines = [_line(f, v) for f, v, _ in CASES]
    got = _outcomes(spark, lines)
    for i, (f, v, want) in enumerate(CASES):
        assert got[i] == want, (f, v, got[i], want)


def test_whole_line_cases(spark):
    lines = ["", None, "\t\t\t\t", "a\tb\tc\td", "\t".join(BASE) + "\t\t\t", "#Fields: ip time request referrer status"]
    got = _outcomes(spark, lines)
    assert got[0] == got[1] == got[2] == got[3] == got[5] == "too_few_fields"
    assert got[4] == ("20180527", 2, "a.example")


def test_first_failing_check_wins(spark):
    # bad time and bad status together: the time check runs first
    line = "\t".join(["x", "nope", "GET", "-", "OK"])
    assert _outcomes(spark, [line])[0] == "bad_time"
    line = "\t".join(["x", "2018-05-27 10:49:00", "GET", "-", "OK"])
    assert _outcomes(spark, [line])[0] == "bad_request"


def test_channel_only_for_counted_clicks(spark):
    frame = spark.createDataFrame([(1, _line("request", "GET /x HTTP/1.1")), (2, "\t".join(BASE))], "id long, line string")
    clicks = accepted_clicks(classify_lines(frame), ("id",))
    assert [r.id for r in attribute_channel(clicks).collect()] == [2]


def test_fail_mode_stops_on_rejected_line_even_of_category_zero(spark):
    bad = "\t".join(["x", "2018-05-27 10:49:00", "GET /static/a.js HTTP/1.1", "-", "OK"])
    frame = spark.createDataFrame([(1, "\t".join(BASE)), (2, bad)], "id long, line string")
    checked = fail_on_reject(classify_lines(frame))
    counted = accepted_clicks(checked, ("id",)).where(F.col("category_id") != 0)
    with pytest.raises(Exception, match="rejected access-log line"):
        counted.collect()


def test_epoch_millis_in_zones(spark):
    frame = spark.createDataFrame(
        [("2018-05-27 10:49:00",), ("2024-03-10 02:30:00",), ("2024-11-03 01:30:00",)], "t string"
    )
    utc, shanghai, new_york = (
        [r.ms for r in frame.select(L.epoch_millis(F.col("t"), zone).alias("ms")).collect()]
        for zone in ("UTC", "Asia/Shanghai", "America/New_York")
    )
    assert utc[0] == 1527418140000
    assert shanghai[0] == 1527389340000
    # skipped by the spring gap: moved forward one hour, to 03:30 EDT
    assert new_york[1] == 1710055800000
    # repeated in the autumn: the earlier instant (EDT)
    assert new_york[2] == 1730611800000
