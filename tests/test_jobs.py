"""Batch jobs and sources: ETL outcomes, fail mode, backfill re-runs, batch-cut independence, Kafka options."""

import datetime as dt

import pytest
from clicktally.plans import jobs
from clicktally.sources.messages import MESSAGE_SCHEMA, kafka_options
from tests.test_line_rules import BASE, CASES, _line

LINES = [_line(f, v) for f, v, _ in CASES] + ["\t".join(BASE)] * 3 + [None, ""]


def _records(spark, lines):
    when = dt.datetime(2026, 6, 2, tzinfo=dt.timezone.utc)
    rows = [(None, None if x is None else x.encode(), "weblogs", 0, i, when, 0) for i, x in enumerate(lines)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_structured_log_splits_every_record_once(spark, scratch):
    jobs.write_structured_log(_records(spark, LINES), f"{scratch}/log")
    clicks = jobs.read_clicks(spark, f"{scratch}/log")
    rejects = jobs.read_rejects(spark, f"{scratch}/log")
    offsets = [r.offset for r in clicks.collect()] + [r.offset for r in rejects.collect()]
    assert sorted(offsets) == list(range(len(LINES)))
    assert clicks.columns == ["topic", "partition", "offset", "ip", "day", "url", "category_id", "referrer", "status"]
    assert rejects.columns == ["topic", "partition", "offset", "value", "reason"]


def test_structured_log_fail_mode(spark, scratch):
    with pytest.raises(Exception, match="rejected access-log line"):
        jobs.write_structured_log(_records(spark, LINES), f"{scratch}/log", on_error="fail")


def test_backfill_rerun_replaces_and_other_writers_add(spark, scratch):
    lines = spark.createDataFrame(
        [("f.log", i + 1, x) for i, x in enumerate(LINES) if x is not None], "file_name string, line_no long, value string"
    )
    first = {tuple(r) for r in jobs.click_backfill(spark, lines, scratch, "backfill-a", 0).collect()}
    again = {tuple(r) for r in jobs.click_backfill(spark, lines, scratch, "backfill-a", 0).collect()}
    assert first == again
    doubled = jobs.click_backfill(spark, lines, scratch, "backfill-b", 0).collect()
    assert {(r.counter, r.day, r.channel, r.category_id): r.click_count for r in doubled} == {
        k[:4]: 2 * k[4] for k in first
    }


def test_kafka_options():
    options = kafka_options("broker:9092", ["weblogs", "weblogs-edge"], "latest", {"maxOffsetsPerTrigger": "100000"})
    assert options == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "weblogs,weblogs-edge",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "100000",
    }
    with pytest.raises(ValueError):
        kafka_options("broker:9092", ["weblogs"], "middle")


def test_empty_log_gives_empty_tables_and_modes_are_checked(spark, scratch):
    import pytest

    from clicktally.plans import jobs
    from clicktally.plans import queries as Q
    from clicktally.sources.messages import MESSAGE_SCHEMA

    spark.createDataFrame([], MESSAGE_SCHEMA).write.parquet(f"{scratch}/log_records.parquet")
    assert Q.structure_access_log(spark, scratch).count() == Q.access_log_rejects(spark, scratch).count() == 0
    with pytest.raises(ValueError, match="on_error"):
        jobs.write_structured_log(spark.createDataFrame([], MESSAGE_SCHEMA), f"{scratch}/out", on_error="quarantin")


def test_backfill_run_again_replaces_its_batch(spark, scratch, data_dir):
    from clicktally.plans import queries as Q

    tables = f"{data_dir}/sf0.001"
    first = sorted(map(str, Q.click_backfill_job(spark, tables, scratch, "team/a", 3).collect()))
    assert sorted(map(str, Q.click_backfill_job(spark, tables, scratch, "team/a", 3).collect())) == first


def test_sessions_end_after_a_pause_of_more_than_the_gap(spark):
    from clicktally.operators.sessions import click_sessions, session_report

    rows = [
        ("a", "2026-06-01 23:50:00", 1, "-"),
        ("a", "2026-06-02 00:20:00", 2, "http://x.example/"),
        ("a", "2026-06-02 00:20:00", 2, "-"),
        ("a", "2026-06-02 00:50:01", 1, "-"),
        ("a", "2026-06-02 01:00:00", 0, "-"),
        ("-", "2026-06-01 00:00:00", 1, None),
    ]
    clicks = spark.createDataFrame(rows, "ip string, event_time string, category_id int, referrer string")
    assert sorted(map(tuple, session_report(click_sessions(clicks, 1800)).collect())) == [
        ("-", "2026-06-01 00:00:00", "2026-06-01 00:00:00", 1, 1, 0),
        ("a", "2026-06-01 23:50:00", "2026-06-02 00:20:00", 3, 2, 1),
        ("a", "2026-06-02 00:50:01", "2026-06-02 00:50:01", 1, 1, 0),
    ]
