"""Every report and job over the shared tables equals its DuckDB statement of the result."""

import os

import pytest

from clicktally.plans import queries as Q
from clicktally.plans.reference_sql import REFERENCE_SQL
from tests.compare import assert_same_rows

QUERIES = {
    "structure_access_log": Q.structure_access_log,
    "access_log_rejects": Q.access_log_rejects,
    "decode_record_payload": Q.decode_record_payload,
    "attribute_channel": Q.attribute_channel,
    "daily_category_clicks": Q.daily_category_clicks,
    "daily_channel_category_clicks": Q.daily_channel_category_clicks,
    "click_event_epoch_millis": Q.click_event_epoch_millis,
    "category_row_keys": Q.category_row_keys,
    "channel_row_keys": Q.channel_row_keys,
    "reject_reason_counts": Q.reject_reason_counts,
    "late_click_counts": Q.late_click_counts,
    "top_channels_by_category": Q.top_channels_by_category,
    "referred_click_share": Q.referred_click_share,
    "category_count_lookup": Q.category_count_lookup,
    "channel_count_lookup": Q.channel_count_lookup,
    "counter_consistency_audit": Q.counter_consistency_audit,
    "counter_referred_share": Q.counter_referred_share,
    "cell_upsert": Q.cell_upsert,
    "click_backfill_job": Q.click_backfill_job,
    "visitor_sessions": Q.visitor_sessions,
    "session_channel_credit": Q.session_channel_credit,
    "copied_log_files": Q.copied_log_files,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_equals_reference_sql(spark, data_dir, folder, name):
    tables = os.path.join(data_dir, folder)
    assert_same_rows(QUERIES[name](spark, tables), tables, REFERENCE_SQL[name])


@pytest.mark.parametrize("name", ["daily_category_clicks", "daily_channel_category_clicks"])
def test_larger_scale(spark, data_dir, name):
    tables = os.path.join(data_dir, "sf0.01")
    assert_same_rows(QUERIES[name](spark, tables), tables, REFERENCE_SQL[name])


def test_stream_and_batch_agree_and_channel_sums_stay_below_category(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    cat = {(r.day, r.category_id): r.click_count for r in Q.daily_category_clicks(spark, tables).collect()}
    ch = Q.daily_channel_category_clicks(spark, tables).collect()
    sums = {}
    for r in ch:
        sums[(r.day, r.category_id)] = sums.get((r.day, r.category_id), 0) + r.click_count
    assert all(v <= cat[k] for k, v in sums.items())
    rejected = sum(r.rejected_lines for r in Q.reject_reason_counts(spark, tables).collect())
    parsed = Q.structure_access_log(spark, tables).count()
    assert rejected + parsed == Q.log_records(spark, tables).count()


@pytest.mark.parametrize("name", ["late_click_counts", "click_event_epoch_millis", "daily_category_clicks"])
def test_results_do_not_depend_on_session_time_zone(spark, data_dir, name):
    tables = os.path.join(data_dir, "sf0.001")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert_same_rows(QUERIES[name](spark, tables), tables, REFERENCE_SQL[name])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
