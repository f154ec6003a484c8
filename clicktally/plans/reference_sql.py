"""DuckDB SQL stating what each report returns, over the tables as views of the same names.

The SQL follows the line rules independently of the Spark code: UTF-8 repair
by tokenising the payload's bytes (each well-formed sequence kept, each
maximal ill-formed subpart turned into U+FFFD), tab split with trailing tabs
dropped, strict event time, request URL, integer status and category.
"""

from __future__ import annotations

# Hex-pair byte classes for well-formed UTF-8 (Unicode table 3-7).
_CONT = "[89AB][0-9A-F]"
_LEAD3 = f"(?:E0[AB][0-9A-F]|E[1-9A-CEF]{_CONT}|ED[89][0-9A-F])"
_LEAD4 = f"(?:F0[9AB][0-9A-F]|F[1-3]{_CONT}|F48[0-9A-F])"
_VALID = f"{_LEAD4}{_CONT}{_CONT}|{_LEAD3}{_CONT}|(?:C[2-9A-F]|D[0-9A-F]){_CONT}|[0-7][0-9A-F]"
# Well-formed sequences first, then truncated prefixes (one U+FFFD each), then any single byte.
_TOKEN = f"{_VALID}|{_LEAD4}{_CONT}|{_LEAD4}|{_LEAD3}|[0-9A-F]{{2}}"

_DECODE = f"""CASE WHEN value IS NULL THEN NULL
         WHEN try(decode(value)) IS NOT NULL THEN decode(value)
         ELSE decode(unhex(array_to_string(list_transform(
                regexp_extract_all(hex(value), '{_TOKEN}'),
                lambda t: CASE WHEN regexp_full_match(t, '{_VALID}') THEN t ELSE 'EFBFBD' END), '')))
    END"""

_INT = "'[+-]?[0-9]+'"
_TIME = "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'"


def _parsed(source: str, ids: str, p: str = "") -> str:
    """CTEs ``{p}parsed`` (every line with its reason) and ``{p}clicks`` over ``source``."""
    return f"""
{p}src AS ({source}),
{p}f AS (SELECT {ids}, line, string_split(rtrim(line, chr(9)), chr(9)) AS fs FROM {p}src),
{p}g AS (SELECT *, fs[1] AS f1, fs[2] AS f2, rtrim(fs[3], ' ') AS body, fs[4] AS f4, fs[5] AS f5 FROM {p}f),
{p}h AS (SELECT *, split_part(body, ' ', 2) AS url,
             CASE WHEN regexp_full_match(f5, {_INT}) THEN try_cast(f5 AS INTEGER) END AS status_v FROM {p}g),
{p}k AS (SELECT *, CASE WHEN starts_with(url, 'www') THEN
                   CASE WHEN regexp_full_match(split_part(url, '/', 2), {_INT})
                        THEN try_cast(split_part(url, '/', 2) AS INTEGER) END
                 ELSE 0 END AS cat_v FROM {p}h),
{p}parsed AS (
  SELECT *, CASE
      WHEN line IS NULL OR len(fs) < 5 THEN 'too_few_fields'
      WHEN NOT (regexp_full_match(f2, {_TIME}) AND try_strptime(f2, '%Y-%m-%d %H:%M:%S') IS NOT NULL) THEN 'bad_time'
      WHEN strpos(body, ' ') = 0 THEN 'bad_request'
      WHEN status_v IS NULL THEN 'bad_status'
      WHEN cat_v IS NULL THEN 'bad_category'
    END AS reason,
    substr(f2, 1, 4) || substr(f2, 6, 2) || substr(f2, 9, 2) AS day
  FROM {p}k),
{p}clicks AS (
  SELECT {ids}, f1 AS ip, day, url, cat_v AS category_id, f4 AS referrer, status_v AS status, f2 AS event_time,
         split_part(replace(f4, '//', '/'), '/', 2) AS channel
  FROM {p}parsed WHERE reason IS NULL)"""


_TOPIC_SOURCE = f'SELECT topic, "partition", "offset", "timestamp", {_DECODE} AS line FROM log_records'
_ARCHIVE_SOURCE = "SELECT file_name, line_no, value AS line FROM log_archive_lines"
_TOPIC_IDS = 'topic, "partition", "offset", "timestamp"'
TOPIC_LINES = "WITH " + _parsed(_TOPIC_SOURCE, _TOPIC_IDS)
ARCHIVE_LINES = "WITH " + _parsed(_ARCHIVE_SOURCE, "file_name, line_no")


def _category_counts(clicks: str = "clicks") -> str:
    return f"""SELECT day, category_id, count(*)::BIGINT AS click_count
FROM {clicks} WHERE category_id <> 0 GROUP BY day, category_id"""


def _channel_counts(clicks: str = "clicks") -> str:
    return f"""SELECT day, channel, category_id, count(*)::BIGINT AS click_count
FROM {clicks} WHERE category_id <> 0 AND channel <> '' GROUP BY day, channel, category_id"""


_CATEGORY_COUNTS = _category_counts()
_CHANNEL_COUNTS = _channel_counts()


def _latest(table: str) -> str:
    return f"""SELECT i.* FROM {table} i JOIN (
  SELECT writer_id, batch_id, max(attempt) AS attempt FROM {table} GROUP BY writer_id, batch_id) w
ON i.writer_id = w.writer_id AND i.batch_id = w.batch_id AND i.attempt = w.attempt"""


ACCUMULATED_CATEGORY = f"""SELECT day, category_id, sum(click_count)::BIGINT AS click_count
FROM ({_latest('category_increments')}) GROUP BY day, category_id"""
ACCUMULATED_CHANNEL = f"""SELECT day, channel, category_id, sum(click_count)::BIGINT AS click_count
FROM ({_latest('channel_increments')}) GROUP BY day, channel, category_id"""

_BOTH_COUNTERS = f"""SELECT 'category' AS counter, day, NULL::VARCHAR AS channel, category_id, click_count
FROM ({_CATEGORY_COUNTS})
UNION ALL
SELECT 'channel' AS counter, day, channel, category_id, click_count FROM ({_CHANNEL_COUNTS})"""

DECODED_PAYLOAD_SQL = f'SELECT topic, "partition", "offset", {_DECODE} AS line FROM log_records'

TYPED_CLICKS_SQL = f"""{TOPIC_LINES}
SELECT topic, "partition", "offset", ip, day, url, category_id, referrer, status FROM clicks"""

REJECTED_LINES_SQL = f"""{TOPIC_LINES}
SELECT topic, "partition", "offset", line AS value, reason FROM parsed WHERE reason IS NOT NULL"""

REJECTS_PER_REASON_SQL = f"""{TOPIC_LINES}
SELECT topic, reason, count(*)::BIGINT AS rejected_lines FROM parsed WHERE reason IS NOT NULL GROUP BY topic, reason"""

CLICK_CHANNELS_SQL = f"""{TOPIC_LINES}
SELECT topic, "partition", "offset", day, channel, category_id FROM clicks WHERE category_id <> 0"""

EVENT_MILLIS_UTC_SQL = f"""{TOPIC_LINES}
SELECT topic, "partition", "offset", epoch_ms(strptime(event_time, '%Y-%m-%d %H:%M:%S'))::BIGINT AS event_ms
FROM clicks"""

CATEGORY_COUNTS_SQL = f"{TOPIC_LINES}\n{_CATEGORY_COUNTS}"
CHANNEL_COUNTS_SQL = f"{TOPIC_LINES}\n{_CHANNEL_COUNTS}"

CATEGORY_ROW_KEYS_SQL = f"""{TOPIC_LINES}
SELECT day || CAST(category_id AS VARCHAR) AS row_key, day, category_id, click_count FROM ({_CATEGORY_COUNTS})"""

CHANNEL_ROW_KEYS_SQL = f"""{TOPIC_LINES}
SELECT day || '_' || channel || '_' || CAST(category_id AS VARCHAR) AS row_key, day, channel, category_id, click_count
FROM ({_CHANNEL_COUNTS})"""

TOP_CHANNELS_SQL = f"""{TOPIC_LINES}
SELECT day, category_id, rnk::INTEGER AS rank, channel, click_count FROM (
  SELECT *, row_number() OVER (PARTITION BY day, category_id ORDER BY click_count DESC, channel ASC) AS rnk
  FROM ({_CHANNEL_COUNTS})) WHERE rnk <= 10"""

REFERRED_SHARE_SQL = f"""{TOPIC_LINES}
SELECT c.day, c.category_id, c.click_count AS total_clicks, coalesce(r.referred, 0)::BIGINT AS referred_clicks,
       coalesce(r.referred, 0)::DOUBLE / c.click_count AS share
FROM ({_CATEGORY_COUNTS}) c LEFT JOIN (
  SELECT day, category_id, sum(click_count) AS referred FROM ({_CHANNEL_COUNTS}) GROUP BY day, category_id) r
ON c.day = r.day AND c.category_id = r.category_id"""

LATE_CLICKS_SQL = f"""{TOPIC_LINES},
arrived AS (SELECT day, strftime(timezone('UTC', "timestamp"), '%Y%m%d') AS arrival_day FROM clicks WHERE category_id <> 0)
SELECT arrival_day, day,
       date_diff('day', strptime(day, '%Y%m%d'), strptime(arrival_day, '%Y%m%d'))::INTEGER AS days_late,
       count(*)::BIGINT AS late_clicks
FROM arrived WHERE day < arrival_day GROUP BY arrival_day, day"""

STREAM_TOTALS_SQL = f"{TOPIC_LINES}\n{_BOTH_COUNTERS}"
ARCHIVE_TOTALS_SQL = f"{ARCHIVE_LINES}\n{_BOTH_COUNTERS}"

CATEGORY_LOOKUP_SQL = f"""SELECT k.request_id, k.day, k.category_id, coalesce(t.click_count, 0)::BIGINT AS click_count
FROM category_keys k LEFT JOIN ({ACCUMULATED_CATEGORY}) t ON k.day = t.day AND k.category_id = t.category_id"""

CHANNEL_LOOKUP_SQL = f"""SELECT k.request_id, k.day, k.channel, k.category_id, coalesce(t.click_count, 0)::BIGINT AS click_count
FROM channel_keys k LEFT JOIN ({ACCUMULATED_CHANNEL}) t
ON k.day = t.day AND k.channel = t.channel AND k.category_id = t.category_id"""

COUNTER_AUDIT_SQL = f"""WITH cat AS ({ACCUMULATED_CATEGORY}),
ch AS (SELECT day, category_id, sum(click_count) AS s FROM ({ACCUMULATED_CHANNEL}) GROUP BY day, category_id),
ks AS (SELECT day, category_id FROM cat UNION SELECT day, category_id FROM ch)
SELECT ks.day, ks.category_id, coalesce(cat.click_count, 0)::BIGINT AS category_total,
       coalesce(ch.s, 0)::BIGINT AS channel_sum
FROM ks LEFT JOIN cat ON ks.day = cat.day AND ks.category_id = cat.category_id
        LEFT JOIN ch ON ks.day = ch.day AND ks.category_id = ch.category_id
WHERE coalesce(ch.s, 0) > coalesce(cat.click_count, 0)"""


COUNTER_REFERRED_SHARE_SQL = f"""WITH cat AS ({ACCUMULATED_CATEGORY}),
ch AS (SELECT day, category_id, sum(click_count) AS s FROM ({ACCUMULATED_CHANNEL}) GROUP BY day, category_id)
SELECT cat.day, cat.category_id, cat.click_count AS total_clicks, coalesce(ch.s, 0)::BIGINT AS referred_clicks,
       CASE WHEN cat.click_count <> 0 THEN coalesce(ch.s, 0)::DOUBLE / cat.click_count END AS share
FROM cat LEFT JOIN ch ON cat.day = ch.day AND cat.category_id = ch.category_id"""


def _combined(key: str, counts, accumulated: str) -> str:
    topic = _parsed(_TOPIC_SOURCE, _TOPIC_IDS, "t_")
    archive = _parsed(_ARCHIVE_SOURCE, "file_name, line_no", "a_")
    return f"""WITH {topic},{archive}
SELECT {key}, sum(click_count)::BIGINT AS click_count FROM (
  SELECT {key}, click_count FROM ({counts("t_clicks")})
  UNION ALL SELECT {key}, click_count FROM ({counts("a_clicks")})
  UNION ALL SELECT {key}, click_count FROM ({accumulated})) GROUP BY {key}"""


COMBINED_CATEGORY_SQL = _combined("day, category_id", _category_counts, ACCUMULATED_CATEGORY)
COMBINED_CHANNEL_SQL = _combined("day, channel, category_id", _channel_counts, ACCUMULATED_CHANNEL)

MERGED_CELLS_SQL = """SELECT table_name, row_key, family, qualifier, value, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY table_name, row_key, family, qualifier ORDER BY seq DESC, value DESC) AS r
  FROM (SELECT table_name, row_key, family, qualifier, value, seq FROM cell_snapshot
        UNION ALL
        SELECT table_name, row_key, family, qualifier, value, seq FROM cell_writes WHERE value IS NOT NULL)
) WHERE r = 1"""

SUBSCRIBED_WEBLOGS_SQL = """SELECT key, value, topic, "partition", "offset", "timestamp", "timestampType"
FROM log_records WHERE topic = 'weblogs'"""

SNAPSHOT_READS_SQL = """WITH rows AS (
    SELECT 'category' AS counter, writer_id, batch_id, attempt, day, NULL::VARCHAR AS channel, category_id, click_count FROM category_increments
    UNION ALL
    SELECT 'channel', writer_id, batch_id, attempt, day, channel, category_id, click_count FROM channel_increments),
newest AS (SELECT *, max(attempt) OVER (PARTITION BY counter, writer_id, batch_id) AS newest FROM rows)
SELECT counter, day, channel, category_id,
    coalesce(sum(click_count) FILTER (batch_id % 2 = 0), 0)::BIGINT AS snapshot_count,
    coalesce(sum(click_count) FILTER (batch_id % 2 <> 0), 0)::BIGINT AS later_count,
    sum(click_count)::BIGINT AS click_count
FROM newest WHERE attempt = newest GROUP BY ALL"""

STREAM_REJECTS_SQL = f"SELECT * FROM ({REJECTED_LINES_SQL}) WHERE topic IN ('weblogs', 'weblogs-edge')"

LEGACY_COUNTS_SQL = """WITH cells AS (
    SELECT *, table_name = 'channel_counter' AS by_channel,
        CASE WHEN table_name = 'channel_counter' THEN '([0-9]{8})_(.+)_([+-]?[0-9]+)' ELSE '([0-9]{8})()_?([+-]?[0-9]+)' END AS form
    FROM cell_snapshot WHERE family = 'info' AND qualifier = 'click_count' AND table_name IN ('category_counter', 'channel_counter')),
keys AS (
    SELECT by_channel, CASE WHEN by_channel THEN regexp_extract(row_key, '^([0-9]{8})_(.+)_([+-]?[0-9]+)$', ['day', 'channel', 'id'], 's')
        ELSE regexp_extract(row_key, '^([0-9]{8})()_?([+-]?[0-9]+)$', ['day', 'channel', 'id'], 's') END AS k, value
    FROM cells WHERE regexp_full_match(row_key, form, 's') AND regexp_full_match(value, '[+-]?[0-9]+'))
SELECT CASE WHEN by_channel THEN 'channel' ELSE 'category' END AS counter, k.day AS day, CASE WHEN by_channel THEN k.channel END AS channel,
    try_cast(k.id AS INTEGER) AS category_id, sum(try_cast(value AS BIGINT))::BIGINT AS click_count
FROM keys WHERE try_cast(k.id AS INTEGER) IS NOT NULL AND try_cast(value AS BIGINT) IS NOT NULL GROUP BY ALL"""

_ALL_CLICKS = f"""WITH {_parsed(_TOPIC_SOURCE, _TOPIC_IDS, "t_")},{_parsed(_ARCHIVE_SOURCE, "file_name, line_no", "a_")},
clicks AS (SELECT day, category_id, channel FROM t_clicks UNION ALL SELECT day, category_id, channel FROM a_clicks)"""

COUNTER_REPAIR_SQL = f"""{_ALL_CLICKS},
sums AS (
    SELECT counter, day, channel, category_id, sum(stored)::BIGINT AS stored, sum(recounted)::BIGINT AS recounted FROM (
        SELECT counter, day, channel, category_id, 0 AS stored, click_count AS recounted FROM ({_BOTH_COUNTERS})
        UNION ALL SELECT 'category', day, NULL, category_id, click_count, 0 FROM ({ACCUMULATED_CATEGORY})
        UNION ALL SELECT 'channel', day, channel, category_id, click_count, 0 FROM ({ACCUMULATED_CHANNEL})) GROUP BY ALL)
SELECT *, recounted - stored AS correction FROM sums WHERE recounted <> stored"""

_SESSION_CLICKS = f"""{TOPIC_LINES},
timed AS (SELECT *, strptime(event_time, '%Y-%m-%d %H:%M:%S') AS t FROM clicks WHERE category_id <> 0),
lagged AS (SELECT *, lag(t) OVER (PARTITION BY ip ORDER BY t) AS before FROM timed),
numbered AS (SELECT *, sum(CASE WHEN before IS NULL OR date_diff('second', before, t) > 1800 THEN 1 ELSE 0 END)
    OVER (PARTITION BY ip ORDER BY t) AS session FROM lagged)"""

SESSIONS_SQL = f"""{_SESSION_CLICKS}
SELECT ip, min(event_time) AS session_start, max(event_time) AS session_end, count(*)::BIGINT AS clicks,
    count(DISTINCT category_id)::BIGINT AS categories, count(*) FILTER (channel <> '')::BIGINT AS referred_clicks
FROM numbered GROUP BY ip, session"""

CHANNEL_CREDIT_SQL = f"""{_SESSION_CLICKS},
brought AS (SELECT ip, session, t, min(channel) AS channel FROM numbered WHERE channel <> '' GROUP BY ALL),
credited AS (
    SELECT n.day, n.category_id, coalesce(n.channel, '') <> '' AS referred,
        CASE WHEN n.channel <> '' THEN n.channel ELSE coalesce(b.channel, '') END AS channel
    FROM numbered n ASOF LEFT JOIN brought b ON n.ip = b.ip AND n.session = b.session AND n.t >= b.t)
SELECT day, channel, category_id, count(*) FILTER (referred)::BIGINT AS referred_clicks,
    count(*) FILTER (NOT referred)::BIGINT AS credited_clicks, count(*)::BIGINT AS click_count
FROM credited GROUP BY day, channel, category_id"""

COPIED_FILES_SQL = f"""{ARCHIVE_LINES},
files AS (SELECT file_name, list((line_no, line) ORDER BY line_no) AS content, count(*)::BIGINT AS lines,
    count(*) FILTER (reason IS NULL AND cat_v <> 0)::BIGINT AS repeated_clicks FROM parsed GROUP BY file_name),
firsts AS (SELECT *, min(file_name) OVER (PARTITION BY content) AS original FROM files)
SELECT file_name, original, lines, repeated_clicks FROM firsts WHERE file_name <> original"""

REFERENCE_SQL: dict[str, str] = {
    "decode_record_payload": DECODED_PAYLOAD_SQL,
    "structure_access_log": TYPED_CLICKS_SQL,
    "access_log_rejects": REJECTED_LINES_SQL,
    "reject_reason_counts": REJECTS_PER_REASON_SQL,
    "attribute_channel": CLICK_CHANNELS_SQL,
    "click_event_epoch_millis": EVENT_MILLIS_UTC_SQL,
    "daily_category_clicks": CATEGORY_COUNTS_SQL,
    "daily_channel_category_clicks": CHANNEL_COUNTS_SQL,
    "category_row_keys": CATEGORY_ROW_KEYS_SQL,
    "channel_row_keys": CHANNEL_ROW_KEYS_SQL,
    "top_channels_by_category": TOP_CHANNELS_SQL,
    "referred_click_share": REFERRED_SHARE_SQL,
    "late_click_counts": LATE_CLICKS_SQL,
    "click_backfill_job": ARCHIVE_TOTALS_SQL,
    "category_count_lookup": CATEGORY_LOOKUP_SQL,
    "channel_count_lookup": CHANNEL_LOOKUP_SQL,
    "counter_consistency_audit": COUNTER_AUDIT_SQL,
    "counter_referred_share": COUNTER_REFERRED_SHARE_SQL,
    "cell_upsert": MERGED_CELLS_SQL,
    "visitor_sessions": SESSIONS_SQL,
    "session_channel_credit": CHANNEL_CREDIT_SQL,
    "copied_log_files": COPIED_FILES_SQL,
}
