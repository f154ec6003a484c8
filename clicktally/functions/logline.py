"""Column expressions that read one tab-separated access-log line.

A line holds five fields: client address, event time, request, referrer and
status; anything after the fifth field is ignored. Every helper here returns a
built-in Spark ``Column``, so parsing stays inside whole-stage code generation
and works the same on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reasons a line is set aside, in the order the checks run; the first failing
# check names the reason.
TOO_FEW_FIELDS = "too_few_fields"
BAD_TIME = "bad_time"
BAD_REQUEST = "bad_request"
BAD_STATUS = "bad_status"
BAD_CATEGORY = "bad_category"
REJECT_REASONS = (TOO_FEW_FIELDS, BAD_TIME, BAD_REQUEST, BAD_STATUS, BAD_CATEGORY)

# Event time as written in the log: zero-padded ASCII digits, no zone.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
_TIME_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# A 32-bit integer as the log writes it: optional sign, ASCII digits only.
_INTEGER_SHAPE = r"\A[+-]?[0-9]+\z"

FIELD_COUNT = 5


def decode_utf8(value: Column) -> Column:
    """Binary payload to text; each maximal invalid UTF-8 subpart becomes U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def split_fields(line: Column) -> Column:
    """The line's tab-separated fields, trailing tabs dropped.

    At most six pieces are cut: five fields and the untouched rest, so long
    trailing fields are never split.
    """
    return F.split(F.rtrim(line, F.lit("\t")), "\t", FIELD_COUNT + 1)


def field(fields: Column, position: int) -> Column:
    """Field ``position`` (1-based), or null when the line is shorter."""
    return F.get(fields, position - 1)


def is_event_time(text: Column) -> Column:
    """True for a padded ``yyyy-MM-dd HH:mm:ss`` that names a real calendar time."""
    return text.rlike(_TIME_SHAPE) & F.try_to_timestamp(text, F.lit(TIME_FORMAT)).isNotNull()


def event_day(text: Column) -> Column:
    """``yyyyMMdd`` of a validated event time, read straight from its text (no zone)."""
    return F.concat(F.substring(text, 1, 4), F.substring(text, 6, 2), F.substring(text, 9, 2))


def request_body(request: Column) -> Column:
    """The request with trailing spaces dropped, as a space split would drop empty tail pieces."""
    return F.rtrim(request, F.lit(" "))


def has_url(body: Column) -> Column:
    """A request needs a method and a second, possibly empty, space-separated piece."""
    return F.instr(body, " ") > 0


def request_url(body: Column) -> Column:
    """Second space-separated piece of the request; method and protocol are dropped."""
    return F.split_part(body, F.lit(" "), F.lit(2))


def to_int32(text: Column) -> Column:
    """Signed ASCII decimal within 32 bits as INT, else null (no trimming, no other digits)."""
    return F.when(text.rlike(_INTEGER_SHAPE), text.try_cast("int"))


def is_category_url(url: Column) -> Column:
    """Content pages are the URLs starting with ``www`` (case-sensitive, bare prefix)."""
    return url.startswith("www")


def category_segment(url: Column) -> Column:
    """Text between the URL's first and second '/' (or its end); empty when there is no '/'."""
    return F.split_part(url, F.lit("/"), F.lit(2))


def channel_of(referrer: Column) -> Column:
    """Referring channel: the raw second '/'-piece after collapsing each '//' into '/'.

    Case, ports, user info and a query right after the host are kept; a
    referrer with no second piece (``-``, ``direct``, ``http://``) gives ''.
    """
    return F.split_part(F.replace(referrer, F.lit("//"), F.lit("/")), F.lit("/"), F.lit(2))


def utc_day(ts: Column) -> Column:
    """``yyyyMMdd`` of a TIMESTAMP's UTC date, independent of the session time zone."""
    days = F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int")
    return F.date_format(F.date_from_unix_date(days), "yyyyMMdd")


def epoch_millis(event_time: Column, zone: str) -> Column:
    """Milliseconds since the epoch of a wall-clock time read in region ``zone``.

    A time skipped by a daylight-saving gap moves forward by the gap; a time
    that occurs twice takes the earlier instant.
    """
    stamp = F.try_to_timestamp(F.concat(event_time, F.lit(" " + zone)), F.lit(TIME_FORMAT + " VV"))
    # Accepted lines have real calendar times, so only an unknown zone can leave one unread.
    unread = event_time.isNotNull() & stamp.isNull()
    return F.when(unread, F.raise_error(F.lit(f"unknown time zone: {zone}")).cast("bigint")).otherwise(F.unix_millis(stamp))


def day_to_date(day: Column) -> Column:
    """DATE of a ``yyyyMMdd`` day string."""
    return F.to_date(day, "yyyyMMdd")
