"""Reports over small made-up inputs, with the expected rows written out."""

import datetime as dt

from clicktally.operators import clicks as K

TOTALS = "day string, category_id int, click_count long"
CHANNEL_TOTALS = "day string, channel string, category_id int, click_count long"


def _rows(frame):
    return sorted(map(tuple, frame.collect()), key=str)


def test_a_tie_at_the_last_rank_goes_to_the_lower_channel_in_byte_order(spark):
    counts = [("20260601", name, 1, 5) for name in ("k", "j", "J")]
    counts += [("20260601", name, 1, 20 - n) for n, name in enumerate("abcdefghi")]
    counts += [("20260601", "z", 2, 1)]
    top = K.top_channels_by_category(spark.createDataFrame(counts, CHANNEL_TOTALS), 10)
    expected = [("20260601", 1, n + 1, name, 20 - n) for n, name in enumerate("abcdefghi")]
    expected += [("20260601", 1, 10, "J", 5), ("20260601", 2, 1, "z", 1)]
    assert _rows(top) == sorted(expected, key=str)


def test_referred_share_of_clicks(spark):
    clicks = [
        ("20260601", 1, "https://a.example/x"),
        ("20260601", 1, "http://b.example/"),
        ("20260601", 1, "-"),
        ("20260601", 1, None),
        ("20260601", 0, "https://a.example/x"),
        ("20260602", 1, "direct"),
    ]
    share = K.referred_click_share(spark.createDataFrame(clicks, "day string, category_id int, referrer string"))
    assert _rows(share) == [("20260601", 1, 4, 2, 0.5), ("20260602", 1, 1, 0, 0.0)]


def test_referred_share_from_stored_counters(spark):
    category = spark.createDataFrame([("20260601", 1, 4), ("20260601", 2, 0), ("20260602", 1, 3)], TOTALS)
    channel = [("20260601", "a", 1, 1), ("20260601", "b", 1, 1), ("20260601", "a", 2, 5), ("20260603", "a", 1, 9)]
    share = K.referred_share_from_counters(category, spark.createDataFrame(channel, CHANNEL_TOTALS))
    assert _rows(share) == [("20260601", 1, 4, 2, 0.5), ("20260601", 2, 0, 5, None), ("20260602", 1, 3, 0, 0.0)]


def test_late_clicks_are_those_of_an_earlier_day_than_their_arrival(spark):
    midnight = dt.datetime(2026, 6, 2, tzinfo=dt.timezone.utc)
    clicks = [
        ("20260601", 1, midnight),
        ("20260601", 2, midnight + dt.timedelta(hours=23)),
        ("20260530", 1, midnight),
        ("20260601", 0, midnight),
        ("20260602", 1, midnight),
        ("20260603", 1, midnight),
    ]
    late = K.late_click_counts(spark.createDataFrame(clicks, "day string, category_id int, timestamp timestamp"))
    assert _rows(late) == [("20260602", "20260530", 3, 1), ("20260602", "20260601", 1, 2)]
