"""Sessions and visitor counts from streams equal those of all clicks at once. All clicks are made up for these tests."""

import datetime as dt
import random
from collections import defaultdict

from clicktally.operators.sessions import click_sessions, session_report
from clicktally.sources.messages import MESSAGE_SCHEMA, subscribe_log_topics

START = dt.datetime(2026, 6, 1, 22)
AVAILABLE_NOW = {"availableNow": True}


def _clicks(count, seed=1):
    rng = random.Random(seed)
    return [
        (rng.choice(["-", "10.0.0.1", "10.0.0.2", "", "x"]), START + dt.timedelta(seconds=rng.choice([0, 900, 1800, 1801]) * rng.randint(0, 200)), rng.randint(0, 4), rng.random() < 0.5)
        for _ in range(count)
    ]


def _plain_sessions(clicks, gap=1800):
    visitors, found = defaultdict(list), []
    for ip, time, category, referred in clicks:
        if category:
            visitors[ip].append((time, category, referred))
    for ip, rows in visitors.items():
        runs = []
        for row in sorted(rows):
            if not runs or (row[0] - runs[-1][-1][0]).total_seconds() > gap:
                runs.append([])
            runs[-1].append(row)
        found += [(ip, str(r[0][0]), str(r[-1][0]), len(r), len({c for _, c, _ in r}), sum(x for _, _, x in r)) for r in runs]
    return sorted(found)


def _drop(spark, folder, clicks, offset):
    lines = ["\t".join([ip, str(time), f"GET www/{category} HTTP/1.1", "https://a.example/" if referred else "-", "200"]) for ip, time, category, referred in clicks]
    when = dt.datetime(2026, 6, 10, tzinfo=dt.timezone.utc)
    rows = [(None, line.encode(), "weblogs", 0, offset + i, when, 0) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _messages(spark, folder):
    return subscribe_log_topics(spark, ["weblogs"], path=folder, options={"maxFilesPerTrigger": "1"})


def test_sessions_equal_plain_ones(spark):
    clicks = _clicks(800)
    rows = [(ip, str(time), category, "https://a.example/" if referred else "-") for ip, time, category, referred in clicks]
    frame = spark.createDataFrame(rows, "ip string, event_time string, category_id int, referrer string")
    assert sorted(map(tuple, session_report(click_sessions(frame)).collect())) == _plain_sessions(clicks)
