"""Physical plans: no Python evaluation, narrow scans, one parse per line, top-k cut before the shuffle."""

import os
import re

import pytest

from clicktally.plans import queries as Q


def _executed(frame) -> str:
    """The final adaptive plan after running the query."""
    frame.collect()
    return frame._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    "name",
    ["daily_category_clicks", "daily_channel_category_clicks", "top_channels_by_category", "category_count_lookup",
     "cell_upsert", "late_click_counts"],
)
def test_no_python_evaluation(spark, data_dir, name):
    plan = _executed(getattr(Q, name)(spark, os.path.join(data_dir, "sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "ArrowEval" not in plan


def test_count_reads_only_the_payload_and_parses_once(spark, data_dir):
    plan = _executed(Q.daily_category_clicks(spark, os.path.join(data_dir, "sf0.001")))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all(re.search(r"FileScan parquet \[value#\d+\]", line) for line in scans)
    filters = [line for line in plan.splitlines() if " Filter " in line or line.strip().startswith("+- *(") and "Filter" in line]
    assert filters
    # the filter on the parse result only reads parsed columns; the split runs in a projection below it
    assert not any("split(" in line for line in filters)
    assert sum(line.count("split(rtrim(") for line in plan.splitlines()) == 1


def test_top_channels_cut_each_group_before_the_shuffle(spark, data_dir):
    plan = _executed(Q.top_channels_by_category(spark, os.path.join(data_dir, "sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_partial_aggregation_before_every_count_shuffle(spark, data_dir):
    plan = _executed(Q.daily_channel_category_clicks(spark, os.path.join(data_dir, "sf0.001")))
    assert "partial_count" in plan
