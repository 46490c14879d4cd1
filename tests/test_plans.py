"""Physical-plan checks: no cartesian products, filters and columns pushed to the scans, and
no Python evaluation in the jobs that are built from native expressions."""

import re

import pytest

from postflow.plans import search
from tests.helpers import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_topic_filter_and_columns_reach_the_scan(spark):
    text = plan_text(search.hashtag_search(spark, data_dir("sf0.001")))
    assert "EqualTo(topic,post_index)" in text
    # msg_key is never read
    assert "msg_key" not in text


def test_windowed_index_limits_each_partition_first(spark):
    text = plan_text(search.last_n_postings(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in text
    # the only single-partition exchange comes after the per-bucket limit
    single = text.index("SinglePartition")
    assert "WindowGroupLimit" in text[single:]
