"""Sets of lines as words of 64 bits, and the matches of filters kept that way."""

import pytest

from lineyard.jobs import search

LINES = {1, 2, 63, 64, 65, 127, 128, 200, 640}


def test_field_filters_are_counted_without_storing_each_match(spark, small_dir):
    plan = search.field_filter_matches(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "line_no" not in plan.split("Join")[0]
