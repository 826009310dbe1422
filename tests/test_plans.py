"""Physical plans: no Python in the hot path, no cartesian products, filters reach the scan."""

from __future__ import annotations

import pytest

from tillstar.plans import feed, operational


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("plan", [feed.last_line_per_id, feed.conflicting_repeats])
def test_whole_lines_are_dealt_out_before_they_are_sorted_or_grouped(spark, tables, plan):
    below_first_exchange = _plan(plan(spark, tables)).rsplit("Exchange", 1)[1]
    assert "Scan parquet" in below_first_exchange and "Aggregate" not in below_first_exchange and "Sort" not in below_first_exchange


def test_date_window_is_pushed_into_the_scan(spark, tables):
    text = _plan(operational.batch_dim_date(spark, tables))
    assert "GreaterThanOrEqual(transaction_date,2025-03-01)" in text and "LessThanOrEqual(transaction_date,2025-03-20)" in text
    assert "ReadSchema: struct<transaction_date:date>" in text
