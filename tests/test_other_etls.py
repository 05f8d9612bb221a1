"""Test the epidemic ETL's rolling averages against hand-computed results."""

import pytest
from starloom.epidemic import panel
from tests import made_up
from tests.support import assert_same_rows


def test_rolling_average_window_spans_calendar_days_not_rows(spark):
    rows = [
        {"date": f"2021-01-0{d}", "new_cases": n}
        for d, n in ((1, "10"), (7, "20"), (8, "60"))
    ]
    actual_df = panel.with_rolling_averages(
        panel.build_panel(made_up.table(spark, "epidemic_daily", rows))
    )
    assert_same_rows(actual_df.select("new_cases_avg7"), zip([10, 15, 40]))
