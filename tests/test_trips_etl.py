"""Test trip ETL stages against hand-computed results, plus retry and resume behavior."""

import pytest
from starloom.plans.stages import RunOptions, StageResult, run_stages
from starloom.sources.stored import write_table
from starloom.trips.cleaning import DROPOFF, PICKUP, Limits, clean
from starloom.trips.transform import DURATION, transform
from tests import made_up
from tests.support import collect_rows

INFINITY = float("inf")

# 1 January 2024 is a Monday.
EDGE_CASE_COLUMNS = (
    PICKUP,
    DROPOFF,
    "fare_amount",
    "trip_distance",
    "payment_type",
    "passenger_count",
)
EDGE_CASE_TRIPS = [
    ("2024-01-06 23:50:00", "2024-01-07 00:20:00", "20", "5", "2", "1"),
    ("2024-01-01 08:00:00", "2024-01-01 08:15:00", "10", "2", "1.0", "2"),
    ("2024-01-01 08:00:00", "2024-01-01 08:15:00", "0", "0", "1", "1"),
    ("2024-01-01 08:00:00", "2024-01-01 08:15:00", "500", "2", "1", "1"),
    ("2024-01-01 08:00:00", "2024-01-01 08:15:00", "10", "100", "1", "1"),
    (None, "2024-01-01 08:15:00", "10", "2", "1", "1"),
    ("2024-01-08 08:30:00", "2024-01-08 08:25:00", "9", "3", " 1 ", "1"),
    ("2024-01-02 09:00:00", None, "8", "4", None, None),
    ("2024-01-07 10:00:00", "2024-01-07 15:00:00", "120", "60", "2", "3"),
    ("2024-01-07 10:30:00", "2024-01-07 14:30:00", "100", "40", "4.9", "1"),
    ("not-a-date", "2024-01-01 08:15:00", "6", "1", "None", "1"),
    ("2024-01-05 12:00:00", "2024-01-05 12:00:20", "3", "0.5", "1", "1"),
]


@pytest.fixture(scope="module")
def raw(spark):
    return made_up.table(
        spark, "taxi_trips", [dict(zip(EDGE_CASE_COLUMNS, t)) for t in EDGE_CASE_TRIPS]
    )


def test_durations_round_ties_to_even(spark):
    trips = [
        {DROPOFF: f"2024-01-01 08:00:00.{millis:03d}"} for millis in (3, 9, 15, 16)
    ]
    durations_df = transform(made_up.table(spark, "taxi_trips", trips)).select(DURATION)
    assert collect_rows(durations_df) == [(0.0,), (0.0002,), (0.0002,), (0.0003,)]


def test_cleaning_is_idempotent_and_supports_inclusive_upper_bounds(raw):
    assert clean(clean(raw)).count() == 8
    assert clean(raw, Limits(keep_upper_ends=True)).count() == 10


def test_stage_is_retried_once_and_second_failure_aborts_run(spark, tmp_path):
    calls = []

    def make_stage(name, num_failures):
        def run_stage(_):
            calls.append(name)
            if calls.count(name) <= num_failures:
                raise OSError(name)
            return StageResult()

        return run_stage

    stages = {
        "flaky": make_stage("flaky", 1),
        "broken": make_stage("broken", 2),
        "last": make_stage("last", 0),
    }
    with pytest.raises(OSError, match="broken"):
        run_stages(spark, stages, str(tmp_path))
    assert calls == ["flaky", "flaky", "broken", "broken"]
    run_stages(spark, stages, str(tmp_path), RunOptions(resume=True))
    assert calls[4:] == ["broken", "last"]
    run_stages(spark, stages, str(tmp_path))
    assert calls[6:] == ["flaky", "broken", "last"]


def test_resumes_only_incomplete_runs_with_unchanged_inputs(spark, tmp_path):
    def run_pipeline(last_stage=None, source_version="1", **settings):
        calls = []
        stages = {
            name: lambda _, name=name: calls.append(name) or StageResult()
            for name in "abc"
        }
        options = RunOptions(
            resume=True, source_version=source_version, last_stage=last_stage
        )
        run_stages(spark, stages, str(tmp_path), options, settings)
        return "".join(calls)

    assert list(map(run_pipeline, ["a", "b", None, "b"])) == ["a", "b", "c", "ab"]
    assert run_pipeline("b", source_version="2") == "ab"
    assert run_pipeline(source_version="2", strategy="drop") == "abc"
