"""Test analytics jobs on small inputs against hand-computed results."""

from datetime import date, datetime, timedelta
from math import hypot

import pytest

from starloom.cli import discover_jobs
from tests import made_up
from tests.support import assert_same_rows, collect_rows


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a named job on input tables given as lists of rows."""
    return lambda job, **tables: discover_jobs()[job](
        spark, made_up.write_tables(tmp_path, tables)
    )


def day(day_num):
    return date(2021, 1, 1) + timedelta(day_num - 1)


def report(day_num, **fields):
    return {
        "date": str(day(day_num)),
        **{name: str(value) for name, value in fields.items()},
    }


def test_peak_concurrency_treats_dropoff_time_as_exclusive(run):
    midnight = datetime(2024, 1, 2)
    spans = [
        (-30, 20),
        (-10, 30),
        (5, 5),
        (10, 30),
        (10, 30),
        (20, 10),
        (15, 0),
        (15, 241),
    ]
    trips = [
        made_up.trip(midnight + timedelta(minutes=start), duration)
        for start, duration in spans
    ]
    assert_same_rows(
        run("trips_in_progress_peak", taxi_trips=trips),
        [
            (date(2024, 1, 1), 2, 1, datetime(2024, 1, 1, 23, 30)),
            (date(2024, 1, 2), 4, 3, datetime(2024, 1, 2, 0, 10)),
        ],
    )


def test_top_routes_break_ties_by_zone_and_look_back_one_calendar_month(run):
    zones_by_month = {1: [*range(1, 12), 3, None], 2: [11, 11, 12], 4: [11]}
    trips = [
        made_up.trip(datetime(2024, month, 5), dolocationid=zone)
        for month, zones in zones_by_month.items()
        for zone in zones
    ]
    january = date(2024, 1, 1)
    february = date(2024, 2, 1)
    tied_zones = enumerate([1, 2, *range(4, 11)], start=2)
    assert_same_rows(
        run("trips_top_routes", taxi_trips=trips),
        [
            (january, 1, 1, 3, 2, 20, 2 / 12, 0),
            *((january, rank, 1, zone, 1, 10, 1 / 12, 0) for rank, zone in tied_zones),
            (february, 1, 1, 11, 2, 20, 2 / 3, 1),
            (february, 2, 1, 12, 1, 10, 1 / 3, 0),
            (date(2024, 4, 1), 1, 1, 11, 1, 10, 1, 0),
        ],
    )


def test_nearest_zone_uses_miles_and_breaks_ties_by_lowest_id(run):
    centers = [(40.78, -73.9), (40.7, -74.0), (40.7, -73.8), (None, -73.9)]
    zones = [{"center_latitude": lat, "center_longitude": lon} for lat, lon in centers]
    trips = [
        {},
        {
            "pickup_latitude": "0",
            "dropoff_latitude": "41.0",
            "dropoff_longitude": "-73.9",
        },
    ]
    assert_same_rows(
        run("trips_nearest_zone", taxi_trips_geo=trips, taxi_zones=zones),
        [(1, 2, 5.24, 1, hypot(5.24, 0.02 * 69)), (2, None, None, 1, 0.22 * 69)],
    )


def test_wave_spans_missing_dates_and_lasts_at_least_two_weeks(run):
    cases_by_day = {1: 5, 8: 9, 14: 9, 21: 4, 30: 50, 42: 50, 50: 0, 60: 5, 80: 5}
    reports = [
        report(day_num, new_cases=count) for day_num, count in cases_by_day.items()
    ]
    assert_same_rows(
        run(
            "epidemic_waves",
            epidemic_daily=[*reports, report(70, new_cases=0, population=0)],
        ),
        [
            ("AAA", 1, day(1), day(14), 14, 180, day(8)),
            ("AAA", 2, day(60), day(80), 21, 100, day(60)),
        ],
    )


def test_calendar_fill_forward_fills_totals_but_not_daily_counts(run):
    reports = [
        report(1, total_cases="NA"),
        report(2, total_cases=90),
        report(4, total_cases="?", total_deaths=1),
    ]
    assert_same_rows(
        run("epidemic_calendar_fill", epidemic_daily=reports),
        [
            ("AAA", day(1), True, 0, 10, None, 2),
            ("AAA", day(2), True, 0, 10, 90, 2),
            ("AAA", day(3), False, 1, None, 90, 2),
            ("AAA", day(4), True, 0, 10, 90, 1),
        ],
    )


def test_total_audit_compares_only_consecutive_days(run):
    cases_by_day = {1: (10, 100), 2: (10, 110.5), 3: (-1, 105), 5: (10, 50)}
    reports = [
        report(day_num, new_cases=new, total_cases=total, new_deaths=0)
        for day_num, (new, total) in cases_by_day.items()
    ]
    issues = "negative_new", "total_fell", "mismatch"
    assert_same_rows(
        run("epidemic_total_audit", epidemic_daily=reports),
        [("AAA", day(3), "cases", issue, -1, 105, 110.5) for issue in issues],
    )


def test_reverting_to_previous_name_creates_new_scd2_version(run):
    reports = [report(1), report(2, location=""), report(3, population="5e4")]
    reports += [report(6, location="aland"), report(9)]
    assert_same_rows(
        run("epidemic_country_history", epidemic_daily=reports),
        [
            ("AAA", 1, "Aland", 50_000, day(1), day(6), False, 2),
            ("AAA", 2, "aland", 50_000, day(6), day(9), False, 1),
            ("AAA", 3, "Aland", 50_000, day(9), None, True, 1),
        ],
    )


def test_case_forecast_extrapolates_exponential_growth(run):
    reports = [report(day_num, new_cases=7 * 2**day_num) for day_num in range(1, 35)]
    reports += [report(day_num, iso_code="FEW") for day_num in range(1, 7)]
    assert_same_rows(
        run("epidemic_case_forecast", epidemic_daily=reports),
        [
            ("AAA", day(day_num), 28, 2, 127 * 2 ** (day_num - 6))
            for day_num in range(35, 49)
        ],
    )


def test_spearman_correlation_depends_only_on_ranks(run):
    columns = "country", "score", "gdp_per_capita", "freedom"
    rows = [dict(zip(columns, values)) for values in ("A112", "B222", "C391")]
    actual_df = run(
        "happiness_factor_correlation", happiness_raw_2019=rows, happiness_raw_2020=[{}]
    )
    assert_same_rows(
        actual_df.filter("pearson IS NOT NULL OR spearman IS NOT NULL"),
        [
            (2019, "gdp", 3, 8 / 76**0.5, 1),
            (2019, "freedom", 3, -(0.75**0.5), -(0.75**0.5)),
        ],
    )
    assert len(collect_rows(actual_df)) == 12
