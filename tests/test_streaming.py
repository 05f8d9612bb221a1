"""Test streaming loads under restarts, replayed batches and clock skew."""

from datetime import datetime, timedelta

import pytest

from starloom.crosscheck import expand_macros, load_sql
from starloom.streaming import jobs, runner
from starloom.streaming.epidemic import RollingMetricsLoad
from starloom.streaming.files import FileIngestionLoad
from starloom.streaming.trips import DeduplicationLoad, HourlyDemandLoad
from tests import made_up
from tests.support import (
    assert_same_rows,
    snapshot_parquet_files,
    collect_rows,
    run_sql,
)

NOON = datetime(2024, 5, 1, 12)


def test_star_load_stores_each_trip_once_and_quarantines_rejected_rows(
    spark, odd_dir, tmp_path
):
    facts_df = jobs.stream_trips_star_load(spark, odd_dir, str(tmp_path))
    expected = run_sql(load_sql("streaming.streamed_facts"), odd_dir).fetchall()
    assert_same_rows(facts_df.drop("time_id", "payment_id"), expected)
    for columns in (["time_id", "hour", "day_of_week"], ["payment_id", "payment_type"]):
        dim_rows = set(collect_rows(facts_df.select(*columns)))
        assert (
            len({r[0] for r in dim_rows})
            == len({r[1:] for r in dim_rows})
            == len(dim_rows)
        )

    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    rejected = run_sql(
        expand_macros("SELECT src_row_id, rule FROM @trips.rejected_trips"), odd_dir
    )
    assert_same_rows(quarantine_df.select("src_row_id", "rule"), rejected.fetchall())
    assert (
        quarantine_df.select("batch").distinct().count()
        == runner.DEFAULT_REPLAY_BATCHES
    )
    assert jobs.stream_trips_star_load(spark, odd_dir, str(tmp_path)).count() == len(
        expected
    )


@pytest.mark.parametrize(
    ("load_type", "table", "rows"),
    [
        (
            DeduplicationLoad,
            "taxi_trips",
            [{}, {"fare_amount": "10.0"}, {"pulocationid": None}],
        ),
        (HourlyDemandLoad, "taxi_trips", [{}, {}, {"pulocationid": None}]),
        (
            RollingMetricsLoad,
            "epidemic_daily",
            [{}, {"new_cases": "20"}, {"date": "2021-01-02"}],
        ),
        (
            FileIngestionLoad,
            "feed_files",
            [{"body": None}, {"body": ""}, {"body": "a\n1"}],
        ),
    ],
)
def test_batch_replay_is_idempotent(spark, tmp_path, load_type, table, rows):
    load = load_type(spark, str(tmp_path))
    batch_df = made_up.table(spark, table, rows)
    load.load_batch(batch_df, 0)
    initial_rows = collect_rows(load.result())
    load.load_batch(batch_df, 0)
    assert len(initial_rows) == 2
    assert_same_rows(load.result(), initial_rows)


@pytest.mark.parametrize("direction", [1, -1])
def test_hourly_demand_is_independent_of_batch_order(spark, tmp_path, direction):
    load = HourlyDemandLoad(spark, str(tmp_path))
    inbox_dir = str(tmp_path / "inbox")
    late_cutoff = NOON - timedelta(hours=72)
    future = NOON.replace(year=2061)
    too_late = late_cutoff - timedelta(seconds=1)
    january = NOON.replace(month=1)
    batches = [
        [(future, future), (NOON, NOON), (NOON, future)],
        [(NOON, NOON), (NOON, late_cutoff), (NOON, too_late)],
        [(january, january)],
    ]
    for batch in batches[::direction]:
        rows = [
            made_up.trip(pickup, received_at=received_at)
            for received_at, pickup in batch
        ]
        trips_df = made_up.table(spark, "taxi_trips", rows)
        trips_df.write.mode("append").parquet(inbox_dir)
        runner.process_available(
            load, runner.read_inbox(spark, inbox_dir, trips_df.schema)
        )

    single_trip_rows = [(hour, 1, 1, 10, 2) for hour in (late_cutoff, january, future)]
    assert_same_rows(load.result(), [(NOON, 1, 2, 20, 4), *single_trip_rows])
    quarantine_df = spark.read.parquet(str(tmp_path / "not_on_time")).select(
        "pickup_datetime"
    )
    assert_same_rows(quarantine_df, [(future,), (too_late,)])


def test_repeated_replay_ingests_new_source_rows(spark, tmp_path):
    trips = [made_up.trip(NOON - timedelta(minutes=minutes)) for minutes in range(20)]
    for row_count in (10, 20):
        data_dir = made_up.write_tables(tmp_path, {"taxi_trips": trips[:row_count]})
        assert (
            jobs.stream_trips_dedup(spark, data_dir, f"{tmp_path}/out").count()
            == row_count
        )


def test_late_trip_deduplication_reads_only_its_date_partition(spark, tmp_path):
    trips = [made_up.trip(NOON + timedelta(days)) for days in range(4)]
    load = DeduplicationLoad(spark, str(tmp_path))
    load.load_batch(made_up.table(spark, "taxi_trips", trips), 0)
    partition_dir = tmp_path / "distinct_trips" / f"period={NOON.date()}"
    for path in (
        snapshot_parquet_files(tmp_path).keys()
        - snapshot_parquet_files(partition_dir).keys()
    ):
        path.write_text("made up for the test, so that reading this file fails")
    late_trips = [trips[0], made_up.trip(NOON, minutes=16)]
    load.load_batch(made_up.table(spark, "taxi_trips", late_trips), 1)
    assert spark.read.parquet(str(partition_dir)).count() == 2
