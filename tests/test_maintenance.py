"""Tests for table maintenance under replayed, out-of-order and interrupted updates."""

from datetime import date, datetime

import pytest

from starloom.crosscheck import expand_macros
from starloom.epidemic import revisions
from starloom.sources import filesystem
from starloom.sources.compaction import AppendOnlyTable
from starloom.sources.tables import read_table
from starloom.trips import jobs, maintenance
from starloom.trips.incremental import IncrementalStarSchema, load_by_month
from starloom.trips.transform import clean_trips
from tests import made_up
from tests.support import (
    assert_same_rows,
    data_folder,
    snapshot_parquet_files,
    collect_rows,
    run_sql,
)


def written_bytes_ratio(baseline, path):
    """Return the size of new or rewritten files under `path` divided by the `baseline` size."""
    written_files = snapshot_parquet_files(path).items() - baseline.items()
    return sum(size for _, (size, _) in written_files) / sum(
        size for size, _ in baseline.values()
    )


def test_incremental_load_preserves_surrogate_keys_across_replays_and_failures(
    spark, tmp_path, monkeypatch
):
    def make_batch(*payment_codes):
        rows = [{"payment_type": code} for code in payment_codes]
        return clean_trips(made_up.table(spark, "taxi_trips", rows))

    def fail_write(*_):
        raise OSError

    star = IncrementalStarSchema(spark, str(tmp_path))
    assert star.load("first", make_batch("2", None))
    assert not star.load("first", make_batch("2", None))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(filesystem, "write_json", fail_write)
        star.load("second", make_batch("9", "8", "7"))
    assert star.read()["fact_trips"].count() == 2

    assert star.load("second", make_batch("1", "2"))
    tables = star.read()
    assert_same_rows(tables["dim_payment"], [(1, "2"), (2, None), (3, "1")])
    assert_same_rows(tables["dim_time"], [(1, 8, 0, False)])
    fact_df = tables["fact_trips"].select("trip_id", "payment_id")
    assert_same_rows(fact_df, [(1, 1), (2, 2), (3, 3), (4, 1)])


def test_open_month_is_deferred_to_later_load(spark, tmp_path):
    rows = [
        made_up.trip(datetime(2024, month, day))
        for month, day in ((2, 1), (1, 31), (2, 20))
    ]
    initial_df = made_up.table(spark, "taxi_trips", rows[:2])
    assert (
        load_by_month(initial_df, str(tmp_path), open_from=date(2024, 2, 10)).count()
        == 1
    )
    fact_df = load_by_month(made_up.table(spark, "taxi_trips", rows), str(tmp_path))
    assert_same_rows(fact_df.select("trip_id", "src_row_id"), [(1, 2), (2, 1), (3, 3)])


def test_reloading_month_appends_late_trips_and_preserves_ids(spark, tmp_path):
    initial_rows = [
        made_up.trip(datetime(2024, month, 5), src_row_id=10 * month)
        for month in (1, 2)
    ]
    late_rows = [
        made_up.trip(datetime(2024, 1, 9), src_row_id=row_id, payment_type="2")
        for row_id in (5, 30)
    ]
    load_by_month(made_up.table(spark, "taxi_trips", initial_rows), str(tmp_path))
    for _ in range(2):
        fact_df = load_by_month(
            made_up.table(spark, "taxi_trips", initial_rows + late_rows), str(tmp_path)
        )
    ids_df = fact_df.selectExpr(
        "trip_id", "src_row_id", "payment_id", "month(batch_month)"
    )
    assert_same_rows(
        ids_df, [(1, 10, 1, 1), (2, 20, 1, 2), (3, 5, 2, 1), (4, 30, 2, 1)]
    )


def test_late_batch_appends_idempotently_to_affected_partitions_only(spark, tmp_path):
    pickup_times = [datetime(2024, 1, day) for day in (1, 2, 2, 3)]
    rows = [*map(made_up.trip, pickup_times), {"tpep_pickup_datetime": "junk"}]
    raw_df = made_up.table(spark, "taxi_trips", rows)
    path = tmp_path / "trips"
    maintenance.append_by_pickup_date(
        raw_df.filter("src_row_id <= 2"), str(path), "initial"
    )
    initial_files = snapshot_parquet_files(path)
    for _ in range(2):
        table = maintenance.append_by_pickup_date(
            raw_df.filter("src_row_id > 2"), str(path), "late"
        )
    assert initial_files.items() <= snapshot_parquet_files(path).items()
    assert len(snapshot_parquet_files(path / "pickup_date=2024-01-01")) == 1
    assert_same_rows(
        maintenance.summarize_partition_changes(table.read(), "late").select(
            "pickup_date", "status", "trips"
        ),
        [
            (date(2024, 1, 1), "untouched", 1),
            (date(2024, 1, 2), "refreshed", 2),
            (date(2024, 1, 3), "new", 1),
            (None, "new", 1),
        ],
    )


def test_merge_handles_out_of_order_and_replayed_corrections(spark, tmp_path):
    trips = [{"fare_amount": "0"}, {}, {"received_at": datetime(2024, 3, 4)}]
    raw_df = made_up.table(spark, "taxi_trips", trips)
    table = maintenance.CorrectableTrips.store(raw_df, str(tmp_path))
    initial_files = snapshot_parquet_files(tmp_path / "trips")
    changes_df = made_up.table(
        spark,
        "taxi_corrections",
        [
            {"src_row_id": 1, "fare_amount": "11", "trip_distance": "7"},
            {"src_row_id": 2, "fare_amount": "99", "changed_at": datetime(2024, 9, 1)},
            {"src_row_id": 1, "fare_amount": "12"},
            {"src_row_id": 2, "change_type": "void"},
            {"src_row_id": 3, "change_type": "VOID"},
            {"src_row_id": 77},
        ],
    )
    table.merge(changes_df.filter("change_id > 2"))
    table.merge(changes_df)
    merged_files = snapshot_parquet_files(tmp_path)
    table.merge(changes_df)

    assert snapshot_parquet_files(tmp_path) == merged_files
    assert initial_files and initial_files.items() <= merged_files.items()
    current_df = table.current().select(
        "src_row_id", "fare_amount", "trip_distance", "updates"
    )
    assert_same_rows(current_df, [(1, "12", "7", 2), (3, "10", "2", 0)])
    quarantined_df = spark.read.parquet(str(tmp_path / "set_aside")).select(
        "change_id", "problem"
    )
    assert_same_rows(quarantined_df, [(5, "other_type"), (6, "unknown_trip")])


def test_out_of_order_revisions_refresh_rolling_averages_across_partitions(
    spark, tmp_path
):
    dates = ["2020-12-31", "2021-01-01", "2021-01-31", "2021-02-02", "2021-04-15"]
    raw_df = made_up.table(spark, "epidemic_daily", [{"date": day} for day in dates])
    table = revisions.store_panel(raw_df, str(tmp_path / "panel"))
    december_files = snapshot_parquet_files(tmp_path / "panel" / "period=2020-12-01")
    revisions_df = made_up.table(
        spark,
        "epidemic_revisions",
        [
            {"date": "2021-04-15", "new_cases": "5"},
            {"date": "2021-04-15", "change_type": "delete"},
            {"date": "2021-01-31", "new_cases": "30"},
            {"date": "2021-01-01", "new_cases": "NA"},
            {"date": "someday"},
            {"date": "0001-01-01", "change_type": "delete"},
            {"date": "9999-12-31", "change_type": "delete"},
        ],
    )
    for batch_df in (revisions_df.filter("revision_id > 1"), revisions_df):
        revisions.apply_revisions(table, batch_df, str(tmp_path / "set_aside"))

    assert (
        december_files
        and december_files.items() <= snapshot_parquet_files(tmp_path).items()
    )
    assert_same_rows(
        table.current().selectExpr("string(date)", "version_id", "new_cases_avg7"),
        [
            (dates[0], None, 10),
            (dates[1], 4, 10),
            (dates[2], 3, 30),
            (dates[3], None, 20),
        ],
    )
    quarantined_df = spark.read.parquet(str(tmp_path / "set_aside")).select(
        "date", "problem"
    )
    assert_same_rows(quarantined_df, [("someday", "bad_key")])


def test_sparse_corrections_have_low_write_amplification_and_survive_compaction(
    spark, tmp_path
):
    raw_df = read_table(spark, data_folder("sf0.01"), "taxi_trips")
    table = maintenance.CorrectableTrips.store(raw_df, str(tmp_path), block_rows=1000)
    row_ids = sorted(row_id for (row_id,) in collect_rows(raw_df.select("src_row_id")))[
        ::8000
    ]
    initial_files = snapshot_parquet_files(tmp_path)
    changes = [{"src_row_id": row_id, "fare_amount": "77.125"} for row_id in row_ids]
    table.merge(made_up.table(spark, "taxi_corrections", changes))
    assert written_bytes_ratio(initial_files, tmp_path) < 0.03

    table.compact()
    assert 0.03 < written_bytes_ratio(initial_files, tmp_path) < 0.4
    assert not snapshot_parquet_files(tmp_path / "net_changes")
    older_change = {
        "change_id": -1,
        "src_row_id": row_ids[0],
        "fare_amount": "5",
        "trip_distance": "9",
    }
    table.merge(made_up.table(spark, "taxi_corrections", [older_change]))
    updated_df = (
        table.current()
        .filter("updates > 0")
        .select("src_row_id", "fare_amount", "updates")
    )
    assert_same_rows(
        updated_df,
        [(row_id, "77.125", 1 + (row_id == row_ids[0])) for row_id in row_ids],
    )


def test_sparse_revisions_have_low_write_amplification_and_survive_compaction(
    spark, tmp_path
):
    raw_df = read_table(spark, data_folder("sf0.1"), "epidemic_daily")
    table = revisions.store_panel(raw_df, str(tmp_path / "panel"))
    keys = sorted(collect_rows(table.current().select("iso_code", "date")))
    initial_files = snapshot_parquet_files(tmp_path)
    revision_batch = [
        {"iso_code": code, "date": str(day)} for code, day in keys[50::20_000]
    ]
    revision_batch = made_up.table(spark, "epidemic_revisions", revision_batch)
    revisions.apply_revisions(table, revision_batch, str(tmp_path / "set_aside"))
    assert 0 < written_bytes_ratio(initial_files, tmp_path) < 0.03

    def compute_checksum():
        return table.current().selectExpr("count(*)", "bit_xor(xxhash64(*))").first()

    merged_files = snapshot_parquet_files(tmp_path)
    expected_checksum = compute_checksum()
    revisions.apply_revisions(table, revision_batch, str(tmp_path / "set_aside"))
    assert snapshot_parquet_files(tmp_path) == merged_files
    table.compact()
    assert compute_checksum() == expected_checksum
    assert spark.read.parquet(str(tmp_path / "panel")).count() == len(keys)


def test_compaction_writes_one_file_per_small_monthly_partition(spark, odd_dir):
    sql = expand_macros("""
        SELECT date_trunc('month', pickup_datetime)::DATE, count(DISTINCT received_at::DATE),
            count(*), sum(fare_amount), min(src_row_id), max(src_row_id),
            count(DISTINCT received_at::DATE), 1
        FROM @trips.clean_trips GROUP BY 1""")
    monthly_df = jobs.trips_store_compaction(spark, odd_dir)
    assert_same_rows(monthly_df.drop("bytes_after"), run_sql(sql, odd_dir).fetchall())


def test_compaction_recovers_from_interruption_and_skips_compacted_partitions(
    spark, tmp_path, monkeypatch
):
    pickup_times = [datetime(2024, 1, 1 + n % 12, n % 20) for n in range(60)] + [
        datetime(2024, 2, 1)
    ]
    raw_df = made_up.table(spark, "taxi_trips", list(map(made_up.trip, pickup_times)))
    table = maintenance.write_daily_files(raw_df, str(tmp_path / "trips"))
    trips = collect_rows(table.read())
    february_files = snapshot_parquet_files(tmp_path / "trips" / "folder=2024-02-01")
    file_bytes = table.sizes()["2024-01-01"].bytes // 4
    original_write = AppendOnlyTable._write

    def interrupt_write(self, df, sizes, file_bytes, overwrite):
        original_write(
            self, df.limit(7) if self == table else df, sizes, file_bytes, overwrite
        )
        if self == table:
            raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(AppendOnlyTable, "_write", interrupt_write)
        table.compact(file_bytes)
    table.compact(file_bytes)
    assert_same_rows(table.read(), trips)
    assert all(size.is_compact(file_bytes) for size in table.sizes().values())

    compacted_files = snapshot_parquet_files(tmp_path)
    table.compact(file_bytes)
    assert (
        february_files.items()
        <= compacted_files.items()
        == snapshot_parquet_files(tmp_path).items()
    )
