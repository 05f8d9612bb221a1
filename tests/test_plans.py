"""Test physical plan properties that matter on a cluster but not on small data."""

from datetime import datetime, timedelta

import pytest

from starloom.epidemic import jobs as epidemic
from starloom.feeds import jobs as feeds
from starloom.operators.columns import literal_table
from starloom.operators.joins import lookup
from starloom.operators.numbering import add_row_numbers_by_id
from starloom.trips import jobs as trips
from starloom.trips.quality import deduplicate_trips
from tests.support import assert_same_rows, data_folder


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_prunes_columns_and_parses_each_column_once(spark):
    plan = get_executed_plan(
        trips.trips_zone_rolling_demand(spark, data_folder("sf0.001"))
    )
    assert "tip_amount" not in plan and "tpep_dropoff_datetime" not in plan
    assert (
        plan.count("RLIKE(fare_amount") == plan.count("RLIKE(tpep_pickup_datetime") == 1
    )


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (trips.trips_layout_union, 0),
        (feeds.file_row_gate, 0),
        (feeds.file_column_gate, 0),
        (feeds.csv_type_inference, 1),
        (trips.trips_dedup_keep_first, 1),
        (trips.trips_charge_audit, 1),
        (epidemic.epidemic_waves, 2),
        (epidemic.epidemic_case_forecast, 2),
    ],
)
def test_jobs_scan_inputs_once_limit_shuffles_and_avoid_python_udfs(
    spark, job, shuffles
):
    plan = get_executed_plan(job(spark, data_folder("sf0.001")))
    assert plan.count("Exchange") == shuffles
    assert plan.count("FileScan") == (2 if job is trips.trips_layout_union else 1)
    assert not any(
        node in plan for node in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


def test_lookup_uses_broadcast_join_only_within_size_threshold(spark, cramped_spark):
    for session, is_broadcast in ((spark, True), (cramped_spark, False)):
        joined_df = lookup(
            session.range(9), session.range(3).selectExpr("id", "-id AS x"), ["id"]
        )
        assert ("BroadcastHashJoin" in get_executed_plan(joined_df)) == is_broadcast


def test_row_numbering_distributes_rows_across_partitions(cramped_spark):
    numbered_df = add_row_numbers_by_id(cramped_spark.range(2_000_000), "id", "number")
    assert "SinglePartition" not in get_executed_plan(numbered_df)
    offsets_df = numbered_df.selectExpr(
        "spark_partition_id() AS task", "number - id AS lead"
    )
    sizes = offsets_df.groupBy("task", "lead").count().collect()
    assert {row.lead for row in sizes} == {1} and max(
        row["count"] for row in sizes
    ) < 1_200_000


@pytest.mark.parametrize(("resends", "shuffles"), [(3, 1), (300, 2)])
def test_deduplication_bounds_partition_size_and_preaggregates_hot_keys(
    cramped_spark, resends, shuffles
):
    # Synthetic records. The last unique record has a hash collision with the duplicated record.
    unique = [*((str(n), "N") for n in range(300)), ("1.0", "N"), (None, "x")]
    duplicates = [("x", (None, "", "NA")[n % 3]) for n in range(resends)]
    arrivals = [
        datetime(2024, 1, 1) + timedelta(minutes=n)
        for n in range(len(unique) + resends)
    ]
    rows = [(n, *payload, arrivals[n]) for n, payload in enumerate(unique + duplicates)]
    schema = (
        "src_row_id bigint, fare_amount string, flag string, received_at timestamp_ntz"
    )
    deduped_df = deduplicate_trips(literal_table(cramped_spark, rows[::-1], schema))

    expected = [
        (*payload, n, arrivals[n], 1, arrivals[n]) for n, payload in enumerate(unique)
    ]
    expected.append(
        ("x", None, len(unique), arrivals[len(unique)], resends, arrivals[-1])
    )
    assert get_executed_plan(deduped_df).count("Exchange") == shuffles
    assert_same_rows(deduped_df, expected)
    sizes = (
        deduped_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert max(row["count"] for row in sizes) <= 40
