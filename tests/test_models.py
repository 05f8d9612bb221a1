"""Test approximations, graphs and models against brute force, error bounds and holdout data."""

import json
import math
from collections import Counter, defaultdict
from datetime import datetime
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.crosscheck import expand_macros
from starloom.epidemic.jobs import epidemic_curve_clusters
from starloom.sources.tables import read_table
from starloom.trips import jobs, models
from starloom.trips.forecast import forecast_demand
from tests import brute_force, made_up
from tests.support import assert_same_rows, collect_rows, run_sql

KNOWN_ROUTE_CONDITION = "pulocationid IS NOT NULL AND dolocationid IS NOT NULL"


@pytest.fixture
def is_realistic(data_dir, odd_dir):
    """Return whether the dataset has learnable patterns; the edge-case dataset is noise."""
    return data_dir != odd_dir


def query(sql, data_dir):
    return run_sql(expand_macros(sql), data_dir).fetchall()


def group_rows(rows):
    groups = defaultdict(list)
    for key, *values in rows:
        groups[key].append(values)
    return groups


@pytest.mark.job("trips_duration_quantiles_approx")
def test_duration_quantiles_are_within_half_a_percentile(found, data_dir):
    sql = "SELECT pulocationid, list(trip_duration_minutes) FROM @trips.clean_trips GROUP BY 1"
    durations_by_zone = {
        zone: np.array(minutes) for zone, minutes in query(sql, data_dir)
    }
    assert len(found) == 5 * len(durations_by_zone)
    for zone, percentile, trip_count, minutes in found:
        assert (
            trip_count == len(durations_by_zone[zone])
            and minutes in durations_by_zone[zone]
        )
        assert 100 * np.mean(durations_by_zone[zone] < minutes) <= percentile + 0.5
        assert 100 * np.mean(durations_by_zone[zone] <= minutes) >= percentile - 0.5


@pytest.mark.job("trips_distinct_routes_approx")
def test_distinct_routes_are_within_five_percent(found, data_dir):
    sql = f"""
        SELECT period, date_trunc(period, pickup_date)::DATE, count(*),
            count(DISTINCT (pulocationid, dolocationid))
        FROM (SELECT *, unnest(['day', 'week', 'month']) AS period FROM @trips.clean_trips)
        WHERE pickup_date IS NOT NULL AND {KNOWN_ROUTE_CONDITION} GROUP BY 1, 2"""
    for estimate, exact in zip(
        sorted(found), sorted(query(sql, data_dir)), strict=True
    ):
        assert estimate[:3] == exact[:3] and abs(estimate[3] - exact[3]) <= max(
            2, 0.05 * exact[3]
        )


@pytest.mark.job("trips_stratified_sample")
def test_stratified_sample_takes_one_percent_per_zone(found, data_dir):
    trips = query(
        "SELECT pulocationid, src_row_id, fare_amount FROM @trips.clean_trips", data_dir
    )
    sampled_trips = {(zone, row_id, fare) for zone, _, row_id, fare, _, _ in found}
    assert len(sampled_trips) == len(found) and sampled_trips <= set(trips)
    expected_sizes = {
        zone: math.ceil(len(zone_trips) / 100)
        for zone, zone_trips in group_rows(trips).items()
    }
    assert Counter(row[0] for row in found) == expected_sizes


@pytest.mark.job("trips_iterative_duration_trim")
def test_iterative_duration_outlier_trimming(found, data_dir):
    sql = "SELECT pulocationid, list(micros) FROM @trips.clean_trips WHERE micros > 0 GROUP BY 1"
    expected = []
    for zone, micros in query(sql, data_dir):
        inliers, iterations = brute_force.trim_outliers(micros)
        stats_seconds = [agg_func(inliers) / 1e6 for agg_func in (min, max, np.mean)]
        expected.append((zone, len(micros), len(inliers), iterations, *stats_seconds))
    assert_same_rows(found, expected)


@pytest.mark.job("zone_flow_rank")
def test_zone_pagerank(found, data_dir):
    routes = query(
        f"SELECT pulocationid, dolocationid FROM @trips.clean_trips WHERE {KNOWN_ROUTE_CONDITION}",
        data_dir,
    )
    pickup_counts, dropoff_counts = map(Counter, zip(*routes))
    scores = brute_force.page_rank(Counter(routes))
    expected = [
        (zone, pickup_counts[zone], dropoff_counts[zone], score)
        for zone, score in scores.items()
    ]
    assert_same_rows(found, expected)


@pytest.mark.job("zone_fastest_paths")
def test_fastest_paths(found, data_dir):
    sql = """
        SELECT pulocationid, dolocationid, median(micros) FROM @trips.timed_trips
        WHERE pulocationid <> dolocationid GROUP BY 1, 2 HAVING count(*) >= 3"""
    edges = {(source, target): cost for source, target, cost in query(sql, data_dir)}
    expected = [
        (*pair, cost / 1e6, hops, edges[pair] / 1e6 if pair in edges else None)
        for pair, (cost, hops) in brute_force.shortest_paths(edges).items()
    ]
    assert_same_rows(found, expected)


@pytest.mark.job("country_name_clusters")
def test_name_clusters(found, data_dir):
    keys = [
        key
        for (key,) in query(
            "SELECT name_key FROM @countries.conformed_dimension", data_dir
        )
    ]
    edges = [
        pair for pair in combinations(keys, 2) if brute_force.is_one_edit_apart(*pair)
    ]
    roots = brute_force.connected_components(keys, edges)
    cluster_sizes = Counter(roots.values())
    expected = [(key, root, cluster_sizes[root]) for key, root in roots.items()]
    assert_same_rows(found, expected)


@pytest.mark.job("trips_fare_regression")
def test_fare_regression(found, data_dir):
    sql = """
        SELECT @code(rate_code_id), src_row_id, fare_amount, (trip_distance, minutes)
        FROM @trips.timed_trips"""
    expected = []
    for rate_code, trips in group_rows(query(sql, data_dir)).items():
        ids, fares, features = zip(*trips)
        fitted = (
            brute_force.fitted_values(features, fares)
            if len(ids) >= 30
            else [None] * len(ids)
        )
        expected += [
            (row[0], rate_code, len(ids), *row[1:]) for row in zip(ids, fares, fitted)
        ]
    assert_same_rows(found, expected)


@pytest.mark.parametrize("data_dir", ["sf0.001", "sf0.01", "odd"], indirect=True)
def test_duration_model_beats_median_baseline(spark, data_dir, is_realistic, tmp_path):
    predictions = collect_rows(
        jobs.trips_duration_model(spark, data_dir, str(tmp_path))
    )
    sql = """
        SELECT src_row_id, if(minutes IS NULL, 'repair', 'test'), minutes
        FROM @trips.clean_trips trips LEFT JOIN @trips.timed_trips USING (src_row_id)
        WHERE trips.pickup_date >= if(minutes IS NULL, DATE '0001-01-01', DATE '2024-06-01')"""
    assert_same_rows([row[:3] for row in predictions], query(sql, data_dir))
    assert all(0 <= row[3] <= 240 for row in predictions)

    sql = "SELECT median(minutes) FROM @trips.timed_trips WHERE pickup_date < '2024-06-01'"
    actual, predicted = np.array([row[2:] for row in predictions if row[1] == "test"]).T
    mae = np.abs(actual - predicted).mean()
    metrics = json.loads((tmp_path / "errors.json").read_text())
    assert metrics["mean_absolute_error"] == pytest.approx(mae)
    assert (
        not is_realistic
        or mae <= 0.6 * np.abs(actual - query(sql, data_dir)[0][0]).mean()
    )


@pytest.mark.job("trips_payment_model")
def test_payment_model_beats_class_prior_baseline(found, data_dir, is_realistic):
    sql = """
        SELECT src_row_id, if(payment_type IS NULL, 'repair', 'test'), payment_type
        FROM @trips.clean_trips WHERE pickup_date IS NOT NULL
            AND (payment_type IS NULL
                OR payment_type IN ('1', '2') AND pickup_date >= '2024-06-01')"""
    assert_same_rows([row[:3] for row in found], query(sql, data_dir))
    assert all(0 <= row[3] <= 1 for row in found)
    labels, predicted = np.array(
        [(row[2] == "1", row[3]) for row in found if row[1] == "test"]
    ).T
    assert not is_realistic or np.mean((labels - predicted) ** 2) <= 0.35 * labels.var()


def test_holdout_trips_do_not_leak_into_training(spark, tmp_path):
    train_rows = [made_up.trip(datetime(2024, 5, 1, 8), 10, payment_type="2")] * 20
    holdout_rows = [made_up.trip(datetime(2024, 6, 5, 8), 90, payment_type="1")] * 300
    raw_df = made_up.table(spark, "taxi_trips", train_rows + holdout_rows)
    durations_df = models.predict_durations(raw_df, f"{tmp_path}/a")
    assert durations_df.first().predicted_minutes == pytest.approx(10, rel=1e-12)
    assert (
        models.predict_card_probabilities(raw_df, f"{tmp_path}/b")
        .first()
        .card_probability
        < 0.1
    )
    assert (
        forecast_demand(raw_df, f"{tmp_path}/c")
        .agg(F.max("predicted_trips"))
        .first()[0]
        < 20
    )


@pytest.mark.job("zone_demand_forecast")
def test_demand_forecast_beats_seasonal_naive_baseline(found, data_dir, is_realistic):
    sql = """
        SELECT pickup_location_id, pickup_date - DATE '2024-06-03', trips
        FROM @trips.zone_rolling_demand"""
    counts = Counter({(zone, day): trips for zone, day, trips in query(sql, data_dir)})
    zones = {zone for zone, day in counts if -154 <= day < 0}
    found = [
        (zone, day.day - 3, actual, predicted) for zone, day, actual, predicted in found
    ]
    expected = [(zone, day, counts[zone, day]) for zone in zones for day in range(28)]
    assert_same_rows([row[:3] for row in found], expected)
    assert all(0 <= row[3] < math.inf for row in found)
    model_sse = sum((actual - predicted) ** 2 for _, _, actual, predicted in found)
    baseline_sse = sum(
        (actual - counts[zone, day % 7 - 7]) ** 2 for zone, day, actual, _ in found
    )
    assert not is_realistic or model_sse <= 0.8 * baseline_sse


@pytest.mark.job("pickup_hotspots")
def test_hotspot_clusters_converge_with_low_inertia(found, data_dir, is_realistic):
    found = np.array([row[1:] for row in found])
    sql = """
        SELECT count(*) FROM taxi_trips_geo WHERE @number(pickup_latitude) BETWEEN 40.4 AND 41
            AND @number(pickup_longitude) BETWEEN -74.3 AND -73.5"""
    assert [(len(found),)] == query(sql, data_dir)
    points = found[:, :2] * [69, 52.4]
    labels = found[:, 2]
    centroids = found[:, 3:] * [69, 52.4]
    means = np.array([points[labels == label].mean(axis=0) for label in range(1, 21)])
    assert np.allclose(centroids, means[labels.astype(int) - 1], rtol=0, atol=1e-8)
    inertia = ((points - centroids) ** 2).sum()
    assert ((points[:, None] - means) ** 2).sum(axis=2).min(
        axis=1
    ).sum() >= 0.98 * inertia
    assert not is_realistic or inertia <= 0.12 * len(points) * points.var(axis=0).sum()


def test_curve_clusters_converge_with_low_inertia(spark, data_dir, is_realistic):
    clusters_pdf = (
        epidemic_curve_clusters(spark, data_dir)
        .toPandas()
        .set_index("iso_code")
        .sort_index()
    )
    sql = """
        SELECT iso_code, date_trunc('week', date) AS week, sum(new_cases) AS cases
        FROM @epidemic.panel WHERE new_cases > 0 GROUP BY 1, 2"""
    weekly_pdf = (
        run_sql(expand_macros(sql), data_dir)
        .df()
        .pivot(index="iso_code", columns="week")
        .fillna(0)
    )
    assert clusters_pdf.cases.to_dict() == pytest.approx(
        weekly_pdf.sum(axis=1).to_dict()
    )
    curves = weekly_pdf.to_numpy() / clusters_pdf.cases.to_numpy()[:, None]
    labels = clusters_pdf.cluster.to_numpy() - 1
    means = np.array([curves[labels == label].mean(axis=0) for label in range(4)])
    distances = ((curves[:, None] - means) ** 2).sum(axis=2)
    assert np.allclose(
        clusters_pdf.squared_distance,
        distances[np.arange(len(labels)), labels],
        atol=1e-12,
    )
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.95
    assert (
        not is_realistic
        or clusters_pdf.squared_distance.mean() <= 0.65 * curves.var(axis=0).sum()
    )
