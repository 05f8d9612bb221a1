"""Job entry points for the trip tables in `data_dir`.

Jobs that produce output write under `out_dir`, or under a new subdirectory of the shared
directory by default, and return the data read back from storage.
"""

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from starloom.functions import cells
from starloom.operators.numbering import add_row_numbers
from starloom.operators.profiling import profile_text_columns
from starloom.operators.sampling import first_rows
from starloom.plans.database_load import replace_star
from starloom.sources.compaction import TARGET_FILE_BYTES
from starloom.sources.database import Database
from starloom.sources.stored import write_table
from starloom.sources.tables import ROW_ID, read_table
from starloom.trips import (
    analysis,
    anomalies,
    estimates,
    etl,
    forecast,
    incremental,
    layouts,
    maintenance,
    models,
    network,
    quality,
    star,
)
from starloom.trips.cleaning import (
    CITY_BOUNDS,
    COORDINATE_COLUMNS,
    CORE_COLUMNS,
    DROPOFF,
    PICKUP,
    TripCleaner,
    Limits,
    clean,
)
from starloom.trips.transform import (
    DURATION,
    PREVIEW_ROWS,
    TIMESTAMP_COLUMNS,
    TripTransformer,
    clean_trips,
    preview,
)
from starloom.workspace import materialize, resolve_output_folder

log = logging.getLogger(__name__)


def trips_etl(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest, clean, transform and load the trips, and return the fact table.

    This is the feed's regular run. It lands a CSV copy of the table, keeps each stage's output and
    overwrites the three star schema tables as CSV. There is one fact per clean trip, in row order.
    """
    results = etl.run(
        spark, lambda: _trips(spark, data_dir), resolve_output_folder(spark, out_dir)
    )
    return results["load"].tables["fact_trips"].read(spark)


def trips_first_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, rows: int = 1000
) -> DataFrame:
    """Extract the first raw trips by row id to smoke-test downstream stages.

    No cleaning is applied. The extract is written with all columns and must have at least 100 rows.
    """
    raw_trips = _trips(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    extract = (
        etl.ingest_stage(raw_trips, folder, row_limit=rows).tables["raw"].read(spark)
    )
    return add_row_numbers(extract.select(ROW_ID, *CORE_COLUMNS), [ROW_ID], "position")


def trips_clean(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the trips that pass the null, fare and distance rules.

    Downstream stages divide by the distance and rely on a plausible fare. Both columns are cast to
    numbers; other columns are unchanged, and duplicates are kept.
    """
    result = etl.clean_stage(
        _trips(spark, data_dir), resolve_output_folder(spark, out_dir)
    )
    cleaned = result.tables["cleaned"].read(spark)
    value_columns = ["fare_amount", "trip_distance", "payment_type", "passenger_count"]
    return cleaned.select(
        ROW_ID, PICKUP, DROPOFF, *value_columns, "pulocationid", "dolocationid"
    )


def trips_bounding_box_filter(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean the legacy trips, also dropping those that start or end outside the city.

    Their meters often report zero or swapped coordinates, which would distort maps. The bounding
    box is inclusive.
    """
    raw_trips = _read_legacy_trips(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    cleaned = (
        etl.clean_stage(raw_trips, folder, limits=Limits(area=CITY_BOUNDS))
        .tables["cleaned"]
        .read(spark)
    )
    pickup = cells.time(PICKUP).alias("pickup_datetime")
    return cleaned.select(
        ROW_ID, pickup, "fare_amount", "trip_distance", *COORDINATE_COLUMNS
    )


def trips_transform(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strategy: str = "zero",
) -> DataFrame:
    """Write the cleaned trips with columns renamed and cast, and durations repaired.

    Unparseable amounts become 0 and unparseable timestamps become null, so the default `strategy`
    drops no trips.
    """
    cleaned = clean(_trips(spark, data_dir))
    folder = resolve_output_folder(spark, out_dir)
    result = etl.transform_stage(cleaned, folder, strategy=strategy)
    return result.tables["transformed"].read(spark).drop("received_at")


def trips_transform_drop(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the transform, dropping trips with a negative duration.

    Use this where a duration of 0 would be misleading. Trips with an unknown duration are kept.
    """
    transformed = trips_transform(spark, data_dir, out_dir, strategy="drop")
    return transformed.select(
        ROW_ID,
        *TIMESTAMP_COLUMNS,
        DURATION,
        "fare_amount",
        "trip_distance",
        "payment_type",
    )


def trips_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main columns of the first three transformed trips."""
    return preview(
        first_rows(clean_trips(_trips(spark, data_dir)), ROW_ID, PREVIEW_ROWS)
    )


def trips_layout_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, transform and union the current and legacy trips.

    This lets one query span the schema change. Columns missing from a layout are null in its rows.
    """
    raw_by_layout = {
        "zones": _trips(spark, data_dir),
        "geo": _read_legacy_trips(spark, data_dir),
    }
    measures = [DURATION, "fare_amount", "trip_distance", "congestion_surcharge"]
    location_columns = ["pickup_location_id", "pickup_latitude", "pickup_longitude"]
    return layouts.union_layouts(raw_by_layout).select(
        "layout",
        ROW_ID,
        "pickup_datetime",
        "payment_type",
        *measures,
        *location_columns,
    )


def trips_load_star(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the transformed trips, load them into the star schema and return its manifest.

    The manifest is built by reading the output back. It has one row per table and shows whether
    the table's ids are contiguous from 1.
    """
    cleaned = clean(_trips(spark, data_dir))
    folder = resolve_output_folder(spark, out_dir)
    transformed = etl.transform_stage(cleaned, folder, "parquet").tables["transformed"]
    return etl.manifest(spark, etl.load_stage(transformed.read(spark), folder))


def trips_dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time dimension from clean trips, assigning surrogate keys in first-seen order.

    Only observed pairs of pickup hour and weekday get a row. All unparseable pickup timestamps
    share one member with a null hour.
    """
    trips = star.with_star_columns(clean_trips(_trips(spark, data_dir)))
    return star.dimension(trips, "dim_time").table


def trips_dim_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the payment dimension from clean trips, assigning surrogate keys in first-seen order.

    Variants such as `1`, ` 1 ` and `1.0` normalize to one member, and missing codes share another.
    """
    trips = star.with_star_columns(clean_trips(_trips(spark, data_dir)))
    return star.dimension(trips, "dim_payment").table


def trips_load_database(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replace the star schema in the configured database, and return facts joined to dimensions.

    A local session with no configured database uses an embedded one. Infinity cannot be stored in
    the database, so zero-duration trips have a null speed.
    """
    database = Database.configured(spark) or Database.embedded(
        spark, resolve_output_folder(spark, out_dir)
    )
    trips, _ = materialize(
        clean_trips(_trips(spark, data_dir)).select(*star.SOURCE_COLUMNS)
    )
    loaded_tables = replace_star(star.build_star(trips), database)
    return star.with_dimension_values(loaded_tables).select(
        "trip_id", *star.MEMBER_COLUMNS, *star.FACT_MEASURES
    )


def trips_incremental_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    open_from: date | None = None,
) -> DataFrame:
    """Incrementally load new trips into the star schema by arrival month, and return its facts.

    Unlike a full rebuild, this never changes a surrogate key that a report may already have used.
    The month of `open_from` and later months are deferred to a future run.
    """
    raw_trips = _trips(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    return incremental.load_by_month(raw_trips, folder, open_from).select(
        "trip_id",
        ROW_ID,
        "batch_month",
        *star.DIMENSION_IDS.values(),
        "fare_amount",
        "trip_distance",
        DURATION,
    )


def trips_late_partition_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = datetime(2024, 4, 1),
) -> DataFrame:
    """Write trips received before `cutoff`, partitioned by pickup date, then append the rest.

    Some trips arrive weeks late, and only their partitions should be touched. The result has one
    row per pickup date and shows whether the later batch changed it.
    """
    raw_trips = _trips(spark, data_dir)
    path = f"{resolve_output_folder(spark, out_dir)}/trips_by_date"
    is_before_cutoff = expr(f"received_at < TIMESTAMP_NTZ '{cutoff}'")
    maintenance.append_by_pickup_date(
        raw_trips.filter(is_before_cutoff), path, "initial"
    )
    table = maintenance.append_by_pickup_date(
        raw_trips.filter(~is_before_cutoff), path, "later"
    )
    return maintenance.summarize_partition_changes(table.read(), "later")


def trips_store_compaction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Write the trips as daily files, compact them by pickup month, and summarize each month.

    Hundreds of small files slow down every reader. Control totals are read back after compaction.
    """
    path = f"{resolve_output_folder(spark, out_dir)}/trips_by_month"
    table = maintenance.write_daily_files(_trips(spark, data_dir), path)
    return maintenance.summarize_monthly_partitions(
        table, before=table.compact(file_bytes)
    )


def trips_corrections_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the raw trips, merge `taxi_corrections` into them and clean the result.

    Cleaning runs last because a correction can make an invalid trip valid, or vice versa.
    """
    table = maintenance.CorrectableTrips.store(
        _trips(spark, data_dir), resolve_output_folder(spark, out_dir)
    )
    table.merge(read_table(spark, data_dir, "taxi_corrections"))
    return clean_trips(table.current()).select(
        ROW_ID, *maintenance.CORRECTABLE_COLUMNS, "updates", "last_changed_at"
    )


def trips_cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips that each cleaning rule removes.

    A trip is attributed to the first rule it fails, so the three steps add up to the total row.
    """
    return TripCleaner(_trips(spark, data_dir)).funnel()


def trips_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write rejected and accepted trips separately, and return the rejects with the failed rule.

    Values are kept exactly as received so that rejects can be inspected, fixed and reprocessed.
    """
    result = quality.quarantine(
        _trips(spark, data_dir), resolve_output_folder(spark, out_dir)
    )
    rejected = result.tables["rejected"].read(spark)
    return rejected.select(
        ROW_ID, "rule", "fare_amount", "trip_distance", PICKUP, "received_at"
    )


def trips_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that the transform coerces to null or zero.

    The coercion is silent, so source format changes show up here first. There is one row per
    timestamp and measure column, with its first unparseable value.
    """
    return quality.count_parse_failures(_trips(spark, data_dir))


def trips_payment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clean trips per payment code.

    Missing codes are included, which shows how many facts map to the null dimension member.
    """
    return quality.compute_payment_distribution(_trips(spark, data_dir))


def trips_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the repaired durations under both strategies.

    The two rows show how zeroing negative durations, instead of dropping those trips, shifts the
    mean and the exact median.
    """
    return quality.compute_duration_stats(_trips(spark, data_dir))


def trips_transform_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report on a dry run of the transform under both strategies.

    Counts the unknown, negative and over-limit durations before repair, and the rows kept.
    """
    transformer = TripTransformer(clean(_trips(spark, data_dir)))
    log.info(
        "Renamed %s and cast %s", transformer.columns_renamed, transformer.measures_cast
    )
    return quality.build_transform_report(transformer.typed())


def trips_dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate resent trips, keeping the first record received.

    Duplicates differ only in row id and arrival time, and would be double-counted in aggregates.
    """
    deduped = quality.deduplicate_trips(_trips(spark, data_dir))
    return deduped.select(
        ROW_ID, "received_at", PICKUP, "fare_amount", "copies", "last_received_at"
    )


def trips_charge_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile totals with their itemized charges, by vendor and month.

    Discrepancies over half a cent indicate a meter that omits or double-counts a charge.
    """
    return quality.audit_charges(_trips(spark, data_dir))


def trips_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every string column of the raw trips.

    Run this on a new source before choosing rules to find missing, numeric or overly long values.
    """
    return profile_text_columns(_trips(spark, data_dir))


def trips_star_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of the trips by weekday, hour and payment code, with all subtotals.

    Dashboards can read any slice from it. `level` distinguishes subtotals from null members.
    """
    return analysis.build_trip_cube(_trips(spark, data_dir))


def trips_speed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact speed quartiles per pickup zone, day type and hour.

    This shows where and when traffic is slow. Trips whose duration needed repair are excluded.
    """
    return analysis.compute_speed_profile(_trips(spark, data_dir))


def trips_zone_rolling_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's daily trip count, 7-day rolling average and rank.

    The average smooths out weekly seasonality, counting days without trips as 0.
    """
    return analysis.compute_zone_rolling_demand(_trips(spark, data_dir))


def trips_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fares that are outliers for their route.

    A fare can pass the range rule and still be far from the typical fare for its zone pair.
    """
    return analysis.find_fare_outliers(_trips(spark, data_dir))


def trips_top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each month's ten busiest routes.

    Each row includes the route's monthly share and previous month's trip count, to show trends.
    """
    return analysis.find_top_routes(_trips(spark, data_dir))


def trips_district_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips, fares and card tips by origin and destination district.

    Zones that are null, unmatched or missing a district map to `Unknown`, so no trip is dropped.
    """
    return analysis.compute_district_flows(
        _trips(spark, data_dir), _read_zones(spark, data_dir)
    )


def trips_in_progress_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's peak number of concurrent trips.

    This is the minimum number of cabs needed to serve that day's trips.
    """
    return analysis.compute_peak_concurrent_trips(_trips(spark, data_dir))


def trips_nearest_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the nearest pickup and dropoff zones to the legacy trips.

    This lets them be analysed together with the current trips. A pickup or dropoff outside the
    city gets a null zone.
    """
    return layouts.assign_nearest_zones(
        _read_legacy_trips(spark, data_dir), _read_zones(spark, data_dir)
    )


def pickup_hotspots(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster the pickups of the legacy trips into twenty hotspots.

    Hotspots show where demand is concentrated, regardless of zone boundaries. Every pickup in the
    city is returned with its cluster centroid.
    """
    return layouts.cluster_pickup_hotspots(
        _read_legacy_trips(spark, data_dir), resolve_output_folder(spark, out_dir)
    )


def trips_duration_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five duration quantiles per pickup zone.

    This takes one scan and little memory, with a rank error of at most 0.1 percentage points.
    """
    return estimates.estimate_duration_quantiles(_trips(spark, data_dir))


def trips_distinct_routes_approx(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store a route sketch per day, and estimate distinct routes per day, week and month.

    Daily distinct counts are not additive, but their sketches can be merged.
    """
    sketches = estimates.build_daily_route_sketches(_trips(spark, data_dir))
    sketch_table = write_table(
        sketches, f"{resolve_output_folder(spark, out_dir)}/daily_route_sketches"
    )
    return estimates.estimate_distinct_routes(sketch_table.read(spark))


def trips_frequent_routes_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent routes, using a support threshold of 0.15 percent of all trips.

    These routes are candidates for fixed fares or shared rides.
    """
    return estimates.find_frequent_routes(_trips(spark, data_dir))


def trips_stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic one percent sample of the trips, stratified by pickup zone.

    Unlike the first rows, it covers all zones and months. `weight` scales it to the population.
    """
    return estimates.sample_stratified_by_zone(_trips(spark, data_dir))


def trips_iterative_duration_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pickup zone's plausible duration range by trimming outliers until none remain.

    A single citywide cap is too loose for the centre and too strict for the outskirts.
    """
    return estimates.compute_trimmed_duration_ranges(_trips(spark, data_dir))


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the zones by PageRank over trip flows.

    A zone scores high if it receives trips from high-scoring zones. The scores sum to 1.
    """
    return network.compute_zone_page_rank(_trips(spark, data_dir))


def zone_fastest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate travel times between zones as shortest paths over routes with enough trips.

    Most zone pairs have too few trips for a direct estimate. Unreachable pairs are omitted.
    """
    return network.find_fastest_paths(_trips(spark, data_dir))


def trips_fare_regression(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a tariff per rate code and predict the fare of every trip with a valid duration.

    The fitted base fare and per-mile and per-minute rates are stored. Rate codes with fewer than
    30 trips get null expected fares.
    """
    return models.predict_fares(
        _trips(spark, data_dir), resolve_output_folder(spark, out_dir)
    )


def trips_duration_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict durations for held-out trips and trips with an invalid duration.

    Rows with role `repair` can replace the transform's zeroed and capped values; rows with role
    `test` measure prediction error.
    """
    return models.predict_durations(
        _trips(spark, data_dir), resolve_output_folder(spark, out_dir)
    )


def trips_payment_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict card versus cash payment for held-out trips and trips without a payment code.

    Rows with role `repair` can be used to impute null payment types; rows with role `test` measure
    prediction error.
    """
    return models.predict_card_probabilities(
        _trips(spark, data_dir), resolve_output_folder(spark, out_dir)
    )


def zone_demand_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Forecast each zone's daily trips four weeks ahead, and return forecasts with actuals.

    The four weeks are held out of training, so the stored error is out-of-sample.
    """
    return forecast.forecast_demand(
        _trips(spark, data_dir), resolve_output_folder(spark, out_dir)
    )


def trips_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each clean trip for inconsistency between its fare, distance, duration and route.

    The range rules check one column at a time and miss, say, 80 miles in ten minutes. Each trip
    gets a z-score per check, an overall `score`, its `worst_check` and an `is_anomalous` flag.
    """
    return anomalies.anomaly_scores(_trips(spark, data_dir))


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taxi_trips")


def _read_legacy_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taxi_trips_geo")


def _read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taxi_zones")
