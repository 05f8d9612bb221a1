"""Analytical queries on taxi trips. Each takes the raw trips table as input."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, hour, rank, row_number

from starloom.functions import cells
from starloom.functions.clock import is_weekend, period_start
from starloom.functions.ratios import per_hour, per_unit, percentage
from starloom.operators.numbering import with_running_totals_by_group
from starloom.operators.order_statistics import exact_quantiles, with_outlier_side
from starloom.operators.series import WEEK_DAYS, trailing_days
from starloom.sources.tables import ROW_ID
from starloom.trips.star import with_star_columns
from starloom.trips.transform import (
    DURATION,
    ROUTE_COLUMNS,
    clean_trips,
    get_trips_with_valid_pickup,
    get_trips_with_valid_duration,
    filter_known_routes,
)
from starloom.workspace import checkpoint

CARD, CASH = "1", "2"
UNKNOWN_DISTRICT = "Unknown"
RAW_ROUTE_ALIASES = (
    "pickup_location_id AS pulocationid",
    "dropoff_location_id AS dolocationid",
)


def build_trip_cube(raw_df: DataFrame) -> DataFrame:
    """Build a trip cube over weekday, hour and payment type, with the grouping ID in `level`.

    Trips are pre-aggregated at the finest grain, so the 8x expansion applies only to aggregates.
    """
    dimensions = ["day_of_week", "hour", "payment_type"]
    base_aggregates = (
        with_star_columns(clean_trips(raw_df), infinite_speed=False)
        .groupBy(*dimensions)
        .agg(
            expr("count(*) AS trips"),
            expr("sum(fare_amount) AS fares"),
            expr("sum(trip_distance) AS miles"),
            expr(f"sum({DURATION}) AS minutes"),
            expr("sum(speed_mph) AS speeds"),
            expr("count(speed_mph) AS trips_with_speed"),
        )
    )
    measures = {
        "trips": "sum(trips)",
        "fare_sum": "sum(fares)",
        "distance_sum": "sum(miles)",
        "avg_duration_minutes": "sum(minutes) / sum(trips)",
        "avg_speed_mph": "try_divide(sum(speeds), sum(trips_with_speed))",
    }
    cube = base_aggregates.cube(*dimensions).agg(
        expr("int(grouping_id()) AS level"),
        *(expr(f"{sql} AS {name}") for name, sql in measures.items()),
    )
    return cube.select("level", *dimensions, *measures)


def compute_speed_profile(raw_df: DataFrame) -> DataFrame:
    """Compute exact speed quartiles and median fare/mile by pickup zone, weekend flag and hour."""
    group_cols = ["pickup_location_id", "is_weekend", "hour"]
    unpivoted_df = (
        get_trips_with_valid_duration(raw_df)
        .withColumns(
            {
                "is_weekend": is_weekend("pickup_datetime"),
                "hour": hour("pickup_datetime"),
                "speed": per_hour("trip_distance", "minutes"),
                "fare_per_mile": per_unit("fare_amount", "trip_distance"),
            }
        )
        .unpivot(group_cols, ["speed", "fare_per_mile"], "measure", "value")
    )
    quantiles = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    output_stats = [
        *(("speed", name) for name in quantiles),
        ("fare_per_mile", "median"),
    ]
    return (
        exact_quantiles(unpivoted_df, [*group_cols, "measure"], "value", quantiles)
        .groupBy(*group_cols)
        .agg(
            expr("max(observations) AS trips"),
            *(
                expr(f"max(if(measure = '{m}', {q}, NULL)) AS {m}_{q}")
                for m, q in output_stats
            ),
        )
    )


def compute_daily_zone_demand(raw_df: DataFrame) -> DataFrame:
    """Aggregate trips and fares by pickup zone and date, excluding null zones."""
    return (
        get_trips_with_valid_pickup(raw_df)
        .filter("pickup_location_id IS NOT NULL")
        .groupBy(
            "pickup_location_id",
            period_start("pickup_datetime", "day").alias("pickup_date"),
        )
        .agg(expr("count(*) AS trips"), expr("sum(fare_amount) AS fare_sum"))
    )


def compute_zone_rolling_demand(raw_df: DataFrame) -> DataFrame:
    """Compute each zone's daily trip count, 7-day rolling average and daily rank.

    Both windows run over daily aggregates rather than individual trips, keeping partitions small.
    """
    rolling_window = trailing_days("pickup_location_id", "pickup_date")
    rank_window = Window.partitionBy("pickup_date").orderBy(desc("trips"))
    return compute_daily_zone_demand(raw_df).withColumns(
        {
            "trips_avg7": F.sum("trips").over(rolling_window) / WEEK_DAYS,
            "day_rank": rank().over(rank_window).cast("bigint"),
        }
    )


def find_fare_outliers(raw_df: DataFrame) -> DataFrame:
    """Return trips whose fare is outside the interquartile range (IQR) fences for their route."""
    trips = filter_known_routes(clean_trips(raw_df)).select(
        ROW_ID, *ROUTE_COLUMNS, "fare_amount"
    )
    outliers = with_outlier_side(trips, ROUTE_COLUMNS, "fare_amount").filter(
        "side <> 'inside'"
    )
    return outliers.selectExpr(
        ROW_ID,
        *RAW_ROUTE_ALIASES,
        "fare_amount",
        "q1",
        "q3",
        "observations AS route_trips",
        "side",
    )


def find_top_routes(raw_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's busiest routes with their share of trips and prior-month trip count."""
    monthly_df = checkpoint(
        filter_known_routes(get_trips_with_valid_pickup(raw_df))
        .groupBy(
            period_start("pickup_datetime", "month").alias("month"), *ROUTE_COLUMNS
        )
        .agg(expr("count(*) AS trips"), expr("sum(fare_amount) AS fare_sum"))
    )
    rank_window = Window.partitionBy("month").orderBy(desc("trips"), *ROUTE_COLUMNS)
    monthly_totals = monthly_df.groupBy("month").agg(expr("sum(trips) AS month_trips"))
    prev_month_df = monthly_df.selectExpr(
        "add_months(month, 1) AS month", *ROUTE_COLUMNS, "trips AS earlier_trips"
    )
    return (
        monthly_df.withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
        .join(monthly_totals, "month")
        .join(prev_month_df, ["month", *ROUTE_COLUMNS], "left")
        .selectExpr(
            "month",
            "position",
            *RAW_ROUTE_ALIASES,
            "trips",
            "fare_sum",
            "trips / month_trips AS share",
            "coalesce(earlier_trips, 0) AS previous_trips",
        )
    )


def compute_district_flows(raw_df: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trips, fares and card tips by pickup and dropoff district.

    Trips are pre-aggregated so that the zone lookup runs per route rather than per trip.
    """
    measures = {
        "trips": "1",
        "fare_sum": "fare_amount",
        "miles": "trip_distance",
        "card_tips": f"if(payment_type = '{CARD}', tip_amount, NULL)",
        "card_fares": f"if(payment_type = '{CARD}', fare_amount, NULL)",
    }
    routes = clean_trips(raw_df).groupBy(*ROUTE_COLUMNS)
    routes = routes.agg(
        *(expr(f"sum({sql}) AS {name}") for name, sql in measures.items())
    )
    district_cols = ["pickup_district", "dropoff_district"]
    for zone_col, district_col in zip(ROUTE_COLUMNS, district_cols):
        districts = zones.select("location_id", cells.present("district")).toDF(
            zone_col, district_col
        )
        routes = routes.join(districts, zone_col, "left")
    outbound_trips = F.sum("trips").over(Window.partitionBy("pickup_district"))
    return (
        routes.fillna(UNKNOWN_DISTRICT, district_cols)
        .groupBy(*district_cols)
        .agg(*(expr(f"sum({name}) AS {name}") for name in measures))
        .select(
            *district_cols,
            "trips",
            "fare_sum",
            expr("fare_sum / miles AS fare_per_mile"),
            (col("trips") / outbound_trips).alias("outbound_share"),
            percentage("card_tips", "card_fares").alias("card_tip_pct"),
        )
    )


def compute_peak_concurrent_trips(raw_df: DataFrame) -> DataFrame:
    """Compute each day's peak number of concurrent trips and the first pickup time to reach it.

    Uses a running sum of +1 at each pickup and -1 at each dropoff. Trips that span midnight add
    another +1 at midnight, so each day can be summed independently.
    """
    midnight = "CAST(date(dropoff_datetime) AS timestamp_ntz)"
    deltas = (
        get_trips_with_valid_duration(raw_df)
        .selectExpr(
            f"""stack(3,
            pickup_datetime, 1, 1,
            dropoff_datetime, -1, 0,
            {midnight}, int(pickup_datetime < {midnight}), 0) AS (moment, change, started)"""
        )
        .filter("change <> 0")
        .groupBy("moment")
        .agg(expr("sum(change) AS change"), expr("sum(started) AS started"))
        .withColumn("pickup_date", period_start("moment", "day"))
    )
    minute = 60 * hour("moment") + F.minute("moment")
    second = 60 * minute + F.second("moment")
    return (
        with_running_totals_by_group(
            deltas, ["pickup_date"], "moment", "change", [second, minute]
        )
        .filter("started > 0")
        .withColumn("load", expr("weight_before + change"))
        .groupBy("pickup_date")
        .agg(
            expr("sum(started) AS trips_started"),
            expr("max(load) AS peak_load"),
            expr("min_by(moment, (-load, moment)) AS peak_at"),
        )
    )
