"""Forecast daily trips per zone as the recent weekly level times day-of-week seasonality."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, datediff, expr, lit

from starloom.operators.series import WEEK_DAYS
from starloom.trips.analysis import compute_daily_zone_demand
from starloom.trips.models import publish_predictions
from starloom.trips.transform import PICKUP_ZONE
from starloom.workspace import checkpoint

# Exponential decay factor: the weight of each week relative to the following week.
WEEKLY_DECAY = 0.93
# Prior strength, in trips, for shrinking a zone's weekday profile towards the citywide profile.
CITY_PRIOR_TRIPS = 500


def forecast_demand(
    raw_df: DataFrame,
    folder: str,
    start_date: date = date(2024, 6, 3),
    history_weeks: int = 22,
    horizon_weeks: int = 4,
) -> DataFrame:
    """Return predicted and actual daily trips per zone from `start_date`, fitted on prior weeks.

    Error is also reported for a seasonal naive baseline that repeats the last training week.
    """
    daily_demand = checkpoint(
        compute_daily_zone_demand(raw_df)
        .withColumn("day", datediff("pickup_date", lit(start_date)))
        .selectExpr(
            PICKUP_ZONE,
            f"floor(day / {WEEK_DAYS}) AS week",
            f"pmod(day, {WEEK_DAYS}) AS weekday",
            "trips",
        )
    )
    history = daily_demand.filter(col("week").between(-history_weeks, -1))
    baseline = history.filter("week = -1").selectExpr(
        PICKUP_ZONE, "weekday", "trips AS baseline_trips"
    )
    forecast = (
        _fit_weekly_profile(history, history_weeks)
        .join(baseline, [PICKUP_ZONE, "weekday"], "left")
        .withColumn("week", expr(f"explode(sequence(0, {horizon_weeks - 1}))"))
        .join(daily_demand, [PICKUP_ZONE, "week", "weekday"], "left")
        .select(
            PICKUP_ZONE,
            expr(
                f"DATE '{start_date}' + ({WEEK_DAYS} * week + weekday) AS forecast_date"
            ),
            expr("coalesce(trips, 0) AS actual_trips"),
            "predicted_trips",
            expr("coalesce(baseline_trips, 0) AS baseline_trips"),
        )
    )
    return publish_predictions(
        forecast,
        folder,
        mean_squared_error="avg(pow(actual_trips - predicted_trips, 2))",
        baseline_error="avg(pow(actual_trips - baseline_trips, 2))",
    ).drop("baseline_trips")


def _fit_weekly_profile(history: DataFrame, num_weeks: int) -> DataFrame:
    """Return `predicted_trips` per `weekday` for every zone in `history`."""
    weighted_df = history.withColumn(
        "weighted", expr(f"trips * pow({WEEKLY_DECAY}D, -1 - week)")
    )
    weekday_sums = array(
        *(
            expr(f"coalesce(sum(if(weekday = {day}, weighted, 0)), 0)")
            for day in range(WEEK_DAYS)
        )
    )
    city_totals = weighted_df.select(weekday_sums).first()[0]
    city_share = lit([trips / (sum(city_totals) or 1) for trips in city_totals])[
        col("weekday")
    ]

    zone_totals = weighted_df.groupBy(PICKUP_ZONE).agg(
        weekday_sums.alias("days"), F.sum("weighted").alias("total")
    )
    level = col("total") / sum(WEEKLY_DECAY**age for age in range(num_weeks))
    share = (col("own") + CITY_PRIOR_TRIPS * city_share) / (
        col("total") + CITY_PRIOR_TRIPS
    )
    return zone_totals.selectExpr("*", "posexplode(days) AS (weekday, own)").select(
        PICKUP_ZONE, "weekday", (level * share).alias("predicted_trips")
    )
