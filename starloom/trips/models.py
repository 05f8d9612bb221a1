"""Predictive trip models, with persistence, scoring from saved models and test error reporting."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, expr, lit, ln, when

from starloom.functions import cells
from starloom.operators.backoff import BackoffModel
from starloom.operators.joins import lookup
from starloom.operators.regression import fit_least_squares, fitted_value
from starloom.sources import filesystem
from starloom.sources.stored import write_table
from starloom.sources.tables import ROW_ID
from starloom.trips.analysis import CARD, CASH
from starloom.trips.star import with_star_columns
from starloom.trips.transform import (
    MAX_MINUTES,
    get_trips_with_valid_pickup,
    get_trips_with_valid_duration,
    with_minutes,
)
from starloom.workspace import materialize, observe_metrics

log = logging.getLogger(__name__)

TEST_START_DATE = date(2024, 6, 1)
MIN_TARIFF_TRIPS = 30
TARIFF_FEATURES = ("trip_distance", "minutes")

# Knots, in miles, of the duration curve, which is piecewise linear on a log-log scale.
DISTANCE_KNOTS = (0.5, 2, 8, 24)
# Weight, in trips, of the prior that shrinks each hourly traffic factor towards 1.
TRAFFIC_PRIOR_TRIPS = 5

CARD_MODEL = BackoffModel(
    levels=[("tipped", "vendor_id", "fare_band"), ("tipped",), ()],
    figure="by_card",
    statistic="(sum(figure * ties) + 0.5D) / (sum(ties) + 1)",
    min_rows=200,
)


def predict_fares(raw_trips: DataFrame, folder: str) -> DataFrame:
    """Predict the fare of every trip with a valid duration.

    Fits a base fare and per-mile and per-minute rates for each rate code.
    """
    trips = get_trips_with_valid_duration(raw_trips).withColumn(
        "rate_code", cells.code("rate_code_id")
    )
    coefficients = fit_least_squares(
        trips, ["rate_code"], "fare_amount", TARIFF_FEATURES
    )
    tariffs = write_table(coefficients, f"{folder}/tariffs").read(
        raw_trips.sparkSession
    )
    expected_fare = when(
        col("observations") >= MIN_TARIFF_TRIPS, fitted_value(TARIFF_FEATURES)
    )
    return lookup(trips, tariffs, ["rate_code"]).select(
        ROW_ID,
        "rate_code",
        expr("observations AS code_trips"),
        "fare_amount",
        expected_fare.alias("expected_fare"),
    )


def predict_durations(
    raw_trips: DataFrame, folder: str, test_start: date = TEST_START_DATE
) -> DataFrame:
    """Predict the duration in minutes for held-out trips and trips with an invalid duration.

    The model multiplies a distance curve by an hourly traffic factor for weekdays and weekends.
    Both are fitted in log space to limit the influence of the few faulty odometers and clocks.
    """
    spark = raw_trips.sparkSession
    time_keys = ["is_weekend", "hour"]
    is_training = f"minutes IS NOT NULL AND date(pickup_datetime) < DATE '{test_start}'"
    trips, baseline = materialize(
        with_star_columns(
            with_minutes(get_trips_with_valid_pickup(raw_trips))
        ).selectExpr(
            ROW_ID,
            *time_keys,
            "trip_distance",
            "minutes",
            f"{is_training} AS is_training",
        ),
        median="coalesce(percentile_approx(if(is_training, minutes, NULL), 0.5, 1000), 0)",
    )
    spline_features = {
        f"log_miles_{i}": expr(f"ln(greatest(trip_distance, {knot}D))")
        for i, knot in enumerate((0, *DISTANCE_KNOTS))
    }
    trips = trips.withColumns({**spline_features, "log_minutes": ln("minutes")})
    training = trips.filter("is_training")

    curve = fit_least_squares(training, [], "log_minutes", list(spline_features))
    curve = write_table(curve, f"{folder}/distance_curve").read(spark).first()
    fitted_log_minutes = fitted_value(list(spline_features))
    coefficients = {name: lit(curve[name]) for name in ("intercept", "slopes")}
    smoothed_residual = F.sum(col("log_minutes") - fitted_log_minutes) / (
        count("*") + TRAFFIC_PRIOR_TRIPS
    )
    traffic = training.withColumns(coefficients).groupBy(*time_keys)
    traffic = write_table(
        traffic.agg(exp(smoothed_residual).alias("factor")), f"{folder}/traffic"
    )

    scored = lookup(trips.filter("NOT is_training"), traffic.read(spark), time_keys)
    scored = scored.withColumns(coefficients).withColumn(
        "usual", exp(fitted_log_minutes)
    )
    return publish_predictions(
        scored.selectExpr(
            ROW_ID,
            "if(minutes IS NULL, 'repair', 'test') AS role",
            "minutes AS actual_minutes",
            f"least(coalesce(usual * factor, usual, 0), {MAX_MINUTES}) AS predicted_minutes",
        ),
        folder,
        mean_absolute_error="avg(abs(actual_minutes - predicted_minutes))",
        baseline_error=f"avg(abs(actual_minutes - {baseline['median']}D))",
    )


def predict_card_probabilities(
    raw_trips: DataFrame, folder: str, test_start: date = TEST_START_DATE
) -> DataFrame:
    """Predict the card payment probability for held-out trips and trips without a payment code.

    Only card tips are recorded, so a tip is the strongest predictor. An unparseable tip carries no
    signal, so the feature is derived before the transform coerces it to 0.
    """
    trips = get_trips_with_valid_pickup(
        raw_trips.withColumn("tipped", cells.number("tip_amount") != 0)
    ).withColumns(
        {
            "fare_band": expr("greatest(int(floor(log2(fare_amount))), 0)"),
            "by_card": expr(
                f"CASE payment_type WHEN '{CARD}' THEN 1 WHEN '{CASH}' THEN 0 END"
            ),
            "is_later": expr(f"date(pickup_datetime) >= DATE '{test_start}'"),
        }
    )
    fitted = CARD_MODEL.fit(trips.filter("by_card IS NOT NULL AND NOT is_later"))
    fitted, baseline = observe_metrics(
        fitted, card_share="coalesce(max_by(estimate, level), 0.5D)"
    )
    model = write_table(fitted, f"{folder}/card_model").read(raw_trips.sparkSession)
    trips_to_score = trips.filter(
        "payment_type IS NULL OR (by_card IS NOT NULL AND is_later)"
    )
    scored = CARD_MODEL.predict(trips_to_score, model, "card_share").selectExpr(
        ROW_ID,
        "if(payment_type IS NULL, 'repair', 'test') AS role",
        "payment_type",
        "coalesce(card_share, 0.5D) AS card_probability",
    )
    label_sql = f"int(payment_type = '{CARD}')"
    return publish_predictions(
        scored,
        folder,
        mean_squared_error=f"avg(pow({label_sql} - card_probability, 2))",
        baseline_error=f"avg(pow({label_sql} - {baseline.get['card_share']}D, 2))",
    )


def publish_predictions(
    predictions: DataFrame, folder: str, **metric_exprs: str
) -> DataFrame:
    """Write the predictions, along with the error metrics observed during the write."""
    spark = predictions.sparkSession
    predictions, metrics = observe_metrics(predictions, **metric_exprs)
    table = write_table(predictions, f"{folder}/predictions")
    filesystem.write_json(spark, f"{folder}/errors.json", metrics.get)
    log.info("Errors on held-out rows: %s", metrics.get)
    return table.read(spark)
