"""Analytical queries on the epidemic panel. Each expects one row per country and date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, lag, row_number, when

from starloom.epidemic.panel import KEY, with_rolling_averages
from starloom.functions.clock import period_start
from starloom.functions.ratios import per_million, percentage
from starloom.operators.order_statistics import with_rank
from starloom.operators.series import fill_calendar, with_run_number
from starloom.workspace import checkpoint

MEASURES = ("cases", "deaths")
MISMATCH_TOLERANCE = 0.5
PEAK_TOLERANCE = 1e-9


def rank_by_latest_death_rate(panel_df: DataFrame) -> DataFrame:
    """Return each country's latest non-null totals and rates, ranked by deaths per million."""
    validity_filters = {
        "total_cases": "total_cases IS NOT NULL",
        "total_deaths": "total_deaths IS NOT NULL",
        "population": "population > 0",
    }
    latest_df = panel_df.groupBy("iso_code").agg(
        expr("max(date) AS last_date"),
        *(
            expr(f"max_by({c}, date) FILTER (WHERE {condition}) AS {c}")
            for c, condition in validity_filters.items()
        ),
    )
    rates = {
        f"{name}_per_million": per_million(f"total_{name}", "population")
        for name in MEASURES
    }
    rates["case_fatality_rate"] = percentage("total_deaths", "total_cases")
    return with_rank(
        checkpoint(latest_df.withColumns(rates)),
        [],
        "deaths_per_million",
        "deaths_rank",
    )


def fill_date_gaps(panel_df: DataFrame) -> DataFrame:
    """Add missing dates to each country's time series and forward-fill cumulative totals."""
    total_cols = ["total_cases", "total_deaths"]
    return fill_calendar(
        panel_df.select(*KEY, "new_cases", *total_cols), *KEY, total_cols
    ).selectExpr(
        *KEY,
        "days_since_report = 0 AS reported",
        "days_since_report",
        "new_cases",
        *total_cols,
    )


def audit_cumulative_totals(panel_df: DataFrame) -> DataFrame:
    """Find negative daily counts, decreasing totals and mismatches between counts and totals."""
    country_window = Window.partitionBy("iso_code").orderBy("date")
    has_previous_day = datediff("date", lag("date").over(country_window)) == 1
    previous_totals = {
        f"previous_{name}": when(
            has_previous_day, lag(f"total_{name}").over(country_window)
        )
        for name in MEASURES
    }
    value_cols = ["new_count", "total_count", "previous_total"]
    stack_args = ", ".join(f"'{m}', new_{m}, total_{m}, previous_{m}" for m in MEASURES)
    issues_expr = f"""stack(3,
        'negative_new', new_count < 0,
        'total_fell', total_count < previous_total,
        'mismatch', abs(total_count - (previous_total + new_count)) > {MISMATCH_TOLERANCE}D)"""
    return (
        panel_df.withColumns(previous_totals)
        .selectExpr(
            *KEY, f"stack(2, {stack_args}) AS (measure, {', '.join(value_cols)})"
        )
        .selectExpr(*KEY, "measure", f"{issues_expr} AS (issue, holds)", *value_cols)
        .filter("holds")
        .drop("holds")
    )


def aggregate_by_continent_week(panel_df: DataFrame) -> DataFrame:
    """Sum counts by continent and week. The rate excludes countries missing cases or population."""
    has_rate_inputs = "new_cases IS NOT NULL AND population > 0"
    return (
        panel_df.groupBy(
            "continent", period_start("date", "week").alias("week_start"), "iso_code"
        )
        .agg(
            expr("sum(new_cases) AS new_cases"),
            expr("sum(new_deaths) AS new_deaths"),
            expr("max(population) AS population"),
        )
        .groupBy("continent", "week_start")
        .agg(
            expr("count(*) AS countries"),
            expr("sum(new_cases) AS new_cases"),
            expr("sum(new_deaths) AS new_deaths"),
            expr(f"sum(population) FILTER (WHERE {has_rate_inputs}) AS population"),
            expr(f"sum(new_cases) FILTER (WHERE {has_rate_inputs}) AS covered_cases"),
        )
        .withColumn("cases_per_million", per_million("covered_cases", "population"))
        .drop("covered_cases")
    )


def detect_waves(
    panel_df: DataFrame, min_rate: float = 100, min_days: int = 14
) -> DataFrame:
    """Find each country's periods of sustained high case rates.

    A wave lasts at least `min_days` with a 7-day average of `min_rate` or more cases per million.
    """
    rates_df = with_rolling_averages(panel_df).withColumn(
        "rate", per_million("new_cases_avg7", "population")
    )
    meets_threshold = col("rate") >= min_rate
    runs_df = with_run_number(
        rates_df.filter("rate IS NOT NULL"), *KEY, meets_threshold, "run"
    ).filter(meets_threshold)
    wave_no = row_number().over(Window.partitionBy("iso_code").orderBy("run"))
    return (
        runs_df.withColumn(
            "peak_rate", F.max("rate").over(Window.partitionBy("iso_code", "run"))
        )
        .groupBy("iso_code", "run")
        .agg(
            expr("min(date) AS start_date"),
            expr("max(date) AS end_date"),
            expr("datediff(max(date), min(date)) + 1 AS days"),
            expr("max(rate) AS peak_rate"),
            expr(
                f"min(date) FILTER (WHERE rate >= peak_rate - {PEAK_TOLERANCE}D) AS peak_date"
            ),
        )
        .filter(col("days") >= min_days)
        .withColumn("run", wave_no)
        .withColumnRenamed("run", "wave_no")
    )
