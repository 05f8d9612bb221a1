"""Data quality reports for raw trips and for the cleaning and transform stages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr, inline, isnull, when

from starloom.functions import cells
from starloom.functions.clock import period_start
from starloom.functions.sql_text import literal
from starloom.operators.columns import literal_table
from starloom.operators.dedup import aggregate_duplicates
from starloom.operators.gates import GateError
from starloom.operators.order_statistics import exact_quantiles
from starloom.plans.stages import StageResult
from starloom.sources.stored import write_accepted_and_rejected
from starloom.sources.tables import ROW_ID
from starloom.trips.cleaning import DROPOFF, PICKUP, TripCleaner, Limits
from starloom.trips.transform import (
    DURATION,
    DURATION_ANOMALIES,
    MEASURE_COLUMNS,
    STRATEGIES,
    clean_trips,
)
from starloom.workspace import checkpoint_with_metrics

CHARGE_COLUMNS = [
    name for name in MEASURE_COLUMNS if name not in ("trip_distance", "total_amount")
]
HALF_CENT = 0.005


def quarantine(
    raw_df: DataFrame, folder: str, limits: Limits = Limits()
) -> StageResult:
    """Write `accepted` and `rejected` trips separately, with raw values, for inspection and replay.

    Raises `GateError` if their row counts do not sum to the input row count.
    """
    validated_df = TripCleaner(raw_df, limits).as_received()
    accepted, rejected = write_accepted_and_rejected(
        validated_df, isnull("rule"), f"{folder}/judged"
    )
    report = {
        "input": raw_df.count(),
        "accepted": accepted.rows,
        "rejected": rejected.rows,
    }
    if accepted.rows + rejected.rows != report["input"]:
        raise GateError(
            f"Accepted and rejected trips do not add up to the input: {report}"
        )
    return StageResult({"accepted": accepted, "rejected": rejected}, report)


def count_parse_failures(raw_df: DataFrame) -> DataFrame:
    """Count missing, unparseable and valid values per timestamp and measure column of clean trips.

    Trips are pre-aggregated by their unparseable values. Most trips have none, so few rows remain
    to search for each column's first failure.
    """
    parsers = {
        PICKUP: cells.time,
        DROPOFF: cells.time,
        **dict.fromkeys(MEASURE_COLUMNS, cells.number),
    }
    columns = [name for name in parsers if name in raw_df.columns]
    failed_values = [
        when(isnull(parsers[c](c)), cells.present(c)).alias(c) for c in columns
    ]
    missing_counts = [
        count_if(cells.is_missing(c)).alias(f"missing_{c}") for c in columns
    ]
    grouped_df = (
        TripCleaner(raw_df)
        .as_received()
        .filter("rule IS NULL")
        .groupBy(*failed_values)
        .agg(
            expr("count(*) AS trips"),
            expr(f"min({ROW_ID}) AS first_row"),
            *missing_counts,
        )
    )

    def build_summary_sql(name: str) -> str:
        failed_count = f"if({name} IS NULL, 0, trips)"
        return f"""named_struct(
            'column_name', {literal(name)},
            'missing_cells', coalesce(sum(missing_{name}), 0),
            'failed_cells', coalesce(sum({failed_count}), 0),
            'valid_cells', coalesce(sum(trips - missing_{name} - {failed_count}), 0),
            'first_failed_value', min_by({name}, first_row) FILTER (WHERE {name} IS NOT NULL))"""

    summary_df = grouped_df.selectExpr(
        f"array({', '.join(map(build_summary_sql, columns))}) AS columns"
    )
    return summary_df.select(inline("columns"))


def compute_payment_distribution(raw_df: DataFrame) -> DataFrame:
    """Return the count and share of clean trips per payment code, including null."""
    counts_df = (
        clean_trips(raw_df).groupBy("payment_type").agg(expr("count(*) AS trips"))
    )
    counts_df, metrics = checkpoint_with_metrics(counts_df, trips="sum(trips)")
    return counts_df.withColumn("share", col("trips") / metrics["trips"])


def compute_duration_stats(raw_df: DataFrame) -> DataFrame:
    """Return the min, max, mean and exact median of the repaired duration for each strategy."""
    counts_df = (
        clean_trips(raw_df)
        .groupBy(DURATION)
        .agg(
            expr("count(*) AS zero"),
            expr("count(*) - count_if(elapsed_micros < 0) AS drop"),
        )
        .unpivot(DURATION, list(STRATEGIES), "strategy", "trips")
        .filter("trips > 0")
    )
    quantiles = {"min_minutes": 0.0, "max_minutes": 1.0, "median_minutes": 0.5}
    stats_df = exact_quantiles(
        counts_df, ["strategy"], DURATION, quantiles, weight="trips"
    )
    strategies_df = literal_table(
        raw_df.sparkSession, zip(STRATEGIES), "strategy string"
    )
    return strategies_df.join(stats_df, "strategy", "left").selectExpr(
        "strategy",
        "coalesce(observations, 0) AS trips",
        "min_minutes",
        "max_minutes",
        "mean AS mean_minutes",
        "median_minutes",
    )


def build_transform_report(typed_df: DataFrame) -> DataFrame:
    """Report row counts, duration anomalies and retention of typed trips for each strategy."""
    counts_df = typed_df.selectExpr(
        "count(*) AS input_rows",
        *(f"{sql} AS {name}" for name, sql in DURATION_ANOMALIES.items()),
    )
    return counts_df.selectExpr(
        "*",
        "stack(2, 'zero', 0L, 'drop', negative_duration_rows) AS (strategy, rows_removed)",
    ).selectExpr(
        "strategy",
        *counts_df.columns,
        "rows_removed",
        "input_rows - rows_removed AS final_rows",
        "if(input_rows > 0, round(100 * (input_rows - rows_removed) / input_rows, 2), 0)"
        " AS retention_pct",
    )


def deduplicate_trips(raw_df: DataFrame) -> DataFrame:
    """Keep the first occurrence of each record, adding its `copies` count and `last_received_at`.

    Duplicates match on every column except the row ID and `received_at`. Missing values are equal.
    """
    dedup_keys = [
        name for name in raw_df.columns if name not in (ROW_ID, "received_at")
    ]
    return aggregate_duplicates(
        cells.missing_as_null(raw_df),
        dedup_keys,
        expr(f"min({ROW_ID}) AS {ROW_ID}"),
        expr(f"min_by(received_at, {ROW_ID}) AS received_at"),
        expr("count(*) AS copies"),
        expr("max(received_at) AS last_received_at"),
    )


def audit_charges(raw_df: DataFrame) -> DataFrame:
    """Summarize trips whose total is over or under the sum of their charges, by vendor and month."""
    is_over = f"gap > {HALF_CENT}D"
    is_under = f"gap < -{HALF_CENT}D"
    return (
        clean_trips(raw_df)
        .withColumn("gap", expr(f"total_amount - ({' + '.join(CHARGE_COLUMNS)})"))
        .groupBy("vendor_id", period_start("pickup_datetime", "month").alias("month"))
        .agg(
            expr("count(*) AS trips"),
            expr(f"count_if({is_over}) AS over_trips"),
            expr(f"sum(if({is_over}, gap, 0)) AS over_amount"),
            expr(f"count_if({is_under}) AS under_trips"),
            expr(f"sum(if({is_under}, -gap, 0)) AS under_amount"),
        )
    )
