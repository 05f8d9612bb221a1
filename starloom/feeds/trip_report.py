"""Clean and transform source trip files, and report per-file and overall run metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from starloom.feeds import intake
from starloom.functions.sql_text import literals
from starloom.operators.gates import exact_headers
from starloom.operators.joins import join_null_safe
from starloom.operators.order_statistics import exact_quantiles
from starloom.plans.stages import StageResult, write_tables
from starloom.sources.bodies import parse_csv_records_with_ids
from starloom.trips.cleaning import clean
from starloom.trips.transform import (
    DURATION,
    DURATION_ANOMALIES,
    MEASURE_COLUMNS,
    PUBLISHED_RENAMES,
    TripTransformer,
)
from starloom.workspace import materialize

# A transform step is skipped if its expected column is missing; other columns are passed through.
EXPECTED_HEADERS = (*PUBLISHED_RENAMES, *MEASURE_COLUMNS)
OTHER_HEADERS = ("passenger_count", "store_and_fwd_flag", "payment_type")

_COUNTS = {
    "trips": "count(*)",
    **{
        name.replace("_rows", "s"): count_sql
        for name, count_sql in DURATION_ANOMALIES.items()
    },
}
_QUANTILES = {"min_minutes": 0.0, "max_minutes": 1.0, "median_minutes": 0.5}


def transform_files(files: DataFrame, folder: str) -> StageResult:
    """Land valid trip files and overwrite the `transformed` and `run_report` tables.

    File bodies are parsed once. The report has one `value` per `file_id` (null for the overall
    total), `figure` and `item`, and includes the `output_path`. Invalid files go to `rejected`.
    """
    landing = intake.land_files(files, "trips", folder)
    landed = landing.tables["landed"].read(files.sparkSession)
    columns = exact_headers((*EXPECTED_HEADERS, *OTHER_HEADERS))
    raw = parse_csv_records_with_ids(
        landed.select("file_id", "records", "body"), columns
    )
    transformer = TripTransformer(clean(raw))
    trips, _ = materialize(transformer.repaired(transformer.typed()))

    report = run_report(landed, trips).withColumn(
        "output_path", lit(f"{folder}/transformed")
    )
    outputs = {"transformed": trips.drop("elapsed_micros"), "run_report": report}
    write_result = write_tables(outputs, folder, "csv")
    tables = {**write_result.tables, "rejected": landing.tables["rejected"]}
    return StageResult(tables, {**write_result.report, "files": landing.report})


def run_report(landed: DataFrame, trips: DataFrame) -> DataFrame:
    """Report row counts, duration statistics, trips per `payment` code and `skipped` columns."""
    trips = trips.withColumn("file_id", _explode_file_id_with_total())
    counts = trips.groupBy("file_id").agg(
        *(expr(f"{sql} AS {c}") for c, sql in _COUNTS.items())
    )
    durations = exact_quantiles(trips, ["file_id"], DURATION, _QUANTILES)
    total_records = landed.selectExpr("bigint(NULL)", "coalesce(sum(records), 0)")
    record_counts = landed.select("file_id", "records").union(total_records)
    metrics = (
        join_null_safe(
            join_null_safe(record_counts, counts, ["file_id"], "left"),
            durations,
            ["file_id"],
            "left",
        )
        .fillna(0, list(_COUNTS))
        .selectExpr(
            "* EXCEPT (observations, mean)",
            "mean AS mean_minutes",
            "string(NULL) AS item",
        )
        .unpivot(["file_id", "item"], None, "figure", "value")
    )

    missing_column = expr(
        f"explode(array_except(array({literals(EXPECTED_HEADERS)}), header))"
    )
    items_by_metric = {
        "payment": trips.withColumn("item", col("payment_type")),
        "skipped": landed.withColumn("item", missing_column).withColumn(
            "file_id", _explode_file_id_with_total()
        ),
    }
    for metric, df in items_by_metric.items():
        grouped = df.groupBy("file_id", lit(metric).alias("figure"), "item")
        metrics = grouped.agg(expr("double(count(*)) AS value")).unionByName(metrics)
    return metrics


def _explode_file_id_with_total() -> Column:
    return expr("explode(array(file_id, NULL))")
