"""Jobs that backfill a streaming load from a table in `data_dir` and return its output.

Each load stores its inbox, tables and checkpoints under `out_dir`, or in a new subdirectory of the
shared directory. It can then resume with live data or with rows added to the source table.
"""

from pyspark.sql import DataFrame, SparkSession

from starloom.epidemic.panel import AVERAGES, KEY
from starloom.sources.tables import ROW_ID, read_table
from starloom.streaming.epidemic import RollingMetricsLoad
from starloom.streaming.files import FileIngestionLoad
from starloom.streaming.runner import StreamingLoad, replay
from starloom.streaming.trips import (
    CleaningMonitor,
    DeduplicationLoad,
    HourlyDemandLoad,
    StarSchemaLoad,
)
from starloom.trips.star import FACT_MEASURES
from starloom.workspace import resolve_output_folder


def stream_trips_star_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean, transform and load incoming trips into the star schema exactly once.

    Surrogate keys are stable across batches and restarts, and rejected rows are quarantined.
    """
    facts = _replay_trips(
        StarSchemaLoad(spark, resolve_output_folder(spark, out_dir)), data_dir
    )
    dimension_cols = ["time_id", "hour", "day_of_week", "payment_id", "payment_type"]
    return facts.select(ROW_ID, *dimension_cols, *FACT_MEASURES).drop("passenger_count")


def stream_trips_hourly_demand(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate hourly trips and fares per pickup zone, quarantining late and future-dated trips.

    Only trips received within 72 hours of pickup are counted, so older totals become final.
    """
    return _replay_trips(
        HourlyDemandLoad(spark, resolve_output_folder(spark, out_dir)), data_dir
    )


def stream_trips_dedup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the trip stream.

    Each distinct trip is emitted once, regardless of how late a duplicate arrives.
    """
    return _replay_trips(
        DeduplicationLoad(spark, resolve_output_folder(spark, out_dir)), data_dir
    )


def stream_trips_cleaning_monitor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Monitor the cleaning funnel per vendor and received date.

    `alert` flags days when over 10% of a vendor's rows were rejected, e.g. during a meter outage.
    """
    return _replay_trips(
        CleaningMonitor(spark, resolve_output_folder(spark, out_dir)), data_dir
    )


def stream_epidemic_rolling(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update 7-day rolling averages and rates as late or revised reports arrive.

    Unlike the batch panel, this keeps the latest report for each day.
    """
    load = RollingMetricsLoad(spark, resolve_output_folder(spark, out_dir))
    panel_df = replay(
        load, read_table(spark, data_dir, "epidemic_daily"), ROW_ID, "received_at"
    )
    return panel_df.select(
        *KEY, "new_cases", "new_deaths", *AVERAGES, "new_cases_per_million"
    )


def stream_feed_file_intake(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate and validate incoming files, landing valid ones and quarantining the rest.

    Returns the ledger: one row per feed and distinct body, with copy count and validation result.
    """
    load = FileIngestionLoad(spark, resolve_output_folder(spark, out_dir))
    return replay(load, read_table(spark, data_dir, "feed_files"), "file_id", "file_id")


def _replay_trips(load: StreamingLoad, data_dir: str) -> DataFrame:
    return replay(
        load, read_table(load.spark, data_dir, "taxi_trips"), ROW_ID, "received_at"
    )
