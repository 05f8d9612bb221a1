"""Incremental batch loading of the trip star schema with stable surrogate keys."""

import logging
from datetime import date
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from starloom.functions.clock import period_start
from starloom.operators.dimensions import Dimension
from starloom.operators.joins import LookupTable, join_null_safe
from starloom.sources import filesystem
from starloom.sources.stored import write_table
from starloom.sources.tables import ROW_ID
from starloom.trips import star
from starloom.trips.star import DIMENSION_IDS, DIMENSION_KEYS, FACT_MEASURES
from starloom.trips.transform import clean_trips

log = logging.getLogger(__name__)

SCHEMAS = {
    "dim_time": "time_id bigint, hour int, day_of_week int, is_weekend boolean",
    "dim_payment": "payment_id bigint, payment_type string",
    "fact_trips": (
        f"trip_id bigint, {ROW_ID} bigint, batch string, time_id bigint, payment_id bigint, "
        "fare_amount double, trip_distance double, trip_duration_minutes double, "
        "speed_mph double, fare_per_mile double, passenger_count bigint"
    ),
}


class IncrementalStarSchema:
    """A star schema under `folder`. Each batch adds one partition to each table it has rows for.

    A batch is committed by writing the ledger last, and readers see only committed batches. A
    partial load is therefore invisible, and the next load overwrites it. The ledger stores only
    totals and the last batch name; earlier batch names are recorded as empty marker directories.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._ledger_path = f"{folder}/_ledger.json"

    def ledger(self) -> dict:
        """Return the count of committed `batches`, the `last` batch name and `rows` per table."""
        empty_ledger = {"batches": 0, "last": None, "rows": dict.fromkeys(SCHEMAS, 0)}
        return filesystem.read_json(
            self._spark, self._ledger_path, default=empty_ledger
        )

    def read(self) -> dict[str, DataFrame]:
        """Read the fact and dimension tables as of the last committed batch."""
        ledger = self.ledger()
        return {name: self._read(name, ledger) for name in SCHEMAS}

    def load(self, batch_name: str, transformed_trips: DataFrame) -> bool:
        """Append transformed trips as `batch_name`. Return False if it was already loaded."""
        ledger = self.ledger()
        if batch_name == ledger["last"] or filesystem.exists(
            self._spark, self._note(batch_name)
        ):
            log.info("Batch %s is already loaded", batch_name)
            return False
        paths = {
            name: f"{self._folder}/{name}/batch_no={ledger['batches']}"
            for name in SCHEMAS
        }
        row_counts = dict(ledger["rows"])

        def extend_dimension(batch_members: DataFrame, name: str) -> Dimension:
            existing = self._read(name, ledger)
            unmatched = join_null_safe(
                batch_members, existing, DIMENSION_KEYS[name], "left_anti"
            )
            if unmatched.isEmpty() and not filesystem.exists(self._spark, paths[name]):
                return Dimension(existing)
            new_members = star.dimension(unmatched, name, after=row_counts[name]).table
            row_counts[name] += write_table(new_members, paths[name]).rows
            return Dimension(existing.unionByName(new_members))

        trips, _ = star.link_trips(
            transformed_trips, extend_dimension, after=row_counts["fact_trips"]
        )
        id_columns = ["trip_id", ROW_ID, lit(batch_name).alias("batch")]
        facts = trips.select(*id_columns, *DIMENSION_IDS.values(), *FACT_MEASURES)
        row_counts["fact_trips"] += write_table(facts, paths["fact_trips"]).rows
        if ledger["last"] is not None:
            filesystem.make_folder(self._spark, self._note(ledger["last"]))
        updated_ledger = {
            "batches": ledger["batches"] + 1,
            "last": batch_name,
            "rows": row_counts,
        }
        filesystem.write_json(self._spark, self._ledger_path, updated_ledger)
        return True

    def _read(self, table_name: str, ledger: dict) -> DataFrame:
        paths = [f"{self._folder}/{table_name}"] if ledger["rows"][table_name] else []
        df = self._spark.read.schema(f"{SCHEMAS[table_name]}, batch_no bigint").parquet(
            *paths
        )
        return df.filter(col("batch_no") < ledger["batches"]).drop("batch_no")

    def _note(self, batch_name: str) -> str:
        return f"{self._folder}/_batches/{quote(batch_name, safe='')}"


def load_by_month(
    raw_trips: DataFrame, folder: str, open_from: date | None = None
) -> DataFrame:
    """Load new trips into the star schema under `folder` by `received_at` month, oldest first.

    New trips for an already loaded month go into an additional batch. To skip months that can
    still receive trips, set `open_from` to any date in the first open month.

    The raw trips are read once and staged by month, so each batch reads only its own partition.
    Delivery is at least once: the last batch is replayed, and the ledger check skips it.
    Returns the fact table with an added `batch_month` column.
    """
    spark = raw_trips.sparkSession
    star_schema = IncrementalStarSchema(spark, folder)
    if open_from:
        raw_trips = raw_trips.filter(
            period_start("received_at", "month") < lit(open_from.replace(day=1))
        )
    incoming = raw_trips.withColumn(
        "month", period_start("received_at", "month").cast("string")
    )
    trips = clean_trips(incoming).select(*star.SOURCE_COLUMNS, "month")
    if prior_batch_count := star_schema.ledger()["batches"]:
        # Anti-join on ids only, to avoid shuffling full rows to find the few new trips.
        new_ids = raw_trips.select(ROW_ID).join(
            star_schema.read()["fact_trips"], ROW_ID, "left_anti"
        )
        trips = LookupTable(new_ids, [ROW_ID]).join(trips, "left_semi", skewed=False)
    staged = write_table(trips, f"{folder}/staged", partition_by=["month"]).read(spark)
    months = sorted(month for (month,) in staged.select("month").distinct().collect())
    for month in [*months, *months[-1:]]:
        star_schema.load(
            f"{month}_after_{prior_batch_count}", staged.filter(col("month") == month)
        )
    return star_schema.read()["fact_trips"].withColumn(
        "batch_month", expr("date(substring_index(batch, '_', 1))")
    )
