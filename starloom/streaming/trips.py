"""Streaming loads for raw trips. All writes are idempotent, so batches are safe to retry."""

from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, md5, struct, unhex
from pyspark.sql.streaming import DataStreamWriter

from starloom.functions import cells
from starloom.functions.clock import truncate_to_hour, period_start
from starloom.sources.partitioned import PartitionedTable
from starloom.sources.stored import write_table
from starloom.sources.tables import ROW_ID
from starloom.streaming.runner import StreamingLoad
from starloom.trips import star
from starloom.trips.analysis import RAW_ROUTE_ALIASES
from starloom.trips.cleaning import CRITICAL_COLUMNS, DROPOFF, TripCleaner
from starloom.trips.incremental import IncrementalStarSchema
from starloom.trips.transform import (
    TIMESTAMP_COLUMNS,
    clean_trips,
    get_trips_with_valid_pickup,
)
from starloom.workspace import materialize

# For aggregations whose state grows with time rather than trip volume: a few state store partitions
# suffice on any cluster, and no-data micro-batches are unnecessary as only updates are written.
_SMALL_STATE_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


class StarSchemaLoad(StreamingLoad):
    """Cleans, transforms and appends each batch to the star schema, quarantining rejected rows."""

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {"star": stream_df.writeStream.foreachBatch(self.load_batch)}

    def load_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        rejected_df = TripCleaner(batch_df).as_received().filter("rule IS NOT NULL")
        write_table(rejected_df, f"{self.folder}/quarantine/batch={batch_id}")
        trips, _ = materialize(clean_trips(batch_df).select(*star.SOURCE_COLUMNS))
        IncrementalStarSchema(batch_df.sparkSession, self.folder).load(
            str(batch_id), trips
        )

    def result(self) -> DataFrame:
        return star.with_dimension_values(
            IncrementalStarSchema(self.spark, self.folder).read()
        )


class HourlyDemandLoad(StreamingLoad):
    """Sums trips, fares and miles per pickup hour and zone, quarantining late and future trips.

    A trip is on time if its pickup is within `max_delay_hours` before its own `received_at`. No
    watermark is used, so clock skew in other rows and out-of-order batches cannot move the cutoff.
    Batch totals are added to the stored totals, where `last_batch` prevents double counting.
    """

    columns = (ROW_ID, *CRITICAL_COLUMNS, "pulocationid", "received_at")
    _KEY = ("hour_start", "pickup_location_id", "week")
    _SUMS = MappingProxyType(
        {"trips": "1", "fare_sum": "fare_amount", "distance_sum": "trip_distance"}
    )

    def __init__(self, spark: SparkSession, folder: str, max_delay_hours: int = 72):
        super().__init__(spark, folder)
        self._delay_hours = max_delay_hours
        schema = (
            "hour_start timestamp_ntz, pickup_location_id bigint, trips bigint, "
            "fare_sum double, distance_sum double, last_batch bigint, week date"
        )
        self._table = PartitionedTable(spark, f"{folder}/hourly_demand", schema, "week")

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {"hours": stream_df.writeStream.foreachBatch(self.load_batch)}

    def load_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        trips = get_trips_with_valid_pickup(batch_df)
        cutoff = f"received_at - INTERVAL {self._delay_hours} HOURS"
        is_on_time = expr(f"(pickup_datetime BETWEEN {cutoff} AND received_at) IS TRUE")
        write_table(
            trips.filter(~is_on_time), f"{self.folder}/not_on_time/batch={batch_id}"
        )

        on_time_df = trips.filter(is_on_time).withColumn(
            "hour_start", truncate_to_hour("pickup_datetime")
        )
        by_hour = on_time_df.withColumn(
            "week", period_start("hour_start", "week")
        ).groupBy(*self._KEY)
        batch_totals = by_hour.agg(
            *(expr(f"sum({sql}) AS {name}") for name, sql in self._SUMS.items())
        )
        staged = self._table.stage(batch_totals, self._KEY)
        if staged.folders:
            stored_df = self._table.read(staged.folders)
            by_key = stored_df.unionByName(
                staged.rows, allowMissingColumns=True
            ).groupBy(*self._KEY)
            is_retry = f"max(last_batch) >= {batch_id}"
            is_stored = "last_batch IS NOT NULL"
            totals = [
                expr(
                    f"if({is_retry}, sum({c}) FILTER (WHERE {is_stored}), sum({c})) AS {c}"
                )
                for c in self._SUMS
            ]
            self._table.replace_partitions(
                by_key.agg(*totals, expr(f"{batch_id}L AS last_batch"))
            )

    def result(self) -> DataFrame:
        return self._table.read().drop("last_batch", "week")


class DeduplicationLoad(StreamingLoad):
    """Deduplicates trips, regardless of how late a duplicate arrives.

    Unbounded lateness rules out a watermark, and a state store would grow indefinitely, so batches
    are deduplicated against the output table instead. It is partitioned by pickup `period` and
    sorted by a 128-bit trip digest, so a batch scans only one column of the matching partitions,
    and a small batch reads only a few Parquet pages.
    """

    columns = (
        ROW_ID,
        *CRITICAL_COLUMNS,
        DROPOFF,
        "vendorid",
        "pulocationid",
        "dolocationid",
        "received_at",
    )

    def __init__(self, spark: SparkSession, folder: str, period: str = "day"):
        super().__init__(spark, folder)
        self._period = period
        schema = (
            "vendor_id string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, "
            "pulocationid bigint, dolocationid bigint, fare_amount double, trip_distance double, "
            "digest binary, period date"
        )
        path = f"{folder}/distinct_trips"
        self._table = PartitionedTable(
            spark, path, schema, "period", sorted_by="digest"
        )

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {"distinct": stream_df.writeStream.foreachBatch(self.load_batch)}

    def load_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        trip_keys = get_trips_with_valid_pickup(batch_df).selectExpr(
            "vendor_id",
            *TIMESTAMP_COLUMNS,
            *RAW_ROUTE_ALIASES,
            "fare_amount",
            "trip_distance",
        )
        # Only the first field is free text, so distinct trips never serialize to the same string.
        derived_cols = {
            "digest": unhex(md5(struct(*trip_keys.columns).cast("string"))),
            "period": period_start("pickup_datetime", self._period),
        }
        self._table.insert_new(
            trip_keys.distinct().withColumns(derived_cols), ["digest"]
        )

    def result(self) -> DataFrame:
        return self._table.read().drop("digest", "period")


class CleaningMonitor(StreamingLoad):
    """Tracks the cleaning funnel per received date and vendor, flagging high rejection rates.

    Late data is never dropped. The state holds one row per date and vendor, regardless of trip
    volume.
    """

    columns = (ROW_ID, *CRITICAL_COLUMNS, "vendorid", "received_at")
    settings = _SMALL_STATE_SETTINGS
    _KEY = ("received_date", "vendor_id")

    def __init__(self, spark: SparkSession, folder: str, alert_percent: int = 10):
        super().__init__(spark, folder)
        self._alert_percent = alert_percent
        schema = (
            "received_date date, vendor_id string, rows_in bigint, removed_nulls bigint, "
            "removed_fare bigint, removed_distance bigint, rows_kept bigint, alert boolean, "
            "month date"
        )
        self._table = PartitionedTable(
            spark, f"{folder}/cleaning_counters", schema, "month"
        )

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        cleaner = TripCleaner(stream_df)
        counters = (
            cleaner.judged()
            .withColumn("received_date", period_start("received_at", "day"))
            .withColumn("vendor_id", cells.present("vendorid"))
            .groupBy(*self._KEY)
            .agg(
                expr("count(*) AS rows_in"),
                *(
                    expr(f"count_if(rule = '{r}') AS removed_{r}")
                    for r in cleaner.rule_names
                ),
                expr("count_if(rule IS NULL) AS rows_kept"),
                expr(f"100 * count(rule) > {self._alert_percent} * count(*) AS alert"),
            )
            .withColumn("month", period_start("received_date", "month"))
        )
        writer = counters.writeStream.outputMode("update")
        return {"counters": writer.foreachBatch(self._store)}

    def _store(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert the updated groups. They hold cumulative totals, so the write is idempotent."""
        self._table.upsert(updates_df, self._KEY)

    def result(self) -> DataFrame:
        return self._table.read().drop("month")
