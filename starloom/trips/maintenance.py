"""Apply late-arriving data and corrections to stored trip tables without a full rebuild."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit, shiftright
from pyspark.sql.types import StructType

from starloom.functions import cells
from starloom.functions.clock import period_start
from starloom.operators.columns import literal_table
from starloom.operators.dedup import keep_last
from starloom.operators.joins import LookupTable, lookup
from starloom.sources import filesystem
from starloom.sources.compaction import AppendOnlyTable, FolderSize
from starloom.sources.partitioned import PartitionedTable
from starloom.sources.stored import write_table
from starloom.sources.tables import ROW_ID
from starloom.trips.cleaning import clean
from starloom.trips.transform import transform

CORRECTABLE_COLUMNS = ("fare_amount", "trip_distance", "payment_type")
BLOCK_ROWS = 4_000_000

_NET_CHANGE_SCHEMA = (
    f"{ROW_ID} bigint, fare_amount string, trip_distance string, payment_type string, "
    "updates bigint, last_changed_at timestamp_ntz, voided boolean, changes bigint, block bigint"
)


def append_by_pickup_date(
    raw_trips: DataFrame, path: str, batch_name: str
) -> PartitionedTable:
    """Clean and transform raw trips, and append them to a table partitioned by pickup date.

    Only the ids in the affected partitions are read, and no existing file is rewritten.
    Trips that are already stored are skipped, so the append is idempotent.
    """
    trips = transform(clean(raw_trips)).withColumns(
        {
            "delivery": lit(batch_name),
            "pickup_date": period_start("pickup_datetime", "day"),
        }
    )
    table = PartitionedTable(raw_trips.sparkSession, path, trips.schema, "pickup_date")
    table.insert_new(trips, [ROW_ID])
    return table


def summarize_partition_changes(trips: DataFrame, batch_name: str) -> DataFrame:
    """Summarize a batch's effect on each date partition as `untouched`, `refreshed` or `new`."""
    return (
        trips.groupBy("pickup_date")
        .agg(
            count_if(col("delivery") == batch_name).alias("added_trips"),
            expr("count(*) AS trips"),
            expr("sum(fare_amount) AS fare_sum"),
        )
        .selectExpr(
            "pickup_date",
            "CASE added_trips WHEN 0 THEN 'untouched' WHEN trips THEN 'new' ELSE 'refreshed' END"
            " AS status",
            "trips - added_trips AS initial_trips",
            "added_trips",
            "trips",
            "fare_sum",
        )
    )


def write_daily_files(raw_trips: DataFrame, path: str) -> AppendOnlyTable:
    """Write transformed trips partitioned by pickup month, with one file per arrival date."""
    trips = transform(clean(raw_trips)).withColumn(
        "pickup_month", period_start("pickup_datetime", "month")
    )
    table = AppendOnlyTable(
        raw_trips.sparkSession, path, trips.schema, "pickup_month", ROW_ID
    )
    table.replace(trips, delivery=period_start("received_at", "day"))
    return table


def summarize_monthly_partitions(
    table: AppendOnlyTable, before: Mapping[str, FolderSize]
) -> DataFrame:
    """Return each pickup month's control totals, size and file counts before and after compaction."""
    sizes = [
        (folder, before[folder].files, *after)
        for folder, after in table.sizes().items()
    ]
    schema = (
        "folder string, files_before bigint, files_after bigint, bytes_after bigint"
    )
    totals = (
        table.read()
        .groupBy("pickup_month")
        .agg(
            expr("count(DISTINCT date(received_at)) AS deliveries"),
            expr("count(*) AS trips"),
            expr("sum(fare_amount) AS fare_sum"),
            expr(f"min({ROW_ID}) AS first_row_id"),
            expr(f"max({ROW_ID}) AS last_row_id"),
        )
    )
    file_stats = literal_table(table.spark, sizes, schema)
    return (
        totals.withColumn("folder", table.folder())
        .join(file_stats, "folder")
        .drop("folder")
    )


class CorrectableTrips:
    """A merge-on-read table of raw trips under `folder`, partitioned into blocks by id range.

    Applied changes are kept in a change log, and a trip's values are always derived from its full
    history, so merges are idempotent and order-independent. A merge does not rewrite trips: it
    appends each changed trip's net change to a small table that is applied at read time, until
    `compact` merges it into the base table.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        layout = filesystem.read_json(spark, f"{folder}/_layout.json")
        self._block = shiftright(ROW_ID, layout["block_bits"])
        self._trips = self._table("trips", StructType.fromJson(layout["schema"]))
        self._pending = self._table("net_changes", _NET_CHANGE_SCHEMA)

    @classmethod
    def store(
        cls, raw_trips: DataFrame, folder: str, block_rows: int = BLOCK_ROWS
    ) -> "CorrectableTrips":
        """Insert trips not yet stored. The first call sizes blocks for about `block_rows` rows."""
        trips = raw_trips.withColumns(
            {
                "updates": expr("0L"),
                "last_changed_at": expr("CAST(NULL AS timestamp_ntz)"),
                "voided": lit(False),
                "block": col(ROW_ID),
            }
        )
        if not filesystem.exists(raw_trips.sparkSession, f"{folder}/_layout.json"):
            row_count, min_id, max_id = raw_trips.agg(
                count("*"), F.min(ROW_ID), F.max(ROW_ID)
            ).first()
            ids_per_block = (
                (max_id - min_id + 1) * block_rows // row_count
                if row_count
                else block_rows
            )
            layout = {
                "block_bits": min(ids_per_block.bit_length(), 63),
                "schema": trips.schema.jsonValue(),
            }
            filesystem.write_json(
                raw_trips.sparkSession, f"{folder}/_layout.json", layout
            )
        table = cls(raw_trips.sparkSession, folder)
        table._trips.insert_new(trips.withColumn("block", table._block), [ROW_ID])
        return table

    def current(self) -> DataFrame:
        """Return the raw trips with corrections applied, excluding voided trips."""
        return (
            self._corrected(self._trips.read())
            .filter("NOT voided")
            .drop("voided", "block")
        )

    def merge(self, changes: DataFrame) -> None:
        """Apply updates and voids, reading only the trip ids in the affected blocks.

        Changes with an unsupported type or an unknown trip id are quarantined in `set_aside`.
        """
        changes = changes.dropDuplicates(["change_id"]).withColumn("block", self._block)
        incoming = self._trips.stage(changes, [ROW_ID])
        matched_ids = self._trips.matching(incoming, [ROW_ID]).selectExpr(
            ROW_ID, "true AS known"
        )
        reject_reason = expr(
            "CASE WHEN NOT coalesce(change_type IN ('update', 'void'), false) THEN 'other_type' "
            "WHEN known IS NULL THEN 'unknown_trip' END"
        )
        validated = (
            lookup(incoming.rows, matched_ids, [ROW_ID])
            .withColumn("problem", reject_reason)
            .drop("known")
        )
        rejected = validated.filter("problem IS NOT NULL").drop("block")
        self._table("set_aside", rejected.schema, "problem").insert_new(
            rejected, ["change_id"]
        )

        change_log = self._table("change_log", changes.schema)
        accepted = validated.filter("problem IS NULL").drop("problem")
        new_changes = change_log.stage(
            change_log.unseen(accepted, ["change_id"]), [ROW_ID]
        )
        if new_changes.folders:
            self._pending.append(
                _compute_net_changes(
                    change_log.matching(new_changes, [ROW_ID]).unionByName(
                        new_changes.rows
                    )
                )
            )
            change_log.append(new_changes.rows)

    def compact(self) -> None:
        """Merge pending net changes into their blocks. Safe to interrupt and retry at any point."""
        blocks = [
            block
            for (block,) in self._pending.read().select("block").distinct().collect()
        ]
        if blocks:
            self._trips.replace_partitions(self._corrected(self._trips.read(blocks)))
            write_table(
                self._pending.read([]), self._pending.path, partition_by=["block"]
            )

    def _corrected(self, trips: DataFrame) -> DataFrame:
        net_changes = keep_last(
            self._pending.read().drop("block"), [ROW_ID], ["changes"]
        ).drop("changes")
        aliases = {name: f"_{name}" for name in net_changes.columns if name != ROW_ID}
        joined = LookupTable(net_changes.withColumnsRenamed(aliases), [ROW_ID]).join(
            trips, skewed=False
        )
        corrected_columns = {
            name: coalesce(alias, name) for name, alias in aliases.items()
        }
        return joined.withColumns(corrected_columns).select(*trips.columns)

    def _table(
        self, name: str, schema: StructType | str, partition_by: str = "block"
    ) -> PartitionedTable:
        return PartitionedTable(
            self._spark, f"{self._folder}/{name}", schema, partition_by, ROW_ID
        )


def _compute_net_changes(history: DataFrame) -> DataFrame:
    """Aggregate each trip's history to the latest non-missing value of each correctable column."""
    is_update = "change_type = 'update'"
    aggregations = {
        **{
            name: f"max_by({name}, (changed_at, change_id)) "
            f"FILTER (WHERE {is_update} AND {name} IS NOT NULL)"
            for name in CORRECTABLE_COLUMNS
        },
        "updates": f"count_if({is_update})",
        "last_changed_at": f"max(changed_at) FILTER (WHERE {is_update})",
        "voided": "bool_or(change_type = 'void')",
        "changes": "count(*)",
    }
    return (
        history.withColumns({name: cells.present(name) for name in CORRECTABLE_COLUMNS})
        .groupBy(ROW_ID, "block")
        .agg(*(expr(f"{sql} AS {name}") for name, sql in aggregations.items()))
    )
