"""Merge updates, late-arriving rows and deletes into a stored panel and refresh its averages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, expr, lit, max_by, struct

from starloom.epidemic import panel
from starloom.epidemic.panel import AVERAGES, COUNTS, HAS_KEY, KEY
from starloom.functions.clock import period_start
from starloom.operators.dedup import keep_last
from starloom.operators.joins import LookupTable, lookup
from starloom.operators.series import WEEK_DAYS
from starloom.sources.partitioned import PartitionedTable
from starloom.workspace import materialize

MEASURE_COLUMNS = [*COUNTS, "population"]
VERSION_COLUMNS = ["version_time", "version_id"]

_SCHEMA = ", ".join(
    [
        "iso_code string, date date, version_time timestamp_ntz, version_id bigint",
        "deleted boolean, location string",
        *(f"{name} double" for name in (*MEASURE_COLUMNS, *AVERAGES)),
        "edition int, period date",
    ]
)


class VersionedPanel:
    """A merge-on-read panel table stored at `path`, partitioned by `week`, `month` or `year`.

    The highest version per country and date takes precedence, and deletes are kept as tombstones,
    so merges are idempotent and order-independent. Merges are append-only: a row whose measures or
    averages change is written with a higher `edition`. The superseded row is filtered out on read
    until `compact` removes it.
    """

    def __init__(self, spark: SparkSession, path: str, period: str = "month"):
        if period == "day":
            raise ValueError("A folder must span at least the seven days of an average")
        self._table = PartitionedTable(
            spark, path, _SCHEMA, "period", sorted_by="iso_code"
        )
        self._period = period

    def current(self) -> DataFrame:
        """Return the current, non-deleted rows with their versions, measures and 7-day averages."""
        latest_df = _drop_superseded_rows(self._table.read())
        return latest_df.filter("NOT deleted").drop("deleted", "edition", "period")

    def merge(self, updates_df: DataFrame) -> None:
        """Merge typed rows that include `version_time`, `version_id` and `deleted`.

        Each row affects the rolling averages of the next six days, so its week and the following
        week are recomputed for that country, using the previous week as lookback. Only new or
        changed rows are appended.
        """
        measure_exprs = (
            f"if(deleted, NULL, {name}) AS {name}" for name in MEASURE_COLUMNS
        )
        updates_df = updates_df.selectExpr(
            *KEY, *VERSION_COLUMNS, "deleted", "location", *measure_exprs
        )
        if self._table.exists():
            updates_df = self._changed_by(materialize(updates_df)[0])
        else:
            updates_df = panel.with_rolling_averages(
                keep_last(updates_df, KEY, VERSION_COLUMNS)
            )
            updates_df = updates_df.withColumn("edition", lit(0))
        self._table.append(
            updates_df.withColumn("period", period_start("date", self._period))
        )

    def compact(self) -> None:
        """Remove superseded rows by rewriting the partitions that contain them."""
        periods_df = (
            self._table.read()
            .filter("edition > 0")
            .selectExpr("string(period)")
            .distinct()
        )
        if partitions := [period for (period,) in periods_df.collect()]:
            latest_df = _drop_superseded_rows(self._table.read(partitions))
            self._table.replace_partitions(latest_df.withColumn("edition", lit(0)))

    def _changed_by(self, updates_df: DataFrame) -> DataFrame:
        week = period_start("date", "week").alias("week")
        weeks_to_read = (
            updates_df.select("iso_code", week)
            .distinct()
            .withColumn("shift", expr(f"explode(array(-{WEEK_DAYS}, 0, {WEEK_DAYS}))"))
            .groupBy("iso_code", date_add("week", "shift").alias("week"))
            .agg(expr("max(shift) >= 0 AS affected"))
            .withColumn(
                "day", expr(f"explode(array(week, date_add(week, {WEEK_DAYS - 1})))")
            )
            .withColumn("period", period_start("day", self._period))
        )
        join_keys = ["iso_code", "week", "period"]
        weeks_to_read = self._table.stage(
            weeks_to_read.drop("day").distinct(), join_keys
        )
        existing_df = lookup(
            self._table.read_around(weeks_to_read).select("*", week),
            weeks_to_read.rows,
            join_keys,
            "inner",
        )

        row_state = struct(*VERSION_COLUMNS, *AVERAGES)
        non_key_cols = [name for name in updates_df.columns if name not in KEY]
        incoming_df = updates_df.withColumn("affected", lit(True))
        latest_df = (
            existing_df.unionByName(incoming_df, allowMissingColumns=True)
            .groupBy(*KEY)
            .agg(
                max_by(struct(*non_key_cols), struct(*VERSION_COLUMNS)).alias("winner"),
                max_by(row_state, "edition").alias("stored"),
                expr("coalesce(max(edition) + 1, 0) AS edition"),
                expr("max(affected) AS affected"),
            )
            .select("*", "winner.*")
        )
        has_changed = col("affected") & ~row_state.eqNullSafe(col("stored"))
        changed_df = panel.with_rolling_averages(latest_df).filter(has_changed)
        return changed_df.select(*updates_df.columns, *AVERAGES, "edition")


def _drop_superseded_rows(panel_df: DataFrame) -> DataFrame:
    superseded_df = panel_df.filter("edition > 0").selectExpr(
        *KEY, "edition - 1 AS edition"
    )
    return LookupTable(superseded_df, superseded_df.columns).join(
        panel_df, "left_anti", skewed=False
    )


def store_panel(raw_df: DataFrame, path: str) -> VersionedPanel:
    """Build and store the panel with null versions, so that any revision takes precedence."""
    panel_table = VersionedPanel(raw_df.sparkSession, path)
    panel_table.merge(
        panel.build_panel(raw_df).selectExpr(
            "*",
            "CAST(NULL AS timestamp_ntz) AS version_time",
            "CAST(NULL AS bigint) AS version_id",
            "false AS deleted",
        )
    )
    return panel_table


def apply_revisions(
    panel_table: VersionedPanel, revisions_df: DataFrame, quarantine_path: str
) -> None:
    """Merge raw upserts and deletes, quarantining rows with an invalid change type or key."""
    rejection_reason = expr(
        "CASE WHEN NOT coalesce(change_type IN ('upsert', 'delete'), false) THEN 'other_type' "
        f"WHEN NOT ({HAS_KEY}) THEN 'bad_key' END"
    )
    with_raw_record_df = revisions_df.withColumn("received", struct("*"))
    validated_df = panel.typed(with_raw_record_df).withColumn(
        "problem", rejection_reason
    )
    rejected_df = (
        validated_df.filter("problem IS NOT NULL")
        .select("received.*", "problem")
        .distinct()
    )
    quarantine_table = PartitionedTable(
        revisions_df.sparkSession, quarantine_path, rejected_df.schema, "problem"
    )
    quarantine_table.insert_new(rejected_df, ["revision_id"])
    panel_table.merge(
        validated_df.filter("problem IS NULL").selectExpr(
            "*",
            "revised_at AS version_time",
            "revision_id AS version_id",
            "change_type = 'delete' AS deleted",
        )
    )
