"""Streaming load for daily epidemic reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from starloom.epidemic import panel
from starloom.epidemic.revisions import VersionedPanel
from starloom.sources.tables import ROW_ID
from starloom.streaming.runner import StreamingLoad


class RollingMetricsLoad(StreamingLoad):
    """Maintains the latest report and rolling averages per country and day, including late data."""

    columns = (ROW_ID, *panel.REQUIRED_COLUMNS, "received_at")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._panel = VersionedPanel(spark, f"{folder}/panel")

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {"panel": stream_df.writeStream.foreachBatch(self.load_batch)}

    def load_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        reports = panel.typed(batch_df).filter(panel.HAS_KEY)
        self._panel.merge(
            reports.selectExpr(
                "*",
                "received_at AS version_time",
                f"{ROW_ID} AS version_id",
                "false AS deleted",
            )
        )

    def result(self) -> DataFrame:
        return panel.with_rates(self._panel.current())
