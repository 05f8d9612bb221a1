"""Shared storage for checkpoints and default job output."""

import atexit
import shutil
import tempfile
import uuid
from itertools import cycle
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def ensure_shared_folder(spark: SparkSession) -> str:
    """Return a folder accessible to all executors and set it as the checkpoint directory.

    On a cluster, `spark.checkpoint.dir` is required. A local session without that setting
    falls back to a temporary folder, which is deleted on process exit.
    """
    sc = spark.sparkContext
    configured_dir = (spark.conf.get(SHARED_FOLDER_SETTING, None) or "").rstrip("/")
    current_dir = sc.getCheckpointDir()
    if current_dir is None or urlsplit(configured_dir).path not in current_dir:
        sc.setCheckpointDir(configured_dir or _temporary_folder(sc.master))
    return configured_dir or sc.getCheckpointDir()


def _temporary_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    folder = tempfile.mkdtemp(prefix="starloom-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def resolve_output_folder(spark: SparkSession, requested: str | None = None) -> str:
    """Return the requested folder, defaulting to a unique path under the shared folder."""
    return (
        requested.rstrip("/")
        if requested
        else f"{ensure_shared_folder(spark)}/run-{uuid.uuid4().hex}"
    )


def observe_metrics(
    rows: DataFrame, /, **metrics: str | Column
) -> tuple[DataFrame, Observation]:
    """Attach named aggregates to be computed during the next action, without an extra scan."""
    observation = Observation()
    agg_exprs = [
        (expr(m) if isinstance(m, str) else m).alias(name)
        for name, m in metrics.items()
    ]
    return rows.observe(observation, *agg_exprs), observation


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared folder so the data survives executor loss."""
    ensure_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, /, **metrics: str
) -> tuple[DataFrame, dict]:
    """Checkpoint `rows` and compute named SQL aggregates over them in the same pass."""
    rows, observation = observe_metrics(rows, **metrics)
    return checkpoint(rows), observation.get


def materialize(rows: DataFrame, /, **metrics: str) -> tuple[DataFrame, dict]:
    """Like `checkpoint_with_metrics`, but write Parquet so scans of large tables can be pruned."""
    return IterationState(rows.sparkSession).save(
        rows, **(metrics or {"rows": "count(*)"})
    )


class IterationState:
    """Stores the state of an iterative algorithm, alternating between two folders.

    A checkpoint inherits the size estimate of its plan. If each iteration self-joins the state,
    that estimate soon has millions of digits and stalls the planner. A written table reports its
    actual size, and overwriting the older folder bounds storage use over many iterations.
    """

    def __init__(self, spark: SparkSession):
        folder = resolve_output_folder(spark)
        self._paths = cycle([f"{folder}/odd-steps", f"{folder}/even-steps"])

    def save(self, rows: DataFrame, /, **metrics: str) -> tuple[DataFrame, dict]:
        """Write one iteration's rows and return the reloaded DataFrame with its observed metrics."""
        rows, observation = observe_metrics(rows, **metrics)
        path = next(self._paths)
        rows.write.parquet(path, mode="overwrite")
        return rows.sparkSession.read.schema(rows.schema).parquet(path), observation.get
