"""Pipeline stages linked by persisted tables, with retries and a manifest for resuming runs."""

import logging
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starloom.concurrency import run_concurrently
from starloom.sources import filesystem
from starloom.sources.stored import StoredTable, write_table

log = logging.getLogger(__name__)

RUN_MANIFEST_FILE = "_run.json"


@dataclass(frozen=True)
class StageResult:
    """A stage's output tables, keyed by name, and its reported metrics."""

    tables: dict[str, StoredTable] = field(default_factory=dict)
    report: dict = field(default_factory=dict)

    def to_json(self) -> dict:
        tables = {name: table.to_json() for name, table in self.tables.items()}
        return {"tables": tables, "report": self.report}

    @classmethod
    def from_json(cls, content: dict) -> "StageResult":
        tables = {
            name: StoredTable.from_json(table)
            for name, table in content["tables"].items()
        }
        return cls(tables, content["report"])


# Each stage receives the previous stage's result.
Stage = Callable[[StageResult], StageResult]


@dataclass(frozen=True)
class RunOptions:
    """Stage selection, retry policy and output file formats for a run.

    `source_version` should change whenever the source is known to have changed.
    """

    resume: bool = False
    source_version: str | None = None
    last_stage: str | None = None
    retries: int = 1
    retry_pause_seconds: float = 0.0
    raw_format: str = "csv"
    stage_format: str = "parquet"
    star_format: str = "csv"


def run_stages(
    spark: SparkSession,
    stages: Mapping[str, Stage],
    output_dir: str,
    options: RunOptions = RunOptions(),
    settings: Mapping[str, object] | None = None,
) -> dict[str, StageResult]:
    """Run the stages in order and return their results by name.

    Each completed stage and its report are recorded in a manifest in `output_dir`. A resumed run
    skips those stages, provided the recorded run is incomplete and used the same source version,
    formats and `settings`. Any other run starts a new manifest. A stage that exhausts its retries
    fails the run. Stages overwrite their output, so they are safe to rerun.
    """
    manifest_path = f"{output_dir}/{RUN_MANIFEST_FILE}"
    inputs = {
        "source_version": options.source_version,
        "formats": [options.raw_format, options.stage_format, options.star_format],
        **{name: repr(value) for name, value in (settings or {}).items()},
    }
    saved_manifest = filesystem.read_json(spark, manifest_path, default={})
    manifest = {"inputs": inputs}
    if (
        options.resume
        and saved_manifest.get("inputs") == inputs
        and not stages.keys() <= saved_manifest.keys()
    ):
        manifest = saved_manifest
    elif saved_manifest:
        log.info(
            "Starting anew: the run recorded in %s is not one to go on with",
            manifest_path,
        )
        filesystem.write_json(spark, manifest_path, manifest)

    results, last_result = {}, StageResult()
    for name, stage in stages.items():
        if name in manifest:
            log.info("Stage %s finished in an earlier run", name)
            last_result = StageResult.from_json(manifest[name])
        else:
            last_result = _run_with_retries(name, partial(stage, last_result), options)
            manifest[name] = last_result.to_json()
            filesystem.write_json(spark, manifest_path, manifest)
        results[name] = last_result
        if name == options.last_stage:
            break
    return results


def write_tables(
    tables: Mapping[str, DataFrame], output_dir: str, file_format: str
) -> StageResult:
    """Overwrite each table in its own subdirectory, and report its path and row count."""
    written = run_concurrently(
        next(iter(tables.values())).sparkSession,
        {
            name: partial(write_table, df, f"{output_dir}/{name}", file_format)
            for name, df in tables.items()
        },
    )
    report = {
        name: {"path": table.path, "rows": table.rows}
        for name, table in written.items()
    }
    return StageResult(written, report)


def _run_with_retries(
    name: str, stage: Callable[[], StageResult], options: RunOptions
) -> StageResult:
    for _ in range(options.retries):
        try:
            return stage()
        except Exception:
            log.warning("Stage %s failed and will be tried again", name, exc_info=True)
            time.sleep(options.retry_pause_seconds)
    return stage()
