"""Intermediate Parquet tables on shared storage that truncate lineage and survive executor loss."""

from itertools import count

from pyspark.sql import DataFrame, SparkSession

from starloom.workspace import observe_metrics, resolve_output_folder

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """A new directory for intermediate tables, deleted on exit when used as a context manager."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = resolve_output_folder(spark)
        self._numbers = count()

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        hadoop_conf = self._spark._jsparkSession.sessionState().newHadoopConf()
        path.getFileSystem(hadoop_conf).delete(path, True)

    def store(self, rows: DataFrame) -> DataFrame:
        """Write `rows` to Parquet and read them back, eagerly freeing upstream shuffle files."""
        path = f"{self._folder}/{next(self._numbers)}"
        conf = self._spark.conf
        cleanup_was_enabled = conf.get(_SHUFFLE_CLEANUP_SETTING) == "true"
        conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
        try:
            rows.write.parquet(path)
        finally:
            if not cleanup_was_enabled:
                conf.set(_SHUFFLE_CLEANUP_SETTING, "false")
        return self._spark.read.schema(rows.schema).parquet(path)

    def store_with(self, rows: DataFrame, /, **metrics: str) -> tuple[DataFrame, dict]:
        """Store `rows` and compute named SQL aggregates over them in the same pass."""
        rows, observation = observe_metrics(rows, **metrics)
        return self.store(rows), observation.get
