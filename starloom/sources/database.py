"""Parallel JDBC reads and writes for relational database tables."""

import os
from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

SETTING_PREFIX = "spark.starloom.jdbc."
PASSWORD_ENV_VAR = "STARLOOM_JDBC_PASSWORD"
JDBC_BATCH_SIZE = 1000
DEFAULT_CONNECTIONS = 8

# Disable Derby's log file, since errors surface as exceptions, and use large pages for bulk loads.
_DERBY_PROPERTIES = {
    "derby.stream.error.method": "java.io.OutputStream.nullOutputStream",
    "derby.storage.pageSize": "32768",
}


@dataclass(frozen=True)
class Database:
    """Spark's JDBC options for one database: `url`, `user`, `password` and any others."""

    options: Mapping[str, str] = field(repr=False)

    @classmethod
    def configured(cls, spark: SparkSession) -> "Database | None":
        """Return the database configured by `spark.starloom.jdbc.*`, or None if no URL is set.

        The password can also be set in the environment, which keeps it off the command line.
        """
        options = {
            key.removeprefix(SETTING_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTING_PREFIX)
        }
        if PASSWORD_ENV_VAR in os.environ:
            options.setdefault("password", os.environ[PASSWORD_ENV_VAR])
        return cls(options) if "url" in options else None

    @classmethod
    def embedded(cls, spark: SparkSession, base_path: str) -> "Database":
        """Return a Derby database embedded in Spark's JVM. Only local sessions are supported.

        Data is stored under `base_path` if it is a local path, and in memory otherwise.
        """
        if not spark.sparkContext._jsc.isLocal():
            raise RuntimeError(
                f"Set {SETTING_PREFIX}url to a database that executors can reach"
            )
        for name, value in _DERBY_PROPERTIES.items():
            spark._jvm.System.setProperty(name, value)
        uri = urlsplit(base_path)
        storage_type = "directory" if uri.scheme in ("", "file") else "memory"
        return cls(
            {"url": f"jdbc:derby:{storage_type}:{uri.path}/database;create=true"}
        )

    def replace_table(
        self, table_name: str, df: DataFrame, max_attempts: int = 2
    ) -> int:
        """Overwrite a table using at most `numPartitions` connections and return its row count.

        JDBC writes commit per task, so losing an executor just after a commit inserts duplicates.
        This is detected by checking the table's row count, and the write is then retried. Non-finite
        doubles are stored as null because databases cannot represent them.
        """
        df, expected_count = _nullify_non_finite(df), df.count()
        for _ in range(max_attempts):
            writer = df.write.format("jdbc").options(
                **self._options(), dbtable=table_name
            )
            writer.mode("overwrite").save()
            actual_count = self.count(df.sparkSession, table_name)
            if actual_count == expected_count:
                return actual_count
        raise RuntimeError(
            f"{table_name} holds {actual_count} rows, but {expected_count} were written"
        )

    def count(self, spark: SparkSession, table_name: str) -> int:
        """Return a table's row count, computed in the database."""
        query = f"SELECT COUNT(*) AS stored_rows FROM {table_name}"
        return int(
            spark.read.format("jdbc")
            .options(**self._options(), query=query)
            .load()
            .first()[0]
        )

    def read_table(
        self, spark: SparkSession, table_name: str, id_column: str, max_id: int
    ) -> DataFrame:
        """Read a table whose `id_column` ranges from 1 to `max_id`, one ID range per connection."""
        partition_options = {
            "partitionColumn": id_column,
            "lowerBound": 1,
            "upperBound": max_id + 1,
        }
        return (
            spark.read.format("jdbc")
            .options(**self._options(), **partition_options, dbtable=table_name)
            .load()
        )

    def _options(self) -> dict:
        defaults = {"batchsize": JDBC_BATCH_SIZE, "fetchsize": JDBC_BATCH_SIZE}
        return {**defaults, "numPartitions": DEFAULT_CONNECTIONS, **self.options}


def _nullify_non_finite(df: DataFrame) -> DataFrame:
    double_cols = [name for name, dtype in df.dtypes if dtype == "double"]
    return df.withColumns(
        {c: when(F.abs(c) < float("inf"), col(c)) for c in double_cols}
    )
