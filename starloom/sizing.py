"""Size thresholds at which operators switch from a simple plan to a distributed one."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starloom.functions.sql_text import identifiers

BROADCAST_BYTES_SETTING = "spark.starloom.broadcastBytes"
TASK_ROWS_SETTING = "spark.starloom.taskRows"


def size_in_bytes_sql(columns: Sequence[str]) -> str:
    """Build a SQL aggregate estimating the memory use of `columns`: 8 bytes each plus their text."""
    words_per_row = len(columns) + 2
    return f"coalesce(sum(octet_length(string(struct({identifiers(columns)}))) + {8 * words_per_row}), 0)"


def get_broadcast_threshold(df: DataFrame) -> int:
    """Return the maximum measured size, in bytes, at which a lookup table is broadcast."""
    return int(df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(64 * 1024 * 1024)))


def get_max_rows_per_task(df: DataFrame) -> int:
    """Return the maximum number of pre-aggregated rows per group assigned to a single task."""
    return int(df.sparkSession.conf.get(TASK_ROWS_SETTING, "500000"))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
