"""Reader for landed input tables, each a Parquet file or directory in one data directory."""

from pyspark.sql import DataFrame, SparkSession

# Source row position: unique, but may have gaps. Orders all keep-first logic and ID assignment.
ROW_ID = "src_row_id"

_MIN_SPLIT_BYTES = 4 * 1024 * 1024
_MIN_BYTES_PER_TASK = 400 * 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, whose first column is its ID. Raise if it does not exist.

    A table of a few megabytes has only one or two row groups and would be parsed on a single core,
    so it is repartitioned for parallelism. Tables with an input split per core are read as is.
    """
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    size_bytes = int(df._jdf.queryExecution().analyzed().stats().sizeInBytes())
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
    if num_partitions > 1 and size_bytes < num_cores * _MIN_SPLIT_BYTES:
        return df.repartition(num_partitions, df.columns[0])
    return df
