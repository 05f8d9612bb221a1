"""Helpers for small metadata files on any file system Spark is configured to use."""

import json

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a glob pattern matches any file or directory."""
    fs, hadoop_path = _resolve(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


def claim_table_path(spark: SparkSession, path: str) -> None:
    """Create an ownership marker next to `path` so the library can later overwrite the table.

    Raises if an unmarked path already contains data, so a mistyped path cannot cause data loss.
    """
    fs, hadoop_path = _resolve(spark, path)
    marker_path = hadoop_path.getParent().suffix(f"/_tables/{hadoop_path.getName()}")
    if fs.exists(marker_path):
        return
    if fs.exists(hadoop_path) and len(fs.listStatus(hadoop_path)):
        raise FileExistsError(
            f"{path} was not written by this library and will not be replaced"
        )
    fs.mkdirs(marker_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory; raise if `target` exists."""
    _rename(spark, source, target, "NONE")


def write_json(spark: SparkSession, path: str, content: object) -> None:
    """Write JSON to a temporary file and rename it, so readers never see a partial write."""
    fs, temp_path = _resolve(spark, f"{path}.draft")
    stream = fs.create(temp_path, True)
    try:
        stream.write(json.dumps(content, indent=2, default=str).encode())
    finally:
        stream.close()
    _rename(spark, f"{path}.draft", path, "OVERWRITE")


def read_json(spark: SparkSession, path: str, default: object = None) -> object:
    """Read a JSON file, or return `default` if it does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        return default
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def _rename(spark: SparkSession, source: str, target: str, option: str) -> None:
    hadoop = spark._jvm.org.apache.hadoop.fs
    fs, source_path = _resolve(spark, source)
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.valueOf(option)
    context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
    context.rename(source_path, fs.makeQualified(hadoop.Path(target)), options)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return fs, fs.makeQualified(hadoop_path)
