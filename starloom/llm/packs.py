"""Pack many small records into one row of raw arrays per block and shard to reduce shuffle cost.

A Spark row has far more CPU and storage overhead than a NumPy array element.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length

from starloom.llm.arrays import mark_group_starts
from starloom.sizing import get_shuffle_partitions


def shard_count(docs: DataFrame, max_shard_bytes: int) -> int:
    """Return a shard count with at most `max_shard_bytes` of text each and no fewer than tasks."""
    total_bytes = (
        docs.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 1)).first()[0] or 0
    )
    return max(total_bytes // max_shard_bytes + 1, get_shuffle_partitions(docs))


def pack_records(shards: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack records into one row of binary columns per `shard`. Input must be sorted by shard."""
    shard_starts = np.flatnonzero(mark_group_starts(shards))
    offsets = np.append(shard_starts, len(shards))

    def pack_column(values: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(shard_starts), buffers
        ).cast(pa.binary())

    packed_columns = {name: pack_column(values) for name, values in columns.items()}
    return pa.record_batch({"shard": shards[shard_starts], **packed_columns})


def unpack_column(packed_column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Concatenate a packed binary column into one array of `dtype`, skipping nulls."""
    return np.frombuffer(b"".join(packed_column.drop_null().to_pylist()), dtype)
