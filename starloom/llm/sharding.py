"""Size-bounded sharding using extendible hashing (Fagin et al., 1979).

Each document has a 63-bit hash address. A shard holds all addresses with a given prefix and is
split on the next bit only if it exceeds the byte limit. As the corpus grows, a document either
stays in its shard or moves to a child shard, and shards within the limit keep their names.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    floor,
    lit,
    octet_length,
    row_number,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
)

from starloom.llm.documents import unnest_row, nest_row
from starloom.llm.scratch import Scratch
from starloom.operators.joins import LookupTable, lookup
from starloom.sizing import get_shuffle_partitions
from starloom.sources.stored import StoredTable, write_table

MAX_BYTES = 64 * 1024 * 1024
ADDRESS_BITS = 63

_TEXT_BITS = 20
_DEPTH_INCREMENT_BITS = 2


@dataclass(frozen=True)
class ShardDirectory:
    """Maps each occupied `slot` (the first `global_depth` bits of an address) to its `local_depth`.

    If `page_rows` is set, the slot's rows share one address and cannot be split further. They are
    assigned to overflow pages of `page_rows` rows each.
    """

    global_depth: int
    slots: LookupTable
    overflows: bool


def hash_address() -> Column:
    """Return a hash of `doc_id`, followed by text hash bits that separate rows with duplicate ids."""
    id_hash = shiftrightunsigned(xxhash64(col("doc_id").cast("long")), _TEXT_BITS + 1)
    text_hash = shiftrightunsigned(xxhash64("text"), 64 - _TEXT_BITS)
    return shiftleft(id_hash, _TEXT_BITS).bitwiseOR(text_hash)


def build_directory(docs_df: DataFrame, max_bytes: int = MAX_BYTES) -> ShardDirectory:
    """Split buckets until each one's UTF-8 text fits in `max_bytes`, without collecting rows.

    Sizes are aggregated at a depth where every slot fits, then rolled up to all shorter prefixes.
    A slot's local depth is the number of its ancestor prefixes that are oversized.
    """
    if max_bytes < 1:
        raise ValueError(f"A shard must hold at least one byte, not {max_bytes}")
    overflow_expr = f"bytes > greatest({max_bytes}, largest)"
    with Scratch(docs_df.sparkSession) as scratch:
        sizes_df, totals = scratch.store_with(
            _with_address(docs_df).drop("row"), bytes="sum(n_bytes)"
        )
        depth = min(
            ((totals["bytes"] or 0) // max_bytes).bit_length() + 1, ADDRESS_BITS
        )
        depth_increment = _DEPTH_INCREMENT_BITS
        while True:
            slots_df, metrics = scratch.store_with(
                sizes_df.groupBy(
                    shiftright("address", ADDRESS_BITS - depth).alias("slot")
                ).agg(
                    F.sum("n_bytes").alias("bytes"),
                    F.max("n_bytes").alias("largest"),
                    F.min("address").alias("lowest"),
                    F.max("address").alias("highest"),
                ),
                unsplit=f"count_if(bytes > {max_bytes} AND lowest < highest)",
                overflows=f"count_if({overflow_expr})",
            )
            if not metrics["unsplit"]:
                break
            depth, depth_increment = (
                min(depth + depth_increment, ADDRESS_BITS),
                2 * depth_increment,
            )

        prefixes_df = slots_df.withColumn(
            "bits", expr(f"explode(sequence(0, {depth}))")
        )
        prefixes_df = prefixes_df.withColumn(
            "prefix", expr(f"shiftright(slot, {depth} - bits)")
        )
        is_split_expr = (
            f"sum(bytes) > {max_bytes} AND min(lowest) < max(highest) AS is_split"
        )
        splits_df = (
            prefixes_df.groupBy("bits", "prefix")
            .agg(expr(is_split_expr))
            .filter("is_split")
        )
        page_rows_expr = f"max(if({overflow_expr}, greatest({max_bytes} div largest, 1), NULL)) AS page_rows"
        by_slot = lookup(prefixes_df, splits_df, ["bits", "prefix"]).groupBy("slot")
        entries_df = by_slot.agg(
            expr("int(count(is_split)) AS local_depth"), expr(page_rows_expr)
        )
        return ShardDirectory(
            depth, LookupTable(entries_df, ["slot"]), metrics["overflows"] > 0
        )


def assign_shards(docs_df: DataFrame, max_bytes: int = MAX_BYTES) -> DataFrame:
    """Add `n_bytes`, `local_depth` and `shard` (an `s` followed by the shard's prefix bits).

    A shard exceeds the limit only if a single text does. Null and empty texts count as 0 bytes.
    Rows with null or duplicate ids are split by text hash. Duplicate rows are split into overflow
    pages, whose numbers are appended to the shard name. Empty input returns no rows.
    """
    directory = build_directory(docs_df, max_bytes)
    slot = shiftright("address", ADDRESS_BITS - directory.global_depth)
    df = directory.slots.join(_with_address(docs_df).withColumn("slot", slot), "inner")
    shard_name = expr(
        f"'s' || left(lpad(bin(address), {ADDRESS_BITS}, '0'), local_depth)"
    )
    df = df.withColumn("shard", shard_name)
    if directory.overflows:
        df = df.filter("page_rows IS NULL").unionByName(
            _assign_pages(df.filter("page_rows > 0"))
        )
    return unnest_row(df, "n_bytes", "local_depth", "shard")


def write_shards(
    docs_df: DataFrame, path: str, max_bytes: int = MAX_BYTES
) -> StoredTable:
    """Write the output of `assign_shards` as Parquet, partitioned into `shard=<name>` directories.

    Each shard is one file, unless there are fewer shards than tasks, in which case several tasks
    write to the same shard.
    """
    sharded_df = assign_shards(docs_df, max_bytes)
    salt = shiftright(
        hash_address(), ADDRESS_BITS - get_shuffle_partitions(docs_df).bit_length()
    )
    return write_table(
        sharded_df.repartition("shard", salt), path, partition_by=["shard"]
    )


def _with_address(docs_df: DataFrame) -> DataFrame:
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return nest_row(docs_df, hash_address().alias("address"), n_bytes.alias("n_bytes"))


def _assign_pages(df: DataFrame) -> DataFrame:
    """Assign overflow pages per stored file to avoid sending all rows of an address to one task."""
    df = Scratch(df.sparkSession).store(df.withColumn("part", spark_partition_id()))
    row_index = (
        row_number().over(Window.partitionBy("address", "part").orderBy("n_bytes")) - 1
    )
    page = floor(row_index / col("page_rows"))
    return df.withColumn("shard", concat_ws("-", "shard", "part", page)).drop("part")
