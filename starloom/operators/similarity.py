"""Fuzzy matching of strings at edit distance 1, without pairwise comparisons."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    coalesce,
    col,
    expr,
    inline,
    lit,
    struct,
)

from starloom.functions.sql_text import identifier
from starloom.sizing import get_shuffle_partitions


def build_one_edit_edges(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Build edges (`source`, `target`) with the same connectivity as all pairs at edit distance 1.

    A pattern is a string with a wildcard that either replaces one code point or is inserted. Two
    distinct strings are one edit apart if and only if they share a pattern, so each is linked only
    to the minimum id with that pattern. The alphabet size bounds the number of strings per pattern.

    Patterns are shuffled as 128-bit digests: the XOR of a hash of each code point and its position,
    indexed from the start before the wildcard and from the end after it. Moving the wildcard
    changes one term, so a running XOR computes all of a string's digests in linear time. The input
    is repartitioned first because each string explodes into many rows.
    """
    name = identifier(text_col)
    chars = f"array_append(slice(split({name}, ''), 1, length({name})), NULL)"
    exploded = (
        df.selectExpr(f"{identifier(id_col)} AS source", f"{chars} AS letters")
        .repartition(get_shuffle_partitions(df), "source")
        .selectExpr(
            "source", "size(letters) AS size", "posexplode(letters) AS (gap, letter)"
        )
    )
    text_window = Window.partitionBy("source")
    prefix_window = text_window.orderBy("gap").rowsBetween(
        Window.unboundedPreceding, -1
    )

    def hash_char(seed: int, position: str) -> Column:
        return expr(f"if(letter IS NULL, 0, xxhash64({seed}, {position}, letter))")

    insert_hashes, replace_hashes = [], []
    for seed in (1, 2):
        from_start = hash_char(seed, "gap")
        from_end = hash_char(seed, "gap - size")
        prefix_xor = coalesce(
            bit_xor(from_start.bitwiseXOR(from_end)).over(prefix_window), lit(0)
        )
        exploded = exploded.withColumn(
            f"half_{seed}", bit_xor(from_end).over(text_window).bitwiseXOR(prefix_xor)
        )
        insert_hashes.append(col(f"half_{seed}"))
        replace_hashes.append(
            col(f"half_{seed}").bitwiseXOR(from_end).alias(f"half_{seed}")
        )
    patterns = array_distinct(array(struct(*insert_hashes), struct(*replace_hashes)))
    min_id = F.min("source").over(Window.partitionBy("half_1", "half_2"))
    return (
        exploded.select("source", inline(patterns))
        .select("source", min_id.alias("target"))
        .filter("source <> target")
    )
