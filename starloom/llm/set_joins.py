"""Exact Jaccard similarity joins on sets, given as rows of `node`, `size` and a `shingles` array."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    row_number,
)

from starloom.llm.scratch import Scratch


def meets_similarity_threshold(
    overlap: Column, size: Column, other_size: Column, threshold: Fraction
) -> Column:
    """Check if two sets sharing `overlap` elements meet the Jaccard threshold, using integer math."""
    numerator, denominator = threshold.as_integer_ratio()
    return (
        overlap.cast("long") * (numerator + denominator)
        >= (size + other_size) * numerator
    )


def verify_candidate_pairs(
    pairs_df: DataFrame, sets_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the (`source`, `target`) pairs whose exact Jaccard similarity meets `threshold`.

    The `target` key can be heavily skewed, so it is joined first, while the rows are still narrow.
    """
    pairs_df = pairs_df.select("source", "target").distinct()
    for side in ("target", "source"):
        pairs_df = pairs_df.join(
            sets_df.selectExpr(f"node AS {side}", f"shingles AS {side}_set"), side
        )
    sizes = (F.size(set_col).cast("long") for set_col in ("source_set", "target_set"))
    overlap = F.size(array_intersect("source_set", "target_set"))
    return pairs_df.filter(
        meets_similarity_threshold(overlap, *sizes, threshold)
    ).select("source", "target")


def find_cross_component_candidates(
    sets_df: DataFrame, threshold: Fraction, scratch: Scratch
) -> DataFrame:
    """Return candidate pairs that include every similar pair of sets from different components.

    Uses prefix and positional filtering (Xiao et al., "Efficient Similarity Joins for Near
    Duplicate Detection", 2008). Shingles are ordered by ascending frequency. Starting at their
    first shared shingle, two similar sets both have enough remaining shingles (`left`) to reach
    the threshold. Sets that only share boilerplate are therefore never paired, nor are sets in the
    same `component`.
    """
    postings_df = sets_df.select(
        "node", "component", "size", explode("shingles").alias("shingle")
    )
    shingle_stats_df = postings_df.groupBy("shingle").agg(
        count("*").alias("holders"),
        (F.min("component") < F.max("component")).alias("crosses"),
    )
    cross_component_df = scratch.store(
        shingle_stats_df.filter("crosses").drop("crosses")
    )

    size, remaining = col("size"), col("left")
    frequency_window = Window.partitionBy("node").orderBy(desc("holders"), "shingle")
    prefixes_df = scratch.store(
        postings_df.join(cross_component_df, "shingle")
        .withColumn("left", row_number().over(frequency_window).cast("long"))
        .filter(meets_similarity_threshold(remaining, size, remaining, threshold))
        .drop("holders")
    )

    # The smaller set of a pair needs more overlap relative to its size, so its prefix is shorter.
    targets_df = prefixes_df.filter(
        meets_similarity_threshold(remaining, size, size, threshold)
    ).withColumnsRenamed(
        {
            "component": "rival",
            "node": "target",
            "size": "target_size",
            "left": "target_left",
        }
    )
    target_size = col("target_size")
    max_overlap = least(remaining, "target_left")
    is_candidate = (target_size <= size) & meets_similarity_threshold(
        max_overlap, size, target_size, threshold
    )

    # Prune on each component's best-case bounds before joining to its individual sets.
    component_bounds_df = targets_df.groupBy("shingle", "rival").agg(
        F.min("target_size").alias("target_size"),
        F.max("target_left").alias("target_left"),
    )
    matches_df = prefixes_df.join(component_bounds_df, "shingle").filter(
        expr("component <> rival") & is_candidate
    )
    pairs_df = matches_df.drop("target_size", "target_left").join(
        targets_df, ["shingle", "rival"]
    )
    return pairs_df.filter(is_candidate).selectExpr("node AS source", "target")
