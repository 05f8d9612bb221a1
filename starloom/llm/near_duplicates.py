"""Near-duplicate clustering using fast similarity sketches, LSH banding and exact verification.

Documents with identical shingle sets collapse into one node, so exact duplicates add no further
work. Nodes that match in a band share a bucket, and each is verified only against the bucket's
leader, its most central node. This resolves a bucket of near-duplicates of any size with one
comparison per member. Members of buckets that still span several components then go through an
exact similarity join, so buckets are never capped or expanded into all pairs.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    monotonically_increasing_id,
    struct,
)

from starloom.llm.documents import (
    KEY,
    doc_id_from_key,
    key_columns,
    unnest_row,
    nest_row,
)
from starloom.llm.scratch import Scratch
from starloom.llm.set_joins import (
    find_cross_component_candidates,
    verify_candidate_pairs,
)
from starloom.llm.shingles import band_keys, shingle_sets, similarity_sketches
from starloom.llm.texts import compute_text_columns
from starloom.operators.graphs import connected_components
from starloom.operators.joins import LookupTable, lookup
from starloom.workspace import checkpoint

_SKETCH_BATCH_SIZE = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity criteria for matching documents, and LSH parameters for candidate generation.

    A pair with similarity s shares no bucket with probability about (1 - s^`band_rows`)^`bands`.
    With the defaults, this false negative rate is 2e-6 at the threshold and 5e-9 at 0.8.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    bands: int = 48
    band_rows: int = 5


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    `component_id` is the smallest id in the connected component, and that document is marked
    `kept`. Null, empty or blank texts have no shingles and match nothing. Null ids sort last, so a
    component has a null id only if all its members do. Different texts with the same id are
    separate documents; rows with the same id and text get the same result. Empty input produces
    no rows.
    """
    return _cluster_documents(docs, config).drop(*KEY)


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate `docs`, keeping one unchanged row per `find_near_duplicates` component.

    If the kept document has several rows with the same id and text, only one is retained.
    """
    key_counts = _cluster_documents(docs, config).groupBy(*KEY, "kept").count()
    duplicate_lookup = LookupTable(
        key_counts.filter("NOT kept OR count > 1").drop("count"), KEY
    )
    flagged_docs = duplicate_lookup.join(nest_row(docs, *key_columns()), skewed=False)
    deduplicated = flagged_docs.filter("kept IS NULL")
    if not duplicate_lookup.table.filter("kept").isEmpty():
        deduplicated = deduplicated.unionByName(
            flagged_docs.filter("kept").dropDuplicates(KEY)
        )
    return unnest_row(deduplicated)


def _cluster_documents(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    with Scratch(docs.sparkSession) as scratch:
        sketches = scratch.store(_sketch_documents(docs, config))
        nodes = scratch.store(
            sketches.filter("size > 0")
            .groupBy("digest", "size")
            .agg(
                F.min(struct(*KEY)).alias("first"),
                count("*").alias("copies"),
                first("buckets").alias("buckets"),
            )
            .withColumn("node", monotonically_increasing_id())
        )
        labelled_nodes = _with_component(
            nodes, _find_components(docs, nodes, config, scratch)
        )
        clusters = labelled_nodes.groupBy("component").agg(
            F.min("first").alias("keeper"), F.sum("copies").alias("members")
        )
        clusters = clusters.filter("members > 1").drop("members")
        canonical_by_digest = lookup(
            labelled_nodes, clusters, ["component"], "inner"
        ).select("digest", "keeper")
        canonical_key = coalesce("keeper", struct(*KEY))
        return checkpoint(
            lookup(sketches, canonical_by_digest, ["digest"]).select(
                *KEY,
                "doc_id",
                col("size").alias("n_shingles"),
                doc_id_from_key(canonical_key["doc"]).alias("component_id"),
                (canonical_key == struct(*KEY)).alias("kept"),
            )
        )


def _sketch_documents(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute the `size`, `digest` and LSH `buckets` of each document's shingle set."""
    shingle_words = config.shingle_words
    bands = config.bands
    sketch_size = bands * config.band_rows

    def sketch_texts(texts: Sequence[bytes]) -> list:
        sets = shingle_sets(texts, shingle_words)
        buckets = []
        for start in range(0, len(sets), _SKETCH_BATCH_SIZE):
            sketches = similarity_sketches(
                sets[start : start + _SKETCH_BATCH_SIZE], sketch_size
            )
            buckets.extend(band_keys(sketches, bands).view(np.int64))
        digests = [
            hashlib.blake2b(shingles, digest_size=16).digest() for shingles in sets
        ]
        return [[len(shingles) for shingles in sets], digests, buckets]

    sketch_cols = compute_text_columns(
        sketch_texts, "size long, digest binary, buckets array<long>"
    )
    return docs.select(*key_columns(), "doc_id", *sketch_cols.values())


def _find_components(
    docs: DataFrame, nodes: DataFrame, config: SimilarityConfig, scratch: Scratch
) -> list[LookupTable]:
    """Return `component`-to-`root` lookups that, applied in order, map a node to its component."""
    threshold = Fraction(config.threshold).limit_denominator(10_000)
    leader_pairs = scratch.store(_pair_with_bucket_leaders(nodes, scratch))
    candidate_nodes = leader_pairs.select(
        explode(array("node", "lead")).alias("node")
    ).distinct()
    sets = scratch.store(
        _recompute_shingle_sets(
            docs, nodes.join(candidate_nodes, "node"), config.shingle_words
        )
    )
    candidate_edges = leader_pairs.selectExpr("node AS source", "lead AS target")
    root_lookups = [
        _build_root_lookup(verify_candidate_pairs(candidate_edges, sets, threshold))
    ]

    leader_pairs = _with_component(leader_pairs, root_lookups)
    mixed_buckets = leader_pairs.groupBy("bucket").agg(
        expr("min(component) < max(component) AS mixed")
    )
    mixed_buckets, metrics = scratch.store_with(
        mixed_buckets.filter("mixed").select("bucket"), buckets="count(*)"
    )
    if metrics["buckets"]:
        unresolved_nodes = (
            leader_pairs.join(mixed_buckets, "bucket")
            .select("node", "component")
            .distinct()
        )
        sets = scratch.store(sets.join(unresolved_nodes, "node"))
        edges = verify_candidate_pairs(
            find_cross_component_candidates(sets, threshold, scratch), sets, threshold
        )
        for endpoint in ("source", "target"):
            edges = _with_component(edges, root_lookups, endpoint).withColumn(
                endpoint, col("component")
            )
        root_lookups.append(_build_root_lookup(edges))
    return root_lookups


def _pair_with_bucket_leaders(nodes: DataFrame, scratch: Scratch) -> DataFrame:
    """Pair each non-leader `node` in a `bucket` with `lead`, the member with the most collisions.

    The centre of a near-duplicate cluster has the most collisions across all buckets, so nearly
    every node in the cluster links to it.
    """
    node_buckets = nodes.select("node", explode("buckets").alias("bucket"))
    shared_buckets = scratch.store(
        node_buckets.groupBy("bucket").count().filter("count > 1")
    )
    collision_count = (
        F.sum(col("count") - 1).over(Window.partitionBy("node")).alias("mates")
    )
    members = scratch.store(
        node_buckets.join(shared_buckets, "bucket").select(
            "bucket", "node", collision_count
        )
    )
    leaders = members.groupBy("bucket").agg(
        expr("max_by(node, (mates, -node)) AS lead")
    )
    return members.join(scratch.store(leaders), "bucket").filter("node <> lead")


def _recompute_shingle_sets(
    docs: DataFrame, nodes: DataFrame, shingle_words: int
) -> DataFrame:
    """Recompute each node's `shingles` from the text of its first document."""
    node_lookup = LookupTable(nodes.select("first.*", "node", "size"), KEY)
    texts = node_lookup.join(docs.select(*key_columns(), "text"), "inner", skewed=False)
    shingle_cols = compute_text_columns(
        lambda block: [
            [shingles.view(np.int64) for shingles in shingle_sets(block, shingle_words)]
        ],
        "shingles array<long>",
    )
    distinct_texts = texts.select("node", "size", "text").distinct()
    return distinct_texts.select("node", "size", shingle_cols["shingles"])


def _build_root_lookup(edges: DataFrame) -> LookupTable:
    roots = connected_components(edges).withColumnRenamed("node", "component")
    return LookupTable(roots, ["component"])


def _with_component(
    df: DataFrame, root_lookups: list[LookupTable], node_col: str = "node"
) -> DataFrame:
    df = df.withColumn("component", col(node_col))
    for root_lookup in root_lookups:
        df = root_lookup.join(df).withColumn("component", coalesce("root", "component"))
        df = df.drop("root")
    return df
