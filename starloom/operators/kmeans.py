"""k-means over sparse vectors that guarantees k non-empty clusters, given k distinct points.

MLlib's k-means initializes once and can leave a cluster empty. Here, candidate centroids are
sampled from all points in proportion to cost (Bahmani et al., "Scalable K-Means++", 2012) and
reduced to several initializations. These runs share each Lloyd iteration's scan of the data until
they converge, and the lowest-cost result is returned.
"""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, desc, expr, ln

from starloom.workspace import checkpoint_with_metrics

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SEEDING_PASSES = 3
OVERSAMPLING = 4
STARTS = 6
MAX_ITERATIONS = 200
# A run has converged if another iteration would reassign points and reduce cost by no more than
# these fractions.
REASSIGNED_FRACTION_TOLERANCE = 0.02
COST_IMPROVEMENT_TOLERANCE = 0.005

# Column indices into the per-cluster totals. The coordinate sums start at `_SUMS`.
_WEIGHT, _MOVED, _COST_BEFORE, _COST_AFTER, _SUMS = range(5)

CentroidUpdate = tuple[np.ndarray, np.ndarray]


class _SparseVectorBatch:
    """A batch of non-empty sparse vectors from the Arrow list columns `axes` and `values`."""

    def __init__(self, axes: pa.ListArray, values: pa.ListArray):
        lengths = axes.value_lengths().to_numpy()
        self.starts = np.cumsum(lengths) - lengths
        self.owners = np.repeat(np.arange(len(lengths)), lengths)
        self.axes = axes.flatten().to_numpy()
        self.values = values.flatten().to_numpy()

    def __len__(self) -> int:
        return len(self.starts)

    def squared_distances(self, centroids: np.ndarray) -> np.ndarray:
        """Return squared distances with one row per centroid and one column per vector."""
        terms = self.values * (self.values - 2 * centroids[:, self.axes])
        squared_norms = (centroids**2).sum(axis=1, keepdims=True)
        return np.maximum(
            squared_norms + np.add.reduceat(terms, self.starts, axis=1), 0
        )

    def sums(
        self, labels: np.ndarray, weights: np.ndarray, shape: tuple[int, int]
    ) -> np.ndarray:
        """Return the weighted sum of the vectors in each cluster."""
        flat_indices = labels[self.owners] * shape[1] + self.axes
        weighted_values = self.values * weights[self.owners]
        return np.bincount(flat_indices, weighted_values, shape[0] * shape[1]).reshape(
            shape
        )


@dataclass(frozen=True)
class KMeansResult:
    """The centroids used to assign points (`anchors`) and the resulting clusters' exact `means`."""

    anchors: np.ndarray
    means: np.ndarray

    def membership(self) -> Column:
        """Return a struct of each point's 1-based `group` and `squared_distance` to its mean."""
        anchors, means = self.anchors, self.means

        @arrow_udf("`group` int, squared_distance double")
        def assign(axes: pa.Array, values: pa.Array) -> pa.Array:
            vectors = _SparseVectorBatch(axes, values)
            labels = vectors.squared_distances(anchors).argmin(axis=0)
            distances = vectors.squared_distances(means)[
                labels, np.arange(len(vectors))
            ]
            columns = [pa.array(labels + 1, pa.int32()), pa.array(distances)]
            return pa.StructArray.from_arrays(columns, ["group", "squared_distance"])

        return assign("axes", "values")


def fit_k_means(points: DataFrame, k: int, seed: int = 0) -> KMeansResult:
    """Group the rows of `points`, which holds `axes array<int>` and `values array<double>`.

    Only candidate centres and one row of sums per start, group and pass leave the executors.
    """
    weighted_df, metrics = checkpoint_with_metrics(
        points.groupBy("axes", "values").agg(expr("double(count(*)) AS weight")),
        dimensions="coalesce(max(array_max(axes)) + 1, 0)",
    )
    candidates = np.empty((0, metrics["dimensions"]))
    if not metrics["dimensions"]:
        return KMeansResult(candidates, candidates)
    for seeding_pass in range(SEEDING_PASSES):
        sampled = _sample_candidates(
            weighted_df, candidates, OVERSAMPLING * k, f"{seed}, {seeding_pass}"
        )
        candidates = np.vstack([candidates, sampled])
    (candidate_totals,) = _run_iteration(weighted_df, [(candidates, candidates)])
    candidate_totals = candidate_totals[candidate_totals[:, _WEIGHT] > 0]
    rng = np.random.default_rng(seed)
    inits = [_initialize_centroids(candidate_totals, k, rng) for _ in range(STARTS)]

    active, converged = (
        list(zip(inits, _run_iteration(weighted_df, list(zip(inits, inits))))),
        [],
    )
    for _ in range(MAX_ITERATIONS):
        moves = [
            (anchors, _means(totals, weighted_df, seed)) for anchors, totals in active
        ]
        results, active = zip(active, moves, _run_iteration(weighted_df, moves)), []
        for (_, totals), (anchors, means), next_totals in results:
            weight, reassigned, cost_before, cost_after = next_totals[:, :_SUMS].sum(
                axis=0
            )
            is_stable = (
                reassigned <= REASSIGNED_FRACTION_TOLERANCE * weight
                and totals[:, _WEIGHT].all()
            )
            if (
                is_stable
                and cost_after >= (1 - COST_IMPROVEMENT_TOLERANCE) * cost_before
            ):
                converged.append((cost_before, KMeansResult(anchors, means)))
            else:
                active.append((means, next_totals))
        if not active:
            return min(converged, key=lambda run: run[0])[1]
    raise RuntimeError(f"k-means found no stable grouping in {MAX_ITERATIONS} passes")


def _sample_candidates(
    weighted_df: DataFrame, centroids: np.ndarray, count: int, seeds: str
) -> np.ndarray:
    """Sample up to `count` points, weighted by their cost under the current `centroids`."""

    @arrow_udf("double")
    def min_squared_distance(axes: pa.Array, values: pa.Array) -> pa.Array:
        return pa.array(
            _SparseVectorBatch(axes, values).squared_distances(centroids).min(axis=0)
        )

    cost = col("weight") * (
        min_squared_distance("axes", "values") if len(centroids) else 1
    )
    uniform = expr(
        f"(shiftrightunsigned(xxhash64({seeds}, axes, `values`), 12) + 0.5) / pow(2, 52)"
    )
    ranked = weighted_df.withColumn("priority", cost / -ln(uniform)).orderBy(
        desc("priority")
    )
    sampled = ranked.limit(count).toArrow()
    vectors = _SparseVectorBatch(
        sampled["axes"].combine_chunks(), sampled["values"].combine_chunks()
    )
    return vectors.sums(
        np.arange(len(sampled)),
        np.ones(len(sampled)),
        (len(sampled), centroids.shape[1]),
    )


def _initialize_centroids(
    candidate_totals: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Reduce candidate clusters to k centroids with k-means++ seeding and local Lloyd iterations."""
    weights = candidate_totals[:, _WEIGHT]
    sums = candidate_totals[:, _SUMS:]
    means = sums / weights[:, None]

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return np.array(
            [((means - centroid) ** 2).sum(axis=1) for centroid in centroids]
        )

    centroids, costs = means[:0], weights
    while len(centroids) < k and costs.any():
        centroids = np.vstack(
            [centroids, means[rng.choice(len(means), p=costs / costs.sum())]]
        )
        costs = weights * squared_distances(centroids).min(axis=0)
    for _ in range(MAX_ITERATIONS):
        old_centroids = centroids.copy()
        labels = squared_distances(centroids).argmin(axis=0)
        for label in np.unique(labels):
            centroids[label] = (
                sums[labels == label].sum(axis=0) / weights[labels == label].sum()
            )
        if (old_centroids == centroids).all():
            break
    return centroids


def _means(totals: np.ndarray, weighted_df: DataFrame, seed: int) -> np.ndarray:
    """Return the cluster means, reseeding empty clusters with points sampled by cost."""
    non_empty = totals[:, _WEIGHT] > 0
    means = totals[:, _SUMS:] / np.where(non_empty, totals[:, _WEIGHT], 1)[:, None]
    if not non_empty.all():
        means[~non_empty] = _sample_candidates(
            weighted_df, means[non_empty], int((~non_empty).sum()), str(seed)
        )
    return means


def _run_iteration(
    weighted_df: DataFrame, moves: Sequence[CentroidUpdate]
) -> np.ndarray:
    """Reassign all points and compute per-cluster totals for each (old, new) centroid update."""
    partials = weighted_df.mapInArrow(
        partial(_accumulate_cluster_totals, moves), "slot bigint, amount double"
    )
    flat_indices, amounts = partials.groupBy("slot").sum("amount").toArrow().columns
    totals = _zero_totals(moves)
    totals.flat[flat_indices.to_numpy()] = amounts.to_numpy()
    return totals


def _zero_totals(moves: Sequence[CentroidUpdate]) -> np.ndarray:
    num_clusters, dimensions = moves[0][0].shape
    return np.zeros((len(moves), num_clusters, _SUMS + dimensions))


def _accumulate_cluster_totals(
    moves: Sequence[CentroidUpdate], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = _zero_totals(moves)
    for batch in batches:
        vectors = _SparseVectorBatch(batch["axes"], batch["values"])
        weights = batch["weight"].to_numpy()
        for run_totals, (old_centroids, centroids) in zip(totals, moves):
            distances = vectors.squared_distances(centroids)
            old_labels = vectors.squared_distances(old_centroids).argmin(axis=0)
            new_labels = distances.argmin(axis=0)
            amounts = {
                _WEIGHT: 1,
                _MOVED: old_labels != new_labels,
                _COST_BEFORE: distances[old_labels, np.arange(len(vectors))],
                _COST_AFTER: distances.min(axis=0),
            }
            for column, amount in amounts.items():
                run_totals[:, column] += np.bincount(
                    new_labels, weights * amount, len(centroids)
                )
            run_totals[:, _SUMS:] += vectors.sums(new_labels, weights, centroids.shape)
    flat_indices = np.flatnonzero(totals)
    yield pa.record_batch({"slot": flat_indices, "amount": totals.flat[flat_indices]})
