"""A second-order factorization machine (Rendle, 2010) for sparse binary features and labels."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from starloom.llm.arrays import sizes_to_offsets

_BATCH_ROWS = 512
_STEPS = 600
_LEARNING_RATE = 0.3
_FACTOR_LEARNING_RATE = 0.03

# Decay the weights' learning rate after this step so their noise doesn't mask pairwise residuals.
_FULL_RATE_STEPS = 50

# Sets Adam's epsilon: gradients smaller than this error on a single row are not scaled up.
_MIN_ERROR = 0.25

# The L2 penalties, as multiples of the L1 penalty.
_WEIGHT_RIDGE = 0.4
_FACTOR_RIDGE = 8

# Steps at which zero factors may become nonzero, after a warm-up period for the linear weights.
_REACTIVATION_STEPS = range(100, 500, 25)
_FACTOR_PERTURBATION = 0.1
_SEARCH_COLUMNS = 512


class SparseRows(NamedTuple):
    """A sparse binary matrix: nonzero counts per row (`sizes`) and row-major `columns` indices."""

    sizes: np.ndarray
    columns: np.ndarray

    @classmethod
    def of(cls, rows: Sequence[np.ndarray]) -> "SparseRows":
        """Build a matrix from one or more rows, each an array of distinct column indices."""
        return cls(
            np.array([len(row) for row in rows]), np.concatenate(rows, dtype=np.intp)
        )

    def within(self, column_mask: np.ndarray) -> "SparseRows":
        """Return the submatrix of the columns selected by `column_mask`, reindexed from 0."""
        keep_indices = np.flatnonzero(column_mask.take(self.columns))
        new_indices = np.empty(len(column_mask), np.intp)
        new_indices[column_mask] = np.arange(np.count_nonzero(column_mask))
        sizes = np.diff(np.searchsorted(keep_indices, sizes_to_offsets(self.sizes)))
        return SparseRows(sizes, new_indices.take(self.columns.take(keep_indices)))

    def row_sums(self, column_values: np.ndarray) -> np.ndarray:
        """Sum `column_values` over the nonzero columns of each row."""
        sums = np.zeros(len(self.sizes))
        is_nonempty = self.sizes > 0
        starts = sizes_to_offsets(self.sizes)[:-1][is_nonempty]
        sums[is_nonempty] = np.add.reduceat(
            column_values.take(self.columns), starts, dtype=float
        )
        return sums

    def column_sums(self, row_values: np.ndarray, num_columns: int) -> np.ndarray:
        """Sum `row_values` over the nonzero rows of each of the `num_columns` columns."""
        return np.bincount(
            self.columns, np.repeat(row_values, self.sizes), num_columns
        ).astype(np.float32)


class FactorizationMachine(NamedTuple):
    """A model whose log odds are `bias`, plus the `weights` of a row's features, plus the pairwise
    dot products of their `factors`."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, features: SparseRows) -> np.ndarray:
        """Return the probability of label 1 for each row."""
        return self._forward(features, self.factors.any(axis=1))[0]

    def _forward(
        self, features: SparseRows, active_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's probability and factor sum. `active_mask` marks the nonzero factors."""
        factors = self.factors[np.flatnonzero(active_mask)]
        rows = features.within(active_mask)
        factor_sums = np.zeros((len(rows.sizes), factors.shape[1]))
        for dim, values in enumerate(factors.T):
            factor_sums[:, dim] = rows.row_sums(values)
        # The sum of pairwise interactions is (square of the sum - sum of the squares) / 2.
        interactions = (
            np.square(factor_sums).sum(axis=1)
            - rows.row_sums(np.square(factors).sum(axis=1))
        ) / 2
        log_odds = self.bias + features.row_sums(self.weights) + interactions
        return (1 + np.tanh(log_odds / 2)) / 2, factor_sums


def fit_factorization_machine(
    rows: Sequence[np.ndarray],
    labels: np.ndarray,
    num_features: int,
    rank: int,
    l1_penalty: float,
    seed: int,
) -> FactorizationMachine:
    """Minimize log loss with proximal Adam. Each row is an array of distinct feature indices.

    `l1_penalty` applies to the summed loss and favors the few predictive terms over the many that
    are merely correlated with the label. A stronger L2 penalty restricts factors to interactions
    that the linear weights cannot explain.

    Factors are initialized to 0 because random initialization overfits long rows. Their gradient is
    zero there, so the feature pair that best explains the residuals is periodically perturbed,
    which lets other factors become nonzero too. Rows are fetched one batch at a time.
    """
    rng = np.random.default_rng(seed)
    prior_odds = (labels.sum() + 0.1) / ((1 - labels).sum() + 0.9)
    model = FactorizationMachine(
        np.log([prior_odds], dtype=np.float32),
        np.zeros(num_features, np.float32),
        np.zeros((num_features, rank), np.float32),
    )
    if not num_features:
        return model
    optimizer = _ProximalAdam(model, l1_penalty / len(labels))
    errors = np.zeros(len(labels))
    for step in range(1, _STEPS + 1):
        batch = rng.choice(len(labels), min(len(labels), _BATCH_ROWS), replace=False)
        features = SparseRows.of([rows[i] for i in batch])
        errors[batch] = optimizer.advance(step, features, labels[batch])
        if rank and step in _REACTIVATION_STEPS and errors.any():
            hard_examples = rng.choice(
                len(labels), _BATCH_ROWS, p=abs(errors) / abs(errors).sum()
            )
            features = SparseRows.of([rows[i] for i in hard_examples])
            optimizer.push(
                *_find_max_gradient_pair(
                    features, np.sign(errors[hard_examples]), num_features
                )
            )
    return model


class _ProximalAdam:
    """Proximal Adam optimizer that updates a model in place. `l1_strength` is the per-row penalty."""

    def __init__(self, model: FactorizationMachine, l1_strength: float):
        self._machine, self._strength = model, l1_strength
        self._means = [np.zeros(param.shape, np.float32) for param in model]
        self._squares = [
            np.zeros(size, np.float32) for size in (1, len(model.weights), 1)
        ]
        self._paired = model.factors.any(axis=1)

    def advance(
        self, step: int, features: SparseRows, labels: np.ndarray
    ) -> np.ndarray:
        """Run one optimization step on a batch and return the errors from before the update."""
        (_, weights, factors), l1_strength = self._machine, self._strength
        probabilities, factor_sums = self._machine._forward(features, self._paired)
        # Rounding keeps subnormal numbers, which are very slow, out of the moments.
        errors = (probabilities - labels).round(6)
        logit_grad = errors / len(labels)

        def update_param(
            param_index: int,
            indices,
            gradient: np.ndarray,
            magnitude,
            learning_rate: float,
        ) -> None:
            param = self._machine[param_index]
            first_moment = self._means[param_index]
            second_moment = self._squares[param_index]
            first_moment[indices] += 0.1 * (gradient - first_moment[indices])
            second_moment += 0.01 * (np.square(magnitude) - second_moment)
            scale = np.sqrt(second_moment / (1 - 0.99**step)) + _MIN_ERROR / len(labels)
            step_size = learning_rate * min(1, 2 - 2 * step / _STEPS) / scale
            param[indices] -= step_size * first_moment[indices]
            if param is not self._machine.bias:
                step_size *= l1_strength
                param[indices] -= np.clip(param[indices], -step_size, step_size)

        bias_grad = logit_grad.sum(keepdims=True)
        weight_grad = features.column_sums(logit_grad, len(weights))
        update_param(0, ..., bias_grad, bias_grad, _LEARNING_RATE)
        gradient = weight_grad + _WEIGHT_RIDGE * l1_strength * weights
        update_param(
            1, ..., gradient, gradient, _LEARNING_RATE * min(1, _FULL_RATE_STEPS / step)
        )
        if self._paired.any():
            active_mask = self._paired
            if step in _REACTIVATION_STEPS:
                # A factor stays at 0 unless this upper bound on its gradient exceeds the L1 penalty.
                bounds = features.column_sums(
                    abs(logit_grad) * abs(factor_sums).max(axis=1), len(weights)
                )
                active_mask = active_mask | (bounds > l1_strength)
            indices = np.flatnonzero(active_mask)
            rows = features.within(active_mask)
            factor_grad = np.stack(
                [
                    rows.column_sums(logit_grad * dim_sums, len(indices))
                    for dim_sums in factor_sums.T
                ],
                1,
            )
            factor_grad -= weight_grad[indices, None] * factors[indices]
            gradient = factor_grad + _FACTOR_RIDGE * l1_strength * factors[indices]
            # Share one scale; otherwise a long row's rare features would all take large steps at once.
            update_param(
                2,
                indices,
                gradient,
                np.linalg.norm(factor_grad, axis=(0, 1)),
                _FACTOR_LEARNING_RATE,
            )
            self._paired[indices] = factors[indices].any(axis=1)
        return errors

    def push(self, pair: list[int], gradient: float) -> None:
        """Perturb two features' factors against the gradient, in the least-used latent dimension."""
        if gradient:
            factors = self._machine.factors
            dim = np.square(factors[self._paired]).sum(axis=0).argmin()
            factors[pair, dim] += (
                _FACTOR_PERTURBATION,
                -np.sign(gradient) * _FACTOR_PERTURBATION,
            )
            self._paired[pair] = True


def _find_max_gradient_pair(
    features: SparseRows, errors: np.ndarray, num_features: int
) -> tuple[list[int], float]:
    """Find the feature pair with the largest absolute error sum over the rows containing both.

    For either feature, the larger of its positive and negative error totals bounds the pair's sum.
    Features are scanned in descending order of that bound, stopping when none can beat the best.
    """
    bounds = np.maximum(
        *(
            features.column_sums(signed.clip(0), num_features)
            for signed in (errors, -errors)
        )
    )
    order = np.argsort(-bounds, kind="stable")
    seen_blocks = []
    best_pair = []
    best_gradient = 0.0
    for start in range(0, num_features, _SEARCH_COLUMNS):
        if bounds[order[start]] <= abs(best_gradient):
            break
        columns = np.sort(order[start : start + _SEARCH_COLUMNS])
        column_mask = np.zeros(num_features, bool)
        column_mask[columns] = True
        rows = features.within(column_mask)
        block = np.zeros((len(errors), len(columns)), bool)
        block[np.repeat(np.arange(len(errors)), rows.sizes), rows.columns] = True
        seen_blocks.append((columns, block))
        weighted = block.T * errors.astype(np.float32)
        for other_columns, other_block in seen_blocks:
            gradients = weighted @ other_block.astype(np.float32)
            if other_columns is columns:
                np.fill_diagonal(gradients, 0)
            i, j = np.unravel_index(abs(gradients).argmax(), gradients.shape)
            if abs(gradients[i, j]) > abs(best_gradient):
                best_pair = [columns[i], other_columns[j]]
                best_gradient = gradients[i, j]
    return best_pair, best_gradient
