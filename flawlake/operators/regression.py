"""Distributed logistic regression over high-dimensional binary features.

Produces the same model as MLlib's elastic net ``LogisticRegression``: standardised features, fitted by OWL-QN.
MLlib collects a model-sized gradient for every line search trial. Here the examples are partitioned into blocks and
the weights into shards, and the two are joined: each block receives the weights of the features it uses and returns
their gradients. A trial collects only a few hundred dot products to the driver, and the weights are collected once.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator
from itertools import chain
from operator import add
from typing import NamedTuple
from uuid import uuid4

import numpy as np
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.ml.wrapper import JavaWrapper
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_VALUES_PER_BLOCK = 1 << 20
_WEIGHTS_PER_SHARD = 1 << 17

# Match MLlib's optimizer settings to reach the same weights after the same number of iterations.
_HISTORY_SIZE = 10
_TOLERANCE = 1e-6
_MAX_LINE_SEARCH_TRIALS = 20
_WOLFE_C1 = 1e-4
_WOLFE_C2 = 0.9
_MIN_STEP_SIZE = 1e-10


class _ExampleBlock(NamedTuple):
    """A partition of training examples. ``entries`` holds their active features, row by row, as indices into ``used``."""

    classes: np.ndarray
    lengths: np.ndarray
    entries: np.ndarray
    used: np.ndarray
    positions_by_shard: list[np.ndarray]


class _FeatureShard(NamedTuple):
    """Optimizer state for a subset of features, one per column of ``weights``.

    ``history`` alternates weight deltas and gradient deltas, most recent first.
    """

    columns_by_block: dict[int, np.ndarray]
    mean: np.ndarray
    scale: np.ndarray
    lasso: np.ndarray
    ridge: np.ndarray
    weights: np.ndarray
    gradient: np.ndarray
    history: tuple[np.ndarray, ...] = ()
    loss: float = 0.0
    slopes: tuple[float, float] = (0.0, 0.0)


class _Trial(NamedTuple):
    """Cached shards after a trial step. ``products`` is the Gram matrix of the pseudo-gradient and history vectors."""

    shards: RDD
    smooth_loss: float
    loss: float
    slope_before: float
    slope_after: float
    gradient_norm: float
    products: np.ndarray


def compute_block_count(rows: int, num_nonzeros: int, classes: int) -> int:
    """Return the input partition count for ``fit_regression``, given ``num_nonzeros`` feature values in total."""
    return math.ceil((num_nonzeros + rows * classes) / _VALUES_PER_BLOCK)


def fit_regression(
    examples: DataFrame, penalty: float, lasso_share: float, passes: int
) -> LogisticRegressionModel:
    """Fit a model to zero-based ``class`` labels and sparse binary ``features``. Each partition becomes one block."""
    num_features = examples.first()["features"].size
    class_counts = np.array(
        [count for _, count in sorted(examples.groupBy("class").count().collect())]
    )
    if len(class_counts) == 1:
        return _build_model(np.zeros((1, num_features)), np.array([-np.inf]), classes=1)
    # Binary classification only needs weights for the positive class.
    priors = (
        np.log(class_counts[1:] / class_counts[0])
        if len(class_counts) == 2
        else np.log1p(class_counts) - np.log1p(class_counts).mean()
    )

    examples_rdd = examples.select(
        F.col("class").cast("int"), F.unwrap_udt("features")["indices"]
    ).rdd
    # Every block sends gradients to every shard, so the shard count grows with the block count even for a small model.
    target_shard_count = max(
        math.ceil(len(priors) * num_features / _WEIGHTS_PER_SHARD),
        math.isqrt(examples_rdd.getNumPartitions()),
    )
    rows = int(class_counts.sum())
    shard_count = min(num_features, target_shard_count)
    blocks = examples_rdd.mapPartitionsWithIndex(
        lambda number, partition: _build_block(number, partition, shard_count)
    )
    blocks = blocks.partitionBy(examples_rdd.getNumPartitions()).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    optimizer = _Optimizer(blocks, rows)
    try:
        feature_counts = blocks.flatMap(lambda pair: _count_features(*pair)).groupByKey(
            shard_count
        )
        shard_widths = [
            len(range(shard_id, num_features + 1, shard_count))
            for shard_id in range(shard_count)
        ]
        shards = feature_counts.map(
            lambda pair: (
                pair[0],
                _init_shard(
                    *pair, shard_widths[pair[0]], rows, priors, penalty, lasso_share
                ),
            ),
            preservesPartitioning=True,
        )
        fitted = (
            optimizer.minimise(shards, passes)
            .mapValues(lambda shard: _unscale_weights(shard, shard.weights))
            .collect()
        )
    finally:
        optimizer.release()
        blocks.unpersist()

    weights = np.empty((len(priors), num_features + 1))
    for shard_id, (shard_weights, _) in fitted:
        weights[:, shard_id::shard_count] = shard_weights
    intercepts = weights[:, 0] - sum(offset for _, (_, offset) in fitted)
    return _build_model(
        weights[:, 1:],
        intercepts if len(class_counts) == 2 else intercepts - intercepts.mean(),
        len(class_counts),
    )


def _build_model(
    weights: np.ndarray, intercepts: np.ndarray, classes: int
) -> LogisticRegressionModel:
    """Build the model through its JVM constructor, since PySpark has none that accepts weights."""
    java_class = "org.apache.spark.ml.classification.LogisticRegressionModel"
    matrix = DenseMatrix(*weights.shape, weights.ravel(), isTransposed=True)
    arguments = (
        f"LogisticRegression_{uuid4().hex[:12]}",
        matrix,
        DenseVector(intercepts),
        classes,
        classes > 2,
    )
    return LogisticRegressionModel(JavaWrapper._new_java_obj(java_class, *arguments))


class _Optimizer:
    """OWL-QN optimizer that chooses each search direction and step size from aggregated shard statistics."""

    def __init__(self, blocks: RDD, rows: int) -> None:
        self._blocks = blocks
        self._rows = rows
        self._cached: list[RDD] = []

    def minimise(self, shards: RDD, passes: int) -> RDD:
        """Run up to ``passes`` iterations and return the final shards.

        If a step fails, reset the history and retry; stop if it fails again.
        """
        current = self._try(shards, np.zeros(1), 0.0)
        iteration = 0
        history_size = 0
        while iteration < passes and math.sqrt(current.products[0, 0]) > max(
            _TOLERANCE * current.loss, 1e-8
        ):
            if accepted := self._advance(current, history_size, is_first=not iteration):
                current = accepted
                iteration = iteration + 1
                history_size = min(history_size + 1, _HISTORY_SIZE)
            elif history_size:
                history_size = 0
            else:
                break
        return current.shards

    def release(self, keep: RDD | None = None) -> None:
        """Unpersist the shards cached by earlier trials, except ``keep``."""
        for shards in self._cached:
            if shards is not keep:
                shards.unpersist()
        self._cached = [shards for shards in self._cached if shards is keep]

    def _advance(
        self, start: _Trial, history_size: int, is_first: bool
    ) -> _Trial | None:
        """Run a line search for a step size that satisfies the strong Wolfe conditions."""
        coeffs = _compute_lbfgs_coefficients(start.products, history_size)
        if coeffs is None:
            return None
        length, shrink_factor = (
            (0.5 / start.gradient_norm, 0.1) if is_first else (1.0, 0.5)
        )
        for attempt in range(_MAX_LINE_SEARCH_TRIALS):
            trial = self._try(start.shards, coeffs, length)
            # As in MLlib, evaluate the first attempt using the starting loss without the L1 penalty.
            loss = trial.loss if attempt else start.smooth_loss
            if loss > start.loss + _WOLFE_C1 * length * trial.slope_before:
                length *= shrink_factor
            elif trial.slope_after < _WOLFE_C2 * trial.slope_before:
                length *= 2.1
            elif trial.slope_after > -_WOLFE_C2 * trial.slope_before:
                length *= shrink_factor
            else:
                break
            if not _MIN_STEP_SIZE <= length <= 1 / _MIN_STEP_SIZE:
                return None
        return trial

    def _try(self, shards: RDD, coeffs: np.ndarray, length: float) -> _Trial:
        self.release(keep=shards)
        rows = self._rows
        weights = shards.flatMap(
            lambda pair: _emit_block_weights(*pair, coeffs, length)
        )
        gradients = _cogroup_parts(weights, self._blocks).flatMap(
            lambda pair: _emit_shard_gradients(pair[0], *pair[1], rows)
        )
        updated_shards = _cogroup_parts(gradients, shards).mapValues(
            lambda groups: _update_shard(*groups, coeffs, length)
        )
        self._cached.append(updated_shards.persist(StorageLevel.MEMORY_AND_DISK))
        stats = (
            updated_shards.values()
            .map(_compute_shard_stats)
            .treeAggregate(0.0, add, add)
        )
        products = stats[5:].reshape(math.isqrt(len(stats) - 5), -1)
        return _Trial(updated_shards, *stats[:4], math.sqrt(stats[4]), products)


def _cogroup_parts(parts: RDD, targets: RDD) -> RDD:
    """Cogroup ``targets`` with ``parts`` by key, shuffling only ``parts``."""
    num_partitions = targets.getNumPartitions()
    return targets.cogroup(parts.partitionBy(num_partitions), num_partitions)


def _compute_lbfgs_coefficients(
    products: np.ndarray, history_size: int
) -> np.ndarray | None:
    """Return the L-BFGS direction as coefficients of the pseudo-gradient and history vectors.

    Return ``None`` if the history violates the curvature condition.
    """
    basis_size = 1 + 2 * history_size
    products, step_indices = products[:basis_size, :basis_size], range(1, basis_size, 2)
    if not all(products[i, i + 1] > 0 for i in step_indices):
        return None
    coeffs, alphas = -np.eye(basis_size)[0], {}
    for i in step_indices:
        alphas[i] = products[i] @ coeffs / products[i, i + 1]
        coeffs[i + 1] -= alphas[i]
    if history_size:
        coeffs *= products[1, 2] / products[2, 2]
    for i in reversed(step_indices):
        coeffs[i] += alphas[i] - products[i + 1] @ coeffs / products[i, i + 1]
    return coeffs


def _build_block(
    number: int, examples: Iterable[Row], shard_count: int
) -> Iterator[tuple[int, _ExampleBlock]]:
    """Pack a partition into a block, adding the intercept as constant feature 0. Features are sharded round-robin."""
    if not (examples := list(examples)):
        return
    classes, feature_lists = zip(*examples)
    features = (
        np.fromiter(
            chain.from_iterable((-1, *indices) for indices in feature_lists), np.int32
        )
        + 1
    )
    unique_features, entries = np.unique(features, return_inverse=True)
    positions = [
        np.flatnonzero(unique_features % shard_count == shard_id)
        for shard_id in range(shard_count)
    ]
    lengths = np.array([len(indices) + 1 for indices in feature_lists])
    yield number, _ExampleBlock(
        np.array(classes),
        lengths,
        entries.astype(np.min_scalar_type(len(unique_features))),
        unique_features,
        positions,
    )


def _count_features(number: int, block: _ExampleBlock) -> Iterator[tuple[int, tuple]]:
    columns = block.used // len(block.positions_by_shard)
    counts = np.bincount(block.entries)
    for shard_id, positions in enumerate(block.positions_by_shard):
        yield shard_id, (number, columns[positions], counts[positions])


def _init_shard(
    number: int,
    feature_counts: Iterable[tuple],
    width: int,
    rows: int,
    priors: np.ndarray,
    penalty: float,
    lasso_share: float,
) -> _FeatureShard:
    counts, columns_by_block = np.zeros(width), {}
    for block_id, columns, block_counts in feature_counts:
        counts[columns] += block_counts
        columns_by_block[block_id] = columns
    stddev = np.sqrt(counts * (rows - counts) / rows / (rows - 1))
    mean = counts / rows
    scale = np.divide(1, stddev, out=np.zeros(width), where=stddev > 0)
    penalties = np.full(width, penalty)
    weights = np.zeros((len(priors), width))
    if number == 0:
        mean[0], scale[0], penalties[0], weights[:, 0] = 0, 1, 0, priors
    lasso = lasso_share * penalties
    ridge = (1 - lasso_share) * penalties
    return _FeatureShard(
        columns_by_block, mean, scale, lasso, ridge, weights, np.zeros_like(weights)
    )


def _compute_pseudo_gradient(shard: _FeatureShard) -> np.ndarray:
    """Return the gradient including the L1 term. A zero weight stays zero until its gradient magnitude exceeds the penalty."""
    gradient_at_zero = shard.gradient - np.clip(
        shard.gradient, -shard.lasso, shard.lasso
    )
    return np.where(
        shard.weights == 0,
        gradient_at_zero,
        shard.gradient + np.sign(shard.weights) * shard.lasso,
    )


def _compute_step(
    shard: _FeatureShard, coeffs: np.ndarray, length: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the search direction and updated weights, zeroing non-descent components and weights that change sign."""
    pseudo_gradient = _compute_pseudo_gradient(shard)
    direction = sum(
        coeff * vector
        for coeff, vector in zip(coeffs, (pseudo_gradient, *shard.history))
    )
    direction = np.where(direction * pseudo_gradient < 0, direction, 0)
    weights = shard.weights + length * direction
    return direction, np.where(weights * shard.weights < 0, 0, weights)


def _unscale_weights(
    shard: _FeatureShard, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weights on the original feature scale and the offset to subtract from each class's score."""
    weights = weights * shard.scale
    return weights, weights @ shard.mean


def _emit_block_weights(
    number: int, shard: _FeatureShard, coeffs: np.ndarray, length: float
) -> Iterator[tuple[int, tuple]]:
    weights, offset = _unscale_weights(shard, _compute_step(shard, coeffs, length)[1])
    for block_id, columns in shard.columns_by_block.items():
        yield block_id, (number, weights[:, columns], offset)


def _emit_shard_gradients(
    number: int,
    blocks: Iterable[_ExampleBlock],
    weight_parts: Iterable[tuple],
    rows: int,
) -> Iterator[tuple[int, tuple]]:
    (block,) = blocks
    _, shard_weights, offsets = zip(*sorted(weight_parts))
    weights = np.empty((len(offsets[0]), len(block.used)))
    weights[:, np.concatenate(block.positions_by_shard)] = np.hstack(shard_weights)
    entries = block.entries.astype(np.intp)
    row_starts = np.cumsum(block.lengths) - block.lengths
    scores = (
        np.array([np.add.reduceat(row[entries], row_starts) for row in weights])
        - sum(offsets)[:, None]
    )
    if len(weights) == 1:
        scores = np.vstack([np.zeros_like(scores), scores])
    scores -= scores.max(axis=0)
    scores -= np.log(np.exp(scores).sum(axis=0))
    label_indices = block.classes, np.arange(len(block.classes))
    residuals = np.exp(scores)
    residuals[label_indices] -= 1
    residuals = residuals[-len(weights) :] / rows
    gradient = np.array(
        [np.bincount(entries, np.repeat(row, block.lengths)) for row in residuals]
    )
    residual_sum = residuals.sum(axis=1)
    loss = -scores[label_indices].sum() / rows
    for shard_id, positions in enumerate(block.positions_by_shard):
        yield shard_id, (
            number,
            gradient[:, positions],
            residual_sum,
            loss if shard_id == 0 else 0.0,
        )


def _update_shard(
    shards: Iterable[_FeatureShard],
    gradient_parts: Iterable[tuple],
    coeffs: np.ndarray,
    length: float,
) -> _FeatureShard:
    (shard,) = shards
    direction, weights = _compute_step(shard, coeffs, length)
    gradient = np.zeros_like(weights)
    residual_sum = 0.0
    loss = (shard.ridge * weights**2).sum() / 2
    for block_id, block_gradient, block_residual_sum, block_loss in sorted(
        gradient_parts
    ):
        gradient[:, shard.columns_by_block[block_id]] += block_gradient
        residual_sum = residual_sum + block_residual_sum
        loss = loss + block_loss
    gradient = (
        gradient - np.outer(residual_sum, shard.mean)
    ) * shard.scale + shard.ridge * weights
    history = (
        weights - shard.weights,
        gradient - shard.gradient,
        *shard.history[: len(coeffs) - 1],
    )
    updated = shard._replace(
        weights=weights,
        gradient=gradient,
        history=history[: 2 * _HISTORY_SIZE],
        loss=loss,
    )
    return updated._replace(
        slopes=tuple(
            np.vdot(_compute_pseudo_gradient(state), direction)
            for state in (shard, updated)
        )
    )


def _compute_shard_stats(shard: _FeatureShard) -> np.ndarray:
    vectors = np.array(
        [vector.ravel() for vector in (_compute_pseudo_gradient(shard), *shard.history)]
    )
    loss = shard.loss + np.abs(shard.lasso * shard.weights).sum()
    return np.array(
        [
            shard.loss,
            loss,
            *shard.slopes,
            (shard.gradient**2).sum(),
            *(vectors @ vectors.T).ravel(),
        ]
    )
