"""Sparse non-negative logistic regression, with a penalty on the differences of paired inputs."""

from collections.abc import Callable, Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from chartlake.llm.texts import make_list_array, offsets_to_parent_indices

MAX_SWEEPS = 100
# Maximum number of features added to the active set per sweep, most negative gradient first.
ACTIVE_SET_INCREMENT = 32
# Clip Newton steps to this size, because the loss has almost no curvature at extreme logits.
MAX_STEP_SIZE = 1.0
# Log-odds of 1:99. Without a lower bound, the bias would keep falling on separable data until a
# single strong feature could no longer produce a positive prediction.
MIN_BIAS = -4.6


class SparseColumnMatrix(NamedTuple):
    """A CSC matrix: column j is ``rows`` and ``signs`` sliced from starts[j] to starts[j + 1]."""

    starts: np.ndarray
    rows: np.ndarray
    signs: np.ndarray

    @classmethod
    def of(
        cls,
        num_columns: int,
        plus: pa.ChunkedArray,
        minus: pa.ChunkedArray | None = None,
    ) -> Self:
        """Build a matrix from per-row lists of column indices: ``plus`` for 1, ``minus`` for -1."""
        index_lists = [
            indices.combine_chunks() for indices in (plus, minus) if indices is not None
        ]
        columns = [indices.flatten().to_numpy() for indices in index_lists]
        rows = np.concatenate(
            [pc.list_parent_indices(indices).to_numpy() for indices in index_lists]
        )
        signs = np.where(
            np.arange(len(rows)) < len(columns[0]), np.int8(1), np.int8(-1)
        )
        columns = np.concatenate(columns)
        order = np.argsort(columns, kind="stable")
        return cls(
            columns[order].searchsorted(np.arange(num_columns + 1)),
            rows[order],
            signs[order],
        )

    def column(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        column_slice = slice(self.starts[index], self.starts[index + 1])
        return self.rows[column_slice], self.signs[column_slice]

    def transposed_times(self, values: np.ndarray) -> np.ndarray:
        terms = values[self.rows] * self.signs
        return np.bincount(
            offsets_to_parent_indices(self.starts), terms, len(self.starts) - 1
        )


class L2Penalty(NamedTuple):
    """The penalty on weights w: sum(weight_costs * w**2 / 2) + sum(pair_costs * (pairs @ w)**2)."""

    weight_costs: np.ndarray
    pairs: SparseColumnMatrix
    pair_costs: np.ndarray


def fit_paired_logistic(
    examples: DataFrame, penalty: L2Penalty, likely: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit the weights w >= 0 and the bias that minimise the penalised log loss.

    ``examples`` is a materialized DataFrame with a boolean ``label``, the ``features`` indices and
    a sort key ``lot``. Most weights stay 0, so only a working set of features, seeded from the
    ``likely`` mask, is collected to the driver. Spark then computes the full gradient, and any
    other features that would lower the loss are added. The model is refitted until none remain.
    """
    working_set = likely | (np.diff(penalty.pairs.starts) > 0)
    while True:
        collected = examples.withColumn(
            "features", _make_feature_filter(working_set)("features")
        ).toArrow()
        collected = collected.sort_by("lot")
        feature_matrix = SparseColumnMatrix.of(
            len(working_set), plus=collected["features"]
        )
        weights, bias = _run_coordinate_descent(
            feature_matrix, collected["label"].to_numpy(), *penalty
        )
        features_to_add = ~working_set & (
            _compute_loss_gradient(examples, weights, bias) < 0
        )
        if not features_to_add.any():
            return weights, bias
        working_set = working_set | features_to_add


def predict_probabilities(
    features: pa.Array, weights: np.ndarray, bias: float
) -> np.ndarray:
    """Return the positive-class probability for each list of feature indices."""
    terms = weights[features.flatten().to_numpy()]
    rows = offsets_to_parent_indices(features.offsets.to_numpy())
    return _sigmoid(bias + np.bincount(rows, terms, len(features)))


def _make_feature_filter(feature_mask: np.ndarray) -> Callable[[str], Column]:
    @arrow_udf("array<int>")
    def filter_features(features: pa.Array) -> pa.Array:
        feature_ids = features.flatten().to_numpy()
        offsets = features.offsets.to_numpy()
        selected = np.flatnonzero(feature_mask[feature_ids])
        return make_list_array(
            feature_ids[selected], selected.searchsorted(offsets - offsets[0])
        )

    return filter_features


def _compute_loss_gradient(
    examples: DataFrame, weights: np.ndarray, bias: float
) -> np.ndarray:
    def compute_partition_gradient(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gradient = np.zeros(len(weights))
        for batch in batches:
            features = batch["features"]
            labels = batch["label"].to_numpy(zero_copy_only=False)
            errors = predict_probabilities(features, weights, bias) - labels
            errors = np.repeat(errors, features.value_lengths().to_numpy())
            gradient += np.bincount(features.flatten().to_numpy(), errors, len(weights))
        yield pa.record_batch({"feature": np.arange(len(weights)), "slope": gradient})

    partial_gradients = examples.mapInArrow(
        compute_partition_gradient, "feature long, slope double"
    )
    totals = (
        partial_gradients.groupBy("feature")
        .agg(F.sum("slope").alias("slope"))
        .toArrow()
    )
    return np.bincount(
        totals["feature"].to_numpy(), totals["slope"].to_numpy(), len(weights)
    )


def _run_coordinate_descent(
    feature_matrix: SparseColumnMatrix,
    labels: np.ndarray,
    weight_costs: np.ndarray,
    pairs: SparseColumnMatrix,
    pair_costs: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Fit by coordinate descent. A dummy featureless example defines the bias for empty input."""
    labels = np.append(labels, 0).astype(float)
    weights = np.zeros(len(feature_matrix.starts) - 1)
    bias = np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
    logits = np.full(len(labels), bias)
    pair_diffs = np.zeros(len(pair_costs))
    for _ in range(MAX_SWEEPS):
        probs = _sigmoid(logits)
        step = _newton_step((probs - labels).sum(), probs @ (1 - probs))
        step = max(step, MIN_BIAS - bias)
        bias, logits = bias + step, logits + step
        gradient = feature_matrix.transposed_times(_sigmoid(logits) - labels)
        gradient += pairs.transposed_times(2 * pair_costs * pair_diffs)
        candidates = np.flatnonzero((weights == 0) & (gradient < 0))
        new_features = candidates[
            np.argsort(gradient[candidates], kind="stable")[:ACTIVE_SET_INCREMENT]
        ]
        for feature in [*np.flatnonzero(weights), *new_features]:
            (rows, _), (pair_rows, signs) = feature_matrix.column(
                feature
            ), pairs.column(feature)
            probs = _sigmoid(logits[rows])
            costs = 2 * pair_costs[pair_rows]
            derivative = (probs - labels[rows]).sum() + costs @ (
                pair_diffs[pair_rows] * signs
            )
            derivative += weight_costs[feature] * weights[feature]
            curvature = probs @ (1 - probs) + costs.sum() + weight_costs[feature]
            step = max(_newton_step(derivative, curvature), -weights[feature])
            weights[feature] += step
            logits[rows] += step
            pair_diffs[pair_rows] += step * signs
    return weights, float(bias)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits))


def _newton_step(derivative: float, curvature: float) -> float:
    return min(max(-derivative / (curvature + 1e-6), -MAX_STEP_SIZE), MAX_STEP_SIZE)
