"""Sparse logistic regression with FTRL-Proximal (McMahan et al., 2013), trained in parallel by parameter mixing."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.llm.arrays import segment_ids, run_bounds
from creditloom.llm.batches import Columns, map_groups, text_chunks, sanitized_text
from creditloom.session import materialize


class SparseRows(NamedTuple):
    """A CSR matrix: row ``r`` stores ``values[bounds[r]:bounds[r + 1]]`` at distinct column indices in ``features``."""

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def count(cls, keys: np.ndarray, num_rows: int, feature_bits: int) -> "SparseRows":
        """Count features per row, given one ``row << feature_bits | feature`` key per occurrence."""
        keys.sort()
        run_offsets = run_bounds(keys)
        unique_keys = keys[run_offsets[:-1]]
        bounds = np.append(
            np.searchsorted(
                unique_keys, np.arange(num_rows, dtype=keys.dtype) << feature_bits
            ),
            len(unique_keys),
        )
        return cls(
            (unique_keys & (2**feature_bits - 1)).astype(np.int32),
            np.diff(run_offsets).astype(np.float32),
            bounds,
        )

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum ``terms`` by row, given one term per stored entry."""
        return np.bincount(
            segment_ids(np.diff(self.bounds)), terms, len(self.bounds) - 1
        ).astype(np.float64)

    def times(self, weights: "SparseWeights") -> np.ndarray:
        """Multiply by the weights and return logits of shape (rows, outputs)."""
        active_indices = np.flatnonzero(weights.has_weight[self.features])
        active = SparseRows(
            self.features[active_indices],
            self.values[active_indices],
            np.searchsorted(active_indices, self.bounds),
        )
        return np.column_stack(
            [
                active.sums(coefs[active.features] * active.values)
                for coefs in weights.dense
            ]
        )


@dataclass(frozen=True)
class SparseWeights:
    """The nonzero entries of an (outputs, features) weight matrix. Only these need to be stored or broadcast."""

    shape: tuple[int, int]
    places: np.ndarray
    values: np.ndarray

    @cached_property
    def dense(self) -> np.ndarray:
        """The weights as a dense matrix."""
        weights = np.zeros(self.shape, np.float32)
        weights.flat[self.places] = self.values
        return weights

    @cached_property
    def has_weight(self) -> np.ndarray:
        """A boolean mask of the features with a nonzero weight for any output."""
        return self.dense.any(axis=0)


@dataclass(frozen=True)
class FtrlConfig:
    """Training hyperparameters and data size limits.

    The per-coordinate learning rate is ``alpha / (beta + g)``, where ``g`` is the norm of its past gradients. ``l1``
    keeps a weight at exactly zero until its accumulated gradient exceeds that magnitude, and ``l2`` shrinks the others.

    Labelled rows are sampled by hash, up to about ``max_examples``. They are partitioned into shards of about
    ``shard_examples`` rows or ``shard_bytes`` of text, whichever is smaller.
    """

    alpha: float
    beta: float
    l1: float
    l2: float
    epochs: int
    max_examples: int
    shard_examples: int = 10_000
    shard_bytes: int = 24 * 2**20


def probabilities(logits: np.ndarray) -> np.ndarray:
    """Apply the sigmoid to a single output, or the softmax to multiple outputs, along the last axis."""
    if logits.shape[-1] == 1:
        return 0.5 + 0.5 * np.tanh(logits / 2)
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


class FtrlLearner:
    """A sequential FTRL learner. Labels are 0 or 1 for a single output, and class indices for multiple outputs."""

    def __init__(self, shape: tuple[int, int], options: FtrlConfig):
        num_outputs, num_features = shape
        self._options = options
        self._targets = (
            np.eye(num_outputs) if num_outputs > 1 else np.array([[0.0], [1.0]])
        )
        # Per-coordinate state: z (the gradient sum minus the proximal term) and the norm of past gradients.
        self._state = np.zeros((num_features, num_outputs, 2), np.float32)

    def learn(self, features: np.ndarray, values: np.ndarray, label: int) -> None:
        """Apply one FTRL update to the coordinates present in an example."""
        state = self._state.take(features, axis=0)
        weights = self._solve(state)
        z = state[..., 0]
        grad_norm = state[..., 1]
        errors = (probabilities(values @ weights) - self._targets[label]).astype(
            np.float32
        )
        gradient = values[:, None] * errors
        new_grad_norm = np.sqrt(grad_norm * grad_norm + gradient * gradient)
        z += gradient - (new_grad_norm - grad_norm) / self._options.alpha * weights
        grad_norm[:] = new_grad_norm
        _as_records(self._state)[features] = _as_records(state)

    def weights(self) -> np.ndarray:
        """Return the current weights, with shape (outputs, features)."""
        return self._solve(self._state).T

    def _solve(self, state: np.ndarray) -> np.ndarray:
        options = self._options
        z = state[..., 0]
        grad_norm = state[..., 1]
        soft_thresholded = np.minimum(np.maximum(z, -options.l1), options.l1) - z
        return soft_thresholded / (
            (options.beta + grad_norm) / options.alpha + options.l2
        )


def is_sampled(key_col: str, fraction: float | Column) -> Column:
    """Return a predicate that samples ``fraction`` of the rows by hashing ``key_col``, so reruns are deterministic."""
    return (
        F.shiftrightunsigned(F.xxhash64(key_col, F.lit("sample")), 11)
        < fraction * 2.0**53
    )


def materialize_examples(sample: DataFrame) -> DataFrame:
    """Deduplicate on ``label`` and ``text``, add the text's byte ``size`` and hash (``draw``), and materialize."""
    examples = sample.select("label", sanitized_text("text").alias("text")).distinct()
    return materialize(
        examples.withColumns(
            {"size": F.octet_length("text"), "draw": F.xxhash64("text")}
        )
    )


def train(
    examples: DataFrame,
    featurize: Callable[[pa.Array], SparseRows],
    shape: tuple[int, int],
    options: FtrlConfig,
) -> SparseWeights:
    """Fit an ``FtrlLearner`` to each shard of the materialized examples in a separate task, and average the weights.

    Sharding and ordering depend only on the data, so the model is the same on any cluster. If there are no
    examples, all weights are zero.
    """
    num_examples, total_bytes = examples.selectExpr(
        "count(*)", "coalesce(sum(size), 0)"
    ).first()
    num_shards = max(
        1,
        math.ceil(num_examples / options.shard_examples),
        math.ceil(total_bytes / options.shard_bytes),
    )

    def fit_shards(batch: pa.RecordBatch, bounds: Sequence[int]) -> Columns:
        weight_sum = sum(
            _fit_shard(batch[start:stop], featurize, shape, options)
            for start, stop in pairwise(bounds)
        )
        nonzero_indices = np.flatnonzero(weight_sum)
        return nonzero_indices, weight_sum.flat[nonzero_indices] / num_shards

    sharded = examples.withColumn("shard", F.pmod("draw", F.lit(num_shards)))
    partial_weights = map_groups(
        sharded,
        "shard",
        ["draw", "label"],
        fit_shards,
        "place long, weight double",
        tasks=num_shards,
    )
    avg_weights = (
        partial_weights.groupBy("place")
        .agg(F.sum("weight").cast("float").alias("weight"))
        .toArrow()
        .sort_by("place")
    )
    return SparseWeights(
        shape, avg_weights["place"].to_numpy(), avg_weights["weight"].to_numpy()
    )


def _fit_shard(
    shard: pa.RecordBatch,
    featurize: Callable[[pa.Array], SparseRows],
    shape: tuple[int, int],
    options: FtrlConfig,
) -> np.ndarray:
    chunks = map(featurize, text_chunks(shard["text"]))
    rows = [
        (chunk.features[lo:hi], chunk.values[lo:hi])
        for chunk in chunks
        for lo, hi in pairwise(chunk.bounds)
    ]
    learner = FtrlLearner(shape, options)
    labels = shard["label"].to_pylist()
    for _ in range(options.epochs):
        for (features, values), label in zip(rows, labels):
            learner.learn(features, values, label)
    return learner.weights().astype(np.float64)


def _as_records(state: np.ndarray) -> np.ndarray:
    """View each feature's state as a single void-dtype record, which NumPy scatters much faster than a row."""
    return state.reshape(-1).view(f"V{state.itemsize * math.prod(state.shape[1:])}")
