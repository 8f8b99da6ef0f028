"""Fit the initial mixer used for each text, training on every bit of a corpus.

Logits are quantized, so bits with the same logits, gate and value can be aggregated into one
weighted training case. Spark counts the cases, then sums the loss over them at each iteration of
Newton's method. The weights are fitted first, followed by the calibration corrections.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from coverbook.llm import context_mixing, context_table, snippets
from coverbook.llm.context_counts import STEPS_PER_LOGIT, KeyCounts
from coverbook.llm.context_mixing import DEFAULT_MIXER, Mixer
from coverbook.llm.frames import map_batches

# The number of possible cases is fixed, so the shard count need not scale with the corpus.
_SHARDS = 32
_SPREAD = 0x9E3779B97F4A7C15
_CASES_AT_ONCE = 2**15
_PULL_TO_START = 10.0
_TOLERANCE = 1e-5


class _TrainingCases(NamedTuple):
    logits: np.ndarray
    gates: np.ndarray
    signs: np.ndarray
    times: np.ndarray


def _count_case_keys(
    logit_lookup: context_mixing.LogitLookup, chunk: snippets.ExpandedSnippets
) -> KeyCounts:
    """Count the bits in a chunk, keyed by an invertible hash of their logits, gate and value."""
    logits = [
        packed.view(np.uint8)
        for packed in (*map(logit_lookup, chunk.keys()), chunk.recalled())
    ]
    fields = np.zeros((8 * len(chunk.data), 8), np.uint8)
    for i, field in enumerate(
        [*logits, chunk.gates().repeat(8), np.unpackbits(chunk.data)]
    ):
        fields[:, i] = field
    keys = fields.view(np.uint64).ravel() * np.uint64(_SPREAD)
    return KeyCounts.total([(keys, chunk.times.repeat(8))])


def _iter_cases(batches: Iterable[pa.RecordBatch]) -> Iterator[_TrainingCases]:
    for keys, counts in map(context_table.counts_in, batches):
        for start in range(0, len(keys), _CASES_AT_ONCE):
            chunk = slice(start, start + _CASES_AT_ONCE)
            packed = keys[chunk] * np.uint64(pow(_SPREAD, -1, 2**64))
            *logits, gates, bits, _, _ = packed.view(np.int8).reshape(-1, 8).T
            yield _TrainingCases(
                np.stack(logits) / STEPS_PER_LOGIT, gates, 2.0 * bits - 1, counts[chunk]
            )


def count_cases(bundles: DataFrame, contexts: context_table.ContextTable) -> DataFrame:
    """Count training cases over all bits in the snippet bundles, using leave-one-out predictions."""

    def iter_lookup_keys(bundle: pa.Table) -> Iterator[np.ndarray]:
        return (keys for keys, _ in snippets.occurrences(bundle.to_batches()))

    def count_bundle_cases(bundle: pa.Table, lookup_results: pa.Table) -> pa.Table:
        logit_lookup = context_table.build_logit_table(lookup_results).logits
        chunk_counts = (
            _count_case_keys(logit_lookup, chunk)
            for chunk in snippets.expand_snippets(bundle.to_batches())
        )
        return pa.table(
            context_table.pack_counts(context_table.merge_counts(chunk_counts), _SHARDS)
        )

    lookup_results = contexts.look_up(
        bundles, iter_lookup_keys, leave_one_out=True
    ).groupBy("answer_to")
    partial_counts = (
        bundles.groupBy("bundle")
        .cogroup(lookup_results)
        .applyInArrow(count_bundle_cases, context_table.COUNTS_SCHEMA)
    )
    return context_table.aggregate_shard_counts(partial_counts, _SHARDS)


def _loss(
    mixed_logits: np.ndarray, cases: _TrainingCases
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the total log loss in nats and its first and second derivatives per mixed logit."""
    losses = np.logaddexp(0, -mixed_logits * cases.signs)
    target_probs = np.exp(-losses)
    weighted_errors = cases.times * (1 - target_probs)
    return (
        (losses * cases.times).sum(),
        -cases.signs * weighted_errors,
        target_probs * weighted_errors,
    )


def _weight_objective(weights: np.ndarray, cases: _TrainingCases) -> np.ndarray:
    weights = weights.reshape(DEFAULT_MIXER.weights.shape)
    mixed_logits = (weights.T.take(cases.gates, axis=1) * cases.logits).sum(axis=0)
    loss, logit_grads, curvatures = _loss(mixed_logits, cases)
    gradient = np.zeros(weights.shape)
    hessian = np.zeros(weights.shape * 2)
    for gate in range(len(weights)):
        inputs = cases.logits * (cases.gates == gate)
        gradient[gate], hessian[gate, :, gate] = (
            inputs @ logit_grads,
            (inputs * curvatures) @ inputs.T,
        )
    return np.r_[loss, gradient.ravel(), hessian.ravel()]


def _calibration_objective(
    weights: np.ndarray, corrections: np.ndarray, cases: _TrainingCases
) -> np.ndarray:
    mixed_logits = (weights.T.take(cases.gates, axis=1) * cases.logits).sum(axis=0)
    (buckets,) = context_mixing.clip_to_buckets(mixed_logits[None])
    loss, *derivatives = _loss(mixed_logits + corrections[buckets], cases)
    gradient, hessian_diag = (
        np.bincount(buckets, derivative, len(corrections)) for derivative in derivatives
    )
    return np.r_[loss, gradient, np.diag(hessian_diag).ravel()]


def _sum_over_cases(
    cases: DataFrame, objective: Callable[[_TrainingCases], np.ndarray]
) -> np.ndarray | int:
    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if partial_sums := list(map(objective, _iter_cases(batches))):
            yield pa.record_batch({"sums": [sum(partial_sums).tobytes()]})

    return sum(
        np.frombuffer(row.sums)
        for row in map_batches(cases, sum_partition, "sums binary").collect()
    )


def _minimize(
    cases: DataFrame, objective: Callable, initial_params: np.ndarray
) -> np.ndarray:
    """Minimize ``objective`` with Newton's method, halving any step that fails to reduce the loss.

    ``objective`` returns the loss, gradient and Hessian. A small L2 penalty on the distance from
    ``initial_params`` regularizes parameters that the training cases leave underdetermined.
    """
    num_params = len(initial_params)
    best_params = initial_params.astype(np.float64)
    best_loss = np.inf
    step = np.zeros(num_params)
    while True:
        candidate = best_params + step
        delta = candidate - initial_params
        sums = (
            _PULL_TO_START * np.r_[delta @ delta / 2, delta, np.eye(num_params).ravel()]
        )
        sums += _sum_over_cases(cases, partial(objective, candidate))
        if sums[0] < best_loss:
            best_params = candidate
            best_loss = sums[0]
            gradient = sums[1 : num_params + 1]
            step = -np.linalg.solve(
                sums[num_params + 1 :].reshape(num_params, num_params), gradient
            )
        else:
            step /= 2
        if -gradient @ step <= _TOLERANCE * best_loss:
            return best_params + step


def fit_on_corpus(bundles: DataFrame, contexts: context_table.ContextTable) -> Mixer:
    """Fit the mixer that minimizes log loss on the snippets counted in ``contexts``."""
    cases = count_cases(bundles, contexts)
    weights = _minimize(
        cases, _weight_objective, DEFAULT_MIXER.weights.ravel()
    ).reshape(DEFAULT_MIXER.weights.shape)
    corrections = _minimize(
        cases, partial(_calibration_objective, weights), DEFAULT_MIXER.corrections
    )
    return Mixer(weights.astype(np.float32), corrections.astype(np.float32))
