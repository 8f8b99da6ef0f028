"""Text quality classification with a byte-level convolutional network.

The network is fitted on a bounded sample of labelled documents. Scoring a corpus takes a single
pass with no shuffle, using overlapping chunks that cover every byte of every text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverbook.llm import convolution
from coverbook.llm.arrays import RaggedArray
from coverbook.llm.frames import (
    annotate,
    filter_by,
    is_sample_candidate,
    unit_hash,
    utf8,
)
from coverbook.llm.optimizer import Weights, minimize
from coverbook.operators.reuse import write_and_reread

CHUNK_BYTES = 128
CHUNK_STRIDE = 112

_TEXTS_PER_STEP = 32


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted text quality model."""

    weights: Weights

    @property
    def is_trained(self) -> bool:
        """Whether the model was trained on any labels. If not, it scores every text 0.5."""
        return bool(self.weights["output"].any() or self.weights["output_bias"].any())

    def probabilities(self, texts: RaggedArray) -> np.ndarray:
        """Return the probability of label 1 for each full text."""
        return convolution.probabilities(
            self.weights, texts.windows(CHUNK_BYTES, CHUNK_STRIDE)
        )


def _sample_labelled_chunks(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int,
    chunks_per_text: int,
    seed: int,
) -> tuple[RaggedArray, np.ndarray]:
    """Sample labelled texts by id hash and return their evenly spaced chunks and targets."""

    def select_chunks(texts: pa.Array) -> tuple[pa.Array]:
        chunks = RaggedArray.from_binary(texts).windows(CHUNK_BYTES, CHUNK_STRIDE)
        spacing = -(-chunks.lengths // chunks_per_text)
        selected = chunks.where(chunks.places() % spacing[chunks.owners()] == 0)
        return (
            RaggedArray(
                selected.values.ravel(), selected.offsets * CHUNK_BYTES
            ).to_binary(),
        )

    targets = labels.groupBy("doc_id").agg(F.avg("target").alias("target"))
    matched_targets = targets.join(docs.select("doc_id").distinct(), "doc_id")
    matched_targets = write_and_reread(
        matched_targets.withColumn("draw", unit_hash("doc_id", F.lit(seed)))
    )
    candidates = matched_targets.where(
        is_sample_candidate(sample_rows, matched_targets.count())
    )
    sampled_docs = docs.join(
        F.broadcast(candidates.orderBy("draw").limit(sample_rows)), "doc_id"
    )
    chunked = annotate(
        sampled_docs, "chunks binary", lambda: select_chunks, utf8("text")
    ).drop("text")
    sample = chunked.distinct().orderBy("draw", "chunks").take(sample_rows)
    packed = RaggedArray.from_binary(
        pa.array([row.chunks for row in sample], pa.binary()), np.int16
    )
    chunks = RaggedArray(
        packed.values.reshape(-1, CHUNK_BYTES), packed.offsets // CHUNK_BYTES
    )
    return chunks, np.array([row.target for row in sample])


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    *,
    text: str = "text",
    label: str = "quality",
    sample_rows: int = 6000,
    chunks_per_text: int = 16,
    filters: int = 48,
    filter_bytes: int = 5,
    steps: int = 600,
    seed: int = 0,
) -> QualityClassifier:
    """Fit the classifier on documents with a 0 or 1 label in ``labels``, joined on ``doc_id``.

    The training sample has at most ``sample_rows`` documents, each with at most ``chunks_per_text``
    chunks spread across its full text, and does not depend on partitioning. Conflicting labels are
    averaged; null ids and other label values are ignored. Duplicate rows count once, and null texts
    are treated as empty. With no labelled documents, the model scores every text 0.5.
    """
    target = F.col(label).cast("double")
    chunks, targets = _sample_labelled_chunks(
        docs.select("doc_id", F.col(text).alias("text")),
        labels.where(target.isin(0, 1)).select("doc_id", target.alias("target")),
        sample_rows,
        chunks_per_text,
        seed,
    )
    rng = np.random.default_rng(seed)

    def compute_batch_gradients(weights: Weights) -> Weights:
        batch_indices = rng.integers(len(targets), size=_TEXTS_PER_STEP)
        return convolution.compute_gradients(
            weights, chunks.take(batch_indices), targets[batch_indices]
        )

    weights = convolution.initial_weights(rng, filters, filter_bytes)
    if len(targets):
        weights = minimize(weights, compute_batch_gradients, steps, rate=0.004)
    return QualityClassifier(weights)


def score_quality(
    docs: DataFrame, model: QualityClassifier, text: str = "text"
) -> DataFrame:
    """Add a ``quality_score`` between 0 and 1 that depends only on the row's full text.

    Null texts are scored as empty. All rows and other columns are preserved; an existing
    ``quality_score`` column is overwritten.
    """

    def score_batch(texts: pa.Array) -> tuple[np.ndarray]:
        return (model.probabilities(RaggedArray.from_binary(texts)),)

    return annotate(docs, "quality_score double", lambda: score_batch, utf8(text))


def filter_by_quality(
    docs: DataFrame,
    model: QualityClassifier,
    *,
    min_score: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Return the rows whose text scores at least ``min_score``, with their columns unchanged."""
    meets_threshold = F.col("quality_score") >= min_score
    return filter_by(docs, text, lambda df: score_quality(df, model), meets_threshold)
