"""Language identification with a byte-level bidirectional RNN.

The network has a few thousand parameters and is trained on a bounded sample. Inference is a single
pass with no shuffle: per-byte probabilities are mean-pooled into document probabilities. Texts are
split into windows so that the parts of a long text can be processed in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverbook.llm import recurrent
from coverbook.llm.arrays import RaggedArray
from coverbook.llm.frames import (
    annotate,
    excerpt,
    filter_by,
    is_sample_candidate,
    unit_hash,
    utf8,
)
from coverbook.llm.optimizer import Weights, minimize
from coverbook.operators.joins import broadcast_if_small
from coverbook.operators.ranking import top_n_per_group
from coverbook.operators.reuse import materialize

UNDETERMINED = "und"

_WINDOWS_PER_BATCH = 384
_WINDOWS_PER_STEP = 64


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted language classifier: class labels, network weights and window size in bytes."""

    languages: tuple[str, ...]
    weights: Weights
    window: int

    def probabilities(self, texts: RaggedArray) -> np.ndarray:
        """Return each text's language probabilities, averaged over its bytes."""
        windows = texts.windows(self.window, self.window)
        prob_sums = np.zeros((len(windows.values), len(self.languages)))
        for start in range(0, len(prob_sums), _WINDOWS_PER_BATCH):
            batch = slice(start, start + _WINDOWS_PER_BATCH)
            prob_sums[batch] = (
                recurrent.predict_position_probabilities(
                    self.weights, windows.values[batch]
                )
                .sum(axis=0)
                .T
            )
        return (
            np.add.reduceat(prob_sums, windows.starts)
            / np.maximum(texts.lengths, 1)[:, None]
        )


def _sample_per_label(df: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` distinct texts with the smallest ``draw`` for each label."""
    label_counts = materialize(
        df.groupBy("label").agg(F.approx_count_distinct("draw").alias("texts"))
    )
    with_counts = df.join(broadcast_if_small(label_counts), "label")
    candidates = with_counts.where(is_sample_candidate(n, F.col("texts"))).distinct()
    return top_n_per_group(candidates, ["label"], [F.col("draw")], n)


def fit_language_identifier(
    labelled_docs: DataFrame,
    *,
    text: str = "text",
    label: str = "lang",
    rows_per_language: int = 1000,
    sample_rows: int = 20_000,
    excerpt_bytes: int = 2048,
    units: int = 16,
    window: int = 64,
    steps: int = 300,
    seed: int = 0,
) -> LanguageIdentifier:
    """Fit the network on a hash-based sample of the texts, using backpropagation through time.

    The sample is capped at ``rows_per_language`` rows per language and ``sample_rows`` in total,
    with up to ``excerpt_bytes`` taken from anywhere in each text. Training batches sample languages
    uniformly to offset class imbalance. Rows with a null label or no letters are skipped; if none
    remain, the model has no languages. The result is independent of partitioning.
    """
    examples = labelled_docs.where(
        F.col(label).isNotNull() & F.col(text).rlike(r"\p{L}")
    ).select(
        F.col(label).cast("string").alias("label"),
        excerpt(text, excerpt_bytes).alias("excerpt"),
        unit_hash(text, F.lit(seed)).alias("draw"),
    )
    sample = (
        _sample_per_label(examples, rows_per_language)
        .orderBy("place", "label")
        .take(sample_rows)
    )
    if not sample:
        return LanguageIdentifier((), {}, window)

    sample.sort(key=lambda row: row.label)
    languages, first_row, row_count = np.unique(
        [row.label for row in sample], return_index=True, return_counts=True
    )
    excerpts = RaggedArray.from_binary(pa.array([row.excerpt for row in sample]))
    windows = excerpts.windows(window, window // 2)
    rng = np.random.default_rng(seed)

    def compute_batch_gradients(weights: Weights) -> Weights:
        labels = rng.integers(len(languages), size=_WINDOWS_PER_STEP)
        row_idx = first_row[labels] + rng.integers(row_count[labels])
        window_idx = rng.integers(
            windows.offsets[row_idx], windows.offsets[row_idx + 1]
        )
        return recurrent.compute_gradients(weights, windows.values[window_idx], labels)

    initial_weights = recurrent.init_weights(rng, units, len(languages))
    weights = minimize(initial_weights, compute_batch_gradients, steps, rate=0.03)
    return LanguageIdentifier(tuple(languages.tolist()), weights, window)


def identify_languages(
    docs: DataFrame, model: LanguageIdentifier, text: str = "text"
) -> DataFrame:
    """Add the predicted language as ``lang_pred`` and its pooled probability as ``lang_score``.

    For a bilingual text, the score is roughly the dominant language's share. Ties are broken
    alphabetically. Texts that are null or have no letters get ``und`` and a score of 0, as do all
    texts if the model has no languages. Existing columns with these names are overwritten; all rows
    and other columns are preserved.
    """

    def predict_batch(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not model.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        probs = model.probabilities(RaggedArray.from_binary(texts))
        has_letter = np.asarray(
            pc.match_substring_regex(texts.cast(pa.string()), r"\pL")
        )
        predictions = np.array(model.languages)[probs.argmax(axis=1)]
        return (
            np.where(has_letter, predictions, UNDETERMINED),
            np.where(has_letter, probs.max(axis=1).clip(0, 1), 0),
        )

    return annotate(
        docs, "lang_pred string, lang_score double", lambda: predict_batch, utf8(text)
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageIdentifier,
    *,
    languages: Sequence[str] | None = None,
    min_score: float = 0.4,
    text: str = "text",
) -> DataFrame:
    """Keep rows predicted to be in ``languages`` (default: any) that score at least ``min_score``.

    Rows are returned unchanged. The default threshold admits bilingual texts. Texts predicted as
    ``und`` are always dropped.
    """
    is_allowed = F.col("lang_pred").isin(
        list(model.languages if languages is None else languages)
    )
    condition = (
        is_allowed
        & (F.col("lang_pred") != UNDETERMINED)
        & (F.col("lang_score") >= min_score)
    )
    return filter_by(docs, text, lambda df: identify_languages(df, model), condition)
