"""Tests for the quality classifier CNN: gradient checks and accuracy on held-out documents."""

import numpy as np
import pytest

from coverbook.llm import convolution, jobs, quality
from coverbook.llm.tables import read_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_ragged_bytes,
    assert_gradients,
    make_docs_df,
    prose,
)
from tests.support import get_query_plan, rows


def junk(seed, words):
    """Generate deliberately corrupted synthetic text."""
    return prose(seed, words).replace(" ", "$$$ ")


@pytest.fixture(scope="module")
def examples(spark):
    docs = [(n, (prose if n % 2 else junk)(n, 60)) for n in range(40)] + [
        (40, None),
        (None, "x"),
    ]
    labels = [(n, n % 2) for n in range(41)] + [
        (1, 1),
        (2, None),
        (3, 7),
        (None, 1),
        (99, 0),
    ]
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    return make_docs_df(spark, docs, clashing=True), labels


@pytest.fixture(scope="module")
def model(examples):
    return quality.fit_quality_classifier(*examples, steps=60)


def test_backpropagation_matches_numerical_gradients():
    rng = np.random.default_rng(0)
    initial_weights = convolution.initial_weights(rng, filters=6, width=3)
    weights = {
        name: value + rng.normal(0, 0.3, value.shape)
        for name, value in initial_weights.items()
    }
    chunks = to_ragged_bytes([prose(1, 20), junk(2, 5), "é"]).windows(32, 24)
    targets = np.array([1, 0, 0.5])

    def loss(trial_weights):
        probs = convolution.probabilities(trial_weights, chunks)
        return -(targets * np.log(probs) + (1 - targets) * np.log(1 - probs)).mean()

    assert_gradients(
        loss, weights, convolution.compute_gradients(weights, chunks, targets)
    )


@pytest.mark.parametrize("length", [0, 1, 127, 128, 129, 240, 241, 1000])
def test_chunks_cover_every_byte(length):
    text = prose(0, 500)[:length]
    chunks = to_ragged_bytes([text, "next"]).windows(
        quality.CHUNK_BYTES, quality.CHUNK_STRIDE
    )[0]
    reassembled = np.append(chunks[:-1, : quality.CHUNK_STRIDE], chunks[-1])
    assert bytes(reassembled[reassembled < 256].tolist()).decode() == text


def test_held_out_accuracy_on_both_labels(spark, sample_dir):
    scored_df = jobs.document_quality(spark, sample_dir)
    assert "Exchange" not in get_query_plan(scored_df)
    held_out_df = scored_df.where("held_out").join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    pass_rate_by_label = dict(held_out_df.groupBy("quality").avg("predicted").collect())
    assert pass_rate_by_label[1] >= 0.95 and pass_rate_by_label[0] <= 0.1


def test_corrupted_text_after_clean_prefix_lowers_score(model):
    clean_score, corrupted_score = model.probabilities(
        to_ragged_bytes([prose(1, 5000), prose(1, 1000) + junk(2, 4000)])
    )
    assert corrupted_score < 0.3 and clean_score > 0.7


def test_fitting_does_not_depend_on_partitioning_or_duplicates(examples, model):
    docs, labels = examples
    refitted_model = quality.fit_quality_classifier(
        docs.union(docs).repartition(5), labels, steps=60
    )
    assert np.array_equal(refitted_model.weights["filters"], model.weights["filters"])


def test_edge_case_rows(odd_docs, model):
    scored_rows = (
        quality.score_quality(odd_docs, model)
        .select("doc_id", "quality_score")
        .collect()
    )
    assert len(scored_rows) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    assert dict(scored_rows)[1] == dict(scored_rows)[2]
    assert rows(quality.filter_by_quality(odd_docs, model, min_score=0)) == rows(
        odd_docs
    )


def test_empty_tables(examples, model, odd_docs, no_docs):
    assert rows(quality.score_quality(no_docs, model)) == []
    untrained_model = quality.fit_quality_classifier(no_docs, examples[1])
    scored_df = quality.score_quality(odd_docs, untrained_model)
    assert rows(scored_df.select("quality_score").distinct()) == [(0.5,)]
