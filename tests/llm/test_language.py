"""Tests for the language ID RNN: gradient checks and accuracy on held-out documents."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from coverbook.llm import jobs, language, recurrent
from coverbook.llm.tables import read_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_ragged_bytes,
    assert_gradients,
    make_docs_df,
    prose,
)
from tests.support import assert_rows, get_query_plan, rows


@pytest.fixture(scope="module")
def labelled(spark):
    """Training data for two synthetic languages (lowercase and uppercase), plus unusable rows."""
    records = [(prose(n, 40), "low") for n in range(30)] + [
        (prose(0, 900).upper(), "up")
    ]
    records += [(None, "null"), ("12", "digits"), ("unlabelled", None)]
    return spark.createDataFrame(records, "text string, lang string")


@pytest.fixture(scope="module")
def model(labelled):
    return language.fit_language_identifier(labelled, steps=30)


def test_backpropagation_through_time_matches_numerical_gradients():
    initial_weights = recurrent.init_weights(
        np.random.default_rng(0), units=4, labels=3
    )
    weights = {
        name: value.astype(np.float64) for name, value in initial_weights.items()
    }
    windows = to_ragged_bytes(["some bytes", "short", "ü"]).windows(12, 12).values
    labels = [2, 0, 1]

    def loss(trial_weights):
        label_probs = recurrent.predict_position_probabilities(trial_weights, windows)[
            :, labels, [0, 1, 2]
        ]
        return -np.log(label_probs[label_probs > 0]).mean()

    assert_gradients(
        loss, weights, recurrent.compute_gradients(weights, windows, np.array(labels))
    )


def test_held_out_accuracy(spark, sample_dir):
    predictions_df = jobs.document_languages(spark, sample_dir)
    assert "Exchange" not in get_query_plan(predictions_df)
    held_out_df = predictions_df.where("held_out").join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    )
    assert (
        held_out_df.agg(
            F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))
        ).first()[0]
        >= 0.97
    )


def test_prediction_uses_full_text(spark, model):
    mixed_df = make_docs_df(spark, [(1, f"{prose(1, 3000)} {prose(2, 7000).upper()}")])
    prediction = language.identify_languages(mixed_df, model).first()
    assert (prediction.lang_pred, prediction.lang_score) == (
        "up",
        pytest.approx(0.7, abs=0.02),
    )


def test_fitting_does_not_depend_on_partitioning(labelled, model):
    refitted_model = language.fit_language_identifier(labelled.repartition(5), steps=30)
    assert refitted_model.languages == ("low", "up")
    assert np.array_equal(refitted_model.weights["input"], model.weights["input"])


def test_edge_case_rows(odd_docs, model):
    predictions_df = language.identify_languages(odd_docs, model)
    checks_df = predictions_df.selectExpr(
        "doc_id", "lang_pred = 'und'", "lang_score BETWEEN 0 AND 1", "score"
    )
    assert_rows(
        checks_df,
        [
            (doc_id, doc_id in (1, 2, 3, 4), True, "mine")
            for doc_id, _ in EDGE_CASE_ROWS
        ],
    )
    filtered_df = language.filter_by_language(odd_docs, model)
    assert rows(filtered_df) == [
        row for row in rows(odd_docs) if row[0] not in (1, 2, 3, 4)
    ]
    assert get_query_plan(filtered_df).split("\n\n")[0].count("ArrowEvalPython") == 1


def test_empty_tables(labelled, model, odd_docs, no_docs):
    assert rows(language.identify_languages(no_docs, model)) == []
    untrained_model = language.fit_language_identifier(labelled.limit(0))
    predictions_df = language.identify_languages(odd_docs, untrained_model)
    assert rows(predictions_df.select("lang_pred", "lang_score").distinct()) == [
        ("und", 0.0)
    ]
