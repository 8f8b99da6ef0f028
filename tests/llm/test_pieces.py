"""Tests for segmentation sampling against full enumeration, and decoding against SentencePiece."""

import math
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from coverbook.llm import jobs, lattice
from coverbook.llm.arrays import mix64
from coverbook.llm.lattice import sample_segmentations
from coverbook.llm.pieces import decode_pieces, load_vocabulary, sample_pieces
from coverbook.llm.tables import get_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_ragged_bytes,
    make_docs_df,
    measure_memory_per_byte,
    prose,
)
from tests.support import assert_rows, rows


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(get_tokenizer_path(jobs.SENTENCEPIECE_FILE))


@pytest.fixture(scope="module")
def model():
    return SentencePieceProcessor(
        model_file=str(get_tokenizer_path(jobs.SENTENCEPIECE_FILE))
    )


def enumerate_segmentations(model, text):
    if not text:
        yield ()
    for end in range(1, len(text) + 1):
        prefix_ids = (model.piece_to_id(text[:end]),)
        if prefix_ids == (model.unk_id(),) and end == 1:
            prefix_ids = tuple(
                model.piece_to_id(f"<0x{byte:02X}>") for byte in text[0].encode()
            )
        if prefix_ids != (model.unk_id(),):
            yield from (
                prefix_ids + suffix_ids
                for suffix_ids in enumerate_segmentations(model, text[end:])
            )


@pytest.mark.parametrize(
    "text, alpha", [("hello", 0.0), ("the  café\n", 0.3), ("да𠜎 no", 1.0)]
)
def test_samples_follow_exact_distribution(vocabulary, model, text, alpha):
    weights = {
        ids: math.exp(alpha * vocabulary.log_probabilities[list(ids)].sum())
        for ids in enumerate_segmentations(model, f" {text}".replace(" ", "▁"))
    }
    total_weight = sum(weights.values())
    num_samples = 40_000
    seeds = mix64(np.arange(num_samples)).view(np.int64)
    ids, log_probs = sample_segmentations(
        vocabulary, to_ragged_bytes([text] * num_samples), seeds, alpha
    )
    samples = [tuple(row.tolist()) for row in ids]
    assert np.exp(log_probs) == pytest.approx(
        [weights[segmentation] / total_weight for segmentation in samples]
    )
    counts = Counter(samples)
    for segmentation, weight in weights.items():
        expected = num_samples * weight / total_weight
        assert abs(counts[segmentation] - expected) <= 5 * math.sqrt(expected) + 2


def test_long_unbroken_run_is_sampled_from_all_segmentations(vocabulary, model):
    text, path_counts = "e" * 2500, [1]
    prefixed_text = f"▁{text}"
    for end in range(1, len(prefixed_text) + 1):
        starts = range(max(end - 32, 0), end)
        valid_starts = [
            start
            for start in starts
            if model.piece_to_id(prefixed_text[start:end]) != model.unk_id()
        ]
        path_counts.append(sum(path_counts[start] for start in valid_starts))
    seeds = mix64(np.arange(60)).view(np.int64)
    ids, log_probs = sample_segmentations(
        vocabulary, to_ragged_bytes([text] * 60), seeds, 0.0
    )
    assert log_probs == pytest.approx(-math.log(path_counts[-1]), abs=1e-6)
    boundaries = [set(vocabulary.spellings.lengths[row].cumsum()) for row in ids]
    assert set.intersection(*boundaries) == {len(prefixed_text)}


@pytest.mark.parametrize("window", [1, 7, 1000])
def test_windowed_sampling_matches_unwindowed(vocabulary, monkeypatch, window):
    texts = to_ragged_bytes(["ée" * 40, "", "-" * 90, "да𠜎 日本語" * 5, prose(1, 10)])
    seeds = mix64(np.arange(len(texts))).view(np.int64)
    expected_ids, expected_log_probs = sample_segmentations(
        vocabulary, texts, seeds, 0.3
    )
    monkeypatch.setattr(lattice, "_SHORT_RUN", 0)
    monkeypatch.setattr(lattice, "_WINDOW_BYTES", window)
    windowed_ids, windowed_log_probs = sample_segmentations(
        vocabulary, texts, seeds, 0.3
    )
    assert windowed_ids.to_bytes() == expected_ids.to_bytes()
    assert windowed_log_probs == pytest.approx(expected_log_probs)


def test_sample_dataset_decodes_to_original_texts(
    spark, sample_dir, sample_texts, model
):
    sampled_rows = jobs.sampled_pieces(spark, sample_dir).toArrow().to_pylist()
    assert {
        row["doc_id"]: model.decode(row["piece_ids"]) for row in sampled_rows
    } == sample_texts
    assert all(row["round_trip"] for row in sampled_rows)


def test_edge_case_rows_round_trip(odd_docs, no_docs, vocabulary, model):
    decoded_df = decode_pieces(sample_pieces(odd_docs, vocabulary), vocabulary)
    expected = [(doc_id, text or "", "mine", True) for doc_id, text in EDGE_CASE_ROWS]
    assert_rows(decoded_df.select("doc_id", "decoded", "score", "round_trip"), expected)
    edge_case_row = decoded_df.where("doc_id = -7").first()
    assert model.decode(edge_case_row.piece_ids) == edge_case_row.text
    assert decode_pieces(sample_pieces(no_docs, vocabulary), vocabulary).isEmpty()
    assert (
        sample_pieces(odd_docs.where("doc_id = 1"), vocabulary).first().piece_ids == []
    )


def test_sampling_depends_only_on_text_key_and_seed(spark, vocabulary):
    def sample_ids_by_doc(docs, seed=0):
        sampled_df = sample_pieces(docs, vocabulary, seed=seed)
        return dict(sampled_df.select("doc_id", "piece_ids").collect())

    docs = make_docs_df(
        spark, [(doc_id, prose(doc_id // 2, 50)) for doc_id in range(20)]
    )
    baseline = sample_ids_by_doc(docs)
    assert sample_ids_by_doc(docs.repartition(7)) == baseline
    assert sample_ids_by_doc(docs.where("doc_id = 13")) == {13: baseline[13]}
    assert (
        baseline[0] != baseline[1] and sample_ids_by_doc(docs, seed=1)[0] != baseline[0]
    )


def test_sampling_does_not_depend_on_lattice_batch_size(vocabulary, monkeypatch):
    texts = to_ragged_bytes(
        ["", prose(1, 2000), "", "ée" * 1500, "e" * 1022 + "é", "short"]
    )
    seeds = np.arange(len(texts))
    expected_ids, expected_log_probs = sample_segmentations(
        vocabulary, texts, seeds, 0.3
    )
    monkeypatch.setattr(lattice, "_BYTES_AT_ONCE", 700)
    batched_ids, batched_log_probs = sample_segmentations(vocabulary, texts, seeds, 0.3)
    assert batched_ids.to_bytes() == expected_ids.to_bytes()
    assert batched_log_probs == pytest.approx(expected_log_probs)
    assert vocabulary.decode(batched_ids).to_bytes() == texts.to_bytes()


def test_long_text_does_not_materialize_full_lattice(vocabulary):
    def round_trip(texts):
        vocabulary.decode(
            sample_segmentations(vocabulary, to_ragged_bytes(texts), np.arange(1), 0.3)[
                0
            ]
        )

    assert measure_memory_per_byte(round_trip) < 12


def test_decoding_handles_special_ids_invalid_ids_and_malformed_utf8(
    spark, vocabulary, model
):
    word_id = model.piece_to_id("▁word")
    lead_byte_id = model.piece_to_id("<0xE2>")
    records = [(None,), ([1, word_id, None, -1, 10**6, 2],), ([lead_byte_id],)]
    decoded_df = decode_pieces(
        spark.createDataFrame(records, "piece_ids array<int>"), vocabulary
    )
    assert rows(decoded_df.select("decoded")) == [("",), ("word",), ("�",)]
