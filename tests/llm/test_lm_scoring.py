"""Tests for the unigram baseline (against a Python reference) and the context-mixing model."""

import math
import zlib
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from coverbook.llm import (
    context_mixing,
    context_table,
    jobs,
    lm_scoring,
    mixer_fit,
    snippets,
)
from coverbook.llm.arrays import RaggedArray, mix64
from coverbook.llm.context_counts import KeyCounts, LogitTable, hashes_to_keys
from coverbook.llm.lm_scoring import fit_language_model, score_documents
from coverbook.llm.words import split_words
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_ragged_bytes,
    make_docs_df,
    measure_memory_per_byte,
    prose,
    tokenize_words,
)
from tests.support import assert_rows

COUNT_COLUMNS = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score"]


def expected_unigram_rows(train_texts, records):
    counts = Counter(
        token for text in train_texts for token in [*tokenize_words(text), None]
    )
    total = counts.total()
    for doc_id, text in records:
        token_counts = [counts[token] for token in [*tokenize_words(text), None]]
        score = sum(
            math.log10((c + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for c in token_counts
        )
        yield doc_id, len(token_counts), sum(c > 0 for c in token_counts), total, score


def spell_out_texts(texts):
    return context_mixing.words_to_bytes(split_words(to_ragged_bytes(texts)))


def table_of(texts):
    return KeyCounts.total(
        context_mixing.iter_partial_counts(spell_out_texts(texts))
    ).logits


def compute_code_lengths(table, texts):
    untuned_mixer = context_mixing.fit_mixer(table, to_ragged_bytes([]))
    return context_mixing.code_lengths(
        table, untuned_mixer, RaggedArray.from_binary(pa.array(texts))
    )[0]


@pytest.mark.parametrize("length", [0, 3, 127, 128, 300, 4200, 4999, 5000, 5003])
def test_next_byte_probabilities_sum_to_one(length, monkeypatch):
    monkeypatch.setattr(context_mixing, "STRETCH_BYTES", 5000)
    prefix = prose(1, 900).encode()[:length]
    bits = compute_code_lengths(
        table_of([prose(2, 2000)]), [prefix, *(prefix + bytes([b]) for b in range(256))]
    )
    assert np.exp2(bits[0] - bits[1:]).sum() == pytest.approx(1, abs=1e-3)


def test_mixer_downweights_inaccurate_context_table():
    block = prose(3, 100).upper().encode()[: context_mixing.BLOCK_BYTES]
    bits_1x, bits_9x, bits_10x = compute_code_lengths(
        table_of([prose(2, 20_000)]), [block, block * 9, block * 10]
    )
    assert bits_10x - bits_9x < 0.95 * bits_1x


def test_mixer_learning_rate_does_not_decay():
    def constant_logits(keys):
        return np.full(8 * len(keys), 12, np.int8).view(np.uint64)

    # Use one unique word per block so that only the mixer state carries over between blocks.
    blocks = [f"{n} ".zfill(context_mixing.BLOCK_BYTES) for n in range(48)]
    total_bits = 0
    mixer = initial_mixer = context_mixing.fit_mixer(
        constant_logits, to_ragged_bytes([])
    )
    for block in blocks:
        bits, mixers = context_mixing.code_lengths(
            constant_logits, mixer, to_ragged_bytes([block])
        )
        mixer = mixers.of(0)
        total_bits = total_bits + bits[0]
    full_text_bits, _ = context_mixing.code_lengths(
        constant_logits, initial_mixer, to_ragged_bytes(["".join(blocks)])
    )
    assert full_text_bits[0] == pytest.approx(total_bits)


def test_mixer_state_carries_across_chunks_of_long_text(monkeypatch):
    monkeypatch.setattr(context_mixing, "STRETCH_BYTES", 1000)
    text = prose(1, 600).upper()
    table = table_of([prose(2, 20_000)])
    mixer = context_mixing.fit_mixer(table, to_ragged_bytes([]))
    total_bits = 0
    for start in range(0, len(text), 1000):
        bits, mixers = context_mixing.code_lengths(
            table, mixer, to_ragged_bytes([text[start:][:1000]])
        )
        mixer = mixers.of(0)
        total_bits = total_bits + bits[0]
    assert compute_code_lengths(table, ["short", text, text[:1500]])[
        1
    ] == pytest.approx(total_bits)


def test_long_text_memory_overhead_is_bounded():
    table = table_of([prose(2, 2000)])
    assert measure_memory_per_byte(lambda texts: compute_code_lengths(table, texts)) < 3
    assert measure_memory_per_byte(table_of) < 12


def test_model_outperforms_unigram_baseline_on_sample(spark, sample_dir, sample_texts):
    held_out_ids = {i for i in sample_texts if zlib.crc32(str(i).encode()) % 5 == 1}
    train_texts = [
        text for doc_id, text in sample_texts.items() if doc_id not in held_out_ids
    ]
    scores = jobs.language_model_scores(spark, sample_dir).toArrow()
    assert_rows(
        scores.select(COUNT_COLUMNS),
        expected_unigram_rows(train_texts, sample_texts.items()),
    )
    held_out_scores = scores.to_pandas().query("held_out")
    assert set(held_out_scores.doc_id) == held_out_ids
    assert held_out_scores.base_score.sum() < held_out_scores.score.sum() < 0


def test_edge_case_scores_match_for_broadcast_and_join(odd_docs):
    model = fit_language_model(odd_docs.where("doc_id != 4"))
    train_texts = [text for doc_id, text in EDGE_CASE_ROWS if doc_id not in (4, None)]
    keys = KeyCounts.total(
        context_mixing.iter_partial_counts(spell_out_texts(train_texts))
    ).keys
    all_contexts = model.contexts.commonest(10**9)
    assert len(all_contexts) == len(keys)
    assert np.array_equal(all_contexts.logits(keys), table_of(train_texts)(keys))
    for common_words in (0, 3, 10**6):
        scores = score_documents(odd_docs, model, common_words=common_words).toArrow()
        assert_rows(
            scores.select(COUNT_COLUMNS),
            expected_unigram_rows(train_texts, EDGE_CASE_ROWS),
        )
        assert np.isfinite(scores["score"]).all()


def test_end_of_each_text_affects_initial_mixer_weights(spark):
    def fit_weights(texts):
        return fit_language_model(
            make_docs_df(spark, list(enumerate(texts)))
        ).mixer.weights

    texts = [prose(1, 400), prose(2, 400)]
    baseline_weights = fit_weights(texts)
    for changed_index in range(len(texts)):
        extended_texts = [
            text + " xy yz zx" * 30 * (i == changed_index)
            for i, text in enumerate(texts)
        ]
        assert np.abs(fit_weights(extended_texts) - baseline_weights).max() > 1e-3


def test_initial_mixer_is_optimal_over_all_training_bits(spark):
    # Synthetic text in which some words match an earlier occurrence fully and others only by prefix.
    repetitive_text = "so it repeats so it repeated so it repeated so it rests " * 3
    texts = [
        *(text for doc_id, text in EDGE_CASE_ROWS if doc_id != 8),
        repetitive_text,
        prose(4, 100_000),
    ]
    chunks = spell_out_texts(texts).chopped(context_mixing.STRETCH_BYTES)
    docs = make_docs_df(spark, enumerate(texts))
    assert len(chunks) > len(texts)
    table = partial(table_of(texts), leave_one_out=True)
    quantized_logits, gates = context_mixing._predict_logits(table, chunks)
    quantized_logits = quantized_logits[:, : len(gates)].view(np.int8)
    gates = gates.repeat(8)
    signs = 2.0 * np.unpackbits(chunks.values) - 1

    model = fit_language_model(docs, tuning_rows=50_000)
    snippet_counts_df, _ = snippets.count_snippets_and_words(
        docs.selectExpr("binary(text)")
    )
    case_counts_df = mixer_fit.count_cases(
        snippet_counts_df.selectExpr("*", "times % 3 AS bundle"), model.contexts
    )
    _, counts = context_table.counts_in(case_counts_df.toArrow())
    assert counts.sum() == 8 * len(chunks.values)

    mixed_logits = (model.mixer.weights[gates].T * quantized_logits / 12).sum(axis=0)
    errors = signs / (1 + np.exp(mixed_logits * signs))
    for gate, weights in enumerate(model.mixer.weights):
        gradients = quantized_logits[:, gates == gate] / 12 @ errors[gates == gate]
        assert gradients == pytest.approx(
            10 * (weights - 0.25), abs=1e-4 * (gates == gate).sum()
        )


def test_unseen_contexts_do_not_use_counts_from_other_contexts(spark):
    model = fit_language_model(
        make_docs_df(spark, [(1, prose(1, 100_000))]), tuning_rows=0
    )
    digits = "".join(map(str, range(10, 60)))
    scored_df = score_documents(
        make_docs_df(spark, [(1, digits[0]), (2, digits)]), model
    )
    score_by_id = dict(scored_df.select("doc_id", "score").collect())
    assert score_by_id[1] - score_by_id[2] == pytest.approx(99 * 8 * math.log10(2))


def test_logits_match_bit_prefix_counts():
    rng = np.random.default_rng(0)
    contexts = rng.integers(20, size=600)
    data = rng.integers(256, size=600, dtype=np.uint8)
    keys = hashes_to_keys(mix64(contexts), data)
    bits = [f"{byte:08b}" for byte in data]
    prefix_counts = Counter(
        (c, b[:end]) for c, b in zip(contexts[:500], bits) for end in range(1, 9)
    )
    odds = [
        (prefix_counts[c, b[:end] + "1"] + 0.04)
        / (prefix_counts[c, b[:end] + "0"] + 0.04)
        for c, b in zip(contexts, bits)
        for end in range(8)
    ]
    logits = KeyCounts.total([(keys[:500], np.ones(500, np.int64))]).logits(keys)
    assert logits.view(np.int8).tolist() == [
        round(12 * math.log(ratio)) for ratio in odds
    ]


def test_normalized_texts_match_word_level_encoding():
    texts = [text for _, text in EDGE_CASE_ROWS] + ["\n", " A\vB\fC\x1c ", ""]
    assert (
        context_mixing.normalize_texts(to_ragged_bytes(texts)).to_bytes()
        == spell_out_texts(texts).to_bytes()
    )


def test_keys_with_same_leading_bits_are_counted_separately():
    keys = np.random.default_rng(0).integers(3000, size=9000, dtype=np.uint64)
    key_counts = KeyCounts.total([(keys, np.full(len(keys), 2))])
    assert list(zip(*key_counts)) == sorted(Counter([*keys, *keys]).items())


@pytest.mark.parametrize("held", [0, 1, 20_000, 40_002])
def test_logit_table_cache_does_not_change_predictions(held):
    keys = np.append(mix64(np.arange(40_000)), np.array([0, 2**64 - 1], np.uint64))
    logits = np.arange(1, len(keys) + 1, dtype=np.uint64)
    table = LogitTable(keys[:held], logits[:held], ranks=np.arange(held))
    assert np.array_equal(table.logits(keys), logits * (logits <= held))
    assert np.array_equal(table.lacking(keys), keys[held:])


def test_batched_code_lengths_match_reference_loop():
    def reference_code_lengths(text):
        quantized_logits, gates = context_mixing._predict_logits(
            table, to_ragged_bytes([text])
        )
        weights, corrections = (
            params.astype(float) for params in context_mixing.DEFAULT_MIXER
        )
        bits = np.unpackbits(np.frombuffer(text.encode(), np.uint8))
        for i, (bit, logits) in enumerate(
            zip(bits, quantized_logits.view(np.int8).T / 12)
        ):
            if i % (8 * context_mixing.BLOCK_BYTES) == 0:
                block_mixer = context_mixing.Mixer(weights.copy(), corrections.copy())
            mixed_logit = min(
                max(block_mixer.weights[gates[i // 8]] @ logits, -11.5), 11.5
            )
            bucket = math.floor(mixed_logit) + 12
            prob = 1 / (1 + math.exp(-mixed_logit - block_mixer.corrections[bucket]))
            weights[gates[i // 8]] += 0.002 * (bit - prob) * logits
            corrections[bucket] += 0.01 * (bit - prob)
            yield -math.log2(prob if bit else 1 - prob)

    texts = [prose(seed, 1 + 2 * seed) for seed in range(40)]
    table = table_of([prose(99, 2000)])
    assert compute_code_lengths(table, texts) == pytest.approx(
        [sum(reference_code_lengths(text)) for text in texts], rel=1e-3
    )


def test_context_scores_match_for_broadcast_and_join(spark, monkeypatch):
    monkeypatch.setattr(context_table, "_TEXT_PER_SHARD", 5000)
    monkeypatch.setattr(lm_scoring, "_BUNDLE_BYTES", 10_000)
    texts = [prose(seed, 300) for seed in range(30)] + [None, "日本語 12"]
    docs = make_docs_df(spark, list(enumerate(texts)))
    model = fit_language_model(docs.where("doc_id < 20"))
    assert model.contexts.rows.count() > 5
    bits, _ = context_mixing.code_lengths(
        table_of(texts[:20]), model.mixer, spell_out_texts(texts)
    )
    for common_contexts in (0, 2000, 10**6):
        scores = score_documents(docs, model, common_contexts=common_contexts).toArrow()
        assert scores.sort_by("doc_id")["score"].to_numpy() == pytest.approx(
            -bits * math.log10(2)
        )


def test_score_does_not_depend_on_other_texts_in_batch():
    texts = [prose(seed, 10 * seed).encode() for seed in range(50)]
    table = table_of([prose(99, 2000)])
    assert compute_code_lengths(table, texts) == pytest.approx(
        [compute_code_lengths(table, [text])[0] for text in texts]
    )


def test_untrained_model_scores_eight_bits_per_byte(spark, no_docs):
    model = fit_language_model(no_docs)
    assert score_documents(no_docs, model).isEmpty()
    row = score_documents(make_docs_df(spark, [(1, "a b")]), model).first()
    assert tuple(row) == pytest.approx(
        (1, 3, 0, 0, 0, -40 * math.log10(2), 8), abs=1e-5
    )
