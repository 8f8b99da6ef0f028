"""End-to-end tests for the corpus pipeline, using sample data and synthetic test cases."""

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from coverbook.llm import convolution, jobs, quality
from coverbook.llm.tables import read_table, get_tokenizer_path
from coverbook.operators.reuse import write_and_reread
from tests.llm.support import EDGE_CASE_ROWS, make_docs_df
from tests.support import read_records


def test_each_stage_drops_only_expected_rows(spark, sample_dir, sample_texts):
    high_quality_ids = [
        row["doc_id"] for row in read_records(sample_dir, "labels") if row["quality"]
    ]
    contaminated_ids = {
        row.doc_id for row in jobs.benchmark_leaks(spark, sample_dir).collect()
    }
    clean_texts = sorted(
        {
            sample_texts[doc_id]
            for doc_id in high_quality_ids
            if doc_id not in contaminated_ids
        },
        key=len,
    )
    text_a = clean_texts[-150]
    text_b = clean_texts[-100]
    text_c = clean_texts[-50]
    benchmark_text = read_records(sample_dir, "benchmark")[0]["text"]
    dropped_by_stage = {
        "language_id": EDGE_CASE_ROWS[:4],
        "quality_classifier": [(10, text_b.replace(" ", " | "))],
        "near_dedup": [(22, text_a), (23, f"{text_a} And so on.")],
        "decontamination": [(30, f"{text_c} {benchmark_text}")],
    }
    remaining_rows = {
        (20, text_a),
        (21, text_b),
        *(row for rows in dropped_by_stage.values() for row in rows),
    }
    docs = input_df = make_docs_df(
        spark, [*remaining_rows, (21, text_b)], clashing=True
    )
    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs = write_and_reread(stage(spark, docs, sample_dir))
        remaining_rows -= set(dropped_by_stage[name])
        assert docs.dtypes == input_df.dtypes
        assert (
            set(map(tuple, docs.select("doc_id", "text").collect())) == remaining_rows
        )

    model = SentencePieceProcessor(
        model_file=str(get_tokenizer_path(jobs.SENTENCEPIECE_FILE))
    )
    encoded_rows = encode(spark, docs, sample_dir).collect()
    assert sorted(
        (row.doc_id, model.decode(row.piece_ids)) for row in encoded_rows
    ) == sorted(remaining_rows)


@pytest.mark.parametrize("score, kept", [(0.51, 0), (0.69, 0), (0.71, 1), (None, 1)])
def test_quality_threshold_applies_unless_model_is_untrained(
    spark, monkeypatch, score, kept
):
    weights = convolution.initial_weights(np.random.default_rng(0), filters=6, width=3)
    if score:
        weights["output_bias"] += np.log(score / (1 - score))
    monkeypatch.setattr(
        jobs, "quality_classifier", lambda *_: quality.QualityClassifier(weights)
    )
    assert (
        corpus_pipeline.keep_good_quality(
            spark, make_docs_df(spark, [(1, "a b")]), ""
        ).count()
        == kept
    )


@pytest.mark.parametrize("keep", ["false", "doc_id < 200"])
def test_end_to_end_run(spark, sample_dir, data_dir, keep):
    for table, condition in [
        ("documents", keep),
        ("labels", keep),
        ("benchmark", "true"),
    ]:
        subset_df = read_table(spark, sample_dir, table).where(condition)
        subset_df.write.parquet(f"{data_dir}/{table}.parquet")
    input_count = read_table(spark, data_dir, "documents").count()
    assert (
        0.6 * input_count
        <= corpus_pipeline.run(spark, data_dir).count()
        <= 0.95 * input_count
    )


def test_resumes_from_checkpoint_unless_input_changes(
    spark, data_dir, out_dir, monkeypatch
):
    stage_calls = []

    def make_drop_stage(doc_id):
        def stage(spark, docs, sf_dir):
            stage_calls.append(doc_id)
            if stage_calls == [1, 2]:
                raise InterruptedError
            return docs.where(docs.doc_id != doc_id)

        return f"without_{doc_id}", stage

    def run_and_collect_ids():
        return sorted(
            row.doc_id
            for row in corpus_pipeline.run(spark, data_dir, out_dir).collect()
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_drop_stage(1), make_drop_stage(2)]
    )
    make_docs_df(spark, [(1, "a"), (2, "b"), (3, "c")]).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    with pytest.raises(InterruptedError):
        run_and_collect_ids()
    assert run_and_collect_ids() == run_and_collect_ids() == [3] and stage_calls == [
        1,
        2,
        2,
    ]
    make_docs_df(spark, [(4, "d")]).write.parquet(
        f"{data_dir}/documents.parquet", mode="append"
    )
    assert run_and_collect_ids() == [3, 4] and stage_calls == [1, 2, 2, 1, 2]
