"""Jobs that run each corpus operator on a full table in a data directory."""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverbook.llm import (
    decontamination,
    language,
    lm_scoring,
    near_duplicates,
    neighbours,
    pieces,
    quality,
    token_counts,
    token_store,
)
from coverbook.llm.tables import read_table, get_tokenizer_path
from coverbook.session import new_shared_subfolder

BYTE_PAIR_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"
QUALITY_THRESHOLD = 0.7

DUPLICATE_GROUPS_SQL = (files(__package__) / "sql" / "duplicate_groups.sql").read_text(
    "utf-8"
)
"""A DuckDB statement that gives the result of :func:`duplicate_groups` by brute force."""


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return a predicate for whether ``doc_id`` hashes to ``fold``. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _is_classifier_holdout() -> Column:
    return _in_fold(2, 4)


def language_identifier(
    spark: SparkSession, data_dir: str
) -> language.LanguageIdentifier:
    """Fit the language identifier on the documents table, with a 25% holdout."""
    docs = read_table(spark, data_dir, "documents")
    return language.fit_language_identifier(docs.where(~_is_classifier_holdout()))


def quality_classifier(spark: SparkSession, data_dir: str) -> quality.QualityClassifier:
    """Fit the quality classifier on the labelled documents, with a 25% holdout."""
    labels = read_table(spark, data_dir, "labels").where(~_is_classifier_holdout())
    return quality.fit_quality_classifier(
        read_table(spark, data_dir, "documents"), labels
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. Use the ``held_out`` rows for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    return language.identify_languages(
        docs, language_identifier(spark, data_dir)
    ).select(
        "doc_id",
        _is_classifier_holdout().alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. Use the ``held_out`` rows for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    return quality.score_quality(docs, quality_classifier(spark, data_dir)).select(
        "doc_id",
        _is_classifier_holdout().alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def line_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each line. A document's line counts sum to its total token count."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer_path = get_tokenizer_path(BYTE_PAIR_FILE, tokenizer_dir)
    return token_counts.count_section_tokens(docs, tokenizer_path).drop("section")


def sampled_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample a segmentation of each document and flag whether it decodes to the original text."""
    vocabulary = pieces.load_vocabulary(
        get_tokenizer_path(SENTENCEPIECE_FILE, tokenizer_dir)
    )
    sampled = pieces.sample_pieces(read_table(spark, data_dir, "documents"), vocabulary)
    return sampled.select(
        "doc_id",
        F.size("piece_ids").alias("n_pieces"),
        "piece_ids",
        "log_prob",
        "round_trip",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a context-mixing model trained on 80% of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, 5)
    scores = lm_scoring.score_documents(
        docs, lm_scoring.fit_language_model(docs.where(~held_out))
    )
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components at 85% similarity and flag the first in each."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicates.find_near_duplicate_groups(
        docs, near_duplicates.SimilarityConfig(percent=85)
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents containing verbatim or edited benchmark items, with the match locations."""
    docs = read_table(spark, data_dir, "documents")
    return decontamination.find_contamination(
        docs, read_table(spark, data_dir, "benchmark")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 10 nearest neighbours of each whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.where(F.col("vec_id") % 100 == 0)
    return neighbours.search(neighbours.build_index(embeddings), queries)


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to a token store, then read it back and return offsets and checksums."""
    store_dir = out_dir or new_shared_subfolder(spark)
    docs = read_table(spark, data_dir, "documents")
    token_store.write_token_store(
        docs, store_dir, get_tokenizer_path(BYTE_PAIR_FILE, tokenizer_dir)
    )
    return token_store.read_documents(spark, store_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
