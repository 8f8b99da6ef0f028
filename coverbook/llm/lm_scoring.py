"""Score document likelihood with a language model trained on the full corpus.

Uses the :mod:`.context_mixing` model with counts from :mod:`.context_table`. Predictions for
frequent contexts are broadcast; the rest are joined to the texts that need them. A word unigram
model, also with exact and unbounded counts, provides a baseline score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coverbook.llm import context_mixing, mixer_fit, snippets
from coverbook.llm.arrays import RaggedArray
from coverbook.llm.context_table import ContextTable, count_contexts, build_logit_table
from coverbook.llm.frames import split_batches, iter_text_batches, utf8
from coverbook.llm.words import NOT_WHITE_SPACE
from coverbook.operators.reuse import write_and_reread

_MAX_COMMON_WORD_LENGTH = 64
_BUNDLE_BYTES = 5 * 2**19
_BYTES_PER_ROW = 64
_SCORING_BATCH_BYTES = 2**22
_SCORES_SCHEMA = """
    n_tokens long, n_known long, log_counts double, bits double, n_bytes long,
    other_words array<binary>"""


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: context counts, the initial mixer for each text, and word counts.

    ``word_counts`` has columns ``word`` and ``count``. The empty word is the end-of-text token.
    """

    contexts: ContextTable
    mixer: context_mixing.Mixer
    word_counts: DataFrame


def fit_language_model(
    docs: DataFrame, *, text: str = "text", tuning_rows: int = 2**18
) -> LanguageModel:
    """Fit the counts and initial mixer on the full text of all documents, ASCII-lowercased.

    Context counts are never pruned. The mixer is fitted on leave-one-out predictions for every byte
    so that its weights generalize to unseen text. Each task processes about ``tuning_rows`` rows of
    the :mod:`.snippets` counts at a time. This batch size does not affect the weights, except that
    0 skips mixer tuning. Null texts are treated as empty, and duplicate rows are all counted.
    """
    snippet_counts, word_counts = snippets.count_snippets_and_words(
        docs.select(utf8(text).alias("text"))
    )
    snippet_length = F.octet_length("snippet")
    sum_cols = (
        F.lit(1),
        snippet_length,
        F.col("times") * (snippet_length - context_mixing.RUNNING_ORDER),
    )
    num_rows, snippet_bytes, corpus_bytes = snippet_counts.agg(
        *(F.zeroifnull(F.sum(col)) for col in sum_cols)
    ).first()
    contexts = count_contexts(snippet_counts, corpus_bytes)
    if not (num_rows and tuning_rows):
        return LanguageModel(contexts, context_mixing.DEFAULT_MIXER, word_counts)

    num_bundles = max(num_rows // tuning_rows, snippet_bytes // _BUNDLE_BYTES) + 1
    bundled = snippet_counts.withColumn(
        "bundle", F.pmod(F.xxhash64("snippet"), F.lit(num_bundles))
    )
    return LanguageModel(
        contexts, mixer_fit.fit_on_corpus(bundled, contexts), word_counts
    )


def _collect_common_words(word_counts: DataFrame, max_words: int) -> pa.Table:
    """Collect up to ``max_words`` of the most frequent short words, in whole frequency buckets."""
    freq_bucket = F.floor(8 * F.log2("count"))
    short_words = word_counts.where(F.octet_length("word") <= _MAX_COMMON_WORD_LENGTH)
    bucket_sizes = dict(
        sorted(short_words.groupBy(freq_bucket).count().collect(), reverse=True)
    )
    top_buckets = [
        bucket
        for bucket, total in zip(bucket_sizes, accumulate(bucket_sizes.values()))
        if total <= max_words
    ]
    return short_words.where(freq_bucket.isin(top_buckets)).toArrow()


def _bundle_texts(docs: DataFrame, text: str) -> DataFrame:
    """Hash whole texts into bundles of a few megabytes, deterministically across retries."""
    total_bytes = (
        docs.agg(F.sum(F.octet_length(utf8(text)) + _BYTES_PER_ROW)).first()[0] or 0
    )
    bundle_id = F.pmod(
        F.xxhash64("doc_id", "text"), F.lit(total_bytes // _BUNDLE_BYTES + 1)
    )
    return docs.select(utf8(text).alias("text"), "doc_id").withColumn(
        "bundle", bundle_id
    )


def _uncommon_keys(common: Broadcast, bundle: pa.Table) -> Iterator[np.ndarray]:
    for texts in iter_text_batches(bundle.select(["text"]).to_batches()):
        for keys, _ in context_mixing.iter_partial_counts(
            context_mixing.normalize_texts(texts)
        ):
            yield common.value.lacking(keys)


def _make_scorer(
    broadcast_contexts: Broadcast,
    mixer: context_mixing.Mixer,
    common_word_counts: pa.Table,
) -> Callable:
    """Build a function that scores a bundle of texts.

    Words missing from ``common_word_counts`` are scored as unseen and listed in ``other_words``.
    """
    vocab = common_word_counts["word"].cast(pa.large_binary())
    vocab_counts = common_word_counts["count"].to_numpy()
    schema = to_arrow_schema(StructType.fromDDL(_SCORES_SCHEMA))

    def score_batch(texts: pa.Array, logit_lookup: context_mixing.LogitLookup) -> list:
        normalized = context_mixing.normalize_texts(RaggedArray.from_binary(texts))
        bits, _ = context_mixing.code_lengths(logit_lookup, mixer, normalized)

        _, offsets, terminated_words, word_ids = context_mixing.tokenize(normalized)
        unique_words = terminated_words.where(NOT_WHITE_SPACE[terminated_words.values])
        tokens = RaggedArray(word_ids, offsets)
        vocab_word_ids = (
            pc.index_in(vocab, unique_words.to_binary()).fill_null(-1).to_numpy()
        )
        counts = np.zeros(len(unique_words) + 1, np.int64)
        counts[vocab_word_ids] = vocab_counts
        counts = counts[word_ids]
        unmatched = tokens.where(counts == 0).to_list()
        return [
            tokens.lengths,
            np.add.reduceat(counts > 0, tokens.starts),
            np.add.reduceat(np.log10(counts + 0.5), tokens.starts),
            bits,
            normalized.lengths,
            pa.ListArray.from_arrays(
                unmatched.offsets, pc.take(unique_words.to_binary(), unmatched.values)
            ),
        ]

    def score_bundle(texts: pa.Table, lookup_results: pa.Table) -> pa.Table:
        logit_lookup = partial(
            broadcast_contexts.value.logits, rest=build_logit_table(lookup_results)
        )
        batches = split_batches(
            texts.select(["text"]).combine_chunks().to_batches(), _SCORING_BATCH_BYTES
        )
        scores = [
            pa.table(score_batch(batch["text"], logit_lookup), names=schema.names)
            for batch in batches
        ]
        return (
            pa.concat_tables(scores)
            .cast(schema)
            .append_column("doc_id", texts["doc_id"])
        )

    return score_bundle


def score_documents(
    docs: DataFrame,
    model: LanguageModel,
    *,
    text: str = "text",
    common_words: int = 2**18,
    common_contexts: int = 3 * 2**20,
) -> DataFrame:
    """Score each full text as whitespace-delimited words followed by an end-of-text token.

    Returns ``doc_id``, ``score`` (the model's log10 probability) and ``bits_per_byte`` (total bits
    divided by the bytes in the words, separators and end token). ``base_score`` is the unigram
    log10 probability with add-0.5 smoothing over the vocabulary plus one unknown word. ``n_tokens``
    is the text's token count, ``n_known`` is how many of those were seen in training, and
    ``train_tokens`` is the token count of the training corpus.

    Up to ``common_words`` frequent words of at most 64 bytes, and up to ``common_contexts`` frequent
    (context, next byte) pairs, are sent to every task. The rest are looked up with joins, so these
    settings affect performance but not scores. A null text is treated as empty and has one token.
    Each input row produces one output row, including duplicates and rows with a null id.
    """
    word_counts = model.word_counts
    train_tokens, vocab_size = word_counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    common_word_counts = _collect_common_words(word_counts, common_words)
    broadcast_contexts = docs.sparkSession.sparkContext.broadcast(
        model.contexts.commonest(common_contexts)
    )

    texts = _bundle_texts(docs, text)
    lookup_results = model.contexts.look_up(
        texts, partial(_uncommon_keys, broadcast_contexts)
    )
    cogrouped = texts.groupBy("bundle").cogroup(lookup_results.groupBy("answer_to"))
    schema = StructType.fromDDL(_SCORES_SCHEMA).add(
        "doc_id", texts.schema["doc_id"].dataType
    )
    scored = cogrouped.applyInArrow(
        _make_scorer(broadcast_contexts, model.mixer, common_word_counts), schema
    )
    scored = write_and_reread(scored.withColumn("row", F.monotonically_increasing_id()))
    rare_word_stats = (
        scored.select("row", F.explode("other_words").alias("word"))
        .join(word_counts, "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("found"),
            F.sum(F.log10(2 * F.col("count") + 1)).alias("gain"),
        )
    )
    log_total = float(np.log10(train_tokens + 0.5 * (vocab_size + 1)))
    base_score = (
        F.col("log_counts") + F.zeroifnull("gain") - F.col("n_tokens") * log_total
    )
    return scored.join(rare_word_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.zeroifnull("found")).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        (-F.col("bits") * float(np.log10(2))).alias("score"),
        (F.col("bits") / F.col("n_bytes")).alias("bits_per_byte"),
    )
