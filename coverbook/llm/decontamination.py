"""Detect verbatim or edited copies of benchmark test items in training documents.

1. Each item's rare word n-grams are selected as *seeds*. Rarity is estimated from the corpus
   frequency of a seed's words, not of the seed itself, so a widely leaked item keeps its seeds.
2. A fixed-size Bloom filter lets each task extract only the passages around candidate seeds.
3. Passages are joined to items on seed, and Smith-Waterman alignment scores each candidate pair.

The corpus is scanned twice and never shuffled, and the benchmark may be of any size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverbook.llm import alignment
from coverbook.llm.arrays import RaggedArray, concat_ranges
from coverbook.llm.frames import (
    annotate,
    identity,
    map_batches,
    split_batches,
    temp_column_name,
    utf8,
)
from coverbook.llm.words import LETTERS_AND_DIGITS, hash_ngrams, split_words
from coverbook.operators.joins import broadcast_if_small, with_group_aggregates
from coverbook.operators.reuse import write_and_reread

_BLOOM_FILTER_BITS = 24
# Unicode punctuation and space ranges: Latin-1, General Punctuation and CJK.
_UNICODE_PUNCTUATION = r"[\x{00A0}-\x{00BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"
# An alignment with a positive score is at most this many times as long as its item.
_MAX_SPAN_RATIO = 1 - alignment.MATCH // alignment.GAP


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching a benchmark item. A matching word scores 2; any edit costs 1.

    An alignment matches if it reaches ``min_similarity`` of the item's perfect score, or the score
    of ``min_run`` matching words. It must score at least as much as ``short_item`` matching words,
    or match a shorter item in full.

    Candidates are found through seeds: rare runs of ``seed_words`` unedited words. A seed's cost is
    its probability under the corpus unigram distribution, times the number of items containing it.
    A seed is rare if its cost is below ``rare_below`` or in the lower half of its item's seeds.
    """

    min_similarity: float = 0.5
    min_run: int = 13
    short_item: int = 6
    seed_words: int = 3
    rare_below: float = 1e-6

    def least_score(self, item_length: Column) -> Column:
        """Return the minimum alignment score needed to match an item of ``item_length`` words."""
        required_words = F.greatest(
            item_length * self.min_similarity, F.lit(self.short_item)
        )
        return alignment.MATCH * F.least(
            item_length, required_words, F.lit(self.min_run)
        )


def _hash_words(column: pa.Array) -> RaggedArray:
    """Return each text's word hashes, ignoring case, punctuation and whitespace."""
    lower_case = pc.utf8_lower(column.cast(pa.string()))
    normalized = pc.replace_substring_regex(lower_case, _UNICODE_PUNCTUATION, " ")
    return split_words(RaggedArray.from_binary(normalized), LETTERS_AND_DIGITS).hashes()


def _to_signed_lists(hashes: RaggedArray) -> pa.Array:
    return RaggedArray(hashes.values.view(np.int64), hashes.offsets).to_list()


def _build_bloom_filter(df: DataFrame, key: str, level: Column) -> Broadcast:
    """Broadcast a byte-valued Bloom filter: inserted keys map to at least their level, most others to 0."""
    slots = F.array(
        F.shiftrightunsigned(key, 64 - _BLOOM_FILTER_BITS),
        F.pmod(key, F.lit(2**_BLOOM_FILTER_BITS)),
    )
    slot_levels = df.select(
        F.explode(slots).alias("slot"), level.cast("byte").alias("level")
    )
    max_levels = (
        slot_levels.groupBy(F.col("slot").cast("int")).agg(F.max("level")).toArrow()
    )
    bloom_filter = np.zeros(2**_BLOOM_FILTER_BITS, np.uint8)
    bloom_filter[max_levels[0].to_numpy()] = max_levels[1].to_numpy()
    return df.sparkSession.sparkContext.broadcast(bloom_filter)


def _probe_bloom_filter(
    sieve: Broadcast, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and levels of the keys that pass the Bloom filter ``sieve``."""
    first_probe = sieve.value.take(
        (keys >> np.uint64(64 - _BLOOM_FILTER_BITS)).view(np.int64)
    )
    indices = np.flatnonzero(first_probe)
    levels = np.minimum(
        first_probe[indices],
        sieve.value[keys[indices] % np.uint64(2**_BLOOM_FILTER_BITS)],
    )
    return indices[levels > 0], levels[levels > 0].astype(np.int64)


def _prepare_benchmark_items(
    benchmark: DataFrame, text: str, seed_words: int
) -> DataFrame:
    """Deduplicate items, hash their words and n-grams, and assign IDs to those long enough to seed."""

    def tokenize_items(column: pa.Array) -> list:
        words = _hash_words(column)
        return [
            _to_signed_lists(words),
            _to_signed_lists(hash_ngrams(words, seed_words)),
        ]

    distinct_items = benchmark.select("item_id", utf8(text).alias("text")).distinct()
    schema = "words array<long>, grams array<long>"
    items = annotate(distinct_items, schema, lambda: tokenize_items, F.col("text"))
    eligible_items = items.where(F.size("words") >= seed_words).drop("text")
    return write_and_reread(
        eligible_items.withColumn("item", F.monotonically_increasing_id())
    )


def _count_words(
    sieve: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count each word that passes the Bloom filter; count all other words under a null key."""
    counts = pa.table(
        {"word": pa.array([], pa.int64()), "count": pa.array([], pa.int64())}
    )
    for batch in split_batches(batches):
        words = _hash_words(batch["text"]).values
        hits, _ = _probe_bloom_filter(sieve, words)
        value_counts = pa.array(words[hits].view(np.int64)).value_counts()
        matched = pa.table(value_counts.flatten(), counts.column_names)
        unmatched = pa.table(
            {"word": [None], "count": [len(words) - len(hits)]}, schema=counts.schema
        )
        by_word = pa.concat_tables([counts, matched, unmatched]).group_by(
            "word", use_threads=False
        )
        counts = by_word.aggregate([("count", "sum")]).rename_columns(
            counts.column_names
        )
    yield from counts.to_batches()


def _select_rare_seeds(
    texts: DataFrame, items: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return one row per rare ``seed`` of each ``item``, with the item's ``length``."""
    item_words = (
        items.withColumn("length", F.size("words"))
        .select(
            "item",
            "length",
            F.posexplode(F.arrays_zip("words", "grams")).alias("place", "at"),
        )
        .withColumns({"word": F.col("at.words"), "seed": F.col("at.grams")})
    )
    count_partition = partial(
        _count_words, _build_bloom_filter(item_words, "word", F.lit(1))
    )
    counts = map_batches(texts.select("text"), count_partition, "word long, count long")
    counts = write_and_reread(counts.groupBy("word").agg(F.sum("count").alias("count")))
    total_words = counts.agg(F.sum("count")).first()[0] or 0

    log_frequency = F.log((F.zeroifnull("count") + 1) / (total_words + 1))
    seed_window = (
        Window.partitionBy("item")
        .orderBy("place")
        .rowsBetween(0, config.seed_words - 1)
    )
    ngrams = write_and_reread(
        item_words.join(counts, "word", "left")
        .withColumn("log_chance", F.sum(log_frequency).over(seed_window))
        .withColumn(
            "can_occur", F.bool_and(F.col("count").isNotNull()).over(seed_window)
        )
        .where(F.col("seed").isNotNull() & F.col("can_occur"))
        .select("seed", "item", "length", "log_chance")
        .distinct()
    )
    with_item_counts = with_group_aggregates(
        ngrams, ["seed"], ["item"], F.sum, items=F.lit(1)
    )
    cost = F.exp("log_chance") * F.col("items")
    cost_window = Window.partitionBy("item").orderBy(cost)
    ranked = with_item_counts.withColumn("rank", F.percent_rank().over(cost_window))
    is_rare = (cost < config.rare_below) | (F.col("rank") <= 0.5)
    return ranked.where(is_rare).select("seed", "item", "length")


def _extract_candidate_passages(
    sieve: Broadcast, seed_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract the words within ``2**level`` of each candidate seed, merging overlapping ranges."""
    for batch in split_batches(batches):
        words = _hash_words(batch["text"])
        ngrams = hash_ngrams(words, seed_words)
        hits, levels = _probe_bloom_filter(sieve, ngrams.values)
        if not len(hits):
            continue
        doc_idx = np.searchsorted(ngrams.offsets, hits, "right") - 1
        positions = hits - ngrams.offsets[doc_idx] + words.offsets[doc_idx]
        starts = np.minimum.accumulate(
            np.maximum(positions - 2**levels, words.offsets[doc_idx])[::-1]
        )[::-1]
        ends = np.maximum.accumulate(
            np.minimum(positions + 2**levels, words.offsets[doc_idx + 1])
        )
        bounds = np.flatnonzero(np.r_[True, starts[1:] >= ends[:-1], True])
        doc_idx = doc_idx[bounds[:-1]]
        starts = starts[bounds[:-1]]
        ends = ends[bounds[1:] - 1]
        passages = RaggedArray.from_lengths(
            words.values[concat_ranges(starts, ends - starts)], ends - starts
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "text_hash": batch["text_hash"].take(doc_idx),
                "first_word": starts - words.offsets[doc_idx],
                "passage_words": passages.to_binary().cast(pa.binary()),
                "seeds": _to_signed_lists(RaggedArray(ngrams.values[hits], bounds)),
            }
        )


def _align(passages: pa.Array, items: pa.Array) -> tuple[np.ndarray, ...]:
    words = RaggedArray.from_binary(passages, np.int64)
    return alignment.local_alignments(RaggedArray.from_list(items), words)


def _find_matching_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig,
    text: str,
    item_text: str,
) -> DataFrame:
    """Return one row per matching pair of document passage and benchmark item."""
    texts = docs.select(
        utf8(text).alias("text"), "doc_id", F.xxhash64(text).alias("text_hash")
    )
    items = _prepare_benchmark_items(benchmark, item_text, config.seed_words)
    seeds = write_and_reread(_select_rare_seeds(texts, items, config))

    bloom_filter = _build_bloom_filter(
        seeds, "seed", F.ceil(F.log2(_MAX_SPAN_RATIO * F.col("length")))
    )
    passages = map_batches(
        texts,
        partial(_extract_candidate_passages, bloom_filter, config.seed_words),
        f"doc_id {dict(texts.dtypes)['doc_id']}, text_hash long, first_word long,"
        " passage_words binary, seeds array<long>",
    )
    passages = write_and_reread(
        passages.withColumn("passage", F.monotonically_increasing_id())
    )
    candidate_pairs = (
        passages.select("passage", F.explode(F.array_distinct("seeds")).alias("seed"))
        .join(broadcast_if_small(seeds.select("seed", "item")), "seed")
        .select("passage", "item")
        .distinct()
        .join(passages.drop("seeds"), "passage")
        .join(broadcast_if_small(items.drop("grams")), "item")
    )
    aligned = annotate(
        candidate_pairs,
        "score long, start long, end long",
        lambda: _align,
        F.col("passage_words"),
        F.col("words"),
    )
    similarity = F.col("score") / (alignment.MATCH * F.size("words"))
    return aligned.where(F.col("score") >= config.least_score(F.size("words"))).select(
        "doc_id",
        "text_hash",
        "item_id",
        "score",
        similarity.alias("similarity"),
        (F.col("first_word") + F.col("start")).alias("start_word"),
        (F.col("first_word") + F.col("end")).alias("end_word"),
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    *,
    text: str = "text",
    item_text: str = "text",
) -> DataFrame:
    """Return one row per ``(doc_id, item_id)`` pair where the document contains a copy of the item.

    Clean documents are omitted. Each row describes the best alignment (the earliest on ties): its
    ``score``, its ``similarity`` as a fraction of a perfect score, and its range in the document
    from ``start_word`` to ``end_word`` (exclusive). Words are case-insensitive runs of letters and
    digits. Null texts and items shorter than a seed never match. Duplicate IDs, including nulls,
    are reported once.
    """
    matches = _find_matching_passages(docs, benchmark, config, text, item_text)
    match_details = F.struct("score", "similarity", "start_word", "end_word")
    sort_key = F.struct(-F.col("score"), "start_word", "end_word", "similarity")
    best_matches = matches.groupBy("doc_id", "item_id").agg(
        F.min_by(match_details, sort_key).alias("best")
    )
    return best_matches.select("doc_id", "item_id", "best.*")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    *,
    text: str = "text",
    item_text: str = "text",
) -> DataFrame:
    """Drop rows whose own text contains a copy of any benchmark item, preserving all columns."""
    join_key = temp_column_name()
    matches = _find_matching_passages(docs, benchmark, config, text, item_text)
    contaminated_keys = write_and_reread(
        matches.select(F.struct("doc_id", "text_hash").alias(join_key)).distinct()
    )
    keyed_docs = docs.withColumn(join_key, identity(text))
    return keyed_docs.join(
        broadcast_if_small(contaminated_keys), join_key, "left_anti"
    ).drop(join_key)
