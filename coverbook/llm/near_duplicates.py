"""Near-duplicate document clustering by Jaccard similarity of word shingles.

1. Documents with identical shingle sets collapse into one *node*, so exact duplicates add no work.
2. Tensored MinHash keys (:mod:`.minhash`) assign nodes to LSH buckets.
3. Each bucket has a pivot. Each node's full set is compared with that of the pivot it collides with
   most often. The verified edges give an initial grouping, which resolves most buckets.
4. A bucket that still spans several groups may contain matching pairs that were not compared. An
   exact prefix-filter join over only the nodes of those buckets finds and verifies every such pair
   (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008).

Buckets are never capped or collected into one task, and no pairs are generated within a resolved
group.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverbook.llm import minhash
from coverbook.llm.arrays import RaggedArray
from coverbook.llm.frames import (
    annotate,
    identity,
    salted_join,
    unit_hash,
    temp_column_name,
    utf8,
)
from coverbook.operators.components import connected_components
from coverbook.operators.joins import broadcast_if_small
from coverbook.operators.reuse import write_and_reread

_OUTSIDER_THRESHOLD = 50


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria: two documents match if their Jaccard similarity is at least ``percent``/100.

    ``percent`` must be between 50 and 100. Text is split on whitespace and lowercased (ASCII only),
    and a shingle set holds the distinct n-grams of ``shingle_words`` words. ``miss_rate`` bounds
    the probability that a pair exactly at the threshold shares no bucket; that probability drops
    sharply for more similar pairs.
    """

    percent: int = 80
    shingle_words: int = 5
    miss_rate: float = 1e-5

    def __post_init__(self):
        if not (
            50 <= self.percent <= 100
            and self.shingle_words > 0
            and 0 < self.miss_rate < 1
        ):
            raise ValueError(f"out of range: {self}")

    @property
    def halves_per_side(self) -> int:
        """Number of half keys per side, sized to use half of the miss-rate budget."""
        return minhash.halves_per_side(self.percent / 100, self.miss_rate / 2)

    @property
    def least_shared_halves(self) -> int:
        """Minimum half keys a document must share with others; uses the rest of the budget."""
        per_side = self.halves_per_side
        return minhash.least_shared_halves(
            self.percent / 100, per_side, self.miss_rate / 2
        )

    def reached(self, overlap: Column, left_size: Column, right_size: Column) -> Column:
        """Check, using integer arithmetic, whether the overlap meets the Jaccard threshold."""
        return 100 * overlap >= self.percent * (left_size + right_size - overlap)


def _compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each document's row id, shingle count, 128-bit shingle set digest and half keys."""
    shingle_words = similarity.shingle_words
    per_side = similarity.halves_per_side

    def compute_batch_signatures(column: pa.Array) -> list:
        sets = minhash.shingle_sets(RaggedArray.from_binary(column), shingle_words)
        digests = [xxhash.xxh3_128_digest(shingles) for shingles in sets]
        half_keys = RaggedArray.from_matrix(minhash.half_keys(sets, per_side))
        return [sets.lengths, digests, half_keys.to_list()]

    schema = "n_shingles long, digest binary, halves array<long>"
    signatures = annotate(
        texts, schema, lambda: compute_batch_signatures, F.col("text")
    ).drop("text")
    return write_and_reread(
        signatures.withColumn("row", F.monotonically_increasing_id())
    )


def _find_shared_keys(df: DataFrame, key: str, *extra_aggs: Column) -> DataFrame:
    """Return keys that occur in more than one row, with their ``count`` and extra aggregates.

    The result is materialized because Spark only splits skewed join keys when it shuffles both
    sides.
    """
    key_counts = df.groupBy(key).agg(F.count("*").alias("count"), *extra_aggs)
    return write_and_reread(key_counts.where(F.col("count") > 1))


def _build_pivot_pairs(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Pair each ``node`` with the pivot (``other``) of each of its buckets.

    ``crowded`` marks pairs that share a bucket with a third node, and ``likeliest`` marks each
    node's pair with the most bucket collisions. A node has at most one pair per hash table.
    """
    half_keys = nodes.select("node", F.explode("halves").alias("half"))
    # A half key unique to one node cannot form a shared key, so drop it before the cross product.
    shared_half_keys = _find_shared_keys(half_keys, "half")
    is_left = F.col("half") % 2 == 0
    keys_by_side = write_and_reread(
        half_keys.join(shared_half_keys, "half", "left_semi")
        .groupBy("node")
        .agg(
            F.collect_list(F.when(is_left, F.col("half"))).alias("lefts"),
            F.collect_list(F.when(~is_left, F.col("half"))).alias("rights"),
        )
        .where((F.size("lefts") > 0) & (F.size("rights") > 0))
        # Nodes that share only a line or a passage with others have too few shared half keys.
        .where(F.size("lefts") + F.size("rights") >= similarity.least_shared_halves)
    )
    # The pivot is the member with the most shared half keys, as it is closest to the original text.
    centrality = F.size("lefts") + F.size("rights") + F.xxhash64("node") / 2.0**64
    members = (
        keys_by_side.withColumn("centrality", centrality)
        .withColumn("left", F.explode("lefts"))
        .withColumn("right", F.explode("rights"))
        .select("node", "centrality", F.xxhash64("left", "right").alias("bucket"))
    )
    buckets = _find_shared_keys(
        members, "bucket", F.max_by("node", "centrality").alias("other")
    )
    rank_window = Window.partitionBy("node").orderBy(F.desc("tables"), "other")
    return (
        members.join(buckets, "bucket")
        .where(F.col("node") != F.col("other"))
        .groupBy("node", "other")
        .agg(
            F.bool_or(F.col("count") > 2).alias("crowded"), F.count("*").alias("tables")
        )
        .withColumn("likeliest", F.row_number().over(rank_window) == 1)
    )


def _distinct_endpoints(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("node", "other")).alias("node")).distinct()


def _load_shingle_sets(
    texts: DataFrame, nodes: DataFrame, shingle_words: int
) -> DataFrame:
    """Reread the texts of the given nodes and compute their shingles and parity bits."""

    def compute_shingles(column: pa.Array) -> list:
        sets = minhash.shingle_sets(RaggedArray.from_binary(column), shingle_words)
        int64_sets = RaggedArray(sets.values.view(np.int64), sets.offsets)
        return [
            int64_sets.to_list(),
            RaggedArray.from_matrix(minhash.parity_bits(sets)).to_list(),
        ]

    node_lookup = broadcast_if_small(write_and_reread(nodes.select("identity", "node")))
    node_texts = texts.join(node_lookup, "identity").select("node", "text").distinct()
    schema = "shingles array<long>, parity array<long>"
    shingled = annotate(node_texts, schema, lambda: compute_shingles, F.col("text"))
    return write_and_reread(shingled.drop("text"))


def _confirmed(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the (``node``, ``other``) pairs whose exact Jaccard similarity meets the threshold."""

    def compute_overlap(left: pa.Array, right: pa.Array) -> list:
        return [
            minhash.intersection_sizes(
                RaggedArray.from_list(left), RaggedArray.from_list(right)
            )
        ]

    node_shingles = sets.select("node", "shingles")
    with_other_shingles = salted_join(
        pairs, node_shingles.toDF("other", "other_shingles"), "other", "node"
    )
    with_both_shingles = with_other_shingles.join(node_shingles, "node")
    shingle_cols = [F.col("shingles"), F.col("other_shingles")]
    with_overlap = annotate(
        with_both_shingles, "shared long", lambda: compute_overlap, *shingle_cols
    )
    is_match = similarity.reached(
        F.col("shared"), *(F.size(col).cast("long") for col in shingle_cols)
    )
    return with_overlap.where(is_match).select(pairs.columns)


def _with_group(
    df: DataFrame, groups: DataFrame, node_col: str, group_col: str
) -> DataFrame:
    joined = df.join(groups.toDF(node_col, group_col), node_col, "left")
    return joined.withColumn(group_col, F.coalesce(group_col, node_col))


def _find_unresolved_nodes(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Return pivots whose buckets span groups and hold unverified pairs, and their paired nodes."""
    unverified = pairs.where(F.col("crowded") | ~F.col("likeliest"))
    labelled = _with_group(
        _with_group(unverified, groups, "node", "own"), groups, "other", "pivots"
    )
    pivots = labelled.where(F.col("own") != F.col("pivots")).select("other").distinct()
    return _distinct_endpoints(
        unverified.join(write_and_reread(pivots), "other", "left_semi")
    )


def _build_prefix_index(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Index each set's rarest shingles, enough that the prefixes of matching sets must overlap.

    ``room`` is the upper bound on a set's overlap with another if that shingle is the rarest they
    share. Shingles unique to one set count towards its prefix but emit no row, so widely quoted
    passages and loose copies of a common original generate no candidates.
    """
    with_size = sets.withColumn("size", F.size("shingles").cast("long"))
    shingles = with_size.select("node", "size", F.explode("shingles").alias("shingle"))
    by_frequency = (
        shingles.join(_find_shared_keys(shingles, "shingle"), "shingle")
        .groupBy("node", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "shingle")))["shingle"].alias(
                "rarest"
            )
        )
    )
    with_counts = by_frequency.withColumn("shared", F.size("rarest").cast("long"))
    exploded = with_counts.select(
        "node", "size", "shared", F.posexplode("rarest").alias("at", "shingle")
    )
    max_overlap = F.col("shared") - F.col("at")
    return exploded.where(
        similarity.reached(max_overlap, F.col("size"), max_overlap)
    ).select("shingle", "node", "size", max_overlap.alias("room"))


def _find_cross_group_shingles(entries: DataFrame) -> DataFrame:
    """Aggregate statistics for each shingle that appears in the prefixes of multiple groups."""
    overlap_ratio = F.col("room") / F.col("size") + unit_hash("node") / 2**30
    per_group = entries.groupBy("shingle", "group").agg(
        F.count("*").alias("members"),
        F.max_by("node", overlap_ratio).alias("node"),
        F.max(overlap_ratio).alias("slack"),
    )
    return _find_shared_keys(
        per_group,
        "shingle",
        F.max_by("node", "slack").alias("roomiest"),
        F.max_by("group", "members").alias("largest"),
        (F.sum("members") - F.max("members")).alias("outsiders"),
    )


def _find_candidate_pairs(
    entries: DataFrame, is_probe: Column, similarity: SimilarityConfig
) -> DataFrame:
    """Join probe entries to entries of other groups on shingle, pruning by overlap upper bounds.

    The ``room`` bound is checked once per distinct size and room, so entries that fail it are never
    joined.
    """
    join_key = F.struct("shingle", "size", "room").alias("shape")
    probe = F.struct("node", "group", "size", "room", "parity").alias("probe")
    sizes = F.col("size"), F.col("probe.size")
    eligible_probes = (
        write_and_reread(entries.select("shingle", "size", "room").distinct())
        .join(entries.where(is_probe).select("shingle", probe), "shingle")
        .where(similarity.reached(F.least("room", "probe.room"), *sizes))
    )
    hamming_distance = sum(
        F.bit_count(F.col("parity")[word].bitwiseXOR(F.col("probe.parity")[word]))
        for word in range(minhash.PARITY_WORDS)
    )
    return (
        salted_join(
            entries.select("*", join_key),
            eligible_probes.select(join_key, "probe"),
            "shape",
            "node",
        )
        .where(F.col("group") != F.col("probe.group"))
        .where(
            similarity.reached(F.shiftright(sum(sizes) - hamming_distance, 1), *sizes)
        )
        .selectExpr(
            "node", "group", "probe.node AS other", "probe.group AS other_group"
        )
        .distinct()
    )


def _merge_groups(groups: DataFrame, cross_group_edges: DataFrame) -> DataFrame:
    """Merge linked groups by running connected components on the groups rather than their nodes."""
    group_mapping = connected_components(cross_group_edges, "group", "other_group")
    members = _with_group(groups, group_mapping, "group_id", "merged").select(
        "node", "merged"
    )
    return write_and_reread(group_mapping.union(members))


def _resolve_groups(
    sets: DataFrame, groups: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Merge all groups connected by a matching pair of the given shingle sets.

    In any cross-group pair, at least one entry is outside the shingle's largest group, so probing
    with all such entries finds every match. If there are many, a first pass probes only with each
    shingle's entry with the highest relative overlap bound. That entry is closest to the original
    of a large cluster of copies, so it merges the cluster in one step.
    """
    prefixes = write_and_reread(_build_prefix_index(sets, similarity))
    for is_first_pass in (True, False):
        entries = _with_group(prefixes, groups, "node", "group")
        cross_group_shingles = _find_cross_group_shingles(entries)
        use_single_probe = (
            is_first_pass
            and not cross_group_shingles.where(
                F.col("outsiders") > _OUTSIDER_THRESHOLD
            ).isEmpty()
        )
        is_probe = F.expr("node = roomiest" if use_single_probe else "group != largest")
        entries = entries.join(cross_group_shingles, "shingle").join(
            sets.select("node", "parity"), "node"
        )
        pairs = write_and_reread(
            _find_candidate_pairs(write_and_reread(entries), is_probe, similarity)
        )
        if not pairs.isEmpty():
            groups = _merge_groups(groups, _confirmed(pairs, sets, similarity))
        if not use_single_probe:
            break
    return groups


def _group_nodes(
    texts: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    pairs = write_and_reread(_build_pivot_pairs(nodes, similarity))
    paired_nodes = nodes.join(_distinct_endpoints(pairs), "node", "left_semi")
    sets = _load_shingle_sets(texts, paired_nodes, similarity.shingle_words)
    edges = _confirmed(pairs.where("likeliest"), sets, similarity)
    groups = connected_components(edges, "node", "other")

    unresolved = broadcast_if_small(
        write_and_reread(_find_unresolved_nodes(pairs, groups))
    )
    return _resolve_groups(
        sets.join(unresolved, "node", "left_semi"), groups, similarity
    )


def _assign_components(
    docs: DataFrame, text: str, similarity: SimilarityConfig
) -> DataFrame:
    """Return each row's ``identity``, ``n_shingles`` and the minimum identity in its group."""
    texts = docs.select(identity(text).alias("identity"), utf8(text).alias("text"))
    signatures = _compute_signatures(texts, similarity)
    non_empty_docs = signatures.where(F.col("n_shingles") > 0)
    nodes = write_and_reread(
        non_empty_docs.groupBy("digest").agg(
            F.min("row").alias("node"),
            F.min("identity").alias("identity"),
            F.any_value("halves").alias("halves"),
        )
    )
    node_groups = _with_group(
        nodes, _group_nodes(texts, nodes, similarity), "node", "group"
    )
    representatives = node_groups.groupBy("group").agg(F.min("identity").alias("first"))
    labels = salted_join(
        node_groups.select("digest", "group"), representatives, "group", "digest"
    )
    labelled_docs = salted_join(non_empty_docs.drop("halves"), labels, "digest", "row")
    empty_docs = signatures.where(F.col("n_shingles") == 0).withColumn(
        "first", F.col("identity")
    )
    columns = ["identity", "n_shingles", "first"]
    return labelled_docs.select(columns).union(empty_docs.select(columns))


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    ``component_id`` is the minimum id in the row's connected component, and ``kept`` is true if it
    equals the row's own id. A text shorter than a shingle counts as one shingle; a text that is
    null or has no words has no shingles and matches nothing. Rows with duplicate ids are each
    grouped by their own text. Null ids sort first.
    """
    return _assign_components(docs, text, similarity).select(
        "identity.doc_id",
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        F.col("identity.doc_id").eqNullSafe(F.col("first.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    text: str = "text",
) -> DataFrame:
    """Keep the row with the minimum ``doc_id`` in each near-duplicate group, with all columns.

    Among rows with the same id and text, an arbitrary one is kept. Texts with no words are not
    treated as duplicates of other documents.
    """
    components = _assign_components(docs, text, similarity)
    keep_flags = components.groupBy("identity").agg(
        F.count("*").alias("rows"),
        F.bool_and(F.col("identity") == F.col("first")).alias("kept"),
    )
    # Most documents are unaffected, so join against only the duplicates to keep that side small.
    key = temp_column_name()
    duplicates = keep_flags.where(~F.col("kept") | (F.col("rows") > 1))
    duplicates = write_and_reread(
        duplicates.select(F.col("identity").alias(key), "kept")
    )
    keyed_docs = docs.withColumn(key, identity(text))
    unique_docs = keyed_docs.join(
        broadcast_if_small(duplicates.select(key)), key, "left_anti"
    )
    repeated_keys = duplicates.where("kept").select(key)
    if repeated_keys.isEmpty():
        return unique_docs.drop(key)
    repeated_docs = keyed_docs.join(broadcast_if_small(repeated_keys), key, "left_semi")
    return unique_docs.union(repeated_docs.dropDuplicates([key])).drop(key)
