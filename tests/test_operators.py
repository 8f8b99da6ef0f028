"""Compare the generic operators with plain Python, on input with a skewed key and a null key."""

import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from coverbook.operators import (
    clipping,
    components,
    joins,
    latest,
    ranking,
    reuse,
    timeline,
)
from coverbook.session import get_shared_folder
from tests.support import assert_rows, get_query_plan


@pytest.fixture(scope="module")
def records():
    rng = random.Random(0)
    keys = rng.choices(["hot", "warm", None], [6, 3, 1], k=900) + ["single"]
    return [(key, row_id, rng.randint(0, 20)) for row_id, key in enumerate(keys)]


@pytest.fixture(scope="module")
def table(spark, records):
    return spark.createDataFrame(records, "key string, id int, value int")


@pytest.fixture(scope="module")
def groups(records):
    values_by_key = defaultdict(list)
    for key, _, value in records:
        values_by_key[key].append(value)
    return values_by_key


def test_running_totals_span_partitions(table, records, groups):
    expected = []
    for key, values in groups.items():
        ordered = sorted(
            (r for r in records if r[0] == key), key=lambda r: (-r[2], r[1])
        )
        sums = accumulate(value for *_, value in ordered)
        expected += [
            (*record, sum(values), running_sum)
            for record, running_sum in zip(ordered, sums)
        ]
    order_by = [F.desc("value"), F.asc("id")]
    assert_rows(
        ranking.with_running_totals(table, ["key"], order_by, sum=F.col("value")),
        expected,
    )


def test_percentiles_of_ranked_rows_are_exact(table, groups):
    ranked = ranking.with_running_totals(
        table, ["key"], [F.asc("value"), F.asc("id")], n=F.lit(1)
    )
    fractions = (0, 0.25, 0.333, 1)
    percentile_cols = [
        ranking.percentile_of_ranked("value", "running_n", "total_n", f)
        for f in fractions
    ]
    result = ranked.groupBy("key").agg(
        *(column.cast("double") for column in percentile_cols)
    )
    assert_rows(
        result,
        [(key, *np.quantile(values, fractions)) for key, values in groups.items()],
    )


def test_binned_quantiles(table, groups):
    medians = ranking.compute_binned_quantiles(table, ["key"], "value", 0.5, median=0.5)
    expected = [(key, float(sorted(v)[(len(v) - 1) // 2])) for key, v in groups.items()]
    assert_rows(medians, expected)


def test_group_aggregates_are_added_to_every_row(table, records, groups):
    summed = joins.with_group_aggregates(
        table, ["key"], ["id"], F.sum, total=F.col("value")
    )
    assert_rows(summed, [(*record, sum(groups[record[0]])) for record in records])


def test_broadcast_depends_on_measured_size(spark, table):
    assert joins.can_broadcast(table) and not joins.can_broadcast(
        spark.range(2_000_000)
    )
    wide_rows_df = spark.range(40).select(F.repeat(F.lit("x"), 2**20).alias("text"))
    assert joins.broadcast_if_small(wide_rows_df) is wide_rows_df


def test_upsert_prefers_later_sources_then_later_rows(spark):
    existing = [("a", 9, 1), ("b", 1, 2), ("b", 2, 3), (None, 1, 4)]
    existing = spark.createDataFrame(existing, "key string, position int, value int")
    updates = [("x", 5, 0, "a"), ("y", 6, 0, None)]
    updates = spark.createDataFrame(
        updates, "remark string, value int, position int, key string"
    )
    merged = latest.upsert_by_priority([existing, updates], ["key"], "position").drop(
        "position"
    )
    assert_rows(merged, [("a", 5, "x"), ("b", 3, None), (None, 6, "y")])


def test_as_of_join_includes_current_period_and_excludes_future_periods(spark):
    left_df = spark.createDataFrame(
        [("a", 1), ("a", 2), ("a", 4), ("b", 4)], "key string, at int"
    )
    colours = spark.createDataFrame(
        [("a", 2, "red"), ("a", 5, "blue")], ["key", "at", "colour"]
    )
    sizes = spark.createDataFrame(
        [("a", 0, 10), ("a", 3, 30), ("c", 0, 1)], ["key", "at", "size"]
    )
    assert_rows(
        timeline.as_of_join(left_df, colours, sizes, key="key", period="at"),
        [
            ("a", 1, None, 10),
            ("a", 2, "red", 10),
            ("a", 4, "red", 30),
            ("b", 4, None, None),
        ],
    )


def test_connected_components_handle_long_chains_and_common_attributes(spark):
    chain = random.Random(0).sample(range(100, 400), 300)
    edges = [
        (node, f"link {index + offset}")
        for index, node in enumerate(chain)
        for offset in (0, 1)
    ]
    edges += [(node, "common") for node in range(1000, 3000)] + [
        (1, None),
        (2, None),
        (2, "own"),
    ]
    result = components.group_by_shared_traits(
        spark.createDataFrame(edges, "n int, t string"), "n", "t"
    )
    expected = [(node, 100) for node in chain] + [
        (node, 1000) for node in range(1000, 3000)
    ]
    assert_rows(result, [*expected, (1, 1), (2, 2)])


def test_sigma_clipping_iterates_and_keeps_boundary_values(spark):
    values_by_key = {
        "nested": [1.0, 3.0] * 10 + [1e2, 1e4, 1e6],
        "on the limit": [0.1] * 9 + [0.7],
        None: [0.1] * 30,
    }
    records = [(key, value) for key, group in values_by_key.items() for value in group]
    means = clipping.compute_sigma_clipped_means(
        spark.createDataFrame(records, "k string, v double"), ["k"], "v"
    )
    assert_rows(
        means,
        [
            ("nested", 20, 3, 3, 2.0),
            ("on the limit", 10, 0, 0, 0.16),
            (None, 30, 0, 0, 0.1),
        ],
    )


def test_expensive_expression_is_not_inlined_into_filters(spark):
    hashed = reuse.with_columns_once(
        spark.range(9), digest=F.md5(F.col("id").cast("string"))
    )
    assert (
        get_query_plan(hashed.where("digest > '4' and digest < 'c'")).count("md5(") == 1
    )


def test_iteration_state_is_materialized_in_shared_folder(spark, table, records):
    materialized = reuse.write_and_reread(table)
    assert all(
        get_shared_folder(spark).removeprefix("file:") in path
        for path in materialized.inputFiles()
    )
    assert_rows(materialized, records)
