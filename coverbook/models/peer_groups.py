"""Peer groups of insurers by size, price and loss ratio."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverbook.concurrency import run_concurrently
from coverbook.functions.amounts import share_of
from coverbook.operators.reuse import materialize
from coverbook.plans.ledger import sum_revenue_and_claims, get_valid_movements
from coverbook.rules import QUARTERLY_ACCOUNTS


def cluster_insurers(
    ledger_raw: DataFrame, lives: DataFrame, num_clusters: int = 5, num_runs: int = 3
) -> DataFrame:
    """Assign each insurer with lives, revenue and claims to a ``peer_group`` by k-means.

    Features are log-transformed and standardised so that none dominates. K-means can converge to
    a poor local optimum, so the lowest-cost model from ``num_runs`` seeded runs is used.
    """
    totals = get_valid_movements(ledger_raw, QUARTERLY_ACCOUNTS.codes).groupBy(
        "reg_ans"
    )
    totals = totals.agg(*sum_revenue_and_claims()).where(
        (F.col("revenue") > 0) & (F.col("claims") > 0)
    )
    insurers = materialize(lives.join(totals, "reg_ans"))

    measures = (
        F.col("lives"),
        share_of("revenue", "lives"),
        share_of("claims", "revenue"),
    )
    features = [F.log(measure) for measure in measures]
    feature_stats = insurers.agg(
        *(F.array(F.avg(x), F.stddev_pop(x)) for x in features)
    ).first()
    if not any(stddev for _, stddev in feature_stats):
        return insurers.withColumn("peer_group", F.lit(0))
    scaled = [
        (x - mean) / (stddev or 1) for x, (mean, stddev) in zip(features, feature_stats)
    ]
    features_df = insurers.withColumn("features", array_to_vector(F.array(*scaled)))

    estimators = [
        KMeans(k=num_clusters, seed=seed, predictionCol="peer_group")
        for seed in range(num_runs)
    ]
    models = run_concurrently(
        features_df.sparkSession,
        *(partial(kmeans.fit, features_df) for kmeans in estimators),
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )
