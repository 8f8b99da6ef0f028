"""Anomaly scoring for filings, based on how far their accounts deviate from expected values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverbook.functions.amounts import MONEY, money_sum
from coverbook.functions.labels import segment
from coverbook.functions.periods import quarter_number, quarter_of_month
from coverbook.operators.joins import broadcast_if_small
from coverbook.operators.ranking import compute_binned_quantiles, with_running_totals
from coverbook.operators.reuse import materialize
from coverbook.plans.ledger import BALANCE_KEY, get_account_movements
from coverbook.plans.registry import build_insurer_directory
from coverbook.rules import OTHER_SEGMENT

_SEGMENT_KEY = ["visao", "data_trimestre"]
_PEER_KEY = [*_SEGMENT_KEY, "cd_conta_contabil"]
_FILING_KEY = ["reg_ans", *_SEGMENT_KEY]

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
# Minimum relative spread assumed for each view of an account: deviation from the insurer's own
# history, amount per covered life, and proportion of the whole filing.
_MIN_SPREAD_BY_VIEW = {"own_past": 0.05, "per_life": 0.25, "proportion": 0.25}
_CENTS_PER_UNIT = 100


def _signed_log(amount: Column) -> Column:
    """Apply a sign-preserving log transform that is defined at zero."""
    return F.signum(amount) * F.log1p(F.abs(amount) * _CENTS_PER_UNIT)


def _inverse_signed_log(level: Column) -> Column:
    return F.signum(level) * F.expm1(F.abs(level)) / _CENTS_PER_UNIT


def _build_insurer_context(
    registry_raw: DataFrame, monthly_counts: DataFrame
) -> DataFrame:
    """Return one row per insurer with its modality and its quarterly and overall median lives."""
    lives = (
        monthly_counts.where(F.col("lives") > 0)
        .groupBy("reg_ans", quarter_of_month("month").alias("quarter"))
        .agg(F.median("lives").alias("lives"))
        .groupBy("reg_ans")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("quarter", "lives"))).alias(
                "lives_in"
            ),
            F.median("lives").alias("usual_lives"),
        )
    )
    return lives.join(build_insurer_directory(registry_raw), "reg_ans", "full")


def _compute_account_levels(ledger_raw: DataFrame, context: DataFrame) -> DataFrame:
    """Compute each account's ``level`` (signed log per life) and the views that need no peer data."""
    accounts = get_account_movements(ledger_raw).groupBy(*BALANCE_KEY)
    accounts = accounts.agg(money_sum("saldo_trimestre").alias("movement"))
    quarter_lives = F.try_element_at("lives_in", quarter_number("data_trimestre"))
    lives = F.coalesce(quarter_lives, "usual_lives").alias("lives")
    # Use an observed value: interpolating between opposite signs would give a median near zero.
    median_level = F.percentile_approx("level", 0.5).over(
        Window.partitionBy(*BALANCE_KEY[1:])
    )
    return (
        accounts.join(context, "reg_ans", "left")
        .select(
            *accounts.columns,
            lives,
            segment("modalidade", OTHER_SEGMENT).alias("visao"),
        )
        .withColumn(
            "level", _signed_log(F.col("movement") / F.coalesce("lives", F.lit(1.0)))
        )
        .withColumn("own_past", F.col("level") - median_level)
        .withColumn("per_life", F.when(F.col("lives").isNotNull(), F.col("level")))
    )


def _with_proportion(accounts: DataFrame) -> DataFrame:
    """Add each account's deviation from its peer median, minus the filing's median deviation."""
    medians = materialize(
        compute_binned_quantiles(accounts, _PEER_KEY, "level", 0.01, median=0.5)
    )
    deviation = F.col("level") - F.col("median")
    filing_scale = F.percentile_approx(deviation, 0.5).over(
        Window.partitionBy(*_FILING_KEY)
    )
    joined = accounts.join(broadcast_if_small(medians), _PEER_KEY)
    return joined.withColumns(
        {"proportion": deviation - filing_scale, "size": filing_scale}
    ).drop("median")


def _compute_peer_stats(accounts: DataFrame) -> DataFrame:
    """Compute each account's quartiles per view and the ``share`` of peers that file it."""
    views = accounts.unpivot(
        _PEER_KEY, ["level", *_MIN_SPREAD_BY_VIEW], "view", "value"
    ).dropna(subset="value")
    quartiles = compute_binned_quantiles(
        views, [*_PEER_KEY, "view"], "value", 0.01, low=0.25, mid=0.5, high=0.75
    )
    quartile_struct = F.struct("low", "mid", "high")
    by_view = quartiles.groupBy(_PEER_KEY).agg(
        *(
            F.max(F.when(F.col("view") == view, quartile_struct)).alias(f"usual_{view}")
            for view in ("level", *_MIN_SPREAD_BY_VIEW)
        )
    )
    filing_counts = accounts.groupBy(_SEGMENT_KEY).agg(
        F.count_distinct("reg_ans").alias("filings")
    )
    filer_counts = accounts.groupBy(_PEER_KEY).count().join(filing_counts, _SEGMENT_KEY)
    shares = filer_counts.select(
        *_PEER_KEY, (F.col("count") / F.col("filings")).alias("share")
    )
    return by_view.join(shares, _PEER_KEY)


def _probability_to_z_score(probability: Column) -> Column:
    """Return the z-score of observing a Bernoulli event with the given probability."""
    return F.sqrt((1 - probability) / probability)


def _build_finding(
    z_score: Column, account: Column, movement: Column, expected_level: Column
) -> Column:
    return F.struct(
        z_score.alias("oddness"),
        account.alias("odd_account"),
        movement.cast(MONEY).alias("filed_movement"),
        (_inverse_signed_log(expected_level) * F.coalesce("lives", F.lit(1.0))).alias(
            "expected_movement"
        ),
    )


def _score_filed_account() -> Column:
    """Score a filed account by its most anomalous view or its rarity among peers, if higher."""
    account = F.col("cd_conta_contabil")
    movement = F.col("movement")
    findings = []
    for view, min_spread in _MIN_SPREAD_BY_VIEW.items():
        quartiles = F.col(f"usual_{view}")
        spread = F.greatest(
            (quartiles["high"] - quartiles["low"]) / _NORMAL_IQR, F.lit(min_spread)
        )
        deviation = F.col(view) - quartiles["mid"]
        findings.append(
            _build_finding(
                F.abs(deviation) / spread, account, movement, F.col("level") - deviation
            )
        )
    rarity_finding = _build_finding(
        _probability_to_z_score(F.col("share")), account, movement, F.lit(0.0)
    )
    return F.greatest(*findings, F.when(F.col("share") < 0.5, rarity_finding))


def _score_missing_accounts() -> Column:
    """Return a finding for each account that most peers file but this filing omits."""
    filed_accounts = F.col("findings.odd_account")
    missing = F.filter(
        "usual_accounts",
        lambda expected: ~F.array_contains(filed_accounts, expected["account"]),
    )
    return F.transform(
        missing,
        lambda expected: _build_finding(
            _probability_to_z_score(1 - expected["share"]),
            expected["account"],
            F.lit(None),
            expected["mid"] + F.col("size"),
        ),
    )


def score_filings(
    ledger_raw: DataFrame, registry_raw: DataFrame, monthly_counts: DataFrame
) -> DataFrame:
    """Rank each quarter's filings by descending anomaly score, with their most anomalous account.

    Each account is compared with the same account in other filings of that segment and quarter on
    three views: deviation from the insurer's own median, amount per life, and proportion to the
    rest of the filing. Its score is the largest absolute robust z-score. Filing an account that few
    peers have, or omitting one that most have, is also scored; an omitted account has a null
    ``filed_movement``. ``anomaly_score`` is the root mean square of the account scores.
    """
    context = _build_insurer_context(registry_raw, monthly_counts)
    accounts = materialize(
        _with_proportion(materialize(_compute_account_levels(ledger_raw, context)))
    )
    peer_stats = materialize(_compute_peer_stats(accounts))
    # The collected list is bounded by twice the average number of accounts per filing.
    account_stats = F.struct(
        F.col("cd_conta_contabil").alias("account"), "share", "usual_level.mid"
    )
    expected_accounts = peer_stats.groupBy(_SEGMENT_KEY).agg(
        F.collect_list(F.when(F.col("share") > 0.5, account_stats)).alias(
            "usual_accounts"
        )
    )
    filings = (
        accounts.join(broadcast_if_small(peer_stats), _PEER_KEY)
        .groupBy(*_FILING_KEY, "lives", "size")
        .agg(
            F.count("*").alias("accounts"),
            F.collect_list(_score_filed_account()).alias("findings"),
        )
        .join(broadcast_if_small(expected_accounts), _SEGMENT_KEY)
        .withColumn(
            "findings",
            F.sort_array(F.concat("findings", _score_missing_accounts()), asc=False),
        )
    )
    sum_of_squares = F.aggregate(
        "findings.oddness", F.lit(0.0), lambda acc, x: acc + x * x
    )
    scores = filings.select(
        *_FILING_KEY,
        "accounts",
        F.sqrt(sum_of_squares / F.size("findings")).alias("anomaly_score"),
        F.col("findings")[0].dropFields("oddness").alias("oddest"),
    )
    rank_order = [F.desc("anomaly_score"), F.asc("reg_ans")]
    return with_running_totals(
        scores, ["data_trimestre"], rank_order, count=F.lit(1)
    ).select(
        "data_trimestre",
        F.col("running_count").alias("place"),
        "reg_ans",
        "visao",
        "accounts",
        "anomaly_score",
        "oddest.*",
    )
