"""Validate model fits against NumPy references and predictions against holdout data."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from coverbook.errors import NotConvergedError
from coverbook.jobs import members, modelling
from coverbook.models import classifiers, forecasts, loss_factors
from coverbook.plans.ledger import filings
from coverbook.sinks.workspace import Workspace
from coverbook.sources.tables import read_table, read_tables
from tests.odd_data import QUARTERS
from tests.support import (
    SAMPLE_MONTH,
    assert_rows,
    ledger_row,
    member_rows,
    rows,
    select,
    write_tables,
)

HOLDOUT_PATTERN = r"(?U)[05]\s*$"


def group_by_key(records, key_length):
    groups = defaultdict(list)
    for record in records:
        groups[record[:key_length]].append(record[key_length:])
    return groups


def read_first_row(spark, out_dir, table_name):
    return Workspace(spark, out_dir).table(table_name).read().first()


def assert_margins_match(fitted_df):
    fitted_pdf = fitted_df.toPandas().astype({"revenue": float, "claims": float})
    for margin in ("reg_ans", "data_trimestre"):
        sums = fitted_pdf.groupby(margin)[["claims", "expected_claims"]].sum()
        np.testing.assert_allclose(sums.expected_claims, sums.claims, rtol=1e-9)
    design_matrix = np.hstack(
        [fitted_pdf[name].str.get_dummies() for name in ("reg_ans", "data_trimestre")]
    )
    log_rates = np.log(fitted_pdf.expected_claims / fitted_pdf.revenue)
    projected_log_rates = design_matrix @ np.linalg.lstsq(design_matrix, log_rates)[0]
    np.testing.assert_allclose(projected_log_rates, log_rates, atol=1e-9)


def test_loss_factors_reproduce_both_margins(spark, any_dir):
    fitted_df = modelling.loss_ratio_factors(spark, any_dir)
    query = "SELECT * EXCLUDE quarter FROM filings WHERE revenue > 0 AND claims > 0"
    assert_rows(fitted_df.drop("expected_claims"), select(any_dir, query))
    assert_margins_match(fitted_df)


def test_loss_factors_converge_when_only_small_insurers_link_quarters(spark, data_dir):
    rng, ledger = random.Random(0), []
    for insurer in (0, 1, 2, 3, 4, 8):
        size = 10 if insurer % 2 else 100_000
        for quarter in QUARTERS[insurer : insurer + 2]:
            ledger.append(ledger_row(str(insurer), "311", 100 * size, quarter))
            ledger.append(
                ledger_row(str(insurer), "411", rng.randint(40, 120) * size, quarter)
            )
    write_tables(data_dir, ledger_raw=ledger)
    filings_df = filings(read_table(spark, data_dir, "ledger_raw"))
    assert_margins_match(loss_factors.fit_loss_factors(filings_df))
    with pytest.raises(NotConvergedError):
        loss_factors.fit_loss_factors(filings_df, max_passes=2)


def test_premium_benchmark_matches_numpy_sigma_clipping(spark, any_dir):
    query = """
        SELECT data_trimestre, modalidade, revenue / total_vidas
        FROM filings JOIN sizes USING (reg_ans) LEFT JOIN directory USING (reg_ans)
        WHERE revenue > 0"""
    expected = []
    for key, values in group_by_key(select(any_dir, query), 2).items():
        inliers, iterations = np.ravel(values), 0
        while not (
            is_inlier := abs(inliers - inliers.mean()) <= 3 * inliers.std()
        ).all():
            inliers = inliers[is_inlier]
            iterations = iterations + 1
        expected.append(
            (*key, len(inliers), len(values) - len(inliers), iterations, inliers.mean())
        )
    assert_rows(modelling.clipped_premium_benchmark(spark, any_dir), expected)


def test_age_costs_match_weighted_least_squares(spark, any_dir):
    query = """
        SELECT data_trimestre, claims::DOUBLE, count(*) FILTER (months_alive // 12 <= 18),
            count(*) FILTER (months_alive // 12 BETWEEN 19 AND 58),
            count(*) FILTER (months_alive // 12 >= 59)
        FROM filings JOIN members USING (reg_ans)
        WHERE claims > 0 AND months_alive BETWEEN 0 AND 110 * 12 + 11
        GROUP BY data_trimestre, reg_ans, claims"""
    expected = []
    for key, insurers in group_by_key(select(any_dir, query), 1).items():
        claims, lives_by_age = np.hsplit(np.array(insurers), [1])
        sqrt_lives = np.sqrt(lives_by_age.sum(axis=1, keepdims=True))
        costs = np.linalg.lstsq(lives_by_age / sqrt_lives, claims / sqrt_lives)[
            0
        ].ravel()
        expected.append(
            (*key, len(insurers), *(costs if len(insurers) >= 10 else [None] * 3))
        )
    assert_rows(modelling.age_cost_curve(spark, any_dir, month=SAMPLE_MONTH), expected)


def test_age_costs_are_null_when_age_bands_are_collinear(spark, data_dir):
    insurers = range(1, 13)
    enrolment = [
        member
        for insurer in insurers
        for lives, birth_month in [(1, "2020-01"), (3, "1990-01"), (7, "1950-01")]
        for member in member_rows(
            str(insurer), lives * insurer, dt_nascimento=birth_month
        )
    ]
    ledger = [ledger_row(str(insurer), "411", 100 + insurer) for insurer in insurers]
    write_tables(data_dir, enrolment_raw=enrolment, ledger_raw=ledger)
    curve = modelling.age_cost_curve(spark, data_dir, month=SAMPLE_MONTH)
    assert rows(curve) == [("2026-01-01", 12, None, None, None)]


def test_insurer_groups(spark, any_dir):
    query = "SELECT reg_ans, cnpj, endereco_eletronico FROM registry WHERE reg_ans IS NOT NULL"
    lives = dict(select(any_dir, "SELECT reg_ans, total_vidas FROM sizes"))
    components = []
    for insurer, tax_id, email in select(any_dir, query):
        tax_id_root = (tax_id or "").strip()[:8]
        email = (email or "").strip().lower()
        match_keys = len(tax_id_root) == 8 and ("owner", tax_id_root), email and (
            "mailbox",
            email,
        )
        nodes = {("key", insurer), *filter(None, match_keys)}
        merged = nodes.union(
            *(component for component in components if component & nodes)
        )
        components = [
            merged,
            *(component for component in components if not component & nodes),
        ]
    expected = []
    for keys in (
        [value for kind, value in component if kind == "key"]
        for component in components
    ):
        total = sum(lives.get(key, 0) for key in keys)
        band = "Pequeno" if total < 20_000 else "Médio" if total < 100_000 else "Grande"
        expected += [(key, min(keys), len(keys), total, band) for key in keys]
    assert_rows(members.insurer_groups(spark, any_dir), expected)


def test_claims_forecast_beats_naive_baseline(spark, sample_dir, out_dir):
    backtest = modelling.claims_forecast(spark, sample_dir, out_dir).toPandas()
    previous, actual, predicted = backtest.iloc[:, 2:].astype(float).to_numpy().T
    model_error, naive_error = (
        np.median(abs(forecast - actual) / actual) for forecast in (predicted, previous)
    )
    assert model_error <= 0.8 * naive_error
    errors = read_first_row(spark, out_dir, "claims_forecast_errors")
    assert tuple(errors) == pytest.approx((len(backtest), model_error, naive_error))


def test_claims_forecast_has_no_target_leakage(spark, odd_dir):
    filings_df = filings(read_table(spark, odd_dir, "ledger_raw"))
    factor = F.when(F.col("data_trimestre") == QUARTERS[-1], 7).otherwise(1)
    backtest = forecasts.backtest_claims(filings_df)
    altered = forecasts.backtest_claims(
        filings_df.withColumn("claims", F.col("claims") * factor)
    )
    assert_rows(altered.drop("actual_claims"), backtest.drop("actual_claims").collect())
    query = """
        SELECT reg_ans, f.data_trimestre, p.claims, f.claims
        FROM filings f JOIN filings p USING (reg_ans)
        WHERE f.quarter = (SELECT max(quarter) FROM filings)
            AND p.quarter = f.quarter - INTERVAL 3 MONTH AND f.claims > 0 AND p.claims > 0"""
    assert_rows(backtest.drop("predicted_claims"), select(odd_dir, query))
    predictions = [row.predicted_claims for row in backtest.collect()]
    assert predictions and all(0 <= value < float("inf") for value in predictions)


def test_segment_classifier_meets_holdout_accuracy_threshold(
    spark, sample_dir, out_dir
):
    classified = modelling.segment_classifier(spark, sample_dir, out_dir).collect()
    is_correct = [
        row.visao == row.predicted_visao
        for row in classified
        if row.held_out and row.visao
    ]
    assert len(is_correct) >= 25 and np.mean(is_correct) >= 0.85
    accuracy = read_first_row(spark, out_dir, "segment_accuracy")
    assert tuple(accuracy) == pytest.approx((len(is_correct), np.mean(is_correct)))


def test_holdout_labels_do_not_leak_into_segment_model(spark, odd_dir):
    ledger, registry = read_tables(spark, odd_dir, "ledger_raw", "registry_raw")
    label_override = F.when(
        F.col("registro_operadora").rlike(HOLDOUT_PATTERN), "Odontologia de Grupo"
    )
    relabelled = registry.withColumn(
        "modalidade", label_override.otherwise(F.col("modalidade"))
    )
    original = classifiers.classify_segments(ledger, registry)
    altered = classifiers.classify_segments(ledger, relabelled)
    assert_rows(altered.drop("visao"), original.drop("visao").collect())
    query = """
        SELECT DISTINCT reg_ans, visao, reg_ans[-1] IN ('0', '5')
        FROM lines LEFT JOIN directory USING (reg_ans) LEFT JOIN segments USING (modalidade)
        WHERE NOT is_correction AND reg_ans IS NOT NULL"""
    assert_rows(original.select("reg_ans", "visao", "held_out"), select(odd_dir, query))


def test_exit_risk_meets_holdout_auc_threshold(spark, large_sample_dir, out_dir):
    scored = modelling.insurer_exit_risk(spark, large_sample_dir, out_dir)
    holdout = scored.where("held_out").toPandas()
    risks = holdout.exit_risk.to_numpy()
    exited_risks = risks[holdout.exited]
    active_risks = risks[~holdout.exited]
    auc = (np.sign(exited_risks[:, None] - active_risks).mean() + 1) / 2
    assert min(len(exited_risks), len(active_risks)) >= 30 and auc >= 0.6
    assert read_first_row(spark, out_dir, "exit_risk_quality").auc == pytest.approx(auc)


def test_future_holdout_rows_do_not_leak_into_exit_risk(spark, any_dir):
    ledger = read_table(spark, any_dir, "ledger_raw")
    is_future_holdout = F.col("reg_ans").rlike(HOLDOUT_PATTERN) & (
        F.col("data_trimestre") > "2023-10-01"
    )
    original = classifiers.score_exit_risk(ledger, "2023-10-01")
    altered = classifiers.score_exit_risk(
        ledger.where(~is_future_holdout.eqNullSafe(True)), "2023-10-01"
    )
    assert_rows(altered.drop("exited"), original.drop("exited").collect())
    query = """
        SELECT reg_ans, max(quarter) < max(max(quarter)) OVER (), reg_ans[-1] IN ('0', '5')
        FROM lines WHERE NOT is_correction AND reg_ans IS NOT NULL GROUP BY reg_ans
        QUALIFY bool_or(quarter = '2023-10-01')"""
    assert_rows(original.drop("exit_risk"), select(any_dir, query))


@pytest.mark.parametrize("folder", ["sample_dir", "large_sample_dir"])
def test_peer_groups_have_low_within_cluster_variance(spark, request, folder):
    peers = modelling.insurer_peer_clusters(
        spark, request.getfixturevalue(folder)
    ).toPandas()
    lives, revenue, claims = (
        peers[["lives", "revenue", "claims"]].astype(float).to_numpy().T
    )
    points = np.log([lives, revenue / lives, claims / revenue]).T
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(peers.peer_group) == set(range(5))
    centroids = np.array(
        [points[peers.peer_group == group].mean(axis=0) for group in range(5)]
    )
    nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == peers.peer_group).mean() >= 0.95
    assert ((points - centroids[peers.peer_group]) ** 2).sum() <= 0.45 * (
        points**2
    ).sum()


def test_peer_clustering_handles_fewer_distinct_points_than_clusters(spark, data_dir):
    ledger = [
        ledger_row(key, account, 10)
        for key in ("1", "2", "3")
        for account in ("311", "411")
    ]
    enrolment = member_rows("1", 2) + member_rows(" 2", 2) + member_rows(None, 1)
    write_tables(data_dir, ledger_raw=ledger, enrolment_raw=enrolment)
    peers = modelling.insurer_peer_clusters(spark, data_dir)
    assert rows(peers) == [("1", 2, 10, 10, 0), ("2", 2, 10, 10, 0)]


def test_injected_anomalies_rank_first_and_market_wide_shift_is_not_flagged(
    spark, data_dir
):
    rng = random.Random(0)
    anomalies = {("7", QUARTERS[2], "46"): 10, ("19", QUARTERS[5], "411"): -1}
    ledger = []
    for insurer in range(1, 31):
        for quarter in QUARTERS:
            market_factor = 3 if quarter == QUARTERS[8] else 1
            for account, base_amount in [
                ("311", 1000),
                ("411", 700 * market_factor),
                ("46", 100),
            ]:
                anomaly_factor = anomalies.get((str(insurer), quarter, account), 1)
                amount = round(
                    base_amount * insurer * rng.uniform(0.95, 1.05) * anomaly_factor
                )
                ledger.append(ledger_row(str(insurer), account, amount, quarter))
    write_tables(data_dir, ledger_raw=ledger, registry_raw=[], monthly_lives=[])
    scores = (
        modelling.filing_anomaly_scores(spark, data_dir)
        .where("anomaly_score > 3")
        .collect()
    )
    assert {(s.reg_ans, s.data_trimestre, s.odd_account, s.place) for s in scores} == {
        (*key, 1) for key in anomalies
    }
    assert sorted(s.expected_movement for s in scores) == pytest.approx(
        [700, 13_300], rel=0.1
    )


def test_peer_relative_outliers_rank_in_top_decile(spark, data_dir):
    rng, last_quarter = random.Random(0), QUARTERS[3]
    amounts_by_filing = {
        (str(insurer), quarter): {
            account: round(base_amount * insurer * rng.uniform(0.9, 1.1))
            for account, base_amount in [("311", 1000), ("411", 700), ("46", 100)]
        }
        for insurer in range(1, 61)
        for quarter in QUARTERS[:4]
    }
    amounts_by_filing["first filing", last_quarter] = {"311": 10, "411": 10**9}
    amounts_by_filing["5", last_quarter]["412"] = 10**12
    for quarter in QUARTERS[:4]:
        amounts_by_filing["6", quarter]["411"] *= 1000
    del amounts_by_filing["7", last_quarter]["311"]
    ledger = [
        ledger_row(insurer, account, amount, quarter)
        for (insurer, quarter), accounts in amounts_by_filing.items()
        for account, amount in accounts.items()
    ]
    write_tables(data_dir, ledger_raw=ledger, registry_raw=[], monthly_lives=[])
    scores = modelling.filing_anomaly_scores(spark, data_dir)
    top_anomalies = scores.where(
        (F.col("data_trimestre") == last_quarter) & (F.col("place") <= 4)
    )
    assert dict(top_anomalies.select("reg_ans", "odd_account").collect()) == {
        "first filing": "411",
        "5": "412",
        "6": "411",
        "7": "311",
    }


def test_auc_is_exact_for_many_distinct_scores(spark):
    rng = np.random.default_rng(0)
    risks = rng.random(10_000)
    exited = rng.random(10_000) < risks
    scored = spark.createDataFrame(
        [(*row, True) for row in zip(risks.tolist(), exited.tolist())],
        "exit_risk double, exited boolean, held_out boolean",
    )
    auc = classifiers.compute_exit_auc(scored).first().auc
    assert auc == pytest.approx(
        (risks[exited, None] > risks[~exited]).mean(), abs=1e-12
    )


def test_every_filing_gets_one_finite_anomaly_score(spark, odd_dir):
    scores = modelling.filing_anomaly_scores(spark, odd_dir)
    assert all(0 <= row.anomaly_score < float("inf") for row in scores.collect())
    query = """
        SELECT data_trimestre, reg_ans, count(DISTINCT cd_conta_contabil)
        FROM usable WHERE cd_conta_contabil IS NOT NULL GROUP BY ALL"""
    assert_rows(
        scores.select("data_trimestre", "reg_ans", "accounts"), select(odd_dir, query)
    )


def test_anomaly_scoring_handles_large_negative_movements(spark, data_dir):
    ledger = [ledger_row("1", "411", -(10**14), quarter) for quarter in QUARTERS[:2]]
    write_tables(data_dir, ledger_raw=ledger, registry_raw=[], monthly_lives=[])
    scores = modelling.filing_anomaly_scores(spark, data_dir)
    assert_rows(scores.select("anomaly_score", "expected_movement"), [(0.0, -1e14)] * 2)
