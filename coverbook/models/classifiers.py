"""Logistic regression models that predict an insurer's segment and whether it will stop filing.

Insurers whose key ends in 0 or 5 are held out of training, so models are evaluated on unseen
insurers and the train/test split is deterministic. All insurers are scored.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverbook import rules
from coverbook.functions.amounts import (
    account_sum,
    null_to_zero,
    parse_amount,
    share_of,
)
from coverbook.functions.labels import segment
from coverbook.functions.periods import quarter_argument
from coverbook.operators.reuse import materialize
from coverbook.plans.ledger import filings, with_clean_keys
from coverbook.plans.ledger_checks import list_filed_quarters
from coverbook.plans.registry import with_modality


def _clamp(value: Column, low: float, high: float) -> Column:
    return F.greatest(F.least(null_to_zero(value), F.lit(high)), F.lit(low))


def _with_probability(
    insurers: DataFrame, features: Mapping[str, Column], label: Column
) -> DataFrame:
    """Add ``held_out`` and the predicted ``probability`` of ``label``. Unknown labels are null."""
    examples = materialize(
        insurers.withColumns(
            {
                "features": array_to_vector(
                    F.array(*features.values()).cast("array<double>")
                ),
                "label": label.cast("double"),
                "held_out": F.substring("reg_ans", -1, 1).isin("0", "5"),
            }
        )
    )
    training = examples.where(~F.col("held_out") & F.col("label").isNotNull())
    base_rate = training.agg(F.avg("label")).first()[0] or 0.0
    if base_rate in (0.0, 1.0):
        return examples.withColumn("probability", F.lit(base_rate))
    estimator = LogisticRegression(regParam=0.01, tol=1e-4, probabilityCol="classes")
    scored = estimator.fit(training).transform(examples)
    return scored.withColumn("probability", vector_to_array("classes")[1])


def classify_segments(ledger_raw: DataFrame, registry_raw: DataFrame) -> DataFrame:
    """Classify every insurer in the ledger as dental or medical from its ledger entries.

    Dental-only insurers book their balances to dental accounts and have lower claims ratios.
    """
    account = F.col("cd_conta_contabil")
    amount = F.abs(parse_amount("vl_saldo_final"))
    dental_codes = rules.DENTAL_ACCOUNTS.codes
    medical_codes = rules.MEDICAL_ACCOUNTS.codes
    insurer_totals = (
        with_clean_keys(ledger_raw)
        .where(F.col("reg_ans").isNotNull())
        .groupBy("reg_ans")
        .agg(
            F.count_if(account.isin(*dental_codes)).alias("dental_rows"),
            F.count_if(account.isin(*medical_codes)).alias("medical_rows"),
            account_sum(amount, dental_codes).alias("dental_money"),
            account_sum(amount, medical_codes).alias("medical_money"),
            account_sum(amount, rules.QUARTERLY_ACCOUNTS.revenue).alias("revenue"),
            account_sum(amount, rules.QUARTERLY_ACCOUNTS.expense).alias("claims"),
        )
    )

    def dental_share(measure: str) -> Column:
        dental_total = F.col(f"dental_{measure}")
        return null_to_zero(
            share_of(dental_total, dental_total + F.col(f"medical_{measure}"))
        )

    features = {
        "dental part of the rows": dental_share("rows"),
        "dental part of the money": dental_share("money"),
        "claims over revenue": _clamp(share_of("claims", "revenue"), 0, 1.5),
    }
    labelled = with_modality(insurer_totals, registry_raw).select(
        "*", segment("modalidade").alias("visao")
    )
    scored = _with_probability(labelled, features, F.col("visao") == rules.DENTAL)
    predicted = F.when(F.col("probability") > 0.5, rules.DENTAL).otherwise(
        rules.MEDICAL
    )
    return scored.select(
        "reg_ans",
        "visao",
        "held_out",
        predicted.alias("predicted_visao"),
        F.col("probability").alias("dental_probability"),
    )


def segment_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute classification accuracy on held-out insurers with a known segment."""
    is_correct = (F.col("visao") == F.col("predicted_visao")).cast("int")
    return predictions.where("held_out").agg(
        F.count("visao").alias("insurers"), F.avg(is_correct).alias("accuracy")
    )


def _build_financial_features(historical_filings: DataFrame) -> DataFrame:
    insurer_window = Window.partitionBy("reg_ans").orderBy("quarter")
    log_revenue = F.log("revenue")
    quarter = F.col("quarter")
    growth = (log_revenue - F.lag(log_revenue).over(insurer_window)) / (
        quarter - F.lag(quarter).over(insurer_window)
    )
    return (
        historical_filings.withColumn("growth", growth)
        .groupBy("reg_ans")
        .agg(
            F.median("growth").alias("growth"),
            F.median(share_of(F.abs("claims"), "revenue")).alias("claims_ratio"),
            F.median(log_revenue).alias("log_revenue"),
        )
    )


def score_exit_risk(ledger_raw: DataFrame, as_of: str) -> DataFrame:
    """Score exit risk for insurers that filed for quarter ``as_of``, using features up to then.

    An insurer has ``exited`` if it is missing from the latest quarter filed by any insurer.
    """
    cutoff = quarter_argument(as_of)
    filing_activity = materialize(
        list_filed_quarters(ledger_raw)
        .groupBy("reg_ans")
        .agg(
            F.max("quarter").alias("last"),
            F.bool_or(F.col("quarter") == cutoff).alias("at_risk"),
        )
    )
    latest_quarter = filing_activity.agg(F.max("last")).scalar()
    cohort = filing_activity.where("at_risk").select(
        "reg_ans", (F.col("last") < latest_quarter).alias("exited")
    )
    financials = _build_financial_features(
        filings(ledger_raw.where(F.col("data_trimestre") <= as_of))
    )
    features = {
        "quarterly revenue growth": _clamp(F.col("growth"), -0.2, 0.2),
        "claims over revenue": _clamp(F.col("claims_ratio"), 0, 1.5),
        "size": null_to_zero("log_revenue"),
        "has no revenue": F.col("log_revenue").isNull().cast("double"),
    }
    scored = _with_probability(
        cohort.join(financials, "reg_ans", "left"), features, F.col("exited")
    )
    return scored.select(
        "reg_ans", "exited", "held_out", F.col("probability").alias("exit_risk")
    )


def compute_exit_auc(scored: DataFrame) -> DataFrame:
    """Compute the area under the ROC curve (AUC) of ``exit_risk`` on held-out insurers."""
    held_out = scored.where("held_out").withColumn(
        "label", F.col("exited").cast("double")
    )
    n_insurers, n_exits = held_out.agg(F.count("*"), F.count_if("exited")).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="exit_risk", numBins=0)
    auc = evaluator.evaluate(held_out) if 0 < n_exits < n_insurers else None
    return held_out.agg(
        F.count("*").alias("insurers"),
        F.count_if("exited").alias("exits"),
        F.lit(auc).cast("double").alias("auc"),
    )
