"""Transformations of the current insurer registry, including ownership grouping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverbook import rules
from coverbook.functions.amounts import null_to_zero
from coverbook.functions.labels import segment, size_band
from coverbook.functions.text import clean_text
from coverbook.operators.components import group_by_shared_traits
from coverbook.operators.joins import with_group_aggregates
from coverbook.operators.reuse import materialize

# The leading characters of a tax ID (CNPJ) identify the company; the rest identify the branch.
_CNPJ_ROOT_LENGTH = 8


def with_insurer_key(df: DataFrame) -> DataFrame:
    """Replace the registry's ``registro_operadora`` with the trimmed key ``reg_ans``."""
    return df.withColumn("reg_ans", clean_text("registro_operadora")).drop(
        "registro_operadora"
    )


def filter_keyed_entries(registry_raw: DataFrame) -> DataFrame:
    """Return the registry rows whose cleaned insurer key is not null."""
    return with_insurer_key(registry_raw).where(F.col("reg_ans").isNotNull())


def filter_active_registry(registry_raw: DataFrame) -> DataFrame:
    """Drop benefit administrators and entries with a null modality. Does not deduplicate."""
    active = registry_raw.where(F.col("modalidade") != rules.BENEFIT_ADMINISTRATOR)
    return with_insurer_key(active).select("reg_ans", "nome_fantasia", "modalidade")


def count_market_listings(registry: DataFrame) -> DataFrame:
    """Count ``listings`` per insurer and medical or dental modality.

    The market reports count an insurer once per listing. Multiplying by this count gives the
    same sums as joining every listing, without the join fan-out.
    """
    market_entries = registry.where(F.col("modalidade").isin(*rules.MARKET_MODALITIES))
    listings = market_entries.groupBy("reg_ans", "modalidade").agg(
        F.count("*").alias("listings")
    )
    return listings.withColumn("visao", segment("modalidade"))


def build_insurer_directory(registry_raw: DataFrame) -> DataFrame:
    """Deduplicate the registry to one row per insurer, taking the minimum modality and name."""
    return (
        filter_keyed_entries(registry_raw)
        .groupBy("reg_ans")
        .agg(
            F.min("modalidade").alias("modalidade"),
            F.min("nome_fantasia").alias("nome_fantasia"),
        )
    )


def with_modality(per_insurer: DataFrame, registry_raw: DataFrame) -> DataFrame:
    """Left join a single ``modalidade`` per insurer onto aggregated rows; null if it has none."""
    modalities = build_insurer_directory(registry_raw).select("reg_ans", "modalidade")
    return per_insurer.join(modalities, "reg_ans", "left")


def find_ownership_groups(registry_raw: DataFrame, sizes: DataFrame) -> DataFrame:
    """Group insurers linked by CNPJ root or email, and assign size bands by total group lives."""
    cnpj = clean_text("cnpj")
    cnpj_root = F.when(
        F.length(cnpj) >= _CNPJ_ROOT_LENGTH, F.substring(cnpj, 1, _CNPJ_ROOT_LENGTH)
    )
    email = F.lower(clean_text("endereco_eletronico"))
    match_keys = F.array(
        F.concat(F.lit("owner:"), cnpj_root), F.concat(F.lit("mailbox:"), email)
    )
    traits = filter_keyed_entries(registry_raw).select(
        "reg_ans", F.explode(match_keys).alias("trait")
    )
    members = group_by_shared_traits(traits, "reg_ans", "trait").join(
        sizes, "reg_ans", "left"
    )
    members = materialize(members.select("reg_ans", "group_id", "total_vidas"))
    members_with_totals = with_group_aggregates(
        members,
        ["group_id"],
        spread_by=["reg_ans"],
        combine=F.sum,
        group_size=F.lit(1),
        group_lives=null_to_zero("total_vidas"),
    )
    band = size_band("group_lives").alias("group_porte")
    return members_with_totals.select(
        "reg_ans", "group_id", "group_size", "group_lives", band
    )
