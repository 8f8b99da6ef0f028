"""Parsing, aggregation and ratios of monetary amounts.

Amounts use decimal types throughout, so sums are exact and do not depend on how Spark
partitions the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from coverbook.functions.text import as_column, clean_text

MONEY = "decimal(20,2)"
BILLION = 10**9

# Enough precision for any single valid amount, while still letting Spark store it in a long.
_AMOUNT_TYPE = "decimal(18,2)"
_AMOUNT_OR_BLANK = r"(?U)\A\s*+(?:[+-]?[0-9]{1,15}+(?:[.,][0-9]++)?+\s*+)?+\z"


def is_amount_or_blank(text: Column | str) -> Column:
    """Check whether text is null, blank, or a number with an optional decimal comma or point.

    Values with thousands separators, such as ``1.234,56``, are rejected to avoid guessing.
    """
    text = as_column(text)
    return text.isNull() | text.rlike(_AMOUNT_OR_BLANK)


def parse_validated_amount(text: Column | str) -> Column:
    """Cast text validated by :func:`is_amount_or_blank` to two decimal places; null if blank."""
    return F.replace(clean_text(text), F.lit(","), F.lit(".")).try_cast(_AMOUNT_TYPE)


def parse_amount(text: Column | str) -> Column:
    """Parse an amount to two decimals, rounding half away from zero; null if blank or invalid."""
    return F.when(is_amount_or_blank(text), parse_validated_amount(text))


def null_to_zero(number: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(number, F.lit(0))


def money_sum(amount: Column | str, where: Column | None = None) -> Column:
    """Sum amounts, optionally filtered by ``where``; return 0 if there are none."""
    filtered_amount = amount if where is None else F.when(where, as_column(amount))
    return null_to_zero(F.sum(filtered_amount)).cast(MONEY)


def account_sum(amount: Column | str, codes: Sequence[str]) -> Column:
    """Sum amounts over rows whose ``cd_conta_contabil`` exactly matches one of ``codes``."""
    return money_sum(amount, F.col("cd_conta_contabil").isin(*codes))


def share_of(part: Column | str, total: Column | str) -> Column:
    """Return the unrounded fraction, or null unless ``total`` is positive."""
    total = as_column(total)
    return F.when(total > 0, as_column(part).cast("double") / total.cast("double"))


def percent_of(part: Column | str, total: Column | str) -> Column:
    """Return the unrounded percentage, or null unless ``total`` is positive."""
    return share_of(as_column(part) * 100, total)


def loss_ratio(claims: Column | str, revenue: Column | str) -> Column:
    """Return claims as an unrounded percentage of revenue, or 0 unless revenue is positive."""
    return null_to_zero(percent_of(claims, revenue))


def published_loss_ratio(claims: Column | str, revenue: Column | str) -> Column:
    """Return the loss ratio rounded half-even to one place; decimal division keeps ties exact."""
    revenue = as_column(revenue)
    ratio = F.when(revenue > 0, F.bround(as_column(claims) * 100 / revenue, 1))
    return null_to_zero(ratio).cast("decimal(24,1)")


def scale_amount(
    amount: Column | str, decimal_places: int, unit: int = BILLION
) -> Column:
    """Scale an amount to the reporting unit, rounding half-even."""
    return F.bround(as_column(amount) / unit, decimal_places).cast("double")
