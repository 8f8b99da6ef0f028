"""Category labels used to group insurers and members in reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from coverbook import rules
from coverbook.functions.text import as_column, look_up

AGE_GROUPS = ("young", "adult", "older")


def segment(modality: Column | str, otherwise: str | None = None) -> Column:
    """Map a modality to the medical or dental segment by exact match."""
    modality = as_column(modality)
    return (
        F.when(modality.isin(*rules.MEDICAL_MODALITIES), rules.MEDICAL)
        .when(modality.isin(*rules.DENTAL_MODALITIES), rules.DENTAL)
        .otherwise(otherwise)
    )


def current_segment_name(label: Column | str) -> Column:
    """Map a legacy segment name to its current name, leaving other labels unchanged."""
    return F.coalesce(look_up(label, rules.SEGMENT_ALIASES), label)


def size_band(
    lives: Column | str, bounds: rules.SizeBounds = rules.SIZE_BOUNDS
) -> Column:
    """Return the size band for a count of covered lives; null maps to "no information"."""
    lives = as_column(lives)
    return (
        F.when(lives.isNull(), rules.NO_INFORMATION)
        .when(lives < bounds.medium_from, rules.SMALL)
        .when(lives < bounds.large_from, rules.MEDIUM)
        .otherwise(rules.LARGE)
    )


def match_ignoring_case(text: Column | str, labels: Sequence[str]) -> Column:
    """Return the label that matches ``text`` case-insensitively, or null."""
    return look_up(F.lower(text), {label.lower(): label for label in labels})


def age_band(age: Column) -> Column:
    """Return the pricing band label for an age, such as ``24-28``."""
    band_start = age - (age - rules.ADULT_MIN_AGE) % rules.AGE_BAND_YEARS
    return (
        F.when(age < rules.ADULT_MIN_AGE, f"00-{rules.ADULT_MIN_AGE - 1}")
        .when(age >= rules.OLDER_MIN_AGE, f"{rules.OLDER_MIN_AGE}+")
        .otherwise(
            F.concat_ws("-", band_start, band_start + (rules.AGE_BAND_YEARS - 1))
        )
    )


def age_group(age: Column) -> Column:
    """Classify an age as young (first pricing band), adult (middle bands) or older (last band)."""
    young, adult, older = AGE_GROUPS
    return (
        F.when(age < rules.ADULT_MIN_AGE, young)
        .when(age < rules.OLDER_MIN_AGE, adult)
        .otherwise(older)
    )
