"""Count covered lives. Members have no ID, so every row counts as one life, even duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverbook.functions.labels import age_band, age_group, size_band
from coverbook.functions.periods import MONTHS_PER_YEAR, month_argument, format_month
from coverbook.functions.text import clean_text
from coverbook.operators.reuse import with_columns_once
from coverbook.rules import MAX_PLAUSIBLE_AGE, SIZE_BOUNDS, SizeBounds


def pre_aggregate_lives(enrolment_raw: DataFrame, *columns: str) -> DataFrame:
    """Count ``lives`` by insurer and the given string columns, then clean the grouping keys.

    Enrolment is by far the largest table and its columns have low cardinality, so cleaning after
    aggregation is much cheaper than cleaning every row. Different raw spellings of a value remain
    separate rows, so callers must re-aggregate ``lives`` by the keys they derive.
    """
    counts = enrolment_raw.groupBy("registro_operadora", *columns).agg(
        F.count("*").alias("lives")
    )
    clean_keys = {name: clean_text(name) for name in ("registro_operadora", *columns)}
    if "sg_uf" in clean_keys:
        clean_keys["sg_uf"] = F.upper(clean_keys["sg_uf"])
    return with_columns_once(counts, **clean_keys).withColumnRenamed(
        "registro_operadora", "reg_ans"
    )


def count_lives_by(enrolment_raw: DataFrame, *columns: str) -> DataFrame:
    """Count ``lives`` by the cleaned values of ``reg_ans`` and the given columns."""
    counts = pre_aggregate_lives(enrolment_raw, *columns)
    return counts.groupBy("reg_ans", *columns).agg(F.sum("lives").alias("lives"))


def with_size_band(counts: DataFrame, bounds: SizeBounds = SIZE_BOUNDS) -> DataFrame:
    """Add the size band ``porte``, derived from ``total_vidas``."""
    return counts.withColumn("porte", size_band("total_vidas", bounds))


def compute_insurer_sizes(
    enrolment_raw: DataFrame, bounds: SizeBounds = SIZE_BOUNDS
) -> DataFrame:
    """Compute ``total_vidas`` and ``porte`` per insurer; rows with a null key form one group."""
    counts = count_lives_by(enrolment_raw).withColumnRenamed("lives", "total_vidas")
    return with_size_band(counts, bounds)


def _build_month_calendar(spark: SparkSession, month: str) -> DataFrame:
    """Build a lookup of each ``past_month`` (``YYYY-MM``) up to ``month`` to elapsed ``months``."""
    as_of_month = month_argument(month)
    offsets = spark.range(as_of_month + 1, numPartitions=1).select(
        F.col("id").cast("int").alias("months")
    )
    return offsets.withColumn("past_month", format_month(as_of_month - F.col("months")))


def _join_month_calendar(
    members: DataFrame, month_column: str, calendar: DataFrame
) -> DataFrame:
    """Join the calendar to validate and convert a month column, which is cheaper than parsing it.

    Years have four digits, so the broadcast calendar has at most 120,000 rows.
    """
    join_condition = clean_text(month_column) == F.col("past_month")
    return members.join(F.broadcast(calendar), join_condition, "left").drop(
        "past_month"
    )


def with_tenure(members: DataFrame, month: str) -> DataFrame:
    """Add tenure in ``months`` as of ``month``; null if the enrolment month is invalid or later."""
    calendar = _build_month_calendar(members.sparkSession, month)
    return _join_month_calendar(members, "dt_contratacao", calendar)


def with_age_labels(members: DataFrame, month: str) -> DataFrame:
    """Add ``age_band`` and ``age_group`` as of ``month``; null if the birth date is implausible."""
    age = F.floor(F.col("months") / MONTHS_PER_YEAR)
    birth_months = _build_month_calendar(members.sparkSession, month).where(
        age <= MAX_PLAUSIBLE_AGE
    )
    labels = age_band(age).alias("age_band"), age_group(age).alias("age_group")
    return _join_month_calendar(
        members, "dt_nascimento", birth_months.select("past_month", *labels)
    )
