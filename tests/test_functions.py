"""Edge cases for column expressions. The malformed values are synthetic."""

import csv
import io
import random
import unicodedata
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from coverbook import rules
from coverbook.functions import amounts, anchors, delimited, labels, periods, text


@pytest.fixture
def check(spark):
    def assert_maps(expression, cases, input_type="string"):
        input_df = spark.createDataFrame(
            [(value,) for value in cases], f"value {input_type}"
        )
        results = [
            row[0] for row in input_df.select(expression(F.col("value"))).collect()
        ]
        assert dict(zip(cases, results)) == cases

    return assert_maps


def test_clean_text_trims_all_unicode_whitespace(check):
    padded = {f"{space}0 7{space}": "0 7" for space in text.WHITE_SPACE}
    unchanged = {
        value: value for value in ("007", "é", "~x~", "\N{ZERO WIDTH SPACE}7", "à")
    }
    padded_one_side = {"7\xa0": "7", "\t7": "7"}
    assert len(padded) == 25
    check(
        text.clean_text,
        padded | unchanged | padded_one_side | {"": None, " \t": None, None: None},
    )


def test_text_normalization_ignores_case_accents_and_padding(check):
    spellings = ["SAÚDE ", "Saude", unicodedata.normalize("NFD", "Saúde")]
    check(text.folded, dict.fromkeys(spellings, "saude") | {"Sa úde": "sa ude"})


def test_parse_amount_rounds_to_cents_or_returns_null(check):
    valid = {
        "1,5": "1.50",
        " -2.675\t": "-2.68",
        "+0,004": "0.00",
        "1," + "4" * 60: "1.44",
    }
    valid["9" * 15 + ",995"] = "1" + "0" * 15
    invalid = [
        "1.234,56",
        "n/d",
        "1e3",
        ",5",
        "5,",
        "1 2",
        "٣",
        "9" * 16,
        "NaN",
        "",
        None,
    ]
    cases = {value: Decimal(expected) for value, expected in valid.items()}
    check(amounts.parse_amount, cases | dict.fromkeys(invalid))


def test_published_figures_round_half_to_even(check):
    thousands = {Decimal(2665): 2.66, Decimal(2675): 2.68, Decimal("2665.01"): 2.67}
    check(
        lambda amount: amounts.scale_amount(amount, 2, unit=1000),
        thousands,
        amounts.MONEY,
    )
    revenue = F.lit(2000).cast(amounts.MONEY)
    ratios = {Decimal(1001): Decimal("50.0"), Decimal(1003): Decimal("50.2")}
    check(
        lambda claims: amounts.published_loss_ratio(claims, revenue),
        ratios,
        amounts.MONEY,
    )


def test_loss_ratio_is_zero_without_positive_revenue(check):
    cases = {200: -25.0, 0: 0.0, -200: 0.0, None: 0.0}
    check(lambda revenue: amounts.loss_ratio(F.lit(-50), revenue), cases, "int")


def test_size_band_boundaries(check):
    cases = {19_999: "Pequeno", 20_000: "Médio", 99_999: "Médio", 100_000: "Grande"}
    check(labels.size_band, cases | {None: "Sem Informação"}, "bigint")
    with pytest.raises(ValueError):
        rules.SizeBounds(10, 5)


def test_age_bands(check):
    cases = {0: "00-18", 18: "00-18", 19: "19-23", 24: "24-28", 58: "54-58", 59: "59+"}
    check(labels.age_band, cases, "int")


def test_periods_round_trip_through_numeric_index(check):
    months = {
        "2025-12": "2025-12",
        "0001-01": "0001-01",
        "2025-13": None,
        "2025-1": None,
    }
    check(lambda month: periods.format_month(periods.month_number(month)), months)
    next_quarters = {
        "2025-10-01": "2026-01-01",
        "2025-11-01": None,
        "2025-10-01\n": None,
    }
    check(
        lambda quarter: periods.format_quarter(periods.try_parse_quarter(quarter) + 1),
        next_quarters,
    )


@pytest.mark.parametrize("period", ["2026-3", "2026-13", "2026-02-01", ""])
def test_invalid_period_arguments_are_rejected(period):
    for parse_period in (periods.month_argument, periods.quarter_argument):
        with pytest.raises(ValueError):
            parse_period(period)


def _parse_fields(line):
    return F.transform(delimited.split_fields(line), delimited.field_value)


def test_field_parsing_round_trips_csv_writer_output(check):
    rng, cases = random.Random(0), {}
    for _ in range(600):
        fields = ["".join(rng.choices('a;" é', k=rng.randint(0, 4))) for _ in range(4)]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        csv.writer(buffer, delimiter=";", quoting=quoting, lineterminator="").writerow(
            fields
        )
        cases[buffer.getvalue()] = [field or None for field in fields]
    check(_parse_fields, cases)


def test_field_parsing_preserves_text_with_malformed_quotes(check):
    cases = {
        '5" disk;x': ['5" disk', "x"],
        '"a"b;x': ['"a"b', "x"],
        'x;"a;b': ["x", "a;b"],
    }
    check(_parse_fields, cases | {'"' + 'a""' * 100_000 + '";x': ['a"' * 100_000, "x"]})


def test_anchor_targets_handles_long_or_truncated_html(check):
    long_tag = "<a " + "x=1 " * 50_000 + "href=a.zip>"
    cases = {
        long_tag: ["a.zip"],
        '<a href><!-- <a href="b">': [""],
        "<a href='c": [],
        None: None,
    }
    check(anchors.anchor_targets, cases)


def test_only_complete_html_entities_are_decoded(check):
    cases = {
        "a&amp;lt;": "a&lt;",
        "?a=1&copy=2": "?a=1&copy=2",
        "&#50;&#x30;": "20",
        "a": "a",
    }
    check(anchors.unescaped, cases)
