"""Test shared SQL expressions against Python's exact arithmetic, calendar and number parsing."""

import math
import random
import re
from datetime import date, timedelta
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from shelfcast.functions import exact, parsing, periods
from shelfcast.functions.formulas import aliased_exprs, text_literal
from shelfcast.schemas import BIGINT, DATE, DOUBLE, STRING, TIMESTAMP, build_schema
from tests.support import day, make_df, utc_timestamp

few_large_examples = hypothesis_settings(max_examples=8, deadline=None, database=None)


def evaluate_expression(spark, expression: str, data_type, values: list) -> list:
    df = make_df(spark, build_schema(x=data_type), [{"x": value} for value in values])
    return [row[0] for row in df.selectExpr(expression).collect()]


def round_half_away_from_zero(value: Fraction, places: int) -> float:
    magnitude = math.floor(abs(value) * 10**places + Fraction(1, 2))
    return (magnitude if value > 0 else -magnitude) / 10**places


def test_decimal_ties_round_away_from_zero(spark):
    expression = exact.round_from_micros(exact.to_micros("x"), 2)
    values = [1.005, 2.675, -1.005, 0.125, 1.004999, 99999999.995, None]
    assert evaluate_expression(spark, expression, DOUBLE, values) == [
        1.01,
        2.68,
        -1.01,
        0.13,
        1.0,
        1e8,
        None,
    ]


def test_rounding_never_returns_negative_zero(spark):
    (zero,) = evaluate_expression(
        spark, exact.round_from_micros(exact.to_micros("x"), 2), DOUBLE, [-0.001]
    )
    assert math.copysign(1, zero) == 1


def test_rounded_means_match_rational_arithmetic(spark):
    rng = random.Random(1)
    groups = [
        [
            rng.randint(-(10**5), 10**7) * rng.choice([1, 10**4])
            for _ in range(rng.randint(1, 4))
        ]
        for _ in range(3000)
    ]
    rows = [
        {"g": g, "x": micros / 1e6}
        for g, group in enumerate(groups)
        for micros in group
    ]
    df = make_df(spark, build_schema(g=BIGINT, x=DOUBLE), rows)
    means = dict(
        df.groupBy("g").agg(*aliased_exprs(mean=exact.rounded_mean("x", 2))).collect()
    )
    assert means == {
        g: round_half_away_from_zero(Fraction(sum(group), len(group) * 10**6), 2)
        for g, group in enumerate(groups)
    }


def test_revenue_up_to_a_trillion_matches_rational_arithmetic(spark):
    rng = random.Random(2)
    sales = [(0, 430_563, 78_192_049_476)]
    for group in range(1, 2000):
        units, micros = rng.randint(-(10**7), 10**7), rng.randint(0, 10**11)
        near_tie_offset = (rng.choice([4999, 5000, 5001]) - units * micros) % 10**4
        sales += [(group, units, micros), (group, 1, near_tie_offset)]
    totals = dict.fromkeys(range(2000), 0)
    for group, units, micros in sales:
        totals[group] += Fraction(units * micros, 10**6)
    rows = [
        {"g": g, "sales_quantity": units, "price": micros / 1e6}
        for g, units, micros in sales
    ]
    df = make_df(
        spark, build_schema(g=BIGINT, sales_quantity=BIGINT, price=DOUBLE), rows
    )
    revenues = dict(
        df.groupBy("g").agg(*aliased_exprs(revenue=exact.ROUNDED_REVENUE)).collect()
    )
    assert revenues == {
        group: round_half_away_from_zero(total, 2) for group, total in totals.items()
    }
    assert revenues[0] == 33_666_603_398.53


def test_relative_price_diffs_match_rational_arithmetic_on_ties(spark):
    cents = [
        (paid, base)
        for base in (160, 320, 800, 1280, 4000, 777)
        for paid in range(1, 4100)
    ]
    rows = [{"x": paid / 100, "y": base / 100} for paid, base in cents]
    df = make_df(spark, build_schema(x=DOUBLE, y=DOUBLE), rows)
    diffs = [
        row[0]
        for row in df.selectExpr(
            exact.rounded_relative_diff("x", "y", "y", 4)
        ).collect()
    ]
    assert diffs == [
        round_half_away_from_zero(Fraction(paid - base, base), 4)
        for paid, base in cents
    ]


@pytest.mark.parametrize("partitions", [1, 7])
def test_large_totals_keep_cent_precision_regardless_of_partitioning(spark, partitions):
    df = spark.range(0, 300_000, numPartitions=partitions).selectExpr(
        "CASE id div 100000 WHEN 0 THEN 199999999.99d WHEN 1 THEN 0.01d ELSE -199999999.99d END x"
    )
    assert df.selectExpr(exact.total("x")).first()[0] == 1000.0


def test_total_handles_extreme_values_without_overflow(spark):
    assert evaluate_expression(spark, exact.total("x"), DOUBLE, [1e300, 1.0]) == [
        pytest.approx(1e300)
    ]


def test_mean_of_identical_values_equals_that_value(spark):
    assert evaluate_expression(spark, exact.mean("x"), DOUBLE, [1.6] * 20_000) == [1.6]
    assert evaluate_expression(spark, exact.mean("x"), DOUBLE, [1 / 3]) == [
        pytest.approx(1 / 3, rel=1e-15)
    ]


def test_terms_that_cancel_sum_to_zero(spark):
    assert evaluate_expression(
        spark, exact.sum_with_zero_tolerance("x"), DOUBLE, [0.1, 0.2, -0.3]
    ) == [0.0]


def test_week_and_month_labels_match_strftime(spark):
    dates = [date(1995, 1, 1) + timedelta(days=offset) for offset in range(31 * 366)]
    expression = f"({periods.sales_week('x')}, {periods.sales_month('x')})"
    assert evaluate_expression(spark, expression, DATE, dates) == [
        (f"{d:%Y-%W}", f"{d:%Y-%m}") for d in dates
    ]


def test_sales_week_start_resets_at_year_boundary(spark):
    dates = [day("2024-12-31"), day("2025-01-01"), day("2025-01-05"), None]
    week_starts = [day("2024-12-30"), day("2025-01-01"), day("2025-01-01"), None]
    assert (
        evaluate_expression(spark, periods.sales_week_start("x"), DATE, dates)
        == week_starts
    )


def test_timestamps_convert_to_dates_in_utc(spark):
    timestamps = [
        utc_timestamp("2025-01-10"),
        utc_timestamp("2025-01-10 23:59"),
        utc_timestamp("1969-12-31 12:00"),
    ]
    expression = f"({periods.utc_date('x')}, {periods.first_full_utc_date('x')})"
    assert evaluate_expression(spark, expression, TIMESTAMP, timestamps) == [
        (day("2025-01-10"), day("2025-01-10")),
        (day("2025-01-10"), day("2025-01-11")),
        (day("1969-12-31"), day("1970-01-01")),
    ]


def test_history_range_week_count_includes_partial_weeks():
    assert periods.HistoryRange(day("2023-01-02"), day("2025-01-26")).weeks == 108
    assert periods.HistoryRange(day("2024-01-07"), day("2024-01-08")).weeks == 2
    assert periods.HistoryRange(day("2024-01-03"), day("2024-01-04")).weeks == 1
    with pytest.raises(ValueError, match="before"):
        periods.HistoryRange(day("2024-01-02"), day("2024-01-01"))


def parse_numeric_string(text: str) -> Fraction | None:
    is_numeric = re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text, re.ASCII
    )
    return Fraction(text.strip()) if is_numeric else None


numeric_strings = st.from_regex(
    r" ?[+-]?[019]{0,20}\.?[05]{0,3}([eE][+-]?[0-9]{1,2})? ?", fullmatch=True
)
numeric_like_strings = st.text("019+-. ,df\n", max_size=5)


@few_large_examples
@given(st.lists(numeric_strings | numeric_like_strings, min_size=30, max_size=60))
def test_numeric_strings_parse_to_exact_values(spark, texts):
    values = [parse_numeric_string(text) for text in texts]
    expression = f"({parsing.parse_whole_number('x')}, {parsing.parse_number('x')})"
    assert evaluate_expression(spark, expression, STRING, texts) == [
        (
            (None, None)
            if value is None
            else (
                value if value.denominator == 1 and -(2**63) <= value < 2**63 else None,
                float(value),
            )
        )
        for value in values
    ]


def test_parse_whole_number_edge_cases(spark):
    # The malformed values are synthetic test data.
    cases = {
        "9223372036854775807": 2**63 - 1,
        "9223372036854775807.0": 2**63 - 1,
        "-9.223372036854775808e18": -(2**63),
        "9223372036854775808": None,
        "1." + "0" * 60: 1,
        "1." + "0" * 60 + "1": None,
        "0." + "9" * 60: None,
        "0" * 60 + "12": 12,
        "0e99999999999": 0,
        "1e99999999999": None,
        "1e-99999999999": None,
        "1e-999999999": None,
        "1e2147483647": None,
        "1e-9999": None,
        "1e00000002": 100,
        "7" + "0" * 12_000 + "e-12000": 7,
        "١٢": None,
        "12\n": None,
    }
    parsed = evaluate_expression(
        spark, parsing.parse_whole_number("x"), STRING, list(cases)
    )
    assert dict(zip(cases, parsed)) == cases


def test_parse_date_accepts_only_valid_year_first_dates(spark):
    # The malformed values are synthetic test data.
    valid = [
        "2024-02-29",
        "2024-2-29",
        " 2024-02-29 ",
        "2024-02-29 23:59:59",
        "2024-02-29 1:2:3",
    ]
    invalid = [
        "2023-02-29",
        "2024-02",
        "24-02-29",
        "29/02/2024",
        "2024-02-29 ?",
        "2024-02-29 24:00:00",
    ]
    parsed = evaluate_expression(
        spark, parsing.parse_date("x"), STRING, valid + invalid
    )
    assert parsed == [day("2024-02-29")] * len(valid) + [None] * len(invalid)


def test_custom_date_format_is_as_strict_as_default(spark):
    # The malformed values are synthetic test data.
    valid = ["5/3/2024", " 05/03/2024 "]
    invalid = [
        "30/02/2024",
        "005/03/2024",
        "5/3/24",
        "5/3/+12024",
        "5/3/2024 10:00:00",
        "5-3-2024",
    ]
    parsed = evaluate_expression(
        spark, parsing.parse_date_as("x", "d/M/yyyy"), STRING, valid + invalid
    )
    assert parsed == [day("2024-03-05")] * len(valid) + [None] * len(invalid)


def test_null_tokens_and_yes_no_values_require_exact_match(spark):
    texts = ["Yes", "No", "yes", "No ", "None", "none", " NA", ""]
    assert (
        evaluate_expression(spark, parsing.parse_yes_no("x"), STRING, texts)
        == [True, False] + [None] * 6
    )
    labels = evaluate_expression(spark, parsing.parse_label("x"), STRING, texts)
    assert labels == ["Yes", "No", "yes", "No ", None, "none", " NA", None]


def test_header_normalization_matches_in_python_and_sql(spark):
    headers = [
        " Lead Time (days)\t",
        "Return Rate (%)",
        "ÉTÉ  X",
        "\N{NO-BREAK SPACE}Price",
        "",
    ]
    expected = ["lead_time_days", "return_rate_%", "été__x", "price", ""]
    assert [parsing.normalize_header(header) for header in headers] == expected
    assert (
        evaluate_expression(spark, parsing.normalize_header_cell("x"), STRING, headers)
        == expected
    )


def test_text_literal_round_trips_through_sql_parser(spark):
    text = 'it\'s a \\n, "quoted"\n大雪'
    assert evaluate_expression(spark, text_literal(text), BIGINT, [1]) == [text]
