"""Tests for column functions against hand-computed results. The malformed inputs are synthetic."""

from datetime import date, datetime, timezone
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from renewlens.functions.dates import add_years, completed_years, utc_date
from renewlens.functions.labels import bucketize, categorize, priority_rank, recode
from renewlens.functions.numbers import format_money, percent
from renewlens.functions.parsing import (
    is_unparseable,
    parse_amount,
    parse_date,
    parse_flag,
    parse_int,
    parse_money,
    text_after,
)
from tests.support import make_df


def assert_cases(spark, column_fn, schema, cases):
    """Check `column_fn` against `cases`, which maps an argument or argument tuple to its result."""
    df = make_df(
        spark, schema, [key if isinstance(key, tuple) else (key,) for key in cases]
    )
    results = df.select(column_fn(*map(F.col, df.columns))).collect()
    assert dict(zip(cases, (row[0] for row in results))) == cases


def test_parse_date_requires_month_first_and_four_digit_year(spark):
    valid = {
        "3/7/2020": date(2020, 3, 7),
        " 03/07/2020 ": date(2020, 3, 7),
        "2/29/2020": date(2020, 2, 29),
        "1/1/0001": date(1, 1, 1),
    }
    invalid = [
        None,
        "",
        "2/29/2019",
        "13/1/2020",
        "1/1/20",
        "1/1/0000",
        "2020-03-07",
        "3/7/2020\n",
    ]
    assert_cases(spark, parse_date, "text string", valid | dict.fromkeys(invalid))


def test_parse_int_accepts_only_plain_32_bit_integers(spark):
    valid = {"7": 7, " -1 ": -1, "+007": 7, "2147483647": 2**31 - 1}
    invalid = [None, "", "2147483648", "2.5", "2.", "1,200", "10+", "\t5", "1e3", "٥"]
    assert_cases(spark, parse_int, "text string", valid | dict.fromkeys(invalid))


def test_parse_amount_rounds_half_away_from_zero(spark):
    valid = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "1.00499": "1",
        ".5": "0.5",
        " 7. ": "7",
    }
    invalid = [None, ".", "1e2", "NaN", "1,250", "99999999.995"]
    cases = {text: Decimal(value) for text, value in valid.items()} | dict.fromkeys(
        invalid
    )
    assert_cases(spark, parse_amount, "text string", cases)


def test_parse_money_strips_currency_prefix_and_commas(spark):
    cases = {
        "A£1,250": 1250,
        "£99.5": Decimal("99.5"),
        "300": 300,
        "££3": None,
        "On request": None,
    }
    assert_cases(spark, parse_money, "text string", cases)


def test_parse_flag_returns_single_character_or_null(spark):
    cases = {"Y": "Y", "y  ": "y", "": " ", "  ": " ", "😀": "😀"}
    assert_cases(
        spark, parse_flag, "text string", cases | dict.fromkeys(["Yes", " Y", None])
    )


def test_is_unparseable_treats_blank_text_as_missing(spark):
    cases = {None: False, "": False, "  ": False, "5": False, "n/a": True, "\t": True}
    assert_cases(
        spark, lambda text: is_unparseable(text, parse_int), "text string", cases
    )


def test_text_after_splits_on_first_delimiter(spark):
    cases = {"Plan Band C1": "Band C1", "Solo": "Solo", "Plan ": "", None: None}
    assert_cases(spark, lambda text: text_after(text, " "), "text string", cases)


def test_completed_years_increments_on_anniversary(spark):
    cases = {
        (date(2012, 2, 29), date(2013, 2, 28)): 0,
        (date(2012, 2, 29), date(2013, 3, 1)): 1,
        (date(2017, 10, 15), date(2018, 10, 15)): 1,
        (date(2013, 6, 1), date(2013, 1, 1)): 0,
        (date(2015, 6, 1), date(2013, 6, 2)): -1,
        (None, date(2013, 1, 1)): None,
    }
    assert_cases(spark, completed_years, "start date, finish date", cases)


def test_add_years_clamps_leap_day_and_returns_null_out_of_range(spark):
    leap_day = date(2016, 2, 29)
    cases = {
        (leap_day, 1): date(2017, 2, 28),
        (leap_day, -4): date(2012, 2, 29),
        (leap_day, -2016): None,
        (leap_day, 2**31 - 1): None,
        (leap_day, None): None,
    }
    assert_cases(spark, add_years, "day date, years int", cases)


def test_utc_date_ignores_session_time_zone(spark):
    cases = {
        datetime(2021, 1, 2, tzinfo=timezone.utc): date(2021, 1, 2),
        datetime(1969, 12, 31, 23, 59, 59, 999_999, timezone.utc): date(1969, 12, 31),
    }
    assert_cases(spark, utc_date, "moment timestamp", cases)


def test_percent_is_exact_without_double_rounding(spark):
    cases = {
        (23, 160): 14.38,
        (-23, 160): -14.38,
        (201, 20_000): 1.01,
        (123_449_999_999_999, 10**15): 12.34,
        (1, 0): None,
        (None, 5): None,
    }
    for total in range(1, 81):
        for part in range(total + 1):
            expected = (Decimal(100 * part) / total).quantize(
                Decimal("0.01"), ROUND_HALF_UP
            )
            cases[part, total] = float(expected)
    assert_cases(spark, percent, "part long, whole long", cases)


def test_format_money_rounds_to_whole_pounds(spark):
    expected = {
        "1234.50": "1,235",
        "-2.50": "-3",
        "-0.40": "0",
        "12345678901.00": "12,345,678,901",
    }
    cases = {Decimal(amount): text for amount, text in expected.items()} | {None: None}
    assert_cases(spark, format_money, "amount decimal(20,2)", cases)


def test_bucketize_uses_first_matching_inclusive_range(spark):
    ranges = {"low": (None, 1), "middle": (1, 4), "high": (10, None)}
    cases = {-5: "low", 1: "low", 4: "middle", 5: "other", 10: "high", None: "other"}
    assert_cases(spark, lambda n: bucketize(n, ranges, "other"), "n int", cases)


def test_label_functions_require_exact_match(spark):
    labels = ["a", "A", "b", None]
    for column_fn, expected in [
        (lambda label: recode(label, {"a": "z"}), ["z", "A", "b", None]),
        (lambda label: categorize(label, {"x": ["a", "b"]}, "y"), ["x", "y", "x", "y"]),
        (lambda label: priority_rank(label, ["b", "a"]), [2, 3, 1, 3]),
    ]:
        assert_cases(spark, column_fn, "label string", dict(zip(labels, expected)))
