"""Tests for column expressions using handwritten inputs."""

from __future__ import annotations

import random
import re
from datetime import date, datetime

import pytest

from hoistway.functions.dates import parse_date, parse_timestamp, year_month_label
from hoistway.functions.strings import (
    address_region,
    first_token,
    concat_text,
    upper_and_remove,
)
from hoistway.functions.values import category_ordinal, parse_decimal, parse_integer


@pytest.fixture
def check(table):
    def assert_expression_results(expression, cases: dict):
        assert (
            dict(table("text string", *cases).select("text", expression).collect())
            == cases
        )

    return assert_expression_results


def test_parse_timestamp_accepts_only_three_default_formats(check):
    valid_cases = {
        "2015-01-02": datetime(2015, 1, 2),
        "2015-03-08 02:30:00": datetime(2015, 3, 8, 2, 30),
        "1/2/2015": datetime(2015, 1, 2),
        "02/29/2016": datetime(2016, 2, 29),
    }
    invalid_inputs = [
        *(
            "2015-02-29",
            "13/1/2015",
            "2015-1-2",
            "2015",
            "2015-01-02 ",
            "2015-01-02\n",
            "1/2/15",
        ),
        *(
            "2015-01-02 23:59:60",
            "2015-01-02T08:00:00",
            "0000-01-01",
            "٢٠١٥-01-02",
            "",
            None,
        ),
    ]
    check(parse_timestamp("text"), {**valid_cases, **dict.fromkeys(invalid_inputs)})


def test_parse_timestamp_accepts_additional_formats(check):
    cases = {
        "02.01.2015": datetime(2015, 1, 2),
        "1/3/2015": datetime(2015, 1, 3),
        "x": None,
    }
    check(parse_timestamp("text", ["dd.MM.yyyy"]), cases)


@pytest.mark.parametrize("parse", [parse_date, parse_timestamp])
def test_strict_parsing_raises_on_invalid_text_but_allows_null(table, check, parse):
    check(parse("text", strict=True), {None: None})
    with pytest.raises(Exception, match="Unreadable date: soon"):
        table("text string", "soon").select(parse("text", strict=True)).collect()


def test_two_digit_years_pivot_at_69(check):
    cases = {
        "1-JAN-68": date(2068, 1, 1),
        "01-Jan-69": date(1969, 1, 1),
        "29-feb-96": date(1996, 2, 29),
        **dict.fromkeys(["29-Feb-99", "1-Jan-2015", "1-January-15", "0", "", None]),
    }
    check(parse_date("text"), cases)
    check(year_month_label(parse_date("text")), {"5-Jan-15": "January-2015", "0": None})


def test_address_region_handles_short_addresses(check):
    region = address_region("text")
    check(
        region["province"],
        {"1 A ST ON CA": "ON", "ABCD": "A", "ABC": "", "": "", None: None},
    )
    check(
        region["country"],
        {"1 A ST ON CA": "CA", "😀😀😀": "😀😀", "A": "A", None: None},
    )


def test_first_token_splits_on_unicode_whitespace(check):
    check(
        first_token("text"),
        {"\u00a012A\u2003B": "12A", "\t1 B": "1", " \n": None, None: None},
    )


def test_upper_and_remove_removes_term_in_single_pass(check):
    cases = {
        "Elevators": "S",
        "eleELEVATORvator": "ELEVATOR",
        "Straße": "STRASSE",
        None: None,
    }
    check(upper_and_remove("text", "elevator"), cases)


def test_concat_text_keeps_separator_for_null_and_empty_values(check):
    check(concat_text(["text", "text"]), {None: "   ", "": " ", "b": "b b"})


def test_numeric_parsers_accept_only_well_formed_numbers(check):
    invalid_cases = dict.fromkeys(
        [" 1", "+1", "1\n", "1.", ".5", "0x1", "1d", "Infinity", "", None]
    )
    check(
        parse_integer("text"),
        {"-007": -7, "9" * 18: 10**18 - 1, "1" * 19: None, **invalid_cases},
    )
    check(
        parse_decimal("text"),
        {"-1.5e2": -150.0, "3": 3.0, "1E-2": 0.01, **invalid_cases},
    )


def test_category_ordinal_returns_null_for_unknown_values(check):
    check(category_ordinal("text", ["b", "a"]), {"b": 0, "a": 1, "c": None, None: None})
