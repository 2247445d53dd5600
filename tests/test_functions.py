"""Tests for column functions, checked against hand-computed cases and Python's built-in parsers."""

import math
from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from channelmill.functions.channels import (
    DEFAULT_RULES,
    Rule,
    channel_group,
    winning_rule,
)
from channelmill.functions.dates import (
    dash_date,
    parse_date,
    resolve_date,
    whole_periods,
)
from channelmill.functions.numbers import parse_amount, parse_count
from channelmill.functions.text import fill_not_set, match_terms, spelling_key
from channelmill.functions.urls import (
    extract_query_param,
    url_host,
    extract_query_string,
)
from tests.support import evaluate_column_function

CHANNELS = {
    None: (1, "Not Set"),
    "": (1, "Not Set"),
    "(NOT SET)": (1, "Not Set"),
    "None": (1, "Not Set"),
    "(direct) / (none)": (2, "Direct"),
    "insider insite (Direct) / (None)": (2, "Direct"),
    "Insider / InSite": (3, "Organic"),
    "insider / whatsapp": (4, "CRM"),
    "newsinsider.example / referral": (4, "CRM"),
    "pushnews / insite": (4, "CRM"),
    "firebase / cpc": (4, "CRM"),
    "insite / display": (5, "Others"),
    "emkt / referral": (5, "Others"),
    "whatsapp / paid": (5, "Others"),
    "Search / CPC": (6, "Paid"),
    "network / display": (6, "Paid"),
    "unpaid / organic": (6, "Paid"),
    "x" * 5000 + "cpc": (6, "Paid"),
    "search / organic": (7, "Organic"),
    "organic.example / referral": (7, "Organic"),
    "blog / referral": (8, "Referral"),
    "blog / post": (9, "Blog"),
    "newsletter / email": (None, "Others"),
    "(not set) / (not set)": (None, "Others"),
    "(none)": (None, "Others"),
    "(direct)/(none)": (None, "Others"),
    " none": (None, "Others"),
    " ": (None, "Others"),
    "busca / orgânic": (None, "Others"),
    "İNSİDER": (None, "Others"),
}

hypothesis_settings = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


def make_text_batch_strategy(*tokens):
    text_strategy = st.lists(st.sampled_from(tokens), max_size=5).map("".join)
    return st.lists(text_strategy, min_size=100, max_size=200, unique=True)


def assert_expected_outputs(spark, column_function, cases):
    assert (
        dict(zip(cases, evaluate_column_function(spark, column_function, list(cases))))
        == cases
    )


def parse_or_none(parse, text):
    try:
        return parse(text)
    except ValueError:
        return None


def test_first_matching_default_rule_determines_channel(spark):
    assert_expected_outputs(
        spark, winning_rule, {source: rule for source, (rule, _) in CHANNELS.items()}
    )
    assert_expected_outputs(
        spark,
        channel_group,
        {source: channel for source, (_, channel) in CHANNELS.items()},
    )


def test_channel_group_accepts_custom_rules_and_default(spark):
    rules = [Rule(1, "all", ("MAIL", "news"), "Letters")]
    cases = {"newsletter / email": "Letters", "a / email": "Rest", None: "Rest"}
    assert_expected_outputs(spark, lambda c: channel_group(c, rules, "Rest"), cases)
    assert_expected_outputs(
        spark, lambda c: channel_group(c, []), {"a / cpc": "Others"}
    )


@hypothesis_settings
@given(
    sources=make_text_batch_strategy(
        "Insider", "insite", "CPC", "organic", "blog", "none", " / ", "é", "\n"
    )
)
def test_channel_group_is_case_insensitive_and_returns_standard_channels(
    spark, sources
):
    channels = evaluate_column_function(
        spark, channel_group, sources + [source.upper() for source in sources]
    )
    assert set(channels) <= {rule.channel for rule in DEFAULT_RULES}
    assert channels[: len(sources)] == channels[len(sources) :]


def test_match_terms_matches_literally_and_skips_empty_terms(spark):
    patterns = [".*", "c_c", "%", None, ""]
    assert_expected_outputs(
        spark, lambda c: match_terms(c, patterns, "any"), {"cpc": False, "10%": True}
    )
    assert_expected_outputs(
        spark, lambda c: match_terms(c, ["A", "b"], "all"), {"Ba": True, "a": False}
    )
    assert_expected_outputs(
        spark,
        lambda c: match_terms(c, ["Ação"], "equals"),
        {"AÇÃO": True, "ação ": False},
    )
    assert_expected_outputs(
        spark, lambda c: match_terms(c, [None, ""], "all"), {"a": False, "": False}
    )


def test_match_terms_rejects_unknown_mode(spark):
    with pytest.raises(ValueError, match="match mode"):
        match_terms("text", ["a"], "regex")


def test_fill_not_set_replaces_only_null_and_empty_strings(spark):
    cases = {
        None: "(not set)",
        "": "(not set)",
        "(NOT SET)": "(NOT SET)",
        "none": "none",
        " ": " ",
    }
    assert_expected_outputs(spark, fill_not_set, cases)
    assert_expected_outputs(spark, lambda c: fill_not_set(fill_not_set(c)), cases)


def test_dash_date_inserts_dashes_at_fixed_positions(spark):
    cases = {
        "20250115": "2025-01-15",
        "20250230": "2025-02-30",
        "2025011512": "2025-01-15",
        "202501": "2025-01-",
        "(other)": "(oth-er-)",
        "": "--",
        None: None,
    }
    assert_expected_outputs(spark, dash_date, cases)


def test_parse_date_accepts_only_valid_yyyymmdd_dates(spark):
    valid_cases = {"20240229": date(2024, 2, 29), "19000101": date(1900, 1, 1)}
    invalid_inputs = [
        "20250229",
        "18991231",
        "2025011",
        "202501 1",
        "2025011 ",
        "+2025011",
        "2025-1-1",
    ]
    assert_expected_outputs(
        spark,
        parse_date,
        valid_cases
        | dict.fromkeys([*invalid_inputs, "202501150", "２０２５０１１５", "", None]),
    )


@hypothesis_settings
@given(
    texts=make_text_batch_strategy(
        "0", "7", "12", "-", "+", ".", "e", " ", "\t", "\v", "\x00", "L", ","
    )
)
def test_parse_count_matches_python_int(spark, texts):
    assert_expected_outputs(
        spark, parse_count, {text: parse_or_none(int, text) for text in texts}
    )


@hypothesis_settings
@given(
    texts=make_text_batch_strategy(
        "0", "25", "-", "+", ".", "E", " ", "\n", "\x01", "d", "f", "0x", "Inf"
    )
)
def test_parse_amount_matches_python_float(spark, texts):
    assert_expected_outputs(
        spark, parse_amount, {text: parse_or_none(float, text) for text in texts}
    )


def test_numeric_parsers_require_ascii_digits_and_64_bit_counts(spark):
    invalid_cases = dict.fromkeys(["1_000", "١٢", "\N{NO-BREAK SPACE}1", None])
    assert_expected_outputs(
        spark,
        parse_count,
        invalid_cases | {str(2**63 - 1): 2**63 - 1, str(2**63): None},
    )
    assert_expected_outputs(
        spark,
        parse_amount,
        invalid_cases | {"-INFINITY": -math.inf, "1e999": math.inf, "-nan": None},
    )
    assert math.isnan(*evaluate_column_function(spark, parse_amount, [" NaN "]))


def test_whole_periods_rounds_down_without_precision_loss(spark):
    cases = {"999999": 0, "1000000": 1, "-1": -1, str(10**18 - 1): 10**12 - 1}
    assert_expected_outputs(
        spark,
        lambda c: whole_periods(F.col(c).cast("bigint"), timedelta(seconds=1)),
        cases,
    )


def test_resolve_date_accepts_date_iso_string_and_today(spark):
    expected_date = date(2025, 1, 2)
    assert (
        resolve_date(spark, "2025-01-02")
        == resolve_date(spark, expected_date)
        == expected_date
    )
    assert abs(resolve_date(spark, "today") - date.today()) <= timedelta(days=1)


def test_spelling_key_normalizes_case_and_separators_but_keeps_accents(spark):
    assert_expected_outputs(
        spark, spelling_key, {" Big_-\tSALE\n": "big sale", "Ação": "ação", "_-": ""}
    )


def test_url_host_extracts_lowercase_hostname(spark):
    cases = {
        "https://Shop.Example:8443/a": "shop.example",
        "app://b?next=https://c": "b",
        "https:///path://later": None,
        "shop.example/a": None,
        None: None,
    }
    assert_expected_outputs(spark, url_host, cases)


def test_extract_query_param_returns_first_value_or_null_if_empty_or_malformed(spark):
    cases = {
        "/?tag=a+b%2B%C3%A7": "a b+ç",
        "/?x=1&tag=first&tag=second": "first",
        "/?tag=a=b?c#d": "a=b?c",
        "/?tag=%ef%bf%bd": "\N{REPLACEMENT CHARACTER}",
        "/?tag&tag=a": "a",
        **dict.fromkeys(
            ["/?tag=&tag=late", "/?TAG=a", "/?xtag=a", "/#?tag=a", "/&tag=a"]
        ),
        **dict.fromkeys(
            ["/?tag=%ZZ", "/?tag=10%", "/?tag=%C3", "/?tag=%E9t", "/?tag=%+1"]
        ),
    }
    assert_expected_outputs(
        spark, lambda c: extract_query_param(extract_query_string(c), "tag"), cases
    )
