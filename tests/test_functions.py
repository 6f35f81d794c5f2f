import re
from datetime import UTC, date, datetime, timedelta
from itertools import product
from urllib.parse import unquote_to_bytes

import pytest
from pyspark.sql import functions as F

from shopquay.functions import buckets, text, times, urls
from tests.helpers import evaluate_expression


def check(spark, expression, expected: dict, data_type="string"):
    assert evaluate_expression(spark, expression, expected, data_type) == list(
        expected.values()
    )


def test_equals_ci_ignores_case_but_not_whitespace(spark):
    expected = {
        "BUSINESSMAN": True,
        "businessman": True,
        " businessman": False,
        None: None,
    }
    check(spark, text.equals_ci("v", "BusinessMan"), expected)


def test_boolean_parsing_is_case_insensitive_and_does_not_trim(spark):
    truthy = dict.fromkeys(["YES", "y", "True", "1"], True)
    falsy = dict.fromkeys(["No", "0"], False)
    check(
        spark,
        text.is_truthy("v"),
        truthy | falsy | {" yes": False, "t": False, "": False, None: None},
    )
    check(
        spark,
        text.parse_boolean("v"),
        truthy | falsy | {" yes": None, "t": None, None: None},
    )


def test_is_not_blank_ignores_only_ascii_spaces(spark):
    expected = {
        "": False,
        "   ": False,
        "\t": True,
        "\u00a0": True,
        " 09 ": True,
        None: None,
    }
    check(spark, text.is_not_blank("v"), expected)


def test_words_preserves_case_punctuation_and_nonstandard_whitespace(spark):
    expected = {
        " A,\tb\r\nb ": ["A,", "b", "b"],
        "a\u00a0b\vc": ["a\u00a0b\vc"],
        "": [],
    }
    check(spark, text.words("v"), expected)


def test_bucket_lower_bounds_are_inclusive(spark):
    expected = {
        -1: "a",
        29: "a",
        30: "b",
        44: "b",
        45: "c",
        59: "c",
        60: "d",
        None: None,
    }
    check(spark, buckets.bucketize(F.col("v"), [30, 45, 60], "abcd"), expected, "int")


@pytest.mark.parametrize(("edges", "labels"), [([1, 2], "ab"), ([2, 2], "abc")])
def test_bucketize_rejects_invalid_edges_or_label_count(spark, edges, labels):
    with pytest.raises(ValueError, match="(?i)edges"):
        buckets.bucketize(F.col("v"), edges, labels)


def test_unknown_labels_sort_last(spark):
    check(
        spark,
        buckets.label_ordinal(F.col("v"), ["b", "a"]),
        {"b": 1, "a": 2, "z": 3, None: 3},
    )


def test_utc_date_and_week_handle_pre_epoch_dates(spark):
    timestamp = F.timestamp_micros("v")
    monday_micros = times.to_micros(timedelta(days=4))
    check(
        spark,
        times.utc_date(timestamp),
        {-1: date(1969, 12, 31), 0: date(1970, 1, 1)},
        "long",
    )
    expected_weeks = {
        monday_micros - 1: date(1969, 12, 29),
        monday_micros: date(1970, 1, 5),
    }
    check(spark, times.utc_week(timestamp), expected_weeks, "long")


def test_parse_iso_timestamp_requires_timezone_and_truncates_to_micros(spark):
    noon_micros = times.to_micros(
        datetime(2025, 4, 5, 12, tzinfo=UTC) - datetime.fromtimestamp(0, UTC)
    )
    expected = {
        "2025-04-05T12:00:00Z": noon_micros,
        "2025-04-05T12:00Z": noon_micros,
        "2025-04-05T17:30:00+05:30": noon_micros,
        "2025-04-05T08:30:00-0330": noon_micros,
        "2025-04-05T12:00:00,5Z": noon_micros + 500_000,
        "2025-04-05T12:00:00.123456999Z": noon_micros + 123_456,
        "2025-04-05T12:00:00": None,
        "2025-04-05T12:00:00Z\n": None,
        "2025-02-30T12:00:00Z": None,
        "now": None,
    }
    check(spark, F.unix_micros(times.parse_iso_timestamp(F.col("v"))), expected)


def test_url_path_strips_query_and_fragment(spark):
    check(
        spark,
        urls.url_path("v"),
        {"/A?b#c": "/a", "/a#b?c": "/a", "?x": "", " /%41": " /%41"},
    )


def test_query_parameter_returns_first_occurrence(spark):
    expected = {
        "/s?aq=1&q=2&q=3": "2",
        "/s?q=a=b?c#q=d": "a=b?c",
        "/s#?q=1": "",
        "/s?q=&q=1": "",
    }
    check(spark, urls.query_parameter("v", "q"), expected)


def test_url_decode_rejects_malformed_escapes_and_invalid_utf8(spark):
    valid_cases = {
        "a+b%2B": "a b+",
        "%F0%9F%98%80é": "😀é",
        "%ef%bf%bd\ufffd": "\ufffd\ufffd",
    }
    # Synthetic, deliberately malformed encodings.
    invalid_cases = dict.fromkeys(
        ["%", "%4", "%+1", "%zz", "%C3", "%C3%EF%BF%BD", "%C0%80", "%ED%A0%80"]
    )
    check(spark, urls.strict_url_decode(F.col("v")), valid_cases | invalid_cases)


def test_url_decode_matches_python_on_short_strings(spark):
    def decode_with_urllib(encoded):
        try:
            decoded = unquote_to_bytes(encoded.replace("+", " ")).decode()
        except UnicodeDecodeError:
            return None
        return None if "%" in re.sub("%[0-9A-Fa-f]{2}", "", encoded) else decoded

    tokens = [
        "",
        "%",
        "+",
        "-",
        "4",
        "é",
        "%C3",
        "%a9",
        "%EF",
        "%BF",
        "%BD",
        "%F0",
        "%9F",
        "%ED",
    ]
    inputs = {"".join(parts) for parts in product(tokens, repeat=4)}
    check(
        spark,
        urls.strict_url_decode(F.col("v")),
        {value: decode_with_urllib(value) for value in inputs},
    )
