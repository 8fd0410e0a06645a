"""Tests for column expressions against hand-computed expected values."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from marquee.functions import arrays, clock, text
from marquee.functions.dumped_lists import parse_json_or_simple_literal
from marquee.functions.json_values import allow_duplicate_keys, parse_strict_json
from marquee.plans.features.exports import parse_exported_names
from marquee.plans.traffic.server_log import normalise_route
from tests.support import assert_rows_equal, make_df, rows


@pytest.fixture
def check(spark):
    def assert_column_results(column_fn, cases, sql_type="string"):
        input_df = make_df(
            spark,
            f"place int, value {sql_type}",
            enumerate(value for value, _ in cases),
        )
        actual = rows(
            input_df.select("place", column_fn(F.col("value")).alias("result"))
        )
        assert [(cases[i][0], result) for i, result in actual] == cases

    return assert_column_results


@pytest.mark.parametrize(
    "other", [[], [(1, 0.51)], [(2, 0.5)], [(1, None)], [(1, 0.5), (1, 0.5)]]
)
def test_assert_rows_equal_detects_mismatches(other):
    with pytest.raises(AssertionError):
        assert_rows_equal([(1, 0.5)], other)


def test_tokenize_ascii_splits_contractions_and_on_non_alphanumerics(check):
    cases = [
        (None, []),
        ("We CANNOT, won't: x_ray 1984", ["can", "not", "won", "ray", "1984"]),
        ("gonna wannabe écannot", ["gon", "wannabe", "can", "not"]),
        ("caféteria KİNG", ["caf", "teria"]),
    ]
    check(lambda value: text.tokenize_ascii(value, split_contractions=True), cases)


def test_normalise_names_applies_limit_before_cleaning(check):
    cases = [
        (["Zoé Va-Ru", "a"], ["zovaru", "a"]),
        (["!!", "a", "b"], ["a"]),
        ([None, "", "c"], []),
        (None, []),
    ]
    check(lambda names: text.normalise_names(names, 2), cases, "array<string>")


def test_strip_and_word_count_use_unicode_whitespace(check):
    check(text.strip, [("  a  b \n", "a  b"), ("\t ", ""), ("\u200ba", "\u200ba")])
    check(text.word_count, [("a b\tc\n", 3), (" ", 0), ("", 0)])


def test_counts_unigrams_and_bigrams(check):
    cases = [
        (
            ["b", "a", "b", "a"],
            {"items": ["a", "a b", "b", "b a"], "counts": [2, 1, 2, 2]},
        ),
        (["a"], {"items": ["a"], "counts": [1]}),
        ([], {"items": [], "counts": []}),
    ]
    check(
        lambda tokens: arrays.array_value_counts(text.append_bigrams(tokens)),
        cases,
        "array<string>",
    )


def test_iso_parsers_reject_invalid_or_malformed_values(check):
    invalid_dates = [
        "2023-02-29",
        "2024-2-3",
        "0000-01-01",
        "2024-02-29\n",
        "2024-02-29T00",
        "",
        None,
    ]
    check(
        clock.parse_iso_date,
        [
            ("2024-02-29", date(2024, 2, 29)),
            *((value, None) for value in invalid_dates),
        ],
    )
    invalid_timestamps = [
        "2024-03-10T24:00:00",
        "2024-03-10T02:30:60",
        "2024-03-10T02:30:00.1234567",
        "2024-03-10T02:30:00.",
    ]
    valid_case = ("2024-03-10T02:30:00.5", datetime(2024, 3, 10, 2, 30, 0, 500_000))
    check(
        clock.parse_iso_timestamp,
        [valid_case, *((value, None) for value in invalid_timestamps)],
    )


def test_timestamp_arithmetic_ignores_session_time_zone(check):
    in_dst_gap = datetime(2024, 3, 10, 2, 34, 59, 999_999)
    before_epoch = datetime(1969, 12, 31, 23, 59, 0, 1)
    cases = [
        (in_dst_gap, datetime(2024, 3, 10, 2, 30)),
        (before_epoch, datetime(1969, 12, 31, 23, 55)),
    ]
    check(lambda ts: clock.truncate_to_period(ts, 5), cases, "timestamp_ntz")
    check(
        lambda ts: clock.to_utc_ntz(clock.to_instant(ts)),
        [(ts, ts) for ts, _ in cases],
        "timestamp_ntz",
    )


def test_parse_strict_json_requires_exactly_one_valid_value(spark, check):
    allow_duplicate_keys(spark)
    valid = ["null", ' {"a": 1, "a": 2}\n', "[]", '"x"']
    invalid = [
        "",
        "{} x",
        "{}]",
        "1,2",
        "[1,]",
        "['a']",
        "NaN",
        "[01]",
        '"a\nb"',
        "[1",
        None,
    ]
    check(
        lambda value: parse_strict_json(value).isNotNull(),
        [(case, case in valid) for case in valid + invalid],
    )


def test_normalise_route_replaces_only_fully_numeric_segments(check):
    check(
        normalise_route,
        [
            ("/movie/12/34", "/movie/{id}/{id}"),
            ("/v1/7x/7/", "/v1/7x/{id}/"),
            ("/7?k=1", "/7?k=1"),
        ],
    )


def test_parse_exported_names_handles_every_serialisation_format(spark):
    # The malformed lists are synthetic test data.
    cases = {
        '["A B","C"]': "ab c",
        "['A','B']": "a b",
        "['O'Brien', 'B']": "obrien b",
        '[{"name":"x"},{"character":"y"}]': "x y",
        '["a",{"name":"b"},1,null]': "a b",
        '{"name":"z"}': "",
        "": "",
        None: "",
        "[a, b]": "a b",
        "[]": "",
        "[": "",
        "[{'name': 'q'}]": "q",
        "('a','b')": "",
        "['a'], ['b']": "",
        "['a', None, True]": "a",
        "['a' 'b', b'c', ('d',), 1j, '\\x41',]": "ab a",
        '[{"name":"","Name":"n"},{"name":5,"keyword":"José"}]': "n jos",
        '["!!",1,[],null,"a","b"]': "a",
        '[{"name":"Bo"}, NaN, -Infinity, "NaN"]': "bo nan",
        "['a', NaN]": "a nan",
        "['a', null]": "a null",
        " [a,, '' ,b,c,d,e,f] ": "a b c d e",
    }
    exports = [
        {"export_id": i, "movie_id": 1, "movie_cast": raw_cast}
        for i, raw_cast in enumerate(cases)
    ]
    actual = rows(
        parse_exported_names(make_df(spark, "movie_exports", exports)),
        "export_id",
        "cast_names",
    )
    assert dict(zip(cases, (names for _, names in actual))) == cases


def test_simple_python_literals_are_parsed_natively(check):
    supported = {
        "['a', 'b']": '["a","b"]',
        r"""['O\'Brien', "d'Arc", 'a "b" \\']""": r"""["O'Brien","d'Arc","a \"b\" \\"]""",
        "[{'name': 'None', 'id': -1, 'lead': True}, None]": '[{"id":-1,"lead":null,"name":"None"},null]',
    }
    unsupported = [
        "['O'Brien']",
        "[']",
        "['a' 'b']",
        "['\\x41']",
        "['a',]",
        "['a', true]",
        "[-NaN]",
    ]
    check(
        lambda value: F.to_json(parse_json_or_simple_literal(value)),
        [*supported.items(), *((literal, None) for literal in unsupported)],
    )
