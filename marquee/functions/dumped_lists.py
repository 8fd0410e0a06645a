"""Parsers for lists serialised as strings: JSON, Python literals, or loosely formatted bracketed lists."""

from __future__ import annotations

import ast
import json
import warnings
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from marquee.functions.arrays import let
from marquee.functions.json_values import strict_cast, members, parse_strict_json
from marquee.functions.text import strip

# Keys that may hold an object's name, in order of precedence.
NAME_KEYS = ("name", "Name", "actor_name", "character", "keyword")

_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
# Python string literals containing only JSON-compatible escapes or escaped single quotes.
_PLAIN_STRING = r"""'(?:[^'\\]++|\\[\\'nrt])*+'|"(?:[^"\\]++|\\[\\"nrt])*+\""""


def parse_json_or_simple_literal(text: Column) -> Column:
    """Parse JSON, or a Python literal of lists, dicts, plain strings and scalars, into a variant; null otherwise.

    NaN and Infinity are accepted in JSON and become null, as do Python's None, True and False.
    """

    def convert_json_token(token: Column) -> Column:
        return F.when(token.isin("NaN", "Infinity", "-Infinity"), "null").otherwise(
            token
        )

    def convert_python_token(token: Column) -> Column:
        unquoted = F.replace(
            F.substring(token, 2, F.length(token) - 2), F.lit("\\'"), F.lit("'")
        )
        requoted = F.concat(
            F.lit('"'), F.replace(unquoted, F.lit('"'), F.lit('\\"')), F.lit('"')
        )
        return (
            F.when(token.isin("None", "True", "False"), "null")
            .when(token.isin("null", "true", "false", "'", '"'), "invalid")
            .when(token.startswith("'"), requoted)
            .otherwise(token)
        )

    def rewrite_and_parse(
        string_pattern: str, convert_token: Callable[[Column], Column]
    ) -> Column:
        tokens = F.regexp_extract_all(text, F.lit(rf"(?s){string_pattern}|-?\w+|."), 0)
        return let(
            F.array_join(F.transform(tokens, convert_token), ""), parse_strict_json
        )

    lenient_json = F.when(
        text.rlike("NaN|Infinity"), rewrite_and_parse(_JSON_STRING, convert_json_token)
    )
    return F.coalesce(
        parse_strict_json(text),
        lenient_json,
        rewrite_and_parse(_PLAIN_STRING, convert_python_token),
    )


def python_literal_to_json(text: Column) -> Column:
    """Convert a Python literal to JSON, or null if invalid. Values other than lists, dicts and strings become null.

    This is a pandas UDF because only Python can parse the less common forms. Pass null for rows already parsed.
    """

    def to_serialisable(value):
        if isinstance(value, list):
            return [to_serialisable(item) for item in value]
        if isinstance(value, dict):
            return {
                key: to_serialisable(item)
                for key, item in value.items()
                if isinstance(key, str)
            }
        return value if isinstance(value, str) else None

    def convert_literal(source: str) -> str | None:
        try:
            return json.dumps(to_serialisable(ast.literal_eval(source)))
        except (
            ValueError,
            TypeError,
            SyntaxError,
            OverflowError,
            MemoryError,
            RecursionError,
        ):
            return None

    @F.pandas_udf(StringType())
    def convert_literal_udf(texts: pd.Series) -> pd.Series:
        with warnings.catch_warnings(action="ignore"):
            return texts.map(convert_literal, na_action="ignore")

    return convert_literal_udf(text)


def extract_item_name(item: Column) -> Column:
    """Return a JSON string's value, or an object's first non-empty string under ``NAME_KEYS``; null otherwise."""

    def extract_from_object(fields: Column) -> Column:
        return F.coalesce(
            *(
                F.nullif(strict_cast(fields[key], "string"), F.lit(""))
                for key in NAME_KEYS
            )
        )

    return F.coalesce(
        strict_cast(item, "string"), let(members(item), extract_from_object)
    )


def split_bracketed_list(text: Column) -> Column:
    """Split a comma-separated list in square brackets into non-empty, unquoted items; null for any other text."""
    raw_items = F.split(F.substring(text, 2, F.length(text) - 2), ",")
    items = F.array_remove(
        F.transform(raw_items, lambda item: strip(strip(item), "'\"")), ""
    )
    return F.when(text.startswith("[") & text.endswith("]"), items)
