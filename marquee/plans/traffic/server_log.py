"""Parse raw server log lines into typed events. Malformed lines never fail the job."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.clock import DATE_PATTERN, TIME_PATTERN
from marquee.operators.staging import with_column_no_inline

# Log line format: "time - logger - level - message".
_HEADER_PATTERN = rf"\A{DATE_PATTERN} {TIME_PATTERN},[0-9]{{3}} - [^ ]+ - [^ ]+ - "
_TIMESTAMP_LENGTH = len("yyyy-MM-dd HH:mm:ss,SSS")
_SECONDS_PATTERN = r"([0-9]+\.[0-9]{3})s"
# The message regex for each event kind, and the field names of its capture groups.
_MESSAGE_PATTERNS = {
    "request": (r"Request: ([A-Z]+) (/.*)", ("http_method", "url_path")),
    "response": (
        rf"Response: ([0-9]{{3}}) - Time: {_SECONDS_PATTERN} - Path: (/.*)",
        ("status_code", "seconds", "url_path"),
    ),
    "error": (rf"Error: (.*) - Time: {_SECONDS_PATTERN}", ("error_text", "seconds")),
}
_FIELD_TYPES = {
    "http_method": "string",
    "url_path": "string",
    "status_code": "int",
    "seconds": "double",
    "error_text": "string",
}


def _anchor_pattern(pattern: str) -> str:
    return rf"(?s)\A{pattern}\z"


@cache
def _extract_field(name: str) -> Column:
    candidates = (
        F.when(
            F.col("kind") == kind,
            F.regexp_extract(
                "message", _anchor_pattern(pattern), fields.index(name) + 1
            ),
        )
        for kind, (pattern, fields) in _MESSAGE_PATTERNS.items()
        if name in fields
    )
    return F.coalesce(*candidates).cast(_FIELD_TYPES[name]).alias(name)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Classify each line by ``kind`` (request, response, error, other or unreadable) and extract its fields."""
    header = F.col("header")
    with_header = with_column_no_inline(
        lines, "header", F.regexp_extract("line_text", _HEADER_PATTERN, 0)
    )
    timestamp_str = F.replace(
        F.substring(header, 1, _TIMESTAMP_LENGTH), F.lit(","), F.lit(".")
    )
    parsed = with_column_no_inline(
        with_header, "ts", timestamp_str.try_cast("timestamp_ntz")
    ).withColumn("message", F.substr("line_text", F.length(header) + 1))
    kind = F.when(F.col("ts").isNull(), "unreadable")
    for name, (pattern, _) in _MESSAGE_PATTERNS.items():
        kind = kind.when(F.col("message").rlike(_anchor_pattern(pattern)), name)
    level = F.when(F.col("ts").isNotNull(), F.split_part(header, F.lit(" "), F.lit(-3)))
    return with_column_no_inline(parsed, "kind", kind.otherwise("other")).select(
        "line_id",
        "kind",
        "ts",
        level.alias("log_level"),
        *map(_extract_field, _FIELD_TYPES),
    )


def normalise_route(path: Column) -> Column:
    """Replace each numeric path segment with '{id}', so that calls for different movies aggregate under one route."""
    return F.regexp_replace(path, r"(?<=/)[0-9]++(?=/|\z)", "{id}")
