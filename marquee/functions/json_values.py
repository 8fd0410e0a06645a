"""Strictly typed access to JSON using Spark's variant type.

``from_json`` is too permissive for validation: it coerces 5 to the string '5' and ignores trailing text.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from marquee.functions.arrays import let


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Configure the session to accept JSON objects with duplicate keys, keeping the last value.

    Such objects are valid JSON, but Spark treats them as malformed by default.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_strict_json(text: Column) -> Column:
    """Parse the text into a variant if it is exactly one valid JSON value; return null otherwise.

    Spark stops parsing after the first value. To detect trailing content, the text is wrapped in an array with
    its own hash appended as a sentinel. The sentinel is the second element only if the text is a single value.
    """
    sentinel = F.xxhash64(text).cast("string")
    return let(
        F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))),
        lambda pair: F.when(
            F.try_variant_get(pair, "$[1]", "string") == sentinel,
            F.try_variant_get(pair, "$[0]", "variant"),
        ),
    )


def is_present(value: Column) -> Column:
    """Return whether the value is neither SQL null nor JSON null."""
    return value.isNotNull() & ~F.is_variant_null(value)


def elements(value: Column) -> Column:
    """Cast a JSON array to an array of variants; return null for any other value."""
    return value.try_cast("array<variant>")


def members(value: Column) -> Column:
    """Cast a JSON object to a map of variants; return null for any other value."""
    return value.try_cast("map<string,variant>")


def strict_cast(value: Column, sql_type: str) -> Column:
    """Cast a JSON scalar to ``sql_type``; return null if it would need type coercion or is out of range."""
    actual_type = F.schema_of_variant(value)
    if sql_type.startswith("decimal"):
        is_compatible = actual_type.isin("BIGINT", "DOUBLE") | actual_type.startswith(
            "DECIMAL"
        )
    else:
        is_compatible = actual_type == (
            "BIGINT" if sql_type == "int" else sql_type.upper()
        )
    return F.when(is_compatible, value.try_cast(sql_type))
