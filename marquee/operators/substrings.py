"""A substring join ("the text contains the pattern"), implemented as an equi-join on n-grams.

Each text is exploded into n-grams up to a fixed width, so the work is linear in the total text length regardless of
the number of patterns. A pattern within that width is an n-gram itself; a longer one is looked up by its rarest n-gram.
Every candidate is then verified in full, so n-grams can be hashes of UTF-8 bytes, which are cheap to slice and shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.arrays import let, make_nested_literal
from marquee.operators.joins import skew_safe_join
from marquee.operators.ranking import first_per_group
from marquee.operators.staging import (
    broadcast_if_small,
    materialise_with_metrics,
    choose_task_count,
)
from marquee.session import run_concurrently

NGRAM_BYTES = 12
# Each byte starts up to 12 n-grams, so tasks get far less text than a default shuffle partition would hold.
_BYTES_PER_TASK = (20_000, 2_000_000)


def _explode_ngrams(
    df: DataFrame, id_col: str, text_col: str, widths: Sequence[int]
) -> DataFrame:
    """Return each row's ``id_col`` with the hash (``_piece``) of every distinct n-gram of the given widths in its text.

    The text column is dropped because repeating a long text for every n-gram would take quadratic space.
    """
    width = F.col("_width")
    text_bytes = F.octet_length(text_col)

    def hash_ngrams(encoded: Column) -> Column:
        starts = F.sequence(F.lit(1), text_bytes - width + 1)
        return F.array_distinct(
            F.transform(
                starts, lambda start: F.xxhash64(F.substring(encoded, start, width))
            )
        )

    with_widths = df.withColumn(
        "_width", F.explode(make_nested_literal(list(widths), "array<int>"))
    ).where(width <= text_bytes)
    return with_widths.select(
        id_col,
        F.explode(let(F.col(text_col).cast("binary"), hash_ngrams)).alias("_piece"),
    )


def contains_join(
    patterns: DataFrame,
    pattern_col: str,
    texts: DataFrame,
    text_col: str,
    width: int = NGRAM_BYTES,
) -> DataFrame:
    """Join each row of ``texts`` to every distinct pattern that its ``text_col`` contains as a literal substring."""
    spark = texts.sparkSession
    pattern_bytes = F.octet_length(pattern_col)
    row_id = F.monotonically_increasing_id()
    distinct_patterns = (
        patterns.select(pattern_col).dropna().distinct().withColumn("_pattern", row_id)
    )
    widths = F.collect_set(F.least(pattern_bytes, F.lit(width)))
    long_bytes = F.sum(F.when(pattern_bytes > width, pattern_bytes))
    (patterns_df, pattern_metrics), (texts_df, text_metrics) = run_concurrently(
        spark,
        lambda: materialise_with_metrics(
            distinct_patterns, count=F.count("*"), widths=widths, long_bytes=long_bytes
        ),
        lambda: materialise_with_metrics(
            texts.withColumn("_text", row_id), size=F.sum(F.octet_length(text_col))
        ),
    )
    partitioned_texts = texts_df.repartition(
        choose_task_count(spark, text_metrics["size"] or 0, *_BYTES_PER_TASK)
    )
    pattern_hash = F.xxhash64(F.col(pattern_col).cast("binary")).alias("_piece")
    lookup_keys = patterns_df.where(pattern_bytes <= width).select(
        "_pattern", pattern_hash
    )
    if pattern_metrics["long_bytes"]:
        pattern_ngrams = _explode_ngrams(
            patterns_df.where(pattern_bytes > width), "_pattern", pattern_col, [width]
        )
        ngram_filter = broadcast_if_small(
            pattern_ngrams.select("_piece"), pattern_metrics["long_bytes"]
        )
        text_ngrams = _explode_ngrams(
            partitioned_texts, "_text", text_col, [width]
        ).join(ngram_filter, "_piece", "left_semi")
        ngram_counts = skew_safe_join(
            pattern_ngrams, text_ngrams.groupBy("_piece").count(), ["_piece"], "left"
        )
        rarest_ngrams = first_per_group(
            ngram_counts, ["_pattern"], [F.asc_nulls_first("count"), "_piece"]
        )
        lookup_keys = lookup_keys.union(rarest_ngrams.select("_pattern", "_piece"))
    ngram_index = _explode_ngrams(
        partitioned_texts, "_text", text_col, sorted(pattern_metrics["widths"])
    )
    # Spark's size estimate ignores the growth of the exploded index, so choose the join strategy explicitly.
    lookup_keys = broadcast_if_small(lookup_keys, pattern_metrics["count"])
    candidates = skew_safe_join(ngram_index, lookup_keys, ["_piece"])
    pairs = skew_safe_join(
        skew_safe_join(candidates, patterns_df, ["_pattern"]), texts_df, ["_text"]
    )
    return pairs.where(F.col(text_col).contains(F.col(pattern_col))).select(
        *texts.columns, pattern_col
    )
