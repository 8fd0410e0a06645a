"""Comparing tag strategies by the term model that each gives."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.arrays import make_nested_literal, array_sum
from marquee.functions.numbers import round_for_comparison
from marquee.operators.ranking import top_n_rows
from marquee.operators.staging import materialise_with_metrics
from marquee.operators.tfidf import TfidfSettings, Vocabulary
from marquee.plans.features.lexicon import Lexicon
from marquee.plans.features.tags import PART_COLUMNS, STRATEGIES
from marquee.plans.model.content_model import TermCounts
from marquee.session import run_concurrently

STUDY_SETTINGS = TfidfSettings(max_terms=5000, sublinear=False)


def compare_similarities(content: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Per strategy: vocabulary size, terms per movie, and how similar all movies are to the one with the least id."""

    def summarise(scored: DataFrame, vocabulary: Vocabulary) -> DataFrame:
        return scored.agg(
            F.lit(vocabulary.size).cast("bigint").alias("vocabulary_size"),
            F.avg(F.size("term_ids")).alias("avg_terms"),
            F.avg("similarity").alias("avg_similarity"),
            F.min("similarity").alias("min_similarity"),
            F.max("similarity").alias("max_similarity"),
        )

    return _evaluate_strategies(content, lexicon, summarise)


def compare_neighbours(content: DataFrame, lexicon: Lexicon, k: int = 10) -> DataFrame:
    """Per strategy, the k movies most similar to the one with the least id, to compare the strategies by eye."""

    def best(scored: DataFrame, _: Vocabulary) -> DataFrame:
        others = scored.where(F.col("similarity").isNotNull()).select(
            "movie_id", "title", "similarity"
        )
        return top_n_rows(
            others, [round_for_comparison("similarity").desc(), "movie_id"], k
        )

    return _evaluate_strategies(content, lexicon, best)


def _evaluate_strategies(
    content: DataFrame,
    lexicon: Lexicon,
    report: Callable[[DataFrame, Vocabulary], DataFrame],
) -> DataFrame:
    """Fit each strategy on all movies and report on their ``similarity`` to the probe, which is null for itself."""
    parts, measured = materialise_with_metrics(
        content.select("movie_id", "title", *PART_COLUMNS.values()),
        probe=F.min("movie_id"),
    )
    is_probe = F.col("movie_id") == F.lit(measured["probe"])

    def study(strategy: str) -> DataFrame:
        tagged = parts.select(
            "movie_id", "title", STRATEGIES[strategy].tags().alias("tags")
        )
        counts = TermCounts.of(tagged, lexicon, keep_untagged=True)
        vocabulary = counts.vocabulary(STUDY_SETTINGS)
        weighted = vocabulary.weigh(counts.rows, "movie_id")
        dense = [0.0] * (vocabulary.size + 1)
        for term_id, weight in (
            weighted.where(is_probe)
            .select(F.inline(F.arrays_zip("term_ids", "weights")))
            .collect()
        ):
            dense[term_id] = weight
        probe = make_nested_literal(dense, "array<double>")
        similarity = array_sum(
            F.zip_with(
                "term_ids", "weights", lambda term_id, weight: probe[term_id] * weight
            )
        )
        scored = weighted.withColumn("similarity", F.when(~is_probe, similarity))
        return report(scored, vocabulary).select(F.lit(strategy).alias("strategy"), "*")

    return reduce(
        DataFrame.union,
        run_concurrently(
            content.sparkSession, *(partial(study, name) for name in STRATEGIES)
        ),
    )
