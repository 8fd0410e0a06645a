"""Run the feedback jobs on a directory of input tables. Models and outputs are written to a new workspace."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marquee.operators.staging import keep, spread
from marquee.operators.vectors import explode_matches
from marquee.plans.features.queries import load_lexicon
from marquee.plans.features.tags import build_movie_tags
from marquee.plans.feedback import biases, staleness
from marquee.plans.model.content_model import ContentModel
from marquee.plans.model.queries import fit_content_model
from marquee.plans.profiling.queries import RECENT_SINCE
from marquee.session import new_workspace, run_concurrently
from marquee.sources.datasets import load, table_path

__all__ = [
    "concept_drift",
]

TRAINING_CUTOFF_DATE = date(2024, 9, 16)


def concept_drift(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF_DATE
) -> DataFrame:
    """Return the daily prediction error of a bias model trained on the ratings before the cutoff."""
    return staleness.compute_daily_errors(
        load(spark, data_dir, "ratings"), load(spark, data_dir, "movies"), cutoff
    )
