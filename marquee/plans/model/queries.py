"""Run the model jobs on a directory of input tables. Outputs are written to a new workspace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.numbers import coalesce_to_zero
from marquee.operators.champions import ApproximationConfig
from marquee.operators.pairs import find_similar_pairs
from marquee.operators.staging import keep, spread
from marquee.operators.tfidf import TfidfSettings, fit_vocabulary
from marquee.plans.features.lexicon import Lexicon
from marquee.plans.features.queries import load_lexicon
from marquee.plans.features.tags import clean_content, build_movie_tags
from marquee.plans.ingest.queries import create_catalogue_copy, get_raw_paths
from marquee.plans.model import strategies
from marquee.plans.model.content_model import ContentModel, TermCounts
from marquee.plans.serving.browsing import display_columns
from marquee.session import new_workspace, run_concurrently
from marquee.sources.catalogue import import_catalogue
from marquee.sources.datasets import load, table_path
from marquee.sources.processed import REQUIRED_COLUMNS, read_processed, write_processed
from marquee.sources.schemas import MOVIE_CARD_COLUMNS
from marquee.sources.tables import Table, empty_dataframe

__all__ = [
    "approximate_neighbours",
    "clustered_neighbour_table",
    "neighbour_table",
    "similar_pairs",
    "strategy_probe_neighbours",
    "strategy_similarity_comparison",
    "tfidf_vocabulary",
    "tfidf_weights",
]

APPROXIMATE_SEARCH = ApproximationConfig(recall=0.92, sample_size=1000)
_BOOTSTRAPPED_SCHEMA = """
    movie_id bigint, title string, release_date string, vote_average double, vote_count int, genres string,
    rec_ids array<bigint>"""
_REFRESHED_SCHEMA = """
    movie_id bigint, is_new boolean, tags_length int, term_count int, best_id bigint, best_similarity double"""


def _load_tagged_movies(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Lexicon]:
    lexicon = load_lexicon(spark, data_dir)
    return build_movie_tags(spread(load(spark, data_dir, "movies")), lexicon), lexicon


def _load_term_counts(spark: SparkSession, data_dir: str) -> TermCounts:
    tagged_df, lexicon = _load_tagged_movies(spark, data_dir)
    return TermCounts.of(tagged_df.select("movie_id", "tags"), lexicon)


def _load_study_content(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Lexicon]:
    lexicon = load_lexicon(spark, data_dir)
    return (
        clean_content(
            spread(load(spark, data_dir, "movies")), lexicon, keyword_limit=None
        ),
        lexicon,
    )


def _prepare_training_inputs(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """Write a new processed table and return its path along with the lexicon path."""
    processed_path = new_workspace(spark, "processed")
    write_processed(
        _load_tagged_movies(spark, data_dir)[0].select(
            *REQUIRED_COLUMNS, *MOVIE_CARD_COLUMNS
        ),
        processed_path,
    )
    return processed_path, table_path(data_dir, "lexicon")


def fit_content_model(spark: SparkSession, data_dir: str) -> ContentModel:
    """Fit the content model on the input movies."""
    return ContentModel.fit(*_load_tagged_movies(spark, data_dir))


def tfidf_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's unigrams and bigrams with their counts and inverse document frequencies."""
    counts = _load_term_counts(spark, data_dir)
    return fit_vocabulary(counts.rows, counts.model_movies, TfidfSettings()).drop(
        "term_id"
    )


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's L2-normalised TF-IDF vector as one row per term."""
    counts = _load_term_counts(spark, data_dir)
    entries = F.inline(F.arrays_zip("terms", "term_counts", "weights")).alias(
        "term", "term_count", "weight"
    )
    return (
        counts.vocabulary().weigh(counts.rows, "movie_id").select("movie_id", entries)
    )


def neighbour_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each movie's 50 nearest neighbours to a table and read it back."""
    table = Table(spark, new_workspace(spark, "neighbours"))
    table.replace(fit_content_model(spark, data_dir).neighbours())
    return table.read()


def clustered_neighbour_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``neighbour_table`` rows using clustered shards, pruning shards that cannot contain a neighbour."""
    return fit_content_model(spark, data_dir).clustered().neighbours()


def similar_pairs(
    spark: SparkSession, data_dir: str, min_similarity: float = 0.3
) -> DataFrame:
    """Return all movie pairs with a similarity of at least ``min_similarity``."""
    return find_similar_pairs(
        fit_content_model(spark, data_dir).vectors, min_similarity
    ).toDF("movie_a", "movie_b", "similarity")


def approximate_neighbours(
    spark: SparkSession, data_dir: str, search: ApproximationConfig = APPROXIMATE_SEARCH
) -> DataFrame:
    """Return each movie's ten approximate nearest neighbours, avoiding an all-pairs comparison."""
    return fit_content_model(spark, data_dir).approximated(search).neighbours(10)


def strategy_similarity_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return TF-IDF similarity statistics for each tag strategy."""
    return strategies.compare_similarities(*_load_study_content(spark, data_dir))


def strategy_probe_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of the movie with the lowest id for each tag strategy."""
    return strategies.compare_neighbours(*_load_study_content(spark, data_dir))
