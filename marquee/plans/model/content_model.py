"""The content model: a TF-IDF vector per movie, and nearest-neighbour search over those vectors."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.arrays import coalesce_to_empty
from marquee.operators.champions import ApproximationConfig, approximate_nearest
from marquee.operators.clusters import nearest_by_cluster
from marquee.operators.descent import run_nn_descent
from marquee.operators.joins import skew_safe_join
from marquee.operators.ranking import top_n_per_group
from marquee.operators.similarity import nearest
from marquee.operators.staging import (
    keep,
    materialise_with_metrics,
    with_column_no_inline,
)
from marquee.operators.tfidf import (
    TfidfSettings,
    Vocabulary,
    count_terms,
    fit_vocabulary,
)
from marquee.operators.tiles import MATCHES_TYPE
from marquee.operators.vectors import Vectors, explode_matches, drop_self_matches
from marquee.plans.features.lexicon import Lexicon
from marquee.plans.features.tags import build_movie_tags
from marquee.session import run_concurrently
from marquee.sources.files import Location
from marquee.sources.schemas import MOVIE_CARD_COLUMNS, TABLE_SCHEMAS, to_ddl
from marquee.sources.tables import VersionStore

# Maximum number of neighbours that a request may ask for.
MAX_NEIGHBOURS = 50

_PARAMETERS_FILE = "parameters.json"
SAVED_TABLE_SCHEMAS = {
    "movies": f"movie_id bigint, title string, {to_ddl(MOVIE_CARD_COLUMNS)}",
    "lexicon": TABLE_SCHEMAS["lexicon"],
    "vocabulary": "term_id int, term string, doc_count bigint, total_count bigint, idf double",
    "weights": "id bigint, release_year int, fingerprint string, term_ids array<int>, weights array<double>",
    "neighbours": f"id bigint, release_year int, matches {MATCHES_TYPE}",
}


class ModelNotFoundError(FileNotFoundError):
    """Raised when a directory has no fully saved model, or the model lacks a required component."""


@dataclass(frozen=True)
class TermCounts:
    """Term counts of a processed table. ``rows`` covers the ``model_movies`` included out of ``total_movies``."""

    rows: DataFrame
    model_movies: int
    total_movies: int

    @classmethod
    def of(
        cls, processed_df: DataFrame, lexicon: Lexicon, keep_untagged: bool = False
    ) -> TermCounts:
        """Count the terms in each row's ``tags``. Movies without tags are excluded unless ``keep_untagged`` is set."""
        flagged_df = processed_df.withColumn(
            "_in_model", (F.col("tags") != "") | F.lit(keep_untagged)
        )
        term_counts_df = count_terms(
            lexicon.tokenise_for_weighting(flagged_df, "movie_id", "tags", "tokens")
        ).drop("tags")
        materialised_df, metrics = materialise_with_metrics(
            term_counts_df, in_model=F.count_if("_in_model"), total=F.count("*")
        )
        return cls(
            materialised_df.where("_in_model").drop("_in_model"),
            metrics["in_model"],
            metrics["total"],
        )

    def vocabulary(self, settings: TfidfSettings = TfidfSettings()) -> Vocabulary:
        return Vocabulary(
            fit_vocabulary(self.rows, self.model_movies, settings), settings.sublinear
        )


@dataclass(frozen=True)
class ContentModel:
    """A fitted or loaded model. Only a loaded model has a ``path`` and can have precomputed ``stored_lists``.

    ``gapless_lists`` means those neighbour lists are unmodified exact search results, so they omit no peer
    (a movie with the same release year) that fits within the list's limit.
    """

    movies: DataFrame
    lexicon: Lexicon
    vocabulary: Vocabulary
    vectors: Vectors
    settings: TfidfSettings
    total_movies: int
    has_cards: bool
    stored_lists: DataFrame | None = None
    approximation: ApproximationConfig | None = None
    clustered_shards: bool = False
    path: str | None = None
    cards_replaced: bool = False
    gapless_lists: bool = False

    @classmethod
    def fit(
        cls,
        processed_df: DataFrame,
        lexicon: Lexicon,
        settings: TfidfSettings = TfidfSettings(),
    ) -> ContentModel:
        """Fit on movie_id, title and tags. Without the card columns, requests that need them cannot be served."""
        input_columns = processed_df.columns
        card_columns = [
            (F.col(name) if name in input_columns else F.lit(None))
            .cast(sql_type)
            .alias(name)
            for name, sql_type in MOVIE_CARD_COLUMNS.items()
        ]
        counts = TermCounts.of(
            processed_df.select(
                F.col("movie_id").cast("bigint"), "title", "tags", *card_columns
            ),
            lexicon,
        )
        vocabulary = counts.vocabulary(settings)
        weights_df = vocabulary.weigh(counts.rows, "movie_id").select(
            F.col("movie_id").alias("id"),
            F.year("release_date").alias("release_year"),
            "term_ids",
            "weights",
        )
        movies_df = counts.rows.select("movie_id", "title", *MOVIE_CARD_COLUMNS)
        has_cards = MOVIE_CARD_COLUMNS.keys() <= set(input_columns)
        return cls(
            movies_df,
            lexicon,
            vocabulary,
            Vectors.kept(weights_df),
            settings,
            counts.total_movies,
            has_cards,
        )

    @property
    def movie_count(self) -> int:
        return self.vectors.count

    def movies_with_cards(self) -> DataFrame:
        """Return the movies with their dates, votes and genres. Raise if the model was trained without them."""
        if not self.has_cards:
            raise ModelNotFoundError(
                "This model has no dates, votes and genres; train it again with the catalogue."
            )
        return self.movies

    def vectorise(self, texts_df: DataFrame, key_col: str, text_col: str) -> Vectors:
        """Vectorise new texts, one per ``key_col``, with the fitted vocabulary. Out-of-vocabulary terms are ignored."""
        documents_df = texts_df.select(
            F.col(key_col).alias("id"), F.col(text_col).alias("text")
        )
        term_counts_df = count_terms(
            self.lexicon.tokenise_for_weighting(documents_df, "id", "text", "tokens")
        )
        return Vectors.kept(
            self.vocabulary.weigh(term_counts_df, "id").select(
                "id", "term_ids", "weights"
            )
        )

    def neighbour_lists(
        self, k: int = MAX_NEIGHBOURS, query_ids_df: DataFrame | None = None
    ) -> DataFrame:
        """Return the k nearest neighbours as ``matches`` for each movie ``id``, or only those in ``query_ids_df``."""
        if self.stored_lists is None or k > MAX_NEIGHBOURS:
            queries = (
                self.vectors
                if query_ids_df is None
                else self.vectors.only(query_ids_df)
            )
            return drop_self_matches(
                self._search(queries, self.vectors, k + 1), k
            ).select("id", "matches")
        lists_df = (
            self.stored_lists
            if query_ids_df is None
            else self.stored_lists.join(query_ids_df, "id", "left_semi")
        )
        return lists_df.select("id", F.slice("matches", 1, k).alias("matches"))

    def neighbours(
        self, k: int = MAX_NEIGHBOURS, query_ids_df: DataFrame | None = None
    ) -> DataFrame:
        """Return ``neighbour_lists`` exploded into rows of movie_id, rank, neighbour_id and similarity."""
        return to_neighbour_rows(self.neighbour_lists(k, query_ids_df))

    def neighbours_of_unseen(self, movies_df: DataFrame, k: int) -> DataFrame:
        """Return neighbour rows for catalogue movies outside the training set, without updating the model."""
        unseen_vectors = self.vectorise(
            build_movie_tags(movies_df, self.lexicon), "movie_id", "tags"
        )
        return to_neighbour_rows(nearest(unseen_vectors, self.vectors, k))

    def serving_lists(self) -> DataFrame:
        """Return each movie's neighbours, flagging those with the same release year as peers.

        Each list extends until it has ``MAX_NEIGHBOURS`` non-peers, so excluding the year never leaves it short.
        """
        if self.stored_lists is not None:
            return self.stored_lists
        return self._dated_lists(self.vectors, self.vectors)

    def fillers(self) -> list[dict[str, int | None]]:
        """Return the ``id`` and ``year`` of all candidate movies for padding a short neighbour list.

        Lists are padded with zero-similarity movies in id order. A list needs at most the 51 lowest ids outside one
        year, and those are among the lowest 102 once every year is limited to its own lowest 51.
        """
        max_per_year = MAX_NEIGHBOURS + 1
        years_df = self.movies.select(
            F.col("movie_id").alias("id"), F.year("release_date").alias("year")
        )
        candidates_df = (
            top_n_per_group(years_df, ["year"], ["id"], max_per_year)
            .drop("rank")
            .orderBy("id")
            .limit(2 * max_per_year)
        )
        return [row.asDict() for row in candidates_df.collect()]

    def _dated_lists(self, queries: Vectors, items: Vectors) -> DataFrame:
        cohort_items = items.with_cohort(F.col("release_year"))
        cohort_queries = (
            cohort_items
            if queries is items
            else queries.with_cohort(F.col("release_year"))
        )
        return drop_self_matches(
            self._search(cohort_queries, cohort_items, MAX_NEIGHBOURS + 1)
        ).select("id", "release_year", "matches")

    def with_cards(
        self, movies_df: DataFrame, exclude_year_ids_df: DataFrame
    ) -> ContentModel:
        """Return a copy of this loaded model with the card columns from ``movies_df``, without retraining.

        New release dates change which neighbours share a year, so peer flags are recomputed for the ids in
        ``exclude_year_ids_df``, which will be queried with their year excluded. Lists that end up too short are
        rebuilt by searching the saved vectors.
        """
        years_df = movies_df.select(
            F.col("movie_id").alias("id"), F.year("release_date").alias("release_year")
        )
        items = replace(
            self.vectors,
            rows=self.vectors.rows.drop("release_year").join(years_df, "id"),
        )
        pending_ids_df = (
            exclude_year_ids_df.select("id")
            .distinct()
            .join(years_df.dropna(), "id", "left_semi")
        )
        top_matches = F.slice("matches", 1, MAX_NEIGHBOURS)
        unflagged_matches = F.transform(
            top_matches, lambda match: match.withField("is_peer", F.lit(False))
        )
        lists_df = years_df.join(
            self.serving_lists().select("id", unflagged_matches.alias("matches")), "id"
        )
        if self.gapless_lists and self.stored_lists is not None:
            refreshed_df = keep(
                _refresh_peer_flags(
                    self.stored_lists.join(pending_ids_df, "id", "left_semi"),
                    years_df.dropna(),
                )
            )
            lists_df = refreshed_df.union(
                lists_df.join(refreshed_df, "id", "left_anti")
            )
            pending_ids_df = pending_ids_df.join(refreshed_df, "id", "left_anti")
        queries = items.only(pending_ids_df)
        if queries.count:
            lists_df = keep(self._dated_lists(queries, items)).union(
                lists_df.join(queries.rows, "id", "left_anti")
            )
        updated_model = replace(
            self,
            movies=movies_df.select(self.movies.columns),
            has_cards=True,
            cards_replaced=True,
        )
        return replace(updated_model, stored_lists=lists_df, gapless_lists=False)

    def approximated(self, approximation: ApproximationConfig | None) -> ContentModel:
        """Return a copy that searches champion lists, refined by NN-descent to a target recall; ``None`` is exact."""
        return replace(self, approximation=approximation, stored_lists=None)

    def clustered(self) -> ContentModel:
        """Return a copy whose exact search is sharded by content cluster. The results are unchanged."""
        return replace(self, clustered_shards=True)

    def _search(self, queries: Vectors, items: Vectors, k: int) -> DataFrame:
        config = self.approximation
        if config is None and self.clustered_shards:
            return nearest_by_cluster(queries, items, k).matched
        if config is None:
            return nearest(queries, items, k)
        if config.recall and queries is items:
            return run_nn_descent(items, k, config.recall, config.sample_size).matched
        return approximate_nearest(queries, items, k, config)

    def write(self, path: str, with_neighbours: bool = True) -> None:
        """Write the tables and parameters to a new directory. A search-only model does not need neighbours."""
        spark = self.movies.sparkSession
        table_builders = {
            "movies": lambda: self.movies,
            "lexicon": lambda: self.lexicon.words,
            "vocabulary": lambda: self.vocabulary.terms,
            "weights": lambda: self.vectors.rows,
            **({"neighbours": self.serving_lists} if with_neighbours else {}),
        }

        def write_table(name: str) -> None:
            table_builders[name]().write.parquet(f"{path}/{name}")

        run_concurrently(
            spark, *(partial(write_table, name) for name in table_builders)
        )
        parameters = {
            "tfidf": asdict(self.settings),
            "neighbours_per_movie": MAX_NEIGHBOURS if with_neighbours else 0,
            "approximation": self.approximation and asdict(self.approximation),
            "gapless_lists": (
                self.approximation is None
                if self.stored_lists is None
                else self.gapless_lists
            ),
            "has_cards": self.has_cards,
            "total_movies": self.total_movies,
            "model_movies": self.vectors.count,
            "nonzero_weights": self.vectors.entries,
            "squared_vector_sizes": self.vectors.squared_sizes,
        }
        (Location(spark, path) / _PARAMETERS_FILE).create(
            json.dumps(parameters, indent=2)
        )

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> ContentModel:
        """Read a model saved by ``write``. Tables are read lazily."""
        parameters = json.loads((Location(spark, path) / _PARAMETERS_FILE).read_text())

        def read_table(name: str) -> DataFrame:
            return spark.read.schema(SAVED_TABLE_SCHEMAS[name]).parquet(
                f"{path}/{name}"
            )

        settings = TfidfSettings(**parameters["tfidf"])
        vector_stats = (
            parameters[name]
            for name in ("model_movies", "nonzero_weights", "squared_vector_sizes")
        )
        return cls(
            movies=read_table("movies"),
            lexicon=Lexicon(read_table("lexicon")),
            vocabulary=Vocabulary(read_table("vocabulary"), settings.sublinear),
            vectors=Vectors(read_table("weights"), *vector_stats),
            settings=settings,
            total_movies=parameters["total_movies"],
            has_cards=parameters["has_cards"],
            stored_lists=(
                read_table("neighbours") if parameters["neighbours_per_movie"] else None
            ),
            approximation=parameters["approximation"]
            and ApproximationConfig(**parameters["approximation"]),
            path=path,
            gapless_lists=parameters.get("gapless_lists", False),
        )

    def save(self, model_dir: str, with_neighbours: bool = True) -> None:
        """Publish the model as the latest version in ``model_dir``."""
        with VersionStore(self.movies.sparkSession, model_dir).writing() as path:
            self.write(path, with_neighbours)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> ContentModel:
        """Load the latest fully saved model version from ``model_dir``."""
        return cls.read(spark, get_latest_model_path(spark, model_dir))


def _refresh_peer_flags(lists_df: DataFrame, years_df: DataFrame) -> DataFrame:
    """Recompute the peer flags of gapless serving lists from ``years_df`` and return the lists that remain complete.

    A gapless list contains every match up to the position where it reaches its limit of either peers or non-peers.
    """

    def get_positions(is_peer: bool) -> Column:
        return F.array_compact(
            F.transform(
                "matches", lambda match, i: F.when(match["is_peer"] == is_peer, i + 1)
            )
        )

    def with_peer_flag(match: Column) -> Column:
        return match.withField(
            "is_peer", F.array_contains(coalesce_to_empty(F.col("peers")), match["id"])
        )

    last_non_peer_pos = F.when(
        F.size(get_positions(False)) >= MAX_NEIGHBOURS,
        F.array_max(get_positions(False)),
    )
    prefix_end = F.least(
        F.get(get_positions(True), MAX_NEIGHBOURS - 1), last_non_peer_pos
    )
    lists_with_year_df = keep(
        years_df.join(lists_df.select("id", "matches"), "id").withColumn(
            "end", prefix_end
        )
    )
    exploded_df = lists_with_year_df.select(
        F.col("id").alias("owner"), "release_year", F.explode("matches.id").alias("id")
    )
    same_year_df = skew_safe_join(
        exploded_df, years_df, ["id", "release_year"], "left_semi"
    )
    peers_df = (
        same_year_df.groupBy("owner").agg(F.collect_list("id")).toDF("id", "peers")
    )
    flagged_prefix = F.transform(
        F.slice("matches", 1, F.coalesce("end", F.size("matches"))), with_peer_flag
    )
    refreshed_df = with_column_no_inline(
        lists_with_year_df.join(peers_df, "id", "left"), "known", flagged_prefix
    )
    has_enough_non_peers = (
        F.size(F.filter("known", lambda match: ~match["is_peer"])) >= MAX_NEIGHBOURS
    )
    return refreshed_df.where(F.col("end").isNull() | has_enough_non_peers).select(
        "id", "release_year", F.col("known").alias("matches")
    )


def get_latest_model_path(spark: SparkSession, model_dir: str) -> str:
    """Return the path of the latest fully saved model version in ``model_dir``."""
    latest = VersionStore(spark, model_dir).latest()
    if latest is None:
        raise ModelNotFoundError(
            f"No model has been saved to {model_dir}; train one first."
        )
    return latest.path


def to_neighbour_rows(matches_df: DataFrame) -> DataFrame:
    """Explode match lists into rows of movie_id, rank, neighbour_id and similarity."""
    return explode_matches(matches_df, "movie_id", "neighbour_id", "similarity")
