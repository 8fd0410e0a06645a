"""User and movie biases: the ridge regression rating ~ mean + user bias + movie bias, solved to convergence.

Given the movie biases, each user's bias has a closed form. Eliminating them leaves a symmetric positive
definite system S x = b in the movie biases, which is solved by preconditioned conjugate gradients. All vectors are
DataFrames; an iteration is two joins with pre-aggregation, and only a few sums reach the driver. The ratings are not
reshuffled per iteration: small vectors are broadcast, and for large ones the ratings are partitioned once by join key.

Raising all movie biases while lowering all user biases barely changes the fit, and that direction alone would take
dozens of iterations to converge. The preconditioner solves for it directly, on top of the usual diagonal scaling.
"""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.numbers import hash_bucket
from marquee.operators.joins import skew_safe_join
from marquee.operators.staging import (
    is_broadcastable,
    keep,
    materialise_with_metrics,
    choose_task_count,
)
from marquee.sources.tables import empty_dataframe

BIAS_SCHEMA = (
    "entity string, entity_id bigint, rating_count bigint, expected_rating double"
)
# A user or movie with more ratings than this is salted over several partitions.
RATINGS_PER_SALT = 100_000
_RATINGS_PER_TASK = (10_000, 4_000_000)


class ConvergenceError(RuntimeError):
    """Raised when the solver does not reach the tolerance within the maximum number of iterations."""


class _RatingGraph:
    """Bipartite user-movie rating graph, with the joins and aggregations used for matrix-vector products."""

    def __init__(self, ratings: DataFrame, penalty: float):
        self.penalty = penalty
        self.edges, metrics = materialise_with_metrics(
            ratings.select("user_id", "movie_id", "rating"),
            mean=F.avg("rating"),
            count=F.count("*"),
        )
        self.mean = metrics["mean"]
        self.deviation = F.col("rating") - F.lit(self.mean)
        self._tasks = choose_task_count(
            ratings.sparkSession, metrics["count"], *_RATINGS_PER_TASK
        )
        self._partitioned: dict[str, DataFrame] = {}

    def with_values(self, values: DataFrame, key: str, count: int) -> DataFrame:
        """Join the edges with ``values``, which must be unique on ``key`` and have a ``rating_count`` column."""
        if is_broadcastable(count):
            return self.edges.join(F.broadcast(values.drop("rating_count")), key)
        num_salts = F.ceil(F.col("rating_count") / RATINGS_PER_SALT)
        join_keys = [key, "salt"]
        if key not in self._partitioned:
            counted_df = skew_safe_join(
                self.edges, values.select(key, "rating_count"), [key]
            )
            salted_df = counted_df.withColumn(
                "salt", hash_bucket(num_salts, "user_id", "movie_id")
            ).drop("rating_count")
            # Unlike a checkpoint, a cache preserves partitioning. Lost partitions are recomputed from the stored edges.
            self._partitioned[key] = (
                salted_df.repartition(self._tasks, *join_keys)
                .sortWithinPartitions(join_keys)
                .cache()
            )
        replicated_df = values.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        ).drop("rating_count")
        return self._partitioned[key].join(
            replicated_df.repartition(self._tasks, *join_keys).hint("merge"), join_keys
        )

    def close(self) -> None:
        for edges_df in self._partitioned.values():
            edges_df.unpersist()

    def shrunk_means(self, edges_df: DataFrame, value: Column) -> DataFrame:
        """Return each user's ``rating_count`` and the L2-regularised mean of ``value`` as ``user_value``."""
        return edges_df.groupBy("user_id").agg(
            F.count("*").alias("rating_count"),
            (F.sum(value) / (F.count("*") + self.penalty)).alias("user_value"),
        )


def fit_biases(
    ratings: DataFrame,
    penalty: float = 10.0,
    tolerance: float = 1e-6,
    max_iterations: int = 500,
) -> DataFrame:
    """Return entity, entity_id, rating_count and expected_rating (global mean plus bias) for each user and each movie.

    Iteration stops one step after every bias is provably within ``tolerance`` of the optimum.
    """
    if not penalty > 0:
        raise ValueError("The penalty must be above 0, or the biases are not unique.")
    with closing(_RatingGraph(ratings, float(penalty))) as graph:
        if graph.mean is None:
            return empty_dataframe(ratings.sparkSession, BIAS_SCHEMA)
        movies_df, movie_count = _solve_movie_biases(graph, tolerance, max_iterations)
        edges_df = graph.with_values(
            movies_df.select("movie_id", "rating_count", "bias"),
            "movie_id",
            movie_count,
        )
        users_df = keep(
            graph.shrunk_means(
                edges_df, graph.deviation - F.col("bias")
            ).withColumnRenamed("user_value", "bias")
        )

    def to_bias_rows(df: DataFrame, entity: str) -> DataFrame:
        return df.select(
            F.lit(entity).alias("entity"),
            F.col(f"{entity}_id").alias("entity_id"),
            "rating_count",
            (F.col("bias") + graph.mean).alias("expected_rating"),
        )

    return to_bias_rows(users_df, "user").union(to_bias_rows(movies_df, "movie"))


def _solve_movie_biases(
    graph: _RatingGraph, tolerance: float, max_iterations: int
) -> tuple[DataFrame, int]:
    count, residual, direction, matvec = map(
        F.col, ["rating_count", "residual", "direction", "image"]
    )
    diagonal = count + graph.penalty
    users_df, user_metrics = materialise_with_metrics(
        graph.shrunk_means(graph.edges, graph.deviation),
        count=F.count("*"),
        mass=F.sum(count / diagonal),
    )
    rhs_df = (
        graph.with_values(users_df, "user_id", user_metrics["count"])
        .groupBy("movie_id")
        .agg(
            F.count("*").alias("rating_count"),
            F.sum(graph.deviation - F.col("user_value")).alias("residual"),
        )
    )
    state_df, movie_metrics = materialise_with_metrics(
        rhs_df, count=F.count("*"), residual=F.sum(residual)
    )
    # The sum of all entries of S, i.e. the curvature along a uniform shift of all movie biases.
    shift_curvature = graph.penalty * (movie_metrics["count"] + user_metrics["mass"])
    initial_direction = (
        residual / diagonal + movie_metrics["residual"] / shift_curvature
    )
    state_df = state_df.withColumns(
        {"bias": F.lit(0.0), "direction": initial_direction}
    )
    # With r = residual and q = S * direction, these give the step size and, by expanding r - step * q, the next direction.
    aggregates = {
        "worst": F.max(F.abs(residual)),
        "curvature": F.sum(direction * matvec),
        "r": F.sum(residual),
        "q": F.sum(matvec),
        "rr": F.sum(residual * residual / diagonal),
        "rq": F.sum(residual * matvec / diagonal),
        "qq": F.sum(matvec * matvec / diagonal),
    }
    for _ in range(max_iterations):
        state_df, metrics = materialise_with_metrics(
            _with_matvec_product(
                graph, state_df, movie_metrics["count"], user_metrics["count"]
            ),
            **aggregates,
        )
        # rho is the dot product of the residual and the preconditioned residual.
        rho = metrics["rr"] + metrics["r"] ** 2 / shift_curvature
        step = rho / metrics["curvature"] if metrics["curvature"] > 0 else 0.0
        state_df = state_df.withColumns(
            {
                "bias": F.col("bias") + step * direction,
                "residual": residual - step * matvec,
            }
        )
        # S is diagonally dominant with a margin of the penalty, so the error is at most max(|residual|) / penalty.
        if metrics["worst"] <= tolerance * graph.penalty:
            return state_df, movie_metrics["count"]
        residual_sum = metrics["r"] - step * metrics["q"]
        next_rho = (
            metrics["rr"]
            - 2 * step * metrics["rq"]
            + step**2 * metrics["qq"]
            + residual_sum**2 / shift_curvature
        )
        next_direction = (
            residual / diagonal
            + residual_sum / shift_curvature
            + next_rho / rho * direction
        )
        state_df = state_df.withColumn("direction", next_direction).drop("image")
    raise ConvergenceError(
        f"The biases are not within {tolerance} after {max_iterations} iterations"
    )


def _with_matvec_product(
    graph: _RatingGraph, state_df: DataFrame, movie_count: int, user_count: int
) -> DataFrame:
    """Add the ``image`` column, the matrix-vector product of S and the ``direction`` column."""
    movie_edges_df = graph.with_values(
        state_df.select("movie_id", "rating_count", "direction"),
        "movie_id",
        movie_count,
    )
    users_df = graph.shrunk_means(movie_edges_df, F.col("direction"))
    user_edges_df = graph.with_values(users_df, "user_id", user_count).select(
        "movie_id", "user_value"
    )
    # Union the solver state into the aggregation to avoid joining it back afterwards.
    combined_df = user_edges_df.unionByName(state_df, allowMissingColumns=True)
    aggregated_df = combined_df.groupBy("movie_id").agg(
        *(F.sum(name).alias(name) for name in combined_df.columns[1:])
    )
    matvec = (F.col("rating_count") + graph.penalty) * F.col("direction") - F.col(
        "user_value"
    )
    return aggregated_df.withColumn("image", matvec).drop("user_value")
