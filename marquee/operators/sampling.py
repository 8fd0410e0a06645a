"""Draw many independent samples without replacement from one table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.numbers import hash_bucket
from marquee.operators.ordering import with_row_index

ROW_INDEX_COLUMN = "_number"


def draw_samples(
    requests: DataFrame,
    key_col: str,
    size_col: str,
    population: DataFrame,
    id_col: str,
    seed: int,
) -> DataFrame:
    """For each row of ``requests``, sample ``size_col`` distinct rows of ``population`` (all, if it has fewer).

    Returns ``key_col``, a 1-based ``rank`` and the population's columns. The population is indexed by ``id_col``, each
    request selects indices with Floyd's algorithm, and one join fetches the rows, so the work scales with the output.
    Randomness comes from hashing the seed and key, so the result is independent of row order and task retries.
    """
    indexed, population_size = with_row_index(population, [id_col], ROW_INDEX_COLUMN)
    return (
        draw_sample_indices(requests, key_col, size_col, population_size, seed)
        .join(indexed, ROW_INDEX_COLUMN)
        .select(key_col, "rank", *population.columns)
    )


def draw_sample_indices(
    requests: DataFrame, key_col: str, size_col: str, population_size: int, seed: int
) -> DataFrame:
    """Like ``draw_samples``, for an already indexed population.

    Returns ``key_col``, ``rank`` and a ``ROW_INDEX_COLUMN`` value below ``population_size``.
    """
    max_index = F.lit(population_size - 1).cast("bigint")

    def sample_next_index(acc: Column, upper_bound: Column) -> Column:
        candidate = hash_bucket(upper_bound + 1, F.lit(seed), key_col, upper_bound)
        return F.array_append(
            acc,
            F.when(F.array_contains(acc, candidate), upper_bound).otherwise(candidate),
        )

    upper_bounds = F.sequence(
        F.greatest(max_index - F.col(size_col) + 1, F.lit(0)), max_index
    )
    indices = F.aggregate(
        upper_bounds, F.array().cast("array<bigint>"), sample_next_index
    )
    # Floyd's algorithm yields a uniform subset but not a uniform order, so sort the indices by a hash.
    with_sort_key = F.transform(
        indices,
        lambda index: F.struct(
            F.xxhash64(index, key_col, F.lit(seed)), index.alias("number")
        ),
    )
    samples = requests.where(
        F.least(F.col(size_col), F.lit(population_size)) > 0
    ).select(
        key_col,
        F.posexplode(F.sort_array(with_sort_key)["number"]).alias(
            "_place", ROW_INDEX_COLUMN
        ),
    )
    return samples.select(
        key_col, (F.col("_place") + 1).alias("rank"), ROW_INDEX_COLUMN
    )
