"""Which shard holds an item, and at which shard a query starts. That decides the cost of a search, not its result.

A query that starts among the items most like it finds most of its matches at once. Its floor is then nearly final, so
the other shards read fewer postings, score hardly any item in full and send few matches back.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.arrays import make_nested_literal
from marquee.functions.numbers import hash_bucket, integer_divide
from marquee.operators import kernels
from marquee.operators.staging import keep
from marquee.operators.vectors import Vectors
from marquee.session import run_concurrently

# The clusters are fitted on a sample of about so many numbers, 6 MB. Every vector is then put in one.
_SAMPLE_SIZE = 500_000
_CLUSTERS_PER_SHARD = 4
_LEAST_CLUSTERS = 32
_MOST_CLUSTERS = 256


@dataclass(frozen=True)
class ShardLayout:
    """The ``items`` to index, each with its ``shard``, and the distinct ``queries``, each with its ``home`` shard.

    ``home_sizes`` counts the numbers of the queries that start at each shard from 0 on. None starts beyond its end.
    Where the queries are the items, each is at home in its own shard, and ``members`` are the items with their
    ``query`` and the number of their ``copy``.
    """

    items: DataFrame
    queries: DataFrame
    home_sizes: list[int]
    members: DataFrame | None = None

    @classmethod
    def hashed(
        cls, queries: Vectors, items: Vectors, k: int, shards: int
    ) -> ShardLayout:
        """Items placed by id, with all queries starting at the first shard. It takes no job to set up."""
        sharded = (
            items.first_copies(k)
            .drop("fingerprint")
            .withColumn("shard", hash_bucket(shards, "id").cast("int"))
        )
        return cls(
            sharded,
            queries.distinct_queries().withColumn("home", F.lit(0)),
            [queries.size],
        )

    @classmethod
    def by_content(
        cls, queries: Vectors, items: Vectors, k: int, shards: int
    ) -> ShardLayout:
        """Clusters of items laid end to end and cut into equal shards, so that a large cluster spans several."""
        count = min(max(_CLUSTERS_PER_SHARD * shards, _LEAST_CLUSTERS), _MOST_CLUSTERS)
        centroids = kernels.fit_centroids(_sample(items), count)
        if queries is items:
            offered = _assign_clusters(
                items.numbered_copies(k).withColumnRenamed("fingerprint", "query"),
                centroids,
            )
        else:
            offered, asking = run_concurrently(
                items.rows.sparkSession,
                lambda: _assign_clusters(
                    items.first_copies(k).drop("fingerprint"), centroids
                ),
                lambda: _assign_clusters(queries.distinct_queries(), centroids),
            )
        ends = list(accumulate(_sizes(offered, "cluster", count), initial=0))
        start, end = (
            make_nested_literal(own, "array<bigint>")[F.col("cluster")]
            for own in (ends, ends[1:])
        )

        def placed(vectors: DataFrame, key: str, into: str) -> DataFrame:
            place = start + hash_bucket(end - start + 1, F.lit(into), key)
            return vectors.withColumn(
                into, integer_divide(place * shards, ends[-1] + 1).cast("int")
            ).drop("cluster")

        if queries is items:
            members = placed(offered, "query", "shard")
            asking = (
                members.where(F.col("copy") == 1)
                .drop("id", "copy")
                .withColumnRenamed("shard", "home")
            )
            return cls(
                members.drop("query", "copy"),
                asking,
                _sizes(members, "shard", shards),
                members,
            )
        asking = placed(asking, "query", "home")
        return cls(
            placed(offered, "id", "shard"), asking, _sizes(asking, "home", shards)
        )


def _sample(vectors: Vectors) -> pa.Table:
    """Distinct non-empty vectors, drawn and ordered by their content."""
    is_drawn = hash_bucket(vectors.size // _SAMPLE_SIZE + 1, "fingerprint") == 0
    drawn = vectors.rows.where(is_drawn & (F.size("term_ids") > 0)).select(
        "fingerprint", "term_ids", "weights"
    )
    return drawn.distinct().toArrow().sort_by("fingerprint")


def _assign_clusters(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "cluster",
                pa.array(kernels.find_nearest_centroids(pa.table(batch), centroids)),
            )

    return keep(
        vectors.mapInArrow(
            assign, vectors.withColumn("cluster", F.lit(0)).schema.toNullable()
        )
    )


def _sizes(vectors: DataFrame, group: str, count: int) -> list[int]:
    sizes = dict(vectors.groupBy(group).agg(F.sum(F.size("term_ids") + 1)).collect())
    return [sizes.get(number, 0) for number in range(count)]
