"""Near-duplicate embedding detection using an exact metric range join on angular distance.

Every vector is assigned to the cell of its nearest pivot, its home cell. By the triangle inequality, it can have a
match in another cell only if that cell's pivot is at most twice the join radius further away than its own; it is then
replicated to that cell. Replication between two cells goes in one direction only, so every pair is compared in exactly
one place (Das Sarma et al., "ClusterJoin", VLDB 2014). Large cells are split into tiles of bounded size. Vectors within
half the radius of their pivot all match each other, so a dense core of them is counted without pairwise comparison.

The pivots affect only the cost, and their number is chosen to minimise the estimated cost on a sample. Clustered data
gets many pivots and little replication. Uniformly distributed high-dimensional vectors are replicated to half of all
cells, because no exact bound can prune them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.batches import build_list_array, values
from marquee.llm.components import (
    label_components,
    connected_components,
    propagate_min_label,
)
from marquee.llm.documents import prepare_lookup_table
from marquee.llm.groups import assign_block_pairs
from marquee.operators.joins import skew_safe_join
from marquee.operators.staging import keep

BLOCK_NUMBERS = 1 << 21
MIN_PIVOTS, MAX_PIVOTS = 8, 2048
# The pivots are fitted to a sample of at most this many vector components.
MAX_SAMPLE_ELEMENTS = 1 << 22
_SAMPLE_PER_PIVOT = 16
_PIVOT_GROWTH = 4
_TRIAL_ROWS = 1000
# Shuffling a vector to a cell costs about as much as this many comparisons.
_COMPARISONS_PER_REPLICA = 1000
_DOT_PRODUCTS_PER_BATCH = 1 << 19
_REPLICA_BLOCK_FACTOR = 2
# Bounds are widened by this angle so that rounding errors never drop a pair.
_MARGIN = 1e-6
_EPSILON = 1e-12
_LINKS_SCHEMA = "id long, root long, links long"


def find_near_duplicate_vectors(
    embeddings: DataFrame, min_cosine: float = 0.9
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (the minimum id in the connected component) and ``kept`` per row.

    Two rows are linked if the cosine similarity of their ``embedding``, in double precision, is at least
    ``min_cosine``; no such pair is missed. Vectors that are null, empty or zero, or contain a null or non-finite value,
    have no links, and vectors of different lengths are never linked. Identical rows are treated like any other
    duplicates. A row with a null id is kept only if every id in its component is null. Other columns are ignored, and
    empty input returns no rows.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("Expected 0 < min_cosine <= 1.")
    vector_type = (
        "array<float>"
        if embeddings.select("embedding").dtypes[0][1] == "array<float>"
        else "array<double>"
    )
    vector = F.col("embedding").cast(vector_type)
    is_valid = F.forall(
        vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf)
    ) & F.exists(vector, lambda x: x != 0)
    rows = embeddings.select(
        F.col("vec_id").cast("long"), F.when(is_valid, vector).alias("vector")
    )
    points = (
        rows.dropna(subset="vector")
        .groupBy("vector")
        .agg(F.min("vec_id"), F.count("*"))
    )
    points = keep(
        points.toDF("vector", "least_id", "copies").withColumn(
            "id", F.monotonically_increasing_id()
        )
    )

    links_by_width = [
        _find_links(points.where(F.size("vector") == width), count, width, min_cosine)
        for width, count in points.groupBy(F.size("vector"))
        .count()
        .where("count > 1")
        .collect()
    ]
    links = keep(
        reduce(
            DataFrame.union,
            links_by_width,
            points.selectExpr("id", "id AS root", "0L AS links").limit(0),
        )
    )
    fingerprint = {"high": F.xxhash64("vector"), "low": F.xxhash64(F.lit(1), "vector")}
    components = connected_components(links.select("id", "root"))
    labels = propagate_min_label(
        points.withColumns(fingerprint), components, "least_id"
    )
    labels = labels.join(
        links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
    )
    return skew_safe_join(
        rows.withColumns(fingerprint), labels, list(fingerprint), "left"
    ).selectExpr(
        "vec_id",
        "coalesce(links, 0) + coalesce(copies - 1, 0) AS n_links",
        "coalesce(least_id, vec_id) AS component_id",
        "vec_id <=> coalesce(least_id, vec_id) AS kept",
    )


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _to_matrix(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    column = (
        rows["vector"].combine_chunks()
        if isinstance(rows, pa.Table)
        else rows["vector"]
    )
    return column.flatten().to_numpy().astype(np.float64).reshape(len(rows), -1)


def _to_unit_vectors(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return _normalise_rows(_to_matrix(rows))


def _compute_precise_cosines(*tables: pa.Table) -> np.ndarray:
    """Compute the row-wise cosine similarity of two tables, avoiding the rounding error of normalising first."""
    left, right = (
        np.ldexp(mat, -np.frexp(np.abs(mat).max(axis=1, keepdims=True))[1])
        for mat in map(_to_matrix, tables)
    )
    return (left * right).sum(axis=1) / np.sqrt(
        (left * left).sum(axis=1) * (right * right).sum(axis=1)
    )


def _find_links(
    points: DataFrame, count: int, width: int, min_cosine: float
) -> DataFrame:
    """Return edges from each point (``id``) to a ``root``, with ``links`` summing to the point's number of linked rows."""
    block_rows = max(BLOCK_NUMBERS // width, 2)
    radius = math.acos(min_cosine)
    routed = keep(
        _assign_cells(points, _select_pivots(points, count, width, radius), radius)
    )
    assignments = routed.select(
        "id", "vector", "copies", "central", F.posexplode("cells").alias("stay", "cell")
    )
    assignments = assignments.withColumn("central", F.expr("central AND stay = 0"))
    cell_stats = assignments.groupBy("cell").agg(
        F.expr(f"count_if(central) div {block_rows}").alias("core_blocks"),
        F.expr("count_if(central)").alias("central_points"),
        F.expr("count_if(stay = 0)").alias("residents"),
        F.expr(
            f"ceil(count_if(stay > 0) / {block_rows * _REPLICA_BLOCK_FACTOR})"
        ).alias("passive_blocks"),
        F.expr("sum(if(central, copies, 0))").alias("core_copies"),
        F.expr("min(if(central, id, NULL))").alias("core_root"),
    )
    outer_blocks = F.expr(
        f"ceil((residents - if(core_blocks > 0, central_points, 0)) / {block_rows})"
    )
    cell_points = assignments.join(
        prepare_lookup_table(
            cell_stats.withColumn("active_blocks", outer_blocks).where("residents > 0")
        ),
        "cell",
    )
    cell_points = cell_points.withColumn(
        "in_core", F.expr("central AND core_blocks > 0")
    )
    core_links = cell_points.where("in_core").selectExpr(
        "id", "core_root", "core_copies - copies"
    )
    return _compare_blocks(cell_points, min_cosine).union(core_links)


def _select_pivots(
    points: DataFrame, count: int, width: int, radius: float
) -> np.ndarray:
    """Try increasingly large pivot sets and return the one with the lowest comparison and shuffle cost on a sample."""
    sample_size = max(
        min(MAX_PIVOTS * _SAMPLE_PER_PIVOT, MAX_SAMPLE_ELEMENTS // width), 1
    )
    sample = _to_unit_vectors(
        points.select("vector")
        .orderBy(F.xxhash64("vector"))
        .limit(sample_size)
        .toArrow()
    )

    def estimate_cost(pivots: np.ndarray) -> float:
        home_cell, replica_mask, _ = _cells(
            sample[-_TRIAL_ROWS:], pivots, _compute_pairwise_distances(pivots), radius
        )
        cell_sizes = (
            count * np.bincount(home_cell, minlength=len(pivots)) / len(home_cell)
        )
        cell_costs = cell_sizes + _COMPARISONS_PER_REPLICA * np.maximum(
            cell_sizes * width / BLOCK_NUMBERS, 1
        )
        return len(pivots) + float(
            (replica_mask @ cell_costs + cell_costs[home_cell] / 2).mean()
        )

    num_pivots = MIN_PIVOTS
    candidates = [_pick_separated_pivots(sample, MIN_PIVOTS, radius)]
    while len(candidates[-1]) == num_pivots and num_pivots * _PIVOT_GROWTH <= min(
        MAX_PIVOTS, count // (2 * _SAMPLE_PER_PIVOT)
    ):
        num_pivots *= _PIVOT_GROWTH
        candidates.append(_pick_separated_pivots(sample, num_pivots, radius))
    return min(candidates, key=estimate_cost)


def _pick_separated_pivots(
    sample: np.ndarray, num_pivots: int, radius: float
) -> np.ndarray:
    """Pick well-separated sample vectors, to avoid splitting dense clusters, and move each to its cell's centroid."""
    sample = sample[: max(num_pivots * _SAMPLE_PER_PIVOT, _TRIAL_ROWS)]
    seeds = []
    is_eligible = np.ones(len(sample), bool)
    while len(seeds) < num_pivots and is_eligible.any():
        seeds.append(sample[is_eligible.argmax()])
        is_eligible &= sample @ seeds[-1] < math.cos(2 * radius + _MARGIN)
    pivots = np.array(seeds)
    for _ in range(2):
        chunks = np.array_split(
            sample, math.ceil(len(sample) * len(pivots) / _DOT_PRODUCTS_PER_BATCH)
        )
        sums = pivots * _MARGIN
        np.add.at(
            sums,
            np.concatenate([(chunk @ pivots.T).argmax(axis=1) for chunk in chunks]),
            sample,
        )
        pivots = _normalise_rows(sums)
    return pivots


def _compute_pairwise_distances(pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 0))


def _cells(
    unit_vectors: np.ndarray,
    pivots: np.ndarray,
    pivot_distances: np.ndarray,
    radius: float,
) -> tuple[np.ndarray, ...]:
    """Return each vector's home cell, a mask of the cells it is replicated to, and its angle to the nearest pivot."""
    cosines = np.clip(unit_vectors @ pivots.T, -1, 1)
    cell_ids = np.arange(len(pivots))
    home_cell = cosines.argmax(axis=1)
    max_cosine = cosines.max(axis=1, keepdims=True)
    replica_mask = cosines >= np.cos(
        np.minimum(np.arccos(max_cosine) + 2 * radius + _MARGIN, math.pi)
    )
    # The hyperplane between the two cells must also be within the radius, which is a tighter bound.
    replica_mask &= (
        max_cosine - cosines <= pivot_distances[home_cell] * math.sin(radius) + _MARGIN
    )
    replica_mask &= np.where(
        (home_cell[:, None] + cell_ids) % 2,
        home_cell[:, None] < cell_ids,
        home_cell[:, None] > cell_ids,
    )
    return home_cell, replica_mask, np.arccos(max_cosine[:, 0])


def _assign_cells(points: DataFrame, pivots: np.ndarray, radius: float) -> DataFrame:
    """Add ``cells`` (the home cell, then the replica cells) and ``central`` (within half the radius of the home pivot)."""
    pivots_bc = points.sparkSession.sparkContext.broadcast(pivots)

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivot_distances = _compute_pairwise_distances(pivots_bc.value)
        step = _DOT_PRODUCTS_PER_BATCH // max(pivots_bc.value.shape) + 1
        for rows in (
            batch.slice(start, step)
            for batch in batches
            for start in range(0, len(batch), step)
        ):
            home_cell, replica_mask, angle = _cells(
                _to_unit_vectors(rows), pivots_bc.value, pivot_distances, radius
            )
            num_replicas = replica_mask.sum(axis=1)
            cells = build_list_array(
                np.insert(
                    np.nonzero(replica_mask)[1],
                    np.cumsum(num_replicas) - num_replicas,
                    home_cell,
                ),
                num_replicas + 1,
            )
            is_central = angle <= radius / 2 - _MARGIN
            yield rows.append_column("cells", cells).append_column(
                "central", pa.array(is_central)
            )

    projected = points.select("id", "vector", "copies")
    return projected.mapInArrow(
        route_batches, f"{projected.schema.toDDL()}, cells array<long>, central boolean"
    )


def _compare_blocks(cell_points: DataFrame, min_cosine: float) -> DataFrame:
    """Compare all block pairs within each cell, except core-to-core and replica-to-replica pairs."""
    block, paired_blocks = assign_block_pairs(
        F.col("in_core"), F.col("stay") > 0, F.xxhash64("id")
    )
    exploded = cell_points.select(
        "cell",
        "id",
        "vector",
        "copies",
        block.alias("block"),
        F.explode(paired_blocks).alias("other"),
    )
    tiles = exploded.withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    )
    return tiles.groupBy("cell", "low", "high").applyInArrow(
        lambda tile: _find_tile_links(tile, min_cosine), _LINKS_SCHEMA
    )


def _find_tile_links(tile: pa.Table, min_cosine: float) -> pa.Table:
    unit_vectors = _to_unit_vectors(tile)
    copies = values(tile, "copies")
    block = values(tile, "block")
    left_idx, right_idx = (
        np.flatnonzero(block == values(tile, side)) for side in ("low", "high")
    )
    labels = np.arange(len(tile))
    link_counts = np.zeros(len(tile), np.int64)
    left_matrix = unit_vectors[left_idx].T
    for right_chunk in np.array_split(
        right_idx, len(left_idx) * len(right_idx) // _DOT_PRODUCTS_PER_BATCH + 1
    ):
        cosines = (unit_vectors[right_chunk] @ left_matrix).ravel()
        candidates = np.flatnonzero(cosines >= min_cosine - _EPSILON)
        right, left = np.divmod(candidates, max(len(left_idx), 1))
        left = left_idx[left]
        right = right_chunk[right]
        cosines = cosines[candidates]
        if (is_borderline := cosines < min_cosine + _EPSILON).any():
            cosines[is_borderline] = _compute_precise_cosines(
                tile.take(left[is_borderline]), tile.take(right[is_borderline])
            )
        is_unique_match = (cosines >= min_cosine) & (
            (left < right) | (block[left] != block[right])
        )
        left = left[is_unique_match]
        right = right[is_unique_match]
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        labels = label_components(len(tile), labels[left], labels[right])[labels]
    return pa.table(
        {"id": tile["id"], "root": tile["id"].take(labels), "links": link_counts}
    ).filter(link_counts > 0)
