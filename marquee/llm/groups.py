"""Find the connected components of a pairwise match test within groups of any size, without enumerating all pairs.

A group that fits in one block is processed by a single task. A larger group is hash-partitioned into blocks, with a few
representatives (``witness``) replicated to every block. Members connected to the largest cluster of representatives
form the core and need no further comparison with each other, so a huge group of near-duplicates takes linear work. Only
the remaining outliers (``stray``) are compared with the group's other blocks, so no edge is missed. If there are many
outliers, two more linear passes run first: the highest-degree members, such as the original of many edited copies, are
added as representatives, and the caller's candidate filter prunes members that cannot match.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.batches import find_run_boundaries, values, iter_group_chunks
from marquee.llm.components import label_components
from marquee.llm.documents import materialise_compact
from marquee.operators.joins import skew_safe_join
from marquee.operators.ranking import top_n_per_group

# Takes the payloads and boundaries of several blocks; returns the row indices of the matching pairs within each block.
PairMatcher = Callable[[pa.Array, np.ndarray], tuple[np.ndarray, np.ndarray]]

# Up to this many blocks of outliers, comparing them directly is cheaper than pruning them first.
MAX_STRAY_BLOCKS = 16
_MEMBERS_PER_REPRESENTATIVE = 8
_NUM_HUBS = 4
_CHUNK_BYTES = 1 << 17


def find_edges_within_groups(
    members: DataFrame,
    weight: Column,
    with_payload: Callable[[DataFrame], DataFrame],
    test: PairMatcher,
    filter_candidates: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return edges ``(id, root)`` that connect exactly the members (``group``, ``id``) ``test`` connects in a group.

    ``weight`` is the fraction of a block that a member occupies. ``with_payload`` adds a binary ``payload`` column to
    rows that have an ``id``; it is not applied to singleton groups. ``filter_candidates`` takes distinct ids and returns
    those that may match another of them, with a ``passive`` flag marking a subset in which no two ids match.
    """
    num_blocks = F.col("blocks")
    member_hash = F.xxhash64("group", "id")

    def match_with_representatives(placed: DataFrame, is_hub: Column) -> DataFrame:
        is_representative = (num_blocks > 1) & (
            (F.pmod(member_hash, num_blocks * _MEMBERS_PER_REPRESENTATIVE) == 0)
            | is_hub
        )
        block_ids = F.when(
            is_representative, F.sequence(F.lit(0), num_blocks - 1)
        ).otherwise(F.array(F.pmod(member_hash, num_blocks)))
        return _settle(with_payload(placed), block_ids, is_representative, test)

    group_sizes = members.groupBy("group").agg(
        F.count("*").alias("size"), F.ceil(F.sum(weight)).alias("blocks")
    )
    non_singletons = skew_safe_join(
        members, group_sizes.where("size > 1"), ["group"]
    ).withColumn("weight", weight)
    block_results, metrics = materialise_compact(
        match_with_representatives(non_singletons, F.lit(False)),
        strays=F.count_if("stray"),
    )
    edges = block_results.select("id", "root")
    if not metrics["strays"]:
        return edges

    split_members, skewed_groups = _find_multi_block_members(block_results)
    if skewed_groups is not None:
        hubs = top_n_per_group(
            split_members.where("degree > 0"),
            ["group", "stray"],
            [F.desc("degree"), "id"],
            _NUM_HUBS,
            "hub",
        )
        with_hubs = split_members.join(
            hubs.select("group", "id", "hub"), ["group", "id"], "left"
        )
        block_results, _ = materialise_compact(
            match_with_representatives(with_hubs, F.col("hub").isNotNull())
        )
        edges, (split_members, skewed_groups) = edges.union(
            block_results.select("id", "root")
        ), _find_multi_block_members(block_results)
    if filter_candidates and skewed_groups is not None:
        skewed_members = split_members.join(skewed_groups, "group", "left_semi").drop(
            "passive"
        )
        candidates = skewed_members.join(
            filter_candidates(skewed_members.select("id").distinct()), "id"
        )
        split_members, _ = materialise_compact(
            split_members.join(skewed_groups, "group", "left_anti").unionByName(
                candidates
            )
        )

    own_block, paired_blocks = assign_block_pairs(
        ~F.col("stray"), F.col("passive"), F.xxhash64("id", "group")
    )
    block_pair_ids = F.transform(
        paired_blocks,
        lambda other: F.shiftleft(F.least(own_block, other), 32)
        + F.greatest(own_block, other),
    )
    outlier_group_members = with_payload(
        skew_safe_join(split_members, _count_blocks(split_members), ["group"])
    )
    return edges.union(
        _settle(outlier_group_members, block_pair_ids, F.lit(False), test).select(
            "id", "root"
        )
    )


def assign_block_pairs(
    in_core: Column, passive: Column, member_hash: Column
) -> tuple[Column, Column]:
    """Return a member's block and the blocks to compare it with, skipping core-core and passive-passive pairs.

    Each row must have its group's ``core_blocks``, ``active_blocks`` and ``passive_blocks`` columns.
    """
    core_blocks = F.col("core_blocks")
    first_passive = core_blocks + F.col("active_blocks")
    own_block = (
        F.when(in_core, F.pmod(member_hash, core_blocks))
        .when(passive, first_passive + F.pmod(member_hash, "passive_blocks"))
        .otherwise(core_blocks + F.pmod(member_hash, "active_blocks"))
    )
    start = F.when(in_core, core_blocks).otherwise(0)
    end = first_passive + F.when(in_core | ~passive, F.col("passive_blocks")).otherwise(
        0
    )
    return own_block, F.when(start < end, F.sequence(start, end - 1))


def _count_blocks(members: DataFrame) -> DataFrame:
    """Count the core, active and passive blocks of each group that has outliers."""
    predicates = {
        "core": "NOT stray",
        "active": "stray AND NOT passive",
        "passive": "stray AND passive",
    }
    counts = (
        F.expr(f"ceil(sum(if({predicate}, weight, 0))) AS {kind}_blocks")
        for kind, predicate in predicates.items()
    )
    return (
        members.groupBy("group")
        .agg(*counts)
        .where("active_blocks + passive_blocks > 0")
    )


def _find_multi_block_members(
    block_results: DataFrame,
) -> tuple[DataFrame, DataFrame | None]:
    """Return the deduplicated members of multi-block groups, and the groups with many outliers (``None`` if none)."""
    by_member = block_results.where("blocks > 1").groupBy(
        "group", "id", "weight", "blocks"
    )
    members = by_member.agg(
        F.bool_and("stray").alias("stray"), F.max("degree").alias("degree")
    )
    members = members.withColumn("passive", F.lit(False))
    members, metrics = materialise_compact(
        members, stray_blocks=F.expr("coalesce(sum(if(stray, weight, 0)), 0)")
    )
    skewed_groups = (
        _count_blocks(members)
        .where(F.col("active_blocks") > MAX_STRAY_BLOCKS)
        .select("group")
    )
    return members, (
        skewed_groups
        if metrics["stray_blocks"] > MAX_STRAY_BLOCKS and skewed_groups.count()
        else None
    )


def _settle(
    placed: DataFrame, visited: Column, witness: Column, test: PairMatcher
) -> DataFrame:
    """Run ``test`` within each block. Members of single-block groups are returned only if connected to a smaller id."""

    def match_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_group_chunks(
            batches, ["group", "block"], "payload", _CHUNK_BYTES
        ):
            bounds = find_run_boundaries(values(chunk, "group"), values(chunk, "block"))
            left, right = test(chunk["payload"], bounds)
            label = label_components(len(chunk), left, right)
            is_split = values(chunk, "blocks") > 1
            result_columns = {
                "root": chunk["id"].take(label),
                "degree": np.bincount(left, minlength=len(chunk))
                + np.bincount(right, minlength=len(chunk)),
                "stray": is_split
                & ~_compute_core_mask(
                    label, left, right, values(chunk, "witness"), bounds
                ),
            }
            result = pa.record_batch(
                {name: chunk[name] for name in passthrough_cols} | result_columns
            )
            yield result.filter(is_split | (label != np.arange(len(chunk))))

    passthrough_cols = ["group", "id", "weight", "blocks"]
    exploded = placed.select(
        *passthrough_cols,
        "payload",
        witness.alias("witness"),
        F.explode(visited).alias("block"),
    )
    schema = "group long, id long, weight double, blocks long, root long, degree long, stray boolean"
    return (
        exploded.repartition("group", "block")
        .sortWithinPartitions("group", "block", "id")
        .mapInArrow(match_blocks, schema)
    )


def _compute_core_mask(
    label: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    witness: np.ndarray,
    bounds: np.ndarray,
) -> np.ndarray:
    """Flag rows connected to the largest representative-only cluster, which is the same in every block of a group."""
    is_representative_edge = witness[left] & witness[right]
    cluster_size = np.bincount(
        label_components(
            len(label), left[is_representative_edge], right[is_representative_edge]
        ),
        witness,
        len(label),
    )
    block_indices = np.searchsorted(bounds, np.arange(len(label)), "right") - 1
    core_roots = np.lexsort((-cluster_size, block_indices))[bounds[:-1]][block_indices]
    return witness[core_roots] & (label == label[core_roots])
