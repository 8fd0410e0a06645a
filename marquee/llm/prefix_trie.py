"""Build a trie of conversation prefixes and count the tokens saved by processing each shared prefix only once.

A node ID is a 128-bit hash of the turns on the path to the node, so the trie is built in a single aggregation that
combines frequent prefixes map-side, before the shuffle. Subtree totals are computed by ``time_forward``. A new shard
starts wherever the conversation count drops below a power of ``shard_conversations``, and every ``shard_turns`` levels,
so neither a hot prefix nor a very long conversation causes task skew.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.numbers import coalesce_to_zero, integer_divide
from marquee.llm.documents import prepare_lookup_table
from marquee.llm.time_forward import QUEUE_CAPACITY, with_subtree_totals
from marquee.operators.joins import skew_safe_join
from marquee.operators.staging import keep

_HASH_COLUMNS = ("high", "low")
# Range-partition on a text prefix to keep the sampled bounds small. Sorting within a partition uses the full text.
_RANGE_CHARACTERS = 64


def order_and_hash_turns(
    turns: DataFrame, count_tokens: Callable[[Column], Column] = F.length
) -> DataFrame:
    """Return each turn's ``conv_id``, 1-based ``depth``, ``tokens``, and role and text hash (``high``, ``low``).

    ``turns`` must have ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. A null role or text is
    treated as empty, and long texts are not truncated. Null turns sort first, ties are broken by role and then text,
    and duplicate rows count as separate turns. Rows with a null ``conv_id`` are dropped. ``count_tokens`` measures a
    text, by default in code points. This is the only step that shuffles the texts.
    """
    filled_cols = (
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    )
    valid_turns = turns.select(
        F.col("conv_id").cast("long"), "turn", *filled_cols
    ).dropna(subset="conv_id")
    partitioned = valid_turns.repartitionByRange(
        "conv_id", "turn", "role", F.left("text", F.lit(_RANGE_CHARACTERS))
    )
    hash_inputs = F.length("role"), "role", "text"
    hashed = keep(
        partitioned.sortWithinPartitions(valid_turns.columns).select(
            "conv_id",
            F.spark_partition_id().alias("range"),
            F.monotonically_increasing_id().alias("row"),
            count_tokens(F.col("text")).cast("long").alias("tokens"),
            *(
                F.xxhash64(F.lit(name), *hash_inputs).alias(name)
                for name in _HASH_COLUMNS
            ),
        )
    )
    partition_stats = hashed.groupBy("conv_id", "range").agg(
        F.max("row").alias("last_row"), F.count("*").alias("turns")
    )
    cumulative_turns = F.sum("turns").over(
        Window.partitionBy("conv_id").orderBy("range")
    )
    offsets = partition_stats.select(
        "conv_id", "range", (cumulative_turns - F.col("last_row")).alias("offset")
    )
    with_offsets = hashed.join(offsets, ["conv_id", "range"])
    return keep(
        with_offsets.selectExpr(
            "conv_id", "row + offset AS depth", "tokens", *_HASH_COLUMNS
        )
    )


@dataclass(frozen=True)
class PrefixTrie:
    """A trie of conversation prefixes. ``ends`` maps each ``conv_id`` to its terminal ``node``.

    Each row of ``nodes`` has the ``node`` and ``parent`` IDs, ``depth``, the ``tokens`` of its last turn, the number
    (``n_convs``) and minimum ``conv_id`` of the conversations sharing the prefix, ``parent_conv_id`` and
    ``n_children``. Two totals cover the subtree, including the node itself: the leaf count ``n_leaves``, and
    ``saved_tokens``, which counts each node's tokens once for every conversation after the first.
    """

    nodes: DataFrame
    ends: DataFrame

    @classmethod
    def of(
        cls,
        hashed_turns: DataFrame,
        conversations: DataFrame | None = None,
        shard_conversations: int = 256,
        shard_turns: int = 1024,
        queue_capacity: int = QUEUE_CAPACITY,
    ) -> PrefixTrie:
        """Build the trie from the output of ``order_and_hash_turns``.

        The root has depth 0 and no parent; with no conversations, the result is empty. ``conversations`` may list
        additional ``conv_id`` values, which have no turns and end at the root. The remaining arguments bound the work
        and memory per task and do not affect the result.
        """
        if shard_conversations < 2 or shard_turns < 1 or queue_capacity < 1:
            raise ValueError(
                "Expected shard_conversations >= 2, shard_turns >= 1 and queue_capacity >= 1."
            )
        conv_ids = hashed_turns.where("depth = 1").select("conv_id")
        if conversations is not None:
            conv_ids = conv_ids.union(
                conversations.select(F.col("conv_id").cast("long")).dropna()
            ).distinct()
        paths = keep(_build_paths(hashed_turns, conv_ids, shard_turns))
        nodes = keep(_build_nodes(paths, shard_conversations, shard_turns))
        child_counts = nodes.groupBy(F.col("parent").alias("node")).agg(
            F.count("*").alias("n_children")
        )
        parents = nodes.select("node", "conv_id", "shard").toDF(
            "parent", "parent_conv_id", "parent_shard"
        )
        with_parents = skew_safe_join(
            nodes.join(child_counts, "node", "left"), parents, ["parent"], "left"
        ).withColumns(
            {
                "n_children": coalesce_to_zero("n_children"),
                "leaves": F.col("n_children").isNull().cast("long"),
                "saved": (F.col("n_convs") - 1) * F.col("tokens"),
            }
        )
        with_totals = with_subtree_totals(
            with_parents, ["leaves", "saved"], queue_capacity
        ).selectExpr(
            *"node parent depth tokens conv_id parent_conv_id n_convs n_children".split(),
            "subtree_leaves AS n_leaves",
            "subtree_saved AS saved_tokens",
        )
        return cls(
            with_totals,
            paths.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node")),
        )


def _build_paths(
    hashed_turns: DataFrame, conv_ids: DataFrame, shard_turns: int
) -> DataFrame:
    """Return the ``node``, its ``parent`` and the last turn's ``tokens`` per conversation and 0-based ``depth``.

    A node ID is the cumulative XOR of the turn hashes, each rehashed with its depth. The XOR is computed in bands of
    ``shard_turns`` levels, and only the total of each full band is carried over to later bands.
    """
    depth_hashed = hashed_turns.select(
        "conv_id",
        "depth",
        "tokens",
        *(F.xxhash64("depth", name).alias(name) for name in _HASH_COLUMNS),
    )
    with_roots = depth_hashed.unionByName(conv_ids, allowMissingColumns=True).fillna(0)
    banded = with_roots.withColumn("band", integer_divide(F.col("depth"), shard_turns))
    full_bands = banded.where((F.col("depth") + 1) % shard_turns == 0).select(
        "conv_id", "band"
    )
    band_groups = banded.join(
        prepare_lookup_table(full_bands), full_bands.columns, "left_semi"
    ).groupBy(full_bands.columns)
    conv_window = Window.partitionBy("conv_id").orderBy("band")
    carried_hashes = band_groups.agg(
        *(F.bit_xor(name).alias(name) for name in _HASH_COLUMNS)
    ).select(
        "conv_id",
        (F.col("band") + 1).alias("band"),
        F.struct(
            *(F.bit_xor(name).over(conv_window).alias(name) for name in _HASH_COLUMNS)
        ).alias("carried"),
    )
    band_window = Window.partitionBy("conv_id", "band").orderBy("depth")
    node_hash = [
        F.bit_xor(name)
        .over(band_window)
        .bitwiseXOR(coalesce_to_zero(f"carried.{name}"))
        for name in _HASH_COLUMNS
    ]
    parent_hash = [
        half.bitwiseXOR(F.col(name)) for half, name in zip(node_hash, _HASH_COLUMNS)
    ]
    id_cols = _encode_node_id(node_hash).alias("node"), F.when(
        F.col("depth") > 0, _encode_node_id(parent_hash)
    ).alias("parent")
    return banded.join(carried_hashes, full_bands.columns, "left").select(
        "conv_id", "depth", "tokens", *id_cols
    )


def _encode_node_id(hash_halves: list[Column]) -> Column:
    return F.unhex(F.concat(*(F.lpad(F.hex(half), 16, "0") for half in hash_halves)))


def _build_nodes(
    paths: DataFrame, shard_conversations: int, shard_turns: int
) -> DataFrame:
    """Return the distinct nodes. ``shard`` is the ID of the first node on the path in the same size tier and band."""
    hot_nodes = (
        paths.groupBy("node").count().where(F.col("count") >= shard_conversations)
    )
    tiers = prepare_lookup_table(
        hot_nodes.select(
            "node", F.floor(F.log(float(shard_conversations), "count")).alias("tier")
        )
    )
    shard_window = Window.partitionBy(
        "conv_id", integer_divide(F.col("depth"), shard_turns), "tier"
    ).orderBy("depth")
    sharded = paths.join(tiers, "node", "left").withColumn(
        "shard", F.first("node").over(shard_window)
    )
    return sharded.groupBy("node", "parent", "shard", "depth", "tokens").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")
    )
