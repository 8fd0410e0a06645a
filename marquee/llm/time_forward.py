"""Subtree totals of a large tree by time-forward processing (Chiang et al., "External-Memory Graph Algorithms", 1995).

Nodes are sorted in reverse level order, so every child precedes its parent. A sweep pops each node's pending messages
from a priority queue, adds them to the node's values, and pushes the sum to its parent. Neither step holds the tree in
memory: Spark uses an external sort, and the queue spills sorted runs to the shared directory.

The tree is partitioned into connected shards. The first sweep aggregates each shard independently. The second
propagates those totals across the shard roots, and the third applies them to the few shards that have child shards.
The second sweep runs as a single task, so leaf shards are first merged into their parents with distributed joins, one
layer at a time, until a bounded number of roots remains.
"""

from __future__ import annotations

import heapq
import operator
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing
from functools import reduce

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.documents import materialise_compact, prepare_lookup_table
from marquee.operators.staging import keep
from marquee.session import new_workspace

# About 100 MB of buffered messages.
QUEUE_CAPACITY = 400_000
# A single task can sweep this many shard roots in a few seconds.
MAX_SWEPT_ROOTS = 1_000_000
_MESSAGES_PER_READ = 256


class SpillingQueue:
    """A priority queue of flat tuples that spills a sorted run to ``spill_dir`` whenever it buffers ``capacity``."""

    def __init__(self, spill_dir: str, capacity: int):
        self._folder, self._capacity = spill_dir, capacity
        self._fresh: list[tuple] = []
        self._run_heads: list[tuple[tuple, int]] = []
        self._runs: list[Iterator[tuple]] = []

    def push(self, message: tuple) -> None:
        heapq.heappush(self._fresh, message)
        if len(self._fresh) >= self._capacity:
            self._runs.append(self._spilled(self._fresh))
            self._advance(len(self._runs) - 1)

    def pop_all(self, prefix: tuple) -> Iterator[tuple]:
        """Pop all messages that start with ``prefix``. The queue must not contain a message with a smaller prefix."""
        while self._fresh and self._fresh[0][: len(prefix)] == prefix:
            yield heapq.heappop(self._fresh)
        while self._run_heads and self._run_heads[0][0][: len(prefix)] == prefix:
            message, run_index = heapq.heappop(self._run_heads)
            self._advance(run_index)
            yield message

    def close(self) -> None:
        """Delete the spill files of runs that have not been fully consumed."""
        for run in self._runs:
            run.close()

    def _advance(self, run_index: int) -> None:
        if message := next(self._runs[run_index], None):
            heapq.heappush(self._run_heads, (message, run_index))

    def _spilled(self, messages: list[tuple]) -> Iterator[tuple]:
        """Write ``messages`` to a new spill file, clear the list, and stream them back sorted, in small batches."""
        fs, path = pyarrow.fs.FileSystem.from_uri(
            f"{self._folder}/{uuid.uuid4().hex}.arrow"
        )
        fs.create_dir(path.rpartition("/")[0])
        table = pa.table(
            {str(i): column for i, column in enumerate(zip(*sorted(messages)))}
        )
        with fs.open_output_stream(path) as sink, pa.ipc.new_stream(
            sink, table.schema
        ) as writer:
            writer.write_table(table, _MESSAGES_PER_READ)
        del table, messages[:]
        try:
            with fs.open_input_stream(path) as source:
                for batch in pa.ipc.open_stream(source):
                    yield from zip(*batch.to_pydict().values())
        finally:
            fs.delete_file(path)


def with_subtree_totals(
    nodes: DataFrame, value_cols: Sequence[str], queue_capacity: int = QUEUE_CAPACITY
) -> DataFrame:
    """Add ``subtree_<name>``, the sum over each node's subtree, for every long column in ``value_cols``.

    The input must have ``node``, ``depth``, ``shard``, ``parent`` and ``parent_shard`` columns; the last two are null
    for a root. A shard is a connected part of the tree, identified by its top node. At most ``MAX_SWEPT_ROOTS`` shard
    roots are processed in the single-task sweep; the totals of the rest are aggregated across the cluster first.
    """
    totals = [f"subtree_{name}" for name in value_cols]
    initial_cols = {"parent_depth": F.col("depth") - 1} | {
        total: F.col(name) for total, name in zip(totals, value_cols)
    }
    local_totals = keep(_sweep(nodes.withColumns(initial_cols), totals, queue_capacity))
    parent_cols = F.col("parent").alias("attached_to"), F.col("parent_shard").alias(
        "parent"
    )
    roots = local_totals.where("node = shard").select(
        "node", "depth", *parent_cols, *totals
    )
    parent_shards = _get_parent_nodes(roots)
    root_totals = _propagate_across_shards(
        roots, parent_shards, totals, queue_capacity
    ).withColumn("parent", F.col("attached_to"))
    internal_shard_nodes, leaf_shard_nodes = (
        local_totals.join(parent_shards.toDF("shard"), "shard", how)
        for how in ("left_semi", "left_anti")
    )
    recomputed_nodes = _sweep(
        _add_child_totals(
            internal_shard_nodes.withColumns(initial_cols), root_totals, totals
        ),
        totals,
        queue_capacity,
    )
    return leaf_shard_nodes.unionByName(recomputed_nodes).drop("parent_depth")


def _get_parent_nodes(nodes: DataFrame) -> DataFrame:
    return prepare_lookup_table(
        nodes.select(F.col("parent").alias("node")).dropna().distinct()
    )


def _add_child_totals(
    nodes: DataFrame, children: DataFrame, totals: Sequence[str]
) -> DataFrame:
    sums = F.struct(*(F.sum(total).alias(total) for total in totals))
    child_totals = children.groupBy(F.col("parent").alias("node")).agg(
        sums.alias("below")
    )
    updated_cols = {
        total: F.col(total) + F.coalesce(f"below.{total}", F.lit(0)) for total in totals
    }
    return (
        nodes.join(child_totals, "node", "left")
        .withColumns(updated_cols)
        .select(nodes.columns)
    )


def _propagate_across_shards(
    roots: DataFrame, parents: DataFrame, totals: Sequence[str], queue_capacity: int
) -> DataFrame:
    """Add the totals of all descendant shards to each shard root. ``parents`` lists the roots with child shards."""
    leaf_layers = []
    while True:
        internal_roots, leaf_roots = (
            roots.join(parents, "node", how) for how in ("left_semi", "left_anti")
        )
        leaf_layers.append(leaf_roots)
        roots, metrics = materialise_compact(
            _add_child_totals(internal_roots, leaf_roots, totals)
        )
        if metrics["row_count"] <= MAX_SWEPT_ROOTS:
            break
        parents = _get_parent_nodes(roots)
    parent_depths = roots.select("node", "depth").toDF("parent", "parent_depth")
    single_shard = roots.join(parent_depths, "parent", "left").withColumn(
        "shard", F.lit(None).cast("int")
    )
    return reduce(
        DataFrame.unionByName,
        leaf_layers,
        _sweep(single_shard, totals, queue_capacity).drop("shard", "parent_depth"),
    )


def _sweep(nodes: DataFrame, totals: Sequence[str], queue_capacity: int) -> DataFrame:
    """Add to each node's ``totals`` those of its descendants in the same shard."""
    spill_dir = new_workspace(nodes.sparkSession, "queue")

    def sweep_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(SpillingQueue(spill_dir, queue_capacity)) as queue:
            for batch in filter(len, batches):
                subtree_sums, inputs = [], batch.select(
                    ["shard", "depth", "node", "parent_depth", "parent", *totals]
                )
                for shard, depth, node, parent_depth, parent, *sums in zip(
                    *inputs.to_pydict().values()
                ):
                    for message in queue.pop_all((-depth, node)):
                        sums = [*map(operator.add, sums, message[2:])]
                    if parent is not None and node != shard:
                        queue.push((-parent_depth, parent, *sums))
                    subtree_sums.append(sums)
                columns = dict(zip(batch.column_names, batch.columns))
                yield pa.record_batch(
                    columns | dict(zip(totals, map(list, zip(*subtree_sums))))
                )

    sorted_nodes = nodes.repartition("shard").sortWithinPartitions(
        "shard", F.desc("depth"), "node"
    )
    return sorted_nodes.mapInArrow(sweep_partition, nodes.schema.toNullable())
