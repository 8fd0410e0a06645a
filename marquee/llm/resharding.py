"""Reshard a corpus to new shard capacities while minimizing the number of bytes moved.

Each file is bucketed into blocks by text hash. A minimum-cost flow from the old shard sizes to the new capacities gives
the bytes to transfer between each pair of shards, and blocks are assigned to those transfers in file order. Only files
that lose rows are rewritten, and their blocks are written directly to the new shards without a shuffle.

Identical texts form a group, which is colocated with the file that holds most of its bytes. Groups large enough to
cause skew are placed before the flow is solved, and are split only if they fit in no shard. Planning uses only hashes
and sizes. The driver collects only block and large-group sizes: a bounded number, plus a few per file and shard.
"""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict, deque
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from urllib.parse import unquote

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.llm.documents import (
    DOC_KEY,
    is_broadcastable,
    materialise_compact,
    key_columns,
    prepare_lookup_table,
    text_bytes,
    unique_column_name,
)
from marquee.llm.facts import DocumentAttributes
from marquee.llm.flow import plan_min_cost_transfers
from marquee.session import new_workspace
from marquee.sources.files import Location, glob_escape
from marquee.sources.tables import empty_dataframe

BLOCKS_PER_SHARD = 1024
BLOCK_BYTES = 64 << 20
MAX_BLOCKS = 1 << 19
# A group counts as large if it exceeds this fraction of the mean shard size.
LARGE_GROUP_FRACTION = 1 / 32
_LOOKAHEAD_BLOCKS = 128
_SPLIT = -1
_MANIFEST_FILE = "_shards.json"


@dataclass(frozen=True)
class ShardLayout:
    """Target layout in which shards 0, 1, ... receive the corpus's bytes in proportion to ``shares``.

    ``slack`` is the fraction by which a shard may exceed its share, which reduces data movement. ``zones`` maps each
    old or new shard to its zone; data is transferred across zones only when unavoidable.
    """

    shares: Sequence[float]
    slack: float = 0.0
    zones: Mapping[int, Hashable] | None = None

    def __post_init__(self) -> None:
        if min(self.shares, default=0) < 0 or not sum(self.shares) or self.slack < 0:
            raise ValueError(
                "Expected a positive share, no negative one, and slack >= 0."
            )

    @classmethod
    def even(cls, num_shards: int, slack: float = 0.0) -> ShardLayout:
        """Create a layout of equally sized shards."""
        return cls([1] * num_shards, slack)

    def capacities(self, total_bytes: int) -> list[int]:
        """Return the capacity of each new shard in bytes."""
        bytes_per_share = (
            total_bytes * (1 + Fraction(self.slack)) / sum(map(Fraction, self.shares))
        )
        return [math.ceil(bytes_per_share * Fraction(share)) for share in self.shares]


def stored_size() -> Column:
    """Return a document's size in a shard: the UTF-8 byte length of its text (0 for null) plus one separator."""
    return F.octet_length(text_bytes()).cast("long") + 1


@dataclass(frozen=True)
class ShardedCorpus:
    """A corpus stored as an ordered list of Parquet ``files`` per shard, all with the same ``schema``."""

    spark: SparkSession
    schema: StructType
    files: list[list[str]]

    @classmethod
    def listed(
        cls, spark: SparkSession, shard_paths: Sequence[Sequence[str]]
    ) -> ShardedCorpus:
        """Create a corpus from each shard's files or directories. At least one path is required overall."""
        shard_dfs = [
            spark.read.parquet(*map(glob_escape, paths)) if paths else None
            for paths in shard_paths
        ]
        return cls(
            spark,
            next(filter(None, shard_dfs)).schema,
            [_list_input_files(df) if df else [] for df in shard_dfs],
        )

    @classmethod
    def of(cls, docs: DataFrame) -> ShardedCorpus:
        """Create a corpus with one shard per Parquet file, ordered by file name.

        Any input other than a plain scan of an unpartitioned Parquet table is first written to such a table.
        """
        spark = docs.sparkSession
        plan = docs._jdf.queryExecution().optimizedPlan()
        is_parquet_scan = (
            plan.nodeName() == "LogicalRelation"
            and plan.relation().toString() == "parquet"
        )
        if not (is_parquet_scan and plan.relation().partitionSchema().isEmpty()):
            docs.write.parquet(staging_dir := new_workspace(spark, "unsharded"))
            docs = spark.read.schema(docs.schema).parquet(glob_escape(staging_dir))
        return cls(spark, docs.schema, [[file] for file in _list_input_files(docs)])

    @classmethod
    def load(cls, spark: SparkSession, target_dir: str) -> ShardedCorpus:
        """Load the corpus from the manifest that a completed ``reshard`` wrote to ``target_dir``."""
        manifest = json.loads(
            (Location(spark, target_dir) / _MANIFEST_FILE).read_text()
        )
        return cls(spark, StructType.fromJson(manifest["schema"]), manifest["files"])

    def read(self) -> DataFrame:
        """Read the documents, adding ``shard`` and ``slot``, the contiguous zero-based row index within the shard.

        On a name collision, the existing column is preserved and the new one is suffixed with underscores.
        """
        listing = self._listing()
        docs = self._scan([file for shard_files in self.files for file in shard_files])
        shard_col, slot_col, file_col = (
            unique_column_name(docs, name) for name in ("shard", "slot", "place")
        )
        if listing.empty:
            return docs.withColumns(
                {shard_col: F.lit(0), slot_col: F.lit(0).cast("long")}
            )
        counts_df = (
            docs.select(_input_file_path().alias("path")).groupBy("path").count()
        )
        row_counts = listing.path.map(Counter(dict(counts_df.collect()))).astype(
            "int64"
        )
        indexed_df = docs.withColumn(
            slot_col, docs.metadataColumn("_metadata")["row_index"]
        )
        enriched_df = _with_file_metadata(
            indexed_df,
            listing.assign(
                first_slot=row_counts.groupby(listing.old).cumsum() - row_counts
            ),
            file_col,
        )
        position_cols = {
            shard_col: F.col(f"{file_col}.old"),
            slot_col: F.col(slot_col) + F.col(f"{file_col}.first_slot"),
        }
        return enriched_df.withColumns(position_cols).drop(file_col)

    def reshard(self, layout: ShardLayout, target_dir: str) -> ShardedCorpus:
        """Rewrite the files that lose rows into the new directory ``target_dir`` and write a manifest of all shards.

        The manifest references unaffected files in place, so they must be retained; no file is modified or deleted.
        Old shards missing from the layout are drained. Null and empty texts are treated as equal and have size 1, and
        a very long text is never split. IDs may be null, and duplicate rows stay together. Ties are broken by lowest
        shard index. An empty corpus produces empty shards.
        """
        listing = self._listing()
        shard_files = [[] for _ in layout.shares]
        plan = _ReshardPlan.of(self._scan(listing.path), listing, layout)
        for path, shard in listing.drop(index=plan.affected)[
            ["path", "old"]
        ].itertuples(index=False):
            if shard < len(shard_files):
                shard_files[shard].append(path)
        if plan.affected:
            affected_df = self._scan(listing.path[plan.affected])
            partition_col = unique_column_name(affected_df, "shard")
            plan.apply(affected_df, into=partition_col).write.partitionBy(
                partition_col
            ).parquet(target_dir)
            for path in _list_input_files(
                self.spark.read.schema(self.schema).parquet(glob_escape(target_dir))
            ):
                shard_files[
                    int(path.split("/")[-2].removeprefix(f"{partition_col}="))
                ].append(path)
        manifest = json.dumps({"schema": self.schema.jsonValue(), "files": shard_files})
        (Location(self.spark, target_dir) / _MANIFEST_FILE).create(manifest)
        return ShardedCorpus(self.spark, self.schema, shard_files)

    def _listing(self) -> pd.DataFrame:
        entries = [
            (path, shard)
            for shard, shard_files in enumerate(self.files)
            for path in shard_files
        ]
        listing = pd.DataFrame(entries, columns=["path", "old"]).astype(
            {"path": "string", "old": "int32"}
        )
        return listing.assign(file=np.arange(len(listing)))

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return (
            reader.parquet(*map(glob_escape, paths))
            if len(paths)
            else empty_dataframe(self.spark, self.schema)
        )


@dataclass(frozen=True)
class _ReshardPlan:
    """Target shard assignments: ``moves`` routes each file's blocks, and ``strays`` holds per-document overrides."""

    listing: pd.DataFrame
    moves: pd.DataFrame
    strays: DocumentAttributes
    affected: list[int]

    @classmethod
    def of(
        cls, docs: DataFrame, listing: pd.DataFrame, layout: ShardLayout
    ) -> _ReshardPlan:
        spark = docs.sparkSession
        sizes_df = docs.select(*key_columns(), stored_size()).toDF(*DOC_KEY, "size")
        enriched_df = _with_file_metadata(sizes_df, listing, "place").select(
            *sizes_df.columns, "place.file", "place.old"
        )
        rows_df, metrics = materialise_compact(enriched_df, total=F.sum("size"))
        total_bytes = metrics["total"] or 0
        capacities = np.array(layout.capacities(total_bytes))
        block_bytes = max(
            1,
            total_bytes // MAX_BLOCKS,
            min(total_bytes // (BLOCKS_PER_SHARD * len(capacities)), BLOCK_BYTES),
        )

        is_large = F.col("bytes") > LARGE_GROUP_FRACTION * total_bytes / len(capacities)
        groups_df = _find_text_groups(rows_df, len(capacities), is_large)
        large_groups = groups_df.where(is_large).toArrow().to_pandas()
        file_bytes = listing.file.map(
            Counter(dict(rows_df.groupBy("file").sum("size").collect()))
        ).astype("int64")
        shard_bytes = np.bincount(listing.old, file_bytes, len(capacities))[
            : len(capacities)
        ]
        pinned_df = _create_lookup_df(
            spark,
            _place_large_groups(
                large_groups.assign(old=listing.old.to_numpy()[large_groups.home]),
                capacities,
                shard_bytes,
            ),
        )
        listing = listing.assign(buckets=file_bytes // block_bytes + 1)

        tagged_df = rows_df.join(
            groups_df.select("version", "home"), "version", "left"
        ).join(pinned_df, "version", "left")
        is_split = F.col("pinned").eqNullSafe(_SPLIT)
        bucket_counts_df = _create_lookup_df(
            spark, listing[["file", "buckets"]].rename(columns={"file": "home"})
        )
        bucketed_df = tagged_df.withColumn(
            "home", F.coalesce(F.when(~is_split, F.col("home")), "file")
        ).join(bucket_counts_df, "home")
        bucket = F.pmod(
            F.when(is_split, F.xxhash64(*DOC_KEY)).otherwise(F.col("version")),
            "buckets",
        )
        bucketed_df, _ = materialise_compact(bucketed_df.withColumn("bucket", bucket))
        unpinned_by_block = bucketed_df.where(
            F.col("pinned").isNull() | is_split
        ).groupBy("home", "bucket")
        blocks = (
            unpinned_by_block.agg(F.sum("size").alias("bytes")).toArrow().to_pandas()
        )
        moves = _assign_blocks(
            blocks.assign(old=listing.old.to_numpy()[blocks.home]), capacities, layout
        )

        routed_df = bucketed_df.join(
            _create_lookup_df(spark, moves), ["home", "bucket"], "left"
        )
        routed_df = routed_df.withColumn(
            "new", F.coalesce(F.nullif("pinned", F.lit(_SPLIT)), "new")
        )
        overrides = (
            routed_df.where("pinned IS NOT NULL OR home != file")
            .groupBy(DOC_KEY)
            .agg(F.min("new").alias("new"))
        )
        overrides = DocumentAttributes.store(overrides)
        assignments_df = routed_df.join(
            overrides.rows.withColumnRenamed("new", "stray"), DOC_KEY, "left"
        )
        affected_files_df = (
            assignments_df.where("coalesce(stray, new) != old")
            .select("file")
            .distinct()
        )
        return cls(
            listing,
            moves,
            overrides,
            sorted(file for (file,) in affected_files_df.collect()),
        )

    def apply(self, docs: DataFrame, into: str) -> DataFrame:
        """Add the target shard as column ``into`` to rows read from the listed files.

        Only rows with a per-document override are shuffled, to avoid writing many small files.
        """
        file_col, move_col, override_col = (
            unique_column_name(docs, name) for name in ("place", "move", "stray")
        )
        moves_df = _create_lookup_df(docs.sparkSession, self.moves).select(
            F.struct("*").alias(move_col)
        )
        join_condition = (F.col(f"{move_col}.home") == F.col(f"{file_col}.file")) & (
            F.col(f"{move_col}.bucket")
            == F.pmod(key_columns()[1], f"{file_col}.buckets")
        )
        joined_df = self.strays.unlisted(
            _with_file_metadata(docs, self.listing, file_col)
        ).join(moves_df, join_condition)
        block_routed_df = joined_df.withColumn(into, F.col(f"{move_col}.new")).drop(
            file_col, move_col
        )
        overrides_df = (
            self.strays.attach(docs, override_col)
            .withColumn(into, F.col(f"{override_col}.new"))
            .drop(override_col)
        )
        return block_routed_df.union(
            overrides_df.where(F.col(into).isNotNull()).hint("rebalance", into)
        )


def _list_input_files(docs: DataFrame) -> list[str]:
    return sorted(map(unquote, docs.inputFiles()))


def _input_file_path() -> Column:
    return F.url_decode(F.replace(F.input_file_name(), F.lit("+"), F.lit("%2B")))


def _create_lookup_df(spark: SparkSession, pdf: pd.DataFrame) -> DataFrame:
    table = pa.Table.from_pandas(pdf, preserve_index=False)
    return spark.createDataFrame(table).hint(
        "broadcast" if is_broadcastable(table.nbytes) else "merge"
    )


def _with_file_metadata(df: DataFrame, listing: pd.DataFrame, into: str) -> DataFrame:
    """Add the listing entry for each row's input file as the struct column ``into``."""
    path_col = unique_column_name(df, "path")
    listing_df = _create_lookup_df(df.sparkSession, listing).select(
        F.struct("*").alias(into)
    )
    return (
        df.withColumn(path_col, _input_file_path())
        .join(listing_df, F.col(path_col) == F.col(f"{into}.path"))
        .drop(path_col)
    )


def _find_text_groups(
    rows_df: DataFrame, num_shards: int, is_large: Column
) -> DataFrame:
    """Find groups that span multiple files or are large, and pick a ``home`` file, preferably in a retained shard."""
    id_bounds = F.min("doc").alias("least"), F.max("doc").alias("last")
    per_file_df = rows_df.groupBy("version", "file", "old").agg(
        F.sum("size").alias("size"), *id_bounds
    )
    home_priority = F.struct(
        F.col("old") < num_shards, "size", F.xxhash64("version", "file")
    )
    groups_df = per_file_df.groupBy("version").agg(
        F.max_by("file", home_priority).alias("home"),
        F.sum("size").alias("bytes"),
        F.count("*").alias("files"),
        (F.min("least") < F.max("last")).alias("divisible"),
    )
    return prepare_lookup_table(groups_df.where((F.col("files") > 1) | is_large))


def _place_large_groups(
    groups: pd.DataFrame, capacities: np.ndarray, shard_bytes: np.ndarray
) -> pd.DataFrame:
    """Pin each group to a shard or mark it for splitting, subtracting pinned bytes from ``capacities`` in place.

    A group stays in its current shard if it fits. Otherwise it moves to the shard with enough capacity where it
    displaces the least existing data, as given by ``shard_bytes``.
    """
    groups = groups.sort_values(["bytes", "version"], ascending=False)
    pinned_shards = []
    headroom = capacities - shard_bytes
    for size, old_shard, is_splittable in zip(
        groups.bytes, groups.old, groups.divisible
    ):
        if old_shard < len(capacities) and capacities[old_shard] >= size:
            new_shard = old_shard
        elif capacities.max() >= size:
            new_shard = np.where(capacities >= size, headroom, -np.inf).argmax()
        else:
            new_shard = _SPLIT if is_splittable else capacities.argmax()
        if new_shard >= 0:
            capacities[new_shard] -= min(size, capacities[new_shard])
            headroom[new_shard] -= size * (new_shard != old_shard)
        pinned_shards.append(new_shard)
    return groups[["version"]].assign(pinned=np.array(pinned_shards, np.int32))


def _assign_blocks(
    blocks: pd.DataFrame, capacities: np.ndarray, layout: ShardLayout
) -> pd.DataFrame:
    """Assign each block a ``new`` shard by splitting each old shard's blocks, in file order, across its transfers.

    Any shortfall is carried over to the next transfer into the same shard, so rounding errors do not accumulate.
    """
    blocks = blocks.sort_values(["home", "bucket"], ignore_index=True)
    shard_bytes = blocks.groupby("old").bytes.sum().to_dict()
    assignments = np.zeros(len(blocks), np.int32)
    transfers = defaultdict(list)
    shortfall = Counter()
    for (old_shard, new_shard), num_bytes in plan_min_cost_transfers(
        shard_bytes, capacities.tolist(), layout.zones
    ).items():
        transfers[old_shard].append((new_shard != old_shard, num_bytes, new_shard))
    for old_shard, block_sizes in blocks.groupby("old").bytes:
        pending = deque(zip(block_sizes, block_sizes.index))
        for transfer_num, (_, num_bytes, new_shard) in enumerate(
            sorted(transfers[old_shard]), 1
        ):
            selected = (
                pending
                if transfer_num == len(transfers[old_shard])
                else _take_blocks(pending, num_bytes + shortfall[new_shard])
            )
            assignments[[block for _, block in selected]] = new_shard
            shortfall[new_shard] += num_bytes - sum(size for size, _ in selected)
    return blocks[["home", "bucket"]].assign(new=assignments)


def _take_blocks(
    pending: deque[tuple[int, int]], byte_budget: int
) -> list[tuple[int, int]]:
    """Dequeue (size, block) pairs up to ``byte_budget``, filling the remainder greedily from a bounded lookahead."""
    selected, skipped = [], []
    while pending and pending[0][0] <= byte_budget:
        byte_budget -= pending[0][0]
        selected.append(pending.popleft())
    lookahead = [pending.popleft() for _ in range(min(len(pending), _LOOKAHEAD_BLOCKS))]
    for size, block in sorted(lookahead, reverse=True):
        (selected if size <= byte_budget else skipped).append((size, block))
        byte_budget -= size * (size <= byte_budget)
    pending.extendleft(sorted(skipped, key=lambda pair: -pair[1]))
    return selected
