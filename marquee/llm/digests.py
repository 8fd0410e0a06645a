"""Compute a SHA-256 digest of each group's sorted ids, for groups of any size."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import batched, chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from marquee.llm.batches import build_list_array, find_run_boundaries, values

_GROUPS_PER_BATCH = 10_000


def compute_id_digests(df: DataFrame, group_col: str, member_col: str) -> DataFrame:
    """Return each group's ``digest`` of its decimal member ids, sorted ascending and comma-separated. Nulls are dropped.

    Each group is sorted and serialised in parallel. Only the hashing is sequential: it streams over the serialised chunks.
    """
    pairs = df.select(group_col, member_col).dropna()

    def serialise_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            bounds = find_run_boundaries(values(batch, group_col))
            chunks = pc.binary_join(
                build_list_array(batch[member_col].cast(pa.string()), np.diff(bounds)),
                ",",
            )
            yield batch.take(bounds[:-1]).append_column("piece", chunks)

    def hash_chunks(rows: Iterator[tuple]) -> str:
        hasher = hashlib.sha256(next(rows)[-1].encode())
        for *_, chunk in rows:
            hasher.update(f",{chunk}".encode())
        return hasher.hexdigest()

    def hash_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        )
        digests = (
            (key, hash_chunks(group_rows))
            for key, group_rows in groupby(rows, key=lambda row: row[0])
        )
        for digest_batch in batched(digests, _GROUPS_PER_BATCH):
            yield pa.record_batch(
                [*map(list, zip(*digest_batch))], [group_col, "digest"]
            )

    sorted_pairs = pairs.repartitionByRange(group_col, member_col).sortWithinPartitions(
        group_col, member_col
    )
    serialised = sorted_pairs.mapInArrow(
        serialise_ids, f"{pairs.schema.toDDL()}, piece string"
    )
    chunks_by_group = serialised.repartition(group_col).sortWithinPartitions(
        group_col, member_col
    )
    return chunks_by_group.mapInArrow(
        hash_groups, f"{group_col} {pairs.dtypes[0][1]}, digest string"
    )
