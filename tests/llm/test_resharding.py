from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marquee.llm import documents
from marquee.llm.flow import CROSS_ZONE_COST, plan_min_cost_transfers
from marquee.llm.resharding import ShardLayout, ShardedCorpus
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_corpus_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows_equal, rows

SIZES_STRATEGY = st.lists(st.integers(0, 50), min_size=1, max_size=9)


@settings(deadline=None, max_examples=300)
@given(
    SIZES_STRATEGY,
    SIZES_STRATEGY,
    st.lists(st.sampled_from("abc"), min_size=9, max_size=9),
)
def test_transfers_respect_capacity_and_meet_lower_bounds(sizes, capacities, zones):
    capacities[-1] += max(sum(sizes) - sum(capacities), 0)
    transfers = plan_min_cost_transfers(
        dict(enumerate(sizes)), capacities, dict(enumerate(zones))
    )
    shard_sizes = Counter(dict(enumerate(sizes)))
    shard_capacities = Counter(dict(enumerate(capacities)))
    sent, received = Counter(), Counter()
    for (src, dst), amount in transfers.items():
        sent[src] += amount
        received[dst] += amount
    assert sent == shard_sizes and received <= shard_capacities
    assert (
        sum(amount for (src, dst), amount in transfers.items() if src != dst)
        == (shard_sizes - shard_capacities).total()
    )
    zone_totals = [
        Counter(zones[shard] for shard in amounts.elements())
        for amounts in (shard_sizes, shard_capacities)
    ]
    cross_zone_total = sum(
        amount for (src, dst), amount in transfers.items() if zones[src] != zones[dst]
    )
    assert cross_zone_total == (zone_totals[0] - zone_totals[1]).total()


def test_raises_on_insufficient_capacity():
    with pytest.raises(ValueError):
        plan_min_cost_transfers({0: 10}, [4, 5])


@settings(deadline=None, max_examples=150)
@given(
    *[
        st.lists(st.integers(0, max_value), min_size=3, max_size=3)
        for max_value in (2, 4, 1)
    ]
)
def test_transfer_cost_matches_brute_force_minimum(sizes, capacities, zones):
    def compute_cost(moves) -> int:
        return sum(
            CROSS_ZONE_COST if zones[src] != zones[dst] else src != dst
            for src, dst in moves
        )

    capacities[0] += max(sum(sizes) - sum(capacities), 0)
    sources = list(Counter(dict(enumerate(sizes))).elements())
    shard_capacities = Counter(dict(enumerate(capacities)))
    feasible_plans = (
        zip(sources, targets)
        for targets in product(range(3), repeat=len(sources))
        if Counter(targets) <= shard_capacities
    )
    transfers = Counter(
        plan_min_cost_transfers(
            dict(enumerate(sizes)), capacities, dict(enumerate(zones))
        )
    )
    assert compute_cost(transfers.elements()) == min(map(compute_cost, feasible_plans))


def write_test_shards(
    spark, output_dir: Path, docs: list[tuple], files_per_shard: int = 1
) -> ShardedCorpus:
    """Write (doc_id, text, shard) rows to Parquet files and return them as a sharded corpus."""
    output_dir.mkdir()
    paths = defaultdict(list)
    for shard, part in product(
        range(max(row[2] for row in docs) + 1), range(files_per_shard)
    ):
        records = [
            {"doc_id": row[0], "text": row[1]} for row in docs if row[2] == shard
        ][part::files_per_shard]
        paths[shard].append(str(output_dir / f"{shard}-{part}.parquet"))
        pq.write_table(pa.Table.from_pylist(records), paths[shard][-1])
    return ShardedCorpus.listed(spark, list(paths.values()))


@pytest.mark.parametrize("shares", [[1] * 8, [3, 1], [2, 0, 1, 1]])
def test_reshard_meets_target_sizes_with_minimal_data_movement(spark, tmp_path, shares):
    rng = random.Random(16)
    duplicate_text = generate_text(rng, 40)
    docs = [
        (n, generate_text(rng, n % 80), n % 7 % 4) if n % 3 else (n, duplicate_text, 1)
        for n in range(1500)
    ]
    resharded = write_test_shards(spark, tmp_path / "old", docs).reshard(
        ShardLayout(shares), str(tmp_path / "new")
    )
    result = rows(resharded.read(), "doc_id", "text", "shard", "slot")
    assert [row[:2] for row in result] == [row[:2] for row in docs]
    sizes_before = Counter()
    sizes_after = Counter()
    moved_bytes = 0
    slots = defaultdict(list)
    for (_, text, src), (*_, dst, slot) in zip(docs, result):
        sizes_before[src] += (size := len(text.encode()) + 1)
        sizes_after[dst] += size
        moved_bytes += size * (src != dst)
        slots[dst].append(slot)
    targets = Counter(
        {
            shard: sizes_before.total() * share / sum(shares)
            for shard, share in enumerate(shares)
        }
    )
    assert all(
        abs(sizes_after[shard] - targets[shard]) <= 0.02 * targets[shard]
        for shard in sizes_after.keys() | targets.keys()
    )
    # The duplicate group is colocated if it fits in any shard, which may move more than just the excess bytes.
    group_bytes = 500 * (len(duplicate_text.encode()) + 1)
    colocated_sizes = {
        dst: sizes_before - Counter({1: group_bytes}) + Counter({dst: group_bytes})
        for dst in targets
        if targets[dst] >= group_bytes
    }
    costs = (
        group_bytes * (dst != 1) + (sizes - targets).total()
        for dst, sizes in colocated_sizes.items()
    )
    assert moved_bytes <= 1.02 * min(costs, default=(sizes_before - targets).total())
    assert (len({row[2] for row in result if row[1] == duplicate_text}) == 1) == bool(
        colocated_sizes
    )
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )


@pytest.mark.parametrize("shares", [[1] * 8, [3, 1], [2, 0, 1, 1]])
def test_moves_only_excess_rows_when_there_are_no_duplicates(spark, tmp_path, shares):
    docs = [(n, f"text {n:04}", n % 7 % 4) for n in range(1680)]
    resharded = write_test_shards(spark, tmp_path / "old", docs).reshard(
        ShardLayout(shares), str(tmp_path / "new")
    )
    targets = Counter(
        {shard: len(docs) * share // sum(shares) for shard, share in enumerate(shares)}
    )
    result = rows(resharded.read(), "doc_id", "text", "shard")
    assert Counter(row[2] for row in result) == targets
    assert (
        len(set(result) - set(docs))
        == (Counter(row[2] for row in docs) - targets).total()
    )


@pytest.mark.parametrize(
    ("copies", "broadcast_bytes"), [(40, 1 << 20), (120, 1 << 20), (40, 2000)]
)
def test_colocates_duplicates_that_fit_in_one_shard(
    spark, tmp_path, monkeypatch, copies, broadcast_bytes
):
    monkeypatch.setattr(documents, "MAX_BROADCAST_BYTES", broadcast_bytes)
    docs = [
        (n, "the same" if n < copies else f"text {n // 2 if n < 400 else n:03}", n % 5)
        for n in range(1000)
    ]
    resharded = write_test_shards(spark, tmp_path / "old", docs).reshard(
        ShardLayout.even(8), str(tmp_path / "new")
    )
    result = rows(resharded.read(), "text", "shard")
    assert len(result) == len(docs) and len(set(result)) == len(
        {text for _, text, _ in docs}
    )
    assert all(
        123 <= count <= 127 for count in Counter(shard for _, shard in result).values()
    )


def test_edge_case_rows_get_unique_slots_and_duplicates_are_colocated(spark, tmp_path):
    docs_df = make_corpus_df(spark, make_edge_case_rows()).where(
        "doc_id IS DISTINCT FROM 9004"
    )
    result_df = (
        ShardedCorpus.of(docs_df)
        .reshard(ShardLayout.even(3), str(tmp_path / "odd"))
        .read()
    )
    assert rows(result_df, "doc_id", "text") == rows(docs_df, "doc_id", "text")
    assert (
        len(set(rows(result_df, "shard_", "slot_"))) == len(make_edge_case_rows()) - 1
    )
    assert len(set(rows(result_df, "text", "shard_"))) == len(
        set(rows(docs_df, "text"))
    )
    assert_extra_columns_preserved(result_df)
    for name, empty_corpus in (
        ("file", ShardedCorpus.of(docs_df.limit(0))),
        ("nothing", ShardedCorpus(spark, docs_df.schema, [])),
    ):
        assert (
            rows(
                empty_corpus.reshard(ShardLayout.even(3), str(tmp_path / name)).read(),
                "shard_",
                "slot_",
            )
            == []
        )


def test_rewrites_only_files_with_moved_rows(spark, tmp_path):
    rng, counts = random.Random(17), [600, 100, 200]
    docs = [
        (1000 * shard + n, generate_text(rng, 20), shard)
        for shard, size in enumerate(counts)
        for n in range(size)
    ]
    original = write_test_shards(
        spark, tmp_path / "old + [files]", docs, files_per_shard=4
    )
    original.reshard(ShardLayout.even(4), str(tmp_path / "new files"))
    resharded = ShardedCorpus.load(spark, str(tmp_path / "new files"))
    assert [
        len(set(before) & set(after))
        for before, after in zip(original.files, resharded.files)
    ] == [1, 4, 4]
    tables_by_shard = (
        [pq.ParquetFile(path.removeprefix("file://")).read() for path in paths]
        for paths in resharded.files
    )
    ids_by_shard = [
        [doc_id for table in tables for doc_id in table["doc_id"].to_pylist()]
        for tables in tables_by_shard
    ]
    expected = [
        (doc_id, shard, slot)
        for shard, doc_ids in enumerate(ids_by_shard)
        for slot, doc_id in enumerate(doc_ids)
    ]
    assert_rows_equal(resharded.read().select("doc_id", "shard", "slot"), expected)
    assert (
        rows(resharded.read(), "doc_id", "text")
        == rows(original.read(), "doc_id", "text")
        == [row[:2] for row in docs]
    )
    assert all(210 < len(doc_ids) < 240 for doc_ids in ids_by_shard)
    resharded_again = resharded.reshard(
        ShardLayout.even(4, slack=0.05), str(tmp_path / "again")
    )
    assert resharded_again.files == resharded.files and not list(
        tmp_path.glob("again/**/*.parquet")
    )
