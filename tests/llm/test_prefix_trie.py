"""Tests for the conversation prefix trie. All chat turns are synthetic."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from marquee.llm import time_forward
from marquee.llm.digests import compute_id_digests
from marquee.llm.prefix_trie import PrefixTrie, order_and_hash_turns
from marquee.llm.time_forward import SpillingQueue, with_subtree_totals
from marquee.session import override_settings
from tests.llm import brute_force
from tests.llm.corpora import make_corpus_df
from tests.support import assert_rows_equal, make_df, rows

SCHEMA = "conv_id long, turn long, role string, text string"
NODE_STAT_COLUMNS = (
    "conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens".split()
)
NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def make_conversation_rows() -> list[tuple]:
    """Build shuffled turns for branching chats with a common prefix, duplicate chats, two long chats, and edge cases."""
    rng, turns = random.Random(21), []
    for conv_id in range(-5, 150):
        texts = rng.choices(["hi", "é😀", "", "ok"], [6, 2, 1, 1], k=rng.randint(1, 6))
        turns += [
            (conv_id, 10 * i, "ab"[i % 2], text)
            for i, text in enumerate(texts if conv_id % 3 else ["hi", "bye"])
        ]
    turns += [
        (conv_id, i, "a", f"line {min(i, conv_id)}")
        for conv_id in (160, 170)
        for i in range(200)
    ]
    turns += [
        (900, None, None, None),
        (900, 1, "a", "x" * 200_000),
        (900, 1, "a", "x" * 200_000),
        (901, None, "", ""),
    ]
    turns += [
        (902, 1, "ab", "c"),
        (903, 1, "a", "bc"),
        (904, 1, "b", "a"),
        (904, 1, "a", "x" * 70 + "z"),
    ]
    turns += [
        (904, 1, "a", "x" * 70 + "yy"),
        (905, 7, "a", "x" * 70 + "yy"),
        (905, None, "a", "hi"),
    ]
    return rng.sample(turns, len(turns))


def collect_node_stats(trie: PrefixTrie) -> list[tuple]:
    ends_df = trie.ends.groupBy("node").agg(
        F.sort_array(F.collect_list("conv_id")).alias("ends")
    )
    return rows(
        trie.nodes.join(ends_df, "node", "left").select(
            *NODE_STAT_COLUMNS, F.coalesce("ends", F.array())
        )
    )


@pytest.mark.parametrize(
    "bounds",
    [(256, 1024, 1000), (3, 4, 2)],
    ids=["one shard", "tiny shards and queues"],
)
def test_trie_matches_recursive_reference(spark, bounds):
    with override_settings(spark, NO_COALESCE_SETTINGS):
        trie = PrefixTrie.of(
            order_and_hash_turns(
                make_corpus_df(
                    spark, [*make_conversation_rows(), (None, 1, "a", "hi")], SCHEMA
                )
            ),
            None,
            *bounds,
        )
        assert_rows_equal(
            collect_node_stats(trie),
            brute_force.build_prefix_trie(
                brute_force.group_conversations(make_conversation_rows())
            ),
        )


def test_aggregation_is_distributed_when_shard_roots_exceed_task_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(time_forward, "MAX_SWEPT_ROOTS", 5)
    original_sweep = time_forward._sweep
    sweep_inputs = []
    monkeypatch.setattr(
        time_forward,
        "_sweep",
        lambda df, *args: sweep_inputs.append(df) or original_sweep(df, *args),
    )

    def get_shard(node: int) -> int:
        return node if node.bit_length() % 2 else node // 2

    # A full binary tree of eight levels with two levels per shard, so 1 + 4 + 16 shards have child shards.
    tree = [
        (n, n.bit_length(), get_shard(n), n // 2 or None, get_shard(n // 2) or None, 1)
        for n in range(1, 256)
    ]
    nodes_df = make_df(
        spark,
        "node long, depth long, shard long, parent long, parent_shard long, size long",
        tree,
    )
    totals_df = with_subtree_totals(nodes_df, ["size"])
    assert rows(totals_df, "node", "subtree_size") == [
        (n, 2 ** (9 - n.bit_length()) - 1) for n in range(1, 256)
    ]
    assert rows(sweep_inputs[1], "node") == [(1,), (4,), (5,), (6,), (7,)]


def test_empty_conversations_end_at_root_and_token_counter_is_configurable(spark):
    turns_df = make_corpus_df(
        spark, [(conv_id, 0, "a", "three short words") for conv_id in (4, 5, 6)], SCHEMA
    )
    hashed_turns_df = order_and_hash_turns(
        turns_df, lambda text: F.size(F.split(text, " "))
    )
    trie = PrefixTrie.of(
        hashed_turns_df, make_df(spark, "conv_id int", [(2,), (4,), (2,), (None,)])
    )
    assert collect_node_stats(trie) == [
        (2, 0, None, 4, 1, 1, 6, [2]),
        (4, 1, 2, 3, 0, 1, 6, [4, 5, 6]),
    ]


def test_empty_input_produces_no_nodes(spark):
    hashed_turns_df = order_and_hash_turns(make_corpus_df(spark, [], SCHEMA))
    assert collect_node_stats(PrefixTrie.of(hashed_turns_df)) == []
    with pytest.raises(ValueError):
        PrefixTrie.of(hashed_turns_df, shard_conversations=1)


def test_queue_spills_to_disk_preserves_order_and_deletes_spill_files(tmp_path):
    rng = random.Random(22)
    queue = SpillingQueue(str(tmp_path / "runs"), capacity=300)
    messages = [(rng.randrange(40), rng.randbytes(2), i) for i in range(2000)]
    for message in messages:
        queue.push(message)
    assert len(list(tmp_path.glob("runs/*"))) == 6
    for key in range(30):
        assert sorted(queue.pop_all((key,))) == sorted(
            message for message in messages if message[0] == key
        )
    queue.close()
    assert not list(tmp_path.glob("runs/*"))


def test_digest_covers_group_spanning_multiple_partitions(spark):
    members_df = spark.range(-3, 30_000).selectExpr(
        "if(id % 1000 = 7, id, 0) AS team", "id"
    )
    ids_by_team = {0: [n for n in range(-3, 30_000) if n % 1000 != 7]} | {
        n: [n] for n in range(7, 30_000, 1000)
    }
    expected = [
        (team, hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
        for team, ids in ids_by_team.items()
    ]
    with override_settings(spark, NO_COALESCE_SETTINGS):
        assert_rows_equal(compute_id_digests(members_df, "team", "id"), expected)
