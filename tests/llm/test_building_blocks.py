"""Tests for tokenisation, batch chunking, connected components, and edge detection within large groups."""

from __future__ import annotations

import random
import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marquee.llm import components
from marquee.llm.batches import iter_chunks, iter_group_chunks
from marquee.llm.groups import find_edges_within_groups
from marquee.llm.words import LOWER_ALPHANUMERIC, LOWER_NON_SPACE, split_words
from tests.llm.brute_force import find_component_min_ids
from tests.support import assert_rows_equal, make_df


@settings(deadline=None)
@given(st.lists(st.text("aAbZé0 \t\n\x00\x1c.-_@`{", max_size=40), max_size=6))
def test_split_words_matches_regex_without_hash_collisions(texts):
    encoded = [text.encode() for text in texts]
    patterns = {
        LOWER_NON_SPACE: rb"[^\x20\x09-\x0D]+",
        LOWER_ALPHANUMERIC: rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
    }
    for alphabet, pattern in patterns.items():
        words = split_words(
            pa.array([b"sliced off", *encoded], pa.binary()).slice(1), alphabet
        )
        tokens = words.take(np.arange(len(words.start))).to_pylist()
        assert [tokens[a:b] for a, b in pairwise(words.first)] == [
            re.findall(pattern, text.lower()) for text in encoded
        ]
        assert (
            len(set(words.hashes()))
            == len(set(zip(tokens, words.hashes())))
            == len(set(tokens))
        )


def test_chunking_preserves_rows_and_group_boundaries():
    keys = sorted(random.Random(1).choices(range(30), k=200))
    batches = pa.table(
        {"key": keys, "payload": [b"x" * (key % 7) for key in keys]}
    ).to_batches(17)
    assert [
        key
        for chunk in iter_chunks(batches, "payload", 20)
        for key in chunk["key"].to_pylist()
    ] == keys
    chunk_keys = [
        chunk["key"].to_pylist()
        for chunk in iter_group_chunks(batches, ["key"], "payload", 20)
    ]
    assert [key for chunk in chunk_keys for key in chunk] == keys
    assert all(left[-1] != right[0] for left, right in pairwise(chunk_keys))


def test_connected_components_on_chains_stars_and_random_edges(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_PART", 40)
    rng = random.Random(2)
    edges = [*pairwise(range(120)), *pairwise(rng.sample(range(120, 240), 120))]
    edges += [(499, leaf) for leaf in range(240, 499)]
    edges += [tuple(rng.sample(range(500, 800), 2)) for _ in range(170)]
    rng.shuffle(edges)
    edges_df = make_df(
        spark, "a long, b long", [*edges, edges[0], (5, 5), (900, 900), (None, 3)]
    )
    min_ids = find_component_min_ids(range(800), edges)
    assert_rows_equal(
        components.connected_components(edges_df),
        {(node, min_ids[node]) for edge in edges for node in edge},
    )


def test_skewed_group_scales_linearly_and_preserves_connectivity(spark):
    cluster_size, block_size = 3000, 100
    values = {member: member % 3 for member in range(cluster_size)} | {
        cluster_size: 4,
        cluster_size + 1: 6,
        cluster_size + 2: 50,
        cluster_size + 3: 51,
    }
    rows_compared = spark.sparkContext.accumulator(0)

    def find_close_pairs(
        payloads: pa.Array, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        numbers = np.array(list(map(int, payloads.to_pylist())))
        pairs = []
        rows_compared.add(len(numbers))
        assert np.diff(bounds).max() < 3 * block_size
        for start, end in pairwise(bounds):
            pairs.append(
                start
                + np.argwhere(abs(numbers[start:end, None] - numbers[start:end]) <= 2)
            )
        return tuple(np.concatenate(pairs).T)

    payloads_df = make_df(
        spark,
        "id long, payload binary",
        [(member, b"%d" % value) for member, value in values.items()],
    )
    members_df = payloads_df.select(F.lit(7).cast("long").alias("group"), "id")
    edges_df = find_edges_within_groups(
        members_df,
        F.lit(1 / block_size),
        lambda df: df.join(payloads_df, "id"),
        find_close_pairs,
    )
    expected = [
        (member, 0 if value < 50 else cluster_size + 2)
        for member, value in values.items()
    ]
    assert_rows_equal(components.connected_components(edges_df), expected)
    assert rows_compared.value < 2.5 * cluster_size
