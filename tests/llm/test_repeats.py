from __future__ import annotations

import random
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marquee.llm import bloom, documents, repeats
from marquee.llm.repeats import remove_repeats
from marquee.llm.suffix_array import longest_previous_factors, build_suffix_array
from tests.llm import brute_force
from tests.llm.corpora import (
    make_corpus_df,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows_equal


@settings(deadline=None, max_examples=300)
@given(st.text("ab\x00", min_size=6, max_size=70), st.randoms(use_true_random=False))
def test_longest_previous_factors(text, rng):
    depth, data = 6, text.encode()
    prefixes = [data[start : start + depth] for start in range(len(data) - depth + 1)]
    positions = np.array(rng.sample(range(len(prefixes)), len(prefixes)))
    suffix_order, lcp = build_suffix_array(
        np.frombuffer(data, np.uint8), np.arange(len(prefixes)), depth
    )
    assert suffix_order.tolist() == sorted(
        range(len(prefixes)), key=prefixes.__getitem__
    )
    assert longest_previous_factors(positions[suffix_order], lcp).tolist() == [
        max(
            (
                len(commonprefix([prefixes[i], prefixes[j]]))
                for j in suffix_order
                if positions[j] < positions[i]
            ),
            default=0,
        )
        for i in suffix_order
    ]


def make_repetitive_rows() -> list[tuple]:
    rng = random.Random(15)
    passage = generate_text(rng, 70)
    line = generate_text(rng, 12)
    original = generate_text(rng, 300)
    texts = [
        f"{generate_text(rng, n)} {passage} {generate_text(rng, 40 - n)}"
        for n in range(40)
    ]
    texts += [
        f"{generate_text(rng, 40)} {line} {generate_text(rng, 40)}" for _ in range(30)
    ]
    texts += [
        *[original] * 5,
        *(replace_random_words(rng, original, 3) for _ in range(5)),
        f"{generate_text(rng, 50)} " * 2,
    ]
    texts += [
        "y" * 200,
        "z" * 201,
        "ab" * 101,
        "abc" * 900,
        "€" * 150,
        passage[:150],
        passage[150:],
    ]
    for size in (199, 200, 201):
        shared = rng.randbytes(size).hex()[:size]
        texts += [f"<{shared}>", f"[{shared}]"]
    rng.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_rows()]


@pytest.mark.parametrize("keep_first", [True, False])
def test_remove_repeats_matches_brute_force(spark, keep_first):
    texts = make_repetitive_rows()
    result_df = remove_repeats(make_corpus_df(spark, texts), 200, keep_first)
    assert_rows_equal(
        result_df, brute_force.remove_repeated_spans(texts, 200, keep_first)
    )


@pytest.mark.parametrize("min_bytes, keep_first", [(200, False), (50, True)])
def test_result_is_unchanged_by_skewed_anchors_small_chunks_and_shuffle_joins(
    spark, monkeypatch, min_bytes, keep_first
):
    monkeypatch.setattr(repeats, "MAX_WINDOWS_PER_ANCHOR", 30)
    monkeypatch.setattr(repeats, "WINDOWS_PER_STRETCH", 333)
    monkeypatch.setattr(documents, "MAX_BROADCAST_BYTES", -1)
    texts = make_repetitive_rows()
    result_df = remove_repeats(make_corpus_df(spark, texts), min_bytes, keep_first)
    assert_rows_equal(
        result_df, brute_force.remove_repeated_spans(texts, min_bytes, keep_first)
    )


def test_result_is_unchanged_by_saturated_bloom_filters(spark, monkeypatch):
    monkeypatch.setattr(bloom, "MAX_BITS", -1)
    monkeypatch.setattr(documents, "MAX_BROADCAST_BYTES", -1)
    texts = make_repetitive_rows()
    assert_rows_equal(
        remove_repeats(make_corpus_df(spark, texts)),
        brute_force.remove_repeated_spans(texts, 200, keep_first=True),
    )


def test_keeps_first_occurrence_and_merges_adjacent_spans(spark):
    texts = [(3, "-abcdefgh01234567-"), (1, "abcdefgh"), (2, "01234567")]
    expected = [
        (1, 8, [], b"abcdefgh"),
        (2, 8, [], b"01234567"),
        (3, 18, [{"start": 1, "end": 17}], b"--"),
    ]
    assert_rows_equal(remove_repeats(make_corpus_df(spark, texts), 8), expected)


def test_handles_empty_input(spark):
    assert remove_repeats(make_corpus_df(spark, [])).count() == 0
