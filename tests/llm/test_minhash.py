from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marquee.llm import documents, groups, minhash
from marquee.llm.minhash import MinHash, drop_near_duplicates, near_duplicates
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_corpus_df,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows_equal, rows


def make_near_threshold_duplicates() -> list[tuple]:
    generator = random.Random(3)
    base_text = generate_text(generator, 150)
    edit_chain = [generate_text(generator, 100)]
    for _ in range(25):
        edit_chain.append(replace_random_words(generator, edit_chain[-1], 1))
    texts = [
        *edit_chain,
        *[base_text] * 30,
        base_text.upper(),
        *(replace_random_words(generator, base_text, n % 6) for n in range(120)),
    ]
    for size in range(20, 200, 6):
        texts += [
            original := generate_text(generator, size),
            replace_random_words(generator, original, 2),
        ]
    generator.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_rows()]


def test_clusters_match_brute_force(spark):
    input_rows = make_near_threshold_duplicates()
    assert_rows_equal(
        near_duplicates(make_corpus_df(spark, input_rows)),
        brute_force.find_near_duplicates(input_rows, 5, "0.8"),
    )


def test_split_groups_and_shuffle_joins_do_not_change_clusters(spark, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK_DOCUMENTS", 16)
    monkeypatch.setattr(groups, "MAX_STRAY_BLOCKS", 1)
    monkeypatch.setattr(documents, "MAX_BROADCAST_BYTES", -1)
    input_rows = make_near_threshold_duplicates()
    assert_rows_equal(
        near_duplicates(make_corpus_df(spark, input_rows), MinHash(3, 0.85)),
        brute_force.find_near_duplicates(input_rows, 3, "0.85"),
    )


def make_shared_passage_texts(generator: random.Random) -> list[str]:
    passage = generate_text(generator, 100)
    texts = [f"{passage} {generate_text(generator, 13 + i % 9)}" for i in range(600)]
    return [*texts, passage, f"{texts[8]} more"]


def make_star_cluster_texts(generator: random.Random) -> list[str]:
    original = generate_text(generator, 400)
    return [
        *(replace_random_words(generator, original, 9) for _ in range(400)),
        original,
    ]


@pytest.mark.parametrize("crowd", [make_shared_passage_texts, make_star_cluster_texts])
def test_large_sparse_cluster_avoids_all_pairs_comparison(spark, monkeypatch, crowd):
    monkeypatch.setattr(minhash, "BLOCK_DOCUMENTS", 16)
    monkeypatch.setattr(groups, "MAX_STRAY_BLOCKS", 2)
    input_rows = list(enumerate(crowd(random.Random(25))))
    original_settle = groups._settle
    visit_counts = []

    def spy_settle(assigned_df, visited_col, *args):
        visit_counts.append(assigned_df.select(F.explode(visited_col)).count())
        return original_settle(assigned_df, visited_col, *args)

    monkeypatch.setattr(groups, "_settle", spy_settle)
    assert_rows_equal(
        near_duplicates(make_corpus_df(spark, input_rows), MinHash(3, 0.85)),
        brute_force.find_near_duplicates(input_rows, 3, "0.85"),
    )
    assert visit_counts[-1] < 5 * len(input_rows)


def test_similarity_threshold_is_inclusive(spark):
    def make_numbered_text(prefix: str, num_shingles: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(num_shingles + 2))

    input_rows = [
        (1, make_numbered_text("a", 100)),
        (2, make_numbered_text("a", 85)),
        (3, make_numbered_text("b", 100)),
        (4, make_numbered_text("b", 84)),
    ]
    expected = [
        (1, 100, 1, True),
        (2, 85, 1, False),
        (3, 100, 3, True),
        (4, 84, 4, True),
    ]
    assert_rows_equal(
        near_duplicates(make_corpus_df(spark, input_rows), MinHash(3, 0.85)), expected
    )


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_corrected_jaccard_estimate_is_unbiased(bits):
    generator = random.Random(4)
    hasher = MinHash(3, 0.85, bits=bits)
    originals = [generate_text(generator, 120) for _ in range(300)]
    texts = originals + [
        replace_random_words(generator, text, i % 40)
        for i, text in enumerate(originals)
    ]
    signatures = hasher.signatures(
        hasher.minima(*hasher.shingle_sets(pa.array(texts).cast(pa.binary())))
    )
    shingle_sets = [brute_force.build_shingles(text, 3) for text in texts]
    exact_jaccard = [
        len(left & right) / len(left | right)
        for left, right in zip(shingle_sets, shingle_sets[300:])
    ]
    error = (
        hasher.similarity(signatures, np.arange(300), np.arange(300, 600))
        - exact_jaccard
    )
    assert len(signatures[0].as_py()) == hasher.permutations * bits // 8
    assert abs(error.mean()) < 0.012 and error.std() < 0.075


def test_keeps_one_document_per_cluster(spark):
    input_rows = make_near_threshold_duplicates()
    deduplicated_df = drop_near_duplicates(make_corpus_df(spark, input_rows))
    reference_rows = brute_force.find_near_duplicates(input_rows, 5, "0.8")
    assert_rows_equal(
        rows(deduplicated_df, "doc_id", "text"),
        {row for row, reference in zip(input_rows, reference_rows) if reference[-1]},
    )
    assert_extra_columns_preserved(deduplicated_df)


def test_empty_input(spark):
    assert near_duplicates(make_corpus_df(spark, [])).count() == 0


@pytest.mark.parametrize(
    "wrong", [{"threshold": 0}, {"bits": 0}, {"permutations": 100}, {"threshold": 0.01}]
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        MinHash(**wrong)
