"""Tests for the quality classifier. Low-quality examples are generated by deliberately corrupting prose."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from marquee.llm.network import MLPClassifier, sigmoid
from marquee.llm.quality import QualityModel
from marquee.llm.random_indexing import RandomIndex
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_corpus_df,
    make_edge_case_rows,
    generate_text,
    words,
)
from tests.support import make_df, rows

LABEL_SCHEMA = "doc_id long, quality int"
TEXT_CORRUPTIONS = (
    " | ".join,
    lambda tokens: " ".join(f"{token.upper()}!!" for token in tokens),
    lambda tokens: " ".join(token for token in tokens[:20] for _ in range(6)),
    lambda tokens: " ".join(tokens[:9] * 12),
)


def make_labelled_docs(seed: int, count: int) -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(seed)
    labels = [(doc_id, int(doc_id % 5 > 0)) for doc_id in range(count)]
    formatters = (
        " ".join if is_good else rng.choice(TEXT_CORRUPTIONS) for _, is_good in labels
    )
    return (
        list(
            enumerate(
                formatter(words(rng, rng.randint(20, 200))) for formatter in formatters
            )
        ),
        labels,
    )


def fit_quality_model(spark, num_partitions: int) -> QualityModel:
    docs, labels = make_labelled_docs(41, 500)
    edge_case_labels = [
        (None, 0),
        (1, None),
        labels[0],
        (123456, 0),
        (9000, 1),
        (9002, 0),
    ]
    docs_df = make_corpus_df(spark, docs + make_edge_case_rows()).repartition(
        num_partitions
    )
    return QualityModel.fit(
        docs_df, make_df(spark, LABEL_SCHEMA, labels + edge_case_labels)
    )


@pytest.fixture(scope="module")
def model(spark) -> QualityModel:
    return fit_quality_model(spark, 3)


def test_classifies_held_out_documents_regardless_of_partitioning(spark, model):
    docs, labels = make_labelled_docs(42, 400)
    scored_rows = rows(model.score(make_corpus_df(spark, docs)))
    assert (
        len({(doc_id, predicted) for doc_id, _, predicted in scored_rows} - set(labels))
        <= 2
    )
    assert (
        rows(fit_quality_model(spark, 1).score(make_corpus_df(spark, docs).coalesce(1)))
        == scored_rows
    )


def test_scores_all_edge_case_rows_and_equal_texts_get_equal_scores(spark, model):
    scored_rows = rows(
        model.score(make_corpus_df(spark, make_edge_case_rows()), accept_at=0.3)
    )
    assert len(scored_rows) == len(make_edge_case_rows()) and all(
        0 <= score <= 1 and accepted == (score >= 0.3)
        for _, score, accepted in scored_rows
    )
    for equivalent_ids in ((9000, 9001, 9002, 9003), (9010,)):
        assert (
            len({score for doc_id, score, _ in scored_rows if doc_id in equivalent_ids})
            == 1
        )


def test_long_text_is_scored_without_truncation(spark, model):
    rng = random.Random(43)
    clean_prefix = generate_text(rng, 150)
    input_rows = [
        (1, clean_prefix),
        (2, f"{clean_prefix} {TEXT_CORRUPTIONS[1](words(rng, 200_000))}"),
    ]
    filtered_df = model.drop_junk(make_corpus_df(spark, input_rows))
    assert rows(filtered_df, "doc_id", "text") == input_rows[:1]
    assert_extra_columns_preserved(filtered_df)


def test_words_with_same_context_share_embedding_and_pooling_returns_mean(spark):
    index = RandomIndex()
    texts = ["a cat sat", "a dog sat", "one pea fell", "cat", "dog"]
    vectors = index.learn(make_corpus_df(spark, enumerate(texts)))
    queries = pa.array(
        [b"cat", b"dog", b"pea", b"unseen", b"cat pea " * 9000 + b"pea " * 9000]
    )
    cat, dog, pea, unseen, long_text = index.pooled(vectors, queries)[
        :, index.dimensions : -1
    ]
    assert cat @ dog == pytest.approx(1) and abs(cat @ pea) < 0.6 and not unseen.any()
    assert long_text == pytest.approx((cat + 2 * pea) / 3)


def test_mlp_learns_xor_and_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(44)
    points = rng.normal(size=(30_000, 2))
    labels = (points[:, 0] * points[:, 1] > 0).astype(int)
    network = MLPClassifier.fit(points[:3000], labels[:3000])
    assert ((network.probabilities(points) > 0.5) == labels).mean() > 0.95
    noisy_labels = (
        rng.random(len(points)) < sigmoid(network.logits(points) / 4)
    ).astype(int)
    assert network.calibrated(points, noisy_labels).temperature == pytest.approx(
        4, rel=0.05
    )


@pytest.mark.parametrize(
    "labels, low, high",
    [([], 0.5, 0.5), ([(doc_id, 1) for doc_id in range(30)], 0.95, 1)],
)
def test_scores_are_constant_with_fewer_than_two_classes(spark, labels, low, high):
    docs_df = make_corpus_df(spark, make_labelled_docs(45, 30)[0])
    scores = {
        score
        for (score,) in rows(
            QualityModel.fit(docs_df, make_df(spark, LABEL_SCHEMA, labels)).score(
                docs_df
            ),
            "score",
        )
    }
    assert len(scores) == 1 and low <= scores.pop() <= high


def test_empty_input(spark):
    docs_df = make_corpus_df(spark, [])
    assert (
        QualityModel.fit(docs_df, make_df(spark, LABEL_SCHEMA, [(1, 1)]))
        .score(docs_df)
        .count()
        == 0
    )
