from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from marquee.llm import language_model
from marquee.llm.bilinear import LogBilinear
from marquee.llm.language_model import LanguageModel
from tests.llm import brute_force
from tests.llm.corpora import make_corpus_df, make_edge_case_rows, words
from tests.support import assert_rows_equal, rows

NETWORK = LogBilinear(symbols=320, contexts=300, batch_size=256)
BASE_COLUMNS = "doc_id", "n_tokens", "n_known", "base_score"


def generate_sentences(seed: int, count: int) -> list[str]:
    """Generate texts in which each word is followed by one of the next three words in a fixed vocabulary."""
    rng = random.Random(seed)
    vocabulary = sorted(set(words(random.Random(0), 90)))
    random_walks = (
        rng.randrange(90) + np.cumsum(rng.choices([1, 2, 3], k=100))
        for _ in range(count)
    )
    return [
        " ".join(vocabulary[index % len(vocabulary)] for index in walk)
        for walk in random_walks
    ]


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    return LanguageModel.fit(
        make_corpus_df(spark, enumerate(generate_sentences(19, 600))), NETWORK
    )


def test_counts_are_exact_for_broadcast_and_joined_tokens(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BROADCAST_TOKENS", 50)
    train_rows = [*enumerate(generate_sentences(20, 30)), *make_edge_case_rows()]
    eval_rows = [
        *train_rows,
        (1, "unseen words ONE"),
        (2, generate_sentences(21, 1)[0]),
    ]
    fitted_model = LanguageModel.fit(
        make_corpus_df(spark, train_rows), NETWORK, stages=1
    )
    expected = brute_force.compute_unigram_scores(
        [text for _, text in train_rows], eval_rows
    )
    result = fitted_model.score(make_corpus_df(spark, eval_rows)).toArrow()
    assert_rows_equal(rows(result, *BASE_COLUMNS), expected)
    assert fitted_model.vocabulary.total == sum(
        row[1] for row in expected[: len(train_rows)]
    )
    assert all(-np.inf < score < 0 for score in result["score"].to_pylist())


def test_model_learns_word_order(spark, model):
    held_out = generate_sentences(22, 20)
    reversed_texts = [" ".join(text.split()[::-1]) for text in held_out]
    scored_df = model.score(make_corpus_df(spark, enumerate(held_out + reversed_texts)))
    _, base_scores, scores = np.array(
        rows(scored_df, "doc_id", "base_score", "score")
    ).T
    assert np.allclose(base_scores[:20], base_scores[20:])
    assert (scores[:20] > 0.7 * base_scores[:20]).all() and (
        scores[20:] < base_scores[20:]
    ).all()


def test_next_token_probabilities_sum_to_one(model):
    vocabulary, counts = model.vocabulary, dict(rows(model.counts))
    counts |= {(1 << 40) + shape: 0 for shape in range(256)}
    context = language_model._tokenize(
        pa.array([generate_sentences(23, 1)[0].encode()])
    )[0][:2]
    trigrams = np.array([[*context, token] for token in counts])
    _, examples = vocabulary.encode(
        trigrams.ravel(), np.full(len(trigrams), 3), NETWORK
    )
    normalisers = NETWORK.log_normalisers(
        model.parameters, vocabulary.symbol_masses / vocabulary.smoothed_total
    )
    lifts = np.exp(NETWORK.log_lifts(model.parameters, normalisers, examples[2::3]))
    assert (lifts * (np.array([*counts.values()]) + 0.1)).sum() == pytest.approx(
        vocabulary.smoothed_total, rel=1e-5
    )


def test_scores_match_full_softmax(spark, model):
    texts = [*generate_sentences(24, 3), "", "unseen words"]
    vocabulary = model.vocabulary
    counts = dict(rows(model.counts))
    context_embeddings, projection, output_embeddings = (
        matrix.astype(float) for matrix in NETWORK._parts(model.parameters)
    )

    def compute_log_probability(text: str) -> float:
        tokens, lengths = language_model._tokenize(pa.array([text.encode()]))
        total = 0.0
        examples = vocabulary.encode(tokens, lengths, NETWORK)[1]
        for token, (first, second, symbol) in zip(tokens.tolist(), examples):
            predicted = np.append(
                np.concatenate([context_embeddings[first], context_embeddings[second]])
                @ projection,
                1,
            )
            weights = vocabulary.symbol_masses * np.exp(output_embeddings @ predicted)
            token_prob_given_symbol = (
                counts.get(token, 0) + 0.1
            ) / vocabulary.symbol_masses[symbol]
            total += np.log10(weights[symbol] / weights.sum() * token_prob_given_symbol)
        return float(total)

    scored_df = model.score(make_corpus_df(spark, enumerate(texts))).select(
        "doc_id", "score"
    )
    assert_rows_equal(
        scored_df, enumerate(map(compute_log_probability, texts)), tolerance=1e-5
    )


def test_scores_are_independent_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(language_model, "TOKENS_PER_GROUP", 2000)
    docs_df = make_corpus_df(spark, enumerate(generate_sentences(25, 200)))
    single_partition_scores, multi_partition_scores = (
        rows(
            LanguageModel.fit(docs_df.repartition(num_partitions), NETWORK).score(
                docs_df
            )
        )
        for num_partitions in (1, 64)
    )
    assert_rows_equal(single_partition_scores, multi_partition_scores, tolerance=1e-5)


def test_empty_training_and_scoring_input(spark):
    fitted_model = LanguageModel.fit(make_corpus_df(spark, []), NETWORK, stages=1)
    assert_rows_equal(
        rows(
            fitted_model.score(make_corpus_df(spark, [(1, "a b"), (2, None)])),
            *BASE_COLUMNS,
        ),
        [(1, 3, 0, 0.0), (2, 1, 0, 0.0)],
    )
    assert fitted_model.score(make_corpus_df(spark, [])).count() == 0
