from __future__ import annotations

import math
import random
import re
from itertools import batched

import pyarrow as pa
import pytest

from marquee.llm import dictionaries, toxicity
from marquee.llm.toxicity import ToxicityModel
from marquee.llm.words import LOWER_ALPHANUMERIC, mix64, split_words
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_corpus_df,
    make_edge_case_rows,
    generate_text,
    words,
)
from tests.support import assert_rows_equal, make_df, rows

# Made-up words used as placeholders for insults.
INSULTS = [
    f"{stem}{suffix}"
    for stem in ("grumb", "snarf", "blort")
    for suffix in ("", "le", "oid", "ish")
]
LABEL_SCHEMA = "doc_id long, toxic int"


def text(rng: random.Random, toxic: bool) -> str:
    tokens = words(rng, rng.randint(10, 300))
    for _ in range(toxic * (2 + len(tokens) // 60)):
        tokens.insert(rng.randrange(len(tokens)), rng.choice(INSULTS))
    return " ".join(tokens)


def make_labelled_docs(seed: int, count: int) -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(seed)
    labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(count)]
    return [(doc_id, text(rng, toxic)) for doc_id, toxic in labels], labels


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    docs, labels = make_labelled_docs(6, 600)
    edge_case_labels = [
        (None, 1),
        (1, None),
        labels[0],
        (123456, 1),
        (9000, 0),
        (9002, 0),
    ]
    return ToxicityModel.fit(
        make_corpus_df(spark, docs + make_edge_case_rows()),
        make_df(spark, LABEL_SCHEMA, labels + edge_case_labels),
    )


def test_classifies_unseen_documents(spark, model):
    docs, labels = make_labelled_docs(7, 400)
    assert (
        len(
            set(rows(model.score(make_corpus_df(spark, docs)), "doc_id", "predicted"))
            - set(labels)
        )
        <= 2
    )


def test_edge_case_rows_score_low_and_duplicates_score_equally(spark, model):
    scored = rows(model.score(make_corpus_df(spark, make_edge_case_rows())))
    assert len(scored) == len(make_edge_case_rows()) and all(
        0 <= score < 0.5 and not predicted for _, score, predicted in scored
    )
    assert (
        len(
            {score for doc_id, score, _ in scored if doc_id in (9000, 9001, 9002, 9003)}
        )
        == 1
    )


def test_detects_toxic_passage_at_end_of_long_document(spark, model):
    benign_text = generate_text(random.Random(8), 50_000)
    docs = [
        (1, benign_text),
        (1, f"{benign_text} {' and then some more '.join(INSULTS).upper()}!"),
        (None, None),
    ]
    filtered_df = model.drop_toxic(make_corpus_df(spark, docs))
    assert rows(filtered_df, "doc_id", "text") == [docs[0], docs[2]]
    assert_extra_columns_preserved(filtered_df)


def reference_score(model: ToxicityModel, text: str | None) -> float:
    def encode_word(word: bytes) -> bytes:
        word_hash = (
            split_words(pa.array([word]), LOWER_ALPHANUMERIC)
            .hashes()
            .sum(keepdims=True)
        )
        return mix64(word_hash).tobytes() + word_hash.tobytes()

    tokens = re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())
    window_size = dictionaries.WINDOW_WORDS
    compress_baseline, compress_combined = dictionaries.build_compressors(
        *model.dictionaries
    )
    windows = [
        b"".join(map(encode_word, batch + (b"",) * (window_size - len(batch))))
        for batch in batched(tokens, window_size)
    ]
    hits = [
        len(compress_baseline(window)) - len(compress_combined(window))
        >= model.threshold
        for window in windows
    ]
    margin = model.weights[0]
    for weight, num_windows in zip(model.weights[1:], toxicity.PASSAGE_WINDOWS):
        max_hits = max(
            (sum(hits[start : start + num_windows]) for start in range(len(hits))),
            default=0,
        )
        margin += weight * math.log1p(
            100 * max_hits / (min(len(tokens), window_size * num_windows) + 100)
        )
    return 1 / (1 + math.exp(-margin))


def test_scores_match_reference_implementation(spark, model):
    docs = make_labelled_docs(11, 60)[0] + make_edge_case_rows()
    expected = [(doc_id, reference_score(model, text)) for doc_id, text in docs]
    assert_rows_equal(
        model.score(make_corpus_df(spark, docs)).drop("predicted"), expected
    )


def test_learns_insults_from_any_position_in_long_documents(spark):
    rng, (docs, labels) = random.Random(12), make_labelled_docs(13, 240)
    docs = [
        (doc_id, f"{generate_text(rng, 3000)} {text}" if toxic else text)
        for (doc_id, text), (_, toxic) in zip(docs, labels)
    ]
    trained_dictionaries = ToxicityModel.fit(
        make_corpus_df(spark, docs), make_df(spark, LABEL_SCHEMA, labels)
    ).dictionaries
    insult_windows = dictionaries.split_into_windows(
        pa.array(INSULTS, pa.binary())
    ).hashes
    assert (
        dictionaries.compute_compression_savings(
            insult_windows, dictionaries.build_compressors(*trained_dictionaries)
        )
        >= 6
    ).mean() > 0.7


def test_small_dictionary_retains_frequent_words():
    windows = dictionaries.split_into_windows(
        pa.array([f"a{n} often b{n} c{n}".encode() for n in range(2000)])
    ).hashes
    dictionary = dictionaries.train(windows, ratio=32)
    probe_windows = dictionaries.split_into_windows(
        pa.array([b"it is Often so", b"it is oftener so"])
    ).hashes
    known_savings, unknown_savings = dictionaries.compute_compression_savings(
        probe_windows, dictionaries.build_compressors(b"", dictionary)
    )
    assert (
        len(dictionary) < 4500
        and known_savings >= min(toxicity.THRESHOLDS)
        and unknown_savings == 0
    )


@pytest.mark.parametrize(
    "labels, low, high",
    [([], 0.5, 0.5), ([(doc_id, 0) for doc_id in range(30)], 0, 0.05)],
)
def test_scores_are_constant_with_fewer_than_two_classes(spark, labels, low, high):
    docs_df = make_corpus_df(spark, make_labelled_docs(10, 30)[0])
    scores = {
        score
        for (score,) in rows(
            ToxicityModel.fit(docs_df, make_df(spark, LABEL_SCHEMA, labels)).score(
                docs_df
            ),
            "score",
        )
    }
    assert len(scores) == 1 and low <= scores.pop() <= high


def test_handles_empty_input(spark):
    docs_df = make_corpus_df(spark, [])
    assert (
        ToxicityModel.fit(docs_df, make_df(spark, LABEL_SCHEMA, [(1, 1)]))
        .score(docs_df)
        .count()
        == 0
    )
