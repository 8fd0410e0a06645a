from __future__ import annotations

import random

import pytest

from marquee.llm import decontamination, documents
from marquee.llm.decontamination import (
    ContaminationRule,
    detect_contamination,
    drop_contaminated,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_corpus_df,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows_equal, make_df, collect_plan_metrics, rows

ITEM_SCHEMA = "item_id long, text string"


def make_contaminated_rows() -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(18)
    items = list(
        enumerate(generate_text(rng, size) for size in (1, 2, 3, 7, 12, 13, 14, 30, 45))
    )
    items += [
        items[7],
        (20, items[8][1]),
        (None, generate_text(rng, 20)),
        (21, None),
        (22, "?!"),
        (23, "la " * 20),
    ]
    texts = ["la " * 12, "La, " * 40]
    for _, item in items:
        tokens = (item or "").split()
        texts += [
            item,
            f"{generate_text(rng, 30)} {', '.join(tokens).title()}. {generate_text(rng, 700)}",
        ]
        texts += [
            " ".join(tokens[:13]),
            " ".join(tokens[-12:]),
            f"{item} {item}",
            " ".join(tokens[::-1]),
        ]
        texts += [
            f"{generate_text(rng, 5)} {replace_random_words(rng, item or 'x', 1)} {generate_text(rng, 5)}"
        ]
    texts += [f"{items[5][1]} {'w ' * padding}" for padding in (247, 248)]
    return [
        *enumerate(texts),
        *make_edge_case_rows(),
        (None, items[6][1]),
        (3, items[4][1]),
    ], items


@pytest.mark.parametrize("containment", [1, 0.7])
def test_contamination_matches_brute_force_ngram_search(spark, containment):
    docs, items = make_contaminated_rows()
    result_df = detect_contamination(
        make_corpus_df(spark, docs),
        make_df(spark, ITEM_SCHEMA, items),
        ContaminationRule(containment=containment),
    )
    assert_rows_equal(
        result_df, brute_force.measure_contamination(docs, items, 13, containment)
    )


def test_saturated_filter_and_shuffle_joins_do_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", 256)
    monkeypatch.setattr(documents, "MAX_BROADCAST_BYTES", -1)
    docs, items = make_contaminated_rows()
    clean_df = drop_contaminated(
        make_corpus_df(spark, docs), make_df(spark, ITEM_SCHEMA, items)
    )
    reference_rows = brute_force.measure_contamination(docs, items, 13)
    assert_rows_equal(
        rows(clean_df, "doc_id", "text"),
        [row for row, reference in zip(docs, reference_rows) if not reference[-1]],
    )
    assert_extra_columns_preserved(clean_df)


def test_shared_preamble_does_not_cause_join_explosion(spark):
    rng = random.Random(19)
    preamble = generate_text(rng, 20)
    docs, items = (
        [(i, f"{preamble} {side}{i}") for i in range(300)] for side in ("doc", "item")
    )
    result_df = detect_contamination(
        make_corpus_df(spark, docs), make_df(spark, ITEM_SCHEMA, items)
    )
    assert (
        max(count for _, count in collect_plan_metrics(result_df, "numOutputRows"))
        <= 300 * 8
    )
    assert rows(result_df, "n_hit", "item_ids") == [(20, list(range(300)))] * 300


@pytest.mark.parametrize(
    "docs, items", [([], [(1, "some words")]), ([(1, "some words")], [])]
)
def test_empty_corpus_or_benchmark(spark, docs, items):
    result_df = detect_contamination(
        make_corpus_df(spark, docs), make_df(spark, ITEM_SCHEMA, items)
    )
    assert_rows_equal(result_df, brute_force.measure_contamination(docs, items, 13))
