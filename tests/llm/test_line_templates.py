from __future__ import annotations

import random

import pytest

from marquee.llm import documents, line_templates
from marquee.llm.line_templates import TemplateTree, drop_template_lines
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_corpus_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows_equal, rows

RESULT_COLUMNS = "doc_id", "text", "dropped_lines"


def test_names_and_numbers_are_variable_fields(spark):
    # Synthetic bylines and sentences.
    texts = [
        "Posted by Ada in the forum on 2020-01-03\nThe tide came in early.",
        "Bread needs time.\n\nPosted by Bo in the forum on 2021-11-30\n",
        "Posted by Cy in the garden on 9.9.1999",
        "Posted by hand, the letter took two weeks.\n1 2 3",
        "4 5 6",
        "7 8 9",
    ]
    cleaned_df = drop_template_lines(
        make_corpus_df(spark, enumerate(texts)), TemplateTree(min_documents=3)
    )
    expected = [
        (0, "The tide came in early.", [0]),
        (1, "Bread needs time.\n\n", [2]),
        (2, "", [0]),
    ]
    assert_rows_equal(
        rows(cleaned_df, *RESULT_COLUMNS),
        expected + [(doc_id, texts[doc_id], []) for doc_id in (3, 4, 5)],
    )
    assert_extra_columns_preserved(cleaned_df)


@pytest.mark.parametrize("tokens_per_leaf", [0, 150, 500_000])
def test_matches_brute_force_for_small_and_large_leaves(
    spark, monkeypatch, tokens_per_leaf
):
    monkeypatch.setattr(line_templates, "MAX_TOKENS_PER_LEAF", tokens_per_leaf)
    monkeypatch.setattr(documents, "MAX_BROADCAST_BYTES", tokens_per_leaf)
    rng = random.Random(5)

    def generate_line() -> str:
        return rng.choice(
            [
                generate_text(rng, rng.randint(0, 9)),
                " ".join(rng.choices("abc", k=rng.randint(1, 7))),
                f"share this with {generate_text(rng, 1)} or  {rng.randint(0, 99)} friends\r",
                f"share this {generate_text(rng, 5)}",
                "all rights reserved",
            ]
        )

    input_rows = [
        *(
            (doc_id, "\n".join(generate_line() for _ in range(doc_id % 8)))
            for doc_id in range(160)
        ),
        *make_edge_case_rows(),
    ]
    expected = brute_force.remove_template_lines(input_rows, 2, "0.6", 5)
    assert 0 < sum(len(row[2]) for row in expected) < 400
    assert_rows_equal(
        rows(drop_template_lines(make_corpus_df(spark, input_rows)), *RESULT_COLUMNS),
        expected,
    )


def test_repeats_within_a_document_and_duplicate_rows_are_not_templates(spark):
    input_rows = [(1, "again and again\n" * 9), *[(2, "the same row")] * 9]
    assert_rows_equal(
        rows(drop_template_lines(make_corpus_df(spark, input_rows)), *RESULT_COLUMNS),
        [(*row, []) for row in input_rows],
    )


def test_removes_boilerplate_but_keeps_duplicate_articles_and_similar_sentences(spark):
    rng = random.Random(4)
    footer = "\nSubscribe to our newsletter"
    article = "\n".join(generate_text(rng, 30) for _ in range(10))
    texts = [article] * 20 + [f"{article} {generate_text(rng, 1)}" for _ in range(10)]
    texts += [
        f"He was {state}.\n{generate_text(rng, 20)}"
        for state in ("furious", "late", "tall", "right", "gone")
    ]
    cleaned_df = drop_template_lines(
        make_corpus_df(
            spark, [(doc_id, text + footer) for doc_id, text in enumerate(texts)]
        )
    )
    assert rows(cleaned_df, "doc_id", "text") == list(enumerate(texts))


@pytest.mark.parametrize("tokens_per_leaf", [0, 500_000])
def test_removes_only_the_footer_from_heavily_edited_copies(
    spark, monkeypatch, tokens_per_leaf
):
    monkeypatch.setattr(line_templates, "MAX_TOKENS_PER_LEAF", tokens_per_leaf)
    rng = random.Random(6)
    footer = "\nSubscribe to our newsletter"
    article = ["A short title", *(generate_text(rng, 30) for _ in range(4))]
    texts = [
        "\n".join([*article[:i], generate_text(rng, 30), *article[i + 1 :]])
        for i in [1, 2, 3, 4] * 5
    ]
    texts += ["\n".join(article)] * 20
    content_rows = [
        *enumerate([*texts, *(generate_text(rng, 40) for _ in range(5))]),
        (0, texts[0]),
    ]
    docs_df = make_corpus_df(
        spark, [(doc_id, text + footer) for doc_id, text in content_rows]
    )
    assert_rows_equal(
        rows(drop_template_lines(docs_df), "doc_id", "text"), content_rows
    )


def test_removes_notice_and_menu_even_when_longer_than_content(spark):
    rng = random.Random(7)
    notice = generate_text(rng, 60)
    menu = "\n".join(generate_text(rng, 6) for _ in range(12))
    contents = [generate_text(rng, size) for size in [100] * 5 + [25] * 10]
    input_rows = [
        (doc_id, f"{text}\n{notice if doc_id < 10 else menu}")
        for doc_id, text in enumerate(contents)
    ]
    assert rows(
        drop_template_lines(make_corpus_df(spark, input_rows)), "doc_id", "text"
    ) == list(enumerate(contents))


@pytest.mark.parametrize("given", [[], [(1, None), (2, "\n \n")]])
def test_empty_or_blank_input(spark, given):
    assert_rows_equal(
        rows(drop_template_lines(make_corpus_df(spark, given)), *RESULT_COLUMNS),
        [(*row, []) for row in given],
    )
