from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marquee.llm import bloom, documents
from marquee.llm.bloom import BloomFilter
from marquee.llm.documents import DOC_KEY, select_keyed_text
from marquee.llm.facts import DocumentAttributes
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_corpus_df,
    make_edge_case_rows,
)
from tests.support import assert_rows_equal, get_final_plan, rows


@pytest.fixture(params=["broadcast", "filtered", "shuffled"])
def plan(request, monkeypatch) -> str:
    if request.param != "broadcast":
        monkeypatch.setattr(documents, "MAX_BROADCAST_BYTES", -1)
    if request.param == "shuffled":
        monkeypatch.setattr(bloom, "MAX_BITS", -1)
    return request.param


def store_size_facts(spark, doc_rows: list[tuple]) -> DocumentAttributes:
    return DocumentAttributes.store(
        select_keyed_text(make_corpus_df(spark, doc_rows))
        .select(*DOC_KEY, F.length("bytes").alias("size"))
        .distinct()
    )


def test_all_join_strategies_match_on_id_and_text(spark, plan):
    input_rows = [
        *make_edge_case_rows(),
        *((doc_id, f"text {doc_id}") for doc_id in range(100)),
    ]
    selected_rows = set(input_rows[::2])
    docs_df = make_corpus_df(spark, input_rows)
    sizes = store_size_facts(spark, list(selected_rows))
    assert (sizes.id_filter is not None) == (plan == "filtered")

    matched_df = sizes.listed(docs_df)
    unmatched_df = sizes.unlisted(docs_df)
    enriched_df = sizes.attach(docs_df, "fact")
    assert (
        matched_df.columns
        == unmatched_df.columns
        == enriched_df.columns[:-1]
        == docs_df.columns
    )
    assert_extra_columns_preserved(enriched_df)
    assert_rows_equal(
        unmatched_df.select("doc_id", "text"),
        [row for row in input_rows if row not in selected_rows],
    )
    assert_rows_equal(
        matched_df.select("doc_id", "text"),
        [row for row in input_rows if row in selected_rows],
    )
    expected = [
        (row[0], len((row[1] or "").encode()) if row in selected_rows else None)
        for row in input_rows
    ]
    assert_rows_equal(enriched_df.select("doc_id", "fact.size"), expected)
    with_texts_df = (
        sizes.with_texts(docs_df).where("size = length(bytes)").select("doc_id", "size")
    )
    assert_rows_equal(with_texts_df, [row for row in expected if row[1] is not None])


def test_empty_attributes_match_no_documents(spark, plan):
    docs_df = make_corpus_df(spark, make_edge_case_rows())
    empty_attributes = store_size_facts(spark, [])
    assert empty_attributes.listed(docs_df).isEmpty() and rows(
        empty_attributes.unlisted(docs_df)
    ) == rows(docs_df)


@pytest.mark.parametrize("bits_per_id, most_false", [(16, 0.02), (4, 0.2)])
def test_bloom_filter_has_no_false_negatives_few_false_positives_and_no_shuffle(
    spark, monkeypatch, bits_per_id, most_false
):
    monkeypatch.setattr(bloom, "MAX_BITS", 10_000 * bits_per_id)
    docs_df = spark.range(100_000).selectExpr(
        "id AS doc_id", "'' AS text", "id % 10 = 0 AS is_listed"
    )
    id_filter = BloomFilter.of(docs_df.where("is_listed"), "doc_id", 10_000)
    candidates_df, rejected_df = id_filter.split(docs_df, F.col("doc_id"))
    candidate_counts = dict(rows(candidates_df.groupBy("is_listed").count()))
    assert (
        candidate_counts[True] == 10_000
        and candidate_counts[False] < most_false * 90_000
    )
    assert rejected_df.count() == 90_000 - candidate_counts[False]
    assert "ShuffleQueryStage" not in get_final_plan(candidates_df.union(rejected_df))
