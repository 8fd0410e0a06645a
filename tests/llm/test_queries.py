"""Tests for the built-in corpus queries and the corpus pipeline on sample and edge-case tables."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from marquee import sql_definitions
from marquee.llm import queries
from marquee.sources.datasets import table_path
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_corpus_df,
    make_edge_case_rows,
)
from tests.support import assert_rows_equal, make_df, read_records, rows


@pytest.fixture(scope="module")
def texts(data_dir) -> list[tuple]:
    return [(doc["doc_id"], doc["text"]) for doc in read_records(data_dir, "documents")]


@pytest.fixture(scope="module")
def labels(data_dir) -> dict[int, int]:
    return {
        row["doc_id"]: row["toxic"]
        for row in read_records(data_dir, "labels")
        if row["toxic"] is not None
    }


def checksum(doc_id: int) -> int:
    return zlib.crc32(str(doc_id).encode())


@pytest.mark.parametrize(
    "name",
    [
        "near_duplicate_documents",
        "near_duplicate_embeddings",
        "benchmark_contamination",
    ],
)
def test_query_matches_reference_sql(spark, data_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings", "benchmark"):
            connection.read_parquet(table_path(data_dir, table)).create_view(table)
        expected = connection.sql(
            sql_definitions.build_statement(name)
        ).to_arrow_table()
    result = getattr(queries, name)(spark, data_dir).toArrow()
    assert (result.column_names, result.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_rows_equal(result, expected)


def test_finds_all_injected_near_duplicate_embeddings(spark, data_dir, tmp_path):
    embeddings = [
        (row["vec_id"], row["embedding"])
        for row in read_records(data_dir, "embeddings")
    ]
    noise = np.random.default_rng(1).normal(0, 0.055, (200, len(embeddings[0][1])))
    embeddings += [
        (-1 - i, (embeddings[i // 2][1] + offset).tolist())
        for i, offset in enumerate(noise)
    ]
    pq.write_table(
        pa.table([*map(list, zip(*embeddings))], ["vec_id", "embedding"]),
        table_path(tmp_path, "embeddings"),
    )
    expected = brute_force.near_duplicate_vectors(embeddings, 0.9)
    assert 100 < sum(not is_kept for *_, is_kept in expected) < 200
    assert_rows_equal(queries.near_duplicate_embeddings(spark, str(tmp_path)), expected)


def test_resharding_balances_eight_shards_and_colocates_duplicates(
    spark, data_dir, texts
):
    result = queries.resharded_documents(spark, data_dir).toArrow()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in texts]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for doc_id, text in encoded
    ]
    assert_rows_equal(
        rows(result, "doc_id", "size", "text_crc32", "law", "grown_shard"), expected
    )
    assert result.schema.types[-3:] == [pa.int32(), pa.int64(), pa.int32()]
    result_pdf = result.to_pandas()
    shard_sizes = result_pdf.groupby("shard")["size"].sum()
    assert (
        list(shard_sizes.index) == list(range(8))
        and shard_sizes.max() < 1.01 * shard_sizes.min()
    )
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in result_pdf.groupby("shard").slot
    )
    assert result_pdf.groupby("text_crc32").shard.nunique().max() == 1


def test_boilerplate_removed(spark, data_dir, texts):
    expected = [
        (doc_id, text, len(removed), removed)
        for doc_id, text, removed in brute_force.remove_template_lines(
            texts, 2, "0.6", 5
        )
    ]
    assert_rows_equal(queries.boilerplate_removed(spark, data_dir), expected)


def test_repeated_passages(spark, data_dir, texts):
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, spans, remaining in brute_force.remove_repeated_spans(
            texts, 200, keep_first=False
        )
    ]
    assert_rows_equal(queries.repeated_passages(spark, data_dir), expected)


def test_detects_toxic_held_out_documents(spark, data_dir, texts, labels):
    scored = rows(queries.toxicity_scores(spark, data_dir))
    assert [row[:2] for row in scored] == [
        (doc_id, checksum(doc_id) % 3 == 1) for doc_id in sorted(dict(texts))
    ]
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7)
        for *_, score, predicted in scored
    )
    confusion = Counter(
        (labels[doc_id], predicted)
        for doc_id, held_out, _, predicted in scored
        if held_out and doc_id in labels
    )
    assert (
        confusion[1, 1] > 2 * confusion[1, 0]
        and confusion[0, 1] <= 0.01 * confusion[0, 0]
    )


def test_detects_low_quality_held_out_documents(spark, data_dir, texts):
    scored = rows(queries.quality_scores(spark, data_dir))
    assert [row[:2] for row in scored] == [
        (doc_id, checksum(doc_id) % 5 == 0) for doc_id in sorted(dict(texts))
    ]
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for *_, score, predicted in scored
    )
    quality = {
        row["doc_id"]: row["quality"] for row in read_records(data_dir, "labels")
    }
    confusion = Counter(
        (quality[doc_id], predicted)
        for doc_id, held_out, _, predicted in scored
        if held_out and doc_id in quality
    )
    assert (
        confusion[0, 0] > 4 * confusion[0, 1]
        and confusion[1, 0] <= 0.02 * confusion[1, 1]
    )


def test_masks_card_numbers_phone_numbers_and_ip_addresses(
    spark, data_dir, texts, caplog
):
    masked = dict(
        rows(queries.pseudonymised_documents(spark, data_dir), "doc_id", "text")
    )
    assert "anyone can reverse them" in caplog.text
    pii_pattern = r"\b\d{16}\b|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d+\.\d+\.\d+\.\d+\b"
    pii_values = [
        (doc_id, value)
        for doc_id, text in texts
        for value in re.findall(pii_pattern, text or "")
    ]
    assert (
        pii_values
        and [value for doc_id, value in pii_values if value in masked[doc_id]] == []
    )
    assert all(len(masked[doc_id] or "") == len(text or "") for doc_id, text in texts)


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, data_dir, texts
):
    result = queries.language_model_scores(spark, data_dir).toArrow()
    expected = brute_force.compute_unigram_scores(
        [text for doc_id, text in texts if checksum(doc_id) % 10], texts
    )
    assert_rows_equal(
        rows(result, "doc_id", "n_tokens", "n_known", "base_score"), expected
    )
    assert set(result["train_tokens"].to_pylist()) == {
        sum(row[1] for row in expected if checksum(row[0]) % 10)
    }
    base_scores, scores = np.array(
        rows(result.filter(result["held_out"]), "base_score", "score")
    ).T
    assert (scores > base_scores).mean() > 0.9


def test_source_mix_upsamples_corpus_by_50_percent(spark, data_dir):
    sizes, sampled_sizes = np.array(
        rows(queries.source_mix(spark, data_dir), "size", "taken")
    ).T
    assert (
        math.isclose(sampled_sizes.sum(), 1.5 * sizes.sum(), rel_tol=0.02)
        and (sampled_sizes <= 2 * sizes).all()
    )


def test_source_mix_meets_water_filling_target_per_source(spark, data_dir):
    sources = {
        doc["doc_id"]: doc["source"] for doc in read_records(data_dir, "documents")
    }
    sizes = {}
    sampled_words = Counter()
    for doc_id, _, size, target, word_count, _ in rows(
        queries.source_mix(spark, data_dir)
    ):
        sizes[sources[doc_id]] = size
        sampled_words[sources[doc_id], target] += word_count
    weights = {
        source: queries.SOURCE_WEIGHTS[i % 3] for i, source in enumerate(sorted(sizes))
    }
    assert_rows_equal(
        list(sampled_words),
        brute_force.allocate_by_water_filling(sizes, weights, 1.5, 2).items(),
    )
    assert all(
        math.isclose(word_count, target, rel_tol=0.1)
        for (_, target), word_count in sampled_words.items()
    )


def test_pipeline_applies_every_stage(
    spark, data_dir, texts, labels, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        corpus_pipeline, "new_workspace", lambda _, purpose: str(tmp_path / purpose)
    )
    sharded_df = corpus_pipeline.run(spark, data_dir)
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/corpus/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.dtypes == queries.read_table(spark, data_dir, "documents").dtypes
        for df in stage_dfs
    )
    non_toxic, deduplicated, decontaminated, mixed = (
        rows(df, "doc_id", "text") for df in stage_dfs
    )

    dropped_by_label = Counter(
        labels.get(doc_id) for doc_id in dict(texts).keys() - dict(non_toxic).keys()
    )
    assert dropped_by_label[1] > 0.7 * sum(labels.values()) and dropped_by_label[
        0
    ] <= 0.01 * len(labels)
    assert deduplicated == [
        row
        for row, (*_, is_kept) in zip(
            non_toxic, brute_force.find_near_duplicates(non_toxic, 5, "0.8")
        )
        if is_kept
    ]
    benchmark_items = [
        (item["item_id"], item["text"]) for item in read_records(data_dir, "benchmark")
    ]
    assert decontaminated == [
        row
        for row, (*_, contaminated) in zip(
            deduplicated,
            brute_force.measure_contamination(deduplicated, benchmark_items, 13),
        )
        if not contaminated
    ]
    assert (
        len(non_toxic) > len(deduplicated) > len(decontaminated)
        and set(mixed) <= set(decontaminated)
        and max(Counter(mixed).values()) == 2
    )
    assert rows(sharded_df, "doc_id", "text") == mixed and len(
        set(rows(sharded_df, "shard", "slot"))
    ) == len(mixed)
    shard_sizes = [
        size
        for _, size in rows(
            sharded_df.selectExpr("shard", "octet_length(text) n")
            .groupBy("shard")
            .sum("n")
        )
    ]
    assert len(shard_sizes) == corpus_pipeline.NUM_SHARDS and max(
        shard_sizes
    ) < 1.02 * min(shard_sizes)


@pytest.mark.parametrize("given", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_pipeline_handles_edge_case_and_empty_tables(spark, tmp_path, given):
    tables = {
        "documents": make_corpus_df(
            spark,
            [(*row, None) for row in given],
            "doc_id long, text string, source string",
        ),
        "labels": make_df(
            spark, "doc_id long, toxic int", [(doc_id, None) for doc_id, _ in given]
        ),
        "benchmark": make_df(spark, "item_id long, text string", given[:4]),
    }
    for name, df in tables.items():
        df.write.parquet(table_path(tmp_path, name))
    sharded_df = corpus_pipeline.run(spark, str(tmp_path))
    dedup_results = brute_force.find_near_duplicates(given, 5, "0.8")
    assert set(rows(sharded_df, "doc_id", "text")) == {
        row for row, (*_, is_kept) in zip(given, dedup_results) if is_kept
    }
    assert_extra_columns_preserved(sharded_df)
