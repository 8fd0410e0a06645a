from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import cycle

import pytest

from marquee.llm import documents
from marquee.llm.mixing import (
    MixConfig,
    assign_cyclic_weights,
    mix_sources,
    compute_repetitions,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_corpus_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows_equal, get_final_plan, make_df, rows

SCHEMA = "doc_id long, text string, source string"
SOURCES = ["B", "a", "a10", "a2", "hot", "odd", "é", "￿", "😀", None]


def make_rows_with_sources() -> list[tuple]:
    rng = random.Random(24)
    sources = rng.choices(SOURCES, [1, 9, 4, 4, 40, 0, 2, 1, 1, 5], k=1500)
    docs = [
        (doc_id, generate_text(rng, rng.randint(0, 90)), source)
        for doc_id, source in enumerate(sources)
    ]
    return docs + [(*row, "odd") for row in make_edge_case_rows()]


@pytest.mark.parametrize("budget, max_epochs", [(1.5, 2), (0.3, 2.5), (5, 2)])
def test_sources_meet_water_filling_targets(spark, budget, max_epochs):
    docs_df = make_corpus_df(spark, make_rows_with_sources(), SCHEMA)
    source_sizes = Counter()
    doc_sizes = [
        (doc_id, source, len(brute_force.tokenise_lowercase(text)))
        for doc_id, text, source in make_rows_with_sources()
    ]
    for _, source, size in doc_sizes:
        source_sizes[source] += size
    targets = brute_force.allocate_by_water_filling(
        source_sizes, dict(zip(SOURCES, cycle([3, 1, 2]))), budget, max_epochs
    )
    repetitions = rows(
        compute_repetitions(
            docs_df,
            assign_cyclic_weights(docs_df, [3, 1, 2]),
            MixConfig(budget, max_epochs),
        )
    )
    assert_rows_equal(
        [row[:5] for row in repetitions],
        [(*row, source_sizes[row[1]], targets[row[1]]) for row in doc_sizes],
    )
    for source, target in targets.items():
        source_rows, epochs = [
            (row[2], row[5]) for row in repetitions if row[1] == source
        ], target / source_sizes[source]
        assert (
            abs(sum(size * copies for size, copies in source_rows) - target)
            <= max(source_rows)[0] / 2
        )
        assert {copies for _, copies in source_rows} <= {
            math.floor(epochs),
            math.ceil(epochs),
        }


def test_mix_matches_computed_repetitions_regardless_of_partitioning(
    spark, monkeypatch
):
    docs_df = make_corpus_df(spark, make_rows_with_sources(), SCHEMA)
    weights_df = make_df(
        spark,
        "source string, weight double",
        [("hot", 1), ("a", 9), (None, 1), ("B", 0), ("absent", 5)],
    )
    repetitions_df = compute_repetitions(docs_df, weights_df, MixConfig(0.6))
    assert not re.search("Python|Arrow|Pandas", get_final_plan(repetitions_df))
    assert rows(repetitions_df) != rows(
        compute_repetitions(docs_df, weights_df, MixConfig(0.6, seed=1))
    )
    monkeypatch.setattr(documents, "MAX_BROADCAST_BYTES", -1)
    mixed_df = mix_sources(docs_df.repartition(7), weights_df, MixConfig(0.6))
    expected = [
        (doc_id, source)
        for doc_id, source, *_, copies in rows(repetitions_df)
        for _ in range(copies)
    ]
    assert_rows_equal(rows(mixed_df, "doc_id", "source"), expected)
    assert {source for _, source in expected} == {
        "hot",
        "a",
        None,
    } and mixed_df.columns == docs_df.columns
    assert_extra_columns_preserved(mixed_df)


@pytest.mark.parametrize("given", [[], [(1, None, None), (2, " ", "a")]])
def test_empty_or_blank_input(spark, given):
    docs_df = make_corpus_df(spark, given, SCHEMA)
    assert_rows_equal(
        compute_repetitions(docs_df, assign_cyclic_weights(docs_df, [1])),
        [(doc_id, source, 0, 0, 0.0, 0) for doc_id, _, source in given],
    )
