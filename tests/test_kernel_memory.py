"""Tests for the memory that similarity kernels allocate in addition to their input tile."""

from __future__ import annotations

import tracemalloc
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa

from marquee.operators import kernels

TERMS = 1000


def vectors(count: int, terms_per_vector: int, id_column: str = "id") -> pa.Table:
    """Generate random sparse vectors, each with ``terms_per_vector`` distinct terms."""
    rng = np.random.default_rng(count)
    offsets = np.arange(count + 1, dtype=np.int32) * terms_per_vector
    term_ids = (
        rng.integers(TERMS, size=(count, 1)) + rng.permutation(TERMS)[:terms_per_vector]
    ) % TERMS
    flat_arrays = term_ids.ravel().astype(np.int32), rng.random(
        count * terms_per_vector
    )
    list_arrays = (pa.ListArray.from_arrays(offsets, values) for values in flat_arrays)
    return pa.table(
        [np.arange(count), *list_arrays], [id_column, "term_ids", "weights"]
    )


def measure_peak_bytes(kernel: Callable[..., Iterable], *args) -> int:
    tracemalloc.start()
    try:
        assert sum(map(len, kernel(*args)))
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_top_cosines_does_not_copy_long_queries():
    queries = vectors(3000, 500, "query")
    assert (
        measure_peak_bytes(kernels.top_cosines, queries, vectors(500, 20), 10, 9)
        < queries.nbytes / 2
    )


def test_indexing_memory_is_bounded_by_shard_size():
    items = vectors(30_000, 30)
    assert (
        measure_peak_bytes(kernels.top_cosines, vectors(300, 2, "query"), items, 50, 9)
        < 3 * items.nbytes
    )


def test_cohort_search_limits_candidates_held_in_memory():
    items = vectors(20_000, 30).append_column(
        "cohort", pa.array(np.zeros(20_000, np.int32))
    )
    queries = items.slice(0, 300).rename_columns({"id": "query"})
    assert (
        measure_peak_bytes(kernels.top_cosines, queries, items, 51, 9)
        < 3 * items.nbytes
    )


def test_gram_rows_memory_is_bounded_by_shard_size():
    shard = vectors(30_000, 30)
    for name, value in (("copies", 1), ("block", 0)):
        shard = shard.append_column(name, pa.array(np.full(len(shard), value)))
    assert (
        measure_peak_bytes(kernels.compute_gram_rows, shard, 1, TERMS)
        < 3 * shard.nbytes
    )


def test_screened_top_cosines_consumes_query_batches_lazily():
    batches = iter(vectors(1000, 2, "query").to_batches(100))
    results = kernels.screened_top_cosines(
        batches, vectors(500, 20).to_batches(), 10, 9
    )
    assert len(next(results)) and len(list(batches)) == 9


def test_cohort_search_memory_does_not_grow_with_query_count():
    def generate_cohort_batches(
        num_batches: int, id_column: str
    ) -> Iterable[pa.RecordBatch]:
        for _ in range(num_batches):
            yield from vectors(100, 300, id_column).append_column(
                "cohort", pa.array(np.arange(100) % 3)
            ).to_batches()

    small_peak, large_peak = (
        measure_peak_bytes(
            kernels.screened_top_cosines,
            generate_cohort_batches(n, "query"),
            generate_cohort_batches(1, "id"),
            5,
            9,
        )
        for n in (2, 12)
    )
    assert large_peak < 1.1 * small_peak
