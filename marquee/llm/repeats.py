"""Exact substring deduplication using suffix arrays and longest previous factors.

A window is a substring of the minimum repeat length. Its anchor (minimizer) is its short substring with the smallest
hash, so identical windows have the same anchor regardless of position. Consecutive windows that share an anchor form
a segment.

1. Count anchors in one scan. A segment whose anchor occurs once contains no repeat, which prunes most of a corpus
   without shuffling any text.
2. Extract the remaining segments, deduplicate them and partition them by anchor. Skewed anchors are replaced by longer
   anchors, up to the full window, so the work per task is bounded.
3. Build a suffix array over each task's segments. A window duplicates an earlier one if its longest previous factor
   covers the whole window.
4. Remove the bytes of each document's candidate windows, except for the windows found not to be duplicates.

Hashes are used only for partitioning and pruning; removal is decided by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.arrays import coalesce_to_empty
from marquee.llm.batches import (
    flatten_binary_array,
    build_list_array,
    lengths_to_parent_indices,
    iter_chunks,
    concat_ranges,
    find_run_boundaries,
    values,
    iter_group_chunks,
)
from marquee.llm.bloom import BloomFilter
from marquee.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    select_keyed_text,
    prepare_lookup_table,
    text_bytes,
)
from marquee.llm.facts import DocumentAttributes
from marquee.llm.suffix_array import longest_previous_factors, build_suffix_array
from marquee.llm.words import mix64
from marquee.operators.staging import keep, materialise_with_count, spread

MAX_WINDOWS_PER_ANCHOR = 200_000
_WINDOWS_PER_PERIODIC_SEGMENT = 1024
_CHUNK_BYTES = 1 << 15
# Texts with more windows than this are processed in overlapping chunks.
WINDOWS_PER_STRETCH = 1 << 18
# A document's window ranges are encoded as a sorted list of their start and end offsets.
_RANGES_SCHEMA = f"{DOC_KEY_SCHEMA}, edges array<int>"


def remove_repeats(
    docs: DataFrame, min_bytes: int = 200, keep_first: bool = True
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` (byte offsets, end exclusive) and the ``kept`` bytes per row.

    A byte is removed if it is covered by a substring of ``min_bytes`` UTF-8 bytes that also occurs earlier, either in
    the same document or in one with a smaller id. If ``keep_first`` is false, any other occurrence counts, so first
    occurrences are removed too. Substrings may overlap, never cross document boundaries, and are matched against the
    original input. A span boundary can fall inside a multi-byte character, so ``kept`` is binary.

    Null and empty texts have zero bytes, and very long texts are searched in full. Null ids sort last, and ties on id
    are broken by a hash of the text. Rows with the same id and text are duplicates that share one result: both count
    as the first occurrence. Other columns are ignored, and empty input returns no rows.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8.")
    docs = spread(docs).select("doc_id", "text")
    corpus = select_keyed_text(docs)
    anchor_bytes = max(8, min_bytes // 5)
    num_windows = F.length("bytes") - min_bytes + 1
    all_ranges = (
        corpus.where(num_windows > 0)
        .select(*DOC_KEY, F.array(F.lit(0), num_windows).alias("edges"))
        .distinct()
    )
    candidates = _subtract_ranges(
        all_ranges,
        _find_unique_anchor_ranges(
            _split_into_chunks(corpus, min_bytes), min_bytes, anchor_bytes
        ),
    )
    segments = _deduplicate_segments(
        _split_into_chunks(candidates.with_texts(docs), min_bytes),
        min_bytes,
        anchor_bytes,
    )
    duplicate_ranges = _subtract_ranges(
        candidates.rows, _find_non_duplicate_windows(segments, min_bytes, keep_first)
    )
    marked_docs = duplicate_ranges.attach(docs, "copied")
    return _remove_marked_spans(
        marked_docs.select(
            F.col("doc_id").cast("long"), text_bytes().alias("bytes"), "copied.edges"
        ),
        min_bytes,
    )


def _split_into_chunks(texts: DataFrame, window_size: int) -> DataFrame:
    """Split ``bytes`` into overlapping chunks with a ``start`` offset, so that every window is in exactly one chunk."""
    last_start = F.length("bytes") - window_size
    starts = F.when(
        last_start >= 0, F.sequence(F.lit(0), last_start, F.lit(WINDOWS_PER_STRETCH))
    )
    exploded = texts.withColumn("start", F.explode(starts))
    return exploded.withColumn(
        "bytes",
        F.substring("bytes", F.col("start") + 1, WINDOWS_PER_STRETCH + window_size - 1),
    )


def _subtract_ranges(outer: DataFrame, inner: DataFrame) -> DocumentAttributes:
    """Subtract disjoint ``inner`` ranges from the enclosing ``outer`` ranges by keeping boundaries with an odd count."""

    def xor_boundaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            boundaries, occurrences = np.unique(
                _encode_range_boundaries(rows), return_counts=True
            )
            remaining = boundaries[occurrences % 2 == 1]
            lengths = np.bincount(remaining >> 32, minlength=len(rows))
            yield rows.select(DOC_KEY).append_column(
                "edges", build_list_array(remaining.astype(np.int32), lengths)
            ).filter(lengths > 0)

    combined = (
        outer.union(inner)
        .repartition(*DOC_KEY)
        .groupBy(DOC_KEY)
        .agg(F.flatten(F.collect_list("edges")).alias("edges"))
    )
    return DocumentAttributes.store(
        combined.mapInArrow(xor_boundaries, _RANGES_SCHEMA), 4 * F.size("edges")
    )


def _encode_range_boundaries(rows: pa.RecordBatch) -> np.ndarray:
    return (
        lengths_to_parent_indices(pc.list_value_length(rows["edges"]).to_numpy()) << 32
        | rows["edges"].flatten().to_numpy()
    )


def _find_segments(
    texts: pa.Array, window_size: int, anchor_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return each segment's text index, anchor, anchor occurrence count, and the start and end of its window range."""
    data, offsets = flatten_binary_array(texts)
    num_windows = np.maximum(np.diff(offsets) - window_size + 1, 0)
    if not num_windows.any():
        return (np.empty(0, np.int64),) * 5
    hashes = mix64(np.ndarray(len(data) - 7, "<u8", data, strides=(1,)))
    hashed_bytes = 8
    while step := min(hashed_bytes, anchor_bytes - hashed_bytes):
        hashes = hashes[:-step] * (mix64(np.array([hashed_bytes])) | 1) + hashes[step:]
        hashed_bytes = hashed_bytes + step
    minimizers = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    num_compared = 1
    while step := min(num_compared, window_size - anchor_bytes + 1 - num_compared):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        num_compared = num_compared + step

    bounds = np.unique(
        np.concatenate(
            [find_run_boundaries(minimizers), offsets, offsets[:-1] + num_windows]
        )
    )
    text_idx = np.searchsorted(offsets, bounds[:-1], "right") - 1
    in_bounds = bounds[:-1] < (offsets[:-1] + num_windows)[text_idx]
    text_idx = text_idx[in_bounds]
    start = bounds[:-1][in_bounds]
    end = bounds[1:][in_bounds]
    anchor = hashes[minimizers[start] & 0xFFFFFFFF].view(np.int64)
    start = start - offsets[text_idx]
    end = end - offsets[text_idx]
    # Periodic text repeats the same anchor, so merge consecutive segments that share one.
    runs = find_run_boundaries(text_idx, anchor, start // _WINDOWS_PER_PERIODIC_SEGMENT)
    return (
        text_idx[runs[:-1]],
        anchor[runs[:-1]],
        np.diff(runs),
        start[runs[:-1]],
        end[runs[1:] - 1],
    )


def _find_unique_anchor_ranges(
    chunks: DataFrame, window_size: int, anchor_bytes: int
) -> DataFrame:
    """Return the window ranges whose anchor occurs exactly once in the corpus."""

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in iter_chunks(batches, "bytes", _CHUNK_BYTES):
            text_idx, anchor, occurrences, start, end = _find_segments(
                rows["bytes"], window_size, anchor_bytes
            )
            keys = rows.select(DOC_KEY).take(text_idx).columns
            chunk_offset = values(rows, "start")[text_idx]
            columns = [
                *keys,
                anchor,
                occurrences,
                (chunk_offset + start) << 32 | (chunk_offset + end),
            ]
            yield pa.record_batch(columns, [*DOC_KEY, "anchor", "times", "range"])

    by_anchor = chunks.mapInArrow(
        extract_anchors, f"{DOC_KEY_SCHEMA}, anchor long, times long, range long"
    ).groupBy("anchor")
    anchor_counts = by_anchor.agg(
        F.sum("times").alias("times"),
        *(F.max(name).alias(name) for name in (*DOC_KEY, "range")),
    )
    boundaries = F.array(F.shiftright("range", 32), F.col("range") % (1 << 32)).cast(
        "array<int>"
    )
    return anchor_counts.where("times = 1").select(*DOC_KEY, boundaries.alias("edges"))


def _deduplicate_segments(
    chunks: DataFrame, window_size: int, anchor_bytes: int
) -> DataFrame:
    """Return ``anchor``, ``bytes``, first occurrence and number of ``copies`` for each distinct candidate segment."""
    chunks = chunks.withColumn("copies", F.lit(1).cast("long"))
    unskewed_parts = []
    while True:
        first_occurrence = F.min(F.struct(*DOC_KEY, "start")).alias("first")
        copies = F.sum("copies").alias("copies")
        deduplicated = (
            _extract_segments(chunks, window_size, anchor_bytes)
            .groupBy("anchor", "bytes")
            .agg(first_occurrence, copies)
        )
        segments = keep(deduplicated.select("anchor", "bytes", "first.*", "copies"))
        window_counts = segments.groupBy("anchor").agg(
            F.sum(F.length("bytes") - window_size + 1).alias("windows")
        )
        skewed_anchors = prepare_lookup_table(
            window_counts.where(F.col("windows") > MAX_WINDOWS_PER_ANCHOR).select(
                "anchor"
            )
        )
        if anchor_bytes == window_size or skewed_anchors.isEmpty():
            return reduce(DataFrame.union, unskewed_parts, segments)
        unskewed_parts.append(segments.join(skewed_anchors, "anchor", "left_anti"))
        full_range = F.array("start", F.col("start") + F.length("bytes"))
        chunks = segments.join(skewed_anchors, "anchor", "left_semi").withColumn(
            "edges", full_range
        )
        anchor_bytes = window_size - (window_size - anchor_bytes) // 8


def _extract_segments(
    chunks: DataFrame, window_size: int, anchor_bytes: int
) -> DataFrame:
    def slice_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in iter_chunks(batches, "bytes", _CHUNK_BYTES):
            text_idx, anchor, _, start, end = _find_segments(
                rows["bytes"], window_size, anchor_bytes
            )
            doc_offset = values(rows, "start")[text_idx] + start
            is_candidate = (
                np.searchsorted(
                    _encode_range_boundaries(rows), text_idx << 32 | doc_offset, "right"
                )
                % 2
                == 1
            )
            text_idx, anchor, start, end, doc_offset = (
                column[is_candidate]
                for column in (text_idx, anchor, start, end, doc_offset)
            )
            texts, source_rows = rows["bytes"].to_pylist(), rows.select(
                [*DOC_KEY, "copies"]
            ).take(text_idx)
            segment_bytes = pa.array(
                [
                    texts[i][lo : hi + window_size - 1]
                    for i, lo, hi in zip(text_idx, start, end)
                ],
                pa.binary(),
            )
            columns = [*source_rows.columns, anchor, doc_offset, segment_bytes]
            yield pa.record_batch(
                columns, [*source_rows.column_names, "anchor", "start", "bytes"]
            )

    projected = chunks.select(*DOC_KEY, "copies", "start", "edges", "bytes")
    return projected.mapInArrow(
        slice_segments,
        f"{DOC_KEY_SCHEMA}, copies long, anchor long, start long, bytes binary",
    )


def _find_non_duplicate_windows(
    segments: DataFrame, window_size: int, keep_first: bool
) -> DataFrame:
    """Return the ranges of non-duplicate windows within the first occurrence of each segment."""

    def find_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in iter_group_chunks(batches, ["anchor"], "bytes", _CHUNK_BYTES):
            rows = rows.sort_by([(name, "ascending") for name in (*DOC_KEY, "start")])
            data, offsets = flatten_binary_array(rows["bytes"])
            num_windows = np.diff(offsets) - window_size + 1
            segment_idx = lengths_to_parent_indices(num_windows)
            doc_offset = concat_ranges(values(rows, "start"), num_windows)
            suffix_order, lcp = build_suffix_array(
                data, concat_ranges(offsets[:-1], num_windows), window_size
            )
            is_duplicate = np.empty(len(suffix_order), bool)
            is_duplicate[suffix_order] = (
                longest_previous_factors(suffix_order, lcp) == window_size
            )
            if not keep_first:
                is_duplicate[suffix_order] |= (
                    longest_previous_factors(-suffix_order, lcp) == window_size
                )
                is_duplicate |= values(rows, "copies")[segment_idx] > 1
            runs = find_run_boundaries(segment_idx, is_duplicate)
            is_retained = ~is_duplicate[runs[:-1]]
            first = runs[:-1][is_retained]
            last = runs[1:][is_retained] - 1
            ranges = np.stack([doc_offset[first], doc_offset[last] + 1], axis=1).astype(
                np.int32
            )
            boundaries = build_list_array(ranges.ravel(), np.full(len(ranges), 2))
            yield rows.select(DOC_KEY).take(segment_idx[first]).append_column(
                "edges", boundaries
            )

    return reduce(
        DataFrame.union,
        (
            part.mapInArrow(find_ranges, _RANGES_SCHEMA)
            for part in _partition_by_anchor(segments)
        ),
    )


def _partition_by_anchor(segments: DataFrame) -> list[DataFrame]:
    """Return DataFrames in which segments sharing an anchor are adjacent. Unshared anchors can skip the shuffle."""
    shared_anchors, num_shared = materialise_with_count(
        segments.groupBy("anchor").count().where("count > 1").select("anchor")
    )
    anchor_filter = BloomFilter.of(shared_anchors, "anchor", num_shared)
    to_shuffle, *unshuffled = (
        anchor_filter.split(segments, F.col("anchor")) if anchor_filter else [segments]
    )
    return [
        to_shuffle.repartition("anchor").sortWithinPartitions("anchor"),
        *unshuffled,
    ]


def _remove_marked_spans(marked_docs: DataFrame, window_size: int) -> DataFrame:
    """Expand duplicate window ranges to byte spans, merge overlapping spans, and keep the bytes between them."""

    def is_outer_boundary(boundary: Column, idx: Column) -> Column:
        neighbour = F.get("covered", idx - 1 + 2 * (idx % 2))
        return neighbour.isNull() | F.when(
            idx % 2 == 0, neighbour < boundary
        ).otherwise(boundary < neighbour)

    def take_alternate(boundaries: Column, parity: int) -> Column:
        return F.filter(boundaries, lambda boundary, idx: idx % 2 == parity)

    covered = F.transform(
        coalesce_to_empty(F.col("edges")),
        lambda boundary, idx: boundary + idx % 2 * (window_size - 1),
    )
    merged = marked_docs.withColumn("covered", covered).withColumn(
        "edges", F.filter("covered", is_outer_boundary)
    )
    boundaries = F.col("edges")
    num_bytes = F.length("bytes")
    spans = F.arrays_zip(
        take_alternate(boundaries, 0).alias("start"),
        take_alternate(boundaries, 1).alias("end"),
    )
    gaps = F.concat(F.array(F.lit(0)), boundaries, F.array(num_bytes))
    kept_parts = F.zip_with(
        take_alternate(gaps, 0),
        take_alternate(gaps, 1),
        lambda lo, hi: F.substring("bytes", lo + 1, hi - lo),
    )
    kept_bytes = F.array_join(kept_parts.cast("array<string>"), "").cast("binary")
    return merged.select(
        "doc_id",
        num_bytes.cast("long").alias("n_bytes"),
        spans.alias("spans"),
        kept_bytes.alias("kept"),
    )
