"""Detect near-duplicate documents with b-bit MinHash (Li and König, "b-Bit Minwise Hashing", WWW 2010).

1. Sketch every document in a single scan, and deduplicate identical shingle sets.
2. Assign the sets to buckets by LSH banding of their MinHash values.
3. Within each bucket, estimate similarity with popcounts on the packed b-bit signatures, and cluster the candidates.
4. Fetch text only for the candidates, once each, and verify the matches on the full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.batches import (
    build_binary_array,
    flatten_binary_array,
    build_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    iter_chunks,
    concat_ranges,
    find_run_boundaries,
)
from marquee.llm.components import connected_components, propagate_min_label
from marquee.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    materialise_compact,
    select_keyed_text,
)
from marquee.llm.facts import DocumentAttributes
from marquee.llm.groups import find_edges_within_groups
from marquee.llm.words import LOWER_NON_SPACE, mix64, compute_ngram_hashes, split_words
from marquee.operators.joins import skew_safe_join
from marquee.operators.staging import spread

# Size limits for the block that a task compares at one time.
BLOCK_DOCUMENTS = 256
BLOCK_SHINGLES = 500_000
_SHINGLES_PER_MATMUL = 4096
_EPSILON = 1e-9


@dataclass(frozen=True)
class MinHash:
    """Matching criteria and sketch parameters for near-duplicate detection.

    Words are split on ASCII whitespace, with A-Z lower-cased. Each document is represented by the set of 64-bit hashes
    of its shingles of ``shingle_words`` words; a shorter text forms a single shingle. Two sets match if their Jaccard
    similarity is at least ``threshold``. LSH banding and the similarity estimate each have a false negative rate of at
    most ``miss_rate`` for pairs exactly at the threshold, and a much lower rate for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    permutations: int = 192
    bits: int = 2
    miss_rate: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 1 <= self.bits <= 32
        ):
            raise ValueError(
                "Expected shingle_words >= 1, 0 < threshold <= 1 and 1 <= bits <= 32."
            )
        if (
            self.permutations % 64
            or (1 - self.threshold) ** self.permutations > self.miss_rate
        ):
            raise ValueError(
                "permutations must be a multiple of 64, and large enough for the miss rate."
            )

    @property
    def band_rows(self) -> int:
        """The largest number of rows per LSH band that satisfies ``miss_rate``."""
        return max(
            rows
            for rows in range(1, self.permutations + 1)
            if (1 - self.threshold**rows) ** (self.permutations // rows)
            <= self.miss_rate
        )

    @property
    def least_estimate(self) -> float:
        """The similarity estimate that a pair at the threshold falls below with probability at most ``miss_rate``."""
        trials = self.permutations
        p_mismatch = (1 - self.threshold) * (1 - 0.5**self.bits)
        pmf = (
            math.comb(trials, n) * (1 - p_mismatch) ** n * p_mismatch ** (trials - n)
            for n in range(trials + 1)
        )
        return self.estimate(sum(tail <= self.miss_rate for tail in accumulate(pmf)))

    def estimate(self, num_matches: np.ndarray | int) -> np.ndarray | float:
        """Estimate Jaccard similarity from the number of matching b-bit values, correcting for random collisions."""
        p_collision = 0.5**self.bits
        return (num_matches / self.permutations - p_collision) / (1 - p_collision)

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted shingle sets of all texts, concatenated, and the size of each set."""
        words = split_words(texts, LOWER_NON_SPACE)
        hashes, counts = words.hashes(), words.counts
        ngram_hashes = compute_ngram_hashes(hashes, self.shingle_words)
        for text_index in np.flatnonzero((counts > 0) & (counts < self.shingle_words)):
            word_start, word_end = words.first[text_index : text_index + 2]
            ngram_hashes[word_start] = compute_ngram_hashes(
                hashes[word_start:word_end], self.shingle_words
            )[0]
        lengths = np.maximum(counts - self.shingle_words + 1, counts > 0)
        shingles = ngram_hashes[concat_ranges(words.first[:-1], lengths)]
        text_indices = lengths_to_parent_indices(lengths)
        for start, end in pairwise(lengths_to_offsets(lengths).tolist()):
            shingles[start:end].sort()
        unique_indices = find_run_boundaries(text_indices, shingles)[:-1]
        return shingles[unique_indices], np.bincount(
            text_indices[unique_indices], minlength=len(texts)
        )

    def minima(self, shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return the MinHash value per set and permutation, rehashed so that the low bits are independent."""
        multipliers = (
            np.random.default_rng(self.seed).integers(
                1 << 32, size=self.permutations, dtype=np.uint32
            )
            | 1
        )
        hashes32 = shingles.astype(np.uint32) | 1
        starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
        min_hashes = np.zeros((len(sizes), self.permutations), np.uint32)
        min_hashes[sizes > 0] = np.stack(
            [
                np.minimum.reduceat(hashes32 * multiplier, starts)
                for multiplier in multipliers
            ],
            axis=1,
        )
        return mix64(min_hashes)

    def signatures(self, min_hashes: np.ndarray) -> pa.Array:
        """Pack the low bits of the MinHash values into consecutive bit planes."""
        planes = [
            np.packbits(min_hashes & np.uint64(1 << bit) != 0, axis=1)
            for bit in range(self.bits)
        ]
        packed = np.concatenate(planes, axis=1)
        return build_binary_array(packed, np.arange(len(packed) + 1) * packed.shape[1])

    def buckets(self, min_hashes: np.ndarray) -> pa.Array:
        """Return each set's LSH bucket keys, one per band."""
        rows_per_band = self.band_rows
        num_bands = self.permutations // rows_per_band
        positional_hashes = mix64(
            min_hashes + np.arange(self.permutations, dtype=np.uint64)
        )[:, : num_bands * rows_per_band]
        bucket_keys = positional_hashes.reshape(
            len(min_hashes), num_bands, rows_per_band
        ).sum(axis=2)
        return build_list_array(
            bucket_keys.ravel().view(np.int64), np.full(len(min_hashes), num_bands)
        )

    def similarity(
        self, signatures: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Estimate the Jaccard similarity of the signature pairs indexed by ``left`` and ``right``."""
        packed = (
            flatten_binary_array(signatures)[0]
            .view(np.uint64)
            .reshape(len(signatures), self.bits, -1)
        )
        mismatches = np.zeros(len(left), np.int32)
        for planes in packed.T.copy():
            mismatches += np.bitwise_count(
                np.bitwise_or.reduce([plane[left] ^ plane[right] for plane in planes])
            )
        return self.estimate(self.permutations - mismatches)

    def likely_pairs(
        self, signatures: pa.Array, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate pairs in each block: those whose estimated similarity does not rule out a match."""
        row_indices = np.arange(len(signatures))
        num_following = np.repeat(bounds[1:], np.diff(bounds)) - row_indices - 1
        left = lengths_to_parent_indices(num_following)
        right = concat_ranges(row_indices + 1, num_following)
        is_candidate = self.similarity(signatures, left, right) >= self.least_estimate
        return left[is_candidate], right[is_candidate]

    def linked_pairs(
        self, texts: pa.Array, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs in each block whose exact Jaccard similarity meets the threshold."""
        shingles, sizes = self.shingle_sets(texts)
        offsets = lengths_to_offsets(sizes)
        threshold = Fraction(self.threshold).limit_denominator(1_000_000)
        pairs = []
        for start, end in pairwise(bounds):
            intersection = _compute_intersection_sizes(
                shingles[offsets[start] : offsets[end]], sizes[start:end]
            )
            union = sizes[start:end, None] + sizes[start:end] - intersection
            pairs.append(
                start
                + np.argwhere(
                    np.triu(
                        intersection * threshold.denominator
                        >= union * threshold.numerator,
                        1,
                    )
                )
            )
        return tuple(np.concatenate(pairs).T)


def _compute_intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute the intersection size of every pair of different sets in a block by multiplying incidence matrices."""
    order = np.argsort(shingles, kind="stable")
    doc_frequencies = np.diff(find_run_boundaries(shingles[order]))
    row_indices = lengths_to_parent_indices(sizes)[order][
        np.repeat(doc_frequencies > 1, doc_frequencies)
    ]
    col_indices = lengths_to_parent_indices(doc_frequencies[doc_frequencies > 1])
    intersections = np.zeros((len(sizes), len(sizes)), np.int64)
    for start, end in pairwise(
        find_run_boundaries(col_indices // _SHINGLES_PER_MATMUL)
    ):
        incidence = np.zeros(
            (len(sizes), col_indices[end - 1] - col_indices[start] + 1), np.float32
        )
        incidence[
            row_indices[start:end], col_indices[start:end] - col_indices[start]
        ] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections


def compute_sketches(docs: DataFrame, scheme: MinHash = MinHash()) -> DataFrame:
    """Return each document's key, ``n_shingles``, shingle set ``fingerprint``, ``signature`` and LSH ``buckets``."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "bytes"):
            shingles, sizes = scheme.shingle_sets(chunk["bytes"])
            min_hashes = scheme.minima(shingles, sizes)
            digests = [
                xxhash.xxh3_128_digest(shingles[start:end])
                for start, end in pairwise(lengths_to_offsets(sizes))
            ]
            yield pa.record_batch(
                {name: chunk[name] for name in ("doc_id", *DOC_KEY)}
                | {"n_shingles": sizes, "fingerprint": digests}
                | {
                    "signature": scheme.signatures(min_hashes),
                    "buckets": scheme.buckets(min_hashes),
                }
            )

    schema = f"doc_id long, {DOC_KEY_SCHEMA}, n_shingles long, fingerprint binary, signature binary, buckets array<long>"
    return select_keyed_text(spread(docs)).mapInArrow(sketch_batches, schema)


def near_duplicates(docs: DataFrame, scheme: MinHash = MinHash()) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the minimum id in the row's connected component. Null texts and texts without words have an
    empty shingle set and match nothing. Matching depends only on the text: a repeated row is treated like any other
    duplicate and appears twice, and a row with a null id is kept only if every id in its component is null. Long
    texts are not truncated. Other columns are ignored, and empty input returns no rows.
    """
    return find_keyed_duplicate_groups(docs, scheme).drop(*DOC_KEY)


def drop_near_duplicates(docs: DataFrame, scheme: MinHash = MinHash()) -> DataFrame:
    """Return the documents that ``near_duplicates`` keeps, with all columns, deduplicated on id and text."""
    key_counts = (
        find_keyed_duplicate_groups(docs, scheme).groupBy(*DOC_KEY, "kept").count()
    )
    duplicates = DocumentAttributes.store(key_counts.where("NOT kept OR count > 1"))
    unaffected_docs = duplicates.unlisted(docs)
    repeated = duplicates.where("kept")
    if repeated.rows.isEmpty():
        return unaffected_docs
    return unaffected_docs.union(
        repeated.listed(docs).dropDuplicates(["doc_id", "text"])
    )


def find_keyed_duplicate_groups(docs: DataFrame, scheme: MinHash) -> DataFrame:
    """Return the output of ``near_duplicates`` with the ``DOC_KEY`` columns included."""
    sketches, _ = materialise_compact(compute_sketches(docs, scheme))
    sketch_aggs = [
        F.any_value(name).alias(name) for name in ("n_shingles", "signature", "buckets")
    ]
    representative = F.min(F.struct(*DOC_KEY, "doc_id")).alias("first")
    sets = (
        sketches.where("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(representative, *sketch_aggs)
    )
    sets, _ = materialise_compact(
        sets.select("*", "first.*", F.monotonically_increasing_id().alias("id")).drop(
            "first"
        )
    )

    components = _verify_candidates(docs, sets, _candidates(docs, sets, scheme), scheme)
    labels = propagate_min_label(
        sets.selectExpr("id", "fingerprint", "doc_id AS least_id"),
        components,
        "least_id",
    )
    labelled = skew_safe_join(sketches, labels, ["fingerprint"], "left")
    component_id = F.coalesce("least_id", "doc_id")
    is_kept = F.col("doc_id").eqNullSafe(component_id)
    return labelled.select(
        "doc_id",
        *DOC_KEY,
        "n_shingles",
        component_id.alias("component_id"),
        is_kept.alias("kept"),
    )


def _candidates(docs: DataFrame, sets: DataFrame, scheme: MinHash) -> DataFrame:
    """Cluster the shingle sets that share an LSH bucket and have similar signatures."""
    signatures = sets.select("id", F.col("signature").alias("payload"))
    return connected_components(
        find_edges_within_groups(
            sets.select("id", F.explode("buckets").alias("group")),
            F.lit(1 / BLOCK_DOCUMENTS),
            lambda members: members.join(signatures, "id"),
            scheme.likely_pairs,
            partial(_compute_candidate_bounds, docs, sets, scheme),
        )
    )


def _verify_candidates(
    docs: DataFrame, sets: DataFrame, candidates: DataFrame, scheme: MinHash
) -> DataFrame:
    """Find the connected components within each candidate cluster using exact Jaccard similarity."""
    members = DocumentAttributes.store(
        sets.select("id", *DOC_KEY, "n_shingles").join(
            candidates.toDF("id", "group"), "id"
        )
    )
    texts = members.with_texts(docs).select("id", F.col("bytes").alias("payload"))
    return connected_components(
        find_edges_within_groups(
            members.rows.select("group", "id", "n_shingles"),
            F.least(
                F.lit(1.0),
                F.greatest(
                    F.lit(1 / BLOCK_DOCUMENTS), F.col("n_shingles") / BLOCK_SHINGLES
                ),
            ),
            lambda block_members: block_members.join(texts, "id"),
            scheme.linked_pairs,
            partial(_compute_candidate_bounds, docs, sets, scheme),
        )
    )


def _compute_candidate_bounds(
    docs: DataFrame, sets: DataFrame, scheme: MinHash, ids: DataFrame
) -> DataFrame:
    """Use exact overlap bounds to prune sets that are similar but cannot match, e.g. those sharing long boilerplate.

    At threshold t, a matching set shares at least a fraction t of its shingles with other sets, and the smaller set of
    the pair at least 2t / (1 + t). A single aggregation over the shingles gives these fractions.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "bytes"):
            shingles, sizes = scheme.shingle_sets(chunk["bytes"])
            yield pa.record_batch(
                {
                    "shingle": shingles.view(np.int64),
                    "id": chunk["id"].take(lengths_to_parent_indices(sizes)),
                }
            )

    selected_sets = DocumentAttributes.store(
        sets.select("id", *DOC_KEY, "n_shingles").join(ids, "id")
    )
    set_shingles = (
        selected_sets.with_texts(docs)
        .select("id", "bytes")
        .mapInArrow(explode_shingles, "shingle long, id long")
    )
    id_ranges = set_shingles.groupBy("shingle").agg(
        F.min("id").alias("id"), F.max("id").alias("last_id")
    )
    unshared_counts = id_ranges.where("id = last_id").groupBy("id").count()
    shared_fraction = 1 + _EPSILON - F.coalesce("count", F.lit(0)) / F.col("n_shingles")
    is_passive = shared_fraction < 2 * scheme.threshold / (1 + scheme.threshold)
    return (
        selected_sets.rows.join(unshared_counts, "id", "left")
        .where(shared_fraction >= scheme.threshold)
        .select("id", is_passive.alias("passive"))
    )
