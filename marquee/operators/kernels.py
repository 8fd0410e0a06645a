"""NumPy kernels that score one tile of a similarity search. ``tiles`` distributes the work.

A kernel takes a block of queries and a shard of items as Arrow tables, scores them chunk by chunk in bounded
memory and yields only the matches that can appear in the final result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import batched, chain, groupby, takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Number of score cells or products processed per chunk.
_CHUNK_SIZE = 1 << 21
# Approximate cost of sort-based aggregation per product, relative to the cost of a dense accumulator per cell.
_SORT_COST = 32
# Fraction of a tile's pairs above which a term is cheaper as a dense column, and the cell limit for those columns.
_HOT_PAIR_SHARE, _MAX_DENSE_INDEX = 0.02, 1 << 24
# For each term, queries are split into at most this many groups, each compared only with items of sufficient norm.
_MAX_LENGTH_GROUPS, _LEAST_GROUP_SIZE = 8, 300
# A query accumulates into one cell per item up to this ratio of items to products, and one cell per product above it.
_ITEMS_PER_PRODUCT = 6
# Number of candidate matches to buffer before ranking.
_CANDIDATES_AT_ONCE = 1 << 16
_GRAM_CELLS_PER_CHUNK = 1 << 18
# Number of vector entries indexed or scored exactly per chunk.
_ENTRIES_AT_ONCE = 1 << 16
# Tier sizes: how many of a shard's most frequent terms a query may skip the posting lists for.
_FREQUENT_TERM_TIERS = (0, 16, 32, 48, 64, 96, 128, 192, 256, 384, 512, 768, 1024)
# A tier is skipped if it contributes at most this fraction of the query's floor for 90% of the items.
_SKIPPED_FRACTION = 0.35
# Scoring one item exactly costs about as much as reading this many postings.
_POSTINGS_PER_CANDIDATE = 50
# Item weights are quantised to 8 bits. Sums use 32 bits if 16 would leave a query fewer than the minimum levels.
_TOP_LEVEL, _LEAST_LEVELS = 255, 16
# Fractions of the k-th best upper bound, tried in order as estimates of the k-th best score. The last always succeeds.
_THRESHOLD_GUESS_RATIOS = (0.92, 0.6, 0.0)
_QUERY_CELLS_PER_CHUNK = 1 << 18
_METADATA_COLUMNS = ("id", "cohort", "query", "floor")
# A sweep splits this many of the most frequent terms into this many groups and bounds them by per-group norms.
_GROUPED_TERMS, _TERM_GROUPS = 128, 39
# Vectors over the limit fall back from the sweep to screening, as do those with the most candidates on a full side.
_CANDIDATES_PER_VECTOR = 1000
_CANDIDATES_PER_SIDE = 6 << 20
# A sweep falls back to screening once it has joined this many entries per term product between the two shards.
_JOINED_PER_PRODUCT = 0.5
# Number of k-means iterations, and the centroid dimension. Larger vocabularies are hashed into that dimension.
_CLUSTERING_STEPS, _CENTROID_TERMS = 8, 1 << 14


class SparseEntries(NamedTuple):
    """A sparse matrix in coordinate (COO) format: vectors by term, or queries by item."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray

    def at(self, selector: np.ndarray | slice) -> SparseEntries:
        return SparseEntries(
            self.row[selector], self.column[selector], self.value[selector]
        )

    def in_rows(self, rows: range) -> SparseEntries:
        return self.at(slice(*np.searchsorted(self.row, [rows.start, rows.stop])))

    def transposed(self) -> SparseEntries:
        return SparseEntries(self.column, self.row, self.value)


def _flatten_lists(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and value of each element of a list column."""
    return pc.list_parent_indices(lists).to_numpy(), pc.list_flatten(lists).to_numpy()


def _weights(vectors: pa.Table) -> SparseEntries:
    return SparseEntries(
        *_flatten_lists(vectors["term_ids"]),
        pc.list_flatten(vectors["weights"]).to_numpy(),
    )


def _iter_vectors(vectors: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield zero-copy views of each row's terms and weights."""
    for batch in vectors.to_batches():
        terms, weights = (
            batch[name].flatten().to_numpy() for name in ("term_ids", "weights")
        )
        ends = np.cumsum(batch["term_ids"].value_lengths().to_numpy()).tolist()
        for span in map(slice, [0, *ends], ends):
            yield terms[span], weights[span]


def _get_cohorts(vectors: pa.Table) -> np.ndarray:
    """Return the ``cohort`` column, with missing values as NaN so that they never compare equal."""
    if "cohort" not in vectors.column_names:
        return np.full(vectors.num_rows, np.nan)
    return vectors["cohort"].cast(pa.float64()).to_numpy()


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def _runs(sizes: np.ndarray) -> Iterator[slice]:
    """Split vectors of the given sizes into contiguous chunks with a bounded number of entries."""
    ends, start = sizes.cumsum(), 0
    while start < len(ends):
        stop = int(ends.searchsorted(ends[start] + _ENTRIES_AT_ONCE))
        yield slice(start, stop)
        start = stop


def _iter_term_products(
    probes: SparseEntries,
    index: SparseEntries,
    width: int,
    memory_cost: Callable[[np.ndarray], np.ndarray],
) -> Iterator[tuple[range, np.ndarray, np.ndarray]]:
    """Scan the posting lists and yield, per chunk of query rows, the cell and weight product of every shared term.

    ``memory_cost`` estimates a query's memory use from its number of products, which determines the rows per chunk.
    """
    postings = index.at(np.argsort(index.column, kind="stable"))
    starts = np.searchsorted(postings.column, probes.column)
    lengths = np.searchsorted(postings.column, probes.column, "right") - starts
    chunk_ids = np.cumsum(memory_cost(np.bincount(probes.row, lengths))) // _CHUNK_SIZE
    boundaries = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(chunk_ids)]
    for rows in map(range, boundaries, boundaries[1:]):
        chunk = slice(*np.searchsorted(probes.row, [rows.start, rows.stop]))
        matched = _concat_ranges(starts[chunk], lengths[chunk])
        cells = (
            np.repeat((probes.row[chunk] - rows.start) * width, lengths[chunk])
            + postings.row[matched]
        )
        yield rows, cells, np.repeat(
            probes.value[chunk], lengths[chunk]
        ) * postings.value[matched]


def _kth_score_lower_bound(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a cheap lower bound on each row's k-th best score: the k-th largest of its column-stripe maxima."""
    height, width = scores.shape
    if width <= k:
        return np.full((height, 1), -np.inf)
    stripes = min(width, max(8 * k, 256))
    maxima = (
        scores[:, : width - width % stripes].reshape(height, -1, stripes).max(axis=1)
    )
    return np.partition(maxima, -k, axis=1)[:, [-k]]


def _select_hot_terms(
    probes: SparseEntries, index: SparseEntries, width: int
) -> np.ndarray:
    """Return the terms shared by enough pairs that a matrix product beats posting lists, up to the memory limit."""
    term_count = max(probes.column.max(initial=0), index.column.max(initial=0)) + 1
    pairs = np.bincount(probes.column, minlength=term_count) * np.bincount(
        index.column, minlength=term_count
    )
    hottest = np.argsort(-pairs)[: _MAX_DENSE_INDEX // width]
    return np.sort(
        hottest[
            pairs[hottest] > _HOT_PAIR_SHARE * (probes.row.max(initial=0) + 1) * width
        ]
    )


def _to_dense(entries: SparseEntries, rows: range, terms: np.ndarray) -> np.ndarray:
    """Convert the given rows to a dense matrix. Every entry in those rows must have its term in ``terms``."""
    matrix = np.zeros((len(rows), len(terms)))
    selected = entries.in_rows(rows)
    matrix[selected.row - rows.start, np.searchsorted(terms, selected.column)] = (
        selected.value
    )
    return matrix


def _accumulate_scores(
    probes: SparseEntries, index: SparseEntries, width: int, floor: Callable
) -> Iterator[SparseEntries]:
    """Yield, per chunk, the inner products of pairs that share a term.

    When many of the pairs share a term, only scores above ``floor(query rows, their scores)`` are included.
    """
    hot_terms = _select_hot_terms(probes, index, width)
    is_hot = np.isin(index.column, hot_terms)
    hot_probes = probes.at(np.isin(probes.column, hot_terms))
    hot_index = _to_dense(index.at(is_hot), range(width), hot_terms).T

    def estimate_memory(product_counts: np.ndarray) -> np.ndarray:
        return product_counts + (
            width if len(hot_terms) else np.minimum(product_counts * _SORT_COST, width)
        )

    for rows, cells, products in _iter_term_products(
        probes, index.at(~is_hot), width, estimate_memory
    ):
        if not len(hot_terms) and len(cells) * _SORT_COST < len(rows) * width:
            cells, inverse = np.unique(cells, return_inverse=True)
            cell_scores = np.bincount(inverse, products, len(cells))
        else:
            scores = (
                _to_dense(hot_probes, rows, hot_terms) @ hot_index
                if len(hot_terms)
                else np.zeros((len(rows), width))
            )
            np.add.at(scores.ravel(), cells, products)
            cells = np.flatnonzero(scores > floor(rows, scores))
            cell_scores = scores.ravel()[cells]
        yield SparseEntries(cells // width + rows.start, cells % width, cell_scores)


def _select_top_k(
    matches: SparseEntries, k: int, decimals: int | None, is_peer: np.ndarray
) -> SparseEntries:
    """Return each query's top k peers and top k non-peers in one ranking. Ties stay in ascending item order."""
    scores = matches.value if decimals is None else np.round(matches.value, decimals)
    group_ids = 2 * (matches.row - matches.row[:1]) + is_peer
    # Sorting one coarse key is ten times faster than sorting by two exact ones, and leaves little to sort exactly.
    coarse_key = group_ids - scores / (4 * np.abs(scores).max(initial=1.0))
    sizes = np.bincount(group_ids)
    kth_positions = np.cumsum(sizes) - sizes + np.minimum(sizes, k) - 1
    shortlist = np.flatnonzero(
        coarse_key <= np.sort(coarse_key)[kth_positions][group_ids]
    )
    shortlist = shortlist[np.lexsort((-scores[shortlist], group_ids[shortlist]))]
    top_k = np.sort(
        shortlist[
            np.arange(len(shortlist))
            - np.searchsorted(group_ids[shortlist], group_ids[shortlist])
            < k
        ]
    )
    return matches.at(top_k[np.lexsort((-scores[top_k], matches.row[top_k]))])


class _InvertedIndex:
    """An inverted index that scores one query at a time, so that its accumulator stays in the CPU cache."""

    def __init__(self, index: SparseEntries, width: int):
        sizes = np.bincount(index.column)
        # Integers of up to 16 bits are sorted in linear time.
        order = np.argsort(
            index.column.astype(np.min_scalar_type(len(sizes))), kind="stable"
        )
        terms = np.flatnonzero(sizes)
        items = index.row.astype(np.int32)[order]
        weights = index.value[order]
        boundaries = np.cumsum(sizes[terms])[:-1]
        self.lists = dict(
            zip(
                terms.tolist(),
                zip(np.split(items, boundaries), np.split(weights, boundaries)),
            )
        )
        self._no_list = (items[:0], weights[:0])
        self._sums = np.zeros(width)
        self._cells = np.zeros(width, np.int32)

    def scores(
        self, terms: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return a query's inner products and the item of each, or None for the items if scores are indexed by item.

        The scores are valid until the next call. If an item appears more than once, all but one of its scores are 0.
        """
        items, values = zip(
            self._no_list,
            *[self.lists.get(term, self._no_list) for term in terms.tolist()],
        )
        matched_items = np.concatenate(items, dtype=np.intp)
        products = np.concatenate(values)
        products *= weights.repeat(list(map(len, items[1:])))
        if len(matched_items) * _ITEMS_PER_PRODUCT < len(self._sums):
            self._cells[matched_items] = np.arange(len(matched_items), dtype=np.int32)
            return (
                np.bincount(
                    self._cells.take(matched_items), products, len(matched_items)
                ),
                matched_items,
            )
        self._sums.view(np.uint8).fill(0)
        np.add.at(self._sums, matched_items, products)
        return self._sums, None


class _Tile:
    """A block of queries and a shard of items, as arrays."""

    def __init__(self, queries: pa.Table, items: pa.Table):
        self.queries, self.width = queries, items.num_rows
        self.own_cohorts = _get_cohorts(queries)
        self.cohorts = _get_cohorts(items)
        self.names = queries["query"].combine_chunks()
        self.ids = items["id"].to_numpy()
        self.floors = (
            queries["floor"].to_numpy()
            if "floor" in queries.column_names
            else np.zeros(len(queries))
        )

    def top(
        self,
        index: _InvertedIndex,
        k: int,
        decimals: int,
        hit_counts: np.ndarray | None = None,
    ) -> Iterator[SparseEntries]:
        """Yield, per chunk, each sparse query's top items in the index that score above its ``floor`` (default 0).

        ``hit_counts``, if given, is filled with the number of items that score above 0 for each query.
        """
        peers_by_cohort = {
            cohort: np.flatnonzero(self.cohorts == cohort)
            for cohort in np.unique(self.own_cohorts)
        }
        buffer, size, no_peers = [], 0, np.arange(0)
        for row, (vector, cohort) in enumerate(
            zip(_iter_vectors(self.queries), self.own_cohorts)
        ):
            scores, items = index.scores(*vector)
            if hit_counts is not None:
                hit_counts[row] = np.count_nonzero(scores > 0)
            peers = peers_by_cohort.get(cohort, no_peers)
            if items is not None and len(peers):
                peers = np.flatnonzero(self.cohorts.take(items) == cohort)
            peer_scores, scores[peers] = scores[peers], 0.0
            non_peer_threshold = (
                _kth_score_lower_bound(scores[None], k).item() - 2 * 10.0**-decimals
            )
            scores[peers] = peer_scores
            (cells,) = (scores > max(non_peer_threshold, self.floors[row])).nonzero()
            buffer.append(
                (
                    np.full(len(cells), row),
                    cells if items is None else items[cells],
                    scores[cells],
                )
            )
            size += len(cells) + k
            if size >= _CANDIDATES_AT_ONCE or row == len(self.names) - 1:
                matches = SparseEntries(*map(np.concatenate, zip(*buffer)))
                yield self.best(
                    matches.at(np.argsort(matches.row * self.width + matches.column)),
                    k,
                    decimals,
                )
                buffer, size = [], 0

    def is_peer(self, matches: SparseEntries) -> np.ndarray:
        return self.own_cohorts[matches.row] == self.cohorts[matches.column]

    def best(
        self, matches: SparseEntries, k: int, decimals: int | None = None
    ) -> SparseEntries:
        return _select_top_k(matches, k, decimals, self.is_peer(matches))

    def match_lists(self, chunks: Iterable[SparseEntries]) -> Iterator[pa.RecordBatch]:
        """Yield one record batch per chunk, with a row for each ``query`` that has ``matches``."""
        for chunk in chunks:
            query_rows, starts = np.unique(chunk.row, return_index=True)
            fields = {
                "id": self.ids[chunk.column],
                "score": chunk.value,
                "is_peer": self.is_peer(chunk),
            }
            flat_matches = pa.StructArray.from_arrays(fields.values(), list(fields))
            matches = pa.ListArray.from_arrays(
                np.append(starts, len(flat_matches)).astype(np.int32), flat_matches
            )
            if len(matches):
                yield pa.record_batch(
                    {"query": self.names.take(query_rows), "matches": matches}
                )


class _SparseTile(_Tile):
    """A tile of sparse vectors. ``asked`` holds the query entries and ``offered`` holds the item entries."""

    def __init__(self, queries: pa.Table, items: pa.Table):
        super().__init__(queries, items)
        self.asked = _weights(queries)
        self.offered = _weights(items)
        self.term_count = (
            int(
                max(
                    self.asked.column.max(initial=0), self.offered.column.max(initial=0)
                )
            )
            + 1
        )
        self.starts = np.searchsorted(self.offered.row, np.arange(self.width + 1))

    def verified(self, pairs: SparseEntries) -> Iterator[SparseEntries]:
        """Yield the pairs in chunks with their exact cosine similarities. ``pairs`` must be sorted."""
        chunk_rows = max(_CHUNK_SIZE // self.term_count, 1)
        for start in (
            range(pairs.row[0], pairs.row[-1] + 1, chunk_rows) if len(pairs.row) else ()
        ):
            rows = range(start, min(start + chunk_rows, pairs.row[-1] + 1))
            dense = _to_dense(self.asked, rows, np.arange(self.term_count))
            chunk = pairs.in_rows(rows)
            lengths = self.starts[chunk.column + 1] - self.starts[chunk.column]
            item_entries = self.offered.at(
                _concat_ranges(self.starts[chunk.column], lengths)
            )
            products = (
                dense[np.repeat(chunk.row - start, lengths), item_entries.column]
                * item_entries.value
            )
            yield chunk._replace(
                value=np.add.reduceat(products, np.cumsum(lengths) - lengths)
            )

    def above(
        self, probes: SparseEntries, floors: np.ndarray
    ) -> Iterator[SparseEntries]:
        """Yield, per chunk, the items whose inner product with a query's probes exceeds that query's floor."""
        for matches in _accumulate_scores(
            probes, self.offered, self.width, lambda rows, _: floors[rows, None]
        ):
            yield matches.at(matches.value > floors[matches.row])


class _QuantisedShard:
    """A shard of sparse items, screened with small integers that fit the CPU cache before being scored exactly.

    Weights are rounded up to integer levels, and skipped terms are bounded by the Cauchy-Schwarz inequality. Each
    screening sum is therefore an upper bound on the exact score, so there are no false negatives.
    """

    def __init__(self, batches: Iterable[pa.RecordBatch]):
        metadata_batches = []
        terms = bytearray()
        weights = bytearray()
        for batch in batches:
            metadata = batch.select(
                [name for name in _METADATA_COLUMNS if name in batch.column_names]
            )
            # take() copies the columns; a view would keep the whole batch in memory.
            metadata_batches.append(
                metadata.take(np.arange(len(batch))).append_column(
                    "size", batch["weights"].value_lengths()
                )
            )
            terms.extend(
                batch["term_ids"].flatten().to_numpy().astype(np.int32, copy=False)
            )
            weights.extend(
                batch["weights"].flatten().to_numpy().astype(np.float64, copy=False)
            )
        self._labels = pa.Table.from_batches(metadata_batches).combine_chunks()
        terms = np.frombuffer(terms, np.int32)
        self._weights = np.frombuffer(weights)
        # Scoring accesses item terms at random, and more of them stay in the CPU cache as 16-bit integers.
        self._terms = terms = terms.astype(
            np.promote_types(np.uint16, np.min_scalar_type(terms.max(initial=0)))
        )
        self._sizes, cohorts = self._labels["size"].to_numpy().astype(
            np.intp
        ), _get_cohorts(self._labels)
        self._starts = np.append(0, self._sizes.cumsum())
        self._peers = {
            cohort: np.flatnonzero(cohorts == cohort) for cohort in np.unique(cohorts)
        }
        self._scale = _TOP_LEVEL / (
            max(self._weights.max(initial=0), -self._weights.min(initial=0)) * 1.001
            or 1.0
        )
        self._index()

    def _index(self) -> None:
        """Build the posting lists and item norms in chunks. Each posting packs an item and a level into one integer."""
        chunks = [
            (chunk, slice(self._starts[chunk.start], self._starts[chunk.stop]))
            for chunk in _runs(self._sizes)
        ]
        # The last term is a sentinel for out-of-vocabulary terms. Empty items pad the mask to whole 64-bit words.
        term_count = int(self._terms.max(initial=0)) + 2
        width = -(-len(self._sizes) // 64) * 64
        self._counts = sum(
            np.bincount(self._terms[span], minlength=term_count) for _, span in chunks
        )
        self._tiers = np.searchsorted(
            _FREQUENT_TERM_TIERS, np.argsort(np.argsort(-self._counts)), "right"
        )
        postings = np.empty(len(self._terms), np.min_scalar_type(width << 8))
        norms, offsets = (
            np.zeros((len(_FREQUENT_TERM_TIERS) + 1, width), np.uint32),
            self._counts.cumsum() - self._counts,
        )
        for chunk, span in chunks:
            rows = np.arange(chunk.stop - chunk.start)
            entries = SparseEntries(
                rows.repeat(self._sizes[chunk]),
                self._terms[span],
                _levels(self._weights[span] * self._scale),
            )
            norms[:, chunk] = np.ceil(self._lengths_by_tier(entries, len(rows)))
            entries = entries.at(
                np.argsort(
                    entries.column.astype(np.min_scalar_type(term_count)), kind="stable"
                )
            )
            chunk_counts = np.bincount(entries.column, minlength=term_count)
            postings[_concat_ranges(offsets, chunk_counts)] = (
                entries.row + chunk.start
            ) << 8 | entries.value
            offsets += chunk_counts
        self._lists, self._posting_type = [
            posting_list.tobytes() for posting_list in np.split(postings, offsets[:-1])
        ], postings.dtype
        self._usual_lengths = np.array(
            [np.quantile(tier[: len(self._sizes)], 0.9) for tier in norms[1:-1]]
        )
        self._longest = int(norms[-1].max()) + 1
        self._lengths = norms.astype(
            np.promote_types(np.uint16, np.min_scalar_type(self._longest))
        )
        self._narrow_sums, self._wide_sums = np.zeros(width, np.uint16), np.zeros(
            width, np.uint32
        )
        self._asked = np.zeros(
            (max(_QUERY_CELLS_PER_CHUNK // term_count, 1), term_count)
        )
        self._is_asked = np.zeros(self._asked.shape, bool)

    def _lengths_by_tier(self, entries: SparseEntries, count: int) -> np.ndarray:
        """Return each vector's L2 norm over each tier of frequent terms, followed by its norm over all terms."""
        tier_count = len(_FREQUENT_TERM_TIERS) + 1
        squares = np.square(entries.value, dtype=float)
        sums = np.bincount(
            self._tiers[entries.column] * count + entries.row,
            squares,
            tier_count * count,
        )
        return np.sqrt(sums.reshape(tier_count, count).cumsum(axis=0))

    def holders(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """Decode a term's posting list into item rows and quantised weights."""
        postings = np.frombuffer(self._lists[term], self._posting_type)
        return (postings >> 8).astype(np.intp), postings.astype(np.uint8)

    def _walk(self, sums: np.ndarray, terms: np.ndarray, levels: np.ndarray) -> None:
        """Accumulate the products from these terms' posting lists into ``sums``."""
        postings = np.frombuffer(
            b"".join([self._lists[term] for term in terms.tolist()]), self._posting_type
        )
        products = postings.astype(sums.dtype)
        products &= _TOP_LEVEL
        products *= levels.astype(sums.dtype).repeat(self._counts[terms])
        np.add.at(sums, (postings >> 8).astype(np.intp), products)

    def _screened(
        self,
        tile: _Tile,
        probes: SparseEntries,
        k: int,
        ratio: float,
        estimates: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Yield, for each query, a mask of the items that may score above its floor and its estimated thresholds.

        If the floor passes too many items, ``estimates`` gets ``ratio`` times the k-th best non-peer and peer bounds.
        """
        count = len(tile.names)
        starts = np.searchsorted(probes.row, np.arange(count + 1))
        norms = self._lengths_by_tier(probes, count)
        skipped_scores = norms[1:-1] * self._usual_lengths[:, None] / self._scale
        tiers = (skipped_scores < _SKIPPED_FRACTION * tile.floors).sum(axis=0)
        # Sums cannot overflow, as none exceeds the product of the two norms after rounding up.
        rounding_error = np.sqrt(np.diff(starts)) + 1
        fits_uint16 = _LEAST_LEVELS * rounding_error * self._longest < 1 << 16
        max_norms = (
            np.where(fits_uint16, (1 << 16) - 1, (1 << 32) - 1) / self._longest
            - rounding_error
        )
        scales = max_norms / np.where(norms[-1] > 0, norms[-1], 1.0)
        levels = probes._replace(value=_levels(probes.value * scales[probes.row]))
        skipped_norms = np.ceil(
            self._lengths_by_tier(levels, count)[tiers, np.arange(count)]
        ).astype(int)
        rare = levels.at(self._tiers[levels.column] > tiers[levels.row])
        rare_starts = np.searchsorted(rare.row, np.arange(count + 1))
        score_scales = scales * self._scale
        max_candidates = (
            np.bincount(probes.row, self._counts[probes.column], count)
            / _POSTINGS_PER_CANDIDATE
            + k
        )
        for row, cutoff in enumerate((tile.floors * score_scales).astype(int).tolist()):
            sums = self._narrow_sums if fits_uint16[row] else self._wide_sums
            if tiers[row]:
                span = slice(rare_starts[row], rare_starts[row + 1])
                np.multiply(
                    self._lengths[tiers[row]],
                    sums.dtype.type(skipped_norms[row]),
                    out=sums,
                )
                self._walk(sums, rare.column[span], rare.value[span])
                if np.count_nonzero(mask := sums > cutoff) <= max_candidates[row]:
                    yield mask
                    continue
            span = slice(starts[row], starts[row + 1])
            peers = self._peers.get(tile.own_cohorts[row], starts[:0])
            sums.view(np.uint8).fill(0)
            self._walk(sums, levels.column[span], levels.value[span])
            peer_sums, sums[peers] = sums[peers], 0
            if (
                estimate := int(
                    ratio * max(_kth_score_lower_bound(sums[None], k).item(), 0)
                )
            ) > cutoff:
                cutoff, estimates[row, 0] = estimate, estimate / score_scales[row]
            if (
                np.count_nonzero(peer_sums > cutoff) > k
                and (estimate := int(ratio * np.partition(peer_sums, -k)[-k])) > cutoff
            ):
                peer_sums[peer_sums <= estimate], estimates[row, 1] = (
                    0,
                    estimate / score_scales[row],
                )
            sums[peers] = peer_sums
            yield sums > cutoff

    def _verified(
        self, probes: SparseEntries, rows: range, cells: np.ndarray
    ) -> SparseEntries:
        """Compute double-precision inner products for the given query rows at the flat (query, item) ``cells``."""
        (query_rows, items), entries = np.divmod(
            cells, len(self._narrow_sums)
        ), probes.in_rows(rows)
        scores = np.empty(len(items))
        sizes = self._sizes[items]
        coords = (entries.row - rows.start, entries.column)
        np.add.at(self._asked, coords, entries.value)
        self._is_asked[coords] = True
        for chunk in _runs(sizes):
            ends = sizes[chunk].cumsum()
            positions = (self._starts[items[chunk] + 1] - ends).repeat(sizes[chunk])
            positions += np.arange(len(positions))
            query_cells = (query_rows[chunk] * len(self._counts)).repeat(sizes[chunk])
            query_cells += self._terms.take(positions)
            (shared,) = self._is_asked.take(query_cells).nonzero()
            products = self._asked.take(query_cells.take(shared)) * self._weights.take(
                positions.take(shared)
            )
            pairs = np.arange(len(ends)).repeat(
                np.diff(shared.searchsorted(ends), prepend=0)
            )
            scores[chunk] = np.bincount(pairs, products, len(ends))
        self._asked[coords], self._is_asked[coords] = 0.0, False
        return SparseEntries(query_rows + rows.start, items, scores)

    def _scored(
        self, tile: _Tile, k: int, ratio: float, estimates: np.ndarray
    ) -> Iterator[SparseEntries]:
        """Yield, per chunk of queries, the items that pass screening and score above the floor."""
        probes = _weights(tile.queries)
        start = 0
        size = 0
        buffer = []
        probes = probes._replace(
            column=np.minimum(probes.column, len(self._counts) - 1, dtype=np.intp)
        )
        chunk_rows = min(len(self._asked), 8 * _CHUNK_SIZE // len(self._narrow_sums))
        for stop, mask in enumerate(
            self._screened(tile, probes, k, ratio, estimates), 1
        ):
            buffer.append(np.packbits(mask))
            size += np.count_nonzero(mask)
            if (
                size >= _CANDIDATES_AT_ONCE
                or len(buffer) >= chunk_rows
                or stop == len(tile.names)
            ):
                matches = self._verified(
                    probes,
                    range(start, stop),
                    _find_set_bits(np.concatenate(buffer).view(np.uint64)),
                )
                yield matches.at(matches.value > tile.floors[matches.row])
                start, size, buffer = stop, 0, []

    def top(
        self, queries: pa.RecordBatch, k: int, decimals: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield each query's most similar items, retrying with a lower threshold unless k exact scores exceed it."""
        for chunk in _runs(
            queries["weights"].value_lengths().to_numpy() + len(_FREQUENT_TERM_TIERS)
        ):
            pending = pa.table(queries[chunk])
            ratios = iter(_THRESHOLD_GUESS_RATIOS)
            while pending:
                tile, (estimates, counts_above) = _Tile(
                    pending, self._labels
                ), np.zeros((2, len(pending), 2))
                for matches in _coalesce_chunks(
                    self._scored(tile, k, next(ratios), estimates)
                ):
                    top_k = tile.best(
                        matches.at(np.lexsort((tile.ids[matches.column], matches.row))),
                        k,
                        decimals,
                    )
                    groups = top_k.row, tile.is_peer(top_k).astype(np.intp)
                    np.add.at(
                        counts_above,
                        groups,
                        1.0 * (top_k.value > estimates[groups] + 2 * 10.0**-decimals),
                    )
                    yield from tile.match_lists(
                        [
                            top_k.at(
                                ((estimates == 0) | (counts_above == k)).all(axis=1)[
                                    top_k.row
                                ]
                            )
                        ]
                    )
                pending = pending.filter(
                    ((estimates > 0) & (counts_above < k)).any(axis=1)
                )


class _SweepSide:
    """One side of a sweep, which visits two shards' terms in descending frequency and bounds the pairs sharing each.

    A bound covers the terms visited so far, so at a pair's rarest shared term it bounds the full score. ``rows`` are
    the vectors containing the current term. ``block`` holds their norms per group of frequent terms, with the current
    term's quantised weight in the last column.
    """

    def __init__(
        self,
        shard: _QuantisedShard,
        starts: np.ndarray,
        cutoffs: np.ndarray,
        term_count: int,
        width: int,
    ):
        self._shard = shard
        self._starts = starts
        self._width = width
        self._limit = _CANDIDATES_PER_VECTOR
        self._lengths = np.zeros((len(cutoffs), _TERM_GROUPS + 1), np.float32)
        self._rare = np.empty(starts[-1], np.min_scalar_type(term_count << 8))
        self._rare_sizes, self._noted = np.zeros((2, len(cutoffs)), np.intp)
        # The margin allows for rounding error in the single-precision bounds.
        self.cuts = (0.999 * cutoffs).astype(np.float32)
        self.cells = [np.arange(0)]
        self.joined = 0

    def move_to(self, term: int) -> None:
        self.rows, self._levels = self._shard.holders(term)
        self.block = self._lengths.take(self.rows, axis=0)
        self.block[:, -1] = self._levels

    def note(self, bounds: SparseEntries) -> None:
        """Record the ``cells`` whose bound exceeds their row's cutoff. Rows with too many get an infinite cutoff."""
        candidates = bounds.at(bounds.value > self.cuts[bounds.row])
        self.cells.append(candidates.row * self._width + candidates.column)
        self._noted += np.bincount(candidates.row, minlength=len(self.cuts))
        self.cuts[self._noted > self._limit] = np.inf
        while sum(map(len, self.cells)) > _CANDIDATES_PER_SIDE:
            self._limit = self._limit * 3 // 4
            self.cuts[self._noted > self._limit] = np.inf
            for i, cells in enumerate(self.cells):
                self.cells[i] = cells[np.isfinite(self.cuts[cells // self._width])]

    def under_common_term(
        self, other: _SweepSide, rank: int
    ) -> Iterator[SparseEntries]:
        """Yield the bounds above this side's cutoffs, computed only for the few pairs with sufficient prefix norms."""
        norms, other_norms = (
            np.sqrt(np.einsum("ij,ij->i", side.block, side.block))
            for side in (self, other)
        )
        order = np.argsort(-other_norms)
        cutoffs = self.cuts[self.rows]
        widths = np.searchsorted(-other_norms[order], -cutoffs / norms)
        sorted_block = other.block[order[: widths.max()]]
        exponents = np.frexp(widths)[1]
        for bucket in (
            np.flatnonzero(exponents == exponent)
            for exponent in np.unique(exponents[widths > 0])
        ):
            for indices in (bucket[chunk] for chunk in _runs(widths[bucket])):
                bounds = self.block[indices] @ sorted_block[: widths[indices].max()].T
                candidates = _masked_entries(bounds, bounds > cutoffs[indices, None])
                yield SparseEntries(
                    self.rows[indices[candidates.row]],
                    other.rows[order[candidates.column]],
                    candidates.value,
                )
        # Assign terms to groups in snake order to roughly balance the groups' frequencies.
        group = min(rank % (2 * _TERM_GROUPS), ~rank % (2 * _TERM_GROUPS))
        self._lengths[self.rows, group] = np.hypot(
            self.block[:, group], self.block[:, -1]
        )

    def under_rare_term(self, other: _SweepSide, rank: int) -> Iterator[SparseEntries]:
        """Yield the bounds above either side's cutoffs: the blocks' matrix product plus a join on prior rare terms."""
        probes = self._earlier(rank)
        index = other._earlier(rank)
        counts = np.bincount(index.column, minlength=rank)
        terms = probes.column.astype(np.intp)
        postings = (index.row << 8 | index.value).take(
            np.argsort(index.column, kind="stable")
        )
        sizes = counts.take(terms)
        cutoffs = self.cuts[self.rows, None]
        other_cutoffs = other.cuts[other.rows]
        ends = np.append(0, sizes.cumsum())
        starts = np.append(0, (self._rare_sizes[self.rows] - 1).cumsum())
        offsets = counts.cumsum().take(terms) - ends[1:]
        packed_probes = probes.row * len(other.rows) << 8 | probes.value
        for chunk in _runs(np.diff(ends[starts]) + len(other.rows) // 2 + 1):
            span = slice(starts[chunk.start], starts[chunk.stop])
            bounds = self.block[chunk] @ other.block.T
            probe_indices = np.arange(span.start, span.stop).repeat(sizes[span])
            left = packed_probes.take(probe_indices)
            right = postings.take(
                offsets.take(probe_indices)
                + np.arange(ends[span.start], ends[span.stop])
            )
            products = np.multiply(
                left.astype(np.uint8), right.astype(np.uint8), dtype=np.float32
            )
            np.add.at(
                bounds.ravel(),
                (left >> 8) + (right >> 8) - chunk.start * len(other.rows),
                products,
            )
            self.joined += len(products)
            candidates = _masked_entries(
                bounds, (bounds > cutoffs[chunk]) | (bounds > other_cutoffs)
            )
            yield SparseEntries(
                self.rows[chunk][candidates.row],
                other.rows[candidates.column],
                candidates.value,
            )

    def _earlier(self, rank: int) -> SparseEntries:
        """Return the ranks and levels of the current rows' previous rare terms, then append the current term."""
        starts = self._starts[self.rows]
        sizes = self._rare_sizes[self.rows]
        row_indices = np.arange(len(sizes)).repeat(sizes)
        entries = self._rare.take(
            (starts + sizes - sizes.cumsum()).take(row_indices)
            + np.arange(len(row_indices))
        )
        self._rare[starts + sizes] = self._levels.astype(self._rare.dtype) | rank << 8
        self._rare_sizes[self.rows] = sizes + 1
        self.joined += len(entries)
        return SparseEntries(
            row_indices,
            (entries >> 8).astype(np.min_scalar_type(rank)),
            entries.astype(np.uint8),
        )


class _BidirectionalShard(_QuantisedShard):
    """A shard whose items are also queries, each with a ``query`` and a ``floor``. Infinite floors match nothing."""

    def meet(
        self, other: _BidirectionalShard, k: int, decimals: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield the match lists of each shard's queries against the other shard's items."""
        candidates = self._candidates(other)
        yield from other._answers(self, *candidates.pop(0), k, decimals)
        yield from self._answers(other, *candidates.pop(0), k, decimals)

    def _candidates(
        self, other: _BidirectionalShard
    ) -> list[tuple[list[np.ndarray], np.ndarray]]:
        """Return, per shard, the cells that may exceed its floors and a mask of rows whose candidates are complete."""
        term_count = min(len(self._counts), len(other._counts))
        products = self._counts[:term_count] * other._counts[:term_count]
        score_scale = self._scale * other._scale
        left, right = (
            _SweepSide(
                shard,
                shard._starts,
                shard._labels["floor"].to_numpy() * score_scale,
                term_count,
                len(opposite._narrow_sums),
            )
            for shard, opposite in ((self, other), (other, self))
        )

        def iter_bounds() -> Iterator[SparseEntries]:
            for rank, term in enumerate(
                np.argsort(-products)[: np.count_nonzero(products)].tolist()
            ):
                left.move_to(term)
                right.move_to(term)
                if rank < _GROUPED_TERMS:
                    yield from left.under_common_term(right, rank)
                    yield from map(
                        SparseEntries.transposed, right.under_common_term(left, rank)
                    )
                else:
                    yield from left.under_rare_term(right, rank)

        # Falling back to screening saves nothing while the excess is less than one chunk of entries.
        join_budget = _JOINED_PER_PRODUCT * int(products.sum()) + _ENTRIES_AT_ONCE
        for bounds in _coalesce_chunks(
            takewhile(
                lambda _: left.joined + right.joined <= join_budget, iter_bounds()
            )
        ):
            left.note(bounds)
            right.note(bounds.transposed())
        is_finished = left.joined + right.joined <= join_budget
        return [
            (side.cells, np.isfinite(side.cuts) & is_finished) for side in (left, right)
        ]

    def _answers(
        self,
        query_shard: _BidirectionalShard,
        cell_chunks: list[np.ndarray],
        is_complete: np.ndarray,
        k: int,
        decimals: int,
    ) -> Iterator[pa.RecordBatch]:
        """Yield match lists for another shard's queries, using their candidates if complete and screening otherwise."""
        queries, width, offsets = (
            query_shard._labels,
            len(self._narrow_sums),
            query_shard._starts.astype(np.int32),
        )
        for name, values in (
            ("term_ids", query_shard._terms),
            ("weights", query_shard._weights),
        ):
            queries = queries.append_column(
                name, pa.ListArray.from_arrays(offsets, values)
            )
        tile = _Tile(queries, self._labels)
        cells = np.concatenate(cell_chunks)
        cell_chunks.clear()
        cells.sort()

        def score_chunk(start: int) -> SparseEntries:
            stop = min(start + len(self._asked), len(queries))
            candidates = cells[
                slice(*cells.searchsorted([start * width, stop * width]))
            ]
            span = slice(offsets[start], offsets[stop])
            terms = np.minimum(
                query_shard._terms[span], len(self._counts) - 1, dtype=np.intp
            )
            probes = SparseEntries(
                np.arange(start, stop).repeat(query_shard._sizes[start:stop]),
                terms,
                query_shard._weights[span],
            )
            unique_cells = candidates[
                (np.diff(candidates, prepend=-1) > 0) & is_complete[candidates // width]
            ]
            matches = self._verified(
                probes, range(start, stop), unique_cells - start * width
            )
            return matches.at(matches.value > tile.floors[matches.row])

        for matches in _coalesce_chunks(
            map(score_chunk, range(0, len(queries), len(self._asked)))
        ):
            top_k = tile.best(
                matches.at(np.lexsort((tile.ids[matches.column], matches.row))),
                k,
                decimals,
            )
            yield from tile.match_lists([top_k])
        needs_screening = ~is_complete & np.isfinite(tile.floors)
        for chunk in _runs(query_shard._sizes * needs_screening):
            for batch in queries[chunk].filter(needs_screening[chunk]).to_batches():
                yield from self.top(batch, k, decimals)


def _masked_entries(matrix: np.ndarray, mask: np.ndarray) -> SparseEntries:
    cells = np.flatnonzero(mask)
    return SparseEntries(*np.divmod(cells, matrix.shape[1]), matrix.take(cells))


def _levels(scaled: np.ndarray) -> np.ndarray:
    """Quantise each value to the smallest integer strictly greater than its absolute value."""
    return np.abs(scaled).astype(np.int64) + 1


def _find_set_bits(words: np.ndarray) -> np.ndarray:
    """Return the positions of the set bits in a sparse bitmap, scanning one 64-bit word at a time."""
    nonzero_words = np.flatnonzero(words != 0)
    bits = np.flatnonzero(np.unpackbits(words[nonzero_words].view(np.uint8)).view(bool))
    return nonzero_words[bits >> 6] << 6 | bits & 63


def _coalesce_chunks(chunks: Iterable[SparseEntries]) -> Iterator[SparseEntries]:
    """Concatenate small chunks into ones large enough to rank efficiently."""
    buffer, size = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        size += len(chunk.row)
        if size >= _CANDIDATES_AT_ONCE:
            yield SparseEntries(*map(np.concatenate, zip(*buffer)))
            buffer, size = [], 0
    if size:
        yield SparseEntries(*map(np.concatenate, zip(*buffer)))


def find_nearest_centroids(vectors: pa.Table, centroids: np.ndarray) -> np.ndarray:
    """Return, for each non-empty vector, the index of the centroid column with the largest inner product."""
    entries = _weights(vectors)
    nearest = np.zeros(len(vectors), np.int32)
    sizes = np.bincount(entries.row, minlength=len(vectors))
    for chunk in _runs(sizes * centroids.shape[1]):
        selected = entries.in_rows(range(chunk.start, chunk.stop))
        products = (
            centroids.take(selected.column % len(centroids), axis=0)
            * selected.value.astype(np.float32)[:, None]
        )
        nearest[chunk] = np.add.reduceat(
            products, sizes[chunk].cumsum() - sizes[chunk]
        ).argmax(axis=1)
    return nearest


def fit_centroids(sample: pa.Table, count: int) -> np.ndarray:
    """Fit spherical k-means and return the centroids as columns, in greedy nearest-neighbour order."""
    entries = _weights(sample)
    clusters = np.arange(len(sample)) % count
    cells = entries.column.astype(np.intp) % _CENTROID_TERMS * count
    for _ in range(_CLUSTERING_STEPS):
        sums = np.bincount(
            cells + clusters[entries.row], entries.value, _CENTROID_TERMS * count
        ).reshape(-1, count)
        norms = np.linalg.norm(sums, axis=0)
        centroids = (sums / np.where(norms > 0, norms, 1.0)).astype(np.float32)
        clusters = find_nearest_centroids(sample, centroids)
    cosines, order = centroids.T @ centroids, [0]
    while len(order) < count:
        cosines[:, order[-1]] = -np.inf
        order.append(cosines[order[-1]].argmax())
    return centroids.take(order, axis=1)


def sides(batches: Iterable[pa.RecordBatch]) -> tuple[pa.Table, pa.Table]:
    """Split a tile into queries and items sorted by id. Batches are split on arrival to avoid holding it twice."""
    queries, items = [], []
    for batch in batches:
        queries.append(batch.filter(batch["query"].is_valid()))
        items.append(batch.filter(batch["id"].is_valid()))
    return pa.Table.from_batches(queries), pa.Table.from_batches(items).sort_by("id")


def iter_tile_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[Iterator, Iterator]]:
    """Yield the query batches and item batches of each tile that has items. The items must be consumed first.

    Rows must be sorted by ``side``, which is twice the tile number for an item and one more than that for a query.
    """

    def split_by_side() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            side_ids, starts, counts = np.unique(
                batch["side"].to_numpy(), return_index=True, return_counts=True
            )
            yield from zip(side_ids.tolist(), map(batch.slice, starts, counts))

    for _, tile in groupby(split_by_side(), lambda pair: pair[0] // 2):
        side_groups = groupby(tile, lambda pair: pair[0] % 2)
        has_no_items, items = next(side_groups)
        if not has_no_items:
            yield (batch for _, queries in side_groups for _, batch in queries), (
                batch for _, batch in items
            )


def top_cosines(
    queries: pa.Table, items: pa.Table, k: int, decimals: int
) -> Iterator[pa.RecordBatch]:
    """Yield each sparse query's most similar items that score above its ``floor``, or above 0 without that column."""
    tile = _Tile(queries, items)
    return tile.match_lists(
        tile.top(_InvertedIndex(_weights(items), tile.width), k, decimals)
    )


def screened_top_cosines(
    queries: Iterable[pa.RecordBatch],
    items: Iterable[pa.RecordBatch],
    k: int,
    decimals: int,
) -> Iterator[pa.RecordBatch]:
    """Like ``top_cosines``, but faster on large shards. Indexes all items, then streams the query batches."""
    shard = _QuantisedShard(items)
    for batch in queries:
        yield from shard.top(batch, k, decimals)


def bidirectional_top_cosines(
    queries: Iterable[pa.RecordBatch],
    items: Iterable[pa.RecordBatch],
    k: int,
    decimals: int,
) -> Iterator[pa.RecordBatch]:
    """Like ``screened_top_cosines`` in both directions, for about the cost of one. Indexes both sides.

    Each query is also an item, with an ``own_id``. Each item is also a query, with an ``own_query`` and a ``floor``.
    """
    shard = _BidirectionalShard(
        batch.drop_columns("query").rename_columns({"own_query": "query"})
        for batch in items
    )
    query_batches = (
        batch.drop_columns("id").rename_columns({"own_id": "id"}) for batch in queries
    )
    for first_batch in query_batches:
        yield from _BidirectionalShard(chain([first_batch], query_batches)).meet(
            shard, k, decimals
        )


def top_cosines_with_hit_counts(
    queries: pa.Table, items: pa.Table, k: int, decimals: int
) -> Iterator[pa.RecordBatch]:
    """Like ``top_cosines``, with a ``hits`` column that counts all items scoring above 0."""
    tile = _Tile(queries, items)
    hit_counts = np.zeros(queries.num_rows, np.int64)
    for matches in tile.top(
        _InvertedIndex(_weights(items), tile.width), k, decimals, hit_counts
    ):
        for batch in tile.match_lists([matches]):
            yield batch.append_column(
                "hits", pa.array(hit_counts[np.unique(matches.row)])
            )


def top_cosines_per_part(
    queries: pa.Table, items: pa.Table, k: int, decimals: int
) -> Iterator[pa.RecordBatch]:
    """Like ``top_cosines``, but a query that specifies ``parts`` gets one match list for each listed ``part``."""
    (query_rows, query_parts), item_parts = (
        _flatten_lists(queries["parts"]),
        items["part"].to_numpy(),
    )
    if unrestricted := queries.filter(queries["parts"].is_null()):
        yield from top_cosines(unrestricted, items, k, decimals)
    for part in np.intersect1d(query_parts, item_parts):
        yield from top_cosines(
            queries.take(query_rows[query_parts == part]),
            items.filter(item_parts == part),
            k,
            decimals,
        )


def top_champion_cosines(
    queries: pa.Table, items: pa.Table, k: int | None, candidates: int, decimals: int
) -> Iterator[pa.RecordBatch]:
    """Rerank each sparse query's top candidates from champion lists of its ``depth``, keeping k (all if None)."""
    depths = queries["depth"].to_numpy()
    (item_rows, positions), (_, ranks) = _flatten_lists(
        items["places"]
    ), _flatten_lists(items["ranks"])
    for depth in np.unique(depths):
        tile = _SparseTile(queries.filter(depths == depth), items)
        champion_index = _InvertedIndex(
            tile.offered.at((tile.starts[item_rows] + positions)[ranks <= depth]),
            tile.width,
        )
        for shortlist in tile.top(champion_index, candidates, decimals):
            shortlist = shortlist.at(np.lexsort((shortlist.column, shortlist.row)))
            cells = shortlist.row * tile.width + shortlist.column
            for cosines in tile.verified(shortlist):
                top_k = tile.best(cosines, k or candidates, decimals)
                partial_scores = shortlist.value[
                    np.searchsorted(cells, top_k.row * tile.width + top_k.column)
                ]
                for batch in tile.match_lists([top_k]):
                    yield batch.append_column(
                        "leads",
                        pa.ListArray.from_arrays(
                            batch["matches"].offsets, partial_scores
                        ),
                    )


def truncate_match_lists(
    rows: pa.RecordBatch, k: int, decimals: int, candidates: int | None
) -> Iterator[pa.RecordBatch]:
    """Truncate each row's ``matches`` to the top k peers and top k non-peers, ranked by score and then by id.

    If ``candidates`` is set, only that many of each kind are considered, chosen by the partial scores in ``leads``.
    """
    chunk_rows = (
        _CANDIDATES_AT_ONCE * len(rows) // (len(rows["matches"].flatten()) + 1) + 1
    )
    for chunk in (
        rows.slice(start, chunk_rows) for start in range(0, len(rows), chunk_rows)
    ):
        flat_matches = chunk["matches"].flatten()
        ids, scores, is_peer = (
            field.to_numpy(zero_copy_only=False) for field in flat_matches.flatten()
        )
        query_rows = np.repeat(np.arange(len(chunk)), chunk["matches"].value_lengths())
        indices = np.arange(len(flat_matches))
        prefilter = (
            [(chunk["leads"].flatten().to_numpy(), candidates)] if candidates else []
        )
        for sort_key, limit in (*prefilter, (scores, k)):
            indices = indices[np.lexsort((ids[indices], query_rows[indices]))]
            indices = _select_top_k(
                SparseEntries(query_rows[indices], indices, sort_key[indices]),
                limit,
                decimals,
                is_peer[indices],
            ).column
        offsets = np.searchsorted(
            query_rows[indices], np.arange(len(chunk) + 1)
        ).astype(np.int32)
        columns = {name: chunk[name] for name in chunk.column_names if name != "leads"}
        yield pa.record_batch(
            columns
            | {"matches": pa.ListArray.from_arrays(offsets, flat_matches.take(indices))}
        )


def cosines_above_threshold(
    queries: pa.Table, items: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Yield, for each sparse query, all items that score above its ``floor``."""
    tile = _SparseTile(queries, items)
    return tile.match_lists(tile.above(tile.asked, queries["floor"].to_numpy()))


def length_filtered_cosines(
    queries: pa.Table, items: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Like ``cosines_above_threshold``, but prunes items whose ``length`` is too small to reach a query's floor."""
    min_lengths = queries["floor"].to_numpy() / queries["length"].to_numpy()
    lengths = items["length"].to_numpy()
    group_count = min(len(min_lengths) // _LEAST_GROUP_SIZE + 1, _MAX_LENGTH_GROUPS)
    for group in np.array_split(np.argsort(min_lengths), group_count):
        group_queries = queries.take(group)
        eligible_items = items.filter(lengths >= min_lengths[group[0]])
        if eligible_items:
            yield from cosines_above_threshold(group_queries, eligible_items)


def top_inner_products(
    queries: pa.Table, items: pa.Table, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield, for each dense query, the items with the largest inner products, omitting its ``excluded`` ids."""
    tile, (query_rows, excluded_ids) = _Tile(queries, items), _flatten_lists(
        queries["excluded"]
    )
    query_factors = _flatten_lists(queries["factors"])[1].reshape(queries.num_rows, -1)
    item_factors = _flatten_lists(items["factors"])[1].reshape(tile.width, -1).T.copy()
    excluded = SparseEntries(
        query_rows, np.searchsorted(tile.ids, excluded_ids), excluded_ids
    ).at(np.isin(excluded_ids, tile.ids))
    chunk_rows = max(8, _CHUNK_SIZE // tile.width)

    def rank_chunk(start: int) -> SparseEntries:
        scores = query_factors[start : start + chunk_rows] @ item_factors
        chunk_excluded = excluded.in_rows(range(start, start + chunk_rows))
        scores[chunk_excluded.row - start, chunk_excluded.column] = -np.inf
        cells = np.flatnonzero(
            scores >= np.maximum(_kth_score_lower_bound(scores, k), np.finfo(float).min)
        )
        return tile.best(
            SparseEntries(
                cells // tile.width + start, cells % tile.width, scores.ravel()[cells]
            ),
            k,
        )

    return tile.match_lists(map(rank_chunk, range(0, queries.num_rows, chunk_rows)))


def compute_gram_rows(
    vectors: pa.Table, blocks: int, term_count: int
) -> Iterator[pa.RecordBatch]:
    """Yield partial upper-triangle Gram matrix rows for the vectors' ``block``, weighting each vector by ``copies``."""
    entries = _weights(vectors)
    copies = vectors["copies"].to_numpy()
    starts = np.searchsorted(entries.row, np.arange(len(copies) + 1))
    postings = _InvertedIndex(entries, len(copies)).lists
    block = vectors["block"][0].as_py()

    def compute_upper_row(term: int) -> tuple[np.ndarray, np.ndarray]:
        rows, weights = postings[term]
        lengths = starts[rows + 1] - starts[rows]
        indices = _concat_ranges(starts[rows], lengths)
        sums = np.bincount(
            entries.column[indices],
            entries.value[indices] * np.repeat(weights * copies[rows], lengths),
        )
        nonzero_terms = np.flatnonzero(sums[term:]) + term
        return nonzero_terms.astype(np.int32), sums[nonzero_terms]

    for terms in batched(
        (term for term in postings if term % blocks == block),
        _GRAM_CELLS_PER_CHUNK // term_count + 1,
    ):
        list_columns = map(pa.array, zip(*map(compute_upper_row, terms)))
        yield pa.record_batch(
            [pa.array(terms), *list_columns], ["term", "term_ids", "weights"]
        )


def gram_square_sum(
    batches: Iterable[pa.RecordBatch], group_count: int, term_count: int
) -> float:
    """Aggregate one group's partial rows from ``compute_gram_rows`` and sum the squares over both triangles."""
    sums = np.zeros((term_count // group_count + 1, term_count))
    terms = np.zeros(term_count // group_count + 1, np.int64)
    for batch in batches:
        entries = _weights(pa.table(batch))
        batch_terms = batch["term"].to_numpy()
        terms[batch_terms // group_count] = batch_terms
        np.add.at(
            sums.ravel(),
            batch_terms[entries.row] // group_count * term_count + entries.column,
            entries.value,
        )
    return float(
        2 * np.vdot(sums, sums) - np.square(sums[np.arange(len(terms)), terms]).sum()
    )
