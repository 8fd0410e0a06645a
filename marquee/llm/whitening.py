"""PCA whitening of embeddings, using a covariance matrix that is exact up to the final rounding.

Vectors are quantised to an integer grid. The cluster sums the squared centred values of every dimension and of every
pairwise sum of dimensions in integer arithmetic, and the polarisation identity
cov(a, b) = (var(a + b) - var(a) - var(b)) / 2 gives all cross-covariances. Nothing is rounded before that subtraction,
so a large mean causes no loss of precision and the fit is independent of partitioning. Each task emits only one value
per pair of dimensions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.batches import (
    build_list_array,
    lengths_to_parent_indices,
    concat_ranges,
    values,
)

# At this many dimensions the covariance matrix takes 128 MB.
MAX_DIMENSIONS = 4096
# Quantised values stay below this limit so that the sum of two centred values fits in int64.
_MAX_QUANTISED_VALUE = 2.0**60
_ROWS_PER_BLOCK = 1024
# Large integers are split into limbs of this many bits, so that limb products summed over a block fit in int64.
_LIMB_BITS = 26
# Totals are shuffled as two digits in this base, so that their sums over all tasks fit Spark's decimal type.
_BASE = 10**28
# Components below this fraction of the largest variance are treated as rounding noise.
_MIN_VARIANCE_RATIO = 1e-11


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening model: the exact ``count`` and ``sums`` of the quantised vectors and their top components.

    ``axes`` holds one unit eigenvector per column. ``variances`` holds the eigenvalues in descending order, in
    quantised units.
    """

    scale: int
    count: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def fit(
        cls, embeddings: DataFrame, components: int | None = None, scale: int = 1 << 24
    ) -> Whitening:
        """Fit the model to every valid ``embedding``, quantising each element ``c`` as ``floor(scale * c)``.

        A vector is invalid if it is null or has an element that is null, non-finite, or beyond 2**60 once quantised.
        Shorter vectors, including empty ones, are zero-padded to the longest. Duplicate rows are all counted.
        Zero-variance directions cannot be whitened, so the model may have fewer than ``components`` components, and has
        none for an empty table or identical vectors. Tied eigenvalues give an arbitrary basis of their eigenspace.
        """
        if scale < 1 or (components is not None and components < 1):
            raise ValueError("Expected scale >= 1 and components >= 1.")
        totals = _compute_exact_totals(embeddings, scale, 0, _count_and_sums)
        count = totals[0] if len(totals) else 0
        sums = totals[1:]
        if len(sums) > MAX_DIMENSIONS:
            raise ValueError(
                f"A vector has {len(sums)} dimensions, but at most {MAX_DIMENSIONS} can be whitened."
            )
        covariance = _compute_covariance(embeddings, scale, count, sums)
        variances, axes = (np.flip(array, -1) for array in np.linalg.eigh(covariance))
        selected = np.flatnonzero(
            variances > _MIN_VARIANCE_RATIO * variances.max(initial=0)
        )[:components]
        signs = [np.sign(axis[np.abs(axis).argmax()]) for axis in axes.T[selected]]
        return cls(
            scale,
            count,
            sums,
            axes[:, selected] * signs,
            variances[selected],
            float(covariance.trace()),
        )

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component."""
        return (self.variances / self.total_variance).tolist()

    def transform(self, embeddings: DataFrame) -> DataFrame:
        """Return ``vec_id``, the ``whitened`` array and ``deviation`` for each valid row, in one scan with no shuffle.

        ``deviation`` is the exact squared distance from the mean in quantised units, times ``count`` squared, or null
        if that overflows int64. Ids may be null or duplicated. Extra dimensions and other columns are ignored.
        """
        projection_bc = embeddings.sparkSession.sparkContext.broadcast(
            self.axes / np.sqrt(self.variances)
        )
        count, scale, (int_mean, remainders) = (
            self.count,
            self.scale,
            _compute_integer_mean(self.count, self.sums),
        )

        def whiten_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block, grid in _quantise_batches(batches, scale, len(int_mean)):
                centred = grid[:, : len(int_mean)] - int_mean
                whitened = (centred - remainders / max(count, 1)) @ projection_bc.value
                list_array = build_list_array(
                    whitened.ravel(), np.full(len(block), whitened.shape[1])
                )
                deviations = _compute_deviations(centred, count, remainders)
                yield pa.record_batch(
                    {
                        "vec_id": block["vec_id"],
                        "whitened": list_array,
                        "deviation": deviations,
                    }
                )

        input_df = embeddings.selectExpr(
            "bigint(vec_id) AS vec_id", "cast(embedding AS array<double>) AS embedding"
        )
        return input_df.mapInArrow(
            whiten_batches, "vec_id long, whitened array<double>, deviation long"
        )

    def identity_error(self, embeddings: DataFrame) -> float:
        """Return the maximum absolute difference between the whitened vectors' covariance and the identity matrix.

        This measures fit error on the training vectors and drift on any others. It is 0 if there are no components.
        """

        def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((width + 1, width + 1))
            for batch in batches:
                whitened = (
                    batch["whitened"].flatten().to_numpy().reshape(len(batch), width)
                )
                augmented = np.insert(whitened, 0, 1, axis=1)
                total += augmented.T @ augmented
            yield pa.record_batch(
                {"cell": np.arange(total.size), "total": total.ravel()}
            )

        width = len(self.variances)
        partials = (
            self.transform(embeddings)
            .select("whitened")
            .mapInArrow(sum_moments, "cell long, total double")
        )
        cell_totals = (
            partials.groupBy("cell")
            .agg(F.sum("total").alias("total"))
            .toArrow()
            .sort_by("cell")
        )
        total = np.resize(values(cell_totals, "total"), (width + 1, width + 1))
        means = total / max(total[0, 0], 1)
        return float(
            np.abs(
                means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:]) - np.eye(width)
            ).max(initial=0)
        )


def _compute_covariance(
    embeddings: DataFrame, scale: int, count: int, sums: np.ndarray
) -> np.ndarray:
    """Return the population covariance matrix (divisor ``count``), with each entry correctly rounded to a double."""
    covariance = np.zeros((len(sums), len(sums)))
    if not len(sums):
        return covariance
    (int_mean, remainders), (i, j) = _compute_integer_mean(
        count, sums
    ), np.triu_indices(len(sums))
    square_sums = _compute_exact_totals(
        embeddings, scale, len(sums), lambda grid: _sum_squared_pairs(grid - int_mean)
    )
    # The squares are centred on the integer mean. Correcting for the remainder gives the variances times count squared.
    is_diagonal = i == j
    variances = (
        count * square_sums
        - np.where(is_diagonal, remainders[i], remainders[i] + remainders[j]).astype(
            object
        )
        ** 2
    )
    diagonal = variances[is_diagonal]
    numerators = np.where(
        is_diagonal, 2 * variances, variances - diagonal[i] - diagonal[j]
    )
    covariance[i, j] = covariance[j, i] = numerators / (2 * count * count)
    return covariance


def _compute_integer_mean(
    count: int, sums: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return (sums // max(count, 1)).astype(np.int64), (sums % max(count, 1)).astype(
        np.int64
    )


def _quantise_batches(
    batches: Iterable[pa.RecordBatch], scale: int, min_width: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield blocks of valid rows, each with its quantised vectors as a matrix of at least ``min_width`` columns."""
    blocks = (
        batch.slice(start, _ROWS_PER_BLOCK)
        for batch in batches
        for start in range(0, len(batch), _ROWS_PER_BLOCK)
    )
    for rows in (block.filter(block["embedding"].is_valid()) for block in blocks):
        lengths = pc.list_value_length(rows["embedding"]).to_numpy()
        elements = rows["embedding"].flatten().to_numpy(zero_copy_only=False)
        is_valid = (
            np.bincount(
                lengths_to_parent_indices(lengths),
                ~(np.abs(elements) < _MAX_QUANTISED_VALUE / scale),
                len(rows),
            )
            == 0
        )
        if is_valid.any():
            elements = elements[np.repeat(is_valid, lengths)]
            lengths = lengths[is_valid]
            grid = np.zeros((len(lengths), max(lengths.max(), min_width)), np.int64)
            grid[lengths_to_parent_indices(lengths), concat_ranges(0, lengths)] = (
                np.floor(scale * elements)
            )
            yield rows.filter(is_valid), grid


def _limb_count(max_value: int) -> int:
    return max(-(-max_value.bit_length() // _LIMB_BITS), 1)


def _split_into_limbs(numbers: np.ndarray, num_limbs: int) -> list[np.ndarray]:
    """Split integers into limbs of ``_LIMB_BITS`` bits, least significant first. The last limb carries the sign."""
    limbs = []
    for _ in range(num_limbs - 1):
        limbs.append(numbers & ((1 << _LIMB_BITS) - 1))
        numbers = numbers >> _LIMB_BITS
    return [*limbs, numbers]


def _count_and_sums(grid: np.ndarray) -> np.ndarray:
    limbs = _split_into_limbs(grid, _limb_count(int(np.abs(grid).max(initial=0))))
    sums = sum(
        limb.sum(axis=0).astype(object) << _LIMB_BITS * index
        for index, limb in enumerate(limbs)
    )
    return np.array([len(grid), *sums], object)


def _sum_squared_pairs(centred: np.ndarray) -> np.ndarray:
    """Return the row-major upper triangle with sums of ``a**2`` on the diagonal and of ``(a + b)**2`` off it.

    Products are computed limb by limb in int64, and only the block totals are converted to Python integers.
    """
    columns = centred.T.copy()
    num_limbs = _limb_count(2 * int(np.abs(centred).max(initial=0)))
    products = {
        limb_pair: []
        for limb_pair in combinations_with_replacement(range(num_limbs), 2)
    }
    for index, column in enumerate(columns):
        pair_sums = columns[index:] + column
        pair_sums[0] = column
        limbs = _split_into_limbs(pair_sums, num_limbs)
        for (low, high), sums in products.items():
            sums.append(np.einsum("ij,ij->i", limbs[low], limbs[high]))
    # Cross terms (products of two different limbs) appear twice in a square.
    return sum(
        np.concatenate(sums).astype(object)
        << (_LIMB_BITS * (low + high) + (low != high))
        for (low, high), sums in products.items()
    )


def _compute_exact_totals(
    embeddings: DataFrame,
    scale: int,
    min_width: int,
    aggregate_block: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Sum the integer results of ``aggregate_block`` over all blocks and return them as Python integers."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, object)
        for _, grid in _quantise_batches(batches, scale, min_width):
            shorter, total = sorted([total, aggregate_block(grid)], key=len)
            total[: len(shorter)] += shorter
        high, low = (
            pa.array(digit, pa.decimal128(38, 0))
            for digit in (total // _BASE, total % _BASE)
        )
        yield pa.record_batch({"cell": np.arange(len(total)), "high": high, "low": low})

    vectors = embeddings.select(F.col("embedding").cast("array<double>"))
    partials = vectors.mapInArrow(
        sum_partition, "cell long, high decimal(38, 0), low decimal(38, 0)"
    )
    cell_totals = (
        partials.groupBy("cell")
        .agg(F.sum("high"), F.sum("low"))
        .toArrow()
        .sort_by("cell")
    )
    high, low = (
        np.fromiter((int(digit.as_py()) for digit in column), object)
        for column in cell_totals.columns[1:]
    )
    return high * _BASE + low


def _compute_deviations(
    centred: np.ndarray, count: int, remainders: np.ndarray
) -> pa.Array:
    """Return each row's squared distance from the mean, times ``count`` squared, or null on overflow.

    The int64 sums are exact modulo 2**64, so an approximate floating-point sum is used to detect wraparound.
    """
    scaled = centred * count - remainders
    approx = centred * float(count) - remainders
    totals = np.einsum("ij,ij->i", scaled, scaled)
    return pa.array(
        totals,
        mask=(totals < 0) | (np.einsum("ij,ij->i", approx, approx) > 1.5 * 2**63),
    )
