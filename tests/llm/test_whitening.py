from __future__ import annotations

import math

import numpy as np
import pytest

from marquee.llm import whitening
from marquee.llm.whitening import Whitening
from tests.llm.corpora import make_corpus_df
from tests.support import rows

SCHEMA = "vec_id long, embedding array<double>"


def make_correlated_vectors(
    count: int, dim: int, magnitude: float, seed: int
) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return np.floor(
        magnitude * rng.normal(size=(count, dim)) @ rng.normal(size=(dim, dim))
    )


def assert_whitens(
    model: Whitening, result: list[tuple], quantised: np.ndarray
) -> None:
    """Check the model and its output against a covariance matrix computed from centred, arbitrary-precision integers."""
    exact = np.array([[int(value) for value in row] for row in quantised], object)
    count = len(exact)
    scaled_centred = len(exact) * exact - exact.sum(axis=0)
    covariance = (scaled_centred.T @ scaled_centred / count**3).astype(float)
    variances, axes = (
        np.flip(array, -1)[..., : len(model.variances)]
        for array in np.linalg.eigh(covariance)
    )
    expected = (scaled_centred / count).astype(float) @ axes / np.sqrt(variances)
    whitened = np.array([row[1] for row in result])
    assert whitened == pytest.approx(
        expected * np.sign((expected * whitened).sum(axis=0)), abs=1e-9
    )
    assert (model.count, model.total_variance) == (count, covariance.trace())
    assert model.explained == pytest.approx(variances / covariance.trace(), rel=1e-12)
    assert [row[2] for row in result] == [
        total if total < 2**63 else None
        for total in (scaled_centred * scaled_centred).sum(axis=1)
    ]


@pytest.mark.parametrize(
    ("size", "mean"),
    [(3, 10**15), (4e5, 0), (1e16, 0)],
    ids=["far from zero", "wide", "huge"],
)
def test_fit_is_exact_across_magnitudes(spark, size, mean):
    vectors = make_correlated_vectors(2500, 6, size, seed=31) + mean
    df = make_corpus_df(spark, enumerate(vectors.tolist()), SCHEMA)
    model = Whitening.fit(df, components=4, scale=1)
    assert len(model.variances) == 4 and model.identity_error(df) < 1e-9
    assert_whitens(model, rows(model.transform(df)), vectors)
    assert (
        Whitening.fit(df.coalesce(1), components=4, scale=1).axes == model.axes
    ).all()


def test_drops_invalid_vectors_and_zero_pads_short_vectors(spark):
    valid_rows = [
        (1, [0.5, -0.26, 3.0]),
        (2, [0.5, -0.26, 3.0]),
        (3, []),
        (4, [7.0]),
        (5, [1.0, 2.0]),
        (None, [0, 1.0, 1.0]),
    ]
    invalid_vectors = [None, [1.0, None], [math.nan] * 9, [-math.inf], [1e300]]
    df = make_corpus_df(
        spark, [*valid_rows, valid_rows[0], *enumerate(invalid_vectors, 10)], SCHEMA
    )
    model = Whitening.fit(df, scale=4)
    result = rows(model.transform(df))
    assert [row[0] for row in result] == [1, 1, 2, 3, 4, 5, None]
    assert_whitens(
        model,
        result,
        np.array([*[[2, -2, 12]] * 3, [0, 0, 0], [28, 0, 0], [4, 8, 0], [0, 4, 4]]),
    )


def test_drops_zero_variance_components_and_whitens_equal_variance_components(spark):
    df = make_corpus_df(
        spark, [(0, [x, y, 5.0]) for x in (-1.0, 1.0) for y in (-1.0, 1.0)], SCHEMA
    )
    model = Whitening.fit(df)
    assert model.explained == [0.5, 0.5] and model.identity_error(df) < 1e-12
    drifted_df = df.selectExpr(
        "vec_id", "transform(embedding, x -> 2 * x + 1) AS embedding"
    )
    assert model.identity_error(drifted_df) == pytest.approx(3)


@pytest.mark.parametrize("given", [[], [(1, None)], [(1, [])], [(1, [2.0, 3.0])] * 2])
def test_handles_zero_variance_input(spark, given):
    df = make_corpus_df(spark, given, SCHEMA)
    model = Whitening.fit(df)
    assert (model.explained, model.identity_error(df)) == ([], 0)
    assert rows(model.transform(df)) == [
        (1, [], 0) for _, vector in given if vector is not None
    ]


@pytest.mark.parametrize("bits", [0, 5, 25, 26, 27, 51, 52, 53, 61])
def test_full_block_sums_match_arbitrary_precision_sums(bits):
    max_value = 2**bits - 1
    block = np.random.default_rng(bits).integers(
        -max_value, max_value, size=(1024, 6), endpoint=True
    )
    block[:, :4] = max_value, max_value, -max_value, -max_value
    exact = block.astype(object).T
    expected_squares = [
        sum((exact[i] + exact[j] * (i != j)) ** 2)
        for i in range(6)
        for j in range(i, 6)
    ]
    assert whitening._sum_squared_pairs(block).tolist() == expected_squares
    assert whitening._count_and_sums(block).tolist() == [1024, *map(sum, exact)]


@pytest.mark.parametrize("count", [1, 1000, 47_000_000, 2**31, 2**32, 10**12])
def test_deviation_is_exact_within_int64_and_null_on_overflow(count):
    rng = np.random.default_rng(3)
    boundary = 2**31 // count
    shifted = (
        rng.integers(-(2**60), 2**60, size=(600, 2)) >> np.arange(600)[:, None] % 62
    )
    shifted = np.concatenate(
        [
            shifted,
            [
                [0, 0],
                [boundary, boundary],
                [boundary, boundary - 1],
                [2 * boundary, 0],
                [2**32, 2**32],
            ],
        ]
    )
    for remainders in (np.zeros(2, np.int64), rng.integers(count, size=2)):
        exact = ((shifted.astype(object) * count - remainders.astype(object)) ** 2).sum(
            axis=1
        )
        expected = [total if total < 2**63 else None for total in exact]
        assert (
            whitening._compute_deviations(shifted, count, remainders).to_pylist()
            == expected
        )
