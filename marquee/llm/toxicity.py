"""Toxicity scoring by compression distance: toxic text compresses better with a dictionary trained on toxic examples.

One Zstandard dictionary is trained on all windows of the toxic examples, and another on those of the non-toxic ones. A
window is a hit if adding the toxic dictionary reduces its compressed size by at least a threshold number of bytes. Most
of a toxic document is harmless, so training is iterative: each pass retrains the toxic dictionary on the hits in toxic
examples and extends the non-toxic dictionary with the false positives in non-toxic examples. The threshold and the
curve that maps hits to a probability are calibrated on out-of-fold documents.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterator, Sequence
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.batches import (
    flatten_binary_array,
    build_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    iter_chunks,
    values,
)
from marquee.llm.dictionaries import (
    WINDOW_WORDS,
    build_compressors,
    compute_compression_savings,
    train,
    split_into_windows,
)
from marquee.llm.documents import text_bytes
from marquee.llm.examples import sample_labelled_texts
from marquee.llm.network import sigmoid, smooth_labels
from marquee.operators.staging import keep, parallelism, spread
from marquee.operators.tiles import group_by_tile

# Passage lengths in windows. A text is scored by its most toxic passage of each length.
PASSAGE_WINDOWS = (48, 192)
THRESHOLDS = (4, 6, 8, 10)
FOLDS, PASSES = 4, 2
# Minimum bytes saved for a hit during training: less than one matching word saves, but more than chance matches do.
_TRAINING_THRESHOLD = 4
# Ratios of training data size to dictionary size for non-toxic text, toxic text and false positives.
_ORDINARY_RATIO = 32
_TOXIC_RATIO = 16
_FALSE_HIT_RATIO = 12
_NUM_FEATURES = 1 + len(PASSAGE_WINDOWS)


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier: the non-toxic and toxic dictionaries, the hit threshold and the calibration weights."""

    dictionaries: tuple[bytes, bytes]
    threshold: int
    weights: tuple[float, ...]

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
    ) -> ToxicityModel:
        """Fit the model on the full texts of at most ``max_examples`` labelled IDs, sampled by ID hash.

        ``labels`` must have ``doc_id`` and ``toxic`` (1 or 0) columns. Null IDs and labels are ignored. Identical texts
        are deduplicated and count as toxic if any of their labels is 1. If only one class is present, every text
        scores the smoothed class prior; with no labels, every text scores 0.5.
        """
        grouped_by_text = sample_labelled_texts(
            docs, labels, "toxic", max_examples
        ).groupBy("version", "bytes")
        deduplicated_df = grouped_by_text.agg(
            F.max("label").alias("toxic")
        ).repartition(parallelism(docs.sparkSession), "version")
        examples = keep(
            deduplicated_df.select(
                F.pmod("version", F.lit(FOLDS)).alias("fold"), "toxic", "bytes"
            )
        )
        dictionaries = _train_dictionaries(examples)
        features, targets = _extract_out_of_fold_features(
            examples, dictionaries[:FOLDS]
        )
        candidates = [
            (*_calibrate(features[:, i], targets), threshold)
            for i, threshold in enumerate(THRESHOLDS)
        ]
        _, weights, threshold = min(
            candidates, key=lambda candidate: (round(candidate[0], 6), -candidate[2])
        )
        return cls(dictionaries[FOLDS], threshold, weights)

    def score(self, docs: DataFrame, reject_threshold: float = 0.7) -> DataFrame:
        """Return each row's ``doc_id``, ``score`` in [0, 1] and ``predicted`` (1 if ``score >= reject_threshold``).

        The score depends only on the full text, so duplicate rows get the same score and IDs may be null. Null and
        empty texts score the same as a text with no hits. Other columns are ignored, and empty input returns no rows.
        """
        predicted = (F.col("score") >= reject_threshold).cast("int").alias("predicted")
        return (
            spread(docs)
            .select("doc_id", self._score().alias("score"))
            .select("*", predicted)
        )

    def drop_toxic(self, docs: DataFrame, reject_threshold: float = 0.7) -> DataFrame:
        """Keep documents that score below ``reject_threshold``, with all columns, using one scan and no shuffle."""
        return spread(docs).where(self._score() < reject_threshold)

    def _score(self) -> Column:
        dictionaries, threshold, weights = astuple(self)

        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            compressors = build_compressors(*dictionaries)
            for texts in batches:
                chunks = iter_chunks([pa.record_batch({"bytes": texts})], "bytes")
                features = np.concatenate(
                    [
                        _extract_features(chunk["bytes"], compressors, [threshold])
                        for chunk in chunks
                    ]
                )
                yield pa.array(sigmoid((features[:, 0] * weights).sum(axis=1)))

        # Mark the UDF nondeterministic so Spark neither inlines it at every use nor pushes it below a repartition.
        return F.arrow_udf(score_batches, "double").asNondeterministic()(text_bytes())


def _train_dictionaries(examples: DataFrame) -> list[tuple[bytes, bytes]]:
    """Train a (non-toxic, toxic) dictionary pair with each fold held out, followed by one pair on all examples."""

    def train_on_all_windows(table: pa.Table) -> bytes:
        windows = np.concatenate(
            [
                split_into_windows(chunk["bytes"]).hashes
                for chunk in iter_chunks(table.to_batches(), "bytes")
            ]
        )
        return train(
            windows, _TOXIC_RATIO if table["toxic"][0].as_py() else _ORDINARY_RATIO
        )

    if examples.select("toxic").distinct().count() < 2:
        return [(b"", b"")] * (FOLDS + 1)
    tile_dicts = _train_per_tile(
        examples.withColumn("tile", F.col("toxic") * FOLDS + F.col("fold")),
        2 * FOLDS,
        train_on_all_windows,
    )
    dicts_by_class = tile_dicts[:FOLDS], tile_dicts[FOLDS:]
    non_toxic_dicts, toxic_dicts = (
        [b"".join(dicts[:fold] + dicts[fold + 1 :]) for fold in range(FOLDS + 1)]
        for dicts in dicts_by_class
    )
    for _ in range(PASSES):
        toxic_dicts = _train_on_hits(
            examples.where("toxic = 1"),
            [*zip(non_toxic_dicts, toxic_dicts)],
            _TOXIC_RATIO,
        )
        extensions = _train_on_hits(
            examples.where("toxic = 0"),
            [*zip(non_toxic_dicts, toxic_dicts)],
            _FALSE_HIT_RATIO,
        )
        non_toxic_dicts = [
            extension + base for extension, base in zip(extensions, non_toxic_dicts)
        ]
    return [*zip(non_toxic_dicts, toxic_dicts)]


def _train_on_hits(
    examples: DataFrame, models: Sequence[tuple[bytes, bytes]], size_ratio: int
) -> list[bytes]:
    """Train one dictionary per model on that model's hits in the examples outside its held-out fold."""

    def find_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for model_index, compressors, batch in _iter_model_batches(
            batches, models, operator.ne
        ):
            windows = split_into_windows(batch["bytes"]).hashes
            hits = windows[
                compute_compression_savings(windows, compressors) >= _TRAINING_THRESHOLD
            ]
            yield pa.record_batch({"tile": [model_index], "windows": [hits.tobytes()]})

    def train_dictionary(table: pa.Table) -> bytes:
        data, _ = flatten_binary_array(table["windows"].combine_chunks())
        return train(data.view(np.uint64).reshape(-1, WINDOW_WORDS), size_ratio)

    return _train_per_tile(
        examples.mapInArrow(find_hits, "tile long, windows binary"),
        len(models),
        train_dictionary,
    )


def _iter_model_batches(
    batches: Iterator[pa.RecordBatch],
    models: Sequence[tuple[bytes, bytes]],
    fold_predicate: Callable,
) -> Iterator[tuple[int, list[Callable[[bytes], bytes]], pa.RecordBatch]]:
    """Yield (model index, compressors, chunk), one model at a time, for rows whose fold passes ``fold_predicate``."""
    for batch in batches:
        for model_index, dictionaries in enumerate(models):
            if len(
                filtered_batch := batch.filter(
                    fold_predicate(values(batch, "fold"), model_index)
                )
            ):
                compressors = build_compressors(*dictionaries)
                yield from (
                    (model_index, compressors, chunk)
                    for chunk in iter_chunks([filtered_batch], "bytes")
                )


def _train_per_tile(
    df: DataFrame, num_tiles: int, train_fn: Callable[[pa.Table], bytes]
) -> list[bytes]:
    """Train one dictionary per ``tile``, each in a separate task. Tiles with no rows get an empty dictionary."""

    def train_tile(table: pa.Table) -> pa.Table:
        return pa.table({"tile": table["tile"][:1], "dictionary": [train_fn(table)]})

    dicts_by_tile = dict(
        group_by_tile(df, num_tiles)
        .applyInArrow(train_tile, "tile long, dictionary binary")
        .collect()
    )
    return [bytes(dicts_by_tile.get(tile, b"")) for tile in range(num_tiles)]


def _extract_features(
    texts: pa.Array,
    compressors: list[Callable[[bytes], bytes]],
    thresholds: Sequence[int],
) -> np.ndarray:
    """Return features per text and threshold: an intercept and the smoothed peak hit density per passage length."""
    windows = split_into_windows(texts)
    savings = compute_compression_savings(windows.hashes, compressors)
    text_indices = lengths_to_parent_indices(windows.per_text)
    window_offsets = lengths_to_offsets(windows.per_text)
    features = np.ones((len(texts), len(thresholds), _NUM_FEATURES))
    for threshold_index, threshold in enumerate(thresholds):
        cumulative_hits = lengths_to_offsets(savings >= threshold)
        for feature_index, length in enumerate(PASSAGE_WINDOWS, 1):
            passage_ends = np.minimum(
                np.arange(len(text_indices)) + length, window_offsets[text_indices + 1]
            )
            max_hits = np.zeros(len(texts), int)
            np.maximum.at(
                max_hits,
                text_indices,
                cumulative_hits[passage_ends] - cumulative_hits[:-1],
            )
            features[:, threshold_index, feature_index] = np.log1p(
                100
                * max_hits
                / (np.minimum(windows.words, length * WINDOW_WORDS) + 100)
            )
    return features


def _extract_out_of_fold_features(
    examples: DataFrame, fold_models: Sequence[tuple[bytes, bytes]]
) -> tuple[np.ndarray, np.ndarray]:
    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, compressors, batch in _iter_model_batches(
            batches, fold_models, operator.eq
        ):
            features = _extract_features(batch["bytes"], compressors, THRESHOLDS)
            flat_features = build_list_array(
                features.ravel(), np.full(len(batch), features[0].size)
            )
            yield pa.record_batch({"evidence": flat_features, "toxic": batch["toxic"]})

    feature_table = examples.mapInArrow(
        featurize_batches, "evidence array<double>, toxic int"
    ).toArrow()
    return np.array(feature_table["evidence"].to_pylist()).reshape(
        -1, len(THRESHOLDS), _NUM_FEATURES
    ), values(feature_table, "toxic")


def _calibrate(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, tuple[float, ...]]:
    """Fit a logistic regression to Platt's smoothed targets by Newton's method and return its loss and weights."""
    targets = smooth_labels(labels)
    ridge = 0.02 * np.eye(features.shape[1])
    weights = np.zeros(features.shape[1])
    for _ in range(30):
        probabilities = sigmoid(features @ weights)
        hessian = (features.T * probabilities * (1 - probabilities)) @ features + ridge
        weights -= np.linalg.solve(
            hessian, features.T @ (probabilities - targets) + ridge @ weights
        )
    logits = features @ weights
    return float((np.logaddexp(0, logits) - targets * logits).sum()), tuple(
        weights.round(9).tolist()
    )
