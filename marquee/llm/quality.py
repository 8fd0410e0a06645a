"""Classify document quality with a calibrated two-layer network over pooled random-indexing word vectors.

The word vectors are learned unsupervised from the whole corpus. The network is trained on a bounded sample of labelled
documents, and only their pooled vectors are collected to the driver. Scoring is a single scan with a fixed-size model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.batches import build_list_array, iter_chunks, values
from marquee.llm.documents import text_bytes
from marquee.llm.examples import sample_labelled_texts
from marquee.llm.network import MLPClassifier, TrainingConfig
from marquee.llm.random_indexing import RandomIndex
from marquee.operators.staging import spread

# Every Nth example of each class is held out from training to calibrate the temperature.
CALIBRATE_EVERY = 5
# Rounding removes floating-point noise that depends on a text's position in its batch.
_DECIMALS = 9


@dataclass(frozen=True)
class QualityModel:
    """A random ``index``, its learned word ``vectors``, and the ``network`` that classifies the mean-pooled vectors."""

    index: RandomIndex
    vectors: Broadcast
    network: MLPClassifier

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 30_000,
        index: RandomIndex = RandomIndex(),
        training_config: TrainingConfig = TrainingConfig(),
    ) -> QualityModel:
        """Learn word vectors from all texts, then train the network on the texts of up to ``max_examples`` labelled IDs.

        ``labels`` has ``doc_id`` and ``quality`` (1 for good, otherwise 0). Null IDs and labels are ignored. Identical
        texts are deduplicated into one example, which is positive if any of their labels is. With only one class, every
        text scores the smoothed class prior; with no labels, 0.5. The model is independent of row order and partitioning.
        """
        vectors = docs.sparkSession.sparkContext.broadcast(index.learn(spread(docs)))

        def extract_features(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in iter_chunks(batches, "bytes"):
                pooled = index.pooled(vectors.value, chunk["bytes"]).astype(np.float32)
                features = build_list_array(
                    pooled.ravel(), np.full(len(chunk), pooled.shape[1])
                )
                yield chunk.drop_columns("bytes").append_column("features", features)

        labelled_texts = sample_labelled_texts(
            spread(docs), labels, "quality", max_examples
        )
        feature_table = labelled_texts.mapInArrow(
            extract_features, "version long, label int, features array<float>"
        ).toArrow()
        examples = feature_table.sort_by(
            [("label", "descending"), ("version", "ascending")]
        )
        examples = examples.take(
            np.sort(np.unique(values(examples, "version"), return_index=True)[1])
        )
        flat_features = examples["features"].combine_chunks().flatten().to_numpy()
        targets = values(examples, "label")
        features = flat_features.astype(np.float64).reshape(
            len(targets), 2 * index.dimensions + 1
        )
        held_out = np.arange(1, len(targets) + 1) % CALIBRATE_EVERY == 0
        network = MLPClassifier.fit(
            features[~held_out], targets[~held_out], training_config
        ).calibrated(features[held_out], targets[held_out])
        return cls(index, vectors, network)

    def score(self, docs: DataFrame, accept_at: float = 0.5) -> DataFrame:
        """Return each row's ``doc_id``, quality ``score`` (0 to 1) and ``predicted`` (1 if ``score >= accept_at``).

        The score depends only on the text, which is never truncated, so duplicate rows score the same and IDs may be
        null. Null and empty texts have no words and score the same. Other columns are ignored, and empty input returns
        no rows.
        """
        predicted = (F.col("score") >= accept_at).cast("int").alias("predicted")
        return (
            spread(docs)
            .select("doc_id", self._score().alias("score"))
            .select("*", predicted)
        )

    def drop_junk(self, docs: DataFrame, accept_at: float = 0.5) -> DataFrame:
        """Return the documents that score at least ``accept_at``, preserving all columns."""
        return spread(docs).where(self._score() >= accept_at)

    def _score(self) -> Column:
        index = self.index
        vectors = self.vectors
        network = self.network

        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                chunks = iter_chunks([pa.record_batch({"bytes": texts})], "bytes")
                features = np.concatenate(
                    [index.pooled(vectors.value, chunk["bytes"]) for chunk in chunks]
                )
                yield pa.array(network.probabilities(features).round(_DECIMALS))

        # Mark the UDF nondeterministic so Spark neither inlines it at every use nor pushes it below a repartition.
        return F.arrow_udf(score_batches, "double").asNondeterministic()(text_bytes())
