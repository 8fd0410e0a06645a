"""Score documents with a neural language model trained on the full corpus.

Tokens are the lower-cased words of a text plus an end-of-text token, identified by 64-bit hashes. Every token is
counted. The most frequent tokens get their own symbol in a log-bilinear model; every other token maps to the symbol
for its shape class and receives a share of that symbol's probability proportional to its smoothed count. Probabilities
therefore sum to 1 over all counted tokens plus one unknown token per shape, regardless of vocabulary size.

Training uses iterative parameter mixing (McDonald et al., NAACL 2010): documents are hash-partitioned once into stages
and groups with a fixed token budget. Each group in a stage trains a model replica, and the replicas are averaged.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from marquee.functions.numbers import hash_bucket
from marquee.llm.batches import (
    build_binary_array,
    flatten_binary_array,
    build_list_array,
    lengths_to_offsets,
    iter_chunks,
    concat_ranges,
    values,
)
from marquee.llm.bilinear import LogBilinear
from marquee.llm.documents import DOC_KEY, DOC_KEY_SCHEMA, select_keyed_text
from marquee.llm.words import LOWER_NON_SPACE, mix64, split_words
from marquee.operators.staging import keep, spread
from marquee.operators.tiles import group_by_tile
from marquee.session import new_workspace

SMOOTHING = 0.1
# Counts for up to this many frequent tokens are broadcast; the rest are looked up with a join.
BROADCAST_TOKENS = 1 << 18
TOKENS_PER_GROUP = 1_000_000
_REPLICAS_PER_REDUCE = 4
# The low eight bits of a token encode its shape: the class of its last byte and a hash of its prefix.
_NUM_TOKEN_SHAPES = 256
_LAST_BYTE_CLASSES = np.array(
    [
        2 if byte in b".!?" else 1 if byte in b"0123456789" else 3 * (byte < 97)
        for byte in range(256)
    ]
)
_END_TOKEN, _END_SYMBOL = 0, _NUM_TOKEN_SHAPES


@dataclass(frozen=True)
class Vocabulary:
    """The end-of-text token and the most frequent ``tokens`` with their ``counts``, plus corpus-wide totals."""

    tokens: np.ndarray
    counts: np.ndarray
    total: int
    distinct: int
    symbol_masses: np.ndarray

    @property
    def smoothed_total(self) -> float:
        """The sum of the smoothed counts of all tokens, including one unknown token."""
        return self.total + SMOOTHING * (self.distinct + 1)

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.tokens)

    def symbols(
        self, tokens: np.ndarray, network: LogBilinear
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's rank (-1 if out of vocabulary) and its context and output symbols."""
        rank = self._index.get_indexer(tokens)
        shape = tokens & _NUM_TOKEN_SHAPES - 1
        symbol_ids = np.where(rank < 0, shape, rank + _NUM_TOKEN_SHAPES)
        return rank, np.stack(
            [
                np.where(symbol_ids < limit, symbol_ids, shape)
                for limit in (network.contexts, network.symbols)
            ],
            1,
        )

    def encode(
        self, tokens: np.ndarray, lengths: np.ndarray, network: LogBilinear
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's rank (-1 if out of vocabulary) and its trigram example for the network."""
        rank, symbols = self.symbols(tokens, network)
        return rank, _build_trigram_examples(symbols, lengths)


@dataclass(frozen=True)
class LanguageModel:
    """A trained network together with the full table of token ``counts``."""

    counts: DataFrame
    vocabulary: Vocabulary
    network: LogBilinear
    parameters: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        network: LogBilinear = LogBilinear(),
        epochs: int = 1,
        stages: int = 3,
        seed: int = 0,
    ) -> LanguageModel:
        """Count tokens and train on every row, averaging the model replicas ``stages`` times per epoch.

        Null text is treated as empty, duplicate rows are all counted, and empty input yields a model with no known
        tokens. Token counts are independent of partitioning, as are the network weights up to rounding error.
        """
        if not _END_SYMBOL < network.contexts <= network.symbols:
            raise ValueError(f"Expected {_END_SYMBOL} < contexts <= symbols.")
        counts = keep(_count_tokens(select_keyed_text(spread(docs))))
        vocabulary = _build_vocabulary(counts, network)
        state = network.initial_state(np.random.default_rng(seed))
        num_groups = vocabulary.total // (stages * TOKENS_PER_GROUP) + 1
        bucket_columns = {
            "stage": hash_bucket(stages, *DOC_KEY),
            "tile": hash_bucket(num_groups, *DOC_KEY, F.lit(seed)),
        }
        encoded_docs = _encode_symbols(
            select_keyed_text(spread(docs)), vocabulary, network
        ).withColumns(bucket_columns)
        encoded_docs.write.partitionBy("stage").parquet(
            training_path := new_workspace(docs.sparkSession, "training")
        )
        training_data = docs.sparkSession.read.schema(encoded_docs.schema).parquet(
            training_path
        )
        for stage in range(epochs * stages):
            stage_groups = group_by_tile(
                training_data.where(F.col("stage") == stage % stages), num_groups
            )
            state = _train_round(
                stage_groups, vocabulary.symbol_masses, network, state, [seed, stage]
            )
        return cls(counts, vocabulary, network, state[0])

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

        ``score`` is the log10 probability of the full text; ``base_score`` uses only the smoothed unigram counts.
        Null and empty texts contain just the end-of-text token, and long texts are not truncated. Rows are scored
        independently of their ids, so identical texts get identical scores. Other columns are ignored, and empty
        input returns no rows.
        """
        scored = keep(
            self._by_network(docs).withColumn("row", F.monotonically_increasing_id())
        )
        rare_counts = scored.select("row", F.explode("rare").alias("token")).join(
            self.counts.hint("merge"), "token"
        )
        # Sum as decimals so that the result does not depend on aggregation order.
        gain = F.sum(
            F.log10(F.col("count") / SMOOTHING + 1).cast("decimal(18, 14)")
        ).cast("double")
        corrections = rare_counts.groupBy("row").agg(
            F.count("*").alias("found"), gain.alias("gain")
        )
        return scored.join(corrections, "row", "left").selectExpr(
            "doc_id",
            "n_tokens",
            "n_known + coalesce(found, 0) AS n_known",
            "base + coalesce(gain, 0) AS base_score",
            "base + coalesce(gain, 0) + lift AS score",
        )

    def _by_network(self, docs: DataFrame) -> DataFrame:
        """Compute preliminary scores, treating ``rare`` tokens (whose counts are not broadcast) as unknown."""
        network = self.network
        noise = self.vocabulary.symbol_masses / self.vocabulary.smoothed_total
        model = (
            astuple(self.vocabulary),
            self.parameters,
            network.log_normalisers(self.parameters, noise),
        )
        broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            vocabulary_fields, parameters, log_normalisers = broadcast_model.value
            vocabulary = Vocabulary(*vocabulary_fields)
            counts = np.append(vocabulary.counts, 0)
            unigram_log_probs = np.log10(
                (counts + SMOOTHING) / vocabulary.smoothed_total
            )
            for chunk in iter_chunks(batches, "bytes"):
                tokens, lengths = _tokenize(chunk["bytes"])
                (rank, examples), starts = (
                    vocabulary.encode(tokens, lengths, network),
                    lengths_to_offsets(lengths)[:-1],
                )
                log_lifts = network.log_lifts(
                    parameters, log_normalisers, examples
                ).astype(np.float64)
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "n_tokens": lengths,
                        "n_known": np.add.reduceat(counts[rank] > 0, starts),
                        "base": np.add.reduceat(unigram_log_probs[rank], starts),
                        "lift": np.add.reduceat(log_lifts, starts) / math.log(10),
                        "rare": build_list_array(
                            tokens[rank < 0], np.add.reduceat(rank < 0, starts)
                        ),
                    }
                )

        schema = "doc_id long, n_tokens long, n_known long, base double, lift double, rare array<long>"
        return (
            select_keyed_text(spread(docs))
            .select("doc_id", "bytes")
            .mapInArrow(score_batches, schema)
        )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated tokens of all texts and the token count of each text."""
    words = split_words(texts, LOWER_NON_SPACE)
    prefix_hash = mix64(
        words.data[words.start].astype(np.uint64) << 8 | words.data[words.start + 1]
    )
    shape = _LAST_BYTE_CLASSES[words.data[words.end - 1]] << 6 | (
        prefix_hash & 63
    ).astype(np.int64)
    tokens = words.hashes().view(np.int64) & -_NUM_TOKEN_SHAPES | shape
    return np.insert(tokens, words.first[1:], _END_TOKEN), words.counts + 1


def _build_trigram_examples(symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Pair each token's output symbol with the two preceding context symbols, left-padding with the end symbol."""
    positions = concat_ranges(0, lengths)
    contexts = [
        np.where(positions < lag, _END_SYMBOL, np.roll(symbols[:, 0], lag))
        for lag in (2, 1)
    ]
    return np.stack([*contexts, symbols[:, 1]], axis=1).astype(np.int64, copy=False)


def _count_tokens(corpus: DataFrame) -> DataFrame:
    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "bytes", 8 << 20):
            tokens = np.concatenate(
                [
                    _tokenize(subchunk["bytes"])[0]
                    for subchunk in iter_chunks([chunk], "bytes")
                ]
            )
            yield pa.record_batch(
                list(np.unique(tokens, return_counts=True)), ["token", "count"]
            )

    partial_counts = corpus.select("bytes").mapInArrow(
        count_batches, "token long, count long"
    )
    return partial_counts.groupBy("token").agg(F.sum("count").alias("count"))


def _build_vocabulary(counts: DataFrame, network: LogBilinear) -> Vocabulary:
    is_end = F.col("token") == _END_TOKEN
    symbol = F.when(is_end, _END_SYMBOL).otherwise(
        F.pmod("token", F.lit(_NUM_TOKEN_SHAPES))
    )
    occurrences, distinct_counts = np.zeros((2, network.symbols), np.int64)
    for symbol_id, total, num_distinct in (
        counts.groupBy(symbol).agg(F.sum("count"), F.count("*")).collect()
    ):
        occurrences[symbol_id], distinct_counts[symbol_id] = total, num_distinct
    top_tokens = _collect_top_tokens(counts.where(~is_end))
    tokens = values(top_tokens, "token")
    frequencies = values(top_tokens, "count")

    masses = occurrences + SMOOTHING * distinct_counts
    masses[:_NUM_TOKEN_SHAPES] += SMOOTHING
    masses[_END_SYMBOL] = occurrences[_END_SYMBOL] + SMOOTHING
    top_masses = frequencies[: network.symbols - _END_SYMBOL - 1] + SMOOTHING
    np.subtract.at(
        masses, tokens[: len(top_masses)] & _NUM_TOKEN_SHAPES - 1, top_masses
    )
    masses[_END_SYMBOL + 1 :][: len(top_masses)] = top_masses
    tokens_and_counts = np.append(_END_TOKEN, tokens), np.append(
        occurrences[_END_SYMBOL], frequencies
    )
    return Vocabulary(
        *tokens_and_counts, int(occurrences.sum()), int(distinct_counts.sum()), masses
    )


def _collect_top_tokens(counts: DataFrame) -> pa.Table:
    """Return the top tokens by count, excluding ties at the cutoff. No other tokens are collected to the driver."""
    histogram = counts.groupBy("count").agg(F.count("*").alias("tokens"))
    top_counts = (
        histogram.orderBy(F.desc("count")).limit(BROADCAST_TOKENS + 1).toArrow()
    )
    excluded_counts = values(top_counts, "count")[
        np.cumsum(values(top_counts, "tokens")) > BROADCAST_TOKENS
    ]
    top_tokens = counts.where(
        F.col("count") > int(excluded_counts.max(initial=0))
    ).toArrow()
    return top_tokens.sort_by([("count", "descending"), ("token", "ascending")])


def _encode_symbols(
    corpus: DataFrame, vocabulary: Vocabulary, network: LogBilinear
) -> DataFrame:
    """Return each document's key and its tokens' context and output ``symbols``, packed into a binary column."""
    broadcast_vocabulary = corpus.sparkSession.sparkContext.broadcast(
        astuple(vocabulary)
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_vocabulary = Vocabulary(*broadcast_vocabulary.value)
        for chunk in iter_chunks(batches, "bytes"):
            tokens, lengths = _tokenize(chunk["bytes"])
            symbols = (
                local_vocabulary.symbols(tokens, network)[1]
                .astype(np.min_scalar_type(network.symbols))
                .ravel()
            )
            yield chunk.select(DOC_KEY).append_column(
                "symbols", build_binary_array(symbols, lengths_to_offsets(2 * lengths))
            )

    return corpus.mapInArrow(encode_batches, f"{DOC_KEY_SCHEMA}, symbols binary")


def _train_round(
    groups: GroupedData,
    noise: np.ndarray,
    network: LogBilinear,
    state: np.ndarray,
    seed: list[int],
) -> np.ndarray:
    def train_replica(group: pa.Table) -> pa.Table:
        local_state = state.copy()
        num_tokens = 0
        rng = np.random.default_rng([*seed, group["tile"][0].as_py()])
        sorted_group = group.take(
            np.argsort(
                mix64(values(group, "doc")) ^ mix64(values(group, "version")),
                kind="stable",
            )
        )
        for chunk in iter_chunks(sorted_group.combine_chunks().to_batches(), "symbols"):
            data, offsets = flatten_binary_array(chunk["symbols"])
            symbols = data.view(np.min_scalar_type(network.symbols)).reshape(-1, 2)
            network.train(
                local_state,
                _build_trigram_examples(
                    symbols, np.diff(offsets) // (2 * symbols.itemsize)
                ),
                noise,
                rng,
            )
            num_tokens += len(symbols)
        return pa.table(
            {
                "weighted": [
                    (
                        num_tokens * np.append(local_state, 1).astype(np.float64)
                    ).tobytes()
                ]
            }
        )

    replicas = groups.applyInArrow(train_replica, "weighted binary").rdd
    depth = math.ceil(math.log(replicas.getNumPartitions() + 2, _REPLICAS_PER_REDUCE))
    weighted_sum = replicas.treeAggregate(
        np.zeros(1), lambda acc, row: acc + np.frombuffer(row[0]), operator.add, depth
    )
    return (
        (weighted_sum[:-1] / weighted_sum[-1]).astype(np.float32).reshape(state.shape)
        if weighted_sum[-1]
        else state
    )
