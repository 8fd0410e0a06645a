"""Detect benchmark passages in a corpus with a prefix-filtered set similarity join (Xiao et al., WWW 2008).

Each benchmark window is represented as a set of positional word shingles. A document span that contains a given
fraction of them must contain one of the window's few rarest shingles (its prefix); an exact match needs only the rarest.

1. The first scan counts the corpus frequency of each benchmark shingle.
2. The second scan extracts the context around every prefix shingle. A size-bounded Bloom filter drops nearly all other
   shingles within the task, so the corpus is never shuffled, regardless of the benchmark size.
3. These probes are joined to the prefixes, filtered by length and position, and verified word by word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.arrays import let, coalesce_to_empty
from marquee.llm.batches import (
    build_list_array,
    lengths_to_parent_indices,
    iter_chunks,
    concat_ranges,
)
from marquee.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    select_keyed_text,
    prepare_lookup_table,
    text_bytes,
)
from marquee.llm.facts import DocumentAttributes
from marquee.llm.words import (
    LOWER_ALPHANUMERIC,
    TokenizedTexts,
    compute_ngram_hashes,
    split_words,
)
from marquee.operators.joins import skew_safe_join
from marquee.operators.staging import keep, materialise_with_metrics, spread

MAX_FILTER_BITS = 1 << 28
_FILTER_BITS_PER_SHINGLE = 128


@dataclass(frozen=True)
class ContaminationRule:
    """Matching parameters and thresholds for contamination detection.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A window is
    ``window_words`` consecutive words of a benchmark item, or the whole item if it is shorter. It matches any document
    span of equal length that has at least the fraction ``containment`` of its shingles at the same positions; 1 requires
    an exact match. A document is contaminated if it has a match and matches cover at least ``percent`` of its words.
    """

    window_words: int = 13
    containment: float = 1.0
    percent: float = 5
    shingle_words: int = 3

    def __post_init__(self) -> None:
        if (
            not 1 <= self.shingle_words <= self.window_words
            or not 0 < self.containment <= 1
        ):
            raise ValueError(
                "Expected 1 <= shingle_words <= window_words and 0 < containment <= 1."
            )


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``spans``, matched ``item_ids`` and ``contaminated`` for each row.

    ``benchmark`` must have ``item_id`` and ``text``. Spans are maximal runs of matched words, zero-based and
    end-exclusive. In both inputs, null and empty texts have no words, and long texts are not truncated. Duplicate items
    count once; an item with a null id produces hits but is omitted from ``item_ids``. Documents may have null or
    duplicate ids, and each row gets its own result. Other columns are ignored. An empty benchmark produces no hits, and
    an empty corpus produces no rows.
    """
    windows, word_counts, occurrences = _search(docs, benchmark, rule)
    occurrences = keep(occurrences)
    report = _flag_contaminated(
        word_counts,
        _merge_hit_spans(occurrences).join(
            _collect_item_ids(occurrences, windows), DOC_KEY
        ),
        rule,
    )
    item_ids = coalesce_to_empty(F.col("item_ids")).alias("item_ids")
    return report.select(
        "doc_id", "n_words", "n_hit", "spans", item_ids, "contaminated"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return the documents not flagged by ``detect_contamination``, preserving all columns."""
    _, word_counts, occurrences = _search(docs, benchmark, rule)
    contaminated_keys = (
        _flag_contaminated(word_counts, _merge_hit_spans(occurrences), rule)
        .where("contaminated")
        .select(DOC_KEY)
        .distinct()
    )
    return DocumentAttributes.store(contaminated_keys).unlisted(docs)


def _search(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the benchmark windows, the word count of each document, and the occurrences of each distinct window."""
    corpus = select_keyed_text(spread(docs))
    windows, metrics = materialise_with_metrics(
        _build_benchmark_windows(benchmark, rule),
        count=F.count("*"),
        widths=F.collect_set(_shingle_width(rule)),
    )
    widths = sorted(metrics["widths"])
    prefixes = _select_prefix_shingles(corpus, windows, metrics["count"], widths, rule)
    probes = keep(
        _probes(corpus, _build_bloom_filter(prefixes, metrics["count"]), widths, rule)
    )
    word_counts = probes.where("shingle IS NULL").select("doc_id", *DOC_KEY, "n_words")
    return windows, word_counts, _find_occurrences(probes, prefixes, rule)


def _merge_hit_spans(occurrences: DataFrame) -> DataFrame:
    hit_span = F.struct("start", (F.col("start") + F.size("words")).alias("end"))
    hits = occurrences.groupBy(DOC_KEY).agg(F.collect_set(hit_span).alias("stretches"))
    hit_positions = F.flatten(
        F.transform(
            "stretches", lambda span: F.sequence(span["start"], span["end"] - 1)
        )
    )
    return hits.select(
        *DOC_KEY,
        let(F.sort_array(F.array_distinct(hit_positions)), _runs).alias("spans"),
    )


def _collect_item_ids(occurrences: DataFrame, windows: DataFrame) -> DataFrame:
    """Collect the matched item ids for each document.

    Windows with the same item ids form an equivalence class, so each id list is joined to a document only once.
    """
    ids_by_window = windows.groupBy("words").agg(
        F.sort_array(F.collect_set("item_id")).alias("ids")
    )
    classes = keep(ids_by_window.withColumn("class", F.xxhash64("ids")))
    doc_classes = (
        skew_safe_join(occurrences, classes.select("words", "class"), ["words"])
        .select(*DOC_KEY, "class")
        .distinct()
    )
    ids_by_doc = skew_safe_join(
        doc_classes, classes.select("class", "ids").distinct(), ["class"]
    ).groupBy(DOC_KEY)
    return ids_by_doc.agg(
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("ids")))).alias(
            "item_ids"
        )
    )


def _flag_contaminated(
    word_counts: DataFrame, hits: DataFrame, rule: ContaminationRule
) -> DataFrame:
    spans = coalesce_to_empty(F.col("spans"))
    n_hit = F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    contaminated = (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= rule.percent * F.col("n_words")
    )
    report = skew_safe_join(word_counts, hits, DOC_KEY, "left").withColumns(
        {"n_hit": n_hit, "spans": spans}
    )
    return report.withColumn("contaminated", contaminated)


def _runs(places: Column) -> Column:
    next_positions = F.transform(places, lambda position: position + 1)
    starts = F.array_except(places, next_positions)
    ends = F.array_except(next_positions, places)
    return F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )


def _shingle_width(rule: ContaminationRule) -> Column:
    return F.least(F.size("words"), F.lit(rule.shingle_words))


def _max_missing_shingles(rule: ContaminationRule) -> Column:
    """Return the maximum number of a window's shingles that may be missing from a match."""
    return F.floor(
        (F.size("words") - _shingle_width(rule) + 1) * (1 - rule.containment) + 1e-9
    )


def _estimate_words_bytes() -> Column:
    return F.aggregate(
        "words", F.lit(0).cast("long"), lambda acc, word: acc + F.length(word) + 16
    )


def _build_benchmark_windows(
    benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return ``item_id``, ``words`` and ``shingles`` for every sliding window of the benchmark."""

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "bytes", (1 << 20) // rule.window_words + 1):
            words = split_words(chunk["bytes"], LOWER_ALPHANUMERIC)
            hashes = words.hashes()
            window_lengths = np.minimum(words.counts, rule.window_words)
            for width in range(1, rule.shingle_words + 1):
                window_counts = (words.counts - window_lengths + 1) * (
                    np.minimum(window_lengths, rule.shingle_words) == width
                )
                item_indices = lengths_to_parent_indices(window_counts)
                starts = concat_ranges(words.first[:-1], window_counts)
                shingle_counts = window_lengths[item_indices] - width + 1
                shingle_hashes = compute_ngram_hashes(hashes, width)[
                    concat_ranges(starts, shingle_counts)
                ].view(np.int64)
                yield pa.record_batch(
                    {
                        "item_id": chunk["item_id"].take(item_indices),
                        "words": build_list_array(
                            words.take(
                                concat_ranges(starts, window_lengths[item_indices])
                            ),
                            window_lengths[item_indices],
                        ),
                        "shingles": build_list_array(shingle_hashes, shingle_counts),
                    }
                )

    items = benchmark.select("item_id", text_bytes().alias("bytes"))
    return items.mapInArrow(
        extract_windows,
        f"item_id {items.dtypes[0][1]}, words array<binary>, shingles array<long>",
    )


def _select_prefix_shingles(
    corpus: DataFrame,
    windows: DataFrame,
    count: int,
    widths: Sequence[int],
    rule: ContaminationRule,
) -> DataFrame:
    """Return ``words``, ``shingle`` and ``offset`` for each distinct window's least frequent shingles in the corpus."""
    window_shingles = windows.dropDuplicates(["words"]).select(
        "words", F.posexplode("shingles").alias("offset", "shingle")
    )
    bloom_filter = _build_bloom_filter(
        windows.select(F.explode("shingles").alias("shingle")), 2 * count
    )

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "bytes"):
            _, shingles = _filter_shingles(
                split_words(chunk["bytes"], LOWER_ALPHANUMERIC),
                bloom_filter.value,
                widths,
            )
            yield pa.record_batch(
                list(np.unique(shingles, return_counts=True)), ["shingle", "seen"]
            )

    partial_counts = corpus.select("bytes").mapInArrow(
        count_shingles, "shingle long, seen long"
    )
    with_counts = skew_safe_join(
        window_shingles,
        partial_counts.groupBy("shingle").agg(F.sum("seen").alias("seen")),
        ["shingle"],
        "left",
    )
    rarity_rank = F.row_number().over(
        Window.partitionBy("words").orderBy(
            F.asc_nulls_first("seen"), "shingle", "offset"
        )
    )
    prefixes = with_counts.withColumn("rarity", rarity_rank).where(
        F.col("rarity") <= _max_missing_shingles(rule) + 1
    )
    return prepare_lookup_table(
        prefixes.select("words", "shingle", "offset"), _estimate_words_bytes()
    )


def _build_bloom_filter(rows: DataFrame, expected_items: int) -> Broadcast:
    """Build and broadcast a Bloom filter that sets two bits per ``shingle``.

    Once the size cap is reached, additional shingles only increase the false positive rate.
    """
    num_bits = min(
        1 << ((expected_items + 1) * _FILTER_BITS_PER_SHINGLE).bit_length(),
        MAX_FILTER_BITS,
    )
    bit_positions = rows.selectExpr(
        f"explode(array(shingle & {num_bits - 1}, shiftright(shingle, 32) & {num_bits - 1})) AS place"
    )
    bitmasks = (
        bit_positions.groupBy(F.expr("place div 64"))
        .agg(F.expr("bit_or(shiftleft(1L, int(place % 64)))"))
        .toArrow()
    )
    bitset = np.zeros(num_bits // 64, "<i8")
    bitset[bitmasks[0].to_numpy()] = bitmasks[1].to_numpy()
    return rows.sparkSession.sparkContext.broadcast(bitset.view(np.uint8))


def _filter_shingles(
    words: TokenizedTexts, bitset: np.ndarray, widths: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word index and the hash of each shingle that passes the Bloom filter."""

    def is_bit_set(hash_values: np.ndarray) -> np.ndarray:
        return (
            bitset[(hash_values >> 3) & (len(bitset) - 1)]
            >> (hash_values.astype(np.uint8) & 7)
        ) & 1 == 1

    hashes = words.hashes()
    matches = [np.empty((2, 0), np.int64)]
    for width in widths:
        shingles = compute_ngram_hashes(hashes, width).view(np.int64)
        positions = np.flatnonzero(is_bit_set(shingles))
        positions = positions[
            is_bit_set(shingles[positions] >> 32)
            & (
                positions + width
                <= words.first[np.searchsorted(words.first, positions, "right")]
            )
        ]
        matches.append([positions, shingles[positions]])
    return tuple(np.concatenate(matches, axis=1))


def _probes(
    corpus: DataFrame,
    bloom_filter: Broadcast,
    widths: Sequence[int],
    rule: ContaminationRule,
) -> DataFrame:
    """Emit each shingle that passes the Bloom filter with its context, plus one null-shingle row per document."""

    def extract_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "bytes"):
            words = split_words(chunk["bytes"], LOWER_ALPHANUMERIC)
            word_counts = chunk.drop_columns("bytes").append_column(
                "n_words", pa.array(words.counts)
            )
            positions, shingles = _filter_shingles(words, bloom_filter.value, widths)
            doc_indices = np.searchsorted(words.first, positions, "right") - 1
            starts = np.maximum(
                positions - rule.window_words + 1, words.first[doc_indices]
            )
            lengths = (
                np.minimum(positions + rule.window_words, words.first[doc_indices + 1])
                - starts
            )
            context = build_list_array(
                words.take(concat_ranges(starts, lengths)), lengths
            )
            probe_columns = [
                pa.array(shingles),
                pa.array(positions - words.first[doc_indices]),
                context,
            ]
            names = [*word_counts.column_names, "shingle", "place", "context"]
            yield pa.record_batch(
                word_counts.take(doc_indices).columns + probe_columns, names
            )
            yield pa.record_batch(
                word_counts.columns
                + [pa.nulls(len(word_counts), column.type) for column in probe_columns],
                names,
            )

    schema = f"doc_id long, {DOC_KEY_SCHEMA}, n_words long, shingle long, place long, context array<binary>"
    return corpus.mapInArrow(extract_probes, schema)


def _find_occurrences(
    probes: DataFrame, prefixes: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return the document key, window ``words`` and ``start`` position of each verified match."""
    length = F.size("words")
    start = F.col("place") - F.col("offset")
    length_filter = F.col("n_words") >= length
    position_filter = start.between(0, F.col("n_words") - length)
    candidates = probes.join(prefixes, "shingle").where(length_filter & position_filter)
    context_offset = F.least(F.col("place"), F.lit(rule.window_words - 1)) - F.col(
        "offset"
    )
    candidate_words = F.slice(
        "context", (F.greatest(context_offset, F.lit(0)) + 1).cast("int"), length
    )
    is_match = candidate_words == F.col("words")
    if rule.containment < 1:
        width = _shingle_width(rule)
        positions = F.sequence(F.lit(1), length - width + 1)
        mismatches = F.filter(
            positions,
            lambda position: F.slice(candidate_words, position, width)
            != F.slice("words", position, width),
        )
        is_match = is_match | (F.size(mismatches) <= _max_missing_shingles(rule))
    return candidates.where(is_match).select(*DOC_KEY, "words", start.alias("start"))
