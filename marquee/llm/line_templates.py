"""Remove boilerplate lines that recur with varying details, using a log-template tree.

The tree has a fixed depth, as in He et al., "Drain: An Online Log Parsing Approach with Fixed Depth Tree" (ICWS 2017):
tokens containing a digit are wildcards, and each line is routed to a leaf by its token count and leading tokens. A
token's support is the number of distinct lines in the leaf that have it at the same position. A line's template keeps
its highest-support tokens as constants: enough to meet the similarity threshold and to outnumber the leading tokens,
including ties. The remaining tokens are variable fields. Unlike incremental merging, this yields the same templates
regardless of row order or partitioning. Each group of near-duplicate documents counts once, so a widely copied article
is not mistaken for boilerplate.

Leaves are independent, so a single shuffle of token hashes is enough to process them. If a line already recurs within
one batch of documents, only enough occurrences to meet the threshold are shuffled to its leaf. Leaves that are still
too large for one task are processed with aggregations and joins that apply the same rule.

Templates match more loosely than shingles, so heavily edited versions of an article can match line by line without
being near duplicates. A second pass over just the recurring lines therefore recounts them, excluding documents that
consist mostly of recurring paragraphs: a line is only boilerplate if it recurs alongside other content.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.arrays import let, coalesce_to_empty
from marquee.llm.batches import (
    build_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    iter_chunks,
    concat_ranges,
    find_run_boundaries,
    values,
    iter_group_chunks,
)
from marquee.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    materialise_compact,
    key_columns,
    prepare_lookup_table,
    text_bytes,
    unique_column_name,
)
from marquee.llm.facts import DocumentAttributes
from marquee.llm.minhash import MinHash, find_keyed_duplicate_groups
from marquee.llm.words import NON_SPACE, mix64, split_words
from marquee.operators.joins import skew_safe_join
from marquee.operators.staging import keep, spread

MAX_TOKENS_PER_LEAF = 500_000
_EPSILON = 1e-9
# One line occurrence: ``body`` is its token count if it is a paragraph, else 0; ``whole`` is the document's token count.
_OCCURRENCE_COLUMNS = [*DOC_KEY, "family", "number", "line", "body", "whole"]
_OCCURRENCE_SCHEMA = (
    f"{DOC_KEY_SCHEMA}, family long, number int, line long, body int, whole int"
)


@dataclass(frozen=True)
class TemplateTree:
    """Parameters for detecting recurring line templates.

    Lines with the same template share their ``leading_tokens`` and at least a ``similarity`` fraction of all tokens.
    A template is recurring if it appears in at least ``min_documents`` documents that are not near duplicates of each
    other under the ``copies`` scheme. Reprints are excluded from this count. A reprint is a document with more than
    half of its tokens, and more than ``article_tokens``, in paragraphs that would otherwise be recurring; a paragraph
    is a line with at least ``paragraph_tokens`` tokens.
    """

    leading_tokens: int = 2
    similarity: float = 0.6
    min_documents: int = 5
    copies: MinHash = MinHash()
    paragraph_tokens: int = 20
    article_tokens: int = 50

    def __post_init__(self) -> None:
        if (
            self.leading_tokens < 1
            or not 0 < self.similarity <= 1
            or self.min_documents < 2
        ):
            raise ValueError(
                "Expected leading_tokens >= 1, 0 < similarity <= 1 and min_documents >= 2."
            )


def drop_template_lines(
    docs: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Remove lines matching recurring templates from ``text`` and list their line numbers in ``dropped_lines``.

    Lines are split on line feeds and numbered from 0; tokens are split on ASCII whitespace. Blank lines are kept, and
    a line in which every token contains a digit is matched on its literal tokens. Null and empty texts pass through
    unchanged, and long texts and lines are not truncated. Duplicate rows and near duplicates count once, and ids may
    be null. An existing ``dropped_lines`` column is overwritten, other columns are preserved, and empty input returns
    no rows.
    """
    lines = _parse_lines(_with_duplicate_group(docs, tree.copies), tree)
    leaf_sizes = lines.groupBy("leaf").agg(F.sum(F.size("tokens")).alias("tokens"))
    large_leaves = prepare_lookup_table(
        leaf_sizes.where(F.col("tokens") > MAX_TOKENS_PER_LEAF).select("leaf")
    )
    recurring = _find_recurring_in_small_leaves(
        lines.join(large_leaves, "leaf", "left_anti"), tree
    )
    if not large_leaves.isEmpty():
        recurring = recurring.union(
            _find_recurring_in_large_leaves(
                keep(lines.join(large_leaves, "leaf", "left_semi")), tree
            )
        )

    edit_col = unique_column_name(docs, "edit")
    boilerplate = _filter_recurring_excluding_reprints(
        materialise_compact(recurring)[0], tree
    )
    edits = DocumentAttributes.store(
        boilerplate.groupBy(DOC_KEY).agg(F.collect_set("number").alias("lines")),
        4 * F.size("lines"),
    )
    dropped_lines = F.sort_array(coalesce_to_empty(F.col(f"{edit_col}.lines")))

    def rebuild_text(all_lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(all_lines) - 1), dropped_lines
        )
        return F.array_join(
            F.transform(retained_indices, lambda index: all_lines[index]), "\n"
        )

    cleaned_text = F.when(
        F.size(dropped_lines) > 0, let(F.split("text", "\n"), rebuild_text)
    ).otherwise(F.col("text"))
    return (
        edits.attach(docs, edit_col)
        .withColumns({"text": cleaned_text, "dropped_lines": dropped_lines})
        .drop(edit_col)
    )


def _with_duplicate_group(docs: DataFrame, scheme: MinHash) -> DataFrame:
    """Return the keyed documents with a ``family`` column holding the minimum id in their near-duplicate group."""
    duplicates = DocumentAttributes.store(
        find_keyed_duplicate_groups(docs, scheme)
        .where("NOT kept")
        .select(*DOC_KEY, "component_id")
        .distinct()
    )
    labelled_docs = duplicates.attach(spread(docs).select("doc_id", "text"), "class")
    doc, version = key_columns()
    group_id = F.coalesce("class.component_id", F.col("doc_id").cast("long"), version)
    return labelled_docs.select(doc, version, group_id, text_bytes()).toDF(
        *DOC_KEY, "family", "bytes"
    )


def _filter_recurring_excluding_reprints(
    occurrences: DataFrame, tree: TemplateTree
) -> DataFrame:
    """Keep the occurrences whose template still recurs once reprints are excluded from the count.

    At least one occurrence of each line must have a non-null ``template``.
    """
    paragraphs_by_doc = (
        occurrences.where("body > 0")
        .select(*DOC_KEY, "number", "body", "whole")
        .distinct()
        .groupBy(*DOC_KEY, "whole")
    )
    paragraph_totals = paragraphs_by_doc.agg(F.sum("body").alias("body"))
    reprints = prepare_lookup_table(
        paragraph_totals.where(
            f"2 * body > whole AND body > {tree.article_tokens}"
        ).select(DOC_KEY)
    )
    if reprints.isEmpty():
        return occurrences
    templates = prepare_lookup_table(
        occurrences.select("line", "template").dropna().distinct()
    )
    non_reprint_lines = occurrences.join(reprints, DOC_KEY, "left_anti").select(
        "line", "family"
    )
    by_template = (
        skew_safe_join(non_reprint_lines, templates, ["line"])
        .select("template", "family")
        .distinct()
        .groupBy("template")
    )
    confirmed = templates.join(
        by_template.count().where(F.col("count") >= tree.min_documents),
        "template",
        "left_semi",
    )
    return skew_safe_join(occurrences, confirmed.select("line"), ["line"])


def _hash_tokens_with_position(tokens: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Hash each token together with its position in the line."""
    return mix64(tokens.astype(np.int64) << 32 | concat_ranges(0, counts)).view(
        np.int64
    )


def _rank_duplicate_groups(kind: np.ndarray, keys: pa.RecordBatch) -> np.ndarray:
    """Return the zero-based dense rank of each line's ``family`` among lines with the same ``kind``."""
    sort_keys = [values(keys, "family"), kind]
    order = np.lexsort(sort_keys)
    ranks = np.empty(len(kind), np.int64)
    run_ids = lengths_to_parent_indices(
        np.diff(find_run_boundaries(*(column[order] for column in sort_keys)))
    )
    kind_bounds = find_run_boundaries(kind[order])
    ranks[order] = run_ids - np.repeat(run_ids[kind_bounds[:-1]], np.diff(kind_bounds))
    return ranks


def _parse_lines(corpus: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return one row per non-blank line, with the occurrence columns, its ``leaf`` and its hashed ``tokens``.

    An empty ``tokens`` array marks a line already known to recur; its ``leaf`` is only a salt to spread it over tasks.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "bytes"):
            doc_lines = pc.split_pattern(chunk["bytes"], b"\n")
            words = split_words(doc_lines.flatten(), NON_SPACE)
            lines_per_doc = pc.list_value_length(doc_lines).to_numpy()
            non_blank = words.counts > 0
            counts = words.counts[non_blank]
            line_starts = words.first[:-1][non_blank]
            is_wildcard = np.zeros(len(words.start), bool)
            is_wildcard[
                np.searchsorted(
                    words.start, np.flatnonzero(words.data - ord("0") < 10), "right"
                )
                - 1
            ] = True
            is_wildcard &= ~np.repeat(
                np.logical_and.reduceat(is_wildcard, line_starts), counts
            )
            tokens = np.where(is_wildcard, 0, words.hashes()).astype(np.int32)
            positional_hashes = _hash_tokens_with_position(tokens, counts)
            prefix_hashes = np.add.reduceat(
                positional_hashes * (concat_ranges(0, counts) < tree.leading_tokens),
                line_starts,
            )
            keys = chunk.drop_columns("bytes").take(
                lengths_to_parent_indices(lines_per_doc)[non_blank]
            )
            line_hashes = np.add.reduceat(positional_hashes, line_starts)
            needs_tokens = (
                _rank_duplicate_groups(line_hashes, keys) < tree.min_documents
            )
            leaf_ids = np.where(
                needs_tokens,
                prefix_hashes + counts,
                values(keys, "version") + np.arange(len(line_hashes)),
            )
            doc_token_counts = np.repeat(
                np.diff(words.first[lengths_to_offsets(lines_per_doc)]), lines_per_doc
            )[non_blank].astype(np.int32)
            yield pa.record_batch(
                dict(zip(keys.column_names, keys.columns))
                | {
                    "number": concat_ranges(0, lines_per_doc)[non_blank].astype(
                        np.int32
                    ),
                    "line": line_hashes,
                }
                | {
                    "body": (counts * (counts >= tree.paragraph_tokens)).astype(
                        np.int32
                    ),
                    "whole": doc_token_counts,
                }
                | {
                    "leaf": leaf_ids,
                    "tokens": build_list_array(
                        tokens[np.repeat(needs_tokens, counts)], counts * needs_tokens
                    ),
                }
            )

    return corpus.mapInArrow(
        parse_batches, f"{_OCCURRENCE_SCHEMA}, leaf long, tokens array<int>"
    )


def _compute_template_hashes(lines: pa.RecordBatch, tree: TemplateTree) -> np.ndarray:
    """Return the template hash of each line. ``lines`` must be deduplicated and contain only complete leaves."""
    counts = pc.list_value_length(lines["tokens"]).to_numpy()
    line_indices = lengths_to_parent_indices(counts)
    offsets = lengths_to_offsets(counts)
    field_hashes = mix64(
        _hash_tokens_with_position(lines["tokens"].flatten().to_numpy(), counts)
        + values(lines, "leaf")[line_indices]
    )
    _, field_indices, frequencies = np.unique(
        field_hashes, return_inverse=True, return_counts=True
    )
    support = frequencies[field_indices]
    num_constants = np.ceil(counts * tree.similarity - _EPSILON).astype(np.int64)
    num_constants = np.minimum(
        np.maximum(num_constants, tree.leading_tokens + 1), counts
    )
    min_support = (
        np.sort(line_indices << 32 | support)[offsets[1:] - num_constants] & 0xFFFFFFFF
    )
    return np.add.reduceat(
        field_hashes * (support >= min_support[line_indices]), offsets[:-1]
    )


def _find_recurring_in_small_leaves(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    def find_recurring(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_group_chunks(batches, ["leaf"], "tokens", 1 << 17):
            known_recurring = pc.list_value_length(chunk["tokens"]).to_numpy() == 0
            yield chunk.select(_OCCURRENCE_COLUMNS).append_column(
                "template", pa.nulls(len(chunk), pa.int64())
            ).filter(known_recurring)
            leaf_sizes = np.diff(find_run_boundaries(values(chunk, "leaf")))
            chunk = chunk.filter(
                np.repeat(leaf_sizes >= tree.min_documents, leaf_sizes)
                & ~known_recurring
            )
            _, first_indices, line_indices = np.unique(
                values(chunk, "line"), return_index=True, return_inverse=True
            )
            templates = _compute_template_hashes(chunk.take(first_indices), tree).view(
                np.int64
            )[line_indices]
            recurring = templates[
                _rank_duplicate_groups(templates, chunk) == tree.min_documents - 1
            ]
            yield chunk.select(_OCCURRENCE_COLUMNS).append_column(
                "template", pa.array(templates)
            ).filter(np.isin(templates, recurring))

    return (
        lines.repartition("leaf")
        .sortWithinPartitions("leaf")
        .mapInArrow(find_recurring, f"{_OCCURRENCE_SCHEMA}, template long")
    )


def _find_recurring_in_large_leaves(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    distinct_lines = lines.select("leaf", "line", "tokens").distinct()
    fields = distinct_lines.select(
        "leaf", "line", F.posexplode("tokens").alias("place", "token")
    )
    field_key = ["leaf", "place", "token"]
    fields_with_support = skew_safe_join(
        fields, fields.groupBy(field_key).agg(F.count("*").alias("support")), field_key
    )
    by_line = fields_with_support.groupBy("leaf", "line").agg(
        F.collect_list(F.struct("support", "place", "token")).alias("all")
    )
    min_shared_tokens = F.ceil(F.size("all") * tree.similarity - _EPSILON).cast("int")
    num_constants = F.least(
        F.greatest(min_shared_tokens, F.lit(tree.leading_tokens + 1)), F.size("all")
    )
    min_support = F.element_at(F.sort_array(F.col("all.support")), -num_constants)
    constants = let(
        min_support,
        lambda threshold: F.sort_array(
            F.filter("all", lambda field: field["support"] >= threshold)
        ),
    )
    templates = by_line.select(
        "leaf", "line", F.xxhash64("leaf", constants).alias("template")
    )
    occurrences = keep(
        skew_safe_join(lines.drop("tokens"), templates, ["leaf", "line"])
    )
    doc_frequencies = occurrences.groupBy("leaf", "template").agg(
        F.count_distinct("family").alias("documents")
    )
    recurring = doc_frequencies.where(F.col("documents") >= tree.min_documents)
    return skew_safe_join(occurrences, recurring, ["leaf", "template"]).select(
        *_OCCURRENCE_COLUMNS, "template"
    )
