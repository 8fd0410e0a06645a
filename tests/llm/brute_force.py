"""Brute-force reference implementations that compute the operators' expected results."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from fractions import Fraction
from itertools import combinations

import numpy as np


def tokenise_lowercase(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def find_component_min_ids(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the minimum id in each row's connected component. Edges are pairs of row indices."""
    components = [{row} for row in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for row in merged:
                components[row] = merged
    return [
        min((ids[row] for row in component if ids[row] is not None), default=None)
        for component in components
    ]


def build_shingles(text: str | None, width: int) -> set[tuple]:
    words = tokenise_lowercase(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def find_near_duplicates(
    rows: Sequence[tuple], width: int, threshold: str
) -> list[tuple]:
    ids = [row[0] for row in rows]
    shingle_sets = [build_shingles(row[1], width) for row in rows]
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(left & right))
        and overlap >= Fraction(threshold) * (len(left) + len(right) - overlap)
    ]
    return [
        (doc_id, len(shingles), min_id, doc_id == min_id)
        for doc_id, shingles, min_id in zip(
            ids, shingle_sets, find_component_min_ids(ids, edges)
        )
    ]


def near_duplicate_vectors(rows: Sequence[tuple], min_cosine: float) -> list[tuple]:
    unit_vectors = {
        i: np.array(vector) / math.hypot(*vector)
        for i, (_, vector) in enumerate(rows)
        if vector
        and all(x is not None and math.isfinite(x) for x in vector)
        and any(vector)
    }
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(unit_vectors.items(), 2)
        if len(a) == len(b) and a @ b >= min_cosine
    ]
    ids = [row[0] for row in rows]
    degree = Counter(row for edge in edges for row in edge)
    return [
        (ids[i], degree[i], min_id, ids[i] == min_id)
        for i, min_id in enumerate(find_component_min_ids(ids, edges))
    ]


def find_marked_spans(mask: Sequence[int]) -> list[dict[str, int]]:
    return [
        {"start": run.start(), "end": run.end()}
        for run in re.finditer(b"\x01+", bytes(mask))
    ]


def remove_repeated_spans(
    rows: Sequence[tuple], window_size: int, keep_first: bool
) -> list[tuple]:
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts, first_occurrence = Counter(), {}
    for doc_id, text in sorted(
        encoded_docs, key=lambda row: math.inf if row[0] is None else row[0]
    ):
        for i in range(len(text) - window_size + 1):
            counts[text[i : i + window_size]] += 1
            first_occurrence.setdefault(text[i : i + window_size], (doc_id, i))
    result = []
    for doc_id, text in encoded_docs:
        removal_mask = bytearray(len(text))
        for i in range(len(text) - window_size + 1):
            if (
                first_occurrence[text[i : i + window_size]] != (doc_id, i)
                if keep_first
                else counts[text[i : i + window_size]] > 1
            ):
                removal_mask[i : i + window_size] = b"\x01" * window_size
        result.append(
            (
                doc_id,
                len(text),
                find_marked_spans(removal_mask),
                bytes(
                    byte
                    for byte, is_removed in zip(text, removal_mask)
                    if not is_removed
                ),
            )
        )
    return result


def measure_contamination(
    rows: Sequence[tuple],
    benchmark_items: Sequence[tuple],
    window_size: int,
    containment: float = 1,
) -> list[tuple]:
    def tokenise(text: str | None) -> tuple[bytes, ...]:
        return tuple(
            re.findall(
                rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
            )
        )

    windows = [
        (item_id, words[i : i + window_size])
        for item_id, text in benchmark_items
        if (words := tokenise(text))
        for i in range(max(len(words) - window_size + 1, 1))
    ]
    result = []
    for doc_id, text in rows:
        words, matched_ids, ngram_positions = tokenise(text), set(), defaultdict(list)
        match_mask = bytearray(len(words))
        for width in (1, 2, 3):
            for i in range(len(words) - width + 1):
                ngram_positions[words[i : i + width]].append(i)
        for item_id, window in windows:
            shingles = [window[i : i + 3] for i in range(max(len(window) - 2, 1))]
            matches_by_start = Counter(
                i - offset
                for offset, shingle in enumerate(shingles)
                for i in ngram_positions.get(shingle, ())
            )
            for start, match_count in matches_by_start.items():
                if 0 <= start <= len(words) - len(
                    window
                ) and match_count >= containment * len(shingles):
                    match_mask[start : start + len(window)] = b"\x01" * len(window)
                    matched_ids |= {item_id} - {None}
        result.append(
            (
                doc_id,
                len(words),
                sum(match_mask),
                find_marked_spans(match_mask),
                sorted(matched_ids),
                0 < 20 * sum(match_mask) >= len(words),
            )
        )
    return result


def remove_template_lines(
    rows: Sequence[tuple], prefix_length: int, similarity: str, min_documents: int
) -> list[tuple]:
    def mask_numeric_tokens(line: str) -> tuple:
        tokens = line.encode().split()
        masked_tokens = [
            None if re.search(rb"\d", token) else token for token in tokens
        ]
        return tuple(masked_tokens if any(masked_tokens) else tokens)

    def get_fields(line: tuple) -> list[tuple]:
        return [
            (len(line), line[:prefix_length], position, token)
            for position, token in enumerate(line)
        ]

    parsed_docs = [
        [mask_numeric_tokens(line) for line in (text or "").split("\n")]
        for _, text in rows
    ]
    distinct_lines = {line for lines in parsed_docs for line in lines if line}
    support = Counter(field for line in distinct_lines for field in get_fields(line))
    templates = {}
    for line in distinct_lines:
        retained = max(math.ceil(len(line) * Fraction(similarity)), prefix_length + 1)
        min_support = sorted(map(support.get, get_fields(line)))[-retained:][0]
        templates[line] = tuple(
            field for field in get_fields(line) if support[field] >= min_support
        )
    near_duplicates = find_near_duplicates(rows, 5, "0.8")
    cluster_keys = [
        text if cluster is None else cluster
        for (_, text), (*_, cluster, _) in zip(rows, near_duplicates)
    ]
    clusters_by_template = defaultdict(set)
    eligible_clusters_by_template = defaultdict(set)
    for cluster, lines in zip(cluster_keys, parsed_docs):
        for line in filter(None, lines):
            clusters_by_template[templates[line]].add(cluster)
    for cluster, lines in zip(cluster_keys, parsed_docs):
        shared_body_tokens = sum(
            len(line)
            for line in lines
            if len(line) >= 20
            and len(clusters_by_template[templates[line]]) >= min_documents
        )
        if shared_body_tokens <= 50 or 2 * shared_body_tokens <= sum(map(len, lines)):
            for line in filter(None, lines):
                eligible_clusters_by_template[templates[line]].add(cluster)
    result = []
    for (doc_id, text), lines in zip(rows, parsed_docs):
        dropped_indices = [
            i
            for i, line in enumerate(lines)
            if line
            and len(eligible_clusters_by_template[templates[line]]) >= min_documents
        ]
        retained = text and "\n".join(
            line for i, line in enumerate(text.split("\n")) if i not in dropped_indices
        )
        result.append((doc_id, retained, dropped_indices))
    return result


def compute_unigram_scores(
    training_texts: Iterable[str | None], rows: Sequence[tuple]
) -> list[tuple]:
    counts = Counter(
        token for text in training_texts for token in [*tokenise_lowercase(text), None]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    result = []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in [*tokenise_lowercase(text), None]]
        result.append(
            (
                doc_id,
                len(token_counts),
                sum(map(bool, token_counts)),
                sum(math.log10((n + 0.1) / smoothed_total) for n in token_counts),
            )
        )
    return result


def allocate_by_water_filling(
    sizes: dict, weights: dict, budget: float, max_epochs: float
) -> dict:
    targets, remaining = {}, budget * sum(sizes.values())
    while unallocated := sizes.keys() - targets.keys():
        shares = {
            source: remaining * weights[source] / sum(map(weights.get, unallocated))
            for source in unallocated
        }
        clamped = {
            source: cap
            for source in unallocated
            if shares[source] > (cap := float(max_epochs * sizes[source]))
        }
        targets |= clamped or shares
        remaining -= sum(clamped.values())
    return targets


def group_conversations(turns: Iterable[tuple]) -> dict[int, list[tuple[str, str]]]:
    conversations = defaultdict(list)
    sorted_turns = sorted(
        (turn is not None, turn or 0, role or "", text or "", conversation_id)
        for conversation_id, turn, role, text in turns
    )
    for *_, role, text, conversation_id in sorted_turns:
        conversations[conversation_id].append((role, text))
    return dict(conversations)


def build_prefix_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Return one tuple per trie node.

    Each holds the minimum member id, depth, parent's minimum member id, member count, child count, leaf count, tokens
    saved, and ids of the conversations that end at the node.
    """
    nodes = []

    def visit(
        member_ids: list[int], depth: int, text: str, parent_id: int | None
    ) -> tuple[int, int]:
        children = defaultdict(list)
        for member_id in member_ids:
            children[
                (
                    conversations[member_id][depth]
                    if len(conversations[member_id]) > depth
                    else None
                )
            ].append(member_id)
        terminal_ids = children.pop(None, [])
        child_stats = [
            visit(child_member_ids, depth + 1, turn[1], member_ids[0])
            for turn, child_member_ids in children.items()
        ]
        leaf_count = sum(n for n, _ in child_stats) or 1
        saved_tokens = sum(n for _, n in child_stats) + (len(member_ids) - 1) * len(
            text
        )
        nodes.append(
            (
                member_ids[0],
                depth,
                parent_id,
                len(member_ids),
                len(children),
                leaf_count,
                saved_tokens,
                terminal_ids,
            )
        )
        return leaf_count, saved_tokens

    if conversations:
        visit(sorted(conversations), 0, "", None)
    return nodes
