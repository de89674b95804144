"""Brute-force reference implementations of the corpus operators, for small inputs."""

import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np


def split_on_whitespace(text: str | None) -> list[bytes]:
    """Split on ASCII whitespace, lowercasing ASCII letters only."""
    return (text or "").encode().lower().split()


def shingles(text: str | None, width: int) -> set[tuple[bytes, ...]]:
    """Return the distinct ``width``-word shingles; a shorter text is a single shingle."""
    tokens = split_on_whitespace(text)
    starts = range(max(len(tokens) - width + 1, min(len(tokens), 1)))
    return {tuple(tokens[start : start + width]) for start in starts}


def smallest_reachable(n_nodes: int, edges: list[tuple[int, int]]) -> list[int]:
    """Label each node with the smallest node ID in its connected component."""
    labels = list(range(n_nodes))
    for left, right in edges:
        min_label, max_label = sorted((labels[left], labels[right]))
        if min_label != max_label:
            labels = [min_label if label == max_label else label for label in labels]
    return labels


def similar_groups(texts: list[str | None], width: int, threshold: str) -> list[int]:
    """Cluster texts by all-pairs Jaccard similarity, labelling each cluster by its lowest index."""
    shingle_sets = [shingles(text, width) for text in texts]
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if left and len(left & right) >= Fraction(threshold) * len(left | right)
    ]
    return smallest_reachable(len(texts), edges)


def remove_repeated_substrings(texts: list[str | None], length: int) -> list[bytes]:
    """Remove all bytes covered by a ``length``-byte substring that is repeated in the corpus."""
    encoded_texts = [(text or "").encode() for text in texts]
    ngrams_per_text = [
        [text[start : start + length] for start in range(len(text) - length + 1)]
        for text in encoded_texts
    ]
    counts = Counter(ngram for ngrams in ngrams_per_text for ngram in ngrams)
    deduplicated = []
    for text, ngrams in zip(encoded_texts, ngrams_per_text, strict=True):
        duplicate_mask = np.zeros(len(text), bool)
        for start, ngram in enumerate(ngrams):
            duplicate_mask[start : start + length] |= counts[ngram] > 1
        deduplicated.append(np.frombuffer(text, np.uint8)[~duplicate_mask].tobytes())
    return deduplicated


def quotations(text: str | None, items: dict[int, str | None], window: int) -> tuple:
    """Return a text's word count, matched word positions, matched item IDs and longest match."""

    def tokenize(value: str | None) -> list[bytes]:
        return re.findall(rb"[0-9a-z\x80-\xff]+", (value or "").encode().lower())

    doc_tokens, matches = tokenize(text), []
    for item_id, item in items.items():
        item_tokens = tokenize(item)
        for doc_start, item_start in np.ndindex(len(doc_tokens), len(item_tokens)):
            length = 0
            while (
                doc_tokens[doc_start + length :][:1]
                == item_tokens[item_start + length :][:1]
                != []
            ):
                length += 1
            if length >= min(window, len(item_tokens)):
                matches.append((length, doc_start, item_id))
    matched_positions = sorted(
        {
            doc_start + offset
            for length, doc_start, _ in matches
            for offset in range(length)
        }
    )
    longest_match = min(
        matches, key=lambda match: (-match[0], *match[1:]), default=None
    )
    return (
        len(doc_tokens),
        matched_positions,
        sorted({item_id for *_, item_id in matches}),
        longest_match,
    )


def capped_allocations(sizes: dict, weights: dict, max_epochs: int = 3) -> dict:
    """Allocate the total word count by weight, redistributing any excess over ``max_epochs``."""
    capped = {}
    while True:
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = sum(sizes.values()) - sum(capped.values())
        allocations = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        over_cap = [
            source
            for source, allocation in allocations.items()
            if allocation > max_epochs * sizes[source]
        ]
        if not over_cap:
            return allocations | capped
        capped |= {source: max_epochs * sizes[source] for source in over_cap}
