"""Brute-force reference implementations of the operators, shared by several test modules."""

from __future__ import annotations

import itertools
import re

import tiktoken

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def build_tokenizer(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def find_connected_components(num_nodes, edges):
    """Label each of the ``num_nodes`` nodes with the smallest node ID in its connected component."""
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def shingles(text):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def cluster_by_shingles(texts, threshold_pct):
    sets = list(map(shingles, texts))
    pairs = (
        (a, b)
        for a, b in itertools.combinations(range(len(texts)), 2)
        if sets[a] & sets[b]
    )
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(sets[a] & sets[b]) >= threshold_pct * len(sets[a] | sets[b])
    ]
    return list(
        zip(map(len, sets), find_connected_components(len(texts), edges), strict=True)
    )


def passes(pii_type, match):
    digits = [int(digit) for digit in re.findall("[0-9]", match)]
    if pii_type == "card":
        luhn_sum = sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
    if pii_type == "ip":
        return all(int(octet) <= 255 for octet in match.split("."))
    return pii_type == "email" or 9 <= len(digits) <= 15


def identifier_spans(text):
    matches = [
        (pii_type, match)
        for pii_type, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    ]
    spans = [
        (pii_type, *match.span())
        for pii_type, match in matches
        if passes(pii_type, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def remove_duplicate_spans(texts, window_size):
    seen, results = set(), []
    for data in ((text or "").encode() for text in texts):
        mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if (window := data[start : start + window_size]) in seen:
                mask[start : start + window_size] = b"x" * window_size
            seen.add(window)
        deduped = bytes(
            value
            for value, is_duplicate in zip(data, mask, strict=True)
            if not is_duplicate
        )
        results.append(
            (
                len(data),
                len(data) - len(deduped),
                [run.span() for run in re.finditer(b"x+", mask)],
                deduped,
            )
        )
    return results
