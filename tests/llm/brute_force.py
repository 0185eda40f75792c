"""Brute-force reference implementations of the operators."""

import re
from collections import Counter

import xxhash


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def compute_simhash(text, shingle_size=4):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [
            words[start : start + shingle_size]
            for start in range(max(len(words) - shingle_size + 1, 1))
        ]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(fingerprints, max_distance=4):
    """Map each id to the smallest id in its connected component, given unsigned fingerprints keyed by id."""
    component_ids, unvisited = {}, set(fingerprints)
    for root in sorted(fingerprints):
        frontier = [root] if root in unvisited else []
        while frontier:
            fingerprint = fingerprints[frontier.pop()]
            neighbors = [
                other_id
                for other_id in unvisited
                if (fingerprint ^ fingerprints[other_id]).bit_count() <= max_distance
            ]
            unvisited.difference_update(neighbors)
            component_ids.update(dict.fromkeys(neighbors, root))
            frontier += neighbors
    return component_ids


def compute_base_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def remove_repeated_spans(texts, window_size):
    """Return the removed spans and remaining bytes of each document, keyed by id."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                removal_mask[start : start + window_size] = b"\1" * window_size
            seen.add(data[start : start + window_size])
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        results[doc_id] = spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
    return results
