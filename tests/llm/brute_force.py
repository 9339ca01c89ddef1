"""Brute-force reference implementations of the operators in plain Python."""

import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import numpy as np

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))
    starts = range(max(len(words) - size + 1, 1))
    return {tuple(words[start : start + size]) for start in starts if words}


def near_duplicate_groups(rows, shingle_size, threshold):
    """Map each document ID to the smallest ID in its connected component of near-duplicates."""
    shingle_sets = [
        (doc_id, shingles(text, shingle_size))
        for doc_id, text in rows
        if doc_id is not None
    ]
    groups = {doc_id: {doc_id} for doc_id, _ in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(shingle_sets, 2):
        if left and len(left & right) >= Fraction(str(threshold)) * len(left | right):
            groups |= dict.fromkeys(
                merged := groups[left_id] | groups[right_id], merged
            )
    return {doc_id: min(group) for doc_id, group in groups.items()}


def without_repeats(rows, min_bytes):
    """Remove repeated passages and map each document ID to `(removed_spans, kept_bytes)`."""
    seen, result = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if data[start : start + min_bytes] in seen:
                mask[start : start + min_bytes] = b"x" * min_bytes
            seen.add(data[start : start + min_bytes])
        spans = [match.span() for match in re.finditer(b"x+", mask)]
        result[doc_id] = spans, bytes(
            byte for byte, is_repeated in zip(data, mask) if not is_repeated
        )
    return result


def contamination(text, items, width, containment=1.0):
    """Return the word count, contaminated word positions and matching benchmark item IDs."""

    def split_words(raw_text):
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (raw_text or "").translate(_LOWER)
        )

    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = split_words(item)
        length = min(width, len(item))
        ngram_size = min(3, length)
        for item_window in (
            item[i : i + length] for i in range(len(item) - length + 1) if item
        ):
            for start in range(len(words) - length + 1):
                doc_window, offsets = words[start : start + length], range(
                    length - ngram_size + 1
                )
                n_matches = sum(
                    doc_window[i : i + ngram_size] == item_window[i : i + ngram_size]
                    for i in offsets
                )
                if n_matches >= containment * len(offsets):
                    hit_positions.update(range(start, start + length))
                    matched_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(matched_ids - {None})


def find_pii_spans(text):
    """Return `(kind, start, end)` for each email address and valid IP, card or phone number."""

    def extract_digits(candidate):
        return [int(character) for character in candidate if character.isdigit()]

    def is_valid_card(candidate):
        reversed_digits = extract_digits(candidate)[::-1]
        luhn_sum = sum(reversed_digits[::2]) + sum(
            2 * n - 9 * (n > 4) for n in reversed_digits[1::2]
        )
        return 14 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda candidate: max(map(int, candidate.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda candidate: 10 <= len(extract_digits(candidate)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def nearest_neighbours(vectors, query_id, k):
    """Return `(vec_id, cosine)` for the query's `k` nearest neighbours in a dict of vectors."""
    query = np.array(vectors[query_id], float)
    candidates = (
        (vec_id, np.array(vec, float))
        for vec_id, vec in vectors.items()
        if vec_id != query_id
    )
    scored = [
        (vec_id, vec @ query / np.sqrt((vec @ vec) * (query @ query)))
        for vec_id, vec in candidates
    ]
    return sorted(scored, key=lambda pair: (-round(pair[1], 12), pair[0]))[:k]


def packing(lengths, capacity):
    """Return a histogram of sequence lengths after greedy matching and best-fit packing."""
    large_lengths = sorted(
        (length for length in lengths if 3 * length > capacity), reverse=True
    )
    loads = []
    while large_lengths:
        loads.append(large_lengths.pop(0))
        if paired_length := next(
            (length for length in large_lengths if loads[-1] + length <= capacity), 0
        ):
            large_lengths.remove(paired_length)
            loads[-1] += paired_length
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        best_fit_load = max(
            (load for load in loads if load + length <= capacity), default=None
        )
        if best_fit_load is None:
            loads.append(length)
        else:
            loads[loads.index(best_fit_load)] += length
    return Counter(loads)


def personalised_rank(edges, seeds, damping, hops):
    adjacency = defaultdict(set)
    for source, target in edges:
        adjacency[source].add(target)
    scores = restart = {host: (1 - damping) * weight for host, weight in seeds.items()}
    for _ in range(hops):
        next_scores = defaultdict(float, restart)
        for host, score in scores.items():
            for target in adjacency[host]:
                next_scores[target] += damping * score / len(adjacency[host])
        scores = next_scores
    return scores
