"""Brute-force reference implementations of the exact operators."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Mapping
from fractions import Fraction
from itertools import combinations

Texts = Mapping[int, str | None]


def shingle_set(text: str | None, size: int = 5) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    )


def jaccard_links(
    texts: Texts, threshold: str = "0.75", size: int = 5
) -> dict[tuple[int, int], int]:
    """Return the number of shared shingles for each pair whose Jaccard similarity meets the threshold."""
    sets = {doc_id: shingle_set(text, size) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id in sorted(sets):
        for shingle in sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    min_similarity = Fraction(threshold)
    return {
        (a, b): n
        for (a, b), n in overlaps.items()
        if n >= min_similarity * (len(sets[a]) + len(sets[b]) - n)
    }


def near_duplicate_groups(
    texts: Texts, threshold: str = "0.75", size: int = 5
) -> list[tuple]:
    group_ids = {doc_id: doc_id for doc_id in texts}
    edges = jaccard_links(texts, threshold, size)
    while unmerged_edges := [(a, b) for a, b in edges if group_ids[a] != group_ids[b]]:
        for a, b in unmerged_edges:
            group_ids[a] = group_ids[b] = min(group_ids[a], group_ids[b])
    return sorted(
        (doc_id, len(shingle_set(text, size)), group_ids[doc_id])
        for doc_id, text in texts.items()
    )


def repeated_passages(texts: Texts, width: int = 400) -> list[tuple]:
    """Remove repeated passages and return each document's ID, original size, removed spans and remaining bytes."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    counts = Counter(
        data[i : i + width]
        for data in encoded.values()
        for i in range(len(data) - width + 1)
    )
    result = []
    for doc_id, data in sorted(encoded.items()):
        repeat_mask = bytearray(len(data))
        for i in range(len(data) - width + 1):
            if counts[data[i : i + width]] > 1:
                repeat_mask[i : i + width] = b"\x01" * width
        remaining = bytes(
            byte for byte, is_repeated in zip(data, repeat_mask) if not is_repeated
        )
        result.append(
            (
                doc_id,
                len(data),
                [match.span() for match in re.finditer(b"\x01+", repeat_mask)],
                remaining,
            )
        )
    return result


def repeated_words(texts: Texts, length: int = 51) -> list[tuple[int, int, int]]:
    """Return ``(doc_id, start, end)`` for each maximal span of words covered by repeated n-grams."""
    tokenized = {
        doc_id: tuple((text or "").encode().split()) for doc_id, text in texts.items()
    }
    counts = Counter(
        words[i : i + length]
        for words in tokenized.values()
        for i in range(len(words) - length + 1)
    )
    result = []
    for doc_id, words in sorted(tokenized.items()):
        repeat_mask = bytearray(len(words))
        for i in range(len(words) - length + 1):
            if counts[words[i : i + length]] > 1:
                repeat_mask[i : i + length] = b"\x01" * length
        result += [
            (doc_id, *match.span()) for match in re.finditer(b"\x01+", repeat_mask)
        ]
    return result


def quality_signals(text: str | None) -> tuple:
    """Count words, word characters, symbols, duplicate lines and words in repeated 5-grams, and flag rule failure."""
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text)), len(
        words
    ) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def identifiers(text: str | None) -> list[tuple[str, int, int]]:
    def parse_digits(value: str) -> list[int]:
        return [int(char) for char in value if char.isdigit()]

    def passes_luhn(digits: list[int]) -> bool:
        return (
            sum(digits[::-2])
            + sum(2 * digit - 9 * (digit > 4) for digit in digits[-2::-2])
        ) % 10 == 0

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        ("ip", r"[0-9]+(\.[0-9]+){3}", lambda s: max(map(int, s.split("."))) <= 255),
        (
            "card",
            r"[0-9]([ -]?[0-9])+",
            lambda s: 16 <= len(parse_digits(s)) <= 19 and passes_luhn(parse_digits(s)),
        ),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda s: 8 <= len(parse_digits(s)) <= 15,
        ),
    ]
    return [
        (kind, *m.span())
        for kind, regex, is_valid in rules
        for m in re.finditer(regex, text or "")
        if is_valid(m[0])
    ]


def min_bin_count(
    sizes: list[int], capacity: int, free_space: tuple[int, ...] = ()
) -> int:
    if not sizes:
        return len(free_space)
    size, *rest = sizes
    candidates = {
        tuple(sorted((*free_space[:i], free - size, *free_space[i + 1 :])))
        for i, free in enumerate((*free_space, capacity))
    }
    return min(
        min_bin_count(rest, capacity, candidate)
        for candidate in candidates
        if candidate[0] >= 0
    )
