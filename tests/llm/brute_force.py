"""Brute-force reference implementations of the text operators, on lists of (doc_id, text)."""

import math
import re
from collections import Counter
from hashlib import sha256
from itertools import combinations

Rows = list[tuple[int | None, str | None]]

_SECRET_PATTERNS = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    data = (text or "").encode()
    return [word.decode() for word in (data.lower() if lower else data).split()]


def sliding_windows(items: list | bytes, width: int) -> list:
    sequence = items if isinstance(items, bytes) else tuple(items)
    return [sequence[start : start + width] for start in range(len(items) - width + 1)]


def digest(text: str | bytes) -> str:
    return sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def sort_in_corpus_order(rows: Rows) -> Rows:
    return sorted(
        rows, key=lambda row: (row[0] is None, row[0], (row[1] or "").encode())
    )


def find_generic_secrets(text: str | None) -> list[tuple[str, int, int]]:
    matches = [
        (match.start(), priority, match.end(), kind)
        for priority, (kind, pattern, group, min_length) in enumerate(_SECRET_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, end, kind in sorted(matches)]


def shingle_set(text: str | None, width: int = 5) -> set:
    words = split_words(text, lower=True)
    return set(sliding_windows(words, min(width, len(words)))) if words else set()


def cluster_by_jaccard(
    rows: Rows, width: int = 5, threshold_pct: int = 75
) -> list[tuple]:
    rows = sort_in_corpus_order(rows)
    shingle_sets = [shingle_set(text, width) for _, text in rows]
    labels = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            min_label, max_label = sorted((labels[i], labels[j]))
            labels = [min_label if label == max_label else label for label in labels]
    return [
        (row[0], len(shingles), rows[label][0])
        for row, shingles, label in zip(rows, shingle_sets, labels)
    ]


def compute_quality_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigram_counts = Counter(sliding_windows(words, 3))
    starts = [
        start
        for start, trigram in enumerate(sliding_windows(words, 3))
        if trigram_counts[trigram] > 1
    ]
    num_repeated = len({start + offset for start in starts for offset in range(3)})
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 50 or 2 * num_repeated > len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def score_unigram_baseline(rows: Rows, held_out: list[bool]) -> list[tuple]:
    tokenized_docs = [[*split_words(text, lower=True), None] for _, text in rows]
    counts = Counter(
        token
        for tokens, is_held_out in zip(tokenized_docs, held_out)
        if not is_held_out
        for token in tokens
    )
    total = counts.total()
    smoothed_total = total + 0.1 * (len(counts) + 1)
    return [
        (
            doc_id,
            is_held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            math.fsum(
                math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
            ),
        )
        for (doc_id, _), tokens, is_held_out in zip(rows, tokenized_docs, held_out)
    ]


def without_repeated_passages(rows: Rows, width: int = 35) -> list[tuple]:
    ngram_counts = Counter(
        ngram for _, text in rows for ngram in sliding_windows(split_words(text), width)
    )
    result = []
    for doc_id, text in rows:
        words = split_words(text)
        masked_words = list(words)
        for start, ngram in enumerate(sliding_windows(words, width)):
            if ngram_counts[ngram] > 1:
                masked_words[start : start + width] = [None] * width
        result.append(
            (
                doc_id,
                len(words),
                masked_words.count(None),
                digest(" ".join(filter(None, masked_words))),
            )
        )
    return result


def without_repeated_bytes(rows: Rows, width: int = 100) -> list[tuple]:
    seen, result = set(), []
    for doc_id, text in sort_in_corpus_order(rows):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start, window in enumerate(sliding_windows(data, width)):
            if window in seen:
                duplicate_mask[start : start + width] = b"\1" * width
            seen.add(window)
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        num_spans = len(re.findall(b"\1+", duplicate_mask))
        result.append(
            (doc_id, len(data), sum(duplicate_mask), num_spans, digest(deduplicated))
        )
    return result


def greedy_string_tiling(
    item: list, text: list, min_match_length: int
) -> list[tuple[int, int, int]]:
    item = [*item, "end of item"]
    text = [*text, "end of text"]
    tiles = []
    while True:
        longest_match = (0, 0, 0)
        for item_start in range(len(item)):
            for text_start in range(len(text)):
                length = 0
                while item[item_start + length] == text[text_start + length]:
                    length += 1
                if length > longest_match[2]:
                    longest_match = (item_start, text_start, length)
        item_start, text_start, length = longest_match
        if length < min_match_length:
            return tiles
        tiles.append(longest_match)
        item[item_start : item_start + length] = ["marked in item"] * length
        text[text_start : text_start + length] = ["marked in text"] * length
