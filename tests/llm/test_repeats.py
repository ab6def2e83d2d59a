"""Tests for word- and byte-level substring deduplication against a sliding-window reference."""

import random

import pytest

from shelfcast.llm import queries
from shelfcast.llm.substrings import Repeats, remove_repeated_passages
from shelfcast.llm.suffixes import (
    ByteDedupConfig,
    bucket_pointers,
    remove_repeated_bytes,
)
from tests.llm import brute_force
from tests.llm.texts import make_documents_df, read_rows
from tests.support import assert_same_rows


def generate_overlapping_texts(seed: int, separator: str) -> brute_force.Rows:
    """Generate texts from shared segments to produce many matches of varying length."""
    rng = random.Random(seed)
    sources = [rng.choices("abcé", k=40) for _ in range(12)] + [
        ["a"] * 400,
        ["a", "b"] * 20,
    ]

    def sample_segment() -> list[str]:
        source = rng.choice(sources)
        return source[rng.randrange(30) :][: rng.choice([5, 8, 11, 12, 13, 20, 400])]

    texts = (
        sum((sample_segment() for _ in range(rng.randint(0, 5))), []) for _ in range(60)
    )
    return list(zip(rng.sample(range(-100, 100), 60), map(separator.join, texts)))


def test_passage_dedup_matches_brute_force(spark, data_dir):
    expected = brute_force.without_repeated_passages(read_rows(data_dir))
    assert_same_rows(queries.substring_dedup(spark, data_dir), expected)


def test_byte_dedup_matches_brute_force(spark, data_dir):
    expected = brute_force.without_repeated_bytes(read_rows(data_dir))
    assert_same_rows(queries.suffix_array_dedup(spark, data_dir), expected)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("anchor_words", [1, 5, 12])
def test_passage_dedup_is_independent_of_anchor_length(spark, anchor_words):
    rows = generate_overlapping_texts(anchor_words, " ")
    deduped_df = remove_repeated_passages(
        make_documents_df(spark, rows), Repeats(12, anchor_words)
    )
    actual = [
        (*row[:3], brute_force.digest(" ".join(row.text.split())))
        for row in deduped_df.collect()
    ]
    assert_same_rows(actual, brute_force.without_repeated_passages(rows, 12))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("gram_bytes", "crowd"), [(2, 10**6), (7, 12), (19, 3)])
def test_byte_dedup_is_independent_of_partitioning(spark, gram_bytes, crowd):
    rows = [*generate_overlapping_texts(gram_bytes, ""), (500, "xyz" * 8)]
    deduped_df = remove_repeated_bytes(
        make_documents_df(spark, rows), ByteDedupConfig(19, gram_bytes, crowd)
    )
    actual = [
        (*row[:3], len(row.spans), brute_force.digest(row.kept))
        for row in deduped_df.collect()
    ]
    assert_same_rows(actual, brute_force.without_repeated_bytes(rows, 19))


def test_dedup_reports_removed_spans_and_preserves_formatting(spark):
    documents_df = make_documents_df(
        spark, [(2, "x\n\na b  c d\ty  z"), (1, "a b\nc d")]
    )
    passage_rows = (
        remove_repeated_passages(documents_df, Repeats(3, 2))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.spans, row.text) for row in passage_rows] == [
        ([(0, 4)], ""),
        ([(1, 5)], "x\n\ny  z"),
    ]

    documents_df = make_documents_df(spark, [(2, "-abcd-aaaaaa"), (1, "abcd")])
    byte_rows = (
        remove_repeated_bytes(documents_df, ByteDedupConfig(4, 2))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.spans, row.kept) for row in byte_rows] == [
        ([], b"abcd"),
        ([(1, 5), (7, 12)], b"--a"),
    ]


@pytest.mark.parametrize("depth", [3, 8, 21, 100])
def test_bucket_pointers_order_suffixes_lexicographically(depth):
    rng = random.Random(depth)
    data = b"".join(rng.choices([b"\x00", b"\xff", b"ab" * 40, b"a" * 120], k=30))
    pointers = bucket_pointers(data, depth).tolist()
    sorted_pairs = sorted(set(zip(brute_force.sliding_windows(data, depth), pointers)))
    assert len(sorted_pairs) == len({window for window, _ in sorted_pairs})
    assert all(prev[1] < curr[1] for prev, curr in zip(sorted_pairs, sorted_pairs[1:]))
