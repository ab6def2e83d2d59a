"""Tests for the Jaccard similarity join and connected components against an all-pairs reference."""

import random

import pytest

from shelfcast.llm import queries
from shelfcast.llm.components import connected_components
from shelfcast.llm.corpus import working_tables
from shelfcast.llm.jaccard import SimilarityConfig, find_near_duplicates
from tests.llm import brute_force
from tests.llm.texts import TextGenerator, make_documents_df, read_rows
from tests.support import assert_same_rows, to_sorted_tuples


def test_clusters_match_brute_force(spark, data_dir):
    expected = brute_force.cluster_by_jaccard(read_rows(data_dir))
    assert_same_rows(queries.jaccard_join(spark, data_dir), expected)


@pytest.mark.usefixtures("as_if_large")
def test_clusters_documents_near_similarity_threshold(spark):
    generator, texts = TextGenerator(4), []
    for _ in range(6):
        variants = [generator.prose(generator.randint(30, 90))]
        for _ in range(40):
            variants.append(
                generator.edited(generator.choice(variants), generator.randint(0, 3))
            )
        texts += variants
    rows = list(enumerate(generator.sample(texts, len(texts))))
    duplicates = find_near_duplicates(make_documents_df(spark, rows))
    expected = brute_force.cluster_by_jaccard(rows)
    assert 20 < len({component for *_, component in expected}) < 200
    assert_same_rows(duplicates.classes(), expected)
    for left_id, right_id, jaccard in duplicates.links().collect():
        shingle_sets = [
            brute_force.shingle_set(rows[doc_id][1]) for doc_id in (left_id, right_id)
        ]
        assert (
            0.75
            <= jaccard
            == len(shingle_sets[0] & shingle_sets[1])
            / len(shingle_sets[0] | shingle_sets[1])
        )


def test_clusters_small_unigram_sets_with_custom_threshold(spark):
    rng = random.Random(6)
    vocabulary = "abcdefghijklmnopqr"
    rows = [
        (n, " ".join(rng.sample(vocabulary, rng.randint(1, 9)))) for n in range(200)
    ]
    duplicates = find_near_duplicates(
        make_documents_df(spark, rows), SimilarityConfig(width=1, percent=60)
    )
    assert_same_rows(duplicates.classes(), brute_force.cluster_by_jaccard(rows, 1, 60))


def test_link_counts_match_brute_force(spark):
    rng = random.Random(3)
    rows = [(n, " ".join(rng.sample("abcdefg", rng.randint(0, 6)))) for n in range(120)]
    rows += [(200 + n, f"a b c d e f g own{n}") for n in range(3)]
    shingle_sets = [brute_force.shingle_set(text, 1) for _, text in rows]
    match_counts = [
        sum(4 * len(a & b) >= 3 * len(a | b) > 0 for b in shingle_sets)
        for a in shingle_sets
    ]
    expected = [
        (doc_id, max(count - 1, 0)) for (doc_id, _), count in zip(rows, match_counts)
    ]
    duplicates = find_near_duplicates(
        make_documents_df(spark, rows), SimilarityConfig(width=1), every_link=True
    )
    assert_same_rows(duplicates.link_counts(), expected)


def test_large_near_duplicate_cluster_avoids_quadratic_pair_count(spark):
    generator = TextGenerator(7)
    original = generator.prose(200)
    rows = [(n, generator.edited(original, 1)) for n in range(600)]
    duplicates = find_near_duplicates(make_documents_df(spark, rows))
    assert to_sorted_tuples(duplicates.survivors().select("doc_id")) == [(0,)]
    assert duplicates.links().count() < 20 * len(rows)


def test_connected_components_of_long_shuffled_paths(spark):
    nodes = random.Random(8).sample(range(-40, 40), 80)
    paths = nodes[:50], nodes[50:]
    edges_df = spark.createDataFrame(
        [edge for path in paths for edge in zip(path, path[1:])]
    )
    with working_tables(spark, "test") as store:
        expected = [
            (node, min(path)) for path in paths for node in path if node != min(path)
        ]
        assert_same_rows(connected_components(edges_df, store), expected)
