"""Tests for greedy string tiling and detection of synthetic benchmark items in documents."""

import random
import re

import numpy as np
import pytest

from shelfcast.llm import queries
from shelfcast.llm.decontamination import TilingConfig, find_contamination, greedy_tiles
from tests.llm import brute_force
from tests.llm.texts import TextGenerator, make_documents_df, read_rows
from tests.support import assert_same_rows


def make_benchmark_df(spark, texts: list[str]):
    return make_documents_df(spark, enumerate(texts)).withColumnRenamed(
        "doc_id", "item_id"
    )


def test_tiles_match_brute_force():
    rng = random.Random(12)
    for _ in range(400):
        item, text = (rng.choices([1, 2, 3], k=rng.randint(0, 25)) for _ in range(2))
        min_length = rng.randint(1, 4)
        tiles = greedy_tiles(
            np.array(item, np.int64), np.array(text, np.int64), min_length
        )
        assert tiles == brute_force.greedy_string_tiling(item, text, min_length)


def test_flags_only_documents_containing_benchmark_items(spark, data_dir):
    def normalize(text: str | None) -> str:
        return " " + " ".join(re.findall(r"\w+", (text or "").lower())) + " "

    items = [normalize(text) for _, text in read_rows(data_dir, "benchmark")]
    items = [item for item in items if len(item.split()) >= 4]
    expected = [
        (doc_id, any(item in text for item in items))
        for doc_id, text in (
            (doc_id, normalize(text)) for doc_id, text in read_rows(data_dir)
        )
    ]
    result_df = queries.benchmark_contamination(spark, data_dir)
    assert_same_rows(result_df.select("doc_id", "contaminated"), expected)


def test_detects_reordered_and_reformatted_items_and_counts_repeats_once(spark):
    generator = TextGenerator(13)
    first, second, third = (
        " ".join(f"é{part}x{n}" for n in range(10)) for part in range(3)
    )
    texts = [
        f"{third} {generator.prose(20)} {first} {generator.prose(5)} {second}",
        f"“{first.upper()}”—{second.replace(' ', ', ')}!",
        f"{first} {first} {first}",
        f"{first} {second.rsplit(' ', 2)[0]}",
        f"{first} {second.rsplit(' ', 3)[0]}",
    ]
    contamination = find_contamination(
        make_documents_df(spark, enumerate(texts)),
        make_benchmark_df(spark, [f"{first} {second} {third}"]),
    )
    reordered_match, *other_matches = (
        contamination.matches().orderBy("doc_id").collect()
    )
    assert list(map(tuple, reordered_match.tiles)) == [
        (0, 30, 10),
        (10, 45, 10),
        (20, 0, 10),
    ]
    assert [(row.doc_id, row.coverage) for row in other_matches] == [
        (1, 20 / 30),
        (3, 0.6),
    ]
    assert_same_rows(contamination.clean_documents().select("doc_id"), [(2,), (4,)])


def test_detects_chinese_and_japanese_items_in_unsegmented_text(spark):
    items = ["小猫每天早上在窗边喝三碗牛奶", "あかいロボットは毎朝山でパンを焼く"]
    texts = [
        f"他们说{items[0]}然后睡觉",
        "有人在窗边喝三碗牛奶而小猫每天早上都看着",
        f"むかし{items[1]}といいました",
        "小狗每周晚上在门边喝两杯牛奶",
    ]
    contamination = find_contamination(
        make_documents_df(spark, enumerate(texts)), make_benchmark_df(spark, items)
    )
    assert_same_rows(
        contamination.matches().drop("tiles"), [(0, 0, 1.0), (1, 0, 1.0), (2, 1, 1.0)]
    )


@pytest.mark.usefixtures("as_if_large")
def test_finds_all_matches_when_items_share_common_phrases(spark):
    rng = random.Random(14)
    items = [
        list("abab") * rng.randint(0, 2) + rng.choices("abc", k=8) for _ in range(25)
    ]
    texts = [rng.choices("abcd", k=rng.randint(5, 40)) for _ in range(40)]
    expected = []
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            covered_words = sum(
                length for *_, length in brute_force.greedy_string_tiling(item, text, 3)
            )
            if 100 * covered_words >= 60 * len(item):
                expected.append((doc_id, item_id, covered_words / len(item)))
    contamination = find_contamination(
        make_documents_df(spark, enumerate(map(" ".join, texts))),
        make_benchmark_df(spark, list(map(" ".join, items))),
        TilingConfig(min_words=3, stock_phrase_items=8),
    )
    assert len(expected) > 30
    assert_same_rows(contamination.matches().drop("tiles"), expected)
    clean_ids = set(range(len(texts))) - {doc_id for doc_id, *_ in expected}
    assert_same_rows(
        contamination.clean_documents().select("doc_id"),
        [(doc_id,) for doc_id in clean_ids],
    )
